"""From raw documents to packed training sequences.

Low-quality documents go, one of each group of near copies stays, personal data is masked,
kinds of documents are mixed to target shares, and the rest is packed. Every stage writes its
result to the cluster's shared folder, where the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.jaccard_join import keep_one_of_each_group
from ledgerlens.llm.jobs import MIXTURE, labelled_domains
from ledgerlens.llm.mixing import mix_documents
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.perplexity import keep_good_documents
from ledgerlens.llm.sanitise import mask_personal_data
from ledgerlens.llm.storage import stored
from ledgerlens.sources.folder import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_good_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_one_of_each_group(docs)


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mask_personal_data(docs)


def mix_kinds(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mix_documents(docs, labelled_domains(read_table(spark, sf_dir, "labels")), MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near copies", drop_near_copies),
    ("personal data", mask_people),
    ("mixture", mix_kinds),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
