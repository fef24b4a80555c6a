"""License names and notices in texts, found by votes for diagonals.

All runs of a few words of every text are looked up in the license templates. A
hit says where the template would start in the text, its diagonal. Hits of a
copied passage vote for one diagonal, and a word that was added or left out
only moves them to a near one. So hits are counted for each diagonal, near
diagonals are joined, and what they cover is compared with the template.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.license_texts import FURTHER_NAMES, NAMES, NOTICES
from ledgerlens.llm.terms import find_terms
from ledgerlens.llm.words import Words, shingles, text_slices

#: Words in a run: names are looked up by pairs of words, notices by longer runs.
NAME_RUN, NOTICE_RUN = 2, 5

#: How far diagonals of one copied notice may lie apart, in words.
DRIFT = 8

#: Templates are sent to every task; all their runs together must not be more than this.
MOST_RUNS = 100_000


class Template(NamedTuple):
    """A license text to look for; `alike` is the share of its words that a passage must have in place."""

    text: str
    label: str
    settles: bool
    run: int
    drift: int
    alike: float


TEMPLATES = (
    [Template(name, label, True, NAME_RUN, 0, 1.0) for name, label in NAMES.items()]
    + [Template(name, label, False, NAME_RUN, 0, 1.0) for name, label in FURTHER_NAMES.items()]
    + [Template(text, label, False, NOTICE_RUN, DRIFT, 0.8) for label, text in NOTICES.items()]
)


def runs_of_words(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of `width` words that lies within one text, and how many runs each text has."""
    sizes = np.maximum(np.diff(words.bounds) - width + 1, 0)
    if not sizes.sum():
        return np.zeros(0, np.int64), sizes
    text = np.repeat(np.arange(len(sizes)), np.diff(words.bounds))
    whole = text[: len(text) - width + 1] == text[width - 1 :]
    return shingles(words.hashes, width)[whole].view(np.int64), sizes


def template_runs(spark: SparkSession, templates: list[Template]) -> DataFrame:
    """Rows (run, place, template) for each run of words in the templates, with the template's facts in a struct."""
    rows = []
    for number, template in enumerate(templates):
        words = find_terms(pa.array([template.text]))
        found, _ = runs_of_words(words, template.run)
        if not len(found):
            raise ValueError(f"a license template needs {template.run} words at least: {template.text!r}")
        facts = (number, template.label, template.settles, template.run, template.drift, template.alike, len(words.hashes))
        rows += [(int(run), place, facts) for place, run in enumerate(found)]
    if len(rows) > MOST_RUNS:
        raise ValueError(f"the license templates have {len(rows)} runs of words; {MOST_RUNS} is the most")
    return spark.createDataFrame(
        rows, "run long, place int, template struct<number int, label string, settles boolean, run int, drift int, alike double, n_words int>")


def _text_runs(widths: list[int]):
    """Every row's runs of words in one list for each width, after a row without a list that stands for the text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for first, texts in text_slices(batch.column("text")):
                words = find_terms(texts)
                ids = batch.column("doc_id").slice(first, len(texts))
                rows = pa.array(np.arange(row, row + len(texts)))
                n_words = pa.array(np.diff(words.bounds))
                row += len(texts)
                none = pa.nulls(len(texts), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([rows, ids, n_words, none], ["row", "doc_id", "n_words", "runs"])
                for width in widths:
                    found, sizes = runs_of_words(words, width)
                    bounds = pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32())
                    runs = pa.ListArray.from_arrays(bounds, pa.array(found, pa.int64()))
                    yield pa.RecordBatch.from_arrays([rows, ids, n_words, runs], ["row", "doc_id", "n_words", "runs"])

    return scan


def license_passages(docs: DataFrame, templates: list[Template]) -> DataFrame:
    """Rows (row, doc_id, n_words, template, start, alike) for all passages like a template, and one for each document.

    `start` is the place of the passage's first word and `alike` the share of words in place. The row that
    stands for the document itself has neither.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    runs = docs.select("doc_id", "text").mapInArrow(
        _text_runs(sorted({t.run for t in templates})), f"row long, doc_id {id_type}, n_words long, runs array<long>")
    hits = (
        runs.select("row", "doc_id", "n_words", F.posexplode_outer("runs").alias("at", "run"))
        .join(F.broadcast(template_runs(docs.sparkSession, templates)), "run", "left")
        .where("template IS NOT NULL OR run IS NULL").repartition("row"))
    text = ["row", "doc_id", "n_words", "template"]
    diagonals = hits.groupBy(*text, (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.collect_set("place").alias("places"), F.min("at").alias("start"), F.max("at").alias("last"))
    along = Window.partitionBy(*text).orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > F.col("template.drift"), F.lit(False))
    passages = (
        diagonals.withColumn("apart", apart.cast("int")).withColumn("passage", F.sum("apart").over(along))
        .groupBy(*text, "passage").agg(
            F.flatten(F.collect_list("places")).alias("places"), F.min("start").alias("start"), F.max("last").alias("last")))
    run = F.col("template.run")
    in_place = F.size(F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + run - 1)))))
    length = F.greatest(F.col("template.n_words"), F.col("last") + run - F.col("start"))
    return passages.select(*text, "start", F.when(F.col("template").isNotNull(), in_place / length).alias("alike"))


def scan_licenses(docs: DataFrame, templates: list[Template] = TEMPLATES) -> DataFrame:
    """Rows (doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score), one for each document.

    A place where the words of a settling name stand is counted in `n_base`;
    `first_word` and `last_word` are the first and last of these places, counted in
    words from 0 (NULL without any), and `base_labels` names their licenses. `labels`
    also names those of further names and notices. `score` is how much of a template
    the closest passage has, from 0 to 1. Texts that are NULL, empty or without words
    have no places and score 0. Repeated rows and ids each give a row of their own;
    other columns are not used.
    """
    found = F.col("alike") >= F.col("template.alike")
    base = found & F.col("template.settles")

    def names(condition):
        return F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("template.label")))), ",")

    place = F.when(base, F.col("start")).cast("long")
    return license_passages(docs, templates).groupBy("row", "doc_id", "n_words").agg(
        F.count_if(F.coalesce(base, F.lit(False))).alias("n_base"), F.min(place).alias("first_word"), F.max(place).alias("last_word"),
        names(base).alias("base_labels"), names(found).alias("labels"), F.coalesce(F.max("alike"), F.lit(0.0)).alias("score"),
    ).drop("row")
