"""Documents ranked by the query terms they hold, with bounds for pairs of terms that skip most of them.

A document's score is the sum of its terms' impacts. An index keeps, for each
block of documents, the lists of the terms that queries use, and for pairs of
terms that stand together in a query the highest impact that both have
together in one document. Two frequent terms seldom reach their own maxima in
the same document, so the pairs bound what the rest of a query can add more
tightly than single terms do. The search passes over blocks and documents whose
bound is below the worst of the best documents found so far. What it returns
equals a full ranking.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored
from ledgerlens.llm.terms import find_terms
from ledgerlens.llm.words import text_slices

#: Queries are searched in groups of about so many characters, so that a group fits into every task.
GROUP_CHARACTERS = 4_000_000

#: List entries in a block of the index, about.
BLOCK_ENTRIES = 500_000

_COUNTED = "doc_id long, n_terms long, terms array<int>, counts array<int>"
_BLOCKS = "doc_ids array<long>, bounds array<int>, places array<int>, impacts array<long>, tops array<long>"


def _count_terms(known: np.ndarray):
    """Each document's number of terms, and which of the `known` ones (sorted hashes) it has how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column("text")):
                found = find_terms(texts)
                n_terms = np.diff(found.bounds)
                at = np.minimum(np.searchsorted(known, found.hashes), len(known) - 1)
                hit = known[at] == found.hashes
                text = np.repeat(np.arange(len(texts)), n_terms)[hit]
                keys, counts = np.unique(text * len(known) + at[hit], return_counts=True)
                bounds = pa.array(np.searchsorted(keys, np.arange(len(texts) + 1) * len(known)), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, len(texts)), pa.array(n_terms),
                    pa.ListArray.from_arrays(bounds, pa.array(keys % len(known), pa.int32())),
                    pa.ListArray.from_arrays(bounds, pa.array(counts, pa.int32()))], ["doc_id", "n_terms", "terms", "counts"])

    return count


def term_pairs(queries: list[np.ndarray], weights: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Pairs of terms of about equal weight within each query, and which pairs make up each query.

    A query with an odd number of terms has its heaviest one paired with itself.
    """
    numbers: dict[tuple[int, int], int] = {}
    parts = []
    for terms in queries:
        ordered = terms[np.argsort(weights[terms], kind="stable")].tolist()
        pairs = list(zip(ordered[::2], ordered[1::2] + ordered[-1:] * (len(ordered) % 2)))
        parts.append(np.array([numbers.setdefault(pair, len(numbers)) for pair in pairs], np.int64))
    return np.array(list(numbers), np.int64).reshape(-1, 2), parts


def _index_blocks(weights: np.ndarray, pairs: np.ndarray, n_docs: int, n_all: int):
    """Blocks of documents: each term's documents with their impacts, and the highest joint impact of each pair."""

    def block(doc_ids: np.ndarray, n_terms: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> list:
        places = np.repeat(np.arange(len(doc_ids)), sizes)
        length = 10 + 90 * n_terms * n_docs // n_all
        impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * length[places]))
        order = np.argsort(terms, kind="stable")
        places, impacts = places[order], impacts[order]
        bounds = np.searchsorted(terms[order], np.arange(len(weights) + 1))
        tops, together = np.zeros(len(pairs), np.int64), np.zeros(len(doc_ids), np.int64)
        for number, (a, b) in enumerate(pairs):
            one, other = slice(bounds[a], bounds[a + 1]), slice(bounds[b], bounds[b + 1])
            together[places[one]] = impacts[one]
            if a != b:
                together[places[other]] += impacts[other]
            tops[number] = max(together[places[one]].max(initial=0), together[places[other]].max(initial=0))
            together[places[one]] = together[places[other]] = 0
        return [doc_ids, bounds, places, impacts, tops]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, n_terms = (batch.column(c).to_numpy() for c in ("doc_id", "n_terms"))
            terms, counts = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
            sizes = batch.column("terms").value_lengths().to_numpy()
            ends = np.cumsum(sizes)
            first = 0
            while first < len(doc_ids):
                before = ends[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(ends, before + BLOCK_ENTRIES, "right")))
                part, entries = slice(first, last), slice(before, ends[last - 1])
                columns = block(doc_ids[part], n_terms[part], sizes[part], terms[entries], counts[entries])
                kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([c], pa.list_(k)) for c, k in zip(columns, kinds)], ["doc_ids", "bounds", "places", "impacts", "tops"])
                first = last

    return index


def _search_blocks(pairs: np.ndarray, queries: list[np.ndarray], k: int):
    """The k best documents of every query in all blocks of a task."""

    def search_block(parts, best, doc_ids, bounds, places, impacts, tops) -> tuple[np.ndarray, np.ndarray]:
        """`best` (scores, doc_ids) of one query after another block."""
        least = max(1, best[0][-1]) if len(best[0]) == k else 1
        order = parts[np.argsort(tops[parts], kind="stable")]
        bound = np.concatenate(([0], np.cumsum(tops[order])))
        if bound[-1] < least:
            return best
        # Documents with terms of the first pairs only stay below the least score that counts.
        optional = int(np.searchsorted(bound, least)) - 1
        scores = np.zeros(len(doc_ids), np.int64)
        for pair in order[optional:]:
            for term in set(pairs[pair].tolist()):
                entries = slice(bounds[term], bounds[term + 1])
                scores[places[entries]] += impacts[entries]
        found = np.flatnonzero((scores > 0) & (scores + bound[optional] >= least))
        for number in range(optional - 1, -1, -1):
            for term in set(pairs[order[number]].tolist()):
                entries = places[bounds[term] : bounds[term + 1]]
                at = np.searchsorted(entries, found)
                there = at < len(entries)
                there[there] = entries[at[there]] == found[there]
                scores[found[there]] += impacts[bounds[term] + at[there]]
            found = found[scores[found] + bound[number] >= least]
        scores, ids = np.concatenate((best[0], scores[found])), np.concatenate((best[1], doc_ids[found]))
        first = np.lexsort((ids, -scores))[:k]
        return scores[first], ids[first]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(0, np.int64)
        best = [(nothing, nothing)] * len(queries)
        for batch in batches:
            for row in range(len(batch)):
                block = [column[row].values.to_numpy() for column in batch.columns]
                best = [search_block(parts, found, *block) for parts, found in zip(queries, best)]
        for number, (scores, ids) in enumerate(best):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), number)), pa.array(ids), pa.array(scores)], ["query", "doc_id", "score"])

    return search


def _search_group(docs: DataFrame, queries: list[tuple], id_type: str, k: int) -> DataFrame:
    """The best documents of a group of queries (id, text)."""
    spark = docs.sparkSession
    found = find_terms(pa.array([text for _, text in queries], pa.string()))
    known, numbers = np.unique(found.hashes, return_inverse=True)
    terms = [np.unique(numbers[a:b]) for a, b in zip(found.bounds[:-1], found.bounds[1:])]
    ids = spark.createDataFrame([(n, i) for n, (i, _) in enumerate(queries)], f"query long, item_id {id_type}")
    if not len(known):
        return ids.where("false").selectExpr("item_id", "1 AS rank", "0L AS doc_id", "0L AS score")
    counted = stored(docs.mapInArrow(_count_terms(known), _COUNTED).where("n_terms > 0"), "term-counts")
    n_docs, n_all = counted.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = np.zeros(len(known), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
    pairs, parts = term_pairs(terms, weights)
    index = stored(
        counted.where("size(terms) > 0").mapInArrow(_index_blocks(weights, pairs, n_docs, n_all), _BLOCKS), "term-index")
    best = index.mapInArrow(_search_blocks(pairs, parts, k), "query long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).join(ids, "query").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Rows (item_id, rank, doc_id, score): the k best documents for every row (item_id, text) of `queries`.

    Terms are runs of digits, letters and characters beyond ASCII; A-Z equal a-z. A
    rare term weighs more than a common one, its repeats add less and less, and a
    long document needs more of them. Only scores above 0 count, so a query has fewer
    rows if fewer documents share its terms; equal scores are ranked by doc_id. Texts
    that are NULL or without terms neither count nor match, and documents without an
    id take no part. Repeated rows are ranked one by one; other columns are not used.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    id_type = queries.schema["item_id"].dataType.simpleString()
    results, group, size = [], [], 0
    for row in queries.select("item_id", "text").toLocalIterator():
        group.append(tuple(row))
        size += len(row["text"] or "")
        if size >= GROUP_CHARACTERS:
            results.append(_search_group(docs, group, id_type, k))
            group, size = [], 0
    if group or not results:
        results.append(_search_group(docs, group, id_type, k))
    whole = results[0]
    for further in results[1:]:
        whole = whole.union(further)
    return whole
