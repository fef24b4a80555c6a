"""Exact nearest vectors by inner product, with sorted lists and an early stop.

Vectors are dealt into blocks. A block sorts its vectors by every dimension. A query
reads all these lists from its best end at once and scores the vectors it meets. No vector
that it has not met can score more than the values it has come to add up to, so it stops
when its k-th best score is above that bound.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.llm.storage import stored

BLOCK_ROWS = 32_768
QUERY_ROWS = 4_096
FIRST_DEPTH = 16
LARGEST = 2.0**28


def threshold_search(
    vectors: np.ndarray, ids: np.ndarray, rows: np.ndarray, queries: np.ndarray, query_rows: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of queries and vectors and their scores: the k best for each query, ties to
    smaller ids. A query's own row is not among them."""
    order = np.argsort(vectors, axis=0, kind="stable")
    values = np.take_along_axis(vectors, order, 0)
    n, dimensions = vectors.shape
    found = []
    for q, (query, own) in enumerate(zip(queries, query_rows)):
        scores, met = np.zeros(n, np.int64), np.zeros(n, bool)
        rising = query > 0
        used = np.flatnonzero(query)
        depth, done = 0, min(FIRST_DEPTH, n)
        while True:
            step = np.arange(depth, done)
            new = np.zeros(n, bool)
            for d in used:
                new[order[n - 1 - step if rising[d] else step, d]] = True
            if not len(used):
                new[:] = True
                done = n
            fresh = np.flatnonzero(new & ~met)
            scores[fresh] = vectors[fresh] @ query
            met[fresh] = True
            candidates = np.flatnonzero(met & (rows != own))
            if done == n:
                break
            if len(candidates) >= k:
                next_values = np.where(rising, values[n - 1 - done], values[done])
                if np.partition(scores[candidates], -k)[-k] > next_values @ query:
                    break
            depth, done = done, min(4 * done, n)
        if len(candidates) > k:
            candidates = candidates[scores[candidates] >= np.partition(scores[candidates], -k)[-k]]
        best = candidates[np.lexsort((ids[candidates], -scores[candidates]))[:k]]
        found.append((np.full(len(best), q), best, scores[best]))
    return tuple(np.concatenate(x) if found else np.zeros(0, np.int64) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table.column("vector").combine_chunks().flatten()
    return np.asarray(flat).reshape(len(table), -1)


def _search_block(candidates: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    names = ["query_row", "query_id", "vec_id", "score"]
    if not len(candidates) or not len(queries):
        return pa.table({name: pa.array([], pa.int64()) for name in names})
    q, best, scores = threshold_search(
        _matrix(candidates), candidates.column("sort_id").to_numpy(), candidates.column("row").to_numpy(),
        _matrix(queries), queries.column("row").to_numpy(), k)
    return pa.table([
        queries.column("row").take(q), queries.column("vec_id").take(q),
        candidates.column("vec_id").take(best), pa.array(scores)], names)


def nearest_vectors(embeddings: DataFrame, is_query, k: int = 10, scale: int = 1024) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): the k best inner products of each query row.

    Components are first turned into floor(scale * x). `is_query` is a condition on vec_id. Every
    row but the query's own is searched, repeated ids included; ties go to the smaller vec_id and
    a NULL id comes last. Vectors that are NULL, empty or hold NULL, non-finite or very large
    components (2^28 and more after scaling) take no part. Vectors of different length are never compared.
    """
    x = F.col("embedding").cast("array<double>")
    vectors = stored(
        embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("x"))
        .where((F.size("x") > 0) & F.forall("x", lambda v: F.coalesce(F.abs(v * scale) < LARGEST, F.lit(False))))
        .select(
            "vec_id", F.coalesce("vec_id", F.lit(2**63 - 1)).alias("sort_id"), F.monotonically_increasing_id().alias("row"),
            F.size("x").alias("dimensions"), F.transform("x", lambda v: F.floor(v * scale).cast("long")).alias("vector"),
            F.coalesce(is_query, F.lit(False)).alias("is_query")), "vectors")
    rows, asked = vectors.agg(F.count("*"), F.count_if("is_query")).first()
    blocks = max(-(-rows // BLOCK_ROWS), min(-(-rows // 1024), 16), 1)
    parts = max(-(-asked // QUERY_ROWS), 1)
    every = partial(F.sequence, F.lit(0))
    candidates = vectors.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int")).withColumn(
        "part", F.explode(every(F.lit(parts - 1))))
    queries = vectors.where("is_query").withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int")).withColumn(
        "block", F.explode(every(F.lit(blocks - 1))))
    keys = ["dimensions", "block", "part"]
    found = candidates.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(
        lambda left, right: _search_block(left, right, k), "query_row long, query_id long, vec_id long, score long")
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
