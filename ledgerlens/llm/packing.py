"""Documents packed into training sequences of equal length with little padding.

Documents become pieces of at most one sequence. Only the histogram of piece lengths
decides how they are packed: patterns of two to four lengths that fill a sequence exactly
are weighted by non-negative least squares so that together they use up the histogram.
The weights are rounded down, and the pieces that remain are packed best fit first. Each
piece then finds its place from its length and its rank among pieces of that length.
"""

from __future__ import annotations

import base64
import os
import zlib
from functools import cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from ledgerlens.llm.storage import stored

#: How byte-level BPE cuts a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same vocabulary for either encoder.
RANKS, TOKENIZER = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
END_OF_TEXT = "<|endoftext|>"

#: Lengths that patterns of three and four pieces are built around.
THIRD_LENGTHS = 48
FOURTH_LENGTHS = 12
STEPS = 400


@cache
def _encoding(folder: str) -> tiktoken.Encoding:
    with open(os.path.join(folder, RANKS), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        "byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


@cache
def _tokenizer(folder: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(folder, TOKENIZER))


def token_ids(text: str, folder: str) -> np.ndarray:
    """The ids of a text and a closing 0."""
    try:
        ids = _encoding(folder).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        # The faster encoder gives up on very long runs of white space.
        ids = _tokenizer(folder).encode(text, add_special_tokens=False).ids
    return np.append(ids, 0).astype("<u4")


def _cut(batches, folder: str, size: int):
    """The pieces of each document; only the first of several may be shorter than a sequence."""
    block = TaskContext.get().partitionId()
    seen = np.zeros(size + 1, np.int64)
    for batch in batches:
        rows, columns = [], ([], [], [], [], [])
        for row, text in enumerate(batch.column(1)):
            ids = token_ids(text.as_py() or "", folder)
            starts = [0, *range(len(ids) % size or size, len(ids), size)]
            for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                rows.append(row)
                for column, value in zip(
                    columns, (piece, start, end - start, zlib.crc32(ids[start:end]), seen[end - start])):
                    column.append(value)
                seen[end - start] += 1
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(c, pa.int64()) for c in columns),
             pa.array(np.full(len(rows), block), pa.int64())],
            ["doc_id", "piece", "start", "length", "ids_crc32", "nth", "block"])


def exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """Rows of four lengths, zeros last, that are in use and add up to a whole sequence."""
    size = len(histogram) - 1
    used = np.flatnonzero(histogram[:size])
    if not len(used):
        return np.zeros((0, 4), np.int64)
    by_mass = np.repeat(used, np.minimum(histogram[used] * 4096 // histogram[used].sum() + 1, 4096))
    some = [np.unique(np.quantile(by_mass, np.linspace(0, 1, n), method="nearest")) for n in (THIRD_LENGTHS, FOURTH_LENGTHS)]
    rows = [np.stack([used, size - used, 0 * used, 0 * used], 1)]
    a, b = (x.ravel() for x in np.meshgrid(used, some[0]))
    rows.append(np.stack([a, b, size - a - b, 0 * a], 1))
    a, b, c = (x.ravel() for x in np.meshgrid(used, some[1], some[1]))
    rows.append(np.stack([a, b, c, size - a - b - c], 1))
    for k, part in enumerate(rows):
        last = part[:, k + 1]
        rows[k] = part[(last > 0) & (histogram[np.maximum(last, 0)] > 0)]
    return np.unique(-np.sort(-np.concatenate(rows), 1), axis=0)


def pattern_weights(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative least squares: how often to repeat each pattern to come nearest to the histogram.

    Accelerated projected gradient. The step is safe, as no pattern shares pieces with more
    than the busiest length does.
    """
    size = len(histogram)
    goal = histogram.astype(float)
    goal[0] = 0
    def used(x: np.ndarray) -> np.ndarray:
        counts = np.bincount(patterns.ravel(), np.repeat(x, patterns.shape[1]), size)
        counts[0] = 0
        return counts
    step = 1 / (4 * max(used(np.ones(len(patterns))).max(), 1))
    weights = ahead = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(STEPS if len(patterns) else 0):
        gap = used(ahead) - goal
        moved = np.maximum(ahead - step * gap[patterns].sum(1), 0)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = moved + (momentum - 1) / following * (moved - weights)
        weights, momentum = moved, following
    return weights


def plan_sequences(histogram: np.ndarray) -> list[tuple[int, list[int]]]:
    """(repeats, lengths) that use up the histogram of piece lengths (index: length)."""
    left = histogram.copy()
    size = len(left) - 1
    plan = [(int(left[size]), [size])] if left[size] else []
    left[size] = 0
    patterns = exact_patterns(left)
    weights = pattern_weights(patterns, left)
    for k in np.argsort(-weights, kind="stable"):
        if weights[k] < 1:
            break
        lengths, each = np.unique(patterns[k][patterns[k] > 0], return_counts=True)
        repeats = int(min(weights[k], (left[lengths] // each).min()))
        if repeats:
            left[lengths] -= repeats * each
            plan.append((repeats, patterns[k][patterns[k] > 0].tolist()))
    while left.any():
        lengths, room, rest = [], size, left.copy()
        while room and (fits := np.flatnonzero(rest[: room + 1])).size:
            lengths.append(int(fits[-1]))
            rest[fits[-1]] -= 1
            room -= int(fits[-1])
        kinds, each = np.unique(lengths, return_counts=True)
        repeats = int((left[kinds] // each).min())
        left[kinds] -= repeats * each
        plan.append((repeats, lengths))
    return plan


def pack_documents(docs: DataFrame, tokenizer_folder: str, size: int = 2048) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.

    A document is the ids of its text and a closing 0; a NULL or empty text is the 0 alone. Only
    documents longer than `size` are cut. Repeated rows are packed as often as they occur, and a NULL
    doc_id stays NULL. Other columns are ignored. `tokenizer_folder` holds the rank file on every machine.
    """
    pieces = stored(
        docs.select("doc_id", "text").mapInArrow(
            partial(_cut, folder=tokenizer_folder, size=size),
            "doc_id long, piece long, start long, length long, ids_crc32 long, nth long, block long"), "pieces")
    counts = pieces.groupBy("block", "length").agg(F.count("*").alias("n"))
    lengths = counts.groupBy("length").agg(F.sum("n").alias("n")).toPandas()
    histogram = np.zeros(size + 1, np.int64)
    histogram[lengths["length"]] = lengths["n"]

    # Each part of a pattern takes as many pieces of its length, by rank, as the pattern repeats.
    taken, sequence, runs = np.zeros(size + 1, np.int64), 0, []
    for repeats, parts in plan_sequences(histogram):
        for part, offset in zip(parts, np.cumsum([0, *parts])):
            runs.append((part, taken[part], sequence, offset))
            taken[part] += repeats
        sequence += repeats
    table = np.array(sorted(runs), np.int64).reshape(-1, 4)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        runs = shared.value
        length, rank = np.asarray(length), np.asarray(rank)
        at = np.searchsorted((runs[:, 0] << 48) + runs[:, 1], (length << 48) + rank, "right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(runs[at, 2] + rank - runs[at, 1]), pa.array(runs[at, 3])], ["sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    ranked = pieces.join(
        counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n"), ["block", "length"])
    placed = ranked.withColumn(
        "place", F.arrow_udf(place, "sequence_id long, offset long").asNondeterministic()(
            "length", F.col("before") + F.col("nth")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.*")
