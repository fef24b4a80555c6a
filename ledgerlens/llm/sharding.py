"""Shards cut from a Hilbert curve through several metadata columns.

Each column is divided at its quantiles, so a document is a point on a grid. Documents are
sorted by where the Hilbert curve passes their point, and shards are runs of equal row
counts. Near points stay near on the curve, so a shard covers a small range of every
column, and a reader that filters on any of them can skip most files.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

from ledgerlens.llm.storage import partitions_for, stored

BITS = 6


def curve_steps(dimensions: int) -> tuple[list[int], list[int]]:
    """For each state of the curve and each corner of a cell: the corner's place and the next state.

    A state is where the curve enters the cell and along which axis it leaves. The place of a
    corner is its rank in the reflected binary code after turning the cell into standard position.
    """
    corners = 1 << dimensions

    def turn(value: int, by: int) -> int:
        by %= dimensions
        return (value >> by | value << (dimensions - by)) & (corners - 1)

    def gray(rank: int) -> int:
        return rank ^ rank >> 1

    ranks = {gray(rank): rank for rank in range(corners)}
    places, states = [], []
    for state in range(corners * dimensions):
        entry, axis = divmod(state, dimensions)
        for corner in range(corners):
            rank = ranks[turn(corner ^ entry, axis + 1)]
            first = gray((rank - 1) // 2 * 2) if rank else 0
            low = rank + rank % 2 - 1
            along = (low & ~(low + 1)).bit_length() if rank else 0
            new_entry = entry ^ turn(first, -(axis + 1))
            places.append(rank)
            states.append(new_entry * dimensions + (axis + along % dimensions + 1) % dimensions)
    return places, states


def curve_index(cells: list[Column], bits: int = BITS) -> Column:
    """The position on the Hilbert curve of a grid cell, given as one number below 2^bits per axis."""
    dimensions = len(cells)
    places, states = (F.array(*map(F.lit, table)) for table in curve_steps(dimensions))
    levels = F.array(*(
        sum((F.shiftright(cell, level).bitwiseAND(1) * (1 << k) for k, cell in enumerate(cells)), F.lit(0))
        for level in reversed(range(bits))))
    # The curve's position so far and its state share one number; the state takes the low 16 bits.
    def step(walk: Column, corner: Column) -> Column:
        at = (walk.bitwiseAND(0xFFFF) * (1 << dimensions) + corner).cast("int")
        return F.shiftleft(F.shiftleft(F.shiftright(walk, 16), dimensions).bitwiseOR(F.get(places, at).cast("long")), 16).bitwiseOR(
            F.get(states, at).cast("long"))
    return F.shiftright(F.aggregate(levels, F.lit(0).cast("long"), step), 16)


def as_number(df: DataFrame, name: str) -> Column:
    """A column as a number that keeps its order; of a string, its first seven bytes count."""
    if isinstance(df.schema[name].dataType, StringType):
        head = F.rpad(F.hex(F.substring(F.encode(F.col(name), "utf-8"), 1, 7)), 14, "0")
        return F.conv(head, 16, 10).cast("double")
    return F.col(name).cast("double")


def _reaches(value: Column, limit: Column) -> Column:
    return F.when(limit <= value, 1)


def hilbert_shards(docs: DataFrame, columns: list[str], shards: int = 16) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, curve, shard and slot.

    size is the bytes of the text and 1 more. Shards differ by one document at most, and slot
    counts from 0 in each. A NULL text has size 1 and the checksum of an empty one. NULL and NaN in a
    column come first on its axis. Documents at one point of the curve lie together by text, so copies
    are neighbours; repeated rows keep a slot each.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "utf-8")).alias("text_crc32"),
        *(F.nanvl(as_number(docs, name), F.lit(None).cast("double")).alias(f"axis{k}") for k, name in enumerate(columns))), "points")
    axes = [f"axis{k}" for k in range(len(columns))]
    shares = [k / (1 << BITS) for k in range(1, 1 << BITS)]
    cuts = rows.agg(*(F.percentile_approx(axis, shares, 1000) for axis in axes)).first()
    cells = []
    for axis, limits in zip(axes, cuts):
        limits = F.array(*(F.lit(x) for x in sorted(set(limits or [])))).cast("array<double>")
        below = F.transform(limits, partial(_reaches, F.col(axis)))
        cells.append(F.when(F.col(axis).isNull(), 0).otherwise(F.size(F.array_compact(below))))
    order = ["curve", "text_crc32", "doc_id", "row"]
    # Written once sorted; a row's number is then its partition's offset and its place there.
    ordered = stored(
        rows.withColumn("curve", curve_index(cells)).withColumn("row", F.monotonically_increasing_id()).drop(*axes)
        .repartitionByRange(partitions_for(rows), *order).sortWithinPartitions(*order)
        .withColumn("at", F.monotonically_increasing_id()).drop("row"), "curve")
    run = F.shiftright("at", 33)
    runs = ordered.groupBy(run.alias("run")).agg(F.count("*").alias("n"))
    before = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select("run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    total = max(ordered.count(), 1)
    rank = F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1)
    shard = F.floor(F.col("rank") * shards / F.lit(total).cast("decimal(20,0)")).cast("int")
    first = F.ceil(F.col("shard").cast("decimal(20,0)") * total / shards)
    return (
        ordered.withColumn("run", run).join(offsets, "run").withColumn("rank", rank).withColumn("shard", shard)
        .select("doc_id", "size", "text_crc32", "curve", "shard", (F.col("rank") - first).cast("long").alias("slot")))
