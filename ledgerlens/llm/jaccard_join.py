"""Documents that share most of their word n-grams, joined exactly and grouped.

The join treats small and large shingle sets differently. A small set lists all
its subsets that a partner could share with it; equal subsets are links, without
any further comparison. A large set enters the inverted lists of its rarest
shingles; sets that meet there are compared in full. The boundary between the
two is where the estimated work is least.

Equal sets are one class from the start, and only classes are compared. Each class is first
compared with the least altered ones it meets, those with the fewest rare shingles: the versions
of a text are more like its original than like each other. So a large group of near copies is
joined by a few comparisons for each member. Remaining pairs are compared only where a list
still holds classes that are not connected yet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import comb, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.storage import stored
from ledgerlens.llm.words import find_words, mix, shingles, text_slices

SKETCH_WORDS = 16
FREQUENT_ROWS = 64
FREQUENT_LIMIT = 1 << 20
FILTER_BITS = 1 << 26
#: Frequent shingles are known by their upper 40 bits.
SHORTER = np.uint64(24)
HOT_PARTS = 64
#: Sets that each set is first compared with.
PARTNERS = 3
SUBSET_SIZES = 24


def least_shared(size, percent: int):
    """How many shingles a set of `size` shares with any set that is similar enough."""
    return -(-size * percent // 100)


def set_id(members: np.ndarray) -> np.uint64:
    return mix(mix(members).sum(keepdims=True) + np.uint64(len(members)))[0]


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingles of each text."""
    for first, part in text_slices(texts):
        words = find_words(part, lower=True)
        for row in range(len(part)):
            hashes = words.hashes[words.bounds[row] : words.bounds[row + 1]]
            yield first + row, np.unique(shingles(hashes, width))


def _sketch(members: np.ndarray) -> np.ndarray:
    """Parity of the members that fall on each of 1024 bits."""
    counts = np.bincount((members >> np.uint64(40)) & np.uint64(1023), minlength=1024)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _as_long(values) -> pa.Array:
    return pa.array(np.asarray(values, np.uint64).view(np.int64))


def _describe(batches, width: int):
    for batch in batches:
        ids, sizes, sketches = [], [], []
        for _, members in shingle_sets(batch.column(1), width):
            ids.append(set_id(members) if len(members) else 0)
            sizes.append(len(members))
            sketches.append(_sketch(members))
        flat = pa.array(np.concatenate(sketches)) if sketches else pa.array([], pa.int64())
        offsets = pa.array(np.arange(len(ids) + 1, dtype=np.int32) * SKETCH_WORDS)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), _as_long(ids), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(offsets, flat)],
            ["doc_id", "set_id", "size", "sketch"])


def _low_shingles(batches, width: int, percent: int):
    """The shingles of each different set that its inverted lists are likely to use."""
    done = set()
    for batch in batches:
        found = [np.zeros(0, np.uint64)]
        for _, members in shingle_sets(batch.column(1), width):
            if not len(members) or (own := set_id(members)) in done:
                continue
            done.add(own)
            prefix = len(members) - least_shared(len(members), percent) + 1
            found.append(members[: prefix + prefix // 2 + 8])
        yield pa.RecordBatch.from_arrays([_as_long(np.concatenate(found) >> SHORTER)], ["shingle"])


def _postings(batches, width: int, percent: int, boundary: int, frequent):
    """Subsets of small sets and the rarest shingles of large ones, each with its set."""
    common, done = frequent.value, set()
    for batch in batches:
        keys, shared, ids, sizes, places, rare, hot = [], [], [], [], [], [], []

        def add(key: np.ndarray, own: np.uint64, size: int, subset: int, place, unusual: int, frequent) -> None:
            for column, value in (
                (keys, key), (shared, subset), (ids, own), (sizes, size), (places, place), (rare, unusual), (hot, frequent)):
                column.append(np.broadcast_to(value, len(key)))

        for _, members in shingle_sets(batch.column(1), width):
            size = len(members)
            if not size or (own := set_id(members)) in done:
                continue
            done.add(own)
            need = least_shared(size, percent)
            if size <= boundary:
                spread = mix(members)
                total = spread.sum(keepdims=True)
                for left_out in range(size - need + 1):
                    subsets = [total - spread[list(gone)].sum() for gone in combinations(range(size), left_out)]
                    add(mix(np.concatenate(subsets) + np.uint64(size - left_out)), own, size, size - left_out, 0, size, False)
            if size > boundary * percent // 100:
                short = members >> SHORTER
                at = np.minimum(np.searchsorted(common, short), max(len(common) - 1, 0))
                is_common = common[at] == short if len(common) else np.zeros(size, bool)
                order = np.argsort(is_common, kind="stable")[: size - need + 1]
                add(members[order], own, size, 0, np.arange(len(order)), size - int(is_common.sum()), is_common[order])
        if keys:
            flags = np.concatenate(hot)
            own = np.concatenate(ids)
            keys = np.concatenate(keys)
            # Each list deals its sets anew, so that all alike sets meet in some list.
            part = np.where(flags, mix(keys ^ own) >> np.uint64(32), 0).astype(np.int64) % HOT_PARTS
            yield pa.RecordBatch.from_arrays(
                [_as_long(keys), _as_long(own)]
                + [pa.array(np.concatenate(x).astype(np.int64)) for x in (shared, sizes, places, rare)] + [pa.array(part), pa.array(flags)],
                ["key", "set_id", "shared", "size", "place", "rare", "part", "hot"])


def _mark(number: str) -> Column:
    """The bit that stands for a number in a filter."""
    return F.xxhash64(number).bitwiseAND(FILTER_BITS - 1)


def _filter_of(numbers: DataFrame) -> np.ndarray:
    """A bit set of fixed size with the marks of the only column of `numbers`."""
    marks = numbers.select(_mark(numbers.columns[0]).alias("mark"))
    words = marks.groupBy(F.shiftright("mark", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(mark & 63 as int))")).alias("bits")).toPandas()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return bits


def _is_marked(bits: np.ndarray, marks: pa.Array) -> np.ndarray:
    marks = np.asarray(marks)
    return (bits[marks >> 6] >> (marks & 63) & 1).astype(bool)


def _wanted_sets(batches, width: int, wanted):
    """The whole sets of the texts that `wanted` may hold."""
    bits = wanted.value
    for batch in batches:
        ids, members_of = [], []
        hit = np.flatnonzero(_is_marked(bits, batch.column(0)))
        for _, members in shingle_sets(batch.column(1).take(pa.array(hit)), width):
            if len(members):
                ids.append(set_id(members))
                members_of.append(members)
        if ids:
            offsets = np.concatenate(([0], np.cumsum([len(x) for x in members_of]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [_as_long(ids), pa.ListArray.from_arrays(pa.array(offsets), _as_long(np.concatenate(members_of)))],
                ["set_id", "members"])


def subset_boundary(sizes: dict[int, int], percent: int) -> int:
    """The largest set size to treat by subsets, where the estimated rows and comparisons are fewest."""
    def subsets(n: int) -> int:
        return sum(comb(n, k) for k in range(n - least_shared(n, percent) + 1))

    def lists(n: int) -> int:
        return 2 * n - least_shared(n, percent) + 1

    def cost(boundary: int) -> int:
        return sum(
            rows * ((subsets(n) if n <= boundary else 0) + (lists(n) if n > boundary * percent // 100 else 0))
            for n, rows in sizes.items())

    return min(range(SUBSET_SIZES + 1), key=cost)


def _may_be_similar(size_a, sketch_a, size_b, sketch_b, percent: int) -> Column:
    """False if the sketches prove two sets too different."""
    # Sets differ in at least as many shingles as their parities differ in bits.
    differ = F.aggregate(
        F.zip_with(sketch_a, sketch_b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    total = F.col(size_a) + F.col(size_b)
    return (total - differ) * 100 >= percent * (total + differ)


def _similar(texts: DataFrame, sets: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids whose sets are similar enough, compared in full."""
    spark = texts.sparkSession
    left = sets.select(F.col("set_id").alias("a"), F.col("size").alias("size_a"), F.col("sketch").alias("sketch_a"))
    right = sets.select(F.col("set_id").alias("b"), F.col("size").alias("size_b"), F.col("sketch").alias("sketch_b"))
    pairs = stored(
        pairs.join(left, "a").join(right, "b").where(_may_be_similar("size_a", "sketch_a", "size_b", "sketch_b", percent))
        .select("a", "b", (F.col("size_a") + F.col("size_b")).alias("total")), "pairs")
    if pairs.isEmpty():
        return pairs.select("a", "b")
    owners = (
        pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        .join(sets.select("set_id", "owner"), "set_id").select("owner"))
    members = texts.select(_mark("doc_id"), "text").mapInArrow(
        partial(_wanted_sets, width=width, wanted=spark.sparkContext.broadcast(_filter_of(owners))),
        "set_id long, members array<long>")
    shared = F.size(F.array_intersect("members_a", "members_b"))
    return (
        pairs.join(members.toDF("a", "members_a"), "a").join(members.toDF("b", "members_b"), "b")
        .where(shared * 100 >= percent * (F.col("total") - shared)).select("a", "b").distinct())


def _ordered(pairs: DataFrame) -> DataFrame:
    """The different pairs (a, b), the greater number first, written to the shared folder."""
    return stored(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "pairs")


def _partners(met: DataFrame) -> DataFrame:
    """Pairs (a, b) of each set and the PARTNERS leaders that it meets in most lists, the least altered if equal."""
    best = Window.partitionBy("a").orderBy(F.desc("lists"), "leader")
    return (
        met.where("set_id <> leader.set_id").groupBy(F.col("set_id").alias("a"), "leader").agg(F.count("*").alias("lists"))
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= PARTNERS).select("a", F.col("leader.set_id").alias("b")))


def near_duplicate_groups(
    docs: DataFrame, percent: int = 85, width: int = 4, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: doc_id, n_shingles, n_links and component_id.

    Two documents are linked when their sets of `width`-word shingles have a Jaccard
    similarity of at least `percent` / 100; A-Z is folded to lower case. n_links counts the
    comparisons that linked the document's class of equal sets to other classes (copies are
    not counted). component_id is the smallest doc_id that links lead to.

    A text of fewer words is one shingle. A NULL text or one without words has no
    shingle and no link; its component is its own doc_id. Repeated rows stay, and
    rows that repeat a doc_id with another text are compared by their own text.
    A NULL doc_id never becomes a component unless no member has an id. Other
    columns are ignored. Different sets share a 64-bit id with a chance of 2^-64.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    rows = stored(
        texts.mapInArrow(
            partial(_describe, width=width), "doc_id long, set_id long, size long, sketch array<long>"), "sets")
    sets = stored(
        rows.where("size > 0").groupBy("set_id").agg(
            F.min("doc_id").alias("owner"), F.max("size").alias("size"), F.any_value("sketch").alias("sketch")), "classes")
    sizes = {r["size"]: r["count"] for r in sets.where(F.col("size") <= 2 * SUBSET_SIZES).groupBy("size").count().collect()}
    boundary = subset_boundary(sizes, percent)

    frequent = (
        texts.mapInArrow(partial(_low_shingles, width=width, percent=percent), "shingle long")
        .groupBy("shingle").count().where(F.col("count") >= FREQUENT_ROWS)
        .orderBy(F.desc("count")).limit(FREQUENT_LIMIT).select("shingle").toPandas())
    common = np.sort(frequent["shingle"].to_numpy(np.int64).view(np.uint64))
    # A list of very many sets is cut into parts; the first of each part meet in the next step.
    postings = texts.mapInArrow(
        partial(_postings, width=width, percent=percent, boundary=boundary,
                frequent=spark.sparkContext.broadcast(common)),
        "key long, set_id long, shared long, size long, place long, rare long, part long, hot boolean")
    in_list = Window.partitionBy("key", "shared", "part").orderBy("size", "set_id")
    # Sets of similar size have the same or the next of these classes.
    size_class = F.floor(F.ln("size") / log(100 / min(percent, 99))).cast("int")
    # Equally altered sets take turns at leading, since some of them are like few others.
    turn = F.xxhash64("key", "set_id")
    of_like_size = Window.partitionBy("key", "shared", "part", "size_class").orderBy("rare", turn)
    lists = stored(
        postings.repartition("key", "shared", "part").distinct()
        .withColumn("before", F.lag("set_id").over(in_list))
        .withColumn("first", F.first("set_id").over(in_list))
        .withColumn("first_size", F.first("size").over(in_list))
        .withColumn("size_class", size_class)
        .withColumn("leader", F.first(F.struct("rare", "set_id")).over(of_like_size))
        .withColumn("followed", F.lead("set_id").over(in_list).isNotNull())
        .where(F.col("before").isNotNull() | F.col("followed") | F.col("hot"))
        .select("key", "shared", "set_id", "size", "place", "size_class", "before", "first", "first_size", "leader", "hot"), "lists")

    subset_links = lists.where(
        (F.col("shared") > 0) & F.col("before").isNotNull()
        & (F.col("shared") * 100 >= percent * (F.col("first_size") + F.col("size") - F.col("shared")))
    ).select(F.col("set_id").alias("a"), F.col("first").alias("b"))
    large = lists.where("shared = 0")
    in_class = Window.partitionBy("key", "size_class").orderBy("leader.rare", turn)
    of_parts = large.where("hot and leader.set_id = set_id").withColumn("leader", F.first("leader").over(in_class))
    tried = _ordered(_partners(large).union(_partners(of_parts)))
    links = stored(subset_links.union(_similar(texts, sets, tried, width, percent)), "links")
    groups = stored(connected_components(links), "groups")

    # Where a list still holds sets of several components, all its pairs across them count.
    placed = large.select("key", "set_id", "size", "place").join(
        groups.withColumnRenamed("node", "set_id"), "set_id", "left"
    ).withColumn("component", F.coalesce("component", "set_id"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    left = stored(placed.join(mixed.select("key"), "key", "left_semi").join(sets.select("set_id", "sketch"), "set_id"), "mixed")
    right = left.select("key", *(F.col(x).alias(f"other_{x}") for x in ("set_id", "size", "place", "component", "sketch")))
    most = F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place"))
    rest = _ordered(
        left.join(right, (left["key"] == right["key"]) & (F.col("set_id") > F.col("other_set_id")))
        .where(
            (F.col("component") != F.col("other_component"))
            & (F.least("size", "other_size") * 100 >= F.greatest("size", "other_size") * percent)
            & (most * (100 + percent) >= (F.col("size") + F.col("other_size")) * percent)
            & _may_be_similar("size", "sketch", "other_size", "other_sketch", percent))
        .select(F.col("set_id").alias("a"), F.col("other_set_id").alias("b"))).join(tried, ["a", "b"], "left_anti")
    links = links.union(stored(_similar(texts, sets, rest, width, percent), "links"))
    groups = stored(connected_components(links), "groups")

    smallest = (
        sets.join(groups, sets["set_id"] == groups["node"]).groupBy("component").agg(F.min("owner").alias("component_id")))
    degree = links.distinct().select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("n_links"))
    classes = (
        sets.select("set_id", "owner").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
        .join(smallest, "component", "left").join(degree.withColumnRenamed("node", "set_id"), "set_id", "left")
        .select("set_id", F.coalesce("component_id", "owner").alias("component_id"), "n_links"))
    return rows.join(classes, (rows["set_id"] == classes["set_id"]) & (rows["size"] > 0), "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """The rows of `docs`, one of each group of near copies and all others.

    Groups are those of near_duplicate_groups over column text. Rows that agree in doc_id and text
    count as one. Different documents without words all stay.
    """
    key = F.xxhash64(F.col("doc_id").cast("string"), F.lit("/"), F.col("text").cast("string"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    groups = stored(near_duplicate_groups(docs.select(key.alias("key"), "text"), percent, width, "key"), "groups")
    dropped = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("key"))
    repeated = groups.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("key"))
    shared = docs.sparkSession.sparkContext.broadcast(_filter_of(dropped.union(repeated)))
    # Most rows surely stay and never move.
    in_question = F.arrow_udf(lambda mark: pa.array(_is_marked(shared.value, mark)), "boolean")(_mark("key"))
    rows = rows.withColumn("in_question", in_question)
    settled = rows.where("in_question").join(dropped, "key", "left_anti").dropDuplicates(["key"])
    return rows.where("not in_question").select("row").union(settled.select("row")).select("row.*")
