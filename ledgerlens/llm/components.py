"""Connected components of an edge table, found with joins and grouped minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of `edges` (a, b); component is its smallest node.

    Each turn links every node's neighbours to the smallest of them, first on the
    larger side and then on the smaller, until only stars around the smallest
    nodes are left. A path of n nodes takes about log n turns. Nodes are numbers;
    rows with a NULL end are left out, and no edges give no rows.
    """
    pairs = stored(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a > b").distinct(), "edges")
    before = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        larger = (
            both.join(lowest, "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        )
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a")
        pairs = stored(
            smaller.select(F.explode(F.array(
                F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))
            )).alias("pair")).select("pair.*").where("a > b").distinct(), "edges")
        # The sums tell two turns apart as the smaller ends only ever go down.
        state = pairs.agg(F.count("*"), F.sum(F.col("b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = pairs.select(F.col("b").alias("node")).distinct()
    return pairs.toDF("node", "component").union(roots.select("node", F.col("node").alias("component")))
