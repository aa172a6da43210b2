"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.common import settled
from tillcast.operators.sizing import DEFAULT_MAX_ROWS


def _hang(edges: DataFrame, upward: bool, few: bool) -> DataFrame:
    """Hang each node's neighbours on the smallest of them: the larger neighbours, or else the smaller ones.

    While edges are few, the smallest neighbours are sent to them, so that those of a hub needn't meet in one task.
    """
    pairs = edges.union(edges.select("b", "a")).toDF("a", "b") if upward else edges
    least = pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    least = F.broadcast(least) if few else least
    joined = pairs.join(least, "a")
    if upward:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    return (joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(joined.select("a", "low"))
            .where("a > b").distinct())


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach, for nodes with edges (a, b) of whole numbers: node, root.

    Alternates between hanging larger and smaller neighbours on the smallest
    one until every component is a star. The roots themselves aren't returned.
    """
    edges = settled(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a > b").distinct())
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
        few = now[0] <= DEFAULT_MAX_ROWS
        edges = settled(_hang(_hang(edges, True, few), False, few))
