"""Connected components of a large graph, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveytab.llm.storage import stored


def _contract(edges: DataFrame, large: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of every vertex to its least neighbour."""
    if large:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    joined = edges.join(least, "a")
    if large:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``vertex, root`` for each vertex of ``edges`` (``a, b``); the root is its least reachable vertex.

    The roots themselves are left out, as are links of a vertex to itself.  Sums and minima are
    taken on the map side first, so a vertex with very many links does not fill one task.
    """
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    now = stored(edges.where("a <> b").select(high, low).distinct(), "links")
    count = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    seen = now.select(count).first()[0]
    while True:
        now = stored(_contract(_contract(now, large=True), large=False), "links")
        state = now.select(count).first()[0]
        if state == seen:
            return now.select(F.col("a").alias("vertex"), F.col("b").alias("root"))
        seen = state
