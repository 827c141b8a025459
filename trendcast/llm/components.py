"""Connected components of a large graph, as rounds of small joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendcast.session import ensure_rdd_checkpoint_dir


def star_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Link every node of a graph to the smallest node of its component.

    Returns (``node``, ``root``) for each node that isn't itself a root. Each
    round links the larger neighbours of a node to its smallest one, then does
    the same for the smaller neighbours; the graph shrinks to stars in a number
    of rounds that grows with the logarithm of its size. A round's edges are
    checkpointed, so a lost executor costs no earlier round. Null ends, loops
    and repeated edges are ignored.
    """
    ensure_rdd_checkpoint_dir(edges.sparkSession)
    edges = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") != F.col("root"))).distinct().checkpoint()
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        larger = both.where("root > node").join(least, "node")
        larger = larger.select(F.col("root").alias("node"), F.least("node", "least").alias("root")).distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node")
        edges = smaller.select("node", F.col("least").alias("root")).unionByName(smaller.where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))).distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges
        seen = state
