"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.runtime import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (two columns of longs) with the smallest node it can reach.

    Returns ``node``, ``component`` for the nodes other than the smallest of
    their component.  Repeated edges, edges in both directions and loops are
    allowed; edges with a null end are ignored.

    Each round first links the larger neighbours of a node to its smallest
    neighbour, then does the same for its smaller neighbours.  The edge count
    never grows, and a path of n nodes is a star after about log n rounds.
    Rounds end when the edges no longer change.
    """
    a, b = edges.columns
    stars = checkpointed(_oriented(edges.select(F.col(a).alias("node"), F.col(b).alias("low"))))
    state = _state(stars)
    while state[0]:
        stars = checkpointed(_small_star(_large_star(stars)))
        last, state = state, _state(stars)
        if last == state:
            break
    return stars.select("node", F.col("low").alias("component"))


def _oriented(edges: DataFrame) -> DataFrame:
    return (edges.where(F.col("node") != F.col("low"))
            .select(F.greatest("node", "low").alias("node"), F.least("node", "low").alias("low"))
            .distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    smallest = both.groupBy(F.col("node").alias("low")).agg(F.min("low").alias("to"))
    return _oriented(edges.join(smallest, "low").select("node", F.least("low", "to").alias("low")))


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("node").agg(F.min("low").alias("to"))
    moved = edges.join(smallest, "node").select(F.col("low").alias("node"), F.col("to").alias("low"))
    return _oriented(moved.unionByName(smallest.withColumnRenamed("to", "low")))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())
