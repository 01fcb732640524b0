"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, work_path: str) -> DataFrame:
    """``node, root`` for every node of ``links`` but the roots, the smallest node of each component.

    ``links`` has two columns of one orderable type, structs included.  Every
    round ties each node's neighbours to the smallest of them, first the larger
    neighbours and then the others, so that a chain of n nodes takes about
    log n rounds and the links never become more.  Rounds are stored under
    ``work_path``, which must be new: a lost executor costs a part of one round.
    """
    spark = links.sparkSession
    rounds = 0

    def stored(pairs: DataFrame) -> DataFrame:
        nonlocal rounds
        path = f"{work_path}/round-{rounds}"
        rounds += 1
        pairs.where("node != root").distinct().write.parquet(path)
        return spark.read.parquet(path)

    def checksum(tree: DataFrame) -> tuple:
        return tuple(tree.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())

    a, b = links.columns
    tree = stored(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")))
    before, now = None, checksum(tree)
    while now != before:
        # Larger neighbours move to the smallest of a node and its neighbours, then so do the node and the others.
        lowest = (tree.select(F.col("root").alias("at"), F.col("root").alias("low"))
                  .unionByName(tree.select(F.col("node").alias("at"), F.col("root").alias("low")))
                  .groupBy("at").agg(F.min("low").alias("low")))
        tree = stored(tree.join(lowest, tree["root"] == lowest["at"]).select("node", F.col("low").alias("root")))
        lowest = tree.groupBy("node").agg(F.min("root").alias("low"))
        moved = tree.join(lowest, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        tree = stored(moved.unionByName(lowest.withColumnRenamed("low", "root")))
        before, now = now, checksum(tree)
    return tree
