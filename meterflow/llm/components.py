"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.session import scratch_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach: ``node`` and ``component``.

    ``edges`` has ``a`` and ``b``, longs.  Rounds of hanging each node's larger
    neighbours, then its smaller ones, under its smallest neighbour turn every
    component into a star; a long chain halves in each.  Every round is written
    to the shared folder, so a lost executor costs no more than that round.
    Nodes without an edge to another node don't appear.
    """
    spark = edges.sparkSession
    folder = scratch_dir(spark, "components")
    now = _save(edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                             F.least("a", "b").alias("b")).distinct(),
                f"{folder}/0")
    seen, turn = None, 0
    while (state := now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
           .first()) != seen:
        seen, turn = state, turn + 1
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        now = _save(_hang(_hang(both, larger=True), larger=False), f"{folder}/{turn}")
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _hang(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang neighbours of ``a`` under the smallest node among them and ``a``."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    joined = edges.join(least, "a")
    if larger:
        hung = joined.where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
    else:  # all edges point from larger to smaller here
        hung = joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        hung = hung.unionByName(least.select("a", F.col("m").alias("b")))
    return hung.distinct()


def _save(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
