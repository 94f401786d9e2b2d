"""Broadcast only what has been counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.session import scratch_dir


def if_small(rows: DataFrame, most: int = 1_000_000) -> DataFrame:
    """Write ``rows`` and mark them for broadcast if they are at most ``most``.

    For rows of a few numbers; more of them are joined by a shuffle.
    """
    path = scratch_dir(rows.sparkSession, "side")
    rows.write.parquet(path)
    held = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return F.broadcast(held) if held.count() <= most else held
