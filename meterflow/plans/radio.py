"""Radio jobs over a folder of landed tables: packet validation, delivery,
reconciliation with SD-card logs and link outcomes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import radio as R
from meterflow.plans import inputs
from meterflow.session import read_table, scratch_dir
from meterflow.sources import logs as L
from meterflow.sources import packets as PK

DELIVERY_CUT = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)


def _packets(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "radio_packets")


def statuses(spark: SparkSession, base: str) -> DataFrame:
    """Label every packet and write the rejected ones to a quarantine."""
    packets = _packets(spark, base)
    PK.rejected_packets(packets).write.parquet(scratch_dir(spark, "packet-quarantine"))
    return PK.packet_status(packets)


def values(spark: SparkSession, base: str) -> DataFrame:
    return PK.packet_values(_packets(spark, base))


def delivered(spark: SparkSession, base: str) -> DataFrame:
    """Batch delivery into a fresh delivered table; returns the table."""
    path = scratch_dir(spark, "delivered")
    PK.append_delivered(_packets(spark, base), path, scratch_dir(spark, "packet-quarantine"))
    return PK.with_conflicts(spark.read.parquet(path))


def undelivered(spark: SparkSession, base: str, cut: dt.datetime = DELIVERY_CUT) -> DataFrame:
    return PK.undelivered_readings(_packets(spark, base), cut)


def link_quality(spark: SparkSession, base: str) -> DataFrame:
    return PK.link_quality_by_meter(_packets(spark, base))


def reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return PK.packet_sd_reconciliation(PK.load_packets(_packets(spark, base)),
                                       inputs.intervals(spark, base))


def outcomes(spark: SparkSession, base: str) -> DataFrame:
    return R.send_outcomes(read_table(spark, base, "radio_log"))


def delivery_report(spark: SparkSession, base: str) -> DataFrame:
    return R.link_delivery_report(outcomes(spark, base))


def interval_history(spark: SparkSession, base: str) -> DataFrame:
    """Write one history from SD cards and radio, and what either channel rejects."""
    folder = scratch_dir(spark, "interval-history")
    logs = read_table(spark, base, "interval_logs")
    L.write_interval_logs(logs, f"{folder}/card", f"{folder}/bad-lines")
    PK.append_delivered(_packets(spark, base), f"{folder}/radio", f"{folder}/rejected-packets")
    R.complete_interval_history(spark.read.parquet(f"{folder}/card"), spark.read.parquet(f"{folder}/radio")
                                ).write.parquet(f"{folder}/history")
    return spark.read.parquet(f"{folder}/history")
