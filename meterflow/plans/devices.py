"""Device message and settings jobs over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from meterflow.operators.profile import reading_cadence
from meterflow.plans import inputs
from meterflow.session import read_table
from meterflow.sources import messages as M
from meterflow.sources.settings import latest_intervals


def _messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "device_messages")


def channels(spark: SparkSession, base: str) -> DataFrame:
    return M.log_channels(_messages(spark, base))


def recent(spark: SparkSession, base: str) -> DataFrame:
    return M.recent_device_messages(_messages(spark, base))


def digest(spark: SparkSession, base: str) -> DataFrame:
    return M.device_log_digest(_messages(spark, base))


def settings_drift(spark: SparkSession, base: str) -> DataFrame:
    """Meters that log at another interval than their last settings file says."""
    logged = reading_cadence(inputs.intervals(spark, base)).select("meter_id", F.col("cadence_s").alias("logged_s"))
    saved = latest_intervals(read_table(spark, base, "meter_settings"), read_table(spark, base, "settings_updates"))
    return (saved.join(logged, "meter_id").where("logged_s <> 60 * interval_min")
            .select("meter_id", "interval_min", "logged_s", "defaulted"))
