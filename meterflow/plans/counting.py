"""Counting jobs over a folder of landed tables: pulses to intervals, device
logs to interval rows, running totals and the stored state between runs.

Jobs that produce a table write it under the session's checkpoint folder and
return it read back, so later steps start from the written table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from meterflow.operators import pulses as P
from meterflow.plans import inputs
from meterflow.session import read_table, scratch_dir
from meterflow.sources import logs as L

RESUME_CUT = dt.datetime(2024, 10, 15, tzinfo=dt.timezone.utc)


def _written(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    path = scratch_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def debounced(spark: SparkSession, base: str) -> DataFrame:
    return P.debounced_pulses(read_table(spark, base, "pulse_edges"))


def detected(spark: SparkSession, base: str) -> DataFrame:
    return P.detected_pulses(read_table(spark, base, "pin_samples"))


def logger_intervals(spark: SparkSession, base: str) -> DataFrame:
    out = P.edge_pulses_to_intervals(read_table(spark, base, "pulse_edges"))
    return _written(spark, out, "logger-intervals")


def node_intervals(spark: SparkSession, base: str) -> DataFrame:
    out = P.level_samples_to_intervals(read_table(spark, base, "pin_samples"),
                                       inputs.devices(spark, base))
    return _written(spark, out, "node-intervals")


def interval_rows(spark: SparkSession, base: str) -> DataFrame:
    """Parse the SD logs, write the intervals table and the quarantine."""
    logs = read_table(spark, base, "interval_logs")
    out, bad = scratch_dir(spark, "interval-rows"), scratch_dir(spark, "interval-quarantine")
    L.write_interval_logs(logs, out, bad)
    return spark.read.parquet(out)


def exported_logs(spark: SparkSession, base: str) -> DataFrame:
    """Render the parsed rows as log files, appended by meter and month."""
    lines = L.log_lines(interval_rows(spark, base))
    L.append_log_files(lines, scratch_dir(spark, "exported-logs"))
    return lines


def totals(spark: SparkSession, base: str) -> DataFrame:
    return P.running_totals(inputs.intervals(spark, base))


def meter_state(spark: SparkSession, base: str) -> DataFrame:
    return P.latest_meter_state(inputs.intervals(spark, base))


def resumed_totals(spark: SparkSession, base: str, cut: dt.datetime = RESUME_CUT) -> DataFrame:
    """Split the rows at ``cut``: store the state of the earlier rows, read it
    back, continue the totals over the later rows and store the next state."""
    rows = inputs.intervals(spark, base)
    state_path = scratch_dir(spark, "meter-state")
    P.latest_meter_state(rows.where(F.col("ts") < F.lit(cut))).write.parquet(state_path)
    state = spark.read.parquet(state_path)
    new_rows = rows.where(F.col("ts") >= F.lit(cut))
    resumed = _written(spark, P.resume_running_totals(new_rows, state), "resumed-totals")
    P.next_state(state, resumed, new_rows).write.parquet(scratch_dir(spark, "meter-state"))
    return resumed


def packets_of_intervals(spark: SparkSession, base: str) -> DataFrame:
    return P.packed_intervals(inputs.intervals(spark, base))
