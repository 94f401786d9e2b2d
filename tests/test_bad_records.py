"""Corrupt records are judged or set aside; they never stop a job or change other rows.

All payloads, log lines and export rows here are made up for the tests.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from meterflow.operators import profile
from meterflow.sources import exports, packets

NOW = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)


def _packets(spark, payloads):
    rows = [(NOW, "g1", f"W-S01-{i}", -60, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "received_at timestamp, gateway_id string, meter_id string, "
                                       "rssi int, payload string")


def test_packets_with_huge_numbers_get_a_status(spark):
    head, most = "2024/05/01 10:00:00", 2 ** 63 - 1
    got = packets.packet_status(_packets(spark, [
        f"{head} 2 5 {most} {most} 1", f"{head} 2147483647 5 1 1", f"{head} 2 5 3 4 7"]))
    assert {r.meter_id[-1]: r.status for r in got.collect()} == {
        "0": "bad_checksum", "1": "malformed", "2": "ok"}


def test_a_huge_step_gives_far_times_and_spares_other_meters(spark):
    head = "2024/05/01 10:00:00"
    got = packets.packet_values(_packets(spark, [f"{head} 2 2000000000 3 4 7", f"{head} 2 5 3 4 7"]))
    rows = got.select("meter_id", "pos", F.col("local_ts").cast("string").alias("t"), "pulses").collect()
    assert sorted((r.pos, r.t, r.pulses) for r in rows if r.meter_id[-1] == "1") == [
        (0, f"{head.replace('/', '-')}", 3), (1, "2024-05-01 10:05:00", 4)]
    assert len(rows) == 4


@pytest.mark.parametrize("date, value, reason", [
    ("01/02/2024", "1,5", None), ("1/2/2024", "-3", None), ("001/1/2024", "1", "bad_date"),
    ("01/02/2024", "1f", "bad_value"), ("01/02/2024", "1,5d", "bad_value"),
    ("01/02/2024", "NaN", "bad_value")])
def test_export_dates_and_numbers_must_have_their_shape(spark, date, value, reason):
    rows = spark.createDataFrame([("E-1", "x", 1, date, value)], "meter_id string, export_id string, "
                                 "line_no int, date_text string, value_text string")
    assert exports.parse_export_rows(rows).first().reason == reason


def test_year_bounds_do_not_follow_the_machine_clock(spark, monkeypatch):
    import time

    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        rows = spark.createDataFrame([(t,) for t in (
            "2022-12-31 23:59:59", "2023-01-01 00:00:00", "2023-12-31 23:59:59", "2024-01-01 00:00:00")],
            "t string").select(F.col("t").cast("timestamp_ntz").alias("ts"))
        got = profile.year_slice(rows, 2023).select(F.col("ts").cast("string").alias("t")).collect()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert sorted(r.t for r in got) == ["2023-01-01 00:00:00", "2023-12-31 23:59:59"]
