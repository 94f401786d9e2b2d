"""Leaks, unusual days and year comparisons on made-up readings."""

import collections
import datetime as dt
import random

import numpy as np
import pytest
from meterflow.operators import profile

START = dt.datetime(2024, 5, 30)


def _readings(spark, series, step_min=60):
    """Readings every ``step_min``; None is a missing one."""
    rows = [(m, START + dt.timedelta(minutes=step_min * i), float(v))
            for m, own in series.items() for i, v in enumerate(own) if v is not None]
    return spark.createDataFrame(rows[::-1], "meter_id string, ts timestamp_ntz, value double")


def _days(spark, series, start):
    rows = [(m, start + dt.timedelta(days=i), 0.0 if v is None else float(v), 0 if v is None else 24)
            for m, own in series.items() for i, v in enumerate(own)]
    return spark.createDataFrame(rows, "meter_id string, day date, value double, n_obs long")


def test_years_are_compared_on_shared_days(spark):
    a = [10] * 31 + [None] * 333 + [5] * 20 + [None] * 5 + [5] * 6
    days = _days(spark, {"A": a, "B": [0] * 371, "new": [None] * 365 + [7] * 5, "lone": [1] * 366}, dt.date(2023, 1, 2))
    devices = spark.createDataFrame([("A", "S1", "water"), ("B", "S1", "water"), ("new", "S2", "gas")],
                                    "meter_id string, site_id string, utility string")
    rows = profile.compare_consumption_years(days, devices).collect()
    found = {(r.level, r.utility, r.site_id, r.meter_id): (r.meters, r.days, r.value, r.previous, r.ratio)
             for r in rows}
    assert {r.month for r in rows} == {dt.date(2024, 1, 1)} and len(found) == len(rows)
    assert found == {
        ("meter", "water", "S1", "A"): (1, 26, 130, 260, 0.5), ("meter", "water", "S1", "B"): (1, 7, 0, 0, None),
        ("meter", None, None, "lone"): (1, 2, 2, 2, 1), ("site", "water", "S1", None): (2, 33, 130, 260, 0.5),
        ("site", None, None, None): (1, 2, 2, 2, 1), ("utility", "water", None, None): (2, 33, 130, 260, 0.5),
        ("utility", None, None, None): (1, 2, 2, 2, 1)}
