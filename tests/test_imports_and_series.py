"""Export files, gaps, settings drift, merged histories and daily dynamics on small made-up rows."""

import datetime as dt

import numpy as np
import pytest

from meterflow.operators import radio


def _at(day, hour=0, minute=0):
    return dt.datetime(2024, 3, day, hour, minute)


def test_history_takes_the_card_first(spark):
    card = spark.createDataFrame([("A", _at(1, 1), _at(1, 1), 5)],
                                 "meter_id string, ts timestamp, local_ts timestamp_ntz, pulses long")
    heard = spark.createDataFrame(
        [("A", _at(1, 1), _at(1, 1), 7, _at(2)), ("A", _at(1, 2), _at(1, 2), 4, _at(3)),
         ("A", _at(1, 2), _at(1, 2), 6, _at(2)), ("B", _at(1, 1), _at(1, 1), 1, _at(2))],
        "meter_id string, ts timestamp, local_ts timestamp_ntz, pulses long, first_received timestamp")
    got = {(r.meter_id, r.ts.hour, r.pulses, r.source) for r in radio.complete_interval_history(card, heard).collect()}
    assert got == {("A", 1, 5, "card"), ("A", 2, 6, "radio"), ("B", 1, 1, "radio")}


def _daily(spark, series):
    start = dt.date(2024, 1, 1)
    return spark.createDataFrame([(m, start + dt.timedelta(days=i), float(v)) for m, x in series.items()
                                  for i, v in enumerate(x)], "meter_id string, day date, value double")
