"""Every profile and feature table of a small landed folder against plain Python.

The exports, settings and weather are made up for the tests.
"""

import collections
import datetime as dt
import json
import math
import random

import numpy as np
import pytest

from meterflow.operators import features as fx
from meterflow.plans import counting, profiling

A, B, C, D = "W-S01-0000001", "W-S01-0000002", "G-S02-0000003", "E-S03-0000004"
SITES = {A: ("S01", "water"), B: ("S01", "water"), C: ("S02", "gas")}


def _rows():
    """Accepted rows: meter, file, line, time, value.  A is daily, B six-hourly, C constant, D has one reading."""
    draw = random.Random(6)
    rows = []
    for meter, start, step, n in ((A, dt.datetime(2022, 12, 20), 24, 200), (B, dt.datetime(2023, 3, 1), 6, 300)):
        for i in range(n):
            if draw.random() < 0.93:
                at = start + dt.timedelta(hours=step * i)
                rows.append((meter, f"{meter}-1", i, at, draw.choice([0.0, 1.25, 2.5, round(draw.uniform(-1, 30), 2)])))
                if draw.random() < 0.2:  # exported again, at times with another value
                    rows.append((meter, f"{meter}-2", i, at, rows[-1][4] + draw.choice([0, 1])))
    rows += [(C, f"{C}-1", i, dt.datetime(2023, 5, 1 + i), 4.0) for i in range(10)]
    return rows + [(D, f"{D}-1", 0, dt.datetime(2023, 5, 3), 7.0)]


ROWS = _rows()


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("landed")
    text = lambda at, meter: f"{at:%d/%m/%Y}" if meter != B else f"{at:%d/%m/%Y %H:%M:%S}"
    exports = [(m, f, i, text(at, m), f" {v}".replace(".", ",")) for m, f, i, at, v in ROWS]
    exports += [(A, f"{A}-1", 999, "31/02/2023", "1"), (A, f"{A}-1", 998, "01/02/2023", "n/d")]
    spark.createDataFrame(exports, "meter_id string, export_id string, line_no int, date_text string, value_text string"
                          ).repartition(3).write.parquet(f"{folder}/consumption_exports.parquet")
    settings = [(f"config/{s}/{m}/settings.json", json.dumps({"utility": u, "intervaloTempo": 7}), dt.datetime(2024, 1, 1))
                for m, (s, u) in SITES.items()]
    spark.createDataFrame(settings, "path string, body string, saved_at timestamp").write.parquet(
        f"{folder}/meter_settings.parquet")
    days = [dt.date(2023, 1, 1) + dt.timedelta(days=i) for i in range(120)]
    daily = {"time": [str(d) for d in days], "temperature_2m_max": [_warm(d) for d in days],
             "temperature_2m_min": [5.0] * 120, "precipitation_sum": [None if d.day == 3 else d.day / 10 for d in days]}
    spark.createDataFrame([("S01", dt.datetime(2024, 1, 1), json.dumps({"daily": daily}))],
                          "site_id string, fetched_at timestamp, payload string").write.parquet(
        f"{folder}/weather_responses.parquet")
    return str(folder)


def _warm(day):
    return 15 + 10 * math.sin(day.toordinal() / 20)


@pytest.fixture(scope="module")
def readings():
    """The value kept for each meter and time: that of the latest file."""
    best = {}
    for meter, file, line, at, value in sorted(ROWS, key=lambda r: r[1:3]):
        best[meter, at] = value
    return best


@pytest.fixture(scope="module")
def daily(readings):
    found = collections.defaultdict(lambda: collections.defaultdict(list))
    for (meter, at), value in readings.items():
        found[meter][at.date()].append(value)
    out = {}
    for meter, days in found.items():
        day = min(days)
        while day <= max(days):
            out[meter, day] = (sum(days.get(day, [])), len(days.get(day, [])))
            day += dt.timedelta(days=1)
    return out


@pytest.fixture(scope="module")
def weekly(daily):
    out = collections.defaultdict(float)
    for (meter, day), (value, _) in daily.items():
        out[meter, day + dt.timedelta(days=6 - day.weekday())] += value
    return out


def _grouped(items):
    out = collections.defaultdict(list)
    for key, value in items:
        out[key].append(value)
    return out


def _near(values):
    return pytest.approx(values, rel=1e-9, abs=1e-9)


def test_points_and_conflicts(spark, base, readings):
    copies = _grouped(((m, at), (v, f)) for m, f, _, at, v in ROWS)
    points = {(r.meter_id, r.ts): (r.value, r.n_rows) for r in profiling.plotted_points(spark, base).collect()}
    assert points == {k: (_near(np.mean([v for v, _ in own])), len(own)) for k, own in copies.items()}
    found = {(r.meter_id, r.ts): tuple(r)[2:] for r in profiling.duplicate_conflicts(spark, base).collect()}
    assert found == {k: (len(own), len({v for v, _ in own}), len({f for _, f in own}), min(own)[0], max(own)[0],
                         readings[k]) for k, own in copies.items() if len(own) > 1}


def test_weekly_profile_and_pivot(spark, base, readings, weekly):
    want = _grouped(((m, end.isocalendar()[1]), v) for (m, end), v in weekly.items())
    found = {(r.meter_id, r.week): tuple(r)[2:] for r in profiling.weekly_profile(spark, base).collect()}
    assert found == {k: _near((len(v), np.mean(v), min(v), *np.quantile(v, [0.25, 0.5, 0.75]), max(v)))
                     for k, v in want.items()}
    cells = _grouped(((m, at.isoweekday(), at.isocalendar()[1]), v) for (m, at), v in readings.items())
    rows = profiling.weekday_week_grid(spark, base).collect()
    assert len(rows) == 4 * 7 and {r.weekday: r.weekday_name for r in rows}[1] == "Monday"
    for r in rows:
        for week in range(1, 54):
            own = cells.get((r.meter_id, r.weekday, week))
            assert r[f"w{week}"] == (None if own is None else _near(np.mean(own)))


def test_histogram(spark, base, readings):
    values = _grouped((m, v) for (m, _), v in readings.items())
    rows = _grouped((r.meter_id, r) for r in profiling.reading_histogram(spark, base).collect())
    for meter, own in values.items():
        bins = sorted(rows[meter], key=lambda r: r.bin)
        low, high = (min(own) - 0.5, max(own) + 0.5) if min(own) == max(own) else (min(own), max(own))
        assert [r.bin for r in bins] == list(range(1, 41)) and (bins[0].lo, bins[-1].hi) == _near((low, high))
        assert sum(r["count"] for r in bins) == len(own)
        for r in bins:
            last = r.bin == 40
            assert r["count"] == sum(r.lo <= v < r.hi or last and v >= r.hi for v in own)


def test_autocorrelation(spark, base, readings, weekly):
    for job, series, most in ((profiling.raw_autocorrelation, readings, 25), (profiling.weekly_autocorrelation, weekly, 52)):
        rows = {(r.meter_id, r.lag): r.acf for r in job(spark, base).collect()}
        want = {}
        for meter, own in _grouped((m, (at, v)) for (m, at), v in series.items()).items():
            x = np.array([v for _, v in sorted(own)])
            e = x - x.mean()
            for k in range(min(most, len(x) - 1) + 1):
                want[meter, k] = None if np.ptp(x) == 0 else _near((e[k:] * e[:len(e) - k]).sum() / (e * e).sum())
        assert rows == want


def test_days_with_weather_and_site_totals(spark, base, readings, daily):
    weather = {dt.date(2023, 1, 1) + dt.timedelta(days=i) for i in range(120)}
    rows = {(r.meter_id, r.day): r for r in profiling.daily_weather(spark, base).collect()}
    assert set(rows) == set(daily)
    for (meter, day), r in rows.items():
        known = meter in (A, B) and day in weather
        assert (r.site_id, r.value, r.n_obs) == (SITES.get(meter, (None,))[0], _near(daily[meter, day][0]), daily[meter, day][1])
        assert (r.temp_max, r.precip) == ((_near(_warm(day)), None if day.day == 3 else day.day / 10) if known else (None, None))
    sites = _grouped(((*SITES.get(m, (None, None)), at.date()), (m, v)) for (m, at), v in readings.items())
    found = {(r.site_id, r.utility, r.day): (r.value, r.meters, r.n_obs)
             for r in profiling.site_utility_daily(spark, base).collect()}
    assert found == {k: (_near(sum(v for _, v in own)), len({m for m, _ in own}), len(own)) for k, own in sites.items()}
    pairs = [(_warm(d), sum(v for _, v in own), d) for (s, _, d), own in sites.items() if s == "S01" and d in weather]
    x, y, days = map(np.array, zip(*pairs))
    rain = np.array([d.day != 3 for d in days])
    row = {r.site_id: r for r in profiling.site_sensitivity(spark, base).collect()}
    own = row["S01"]
    assert (own.n_days, own.r_temp_max, own.r_temp_min) == (len(x), _near(np.corrcoef(x, y)[0, 1]), None)
    assert own.slope_temp_max == _near(np.polyfit(x, y, 1)[0])
    assert own.r_precip == _near(np.corrcoef([d.day for d in days[rain]], y[rain])[0, 1])
    assert set(row) == {"S01", "S02"} and row["S02"].n_days == 0


def test_completeness_and_quantiles(spark, base, readings, daily):
    months = _grouped(((m, day.replace(day=1)), own) for (m, day), own in daily.items())
    found = {(r.meter_id, r.month): tuple(r)[2:] for r in profiling.completeness(spark, base).collect()}
    assert found == {k: (len(v), sum(n > 0 for _, n in v), sum(n == 0 for _, n in v),
                         sum(n > 0 and x == 0 for x, n in v), sum(n for _, n in v)) for k, v in months.items()}
    values = {m: sorted(v) for m, v in _grouped((m, v) for (m, _), v in readings.items()).items()}
    rows = profiling.reading_quantiles_approx(spark, base).collect()
    assert len(rows) == 7 * 4
    for r in rows:
        own = values[r.meter_id]
        assert r.n == len(own) and r.value == own[max(0, math.ceil(r.p * len(own) - 1e-9) - 1)]
    boxes = profiling.weekday_boxes_approx(spark, base).collect()
    groups = _grouped(((m, at.isoweekday()), v) for (m, at), v in readings.items())
    for r in boxes:
        own, reach = groups[r.meter_id, r.group], 1.5 * (r.q3 - r.q1)
        inside = [v for v in own if r.q1 - reach <= v <= r.q3 + reach]
        assert (r.n, r.outliers) == (len(own), len(own) - len(inside)) and {r.q1, r.median, r.q3} <= {*own}
        assert (r.whisker_lo, r.whisker_hi) == (min(v for v in own if v >= r.q1 - reach), max(v for v in own if v <= r.q3 + reach))


def test_september_and_august_classes(spark):
    days = spark.createDataFrame([("A", dt.date(2023, m, d)) for m, d in ((8, 2), (9, 10), (9, 11), (7, 1))],
                                 "meter_id string, day date")
    found = fx.occupancy_classes(days, spark.createDataFrame([], "day date")).orderBy("day").collect()
    assert [r.occupancy for r in found] == [0, 1, 4, 3]


def test_cells_that_no_model_can_take(spark):
    names = ["meter_id", "day", *fx.MODEL_COLS]
    row = lambda meter, **odd: (meter, dt.date(2023, 1, 1), *[odd.get(c, 1.0) for c in fx.MODEL_COLS])
    rows = [row("A"), row("A", value=None, lag_3=math.nan, lag_4=math.inf, lag_21=-math.inf), row("B")]
    table = spark.createDataFrame(rows, ", ".join(["meter_id string", "day date", *[f"{c} double" for c in names[2:]]]))
    found = {tuple(r) for r in fx.feature_finite_report(table).collect()}
    assert found == {("A", 2, 1, 1, 2), ("B", 1, 0, 0, 0)}
    fx.feature_finite_report(table.where("meter_id = 'B'"), strict=True)
    with pytest.raises(fx.NonFiniteFeaturesError):
        fx.feature_finite_report(table, strict=True)


def test_profile_job_writes_every_table(spark, base, daily):
    tables = {r.table: r for r in profiling.profile_job(spark, base).collect()}
    assert len(tables) == 17 and tables["daily_totals"].rows == len(daily)
    for r in tables.values():
        assert spark.read.parquet(r.path).count() == r.rows


def test_node_windows_of_seven_minutes(spark, base, tmp_path):
    """Meter A has an interval of 7 minutes in its settings, X none."""
    spark.read.parquet(f"{base}/meter_settings.parquet").write.parquet(f"{tmp_path}/meter_settings.parquet")
    start = dt.datetime(2024, 5, 1)
    minutes = [1, 8, 9, 30]
    rows = [(m, start + dt.timedelta(minutes=k, milliseconds=ms), level)
            for m in (A, "X") for k in minutes for ms, level in ((0, 1), (20, 0), (25, 0), (50, 1))]
    spark.createDataFrame(rows, "meter_id string, ts timestamp, level int").write.parquet(f"{tmp_path}/pin_samples.parquet")
    found = _grouped((r.meter_id, ((r.ts - start).total_seconds() / 60, r.pulses))
                     for r in counting.node_intervals(spark, str(tmp_path)).collect())
    since = int((start - dt.datetime(1970, 1, 1)).total_seconds() // 60)
    for meter, step in ((A, 7), ("X", 1)):
        at = -(-(since + minutes[0] + 0.001) // step) * step - since
        want = []
        while at <= minutes[-1]:
            want.append((at, sum(at <= k + 0.001 < at + step for k in minutes)))
            at += step
        assert sorted(found[meter]) == want
