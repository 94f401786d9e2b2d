import datetime as dt

import pytest

from meterflow.operators import profile
from meterflow.sources import exports as ex
from meterflow.sources.weather import load_weather_responses

ESCHEMA = "meter_id string, export_id string, line_no int, date_text string, value_text string"


def test_exports_parse_quarantine_and_latest_wins(spark):
    rows = [("M", "M_2024-01", 1, "01/01/2024", "1,5"),
            ("M", "M_2024-01", 2, " 2/1/2024 ", " 2,0 "),
            ("M", "M_2024-02", 1, "02/01/2024", "2,5"),
            ("M", "M_2024-02", 1, "02/01/2024", "2,5"),
            ("M", "M_2024-02", 2, "31/02/2023", "1"),
            ("M", "M_2024-02", 3, None, "1"),
            ("M", "M_2024-02", 4, "03/01/2024 10:15:00", "n/d"),
            ("M", "M_2024-02", 5, "03/01/2024 10:15:00", "-0,25"),
            ("M", "M_2024-02", 6, "   ", "3")]
    df = spark.createDataFrame(rows, ESCHEMA)
    got = sorted((r.ts, r.value) for r in ex.load_consumption_exports(df).collect())
    assert got == [(dt.datetime(2024, 1, 1), 1.5), (dt.datetime(2024, 1, 2), 2.5),
                   (dt.datetime(2024, 1, 3, 10, 15), -0.25)]
    bad = sorted((r.line_no, r.reason) for r in ex.rejected_rows(df).collect())
    assert bad == [(2, "bad_date"), (3, "bad_date"), (4, "bad_value"), (6, "bad_date")]
    with pytest.raises(ex.BadDatesError):
        ex.load_consumption_exports(df, strict=True)


def test_daily_and_weekly_totals_are_gap_free(spark):
    rows = [("M", dt.datetime(2024, 1, 5, 10), 1.0), ("M", dt.datetime(2024, 1, 5, 11), 2.0),
            ("M", dt.datetime(2024, 1, 8), 0.0), ("M", dt.datetime(2024, 1, 15, 23), 4.0)]
    readings = spark.createDataFrame(rows, "meter_id string, ts timestamp_ntz, value double")
    daily = {r.day: (r.value, r.n_obs) for r in profile.daily_totals(readings).collect()}
    assert len(daily) == 11
    assert daily[dt.date(2024, 1, 5)] == (3.0, 2)
    assert daily[dt.date(2024, 1, 6)] == (0.0, 0)
    assert daily[dt.date(2024, 1, 8)] == (0.0, 1)
    weekly = sorted((r.week_end, r.value, r.n_obs)
                    for r in profile.weekly_totals(profile.daily_totals(readings)).collect())
    assert weekly == [(dt.date(2024, 1, 7), 3.0, 2), (dt.date(2024, 1, 14), 0.0, 1),
                      (dt.date(2024, 1, 21), 4.0, 1)]


def test_weather_latest_response_wins_and_errors_give_nothing(spark):
    t = dt.datetime(2024, 2, 1)
    body = ('{"daily": {"time": ["2024-01-01", "2024-01-02"], "temperature_2m_max": [10.0, null],'
            ' "temperature_2m_min": [1.0, 2.0], "precipitation_sum": [0.0, 3.5]}}')
    later = ('{"daily": {"time": ["2024-01-02"], "temperature_2m_max": [12.0],'
             ' "temperature_2m_min": [null], "precipitation_sum": [1.0]}}')
    rows = [("S01", t, body), ("S01", t, body), ("S01", t + dt.timedelta(days=30), later),
            ("S02", t, '{"error": true, "reason": "quota"}'), ("S03", t, '{"daily": ')]
    df = spark.createDataFrame(rows, "site_id string, fetched_at timestamp, payload string")
    got = sorted(tuple(r) for r in load_weather_responses(df).collect())
    assert got == [("S01", dt.date(2024, 1, 1), 10.0, 1.0, 0.0),
                   ("S01", dt.date(2024, 1, 2), 12.0, None, 1.0)]


def test_conflicts_are_not_aggregated_before_rows_are_dealt(spark):
    found = ex.export_duplicate_conflicts(spark.createDataFrame(
        [("A", "1", 1, "01/05/2024", "1,5"), ("A", "2", 1, "01/05/2024", "2"), ("A", "2", 2, "02/05/2024", "2")], ESCHEMA))
    plan = found._jdf.queryExecution().executedPlan().toString()
    before = plan[plan.rindex("Exchange"):]
    assert "Aggregate" not in before and "Expand" not in before
    assert [tuple(r)[2:] for r in found.collect()] == [(2, 2, 2, 1.5, 2.0, 2.0)]


def test_rows_are_parsed_once_when_filtered(spark):
    rows = ex.accepted_rows(spark.createDataFrame([("A", "1", 1, "01/05/2024", "1,5")], ESCHEMA))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(ex.DATE_TIME_PATTERN) == 1
    assert rows.first().value == 1.5
