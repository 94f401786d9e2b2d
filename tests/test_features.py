import datetime as dt

from pyspark.sql import functions as F

from meterflow.functions.calendar import holiday_dates
from meterflow.operators import features as fx
from meterflow.operators import profile


def _daily(spark, meter, start, values):
    rows = [(meter, start + dt.timedelta(days=i), float(v), 1) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "meter_id string, day date, value double, n_obs long")


def _no_holidays(spark):
    return spark.createDataFrame([], "day date, year int")


def test_thirty_days_give_nine_feature_rows(spark):
    daily = _daily(spark, "M", dt.date(2024, 3, 1), range(30))
    rows = fx.lag_features(daily, _no_holidays(spark)).orderBy("day").collect()
    assert len(rows) == 9
    assert rows[0].value == 21.0 and rows[0].lag_1 == 20.0 and rows[0].lag_21 == 0.0


def test_split_boundaries(spark):
    days = [dt.date(2022, 1, 1), dt.date(2022, 1, 2), dt.date(2023, 1, 1), dt.date(2023, 1, 2)]
    df = spark.createDataFrame([("M", d) for d in days], "meter_id string, day date")
    got = [r.split for r in fx.split_assignment(df).orderBy("day").collect()]
    assert got == ["train", "validation", "validation", "test"]


def test_baseline_metrics_example(spark):
    rows = [("M", dt.date(2023, 2, i + 1), y, p) for i, (y, p) in
            enumerate([(100.0, 110.0), (200.0, 190.0), (300.0, 330.0)])]
    df = spark.createDataFrame(rows, "meter_id string, day date, value double, lag_1 double")
    r = fx.last_value_baseline_metrics(df).collect()[0]
    assert (r.split, r.n) == ("test", 3)
    assert abs(r.mape - 8.3333) < 1e-4 and abs(r.r2 - 0.945) < 1e-9 and abs(r.rmse - 19.1485) < 1e-4


def test_holidays_coincide_once(spark):
    years = spark.createDataFrame([(2038,), (2024,)], "year int")
    got = holiday_dates(years).collect()
    d2038 = sorted(r.day for r in got if r.year == 2038)
    assert len(d2038) == 13 and dt.date(2038, 4, 25) in d2038 and dt.date(2038, 4, 23) in d2038
    assert dt.date(2024, 3, 29) in {r.day for r in got}


def test_standardization_uses_training_rows_only(spark):
    base = _daily(spark, "M", dt.date(2021, 11, 1), range(100))
    feats = fx.lag_features(base, _no_holidays(spark))
    z1 = {r.day: r.value_z for r in fx.standardized_features(feats).collect()}
    changed = feats.withColumn("value", F.when(F.col("day") > F.lit(dt.date(2022, 1, 1)), 1e9)
                               .otherwise(F.col("value")))
    z2 = {r.day: r.value_z for r in fx.standardized_features(changed).collect()}
    train_days = [d for d in z1 if d <= dt.date(2022, 1, 1)]
    assert train_days and all(z1[d] == z2[d] for d in train_days)
    late = fx.lag_features(_daily(spark, "N", dt.date(2023, 5, 1), range(30)), _no_holidays(spark))
    assert all(r.value_z is None for r in fx.standardized_features(late).collect())


def test_cadence_example(spark):
    t0 = dt.datetime(2024, 1, 1)
    secs = [0, 600, 1200, 1500, 1800]
    rows = [("M", t0 + dt.timedelta(seconds=s), 1.0) for s in secs] + [("N", t0, 1.0)]
    df = spark.createDataFrame(rows, "meter_id string, ts timestamp_ntz, value double")
    got = {r.meter_id: (r.cadence_s, r.n_gaps) for r in profile.reading_cadence(df).collect()}
    assert got["M"] == (300, 4)
    assert got["N"][0] is None
