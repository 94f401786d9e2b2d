import datetime as dt

from pyspark.sql import functions as F
from meterflow.plans import search
from meterflow.sources import messages as M

MSCHEMA = "meter_id string, seq long, message string, logged_at timestamp"


def test_channels(spark):
    rows = [("A", 1, "Erro - falha", None), ("A", 2, " Erro - espaço", None),
            ("A", 3, "erro baixo", None), ("A", 4, "Inf - ok", None), ("A", 5, "INF - x", None),
            ("A", 6, "Consumo: 12", None), ("A", 7, "Consumo: doze", None)]
    out = {r.seq: r for r in M.log_channels(spark.createDataFrame(rows, MSCHEMA)).collect()}
    assert [out[i].channel for i in range(1, 8)] == [
        "diagnostics", "counts", "counts", "diagnostics", "counts", "counts", "counts"]
    assert out[1].severity == "error" and out[4].severity == "info" and out[2].severity is None
    assert out[6].count_value == 12 and out[7].count_value is None


def test_recent_messages_match_brute_force(spark):
    rows = [("A", s, "Consumo: 1" if s % 3 else "Erro - x", None) for s in range(1, 1500)]
    rows += rows[:50]
    df = spark.createDataFrame(rows, MSCHEMA)
    out = M.recent_device_messages(df, k=200).collect()
    for channel, pred in [("counts", lambda s: s % 3), ("diagnostics", lambda s: not s % 3)]:
        seqs = sorted(s for s in range(1, 1500) if pred(s))[-200:]
        got = sorted((r.rank, r.seq) for r in out if r.channel == channel)
        assert got == list(zip(range(1, len(seqs) + 1), seqs))


def test_digest(spark):
    t = dt.datetime(2024, 5, 1)
    rows = [("A", 1, "Erro - a", t), ("A", 2, "Inf - b", None), ("A", 6, "Erro - c", None),
            ("A", 6, "Erro - c", None), ("A", 7, "Consumo: 3", t + dt.timedelta(hours=1))]
    r = M.device_log_digest(spark.createDataFrame(rows, MSCHEMA)).collect()[0]
    assert (r.messages, r.errors, r.infos, r.counts) == (4, 2, 1, 1)
    assert (r.first_at, r.last_at, r.last_error, r.max_seq_gap) == (
        t, t + dt.timedelta(hours=1), "Erro - c", 3)


def _history(spark, rows):
    schema = ("study_id string, meter_id string, feature_set int, trial int, status string, "
              "mape double, r2 double, rmse double, fit_seconds double")
    df = spark.createDataFrame(rows, schema)
    params = F.struct(F.array(F.lit(8)).alias("hidden_layers"), F.lit("relu").alias("activation"))
    return df.withColumn("params", params)


def test_export_keeps_every_trial_of_the_appended_history(spark, data_dir):
    base = f"{data_dir}/odd"
    history = spark.read.parquet(f"{base}/trial_history.parquet")
    key = ["study_id", "feature_set", "trial", "status"]
    got = search.exported(spark, base)
    assert got.select(key).exceptAll(history.select(key)).isEmpty()
    assert got.count() == history.count()
