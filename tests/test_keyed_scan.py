import math
import random

import pytest
from pyspark.sql import functions as F

from keyflow.operators import alerts, lateness
from keyflow.operators.scan import Running, keyed_running
from tests import models

SCHEMA = "seq long, id string, timestamp long, temperature double"


def skewed_rows(n=600, seed=7):
    """Readings with one hot sensor, redelivered copies and shared timestamps."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else f"s{rnd.randint(1, 12)}"
        rows.append((1000 + 3 * i, key, 100 + i // 3, round(rnd.uniform(0, 50), 2)))
    rows += rnd.sample(rows, 20)  # redeliveries: exact copies
    rnd.shuffle(rows)
    return rows


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("bucket_rows", [1 << 20, 17, 3])
def test_running_values_match_model(spark, bucket_rows):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    specs = [Running("cnt", "count"), Running("s", "sum", "temperature"),
             Running("m", "max", "temperature"), Running("f", "first", "timestamp"),
             Running("p", "prev", "temperature"), Running("ps", "prev_sum", "temperature")]
    got = {r.seq: r for r in keyed_running(df, ["id"], ["seq"], specs, dedupe=True,
                                           bucket_rows=bucket_rows).collect()}
    expected = models.running(rows)
    assert len(got) == len(expected)
    for seq, key, n, s, m, first, prev, prev_sum in expected:
        r = got[seq]
        assert (r.id, r.cnt, r.f) == (key, n, first)
        assert close(r.s, s) and close(r.m, m) and close(r.p, prev) and close(r.ps, prev_sum)


def test_prev_sum_equals_previous_emitted_sum_exactly(spark):
    rows = skewed_rows(400, seed=3)
    df = spark.createDataFrame(rows, SCHEMA)
    out = keyed_running(df, ["id"], ["seq"], [Running("s", "sum", "temperature"),
                                              Running("ps", "prev_sum", "temperature")],
                        dedupe=True, bucket_rows=5).collect()
    by_key = {}
    for r in sorted(out, key=lambda r: r.seq):
        if r.id in by_key:
            assert r.ps == by_key[r.id]
        by_key[r.id] = r.s


def test_jump_alert_edges(spark):
    rows = [(i + 1, "k", i, t) for i, t in enumerate([20.0, 30.0, 40.5, 30.0, 30.0])]
    got = [(r.previous_temperature, r.temperature) for r in
           alerts.jump_alert(spark.createDataFrame(rows, SCHEMA), 10.0).orderBy("seq").collect()]
    assert got == [(30.0, 40.5), (40.5, 30.0)]


def test_rising_alert_fixture_cases(spark):
    cases = {"a": [(0, 10), (4, 11), (8, 11), (12, 13), (15, 1)],
             "b": [(0, 10), (5, 9), (6, 12)],
             "c": [(0, -5)], "d": [(0, 7)], "z": [(30, 0)]}
    rows, seq = [], 0
    for key, pts in cases.items():
        for t, v in pts:
            seq += 1
            rows.append((seq, key, t, float(v)))
    df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "seq", "id", "temperature", "timestamp_seconds(timestamp) AS arrival_time")
    got = sorted((r.id, int(r.fired_at.timestamp())) for r in
                 alerts.rising_alert(df, 10).collect())
    assert got == [("a", 10), ("b", 16), ("d", 10)]
    assert models.rising(rows, 10) == got


@pytest.mark.parametrize("bucket_rows", [1 << 20, 5])
def test_rising_alert_matches_model(spark, bucket_rows):
    rnd = random.Random(11)
    rows = []
    for i in range(500):
        key = "hot" if rnd.random() < 0.5 else f"s{rnd.randint(1, 5)}"
        rows.append((i + 1, key, i // 2, float(rnd.choice([10, 11, 12, 12, 13, 9]))))
    df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "seq", "id", "temperature", "timestamp_seconds(timestamp) AS arrival_time")
    got = sorted((r.id, int(r.fired_at.timestamp())) for r in
                 alerts.rising_alert(df, 10, bucket_rows=bucket_rows).collect())
    assert got == models.rising(rows, 10)
    assert all(r.message.endswith("连续10s上升") for r in alerts.rising_alert(df, 10).collect())


def test_late_classes_fixture(spark):
    ts = [1, 14, 17, 2, 18, 3, 77, 4, 78, 5]
    rows = [(i + 1, "k", t, 1.0) for i, t in enumerate(ts)]
    out = lateness.late_classes(spark.createDataFrame(rows, SCHEMA), 15, 3, 60, bucket_rows=3)
    got = {r.seq: (r.watermark, r["class"]) for r in out.collect()}
    assert [got[i + 1][0] for i in range(10)] == [None, -2, 11, 14, 14, 15, 15, 74, 74, 75]
    assert {s for s, (_, c) in got.items() if c == "late_accepted"} == {6, 8}
    assert {s for s, (_, c) in got.items() if c == "too_late"} == {10}
    model = {r[0]: (r[4], r[5]) for r in models.late_classes(rows, 15, 3, 60)}
    assert model == got


@pytest.mark.parametrize("bucket_rows", [1 << 20, 7])
def test_rising_alert_with_bursts_and_unordered_clock(spark, bucket_rows):
    rnd = random.Random(23)
    rows, clock = [], {"hot": 0, "s1": 0, "s2": 0}
    for i in range(600):
        key = rnd.choice(["hot", "hot", "s1", "s2"])
        clock[key] += rnd.choice([0, 1, 2, 3, 12, 30])
        jitter = rnd.choice([0, 0, 0, -4])  # clock values need not follow arrival order
        rows.append((i + 1, key, clock[key] + jitter, float(rnd.choice([5, 6, 6, 7, 8]))))
    df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "seq", "id", "temperature", "timestamp_seconds(timestamp) AS arrival_time")
    got = sorted((r.id, int(r.fired_at.timestamp())) for r in
                 alerts.rising_alert(df, 10, bucket_rows=bucket_rows).collect())
    assert got == models.rising(rows, 10)


def test_rising_alert_job_matches_model_on_table(spark, data_root):
    import pandas as pd

    from keyflow.plans import readings

    data_dir = f"{data_root}/sf0.001"
    pdf = pd.read_parquet(f"{data_dir}/sensor_readings.parquet")
    pdf = pdf.dropna(subset=["id", "timestamp", "temperature"])
    rows = [(int(s), k, pd.Timestamp(t).value // 1000, float(v))
            for s, k, t, v in zip(pdf["seq"], pdf["id"], pdf["arrival_time"], pdf["temperature"])]
    expected = models.rising(rows, 10_000_000)
    got = sorted((r.id, pd.Timestamp(r.fired_at).value // 1000) for r in
                 readings.rising_temperature_alert(spark, data_dir).collect())
    assert got == expected


def test_only_hot_keys_are_split_and_far_order_values_do_not_gather_the_rest(spark):
    rows = [(i, "hot", 0, 1.0) for i in range(1000)] + [(10**15, "hot", 0, 1.0)]
    rows += [(2000 + i, f"s{i % 40}", 0, 1.0) for i in range(400)]
    out = keyed_running(spark.createDataFrame(rows, SCHEMA), ["id"], ["seq"], [Running("n", "count")],
                        bucket_rows=100, keep_bucket=True)
    sizes = {(r.id, r._kf_bucket): r["count"] for r in out.groupBy("id", "_kf_bucket").count().collect()}
    assert {b for k, b in sizes if k != "hot"} == {-1}
    hot = [n for (k, _), n in sizes.items() if k == "hot"]
    assert len(hot) == 11 and max(hot) <= 150
    assert out.where("id = 'hot' and seq = 1000000000000000").first().n == 1001


def test_rising_alert_does_not_gather_the_readings_of_a_stuck_sensor(spark):
    rows = [(1, "k", 0, 5.0)] + [(i, "k", i, 7.0) for i in range(2, 3000)]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "seq", "id", "temperature", "timestamp_seconds(timestamp) AS arrival_time")
    got = sorted((r.id, int(r.fired_at.timestamp())) for r in alerts.rising_alert(df, 10, bucket_rows=100).collect())
    assert got == models.rising(rows, 10) == [("k", 10)]


def test_buckets_of_a_global_scan_stay_in_tasks_of_their_own(spark):
    rows = keyed_running(spark.range(8000), [], ["id"], [Running("before", "prev_max", "id")], bucket_rows=500)
    tasks = rows.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 8000 and max(r["count"] for r in tasks) < 4000


@pytest.mark.parametrize("bucket_rows", [3, 1 << 20])
def test_next_value_of_a_key(spark, bucket_rows):
    """Null values are values; only the last row has none after it."""
    rows = [(i, "ab"[i % 3 == 0], None if i % 5 == 0 else i) for i in range(60)]
    df = spark.createDataFrame(rows, "seq long, id string, v long")
    got = keyed_running(df, ["id"], ["seq"], [Running("after", "next", "v")], bucket_rows=bucket_rows).collect()
    for r in got:
        later = [v for seq, key, v in rows if key == r.id and seq > r.seq]
        assert r.after == (later[0] if later else None)
