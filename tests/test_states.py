"""Keyed state, carried values and runs against row-by-row models, with hot keys split into small buckets."""

import random
import re
from collections import defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from keyflow.operators import alerts, changelog, scan, states, windows
from tests.models import distinct_in_order

SCHEMA = "seq long, id string, timestamp long, temperature double"
BUCKETS = [3, 1 << 20]


def readings(seed=1, n=400):
    rng = random.Random(seed)
    rows = [(seq, rng.choice(["hot", "hot", "a", "b "]), rng.randrange(900), float(rng.randrange(24, 44))) for seq in range(n)]
    return rows + rng.sample(rows, 40)  # redelivered copies


@pytest.mark.parametrize("bucket_rows", BUCKETS)
def test_state_changes(spark, bucket_rows):
    want, state = [], defaultdict(lambda: "off")
    for seq, key, ts, temperature in distinct_in_order(readings()):
        new = "on" if temperature > 37 else "off" if temperature < 30 else state[key]
        if new != state[key]:
            want.append((seq, key, ts, temperature, new))
        state[key] = new
    sets = F.when(F.col("temperature") > 37, "on").when(F.col("temperature") < 30, "off")
    got = states.state_changes(spark.createDataFrame(readings(), SCHEMA), sets, "off", bucket_rows=bucket_rows)
    assert sorted(tuple(r) for r in got.collect()) == want


@pytest.mark.parametrize("bucket_rows", BUCKETS)
def test_latest_update_before_each_row(spark, bucket_rows):
    """Updates and rows share instants, and several updates share one."""
    rng = random.Random(2)
    rows = [(seq, rng.choice("ab"), rng.randrange(60)) for seq in range(200)]
    updates = [(key, at, offset, float(offset)) for offset in range(60) for key, at in [(rng.choice("ac"), rng.randrange(60))]]
    at = F.timestamp_seconds("at").alias("at")
    got = states.with_latest(
        spark.createDataFrame(rows, "seq long, id string, at long").select("seq", "id", at),
        spark.createDataFrame(updates, "id string, at long, offset long, value double").select("id", at.alias("sent"), "offset", "value"),
        "at", "sent", ["offset"], bucket_rows=bucket_rows)
    assert got.columns == ["seq", "id", "at", "latest"]
    for r in got.collect():
        before = [(sent, offset, value) for key, sent, offset, value in updates if key == r.id and sent <= rows[r.seq][2]]
        assert (r.latest and r.latest.value) == (max(before)[2] if before else None)
    assert got.count() == len(rows)


def test_far_from_median(spark):
    frames = defaultdict(list)
    for seq, key, ts, temperature in distinct_in_order(readings()):
        frames[key, ts // 600 * 600].append((seq, temperature))
    want = [(seq, key, start, temperature, median(t for _, t in rows)) for (key, start), rows in frames.items()
            for seq, temperature in rows if abs(temperature - median(t for _, t in rows)) > 8]
    got = windows.far_from_median(spark.createDataFrame(readings(), SCHEMA), 8.0)
    assert sorted(tuple(r) for r in got.collect()) == sorted(want) and want


@pytest.mark.parametrize("bucket_rows", BUCKETS)
def test_incidents(spark, bucket_rows):
    rng = random.Random(4)
    feed = [(rng.choice(["jump", "rising"]), rng.choice("aab"), rng.randrange(300) * 100) for _ in range(300)]
    want = []
    for key in "ab":
        last = None
        for at, label in sorted((at, label) for label, k, at in feed if k == key):
            if last is None or at - last > 600:
                want.append([key, at, at, 0, 0])
            want[-1][2] = last = at
            want[-1][3 if label == "jump" else 4] += 1
    rows = spark.createDataFrame(feed, "label string, id string, at long").select("label", "id", F.timestamp_seconds("at").alias("alert_time"))
    got = alerts.incidents(rows, 600, bucket_rows=bucket_rows).select("id", F.unix_seconds("started_at"), F.unix_seconds("ended_at"), "n_jump", "n_rising")
    assert sorted(list(r) for r in got.collect()) == sorted(want)


@pytest.mark.parametrize("bucket_rows", BUCKETS)
def test_history_of_versions(spark, bucket_rows):
    """Readings come in two parts, the second overlapping the first, as after a failure."""
    rng = random.Random(7)
    rows = [(seq, rng.choice("aaab"), float(rng.randrange(3)), seq) for seq in range(80)]
    board = {"a": 1.0, "b": None, "c": 4.0}
    want = [[key, 1, temp, None, None] for key, temp in board.items()]
    for seq, key, temperature, at in rows:
        last = [v for v in want if v[0] == key][-1]
        if last[2] != temperature:
            last[4] = at
            want.append([key, last[1] + 1, temperature, at, None])
    history = spark.createDataFrame([(key, 1, temp, None, None, -1) for key, temp in board.items()], changelog.HISTORY)
    for start, end in ((0, 50), (20, 80), (0, 80)):
        part = spark.createDataFrame(rows[start:end], "seq long, id string, temperature double, at long")
        part = part.select("seq", "id", "temperature", F.timestamp_seconds("at").alias("arrival_time"))
        history = changelog.updated_history(history, part, bucket_rows=bucket_rows)
        history = spark.createDataFrame(history.collect(), history.schema)
    got = history.select("id", "version", "temp", F.unix_seconds("valid_from"), F.unix_seconds("valid_to"))
    assert sorted(map(list, got.collect()), key=str) == sorted(want, key=str)


def row_shuffles(df):
    """Shuffles of a plan in which no aggregate has made the rows fewer."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    return sum("Exchange hashpartitioning" in line and "Aggregate" not in below for line, below in zip(lines, lines[1:]))


@pytest.mark.parametrize("bucket_rows", BUCKETS)
def test_latest_update_for_redelivered_rows(spark, bucket_rows):
    """Copies are dropped while updates are carried into the rows, without a shuffle of their own."""
    rows = spark.createDataFrame([(seq, "a", seq // 3) for seq in range(30)] * 2, "seq long, id string, at long")
    updates = spark.createDataFrame([("a", 4, 1), ("a", 4, 2)], "id string, at long, offset long")
    at = F.timestamp_seconds("at").alias("at")
    got = states.with_latest(rows.select("seq", "id", at), updates.select("id", at.alias("sent"), "offset"),
                             "at", "sent", ["offset"], unique="seq", bucket_rows=bucket_rows)
    assert bucket_rows == 3 or row_shuffles(got) == 1
    assert sorted((r.seq, r.latest and r.latest.offset) for r in got.collect()) == [(seq, 2 if seq >= 12 else None) for seq in range(30)]


def test_history_looks_for_hot_keys_once(spark, monkeypatch):
    """Each search runs all that came before it again, shuffles included."""
    searches = []
    monkeypatch.setattr(scan, "_hot_keys", lambda *args: searches.append(args))
    history = spark.createDataFrame([("a", 1, 1.0, None, None, -1)], changelog.HISTORY)
    rows = spark.range(50).select(F.col("id").alias("seq"), F.lit("a").alias("id"), (F.col("id") % 7).cast("double").alias("temperature"),
                                  F.timestamp_seconds("id").alias("arrival_time"))
    assert changelog.updated_history(history, rows).count() == 51 and len(searches) == 1
