"""Streaming jobs over small landed batches, stopped and restarted between batches."""

import os
import random

from pyspark.sql import functions as F

from keyflow.operators import changelog, lateness
from keyflow.operators.scan import Running, keyed_running
from keyflow.streaming import continued, jobs
from tests import models


def landed_batches(n=300, seed=5):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.5 else f"s{rnd.randint(1, 4)}"
        rows.append((100 + i, key, 1000 + i, round(rnd.uniform(0, 40), 2)))
    rows.append(rows[10])          # a redelivered copy arriving later
    rows.append((9999, None, 5, 1.0))  # invalid: no id
    return [rows[:120], rows[120:121], rows[121:]]


def run_batches(spark, scratch, writer):
    landing, out, cp = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/cp"
    for batch in landed_batches():
        (spark.createDataFrame(batch, "seq long, id string, timestamp long, temperature double")
         .withColumn("arrival_time", F.timestamp_seconds("timestamp"))
         .write.mode("append").parquet(landing))
        jobs.run_available(jobs.file_stream(spark, landing, jobs.READINGS_SCHEMA), cp, writer(out))
    return continued.read_results(spark, out)


def all_rows():
    return [r for b in landed_batches() for r in b if r[1] is not None]


def test_jump_alert_stream_survives_restarts(spark, scratch):
    out = run_batches(spark, scratch, jobs.jump_alert_writer)
    got = sorted((r.seq, r.previous_temperature, r.temperature) for r in out.collect())
    temp = {r[0]: r[3] for r in all_rows()}
    expected = sorted((seq, prev, temp[seq]) for seq, _k, _n, _s, _m, _f, prev, _ps
                      in models.running(all_rows())
                      if prev is not None and abs(temp[seq] - prev) > 10)
    assert got == expected


def test_running_count_and_count_window_streams(spark, scratch):
    out = run_batches(spark, f"{scratch}/a", jobs.running_count_writer)
    got = sorted((r.seq, r.id, r.running_count) for r in out.collect())
    assert got == sorted((seq, key, n) for seq, key, n, *_ in models.running(all_rows()))
    out = run_batches(spark, f"{scratch}/b", continued.count_window_writer)
    got = {(r.seq, r.n): r.avg_temperature for r in out.collect()}
    expected = models.count_window(all_rows(), 10, 2)
    assert len(got) == len(expected)
    assert all(abs(got[(seq, n)] - mean) < 1e-9 for seq, key, n, mean in expected)


def _close_rows(a, b):
    import math

    return len(a) == len(b) and all(
        all(math.isclose(x, y, rel_tol=1e-9) if isinstance(x, float) else x == y
            for x, y in zip(r, s)) for r, s in zip(a, b))


def test_hot_sensors_are_split_within_a_batch(spark, scratch):
    specs = [Running("n", "count"), Running("total", "sum", "temperature"), Running("before", "prev_sum", "temperature"),
             Running("highest", "max", "temperature"), Running("last", "prev", "temperature")]
    columns = ["seq", "id", *[s.name for s in specs]]
    out = run_batches(spark, f"{scratch}/a", lambda path: continued.running_writer(
        path, specs, lambda rows: rows.select(*columns), bucket_rows=9))
    batch = spark.createDataFrame(all_rows(), "seq long, id string, timestamp long, temperature double")
    expected = keyed_running(batch, ["id"], ["seq"], specs, dedupe=True).select(*columns)
    assert _close_rows(sorted(map(tuple, out.collect())), sorted(map(tuple, expected.collect())))
    out = run_batches(spark, f"{scratch}/b", lambda path: continued.count_window_writer(path, 4, 3, bucket_rows=9))
    got = sorted((r.seq, r.id, r.n, r.avg_temperature) for r in out.collect())
    assert _close_rows(got, sorted(models.count_window(all_rows(), 4, 3)))


def test_readings_behind_their_sensor_are_set_aside(spark, scratch):
    schema = "seq long, id string, timestamp long, temperature double, arrival_time timestamp"
    batches = [[(5, "a", 1, 1.0, None)], [(3, "a", 2, 2.0, None), (5, "a", 1, 1.0, None), (6, "a", 3, 3.0, None)]]
    write = jobs.running_count_writer(scratch)
    for repeat in (0, 1, 1):  # the last micro-batch is replayed, as after a failure
        write(spark.createDataFrame(batches[repeat], schema), repeat)
    assert {(r.seq, r.running_count) for r in continued.read_results(spark, scratch).collect()} == {(5, 1), (6, 2)}
    assert sorted(r.seq for r in spark.read.parquet(f"{scratch}/skipped").collect()) == [3, 5]


def test_late_data_does_not_depend_on_the_batches(spark, scratch):
    rnd = random.Random(3)
    rows = [(i, f"s{i % 3}", 1000 + i - rnd.choice([0, 0, 5, 20, 90]), float(i), None) for i in range(300)]
    schema = "seq long, id string, timestamp long, temperature double, arrival_time timestamp"
    write = continued.late_data_writer(scratch)
    for n, (start, end) in enumerate([(0, 70), (70, 71), (71, 300)]):
        write(spark.createDataFrame(rows[start:end], schema), n)
    classes = lateness.late_classes(spark.createDataFrame(rows, schema))
    late = lateness.late_side_output(classes)
    assert {r.seq for r in spark.read.parquet(f"{scratch}/late").collect()} == {r.seq for r in late.collect()} != set()
    results = spark.read.parquet(f"{scratch}/results").groupBy("id", "window_start").agg(
        *[F.max_by(c, "batch") for c in ("sum_temperature", "n_readings", "late_rows")])
    expected = lateness.allowed_lateness_sum(classes).drop("window_end")
    assert sorted(map(tuple, results.collect())) == sorted(map(tuple, expected.collect()))


READINGS = "seq long, id string, timestamp long, temperature double, arrival_time timestamp"


def cut_in_batches(spark, write, rows, cuts):
    """Write ``rows`` in micro-batches and the last one twice, as after a failure."""
    batches = [rows[a:b] for a, b in zip([0, *cuts], [*cuts, len(rows)])]
    for n, batch in [*enumerate(batches), (len(cuts), batches[-1])]:
        write(spark.createDataFrame(batch, READINGS), n)


def test_silence_alerts_do_not_depend_on_the_batches(spark, scratch):
    rnd = random.Random(8)
    rows = [(i, rnd.choice(["hot", "hot", "a", "b"]), 1000 + 3 * i - rnd.choice([0, 0, 2, 9, 40]), 1.0, None) for i in range(200)]
    seen, moments = None, set()
    for _, key, ts, *_ in rows:
        if seen is None or ts > seen - 3:
            moments.add((key, ts))
        seen = max(ts, seen or ts)
    want = {(key, ts, (ts + 10) * 1000) for key, ts in moments
            if ts + 10 <= seen - 3 and not any((key, ts + k) in moments for k in range(1, 11))}
    for name, cuts in (("one", []), ("many", [1, 50, 51, 120, 190])):
        cut_in_batches(spark, continued.silence_writer(f"{scratch}/{name}", bucket_rows=9), rows, cuts)
        got = [tuple(r) for r in continued.read_results(spark, f"{scratch}/{name}").collect()]
        assert len(got) == len(want) and set(got) == want
    assert len(os.listdir(f"{scratch}/many/state")) == 2


def test_only_rows_older_than_the_state_are_held_against_it(spark, scratch):
    ends = spark.createDataFrame([("a", 5), ("b", 9)], "id string, seq long")

    def new_rows(rows):
        return continued._new_rows(spark.createDataFrame(rows, "seq long, id string"), ends, "id", ["seq"], f"{scratch}/skipped")

    later = new_rows([(10, "a"), (11, "b")])
    assert later.count() == 2 and "Join" not in later._jdf.queryExecution().optimizedPlan().toString()
    assert spark.read.parquet(f"{scratch}/skipped").count() == 0
    mixed = new_rows([(5, "a"), (6, "a"), (9, "b"), (10, "b"), (1, "c"), (None, "a")])
    assert set(map(tuple, mixed.collect())) == {(6, "a"), (10, "b"), (1, "c"), (None, "a")}
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/skipped").collect())) == [(5, "a"), (9, "b")]


def test_results_get_only_the_columns_asked_for(spark, scratch):
    got = []
    write = continued.running_writer(scratch, [Running("total", "sum", "temperature")],
                                     lambda rows: got.append(rows.columns) or rows, columns=[])
    write(spark.createDataFrame([(1, "a", 1, 2.0, None)], READINGS), 0)
    assert got == [["seq", "id", "temperature", "total"]]


def test_sensors_by_count_after_every_batch(spark, scratch):
    """The changelog is cut anywhere between readings, and its messages are sent again at the end."""
    rnd = random.Random(9)
    batch = spark.createDataFrame([(i, rnd.choice("aabcd"), i, float(i), None) for i in range(60)], READINGS)
    messages = changelog.retract_changelog(batch).persist()
    write = continued.sensors_by_count_writer(scratch)
    for n, (start, end) in enumerate([(0, 1), (1, 20), (20, 60), (0, 60), (30, 50)]):
        write(messages.where(f"seq >= {start} and seq < {end}"), n)
        counts = batch.where(f"seq < {max(end, 60 if n > 2 else 0)}").groupBy("id").count().groupBy("count").count()
        assert sorted(map(tuple, continued.read_sensors_by_count(spark, scratch).collect())) == sorted(map(tuple, counts.collect()))


def test_record_highs_go_on_from_a_batch_job(spark, scratch):
    rows = [(1, "a", 1, 5.0, None), (2, "new", 1, 1.0, None), (3, "a", 2, 9.0, None), (4, "a", 3, 9.0, None), (5, "new", 2, 2.0, None), (6, "a", 4, 10.0, None)]
    records = spark.createDataFrame([("a", 7.0), ("gone", 3.0)], "id string, temperature double")
    cut_in_batches(spark, jobs.record_high_writer(scratch, records), rows, [1, 4])
    got = sorted((r.seq, r.previous_record) for r in continued.read_results(spark, scratch).collect())
    assert got == [(3, 7.0), (5, 1.0), (6, 9.0)]
