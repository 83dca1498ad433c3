import math

import pandas as pd
from pyspark.sql import functions as F

from keyflow.operators import text, windows
from keyflow.operators.udfs import (aggregate_with, apply_per_window, flat_map, map_column)

SCHEMA = "seq long, id string, timestamp long, temperature double"
ROWS = [(i + 1, "hot" if i % 3 else f"s{i % 5}", 1000 + i // 2, float((i * 7) % 23))
        for i in range(200)]


def test_map_column_equals_builtin(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = map_column(df, lambda s: s * 2.0, "double", "temperature", "double_t")
    assert all(r.double_t == 2 * r.temperature for r in out.collect())


def test_flat_map_equals_line_tokens(spark):
    lines = spark.createDataFrame([(1, "a  b "), (2, ""), (3, "  "), (4, " x")], "line_id long, line string")

    def split(batch):
        rows = []
        for lid, line in zip(batch["line_id"], batch["line"]):
            tokens = line.rstrip(" ").split(" ") if line.strip(" ") else ([""] if line == "" else [])
            rows += [(lid, i, t) for i, t in enumerate(tokens)]
        return pd.DataFrame(rows, columns=["line_id", "pos", "token"])

    got = sorted(tuple(r) for r in flat_map(lines, split, "line_id long, pos int, token string").collect())
    assert got == sorted(tuple(r) for r in text.line_tokens(lines).collect())


def test_accumulator_mean_equals_avg(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(4)
    out = aggregate_with(
        df, ["id"], lambda: (0.0, 0),
        lambda acc, g: (acc[0] + g["temperature"].sum(), acc[1] + len(g)),
        lambda a, b: (a[0] + b[0], a[1] + b[1]),
        lambda acc: {"mean": acc[0] / acc[1], "n": acc[1]},
        "id string, mean double, n long")
    native = {r.id: (r.m, r.n) for r in df.groupBy("id").agg(F.avg("temperature").alias("m"),
                                                              F.count("*").alias("n")).collect()}
    got = {r.id: (r.mean, r.n) for r in out.collect()}
    assert got.keys() == native.keys()
    assert all(math.isclose(got[k][0], native[k][0]) and got[k][1] == native[k][1] for k in got)


def test_window_function_equals_tumbling_count(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).withColumn("arrival_time", F.timestamp_seconds("timestamp"))

    def count(g):
        return pd.DataFrame({"id": [g["id"].iloc[0]], "window_start": [g["window_start"].iloc[0]],
                             "count": [len(g)]})

    got = sorted(tuple(r) for r in apply_per_window(df, "id", "arrival_time", "10 seconds", count,
                                                    "id string, window_start timestamp, count long").collect())
    native = sorted(tuple(r) for r in windows.tumbling_count(df, "10 seconds").select(
        "id", "window_start", "count").collect())
    assert got == native
