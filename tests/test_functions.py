from pyspark.sql import functions as F

from keyflow.functions import csv_field, java_double_string, reading_text, space_tokens, utf16_length
from keyflow.sources.kafka import decode_values, topic_readings
from keyflow.sources.lines import ingest_lines


def test_space_tokens_follow_java_split(spark):
    df = spark.createDataFrame([("a  b ",), (" a",), ("",), ("  ",), ("x\ty",), ("hello world",)], "line string")
    got = [r[0] for r in df.select(space_tokens(F.col("line"))).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["x\ty"], ["hello", "world"]]


def test_utf16_length_counts_supplementary_twice(spark):
    df = spark.createDataFrame([("a\U0001F600",), ("",), ("é",), ("é",)], "line string")
    assert [r[0] for r in df.select(utf16_length(F.col("line"))).collect()] == [3, 0, 2, 1]


def test_java_double_and_reading_text(spark):
    df = spark.createDataFrame([(35.0,), (35.01,), (1e7,), (-7.5,), (0.0001,)], "v double")
    assert [r[0] for r in df.select(java_double_string(F.col("v"))).collect()] == \
        ["35.0", "35.01", "1.0E7", "-7.5", "1.0E-4"]
    row = spark.createDataFrame([("a", 1, 2.0)], "id string, ts long, t double").select(
        reading_text(F.col("id"), F.col("ts"), F.col("t"))).first()[0]
    assert row == "SensorReading{id='a', timestamp=1, temperature=2.0}"


def test_csv_field_quotes_only_when_needed(spark):
    df = spark.createDataFrame([("a",), (" b ",), ("c,d",), ('e"f',)], "s string")
    assert [r[0] for r in df.select(csv_field(F.col("s"))).collect()] == ["a", " b ", '"c,d"', '"e""f"']


def test_line_rules(spark):
    lines = [
        (1, "f", 1, "a,1,2.0,extra"),      # valid, extra field ignored
        (2, "f", 2, "a,1"),                # too few fields
        (3, "f", 3, "a,x,2.0"),            # bad timestamp
        (4, "f", 4, ""),                   # empty line
        (5, "f", 5, "a,1,NaN"),            # not a finite number
        (6, "f", 6, " a ,+7, 2.5\r"),      # id kept as written, temperature trimmed
        (7, "f", 7, "id,timestamp,temperature"),
        (8, "f", 8, "a,1,"),               # empty temperature
        (9, "f", 9, "a,1, 1e400"),         # overflows to infinity
        (10, "f", 10, "a,99999999999999999999,1"),  # outside bigint
        (11, "f", 11, "a,1,.5e1"),
        (12, "f", 12, "a;1;2.0"),
    ]
    df = spark.createDataFrame(lines, "line_id long, file_name string, line_no int, line string")
    good, bad = ingest_lines(df)
    good_rows = {r.line_id: (r.id, r.timestamp, r.temperature) for r in good.collect()}
    assert good_rows == {1: ("a", 1, 2.0), 6: (" a ", 7, 2.5), 11: ("a", 1, 5.0)}
    reasons = {r.line_id: r.reason for r in bad.collect()}
    assert reasons == {2: "fields", 3: "timestamp", 4: "fields", 5: "temperature",
                       7: "timestamp", 8: "temperature", 9: "temperature", 10: "timestamp",
                       12: "fields"}


def test_topic_records(spark):
    # Made-up Kafka records: a valid one, a tombstone, a bad value and a non-UTF-8 tail.
    records = [
        (b"s1", b"s1,10,20.5", "t", 0, 5),
        (b"s1", None, "t", 0, 6),
        (None, b"junk", "t", 1, 7),
        (b"s2", b"s2,11,3.0\xb0C", "t", 1, 8),
    ]
    df = spark.createDataFrame(records, "key binary, value binary, topic string, partition int, offset long") \
        .withColumn("timestamp", F.lit("2025-06-01 00:00:00").cast("timestamp")) \
        .withColumn("timestampType", F.lit(0))
    values = {(r.partition, r.offset): r.value for r in decode_values(df).collect()}
    assert values == {(0, 5): "s1,10,20.5", (0, 6): None, (1, 7): "junk", (1, 8): "s2,11,3.0�C"}
    good, bad = topic_readings(df)
    assert [(r.partition, r.offset, r.id, r.timestamp, r.temperature) for r in good.collect()] == \
        [(0, 5, "s1", 10, 20.5)]
    assert sorted((r.offset, r.reason) for r in bad.collect()) == \
        [(6, "value"), (7, "fields"), (8, "utf8")]


def test_topic_values_decode_like_a_replacing_decoder(spark, data_root):
    import os

    import pandas as pd

    from keyflow.plans import landing

    for folder in ["sf0.001", "odd"]:
        data_dir = f"{data_root}/{folder}"
        if not os.path.isdir(data_dir):
            continue
        pdf = pd.read_parquet(f"{data_dir}/topic_messages.parquet")
        expected = sorted((int(p), int(o), None if v is None else bytes(v).decode("utf-8", "replace"))
                          for p, o, v in zip(pdf["partition"], pdf["offset"], pdf["value"]))
        got = sorted(tuple(r) for r in landing.kafka_source_values(spark, data_dir).collect())
        assert got == expected
