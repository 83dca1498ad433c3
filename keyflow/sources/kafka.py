"""Kafka records: decoding values and parsing them as readings.

The functions take the DataFrame a Kafka source gives (``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``, ``timestampType``),
whether from ``spark.readStream.format("kafka")`` or from a table that
stores the same records.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.sources.lines import event_time, parse_fields

READING_RECORDS = ("partition int, offset long, id string, timestamp long, temperature double, "
                   "event_time timestamp, record_time timestamp")
MESSAGES = "topic string, key binary, value binary, headers array<struct<key: string, value: binary>>"


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                 starting_offsets: str = "earliest", **options: str) -> DataFrame:
    """Subscribe to ``topic`` from its earliest offsets (needs the Kafka connector)."""
    if not bootstrap_servers:
        raise ValueError("bootstrap_servers is required")
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def value_text(value: Column) -> Column:
    """Decode record bytes as UTF-8, each malformed sequence becoming U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def decode_values(df: DataFrame) -> DataFrame:
    """Every record's partition, offset and value text (null stays null)."""
    return df.select("partition", "offset", value_text(F.col("value")).alias("value"))


def parse_records(df: DataFrame) -> DataFrame:
    """Add ``_parsed`` (see :func:`keyflow.sources.lines.parse_fields`) and ``_reason``.

    A record is valid when its value is present, is valid UTF-8 and parses
    under the line rules.  ``_reason`` is null for valid records and is
    ``value`` / ``utf8`` / the line rule otherwise.
    """
    raw = F.col("value").cast("string")
    parsed = parse_fields(raw)
    reason = (F.when(F.col("value").isNull(), F.lit("value"))
               .when(~F.is_valid_utf8(raw), F.lit("utf8"))
               .otherwise(parsed.getField("reason")))
    return df.withColumn("_parsed", parsed).withColumn("_reason", reason)


def route_records(df: DataFrame) -> DataFrame:
    """Every record once, its ``output`` being ``readings`` or ``quarantine``; see ``route_lines``."""
    good = F.col("_reason").isNull()
    reading = F.when(good, F.col("_parsed"))
    return parse_records(df).select(
        "partition", "offset", *[reading.getField(c).alias(c) for c in ("id", "timestamp", "temperature")],
        event_time(reading.getField("timestamp")).alias("event_time"), F.when(good, F.col("timestamp")).alias("record_time"),
        *[F.when(~good, F.col(c)).alias(c) for c in ("topic", "key", "value")], F.col("_reason").alias("reason"),
        F.when(good, F.lit("readings")).otherwise("quarantine").alias("output"))


def topic_readings(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into typed readings and a quarantine, keyed by source offset."""
    routed = route_records(df)
    return (routed.where("reason is null").drop("topic", "key", "value", "reason", "output"),
            routed.where("reason is not null").select("topic", "partition", "offset", "key", "value", "reason"))


def header_text(name: str) -> Column:
    """Text of the message header ``name``."""
    return F.get(F.filter("headers", lambda h: h["key"] == name), 0)["value"].cast("string")


@F.udtf(returnType="repair string, line string")
class RepairedLines:
    """Table function: what a rejected value may have meant, one row for each known fault that it shows.

    ``encoding`` is tried on values that are not UTF-8, all others on values that are.
    """

    def eval(self, value: bytes) -> Iterator[tuple[str, str]]:
        try:
            line = value.decode("utf-8")
        except UnicodeDecodeError:
            yield "encoding", value.decode("iso-8859-1").removesuffix("°C")
            return
        if ";" in line:
            yield "separator", line.replace(";", ",")
        first, *rest = line.split(",", 2)
        if not rest:
            return
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}", rest[0]):
            try:
                moment = datetime.strptime(rest[0], "%Y-%m-%dT%H:%M:%S").replace(tzinfo=timezone.utc)
                yield "time_format", ",".join([first, str(int(moment.timestamp())), *rest[1:]])
            except ValueError:  # no such day or time
                pass
        if rest[0] != rest[0].strip(" "):
            yield "time_space", ",".join([first, rest[0].strip(" "), *rest[1:]])


def salvaged_records(df: DataFrame) -> DataFrame:
    """Candidate readings from records that fail to parse, each with the ``repair`` that makes it valid."""
    spark = df.sparkSession
    spark.udtf.register("repaired_lines", RepairedLines)
    rejected = parse_records(df).where("_reason is not null and value is not null").select("partition", "offset", "value")
    repaired = spark.sql("SELECT partition, offset, repair, line FROM {rejected}, LATERAL repaired_lines(value)", rejected=rejected)
    return repaired.withColumn("parsed", parse_fields(F.col("line"))).where("parsed.reason is null").select(
        "partition", "offset", "repair", "parsed.id", "parsed.timestamp", "parsed.temperature")
