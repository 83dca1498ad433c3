"""Parsing ``id,timestamp,temperature`` text lines into readings.

The rules, applied to the text split on ``,`` (empty fields kept):

* at least three fields, else the line is rejected with reason ``fields``;
* field 2 is an optional sign and ASCII digits, no spaces, within the
  bigint range, else reason ``timestamp``;
* field 3, after stripping leading and trailing characters up to U+0020,
  is a finite decimal number (optional sign, digits with an optional
  fraction, optional exponent), else reason ``temperature``;
* field 1 is the id exactly as written; further fields are ignored.

Everything is a Catalyst expression, so parsing runs in generated code
and scales with the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

READING_LINES = "line_id long, file_name string, id string, timestamp long, temperature double, event_time timestamp"
QUARANTINED_LINES = "line_id long, file_name string, line_no int, line string, reason string"

_TIMESTAMP_PATTERN = r"^[+-]?[0-9]+\z"
# Leading/trailing characters up to U+0020 around a decimal number with an
# optional exponent; group 1 is the number itself.
_TEMPERATURE_PATTERN = (
    r"^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*\z")


def event_time(seconds: Column) -> Column:
    """Epoch seconds as a timestamp; null where a timestamp cannot hold them."""
    most = (2**63 - 1) // 1_000_000
    return F.when(seconds.between(-most, most), F.timestamp_seconds(seconds))


def parse_fields(text: Column) -> Column:
    """Parse one line into a struct of id, timestamp, temperature and reason.

    ``reason`` is null for a valid line and otherwise names the first rule
    the line breaks.
    """
    fields = F.split(text, ",", -1)
    n_fields = F.size(fields)
    ts_text = F.get(fields, 1)
    temp_text = F.get(fields, 2)
    timestamp = F.when(ts_text.rlike(_TIMESTAMP_PATTERN), ts_text.try_cast("bigint"))
    number = F.regexp_extract(temp_text, _TEMPERATURE_PATTERN, 1)
    temperature = F.when(temp_text.rlike(_TEMPERATURE_PATTERN), number.try_cast("double"))
    finite = temperature.isNotNull() & (F.abs(temperature) != F.lit(float("inf")))
    reason = (F.when(n_fields < 3, F.lit("fields"))
               .when(timestamp.isNull(), F.lit("timestamp"))
               .when(~finite, F.lit("temperature")))
    return F.struct(
        F.get(fields, 0).alias("id"),
        timestamp.alias("timestamp"),
        temperature.alias("temperature"),
        reason.alias("reason"))


def parse_lines(df: DataFrame, text_col: str = "line") -> DataFrame:
    """Add a ``_parsed`` struct column; see :func:`parse_fields`."""
    return df.withColumn("_parsed", parse_fields(F.col(text_col)))


def route_lines(df: DataFrame) -> DataFrame:
    """Every landed line once, its ``output`` being ``readings`` or ``quarantine``.

    Rows have the columns of both tables, null where only the other one has
    them, so that one pass over the lines can write both.
    """
    parsed = parse_lines(df)
    reason = F.col("_parsed.reason")
    reading = F.when(reason.isNull(), F.col("_parsed"))
    return parsed.select(
        "line_id", "file_name", *[reading.getField(c).alias(c) for c in ("id", "timestamp", "temperature")],
        event_time(reading.getField("timestamp")).alias("event_time"),
        *[F.when(reason.isNotNull(), F.col(c)).alias(c) for c in ("line_no", "line")], reason.alias("reason"),
        F.when(reason.isNull(), F.lit("readings")).otherwise("quarantine").alias("output"))


def ingest_lines(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed lines into typed readings and a quarantine.

    Returns ``(readings, quarantine)``.  Readings carry line_id, file_name,
    id, timestamp, temperature and event_time; the quarantine carries the
    raw line with its position and the reason it was rejected.  Every input
    line lands in exactly one of the two.
    """
    routed = route_lines(df)
    return (routed.where("reason is null").drop("line_no", "line", "reason", "output"),
            routed.where("reason is not null").select("line_id", "file_name", "line_no", "line", "reason"))
