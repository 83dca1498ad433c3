"""Text and CSV file sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# RFC 4180 CSV: quote only where needed, double inner quotes, keep spaces.
CSV_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Written rows carry no nulls; reading with a marker no field holds keeps a
# quoted empty field ("") an empty string instead of turning it into null.
READ_CSV_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000"}


def write_text(df: DataFrame, column: str, path: str) -> None:
    """One line per row of ``column`` into text files below ``path``."""
    df.select(column).write.mode("overwrite").text(path)


def read_text(spark: SparkSession, path: str):
    """Read text files back, one row per line in column ``value``."""
    return spark.read.text(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Headerless RFC 4180 CSV of the frame's columns."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read headerless CSV with a declared schema, quoted line breaks allowed."""
    return (spark.read.options(**READ_CSV_OPTIONS, multiLine="true")
            .schema(schema).csv(path))
