"""Text forms of readings: Java-style doubles, the reading's string form, CSV."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def java_double_string(value: Column) -> Column:
    """Render a double as ``Double.toString`` does: ``35.0``, ``35.01``, ``1.0E7``.

    Spark's double-to-string cast already follows the JVM rule: plain
    notation with at least one fractional digit for magnitudes in
    [1e-3, 1e7), computerized scientific notation otherwise.
    """
    return value.cast("string")


def reading_text(id_col: Column, ts_col: Column, temp_col: Column) -> Column:
    """The reading's string form ``SensorReading{id='a', timestamp=1, temperature=2.0}``."""
    return F.concat(
        F.lit("SensorReading{id='"), id_col,
        F.lit("', timestamp="), ts_col.cast("string"),
        F.lit(", temperature="), java_double_string(temp_col),
        F.lit("}"))


def csv_field(text: Column) -> Column:
    """Quote a CSV field only where RFC 4180 requires it.

    A field holding a comma, a double quote, a carriage return or a line
    feed is wrapped in double quotes with inner quotes doubled; any other
    field, leading or trailing spaces included, is written as it is.
    """
    needs_quotes = text.rlike('[",\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs_quotes, quoted).otherwise(text)
