"""The typed readings model: validity and redelivery rules.

A reading is ``(seq, id, timestamp, temperature)`` plus optional
``arrival_time``.  ``seq`` is the arrival order and is unique per reading;
rows that share a ``seq`` are redeliveries of one reading and are identical.
A reading is valid when id, timestamp and temperature are present and the
temperature is a number (NaN is rejected; the record-at-a-time model has
no null or NaN numbers).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

READING_COLUMNS = ["seq", "id", "timestamp", "temperature", "arrival_time"]


def is_valid_reading(id_col: str = "id", ts_col: str = "timestamp",
                     temp_col: str = "temperature") -> Column:
    """Predicate of a usable reading; it pushes down to the Parquet scan."""
    return (F.col(id_col).isNotNull() & F.col(ts_col).isNotNull()
            & F.col(temp_col).isNotNull() & ~F.isnan(F.col(temp_col)))


def valid_readings(df: DataFrame) -> DataFrame:
    """Keep valid readings; redeliveries are still present."""
    return df.where(is_valid_reading())


def drop_redeliveries(df: DataFrame, seq_col: str = "seq") -> DataFrame:
    """One row per ``seq``.

    Copies meet in one partition whatever their placement, and because
    ``seq`` is unique per reading the shuffle is uniform even when one sensor
    holds a large share of all rows.  Copies also share their ``id``; grouping
    by it as well keeps the aggregate free of sorts, since text is then only a
    key, and lets filters on ``id`` reach the scan.
    """
    return df.dropDuplicates([seq_col, *(["id"] if "id" in df.columns else [])])


def distinct_valid_readings(df: DataFrame) -> DataFrame:
    """Valid readings with redeliveries dropped."""
    return drop_redeliveries(valid_readings(df))
