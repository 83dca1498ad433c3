"""Timers replayed in batch: the distinct firings each key would see."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions.text import utf16_length


def processing_time_timers(df: DataFrame, delay_ms: int = 5000, *, key: str = "id",
                           clock: str = "arrival_time") -> DataFrame:
    """A timer ``delay_ms`` after each row's clock time (whole ms); equal timers fire once."""
    fire = F.unix_millis(F.col(clock)) + F.lit(delay_ms)
    return df.select(key, fire.alias("fire_ms")).distinct()


def key_lengths(df: DataFrame, *, key: str = "id", order: str = "seq") -> DataFrame:
    """The main output next to the timers: each row's key length in UTF-16 units."""
    return df.select(order, key, utf16_length(F.col(key)).alias("id_length"))


def event_time_timers(df: DataFrame, delay_seconds: int = 10, *, key: str = "id",
                      ts: str = "timestamp") -> DataFrame:
    """A timer ``delay_seconds`` after each row's event time, fired up to the horizon.

    The horizon is the largest event time of the input (a scalar subquery);
    timers after it have not fired when event time ends.
    """
    fire = (F.col(ts) + F.lit(delay_seconds)) * F.lit(1000)
    horizon = df.select(F.max(ts) * F.lit(1000)).scalar()
    return df.select(key, fire.alias("fire_ms")).where(F.col("fire_ms") <= horizon).distinct()
