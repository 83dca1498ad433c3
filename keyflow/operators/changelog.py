"""Changelogs of a per-key aggregate and the keyed state they materialise."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.scan import DEFAULT_BUCKET_ROWS, Running, keyed_running


def _running_count_avg(df: DataFrame, key: str, order: str, value: str, prev: bool,
                       bucket_rows: int) -> DataFrame:
    specs = [Running("cnt", "count"), Running("_sum", "sum", value)]
    if prev:
        specs.append(Running("_prev_sum", "prev_sum", value))
    return keyed_running(df.select(order, key, value), [key], [order], specs,
                         dedupe=True, bucket_rows=bucket_rows)


def upsert_messages(rows: DataFrame, *, key: str = "id", order: str = "seq") -> DataFrame:
    """One upsert per row with running ``cnt`` and ``_sum``: the count and mean so far."""
    return rows.select(order, key, F.col("cnt").cast("bigint"), (F.col("_sum") / F.col("cnt")).alias("avgTemp"))


def retract_messages(rows: DataFrame, *, key: str = "id", order: str = "seq") -> DataFrame:
    """An add per row, preceded by a retraction of the result it replaces."""
    cnt = F.col("cnt").cast("bigint")
    add = F.struct(F.lit(True).alias("is_add"), cnt.alias("cnt"),
                   (F.col("_sum") / F.col("cnt")).alias("avgTemp"))
    retract = F.struct(F.lit(False).alias("is_add"), (cnt - 1).alias("cnt"),
                       (F.col("_prev_sum") / (F.col("cnt") - 1)).alias("avgTemp"))
    messages = F.when(cnt > 1, F.array(retract, add)).otherwise(F.array(add))
    return (rows.select(order, key, F.inline(messages))
                .select(order, "is_add", key, "cnt", "avgTemp"))


def upsert_changelog(df: DataFrame, value: str = "temperature", *, key: str = "id",
                     order: str = "seq", bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """One upsert per row: the key's count and mean so far.  No deletes."""
    return upsert_messages(_running_count_avg(df, key, order, value, False, bucket_rows), key=key, order=order)


def retract_changelog(df: DataFrame, value: str = "temperature", *, key: str = "id",
                      order: str = "seq", bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Retract encoding: an add per new result, preceded by a retraction of the old one.

    A key with n rows gives 2n - 1 messages.  The retraction carries exactly
    the values of the add it cancels.
    """
    return retract_messages(_running_count_avg(df, key, order, value, True, bucket_rows), key=key, order=order)


def latest_per_key(df: DataFrame, columns: list[str], *, key: str = "id",
                   order: str = "seq") -> DataFrame:
    """The row with the largest ``order`` per key: what last-write-wins state holds.

    ``max_by`` is combined map-side, so each task ships one row per key.
    """
    return df.groupBy(key).agg(F.max(order).alias(order), *[F.max_by(c, order).alias(c) for c in columns])


HISTORY = "id string, version long, temp double, valid_from timestamp, valid_to timestamp, seq long"


def updated_history(history: DataFrame, rows: DataFrame, *, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Apply readings to a table of all versions of each key's value.

    ``history`` has the columns ``HISTORY``; ``seq`` is that of the reading which opened
    the version, below all others for versions without one.  In order of
    ``seq``, a reading whose ``temperature`` is not the key's current value closes
    the current version at its ``arrival_time`` and opens the next.  Readings up to
    the current version's ``seq`` are skipped.  Those applied after it did not change
    the value and would not do so again, so applying readings twice changes nothing.

    Only readings up to the largest ``seq`` in the history are held against their
    key's version.  All others are new, and are shuffled once, by key: the scans
    that find, number and close the versions share that partitioning.
    """
    current = history.where("valid_to is null")
    newest = F.lit(current.select(F.max("seq")).first()[0])
    last = current.select("id", F.col("seq").alias("_last"))
    again = rows.where(F.col("seq") <= newest).join(last, "id", "left").where("_last is null or seq > _last").drop("_last")
    new = rows.where(F.coalesce(F.col("seq") > newest, F.lit(True))).unionByName(again).select(
        "id", "seq", F.col("temperature").alias("temp"), F.col("arrival_time").alias("valid_from"), F.lit(None).cast("long").alias("_first"))
    both = current.select("id", "seq", "temp", "valid_from", F.col("version").alias("_first")).unionByName(new)
    marked = keyed_running(both, ["id"], ["seq"], [Running("_before", "prev", "temp")], dedupe=True,
                           bucket_rows=bucket_rows, keep_bucket=True)
    opened = marked.where("_first is not null or not (temp <=> _before)").drop("_before")
    opened = keyed_running(opened, ["id"], ["seq"], [Running("_n", "count"), Running("_start", "max", "_first"),
                                                    Running("valid_to", "next", "valid_from")], bucket_rows=bucket_rows)
    version = (F.coalesce("_start", F.lit(1)) + F.col("_n") - 1).alias("version")
    return history.where("valid_to is not null").unionByName(opened.select("id", version, "temp", "valid_from", "valid_to", "seq"))
