"""State that some rows set and all others keep, and values carried over from another input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.scan import DEFAULT_BUCKET_ROWS, Running, keyed_running


def state_changes(df: DataFrame, sets: Column, initial: str, *, key: str = "id", order: str = "seq",
                  dedupe: bool = True, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Rows that change their key's state.

    ``sets`` is the state that a row sets, or null if it keeps the state as it
    is.  Rows that keep it are dropped before anything is shuffled; of the
    others, those count whose state differs from the one set before.  Adds the
    column ``state``, after the change.
    """
    rows = df.withColumn("state", sets).where(F.col("state").isNotNull())
    rows = keyed_running(rows, [key], [order], [Running("_was", "prev", "state")], dedupe=dedupe, bucket_rows=bucket_rows)
    return rows.where(F.col("state") != F.coalesce("_was", F.lit(initial))).drop("_was")


def with_latest(rows: DataFrame, updates: DataFrame, clock: str, update_clock: str, ties: Sequence[str] = (), *,
                key: str = "id", unique: str | None = None, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Add ``latest``: the last update of the row's key at or before the row's ``clock``.

    Both inputs are put in one order of time, updates ahead of rows at the same
    instant, and the greatest update so far is carried into the rows.  Of
    updates at one instant, that with the greatest ``ties`` columns wins.
    ``latest`` is a struct of ``update_clock``, ``ties`` and the other columns
    of ``updates``; it is null where no update came before.  Every row is returned once;
    with ``unique``, copies (rows that share that column's value) are returned once too.
    """
    first = [update_clock, *ties]
    update = F.struct(*first, *(c for c in updates.columns if c not in [*first, key]))
    row = F.struct(*(c for c in rows.columns if c != key))
    both = updates.select(key, F.unix_micros(update_clock).alias("_at"), F.lit(0).alias("_side"), update.alias("_update")).unionByName(
        rows.select(key, F.unix_micros(clock).alias("_at"), F.lit(1).alias("_side"), row.alias("_row"),
                    *([F.col(unique).alias("_unique")] if unique else [])), allowMissingColumns=True)
    order = ["_at", "_side", *(["_unique"] if unique else [])]
    merged = keyed_running(both, [key], order, [Running("latest", "max", "_update")], dedupe=bool(unique), bucket_rows=bucket_rows)
    return merged.where("_side = 1").select(key, "_row.*", "latest").select(*rows.columns, "latest")
