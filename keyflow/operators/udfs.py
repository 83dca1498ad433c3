"""User functions with per-task setup and teardown, run on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame


def map_with_lifecycle(df: DataFrame, func: Callable[[pd.DataFrame, Any], pd.DataFrame],
                       schema: str, open_fn: Callable[[], Any] | None = None,
                       close_fn: Callable[[Any], None] | None = None) -> DataFrame:
    """Apply ``func(batch, resource)`` to every Arrow batch of every task.

    ``open_fn`` runs once per task before its first batch and ``close_fn``
    once after its last, even when the task fails, like a connection opened
    in a rich function's ``open`` and released in ``close``.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = open_fn() if open_fn else None
        try:
            for batch in batches:
                yield func(batch, resource)
        finally:
            if close_fn:
                close_fn(resource)

    return df.mapInPandas(run, schema)


def map_column(df: DataFrame, func: Callable[[pd.Series], pd.Series], return_type: str,
               input_col: str, output_col: str) -> DataFrame:
    """Add ``output_col = func(input_col)`` as an Arrow-batched pandas UDF.

    For logic no built-in column expression covers; built-ins stay in
    generated code and are preferred.
    """
    from pyspark.sql.functions import pandas_udf

    udf = pandas_udf(func, return_type)
    return df.withColumn(output_col, udf(df[input_col]))


def flat_map(df: DataFrame, func: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Zero or more output rows per input row: ``func`` maps each Arrow batch to its output rows."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield func(batch)

    return df.mapInPandas(run, schema)


def aggregate_with(df: DataFrame, keys: list[str], create: Callable[[], Any],
                   add: Callable[[Any, pd.DataFrame], Any], merge: Callable[[Any, Any], Any],
                   result: Callable[[Any], dict], schema: str) -> DataFrame:
    """User aggregate with accumulators: create, add, merge, result.

    Each task folds its rows into one accumulator per key (map-side
    combine), so only one partial per key and task is shuffled; partials
    are then merged per key.  A hot key costs one partial per task, not a
    group of all its rows.
    """
    import pickle

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict = {}
        for batch in batches:
            for key, group in batch.groupby(keys, sort=False, dropna=False):
                key = key if isinstance(key, tuple) else (key,)
                accs[key] = add(accs.get(key, create()), group)
        rows = [(*key, pickle.dumps(acc)) for key, acc in accs.items()]
        yield pd.DataFrame(rows, columns=[*keys, "_acc"])

    key_types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields
                          if f.name in keys)
    partials = df.mapInPandas(partial, f"{key_types}, _acc binary")

    def final(group: pd.DataFrame) -> pd.DataFrame:
        acc = None
        for blob in group["_acc"]:
            part = pickle.loads(blob)
            acc = part if acc is None else merge(acc, part)
        out = {k: group[k].iloc[0] for k in keys}
        out.update(result(acc))
        return pd.DataFrame([out])

    return partials.groupBy(*keys).applyInPandas(final, schema)


def apply_per_window(df: DataFrame, key: str, time_col: str, size: str,
                     func: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``func`` to all rows of each key and tumbling window of ``time_col``.

    ``func`` receives the window's rows with ``window_start`` and
    ``window_end`` columns.  A group holds one key's rows of one window.
    """
    from pyspark.sql import functions as F

    framed = (df.withColumn("_w", F.window(F.col(time_col), size))
                .withColumn("window_start", F.col("_w.start"))
                .withColumn("window_end", F.col("_w.end")).drop("_w"))
    return framed.groupBy(key, "window_start", "window_end").applyInPandas(func, schema)
