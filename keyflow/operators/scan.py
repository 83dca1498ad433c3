"""Running aggregates in arrival order that stay balanced under key skew.

A per-record keyed operator (running count, running sum, rolling maximum,
"previous reading") is naturally written as a window function partitioned
by the key.  That puts every row of a key in one task, so a sensor holding
a third of all readings would make one task read a third of the data.

Only hot keys need more than that, so only they are split:

1. One small aggregate counts the rows per key.  A key is hot with more than
   ``bucket_rows`` rows and more than its fair share of the whole; there are at
   most ten such keys per shuffle partition, a bound that holds for any input.
   Each hot key's arrival order is cut into buckets between its 0.1 % and
   99.9 % quantiles, so a few far-off order values do not empty the others.
   All other keys keep one bucket.
2. Within each ``(key, bucket)`` partition, a window function computes the
   running values from the bucket's first row.  Without hot keys this is the
   whole plan: one shuffle of the rows and one window.
3. For hot keys, a per-bucket summary is scanned in bucket order to give each
   bucket the aggregate of all earlier ones.  It has at most twenty rows per
   shuffle partition, so it is broadcast back to the rows.  Copy-insensitive
   values (max, first, previous) are summarised straight from the input as
   a map-side-combined aggregate; counts and sums over de-duplicated rows
   are summarised from a window over the hot keys' rows alone.

A scan without a key cuts the arrival order of all rows in the same way, into
at most ``max_buckets`` buckets.

Redelivered copies (rows repeating an order value) can be dropped inside
the same partitioning, which saves the separate de-duplication shuffle.
Sums are chained so that a row's "previous running sum" is bit-for-bit the
running sum emitted for the row before it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

DEFAULT_BUCKET_ROWS = 1 << 20
DEFAULT_MAX_BUCKETS = 1 << 20
# A global scan (no key) puts a whole bucket in one task, so its buckets are
# smaller; its summary is still bounded by max_buckets rows.
GLOBAL_BUCKET_ROWS = 1 << 16

# Internal column names; they are dropped before results are returned.
_B = "_kf_bucket"
_P = "_kf_pos"
_N = "_kf_bucket_rows"
_WHOLE = -1  # bucket of the keys that are not split
_OUTER = [0.001, 0.999]  # quantiles of the order column between which buckets are cut

_KINDS = {"count", "sum", "prev_sum", "max", "first", "prev", "prev_max", "next"}


@dataclass(frozen=True)
class Running:
    """One running value to add.

    ``kind`` is one of

    * ``count``: rows of the key up to and including this one;
    * ``sum``: running sum of ``column``;
    * ``prev_sum``: running sum at the key's previous row (null for the first);
    * ``max``: running maximum of ``column``;
    * ``prev_max``: maximum of ``column`` over the key's earlier rows only;
    * ``first``: ``column`` at the key's first row;
    * ``prev``: ``column`` at the key's previous row (null for the first);
    * ``next``: ``column`` at the key's next row (null for the last).
    """

    name: str
    kind: str
    column: str | None = None

    def __post_init__(self) -> None:
        if self.kind not in _KINDS:
            raise ValueError(f"unknown running kind {self.kind!r}")
        if self.kind != "count" and self.column is None:
            raise ValueError(f"{self.kind} needs a column")


@dataclass(frozen=True)
class HotKeys:
    """Order bounds and bucket count of the keys to split; ``bounds`` is None without any."""

    bounds: DataFrame | None


def _clamped_bucket(o: Column, lo: Column, hi: Column, n_buckets: Column) -> Column:
    """Equal-width bucket of ``o`` between ``lo`` and ``hi``; values outside go to the end buckets."""
    inside = F.greatest(F.least(o, hi), lo) - lo
    width = F.ceil((hi - lo + F.lit(1)) / n_buckets)
    return F.least((inside / width).cast("bigint"), n_buckets - F.lit(1))


def order_bucket(df: DataFrame, order_col: str, bucket_rows: int = DEFAULT_BUCKET_ROWS,
                 max_buckets: int = DEFAULT_MAX_BUCKETS) -> Column:
    """A bucket number that is non-decreasing in ``order_col``.

    The bounds (outer quantiles and count of the order column) are computed
    once, by a small aggregate job over ``df`` (the order column plus whatever
    its filters need), and enter the plan as literals, so every branch of
    the plan buckets identically.
    """
    return _order_buckets(df, order_col, bucket_rows, max_buckets)[0]


def _order_buckets(df: DataFrame, order_col: str, bucket_rows: int, max_buckets: int) -> tuple[Column, int]:
    """The column of :func:`order_bucket` and the number of buckets."""
    if bucket_rows < 1 or max_buckets < 1:
        raise ValueError("bucket_rows and max_buckets must be positive")
    o = F.col(order_col)
    bounds, n = df.select(F.percentile_approx(o, _OUTER, 10_000), F.count(o)).first()
    if not n:
        return F.lit(0).cast("bigint"), 1
    n_buckets = min(max_buckets, -(-n // bucket_rows))
    bucket = _clamped_bucket(o, *(F.lit(x).cast("bigint") for x in (*bounds, n_buckets)))
    # Non-nullable, so a join on it infers no filter on one side only and
    # both branches of a plan can share one shuffle.
    return F.coalesce(bucket, F.lit(0).cast("bigint")), n_buckets


def _hot_keys(df: DataFrame, keys: list[str], order_col: str, bucket_rows: int) -> DataFrame | None:
    """Order bounds and bucket count of every key to split, or None without any.

    Fewer than ``most`` keys can hold more than ``1 / most`` of the rows, so the
    ``most`` largest keys include them all; smaller keys fit one task.
    """
    if bucket_rows < 1:
        raise ValueError("bucket_rows must be positive")
    spark = df.sparkSession
    most = 10 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_kf_n")).where(F.col("_kf_n") > bucket_rows)
    hot = counts.orderBy(F.desc("_kf_n")).limit(most).collect()
    if not hot:
        return None
    rows_each = max(bucket_rows, -(-sum(r["_kf_n"] for r in hot) // most))
    schema = counts.schema
    sizes = spark.createDataFrame([(*r[:-1], -(-r["_kf_n"] // rows_each)) for r in hot], schema)
    bounds = (df.join(F.broadcast(sizes), keys).groupBy(*keys, "_kf_n")
                .agg(F.percentile_approx(order_col, _OUTER, 10_000).alias("q"))
                .select(*keys, "_kf_n", F.col("q")[0].alias("_kf_lo"), F.col("q")[1].alias("_kf_hi")))
    return spark.createDataFrame(bounds.collect(), bounds.schema)


def find_hot_keys(df: DataFrame, keys: Sequence[str], order_col: str, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> HotKeys:
    """Look for hot keys once, for several scans over the same rows."""
    return HotKeys(_hot_keys(df, list(keys), order_col, bucket_rows))


def _with_bucket(df: DataFrame, keys: list[str], order_col: str, bucket_rows: int,
                 max_buckets: int, known: HotKeys | None = None) -> tuple[DataFrame, bool]:
    """``df`` with its bucket column, and whether any rows are split into buckets.

    Rows of keys that are not split have bucket ``_WHOLE``.  The column's
    metadata says whether there are others, for a later scan over its output,
    and into how many tasks a scan without a key deals its buckets.
    """
    if _B in df.columns:
        return df, df.schema[_B].metadata["split"]
    tasks = 1
    if not keys:
        bucket, n_buckets = _order_buckets(df, order_col, min(bucket_rows, GLOBAL_BUCKET_ROWS), max_buckets)
        split, tasks = True, min(n_buckets, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    else:
        hot = known.bounds if known else _hot_keys(df, keys, order_col, bucket_rows)
        bucket, split = F.lit(_WHOLE).cast("bigint"), hot is not None
        if split:
            columns = df.columns
            df = df.join(F.broadcast(hot), keys, "left").select(*columns, "_kf_n", "_kf_lo", "_kf_hi")
            cut = _clamped_bucket(F.col(order_col), F.col("_kf_lo"), F.col("_kf_hi"), F.col("_kf_n"))
            bucket = F.when(F.col("_kf_n").isNotNull(), cut).otherwise(bucket)
            bucket = F.coalesce(bucket, F.lit(_WHOLE).cast("bigint"))
    df = df.withColumn(_B, bucket).withMetadata(_B, {"split": split, "tasks": tasks})
    return df.drop("_kf_n", "_kf_lo", "_kf_hi"), split


def dealt_by(rows: DataFrame, keys: Sequence[str]) -> list[str]:
    """Columns by which a scan with ``keep_bucket`` left its rows in tasks; grouping by them needs no shuffle and no sort."""
    return [*keys, _B] if rows.schema[_B].metadata["split"] else [*keys]


def _windowed(rows: DataFrame, part: list[str], order: list[str], dedupe: bool) -> tuple[DataFrame, WindowSpec]:
    """Rows that repeat all order values dropped, and the window over each part."""
    w = Window.partitionBy(*part).orderBy(*order)
    if dedupe:
        same = [F.lag(c).over(w) == F.col(c) for c in order]
        repeat = F.coalesce(reduce(and_, same), F.lit(False))
        rows = rows.withColumn("_kf_repeat", repeat).where(~F.col("_kf_repeat")).drop("_kf_repeat")
    return rows, w


def _with_values(rows: DataFrame, part: list[str], order: list[str], specs: Sequence[Running], dedupe: bool) -> DataFrame:
    """Each row's position and running values within its part."""
    rows, w = _windowed(rows, part, order, dedupe)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    values = {"sum": lambda c: F.sum(c).over(upto),
              "prev_sum": lambda c: F.sum(c).over(before),
              "max": lambda c: F.max(c).over(upto),
              "prev_max": lambda c: F.max(c).over(before),
              "first": lambda c: F.first(c).over(upto),
              "prev": lambda c: F.lag(c).over(w),
              # In a struct, so that a null at the next row differs from no next row in the bucket.
              "next": lambda c: F.lead(F.struct(F.col(c).alias("v"))).over(w)}
    return rows.select("*", F.row_number().over(w).alias(_P),
                       *[values[s.kind](s.column).alias(f"_kf_w_{s.name}") for s in specs if s.kind != "count"],
                       *[F.sum(s.column).over(upto).alias(f"_kf_t_{s.name}") for s in specs if s.kind == "prev_sum"])


def keyed_running(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  specs: Sequence[Running], *, dedupe: bool = False,
                  bucket_rows: int = DEFAULT_BUCKET_ROWS,
                  max_buckets: int = DEFAULT_MAX_BUCKETS, keep_bucket: bool = False,
                  per_bucket: bool = False, hot: HotKeys | None = None) -> DataFrame:
    """Add running values per key in ``order``; see the module notes.

    ``keys`` may be empty for one global running value (its bucket summary
    holds at most ``max_buckets`` rows and is broadcast).  ``order`` must
    be unique per key once ``dedupe`` has removed rows repeating all its
    columns (rows with a null there repeat none).  Returns ``df``'s columns plus one column per spec.

    With ``keep_bucket`` the bucket column is kept in the output; a second
    scan over that output then reuses it, and with it the partitioning, so
    chained scans shuffle the rows only once.  With ``per_bucket`` the values start
    anew in every bucket.  That saves running all windows a second time for the
    summary, where the caller can link the buckets of a key once their rows are reduced.
    ``hot`` takes the result of :func:`find_hot_keys`, which saves looking for them here.
    """
    keys, order = list(keys), list(order)
    base_cols = [c for c in df.columns if c != _B]
    chained = _B in df.columns
    bucketed, split = _with_bucket(df, keys, order[0], bucket_rows, max_buckets, hot)
    part = [*keys, _B] if split else keys
    linked = split and not per_bucket
    tasks = bucketed.schema[_B].metadata["tasks"]
    # A set number of tasks: adaptive coalescing would join buckets, and a task's
    # sort would hold many times the rows of one.
    dealt = bucketed.repartition(tasks, _B) if tasks > 1 and not chained else bucketed
    rows = _with_values(dealt, part, order, specs, dedupe)
    summary_aggs = [F.max(_P).alias(_N)]
    order_key = F.struct(*[F.col(c) for c in order])
    raw_aggs = [F.count(F.lit(1)).alias(_N)]
    for s in specs:
        c, total = F.col(s.column) if s.column else None, f"_kf_t_{s.name}"
        if s.kind in ("sum", "prev_sum"):
            summary_aggs.append(F.max_by(f"_kf_w_{s.name}" if s.kind == "sum" else total, _P).alias(total))
            raw_aggs.append(F.sum(c).alias(total))
        elif s.kind in ("max", "prev_max"):
            summary_aggs.append(F.max(c).alias(total))
            raw_aggs.append(F.max(c).alias(total))
        elif s.kind == "first":
            summary_aggs.append(F.min_by(c, _P).alias(total))
            raw_aggs.append(F.min_by(c, order_key).alias(total))
        elif s.kind == "prev":
            summary_aggs.append(F.max_by(c, _P).alias(total))
            raw_aggs.append(F.max_by(c, order_key).alias(total))
        elif s.kind == "next":
            summary_aggs.append(F.min_by(F.struct(c.alias("v")), _P).alias(total))
            raw_aggs.append(F.min_by(F.struct(c.alias("v")), order_key).alias(total))

    if linked:
        rows = rows.join(F.broadcast(_earlier_buckets(bucketed, rows, keys, part, order, specs, summary_aggs,
                                                      raw_aggs, dedupe, chained)), on=part, how="left")
    earlier = F.coalesce(F.col("_kf_p_count"), F.lit(0)) if linked else F.lit(0)
    pos = F.col(_P)
    out = [F.col(c) for c in base_cols]
    if linked and "_kf_last" in rows.columns:
        # Never the case, but keeps both branches reading the same columns.
        out = [c if n in part else F.when(pos > 0, c).otherwise(F.col(f"_kf_last.{n}")).alias(n)
               for n, c in zip(base_cols, out)]
    for s in specs:
        if s.kind == "count":
            out.append((earlier + pos).alias(s.name))
            continue
        value = F.col(f"_kf_w_{s.name}")
        if linked:
            p = F.col(f"_kf_p_{s.name}")
            if s.kind in ("sum", "prev_sum"):
                total = F.when(p.isNull(), value).otherwise(p + value)
                value = F.when(pos == 1, p).otherwise(total) if s.kind == "prev_sum" else total
            elif s.kind in ("max", "prev_max"):
                value = F.greatest(p, value)
            elif s.kind == "first":
                value = F.when(earlier > 0, p).otherwise(value)
            elif s.kind == "next":
                value = F.coalesce(value, p)
            else:  # prev
                value = F.when(pos == 1, p).otherwise(value)
        out.append((value["v"] if s.kind == "next" else value).alias(s.name))
    if keep_bucket:
        out.append(F.col(_B))
    return rows.select(*out)


def _earlier_buckets(bucketed: DataFrame, rows: DataFrame, keys: list[str], part: list[str],
                     order: list[str], specs: Sequence[Running], summary_aggs: list[Column], raw_aggs: list[Column],
                     dedupe: bool, chained: bool) -> DataFrame:
    """Per bucket of a split key, the aggregates of all its earlier buckets (``next``: the later bucket's first value).

    When every value is exact on the raw rows (no copies to drop, or only
    copy-insensitive values such as max, first and previous), the summary is a
    partial/final aggregate of the input that shuffles only one partial row
    per task and bucket.  Otherwise it is aggregated from windowed rows, so that
    the sum totals chain exactly with the row values.  With keys, these are the rows
    of the split ones alone, shuffled with no more columns than the values need.
    Without keys, or where an earlier scan has partitioned the input, all rows share one shuffle.
    """
    copy_safe = {"max", "prev_max", "first", "prev", "next"}
    raw_ok = (not chained and not any(s.kind == "prev_sum" for s in specs)
              and (not dedupe or all(s.kind in copy_safe for s in specs)))
    prefix = [*part]
    if raw_ok:
        summary = bucketed.where(F.col(_B) != _WHOLE).groupBy(*part).agg(*raw_aggs)
    elif keys and not chained:
        summary = _with_values(bucketed.where(F.col(_B) != _WHOLE), part, order, specs, dedupe).groupBy(*part).agg(*summary_aggs)
    else:
        # The summary also carries the bucket's last row.  The output refers to
        # it, so column pruning leaves both branches reading the same columns
        # and Spark reuses the single shuffle of the rows for both.  For the
        # same reason whole keys are dropped by an aggregated value, which is
        # not pushed below the shuffle.
        carried = [c for c in bucketed.columns if c not in part]
        if carried:
            summary_aggs = [*summary_aggs, F.max_by(F.struct(*carried), _P).alias("_kf_last")]
            prefix.append("_kf_last")
        summary = rows.groupBy(*part).agg(*summary_aggs, F.max(_B).alias("_kf_max"))
        if keys:
            summary = summary.where(F.col("_kf_max") != _WHOLE)
    ws = (Window.partitionBy(*keys) if keys else Window).orderBy(_B)
    upto = ws.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    prefix.append(F.coalesce(F.sum(_N).over(before), F.lit(0)).alias("_kf_p_count"))
    sums = [s.name for s in specs if s.kind in ("sum", "prev_sum")]
    for s in specs:
        t = F.col(f"_kf_t_{s.name}")
        if s.name in sums:
            prefix.append(F.sum(t).over(upto).alias(f"_kf_i_{s.name}"))
        elif s.kind in ("max", "prev_max"):
            prefix.append(F.max(t).over(before).alias(f"_kf_p_{s.name}"))
        elif s.kind == "first":
            prefix.append(F.first(t).over(before).alias(f"_kf_p_{s.name}"))
        elif s.kind == "prev":
            prefix.append(F.lag(t).over(ws).alias(f"_kf_p_{s.name}"))
        elif s.kind == "next":
            prefix.append(F.lead(t).over(ws).alias(f"_kf_p_{s.name}"))
    summary = summary.select(*prefix)
    for name in sums:
        # Exclusive prefix as the previous bucket's inclusive prefix, so the
        # additions chain exactly like the per-row running sums.
        summary = summary.withColumn(f"_kf_p_{name}", F.lag(f"_kf_i_{name}").over(ws))
    return summary.drop(*[f"_kf_i_{name}" for name in sums])


def keyed_count_window_mean(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                            value: str, size: int, slide: int, *, dedupe: bool = False,
                            bucket_rows: int = DEFAULT_BUCKET_ROWS,
                            max_buckets: int = DEFAULT_MAX_BUCKETS) -> DataFrame:
    """Count-window mean per key: at every ``slide``-th row, the mean of the last ``size``.

    Adds ``n`` (the row's number within its key) and ``avg_<value>`` and
    keeps only rows whose ``n`` is a multiple of ``slide``; early windows
    hold fewer than ``size`` rows.  Rows near the start of a bucket take the
    values they miss from a carry of at most ``size - 1`` values per bucket,
    built from the tails of the preceding buckets, so no key is gathered
    in one place.
    """
    if size < 1 or slide < 1:
        raise ValueError("size and slide must be positive")
    keys, order = list(keys), list(order)
    base_cols = df.columns
    bucketed, split = _with_bucket(df, keys, order[0], bucket_rows, max_buckets)
    part = [*keys, _B] if split else keys
    rows, w = _windowed(bucketed, part, order, dedupe)
    v = F.col(value)
    last = w.rowsBetween(-(size - 1), 0)
    rows = rows.withColumn(_P, F.row_number().over(w))
    if not split:
        out = rows.select(*base_cols, F.col(_P).alias("n"), F.avg(v).over(last).alias(f"avg_{value}"))
        return out.where(F.col("n") % slide == 0)
    rows = (rows.withColumn("_kf_in_sum", F.sum(v).over(last))
                .withColumn(_N, F.count(F.lit(1)).over(Window.partitionBy(*part))))
    keep = size - 1
    tail_item = F.struct(*[F.col(c) for c in order], v.alias("_kf_v"))
    summary = (rows.where(F.col(_B) != _WHOLE).groupBy(*part)
               .agg(F.max(_N).alias(_N),
                    F.transform(
                        F.array_sort(F.collect_list(
                            F.when(F.col(_P) > F.col(_N) - keep, tail_item))),
                        lambda x: x["_kf_v"]).alias("_kf_tail")))
    ws = (Window.partitionBy(*keys) if keys else Window).orderBy(_B)
    carry = F.flatten(F.collect_list("_kf_tail").over(ws.rowsBetween(-keep, -1))) if keep else F.array().cast("array<double>")
    summary = summary.select(
        *part,
        F.coalesce(F.sum(_N).over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_kf_p_count"),
        carry.alias("_kf_carry"))
    summary = summary.withColumn(
        "_kf_carry",
        F.slice("_kf_carry", F.greatest(F.size("_kf_carry") - F.lit(keep) + 1, F.lit(1)), max(keep, 1)))
    joined = rows.join(F.broadcast(summary), on=part, how="left")
    pos = F.col(_P)
    carry_col = F.coalesce("_kf_carry", F.array().cast("array<double>"))
    k = F.least(F.greatest(F.lit(size) - pos, F.lit(0)), F.size(carry_col))
    carried = F.when(k > 0, F.aggregate(F.slice(carry_col, F.size(carry_col) - k + 1, F.greatest(k, F.lit(1))),
                                        F.lit(0.0), lambda acc, x: acc + x)).otherwise(F.lit(0.0))
    n = (F.coalesce("_kf_p_count", F.lit(0)) + pos).alias("n")
    mean = ((F.col("_kf_in_sum") + carried) / (F.least(pos, F.lit(size)) + k)).alias(f"avg_{value}")
    return (joined.select(*[F.col(c) for c in base_cols], n, mean)
            .where(F.col("n") % slide == 0))
