"""Keyed alerts: temperature jumps and sustained rises."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.scan import DEFAULT_BUCKET_ROWS, HotKeys, Running, find_hot_keys, keyed_running

# Smallest positive double: the "last temperature" a key starts from, so a
# key's first reading counts as a rise unless it is zero or negative.
DOUBLE_MIN_VALUE = 4.9e-324

# Alert text: the id, then "rose for <interval>s running" in the original wording.
RISING_MESSAGE_PREFIX = "连续"
RISING_MESSAGE_SUFFIX = "s上升"


def jump_alert(df: DataFrame, threshold: float = 10.0, *, key: str = "id",
               order: str = "seq", value: str = "temperature", dedupe: bool = True,
               keep: Sequence[str] = (), bucket_rows: int = DEFAULT_BUCKET_ROWS,
               hot: HotKeys | None = None) -> DataFrame:
    """Rows whose value differs from the key's previous value by strictly more than ``threshold``.

    State moves on at every row, alerting or not; a key's first row is silent.
    ``keep`` names further columns of the alerting row to return.
    """
    out = keyed_running(df.select(order, key, value, *keep), [key], [order],
                        [Running(f"previous_{value}", "prev", value)],
                        dedupe=dedupe, bucket_rows=bucket_rows, hot=hot)
    prev = F.col(f"previous_{value}")
    return (out.where(prev.isNotNull() & (F.abs(F.col(value) - prev) > F.lit(threshold)))
               .select(order, key, prev, value, *keep))


def rising_alert(df: DataFrame, interval_seconds: int = 10, *, key: str = "id",
                 order: str = "seq", clock: str = "arrival_time", value: str = "temperature",
                 initial: float = DOUBLE_MIN_VALUE, dedupe: bool = True,
                 bucket_rows: int = DEFAULT_BUCKET_ROWS, hot: HotKeys | None = None) -> DataFrame:
    """Alert when a key's value rose and did not fall for ``interval_seconds``.

    Per key in ``order``, at clock time ``t``: a deadline at or before ``t``
    fires; then a rise with no deadline sets ``t + interval``, a fall
    clears a deadline, an equal value does neither.  After the input,
    deadlines up to the horizon (the largest clock value) fire.

    Every fall leaves the key with no deadline, and so does a row whose
    clock is at least ``interval`` past every earlier clock value of the
    key (any pending deadline fires there).  The rows between two such
    points form independent runs: a key's sustained rise within one burst.
    Falls, gaps and rises are numbered with the skew-safe scan.  Rows after a
    rise only matter by their latest clock value, so each rise is first reduced
    to one step; a sensor stuck at one value adds none.  The steps of a run,
    ever higher values, are then folded in order, and the runs of one hot key
    are spread across tasks.  A deadline pending at the end of a run fires when
    it is at or before the horizon; if the run ended at a gap, the next
    row's clock, and so the horizon, is past it.
    """
    interval_us = int(interval_seconds) * 1_000_000
    # The clock is converted after the scan, so that a jump alert over the same rows can share its shuffle.
    rows = df.select(order, key, value, clock)
    with_prev = keyed_running(rows, [key], [order], [Running("_prev", "prev", value),
                                                    Running("_tmax", "prev_max", clock)],
                              dedupe=dedupe, bucket_rows=bucket_rows, keep_bucket=True, hot=hot)
    with_prev = with_prev.withColumn("_t", F.unix_micros(clock)).drop(clock)
    prev = F.coalesce(F.col("_prev"), F.lit(initial))
    gap = F.col("_tmax").isNotNull() & (F.col("_t") >= F.unix_micros("_tmax") + F.lit(interval_us))
    flagged = (with_prev.withColumn("_rise", (F.col(value) > prev).cast("int"))
                        .withColumn("_fall", (F.col(value) < prev).cast("int"))
                        .withColumn("_gap", gap.cast("int")))
    numbered = keyed_running(flagged, [key], [order], [Running("_falls", "sum", "_fall"),
                                                       Running("_gaps", "sum", "_gap"),
                                                       Running("_step", "sum", "_rise")],
                             bucket_rows=bucket_rows)
    # A fall closes its run (it is the run's last row); a gap opens a new one.
    numbered = numbered.withColumn("_run", F.col("_falls") - F.col("_fall") + F.col("_gaps"))

    horizon = rows.select(F.unix_micros(F.max(clock))).scalar()
    rose = F.col("_rise") == 1
    steps = numbered.groupBy(key, "_run", "_step").agg(
        F.max(F.when(rose, F.col("_t"))).alias("t"), F.max(F.when(~rose, F.col("_t"))).alias("until"),
        (F.max("_fall") == 1).alias("fall"))
    runs = steps.groupBy(key, "_run").agg(
        F.array_sort(F.collect_list(F.struct("_step", "t", "until", "fall"))).alias("_steps"))

    none = F.lit(None).cast("bigint")
    start = F.struct(none.alias("d"), F.array().cast("array<bigint>").alias("fires"))

    def fire(acc, clock):
        due = F.coalesce(acc["d"] <= clock, F.lit(False))
        return F.when(due, none).otherwise(acc["d"]), \
            F.when(due, F.concat(acc["fires"], F.array(acc["d"]))).otherwise(acc["fires"])

    def step(acc, x):
        d, fires = fire(acc, x["t"])
        risen = F.struct(F.coalesce(d, x["t"] + F.lit(interval_us)).alias("d"), fires.alias("fires"))
        d, fires = fire(risen, x["until"])
        return F.struct(F.when(~x["fall"], d).alias("d"), fires.alias("fires"))

    folded = runs.select(key, F.aggregate("_steps", start, step).alias("_s"))
    pending = F.col("_s.d")
    fires = F.when(pending.isNotNull() & (pending <= horizon),
                   F.concat(F.col("_s.fires"), F.array(pending))).otherwise(F.col("_s.fires"))
    message = F.concat(F.col(key), F.lit(f"{RISING_MESSAGE_PREFIX}{interval_seconds}{RISING_MESSAGE_SUFFIX}"))
    return (folded.select(key, F.explode(fires).alias("_fire"))
                  .select(key, F.timestamp_micros("_fire").alias("fired_at"), message.alias("message")))


def incidents(feed: DataFrame, gap_seconds: int = 600, *, key: str = "id", clock: str = "alert_time",
              bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Join a key's alerts into incidents.

    An alert more than ``gap_seconds`` after the key's alert before it opens an
    incident.  Alerts of one instant are counted together first.  ``feed`` has
    the labels ``jump`` and ``rising``.  Returns ``started_at``, ``ended_at``,
    ``n_jump`` and ``n_rising``, one row per incident.
    """
    # Looked for among the alerts, which are no fewer than the moments and need no grouping first.
    hot = find_hot_keys(feed.select(key, F.unix_micros(clock).alias("_t")), [key], "_t", bucket_rows)
    moments = feed.groupBy(key, F.unix_micros(clock).alias("_t")).agg(
        F.count_if(F.col("label") == "jump").alias("n_jump"), F.count_if(F.col("label") == "rising").alias("n_rising"))
    marked = keyed_running(moments, [key], ["_t"], [Running("_before", "prev", "_t")], bucket_rows=bucket_rows, keep_bucket=True, hot=hot)
    opens = F.when(F.col("_t") - F.col("_before") <= gap_seconds * 1_000_000, 0).otherwise(1)
    numbered = keyed_running(marked.withColumn("_opens", opens), [key], ["_t"], [Running("_incident", "sum", "_opens")], bucket_rows=bucket_rows)
    return numbered.groupBy(key, "_incident").agg(
        F.timestamp_micros(F.min("_t")).alias("started_at"), F.timestamp_micros(F.max("_t")).alias("ended_at"),
        F.sum("n_jump").alias("n_jump"), F.sum("n_rising").alias("n_rising")).drop("_incident")
