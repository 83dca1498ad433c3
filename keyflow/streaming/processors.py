"""The live rising-temperature alert, a stateful processor with processing-time timers.

Timers need Spark's state store (RocksDB).  What a stream computes without
timers is in :mod:`keyflow.streaming.continued`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import DoubleType, LongType, StructField, StructType


def new_rows(rows: Iterator[pd.DataFrame], last: int | None) -> pd.DataFrame:
    """A key's rows of this batch in order, without copies and rows already applied."""
    pdf = pd.concat(list(rows), ignore_index=True).sort_values("seq", kind="stable").drop_duplicates("seq")
    return pdf if last is None else pdf[pdf["seq"] > last]


class RisingAlertProcessor(StatefulProcessor):
    """Processing-time alert: the key's value rose and did not fall for ``interval_ms``.

    A rise with no pending timer registers one at now + interval, a fall
    deletes it, and an expired timer emits the alert.  All rows of a micro-batch
    share one ``now``, so of a key's rises and falls in it only the timer that is
    left counts; the state store is told of that one alone.
    """

    OUTPUT = "id string, fired_at timestamp, message string"

    def __init__(self, interval_seconds: int = 10, initial: float = 4.9e-324,
                 message_prefix: str = "连续", message_suffix: str = "s上升") -> None:
        self.interval_ms = interval_seconds * 1000
        self.initial = initial
        self.message = f"{message_prefix}{interval_seconds}{message_suffix}"

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState(
            "rise", StructType([StructField("seq", LongType()), StructField("last", DoubleType()),
                                StructField("timer", LongType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        state = self.state.get() if self.state.exists() else None
        pdf = new_rows(rows, state[0] if state else None)
        if pdf.empty:
            return
        last = state[1] if state else self.initial
        timer = state[2] if state else None
        now = timerValues.getCurrentProcessingTimeInMs()
        if timer is not None and timer <= now:
            # New rows are handled ahead of expired timers; a fall among them
            # must not take back an alert that was due before it arrived.
            self.handle.deleteTimer(timer)
            yield self._alert(key, timer)
            timer = None
        values = np.concatenate([[last], pdf["temperature"].to_numpy(dtype=float)])
        rises, falls = values[1:] > values[:-1], np.flatnonzero(values[1:] < values[:-1])
        if falls.size:
            if timer is not None:
                self.handle.deleteTimer(timer)
                timer = None
            rises = rises[falls[-1] + 1:]
        if timer is None and rises.any():
            timer = now + self.interval_ms
            self.handle.registerTimer(timer)
        self.state.update((int(pdf["seq"].iloc[-1]), float(values[-1]), timer))

    def _alert(self, key, fired: int) -> pd.DataFrame:
        return pd.DataFrame({"id": [key[0]], "fired_at": [pd.Timestamp(fired, unit="ms", tz="UTC")],
                             "message": [key[0] + self.message]})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        fired = expiredTimerInfo.getExpiryTimeInMs()
        if self.state.exists():
            seq, last, _ = self.state.get()
            self.state.update((seq, last, None))
        yield self._alert(key, fired)

    def close(self) -> None:
        pass
