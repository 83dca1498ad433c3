"""Plain row-by-row models of the keyed operators; tests compare Spark results with them."""

from __future__ import annotations

from collections import defaultdict


def distinct_in_order(rows):
    """Valid rows of (seq, id, ts, temp, ...) with repeated seq removed, in seq order."""
    seen, out = set(), []
    for r in sorted(rows, key=lambda r: r[0]):
        if r[0] in seen:
            continue
        seen.add(r[0])
        out.append(r)
    return out


def running(rows):
    """Per row: (seq, id, count, sum, max, first_ts, prev_temp, prev_sum)."""
    state = {}
    out = []
    for seq, key, ts, temp, *_ in distinct_in_order(rows):
        st = state.get(key)
        if st is None:
            st = {"n": 0, "sum": 0.0, "max": temp, "first": ts, "prev": None}
            state[key] = st
            prev_sum = None
        else:
            prev_sum = st["sum"]
        prev = st["prev"]
        st["n"] += 1
        st["sum"] += temp
        st["max"] = max(st["max"], temp)
        st["prev"] = temp
        out.append((seq, key, st["n"], st["sum"], st["max"], st["first"], prev, prev_sum))
    return out


def count_window(rows, size, slide):
    hist = defaultdict(list)
    out = []
    for seq, key, ts, temp, *_ in distinct_in_order(rows):
        hist[key].append(temp)
        n = len(hist[key])
        if n % slide == 0:
            win = hist[key][-size:]
            out.append((seq, key, n, sum(win) / len(win)))
    return out


def rising(rows, interval, initial=4.9e-324):
    """rows: (seq, id, clock_seconds, temp); returns sorted (id, fired_at_seconds)."""
    rows = distinct_in_order(rows)
    horizon = max(r[2] for r in rows)
    last, deadline, fired = {}, {}, []
    for seq, key, t, temp in rows:
        d = deadline.get(key)
        if d is not None and d <= t:
            fired.append((key, d))
            d = None
        prev = last.get(key, initial)
        if temp > prev and d is None:
            d = t + interval
        elif temp < prev and d is not None:
            d = None
        deadline[key] = d
        last[key] = temp
    for key, d in deadline.items():
        if d is not None and d <= horizon:
            fired.append((key, d))
    return sorted(fired)


def late_classes(rows, size, delay, lateness):
    out, high = [], None
    for seq, key, ts, temp, *_ in distinct_in_order(rows):
        wm = None if high is None else high - delay
        end = ts - ts % size + size
        if wm is None or wm < end:
            cls = "on_time"
        elif wm < end + lateness:
            cls = "late_accepted"
        else:
            cls = "too_late"
        out.append((seq, key, ts, end, wm, cls))
        high = ts if high is None else max(high, ts)
    return out
