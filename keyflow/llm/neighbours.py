"""Comparing every row with the rows next to it in a sorted order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.tables import written
from keyflow.llm.words import binary_column


def sorted_neighbours(rows: DataFrame, depth: int, reach: int, job: str) -> DataFrame:
    """Pairs of rows that lie within ``reach`` places and share a key prefix.

    ``rows`` has ``key`` (binary, all of one length), ``id`` and ``pos`` (both
    long, never null).  They are sorted by key, then by id and pos, over range
    partitions, so a key that a third of the rows share is spread over tasks.
    Two rows pair when their first ``depth`` bytes are equal.  The sort puts
    the longest common prefixes side by side: a crowded region is compared at
    a greater depth than a sparse one.

    The rows at both ends of every partition are compared once more with those
    of the next partition.  They number ``2 * reach`` per partition, whatever
    the size of the data.  Returns id_a, pos_a, id_b, pos_b; pairs can repeat.
    """
    order = ["key", "id", "pos"]
    out = "key binary, id_a long, pos_a long, id_b long, pos_b long"

    def compare(batches: Iterator[pa.RecordBatch], ends: bool) -> Iterator[pa.RecordBatch]:
        kept = None
        opened = False
        for batch in batches:
            if not batch.num_rows:
                continue
            now = _columns(batch)
            if ends and not opened:
                yield _edge(*(x[:reach] for x in now))
                opened = True
            if kept is not None:
                now = tuple(np.concatenate(x) for x in zip(kept, now))
            old = 0 if kept is None else len(kept[0])
            key, row_id, pos = now
            for step in range(1, reach + 1):
                later = np.arange(max(old, step), len(key))
                same = later[(key[later, :depth] == key[later - step, :depth]).all(axis=1)]
                if len(same):
                    yield pa.RecordBatch.from_arrays(
                        [pa.nulls(len(same), pa.binary()), *map(pa.array, (row_id[same - step], pos[same - step], row_id[same], pos[same]))],
                        names=["key", "id_a", "pos_a", "id_b", "pos_b"])
            kept = tuple(x[-reach:].copy() for x in now)
        if ends and kept is not None:
            yield _edge(*kept)

    found = written(
        rows.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(lambda batches: compare(batches, True), out), job)
    edges = found.where("key is not null").select("key", F.col("id_a").alias("id"), F.col("pos_a").alias("pos")).distinct()
    across = edges.repartition(1).sortWithinPartitions(*order).mapInArrow(lambda batches: compare(batches, False), out)
    return found.where("key is null").unionByName(across).drop("key")


def _columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    key = batch.column(0).cast(pa.large_binary())
    at = np.frombuffer(key.buffers()[1], np.int64)[key.offset:key.offset + len(key) + 1]
    data = np.frombuffer(key.buffers()[2], np.uint8)[at[0]:at[-1]]
    return data.reshape(len(key), -1), np.asarray(batch.column(1)), np.asarray(batch.column(2))


def _edge(key: np.ndarray, row_id: np.ndarray, pos: np.ndarray) -> pa.RecordBatch:
    none = pa.nulls(len(row_id), pa.int64())
    return pa.RecordBatch.from_arrays(
        [binary_column(key), pa.array(row_id), pa.array(pos), none, none],
        names=["key", "id_a", "pos_a", "id_b", "pos_b"])
