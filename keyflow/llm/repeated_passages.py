"""Passages that occur in more than one document, found by sampled seeds and exact windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.tables import written
from keyflow.llm.words import WHITE_SPACE, hash_words, mix, odd_numbers, text_slices
from keyflow.sources.tables import read_table

#: Words hashed to choose seeds by; a seed has twice as many.
GRAM = 8


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Spans of at least ``min_words`` words that also stand in another document.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.
    Rows without an id are left out; rows that share one are one document.  Words are separated by white space and A-Z count as
    a-z.  Null, empty and short texts have no spans.  A passage that repeats
    only inside one document is none.

    1. Every window of ``min_words`` words has a seed: the ``2 * GRAM`` words
       from its run of ``GRAM`` words with the smallest hash.  Equal windows
       have equal seeds, and neighbouring windows mostly share theirs.
    2. Only windows whose seed stands in several documents can repeat.  Each of
       them is hashed as a whole.
    3. Windows whose hash stands in several documents are the result.  No
       documents are paired, so the work does not depend on how many share a
       passage, or how often one of them repeats it.

    Returns ``doc_id``, ``first_word`` (from 0) and ``n_words``, one row per
    span; overlapping and touching spans of a document are joined.
    """
    if min_words < 2 * GRAM:
        raise ValueError(f"min_words must be at least {2 * GRAM}")
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    seeds = written(texts.mapInArrow(lambda batches: _seeds(batches, min_words), "hash long, doc_id long"), "repeated-passages-seeds")
    shared = _in_several(seeds).groupBy("doc_id").agg(F.collect_set("hash").alias("seeds"))
    windows = written(texts.join(shared, "doc_id").select("doc_id", "text", "seeds").mapInArrow(
        lambda batches: _windows(batches, min_words), "hash long, doc_id long, first_word long"), "repeated-passages-windows")
    return _joined(_in_several(windows).select("doc_id", "first_word", F.lit(min_words).cast("long").alias("n_words")))


def _in_several(rows: DataFrame) -> DataFrame:
    """The rows whose ``hash`` occurs with more than one ``doc_id``."""
    several = rows.groupBy("hash").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    return rows.join(several.select("hash"), "hash")


def _joined(spans: DataFrame) -> DataFrame:
    """Join the overlapping and touching spans of each document."""
    so_far = Window.partitionBy("doc_id").orderBy("first_word", "n_words")
    before = F.max(F.col("first_word") + F.col("n_words")).over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(before >= F.col("first_word"), 0).otherwise(1)
    return (
        spans.withColumn("begins", begins).withColumn("span", F.sum("begins").over(so_far))
        .groupBy("doc_id", "span").agg(
            F.min("first_word").alias("first_word"), (F.max(F.col("first_word") + F.col("n_words")) - F.min("first_word")).alias("n_words"))
        .drop("span"))


def _seeds(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in text_slices(batch.column(1)):
            hashes, bounds = hash_words(batch.column(1)[start:stop], WHITE_SPACE)
            place = np.unique(_window_seeds(hashes, bounds, min_words)[1])
            row = np.searchsorted(bounds, place, "right") - 1
            ids = np.asarray(batch.column(0)[start:stop])[row]
            seed = _running_hash(hashes)(place, place + 2 * GRAM)
            yield pa.RecordBatch.from_arrays([pa.array(seed.view(np.int64)), pa.array(ids)], names=["hash", "doc_id"])


def _windows(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in text_slices(batch.column(1)):
            hashes, bounds = hash_words(batch.column(1)[start:stop], WHITE_SPACE)
            first, place = _window_seeds(hashes, bounds, min_words)
            total = _running_hash(hashes)
            places, which = np.unique(place, return_inverse=True)
            # A seed that one document shares is shared by all that have it.
            shared = np.isin(total(places, places + 2 * GRAM).view(np.int64), np.asarray(batch.column(2)[start:stop].flatten()))
            first = first[shared[which]]
            row = np.searchsorted(bounds, first, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(total(first, first + min_words).view(np.int64)), pa.array(np.asarray(batch.column(0)[start:stop])[row]), pa.array(first - bounds[row])],
                names=["hash", "doc_id", "first_word"])


def _window_seeds(hashes: np.ndarray, bounds: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all windows inside one text, and of their seeds."""
    if len(hashes) < min_words:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    n = len(hashes) - GRAM + 1
    total = np.zeros(n, np.uint64)
    for j, factor in enumerate(odd_numbers(GRAM, 13)):
        total += hashes[j:j + n] * factor
    # The low bits hold the position: of equal hashes the first one counts.
    bits = max(24, int(n).bit_length())
    low = np.uint64((1 << bits) - 1)
    least = (mix(total) & ~low) | np.arange(n, dtype=np.uint64)
    choices = min_words - 2 * GRAM + 1  # runs of a window that a whole seed can begin with
    span = 1
    while span * 2 <= choices:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    first = np.arange(len(hashes) - min_words + 1)
    least = np.minimum(least[first], least[first + choices - span])
    inside = first + min_words <= bounds[np.searchsorted(bounds, first, "right")]
    return first[inside], (least[inside] & low).astype(np.int64)


def _running_hash(hashes: np.ndarray):
    """A function that hashes any runs of words, given their first and end positions."""
    base = 0xD6E8FEB86659FD93
    up, down = np.full(len(hashes) + 1, base, np.uint64), np.full(len(hashes) + 1, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    up, down = np.cumprod(up), np.cumprod(down)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[:-1])])
    return lambda first, end: mix((total[end] - total[first]) * down[first])


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that several rows of the ``documents`` table share."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
