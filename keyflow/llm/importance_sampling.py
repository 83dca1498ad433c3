"""Drawing documents that resemble a target collection, by hashed runs of words."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.tables import written
from keyflow.llm.words import PUNCTUATION
from keyflow.sources.tables import read_table

#: Buckets of hashed features; counts and gains are tables of this length.
BUCKETS = 10_000
#: Words in the longest feature.
WIDTH = 3
#: Bytes of a text whose words are held as Python objects at once.
PIECE_BYTES = 1 << 20

#: Byte by byte: A-Z become a-z, separators become spaces.
_TABLE = bytes(0x20 if byte in PUNCTUATION and not 0x41 <= byte <= 0x5A else byte for byte in range(256)).lower()
#: ``monotonically_increasing_id`` numbers the partition above these bits and its rows in them.
_ROW_BITS = 33


def importance_sample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` % of the documents, preferring those that resemble ``target``.

    Both tables have ``text``, ``docs`` also ``doc_id`` (long); other columns
    are ignored.  A-Z count as a-z; ASCII digits, letters and all non-ASCII
    characters form words.  The features of a text are all its runs of one to
    three words, hashed to ``BUCKETS`` buckets.

    1. One pass per table counts the features of each bucket.
    2. A bucket gains ``1000 * ln`` of its share in the target over its share
       in the documents, each count raised by one.  The weight of a document
       is the sum over its features; without words it is 0.
    3. Gumbel noise, fixed by ``seed`` and ``doc_id``, is added to the weights.
       Taking the highest sums draws documents without replacement, with
       chances in proportion to the exponential of their weight.

    Documents with fewer than ``min_words`` words or without an id are scored
    but never drawn, nor counted in the percentage.  Rows that repeat an id are
    documents of their own.  Ties go to the smaller id.  Returns ``doc_id``,
    ``n_features``, ``weight``, ``score`` (null without an id) and ``rank`` (1 for the first draw, null
    for documents not drawn), one row per document.
    """
    gains = feature_gains(feature_counts(docs), feature_counts(target))
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("long")
    gumbel = F.floor(-1000 * F.log(-F.log((noise + 0.5) / float(1 << 32))))
    weighed = docs.select("doc_id", "text").mapInArrow(
        lambda batches: _weigh(batches, gains), "doc_id long, n_words long, n_features long, weight long")
    scored = written(weighed.select(
        "doc_id", "n_features", "weight", (F.col("weight") + gumbel).alias("score"),
        ((F.col("n_words") >= min_words) & F.col("doc_id").isNotNull()).alias("eligible")), "importance-scores")
    n_drawn = percent * scored.where("eligible").count() // 100
    rank = F.when(F.col("eligible") & (F.col("place") <= n_drawn), F.col("place"))
    placed = _placed(scored, [F.desc("eligible"), F.desc("score"), F.asc("doc_id")])
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def feature_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket.

    Every task adds up its own texts and sends one row per bucket, so at most
    ``BUCKETS`` rows reach the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[int] = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.large_binary()):
                for _, features in _features(text.as_py()):
                    counts.update(features.tolist())
        yield pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.int64()), pa.array(counts.values(), pa.int64())], names=["bucket", "n"])

    totals = np.zeros(BUCKETS, np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        totals[bucket] = n
    return totals


def feature_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What one feature of each bucket adds to a document's weight."""
    share = (target + 1.0) * (docs.sum() + BUCKETS) / ((docs + 1.0) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(share)).astype(np.int64)


def _features(text: bytes | None, piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words and buckets of all features, for one piece of a text after the other.

    The hash of a run goes on from that of the run without its last word.
    ``ends`` holds the hashes of the runs that end a piece, shortest first.
    """
    text = (text or b"").translate(_TABLE)
    start, ends = 0, []
    while start < len(text):
        stop = text.find(b" ", start + piece_bytes)
        stop = len(text) if stop < 0 else stop
        words = text[start:stop].split()
        start = stop
        if not words:
            continue
        spaced = [b" " + word for word in words]
        runs = [list(map(crc32, words))]
        for k in range(WIDTH - 1):
            before = ends[k:k + 1] + runs[-1][:-1]
            runs.append(list(map(crc32, spaced[len(spaced) - len(before):], before)))
        ends = [run[-1] for run in runs if run]
        yield len(words), np.concatenate([np.array(run, np.int64) for run in runs]) % BUCKETS


def _weigh(batches: Iterator[pa.RecordBatch], gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = np.zeros((3, batch.num_rows), np.int64)
        for i, text in enumerate(batch.column(1).cast(pa.large_binary())):
            for n_words, features in _features(text.as_py()):
                rows[:, i] += n_words, len(features), gains[features].sum()
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows)], names=["doc_id", "n_words", "n_features", "weight"])


def _placed(rows: DataFrame, order: list) -> DataFrame:
    """Add ``place``, each row's number in ``order`` from 1, with one shuffle and no single task."""
    ordered = written(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), "importance-order")
    part, row = F.shiftright("at", _ROW_BITS), F.col("at").bitwiseAND((1 << _ROW_BITS) - 1)
    parts = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))  # one row per partition
    return ordered.withColumn("part", part).join(F.broadcast(parts), "part").withColumn("place", F.col("earlier") + row + 1)


def document_importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a twentieth of the ``documents`` table that resembles the ``benchmark`` texts."""
    return importance_sample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
