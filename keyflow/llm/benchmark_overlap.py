"""Documents that contain benchmark passages, found by greedy string tiling."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.words import PUNCTUATION, hash_shingles, hash_words, text_slices
from keyflow.sources.tables import read_table

#: Benchmark text sent to every executor at once.
BLOCK_BYTES = 16 << 20


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, min_tile: int = 5, coverage: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item whose words it contains.

    ``docs`` has ``doc_id`` (long) and ``text``; ``benchmark`` has ``item_id``
    (long) and ``text``; other columns are ignored.  Words are runs of ASCII
    letters and digits and non-ASCII characters; A-Z count as a-z.  Null and
    empty texts match nothing, and neither do items of fewer than ``min_tile``
    words.

    Shared runs of ``min_tile`` words are seeds.  For an item whose seeds cover
    enough of it, the longest run that item and document share is marked in
    both as a tile, then the next longest among the unmarked words, until none
    of ``min_tile`` words is left.  A match needs tiles over at least
    ``coverage`` of the item's words; their order does not matter, so passages
    that were cut up and reordered are found too.

    The benchmark is sent to the executors in blocks of about ``BLOCK_BYTES``
    of text; a larger one takes more passes over the documents, not more
    memory.  Returns ``doc_id``, ``item_id``, ``n_tiles``, ``covered_words``,
    ``item_words`` and ``coverage``, one row per match.
    """
    items = benchmark.select("item_id", "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    out = "doc_id long, item_id long, n_tiles long, covered_words long, item_words long, coverage double"
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id").collect()
        sent = docs.sparkSession.sparkContext.broadcast(_Items(rows, min_tile))
        found.append(docs.select("doc_id", "text").mapInArrow(
            lambda batches, sent=sent: _match(batches, sent.value, min_tile, coverage), out))
    return reduce(DataFrame.unionByName, found)


class _Items:
    """The words of a block of benchmark items and where each seed stands."""

    def __init__(self, rows: list, min_tile: int) -> None:
        self.ids = [row.item_id for row in rows]
        self.words, self.bounds = hash_words(pa.array([row.text for row in rows], pa.large_string()), PUNCTUATION)
        seeds, self.places = _seeds(self.words, self.bounds, min_tile)
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.places = seeds[order], self.places[order]


def _seeds(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all full runs of ``width`` words and the places they start at."""
    hashes, _ = hash_shingles(words, bounds, width)
    counts = np.diff(bounds)
    here = np.arange(len(words))
    full = here + width <= np.repeat(bounds[1:], counts)
    short = np.repeat(counts < width, counts) & (here == np.repeat(bounds[:-1], counts))
    return hashes[full[full | short]], np.flatnonzero(full)


def _match(batches: Iterator[pa.RecordBatch], items: _Items, width: int, coverage: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for start, stop in text_slices(batch.column(1)):
            words, bounds = hash_words(batch.column(1)[start:stop], PUNCTUATION)
            seeds, places = _seeds(words, bounds, width)
            if not len(items.seeds) or not len(seeds):
                continue
            left = np.searchsorted(items.seeds, seeds)
            hit = np.flatnonzero(items.seeds[np.minimum(left, len(items.seeds) - 1)] == seeds)
            doc_of = np.searchsorted(bounds, places[hit], side="right") - 1
            for doc in np.unique(doc_of):
                own = hit[doc_of == doc]
                for item in _covered(np.unique(seeds[own]), items, width, coverage):
                    begin, end = items.bounds[item], items.bounds[item + 1]
                    tiles = greedy_tiles(*_shared(seeds[own], places[own], items, begin, end), width)
                    covered = int(sum(tiles))
                    if covered >= coverage * (end - begin):
                        out.append((batch.column(0)[start + int(doc)].as_py(), items.ids[item], len(tiles), covered, int(end - begin), covered / float(end - begin)))
        columns = list(zip(*out)) if out else [[]] * 6
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, pa.float64() if i == 5 else pa.int64()) for i, x in enumerate(columns)],
            names=["doc_id", "item_id", "n_tiles", "covered_words", "item_words", "coverage"])


def _ranges(first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All integers of the given half-open ranges, one range after the other."""
    sizes = end - first
    return np.repeat(first - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())


def _covered(seeds: np.ndarray, items: _Items, width: int, coverage: float) -> np.ndarray:
    """Items of which the given seeds cover enough words, overlaps allowed."""
    places = np.sort(items.places[_ranges(*(np.searchsorted(items.seeds, seeds, side) for side in ("left", "right")))])
    item = np.searchsorted(items.bounds, places, side="right") - 1
    step = np.minimum(np.diff(places, append=places[-1] + width), width)
    step[np.flatnonzero(np.diff(item))] = width
    words = np.bincount(item, weights=step)
    return np.flatnonzero((words > 0) & (words >= coverage * np.diff(items.bounds)[:len(words)]))


def _shared(seeds: np.ndarray, places: np.ndarray, items: _Items, begin: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in the item and in the document at which equal seeds start."""
    first, last = (np.searchsorted(items.seeds, seeds, side) for side in ("left", "right"))
    in_item, in_doc = items.places[_ranges(first, last)], np.repeat(places, last - first)
    own = (in_item >= begin) & (in_item < end)
    return in_item[own], in_doc[own]


def greedy_tiles(one: np.ndarray, other: np.ndarray, width: int) -> list[int]:
    """Lengths of the tiles that cover two texts, the longest shared runs first.

    ``one[i]`` and ``other[i]`` are places in the two texts at which the same
    ``width`` words start.  No word is part of two tiles.
    """
    tiles = []
    order = np.lexsort((one, one - other))
    one, other = one[order], other[order]
    while len(one):
        new = np.ones(len(one), bool)
        new[1:] = (np.diff(one) != 1) | (np.diff(other) != 1)
        heads = np.flatnonzero(new)
        sizes = np.diff(heads, append=len(one))
        best = np.argmax(sizes)
        length = int(sizes[best]) + width - 1
        tiles.append(length)
        a, b = one[heads[best]], other[heads[best]]
        free = ((one + width <= a) | (one >= a + length)) & ((other + width <= b) | (other >= b + length))
        one, other = one[free], other[free]
    return tiles


def documents_with_benchmark_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the ``documents`` table that contain items of the ``benchmark`` table."""
    return benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
