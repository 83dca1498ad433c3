"""Links among documents that stand in groups, however large the groups are.

A group holds documents that may be linked; two documents are linked when their
shingle sets are alike.  Only components matter, so links inside a component that is
already known need not be found.

* A few documents are paired with each other.
* In a larger group one document leads, and the others are compared with it alone.
* Members that this leaves in different components are then held against each other
  by short bit patterns, block by block; only patterns that allow a link become pairs.
  The members of the largest component are not held against each other, so a
  group of copies costs no more than its size times the number of strays in it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.components import components
from keyflow.llm.tables import written
from keyflow.llm.words import WHITE_SPACE, hash_shingles, hash_words, mix, text_slices

#: Shingles are counted in 2 ** COUNT_BITS buckets.  The counts only shape the
#: orders, so shingles that share a bucket change no result.
COUNT_BITS = 18
#: Orders that a pair must pass besides the first.
MORE_ORDERS = 2
#: Documents on the smaller side of a group up to which all its pairs are tried.
FEW = 8
#: Documents of a group whose bit patterns are compared at once.  In groups of more than
#: ``BLOCKS`` blocks, blocks grow up to ``GROWN`` times, so that fewer copies of each pattern are sent.
BLOCK, BLOCKS, GROWN = 500, 64, 16
#: Least bits of a pattern, which tells how much two sets differ at least.
PARITY_BITS = 512
#: How much shorter the patterns are that the blocks of a group exchange.
SHORTER = 4
#: Bytes of patterns that are compared in one step, or one pattern with a block.
COMPARED_BYTES = 1 << 22
#: Bits that tell which documents stand in pairs.
MARKS = 1 << 24

#: What is kept of every document's set to compare it with others.
TRAITS = "n_shingles long, weight long, parity binary, short binary, others binary"


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of every text, sorted."""
    for start, stop in text_slices(texts):
        shingles, bounds = hash_shingles(*hash_words(texts[start:stop], WHITE_SPACE), width)
        yield from (np.unique(shingles[a:b]) for a, b in zip(bounds, bounds[1:]))


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def shingle_counts(texts: DataFrame, width: int) -> np.ndarray:
    """In how many documents the shingles of each bucket stand, as powers of two.

    Each task adds up its own texts; at most ``2 ** COUNT_BITS`` rows reach the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for own in shingle_sets(batch.column(0), width):
                np.add.at(totals, _bucket(own), 1)
        full = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), pa.array(totals[full])], names=["bucket", "n"])

    counted = texts.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.ceil(F.log2(F.sum("n"))).cast("int").alias("n"))
    counts = np.zeros(1 << COUNT_BITS, np.uint8)
    found = counted.toArrow()
    counts[np.asarray(found["bucket"])] = np.asarray(found["n"])
    return counts


def _ordered(shingles: np.ndarray, counts: np.ndarray, order: int) -> np.ndarray:
    """The shingles by rising frequency; ``order`` picks the hash that breaks ties."""
    ties = mix(shingles + np.uint64(order)) >> np.uint64(8)
    return shingles[np.argsort(ties | counts[_bucket(shingles)].astype(np.uint64) << np.uint64(56))]


def prefix(own: np.ndarray, counts: np.ndarray, order: int, percent: int) -> np.ndarray:
    """The first shingles of a set, of which every linked set must hold one.

    Sets so small that only equal ones are linked have none.
    """
    if len(own) * (100 - percent) < percent:
        return own[:0]
    return _ordered(own, counts, order)[:len(own) * (100 - percent) // 100 + 1]


def traits(own: np.ndarray, counts: np.ndarray, percent: int) -> tuple[int, int, bytes, bytes, bytes]:
    """The values of ``TRAITS`` for one set.

    The weight is high for sets of frequent shingles: an original that others were
    copied from outweighs its copies, whose edits are rare, and leads their group.
    """
    weight = int(counts[_bucket(own)].sum(dtype=np.int64)) * 1000 // max(len(own), 1)
    bits = max(PARITY_BITS, 4 << len(own).bit_length())
    parity, short = (
        np.packbits(np.bincount((own % np.uint64(n)).astype(np.int64), minlength=n) & 1) for n in (bits, max(PARITY_BITS, bits // SHORTER)))
    others = [(prefix(own, counts, order, percent) >> np.uint64(32)).astype(np.uint32) for order in range(1, 1 + MORE_ORDERS)]
    return len(own), weight, parity.tobytes(), short.tobytes(), b"".join(x.tobytes() for x in others)


def confirmed_links(pairs: DataFrame, signed: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the stored pairs ``a``, ``b`` that are linked; texts are read only for pairs that pass all filters."""
    near = written(_with_both(pairs, signed, "n_shingles", "parity").mapInArrow(
        lambda batches: _differ_little(batches, percent), "a long, b long"), "link-candidates")
    passed = written(_with_both(near, signed, "others").mapInArrow(_share_prefixes, "a long, b long"), "link-candidates")
    return written(_with_both(passed, texts, "text").mapInArrow(lambda batches: _confirm(batches, width, percent), "a long, b long"), "links")


def links_in_groups(groups: DataFrame, signed: DataFrame, texts: DataFrame, width: int, percent: int, counts: np.ndarray,
                    known: DataFrame | None = None) -> DataFrame:
    """Links that connect whatever all links within the groups connect.

    ``groups`` has a row ``key``, ``id``, ``size``, ``weight`` for each document of a
    group, the latter two being its ``n_shingles`` and ``weight``.  ``signed`` has ``doc_id``
    and the columns of ``TRAITS``, ``texts`` has ``doc_id`` and ``text``.  ``known`` links
    are returned as well.
    """
    def linked(pairs: DataFrame) -> DataFrame:
        return confirmed_links(written(pairs, "group-pairs"), signed, texts, width, percent)

    members = written(_members(groups), "group-members")
    found = [] if known is None else [known]
    found.append(linked(_pairs(members, percent).distinct()))
    led = written(members.where(f"n > {FEW} and leader.id <> id").select(
        F.col("leader.id").alias("a"), F.col("leader.size").alias("size_a"), F.col("id").alias("b"), "size").distinct(), "group-led")
    found.append(linked(led.where(f"100 * least(size, size_a) >= {percent} * greatest(size, size_a)").select("a", "b")))

    roots = components(reduce(DataFrame.union, found), "group-components")
    apart = written(_apart(led.select("a", "b", "size"), roots, percent), "group-apart")
    patterns = likely_among(signed.select("doc_id", "short"), apart.select(F.col("b").alias("id"))).withColumnRenamed("doc_id", "b")
    found.append(linked(_across_blocks(apart.join(patterns, "b"), percent).distinct()))
    return reduce(DataFrame.union, found)


def _members(groups: DataFrame) -> DataFrame:
    """The members of each group of several documents, with the group's size ``n`` and ``leader``.

    In groups of a few, ``later`` holds the members with larger ids.  All this is found
    where the rows of a key meet, so they are shuffled once.
    """
    by_id = Window.partitionBy("key").orderBy("id")
    whole = by_id.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shared = groups.where("id is not null").select(
        "key", "id", "size", F.min("id").over(whole).alias("least"), F.max("id").over(whole).alias("most"),
        F.count("*").over(whole).alias("n"), F.max(F.struct("weight", "id", "size")).over(whole).alias("leader")).where("least < most")
    later = F.collect_list(F.struct("id", "size")).over(by_id.rowsBetween(1, FEW))
    return shared.withColumn("later", later).select("id", "size", "n", "leader", F.when(F.col("n") <= FEW, F.col("later")).alias("later"))


def _apart(led: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Members of each led group whose links to other components are still to be found.

    Linked sets are of like size, so a group of more than ``BLOCK`` falls into classes of
    size.  Each member is in its own class and, marked ``lower``, in the next one.
    A smaller group is one class: many tiny ones would take longer than its few pairs.
    A class whose members are all in one component is left out.  ``home`` is the largest
    component of a class, with ``n_home`` of its ``n`` members.
    """
    large = led.groupBy("a").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK).select("a", F.lit(True).alias("large"))
    steps = F.when(F.col("large"), F.floor(F.log("size") / (math.log(100 / percent) * 1.0001))).otherwise(0).cast("int")
    places = F.when(F.col("large"), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    members = led.join(F.broadcast(large), "a", "left").join(roots.select(F.col("id").alias("b"), "root"), "b", "left").select(
        "a", "b", "size", F.coalesce("root", "b").alias("root"), steps.alias("step"), F.explode(places).alias("lower"))
    members = members.select("a", "b", "size", "root", (F.col("step") + F.col("lower")).alias("class"), (F.col("lower") == 1).alias("lower"))
    parts = members.groupBy("a", "class", "root").agg(F.count("*").alias("n"), F.bool_and("lower").alias("empty"))
    classes = parts.groupBy("a", "class").agg(
        F.sum("n").alias("n"), F.max("n").alias("n_home"), F.max(F.struct("n", "root")).root.alias("home"), F.bool_and("empty").alias("empty"))
    return members.join(classes.where("n_home < n and not empty").drop("empty"), ["a", "class"])


def _across_blocks(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components within the groups led by ``a`` whose patterns allow a link.

    Members are cut into blocks, and two blocks meet in one group of rows.  The
    largest component has blocks of its own, which do not meet each other.
    """
    block = F.greatest(F.lit(BLOCK), F.least(F.lit(BLOCK * GROWN), F.ceil(F.col("n") / BLOCKS)))
    home = (F.col("n") > BLOCK) & (F.col("root") == F.col("home"))
    strays = F.ceil(F.when(F.col("n") > BLOCK, F.col("n") - F.col("n_home")).otherwise(F.col("n")) / block).cast("int")
    homes = F.when(F.col("n") > BLOCK, F.ceil(F.col("n_home") / block)).otherwise(0).cast("int")
    place = F.xxhash64("b")
    own = F.when(home, strays + F.pmod(place, homes)).otherwise(F.pmod(place, strays)).cast("int")
    met = F.sequence(F.lit(0), F.when(home, strays).otherwise(strays + homes) - 1)
    kept = ["a", "class", "b", "root", "size", "lower", "short"]
    members = members.select(*kept, own.alias("own"), F.explode(met).alias("other"))
    members = members.select(F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"), *kept, "own")

    def compare(table: pa.Table) -> pa.Table:
        first = table["own"].to_numpy() == table["p"][0].as_py()
        one = table.filter(pa.array(first))
        other = one if table["p"][0].as_py() == table["q"][0].as_py() else table.filter(pa.array(~first))
        pairs = [np.empty((2, 0), np.int64)]
        for ids, roots, sizes, lower, patterns in _by_length(one):
            for ids_y, roots_y, sizes_y, lower_y, patterns_y in _by_length(other):
                bits, bits_y = _folded(patterns, patterns_y)
                step = max(1, COMPARED_BYTES // bits_y.nbytes)
                for start in range(0, len(ids), step):
                    own = slice(start, start + step), None
                    alike = 100 * np.minimum(sizes[own], sizes_y) >= percent * np.maximum(sizes[own], sizes_y)
                    i, j = np.nonzero(alike & (roots[own] != roots_y) & ~(lower[own] & lower_y))
                    i += start
                    near = _may_link(bits[i], bits_y[j], sizes[i] + sizes_y[j], percent)
                    pairs.append(np.sort([ids[i[near]], ids_y[j[near]]], axis=0))
        return pa.table(dict(zip("ab", np.concatenate(pairs, axis=1))))

    return members.groupBy("a", "class", "p", "q").applyInArrow(compare, "a long, b long")


def _pairs(members: DataFrame, percent: int) -> DataFrame:
    """The pairs of every group of a few whose sizes allow a link, the smaller id as ``a``."""
    pairs = members.select("id", "size", F.explode("later").alias("other"))
    alike = f"id < other.id and 100 * least(size, other.size) >= {percent} * greatest(size, other.size)"
    return pairs.where(alike).select(F.col("id").alias("a"), F.col("other.id").alias("b"))


def likely_among(values: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``values`` whose ``doc_id`` is an ``id`` of ``ids``, and some others.

    Each id sets one of ``MARKS`` bits, and only values whose bit is set are kept, so that they
    need no shuffle.  The bits are at most ``MARKS / 64`` rows, so they are broadcast.
    """
    def place(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(MARKS))

    bit = F.expr("shiftleft(1L, cast(place % 64 as int))")
    marks = ids.select(place("id").alias("place")).groupBy(F.floor(F.col("place") / 64).alias("word")).agg(F.bit_or(bit).alias("bits"))
    marked = values.withColumn("place", place("doc_id")).withColumn("word", F.floor(F.col("place") / 64))
    return marked.join(F.broadcast(marks), "word").where(F.col("bits").bitwiseAND(bit) != 0).select(*values.columns)


def _with_both(pairs: DataFrame, values: DataFrame, *names: str) -> DataFrame:
    """Add columns of ``values`` for both documents ``a`` and ``b`` of every row of the stored table ``pairs``."""
    marked = likely_among(values.select("doc_id", *names), pairs.select(F.explode(F.array("a", "b")).alias("id")))
    one, other = (marked.select(F.col("doc_id").alias(x), *(F.col(name).alias(f"{name}_{x}") for name in names)) for x in "ab")
    return pairs.join(one, "a").join(other, "b").select(*pairs.columns, *(f"{name}_{x}" for name in names for x in "ab"))


def _by_length(members: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
    """Ids, components, sizes, marks and patterns of the members whose patterns are of one length."""
    lengths = np.array([len(x) for x in members["short"].to_pylist()])
    for length in np.unique(lengths):
        own = members.filter(pa.array(lengths == length))
        yield *(own[c].to_numpy() for c in ("b", "root", "size", "lower")), np.frombuffer(b"".join(own["short"].to_pylist()), np.uint64).reshape(len(own), -1)


def _folded(one: np.ndarray, other: np.ndarray) -> list[np.ndarray]:
    """Both sets of patterns at the length of the shorter one.

    A shingle's bit is its hash modulo the length, so the halves of a longer pattern add up to a shorter one.
    """
    def fold(bits: np.ndarray, width: int) -> np.ndarray:
        while bits.shape[1] > width:
            bits = bits[:, :bits.shape[1] // 2] ^ bits[:, bits.shape[1] // 2:]
        return bits

    return [fold(x, min(one.shape[1], other.shape[1])) for x in (one, other)]


def _may_link(one: np.ndarray, other: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether patterns allow a link.

    A shingle of one set only flips one bit, so sets differ in at least as many
    shingles as bits.
    """
    return np.bitwise_count(one ^ other).sum(axis=1, dtype=np.int64) * (100 + percent) <= sizes * (100 - percent)


def _differ_little(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose patterns allow a link."""
    for batch in batches:
        sizes = np.asarray(batch.column(2)) + np.asarray(batch.column(3))
        one, other = (np.array(batch.column(k).to_pylist(), object) for k in (4, 5))
        lengths = np.array([(len(x), len(y)) for x, y in zip(one, other)]).reshape(-1, 2)
        near = np.zeros(batch.num_rows, bool)
        for pair in np.unique(lengths, axis=0):
            own = np.flatnonzero((lengths == pair).all(axis=1))
            bits = (np.frombuffer(b"".join(x[own]), np.uint64).reshape(len(own), -1) for x in (one, other))
            near[own] = _may_link(*_folded(*bits), sizes[own], percent)
        yield batch.select(["a", "b"]).filter(pa.array(near))


def _share_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs that share a prefix shingle under every other order."""
    for batch in batches:
        alike = []
        for one, other in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            one, other = (np.frombuffer(x, np.uint32).reshape(MORE_ORDERS, -1) for x in (one, other))
            alike.append(all(np.isin(x, y).any() for x, y in zip(one, other)))
        yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))


def _confirm(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        alike = []
        for one, other in zip(shingle_sets(batch.column("text_a"), width), shingle_sets(batch.column("text_b"), width)):
            shared = len(np.intersect1d(one, other, assume_unique=True))
            alike.append(100 * shared >= percent * (len(one) + len(other) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))
