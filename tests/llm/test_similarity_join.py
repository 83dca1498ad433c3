"""The similarity join against comparing every pair."""

import random

import numpy as np
import pytest

from keyflow.llm import group_links, similarity_join
from tests.llm.test_corpus import ODD, table, words


def components(texts, width, percent):
    """The smallest index that links reach, found by comparing all pairs."""
    sets = []
    for text in texts:
        found = (text or "").lower().split()
        sets.append({tuple(found[i:i + width]) for i in range(max(len(found) - width + 1, 1))} if found else set())
    root = list(range(len(texts)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, one in enumerate(sets):
        for j in range(i):
            shared = len(one & sets[j])
            if shared and 100 * shared >= percent * (len(one) + len(sets[j]) - shared):
                root[max(top(i), top(j))] = min(top(i), top(j))
    return [(len(x), top(i)) for i, x in enumerate(sets)]


def edited(rng, n_originals, n_copies, n_words, most):
    """Copies of some originals with up to ``most`` words replaced, inserted or deleted."""
    texts = []
    for _ in range(n_originals):
        original = [f"o{rng.randrange(10 ** 9)}" for _ in range(n_words)]
        texts.append(" ".join(original))
        for _ in range(n_copies):
            copy = original.copy()
            for _ in range(rng.randint(0, most)):
                at = rng.randrange(len(copy))
                copy[at:at + rng.randint(0, 1)] = rng.choice([[], [f"e{rng.randrange(10 ** 9)}"], [rng.choice(original)]])
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return texts


def pages(rng, n, n_fields, n_values, n_words=150):
    """Pages of one template whose fields take few values."""
    fields = range(5, n_words, n_words // n_fields)
    return [" ".join(f"v{rng.randrange(n_values)}" if i in fields else f"t{i}" for i in range(n_words)) for _ in range(n)]


def corpora():
    rng = random.Random(3)
    far = edited(rng, 1, 0, 200, 0)[0].split()
    halves = [" ".join(far[:100 + n] + [f"h{n}x{i}" for i in range(100 - n)]) for n in range(0, 99)]
    return {
        "odd": ODD + ODD,
        "copies": edited(rng, 40, 9, 60, 6) + edited(rng, 3, 60, 120, 10),
        "one original": edited(rng, 1, 400, 150, 9),
        "pages": pages(rng, 500, 6, 5),
        "nearer and nearer": halves + edited(rng, 2, 30, 15, 1),
    }


@pytest.mark.parametrize("name", corpora())
def test_no_component_is_missed(spark, name):
    texts = corpora()[name]
    width, percent = (5, 80) if name in ("odd", "pages") else (3, 90)
    rows = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.similar_documents(table(spark, texts), width, percent).collect()}
    assert [rows[i] for i in range(len(texts))] == components(texts, width, percent)


def test_odd_tables(spark):
    assert similarity_join.similar_documents(table(spark, [])).collect() == []
    rows = similarity_join.similar_documents(table(spark, [words(60), words(60), words(61), None, ""], [None, 4, 4, 5, 5])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 4), (4, 4), (4, 4), (5, 5), (5, 5)]


@pytest.mark.parametrize("few, block, grown", [(2, 10, 1), (8, 7, 16)])
def test_groups_of_many_blocks(spark, monkeypatch, few, block, grown):
    """Groups are cut into many blocks, those of the largest component and those of strays."""
    for name, value in {"FEW": few, "BLOCK": block, "BLOCKS": 3, "GROWN": grown}.items():
        monkeypatch.setattr(group_links, name, value)
    rng = random.Random(5)
    texts = edited(rng, 2, 80, 100, 8) + pages(rng, 140, 6, 5)
    rows = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.similar_documents(table(spark, texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == components(texts, 3, 90)


def test_small_groups_are_compared_at_once(spark):
    """A group of a few sizes is one class, and sets of unlike size give no pair, however their patterns fold."""
    rng = np.random.default_rng(1)
    rows = []
    for doc_id, size in enumerate([60, 61, 62, 900, 910, 5000]):
        own = np.unique(rng.integers(1 << 63, size=size, dtype=np.uint64))
        n_shingles, _, _, short, _ = group_links.traits(own, np.zeros(1 << group_links.COUNT_BITS, np.uint8), 90)
        rows.append((7, doc_id, n_shingles, bytearray(short)))
    led = spark.createDataFrame([row[:3] for row in rows], "a long, b long, size long")
    apart = group_links._apart(led, spark.createDataFrame([(1, 0)], "id long, root long"), 90)
    assert [tuple(r) for r in apart.select("class", "lower").distinct().collect()] == [(0, False)] and apart.count() == len(rows)
    patterns = spark.createDataFrame([(b, short) for _, b, _, short in rows], "b long, short binary")
    assert group_links._across_blocks(apart.join(patterns, "b"), 90).collect() == []


def test_members_of_groups_meet_once(spark):
    """Sizes, leaders and pairs of all groups come from a single shuffle."""
    rows = [("one", 1, 50, 1), ("two", 1, 50, 1), ("two", 2, 50, 3), ("far", 3, 50, 1), ("far", 4, 90, 2), ("twice", 5, 9, 1), ("twice", 5, 9, 1)]
    rows += [("many", 10 + i, 50, i) for i in range(group_links.FEW + 1)]
    members = group_links._members(spark.createDataFrame(rows, "key string, id long, size long, weight long"))
    assert members._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    found = members.collect()
    assert {r.id: (r.n, r.leader.id) for r in found if r.id < 10} == {1: (2, 2), 2: (2, 2), 3: (2, 4), 4: (2, 4)}
    assert {(r.n, r.leader.id, r.later) for r in found if r.id >= 10} == {(group_links.FEW + 1, 10 + group_links.FEW, None)}
    assert [tuple(r) for r in group_links._pairs(members, 90).collect()] == [(1, 2)]
