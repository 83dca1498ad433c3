"""Importance sampling and infilling against plain Python on small tables with odd rows."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from keyflow.llm import importance_sampling, infilling
from tests.llm.test_corpus import ODD, table, words

TEXTS = [*ODD, "A b\tC-d_é9 漢字 x'y " * 12, "naïve Text " * 30, words(25), words(25)]


def features(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(found[i:i + n]) for n in (1, 2, 3) for i in range(len(found) - n + 1)]
    return len(found), Counter(crc32(run.encode()) % 10000 for run in runs)


def sampled(docs, target, percent):
    """(features, weight, score, rank) of every document, by the definition."""
    s, t = sum((features(x)[1] for _, x in docs), Counter()), sum((features(x)[1] for x in target), Counter())
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000)))) for b in s}
    rows = {}
    for i, text in docs:
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        found = features(text)[1]
        weight = sum(gain[b] * n for b, n in found.items())
        rows[i] = [found.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((i for i, text in docs if features(text)[0] >= 20), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(able[:percent * len(able) // 100], 1):
        rows[i][3] = rank
    return rows


@pytest.mark.parametrize("piece_bytes", [1, 9, 1 << 20])
def test_features_do_not_depend_on_pieces(piece_bytes):
    for text in TEXTS:
        pieces = list(importance_sampling._features(text and text.encode(), piece_bytes))
        found = Counter(int(x) for _, buckets in pieces for x in buckets)
        assert (sum(n for n, _ in pieces), found) == features(text)


def test_importance_sample(spark):
    docs = list(enumerate([*TEXTS, *(words(20 + n, n * 7) for n in range(40))], 5))
    target = [words(40, 30), None, "one two"]
    rows = importance_sampling.importance_sample(table(spark, [x for _, x in docs], [i for i, _ in docs]), table(spark, target), 30).collect()
    assert {r.doc_id: [*r][1:] for r in rows} == sampled(docs, target, 30)


def test_importance_sample_of_odd_tables(spark):
    assert importance_sampling.importance_sample(table(spark, []), table(spark, [])).collect() == []
    rows = importance_sampling.importance_sample(table(spark, [words(30)] * 5, [None, 1, 1, 2, 3]), table(spark, []), 100).collect()
    assert sorted(r.rank for r in rows if r.rank) == [1, 2, 3, 4]
    assert [(r.doc_id, r.score) for r in rows if r.rank is None] == [(None, None)]


def cut(doc_id, text, seed=7):
    """(lines, form, prefix, middle, new text) by the definition."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    h = [int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    spm = h[3] % 100 < 50
    new = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(lines), "spm" if spm else "psm", len(prefix), len(middle), new


@pytest.mark.parametrize("frame_chars", [1 << 16, 5])
def test_infilling_round_trip(spark, frame_chars):
    texts = [*TEXTS[:7], "\n", "\n\n\n", "a\nb\nc", "é\r\n漢字\n" * 9, "x <P> y", "<S", "long line " * 9 + "\n😀\n", *(f"{n}\n" * n for n in range(40))]
    made = infilling.fill_in_middle(infilling.compressed_frames(table(spark, texts), frame_chars))
    new = {r.doc_id: r.text for r in infilling.output_texts(made).collect()}
    for r in infilling.with_digests(made).collect():
        text = texts[r.doc_id] or ""
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, new[r.doc_id]) == cut(r.doc_id, text)
        assert r.output_sha256 == hashlib.sha256(new[r.doc_id].encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert len(new) == len(texts)


def test_infilling_of_odd_tables(spark):
    assert infilling.with_digests(infilling.fill_in_middle(infilling.compressed_frames(table(spark, [])))).collect() == []
    docs = table(spark, ["a\nb\n"] * 3, [None, 4, 4])
    rows = infilling.with_digests(infilling.fill_in_middle(infilling.compressed_frames(docs), percent=0)).collect()
    assert [r.form for r in rows] == ["plain"] * 3 and len({r.output_sha256 for r in rows}) == 1
