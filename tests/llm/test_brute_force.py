"""Corpus jobs against plain Python that compares everything with everything."""

import base64
import hashlib
import os
import random
import re
from collections import defaultdict

import corpus_pipeline
from keyflow.llm import archives, benchmark_overlap, exact_duplicates, licenses, repeated_passages, token_counts
from tests.llm.test_corpus import ODD, table, words


def mixed_texts(seed, n=60):
    """Texts that share long parts, in changing order and white space."""
    rng = random.Random(seed)
    parts = [words(rng.choice([3, 20, 49, 50, 70]), 1000 * i) for i in range(12)]
    return [rng.choice([" ", "\n", "  "]).join(rng.choices(parts, k=rng.randint(0, 4))) for _ in range(n)] + ODD


def test_archived_pages(spark, scratch):
    html = [None, "", "a", "a", "é" * 10, "a", "b" * 5000, "b" * 5000]
    spark.createDataFrame([(i, f"http://x/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    last = {(h or "").encode(): i for i, h in enumerate(html)}
    for r in archives.archived_pages(spark, scratch).collect():
        payload = (html[r.page_id] or "").encode()
        first = last[payload] == r.page_id
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if first else ("revisit", last[payload]))


def test_token_totals(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    texts = mixed_texts(1, 20)
    rows = token_counts.count_tokens(table(spark, texts), path, limit=100).collect()
    for r in rows:
        text = texts[r.doc_id] or ""
        n = len(model.encode(text))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 100)
        assert len(model.encode(text[:r.fit_chars])) <= 100
    assert len(rows) == len(texts) and token_counts.count_tokens(table(spark, []), path).collect() == []


def test_exact_duplicate_groups(spark):
    texts = mixed_texts(2)
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(i)
    want = {}
    for bare, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i] or ""), i))
        want |= {i: (keep, len(ids), i == keep, hashlib.sha256(bare.encode()).hexdigest()) for i in ids}
    rows = exact_duplicates.exact_duplicate_groups(table(spark, texts)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows} == want


def test_repeated_windows(spark):
    texts = [(text or "").lower().split() for text in mixed_texts(3)]
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for at in range(len(text) - 49):
            holders[tuple(text[at:at + 50])].add(i)
    want = set()
    for i, text in enumerate(texts):
        spans = []
        for at in range(len(text) - 49):
            if len(holders[tuple(text[at:at + 50])]) > 1:
                if not spans or at > spans[-1][1]:
                    spans.append([at, at + 50])
                spans[-1][1] = at + 50
        want |= {(i, a, b - a) for a, b in spans}
    rows = repeated_passages.repeated_passages(table(spark, mixed_texts(3))).collect()
    assert {tuple(r) for r in rows} == want and want


def tiles(doc, item, width):
    """Words covered when the longest shared runs of unmarked words are marked one after the other."""
    free_doc, free_item, covered = [True] * len(doc), [True] * len(item), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(doc)):
            for j in range(len(item)):
                n = 0
                while i + n < len(doc) and j + n < len(item) and doc[i + n] == item[j + n] and free_doc[i + n] and free_item[j + n]:
                    n += 1
                best = max(best, (n, i, j))
        n, i, j = best
        if n < width:
            return covered
        free_doc[i:i + n] = free_item[j:j + n] = [False] * n
        covered += n


def test_benchmark_coverage(spark):
    rng = random.Random(4)
    items = [words(rng.randint(3, 30), 100 * i) for i in range(6)]
    docs = []
    for _ in range(40):
        own = rng.choice(items).split()
        cut = rng.randrange(len(own))
        docs.append(" ".join([*own[cut:], words(2, 9000), *own[:cut - rng.randint(0, 3)]]))
    want = {(i, j) for i, doc in enumerate(docs) for j, item in enumerate(items)
            if len(item.split()) >= 5 and tiles(doc.split(), item.split(), 5) >= 0.8 * len(item.split())}
    found = benchmark_overlap.benchmark_matches(table(spark, docs), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want and want


def test_license_phrases(spark):
    rng = random.Random(5)
    pieces = ["MIT License", "mit", "license", "CC-BY", "cc by", "Apache\nLicense", "GNU General Public License", "x", "é", ","]
    texts = [" ".join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(80)]
    for r in licenses.scan_licenses(table(spark, texts)).collect():
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[r.doc_id].lower())
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(found)) if found[i:i + len(phrase.split())] == phrase.split()]
        assert (r.n_words, r.n_base, r.base_labels) == (len(found), len(places), ",".join(sorted({label for _, label in places})))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))


def test_pipeline_result(spark, scratch):
    """One document of each kind that a stage drops, and two that stay."""
    passage = words(40, 7000)
    near = words(300).replace("w150x", "other")
    texts = [words(300), words(300), near, f"{words(100, 3000)} {passage}", "12 34 !", words(200, 5000), None]
    table(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, scratch).collect()
    assert sorted(r.doc_id for r in rows) == [0, 5] and sum(r.taken for r in rows) > 0
