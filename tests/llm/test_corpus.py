"""Corpus operators against brute force on small tables with odd rows."""

import base64
import hashlib
import os
import random
import re
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from keyflow.llm import (
    archives, benchmark_overlap, components, exact_duplicates, languages, licenses, main_text, near_duplicates, repeated_passages, source_mixing, token_counts,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, component_id string, kept string"


def words(n, start=0):
    """Made-up words; runs with different starts share nothing."""
    return " ".join(f"w{start + i}x" for i in range(n))


def table(spark, texts, ids=None):
    """Documents with extra columns whose names clash with those of results."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, text, "en", f"s{n % 3}" if n % 4 else None, None, "x", "x", None) for n, (i, text) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", "  \n", "one", "one", "ONE", "one two three four", words(300), words(300), words(299) + " other", words(200, 1000), "¡é 漢字! " * 3000]


def operators(docs):
    mixed = source_mixing.words_taken(*source_mixing.mix_sources(docs))
    return [
        licenses.scan_licenses(docs), near_duplicates.near_duplicate_groups(docs), exact_duplicates.exact_duplicate_groups(docs), mixed,
        repeated_passages.repeated_passages(docs), benchmark_overlap.benchmark_matches(docs, docs.withColumnRenamed("doc_id", "item_id")),
    ]


def test_empty_tables_give_empty_results(spark):
    for result in operators(table(spark, [])):
        assert result.collect() == []


def test_null_and_repeated_ids_are_accepted(spark):
    docs = table(spark, [*ODD, *ODD], [*[None] * 6, *range(6), *range(12)])
    for result in operators(docs)[:4]:
        assert len(result.collect()) >= len(ODD)
    for result in operators(docs)[4:]:
        result.collect()


def test_near_duplicates(spark):
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(table(spark, ODD), 3, 85).collect()}
    assert [found[i].component_id for i in range(12)] == [0, 1, 2, 3, 3, 3, 6, 7, 7, 7, 10, 11]
    assert [found[i].n_shingles for i in (0, 2, 3, 6, 7)] == [0, 0, 1, 2, 298]
    assert {i for i in found if found[i].kept} == {0, 1, 2, 3, 6, 7, 10, 11}


def test_many_edits_of_one_text_form_one_group(spark):
    """Each copy is like the original but unlike all other copies."""
    original, edits = words(300).split(), random.Random(1)
    texts = [" ".join(original)]
    for n in range(300):
        changed = set(edits.sample(range(5, 295, 9), 7))
        texts.append(" ".join(f"edit{n}at{i}" if i in changed else word for i, word in enumerate(original)))
    found = near_duplicates.near_duplicate_groups(table(spark, texts, [500, *range(300)]), 3, 85)
    assert {r.component_id for r in found.collect()} == {0}


def test_pairs_among_many_pages_of_one_template(spark):
    """Pages differ in nine fields and are not alike; the two pages of a pair share one of these."""
    template, fields, texts = words(300).split(), range(20, 290, 30), []
    for n in range(600):
        page = template.copy()
        for k, i in enumerate(fields):
            page[i] = f"page{n % 300 if k == n % 300 % 9 else n + 1000}at{i}"
        texts.append(" ".join(page))
    found = near_duplicates.near_duplicate_groups(table(spark, texts), 3, 85).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(n, n % 300) for n in range(600)}


def test_links_among_pages_of_few_field_values(spark):
    """Most pages of the template fall just short of a link; every true link must be found."""
    rng = random.Random(6)
    fields = range(9, 300, 18)
    texts = [" ".join(f"f{i}v{rng.randrange(8)}" if i in fields else f"t{i}" for i in range(300)) for _ in range(700)]
    rows = near_duplicates.near_duplicate_groups(table(spark, texts), 3, 85).collect()
    sets = [set(zip(t, t[1:], t[2:])) for t in (text.split() for text in texts)]
    found = {r.doc_id: r.component_id for r in rows}
    links = [(i, j) for i in range(700) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    assert links and all(found[i] == found[j] for i, j in links)
    assert len(set(found.values())) >= 700 - len(links)

def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7)]
    found = {r.id: r.root for r in components.components(spark.createDataFrame(edges, "a long, b long"), "test").collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 150)}}


def test_repeated_passages_reach_their_full_length(spark):
    texts = [words(60, 900) + " " + words(55), words(55) + " " + words(10, 2000), words(49, 900), None, words(80, 5000) * 2]
    found = {tuple(r) for r in repeated_passages.repeated_passages(table(spark, texts)).collect()}
    assert found == {(0, 60, 55), (1, 0, 55)}


def test_passages_are_found_among_many_that_share_a_part(spark):
    """All texts hold one notice of 49 words; some pairs share four words more around it."""
    notice, texts = words(49), []
    for n in range(400):
        pair, ahead = (n // 2, n // 2 % 5) if n < 80 else (n, 2)
        around = words(ahead, 10000 + 100 * pair), words(4 - ahead, 10050 + 100 * pair)
        texts.append(" ".join(f"{words(30, 100000 + 100 * n)} {around[0]} {notice} {around[1]} {words(30, 100050 + 100 * n)}".split()))
    found = {tuple(r) for r in repeated_passages.repeated_passages(table(spark, texts)).collect()}
    assert found == {(n, 30, 53) for n in range(80)}


def test_every_repeat_inside_a_document_is_found(spark):
    """A passage stands many times in one text and once in another."""
    texts = [" ".join(f"{words(90)} {words(20, 1000 + 20 * n)}" for n in range(30)), words(90) + " end"]
    found = {tuple(r) for r in repeated_passages.repeated_passages(table(spark, texts)).collect()}
    assert found == {(1, 0, 90)} | {(0, 110 * n, 90) for n in range(30)}


def test_benchmark_passages_are_found_when_reordered(spark):
    item = words(40)
    moved = " ".join(item.split()[20:] + ["between"] + item.split()[:20]).upper()
    docs = table(spark, [f"{words(30, 500)}, {item}. {words(9, 700)}", moved, words(20), None, words(200, 3000)])
    items = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, "w1x")], "item_id long, text string")
    found = {r.doc_id: (r.item_id, r.n_tiles, r.coverage) for r in benchmark_overlap.benchmark_matches(docs, items).collect()}
    assert found == {0: (7, 1, 1.0), 1: (7, 2, 1.0)}


def test_exact_duplicates(spark):
    found = {r.doc_id: r for r in exact_duplicates.exact_duplicate_groups(table(spark, [*ODD, "on e\t", words(300).replace(" ", "  ")])).collect()}
    assert [found[i].keep_id for i in (0, 1, 2, 3, 4, 5, 7, 8, 12, 13)] == [2, 2, 2, 12, 12, 5, 13, 13, 12, 13]
    assert found[3].group_size == 3 and found[3].text_sha256 == hashlib.sha256(b"one").hexdigest()


def test_mix_hits_targets_and_repeats(spark):
    docs = table(spark, [words(50 + i * i) for i in range(60)] + [None, ""])
    rows = source_mixing.words_taken(*source_mixing.mix_sources(docs, seed=3)).collect()
    assert rows and sorted(rows) == sorted(source_mixing.words_taken(*source_mixing.mix_sources(docs, seed=3)).collect())
    taken = {}
    for r in rows:
        assert r.taken <= 3 * r.size
        source = r.source_size, r.target  # two sources here have the same size
        taken[source] = taken.get(source, 0) + r.taken
    assert len(taken) == 4 and sum(target for _, target in taken) == pytest.approx(sum(r.size for r in rows))
    assert all(abs(n - target) <= source_mixing.BLOCK_WORDS for (_, target), n in taken.items())


def test_slots_of_a_large_mix_come_from_many_tasks(spark):
    sources = spark.createDataFrame([(0, 2_900_000, 900_000, 0, 3_000_000), (1, 100_000, 100_000, 2_900_000, 3_000_000)],
                                    "source_id long, n_slots long, n_blocks long, first_slot long, all_slots long")
    tasks = source_mixing._dealt(sources, 1).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 3_000_000 and max(r["count"] for r in tasks) < 200_000

def test_permutation_is_one_to_one(spark):
    for n in (1, 2, 97, 1000):
        row = spark.range(n).select(source_mixing.permuted(F.col("id"), F.lit(n).cast("long"), F.lit(5)).alias("x"))
        assert sorted(r.x for r in row.collect()) == list(range(n))


@pytest.mark.parametrize("part_bytes", ["3000", "128m"])
def test_archives_survive_marks_inside_payloads(spark, scratch, part_bytes):
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"  # made up: a record inside a page
    html = [None, "", "a", "a", inner, inner * 9 + "y" * 5000, "WARC/1." * 3, "é" * 4000, "WARC/1.1\r\nContent-Length: 99999\r\n\r\nz"] * 3
    pages = spark.createDataFrame([(i, f"http://x/{i} WARC/1.0", (h or None) and h + str(i // 18)) for i, h in enumerate(html)], "page_id long, url string, html string")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", part_bytes)
    try:
        archives.write_archive(pages.coalesce(1), f"{scratch}/warc")
        records = archives.read_archive(spark, f"{scratch}/warc").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = {}
    for r in pages.collect():
        want[(r.html or "").encode()] = max(r.page_id, want.get((r.html or "").encode(), -1))
    got = {bytes(r.payload): int(re.search(r"page:(\d+)", r.headers["warc-record-id"])[1]) for r in records if r.headers["warc-type"] == "response"}
    assert got == want and len(records) == len(html)
    assert all(r.payload_digest == base64.b32encode(hashlib.sha1(r.payload).digest()).decode() for r in records)


def test_license_templates():
    mit = licenses.TemplateAutomaton(licenses.TEMPLATES["mit"][1])
    text = re.sub(r"\[\[.*?\]\]", "", licenses.TEMPLATES["mit"][1])
    assert mit.accepts(licenses.normalised("x " + text)[0])
    assert mit.accepts(licenses.normalised(licenses.TEMPLATES["mit"][1].replace("[[", "").replace("]]", ""))[0])
    assert not mit.accepts(licenses.normalised(text.replace("without restriction", "with restriction"))[0])
    named = licenses.TemplateAutomaton("the name of {{3}} may not be used")
    assert named.accepts(b" the name of a b c may not be used ") and named.accepts(b" the name of may not be used ")
    assert not named.accepts(b" the name of a b c d may not be used ")


def test_license_wording_with_a_name_in_it(spark):
    """The names are made up for the test."""
    gpl = """Frobnicator is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License
        as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."""
    bsd = re.sub(r"\{\{12\}\}", "the Example Institute", licenses.TEMPLATES["bsd-3-clause"][0]).replace("[[3. ]]", "3. ")
    apache = re.sub(r"\[\[https.*?\]\]", "", licenses.TEMPLATES["apache-2.0"][1]).replace("{{3}}", "this file").replace("[[", "").replace("]]", "")
    texts = [gpl, gpl.replace("either version 3", "only version 3"), bsd, bsd.replace("Neither", "Either"), apache, apache.replace("WITHOUT", "WITH"), "the GNU Lesser General Public License"]
    found = [r.labels for r in licenses.scan_licenses(table(spark, texts)).orderBy("doc_id").collect()]
    assert found == ["gpl,gpl-3.0,gpl-3.0-or-later", "gpl", "bsd-3-clause", "", "apache,apache-2.0", "apache,apache-2.0", "lgpl"]

def test_license_scan(spark):
    texts = ["Licensed under CC BY-NC 4.0. MIT  License", "smit license", None]
    rows = licenses.scan_licenses(table(spark, texts)).orderBy("doc_id").collect()
    assert tuple(rows[0]) == (0, 9, 2, 2, 7, "cc-by,mit", "cc-by,cc-by-nc-4.0,mit", 1.0)
    assert tuple(rows[1]) == (1, 2, 0, None, None, "", "", 0.0) and rows[2].n_words == 0


def test_token_counts_of_every_prefix():
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        counter = token_counts.PrefixCounter(file.read())
    for text in ("", " ", "the quick  brown ▁fox ", "<s> naïve\n\t漢字😀 unbelievable", "ﬁne   words" * 5):
        split, totals = counter.totals(text)
        got = [0]
        for k, word in enumerate(split):
            inside = counter.inside(word)
            got += [int(totals[k - 1]) + n for n in inside] if k else inside[1:]
        want = [len(model.encode(text[:i])) for i in range(len(text) + 1)]
        assert got == want
        assert counter.fitting(split, totals, 4) == max(i for i, n in enumerate(want) if n <= 4)


def test_main_text():
    page = """<body><nav><a href=x>Home</a></nav><div><div><a href=1>One</a><a href=2>Two</a></div>
        <div><h2>Head</h2><p>Text &amp; <b>bo</b>ld,  with a comma. And more.<p>Last<br>line.</div>
        <div class="comments"><p>Nice!</p></div><script>var t="</p>";</script></div><footer>(c)</footer>"""
    assert main_text.main_text(page) == "Head Text & bold, with a comma. And more. Last line."
    assert [main_text.main_text(x) for x in (None, "", "plain  text", "<p>")] == ["", "", "plain text", ""]


@pytest.mark.parametrize("name", ['class="no-sidebar"', 'id="content" class="has-comments"', 'class="post share"', 'role="search"'])
def test_main_text_inside_an_element_with_an_aside_name(name):
    article = "A first sentence, with a comma. " * 9
    page = f"""<body><div><a href=x>Site</a></div><div {name}><p>{article}</p><div class="ad"><p>Buy this, now.</p></div></div>
        <div class="comments"><p>{"Nice, really. " * 9}</p></div></body>"""
    assert main_text.main_text(page) == article.strip()


@pytest.mark.parametrize("part", [
    "<table><tr><th>Head</th><td>cell one<td>cell two</table>", "<div><div><pre>x = 1</pre></div></div>", "<ul><li>one<ul><li>inner</ul></ul>",
    "<ul><li><a href=1>Link one</a><li><a href=2>Link two</a></ul>", "<blockquote><a href=1>A linked quotation</a></blockquote>"])
@pytest.mark.parametrize("around", ["<article>{}</article>", "<div>{}</div>", "<form action=x><div>{}</div><button>Go</button></form>"])
def test_all_parts_of_the_article_are_kept(part, around):
    article = "A first sentence, with a comma. " * 9
    page = f"""<body><nav><a href=x>Home</a></nav><div><a href=x>Site</a></div>{around.format(f"<p>{article}</p>{part}")}
        <form><p>Your name, please.</p></form><footer>(c)</footer></body>"""
    inside = " ".join(re.sub("<[^>]*>", " ", part).split())
    assert main_text.main_text(page) == f"{article}{inside}"


def test_main_text_of_deeply_nested_pages():
    start = time.perf_counter()
    assert main_text.main_text("<div>x" * 8000 + "<p>" + "Hello, you. " * 50).endswith("Hello, you.")
    assert time.perf_counter() - start < 1


def test_main_text_of_a_table(spark):
    pages = spark.createDataFrame([(1, "u", "<p>Ünï &lt;b&gt;</p>", "x"), (2, None, None, None)], "page_id long, url string, html string, text string")
    assert sorted(map(tuple, main_text.extract_main_text(pages).collect())) == [(1, "u", "Ünï <b>", 7), (2, None, "", 0)]
    assert main_text.extract_main_text(pages.limit(0)).collect() == []

def test_languages_on_held_out_rows(spark, data_root):
    rows = languages.document_languages(spark, f"{data_root}/sf0.01").where("held_out")
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("lang is not null")
    right = rows.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98
    model = languages.LanguageModel([("en", "the", 5), ("fr", "les", 5), ("en", "#the", 3), ("fr", "#les", 3)])
    texts = spark.createDataFrame([(None,), ("12 ½ !",), ("the",), ("lesx",), ("5 m²",)], "text string")
    found = texts.select("text", languages.language_of(texts["text"], spark, model).alias("x")).collect()
    assert [r.x.lang_pred for r in found] [:4] == ["und", "und", "en", "fr"]
    assert found[4].x.lang_pred != "und"


def test_pipeline_keeps_one_of_each_group(spark, data_root):
    docs = table(spark, [*ODD, words(300)], [*range(12), 7])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, f"{data_root}/sf0.001")
        assert set(kept.columns) == set(docs.columns)
    kept = corpus_pipeline.drop_exact_duplicates(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 5, 6, 7, 9, 10, 11]
    assert corpus_pipeline.keep_known_languages(spark, docs.where("doc_id < 3"), "").isEmpty()
