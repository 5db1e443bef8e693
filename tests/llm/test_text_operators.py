"""Benchmark hits, url verdicts, token counts and stores, page texts and quality on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aspectra.llm.decontamination import benchmark_hits, without_words
from aspectra.llm.html_text import page_texts
from aspectra.llm.near_dedup import near_duplicates
from aspectra.llm.packing import pack_sequences
from aspectra.llm.quality import quality_scores
from aspectra.llm.token_counts import count_tokens
from aspectra.llm.token_store import EliasFano, elias_fano, find_documents, read_token_store, write_token_store
from aspectra.llm.tokens import read_tokenizer
from aspectra.llm.url_filter import url_verdicts

TOKENIZERS = os.environ["TOKENIZER_DIR"]


def test_benchmark_hits_equal_a_plain_search(spark):
    rng = random.Random(1)
    word = re.compile(r"[0-9a-z\x80-\U0010ffff]+")
    items = [(i, " ".join(rng.choices("abc", k=n))) for i, n in enumerate([3, 9, 10, 12, 15])] + [(9, None), (8, "!")]
    texts = [" ".join(rng.choices("abcD", k=rng.choice([0, 5, 400]))) for _ in range(30)] + [None, items[4][1].upper()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items + items[:2], "item_id long, text string")
    want = {}
    for i, text in enumerate(texts):
        words, hit, found = word.findall((text or "").lower()), set(), set()
        for item, body in items:
            own = word.findall(body or "")
            for w in {tuple(own[k:k + 10]) for k in range(max(1, len(own) - 9))} - {()}:
                for k in range(len(words) - len(w) + 1):
                    if tuple(words[k:k + len(w)]) == w:
                        hit |= set(range(k, k + len(w)))
                        found.add(item)
        want[i] = (len(words), len(hit), len(found), bool(hit))
    for limit in (500_000, 4):  # one set of windows, and several parts of it
        rows = benchmark_hits(docs, bench, max_windows=limit).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.contaminated) for r in rows} == want
    assert without_words("Ab cd, ef gh.", [1, 2]) == "Ab  gh."
    assert benchmark_hits(docs.limit(0), bench).count() == 0


def test_url_verdicts(spark):
    urls = ["https://www.Casino-x.net/a", "http://free.net/bets", "http://freebets.net/", "http://a.org/casino",
            "http://a.example.org/es/x", "http://a.org", None, "no url", "http://b.com/de/1?casino"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = url_verdicts(pages, [("allow", "org/"), ("block", "example.org/es/"), ("block", "com/de/")]).collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in sorted(rows, key=lambda r: r.page_id)] == [
        ("www.casino-x.net", "/a", None, "block"), ("free.net", "/bets", None, "block"),
        ("freebets.net", "/", None, "allow"), ("a.org", "/casino", "org/", "allow"),
        ("a.example.org", "/es/x", "example.org/es/", "block"), ("a.org", "", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("b.com", "/de/1", "com/de/", "block")]


def test_url_terms_outside_host_and_path(spark):
    urls = {"http://a.net/search?q=porn": ["porn"], "http://a.net/#Casino": ["casino"], "casino-x.com/poker": ["casino", "poker"],
            "http://a.net/s?q=free%20porn": ["porn"], "free.net/bets?ads": ["bets", "free"],
            "http://a.net/?free=1&track=ads": [], "http://a.net/free?porno1": ["free"]}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = sorted(url_verdicts(pages).collect(), key=lambda r: r.page_id)
    assert [r.terms for r in rows] == list(urls.values())
    assert [r.verdict for r in rows] == ["block"] * 5 + ["allow"] * 2


TEXTS = ["Hello  world\n", "hello world", "", None, "a<|endoftext|> b", "naïve 日本 123!", "word " * 3000]


def test_token_counts_and_cache(spark, tmp_path):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    want = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}
    for _ in range(2):  # the second run finds all counts in the cache
        rows = count_tokens(docs, read_tokenizer(path), str(tmp_path / "cache")).collect()
        assert {r.doc_id: r.n_tokens for r in rows} == want
    stored = spark.read.parquet(str(tmp_path / "cache"))
    assert stored.count() == stored.select("digest").distinct().count()


def test_token_store_round_trip(spark, tmp_path):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    write_token_store(docs, read_tokenizer(path), str(tmp_path / "store"), shard_tokens=10)
    at = 0
    for r in sorted(read_token_store(spark, str(tmp_path / "store")).collect(), key=lambda r: r.doc_id):
        ids = np.array([*library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    found = find_documents(spark, str(tmp_path / "store"), [1, 6, 99]).collect()
    assert {r.doc_id: r.ids for r in found} == {
        i: [*library.encode(TEXTS[i], add_special_tokens=False).ids, 2] for i in (1, 6)}
    write_token_store(docs.limit(0), read_tokenizer(path), str(tmp_path / "empty"))
    assert read_token_store(spark, str(tmp_path / "empty")).count() == 0


def test_large_ids_beside_nulls_come_back_exactly(spark, tmp_path):
    large = 2**60 + 1
    docs = spark.createDataFrame([(None, "a b", "u", 1), (large, "c d", "u", 2)], "doc_id long, text string, id string, hit int")
    bench = spark.createDataFrame([(1, "x")], "item_id long, text string")
    path = read_tokenizer(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    write_token_store(docs, path, str(tmp_path / "store"))
    pages = docs.selectExpr("doc_id AS page_id", "id AS url", "text AS html", "hit")
    for rows in (read_token_store(spark, str(tmp_path / "store")), pack_sequences(docs, path), benchmark_hits(docs, bench),
                 near_duplicates(docs), url_verdicts(pages), page_texts(pages),
                 count_tokens(docs, read_tokenizer(os.path.join(TOKENIZERS, "word_bpe_49k.json")), str(tmp_path / "cache"))):
        assert {r[0] for r in rows.collect()} == {None, large}


def test_elias_fano():
    rng = np.random.default_rng(3)
    for n, top in ((1, 0), (1, 10**6), (5, 3), (3000, 10**7), (2000, 500)):
        values = np.sort(rng.integers(0, top + 1, n))
        coded = EliasFano(elias_fano(values))
        assert [coded.select(i) for i in range(n)] == values.tolist()


def test_page_texts(spark):
    page = ('<html><body><nav><a href="/">Home</a></nav><div class="cookie notice"><p>We use cookies.</p></div>'
            "<article><h1>High &amp; low</h1><p>One  two<br>three <b>four</b>.<p>Five six seven eight.</article>"
            '<div class="comments"><p>I liked it.</p></div><footer>Terms</footer><script>var a="<p>x</p>"</script>')
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "<p")], "page_id long, url string, html string")
    rows = {r.page_id: r for r in page_texts(pages).collect()}
    assert rows[1].text == "High & low\n\nOne two three four.\n\nFive six seven eight."
    assert rows[2].text == "" and rows[1].n_chars == len(rows[1].text) and len(rows) == 3


def test_short_articles_without_a_heading(spark):
    # Made-up pages.
    around = '<nav><ul><li><a href="/">Home</a></li></ul></nav>', "<footer>Copyright of this page</footer>"
    first = "The council met on Tuesday and agreed to repair the bridge before winter comes."
    second = "Work starts in May, and traffic will use the old road until then."
    frames = ["<article>{}</article>", '<div class="content">{}</div>', "<main>{}</main>"]
    pages = [(i, "u", around[0] + frame.format(f"<p>{first}</p><p>{second}</p>") + around[1]) for i, frame in enumerate(frames)]
    pages += [(3, "u", "<font>" * 20_000 + "<p>x</b>" * 2000)]  # unclosed elements take no time to speak of
    rows = {r.page_id: r.text for r in page_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert [rows[i] for i in range(3)] == [f"{first}\n\n{second}"] * 3


def test_quality(spark):
    rng = random.Random(5)
    rows = []
    for i in range(400):
        words = ["".join(rng.choices("abcdef", k=4)) for _ in range(40)]
        rows.append((i, " ".join(w.upper() + "!!" if i % 3 == 0 else w for w in words), f"s{i % 5}", None))
    docs = spark.createDataFrame([*rows, (400, None, None, None)], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)], "doc_id long, quality int")
    got = {r.doc_id: r.kept for r in quality_scores(docs, labels).collect()}
    assert len(got) == 401 and sum(got[i] == (i % 3 > 0) for i in range(200, 400)) >= 195
    assert {r.score for r in quality_scores(docs, labels.limit(0)).collect()} == {1.0}


def test_quality_names_each_view_few_times(spark):
    docs = spark.createDataFrame([(i, f"{'good' if i % 2 else 'bad'} text {i}", "web", "en") for i in range(60)],
                                 "doc_id long, text string, source string, lang string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    scores = quality_scores(docs, labels, rounds=1)
    assert len(scores._jdf.queryExecution().optimizedPlan().toString()) < 10_000
