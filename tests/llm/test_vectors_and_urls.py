"""Exact vector search against every pair, and URL verdicts."""

import numpy as np
from pyspark.sql import functions as F

from relkit.llm import vector_search
from relkit.llm.url_filter import judge_urls


def test_top_inner_products_match_every_pair(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 150)
    monkeypatch.setattr(vector_search, "LEAF", 16)
    vectors = np.random.default_rng(1).normal(size=(400, 6)).astype(np.float32)
    vectors[100:160] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [None] * 6), (902, [float("nan")] * 6), (903, []), (950, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_search.top_inner_products(table, F.col("vec_id") % 50 == 0).collect()
    whole = np.floor(256 * vectors.astype(np.float64)).astype(np.int64)
    want = set()
    for q in range(0, 400, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        want |= {(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)}
    assert {tuple(r) for r in found} == want


def test_url_rules_come_before_words(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    cases = {
        "http://WWW.Example.net/en/casino": ("www.example.net", "/en/casino", "example.net/en/", "allow"),
        "http://example.net?x": ("example.net", "", None, "allow"),
        "http://a.net/": ("a.net", "/", "net/", "block"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://big-casino.example.org/": ("big-casino.example.org", "/", None, "block"),
        "http://casinos.example.org/": ("casinos.example.org", "/", None, "allow"),
        "http://free.example.org/free": ("free.example.org", "/free", None, "allow"),
        "http://free.example.org/win#top": ("free.example.org", "/win", None, "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = spark.createDataFrame([(i, u, "old") for i, u in enumerate(cases)], "page_id long, url string, host string")
    got = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(rows, rules).collect()}
    assert got == cases
