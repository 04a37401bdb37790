"""Ranked word search against scores worked out for every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from relkit.llm import lexical_search
from relkit.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, item_id string"
ITEMS = "item_id long, text string, score long"


def terms_of(text):
    return TERM.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def every_score(docs, items, k=20):
    counts = [(i, Counter(terms_of(text))) for i, text in docs]
    n_docs = sum(bool(c) for _, c in counts)
    n_terms = sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    want = set()
    for item, text in items:
        scores = []
        for doc, found in counts:
            m = 75 + 25 * sum(found.values()) * n_docs // n_terms
            score = 0
            for t in terms_of(text):
                if t in found:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                    score += weight * (1_000_000_000 * found[t] // (1000 * found[t] + 12 * m))
            if score:
                scores.append((-score, doc))
        want |= {(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k])}
    return want


@pytest.fixture(autouse=True)
def small_parts(monkeypatch):
    monkeypatch.setattr(lexical_search, "LEAST_SHARDS", 2)
    monkeypatch.setattr(lexical_search, "QUERY_TERMS", 60)


def test_blocks_are_skipped_but_no_document_is_lost(monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", 8)
    monkeypatch.setattr(lexical_search, "CACHED_ENTRIES", 3_000)
    rng = np.random.default_rng(2)
    groups = rng.integers(0, 20, 1000)  # documents of a group share its terms
    has = rng.random((1000, 60)) < np.where(rng.random((20, 60)) < 0.15, 0.9, 0.03)[groups]
    impacts = has * rng.integers(1, 5, has.shape)
    starts = np.r_[0, has.sum(axis=1).cumsum()]
    shard = lexical_search.Shard(np.arange(1000)[::-1], starts, np.nonzero(has)[1], impacts[has], 60)
    scored, entries = [], shard.entries
    shard.entries = lambda rows: scored.append(len(rows)) or entries(rows)
    for _ in range(50):
        terms = rng.choice(60, 8, replace=False)
        weights = rng.integers(0, 6, 8)
        scores = impacts[:, terms] @ weights
        want = [(999 - i, scores[i]) for i in np.lexsort((-np.arange(1000), -scores))[:10] if scores[i]]
        for term in range(60):
            shard.list_blocks(term)
        scored.clear()
        ids, found = shard.search(terms, weights, 10)
        assert list(zip(ids, found)) == want
        assert not shard.query.any()
    assert sum(scored) < 1000


def test_same_as_every_document(spark):
    rng = random.Random(3)
    known = [f"w{i}" for i in range(120)] + ["Été", "été", "naïve", "数据"]
    pick = lambda n: " ".join(known[min(int(rng.expovariate(0.06)), len(known) - 1)] for _ in range(n))
    docs = [(i, pick(rng.randrange(0, 60))) for i in range(500)]
    docs += [(600 + i, docs[7][1]) for i in range(30)]  # ties
    docs += [(700, None), (701, ""), (702, "... !"), (703, "W3-w3_w4\tw5,W6"), (704, "w1 " * 3000)]
    items = [(i, pick(12)) for i in range(10)] + [(20, docs[7][1]), (21, None), (22, "nowhere"), (23, "w0 w0 W0")]
    got = rank_documents(
        spark.createDataFrame([(*d, "x") for d in docs], DOCS), spark.createDataFrame([(*i, 1) for i in items], ITEMS), 20
    )
    assert {tuple(r) for r in got.collect()} == every_score(docs, items)


def test_long_texts_are_cut_between_terms(spark):
    docs = [(1, "alpha beta " * 200_000), (2, "alpha"), (3, "gamma" * 100), (4, "delta")]
    got = rank_documents(spark.createDataFrame([(*d, "") for d in docs], DOCS), spark.createDataFrame([(1, "alpha beta", 1)], ITEMS))
    assert {tuple(r) for r in got.collect()} == every_score(docs, [(1, "alpha beta")])


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", ""), (1, "a b", ""), (None, "a", ""), (2, "c", "")], DOCS)
    items = spark.createDataFrame([(5, "a", 1), (5, "a", 2), (None, "a", 1)], ITEMS)
    rows = rank_documents(docs, items).collect()
    assert [(r.item_id, r.rank, r.doc_id) for r in rows] == [(5, 1, 1), (5, 2, 1)]
    assert rank_documents(docs.limit(0), items).collect() == []
    assert rank_documents(docs, items.limit(0)).collect() == []
    assert rank_documents(docs, items.withColumn("text", F.lit("?"))).collect() == []
