"""Hard negatives against a search through every pair."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from relkit.llm import hard_negatives
from relkit.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def every_pair(ids, vectors, labels, anchors, positives=5, negatives=10):
    whole = np.floor(256 * vectors.astype(np.float64)).astype(np.int64)
    want = set()
    for a in anchors:
        scores = whole @ whole[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:positives]:
            near = [n for n in order if labels[n] != labels[a] and 30 * scores[p] <= 100 * scores[n] <= 90 * scores[p]]
            for rank, n in enumerate(near[:negatives]):
                want.add((int(ids[a]), int(ids[p]), rank + 1, int(ids[n]), int(scores[p]), int(scores[n])))
    return want


@pytest.mark.parametrize("rounded", [False, True])
def test_same_as_every_pair(spark, monkeypatch, rounded):
    monkeypatch.setattr(hard_negatives, "LEAST_SHARDS", 3)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 4)
    rng = np.random.default_rng(5)
    labels = rng.integers(0, 3, 300)
    labels[:150] = 1  # one label has half of the rows
    vectors = (rng.normal(size=(3, 5))[labels] + rng.normal(size=(300, 5))).astype(np.float32)
    if rounded:
        vectors = np.round(vectors)  # many equal scores
    vectors[40:60] = vectors[0]
    vectors[100] = 0
    ids = np.arange(300)
    rows = [(int(i), v.tolist(), int(c), "x") for i, v, c in zip(ids, vectors, labels)]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0)
    assert {tuple(r) for r in found.collect()} == every_pair(ids, vectors, labels, range(0, 300, 20))


def test_unusable_rows_take_no_part(spark):
    good = [(0, [1.0, 0.0], 1), (1, [2.0, 0.0], 1), (2, [1.0, 5.0], 2), (3, [1.0, 5.0], 2)]
    bad = [
        (4, None, 2), (5, [], 2), (6, [1.0, None], 2), (7, [1.0, float("nan")], 2), (8, [1.0, float("inf")], 2),
        (9, [1.0, 0.0], None), (None, [1.0, 0.0], 2), (10, [1.0], 2),
    ]
    rows = spark.createDataFrame([(*r, None) for r in good + bad], SCHEMA)
    found = mine_hard_negatives(rows, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 131072, 65536), (0, 1, 2, 3, 131072, 65536)]
    repeated = mine_hard_negatives(rows.union(rows.where("vec_id = 0")), F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in repeated] == [tuple(r) for r in found]
    assert mine_hard_negatives(rows.limit(0), F.col("vec_id") == 0).collect() == []


def test_reading_stops_early():
    """An anchor along one axis needs only the top of that axis's list."""
    vectors = np.zeros((1000, 2), dtype=np.int64)
    vectors[:, 0] = np.arange(1000)
    lists = hard_negatives.SortedLists(np.arange(1000), np.zeros(1000), vectors)
    read = []
    reader = lists.read
    lists.read = lambda anchor: (read.append(len(step[0])) or step for step in reader(anchor))
    ((ids, _),) = lists.best(np.ones(1000, dtype=bool), np.array([1, 0]), [(None, None)], 3)
    assert ids.tolist() == [999, 998, 997] and sum(read) < 50
