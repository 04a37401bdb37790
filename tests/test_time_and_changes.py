"""As-of joins, sliding counts, differences between tables and stored sketches."""

import datetime as dt
import random
from collections import Counter

import pytest

from relkit.operators.asof import join_as_of
from relkit.operators.compare import table_difference
from relkit.operators.sliding import sliding_counts

DAY = dt.date(2024, 2, 20)


@pytest.mark.parametrize("partitions", [1, 7])
def test_as_of_join_matches_a_search_of_all_rows(spark, partitions):
    rng = random.Random(8)
    key = lambda: rng.choice([None, 1, 2, *[3] * 12])  # one key has most rows and goes over several ranges
    asked = [(i, key(), rng.choice([None, *range(40)])) for i in range(300)]
    known = [(key(), rng.choice([None, *range(0, 40, 9)]), i, f"v{i}") for i in range(40)]
    known += [(5, 1, 100, "other")]
    left = spark.createDataFrame(asked, "id long, k long, at long")
    right = spark.createDataFrame(known, "k long, since long, seq long, value string")
    joined = join_as_of(left, right, "k", "at", "since", "seq", partitions=partitions)
    rank = lambda t: -1 if t is None else t
    for row in joined.collect():
        older = [r for r in known if r[0] == row.k and row.k is not None and rank(r[1]) <= rank(row["at"])]
        want = max(older, key=lambda r: (rank(r[1]), r[2]), default=None)
        assert (row.known and tuple(row.known)) == want
    assert sorted(r.id for r in joined.collect()) == list(range(300))


def test_as_of_join_of_empty_tables(spark):
    left, right = spark.range(2).selectExpr("id", "id AS at"), spark.range(0).selectExpr("id", "id AS since", "id AS seq")
    assert [r.known for r in join_as_of(left, right, "id", "at", "since", "seq").collect()] == [None, None]
    assert join_as_of(right.withColumnRenamed("since", "at"), left.selectExpr("id", "at AS since", "at AS seq"), "id", "at", "since", "seq").collect() == []


def test_difference_explains_the_change_of_every_row(spark):
    before = [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (3, "c"), (None, "n"), (6, None), (7, "x"), (7, "y")]
    after = [(1, "a"), (2, "B"), (4, "d"), (4, "d"), (None, "n"), (6, None), (7, "x"), (7, "y"), (7, "y")]
    tables = [spark.createDataFrame(rows, "id long, v string") for rows in (before, after)]
    got = {tuple(r) for r in table_difference(*tables, "id").collect()}
    assert got == {
        ("before", 1, "repeat", 1, "a"), ("before", 1, "altered", 2, "b"), ("after", 1, "altered", 2, "B"),
        ("before", 2, "removed", 3, "c"), ("after", 2, "added", 4, "d"), ("after", 1, "repeat", 7, "y"),
    }
    rebuilt = Counter(before)
    for side, surplus, _, *row in got:
        rebuilt[tuple(row)] += surplus if side == "after" else -surplus
    assert +rebuilt == Counter(after)
    assert table_difference(tables[0], tables[0], "id").isEmpty()


def test_sliding_counts_match_every_window(spark):
    rng = random.Random(6)
    rows = [(rng.choice([None, *range(9)]), DAY + dt.timedelta(days=rng.choice([0, 1, 2, 5, 11, 30, 31]))) for _ in range(60)] + [(1, None)]
    table = spark.createDataFrame(rows, "who long, day date")
    got = {tuple(r) for r in sliding_counts({"rows": (table, None), "people": (table, "who")}, "day", 7).collect()}
    want = set()
    for n in range(-10, 40):
        start = DAY + dt.timedelta(days=n)
        end = start + dt.timedelta(days=6)
        inside = [who for who, day in rows if day and start <= day <= end]
        if inside:
            want.add((start, end, len(inside), len({w for w in inside if w is not None})))
    assert got == want
