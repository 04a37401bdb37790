"""Operators checked against brute-force Python on small frames built here."""

import datetime as dt
import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from relkit.functions.distributions import chi2_sf, f_sf, t_two_sided
from relkit.operators import changes
from relkit.operators.hierarchy import chain_roots, descendant_counts
from relkit.operators.ordering import rank_by


def test_rank_by_matches_sql_rank(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, 1, 2, 2, 3, 5, 5, 5, 9])) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, v int").repartition(5)
    got = {r.id: r.place for r in rank_by(df, [("v", True, None)], "place", partitions=4).collect()}
    # SQL RANK, descending with nulls last: 1 + rows with a strictly earlier key
    def before(a, b):
        if a is None:
            return False
        return b is None or a > b
    for i, v in rows:
        assert got[i] == 1 + sum(1 for _, w in rows if before(w, v))


def test_rank_by_multiple_keys_nulls_first(spark):
    rows = [(1, "b", 2), (2, "b", None), (3, "a", 1), (4, None, 5), (5, "b", 2)]
    df = spark.createDataFrame(rows, "id long, g string, a int")
    got = {r.id: r.place for r in rank_by(df, [("g", True, None), ("a", False, None)]).collect()}
    assert got == {2: 1, 1: 2, 5: 2, 3: 4, 4: 5}


def _brute_roots(parent):
    out = {}
    for node in parent:
        seen, cur, depth = {node}, node, 0
        while True:
            p = parent[cur]
            if p is None or p not in parent:
                out[node] = (cur, depth)
                break
            if p in seen:
                out[node] = (None, None)
                break
            seen.add(p)
            cur, depth = p, depth + 1
    return out


def _forest(seed, n=120):
    rng = random.Random(seed)
    parent = {}
    for i in range(1, n + 1):
        r = rng.random()
        parent[i] = None if r < 0.2 else (999 if r < 0.25 else rng.randint(1, n))
    parent[1], parent[2] = 2, 1  # a two-member loop
    return parent


@pytest.mark.parametrize("seed", [1, 2])
def test_chain_roots_matches_brute_force(spark, seed):
    parent = _forest(seed)
    df = spark.createDataFrame(list(parent.items()), "id long, parent_id long")
    got = {r.id: (r.root_id, r.depth) for r in chain_roots(df).collect()}
    assert got == _brute_roots(parent)


@pytest.mark.parametrize("seed", [1, 2, "loops"])
def test_descendant_counts_match_brute_force(spark, seed):
    # Made up for the test: a loop of five with trees below it, a loop of one, and nothing else.
    loops = {i: (i + 1) % 5 for i in range(5)} | {i: i // 3 for i in range(5, 40)} | {50: 50}
    parent = loops if seed == "loops" else _forest(seed)
    df = spark.createDataFrame(list(parent.items()), "id long, parent_id long")
    below = {node: {} for node in parent}
    for node in parent:
        cur, links = node, 0
        while parent[cur] in parent and node not in below[parent[cur]]:
            cur, links = parent[cur], links + 1
            below[cur][node] = links
    want = {n: (len(b), None if n in b else max(b.values(), default=None)) for n, b in below.items()}
    assert {r.id: (r.descendants, r.max_generation) for r in descendant_counts(df).collect()} == want


def test_update_where_sees_old_row_and_skips_null(spark):
    df = spark.createDataFrame([(1, "x", "p"), (2, "y", "q"), (None, "z", "r")], "id long, a string, b string")
    out = changes.update_where(df, F.col("a") == "x", {"a": F.lit("new"), "b": F.col("a")}).collect()
    assert {(r.id, r.a, r.b) for r in out} == {(1, "new", "x"), (2, "y", "q"), (None, "z", "r")}


def test_delete_where_keeps_unknown(spark):
    df = spark.createDataFrame([(1, -9000), (2, None), (3, 10)], "id long, balance int")
    assert sorted(r.id for r in changes.delete_where(df, F.col("balance") < -5000).collect()) == [2, 3]


def test_insert_by_name_defaults_only_omitted_columns(spark):
    target = spark.createDataFrame([(1, "a", None)], "id long, name string, balance int")
    batch = spark.createDataFrame([(2, None)], "id long, name string")
    out = {r.id: (r.name, r.balance) for r in changes.insert_by_name(target, batch, {"balance": 0}).collect()}
    assert out == {1: ("a", None), 2: (None, 0)}


def test_insert_by_position_matches_by_place(spark):
    target = spark.createDataFrame([(1, "a")], "id long, title string")
    batch = spark.createDataFrame([(2, "b")], "c1 long, c2 string")
    out = changes.insert_by_position(target, batch)
    assert out.columns == ["id", "title"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a"), (2, "b")]


def test_cascade_delete_spares_null_and_unknown_links(spark):
    parents = spark.createDataFrame([(1, "x"), (2, "y")], "pid long, name string")
    kids = spark.createDataFrame([(10, 1), (11, 2), (12, None), (13, 99), (14, 1)], "kid long, pid long")
    out = changes.cascade_delete(kids, "pid", parents.where(F.col("name") == "x"), "pid")
    assert sorted(r.kid for r in out.collect()) == [11, 12, 13]


def test_blocking_parents_counts_referencing_rows(spark):
    parents = spark.createDataFrame([(1,), (2,), (3,)], "pid long")
    kids = spark.createDataFrame([(1,), (1,), (3,), (None,)], "pid long")
    out = {r.pid: r.referencing_rows for r in changes.blocking_parents(parents, "pid", kids, "pid").collect()}
    assert out == {1: 2, 3: 1}


def test_distribution_tails_against_known_values():
    assert math.isclose(f_sf(3.0, 2, 10), 0.0953674, rel_tol=1e-5)
    assert math.isclose(t_two_sided(2.0, 10), 0.0733880, rel_tol=1e-5)
    assert math.isclose(chi2_sf(5.0, 3), 0.1717971, rel_tol=1e-5)
    assert f_sf(None, 1, 2) is None


def test_exact_mean_rounds_half_away_from_zero(spark):
    from relkit.functions.numeric import exact_avg, rounded_int_mean

    df = spark.createDataFrame([(1,), (2,)], "x int")
    assert str(df.agg(exact_avg("x", 0, 10)).first()[0]) == "2"
    assert df.agg(rounded_int_mean(F.sum("x"), F.count("x"))).first()[0] == 2
    neg = spark.createDataFrame([(-1,), (-2,)], "x int")
    assert str(neg.agg(exact_avg("x", 0, 10)).first()[0]) == "-2"


def test_sessions_split_on_gap(spark):
    from relkit.streaming.feedback import sessions

    t0 = dt.datetime(2020, 1, 1, 10, 0, 0)
    rows = [(1, t0), (1, t0 + dt.timedelta(minutes=30)), (1, t0 + dt.timedelta(minutes=61)), (2, t0), (None, t0)]
    df = spark.createDataFrame(rows, "student_id long, created_at timestamp_ntz")
    out = sorted((r.student_id, r.feedback_count) for r in sessions(df).collect())
    assert out == [(1, 1), (1, 2), (2, 1)]


def test_usernames_collide_over_case_and_accents(spark):
    from relkit.plans.courses import username_collisions

    rows = [(1, "Ana"), (2, "ána"), (3, "ana "), (4, "bob"), (5, "Ana")]
    got = {tuple(r) for r in username_collisions(spark.createDataFrame(rows, "id long, username string")).collect()}
    assert got == {(1, "Ana", "ana", 3), (2, "ána", "ana", 3), (5, "Ana", "ana", 3)}


def test_mean_is_rounded_once(spark):
    from pyspark.sql import functions as F

    from relkit.functions.numeric import exact_avg

    # The mean is 0.0000499999975; rounding to eight places first would give 0.0001.
    frame = spark.range(20_000_001).select((F.col("id") < 1000).cast("int").alias("v"))
    assert str(frame.agg(exact_avg("v", 4, 10)).first()[0]) == "0.0000"
    signs = spark.createDataFrame([(-1,), (-2,)], "v int")
    assert str(signs.agg(exact_avg("v", 0, 10)).first()[0]) == "-2"
    assert signs.where("v > 0").agg(exact_avg("v", 4, 10)).first()[0] is None
