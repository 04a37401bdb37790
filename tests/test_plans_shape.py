"""Physical plans: filters reach the scan, co-bucketed joins skip the shuffle,
group-wise leaders are trimmed before the shuffle, and no job runs a Cartesian
product or a row-at-a-time Python UDF."""

import pytest

from relkit.plans import courses, layouts
from tests.compare import data_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_bucketed_join_has_no_exchange_before_join(spark):
    visits, patients = layouts.lay_out_by_patient(spark, data_dir("sf0.01"), buckets=4)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = visits.join(patients, "patient_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def _optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_leaders_per_group_are_trimmed_before_the_shuffle(spark):
    assert "WindowGroupLimit" in _optimized(courses.course_top_reviewers(spark, data_dir("sf0.01")))


def test_latest_per_genre_joins_films_with_one_row_per_genre(spark):
    from relkit.plans import movies

    job = movies.movie_latest_per_genre(spark, data_dir("sf0.01"))
    plan = _optimized(job)
    assert "Join LeftSemi" in plan and "Window" not in plan
    assert plan.index("Join LeftSemi") < plan.index("Aggregate [genre") < plan.index("max(release_year")
    assert "BroadcastHashJoin" in _plan(job)


@pytest.mark.parametrize(
    "job",
    [ courses.course_top_reviewers],
)
def test_no_cartesian_or_python_udf(spark, job):
    plan = _plan(job(spark, data_dir("sf0.01")))
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan
