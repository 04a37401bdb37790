"""Statistics, sketches and models checked against direct computation on the data."""

import statistics as st

import duckdb
import pytest

from relkit.plans import courses
from tests.compare import data_dir


def _country(scale="sf0.01"):
    return duckdb.connect().execute(
        f"SELECT continent, life_expectancy::DOUBLE, government_form FROM read_parquet('{data_dir(scale)}/country.parquet')"
    ).fetchall()


def test_approx_daily_students_within_bound(spark):
    base = data_dir("odd")
    exact = {
        d: (n, s)
        for d, n, s in duckdb.connect().execute(
            f"SELECT created_at::DATE, count(*), count(DISTINCT student_id) FROM read_parquet('{base}/feedback.parquet') GROUP BY 1"
        ).fetchall()
    }
    got = {r.day: (r.feedback_rows, r.approx_students) for r in courses.feedback_approx_daily_students(spark, base).collect()}
    assert set(got) == set(exact)
    for d, (n, s) in exact.items():
        assert got[d][0] == n
        assert abs(got[d][1] - s) <= (1 if s < 20 else 0.05 * s)
