"""Predicted returns on visits the prediction hasn't seen; a change feed in any order."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from relkit.plans.retention import patient_return_prediction, return_chances
from relkit.sources.tables import read_table
from relkit.streaming import corrections
from tests.compare import data_dir, diff, duck


def test_return_chances_beat_the_overall_share_and_ignore_later_visits(spark):
    visits = read_table(spark, data_dir("sf0.01"), "visit")
    cutoff = visits.agg(F.max("visit_date")).first()[0] - dt.timedelta(days=90)
    later = {r[0] for r in visits.where(F.col("visit_date") > F.lit(cutoff)).select("patient_id").distinct().collect()}
    got = {r["patient_id"]: r["return_probability"] for r in patient_return_prediction(spark, data_dir("sf0.01")).collect()}
    came = {p: p in later for p in got}
    share = sum(came.values()) / len(came)
    assert sum((got[p] - came[p]) ** 2 for p in got) / len(got) <= 0.9 * share * (1 - share)
    seen = return_chances(visits.where(F.col("visit_date") <= F.lit(cutoff)), cutoff)
    assert {r["patient_id"]: r["return_probability"] for r in seen.collect()} == pytest.approx(got)


def test_return_chances_without_history(spark):
    day = dt.date(2024, 5, 1)
    visits = spark.createDataFrame([(1, 7, day), (1, 7, day), (2, None, day)], "visit_id long, patient_id long, visit_date date")
    assert [tuple(r) for r in return_chances(visits, day).collect()] == [(7, 0.5)]
    assert return_chances(visits.where("visit_id > 9"), day).count() == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_change_feed_matches_reference_sql(spark, scale):
    base = data_dir(scale)
    assert diff(corrections.visit_change_feed_apply(spark, base), duck(base), corrections.VISIT_CHANGE_FEED_APPLY_SQL) is None


# Made-up changes, some of them deliberately unreadable.
CHANGES = [
    (1, 10, " -UPDATE--", 5, None, " 2024-02-29", "2024-03-01 10:00:00", "2024-03-02 00:00:00 "),
    (2, 10, "update", 6, 1, "2024-02-28", "2024-03-01 10:00:00", "2024-03-01 23:59:59"),
    (3, 11, "delete", None, None, None, None, "2024-03-01 00:00:00"),
    (4, 11, "insert", 8, 1, "2024-02-01", "2024-02-01 02:30:00", "2024-03-01 00:00:00"),
    (5, 12, "delete", None, None, None, None, "2024-03-01 00:00:00"),
    (6, 13, "update", 1, 1, "2023-02-29", "2024-03-01 10:00:00", "2024-03-02 00:00:00"),
    (7, None, "delete", None, None, None, None, "2024-03-02 00:00:00"),
    (8, 13, "merge", 1, 1, "2024-02-28", "2024-03-01 10:00:00", "2024-03-02 00:00:00"),
]


@pytest.mark.parametrize("order", [1, -1])
def test_change_feed_restarts_and_takes_any_order(spark, tmp_path, order):
    at = dt.datetime(2024, 1, 2, 3)
    visits = spark.createDataFrame(
        [(i, 1, 1, dt.date(2024, 1, 1), at) for i in (10, 12, 13, 13)],
        "visit_id long, patient_id long, doctor_id long, visit_date date, recorded_at timestamp_ntz",
    )
    source, changes, unreadable, progress = (str(tmp_path / x) for x in ("source", "changes", "unreadable", "progress"))
    sent = CHANGES[::order]
    for part in (sent[:3], sent[3:], sent[:3]):
        spark.createDataFrame(part, corrections.SENT).coalesce(1).write.mode("append").parquet(source)
        corrections.start_change_feed(spark, source, changes, unreadable, progress).awaitTermination()
    now = corrections.apply_changes(visits, spark.read.parquet(changes))
    again = corrections.apply_changes(now, spark.read.parquet(changes))
    for table in (now, again):
        assert {r["visit_id"]: (r["patient_id"], r["doctor_id"]) for r in table.collect()} == {10: (5, None), 11: (8, 1), 13: (1, 1)}
    assert {r["change_id"] for r in spark.read.parquet(unreadable).collect()} == {6, 7, 8}
