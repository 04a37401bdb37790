"""Jobs that write: idempotent reruns, stream restarts and catalog changes."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from relkit.plans import community, courses
from relkit.sources.publish import high_water, publish_together, published
from relkit.sources.storage import ensure_database, fresh_dir
from relkit.streaming import feedback as feedback_stream
from relkit.streaming import visits as visit_stream
from relkit.streaming.batches import read_batches
from tests.compare import data_dir


def _key(row):
    return tuple((x is None, str(x)) for x in row)


VISIT = "visit_id long, patient_id long, doctor_id long, visit_date date, recorded_at timestamp_ntz"


def test_visit_ingest_survives_restart_and_takes_the_earliest_copy(spark):
    root = fresh_dir(spark, "ingest-test")
    t0 = dt.datetime(2024, 1, 1, 9, 0, 0)
    d0 = dt.date(2024, 1, 1)
    hour = dt.timedelta(hours=1)
    files = [
        [(1, 10, 1, d0, t0), (2, 11, 1, d0, t0), (None, 12, 2, d0, t0), (1, 10, 1, d0, t0)],
        [(2, 11, 1, d0, t0), (3, 12, 2, d0, t0 + 720 * hour), (None, 12, 2, d0, t0)],  # a copy of visit 2
        [(1, 10, 9, d0, t0 - hour), (3, 12, 9, d0, t0 + 800 * hour)],  # copies that differ, one of them earlier
    ]
    written = []
    for rows in files:  # each file meets a restarted stream
        spark.createDataFrame(rows, VISIT).write.mode("append").parquet(f"{root}/in")
        visit_stream.start_visit_ingest(spark, f"{root}/in", f"{root}/out", f"{root}/state").awaitTermination()
        visit_stream.start_unidentified_quarantine(spark, f"{root}/in", f"{root}/null", f"{root}/seen").awaitTermination()
        written.append(sorted(r.visit_id for r in read_batches(spark, f"{root}/out").collect()))
    assert written == [[1, 2], [1, 2, 3], [1, 1, 2, 3]]
    got = {tuple(r) for r in visit_stream.ingested_visits(spark, f"{root}/out").collect()}
    assert got == {(1, 10, 9, d0, t0 - hour), (2, 11, 1, d0, t0), (3, 12, 2, d0, t0 + 720 * hour)}
    assert read_batches(spark, f"{root}/null").count() == 2


def test_quarantine_passes_rows_on_unchanged(spark):
    root = fresh_dir(spark, "late-test")
    day, nine = dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, 9)
    rows = [(1, 10, 1, day, nine), (2, 11, 1, day, nine + dt.timedelta(days=8)), (3, 12, 2, day, nine - dt.timedelta(days=1))]
    spark.createDataFrame(rows, VISIT).write.parquet(f"{root}/in")
    visit_stream.start_late_row_quarantine(spark, f"{root}/in", f"{root}/bad", f"{root}/good", f"{root}/state").awaitTermination()
    passed = read_batches(spark, f"{root}/good")
    assert passed.columns == visit_stream.VISIT_COLUMNS and [tuple(r) for r in passed.collect()] == rows[:1]
    bad = {(r.visit_id, r.reason) for r in visit_stream.quarantined_visits(spark, f"{root}/bad").collect()}
    assert bad == {(2, "late"), (3, "early")}


def test_late_feedback_corrects_its_session(spark):
    root = fresh_dir(spark, "sessions-test")
    at = lambda minutes: dt.datetime(2024, 3, 31, 23, 30) + dt.timedelta(minutes=minutes)
    files = [
        [(1, 0), (1, 60), (2, 5), (None, 5)],
        [(1, 200), (2, 35), (2, 66)],
        [(1, 30), (1, 170), (2, 5)],  # one row joins two sessions, one makes a session start earlier
    ]
    for n, rows in enumerate(files):
        table = [(n * 10 + i, student, 1, "", at(m)) for i, (student, m) in enumerate(rows)]
        schema = "id long, student_id long, course_id long, comment string, created_at timestamp_ntz"
        spark.createDataFrame(table, schema).write.mode("append").parquet(f"{root}/in")
        feedback_stream.start_feedback_sessions(spark, f"{root}/in", f"{root}/out", f"{root}/state").awaitTermination()
    got = {tuple(r) for r in feedback_stream.feedback_sessions(spark, f"{root}/out").collect()}
    assert got == {(1, at(0), at(60), 3), (1, at(170), at(200), 2), (2, at(5), at(35), 3), (2, at(66), at(66), 1)}
    assert read_batches(spark, f"{root}/out").count() == 3 + 3 + 5  # changes only


def test_sessions_are_the_same_in_any_order():
    rng = random.Random(1)
    times = [rng.randrange(2000) for _ in range(300)]
    ordered = feedback_stream.Sessions(5)
    for t in sorted(times):
        ordered.add(t)
    for _ in range(20):
        rng.shuffle(times)
        mixed = feedback_stream.Sessions(5)
        for t in times:
            mixed.add(t)
        assert mixed == ordered and sum(mixed.counts) == 300
        assert all(b - a > 5 for a, b in zip(mixed.ends, mixed.starts[1:]))


def test_add_and_rename_columns_keep_rows_and_defaults(spark):
    base = data_dir("sf0.001")
    widened = courses.students_add_columns(spark, base, database="course_site_test")
    assert widened.columns == ["id", "username", "name", "Country", "Age", "Address"]
    assert widened.where((F.col("Country") != "default value") | (F.col("Age") != 0)).count() == 0
    rows = widened.count()
    renamed = courses.students_rename_column(spark, base, database="course_site_test")
    assert renamed.columns == ["id", "username", "name", "Country", "Age", "PostCode"]
    assert renamed.count() == rows


def test_rename_table_leaves_old_name_unresolvable(spark):
    base = data_dir("sf0.001")
    out = courses.students_rename_table(spark, base, database="course_site_rename_test")
    assert out.count() > 0
    assert not spark.catalog.tableExists("course_site_rename_test.students")


def test_daily_counts_do_not_depend_on_arrival_order(spark):
    schema = "visit_id long, patient_id long, doctor_id long, visit_date date, recorded_at timestamp_ntz"
    day = lambda month: dt.date(2024, month, 1)
    at = lambda month, days: dt.datetime(2024, month, 1, 9) + dt.timedelta(days=days)
    old = [(1, 10, 1, day(1), at(1, 0)), (2, 11, 1, day(1), at(1, 6)), (3, 12, None, day(1), at(1, 8))]
    new = [(4, 10, 1, day(6), at(6, 0)), (5, 11, None, day(6), at(6, 1)), (2, 11, 1, day(1), at(1, 6))]
    for files in ([old, new], [new, old]):
        root = fresh_dir(spark, "daily-test")
        for rows in files:  # each file meets a restarted stream
            spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{root}/in")
            visit_stream.start_daily_counts(spark, f"{root}/in", f"{root}/out", f"{root}/state").awaitTermination()
        got = {tuple(r) for r in visit_stream.daily_counts(spark, f"{root}/out").collect()}
        assert got == {(day(1), 1, 2), (day(6), 1, 1), (day(6), None, 1)}
        closed = visit_stream.daily_counts(spark, f"{root}/out", today=dt.date(2024, 6, 8)).collect()
        assert {tuple(r) for r in closed} == {(day(1), 1, 2)}


def test_article_keys_are_never_issued_twice_until_truncated(spark):
    rows = [(7, "a"), (None, "b"), (None, "b"), (None, None)]
    batch = spark.createDataFrame(rows, "id long, title string").selectExpr(
        "id", "title", "'text' AS content", "1L AS user_id", "DATE'2024-01-01' AS created_at"
    )
    ids = lambda df: sorted(r.id for r in df.collect())
    database = "article_load_test"
    assert ids(community.append_articles(batch, database)) == [7, 8, 9, 10]
    assert ids(community.append_articles(batch, database)) == [7, 11, 12, 13]
    assert spark.table(f"{database}.articles").count() == 8
    assert ids(community.reload_articles(batch, database)) == [14, 15, 16, 17]
    assert high_water(spark, database, "articles") == 17
    assert ids(community.reload_articles(batch, database, restart_keys=True)) == [1, 2, 3, 4]
    assert high_water(spark, database, "articles") == 4
    assert spark.table(f"{database}.articles").count() == 4


def test_tables_are_published_together_or_not_at_all(spark):
    ensure_database(spark, "publish_test")
    one, two = spark.range(1).toDF("id"), spark.range(2).toDF("id")
    publish_together("publish_test", {"a": one, "b": one})
    broken = two.select(F.raise_error(F.lit("made up for the test")).alias("id"))
    with pytest.raises(Exception, match="made up"):
        publish_together("publish_test", {"a": two, "b": broken})
    assert [published(spark, "publish_test", t).count() for t in "ab"] == [1, 1]
