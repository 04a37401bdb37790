"""Course-site jobs over ``students``, ``courses`` and ``feedback``, and the
student-table schema changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relkit.operators import changes
from relkit.operators.ordering import rank_by
from relkit.functions.text import fold_case_accents
from relkit.sources.publish import publish_together
from relkit.sources.storage import ensure_database
from relkit.sources.tables import Tables

# A student login present in the course-site tables, used as the default lookup.
DEFAULT_USERNAME = "lagutu648"


def course_feedback_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per course: rows, written comments, distinct students, first and last time."""
    f = Tables(spark, base).feedback
    written = F.char_length(F.regexp_replace(F.col("comment"), r"^\s+|\s+$", "")) > 0
    return f.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("feedback_rows"),
        F.count(F.when(written, F.lit(1))).alias("comments"),
        F.count_distinct("student_id").alias("students"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )


COURSE_FEEDBACK_COUNTS_SQL = """
SELECT course_id, count(*) AS feedback_rows,
  count(CASE WHEN comment IS NOT NULL AND length(regexp_replace(comment, '^\\s+|\\s+$', '', 'g')) > 0 THEN 1 END) AS comments,
  count(DISTINCT student_id) AS students, min(created_at) AS first_at, max(created_at) AS last_at
FROM feedback GROUP BY course_id
"""


def course_engagement_report(spark: SparkSession, base: str) -> DataFrame:
    """Per reviewed course: reviews, reviewers, repeat reviewers, mean trimmed
    comment length and rank by reviews. Rows are first reduced to one per
    (course, student); the rank over courses is the distributed ``rank_by``."""
    t = Tables(spark, base)
    f = t.feedback.join(t.courses.select(F.col("id").alias("_cid"), "title"), F.col("course_id") == F.col("_cid"))
    comment_chars = F.char_length(F.regexp_replace(F.col("comment"), r"^\s+|\s+$", ""))
    per_student = f.groupBy("course_id", "title", "student_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(comment_chars).alias("_chars"),
        F.count(comment_chars).alias("_comments"),
    )
    per_course = per_student.groupBy("course_id", F.trim("title").alias("title")).agg(
        F.sum("_rows").alias("reviews"),
        F.count("student_id").alias("reviewers"),
        F.count(F.when(F.col("student_id").isNotNull() & (F.col("_rows") >= 2), F.lit(1))).alias("repeat_reviewers"),
        F.try_divide(F.sum("_chars"), F.sum("_comments")).cast("double").alias("avg_comment_chars"),
    )
    return rank_by(per_course, [("reviews", True, None)], "rank")


COURSE_ENGAGEMENT_REPORT_SQL = """
WITH f AS (SELECT f.*, c.title FROM feedback f JOIN courses c ON f.course_id = c.id),
s AS (SELECT course_id, student_id, count(*) AS n FROM f GROUP BY 1, 2),
agg AS (SELECT course_id, trim(any_value(title), ' ') AS title, count(*) AS reviews,
          count(DISTINCT student_id) AS reviewers,
          avg(length(regexp_replace(comment, '^\\s+|\\s+$', '', 'g')))::DOUBLE AS avg_comment_chars
        FROM f GROUP BY course_id)
SELECT agg.course_id, agg.title, agg.reviews, agg.reviewers,
  (SELECT count(*) FROM s WHERE s.course_id = agg.course_id AND s.student_id IS NOT NULL AND s.n >= 2) AS repeat_reviewers,
  agg.avg_comment_chars, (rank() OVER (ORDER BY agg.reviews DESC))::INTEGER AS rank
FROM agg
"""


def course_top_reviewers(spark: SparkSession, base: str, top: int = 3) -> DataFrame:
    """Per course, students ranked by feedback left (ties share a rank), top ranks
    kept. Counts are taken per (course, student) first; ``rank() <= top`` lets Spark
    keep only each task's leaders before the shuffle."""
    f = Tables(spark, base).feedback.where(F.col("course_id").isNotNull() & F.col("student_id").isNotNull())
    counts = f.groupBy("course_id", "student_id").agg(F.count(F.lit(1)).alias("feedback_count"))
    w = Window.partitionBy("course_id").orderBy(F.col("feedback_count").desc())
    return counts.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= top)


COURSE_TOP_REVIEWERS_SQL = """
SELECT * FROM (
  SELECT course_id, student_id, count(*) AS feedback_count,
    (rank() OVER (PARTITION BY course_id ORDER BY count(*) DESC))::INTEGER AS rank
  FROM feedback WHERE course_id IS NOT NULL AND student_id IS NOT NULL GROUP BY 1, 2) WHERE rank <= 3
"""


def student_feedback(feedback: DataFrame, students: DataFrame, courses: DataFrame) -> DataFrame:
    """Inner join of feedback to its student and course, columns as stored."""
    s = students.select(F.col("id").alias("_sid"), "username", "name")
    c = courses.select(F.col("id").alias("_cid"), F.col("title").alias("course_title"))
    return (
        feedback.join(s, F.col("student_id") == F.col("_sid"))
        .join(c, F.col("course_id") == F.col("_cid"))
        .select("username", "name", "course_title", "comment", "created_at")
    )


def course_feedback_view(spark: SparkSession, base: str) -> DataFrame:
    """Register ``v_student_feedback`` and read it."""
    t = Tables(spark, base)
    student_feedback(t.feedback, t.students, t.courses).createOrReplaceTempView("v_student_feedback")
    return spark.table("v_student_feedback")


COURSE_FEEDBACK_VIEW_SQL = """
SELECT s.username, s.name, c.title AS course_title, f.comment, f.created_at
FROM feedback f JOIN students s ON f.student_id = s.id JOIN courses c ON f.course_id = c.id
"""


def _rows_of_user(spark: SparkSession, base: str, username: str) -> DataFrame:
    t = Tables(spark, base)
    s = t.students.where(F.col("username") == username).select(F.col("id").alias("_sid"), "name")
    return t.feedback.join(s, F.col("student_id") == F.col("_sid")).select("name", "comment", "created_at")


def student_latest_feedback(spark: SparkSession, base: str, username: str = DEFAULT_USERNAME) -> DataFrame:
    """A student's most recent feedback rows, every row tied at the latest time."""
    rows = _rows_of_user(spark, base, username)
    latest = rows.select(F.max("created_at")).scalar()
    return rows.where(F.col("created_at") == latest)


STUDENT_LATEST_FEEDBACK_SQL = """
WITH r AS (SELECT s.name, f.comment, f.created_at FROM feedback f JOIN students s ON f.student_id = s.id
           WHERE s.username = 'lagutu648')
SELECT * FROM r WHERE created_at = (SELECT max(created_at) FROM r)
"""


def student_first_feedback(spark: SparkSession, base: str, username: str = DEFAULT_USERNAME) -> DataFrame:
    """A student's earliest feedback row: exactly one, ties broken by comment."""
    rows = _rows_of_user(spark, base, username)
    return rows.orderBy(F.col("created_at").asc(), F.col("comment").asc_nulls_first()).limit(1)


STUDENT_FIRST_FEEDBACK_SQL = """
SELECT s.name, f.comment, f.created_at FROM feedback f JOIN students s ON f.student_id = s.id
WHERE s.username = 'lagutu648' ORDER BY f.created_at ASC, f.comment ASC NULLS FIRST LIMIT 1
"""


def feedback_left_chain(spark: SparkSession, base: str, username: str = DEFAULT_USERNAME) -> DataFrame:
    """A student's feedback with course titles through two left joins; the filter
    on the student turns the student join into an inner join."""
    t = Tables(spark, base)
    s = t.students.select(F.col("id").alias("_sid"), "username", "name")
    c = t.courses.select(F.col("id").alias("_cid"), "title")
    return (
        t.feedback.join(s, F.col("student_id") == F.col("_sid"), "left")
        .join(c, F.col("course_id") == F.col("_cid"), "left")
        .where(F.col("username") == username)
        .select("name", "comment", "title")
    )


FEEDBACK_LEFT_CHAIN_SQL = """
SELECT s.name, f.comment, c.title FROM feedback f LEFT JOIN students s ON f.student_id = s.id
LEFT JOIN courses c ON f.course_id = c.id WHERE s.username = 'lagutu648'
"""


def feedback_approx_daily_students(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Per day: exact feedback rows and an HyperLogLog++ estimate of distinct students."""
    f = Tables(spark, base).feedback
    return f.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("feedback_rows"),
        F.approx_count_distinct("student_id", rsd).alias("approx_students"),
    )


# --- student table schema changes -------------------------------------------------------------

# Columns added to the student table: name, type, declared default.
ADDED_STUDENT_COLUMNS = [
    ("Country", "string", "default value"),
    ("Age", "int", 0),
    ("Address", "string", "default value"),
]


def _sql_literal(value) -> str:
    return "'" + str(value).replace("'", "''") + "'" if isinstance(value, str) else str(value)


def add_columns_with_defaults(spark: SparkSession, database: str, table: str, columns) -> DataFrame:
    """ADD COLUMN ... NOT NULL DEFAULT v: rewrite the table with the columns
    backfilled (a staging write, then a swap), store each default in the catalog so
    later inserts get it, and record the columns as not nullable in the table's
    properties (Parquet tables keep every column nullable)."""
    from relkit.sources.publish import replace_table

    qualified = f"`{database}`.`{table}`"
    current = spark.table(qualified)
    widened = current.withColumns({name: F.lit(default).cast(kind) for name, kind, default in columns})
    replace_table(widened, database, table)
    for name, _, default in columns:
        spark.sql(f"ALTER TABLE {qualified} ALTER COLUMN `{name}` SET DEFAULT {_sql_literal(default)}")
    not_null = ",".join(name for name, _, _ in columns)
    spark.sql(f"ALTER TABLE {qualified} SET TBLPROPERTIES ('relkit.not_null' = '{not_null}')")
    return spark.table(qualified)


def _load_students(spark: SparkSession, base: str, database: str) -> None:
    ensure_database(spark, database)
    Tables(spark, base).students.write.mode("overwrite").format("parquet").saveAsTable(f"`{database}`.`students`")


def students_add_columns(spark: SparkSession, base: str, database: str = "course_site") -> DataFrame:
    """Add Country, Age and Address (not null, with defaults) to the student table."""
    _load_students(spark, base, database)
    return add_columns_with_defaults(spark, database, "students", ADDED_STUDENT_COLUMNS)


STUDENTS_ADD_COLUMNS_SQL = """
SELECT id, username, name, 'default value' AS Country, 0 AS Age, 'default value' AS Address FROM students
"""


def rename_column(
    spark: SparkSession, database: str, table: str, old: str, new: str, default: object = None
) -> DataFrame:
    """RENAME COLUMN on a Parquet table: rewrite with the new name in the same
    position (a staging write, then a swap) and carry the column's default over."""
    from relkit.sources.publish import replace_table

    qualified = f"`{database}`.`{table}`"
    replace_table(spark.table(qualified).withColumnRenamed(old, new), database, table)
    if default is not None:
        spark.sql(f"ALTER TABLE {qualified} ALTER COLUMN `{new}` SET DEFAULT {_sql_literal(default)}")
    return spark.table(qualified)


def students_rename_column(spark: SparkSession, base: str, database: str = "course_site") -> DataFrame:
    """Rename the added Address column of the student table to PostCode."""
    students_add_columns(spark, base, database)
    address_default = dict((n, d) for n, _, d in ADDED_STUDENT_COLUMNS)["Address"]
    return rename_column(spark, database, "students", "Address", "PostCode", address_default)


STUDENTS_RENAME_COLUMN_SQL = """
SELECT id, username, name, 'default value' AS Country, 0 AS Age, 'default value' AS PostCode FROM students
"""


def students_rename_table(spark: SparkSession, base: str, database: str = "course_site") -> DataFrame:
    """Rename the student table to new_students and read it under the new name."""
    _load_students(spark, base, database)
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`new_students`")
    spark.sql(f"ALTER TABLE `{database}`.`students` RENAME TO `{database}`.`new_students`")
    return spark.table(f"`{database}`.`new_students`")


STUDENTS_RENAME_TABLE_SQL = "SELECT id, username, name FROM students"


def username_collisions(students: DataFrame) -> DataFrame:
    """Students whose usernames differ at most in case and accents, with the shared key."""
    keyed = students.select(
        F.col("id").alias("student_id"), "username", fold_case_accents(F.col("username")).alias("username_key")
    )
    shared = keyed.groupBy("username_key").agg(F.count(F.lit(1)).alias("students_sharing"))
    return keyed.join(shared.where("students_sharing > 1"), "username_key").select(
        "student_id", "username", "username_key", "students_sharing"
    )


def student_username_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Usernames that would clash in a catalogue that ignores case and accents."""
    return username_collisions(Tables(spark, base).students)

# --- deletes ---------------------------------------------------------------------------------


def student_course_cascade_delete(
    spark: SparkSession,
    base: str,
    student_ids: Sequence[int] = range(1, 11),
    course_ids: Sequence[int] = (1,),
    database: str = "course_site_changes",
) -> DataFrame:
    """Delete students and courses and, through either link, the feedback that refers to
    them. The three surviving tables are published in one step; returns the feedback."""
    t = Tables(spark, base)
    student, course = F.col("id").isin(*student_ids), F.col("id").isin(*course_ids)
    feedback = changes.cascade_delete(t.feedback, "student_id", t.students.where(student), "id")
    feedback = changes.cascade_delete(feedback, "course_id", t.courses.where(course), "id")
    left = {"students": changes.delete_where(t.students, student), "courses": changes.delete_where(t.courses, course)}
    ensure_database(spark, database)
    return publish_together(database, left | {"feedback": feedback})["feedback"]


STUDENT_COURSE_CASCADE_DELETE_SQL = """
SELECT * FROM feedback f
WHERE NOT EXISTS (SELECT 1 FROM students s WHERE s.id = f.student_id AND s.id BETWEEN 1 AND 10)
  AND NOT EXISTS (SELECT 1 FROM courses c WHERE c.id = f.course_id AND c.id = 1)
"""
