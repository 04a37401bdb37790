"""Who comes back: students from month to month, patients within a quarter."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relkit.functions.temporal import month_start
from relkit.plans.clinic import unique_visits
from relkit.sources.tables import Tables

RETURN_DAYS = 90


def student_monthly_retention(spark: SparkSession, base: str) -> DataFrame:
    """Per month of first feedback: the share of its students active in each later month.

    A student is reduced to their set of active months before anything is compared, so a
    prolific one costs no more than one row a month."""
    active = Tables(spark, base).feedback.where("student_id IS NOT NULL").select("student_id", month_start(F.col("created_at")).alias("month"))
    months = active.groupBy("student_id").agg(F.collect_set("month").alias("months"))
    first = F.array_min("months").alias("cohort_month")
    counts = months.select(first, F.explode("months").alias("month")).groupBy("cohort_month", "month").agg(F.count("*").alias("active_students"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    size = F.first("active_students").over(Window.partitionBy("cohort_month").orderBy("month"))
    return counts.select(
        "cohort_month",
        since.alias("months_since"),
        size.alias("cohort_size"),
        "active_students",
        (F.col("active_students") / size).alias("retention"),
    )


STUDENT_MONTHLY_RETENTION_SQL = """
WITH f AS (SELECT student_id, date_trunc('month', created_at)::DATE AS m FROM feedback WHERE student_id IS NOT NULL),
c AS (SELECT student_id, min(m) AS cohort_month FROM f GROUP BY student_id),
n AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, m)::INTEGER AS months_since, cohort_size,
  count(DISTINCT student_id) AS active_students, count(DISTINCT student_id) / cohort_size AS retention
FROM f JOIN c USING (student_id) JOIN n USING (cohort_month) GROUP BY cohort_month, m, cohort_size
"""


def return_chances(visits: DataFrame, cutoff: dt.date, days: int = RETURN_DAYS, prior: int = 10) -> DataFrame:
    """Each patient's chance of a visit in the ``days`` after ``cutoff``, from visits up to it.

    Patients are graded by how many visits they have had. The share of a grade that
    returned in the ``days`` before the cutoff, judged by the visits before those, is its
    chance. ``prior`` patients with the overall share are added to each grade, so a small
    one stays close to that; without any earlier visits the chance is one half."""
    earlier = F.lit(cutoff - dt.timedelta(days=days))
    known = unique_visits(visits.where((F.col("visit_date") <= F.lit(cutoff)) & F.col("patient_id").isNotNull()))
    patients = known.groupBy("patient_id").agg(
        F.count("*").alias("visits"),
        F.count_if(F.col("visit_date") <= earlier).alias("visits_before"),
        (F.max("visit_date") > earlier).cast("int").alias("returned"),
    )

    def grade(visits: Column) -> Column:
        return F.floor(2 * F.log2(visits)).alias("grade")

    grades = patients.where("visits_before > 0").groupBy(grade(F.col("visits_before"))).agg(
        F.sum("returned").alias("returned"), F.count("*").alias("patients")
    )
    overall = grades.agg(F.coalesce(F.sum("returned") / F.sum("patients"), F.lit(0.5))).scalar()
    chance = (F.coalesce("returned", F.lit(0)) + prior * overall) / (F.coalesce("patients", F.lit(0)) + prior)
    return patients.select("patient_id", grade(F.col("visits"))).join(grades, "grade", "left").select(
        "patient_id", chance.alias("return_probability")
    )


def patient_return_prediction(spark: SparkSession, base: str) -> DataFrame:
    """The chance that each patient came back in the table's last 90 days, told from earlier visits."""
    visits = Tables(spark, base).visit
    latest = visits.agg(F.max("visit_date")).first()[0] or dt.date(1970, 1, 1)
    return return_chances(visits, latest - dt.timedelta(days=RETURN_DAYS))
