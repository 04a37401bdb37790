"""Index-like layouts of the city, visit and patient tables, and their reset."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.operators.layout import write_bucketed, write_interleaved, write_plain, write_range_sorted
from relkit.sources.storage import ensure_database
from relkit.sources.tables import Tables

LAYOUT_DB = "layout"


def bucket_count(spark: SparkSession) -> int:
    """As many buckets or ranges as shuffles have partitions."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))


def lay_out_city(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    ensure_database(spark, LAYOUT_DB)
    return write_bucketed(Tables(spark, base).city, f"{LAYOUT_DB}.city", ["country_code"], buckets or bucket_count(spark))


def city_lookup_layout(spark: SparkSession, base: str, code: str = "LKH", buckets: int | None = None) -> DataFrame:
    """Bucket and sort the city table on country_code, then count one code's cities
    from it; the equality filter prunes to the one bucket holding the code."""
    laid = lay_out_city(spark, base, buckets)
    return laid.where(F.col("country_code") == code).agg(
        F.lit(code).alias("country_code"), F.count(F.lit(1)).alias("city_count")
    )


CITY_LOOKUP_LAYOUT_SQL = "SELECT 'LKH' AS country_code, count(*) AS city_count FROM city WHERE country_code = 'LKH'"


def lay_out_by_date(spark: SparkSession, base: str, partitions: int | None = None) -> DataFrame:
    ensure_database(spark, LAYOUT_DB)
    keys = ["visit_date", "doctor_id"]
    return write_range_sorted(Tables(spark, base).visit, f"{LAYOUT_DB}.visit_by_date", keys, partitions or bucket_count(spark))


def visit_date_sorted_layout(
    spark: SparkSession, base: str, start: str = "2023-01-01", end: str = "2023-03-31", partitions: int | None = None
) -> DataFrame:
    """Rewrite visits range-ordered by (visit_date, doctor_id), then read one date
    range; file and row-group statistics skip everything outside it."""
    laid = lay_out_by_date(spark, base, partitions)
    lo, hi = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    return laid.where(F.col("visit_date").between(F.lit(lo), F.lit(hi)))


VISIT_DATE_SORTED_LAYOUT_SQL = "SELECT * FROM visit WHERE visit_date BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'"


def lay_out_two_ways(spark: SparkSession, base: str, partitions: int | None = None) -> DataFrame:
    ensure_database(spark, LAYOUT_DB)
    files = partitions or max(64, bucket_count(spark))
    return write_interleaved(Tables(spark, base).visit, f"{LAYOUT_DB}.visit_two_ways", ["doctor_id", "visit_date"], files)


def visit_lookup_two_ways(spark: SparkSession, base: str, doctor: int = 2, day: str = "2024-03-01") -> DataFrame:
    """Find one doctor's visits and one day's in the same copy of the table.

    Its files hold few doctors and few days each, so either search skips most of them."""
    laid = lay_out_two_ways(spark, base)
    found = lambda search, rows: rows.select(F.lit(search).alias("search"), *laid.columns)
    of_day = laid.where(F.col("visit_date") == F.lit(dt.date.fromisoformat(day)))
    return found("doctor", laid.where(F.col("doctor_id") == doctor)).unionByName(found("date", of_day))


VISIT_LOOKUP_TWO_WAYS_SQL = """
SELECT 'doctor' AS search, * FROM visit WHERE doctor_id = 2
UNION ALL SELECT 'date', * FROM visit WHERE visit_date = DATE '2024-03-01'
"""


def lay_out_by_patient(spark: SparkSession, base: str, buckets: int | None = None) -> tuple[DataFrame, DataFrame]:
    ensure_database(spark, LAYOUT_DB)
    t = Tables(spark, base)
    n = buckets or bucket_count(spark)
    visits = write_bucketed(t.visit, f"{LAYOUT_DB}.visit", ["patient_id"], n, sort=False)
    patients = write_bucketed(t.patient, f"{LAYOUT_DB}.patient", ["patient_id"], n, sort=False)
    return visits, patients


def visits_by_birth_year(visits: DataFrame, patients: DataFrame) -> DataFrame:
    """Visit rows and distinct patients per patient birth year (inner join on id)."""
    p = patients.select("patient_id", F.year("birth_date").alias("birth_year"))
    return (
        visits.select("patient_id")
        .join(p, "patient_id", "inner")
        .groupBy("birth_year")
        .agg(F.count(F.lit(1)).alias("visit_rows"), F.count_distinct("patient_id").alias("patients"))
    )


def visit_patient_bucketed_join(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """Store visit and patient bucketed on patient_id into the same number of
    buckets and join them there: the join reads matching buckets, no shuffle."""
    visits, patients = lay_out_by_patient(spark, base, buckets)
    return visits_by_birth_year(visits, patients)


VISIT_PATIENT_BUCKETED_JOIN_SQL = """
SELECT year(p.birth_date)::INTEGER AS birth_year, count(*) AS visit_rows, count(DISTINCT p.patient_id) AS patients
FROM visit v JOIN patient p ON v.patient_id = p.patient_id GROUP BY 1
"""


def layout_reset(spark: SparkSession, base: str) -> DataFrame:
    """Lay out the tables of ``base`` as the layout jobs do, then rewrite each copy plainly.

    Reports each source table with the rows of its plain copy; of the two copies of
    ``visit`` that with fewer rows, so that no loss goes unseen."""
    lay_out_city(spark, base)
    lay_out_by_date(spark, base)
    lay_out_by_patient(spark, base)
    counts = []
    for name, source in {"city": "city", "visit": "visit", "visit_by_date": "visit", "patient": "patient"}.items():
        table = f"{LAYOUT_DB}.{name}"
        plain = write_plain(spark.table(table), table)
        counts.append(plain.agg(F.lit(source).alias("table_name"), F.count(F.lit(1)).alias("row_count")))
    return reduce(DataFrame.unionByName, counts).groupBy("table_name").agg(F.min("row_count").alias("row_count"))


LAYOUT_RESET_SQL = """
SELECT 'city' AS table_name, count(*) AS row_count FROM city
UNION ALL SELECT 'visit', count(*) FROM visit
UNION ALL SELECT 'patient', count(*) FROM patient
"""
