"""Reading the domain tables.

Every table lives in ``<base_dir>/<name>.parquet``. ``DECLARED`` holds the column
types each table is declared with; jobs that must enforce the declared types (table
loads, rebuilds, streams) read with them, everything else reads the files as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared column names and types of the twelve domain tables, in table order.
DECLARED = {
    "country": (
        "code string, name string, continent string, region string, "
        "surface_area decimal(10,2), indep_year smallint, population bigint, "
        "life_expectancy decimal(3,1), gnp decimal(10,2), gnp_old decimal(10,2), "
        "government_form string"
    ),
    "city": "id bigint, name string, country_code string, district string, population int",
    "members": (
        "id bigint, name string, age int, parent_id bigint, email string, "
        "balance int, joined_at timestamp_ntz"
    ),
    "articles": "id bigint, title string, content string, user_id bigint, created_at date",
    "movie_list": "id bigint, title string, genre string, release_year smallint",
    "doctor": "doctor_id bigint, first_name string, last_name string, specialty string",
    "patient": (
        "patient_id bigint, first_name string, last_name string, birth_date date, "
        "phone_number string"
    ),
    "visit": (
        "visit_id bigint, patient_id bigint, doctor_id bigint, visit_date date, "
        "recorded_at timestamp_ntz"
    ),
    "students": "id bigint, username string, name string",
    "courses": "id bigint, title string",
    "feedback": (
        "id bigint, student_id bigint, course_id bigint, comment string, "
        "created_at timestamp_ntz"
    ),
    "books": (
        "id bigint, title string, publisher string, author string, published_date date, "
        "isbn string, price decimal(7,2), genre string"
    ),
}

DOMAIN_TABLES = tuple(DECLARED)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def declared_schema(name: str) -> StructType:
    return StructType.fromDDL(DECLARED[name])


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table as stored; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def schema_mismatches(df: DataFrame, name: str) -> list[str]:
    """Differences between a frame's columns and the declared ones, as messages."""
    want = declared_schema(name)
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    if [f.name for f in df.schema.fields] != want.fieldNames():
        problems.append(f"{name}: columns {list(have)} differ from {want.fieldNames()}")
    for f in want.fields:
        if f.name in have and have[f.name] != f.dataType:
            problems.append(
                f"{name}.{f.name}: type {have[f.name].simpleString()} differs from "
                f"{f.dataType.simpleString()}"
            )
    return problems


def read_declared(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a raw table and fail before any write when it does not match its
    declared schema (only the footer is read for the check)."""
    df = read_table(spark, base_dir, name)
    problems = schema_mismatches(df, name)
    if problems:
        raise ValueError("schema mismatch: " + "; ".join(problems))
    return df


class Tables:
    """Lazy accessor: ``Tables(spark, base).visit`` reads ``visit.parquet``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
