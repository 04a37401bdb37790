"""Data-quality jobs: every rule the source schemas declare, checked on Spark."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.operators.constraints import (
    EMAIL_PATTERN,
    missing_parents,
    not_null_counts,
    out_of_range,
    pattern_broken,
    repeated_key_rows,
    rule_counts,
)
from relkit.sources.catalog import profile
from relkit.sources.storage import ensure_database
from relkit.sources.tables import DOMAIN_TABLES, Tables

# Columns the source schemas declare NOT NULL (that the data may still leave null).
DECLARED_NOT_NULL = {
    "articles": ["title", "content", "created_at"],
    "books": ["title", "publisher", "author", "published_date", "isbn", "price", "genre"],
    "members": ["name", "email", "age"],
    "city": ["name", "country_code", "district", "population"],
}

# Declared links: (child table, column, parent table, key).
DECLARED_LINKS = [
    ("visit", "patient_id", "patient", "patient_id"),
    ("visit", "doctor_id", "doctor", "doctor_id"),
    ("feedback", "student_id", "students", "id"),
    ("feedback", "course_id", "courses", "id"),
    ("articles", "user_id", "members", "id"),
    ("members", "parent_id", "members", "id"),
    ("city", "country_code", "country", "code"),
]

# Declared value ranges: (table, column, rule name, low, high).
DECLARED_RANGES = [
    ("members", "age", "age_range", 0, 150),
    ("members", "balance", "balance_range", -5000, 5000),
]


def _length_over(col: str, limit: int):
    return F.char_length(F.col(col)) > limit


# Declared type bounds: (table, column, declared type, test that is true when broken).
def _type_bounds():
    year = F.col("release_year")
    return [
        ("books", "title", "VARCHAR(255)", _length_over("title", 255)),
        ("books", "isbn", "VARCHAR(13)", _length_over("isbn", 13)),
        ("books", "price", "DECIMAL(5,2)", F.abs(F.col("price")) >= 1000),
        ("articles", "title", "VARCHAR(100)", _length_over("title", 100)),
        ("articles", "content", "VARCHAR(200)", _length_over("content", 200)),
        ("patient", "phone_number", "VARCHAR(15)", _length_over("phone_number", 15)),
        ("city", "name", "CHAR(35)", _length_over("name", 35)),
        ("movie_list", "release_year", "YEAR", ~((year == 0) | year.between(1901, 2155))),
    ]


def _union(frames):
    return reduce(DataFrame.unionByName, frames)


def declared_not_null_violations(spark: SparkSession, base: str) -> DataFrame:
    """Nulls in every column declared NOT NULL, one row per column (zeros included)."""
    t = Tables(spark, base)
    return _union([not_null_counts(getattr(t, table), table, cols) for table, cols in DECLARED_NOT_NULL.items()])


DECLARED_NOT_NULL_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) - count({col}) AS violations FROM {table}"
    for table, cols in DECLARED_NOT_NULL.items()
    for col in cols
)


def member_range_check(spark: SparkSession, base: str) -> DataFrame:
    """Members whose age or balance breaks its declared range; one row per broken
    rule, found in a single scan."""
    m = Tables(spark, base).members
    broken = F.array(
        *[
            F.when(out_of_range(col, low, high), F.struct(F.lit(rule).alias("rule"), F.col(col).alias("value")))
            for _, col, rule, low, high in DECLARED_RANGES
        ]
    )
    return m.select("id", F.explode(F.filter(broken, lambda r: r.isNotNull())).alias("_b")).select(
        "id", "_b.rule", "_b.value"
    )


MEMBER_RANGE_CHECK_SQL = """
SELECT id, 'age_range' AS rule, age AS value FROM members WHERE age NOT BETWEEN 0 AND 150
UNION ALL
SELECT id, 'balance_range', balance FROM members WHERE balance NOT BETWEEN -5000 AND 5000
"""


def member_email_pattern_check(spark: SparkSession, base: str) -> DataFrame:
    """Members whose e-mail fails the declared address pattern; nulls pass."""
    m = Tables(spark, base).members
    return m.where(pattern_broken("email", EMAIL_PATTERN)).select("id", "email")


MEMBER_EMAIL_PATTERN_CHECK_SQL = """
SELECT id, email FROM members WHERE NOT (email ILIKE '%_@__%.__%')
"""


def foreign_key_violations(spark: SparkSession, base: str) -> DataFrame:
    """Per declared link, each value naming no parent with the child rows holding it."""
    t = Tables(spark, base)
    return _union(
        [
            missing_parents(getattr(t, child), fk, getattr(t, parent), pk).select(
                F.lit(f"{child}.{fk}").alias("link"), F.col("_v").cast("string").alias("missing_key"), "child_rows"
            )
            for child, fk, parent, pk in DECLARED_LINKS
        ]
    )


FOREIGN_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}.{fk}' AS link, c.{fk}::VARCHAR AS missing_key, count(*) AS child_rows FROM {child} c "
    f"WHERE c.{fk} IS NOT NULL AND c.{fk} NOT IN (SELECT {pk} FROM {parent} WHERE {pk} IS NOT NULL) GROUP BY c.{fk}"
    for child, fk, parent, pk in DECLARED_LINKS
)


def declared_type_bounds_check(spark: SparkSession, base: str) -> DataFrame:
    """Values that do not fit their declared type, one row per check (zeros included)."""
    t = Tables(spark, base)
    by_table: dict[str, list] = {}
    for table, col, bound, test in _type_bounds():
        by_table.setdefault(table, []).append((f"{col}|{bound}", test))
    frames = [rule_counts(getattr(t, table), table, rules) for table, rules in by_table.items()]
    return _union(frames).select(
        "table_name",
        F.split_part("rule", F.lit("|"), F.lit(1)).alias("column_name"),
        F.split_part("rule", F.lit("|"), F.lit(2)).alias("bound"),
        "violations",
    )


DECLARED_TYPE_BOUNDS_CHECK_SQL = """
SELECT 'books' AS table_name, 'title' AS column_name, 'VARCHAR(255)' AS bound, count(*) FILTER (WHERE length(title) > 255) AS violations FROM books
UNION ALL SELECT 'books', 'isbn', 'VARCHAR(13)', count(*) FILTER (WHERE length(isbn) > 13) FROM books
UNION ALL SELECT 'books', 'price', 'DECIMAL(5,2)', count(*) FILTER (WHERE abs(price) >= 1000) FROM books
UNION ALL SELECT 'articles', 'title', 'VARCHAR(100)', count(*) FILTER (WHERE length(title) > 100) FROM articles
UNION ALL SELECT 'articles', 'content', 'VARCHAR(200)', count(*) FILTER (WHERE length(content) > 200) FROM articles
UNION ALL SELECT 'patient', 'phone_number', 'VARCHAR(15)', count(*) FILTER (WHERE length(phone_number) > 15) FROM patient
UNION ALL SELECT 'city', 'name', 'CHAR(35)', count(*) FILTER (WHERE length(name) > 35) FROM city
UNION ALL SELECT 'movie_list', 'release_year', 'YEAR',
  count(*) FILTER (WHERE NOT (release_year = 0 OR release_year BETWEEN 1901 AND 2155)) FROM movie_list
"""


def quality_report(spark: SparkSession, base: str) -> DataFrame:
    """All declared rules with violation counts, rows checked and shares. Rules of a
    table are counted in one pass; key and link rules aggregate per key first."""
    t = Tables(spark, base)
    per_table: dict[str, list] = {}
    for table, cols in DECLARED_NOT_NULL.items():
        per_table.setdefault(table, []).extend((f"{table}.{c} not null", F.col(c).isNull()) for c in cols)
    for table, col, _, low, high in DECLARED_RANGES:
        per_table.setdefault(table, []).append((f"{table}.{col} range", out_of_range(col, low, high)))
    per_table.setdefault("members", []).append(("members.email pattern", pattern_broken("email", EMAIL_PATTERN)))
    for table, col, _, test in _type_bounds():
        per_table.setdefault(table, []).append((f"{table}.{col} type", F.coalesce(test, F.lit(False))))
    simple = [rule_counts(getattr(t, table), table, rules) for table, rules in per_table.items()]

    def keyed(rule, table, counts: DataFrame, broken):
        """counts holds one row per key value with its ``rows``; one aggregate
        gives both the breaking rows and the table's row count."""
        return counts.agg(
            F.lit(rule).alias("rule"),
            F.lit(table).alias("table_name"),
            F.coalesce(F.sum(F.when(broken, F.col("rows"))), F.lit(0)).cast("bigint").alias("violations"),
            F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows_checked"),
        )

    def per_key(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(F.col(key).alias("_v")).agg(F.count(F.lit(1)).alias("rows"))

    keyed_rules = [
        keyed("visit.visit_id primary key", "visit", per_key(t.visit, "visit_id"),
              F.col("_v").isNull() | (F.col("rows") > 1)),
        keyed("books.isbn unique", "books", per_key(t.books, "isbn"),
              F.col("_v").isNotNull() & (F.col("rows") > 1)),
    ]
    for child, fk, parent, pk in DECLARED_LINKS:
        keys = getattr(t, parent).select(F.col(pk).alias("_k")).where(F.col("_k").isNotNull()).distinct()
        linked = per_key(getattr(t, child), fk).join(keys, F.col("_v") == F.col("_k"), "left")
        keyed_rules.append(
            keyed(f"{child}.{fk} foreign key", child, linked, F.col("_v").isNotNull() & F.col("_k").isNull())
        )
    report = _union(simple + keyed_rules)
    return report.withColumn(
        "share", F.when(F.col("rows_checked") > 0, F.col("violations") / F.col("rows_checked"))
    )


def data_quality_summary(spark: SparkSession, base: str, database: str = "quality") -> DataFrame:
    """Write the data-quality report as a table and return it."""
    from relkit.sources.publish import replace_table

    ensure_database(spark, database)
    return replace_table(quality_report(spark, base), database, "data_quality_summary")


def member_signup_rules(batch: DataFrame):
    """Rule name and violation count for each declared member constraint, as
    one-row DataFrames."""
    simple = rule_counts(
        batch,
        "members",
        [
            ("id_not_null", F.col("id").isNull()),
            ("name_not_null", F.col("name").isNull()),
            ("email_not_null", F.col("email").isNull()),
            ("email_pattern", pattern_broken("email", EMAIL_PATTERN)),
            ("age_not_null", F.col("age").isNull()),
            ("age_range", out_of_range("age", 0, 150)),
            ("balance_range", out_of_range("balance", -5000, 5000)),
        ],
    ).select("rule", "violations")
    ids = repeated_key_rows(batch, "id", False).agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("violations"))
    emails = (
        repeated_key_rows(batch.select(F.lower("email").alias("email")), "email", False)
        .agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("violations"))
    )
    parents = missing_parents(batch, "parent_id", batch, "id").agg(
        F.coalesce(F.sum("child_rows"), F.lit(0)).cast("bigint").alias("violations")
    )
    return _union(
        [
            simple,
            ids.select(F.lit("id_unique").alias("rule"), "violations"),
            emails.select(F.lit("email_unique").alias("rule"), "violations"),
            parents.select(F.lit("parent_exists").alias("rule"), "violations"),
        ]
    )


def validated_append(batch: DataFrame, database: str, table: str) -> DataFrame:
    """Count every rule's violations; append the whole batch to ``table`` only when
    all counts are zero, otherwise write nothing. Returns rule, violations, accepted.
    Only the per-rule counts (one row per rule) reach the driver."""
    from relkit.sources.publish import append_table

    counts = member_signup_rules(batch).collect()
    accepted = all(row["violations"] == 0 for row in counts)
    if accepted:
        append_table(batch, database, table)
    spark = batch.sparkSession
    return spark.createDataFrame(
        [(row["rule"], row["violations"], accepted) for row in counts],
        "rule string, violations bigint, accepted boolean",
    )


def member_signup_validated_insert(
    spark: SparkSession, base: str, database: str = "signup", table: str = "members"
) -> DataFrame:
    """Validate the member batch against the declared member rules and append it to
    an empty member table only if no row breaks any rule."""
    from relkit.sources.tables import declared_schema

    ensure_database(spark, database)
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table}`")
    spark.createDataFrame([], declared_schema("members")).write.format("parquet").saveAsTable(f"`{database}`.`{table}`")
    return validated_append(Tables(spark, base).members, database, table)


MEMBER_SIGNUP_VALIDATED_INSERT_SQL = """
WITH r AS (
  SELECT 'id_not_null' AS rule, count(*) FILTER (WHERE id IS NULL) AS violations FROM members
  UNION ALL SELECT 'id_unique', coalesce(sum(n), 0) FROM (SELECT count(*) n FROM members WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'name_not_null', count(*) FILTER (WHERE name IS NULL) FROM members
  UNION ALL SELECT 'email_not_null', count(*) FILTER (WHERE email IS NULL) FROM members
  UNION ALL SELECT 'email_unique', coalesce(sum(n), 0) FROM (SELECT count(*) n FROM members WHERE email IS NOT NULL GROUP BY lower(email) HAVING count(*) > 1)
  UNION ALL SELECT 'email_pattern', count(*) FILTER (WHERE NOT (email ILIKE '%_@__%.__%')) FROM members
  UNION ALL SELECT 'age_not_null', count(*) FILTER (WHERE age IS NULL) FROM members
  UNION ALL SELECT 'age_range', count(*) FILTER (WHERE age NOT BETWEEN 0 AND 150) FROM members
  UNION ALL SELECT 'balance_range', count(*) FILTER (WHERE balance NOT BETWEEN -5000 AND 5000) FROM members
  UNION ALL SELECT 'parent_exists', count(*) FILTER (WHERE parent_id IS NOT NULL AND parent_id NOT IN (SELECT id FROM members WHERE id IS NOT NULL)) FROM members
)
SELECT rule, violations::BIGINT AS violations, (SELECT max(violations) FROM r) = 0 AS accepted FROM r
"""


def table_profile(spark: SparkSession, base: str) -> DataFrame:
    """Type and null count of every column of the twelve domain tables."""
    t = Tables(spark, base)
    return _union([profile(getattr(t, name), name) for name in DOMAIN_TABLES])
