"""Community-site jobs over ``members`` (with a parent hierarchy) and ``articles``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.functions.numeric import rounded_int_mean
from relkit.operators import changes
from relkit.operators.hierarchy import chain_roots, descendant_counts
from relkit.operators.keys import fill_missing_keys
from relkit.sources.publish import append_table, high_water, record_high_water, replace_table
from relkit.sources.storage import ensure_database
from relkit.sources.tables import Tables

ARTICLE_COLUMNS = ["id", "title", "content", "user_id", "created_at"]
MEMBER_COLUMNS = ["id", "name", "age", "parent_id", "email", "balance", "joined_at"]
# Declared column defaults of the members table.
MEMBER_DEFAULTS = {"balance": 0}

# --- row changes ----------------------------------------------------------------------


def insert_members_by_name(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Append a member batch naming only some columns; omitted ones take defaults."""
    return changes.insert_by_name(target, batch, MEMBER_DEFAULTS)


def insert_articles_by_position(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Append an article batch whose columns are in table order under other names."""
    return changes.insert_by_position(target, batch)


def article_update_where(spark: SparkSession, base: str, id_a: int = 1, id_b: int = 2) -> DataFrame:
    """New title for article ``id_a``; new title and content for ``id_b``."""
    a = Tables(spark, base).articles
    title_hit = (F.col("id") == id_a) | (F.col("id") == id_b)
    return changes.update_where(
        a.withColumn("_b", F.col("id") == id_b),
        title_hit,
        {"title": F.lit("update Title")},
    ).transform(
        lambda df: changes.update_where(df, F.col("_b"), {"content": F.lit("update Content")})
    ).select(*ARTICLE_COLUMNS)


ARTICLE_UPDATE_WHERE_SQL = """
SELECT id, CASE WHEN id IN (1, 2) THEN 'update Title' ELSE title END AS title,
  CASE WHEN id = 2 THEN 'update Content' ELSE content END AS content, user_id, created_at
FROM articles
"""


def article_update_all(spark: SparkSession, base: str) -> DataFrame:
    """Set title and content of every article to fixed values."""
    a = Tables(spark, base).articles
    return changes.update_all(a, {"title": F.lit("update Title"), "content": F.lit("update Content")})


ARTICLE_UPDATE_ALL_SQL = """
SELECT id, 'update Title' AS title, 'update Content' AS content, user_id, created_at FROM articles
"""


def member_delete_where(spark: SparkSession, base: str, floor: int = -5000) -> DataFrame:
    """Delete members whose balance is below ``floor``; unknown balances stay."""
    m = Tables(spark, base).members
    return changes.delete_where(m, F.col("balance") < floor)


MEMBER_DELETE_WHERE_SQL = "SELECT * FROM members WHERE NOT coalesce(balance < -5000, false)"


def _largest_id(df: DataFrame) -> int:
    return df.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]


def append_articles(batch: DataFrame, database: str = "community") -> DataFrame:
    """Append a batch to the article table and return it as loaded.

    Explicit ids stay. Rows without one get the ids that follow the largest ever issued
    or sent. The counter is stored before the rows, so a failed load never reissues ids."""
    spark = batch.sparkSession
    ensure_database(spark, database)
    top = max(high_water(spark, database, "articles"), _largest_id(batch))
    done = fill_missing_keys(batch.select(*ARTICLE_COLUMNS), "id", top).checkpoint()
    record_high_water(spark, database, "articles", max(top, _largest_id(done)))
    append_table(done, database, "articles")
    return done


def reload_articles(batch: DataFrame, database: str = "community", restart_keys: bool = False) -> DataFrame:
    """Replace every row of the article table by the batch, each row with a new id.

    Ids carry on after the largest ever issued or stored, as after DELETE, or start again
    at 1, as after TRUNCATE. Returns the table."""
    spark = batch.sparkSession
    ensure_database(spark, database)
    top = 0
    if not restart_keys:
        top = high_water(spark, database, "articles")
        if spark.catalog.tableExists(f"{database}.articles"):
            top = max(top, _largest_id(spark.table(f"{database}.articles")))
    done = changes.reload_with_new_keys(batch.drop("id"), "id", top, ARTICLE_COLUMNS).checkpoint()
    record_high_water(spark, database, "articles", max(top, _largest_id(done)))
    return replace_table(done, database, "articles")


# --- derived figures --------------------------------------------------------------------


def member_missing_value_fill(spark: SparkSession, base: str) -> DataFrame:
    """Fill missing ages with the rounded mean valid age, missing balances with 0."""
    m = Tables(spark, base).members
    valid = m.where(F.col("age").between(0, 150))
    mean_age = valid.select(
        rounded_int_mean(F.sum(F.col("age").cast("bigint")), F.count("age")).cast("int")
    ).scalar()
    return m.select(
        "id",
        F.coalesce(F.col("age"), mean_age).alias("age"),
        F.col("age").isNull().alias("age_filled"),
        F.coalesce(F.col("balance"), F.lit(0)).alias("balance"),
        F.col("balance").isNull().alias("balance_filled"),
    )


MEMBER_MISSING_VALUE_FILL_SQL = """
SELECT id, coalesce(age, (SELECT round(avg(age::DECIMAL(18,0)), 0)::INTEGER FROM members WHERE age BETWEEN 0 AND 150)) AS age,
  age IS NULL AS age_filled, coalesce(balance, 0) AS balance, balance IS NULL AS balance_filled
FROM members
"""


def member_article_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per member: articles written, first and last dates, direct children. Both
    counts are aggregated per key before joining, so a prolific member is one row."""
    t = Tables(spark, base)
    written = t.articles.where(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("_w")).agg(
        F.count(F.lit(1)).alias("article_count"),
        F.min("created_at").alias("first_article"),
        F.max("created_at").alias("last_article"),
    )
    kids = t.members.where(F.col("parent_id").isNotNull()).groupBy(F.col("parent_id").alias("_p")).agg(
        F.count(F.lit(1)).alias("child_count")
    )
    return (
        t.members.select("id", "name")
        .join(written, F.col("id") == F.col("_w"), "left")
        .join(kids, F.col("id") == F.col("_p"), "left")
        .select(
            "id",
            "name",
            F.coalesce("article_count", F.lit(0)).alias("article_count"),
            "first_article",
            "last_article",
            F.coalesce("child_count", F.lit(0)).alias("child_count"),
        )
    )


MEMBER_ARTICLE_ACTIVITY_SQL = """
SELECT m.id, m.name, coalesce(a.n, 0) AS article_count, a.f AS first_article, a.l AS last_article,
       coalesce(k.n, 0) AS child_count
FROM members m
LEFT JOIN (SELECT user_id, count(*) n, min(created_at) f, max(created_at) l FROM articles GROUP BY user_id) a ON a.user_id = m.id
LEFT JOIN (SELECT parent_id, count(*) n FROM members GROUP BY parent_id) k ON k.parent_id = m.id
"""

# --- joins --------------------------------------------------------------------------------


def member_articles_inner(spark: SparkSession, base: str) -> DataFrame:
    """Every article with its writer's name, for writers that exist."""
    t = Tables(spark, base)
    return t.articles.join(
        t.members.select(F.col("id").alias("_mid"), "name"), F.col("user_id") == F.col("_mid"), "inner"
    ).select(*ARTICLE_COLUMNS, "name")


MEMBER_ARTICLES_INNER_SQL = """
SELECT a.id, a.title, a.content, a.user_id, a.created_at, m.name FROM articles a JOIN members m ON a.user_id = m.id
"""


def member_articles_of_user(spark: SparkSession, base: str, member_id: int = 1) -> DataFrame:
    """All articles of one member with the member's name; the filter reaches both scans."""
    t = Tables(spark, base)
    m = t.members.where(F.col("id") == member_id).select(F.col("id").alias("_mid"), "name")
    a = t.articles.where(F.col("user_id") == member_id)
    return a.join(m, F.col("user_id") == F.col("_mid"), "inner").select(
        F.col("id").alias("article_id"), "title", "created_at", "name"
    )


MEMBER_ARTICLES_OF_USER_SQL = """
SELECT a.id AS article_id, a.title, a.created_at, m.name FROM members m JOIN articles a ON m.id = a.user_id WHERE m.id = 1
"""


def member_articles_left(spark: SparkSession, base: str) -> DataFrame:
    """Every article with its writer's name where known (left join)."""
    t = Tables(spark, base)
    return t.articles.join(
        t.members.select(F.col("id").alias("_mid"), "name"), F.col("user_id") == F.col("_mid"), "left"
    ).select(F.col("id").alias("article_id"), "title", "user_id", "name")


MEMBER_ARTICLES_LEFT_SQL = """
SELECT a.id AS article_id, a.title, a.user_id, m.name FROM articles a LEFT JOIN members m ON a.user_id = m.id
"""


def members_with_articles_outer(spark: SparkSession, base: str) -> DataFrame:
    """Every member with each of their articles, keeping members who wrote none.

    An inner join and the members without articles: Spark can split a prolific writer's
    articles in an inner join, but not on the optional side of an outer one."""
    t = Tables(spark, base)
    a = t.articles.select(F.col("id").alias("article_id"), "title", "user_id")
    written = t.members.join(a, F.col("id") == F.col("user_id")).select(
        F.col("id").alias("member_id"), "name", "article_id", "title"
    )
    silent = members_without_articles(spark, base).withColumnRenamed("id", "member_id")
    return written.unionByName(silent, allowMissingColumns=True)


MEMBERS_WITH_ARTICLES_OUTER_SQL = """
SELECT m.id AS member_id, m.name, a.id AS article_id, a.title FROM articles a RIGHT JOIN members m ON m.id = a.user_id
"""


def members_without_articles(spark: SparkSession, base: str) -> DataFrame:
    """Members who have written no article (anti join; null writers never match)."""
    t = Tables(spark, base)
    return t.members.join(
        t.articles.select("user_id").distinct(), F.col("id") == F.col("user_id"), "left_anti"
    ).select("id", "name")


MEMBERS_WITHOUT_ARTICLES_SQL = """
SELECT m.id, m.name FROM members m LEFT JOIN articles a ON m.id = a.user_id WHERE a.user_id IS NULL
"""


def member_parent_child(spark: SparkSession, base: str) -> DataFrame:
    """Each member with their direct parent, one level deep (self join)."""
    m = Tables(spark, base).members
    parent = m.select(F.col("id").alias("parent_id"), F.col("name").alias("parent_name"))
    child = m.where(F.col("parent_id").isNotNull()).select(
        F.col("id").alias("child_id"), F.col("name").alias("child_name"), F.col("parent_id").alias("_p")
    )
    return child.join(parent, F.col("_p") == F.col("parent_id"), "inner").select(
        "parent_id", "parent_name", "child_id", "child_name"
    )


MEMBER_PARENT_CHILD_SQL = """
SELECT p.id AS parent_id, p.name AS parent_name, c.id AS child_id, c.name AS child_name
FROM members p JOIN members c ON p.id = c.parent_id
"""


def member_siblings(spark: SparkSession, base: str) -> DataFrame:
    """All ordered pairs of distinct members sharing a non-null parent. The parent
    is an equality join key (never null-safe, which would pair all roots); the
    output is by definition every pair within a family."""
    m = Tables(spark, base).members.where(F.col("parent_id").isNotNull())
    a = m.select(F.col("id").alias("member_id"), F.col("parent_id"))
    b = m.select(F.col("id").alias("sibling_id"), F.col("parent_id").alias("_p"))
    return a.join(b, (F.col("parent_id") == F.col("_p")) & (F.col("member_id") != F.col("sibling_id"))).select(
        "member_id", "sibling_id", "parent_id"
    )


MEMBER_SIBLINGS_SQL = """
SELECT a.id AS member_id, b.id AS sibling_id, a.parent_id FROM members a JOIN members b
ON a.parent_id = b.parent_id AND a.id <> b.id
"""

# --- hierarchy ----------------------------------------------------------------------------


def member_hierarchy_depth(spark: SparkSession, base: str) -> DataFrame:
    """For every member, the top ancestor and the number of links to it; members
    whose chain runs into a loop get nulls."""
    m = Tables(spark, base).members.select("id", "parent_id")
    return chain_roots(m, "id", "parent_id")


MEMBER_HIERARCHY_DEPTH_SQL = """
WITH RECURSIVE known AS (
  SELECT m.id, CASE WHEN p.id IS NULL THEN NULL ELSE m.parent_id END AS ptr
  FROM members m LEFT JOIN members p ON m.parent_id = p.id
), walk(id, cur, depth) AS (
  SELECT id, id, 0 FROM known
  UNION ALL
  SELECT w.id, k.ptr, w.depth + 1 FROM walk w JOIN known k ON k.id = w.cur
  WHERE k.ptr IS NOT NULL AND w.depth < (SELECT count(*) FROM members)
), ends AS (
  SELECT w.id, w.cur AS root_id, w.depth FROM walk w JOIN known k ON k.id = w.cur WHERE k.ptr IS NULL
)
SELECT k.id, e.root_id, e.depth::INTEGER AS depth FROM known k LEFT JOIN ends e ON e.id = k.id
"""


def member_descendant_counts(spark: SparkSession, base: str) -> DataFrame:
    """For every member: direct children, distinct descendants over all generations
    (a member on a loop counts itself) and the deepest generation below it (null
    with no descendants or on a loop)."""
    m = Tables(spark, base).members.select("id", "parent_id")
    kids = m.where(F.col("parent_id").isNotNull()).groupBy(F.col("parent_id").alias("id")).agg(F.count("*").alias("children"))
    counts = descendant_counts(m).join(kids, "id", "left")
    return counts.select("id", F.coalesce("children", F.lit(0)).alias("children"), "descendants", "max_generation")


MEMBER_DESCENDANT_COUNTS_SQL = """
WITH RECURSIVE known AS (
  SELECT m.id, p.id AS ptr FROM members m JOIN members p ON m.parent_id = p.id
), up(d, a, g) AS (
  SELECT id, ptr, 1 FROM known
  UNION
  SELECT u.d, k.ptr, u.g + 1 FROM up u JOIN known k ON k.id = u.a WHERE u.g < (SELECT count(*) FROM members)
), firsts AS (SELECT d, a, min(g) AS g FROM up GROUP BY d, a),
agg AS (SELECT a, count(*) AS n, max(g) AS g, max(CASE WHEN d = a THEN 1 ELSE 0 END) AS lp FROM firsts GROUP BY a),
kids AS (SELECT parent_id, count(*) AS n FROM members WHERE parent_id IS NOT NULL GROUP BY parent_id)
SELECT m.id, coalesce(kids.n, 0) AS children, coalesce(agg.n, 0) AS descendants,
  (CASE WHEN agg.lp = 0 THEN agg.g END)::INTEGER AS max_generation
FROM members m LEFT JOIN kids ON kids.parent_id = m.id LEFT JOIN agg ON agg.a = m.id
"""
