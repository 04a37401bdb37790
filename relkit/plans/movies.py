"""Film-list jobs over ``movie_list``: catalogue filters, genre summaries and
subquery lookups. Genres compare exactly as stored; title tests ignore case."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.functions.numeric import above_exact_mean, exact_avg
from relkit.functions.text import between_ignore_case, like_ignore_case
from relkit.sources.tables import Tables

MOVIE_COLUMNS = ["id", "title", "genre", "release_year"]


def movie_filter_flags(spark: SparkSession, base: str) -> DataFrame:
    """Flag every film under each catalogue filter; a test meeting a null is false."""
    m = Tables(spark, base).movie_list
    year, genre, title = F.col("release_year"), F.col("genre"), F.col("title")

    def flag(cond):
        return F.coalesce(cond, F.lit(False))

    return m.select(
        "id",
        flag(year > 2010).alias("after_2010"),
        flag(genre.isin("Action", "Sci-Fi")).alias("action_or_scifi"),
        flag(like_ignore_case(title, "The%")).alias("title_the"),
        flag(year.between(2008, 2014)).alias("year_2008_2014"),
        year.isNull().alias("year_unknown"),
        flag(year.between(2000, 2010)).alias("year_2000_2010"),
        flag(between_ignore_case(title, "A", "M")).alias("title_a_to_m"),
        flag((genre == "Drama") & year.between(1990, 2000)).alias("drama_1990s"),
        flag(year.between(2015, 2020) & genre.isin("Sci-Fi", "Action")).alias("scifi_action_2015_2020"),
        flag((year > 2005) & (year < 2015)).alias("year_2006_2014"),
    )


MOVIE_FILTER_FLAGS_SQL = """
SELECT id,
  coalesce(release_year > 2010, false) AS after_2010,
  coalesce(genre IN ('Action', 'Sci-Fi'), false) AS action_or_scifi,
  coalesce(title ILIKE 'The%', false) AS title_the,
  coalesce(release_year BETWEEN 2008 AND 2014, false) AS year_2008_2014,
  release_year IS NULL AS year_unknown,
  coalesce(release_year BETWEEN 2000 AND 2010, false) AS year_2000_2010,
  coalesce(lower(title) BETWEEN 'a' AND 'm', false) AS title_a_to_m,
  coalesce(genre = 'Drama' AND release_year BETWEEN 1990 AND 2000, false) AS drama_1990s,
  coalesce(release_year BETWEEN 2015 AND 2020 AND genre IN ('Sci-Fi', 'Action'), false) AS scifi_action_2015_2020,
  coalesce(release_year > 2005 AND release_year < 2015, false) AS year_2006_2014
FROM movie_list
"""


def movie_genre_summary(spark: SparkSession, base: str) -> DataFrame:
    """Films and exact mean release year per genre, over films with a known year."""
    m = Tables(spark, base).movie_list.where(F.col("release_year").isNotNull())
    return m.groupBy("genre").agg(
        F.count(F.lit(1)).alias("movie_count"),
        exact_avg("release_year", 4, 10).alias("avg_release_year"),
    )


MOVIE_GENRE_SUMMARY_SQL = """
SELECT genre, count(*) AS movie_count, round(avg(release_year::DECIMAL(18,0)), 4)::DECIMAL(10,4) AS avg_release_year
FROM movie_list WHERE release_year IS NOT NULL GROUP BY genre
"""


def movie_latest_per_genre(spark: SparkSession, base: str) -> DataFrame:
    """The most recent films of each genre, ties kept. The latest years are few rows,
    so the films themselves needn't be shuffled."""
    m = Tables(spark, base).movie_list.where(F.col("genre").isNotNull() & F.col("release_year").isNotNull())
    latest = m.groupBy("genre").agg(F.max("release_year").alias("release_year"))
    return m.join(latest, ["genre", "release_year"], "left_semi").select("id", "genre", "title", "release_year")


MOVIE_LATEST_PER_GENRE_SQL = """
SELECT id, genre, title, release_year FROM movie_list
WHERE (genre, release_year) IN (SELECT genre, max(release_year) FROM movie_list GROUP BY genre)
"""


def movie_oldest_drama(spark: SparkSession, base: str) -> DataFrame:
    """One drama with the earliest known release year (ties broken by id)."""
    m = Tables(spark, base).movie_list
    d = m.where((F.col("genre") == "Drama") & F.col("release_year").isNotNull())
    return d.orderBy(F.col("release_year").asc(), F.col("id").asc()).limit(1).select("title", "release_year")


MOVIE_OLDEST_DRAMA_SQL = """
SELECT title, release_year FROM movie_list WHERE genre = 'Drama' AND release_year IS NOT NULL
ORDER BY release_year ASC, id ASC LIMIT 1
"""


def movie_latest_after_2000(spark: SparkSession, base: str) -> DataFrame:
    """One film with the latest release year among films after 2000 (ties by id)."""
    m = Tables(spark, base).movie_list.where(F.col("release_year") > 2000)
    return m.orderBy(F.col("release_year").desc(), F.col("id").asc()).limit(1).select("title", "release_year")


MOVIE_LATEST_AFTER_2000_SQL = """
SELECT title, release_year FROM movie_list WHERE release_year > 2000 ORDER BY release_year DESC, id ASC LIMIT 1
"""


def movie_scifi_after_action_avg(spark: SparkSession, base: str) -> DataFrame:
    """Sci-Fi films released after the exact mean release year of Action films."""
    m = Tables(spark, base).movie_list
    action = m.where((F.col("genre") == "Action") & F.col("release_year").isNotNull())
    total = action.select(F.sum(F.col("release_year").cast("bigint"))).scalar()
    count = action.select(F.count(F.lit(1))).scalar()
    return m.where((F.col("genre") == "Sci-Fi") & above_exact_mean(F.col("release_year"), total, count)).select(
        *MOVIE_COLUMNS
    )


MOVIE_SCIFI_AFTER_ACTION_AVG_SQL = """
SELECT id, title, genre, release_year FROM movie_list WHERE genre = 'Sci-Fi'
AND release_year > (SELECT avg(release_year::DECIMAL(38,10)) FROM movie_list WHERE genre = 'Action')
"""


def movie_non_action_earliest_action_year(spark: SparkSession, base: str) -> DataFrame:
    """Non-action films released in the earliest year of any action film."""
    m = Tables(spark, base).movie_list
    first = m.where(F.col("genre") == "Action").select(F.min("release_year")).scalar()
    return m.where((F.col("genre") != "Action") & (F.col("release_year") == first)).select(*MOVIE_COLUMNS)


MOVIE_NON_ACTION_EARLIEST_ACTION_YEAR_SQL = """
SELECT id, title, genre, release_year FROM movie_list WHERE genre <> 'Action'
AND release_year = (SELECT min(release_year) FROM movie_list WHERE genre = 'Action')
"""


def movie_commonest_genre_rows(spark: SparkSession, base: str) -> DataFrame:
    """All films of the genre with the most films (ties to the first genre by code point)."""
    m = Tables(spark, base).movie_list
    top = (
        m.where(F.col("genre").isNotNull())
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("genre").asc())
        .limit(1)
        .select("genre")
        .scalar()
    )
    return m.where(F.col("genre") == top).select(*MOVIE_COLUMNS)


MOVIE_COMMONEST_GENRE_ROWS_SQL = """
SELECT id, title, genre, release_year FROM movie_list WHERE genre = (
  SELECT genre FROM movie_list WHERE genre IS NOT NULL GROUP BY genre ORDER BY count(*) DESC, genre ASC LIMIT 1)
"""


def movie_shares_drama_year(spark: SparkSession, base: str) -> DataFrame:
    """Sci-Fi and Action films released in a year some drama was released (semi join)."""
    m = Tables(spark, base).movie_list
    years = m.where((F.col("genre") == "Drama") & F.col("release_year").isNotNull()).select(
        F.col("release_year").alias("_y")
    ).distinct()
    return (
        m.where(F.col("genre").isin("Sci-Fi", "Action"))
        .join(years, F.col("release_year") == F.col("_y"), "left_semi")
        .select(*MOVIE_COLUMNS)
    )


MOVIE_SHARES_DRAMA_YEAR_SQL = """
SELECT id, title, genre, release_year FROM movie_list WHERE genre IN ('Sci-Fi', 'Action')
AND release_year IN (SELECT release_year FROM movie_list WHERE genre = 'Drama')
"""
