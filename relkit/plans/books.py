"""Book-catalogue jobs over ``books``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.functions.numeric import exact_avg
from relkit.operators import changes
from relkit.sources.storage import ensure_database
from relkit.sources.tables import Tables


def publisher_book_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per trimmed publisher: books, exact mean price and first and last publication."""
    b = Tables(spark, base).books
    return b.groupBy(F.regexp_replace("publisher", r"^\s+|\s+$", "").alias("publisher")).agg(
        F.count(F.lit(1)).alias("book_count"),
        exact_avg("price", 4, 11).alias("avg_price"),
        F.min("published_date").alias("first_published"),
        F.max("published_date").alias("last_published"),
    )


PUBLISHER_BOOK_STATS_SQL = """
SELECT regexp_replace(publisher, '^\\s+|\\s+$', '', 'g') AS publisher, count(*) AS book_count,
  round(sum(price)::DECIMAL(38,10) / count(price), 4)::DECIMAL(11,4) AS avg_price,
  min(published_date) AS first_published, max(published_date) AS last_published
FROM books GROUP BY 1
"""


def book_isbn_unique_check(spark: SparkSession, base: str) -> DataFrame:
    """ISBNs held by more than one book; nulls may repeat and are never reported.
    Repeated ISBNs are found by a partial count first, so id lists are built only
    for them, each as long as that ISBN's repeats."""
    b = Tables(spark, base).books.where(F.col("isbn").isNotNull()).select("isbn", "id")
    repeated = b.groupBy("isbn").agg(F.count(F.lit(1)).alias("book_count")).where(F.col("book_count") > 1)
    return (
        b.join(repeated.select("isbn"), "isbn", "left_semi")
        .groupBy("isbn")
        .agg(F.count(F.lit(1)).alias("book_count"), F.sort_array(F.collect_list("id")).alias("book_ids"))
    )


BOOK_ISBN_UNIQUE_CHECK_SQL = """
SELECT isbn, count(*) AS book_count, list_sort(list(id)) AS book_ids FROM books
WHERE isbn IS NOT NULL GROUP BY isbn HAVING count(*) > 1
"""

# Keyed corrections applied by default: one ISBN gets a new price and publisher,
# another a new genre.
DEFAULT_PRICE_ISBN = "9798762717096"
DEFAULT_GENRE_ISBN = "9798560318056"


def keyed_update(
    books: DataFrame, isbn_a: str, price: str, publisher: str, isbn_b: str, genre: str
) -> DataFrame:
    """New price and publisher for rows of ``isbn_a``, new genre for ``isbn_b``;
    both tests see the old row and compare the ISBN exactly."""
    hit_a = F.col("isbn") == isbn_a
    hit_b = F.col("isbn") == isbn_b
    price_col = F.lit(price).cast("decimal(7,2)")
    return books.withColumns(
        {
            "price": F.when(F.coalesce(hit_a, F.lit(False)), price_col).otherwise(F.col("price")),
            "publisher": F.when(F.coalesce(hit_a, F.lit(False)), F.lit(publisher)).otherwise(F.col("publisher")),
            "genre": F.when(F.coalesce(hit_b, F.lit(False)), F.lit(genre)).otherwise(F.col("genre")),
        }
    )


def book_catalogue_keyed_update(
    spark: SparkSession,
    base: str,
    isbn_a: str = DEFAULT_PRICE_ISBN,
    price: str = "12.99",
    publisher: str = "Updated Press",
    isbn_b: str = DEFAULT_GENRE_ISBN,
    genre: str = "Science Fiction",
    database: str = "catalogue",
) -> DataFrame:
    """Apply the keyed corrections and write the result as the new books table."""
    from relkit.sources.publish import replace_table

    updated = keyed_update(Tables(spark, base).books, isbn_a, price, publisher, isbn_b, genre)
    ensure_database(spark, database)
    return replace_table(updated, database, "books")


BOOK_CATALOGUE_KEYED_UPDATE_SQL = """
SELECT id, title,
  CASE WHEN isbn = '9798762717096' THEN 'Updated Press' ELSE publisher END AS publisher, author, published_date, isbn,
  CASE WHEN isbn = '9798762717096' THEN 12.99::DECIMAL(7,2) ELSE price END AS price,
  CASE WHEN isbn = '9798560318056' THEN 'Science Fiction' ELSE genre END AS genre
FROM books
"""
