"""Cities by name, compared without regard to case and accents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.functions.text import add_name_key, collated, name_key
from relkit.operators.keys import number_rows
from relkit.operators.layout import write_bucketed
from relkit.plans.layouts import LAYOUT_DB, bucket_count
from relkit.sources.storage import ensure_database
from relkit.sources.tables import Tables


def city_alphabetical_order(spark: SparkSession, base: str) -> DataFrame:
    """Every city with its place in alphabetical order; cities of one name follow by id.

    The sort is spread over ranges of names and ids, so neither a common name nor the
    numbering needs a task of its own for all rows."""
    city = Tables(spark, base).city.select("id", "name", "country_code", "district", "population")
    placed = number_rows(city.orderBy(collated("name").asc_nulls_first(), "id"), 0, "place")
    return placed.select("place", *city.columns)


CITY_ALPHABETICAL_ORDER_SQL = """
SELECT row_number() OVER (ORDER BY lower(strip_accents(name)) NULLS FIRST, id) AS place, id, name, country_code, district, population
FROM city
"""


def lay_out_by_name(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """Store the cities in buckets of their ``name_key``, sorted by it."""
    ensure_database(spark, LAYOUT_DB)
    city = add_name_key(Tables(spark, base).city, "name")
    return write_bucketed(city, f"{LAYOUT_DB}.city_by_name", ["name_key"], buckets or bucket_count(spark))


def cities_named(cities: DataFrame, countries: DataFrame, name: str) -> DataFrame:
    """The cities of a name, in any spelling, with their countries; reads one bucket."""
    found = cities.where(F.col("name_key") == name_key(name))
    country = countries.select(F.col("code").alias("country_code"), F.col("name").alias("country_name"))
    return found.join(country, "country_code").select("id", F.col("name").alias("city_name"), "country_name")


def commonest_name(cities: DataFrame) -> str | None:
    """The name that most cities share, the first in alphabetical order if several do."""
    counts = cities.where("name_key IS NOT NULL").groupBy("name_key").count()
    first = counts.orderBy(F.desc("count"), collated("name_key"), "name_key").first()
    return first and first["name_key"]


def city_name_lookup(spark: SparkSession, base: str, name: str | None = None) -> DataFrame:
    """The cities called ``name`` with their countries, from a table laid out for it.

    Without a name, Seoul is looked up, or the commonest name where no city is called that."""
    cities = lay_out_by_name(spark, base)
    if name is None:
        name = "Seoul"
        if cities.where(F.col("name_key") == name_key(name)).isEmpty():
            name = commonest_name(cities) or name
    return cities_named(cities, Tables(spark, base).country, name)


CITY_NAME_LOOKUP_SQL = """
WITH c AS (SELECT *, lower(strip_accents(name)) AS name_key FROM city),
x AS (SELECT name_key FROM c WHERE name_key IS NOT NULL GROUP BY 1 ORDER BY name_key = 'seoul' DESC, count(*) DESC, name_key LIMIT 1)
SELECT c.id, c.name AS city_name, country.name AS country_name
FROM c JOIN x USING (name_key) JOIN country ON country.code = c.country_code
"""
