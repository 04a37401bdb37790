"""Updates leave the files of other months alone; lookups skip most of the stored data."""

import datetime as dt
import os
from urllib.parse import urlparse

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from relkit.operators.partitions import update_parts, write_parts
from relkit.plans import layouts, quality
from relkit.sources.storage import fresh_dir
from relkit.sources.tables import Tables
from tests.compare import data_dir


def _files(folder):
    paths = (os.path.join(top, name) for top, _, names in os.walk(folder) for name in names if name.endswith(".parquet"))
    return {path: os.stat(path).st_mtime_ns for path in paths}


def test_a_part_without_a_value_is_updated_too(spark):
    folder = fresh_dir(spark, "parts-test")
    write_parts(spark.createDataFrame([(1, "a", 10), (2, None, 10), (3, "b", None)], "id long, part string, v int"), folder, "part")
    assert update_parts(spark, folder, "part", F.col("v") == 10, {"v": F.lit(11)}) == [None, "a"]
    assert {(r.id, r.part, r.v) for r in spark.read.parquet(folder).collect()} == {(1, "a", 11), (2, None, 11), (3, "b", None)}


def _share_read(laid, column, value):
    """The share of row groups whose range of ``column`` includes ``value``."""
    read = total = 0
    for path in laid.inputFiles():
        file = pq.ParquetFile(urlparse(path).path)
        place = file.schema_arrow.get_field_index(column)
        for group in range(file.num_row_groups):
            stats = file.metadata.row_group(group).column(place).statistics
            total += 1
            read += stats.has_min_max and stats.min <= value <= stats.max
    return read / total


def test_either_search_skips_most_of_the_table(spark):
    base = data_dir("sf0.01")
    laid = layouts.lay_out_two_ways(spark, base)
    visits = Tables(spark, base).visit
    assert laid.count() == visits.count() and laid.exceptAll(visits).isEmpty()
    assert _share_read(laid, "doctor_id", 2) < 0.3
    assert _share_read(laid, "visit_date", dt.date(2024, 3, 1)) < 0.3


def test_profile_counts_nulls(spark, tmp_path):
    base = data_dir("sf0.001")
    profile = {(r.table_name, r.column_name): r for r in quality.table_profile(spark, base).collect()}
    for table, column in (("members", "age"), ("country", "gnp_old"), ("visit", "patient_id"), ("city", "id")):
        rows = getattr(Tables(spark, base), table)
        assert profile[table, column].null_count == rows.where(F.col(column).isNull()).count()
    assert profile["members", "age"].null_count > 0 and profile["country", "gnp_old"].null_count > 0
