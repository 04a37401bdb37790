"""City names that differ only in case or accents count as the same."""

from pyspark.sql import functions as F

from relkit.operators.layout import write_bucketed
from relkit.plans import cities, layouts
from relkit.sources.storage import ensure_database
from tests.compare import data_dir


def _table(spark, folder, rows):
    city = spark.createDataFrame(rows, "id long, name string, country_code string, district string, population int")
    city.write.parquet(f"{folder}/city.parquet")
    spark.createDataFrame([("AAA", "Aland"), ("BBB", "Bland")], "code string, name string").write.parquet(f"{folder}/country.parquet")
    return str(folder)


def test_order_and_lookup_ignore_case_and_accents(spark, tmp_path):
    names = ["Órla", "orla", "ORLA", "Orla Sur", "Or-la", "9 Palms", " Zed", "orlb", "서울", None, "orla"]
    base = _table(spark, tmp_path, [(i, n, "AAA" if i % 2 else "BBB", "", 1) for i, n in enumerate(names)] + [(50, "ÓRLA", "aaa", "", 1)])
    rows = sorted(cities.city_alphabetical_order(spark, base).collect())
    assert [r.place for r in rows] == list(range(1, 13))
    assert [r.id for r in rows] == [9, 6, 5, 4, 0, 1, 2, 10, 50, 3, 7, 8]
    found = {name: {tuple(r) for r in cities.city_name_lookup(spark, base, name).collect()} for name in ("orla", "ÓrLÁ", "nowhere")}
    assert found["orla"] == {(0, "Órla", "Bland"), (1, "orla", "Aland"), (2, "ORLA", "Bland"), (10, "orla", "Bland")}
    assert found["ÓrLÁ"] == found["orla"] and not found["nowhere"]
    assert {tuple(r) for r in cities.city_name_lookup(spark, base).collect()} == found["orla"]


def test_lookup_reads_one_bucket(spark):
    base = data_dir("sf0.001")
    laid = cities.lay_out_by_name(spark, base, buckets=6)
    stored = laid.drop("name_key")
    assert stored.exceptAll(spark.read.parquet(f"{base}/city.parquet")).isEmpty()
    assert stored.count() == spark.read.parquet(f"{base}/city.parquet").count()
    found = cities.cities_named(laid, spark.read.parquet(f"{base}/country.parquet"), "Seoul")
    automatic = "spark.sql.sources.bucketing.autoBucketedScan.enabled"  # plans that need no buckets don't show them
    spark.conf.set(automatic, "false")
    try:
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(automatic)
    assert "SelectedBucketsCount: 1 out of 6" in plan


def test_reset_covers_every_layout(spark):
    base = data_dir("sf0.001")
    assert layouts.layout_reset(spark, base).count() == 3
    for name, key in (("city", "country_code"), ("visit", "patient_id"), ("patient", "patient_id"), ("visit_by_date", "visit_date")):
        laid = spark.table(f"layout.{name}")
        described = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE EXTENDED layout.{name}").collect()}
        assert "Num Buckets" not in described
        first = [r[0] for r in laid.select(key).where(F.col(key).isNotNull()).limit(200).collect()]
        assert first != sorted(first)


def test_bucketed_table_can_be_replaced(spark):
    ensure_database(spark, "layout")
    for rows in (3, 5):
        assert write_bucketed(spark.range(rows), "layout.replaced", ["id"], 2).count() == rows
