"""The visit table over time: what was known when, every version, and what an update changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relkit.operators.asof import join_as_of
from relkit.operators.compare import table_difference
from relkit.plans.clinic import VISIT_COLUMNS, unique_visits
from relkit.sources.storage import fresh_dir
from relkit.sources.tables import Tables
from relkit.streaming.corrections import apply_changes, readable_changes, with_stored


def visit_state_on_arrival(spark: SparkSession, base: str) -> DataFrame:
    """Each arriving visit row with what the change feed had already said about that visit.

    The stored visits count as known from the start, so one as-of join finds both the original
    values and the corrected ones."""
    t = Tables(spark, base)
    known = with_stored(unique_visits(t.visit), readable_changes(t.visit_changes))
    arrivals = t.visit_arrivals.select("arrival_id", "visit_id", "arrived_at")
    seen = join_as_of(arrivals, known, "visit_id", "arrived_at", "changed_at", "change_id")
    changed_at, deleted = F.col("known.changed_at"), F.col("known.deleted")
    state = F.when(changed_at.isNull(), "original").when(deleted, "deleted").otherwise("changed")
    value = lambda column: F.when(~deleted, F.col(f"known.{column}")).alias(column)
    return seen.select(
        *arrivals.columns, state.alias("state"), changed_at.alias("changed_at"), value("patient_id"), value("doctor_id"), value("visit_date")
    )


READABLE_CHANGES_CTE = r"""
t AS (SELECT change_id, visit_id, patient_id, doctor_id,
    lower(regexp_replace(action, '^[\s-]+|[\s-]+$', '', 'g')) AS action,
    regexp_replace(visit_date, '^\s+|\s+$', '', 'g') AS d, regexp_replace(recorded_at, '^\s+|\s+$', '', 'g') AS r,
    regexp_replace(changed_at, '^\s+|\s+$', '', 'g') AS c FROM visit_changes),
p AS (SELECT *, CASE WHEN length(d) = 10 THEN try_strptime(d, '%Y-%m-%d')::DATE END AS visit_date,
    CASE WHEN length(r) = 19 THEN try_strptime(r, '%Y-%m-%d %H:%M:%S') END AS recorded_at,
    CASE WHEN length(c) = 19 THEN try_strptime(c, '%Y-%m-%d %H:%M:%S') END AS changed_at FROM t),
n AS (SELECT * FROM p WHERE visit_id IS NOT NULL AND changed_at IS NOT NULL AND (action = 'delete'
      OR action IN ('insert', 'update') AND visit_date IS NOT NULL AND recorded_at IS NOT NULL)),
v AS (SELECT DISTINCT visit_id, patient_id, doctor_id, visit_date, recorded_at FROM visit)
"""

VISIT_STATE_ON_ARRIVAL_SQL = f"""
WITH {READABLE_CHANGES_CTE},
k AS (SELECT a.arrival_id, a.visit_id, a.arrived_at, n.* EXCLUDE (visit_id) FROM visit_arrivals a
  LEFT JOIN n ON n.visit_id = a.visit_id AND n.changed_at <= a.arrived_at
  QUALIFY row_number() OVER (PARTITION BY a.arrival_id ORDER BY n.changed_at DESC NULLS LAST, n.change_id DESC NULLS LAST) = 1)
SELECT k.arrival_id, k.visit_id, k.arrived_at,
  CASE WHEN k.change_id IS NULL THEN 'original' WHEN k.action = 'delete' THEN 'deleted' ELSE 'changed' END AS state, k.changed_at,
  CASE WHEN k.change_id IS NULL THEN v.patient_id WHEN k.action <> 'delete' THEN k.patient_id END AS patient_id,
  CASE WHEN k.change_id IS NULL THEN v.doctor_id WHEN k.action <> 'delete' THEN k.doctor_id END AS doctor_id,
  CASE WHEN k.change_id IS NULL THEN v.visit_date WHEN k.action <> 'delete' THEN k.visit_date END AS visit_date
FROM k LEFT JOIN v ON v.visit_id = k.visit_id
"""


def visit_table_difference(spark: SparkSession, base: str) -> DataFrame:
    """Every row in which the visit table differs before and after the change feed."""
    t = Tables(spark, base)
    before = t.visit.select(*VISIT_COLUMNS)
    return table_difference(before, apply_changes(before, readable_changes(t.visit_changes)), "visit_id")


VISIT_TABLE_DIFFERENCE_SQL = f"""
WITH {READABLE_CHANGES_CTE},
m AS (SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY changed_at DESC, change_id DESC) = 1),
b AS (SELECT visit_id, patient_id, doctor_id, visit_date, recorded_at FROM visit),
a AS (SELECT * FROM v WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.visit_id = v.visit_id)
  UNION ALL SELECT visit_id, patient_id, doctor_id, visit_date, recorded_at FROM m WHERE action <> 'delete'),
d AS (SELECT 'before' AS side, * FROM (FROM b EXCEPT ALL FROM a) UNION ALL SELECT 'after', * FROM (FROM a EXCEPT ALL FROM b))
SELECT side, count(*) AS surplus,
  CASE WHEN NOT EXISTS (SELECT 1 FROM b WHERE b.visit_id = d.visit_id) THEN 'added'
       WHEN NOT EXISTS (SELECT 1 FROM a WHERE a.visit_id = d.visit_id) THEN 'removed'
       WHEN NOT EXISTS ((SELECT * FROM b WHERE b.visit_id = d.visit_id EXCEPT SELECT * FROM a WHERE a.visit_id = d.visit_id)
         UNION ALL (SELECT * FROM a WHERE a.visit_id = d.visit_id EXCEPT SELECT * FROM b WHERE b.visit_id = d.visit_id)) THEN 'repeat'
       ELSE 'altered' END AS reason,
  visit_id, patient_id, doctor_id, visit_date, recorded_at
FROM d GROUP BY ALL
"""


def visit_versions(visits: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every visit with the time from and to which it was valid.

    The stored visit is the first, from an unknown time on. A change ends the version before
    it, and all but deletes begin a new one. Of changes in the same second the last counts."""
    same_time = Window.partitionBy("visit_id", "changed_at").orderBy(F.desc("change_id"))
    events = with_stored(unique_visits(visits), changes).withColumn("_place", F.row_number().over(same_time)).where("_place = 1")
    in_order = Window.partitionBy("visit_id").orderBy(F.asc_nulls_first("changed_at"))
    versions = events.withColumn("valid_to", F.lead("changed_at").over(in_order)).where("NOT deleted")
    return versions.select(
        "visit_id", F.row_number().over(in_order).alias("version"), "patient_id", "doctor_id", "visit_date", "recorded_at",
        F.col("changed_at").alias("valid_from"), "valid_to",
    )


def visit_version_history(spark: SparkSession, base: str) -> DataFrame:
    """Write and return the history table of all visits, from which past reports can be reproduced."""
    t = Tables(spark, base)
    table = fresh_dir(spark, "visit_history")
    visit_versions(t.visit, readable_changes(t.visit_changes)).write.parquet(table)
    return spark.read.parquet(table)


VISIT_VERSION_HISTORY_SQL = f"""
WITH {READABLE_CHANGES_CTE},
e AS (SELECT visit_id, NULL AS changed_at, 'stored' AS action, patient_id, doctor_id, visit_date, recorded_at FROM v
  UNION ALL SELECT visit_id, changed_at, action, patient_id, doctor_id, visit_date, recorded_at FROM
    (SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY visit_id, changed_at ORDER BY change_id DESC) = 1)),
w AS (SELECT *, lead(changed_at) OVER (PARTITION BY visit_id ORDER BY changed_at NULLS FIRST) AS valid_to FROM e)
SELECT visit_id, row_number() OVER (PARTITION BY visit_id ORDER BY changed_at NULLS FIRST)::INTEGER AS version,
  patient_id, doctor_id, visit_date, recorded_at, changed_at AS valid_from, valid_to
FROM w WHERE action <> 'delete'
"""
