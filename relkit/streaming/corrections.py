"""Inserted, corrected and deleted visits that arrive as a stream, in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from relkit.functions.temporal import text_to_date, text_to_timestamp
from relkit.functions.text import strip_both
from relkit.sources.storage import fresh_dir
from relkit.sources.tables import Tables, table_path

# A change as it is sent: dates and times are text.
SENT = (
    "change_id bigint, visit_id bigint, action string, patient_id bigint, doctor_id bigint, "
    "visit_date string, recorded_at string, changed_at string"
)
VISIT = ["patient_id", "doctor_id", "visit_date", "recorded_at"]


def _read(changes: DataFrame) -> DataFrame:
    """The changes with their values in ``_read``, which is null for an unreadable one."""
    action = F.lower(strip_both(F.col("action"), r"\s-"))
    visit_date = text_to_date(strip_both(F.col("visit_date")))
    recorded_at, changed_at = (text_to_timestamp(strip_both(F.col(c))) for c in ("recorded_at", "changed_at"))
    whole = visit_date.isNotNull() & recorded_at.isNotNull()
    known = (action == "delete") | (action.isin("insert", "update") & whole)
    values = F.struct(
        changed_at.alias("changed_at"), "change_id", (action == "delete").alias("deleted"),
        "patient_id", "doctor_id", visit_date.alias("visit_date"), recorded_at.alias("recorded_at"),
    )
    return changes.withColumn("_read", F.when(F.col("visit_id").isNotNull() & changed_at.isNotNull() & known, values))


def readable_changes(changes: DataFrame) -> DataFrame:
    """The changes that can be applied, with their dates and times read."""
    return _read(changes).where("_read IS NOT NULL").select("visit_id", "_read.*")


def start_change_feed(
    spark: SparkSession, source: str, changes: str, quarantine: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep each batch's newest readable change per visit in ``changes`` and the unreadable
    ones, as sent, in ``quarantine``. A replayed batch overwrites its own folders."""

    def write(batch: DataFrame, batch_id: int) -> None:
        read = _read(batch)
        read.where("_read IS NULL").drop("_read").write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        newest = read.where("_read IS NOT NULL").groupBy("visit_id").agg(F.max("_read").alias("change"))
        newest.select("visit_id", "change.*").write.mode("overwrite").parquet(f"{changes}/batch_id={batch_id}")

    feed = spark.readStream.schema(SENT).parquet(source)
    writer = feed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def with_stored(visits: DataFrame, changes: DataFrame) -> DataFrame:
    """The changes and, as changes older than all others, the stored visits."""
    stored = visits.select(
        "visit_id", F.lit(None).cast("timestamp_ntz").alias("changed_at"), F.lit(None).cast("bigint").alias("change_id"),
        F.lit(False).alias("deleted"), *VISIT,
    )
    return stored.unionByName(changes.select(stored.columns))


def apply_changes(visits: DataFrame, changes: DataFrame) -> DataFrame:
    """The visits after the newest change of each; applying the same changes again does nothing.

    A stored visit counts as a change older than all others, so that one aggregation removes
    copies, picks the newest change and applies it."""
    state = F.struct("changed_at", "change_id", "deleted", *VISIT)
    newest = with_stored(visits, changes).groupBy("visit_id").agg(F.max(state).alias("now"))
    return newest.where("NOT now.deleted").select("visit_id", *[f"now.{c}" for c in VISIT])


def visit_change_feed_apply(spark: SparkSession, base: str) -> DataFrame:
    """Read the visit changes as a stream, and write and return the updated visit table."""
    root = fresh_dir(spark, "visit_changes")
    changes, updated = f"{root}/changes", f"{root}/visit"
    source = table_path(base, "{visit_changes}")  # as a pattern, it may name one file or a folder
    start_change_feed(spark, source, changes, f"{root}/unreadable", f"{root}/progress").awaitTermination()
    apply_changes(Tables(spark, base).visit, spark.read.parquet(changes)).write.parquet(updated)
    return spark.read.parquet(updated)


VISIT_CHANGE_FEED_APPLY_SQL = r"""
WITH t AS (SELECT change_id, visit_id, patient_id, doctor_id,
    lower(regexp_replace(action, '^[\s-]+|[\s-]+$', '', 'g')) AS action,
    regexp_replace(visit_date, '^\s+|\s+$', '', 'g') AS d, regexp_replace(recorded_at, '^\s+|\s+$', '', 'g') AS r,
    regexp_replace(changed_at, '^\s+|\s+$', '', 'g') AS c FROM visit_changes),
p AS (SELECT *, CASE WHEN length(d) = 10 THEN try_strptime(d, '%Y-%m-%d')::DATE END AS visit_date,
    CASE WHEN length(r) = 19 THEN try_strptime(r, '%Y-%m-%d %H:%M:%S') END AS recorded_at,
    CASE WHEN length(c) = 19 THEN try_strptime(c, '%Y-%m-%d %H:%M:%S') END AS changed_at FROM t),
n AS (SELECT * FROM p WHERE visit_id IS NOT NULL AND changed_at IS NOT NULL AND (action = 'delete'
      OR action IN ('insert', 'update') AND visit_date IS NOT NULL AND recorded_at IS NOT NULL)
      QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT DISTINCT visit_id, patient_id, doctor_id, visit_date, recorded_at FROM visit v
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.visit_id = v.visit_id)
UNION ALL SELECT visit_id, patient_id, doctor_id, visit_date, recorded_at FROM n WHERE action <> 'delete'
"""
