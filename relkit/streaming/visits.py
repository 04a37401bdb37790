"""Structured Streaming over arriving visit files.

Every job reads new Parquet files from a folder with the declared visit schema,
keeps its progress in a checkpoint folder (a restart resumes at the first
unprocessed file) and writes with ``foreachBatch`` steps that are idempotent, so a
micro-batch replayed after a failure writes nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from relkit.functions.temporal import recorded_early, recorded_late
from relkit.sources.tables import declared_schema
from relkit.streaming.batches import read_batches, state_on_disk, write_batch

VISIT_COLUMNS = ["visit_id", "patient_id", "doctor_id", "visit_date", "recorded_at"]


def read_visit_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(declared_schema("visit"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _in_batches(writer: DataStreamWriter, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with state_on_disk(writer._spark):
        return writer.start()


def _earliest(*more: Column) -> Column:
    return F.min(F.struct("recorded_at", "patient_id", "doctor_id", "visit_date", *more)).alias("_first")


def first_copies(stream: DataFrame) -> DataFrame:
    """The visits that are new in a batch, and those of which it brings an earlier recorded copy.

    The state holds the earliest copy of each visit with the time of its batch. A re-sent copy
    leaves it as it is, so only what the current batch has put there is passed on."""
    now = F.current_timestamp()  # the same for all rows of a batch, also when it is replayed
    rows = stream.where("visit_id IS NOT NULL").withColumn("_batch", now)
    kept = rows.groupBy("visit_id").agg(_earliest(F.col("_batch")))
    return kept.where(F.col("_first._batch") == now).select("visit_id", *[f"_first.{c}" for c in VISIT_COLUMNS[1:]])


def start_visit_ingest(
    spark: SparkSession, source: str, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append each visit to ``table`` when its first copy arrives, however late.

    Copies that follow are dropped, but for one recorded earlier, which is appended and
    replaces the first when the table is read with :func:`ingested_visits`. Which visits are
    known is kept as state in the checkpoint, so no batch reads what earlier ones have written."""
    stream = first_copies(read_visit_stream(spark, source)).writeStream.outputMode("update")
    return _in_batches(stream.foreachBatch(lambda batch, batch_id: write_batch(batch, table, batch_id)), checkpoint, available_now)


def ingested_visits(spark: SparkSession, table: str) -> DataFrame:
    """The visit table that :func:`start_visit_ingest` keeps: one row per visit."""
    kept = read_batches(spark, table).groupBy("visit_id").agg(_earliest())
    return kept.select("visit_id", *[f"_first.{c}" for c in VISIT_COLUMNS[1:]])


def start_unidentified_quarantine(
    spark: SparkSession, source: str, quarantine: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Write the rows without a visit_id to ``quarantine``, each once."""
    stream = read_visit_stream(spark, source).where("visit_id IS NULL").writeStream
    return _in_batches(stream.foreachBatch(lambda batch, batch_id: write_batch(batch, quarantine, batch_id)), checkpoint, available_now)


def _quarantine_batch(quarantine: str, passed: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        reason = F.when(recorded_late(F.col("recorded_at"), F.col("visit_date")), F.lit("late")).when(
            recorded_early(F.col("recorded_at"), F.col("visit_date")), F.lit("early")
        )
        tagged = batch.withColumn("reason", reason)
        write_batch(tagged.where(F.col("reason").isNotNull()), quarantine, batch_id)
        write_batch(tagged.where(F.col("reason").isNull()).drop("reason"), passed, batch_id)

    return write


def start_late_row_quarantine(
    spark: SparkSession, source: str, quarantine: str, passed: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Divert rows recorded more than a week after their visit day, or before it,
    into ``quarantine`` with a reason; pass every other row on unchanged. Both are read
    with :func:`relkit.streaming.batches.read_batches`."""
    writer = (
        read_visit_stream(spark, source)
        .writeStream.foreachBatch(_quarantine_batch(quarantine, passed))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def quarantined_visits(spark: SparkSession, quarantine: str) -> DataFrame:
    """One row per quarantined visit_id: its columns and reason."""
    q = read_batches(spark, quarantine)
    first = F.min(F.struct("recorded_at", "patient_id", "doctor_id", "visit_date", "reason"))
    return q.groupBy("visit_id").agg(first.alias("_f")).select(
        "visit_id", "_f.patient_id", "_f.doctor_id", "_f.visit_date", "_f.recorded_at", "_f.reason"
    )


def daily_counts_stream(stream: DataFrame) -> DataFrame:
    """Distinct on-time visits per (visit_date, doctor_id).

    A visit recorded more than a week after its day is late and doesn't count. That is told
    from the row alone, so the order of arrival doesn't matter. The state holds every
    counted id; sessions with long streams should keep it in Spark's RocksDB state store."""
    on_time = stream.where(F.col("visit_id").isNotNull() & ~recorded_late(F.col("recorded_at"), F.col("visit_date")))
    unique = on_time.select("visit_date", "doctor_id", "visit_id").dropDuplicates()
    return unique.groupBy("visit_date", "doctor_id").agg(F.count(F.lit(1)).alias("visits"))


def start_daily_counts(
    spark: SparkSession, source: str, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Write the counts that each batch changed to a folder of its own under ``output``.

    A replayed batch overwrites its folder. Read the counts with :func:`daily_counts`."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    writer = (
        daily_counts_stream(read_visit_stream(spark, source))
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_counts(spark: SparkSession, output: str, today: dt.date | None = None) -> DataFrame:
    """The counts of each day that is closed by ``today``, a week after it; without a date,
    of every day, as when the stream has ended. Counts only grow, so the largest is the
    newest; an on-time row that arrives after its day was closed still corrects it."""
    counts = spark.read.parquet(output)
    if today is not None:
        counts = counts.where(F.col("visit_date") < F.lit(today - dt.timedelta(days=7)))
    return counts.groupBy("visit_date", "doctor_id").agg(F.max("visits").alias("visits"))
