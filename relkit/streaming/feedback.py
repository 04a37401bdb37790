"""Feedback sessions from a stream of feedback files, whatever order the rows arrive in."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from relkit.functions.shipping import ship_by_value
from relkit.sources.tables import declared_schema
from relkit.streaming.batches import read_batches, state_on_disk, write_batch

ship_by_value(__name__)

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
CHANGED = "student_id long, session_start long, session_end long, feedback_count long, version long"


@dataclass
class Sessions:
    """One student's sessions in order of time; times are microseconds.

    There are never more than the time between them allows, however many rows there are."""

    gap: int
    starts: list[int] = field(default_factory=list)
    ends: list[int] = field(default_factory=list)
    counts: list[int] = field(default_factory=list)

    def add(self, at: int) -> None:
        """Count a row: in the session around it, in a new one, or in two that it joins."""
        after = bisect_right(self.starts, at)
        joins_next = after < len(self.starts) and self.starts[after] - at <= self.gap
        if after and at - self.ends[after - 1] <= self.gap:
            self.ends[after - 1] = max(self.ends[after - 1], at)
            self.counts[after - 1] += 1
            if joins_next:
                self.starts.pop(after)
                self.ends[after - 1] = self.ends.pop(after)
                self.counts[after - 1] += self.counts.pop(after)
        elif joins_next:
            self.starts[after] = at
            self.counts[after] += 1
        else:
            for values, value in ((self.starts, at), (self.ends, at), (self.counts, 1)):
                values.insert(after, value)

    def by_start(self) -> dict[int, tuple[int, int]]:
        return dict(zip(self.starts, zip(self.ends, self.counts)))


class SessionKeeper(StatefulProcessor):
    """Keeps each student's sessions and passes on those that a batch has changed."""

    def __init__(self, gap: int):
        self.gap = gap

    def init(self, handle: StatefulProcessorHandle) -> None:
        schema = "version long, starts array<long>, ends array<long>, counts array<long>"
        self.state = handle.getValueState("sessions", schema)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        # Each call on the state is a message to the JVM, so there is one to read it and one to write it.
        version, *lists = self.state.get() or (0, [], [], [])
        sessions = Sessions(self.gap, *map(list, lists))
        before = sessions.by_start()
        for row in rows:
            sessions.add(row["at"])
        self.state.update((version + 1, sessions.starts, sessions.ends, sessions.counts))
        now = sessions.by_start()
        for start in sorted(before.keys() | now.keys()):
            if before.get(start) != now.get(start):
                # A session that no longer starts here is passed on with a count of 0.
                end, count = now.get(start, (start, 0))
                yield Row(student_id=key[0], session_start=start, session_end=end, feedback_count=count, version=version + 1)

    def close(self) -> None:
        pass


def sessions(rows: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """The sessions of a whole table, worked out at once.

    Times are whole seconds, so a window that closes after the gap and one second keeps rows
    exactly the gap apart together."""
    window = F.session_window("created_at", f"{gap_minutes * 60 + 1} seconds")
    return rows.where("student_id IS NOT NULL").groupBy("student_id", window.alias("_window")).agg(
        F.min("created_at").alias("session_start"), F.max("created_at").alias("session_end"), F.count("*").alias("feedback_count")
    ).drop("_window")


def changed_sessions(stream: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """The sessions that each batch begins, extends, joins or ends."""
    rows = stream.where("student_id IS NOT NULL AND created_at IS NOT NULL")
    rows = rows.select("student_id", F.expr(f"timestampdiff(MICROSECOND, {EPOCH}, created_at)").alias("at"))
    keeper = SessionKeeper(gap_minutes * 60_000_000)
    changed = rows.groupBy("student_id").transformWithState(keeper, CHANGED, "Update", "None")
    time = lambda name: F.expr(f"timestampadd(MICROSECOND, {name}, {EPOCH})").alias(name)
    return changed.select("student_id", time("session_start"), time("session_end"), "feedback_count", "version")


def start_feedback_sessions(
    spark: SparkSession, source: str, output: str, checkpoint: str, gap_minutes: int = 30, available_now: bool = True
) -> StreamingQuery:
    """Append the sessions that each batch changes to ``output``; read them with :func:`feedback_sessions`.

    All sessions are kept as state in the checkpoint, so a restart resumes, a late row
    corrects its session, and no batch reads or rewrites what earlier ones have written."""
    stream = spark.readStream.schema(declared_schema("feedback")).parquet(source)
    writer = (
        changed_sessions(stream, gap_minutes)
        .writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: write_batch(batch, output, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with state_on_disk(spark):
        return writer.start()


def feedback_sessions(spark: SparkSession, output: str) -> DataFrame:
    """The sessions as they are now: the newest version of each."""
    newest = F.max_by(F.struct("session_end", "feedback_count"), "version").alias("now")
    sessions = read_batches(spark, output).groupBy("student_id", "session_start").agg(newest)
    return sessions.select("student_id", "session_start", "now.*").where("feedback_count > 0")
