"""Alerts for unfinished tickets that nobody has changed for some days.

The feed lands in order of ``received_at``; an older row than those read before is
a redelivered copy and is left out. Each micro-batch writes the state of its
tickets after every instant at which events arrived, then the alerts that
fell due: states of ``days`` ago that no later event of the ticket followed in time.
Only the states of the last ``days`` are read for that.

An event can still arrive at the last instant read, so alerts due at that very instant
are not written yet; the reader adds them. Batch sizes therefore change nothing, and
a replayed batch reads earlier batches only and rewrites its own folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskload.operators.backlog import OPEN_STATUSES
from deskload.streaming import upsert
from deskload.streaming.feed import read_batches, run_available, write_batch

STATES_SCHEMA = (
    "ticket_id bigint, received_at timestamp_ntz, state struct<changed_at: timestamp_ntz, "
    "change_id: bigint, op: string, status: string, assignee_id: bigint, channel: string>"
)
ALERTS_SCHEMA = (
    "ticket_id bigint, alerted_at timestamp_ntz, changed_at timestamp_ntz, "
    "status string, assignee_id bigint, channel string"
)
ALERT_COLUMNS = ("changed_at", "status", "assignee_id", "channel")


def _read(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    return read_batches(spark, root, spark.createDataFrame([], schema).schema, before=before)


def read_until(spark: SparkSession, root: str, before: int | None = None) -> dt.datetime | None:
    """Greatest ``received_at`` of the batches before ``before``; None without any."""
    return _read(spark, f"{root}/progress", "until timestamp_ntz", before).agg(F.max("until")).first()[0]


def states_after_events(events: DataFrame, earlier: DataFrame) -> DataFrame:
    """``ticket_id, received_at, state``: the newest change known after each instant of arrival.

    ``earlier`` has the newest event of each ticket from before ``events``.
    """
    state = F.struct("changed_at", "change_id", "op", "status", "assignee_id", "channel")
    arrived = events.groupBy("ticket_id", "received_at").agg(F.max(state).alias("state"))
    known = earlier.join(events.select("ticket_id"), "ticket_id", "left_semi").select(
        "ticket_id", F.lit(None).cast("timestamp_ntz").alias("received_at"), state.alias("state")
    )
    so_far = Window.partitionBy("ticket_id").orderBy("received_at").rowsBetween(Window.unboundedPreceding, 0)
    return (
        arrived.union(known)
        .select("ticket_id", "received_at", F.max("state").over(so_far).alias("state"))
        .where("received_at IS NOT NULL")
    )


def due_alerts(states: DataFrame, days: int, since: dt.datetime | None, until: dt.datetime) -> DataFrame:
    """Alerts due from ``since`` to ``until``, both included."""
    wait = dt.timedelta(days=days)
    if since is not None:
        states = states.where(F.col("received_at") >= F.lit(since - wait))
    following = F.lead("received_at").over(Window.partitionBy("ticket_id").orderBy("received_at"))
    due = F.col("received_at") + F.lit(wait)
    return (
        # Events of one instant may lie in two batches; the later state knows both.
        states.groupBy("ticket_id", "received_at")
        .agg(F.max("state").alias("state"))
        .select("ticket_id", "state", due.alias("alerted_at"), following.alias("following"))
        .where((F.col("alerted_at") <= F.lit(until)) & F.expr("following IS NULL OR following > alerted_at"))
        .where((F.col("state.op") != "delete") & F.col("state.status").isin(*OPEN_STATUSES))
        .select("ticket_id", "alerted_at", *[f"state.{c}" for c in ALERT_COLUMNS])
    )


def alert_batch(batch: DataFrame, batch_id: int, root: str, days: int, compact_every: int | None = 50) -> None:
    spark = batch.sparkSession
    since = read_until(spark, root, batch_id)
    if since is not None:
        batch = batch.where(F.col("received_at") >= F.lit(since))
    until = batch.agg(F.max("received_at")).first()[0] or since
    if until is None:
        return
    earlier = upsert.state_events(spark, f"{root}/newest", batch_id - 1)
    write_batch(states_after_events(batch, earlier), f"{root}/states", batch_id)
    upsert.upsert_batch(batch, batch_id, f"{root}/newest", compact_every)
    due = due_alerts(_read(spark, f"{root}/states", STATES_SCHEMA, batch_id + 1), days, since, until)
    write_batch(due.where(F.col("alerted_at") < F.lit(until)), f"{root}/alerts", batch_id)
    write_batch(spark.createDataFrame([(until,)], "until timestamp_ntz"), f"{root}/progress", batch_id)


def start_alerts(changes: DataFrame, root: str, checkpoint: str, days: int) -> StreamingQuery:
    """Run the change stream into the alerts table until all landed files are read."""
    writer = changes.writeStream.foreachBatch(lambda batch, batch_id: alert_batch(batch, batch_id, root, days))
    return run_available(writer, checkpoint)


def read_alerts(spark: SparkSession, root: str, days: int) -> DataFrame:
    """All alerts due by the last instant read."""
    written = _read(spark, f"{root}/alerts", ALERTS_SCHEMA)
    until = read_until(spark, root)
    if until is None:
        return written
    return written.union(due_alerts(_read(spark, f"{root}/states", STATES_SCHEMA), days, until, until))
