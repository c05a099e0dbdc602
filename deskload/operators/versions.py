"""Ticket versions and the change feed: latest version, de-duplication, merge.

The ticket table holds repeated loads and older versions of tickets; the change
feed holds insert, update and delete events, some delivered twice.  All three
operators reduce with an aggregation keyed by ticket id that takes the maximum
of a struct ordered by time first.  The maximum is idempotent (a copy changes
nothing) and is computed partially on each task before the shuffle, so a
ticket id with a huge number of rows never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns of the ticket state that the change feed can set.
STATE_COLUMNS = ("id", "created_at", "updated_at", "status", "assignee_id", "channel")
_EVENT_FIELDS = ("op", "created_at", "status", "assignee_id", "channel")


def latest_versions(tickets: DataFrame, id_col: str = "id", time_col: str = "updated_at") -> DataFrame:
    """One row per id: the row with the greatest ``time_col``, all columns unchanged.

    Ties on the time are broken by the remaining columns in order, so the
    choice is deterministic; rows are never merged column by column.
    """
    others = [c for c in tickets.columns if c not in (id_col, time_col)]
    latest = tickets.groupBy(id_col).agg(F.max(F.struct(time_col, *others)).alias("_v"))
    return latest.select(
        *[F.col(id_col) if c == id_col else F.col(f"_v.{c}").alias(c) for c in tickets.columns]
    )


def dedup_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id; copies of a change are identical."""
    return changes.dropDuplicates(["change_id"])


def last_events(changes: DataFrame) -> DataFrame:
    """Per ticket, its last event by ``changed_at``, ties to the greater change_id.

    Redelivered copies need no separate pass: they cannot change a maximum.
    """
    packed = changes.groupBy("ticket_id").agg(
        F.max(F.struct("changed_at", "change_id", *_EVENT_FIELDS)).alias("_e")
    )
    return packed.select(
        "ticket_id",
        *[F.col(f"_e.{c}").alias(c) for c in ("changed_at", "change_id", *_EVENT_FIELDS)],
    )


def merge_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the change feed to a ticket state, each event once.

    ``state`` has the columns of :data:`STATE_COLUMNS`, one row per id.  A
    ticket takes its last event when there is no state row or the event is
    newer than the row's ``updated_at``: a delete removes it, an insert or
    update replaces it with the event's values (nulls included).  Otherwise the
    state row stays.  Arrival order does not matter.
    """
    events = last_events(changes).alias("e")
    current = state.select(*STATE_COLUMNS).alias("s")
    joined = current.join(events, F.col("s.id") == F.col("e.ticket_id"), "full_outer")
    newer = F.col("e.ticket_id").isNotNull() & (
        F.col("s.id").isNull() | (F.col("e.changed_at") > F.col("s.updated_at"))
    )
    kept = joined.where(~(newer & (F.col("e.op") == "delete")))
    return kept.select(
        F.when(newer, F.col("e.ticket_id")).otherwise(F.col("s.id")).alias("id"),
        F.when(newer, F.col("e.created_at")).otherwise(F.col("s.created_at")).alias("created_at"),
        F.when(newer, F.col("e.changed_at")).otherwise(F.col("s.updated_at")).alias("updated_at"),
        F.when(newer, F.col("e.status")).otherwise(F.col("s.status")).alias("status"),
        F.when(newer, F.col("e.assignee_id")).otherwise(F.col("s.assignee_id")).alias("assignee_id"),
        F.when(newer, F.col("e.channel")).otherwise(F.col("s.channel")).alias("channel"),
    )
