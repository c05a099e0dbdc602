"""Ticket states over time, from loaded ticket versions and change events.

A ticket's state is its status, agent and channel. The ticket table gives one per
loaded version, the change feed one per event, where a delete means that the
ticket is gone. Where several fall on one instant, one counts: a loaded version
before any event, then the greatest change_id or, between versions, the greatest
status, agent and channel. It is picked as the maximum of a struct, so copies and
arrival order change nothing and each task reduces its rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskload.config import ScoreSettings
from deskload.operators import series as S
from deskload.operators.backlog import OPEN_STATUSES
from deskload.operators.scoring import dense_detail

STATE = ("status", "assignee_id", "channel")


def ticket_states(tickets: DataFrame, changes: DataFrame) -> DataFrame:
    """``id, at, state`` of every version and event; greater states win at one instant."""

    def packed(loaded, change_id, gone):
        return F.struct(loaded.alias("loaded"), change_id.alias("change_id"), *STATE, gone.alias("gone")).alias("state")

    versions = tickets.select(
        "id", F.col("updated_at").alias("at"), packed(F.lit(True), F.lit(None).cast("long"), F.lit(False))
    )
    events = changes.select(
        F.col("ticket_id").alias("id"),
        F.col("changed_at").alias("at"),
        packed(F.lit(False), F.col("change_id"), F.col("op") == "delete"),
    )
    return versions.union(events)


def with_neighbour(rows: DataFrame, value: str, name: str, step: int) -> DataFrame:
    """Add ``value`` of the ticket's next (step 1) or previous (step -1) row in time.

    Rows are ordered within a ticket's hour, and hours within a ticket, so a ticket
    with very many changes is spread over tasks. NULL where there is no such row.
    """
    edge = F.min_by if step > 0 else F.max_by
    hours = rows.groupBy("id", "hour").agg(edge(value, "at").alias("_edge"))
    beyond = hours.select(
        "id", "hour", F.lead("_edge", step).over(Window.partitionBy("id").orderBy("hour")).alias("_beyond")
    )
    within = F.lead(value, step).over(Window.partitionBy("id", "hour").orderBy("at"))
    return (
        rows.withColumn("_within", within)
        .join(beyond, ["id", "hour"])
        .withColumn(name, F.coalesce("_within", "_beyond"))
        .drop("_within", "_beyond")
    )


def state_periods(tickets: DataFrame, changes: DataFrame) -> DataFrame:
    """Periods of unchanged state: ``id, status, assignee_id, channel, valid_from, valid_to``.

    ``valid_to`` is the instant of the next different state or delete, NULL for a
    ticket's present state. A deleted ticket has no period until it comes back.
    """
    states = (
        ticket_states(tickets, changes)
        .groupBy("id", "at")
        .agg(F.max("state").alias("_s"))
        .select(
            "id",
            "at",
            F.date_trunc("hour", "at").alias("hour"),
            # The values of a deleted ticket do not matter.
            F.struct("_s.gone", *[F.when(~F.col("_s.gone"), F.col(f"_s.{c}")).alias(c) for c in STATE]).alias("state"),
        )
    )
    starts = with_neighbour(states, "state", "before", -1).where(~F.col("state").eqNullSafe(F.col("before")))
    periods = with_neighbour(starts.drop("before"), "at", "valid_to", 1)
    return periods.where(~F.col("state.gone")).select(
        "id", *[f"state.{c}" for c in STATE], F.col("at").alias("valid_from"), "valid_to"
    )


def open_work_counts(tickets: DataFrame, changes: DataFrame, settings: ScoreSettings) -> DataFrame:
    """``assignee_id, counts``: open tickets in hand at the end of N days, oldest first.

    The days are the anchor day and those 1 to N-1 intervals before it. Each ticket is
    reduced to its last state before each of these day ends, at most N rows, and each
    state holds until the day end at which a later one replaces it.
    """
    n = settings.n_intervals
    age = F.datediff(F.lit(settings.as_of), F.to_date("at"))
    day_end = F.greatest(F.lit(n - 1) - F.floor(age / F.lit(settings.interval_days)), F.lit(0)).cast("int")
    last = (
        ticket_states(tickets, changes)
        .where(F.to_date("at") <= F.lit(settings.as_of))
        .groupBy("id", day_end.alias("first"))
        .agg(F.max(F.struct("at", "state")).alias("_l"))
    )
    replaced = F.lead("first", 1, n).over(Window.partitionBy("id").orderBy("first"))
    held = last.select("first", replaced.alias("until"), "_l.state.*").where(
        ~F.col("gone") & F.col("status").isin(*OPEN_STATUSES) & F.col("assignee_id").isNotNull()
    )
    per_day = (
        held.select("assignee_id", F.explode(F.expr("sequence(first, until - 1)")).alias("day_end"))
        .groupBy("assignee_id", "day_end")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return S.gather_counts(per_day, ["assignee_id"], "day_end", n)


def score_open_work(tickets: DataFrame, changes: DataFrame, settings: ScoreSettings) -> DataFrame:
    """Rate each agent's open tickets in hand against their own earlier counts."""
    settings.check()
    counts = open_work_counts(tickets, changes, settings)
    return dense_detail(S.series_slice(counts, ["assignee_id"], 0, settings.n_intervals), ["assignee_id"], settings)
