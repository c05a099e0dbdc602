"""What happens to tickets after they are opened: handovers, reopenings, time to finish.

All three read the state periods of :func:`deskload.operators.history.state_periods`.
Steps that need a ticket's previous or next period order them by hours first, so a
ticket with very many changes does not have to fit one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskload.config import FINISHED_STATUSES
from deskload.operators.backlog import OPEN_STATUSES
from deskload.operators.history import with_neighbour


def is_open(status: str = "status") -> Column:
    return F.col(status).isin(*OPEN_STATUSES)


def _timed(periods: DataFrame) -> DataFrame:
    return periods.withColumns({"at": F.col("valid_from"), "hour": F.date_trunc("hour", "valid_from")})


def handovers(periods: DataFrame) -> DataFrame:
    """``id, handed_at, from_agent, to_agent``: unfinished tickets that went to another agent.

    Both agents are known, and the ticket's previous period, whatever its status, has the
    one who gave it.
    """
    agents = _timed(periods).select("id", "hour", "at", "status", F.struct("assignee_id").alias("agent"))
    giver, taker = F.col("before.assignee_id"), F.col("agent.assignee_id")
    return (
        with_neighbour(agents, "agent", "before", -1)
        .where(is_open() & (giver != taker))
        .select("id", F.col("at").alias("handed_at"), giver.alias("from_agent"), taker.alias("to_agent"))
    )


def last_anchor_before(day: Column, anchor: dt.date, interval_days: int) -> Column:
    """The latest day before ``day`` that is a whole number of intervals from ``anchor``."""
    steps = F.floor((F.datediff(day, F.lit(anchor)) - 1) / F.lit(interval_days))
    return F.date_add(F.lit(anchor), (steps * interval_days).cast("int"))


def reopened_tickets(periods: DataFrame) -> DataFrame:
    """Every time a finished ticket was opened again, with who finished it before and after.

    Only finished and unfinished periods count. Those where a ticket turns from one to
    the other alternate, so the turn before a reopening is when the ticket was first
    finished, and the turn after it is when it was finished again.
    """
    known = _timed(periods).where(is_open() | F.col("status").isin(*FINISHED_STATUSES))
    known = known.select("id", "hour", "at", is_open().alias("open"), F.struct("at", "assignee_id").alias("by"))
    turns = with_neighbour(known, "open", "before", -1).where(~F.col("open").eqNullSafe(F.col("before")))
    turns = with_neighbour(turns.drop("before"), "by", "done", -1)
    turns = with_neighbour(turns, "by", "redone", 1)
    return turns.where("open AND done IS NOT NULL").select(
        "id",
        F.col("at").alias("reopened_at"),
        F.col("done.at").alias("finished_at"),
        F.col("done.assignee_id").alias("finished_by"),
        F.col("redone.at").alias("refinished_at"),
        F.col("redone.assignee_id").alias("refinished_by"),
    )


def first_created(tickets: DataFrame, changes: DataFrame) -> DataFrame:
    """``id, created``: the day of each ticket's earliest creation time in either table."""
    both = tickets.select("id", "created_at").union(changes.select("ticket_id", "created_at"))
    return both.groupBy("id").agg(F.to_date(F.min("created_at")).alias("created")).where("created IS NOT NULL")


def time_to_finish(periods: DataFrame, created: DataFrame, as_of: dt.date) -> DataFrame:
    """Share of tickets still unfinished after so many days, per channel (Kaplan-Meier).

    A ticket counts until it first finishes or, if it has not by the end of ``as_of``,
    for as long as it was followed. One row per channel and number of days at which a
    ticket finishes.
    """
    until = F.least(F.to_date("valid_to"), F.lit(as_of))
    seen = periods.where(F.to_date("valid_from") <= F.lit(as_of)).select(
        "id",
        F.when(F.col("status").isin(*FINISHED_STATUSES), F.struct("valid_from", F.to_date("valid_from").alias("day"), "channel")).alias("done"),
        F.when(is_open(), F.struct("valid_from", F.coalesce(until, F.lit(as_of)).alias("day"), "channel")).alias("held"),
    )
    # Each task reduces a ticket's periods before the shuffle.
    ends = seen.groupBy("id").agg(F.min("done").alias("done"), F.max("held").alias("held"))
    end = F.coalesce("done", "held")
    lasted = (
        ends.where(end.isNotNull())
        .join(created, "id")
        .select(
            end["channel"].alias("channel"),
            F.greatest(F.datediff(end["day"], "created"), F.lit(0)).alias("days"),
            F.col("done").isNotNull().cast("long").alias("finished"),
        )
    )
    # From here on a row per channel and day.
    per_day = lasted.groupBy("channel", "days").agg(F.count("*").alias("ended"), F.sum("finished").alias("finished"))
    longer = Window.partitionBy("channel").orderBy(F.desc("days"))
    sooner = Window.partitionBy("channel").orderBy("days")
    return (
        per_day.withColumn("at_risk", F.sum("ended").over(longer))
        .where("finished > 0")
        .withColumn("open_share", F.product(1 - F.col("finished") / F.col("at_risk")).over(sooner))
        .select("channel", "days", "at_risk", "finished", "open_share")
    )
