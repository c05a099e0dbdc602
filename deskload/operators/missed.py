"""Finished tickets that the scorers leave out, per agent."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskload.sources.tickets import is_finished

# A finished status in any case, with spaces, tabs or line ends around it.
_MEANT_FINISHED = r"\A[ \t\r\n]*(?i:closed|solved)[ \t\r\n]*\z"


def missed_finished_work(tickets: DataFrame, as_of: dt.date, period_days: int) -> DataFrame:
    """Per agent: finished tickets of the look-back, and those a scorer cannot see.

    ``misspelt_only`` counts tickets without any exactly spelt finished status, which both
    scorers miss; ``no_channel_only`` those spelt right but never with a channel, which the
    channel scorer misses. Tickets without an agent, which both miss, are the NULL row.
    """
    first_day = as_of - dt.timedelta(days=period_days - 1)
    exact = is_finished(F.col("status"))
    per_ticket = (
        tickets.where(F.to_date("updated_at").between(F.lit(first_day), F.lit(as_of)))
        .where(F.col("status").rlike(_MEANT_FINISHED))
        .groupBy("assignee_id", "id")
        .agg(F.max(exact).alias("exact"), F.max(exact & F.col("channel").isNotNull()).alias("with_channel"))
    )
    return per_ticket.groupBy("assignee_id").agg(
        F.count(F.lit(1)).alias("finished_tickets"),
        F.count_if(~F.col("exact")).alias("misspelt_only"),
        F.count_if(F.col("exact") & ~F.col("with_channel")).alias("no_channel_only"),
    )
