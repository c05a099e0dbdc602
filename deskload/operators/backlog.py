"""Open backlog: tickets still waiting on an agent at the anchor day.

Complements the finished-ticket scores: an agent rated under-loaded may still be
holding many open tickets.  Each ticket's state at the anchor is its latest
version updated on or before that day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskload.operators.versions import latest_versions

# Statuses of a ticket that still needs work, matched exactly.
OPEN_STATUSES = ("new", "open", "pending", "hold")


def open_backlog(tickets: DataFrame, as_of: dt.date, entity: str = "assignee_id") -> DataFrame:
    """Per entity: tickets whose state at ``as_of`` is open, and the oldest creation day."""
    until = dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time())
    versions = tickets.select("id", "created_at", "updated_at", "status", entity).where(
        F.col("updated_at") < F.lit(until).cast("timestamp_ntz")
    )
    state = latest_versions(versions)
    waiting = state.where(F.col("status").isin(*OPEN_STATUSES) & F.col(entity).isNotNull())
    return waiting.groupBy(entity).agg(
        F.count(F.lit(1)).alias("backlog_tickets"),
        F.min(F.to_date("created_at")).alias("oldest_created"),
    )
