"""Validation of a table of requested scoring runs.

Same rules and order as :func:`deskload.config.settings_problem`, written as
column expressions so the whole settings table is checked in one projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def validate_settings(settings: DataFrame) -> DataFrame:
    """``run_id, valid, reason, n_intervals`` for every settings row."""
    interval = F.col("interval_days")
    alpha = F.col("alpha")
    n = F.when(interval >= 1, F.floor(F.col("period_days") / interval)).cast("int")
    reason = (
        F.when(F.col("as_of").isNull(), F.lit("no anchor"))
        .when(interval.isNull() | (interval < 1), F.lit("interval"))
        .when(n < 2, F.lit("too few intervals"))
        .when(alpha.isNotNull() & ~((alpha > 0) & (alpha < 1)), F.lit("alpha"))
        .when(~F.col("by_channel") & alpha.isNotNull() & (n < 3), F.lit("too few intervals for t"))
    )
    return settings.select(
        "run_id",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        n.alias("n_intervals"),
    )
