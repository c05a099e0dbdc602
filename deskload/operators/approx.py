"""Approximate distinct counts for very large ticket tables.

A HyperLogLog sketch per group replaces the shuffle of every (group, id) pair, so
the count needs one aggregation. Sketches of small groups stay small, and they
ignore repeated ids, so redelivered rows and older versions never raise an
estimate.  With 2^14 registers the relative standard deviation is below 1%, and an
error above 5% is a five-sigma event.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskload.config import ScoreSettings
from deskload.operators.series import not_null, sparse_bucket_rows

LOG_REGISTERS = 14


def _estimate(id_col: str) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(id_col, LOG_REGISTERS))


def approx_sparse_counts(
    extract: DataFrame,
    settings: ScoreSettings,
    keys: Sequence[str] = ("assignee_id", "status", "channel"),
    id_col: str = "id",
) -> DataFrame:
    """Estimated distinct ids per ``(keys, bucket)``, same rows as the exact counts."""
    tagged = sparse_bucket_rows(extract.where(not_null(keys)), settings)
    return tagged.groupBy(*keys, "bucket").agg(
        _estimate(id_col).alias("ticket_count")
    )


def approx_entity_volume(
    extract: DataFrame,
    as_of: dt.date,
    period_days: int,
    entity: str = "assignee_id",
    id_col: str = "id",
) -> DataFrame:
    """Estimated distinct ids per entity over the days ``as_of - D + 1 .. as_of``."""
    first_day = as_of - dt.timedelta(days=period_days - 1)
    window = extract.where(F.col(entity).isNotNull()).where(
        F.col("updated").between(F.lit(first_day), F.lit(as_of))
    )
    return window.groupBy(entity).agg(
        _estimate(id_col).alias("ticket_estimate")
    )
