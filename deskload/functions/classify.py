"""The load classifier: 0 under-loaded or idle, 1 normal, 2 over-loaded."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskload.functions.columns import bind_sql

UNDER_LOADED, NORMAL, OVER_LOADED = 0, 1, 2


def classify_load_sql(count: str, lo: str, hi: str) -> str:
    """Rate a current count against its band ``[lo, hi]``; the first match wins.

    1. ``lo = hi = count = 0`` -> 0 (idle with an empty band),
    2. ``0 <= count < lo`` -> 0,
    3. ``lo <= count <= hi`` -> 1,
    4. anything else -> 2, including a band that is NULL (undefined).

    Arguments are Spark SQL expression text.
    """

    def rate(c: str, low: str, high: str) -> str:
        return (
            f"CAST(CASE WHEN {low} = 0 AND {high} = 0 AND {c} = 0 THEN {UNDER_LOADED} "
            f"WHEN {c} >= 0 AND {c} < {low} THEN {UNDER_LOADED} "
            f"WHEN {c} >= {low} AND {c} <= {high} THEN {NORMAL} "
            f"ELSE {OVER_LOADED} END AS INT)"
        )

    return bind_sql(rate, count, lo, hi)


def classify_load(count: str, lo: str, hi: str) -> Column:
    return F.expr(classify_load_sql(count, lo, hi))
