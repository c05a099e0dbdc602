"""The two workload scorers, their per-agent totals and method comparisons.

``dense`` scores every (entity, status[, channel]) pair of the key grid with a
zero-filled history of N-1 shared-edge intervals; ``sparse`` scores only the
(agent, status, channel) groups active in the current age bucket, with the
history made of the non-empty older buckets.  A method is a choice of centre
(mean or median) and band (standard error or Student-t at level alpha).

Every method of one scorer shares the same series, so comparing methods costs
one count pass and a few extra columns, not one pass per method.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskload.config import ScoreSettings
from deskload.functions.classify import classify_load
from deskload.operators import series as S
from deskload.operators.stats import dense_band, sparse_band, with_dense_stats, with_sparse_stats

# The four scoring methods by name: (centre is the median, Student-t alpha).
METHODS: dict[str, tuple[bool, float | None]] = {
    "mean_sem": (False, None),
    "median_sem": (True, None),
    "mean_t": (False, 0.05),
    "median_t": (True, 0.05),
}

# The three methods compared side by side, with their output column names.
COMPARED_METHODS: dict[str, tuple[bool, float | None]] = {
    "score_value": (False, None),
    "score_value_robust": (True, None),
    "score_value_Student": (False, 0.05),
}


# ------------------------------------------------------------------ dense


def dense_scored(series: DataFrame, n_intervals: int, methods: Mapping[str, tuple[bool, float | None]]) -> DataFrame:
    """Series plus dense statistics and one score column per method."""
    df = with_dense_stats(series, n_intervals)
    cols = []
    for name, (robust, alpha) in methods.items():
        lo, hi = dense_band(n_intervals, robust, alpha)
        cols.append(classify_load("count_last_period", lo, hi).alias(name))
    return df.select("*", *cols)


def dense_detail(series: DataFrame, keys: Sequence[str], settings: ScoreSettings) -> DataFrame:
    scored = dense_scored(
        series, settings.n_intervals, {"score_value": (settings.robust, settings.alpha)}
    )
    return scored.select(
        *keys,
        F.col("count_last_period").cast("long"),
        F.col("mean_rounded").alias("count_mean_calc_period"),
        F.col("sem").alias("count_sem_calc_period"),
        "score_value",
    )


def score_dense(
    finished: DataFrame,
    settings: ScoreSettings,
    entity: str = "assignee_id",
    dims: Sequence[str] = ("status",),
    id_col: str = "id",
    date_col: str = "updated",
) -> DataFrame:
    """Dense scorer detail: one row per key-grid row.

    ``finished`` holds finished tickets with ``id``, the update day and the key
    columns (see :func:`deskload.sources.tickets.ticket_extract`).
    """
    settings.check(by_channel=False)
    series = S.dense_series(finished, settings, entity, dims, id_col, date_col)
    return dense_detail(series, [entity, *dims], settings)


# ----------------------------------------------------------------- sparse


def sparse_scored(
    series: DataFrame, n_intervals: int, methods: Mapping[str, tuple[bool, float | None]]
) -> DataFrame:
    """Series plus sparse statistics per centre and one score column per method."""
    df = series
    for robust in sorted({robust for robust, _ in methods.values()}):
        df = with_sparse_stats(df, n_intervals, robust, _centre_suffix(robust))
    cols = []
    for name, (robust, alpha) in methods.items():
        lo, hi = sparse_band(n_intervals, alpha, _centre_suffix(robust))
        cols.append(classify_load("count_last_period", lo, hi).alias(name))
    return df.select("*", *cols)


def _centre_suffix(robust: bool) -> str:
    return "_median" if robust else "_mean"


def sparse_detail(series: DataFrame, keys: Sequence[str], settings: ScoreSettings) -> DataFrame:
    n = settings.n_intervals
    df = with_sparse_stats(series, n, settings.robust)
    lo, hi = sparse_band(n, settings.alpha)
    return df.select(
        *keys,
        F.col("count_last_period").cast("long"),
        F.col("centre").alias("count_mean_calc_period"),
        F.col("sem").alias("count_sem_calc_period"),
        classify_load("count_last_period", lo, hi).alias("score_value"),
    )


def score_sparse(
    finished: DataFrame,
    settings: ScoreSettings,
    keys: Sequence[str] = ("assignee_id", "status", "channel"),
    id_col: str = "id",
    date_col: str = "updated",
) -> DataFrame:
    """Sparse scorer detail: one row per group with a ticket in the current bucket."""
    settings.check(by_channel=True)
    series = S.sparse_series(finished, settings, keys, id_col, date_col)
    return sparse_detail(series, keys, settings)


# ----------------------------------------------------------------- totals


def in_key_order(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Results sorted by their keys, for reports that are read by eye (opt-in)."""
    return df.orderBy(*keys)


def score_totals(detail: DataFrame, entity: str = "assignee_id") -> DataFrame:
    """Unrounded mean ``score_value`` per entity."""
    return detail.groupBy(entity).agg(F.avg("score_value").alias("score_value"))


def compare_methods_dense(
    finished: DataFrame,
    settings: ScoreSettings,
    entity: str = "assignee_id",
    dims: Sequence[str] = ("status",),
) -> DataFrame:
    """Per-entity dense totals under mean+SEM, median+SEM and mean+t(0.05)."""
    series = S.dense_series(finished, settings, entity, dims)
    scored = dense_scored(series, settings.n_intervals, COMPARED_METHODS)
    return scored.groupBy(entity).agg(*[F.avg(c).alias(c) for c in COMPARED_METHODS])


def compare_methods_sparse(
    finished: DataFrame,
    settings: ScoreSettings,
    keys: Sequence[str] = ("assignee_id", "status", "channel"),
) -> DataFrame:
    """Per-agent sparse totals under mean+SEM, median+SEM and mean+t(0.05)."""
    series = S.sparse_series(finished, settings, keys)
    scored = sparse_scored(series, settings.n_intervals, COMPARED_METHODS)
    return scored.groupBy(keys[0]).agg(*[F.avg(c).alias(c) for c in COMPARED_METHODS])
