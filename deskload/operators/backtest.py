"""How well each scoring method's centre and band foresaw the next count."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskload.operators.scoring import METHODS
from deskload.operators.stats import dense_band, sparse_band, with_dense_stats, with_sparse_stats


def backtest_dense(series: DataFrame, n_intervals: int) -> DataFrame:
    """One row per method over dense series of past anchors; empty histories are left out."""
    df = with_dense_stats(series.where(F.exists("history", lambda x: x > 0)), n_intervals)
    forecasts = {
        name: ("median" if robust else "mean", *dense_band(n_intervals, robust, alpha))
        for name, (robust, alpha) in METHODS.items()
    }
    return _measured(df, "dense", forecasts)


def backtest_sparse(series: DataFrame, n_intervals: int) -> DataFrame:
    """One row per method over sparse series of past anchors; empty histories are left out."""
    df = series.where(F.size("history") > 0)
    df = with_sparse_stats(df, n_intervals, False, "_mean")
    df = with_sparse_stats(df, n_intervals, True, "_median")
    forecasts = {}
    for name, (robust, alpha) in METHODS.items():
        suffix = "_median" if robust else "_mean"
        forecasts[name] = (f"centre{suffix}", *sparse_band(n_intervals, alpha, suffix))
    return _measured(df, "sparse", forecasts)


def _measured(df: DataFrame, scorer: str, forecasts: Mapping[str, tuple[str, str, str]]) -> DataFrame:
    """Share of counts inside the band and mean distance from the centre, per method.

    ``forecasts`` gives each method's centre and band edges. An undefined band holds no
    count. Without rows both measures are NULL.
    """
    c = "count_last_period"
    rows = [
        F.struct(
            F.lit(scorer).alias("scorer"),
            F.lit(method).alias("method"),
            F.count(F.lit(1)).alias("tested"),
            F.avg(F.expr(f"CASE WHEN {c} >= {lo} AND {c} <= {hi} THEN 1D ELSE 0D END")).alias("inside_share"),
            F.avg(F.expr(f"abs({c} - {centre})")).alias("mean_abs_error"),
        )
        for method, (centre, lo, hi) in forecasts.items()
    ]
    return df.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))
