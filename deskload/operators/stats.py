"""History statistics and bands of the two scorers, as column expressions.

Both work on a series row ``(keys..., count_last_period, history)``.  The
history array holds at most one value per interval, so the higher-order array
functions used here cost O(N) per group, independent of the data size.

Dense scorer (history of exactly N-1 values, zeros included):
    mean, median              unrounded
    mean_rounded = r2(mean)
    variance = r2(r2(sum r2((x - mean_rounded)^2)) / (N-1))
    std = p2(sqrt(variance)), sem = p2(std / sqrt(N))
    deviations always use mean_rounded, even when the band is centred on the
    median; the t band uses N-2 degrees of freedom and sqrt(N-1); the band
    edges are truncated toward zero.

Sparse scorer (history of the k non-empty older buckets):
    centre = mean or median, 0 when k = 0
    std = sqrt(sum (x - centre)^2 / (N-1)), sem = std / sqrt(N), no rounding
    the t band uses k-1 degrees of freedom and sqrt(k) and is undefined for
    k < 2; edges stay unrounded.

``r2`` and ``p2`` are the two rounding rules of :mod:`deskload.functions.rounding`.
Formulas are Spark SQL text (see :mod:`deskload.functions.columns`); band
functions return the text of their two edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskload.functions.columns import array_sum_sql, bind_sql, double_sql, fresh
from deskload.functions.rounding import round2_exact_sql, round2_scaled_sql
from deskload.functions.student_t import t_critical, t_critical_sql


def exact_median_sql(arr: str, size: str) -> str:
    """Median of a numeric array, averaging the two middle values; NULL if empty."""

    def middle(ordered: str, n: str) -> str:
        half = f"CAST(floor({n} / 2) AS INT)"
        upper = f"CAST(try_element_at({ordered}, {half} + 1) AS DOUBLE)"
        lower = f"CAST(try_element_at({ordered}, greatest({half}, 1)) AS DOUBLE)"
        return f"(CASE WHEN {n} % 2 = 1 THEN {upper} ELSE ({lower} + {upper}) / 2D END)"

    return bind_sql(middle, f"array_sort({arr})", size)


def _squared_deviation_sum(arr: str, centre: str, round_each: bool) -> str:
    """Sum over ``arr`` of ``(x - centre)^2``, each term rounded by r2 if asked."""

    def body(c: str) -> str:
        acc, x = fresh("a"), fresh("x")
        term = f"((CAST({x} AS DOUBLE) - {c}) * (CAST({x} AS DOUBLE) - {c}))"
        if round_each:
            term = round2_scaled_sql(term)
        return f"aggregate({arr}, 0D, ({acc}, {x}) -> {acc} + {term})"

    return bind_sql(body, centre)


# ------------------------------------------------------------------ dense


def with_dense_stats(series: DataFrame, n_intervals: int) -> DataFrame:
    """Add mean, median, mean_rounded, variance, std and sem of the dense history."""
    k = n_intervals - 1
    df = series.withColumns(
        {
            "mean": F.expr(f"{array_sum_sql('history')} / {k}D"),
            "median": F.expr(exact_median_sql("history", str(k))),
        }
    )
    df = df.withColumn("mean_rounded", F.expr(round2_scaled_sql("mean")))
    squares = round2_scaled_sql(_squared_deviation_sum("history", "mean_rounded", round_each=True))
    df = df.withColumn("variance", F.expr(round2_scaled_sql(f"{squares} / {k}D")))
    df = df.withColumn("std", F.expr(round2_exact_sql("sqrt(variance)")))
    return df.withColumn("sem", F.expr(round2_exact_sql(f"std / sqrt({n_intervals}D)")))


def dense_band(n_intervals: int, robust: bool, alpha: float | None) -> tuple[str, str]:
    """Integer band edges ``(lo, hi)``; needs the columns of :func:`with_dense_stats`."""
    centre = "median" if robust else "mean"
    if alpha is None:
        half = "sem"
    else:
        t = double_sql(t_critical(alpha, n_intervals - 2))
        half = f"({t} * std / sqrt({n_intervals - 1}D))"
    # Truncation toward zero, as an integer cast does.
    return f"CAST(({centre} - {half}) AS BIGINT)", f"CAST(({centre} + {half}) AS BIGINT)"


# ----------------------------------------------------------------- sparse


def with_sparse_stats(series: DataFrame, n_intervals: int, robust: bool, suffix: str = "") -> DataFrame:
    """Add history_size, centre, std and sem of the sparse history.

    ``suffix`` is appended to the new column names, so that statistics about
    the mean and about the median can sit side by side on one row.
    """
    size, centre = f"history_size{suffix}", f"centre{suffix}"
    df = series.withColumn(size, F.expr("CAST(size(history) AS INT)"))
    if robust:
        value = exact_median_sql("history", size)
    else:
        value = f"{array_sum_sql('history')} / CAST({size} AS DOUBLE)"
    df = df.withColumn(centre, F.expr(f"CASE WHEN {size} = 0 THEN 0D ELSE {value} END"))
    ssd = _squared_deviation_sum("history", centre, round_each=False)
    df = df.withColumn(f"std{suffix}", F.expr(f"sqrt({ssd} / {n_intervals - 1}D)"))
    return df.withColumn(f"sem{suffix}", F.expr(f"std{suffix} / sqrt({n_intervals}D)"))


def sparse_band(n_intervals: int, alpha: float | None, suffix: str = "") -> tuple[str, str]:
    """Float band edges ``(lo, hi)``; NULL when a t band has fewer than two values."""
    centre = f"centre{suffix}"
    if alpha is None:
        half = f"sem{suffix}"
        return f"({centre} - {half})", f"({centre} + {half})"
    k = f"history_size{suffix}"
    # The history holds at most ceil(D/I) - 1 <= N values.
    t = t_critical_sql(alpha, f"{k} - 1", max(n_intervals, 1))
    half = f"({t} * std{suffix} / sqrt(CAST({k} AS DOUBLE)))"
    return (
        f"(CASE WHEN {k} >= 2 THEN {centre} - {half} END)",
        f"(CASE WHEN {k} >= 2 THEN {centre} + {half} END)",
    )
