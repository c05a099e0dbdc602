"""Count series: distinct finished tickets per group and interval.

Both scorers reduce the ticket table to one row per scored group holding the
current count and an array of history counts.  The array has at most one
element per interval whatever the data size, so every later step up to the
per-agent total is a projection.

Scale notes
-----------
* The date window is a plain range predicate on the update day, so it reaches
  the file scan as a pushed filter.
* Distinct ids are counted with ``count_distinct``, which Spark plans as two
  aggregations: first on ``(group, interval, id)``, hashed on all of those
  columns, then on ``(group, interval)`` with a map-side partial count.  A hot
  agent holding a third of all rows is spread by the id in the first step and
  reduced to one partial row per task in the second, so no task receives an
  unbounded group.
* The scorers gather a group's interval counts into one array. Its cost follows
  the intervals that hold tickets, and the plan is as short for 730 intervals as
  for nine.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskload.config import FINISHED_STATUSES, ScoreSettings


def not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


# ---------------------------------------------------------------- key grid


def key_grid(
    finished: DataFrame,
    entity: str = "assignee_id",
    dims: Sequence[str] = ("status",),
    status_col: str = "status",
) -> DataFrame:
    """Every non-null entity paired with every non-null value of each dimension.

    Values are taken from ``finished`` over all dates: the set of scored groups
    must not depend on the scoring window, or idle agents would vanish.  Each
    dimension is taken independently, so pairs that never occur together are
    included.

    The status dimension can only hold the finished statuses, so each entity
    is expanded into that fixed list and kept where the status occurs at all
    (a semi-join against at most that many rows, broadcast).  Any other
    dimension has no such list: the grid is the product with its distinct
    values, which Spark distributes.  Building the plan reads no data.
    """
    # Tested as results of the aggregation, not as its keys: a filter on a key would
    # move below it on one side only, and the ticket table would be read once per side.
    # For the same reason both sides state that a finished ticket has a status.
    if status_col in dims:
        finished = finished.where(F.col(status_col).isNotNull())
    observed = finished.groupBy(entity, *dims).agg(
        *[F.max(F.col(c).isNotNull()).alias(f"_has_{c}") for c in (entity, *dims)]
    )
    used = F.array(*[F.col(f"_has_{c}") for c in (entity, *dims)])
    grid = observed.where(F.element_at(used, 1)).select(entity).distinct()
    for i, d in enumerate(dims, start=2):
        values = observed.where(F.element_at(used, i)).select(d).distinct()
        if d == status_col:
            listed = F.array(*[F.lit(s) for s in FINISHED_STATUSES])
            grid = grid.select("*", F.explode(listed).alias(d)).join(
                F.broadcast(values), d, "left_semi"
            )
        else:
            grid = grid.crossJoin(values)
    return grid.select(entity, *dims)


# ---------------------------------------------------------- dense intervals


def interval_calendar(spark: SparkSession, settings: ScoreSettings) -> DataFrame:
    """The N dense intervals: ``interval_index, interval_start, interval_end``.

    Interval ``i`` runs from ``as_of - D + i*I`` to ``as_of - D + (i+1)*I``, both
    days included; the last one is the current interval.
    """
    start = settings.as_of - dt.timedelta(days=settings.period_days)
    first = F.date_add(F.lit(start), (F.col("id") * settings.interval_days).cast("int"))
    return spark.range(settings.n_intervals).select(
        F.col("id").cast("int").alias("interval_index"),
        first.alias("interval_start"),
        F.date_add(first, F.lit(settings.interval_days)).alias("interval_end"),
    )


def dense_interval_rows(
    extract: DataFrame,
    grid_start: dt.date,
    n_intervals: int,
    interval_days: int,
    date_col: str = "updated",
) -> DataFrame:
    """Tag rows with their dense interval index, one output row per interval.

    Interval ``i`` covers the days ``grid_start + i*I`` to ``grid_start + (i+1)*I``,
    both included, so a row on a shared edge day belongs to two intervals.
    Days before ``grid_start`` or after the last interval end are dropped.
    """
    last_day = grid_start + dt.timedelta(days=n_intervals * interval_days)
    day = F.col(date_col)
    p = f"datediff({date_col}, DATE'{grid_start}')"
    b = f"CAST(floor({p} / {interval_days}) AS INT)"
    indexes = (
        f"filter(CASE WHEN {p} % {interval_days} = 0 AND {p} > 0 THEN array({b} - 1, {b}) "
        f"ELSE array({b}) END, i -> i < {n_intervals})"
    )
    return extract.where(day.between(F.lit(grid_start), F.lit(last_day))).withColumn(
        "interval_index", F.explode(F.expr(indexes))
    )


def interval_count_arrays(
    tagged: DataFrame, keys: Sequence[str], index_col: str, size: int, id_col: str = "id"
) -> DataFrame:
    """One row per group with ``counts``: distinct ids per index ``0..size-1``.

    The rows are first reduced to distinct ``(group, index, id)`` -- hashed on
    all of those columns, so a hot group is spread over many tasks -- then
    counted per group and index, and last gathered per group: at most ``size``
    short rows each, with the gaps between them filled with zeros.
    """
    distinct = tagged.select(*keys, index_col, id_col).where(F.col(id_col).isNotNull()).distinct()
    per_index = distinct.groupBy(*keys, index_col).agg(F.count(F.lit(1)).alias("n"))
    return gather_counts(per_index, keys, index_col, size)


def gather_counts(per_index: DataFrame, keys: Sequence[str], index_col: str, size: int) -> DataFrame:
    """One row per group with ``counts``, from one row with its count ``n`` per index."""
    gathered = per_index.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(F.col(index_col).alias("i"), "n"))).alias("_c")
    )
    # Each count is preceded by the zeros between it and the count before it.
    filled = (
        "flatten(transform(_c, (c, k) -> concat(array_repeat(0L, "
        "c.i - if(k = 0, 0, _c[k - 1].i + 1)), array(c.n))))"
    )
    rest = f"array_repeat(0L, {size - 1} - element_at(_c, -1).i)"
    return gathered.select(*keys, F.expr(f"concat({filled}, {rest})").alias("counts"))


def dense_active_counts(
    finished: DataFrame,
    keys: Sequence[str],
    grid_start: dt.date,
    n_intervals: int,
    interval_days: int,
    id_col: str = "id",
    date_col: str = "updated",
) -> DataFrame:
    """Groups with tickets in the intervals, each with the array of its dense counts."""
    tagged = dense_interval_rows(
        finished.where(not_null(keys)), grid_start, n_intervals, interval_days, date_col
    )
    return interval_count_arrays(tagged, keys, "interval_index", n_intervals, id_col)


def dense_grid_counts(
    finished: DataFrame,
    entity: str,
    dims: Sequence[str],
    grid_start: dt.date,
    n_intervals: int,
    interval_days: int,
    id_col: str = "id",
    date_col: str = "updated",
) -> DataFrame:
    """Key grid rows, each with the array of its ``n_intervals`` dense counts."""
    keys = [entity, *dims]
    counted = dense_active_counts(
        finished, keys, grid_start, n_intervals, interval_days, id_col, date_col
    )
    grid = key_grid(finished, entity, dims)
    zeros = F.array_repeat(F.lit(0).cast("long"), n_intervals)
    return grid.join(counted, keys, "left").select(
        *keys, F.coalesce(F.col("counts"), zeros).alias("counts")
    )


def dense_series(
    finished: DataFrame,
    settings: ScoreSettings,
    entity: str = "assignee_id",
    dims: Sequence[str] = ("status",),
    id_col: str = "id",
    date_col: str = "updated",
) -> DataFrame:
    """``keys, count_last_period, history`` for every key-grid row.

    ``history`` holds the N-1 older interval counts, oldest first, zeros
    included; ``count_last_period`` is the count of the newest interval.
    """
    n = settings.n_intervals
    start = settings.as_of - dt.timedelta(days=settings.period_days)
    counts = dense_grid_counts(finished, entity, dims, start, n, settings.interval_days, id_col, date_col)
    return series_slice(counts, [entity, *dims], 0, n)


def series_slice(counts: DataFrame, keys: Sequence[str], offset: int, n: int) -> DataFrame:
    """Cut the window ``[offset, offset + n)`` out of a counts array as a series."""
    window = F.slice(F.col("counts"), offset + 1, n)
    return counts.select(
        *keys,
        F.element_at(window, n).alias("count_last_period"),
        F.slice(window, 1, n - 1).alias("history"),
    )


# --------------------------------------------------------- sparse buckets


def sparse_bucket_rows(
    extract: DataFrame,
    settings: ScoreSettings,
    date_col: str = "updated",
) -> DataFrame:
    """Tag rows with their age bucket ``(as_of - day) div I`` for ages in ``[0, D)``."""
    first_day = settings.as_of - dt.timedelta(days=settings.period_days - 1)
    day = F.col(date_col)
    age = F.datediff(F.lit(settings.as_of), day)
    return extract.where(day.between(F.lit(first_day), F.lit(settings.as_of))).withColumn(
        "bucket", F.floor(age / F.lit(settings.interval_days)).cast("int")
    )


def sparse_counts(
    extract: DataFrame,
    settings: ScoreSettings,
    keys: Sequence[str] = ("assignee_id", "status", "channel"),
    id_col: str = "id",
    date_col: str = "updated",
) -> DataFrame:
    """Distinct ids per ``(keys, bucket)``; only buckets holding a row appear."""
    tagged = sparse_bucket_rows(extract.where(not_null(keys)), settings, date_col)
    return tagged.groupBy(*keys, "bucket").agg(F.count_distinct(id_col).alias("ticket_count"))


def sparse_series_from_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys, count_last_period, history`` for groups active in bucket 0.

    ``history`` lists the other non-empty buckets' counts by ascending bucket.
    """
    grouped = counts.groupBy(*keys).agg(
        F.max(F.when(F.col("bucket") == 0, F.col("ticket_count"))).alias("count_last_period"),
        F.sort_array(
            F.collect_list(
                F.when(F.col("bucket") > 0, F.struct(F.col("bucket"), F.col("ticket_count")))
            )
        ).alias("_h"),
    )
    return grouped.where(F.col("count_last_period").isNotNull()).select(
        *keys,
        "count_last_period",
        F.transform(F.col("_h"), lambda s: s["ticket_count"]).alias("history"),
    )


def sparse_series(
    extract: DataFrame,
    settings: ScoreSettings,
    keys: Sequence[str] = ("assignee_id", "status", "channel"),
    id_col: str = "id",
    date_col: str = "updated",
) -> DataFrame:
    """``keys, count_last_period, history`` for groups active in bucket 0."""
    n_buckets = -(-settings.period_days // settings.interval_days)
    tagged = sparse_bucket_rows(extract.where(not_null(keys)), settings, date_col)
    counted = interval_count_arrays(tagged, keys, "bucket", n_buckets, id_col)
    return counted.where(F.element_at("counts", 1) > 0).select(
        *keys,
        F.element_at("counts", 1).alias("count_last_period"),
        F.expr(f"filter(slice(counts, 2, {n_buckets - 1}), x -> x > 0)").alias("history"),
    )
