"""Whole scoring runs: publish, debug from a snapshot, settings back-fill, history.

These compose the extract, the scorers and the sinks.  Where one result feeds
two writes, it is checkpointed once into the session's shared checkpoint
folder, so the scoring is computed once and a lost executor does not trigger a
recomputation from the ticket table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskload.config import ScoreSettings
from deskload.operators import backtest, series as S
from deskload.operators.lifecycle import last_anchor_before
from deskload.operators.scoring import (
    dense_detail,
    dense_scored,
    score_dense,
    score_sparse,
    score_totals,
    sparse_scored,
)
from deskload.operators.settings import validate_settings
from deskload.session import work_dir
from deskload.sources import sinks
from deskload.sources.snapshots import snapshot_or_extract
from deskload.sources.tickets import CHANNEL_FIELDS, DEFAULT_FIELDS, finished_only, ticket_extract

PUBLISHED_COLUMNS = {
    "detail": "run_id long, assignee_id long, status string, channel string, count_last_period long, "
    "count_mean_calc_period double, count_sem_calc_period double, score_value long, developer string",
    "total": "run_id long, assignee_id long, score_value double, developer string",
}


def _score(tickets_extract: DataFrame, settings: ScoreSettings, by_channel: bool) -> DataFrame:
    if by_channel:
        return score_sparse(tickets_extract, settings)
    return score_dense(tickets_extract, settings)


def publish_scores(
    spark: SparkSession,
    tickets: DataFrame,
    settings: ScoreSettings,
    detail_target: str,
    total_target: str,
    developer: str,
    by_channel: bool = False,
    target_format: str = "parquet",
) -> DataFrame:
    """Extract, score, append the detail and the per-agent totals.

    Returns the rows appended to the detail table (types normalised, developer
    added).  The detail is checkpointed once and both appends read it.
    """
    work_dir(spark)
    fields = CHANNEL_FIELDS if by_channel else DEFAULT_FIELDS
    detail = _score(ticket_extract(tickets, fields), settings, by_channel).checkpoint()
    sinks.append_results(detail, detail_target, developer, format=target_format)
    sinks.append_results(score_totals(detail), total_target, developer, format=target_format)
    return sinks.publishable(detail, developer)


def snapshot_scoring_run(
    spark: SparkSession,
    tickets: DataFrame,
    snapshot_root: str,
    settings: ScoreSettings,
    by_channel: bool = False,
    refresh: bool = False,
) -> DataFrame:
    """Score from a reusable extract snapshot; writes no result table."""
    fields = CHANNEL_FIELDS if by_channel else DEFAULT_FIELDS
    extract = snapshot_or_extract(
        spark, snapshot_root, lambda f: ticket_extract(tickets, f), fields, refresh
    )
    return _score(extract, settings, by_channel)


# ------------------------------------------------------------ settings runs

BACKFILL_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("assignee_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("count_last_period", T.LongType()),
        T.StructField("count_mean_calc_period", T.DoubleType()),
        T.StructField("count_sem_calc_period", T.DoubleType()),
        T.StructField("score_value", T.IntegerType()),
    ]
)


def settings_backfill(spark: SparkSession, tickets: DataFrame, settings_table: DataFrame) -> DataFrame:
    """Detail rows of every valid requested run, tagged with its run_id.

    The settings table is a small control table (one row per requested run);
    its valid rows are read on the driver to build the plans.  Runs of one
    scorer with the same look-back and interval share one count pass when
    their intervals line up: channel runs with the same anchor, status runs
    whose anchors are a whole number of intervals apart (one interval grid,
    sliced per anchor).  Their scores are columns of one scored series, and
    each group row is expanded into one row per run.  Status runs leave
    ``channel`` NULL.
    """
    valid = settings_table.join(
        validate_settings(settings_table).where("valid").select("run_id"), "run_id", "left_semi"
    )
    groups: dict[tuple, list] = {}
    for row in valid.orderBy("run_id").collect():
        interval, period = int(row["interval_days"]), int(row["period_days"])
        # Runs group by anchor phase within the interval; channel runs only when whole
        # intervals fill the look-back (otherwise each anchor's oldest bucket is short).
        if row["by_channel"] and period % interval:
            anchor_key = row["as_of"]
        else:
            anchor_key = row["as_of"].toordinal() % interval
        key = (bool(row["by_channel"]), anchor_key, period, interval)
        groups.setdefault(key, []).append(row)
    status_extract = ticket_extract(tickets, DEFAULT_FIELDS)
    channel_extract = ticket_extract(tickets, CHANNEL_FIELDS)
    parts = []
    for (by_channel, _, period, interval), rows in groups.items():
        methods = {f"score_{r['run_id']}": (bool(r["use_median"]), r["alpha"]) for r in rows}
        for r in rows:
            ScoreSettings(r["as_of"], period, interval, bool(r["use_median"]), r["alpha"]).check(by_channel)
        n = period // interval
        anchors = sorted({r["as_of"] for r in rows})
        if by_channel:
            keys = ["assignee_id", "status", "channel"]
            if period % interval:
                settings = ScoreSettings(anchors[0], period, interval)
                series = S.sparse_series(channel_extract, settings).withColumn("as_of", F.lit(settings.as_of))
            else:
                series = sparse_anchor_series(channel_extract, anchors, period, interval, keys)
            scored = sparse_scored(series, n, methods)
        else:
            keys = ["assignee_id", "status"]
            scored = dense_scored(anchor_series(status_extract, anchors, period, interval), n, methods)
        per_run = []
        for r in rows:
            if by_channel:
                tag = "_median" if r["use_median"] else "_mean"
                centre, sem = F.col(f"centre{tag}"), F.col(f"sem{tag}")
            else:
                centre, sem = F.col("mean_rounded"), F.col("sem")
            per_run.append(
                F.when(
                    F.col("as_of") == F.lit(r["as_of"]),
                    F.struct(
                        F.lit(r["run_id"]).cast("long").alias("run_id"),
                        centre.alias("count_mean_calc_period"),
                        sem.alias("count_sem_calc_period"),
                        F.col(f"score_{r['run_id']}").alias("score_value"),
                    ),
                )
            )
        channel = F.col("channel") if by_channel else F.lit(None).cast("string")
        runs_of_row = F.filter(F.array(*per_run), lambda x: x.isNotNull())
        parts.append(
            scored.select(*keys, "count_last_period", F.explode(runs_of_row).alias("_r")).select(
                "_r.run_id",
                "assignee_id",
                "status",
                channel.alias("channel"),
                F.col("count_last_period").cast("long"),
                "_r.count_mean_calc_period",
                "_r.count_sem_calc_period",
                "_r.score_value",
            )
        )
    if not parts:
        return spark.createDataFrame([], BACKFILL_SCHEMA)
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def publish_settings_runs(
    spark: SparkSession,
    tickets: DataFrame,
    settings_table: DataFrame,
    results_dir: str,
    developer: str,
) -> DataFrame:
    """Publish every valid run so that reruns leave exactly one copy per run.

    Each call adds its rows to the tables ``detail`` and ``total`` in
    ``results_dir`` under a new publish stamp, and last records that stamp for
    every valid run, those without rows included.  Readers take each run's latest
    recorded stamp (:func:`published_runs`), so both tables change together, a
    stop before the record leaves the earlier results in force, and nothing is
    deleted.  Returns the detail table after the job.
    """
    work_dir(spark)
    detail = settings_backfill(spark, tickets, settings_table).checkpoint()
    totals = detail.groupBy("run_id", "assignee_id").agg(F.avg("score_value").alias("score_value"))
    publish = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%fZ}"
    for name, rows in (("detail", detail), ("total", totals)):
        sinks.publishable(rows, developer).write.parquet(f"{results_dir}/{name}/publish={publish}")
    valid = validate_settings(settings_table).where("valid").select(F.col("run_id").cast("long"))
    record = valid.distinct().withColumn("publish", F.lit(publish))
    record.coalesce(1).write.mode("append").parquet(f"{results_dir}/published")
    return published_runs(spark, results_dir)


def published_runs(spark: SparkSession, results_dir: str, name: str = "detail") -> DataFrame:
    """The latest published rows of every run, from the table ``detail`` or ``total``."""
    record = spark.read.schema("run_id long, publish string").parquet(f"{results_dir}/published")
    latest = record.groupBy("run_id").agg(F.max("publish").alias("publish"))
    rows = spark.read.schema(f"{PUBLISHED_COLUMNS[name]}, publish string").parquet(f"{results_dir}/{name}")
    return rows.join(latest, ["run_id", "publish"], "left_semi").drop("publish")


# ------------------------------------------------------------ score history


def anchor_series(
    finished: DataFrame,
    anchors: Sequence[dt.date],
    period_days: int,
    interval_days: int,
    entity: str = "assignee_id",
    dims: Sequence[str] = ("status",),
) -> DataFrame:
    """Dense series of several anchors, with an ``as_of`` column.

    When the anchors are a whole number of intervals apart their intervals
    line up, so the tickets are counted once on one shared grid of intervals
    and each anchor takes its own slice of it.  Otherwise each anchor is
    counted on its own grid.
    """
    keys = [entity, *dims]
    n = period_days // interval_days
    ordered = sorted(anchors)
    aligned = all((a - ordered[0]).days % interval_days == 0 for a in ordered)
    if not aligned:
        parts = [
            S.dense_series(finished, ScoreSettings(a, period_days, interval_days), entity, dims)
            .select(F.lit(a).alias("as_of"), "*")
            for a in ordered
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
    grid_start = ordered[0] - dt.timedelta(days=period_days)
    total = n + (ordered[-1] - ordered[0]).days // interval_days
    counts = S.dense_grid_counts(finished, entity, dims, grid_start, total, interval_days)
    return _anchor_slices(counts, keys, ordered, n, interval_days)


def _anchor_slices(
    counts: DataFrame, keys: Sequence[str], ordered: Sequence[dt.date], n: int, interval_days: int
) -> DataFrame:
    """Each anchor's series of ``n`` intervals, cut out of counts on their shared grid."""
    slots = F.array(
        *[
            F.struct(
                F.lit(a).alias("as_of"),
                F.lit((a - ordered[0]).days // interval_days + 1).alias("start"),
            )
            for a in ordered
        ]
    )
    exploded = counts.select(*keys, "counts", F.explode(slots).alias("_a"))
    window = F.slice(F.col("counts"), F.col("_a.start"), F.lit(n))
    return exploded.select(
        F.col("_a.as_of").alias("as_of"),
        *keys,
        F.element_at(window, n).alias("count_last_period"),
        F.slice(window, 1, n - 1).alias("history"),
    )


def sparse_anchor_series(
    extract: DataFrame,
    anchors: Sequence[dt.date],
    period_days: int,
    interval_days: int,
    keys: Sequence[str] = ("assignee_id", "status", "channel"),
) -> DataFrame:
    """Sparse series of several anchors, with an ``as_of`` column, from one count pass.

    Needs ``period_days`` to be a multiple of ``interval_days`` and the anchors
    a whole number of intervals apart: every anchor's age buckets are then
    whole buckets counted back from the latest anchor, shifted by the anchors'
    distance.  Each anchor takes its ``D / I`` buckets of that shared grid.
    """
    last = max(anchors)
    n_buckets = period_days // interval_days
    shift = {a: (last - a).days // interval_days for a in anchors}
    span = n_buckets + max(shift.values())
    first_day = last - dt.timedelta(days=span * interval_days - 1)
    day = F.col("updated")
    tagged = (
        extract.where(S.not_null(keys))
        .where(day.between(F.lit(first_day), F.lit(last)))
        .withColumn("bucket", F.floor(F.datediff(F.lit(last), day) / F.lit(interval_days)).cast("int"))
    )
    counts = S.interval_count_arrays(tagged, keys, "bucket", span)
    slots = F.array(
        *[F.struct(F.lit(a).alias("as_of"), F.lit(shift[a] + 1).alias("start")) for a in anchors]
    )
    exploded = counts.select(*keys, "counts", F.explode(slots).alias("_a"))
    window = F.slice(F.col("counts"), F.col("_a.start"), F.lit(n_buckets))
    series = exploded.select(
        *keys,
        F.col("_a.as_of").alias("as_of"),
        F.element_at(window, 1).alias("count_last_period"),
        F.filter(F.slice(window, 2, n_buckets - 1), lambda x: x > 0).alias("history"),
    )
    return series.where(F.col("count_last_period") > 0)


def weekly_score_history(
    finished: DataFrame,
    last_anchor: dt.date,
    count: int = 8,
    step_days: int = 7,
    period_days: int = 63,
    interval_days: int = 7,
    entity: str = "assignee_id",
) -> DataFrame:
    """Per-agent dense totals (mean centre, SEM band) at consecutive anchors."""
    ScoreSettings(last_anchor, period_days, interval_days).check()
    anchors = [last_anchor - dt.timedelta(days=step_days * j) for j in range(count)]
    series = anchor_series(finished, anchors, period_days, interval_days, entity)
    scored = dense_scored(series, period_days // interval_days, {"score_value": (False, None)})
    return scored.groupBy("as_of", entity).agg(F.avg("score_value").alias("score_value"))


def with_scores_by_then(handed: DataFrame, finished: DataFrame, settings: ScoreSettings) -> DataFrame:
    """Handovers with the latest weekly total of giver and receiver before that day.

    Totals exist for anchors a whole number of intervals from ``settings.as_of``. All
    anchors from the first handover to the last share one count pass.
    """
    step = settings.interval_days
    handed = handed.withColumn("as_of", last_anchor_before(F.to_date("handed_at"), settings.as_of, step))
    first, last = handed.agg(F.min("as_of"), F.max("as_of")).first()
    anchors = (last - first).days // step + 1 if first else 1
    totals = weekly_score_history(
        finished, last or settings.as_of, anchors, step, settings.period_days, step
    )

    def score_of(agent: str, name: str) -> DataFrame:
        return totals.select("as_of", F.col("assignee_id").alias(agent), F.col("score_value").alias(name))

    return (
        handed.join(score_of("from_agent", "from_score"), ["as_of", "from_agent"], "left")
        .join(score_of("to_agent", "to_score"), ["as_of", "to_agent"], "left")
        .select("id", "handed_at", "from_agent", "to_agent", "as_of", "from_score", "to_score")
    )


# ---------------------------------------------------------- scheduled weeks

WEEKLY_COLUMNS = {
    "detail": "as_of string, assignee_id long, status string, count_last_period long, "
    "count_mean_calc_period double, count_sem_calc_period double, score_value long, developer string",
    "total": "as_of string, assignee_id long, score_value double, developer string",
}


def scores_as_known(finished: DataFrame, anchors: Sequence[dt.date], settings: ScoreSettings) -> DataFrame:
    """Dense detail of several anchors, each from the tickets updated up to that day.

    Intervals end at their anchor, so later tickets can only add agents and statuses:
    a row stays where both had a finished ticket by then. All anchors share one count pass.
    """
    known = finished.where(F.col("updated") <= F.lit(max(anchors)))
    series = anchor_series(known, anchors, settings.period_days, settings.interval_days)
    agents = known.groupBy("assignee_id").agg(F.min("updated").alias("_agent_from"))
    # At most one row per finished status.
    statuses = F.broadcast(known.groupBy("status").agg(F.min("updated").alias("_status_from")))
    seen = series.join(agents, "assignee_id").join(statuses, "status").where(
        F.greatest("_agent_from", "_status_from") <= F.col("as_of")
    )
    return dense_detail(seen, ["as_of", "assignee_id", "status"], settings)


def publish_missing_anchors(
    spark: SparkSession,
    tickets: DataFrame,
    anchors: Sequence[dt.date],
    settings: ScoreSettings,
    detail_target: str,
    total_target: str,
    developer: str,
    target_format: str = "parquet",
) -> DataFrame:
    """Score the anchors that the result tables lack and append them, one by one.

    An anchor adds one file to each table (a row per agent and status, and one per
    agent), so its rows appear together or not at all. Totals are taken from the
    published detail; a run stopped between the two tables is completed by the next.
    Returns the detail table's rows of ``anchors``.
    """
    work_dir(spark)

    def published(kind: str, target: str) -> DataFrame:
        return sinks.read_results(spark, target, WEEKLY_COLUMNS[kind], target_format).where(
            F.col("as_of").isin([str(a) for a in anchors])
        )

    def missing(kind: str, target: str) -> list[dt.date]:
        found = {r["as_of"] for r in published(kind, target).select("as_of").distinct().collect()}
        return [a for a in anchors if str(a) not in found]

    def append(rows: DataFrame, target: str) -> None:
        sinks.append_results(rows.repartition(1), target, developer, format=target_format)

    unscored = missing("detail", detail_target)
    if unscored:
        scores = scores_as_known(ticket_extract(tickets), unscored, settings).checkpoint()
        for anchor in unscored:
            append(scores.where(F.col("as_of") == F.lit(anchor)), detail_target)
    for anchor in missing("total", total_target):
        rows = published("detail", detail_target).where(F.col("as_of") == str(anchor))
        append(rows.groupBy("as_of", "assignee_id").agg(F.avg("score_value").alias("score_value")), total_target)
    return published("detail", detail_target)


RESTATED_COLUMNS = (
    "as_of date, assignee_id long, status string, count_last_period long, "
    "count_mean_calc_period double, count_sem_calc_period double, score_value int"
)
RECORD_COLUMNS = "as_of date, kind string, publish string"


def restate_anchors(
    spark: SparkSession,
    events: DataFrame,
    anchors: Sequence[dt.date],
    settings: ScoreSettings,
    results_dir: str,
) -> DataFrame:
    """Publish each anchor's first scores once, and correct them by what has arrived since.

    ``events`` are ticket rows with ``received``, the day they arrived. First scores use
    what had arrived by the anchor day, so they are the same whenever they are made.
    Nothing is deleted: each publish adds its rows under a new stamp and then records it,
    and :func:`restated_scores` reads each anchor's first and latest recorded rows.
    """
    work_dir(spark)
    record = sinks.read_results(spark, f"{results_dir}/published", RECORD_COLUMNS)
    published = {r["as_of"] for r in record.where("kind = 'first'").select("as_of").distinct().collect()}

    def publish(kind: str, scores: DataFrame, of: Sequence[dt.date]) -> None:
        stamp = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%fZ}"
        scores.write.parquet(f"{results_dir}/{kind}/publish={stamp}")
        recorded = spark.createDataFrame([(a, kind, stamp) for a in of], RECORD_COLUMNS)
        recorded.coalesce(1).write.mode("append").parquet(f"{results_dir}/published")

    finished = finished_only(events)
    missing = [a for a in anchors if a not in published]
    if missing:
        first = [
            score_dense(
                finished.where((F.col("updated") <= F.lit(a)) & (F.col("received") <= F.lit(a))),
                replace(settings, as_of=a),
            ).select(F.lit(a).alias("as_of"), "*")
            for a in missing
        ]
        publish("first", reduce(DataFrame.union, first), missing)
    publish("latest", scores_as_known(finished, anchors, settings), anchors)
    return restated_scores(spark, results_dir).where(F.col("as_of").isin(list(anchors)))


def restated_scores(spark: SparkSession, results_dir: str) -> DataFrame:
    """Each anchor's latest scores, with the count and the score first published."""
    record = spark.read.schema(RECORD_COLUMNS).parquet(f"{results_dir}/published")

    def rows(kind: str, chosen) -> DataFrame:
        stamps = record.where(F.col("kind") == kind).groupBy("as_of").agg(chosen("publish").alias("publish"))
        found = spark.read.schema(f"{RESTATED_COLUMNS}, publish string").parquet(f"{results_dir}/{kind}")
        return found.join(F.broadcast(stamps), ["as_of", "publish"], "left_semi").drop("publish")

    keys = ["as_of", "assignee_id", "status"]
    first = rows("first", F.min).select(
        *keys, F.col("count_last_period").alias("first_count"), F.col("score_value").alias("first_score")
    )
    return rows("latest", F.max).join(first, keys, "left")


# ---------------------------------------------------------------- back-test


def method_backtest(
    channel_extract: DataFrame, anchors: Sequence[dt.date], period_days: int, interval_days: int
) -> DataFrame:
    """Both scorers' methods measured at past anchors: two count passes, no grid.

    ``anchors`` lie a whole number of intervals apart, and ``period_days`` holds whole
    intervals. Only groups with history count, so idle ones need not be filled in.
    """
    n, ordered = period_days // interval_days, sorted(anchors)
    total = n + (ordered[-1] - ordered[0]).days // interval_days
    keys = ["assignee_id", "status"]
    start = ordered[0] - dt.timedelta(days=period_days)
    counts = S.dense_active_counts(channel_extract, keys, start, total, interval_days)
    dense = _anchor_slices(counts, keys, ordered, n, interval_days)
    sparse = sparse_anchor_series(channel_extract, ordered, period_days, interval_days)
    return backtest.backtest_dense(dense, n).union(backtest.backtest_sparse(sparse, n))
