"""Ready-to-run jobs over a folder of tables.

Every job takes a Spark session and ``tables_dir``, a folder that holds one
Parquet table per name (``tickets.parquet``, ``ticket_changes.parquet``,
``ticket_snapshot.parquet``, ``score_settings.parquet``), and returns a lazy
DataFrame.  Defaults follow the standard run: anchor day 2018-04-01, a 63-day
look-back cut into 7-day intervals, mean centre and standard-error band.
Jobs that write (publish, snapshots, streams) keep their tables under the
session's shared checkpoint folder unless given explicit targets.

Any job reads its tickets from another path, format or catalog table when
``tables_dir`` is a :class:`TablesDir` that names one.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskload.config import ScoreSettings
from deskload.operators import approx, backlog, history, lifecycle, missed, open_load, series as S, versions
from deskload.operators.scoring import (
    METHODS,
    compare_methods_dense,
    compare_methods_sparse,
    dense_detail,
    dense_scored,
    in_key_order,
    score_dense,
    score_sparse,
    score_totals,
    sparse_scored,
)
from deskload.operators.settings import validate_settings
from deskload.operators.stats import dense_band, sparse_band, with_dense_stats, with_sparse_stats
from deskload.plans import reports, runs
from deskload.session import lasting_dir, run_dir
from deskload.sources import sinks, snapshots
from deskload.sources.tickets import (
    CHANNEL_FIELDS,
    DEFAULT_FIELDS,
    read_tickets,
    ticket_extract as _ticket_extract,
    ticket_extract_ordered as _ticket_extract_ordered,
)

AS_OF = dt.date(2018, 4, 1)
DEFAULTS = ScoreSettings(as_of=AS_OF, period_days=63, interval_days=7)
DEVELOPER = "deskload"
STUDENT_ALPHA = 0.05
FIRST_WEEKLY_ANCHOR = dt.date(2018, 2, 11)


# ------------------------------------------------------------------ inputs


class TablesDir(str):
    """A folder of tables whose ticket table lies elsewhere.

    ``source`` is a path in any format that Spark reads, or a catalog table where
    ``source_format`` is ``table``.
    """

    source: str
    source_format: str

    def __new__(cls, tables_dir: str, source: str, source_format: str = "parquet"):
        made = super().__new__(cls, tables_dir)
        made.source, made.source_format = source, source_format
        return made


def tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    if not isinstance(tables_dir, TablesDir):
        return read_tickets(spark, f"{tables_dir}/tickets.parquet")
    if tables_dir.source_format == "table":
        return read_tickets(spark, table=tables_dir.source)
    return read_tickets(spark, tables_dir.source, format=tables_dir.source_format)


def ticket_changes_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/ticket_changes.parquet")


def _status_extract(spark, tables_dir, entity="assignee_id"):
    fields = DEFAULT_FIELDS if entity == "assignee_id" else (entity, "status")
    return _ticket_extract(tickets(spark, tables_dir), fields)


def _channel_extract(spark, tables_dir):
    return _ticket_extract(tickets(spark, tables_dir), CHANNEL_FIELDS)


# ----------------------------------------------------------------- extracts


def ticket_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished tickets with id, days and agent and status: the status scorer's input."""
    return _status_extract(spark, tables_dir)


def ticket_extract_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished tickets with id, days, agent, status and channel: the channel scorer's input."""
    return _channel_extract(spark, tables_dir)


def ticket_extract_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The channel extract in order of the full update timestamp."""
    return _ticket_extract_ordered(tickets(spark, tables_dir), CHANNEL_FIELDS)


# ------------------------------------------------------------ dense scorer


def key_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every agent with a finished ticket paired with every finished status."""
    return S.key_grid(_status_extract(spark, tables_dir))


def _dense_counts(spark, tables_dir, settings=DEFAULTS):
    start = settings.as_of - dt.timedelta(days=settings.period_days)
    counts = S.dense_grid_counts(
        _status_extract(spark, tables_dir),
        "assignee_id",
        ("status",),
        start,
        settings.n_intervals,
        settings.interval_days,
    )
    return counts, start


def dense_counts(
    spark: SparkSession, tables_dir: str, settings: ScoreSettings = DEFAULTS
) -> DataFrame:
    """Distinct finished tickets per agent, status and shared-edge interval, zeros included."""
    counts, start = _dense_counts(spark, tables_dir, settings)
    return reports.interval_rows(
        counts, ["assignee_id", "status"], start, settings.n_intervals, settings.interval_days
    )


def count_series_dense(
    spark: SparkSession, tables_dir: str, settings: ScoreSettings = DEFAULTS
) -> DataFrame:
    """Current count and the zero-filled history of every agent and status."""
    return S.dense_series(_status_extract(spark, tables_dir), settings)


def history_stats_dense(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, median and the two-decimal spread statistics of each dense history."""
    df = with_dense_stats(count_series_dense(spark, tables_dir), DEFAULTS.n_intervals)
    return df.select("assignee_id", "status", "mean", "median", "mean_rounded", "variance", "std", "sem")


def bands_dense(
    spark: SparkSession,
    tables_dir: str,
    robust: bool = False,
    alpha: float | None = None,
    settings: ScoreSettings = DEFAULTS,
) -> DataFrame:
    """Integer band edges of each dense history."""
    n = settings.n_intervals
    settings.with_method(robust, alpha).check()
    df = with_dense_stats(count_series_dense(spark, tables_dir, settings), n)
    lo, hi = dense_band(n, robust, alpha)
    return df.select("assignee_id", "status", F.expr(lo).alias("lo"), F.expr(hi).alias("hi"))


def score_by_status(
    spark: SparkSession,
    tables_dir: str,
    settings: ScoreSettings = DEFAULTS,
    ordered: bool = False,
) -> DataFrame:
    """Dense scorer, mean centre and standard-error band; in key order if asked for."""
    detail = score_dense(_status_extract(spark, tables_dir), settings)
    return in_key_order(detail, ["assignee_id", "status"]) if ordered else detail


def score_by_status_robust(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense scorer, median centre and standard-error band."""
    return score_by_status(spark, tables_dir, DEFAULTS.with_method(True, None))


def score_by_status_student(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense scorer, mean centre and Student-t band at 0.05."""
    return score_by_status(spark, tables_dir, DEFAULTS.with_method(False, STUDENT_ALPHA))


def score_by_status_robust_student(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense scorer, median centre and Student-t band at 0.05."""
    return score_by_status(spark, tables_dir, DEFAULTS.with_method(True, STUDENT_ALPHA))


def score_by_status_total(
    spark: SparkSession,
    tables_dir: str,
    settings: ScoreSettings = DEFAULTS,
    ordered: bool = False,
) -> DataFrame:
    """Per-agent average of the dense scores over all statuses."""
    totals = score_totals(score_by_status(spark, tables_dir, settings))
    return in_key_order(totals, ["assignee_id"]) if ordered else totals


def compare_methods_by_status(
    spark: SparkSession, tables_dir: str, settings: ScoreSettings = DEFAULTS
) -> DataFrame:
    """Per-agent dense totals of three methods side by side, from one count pass."""
    return compare_methods_dense(_status_extract(spark, tables_dir), settings)


def score_projects_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense status scorer with the merchant project as the scored entity."""
    return score_dense(_status_extract(spark, tables_dir, "id_project"), DEFAULTS, entity="id_project")


def score_by_status_channel_dense(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense scorer keyed by agent, status and channel, idle groups included."""
    return score_dense(_channel_extract(spark, tables_dir), DEFAULTS, dims=("status", "channel"))


# ----------------------------------------------------------- sparse scorer

_CHANNEL_KEYS = ["assignee_id", "status", "channel"]


def sparse_counts(
    spark: SparkSession, tables_dir: str, settings: ScoreSettings = DEFAULTS
) -> DataFrame:
    """Distinct finished tickets per agent, status, channel and age bucket."""
    return S.sparse_counts(_channel_extract(spark, tables_dir), settings)


def count_series_sparse(
    spark: SparkSession, tables_dir: str, settings: ScoreSettings = DEFAULTS
) -> DataFrame:
    """Current count and non-empty history counts of each active group."""
    return S.sparse_series(_channel_extract(spark, tables_dir), settings)


def history_stats_sparse(spark: SparkSession, tables_dir: str, robust: bool = False) -> DataFrame:
    """Size, centre, std and sem of each sparse history, unrounded."""
    df = with_sparse_stats(count_series_sparse(spark, tables_dir), DEFAULTS.n_intervals, robust)
    return df.select(*_CHANNEL_KEYS, "history_size", "centre", "std", "sem")


def bands_sparse(spark: SparkSession, tables_dir: str, robust: bool = False, alpha: float | None = None) -> DataFrame:
    """Unrounded band edges of each sparse history."""
    DEFAULTS.with_method(robust, alpha).check(by_channel=True)
    df = with_sparse_stats(count_series_sparse(spark, tables_dir), DEFAULTS.n_intervals, robust)
    lo, hi = sparse_band(DEFAULTS.n_intervals, alpha)
    return df.select(*_CHANNEL_KEYS, F.expr(lo).alias("lo"), F.expr(hi).alias("hi"))


def score_by_channel(
    spark: SparkSession,
    tables_dir: str,
    settings: ScoreSettings = DEFAULTS,
    ordered: bool = False,
) -> DataFrame:
    """Sparse scorer, mean centre and standard-error band; in key order if asked for."""
    detail = score_sparse(_channel_extract(spark, tables_dir), settings)
    return in_key_order(detail, _CHANNEL_KEYS) if ordered else detail


def score_by_channel_robust(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse scorer, median centre and standard-error band."""
    return score_by_channel(spark, tables_dir, DEFAULTS.with_method(True, None))


def score_by_channel_student(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse scorer, mean centre and Student-t band at 0.05."""
    return score_by_channel(spark, tables_dir, DEFAULTS.with_method(False, STUDENT_ALPHA))


def score_by_channel_robust_student(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse scorer, median centre and Student-t band at 0.05."""
    return score_by_channel(spark, tables_dir, DEFAULTS.with_method(True, STUDENT_ALPHA))


def score_by_channel_total(
    spark: SparkSession,
    tables_dir: str,
    settings: ScoreSettings = DEFAULTS,
    ordered: bool = False,
) -> DataFrame:
    """Per-agent average of the sparse scores over the agent's active groups."""
    totals = score_totals(score_by_channel(spark, tables_dir, settings))
    return in_key_order(totals, ["assignee_id"]) if ordered else totals


def compare_methods_by_channel(
    spark: SparkSession, tables_dir: str, settings: ScoreSettings = DEFAULTS
) -> DataFrame:
    """Per-agent sparse totals of three methods side by side, from one count pass."""
    return compare_methods_sparse(_channel_extract(spark, tables_dir), settings)


def compare_scorers_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse and dense scores of each active agent, status and channel side by side."""
    extract = _channel_extract(spark, tables_dir)
    sparse = score_sparse(extract, DEFAULTS)
    # A group active for the sparse scorer has tickets in the dense intervals: no grid is needed.
    n, start = DEFAULTS.n_intervals, AS_OF - dt.timedelta(days=DEFAULTS.period_days)
    counts = S.dense_active_counts(extract, _CHANNEL_KEYS, start, n, DEFAULTS.interval_days)
    dense = dense_detail(S.series_slice(counts, _CHANNEL_KEYS, 0, n), _CHANNEL_KEYS, DEFAULTS).select(
        *_CHANNEL_KEYS, F.col("score_value").alias("dense_score")
    )
    return sparse.join(dense, _CHANNEL_KEYS, "inner").select(
        *_CHANNEL_KEYS,
        "count_last_period",
        F.col("score_value").alias("sparse_score"),
        "dense_score",
        (F.col("score_value") == F.col("dense_score")).alias("agree"),
    )


# ----------------------------------------------------------------- reports


def score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows scored 0, 1 and 2 by each scorer and each of the four methods."""
    n = DEFAULTS.n_intervals
    dense = dense_scored(S.dense_series(_status_extract(spark, tables_dir), DEFAULTS), n, METHODS)
    sparse = sparse_scored(S.sparse_series(_channel_extract(spark, tables_dir), DEFAULTS), n, METHODS)
    return reports.score_distribution_rows(spark, {"dense": dense, "sparse": sparse}, list(METHODS))


def method_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agents whose dense totals differ between the three compared methods."""
    return reports.method_disagreement(compare_methods_by_status(spark, tables_dir))


def over_loaded_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agent and status pairs rated over-loaded by the default dense scorer."""
    return reports.over_loaded(score_by_status(spark, tables_dir))


def idle_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agents with past finished work but nothing finished in the latest interval."""
    series = count_series_dense(spark, tables_dir)
    scored = dense_scored(series, DEFAULTS.n_intervals, {"score_value": (False, None)})
    return reports.idle_agents(scored)


def agent_drilldown(
    spark: SparkSession,
    tables_dir: str,
    agent: int | None = None,
    status: str = "closed",
) -> DataFrame:
    """Interval-by-interval counts of one agent and status.

    Without ``agent``, the agent with the most finished ticket rows is shown
    (ties to the smaller id).
    """
    counts, start = _dense_counts(spark, tables_dir)
    rows = reports.interval_rows(
        counts, ["assignee_id", "status"], start, DEFAULTS.n_intervals, DEFAULTS.interval_days
    ).where(F.col("status") == status)
    if agent is not None:
        return rows.where(F.col("assignee_id") == agent)
    busiest = (
        _status_extract(spark, tables_dir)
        .where(F.col("assignee_id").isNotNull())
        .groupBy("assignee_id")
        .count()
        .orderBy(F.desc("count"), F.asc("assignee_id"))
        .limit(1)
        .select("assignee_id")
    )
    return rows.join(F.broadcast(busiest), "assignee_id", "left_semi")


def approx_sparse_counts(
    spark: SparkSession, tables_dir: str, settings: ScoreSettings = DEFAULTS
) -> DataFrame:
    """Sketch-based estimate of the sparse interval counts."""
    return approx.approx_sparse_counts(_channel_extract(spark, tables_dir), settings)


def approx_agent_volume(
    spark: SparkSession, tables_dir: str, settings: ScoreSettings = DEFAULTS
) -> DataFrame:
    """Sketch-based distinct finished tickets per agent over the look-back window."""
    return approx.approx_entity_volume(
        _status_extract(spark, tables_dir), settings.as_of, settings.period_days
    )


def weekly_score_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-agent dense totals at eight weekly anchors ending 2018-04-01."""
    return runs.weekly_score_history(_status_extract(spark, tables_dir), AS_OF, count=8, step_days=7)


def status_score_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per status: how many agents the default dense scorer rates 0, 1 and 2."""
    return reports.status_score_summary(score_by_status(spark, tables_dir))


def open_backlog_by_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets still open per agent at the anchor day, from each ticket's latest version."""
    return backlog.open_backlog(tickets(spark, tables_dir), AS_OF)


def weekly_score_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week-over-week change of each agent's dense total over the eight weekly anchors."""
    return reports.score_changes(weekly_score_history(spark, tables_dir))


def missed_finished_work(
    spark: SparkSession, tables_dir: str, settings: ScoreSettings = DEFAULTS
) -> DataFrame:
    """Finished tickets per agent that the scorers leave out, and why."""
    return missed.missed_finished_work(tickets(spark, tables_dir), settings.as_of, settings.period_days)


def _weekly_anchors(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=d) for d in range(0, (last - first).days + 1, 7)]


def method_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each method's centre and band foresaw the counts of eight past weeks."""
    anchors = _weekly_anchors(FIRST_WEEKLY_ANCHOR, AS_OF)
    extract = _channel_extract(spark, tables_dir)
    return runs.method_backtest(extract, anchors, DEFAULTS.period_days, DEFAULTS.interval_days)


# ------------------------------------------------------- versions and feed


def ticket_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of every ticket."""
    return versions.latest_versions(tickets(spark, tables_dir))


def ticket_changes_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change feed without redelivered copies."""
    return versions.dedup_changes(ticket_changes_table(spark, tables_dir))


def ticket_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest ticket versions with the change feed merged in."""
    state = versions.latest_versions(tickets(spark, tables_dir).select(*versions.STATE_COLUMNS))
    return versions.merge_changes(state, ticket_changes_table(spark, tables_dir))


def score_after_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default dense scores on the ticket state after the change feed is merged."""
    return score_dense(_ticket_extract(ticket_upsert(spark, tables_dir)), DEFAULTS)


def ticket_state_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticket's periods of unchanged status, agent and channel."""
    return history.state_periods(tickets(spark, tables_dir), ticket_changes_table(spark, tables_dir))


def score_open_work(
    spark: SparkSession, tables_dir: str, settings: ScoreSettings = DEFAULTS
) -> DataFrame:
    """Rate each agent's open tickets in hand against their own past weeks."""
    changes = ticket_changes_table(spark, tables_dir)
    return history.score_open_work(tickets(spark, tables_dir), changes, settings)


def peak_open_work(
    spark: SparkSession, tables_dir: str, settings: ScoreSettings = DEFAULTS
) -> DataFrame:
    """Most tickets each agent had in hand at one time in each week, and since when."""
    return open_load.peak_open_work(ticket_state_history(spark, tables_dir), settings)


def load_at_handover(
    spark: SparkSession, tables_dir: str, settings: ScoreSettings = DEFAULTS
) -> DataFrame:
    """Tickets handed to another agent, with both agents' latest weekly scores by then."""
    handed = lifecycle.handovers(ticket_state_history(spark, tables_dir))
    return runs.with_scores_by_then(handed, _status_extract(spark, tables_dir), settings)


def time_to_finish(
    spark: SparkSession, tables_dir: str, settings: ScoreSettings = DEFAULTS
) -> DataFrame:
    """Share of tickets still unfinished after so many days, per channel."""
    created = lifecycle.first_created(tickets(spark, tables_dir), ticket_changes_table(spark, tables_dir))
    return lifecycle.time_to_finish(ticket_state_history(spark, tables_dir), created, settings.as_of)


def reopened_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished tickets that were opened again, with who finished them before and after."""
    return lifecycle.reopened_tickets(ticket_state_history(spark, tables_dir))


def balance_open_work(
    spark: SparkSession, tables_dir: str, settings: ScoreSettings = DEFAULTS
) -> DataFrame:
    """Open tickets to move from over-loaded to under-loaded agents."""
    n = settings.n_intervals
    lo, hi = dense_band(n, settings.robust, settings.alpha)
    bands = with_dense_stats(count_series_dense(spark, tables_dir, settings), n).select(
        "assignee_id", "count_last_period", F.expr(lo).alias("lo"), F.expr(hi).alias("hi")
    )
    return open_load.balance_open_work(ticket_state_history(spark, tables_dir), bands, settings.as_of)


# ---------------------------------------------------------------- settings


def score_settings_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/score_settings.parquet")


def settings_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity and first failed rule of each requested scoring run."""
    return validate_settings(score_settings_table(spark, tables_dir))


def score_settings_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail rows of every valid requested run, tagged by run_id."""
    return runs.settings_backfill(
        spark, tickets(spark, tables_dir), score_settings_table(spark, tables_dir)
    )


def _stable_dir(spark: SparkSession, name: str, tables_dir: str) -> str:
    """A folder that stays the same for one input folder, in later sessions too."""
    named = tables_dir
    if isinstance(tables_dir, TablesDir):
        named = f"{tables_dir}\n{tables_dir.source_format}\n{tables_dir.source}"
    key = hashlib.sha1(named.encode()).hexdigest()[:16]
    return f"{lasting_dir(spark)}/deskload/{name}-{key}"


def publish_settings_runs(
    spark: SparkSession, tables_dir: str, results_dir: str | None = None, developer: str = DEVELOPER
) -> DataFrame:
    """Publish every valid settings run, one copy per run however often rerun."""
    return runs.publish_settings_runs(
        spark,
        tickets(spark, tables_dir),
        score_settings_table(spark, tables_dir),
        results_dir or _stable_dir(spark, "published-runs", tables_dir),
        developer,
    )


# ------------------------------------------------------------- publishing


def append_results(
    spark: SparkSession,
    tables_dir: str,
    results_dir: str | None = None,
    settings: ScoreSettings = DEFAULTS,
    developer: str = DEVELOPER,
    detail_target: str | None = None,
    target_format: str = "parquet",
) -> DataFrame:
    """Append the status scores to their result table; return what was added.

    ``detail_target`` names the table itself: a path, or a catalog table where
    ``target_format`` is ``table``.
    """
    root = results_dir or _stable_dir(spark, "results", tables_dir)
    scores = score_by_status(spark, tables_dir, settings)
    target = detail_target or f"{root}/score_result_status"
    sinks.append_results(scores, target, developer, format=target_format)
    return sinks.publishable(scores, developer)


def _publish(spark, tables_dir, results_dir, settings, developer, targets, detail, by_channel):
    """Both scorers' runs add their totals to one table; each has its own detail table."""
    root = results_dir or _stable_dir(spark, "results", tables_dir)
    detail_target, total_target, target_format = targets
    if target_format == "table" and not (detail_target and total_target):
        raise ValueError("name both catalog tables: detail_target and total_target")
    return runs.publish_scores(
        spark,
        tickets(spark, tables_dir),
        settings,
        detail_target or f"{root}/{detail}",
        total_target or f"{root}/score_result_total",
        developer,
        by_channel=by_channel,
        target_format=target_format,
    )


def publish_status_scores(
    spark: SparkSession,
    tables_dir: str,
    results_dir: str | None = None,
    settings: ScoreSettings = DEFAULTS,
    developer: str = DEVELOPER,
    detail_target: str | None = None,
    total_target: str | None = None,
    target_format: str = "parquet",
) -> DataFrame:
    """Default run: score by status, append detail and totals.

    Targets that are not named are tables in ``results_dir``.
    """
    targets = (detail_target, total_target, target_format)
    detail = "score_result_status"
    return _publish(spark, tables_dir, results_dir, settings, developer, targets, detail, False)


def publish_channel_scores(
    spark: SparkSession,
    tables_dir: str,
    results_dir: str | None = None,
    settings: ScoreSettings = DEFAULTS,
    developer: str = DEVELOPER,
    detail_target: str | None = None,
    total_target: str | None = None,
    target_format: str = "parquet",
) -> DataFrame:
    """Channel run: score by status and channel, append detail and totals.

    Targets that are not named are tables in ``results_dir``.
    """
    targets = (detail_target, total_target, target_format)
    detail = "score_result_status_channel"
    return _publish(spark, tables_dir, results_dir, settings, developer, targets, detail, True)


def publish_missing_weeks(
    spark: SparkSession,
    tables_dir: str,
    source: str | None = None,
    source_format: str = "parquet",
    detail_target: str | None = None,
    total_target: str | None = None,
    target_format: str = "parquet",
    first_anchor: dt.date = FIRST_WEEKLY_ANCHOR,
    last_anchor: dt.date = AS_OF,
    settings: ScoreSettings = DEFAULTS,
    developer: str = DEVELOPER,
) -> DataFrame:
    """Scheduled run: score the weekly anchors that the result tables lack, and append them.

    ``source`` defaults to the ticket table of ``tables_dir``. Source and targets are
    paths, or catalog tables where their format is ``table``. Targets that are not named
    are new tables of this run. Each anchor is scored from the tickets updated up to it.
    """
    if source:
        tables_dir = TablesDir(tables_dir, source, source_format)
    fresh = None if detail_target and total_target else run_dir(spark, "weekly")
    return runs.publish_missing_anchors(
        spark,
        tickets(spark, tables_dir),
        _weekly_anchors(first_anchor, last_anchor),
        settings,
        detail_target or f"{fresh}/score_result_status",
        total_target or f"{fresh}/score_result_total",
        developer,
        target_format,
    )


def restate_weekly_scores(
    spark: SparkSession,
    tables_dir: str,
    results_dir: str | None = None,
    first_anchor: dt.date = FIRST_WEEKLY_ANCHOR,
    last_anchor: dt.date = AS_OF,
    settings: ScoreSettings = DEFAULTS,
) -> DataFrame:
    """Weekly scores corrected by late change events, next to what was first published."""
    changes = ticket_changes_table(spark, tables_dir).where("op <> 'delete'")
    events = changes.select(
        F.col("ticket_id").alias("id"),
        F.to_date("changed_at").alias("updated"),
        F.to_date("received_at").alias("received"),
        "assignee_id",
        "status",
    )
    root = results_dir or _stable_dir(spark, "restated-weeks", tables_dir)
    return runs.restate_anchors(spark, events, _weekly_anchors(first_anchor, last_anchor), settings, root)


# -------------------------------------------------------------- snapshots


def snapshot_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the channel extract as a CSV snapshot and read it back typed."""
    path = f"{run_dir(spark, 'snapshot')}/extract"
    snapshots.write_snapshot(_channel_extract(spark, tables_dir), path)
    return snapshots.read_snapshot(spark, path, snapshots.extract_schema(CHANNEL_FIELDS))


def snapshot_or_extract(
    spark: SparkSession,
    tables_dir: str,
    snapshot_dir: str | None = None,
    fields: Sequence[str] = DEFAULT_FIELDS,
    refresh: bool = False,
) -> DataFrame:
    """The extract with the chosen fields, through a reusable snapshot.

    ``snapshot_dir`` holds one snapshot per set of fields and defaults to a folder
    kept per input. ``refresh`` extracts anew and saves the result as the latest one.
    """
    root = snapshot_dir or _stable_dir(spark, "snapshots", tables_dir)
    return snapshots.snapshot_or_extract(
        spark, root, lambda f: _ticket_extract(tickets(spark, tables_dir), f), fields, refresh
    )


def snapshot_scoring_run(
    spark: SparkSession,
    tables_dir: str,
    snapshot_dir: str | None = None,
    by_channel: bool = False,
    settings: ScoreSettings = DEFAULTS,
    refresh: bool = False,
) -> DataFrame:
    """Debug run: scores from the reusable extract snapshot, nothing published."""
    root = snapshot_dir or _stable_dir(spark, "snapshots", tables_dir)
    return runs.snapshot_scoring_run(
        spark, tickets(spark, tables_dir), root, settings, by_channel, refresh
    )


def snapshot_validate(
    spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Typed rows of the exported snapshot text; bad rows go to a quarantine table.

    ``quarantine_dir`` must not exist yet.  It gets the bad rows' ``source_file``
    and ``_c0`` as they came, and the ``reason``.
    """
    parsed = snapshots.parse_snapshot_rows(spark.read.parquet(f"{tables_dir}/ticket_snapshot.parquet"))
    target = quarantine_dir or run_dir(spark, "quarantine")
    snapshots.quarantined_rows(parsed).write.parquet(target)
    return snapshots.good_rows(parsed)
