"""Streaming jobs over a folder of landed tables.

Each job streams the files of one table that have landed in ``tables_dir``
(``<name>*.parquet``), processes all of them and returns the resulting table.
State and progress are kept in ``state_dir``: a later call with the same folder
resumes there and reads only what has landed since.  Without it, a call starts
from an empty state in a new folder under the session's checkpoint folder.
``files_per_batch`` bounds how many files one micro-batch takes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from deskload.config import ScoreSettings
from deskload.operators.scoring import sparse_detail
from deskload.operators.series import sparse_series_from_counts
from deskload.session import run_dir
from deskload.streaming import alerts, counts, snapshots, stale, upsert
from deskload.streaming.feed import CHANGE_SCHEMA, SNAPSHOT_TEXT_SCHEMA, landed_files, read_stream

AS_OF = dt.date(2018, 4, 1)
SETTINGS = ScoreSettings(as_of=AS_OF, period_days=63, interval_days=7)
WEEK = 7


def _changes(spark, tables_dir, files_per_batch):
    return read_stream(spark, landed_files(tables_dir, "ticket_changes"), CHANGE_SCHEMA, files_per_batch)


def stream_ticket_upsert(
    spark: SparkSession,
    tables_dir: str,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ticket state built from the change stream."""
    root = state_dir or run_dir(spark, "stream-upsert")
    changes = _changes(spark, tables_dir, files_per_batch)
    upsert.start_ticket_state(changes, f"{root}/state", f"{root}/checkpoint")
    return upsert.read_ticket_state(spark, f"{root}/state")


def stream_finished_counts(
    spark: SparkSession,
    tables_dir: str,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Weekly distinct finished tickets per agent, status and channel, windows ending on the anchor."""
    root = state_dir or run_dir(spark, "stream-counts")
    changes = _changes(spark, tables_dir, files_per_batch)
    counts.start_counts(changes, f"{root}/tables", f"{root}/checkpoint", AS_OF, WEEK)
    return counts.with_window_dates(counts.read_counts(spark, f"{root}/tables"), AS_OF, WEEK)


def stream_score_by_channel(
    spark: SparkSession,
    tables_dir: str,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sparse channel scores over the streamed change events."""
    root = state_dir or run_dir(spark, "stream-score")
    s = SETTINGS
    counts.start_counts(
        _changes(spark, tables_dir, files_per_batch),
        f"{root}/tables",
        f"{root}/checkpoint",
        s.as_of,
        s.interval_days,
        s.period_days,
    )
    series = sparse_series_from_counts(counts.read_counts(spark, f"{root}/tables"), counts.KEYS)
    return sparse_detail(series, list(counts.KEYS), s)


def stream_overload_alerts(
    spark: SparkSession,
    tables_dir: str,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Groups whose current count rose above their band, one row each, for the ticket that crossed it."""
    root = state_dir or run_dir(spark, "stream-alerts")
    s = SETTINGS
    tables, alert_root = f"{root}/tables", f"{root}/alerts"
    counts.start_counts(
        _changes(spark, tables_dir, files_per_batch),
        tables,
        f"{root}/checkpoint",
        s.as_of,
        s.interval_days,
        s.period_days,
        after_batch=lambda batch, batch_id: alerts.alert_batch(
            batch.sparkSession, batch_id, tables, alert_root, s.n_intervals
        ),
    )
    return alerts.read_alerts(spark, alert_root)


def stream_stale_tickets(
    spark: SparkSession,
    tables_dir: str,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
    days: int = WEEK,
) -> DataFrame:
    """Unfinished tickets without a change for ``days``, one row per alert."""
    root = state_dir or run_dir(spark, "stream-stale")
    stale.start_alerts(_changes(spark, tables_dir, files_per_batch), f"{root}/tables", f"{root}/checkpoint", days)
    return stale.read_alerts(spark, f"{root}/tables", days)


def stream_snapshot_validate(
    spark: SparkSession,
    tables_dir: str,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Typed rows of the streamed snapshot files; bad rows go to the table ``quarantine``."""
    root = state_dir or run_dir(spark, "stream-snapshots")
    landed = landed_files(tables_dir, "ticket_snapshot")
    raw = read_stream(spark, landed, SNAPSHOT_TEXT_SCHEMA, files_per_batch)
    snapshots.start_snapshot_validation(raw, root, f"{root}/checkpoint")
    return snapshots.read_good_rows(spark, root)
