"""Streams over landed files: restarts, redeliveries and replays change nothing."""

from __future__ import annotations

import datetime as dt
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from deskload.config import ScoreSettings
from deskload.operators import versions
from deskload.operators.scoring import score_sparse, sparse_detail
from deskload.operators.series import sparse_series_from_counts
from deskload.streaming import alerts, counts, jobs, upsert
from deskload.streaming.feed import CHANGE_SCHEMA, read_stream

from helpers import rows_of

AS_OF = dt.date(2018, 4, 1)


@pytest.fixture()
def staged_feed(sf001, scratch):
    """The change feed cut into files in arrival order, plus one file of redeliveries."""
    table = pq.read_table(f"{sf001}/ticket_changes.parquet")
    table = table.sort_by("received_at")
    n, parts = table.num_rows, 6
    files = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = f"{scratch}/staged/ticket_changes-{i:03d}.parquet"
        files.append(path)
        import os

        os.makedirs(os.path.dirname(path), exist_ok=True)
        pq.write_table(chunk, path)
    redelivered = table.filter(pc.equal(pc.bit_wise_and(table["change_id"], 7), 0))
    extra = f"{scratch}/staged/ticket_changes-900.parquet"
    pq.write_table(redelivered, extra)
    return files + [extra]


def batch_input(spark, checkpoint, batch_id):
    """The rows a micro-batch read, from the file source's log in the checkpoint."""
    import json

    with open(f"{checkpoint}/sources/0/{batch_id}") as log:
        paths = [json.loads(line)["path"] for line in log.read().splitlines()[1:] if line.strip()]
    return spark.read.schema(CHANGE_SCHEMA).parquet(*paths)


def land(files, landing):
    import os

    os.makedirs(landing, exist_ok=True)
    for f in files:
        shutil.copy(f, landing)


def test_ticket_state_survives_a_restart(spark, sf001, scratch, staged_feed):
    landing, state, ck = f"{scratch}/landing", f"{scratch}/state", f"{scratch}/ck"
    land(staged_feed[:3], landing)
    upsert.start_ticket_state(read_stream(spark, landing, CHANGE_SCHEMA, 1), state, ck)
    land(staged_feed[3:], landing)
    upsert.start_ticket_state(read_stream(spark, landing, CHANGE_SCHEMA, 1), state, ck)
    changes = spark.read.parquet(f"{sf001}/ticket_changes.parquet")
    expected = versions.last_events(changes).where(F.col("op") != "delete").select(
        F.col("ticket_id").alias("id"), "created_at", F.col("changed_at").alias("updated_at"),
        "status", "assignee_id", "channel",
    )
    got = rows_of(upsert.read_ticket_state(spark, state))
    assert got == rows_of(expected)
    # Replaying a batch (as after a failure) leaves the state as it was.
    upsert.upsert_batch(batch_input(spark, ck, 0), 0, state)
    assert rows_of(upsert.read_ticket_state(spark, state)) == got


def test_interval_counts_survive_restart_and_replay(spark, sf001, scratch, staged_feed):
    landing, root, ck = f"{scratch}/landing", f"{scratch}/counts", f"{scratch}/ck"
    land(staged_feed[:2], landing)
    counts.start_counts(read_stream(spark, landing, CHANGE_SCHEMA, 1), root, ck, AS_OF, 7)
    land(staged_feed[2:], landing)
    counts.start_counts(read_stream(spark, landing, CHANGE_SCHEMA, 1), root, ck, AS_OF, 7)
    changes = spark.read.parquet(f"{sf001}/ticket_changes.parquet")
    expected = counts.bucketed(changes, AS_OF, 7, None).groupBy(*counts.KEYS, "bucket").agg(
        F.count_distinct("ticket_id").alias("ticket_count")
    )
    got = rows_of(counts.read_counts(spark, root))
    assert got == rows_of(expected)
    counts.count_batch(batch_input(spark, ck, 1), 1, root, AS_OF, 7)
    assert rows_of(counts.read_counts(spark, root)) == got


def test_streamed_channel_scores_equal_batch_scores(spark, sf001, scratch, staged_feed):
    settings = ScoreSettings(AS_OF, 63, 7)
    landing, root, ck = f"{scratch}/landing", f"{scratch}/counts", f"{scratch}/ck"
    land(staged_feed, landing)
    counts.start_counts(read_stream(spark, landing, CHANGE_SCHEMA, 2), root, ck, AS_OF, 7, 63)
    series = sparse_series_from_counts(counts.read_counts(spark, root), counts.KEYS)
    streamed = sparse_detail(series, list(counts.KEYS), settings)
    changes = spark.read.parquet(f"{sf001}/ticket_changes.parquet").where("op <> 'delete'")
    as_tickets = changes.select(
        F.col("ticket_id").alias("id"), F.to_date("changed_at").alias("updated"), "assignee_id", "status", "channel"
    ).where(F.col("status").isin("closed", "solved"))
    assert rows_of(streamed) == rows_of(score_sparse(as_tickets, settings))


def test_alerts_are_raised_once_per_group(spark, scratch, staged_feed):
    landing, root, alert_root, ck = (f"{scratch}/{p}" for p in ("landing", "counts", "alerts", "ck"))
    land(staged_feed, landing)
    counts.start_counts(
        read_stream(spark, landing, CHANGE_SCHEMA, 1), root, ck, AS_OF, 7, 63,
        after_batch=lambda batch, b: alerts.alert_batch(spark, b, root, alert_root, 9),
    )
    raised = alerts.read_alerts(spark, alert_root)
    assert raised.count() > 0
    assert raised.select(*counts.KEYS).distinct().count() == raised.count()
    assert raised.where("count_last_period <= band_hi").count() == 0
    assert all(AS_OF - dt.timedelta(days=6) <= r["detected_at"].date() <= AS_OF for r in raised.collect())


def test_alerts_name_the_crossing_ticket_whatever_the_batches(spark, sf001, scratch):
    table = pq.read_table(f"{sf001}/ticket_changes.parquet").sort_by("changed_at")
    cuts = [0, *(table.num_rows * i // 100 for i in (60, 93, 95, 97)), table.num_rows]
    (whole, parts), files = (f"{scratch}/{p}" for p in ("whole", "parts")), []
    land([], whole), land([], parts)
    pq.write_table(table, f"{whole}/ticket_changes.parquet")
    for i, (low, high) in enumerate(zip(cuts, cuts[1:], strict=False)):
        files.append(f"{scratch}/ticket_changes-{i}.parquet")
        pq.write_table(table.slice(low, high - low), files[-1])
        land(files[-1:], parts)
        many = jobs.stream_overload_alerts(spark, parts, f"{scratch}/state")
    one = jobs.stream_overload_alerts(spark, whole)
    assert rows_of(one) == rows_of(many)
    current = counts.bucketed(spark.read.parquet(f"{whole}/ticket_changes.parquet"), AS_OF, 7, 63).where("bucket = 0")
    by_group = {}
    for r in current.collect():
        by_group.setdefault((r.assignee_id, r.status, r.channel), []).append((r.changed_at, r.ticket_id))
    raised = one.collect()
    assert raised
    for r in raised:
        events = by_group[r.assignee_id, r.status, r.channel]
        before = {ticket for at, ticket in events if at < r.detected_at}
        by_then = {ticket for at, ticket in events if at <= r.detected_at}
        assert len(before) <= r.band_hi < r.count_last_period <= len(by_then)


def test_compacted_state_reads_the_same(spark, sf001, scratch, staged_feed):
    landing, state, ck = f"{scratch}/landing", f"{scratch}/state", f"{scratch}/ck"
    land(staged_feed, landing)
    upsert.start_ticket_state(read_stream(spark, landing, CHANGE_SCHEMA, 1), state, ck, compact_every=2)
    import os

    assert sorted(os.listdir(f"{state}/_bases")) == ["through=1", "through=3", "through=5"]
    changes = spark.read.parquet(f"{sf001}/ticket_changes.parquet")
    expected = versions.last_events(changes).where(F.col("op") != "delete").select(
        F.col("ticket_id").alias("id"), "created_at", F.col("changed_at").alias("updated_at"),
        "status", "assignee_id", "channel",
    )
    assert rows_of(upsert.read_ticket_state(spark, state)) == rows_of(expected)
    # Replaying a compacting batch rebuilds its base from the earlier one.
    upsert.upsert_batch(batch_input(spark, ck, 3), 3, state, compact_every=2)
    assert rows_of(upsert.read_ticket_state(spark, state)) == rows_of(expected)


def test_compacted_counts_read_the_same(spark, sf001, scratch, staged_feed):
    landing, root, ck = f"{scratch}/landing", f"{scratch}/counts", f"{scratch}/ck"
    land(staged_feed, landing)
    counts.start_counts(read_stream(spark, landing, CHANGE_SCHEMA, 1), root, ck, AS_OF, 7, compact_every=3)
    import os

    assert sorted(os.listdir(f"{root}/count_bases")) == ["through=2", "through=5"]
    changes = spark.read.parquet(f"{sf001}/ticket_changes.parquet")
    expected = counts.bucketed(changes, AS_OF, 7, None).groupBy(*counts.KEYS, "bucket").agg(
        F.count_distinct("ticket_id").alias("ticket_count")
    )
    assert rows_of(counts.read_counts(spark, root)) == rows_of(expected)
    counts.count_batch(batch_input(spark, ck, 5), 5, root, AS_OF, 7, compact_every=3)
    assert rows_of(counts.read_counts(spark, root)) == rows_of(expected)


def test_a_job_resumes_from_its_state_folder(spark, scratch, staged_feed):
    landing, state = f"{scratch}/landing", f"{scratch}/kept"
    land(staged_feed[:3], landing)
    jobs.stream_ticket_upsert(spark, landing, state, files_per_batch=1)
    land(staged_feed[3:], landing)
    resumed = jobs.stream_ticket_upsert(spark, landing, state, files_per_batch=1)
    assert rows_of(resumed) == rows_of(jobs.stream_ticket_upsert(spark, landing))
    assert batch_input(spark, f"{state}/checkpoint", 3).count() == pq.read_metadata(staged_feed[3]).num_rows


def test_quarantine_holds_the_bad_rows_as_they_came(spark, sf001, scratch):
    from deskload.plans import jobs as batch_jobs

    good = batch_jobs.snapshot_validate(spark, sf001, f"{scratch}/bad")
    bad = spark.read.parquet(f"{scratch}/bad")
    assert bad.columns == ["source_file", "_c0", "reason"] and bad.count() > 0
    assert good.count() + bad.count() == pq.read_metadata(f"{sf001}/ticket_snapshot.parquet").num_rows
