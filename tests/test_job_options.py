"""Options of jobs: another ticket source, named targets, key order, snapshots, settings."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import replace

import pytest

from deskload.__main__ import main
from deskload.plans import jobs

from helpers import rows_of

EARLIER = replace(jobs.DEFAULTS, as_of=dt.date(2018, 3, 18), period_days=28)


@pytest.fixture()
def few_tickets(spark, sf001):
    return jobs.tickets(spark, sf001).where("assignee_id % 3 = 0")


@pytest.fixture()
def catalog(spark):
    """Names of catalog tables for one test, dropped afterwards."""
    made = [f"t_{uuid.uuid4().hex}" for _ in range(3)]
    yield made
    for name in made:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_any_job_reads_another_source(spark, sf001, scratch, few_tickets, catalog):
    few_tickets.write.orc(f"{scratch}/orc")
    few_tickets.write.saveAsTable(catalog[0])
    few_tickets.write.parquet(f"{scratch}/tables/tickets.parquet")
    expected = rows_of(jobs.score_by_status(spark, f"{scratch}/tables"))
    assert expected != rows_of(jobs.score_by_status(spark, sf001))
    for source in ((f"{scratch}/orc", "orc"), (catalog[0], "table")):
        assert rows_of(jobs.score_by_status(spark, jobs.TablesDir(sf001, *source))) == expected
    main(["score_by_status", sf001, f"{scratch}/out", "--source", catalog[0], "--source-format", "table"])
    assert rows_of(spark.read.parquet(f"{scratch}/out")) == expected


def test_a_snapshot_belongs_to_its_source(spark, sf001, scratch, few_tickets):
    few_tickets.write.parquet(f"{scratch}/few")
    whole, few = jobs.snapshot_or_extract(spark, sf001), jobs.snapshot_or_extract(spark, jobs.TablesDir(sf001, f"{scratch}/few"))
    assert 0 < few.count() < whole.count()


def test_scores_are_published_to_catalog_tables(spark, sf001, catalog):
    detail, total, other = catalog
    added = jobs.publish_status_scores(
        spark, sf001, detail_target=detail, total_target=total, target_format="table"
    )
    assert rows_of(spark.table(detail)) == rows_of(added)
    jobs.publish_status_scores(spark, sf001, detail_target=detail, total_target=total, target_format="table")
    assert spark.table(detail).count() == 2 * added.count()
    agents = added.select("assignee_id").distinct().count()
    assert spark.table(total).count() == 2 * agents
    jobs.append_results(spark, sf001, detail_target=other, target_format="table", settings=EARLIER)
    assert spark.table(other).count() == jobs.score_by_status(spark, sf001, EARLIER).count()
    with pytest.raises(ValueError, match="total_target"):
        jobs.publish_channel_scores(spark, sf001, detail_target=detail, target_format="table")


def test_scores_in_key_order(spark, sf001, scratch):
    for job, keys in (
        ("score_by_status", ["assignee_id", "status"]),
        ("score_by_channel", ["assignee_id", "status", "channel"]),
        ("score_by_status_total", ["assignee_id"]),
        ("score_by_channel_total", ["assignee_id"]),
    ):
        rows = [tuple(r[k] for k in keys) for r in getattr(jobs, job)(spark, sf001, ordered=True).collect()]
        assert rows == sorted(rows) and rows
    main(["score_by_status", sf001, f"{scratch}/csv", "--ordered", "--format", "csv"])
    written = [r[0] for r in spark.read.csv(f"{scratch}/csv").coalesce(1).collect()]
    assert len(written) == jobs.score_by_status(spark, sf001).count()


def test_snapshot_options(spark, sf001, scratch):
    place = {"snapshot_dir": f"{scratch}/snapshots"}
    fields = ["assignee_id", "status", "country"]
    first = jobs.snapshot_or_extract(spark, sf001, **place, fields=fields)
    assert first.columns[3:] == fields
    again = jobs.snapshot_or_extract(spark, f"{scratch}/missing", **place, fields=fields)
    assert rows_of(again) == rows_of(first)  # from the snapshot alone
    assert jobs.snapshot_or_extract(spark, sf001, **place, fields=fields, refresh=True).inputFiles() != first.inputFiles()
    run = jobs.snapshot_scoring_run(spark, sf001, **place, by_channel=True, settings=EARLIER)
    assert rows_of(run) == rows_of(jobs.score_by_channel(spark, sf001, EARLIER))
    main(["snapshot_or_extract", sf001, f"{scratch}/out", "--snapshot-dir", f"{scratch}/snapshots", "--fields", ",".join(fields), "--refresh"])
    assert rows_of(spark.read.parquet(f"{scratch}/out")) == rows_of(first)


def test_counts_of_another_day(spark, sf001):
    counts = jobs.dense_counts(spark, sf001, EARLIER)
    last = counts.where("interval_index = 3").select("assignee_id", "status", "ticket_count")
    scores = jobs.score_by_status(spark, sf001, EARLIER).select("assignee_id", "status", "count_last_period")
    assert rows_of(last) == rows_of(scores)
    newest = jobs.sparse_counts(spark, sf001, EARLIER).where("bucket = 0").drop("bucket")
    scores = jobs.score_by_channel(spark, sf001, EARLIER).select("assignee_id", "status", "channel", "count_last_period")
    assert rows_of(newest) == rows_of(scores)
    volume = jobs.approx_agent_volume(spark, sf001, replace(EARLIER, period_days=1))
    assert 0 < volume.count() < jobs.approx_agent_volume(spark, sf001).count()
