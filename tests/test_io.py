"""Snapshots, sinks and publishing runs, in fresh temporary folders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from deskload.operators.scoring import score_dense, score_totals
from deskload.plans import jobs, runs
from deskload.sources import sinks
from deskload.sources.tickets import ticket_extract

from helpers import rows_of


def test_append_normalises_types_and_doubles_on_second_append(spark, scratch):
    df = spark.createDataFrame(
        [(1, 2.5, "x", dt.date(2018, 1, 1), True, 3)],
        "a int, b float, c string, d date, e boolean, f short",
    )
    target = f"{scratch}/result"
    sinks.append_results(df, target, "someone")
    sinks.append_results(df, target, "someone")
    back = spark.read.parquet(target)
    assert [(f.name, f.dataType.simpleString()) for f in back.schema] == [
        ("a", "bigint"), ("b", "double"), ("c", "string"), ("d", "string"),
        ("e", "string"), ("f", "bigint"), ("developer", "string"),
    ]
    assert back.count() == 2
    assert back.first()["d"] == "2018-01-01"


def test_publish_scores_writes_detail_and_totals_once(spark, sf001, scratch):
    tickets = jobs.tickets(spark, sf001)
    detail_t, total_t = f"{scratch}/detail", f"{scratch}/total"
    out = runs.publish_scores(spark, tickets, jobs.DEFAULTS, detail_t, total_t, "dev")
    expected = score_dense(ticket_extract(tickets), jobs.DEFAULTS)
    assert rows_of(out.drop("developer")) == rows_of(expected)
    assert rows_of(spark.read.parquet(detail_t)) == rows_of(out)
    totals = spark.read.parquet(total_t)
    assert rows_of(totals.drop("developer")) == rows_of(score_totals(expected))
    runs.publish_scores(spark, tickets, jobs.DEFAULTS, detail_t, total_t, "dev")
    assert spark.read.parquet(detail_t).count() == 2 * expected.count()


def test_settings_runs_leave_one_copy_per_run_after_a_stop(spark, sf001, scratch):
    tickets = jobs.tickets(spark, sf001)
    settings = jobs.score_settings_table(spark, sf001)
    # A first attempt that stopped after publishing two runs.
    partial = settings.where(F.col("run_id").isin(1176, 4640))
    runs.publish_settings_runs(spark, tickets, partial, scratch, "dev")
    final = rows_of(runs.publish_settings_runs(spark, tickets, settings, scratch, "dev"))
    again = rows_of(runs.publish_settings_runs(spark, tickets, settings, scratch, "dev"))
    backfill = runs.settings_backfill(spark, tickets, settings)
    assert final == rows_of(backfill.withColumn("developer", F.lit("dev")))
    assert again == final
    totals = runs.published_runs(spark, scratch, "total")
    assert totals.count() == backfill.select("run_id", "assignee_id").distinct().count()


def test_backfill_run_equals_a_separate_run(spark, sf001):
    backfill = jobs.score_settings_backfill(spark, sf001)
    assert rows_of(backfill.where("run_id = 1176").drop("run_id", "channel")) == rows_of(
        jobs.score_by_status(spark, sf001)
    )
    assert rows_of(backfill.where("run_id = 4640").drop("run_id")) == rows_of(jobs.score_by_channel(spark, sf001))
    valid = {r[0] for r in jobs.settings_validate(spark, sf001).where("valid").collect()}
    assert {r[0] for r in backfill.select("run_id").distinct().collect()} <= valid


def test_every_backfill_run_equals_its_separate_run(spark, sf001):
    from deskload.config import ScoreSettings
    from deskload.operators.scoring import score_sparse

    tickets = jobs.tickets(spark, sf001)
    backfill = jobs.score_settings_backfill(spark, sf001).cache()
    valid = jobs.settings_validate(spark, sf001).where("valid").select("run_id")
    runs_table = jobs.score_settings_table(spark, sf001).join(valid, "run_id", "left_semi").collect()
    assert {r["run_id"] for r in runs_table} == {r[0] for r in backfill.select("run_id").distinct().collect()}
    for r in runs_table:
        settings = ScoreSettings(r["as_of"], r["period_days"], r["interval_days"], r["use_median"], r["alpha"])
        if r["by_channel"]:
            separate = score_sparse(ticket_extract(tickets, ["assignee_id", "status", "channel"]), settings)
        else:
            separate = score_dense(ticket_extract(tickets), settings).withColumn("channel", F.lit(None).cast("string"))
        got = backfill.where(F.col("run_id") == r["run_id"]).drop("run_id")
        assert rows_of(got) == rows_of(separate.select(*got.columns)), r["run_id"]


def test_publishing_some_runs_keeps_the_other_runs(spark, sf001, scratch):
    tickets = jobs.tickets(spark, sf001)
    settings = jobs.score_settings_table(spark, sf001)
    runs.publish_settings_runs(spark, tickets, settings.where("run_id IN (1176, 4640)"), scratch, "dev")
    out = runs.publish_settings_runs(spark, tickets, settings.where("run_id = 3041"), scratch, "dev")
    assert {r[0] for r in out.select("run_id").distinct().collect()} == {1176, 3041, 4640}
    totals = runs.published_runs(spark, scratch, "total")
    assert {r[0] for r in totals.select("run_id").distinct().collect()} == {1176, 3041, 4640}


def test_a_run_that_now_has_no_rows_loses_its_old_ones(spark, sf001, scratch):
    tickets = jobs.tickets(spark, sf001)
    settings = jobs.score_settings_table(spark, sf001)
    both = runs.publish_settings_runs(
        spark, tickets, settings.where("run_id IN (1176, 4640)"), scratch, "dev"
    )
    assert {r[0] for r in both.select("run_id").distinct().collect()} == {1176, 4640}
    again = runs.publish_settings_runs(
        spark, tickets.where(F.lit(False)), settings.where("run_id = 4640"), scratch, "dev"
    )
    assert {r[0] for r in again.select("run_id").distinct().collect()} == {1176}
    totals = runs.published_runs(spark, scratch, "total")
    assert {r[0] for r in totals.select("run_id").distinct().collect()} == {1176}


def test_tickets_read_from_a_catalog_view_or_csv_match_parquet(spark, sf001, scratch):
    from deskload.sources.tickets import read_tickets

    parquet = read_tickets(spark, f"{sf001}/tickets.parquet")
    spark.read.parquet(f"{sf001}/tickets.parquet").createOrReplaceTempView("tickets_view")
    from_view = read_tickets(spark, table="tickets_view")
    assert from_view.schema == parquet.schema
    assert rows_of(ticket_extract(from_view)) == rows_of(ticket_extract(parquet))
    csv_path = f"{scratch}/tickets_csv"
    # Spark's CSV writer trims spaces by default, which would turn 'closed ' into a finished status.
    parquet.select("id", "created_at", "updated_at", "status", "assignee_id").write.options(
        header="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false"
    ).csv(csv_path)
    narrow = spark.read.option("header", "true").schema(
        "id long, created_at timestamp_ntz, updated_at timestamp_ntz, status string, assignee_id long"
    ).csv(csv_path)
    assert rows_of(ticket_extract(narrow)) == rows_of(ticket_extract(parquet))


def test_channel_debug_run_scores_the_snapshot_and_reuses_it(spark, sf001, scratch):
    from deskload.operators.scoring import score_sparse

    tickets = jobs.tickets(spark, sf001)
    expected = score_sparse(ticket_extract(tickets, ["assignee_id", "status", "channel"]), jobs.DEFAULTS)
    first = runs.snapshot_scoring_run(spark, tickets, scratch, jobs.DEFAULTS, by_channel=True)
    assert rows_of(first) == rows_of(expected)
    emptied = tickets.where(F.lit(False))
    again = runs.snapshot_scoring_run(spark, emptied, scratch, jobs.DEFAULTS, by_channel=True)
    assert rows_of(again) == rows_of(expected)
    import os

    assert sorted(os.listdir(scratch)) == ["fields=assignee_id+status+channel"]


def test_channel_publish_writes_detail_and_agent_totals(spark, sf001, scratch):
    from deskload.operators.scoring import score_sparse

    tickets = jobs.tickets(spark, sf001)
    detail_t, total_t = f"{scratch}/detail", f"{scratch}/total"
    out = runs.publish_scores(spark, tickets, jobs.DEFAULTS, detail_t, total_t, "dev", by_channel=True)
    expected = score_sparse(ticket_extract(tickets, ["assignee_id", "status", "channel"]), jobs.DEFAULTS)
    assert rows_of(out.drop("developer")) == rows_of(expected)
    assert rows_of(spark.read.parquet(detail_t)) == rows_of(out)
    assert rows_of(spark.read.parquet(total_t).drop("developer")) == rows_of(score_totals(expected))
