"""The scheduled weekly run: named tables, stops and reruns, later tickets."""

from __future__ import annotations

import datetime as dt

import pytest

from deskload.plans import jobs, runs
from deskload.sources import sinks

from helpers import rows_of

FIRST, LAST = dt.date(2018, 3, 18), dt.date(2018, 4, 1)


def weekly(spark, tables_dir, root, **options):
    options = {"first_anchor": FIRST, "last_anchor": LAST} | options
    return jobs.publish_missing_weeks(
        spark, tables_dir, detail_target=f"{root}/detail", total_target=f"{root}/total", **options
    )


def test_reruns_keep_published_weeks_and_add_missing_ones(spark, sf001, odd, scratch):
    first = rows_of(weekly(spark, sf001, scratch, last_anchor=dt.date(2018, 3, 25)))
    later = rows_of(weekly(spark, odd, scratch))  # another source: published weeks stay
    assert {r[0] for r in first} == {"2018-03-18", "2018-03-25"}
    assert {r[0] for r in later - first} == {"2018-04-01"} and not first - later
    totals = spark.read.parquet(f"{scratch}/total")
    assert totals.count() == totals.select("as_of", "assignee_id").distinct().count()
    assert totals.select("as_of").distinct().count() == 3


def test_a_run_stopped_at_any_write_is_completed_by_the_next(spark, sf001, scratch, monkeypatch):
    whole = rows_of(weekly(spark, sf001, f"{scratch}/whole"))
    whole_totals = rows_of(spark.read.parquet(f"{scratch}/whole/total"))
    append = sinks.append_results
    for allowed in range(6):
        root, writes = f"{scratch}/{allowed}", []

        def stopping(*args, **options):
            if len(writes) == allowed:
                raise InterruptedError
            writes.append(append(*args, **options))

        monkeypatch.setattr(sinks, "append_results", stopping)
        with pytest.raises(InterruptedError):
            weekly(spark, sf001, root)
        monkeypatch.setattr(sinks, "append_results", append)
        assert rows_of(weekly(spark, sf001, root)) == whole
        assert rows_of(spark.read.parquet(f"{root}/total")) == whole_totals


def test_source_in_another_format(spark, sf001, scratch):
    jobs.tickets(spark, sf001).write.orc(f"{scratch}/orc")
    named = weekly(spark, "unused", f"{scratch}/a", source=f"{scratch}/orc", source_format="orc")
    assert rows_of(named) == rows_of(weekly(spark, sf001, f"{scratch}/b"))


def test_catalog_tables_as_source_and_targets(spark, sf001, scratch):
    jobs.tickets(spark, sf001).createOrReplaceTempView("desk_tickets")
    for name, columns in (("week_detail", "detail"), ("week_total", "total")):
        spark.sql(f"CREATE TABLE {name} ({runs.WEEKLY_COLUMNS[columns]}) USING parquet LOCATION '{scratch}/{name}'")
    options = {"source": "desk_tickets", "source_format": "table", "target_format": "table"}
    options |= {"detail_target": "week_detail", "total_target": "week_total", "first_anchor": LAST}
    try:
        first = rows_of(jobs.publish_missing_weeks(spark, "unused", **options))
        again = rows_of(jobs.publish_missing_weeks(spark, "unused", **options))
    finally:
        spark.sql("DROP TABLE week_detail")
        spark.sql("DROP TABLE week_total")
    assert first and first == again


def test_no_tickets_no_rows(spark, sf001, scratch):
    jobs.tickets(spark, sf001).limit(0).write.parquet(f"{scratch}/tickets.parquet")
    assert weekly(spark, scratch, scratch).count() == 0
    assert weekly(spark, scratch, scratch).count() == 0
