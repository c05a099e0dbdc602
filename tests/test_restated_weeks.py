"""Weekly scores that late events correct, beside what was first published."""

from __future__ import annotations

import datetime as dt

from deskload.plans import jobs

from helpers import rows_of

ANCHOR = dt.date(2018, 4, 1)


def test_late_events_correct_the_published_rows(spark, sf001, scratch):
    place = {"results_dir": f"{scratch}/results", "first_anchor": ANCHOR - dt.timedelta(days=7)}
    changes = jobs.ticket_changes_table(spark, sf001)
    changes.where("received_at < TIMESTAMP_NTZ'2018-04-02'").write.parquet(f"{scratch}/early/ticket_changes.parquet")
    early = jobs.restate_weekly_scores(spark, f"{scratch}/early", **place)
    latest = early.where("as_of = DATE'2018-04-01'")
    assert latest.count() and not latest.where("count_last_period <> first_count OR first_count IS NULL").count()

    later = jobs.restate_weekly_scores(spark, sf001, **place)
    assert later.where("count_last_period > first_count").count()
    assert not later.where("count_last_period < first_count").count()
    assert later.count() == later.select("as_of", "assignee_id", "status").distinct().count()
    expected = rows_of(later)
    assert rows_of(jobs.restate_weekly_scores(spark, sf001, **place)) == expected
    # First scores do not depend on when they are made.
    place["results_dir"] = f"{scratch}/at-once"
    assert rows_of(jobs.restate_weekly_scores(spark, sf001, **place)) == expected
