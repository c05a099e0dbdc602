"""Plan checks: pushed filters, pruned columns, bounded broadcasts, no Python UDFs."""

from __future__ import annotations

import contextlib
import io

import pytest

from deskload.plans import jobs


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_window_and_status_filters_reach_the_ticket_scan(spark, sf001):
    text = plan_text(jobs.score_by_status(spark, sf001))
    assert "In(status, [closed,solved])" in text
    assert "GreaterThanOrEqual(updated_at,2018-01-28T00:00)" in text
    assert "LessThan(updated_at,2018-04-02T00:00)" in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(jobs.score_by_channel(spark, sf001))
    schemas = [line for line in text.splitlines() if line.strip().startswith("ReadSchema")]
    assert schemas
    for line in schemas:
        assert "description" not in line and "subject" not in line


def test_status_grid_needs_no_cross_product(spark, sf001):
    text = plan_text(jobs.key_grid(spark, sf001))
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text
    assert "LeftSemi" in text


def test_status_grid_reads_the_tickets_once(spark, sf001):
    df = jobs.key_grid(spark, sf001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("FileScan") == 1 and "ReusedExchange" in final


@pytest.mark.parametrize(
    "name",
    ["score_by_status", "score_by_channel_robust_student", "compare_methods_by_status",
     "score_distribution", "weekly_score_history", "ticket_upsert", "approx_sparse_counts",
     "snapshot_validate"],
)
def test_no_python_in_the_plan(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text


def test_latest_version_reduces_on_each_task_before_the_shuffle(spark, sf001):
    text = plan_text(jobs.ticket_latest_version(spark, sf001))
    assert "partial_max" in text
