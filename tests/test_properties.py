"""Properties: row order, repeats and partitioning change nothing; shapes hold."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from deskload.config import ScoreSettings, settings_problem
from deskload.operators import scoring
from deskload.operators import series as S
from deskload.plans import jobs
from deskload.sources.tickets import ticket_extract

from helpers import rows_of

DEFAULTS = jobs.DEFAULTS


@pytest.fixture(scope="module")
def extract(spark, sf001):
    return ticket_extract(jobs.tickets(spark, sf001), ["assignee_id", "status", "channel"]).cache()


def test_repeats_order_and_partitioning_change_nothing(extract):
    shuffled = extract.unionAll(extract.sample(fraction=0.3, seed=3)).repartition(13, "id").orderBy(F.rand(5))
    for score in (
        lambda e: scoring.score_dense(e, DEFAULTS),
        lambda e: scoring.score_sparse(e, DEFAULTS),
        lambda e: scoring.score_dense(e, DEFAULTS.with_method(True, 0.05)),
    ):
        assert rows_of(score(extract)) == rows_of(score(shuffled))


def test_dense_rows_are_agents_times_statuses(extract):
    detail = scoring.score_dense(extract, DEFAULTS)
    agents = extract.where("assignee_id IS NOT NULL").select("assignee_id").distinct().count()
    statuses = extract.select("status").distinct().count()
    assert detail.count() == agents * statuses
    assert detail.select("assignee_id", "status").distinct().count() == detail.count()


def test_totals_lie_between_zero_and_two(extract):
    for detail in (scoring.score_dense(extract, DEFAULTS), scoring.score_sparse(extract, DEFAULTS)):
        bounds = scoring.score_totals(detail).agg(F.min("score_value"), F.max("score_value")).first()
        assert 0 <= bounds[0] <= bounds[1] <= 2


@pytest.mark.parametrize("by_channel", [False, True])
def test_compare_equals_separate_runs_joined(extract, by_channel):
    score = scoring.score_sparse if by_channel else scoring.score_dense
    compare = scoring.compare_methods_sparse if by_channel else scoring.compare_methods_dense
    totals = {
        col: scoring.score_totals(score(extract, DEFAULTS.with_method(robust, alpha))).withColumnRenamed(
            "score_value", col
        )
        for col, (robust, alpha) in scoring.COMPARED_METHODS.items()
    }
    joined = (
        totals["score_value"].join(totals["score_value_robust"], "assignee_id").join(totals["score_value_Student"], "assignee_id")
    )
    assert rows_of(compare(extract, DEFAULTS)) == rows_of(joined)


def test_weekly_history_equals_separate_anchors(spark, sf001):
    extract = ticket_extract(jobs.tickets(spark, sf001))
    weekly = jobs.weekly_score_history(spark, sf001)
    for j in (0, 3, 7):
        as_of = jobs.AS_OF - dt.timedelta(days=7 * j)
        single = scoring.score_totals(scoring.score_dense(extract, ScoreSettings(as_of, 63, 7)))
        assert rows_of(weekly.where(F.col("as_of") == F.lit(as_of)).drop("as_of")) == rows_of(single)


def test_weekly_history_with_unaligned_anchors_counts_each_anchor(spark, sf001):
    from deskload.plans.runs import weekly_score_history

    extract = ticket_extract(jobs.tickets(spark, sf001))
    weekly = weekly_score_history(extract, jobs.AS_OF, count=3, step_days=5)
    for j in range(3):
        as_of = jobs.AS_OF - dt.timedelta(days=5 * j)
        single = scoring.score_totals(scoring.score_dense(extract, ScoreSettings(as_of, 63, 7)))
        assert rows_of(weekly.where(F.col("as_of") == F.lit(as_of)).drop("as_of")) == rows_of(single)


@settings(max_examples=60, deadline=None)
@given(
    as_of=st.one_of(st.none(), st.dates(dt.date(2017, 1, 1), dt.date(2019, 1, 1))),
    period=st.integers(-3, 100),
    interval=st.one_of(st.none(), st.integers(-2, 30)),
    alpha=st.one_of(st.none(), st.floats(-0.5, 1.5, allow_nan=False)),
    by_channel=st.booleans(),
)
def test_settings_rules_agree_in_python_and_spark(spark, as_of, period, interval, alpha, by_channel):
    from deskload.operators.settings import validate_settings

    df = spark.createDataFrame(
        [(1, as_of, period, interval, False, alpha, by_channel, "t")],
        "run_id long, as_of date, period_days int, interval_days int, use_median boolean, "
        "alpha double, by_channel boolean, tag string",
    )
    row = validate_settings(df).first()
    assert row["reason"] == settings_problem(as_of, period, interval, alpha, by_channel)
    assert row["valid"] == (row["reason"] is None)


def test_invalid_settings_are_refused():
    with pytest.raises(ValueError, match="too few intervals for t"):
        ScoreSettings(dt.date(2018, 4, 1), 14, 7, alpha=0.05).check()
    with pytest.raises(ValueError, match="alpha"):
        ScoreSettings(dt.date(2018, 4, 1), 63, 7, alpha=1.5).check()
    ScoreSettings(dt.date(2018, 4, 1), 14, 7, alpha=0.05).check(by_channel=True)


def test_approximate_counts_stay_close(spark, sf001):
    exact = {tuple(r[:4]): r[4] for r in jobs.sparse_counts(spark, sf001).collect()}
    approx = {tuple(r[:4]): r[4] for r in jobs.approx_sparse_counts(spark, sf001).collect()}
    assert set(exact) == set(approx)
    close = sum(abs(approx[k] - exact[k]) <= max(0.05 * exact[k], 1) for k in exact)
    assert close >= 0.99 * len(exact)
    assert all(v >= 1 for v in approx.values())


def test_agent_volume_estimate_is_close(spark, sf001):
    exact = (
        ticket_extract(jobs.tickets(spark, sf001))
        .where("assignee_id IS NOT NULL AND updated BETWEEN DATE'2018-01-29' AND DATE'2018-04-01'")
        .groupBy("assignee_id")
        .agg(F.count_distinct("id").alias("n"))
    )
    got = {r[0]: r[1] for r in jobs.approx_agent_volume(spark, sf001).collect()}
    want = {r[0]: r[1] for r in exact.collect()}
    assert set(got) == set(want)
    assert all(abs(got[a] - want[a]) <= max(0.05 * want[a], 1) for a in want)


def test_drilldown_is_the_pair_rows_of_dense_counts(spark, sf001):
    counts = jobs.dense_counts(spark, sf001)
    some = counts.select("assignee_id").first()[0]
    drill = jobs.agent_drilldown(spark, sf001, agent=some, status="closed")
    assert drill.count() == 9
    expected = counts.where((F.col("assignee_id") == some) & (F.col("status") == "closed"))
    assert rows_of(drill) == rows_of(expected)
    assert jobs.agent_drilldown(spark, sf001, agent=-1).count() == 0
    assert jobs.agent_drilldown(spark, sf001).count() == 9


def test_weekly_changes_follow_the_history(spark, sf001):
    history = {(r["as_of"], r["assignee_id"]): r["score_value"] for r in jobs.weekly_score_history(spark, sf001).collect()}
    changes = jobs.weekly_score_changes(spark, sf001).collect()
    assert len(changes) == len(history)
    for r in changes:
        before = history.get((r["as_of"] - dt.timedelta(days=7), r["assignee_id"]))
        assert r["previous_score"] == before
        assert r["change"] == (None if before is None else r["score_value"] - before)


def test_sparse_series_of_aligned_anchors_equal_separate_series(spark, sf001):
    from deskload.plans.runs import sparse_anchor_series

    extract = ticket_extract(jobs.tickets(spark, sf001), ["assignee_id", "status", "channel"])
    anchors = [dt.date(2018, 3, 11), dt.date(2018, 3, 25), dt.date(2018, 4, 1)]
    shared = sparse_anchor_series(extract, anchors, 63, 7)
    for a in anchors:
        separate = S.sparse_series(extract, ScoreSettings(a, 63, 7))
        assert rows_of(shared.where(F.col("as_of") == F.lit(a)).drop("as_of")) == rows_of(separate)
