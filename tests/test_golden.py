"""Constructed histories with known statistics and scores for both scorers."""

from __future__ import annotations

import datetime as dt

import pytest

from deskload.config import ScoreSettings
from deskload.operators import series as S
from deskload.operators.scoring import METHODS, dense_scored, sparse_scored
from deskload.operators.stats import with_dense_stats, with_sparse_stats

AS_OF = dt.date(2018, 4, 1)
SETTINGS = ScoreSettings(AS_OF, 63, 7)

# agent: (eight history counts oldest first, current count)
HISTORIES = {
    1: ([197, 211, 142, 237, 181, 208, 174, 223], 196),
    2: ([193, 138, 105, 175, 155, 128, 160, 69], 163),
    3: ([5, 5, 5, 5, 5, 5, 5, 5], 5),
    4: ([10, 12, 8, 11, 9, 10, 12, 8], 3),
    5: ([4, 4, 4, 4, 4, 4, 4, 40], 10),
    6: ([0, 0, 0, 0, 0, 0, 6, 2], 3),
    7: ([0, 0, 0, 0, 0, 0, 0, 4], 4),
    8: ([0, 0, 0, 0, 0, 0, 0, 0], 2),
    9: ([3, 3, 3, 3, 3, 3, 3, 3], 0),
    10: ([2, 0, 0, 1, 0, 3, 0, 1], 0),
}

# agent: (mean_rounded, sem, scores for mean_sem, median_sem, mean_t, median_t)
DENSE = {
    1: (196.62, 9.43, (1, 1, 1, 1)),
    2: (140.38, 12.4, (2, 2, 1, 1)),
    3: (5.0, 0.0, (1, 1, 1, 1)),
    4: (10.0, 0.5, (0, 0, 0, 0)),
    5: (8.5, 3.97, (1, 2, 1, 1)),
    6: (1.0, 0.67, (2, 2, 2, 2)),
    7: (0.5, 0.44, (2, 2, 2, 2)),
    8: (0.0, 0.0, (2, 2, 2, 2)),
    9: (3.0, 0.0, (0, 0, 0, 0)),
    10: (0.88, 0.35, (1, 0, 1, 1)),
}

# agent: (centre, sem, scores); agents 9 and 10 are idle and have no row
SPARSE = {
    1: (196.625, 9.429471, (1, 1, 1, 1)),
    2: (140.375, 12.400647, (2, 2, 1, 1)),
    3: (5.0, 0.0, (1, 1, 1, 1)),
    4: (10.0, 0.5, (0, 0, 0, 0)),
    5: (8.5, 3.968627, (1, 2, 1, 1)),
    6: (4.0, 0.333333, (0, 0, 1, 1)),
    7: (4.0, 0.0, (1, 1, 2, 2)),
    8: (0.0, 0.0, (2, 2, 2, 2)),
}


@pytest.fixture(scope="module")
def golden(spark):
    rows, next_id = [], 1
    for agent, (history, current) in HISTORIES.items():
        for i, n in enumerate([*history, current]):
            day = AS_OF - dt.timedelta(days=60 - 7 * i)
            for _ in range(n):
                rows.append((next_id, day, agent, "closed", "email"))
                next_id += 1
    assert len(rows) == 3313
    return spark.createDataFrame(
        rows, "id long, updated date, assignee_id long, status string, channel string"
    )


def test_dense_golden(golden):
    series = S.dense_series(golden, SETTINGS)
    scored = dense_scored(series, 9, METHODS).collect()
    assert len(scored) == 10
    for r in scored:
        mean_rounded, sem, scores = DENSE[r["assignee_id"]]
        assert r["mean_rounded"] == mean_rounded
        assert r["sem"] == sem
        assert tuple(r[m] for m in METHODS) == scores, r["assignee_id"]


def test_dense_statistics_example(golden):
    stats = with_dense_stats(S.dense_series(golden, SETTINGS), 9).where("assignee_id = 1").first()
    assert stats["mean"] == 196.625
    assert stats["mean_rounded"] == 196.62
    assert stats["sem"] == 9.43


def test_sparse_golden(golden):
    series = S.sparse_series(golden, SETTINGS)
    scored = sparse_scored(series, 9, METHODS)
    stats = with_sparse_stats(series, 9, robust=False)
    got = {r["assignee_id"]: r for r in scored.collect()}
    centres = {r["assignee_id"]: r for r in stats.collect()}
    assert set(got) == set(SPARSE)
    for agent, (centre, sem, scores) in SPARSE.items():
        assert round(centres[agent]["centre"], 6) == centre
        assert round(centres[agent]["sem"], 6) == sem
        assert tuple(got[agent][m] for m in METHODS) == scores, agent


@pytest.mark.parametrize(
    "day, dense, sparse",
    [
        ("2018-01-27", [], None),
        ("2018-01-28", [0], None),
        ("2018-01-29", [0], 8),
        ("2018-02-04", [0, 1], 8),
        ("2018-03-25", [7, 8], 1),
        ("2018-03-26", [8], 0),
        ("2018-04-01", [8], 0),
        ("2018-04-02", [], None),
    ],
)
def test_bucket_edges(spark, day, dense, sparse):
    df = spark.createDataFrame([(1, dt.date.fromisoformat(day))], "id long, updated date")
    start = AS_OF - dt.timedelta(days=63)
    got = sorted(r[0] for r in S.dense_interval_rows(df, start, 9, 7).select("interval_index").collect())
    assert got == dense
    buckets = [r[0] for r in S.sparse_bucket_rows(df, SETTINGS).select("bucket").collect()]
    assert buckets == ([] if sparse is None else [sparse])


def test_ragged_period_dense_ignores_newest_days_and_sparse_adds_short_bucket(spark):
    settings = ScoreSettings(AS_OF, 65, 7)  # N = 9, two days left over
    days = [AS_OF, AS_OF - dt.timedelta(days=1), AS_OF - dt.timedelta(days=64)]
    df = spark.createDataFrame(
        [(i, d, 1, "closed", "email") for i, d in enumerate(days)],
        "id long, updated date, assignee_id long, status string, channel string",
    )
    start = AS_OF - dt.timedelta(days=65)
    dense = S.dense_interval_rows(df, start, 9, 7).select("id", "interval_index").collect()
    # 04-01 and 03-31 lie past the last interval end (03-30); 01-27 is day 1 of interval 0
    assert sorted((r[0], r[1]) for r in dense) == [(2, 0)]
    sparse = S.sparse_bucket_rows(df, settings).select("id", "bucket").collect()
    assert sorted((r[0], r[1]) for r in sparse) == [(0, 0), (1, 0), (2, 9)]


def test_repeated_id_in_a_bucket_counts_once_and_nulls_are_ignored(spark):
    day = AS_OF - dt.timedelta(days=2)
    df = spark.createDataFrame(
        [(1, day, 5, "closed", "email"), (1, day, 5, "closed", "email"), (2, day, None, "closed", "email"),
         (3, day, 5, "closed", None)],
        "id long, updated date, assignee_id long, status string, channel string",
    )
    dense = S.dense_series(df, SETTINGS).collect()
    # the status scorer does not look at the channel, so ticket 3 counts there
    assert [(r["assignee_id"], r["count_last_period"]) for r in dense] == [(5, 2)]
    sparse = S.sparse_series(df, SETTINGS).collect()
    assert [(r["assignee_id"], r["count_last_period"]) for r in sparse] == [(5, 1)]


def test_agent_with_only_old_tickets_gets_zeros_and_score_zero(spark):
    old = AS_OF - dt.timedelta(days=200)
    df = spark.createDataFrame(
        [(1, old, 7, "closed"), (2, AS_OF, 8, "solved")],
        "id long, updated date, assignee_id long, status string",
    )
    scored = dense_scored(S.dense_series(df, SETTINGS), 9, {"s": (False, None)})
    got = {(r["assignee_id"], r["status"]): (r["count_last_period"], list(r["history"]), r["s"]) for r in scored.collect()}
    assert got[(7, "closed")] == (0, [0] * 8, 0)
    assert got[(7, "solved")] == (0, [0] * 8, 0)
    assert got[(8, "solved")][2] == 2


def test_empty_input_gives_empty_typed_results(spark):
    df = spark.createDataFrame(
        [], "id long, updated date, assignee_id long, status string, channel string"
    )
    assert dense_scored(S.dense_series(df, SETTINGS), 9, METHODS).count() == 0
    assert sparse_scored(S.sparse_series(df, SETTINGS), 9, METHODS).count() == 0


def test_interval_calendar_lists_shared_edge_intervals(spark):
    from deskload.operators.series import interval_calendar

    rows = interval_calendar(spark, SETTINGS).orderBy("interval_index").collect()
    assert len(rows) == 9
    assert (rows[0]["interval_start"], rows[0]["interval_end"]) == (dt.date(2018, 1, 28), dt.date(2018, 2, 4))
    assert (rows[8]["interval_start"], rows[8]["interval_end"]) == (dt.date(2018, 3, 25), dt.date(2018, 4, 1))


def test_key_order_is_opt_in(golden):
    from deskload.operators.scoring import in_key_order, score_dense

    ordered = in_key_order(score_dense(golden, SETTINGS), ["assignee_id", "status"]).collect()
    assert [r["assignee_id"] for r in ordered] == sorted(HISTORIES)


def test_extract_keeps_exact_finished_statuses_only(spark):
    from deskload.sources.tickets import TICKET_SCHEMA, ticket_extract

    # Made-up ticket versions for the test, with dirty status spellings.
    statuses = ["closed", "solved", "Closed", "closed ", " solved", "SOLVED", "open", "pending"]
    rows = []
    for i, status in enumerate(statuses):
        row = [None] * len(TICKET_SCHEMA)
        row[0], row[1], row[2], row[6] = i, dt.datetime(2018, 3, 1, 23, 59), dt.datetime(2018, 3, 2, 0, 0), status
        rows.append(tuple(row))
    tickets = spark.createDataFrame(rows, TICKET_SCHEMA)
    got = ticket_extract(tickets).collect()
    assert sorted(r["status"] for r in got) == ["closed", "solved"]
    assert {r["updated"] for r in got} == {dt.date(2018, 3, 2)}
    assert {r["created"] for r in got} == {dt.date(2018, 3, 1)}
    assert all(r["assignee_id"] is None for r in got)


def test_command_line_lists_jobs():
    from deskload.__main__ import available_jobs

    names = available_jobs()
    assert {"score_by_status", "stream_ticket_upsert", "publish_settings_runs"} <= set(names)
    assert all(callable(fn) for fn in names.values())


def test_command_line_runs_a_job(spark, sf001, scratch):
    from deskload.__main__ import main
    from deskload.plans import jobs

    from helpers import rows_of

    out = f"{scratch}/totals"
    main(["score_by_channel_total", sf001, out])
    assert rows_of(spark.read.parquet(out)) == rows_of(jobs.score_by_channel_total(spark, sf001))


def test_command_line_scores_another_day_and_refuses_unknown_options(spark, sf001, scratch):
    from dataclasses import replace

    from deskload.__main__ import main
    from deskload.plans import jobs

    from helpers import rows_of

    out = f"{scratch}/scores"
    main(["score_by_status", sf001, out, "--as-of", "2018-03-18", "--period-days", "28", "--robust"])
    settings = replace(jobs.DEFAULTS, as_of=dt.date(2018, 3, 18), period_days=28, robust=True)
    assert rows_of(spark.read.parquet(out)) == rows_of(jobs.score_by_status(spark, sf001, settings))
    with pytest.raises(SystemExit):
        main(["ticket_upsert", sf001, f"{scratch}/state", "--alpha", "0.1"])


def test_channel_grid_pairs_everything_and_is_planned_without_a_job(spark, sf001):
    from deskload.operators.series import key_grid
    from deskload.plans import jobs
    from deskload.sources.tickets import ticket_extract

    extract = ticket_extract(jobs.tickets(spark, sf001), ["assignee_id", "status", "channel"])
    spark.sparkContext.setJobGroup("grid-planning", "")
    grid = key_grid(extract, dims=("status", "channel"))
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("grid-planning")
    agents = extract.where("assignee_id IS NOT NULL").select("assignee_id").distinct().count()
    channels = extract.where("channel IS NOT NULL").select("channel").distinct().count()
    assert grid.count() == grid.distinct().count() == agents * 2 * channels
