"""Peaks of open work, moves between agents, reopenings and time to finish on small rows."""

from __future__ import annotations

import datetime as dt
import heapq
from collections import Counter, defaultdict

import pytest

from deskload.config import ScoreSettings
from deskload.operators import lifecycle
from deskload.operators.open_load import balance_open_work, peak_open_work
from deskload.plans import jobs

PERIODS = "id long, status string, assignee_id long, channel string, valid_from timestamp_ntz, valid_to timestamp_ntz"
BANDS = "assignee_id long, count_last_period long, lo long, hi long"


def at(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2018, 3, day, hour, minute)


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_peaks_carry_over_hours_and_intervals(spark):
    held = [
        (1, "open", 7, None, at(1), at(12)),  # since before the first interval
        (2, "new", 7, None, at(6, 9, 10), at(6, 9, 20)),
        (3, "hold", 7, None, at(6, 9, 20), at(6, 11)),  # takes over from 2 at the same instant
        (4, "open", 7, None, at(6, 10, 5), at(6, 10, 6)),
        (5, "pending", 7, None, at(13, 23), None),
        (6, "closed", 7, None, at(5), None),
        (7, "open", None, None, at(5), None),
        (8, "open", 9, None, at(14), None),  # the day after the last interval
    ]
    found = peak_open_work(spark.createDataFrame(held, PERIODS), ScoreSettings(dt.date(2018, 3, 13), 12, 3))
    day = dt.date
    assert rows(found) == [
        (7, day(2018, 3, 11), day(2018, 3, 13), 1, at(11)),
        (7, day(2018, 3, 2), day(2018, 3, 4), 1, at(2)),
        (7, day(2018, 3, 5), day(2018, 3, 7), 3, at(6, 10, 5)),
        (7, day(2018, 3, 8), day(2018, 3, 10), 1, at(8)),
    ]


def test_peak_is_no_less_than_the_count_at_the_interval_end(spark, sf001):
    last = jobs.peak_open_work(spark, sf001).where("interval_end = DATE'2018-04-01'")
    peaks = {r.assignee_id: r.peak_open for r in last.collect()}
    ends = {r.assignee_id: r.count_last_period for r in jobs.score_open_work(spark, sf001).collect()}
    assert peaks and all(peaks.get(agent, 0) >= n for agent, n in ends.items())


def _moves(excess: dict, held: dict) -> Counter:
    """One ticket at a time, from who can give most to who can take most."""
    give = [(-min(n, held.get(a, 0)), a) for a, n in excess.items() if n > 0 and held.get(a, 0)]
    take = [(n, a) for a, n in excess.items() if n < 0]
    heapq.heapify(give)
    heapq.heapify(take)
    moved = Counter()
    while give and take:
        (n, giver), (m, taker) = heapq.heappop(give), heapq.heappop(take)
        moved[giver, taker] += 1
        if n < -1:
            heapq.heappush(give, (n + 1, giver))
        if m < -1:
            heapq.heappush(take, (m + 1, taker))
    return moved


def _check(found, excess, held):
    assert {(r.from_agent, r.to_agent): r.tickets for r in found} == _moves(excess, {a: len(t) for a, t in held.items()})
    moved = [i for r in found for i in r.ticket_ids]
    assert len(moved) == len(set(moved)) == sum(r.tickets for r in found)
    assert all(set(r.ticket_ids) <= held[r.from_agent] for r in found)


@pytest.mark.parametrize("more", [0, 40])
def test_moves_equal_a_simulation(spark, more):
    bands = [(1, 12 + more, 2, 5), (1, 0, 1, 3), (2, 9, 1, 3), (3, 0, 4, 9), (4, 1, 5, 9), (5, 0, 2 + more, 90), (6, 30, 1, 2), (7, 4, 1, 5)]
    excess = defaultdict(int)
    for agent, count, lo, hi in bands:
        excess[agent] += max(count - hi, 0) - max(lo - count, 0)
    held = {agent: {100 * agent + i for i in range(n)} for agent, n in ((1, 60), (2, 4), (3, 5), (7, 3))}
    periods = [(i, "open", agent, None, at(1), None) for agent, ids in held.items() for i in ids]
    periods += [(900, "open", 6, None, at(1), at(20)), (901, "solved", 6, None, at(1), None), (902, "open", 6, None, at(26), None)]
    found = balance_open_work(spark.createDataFrame(periods, PERIODS), spark.createDataFrame(bands, BANDS), dt.date(2018, 3, 25))
    _check(found.collect(), excess, held)


def test_moves_on_tables_equal_a_simulation(spark, sf001):
    bands = {(r.assignee_id, r.status): r for r in jobs.bands_dense(spark, sf001).collect()}
    excess = defaultdict(int)
    for r in jobs.score_by_status(spark, sf001).collect():
        band, count = bands[r.assignee_id, r.status], r.count_last_period
        excess[r.assignee_id] += max(count - band.hi, 0) - max(band.lo - count, 0)
    night, held = dt.datetime(2018, 4, 2), defaultdict(set)
    for r in jobs.ticket_state_history(spark, sf001).collect():
        if r.status in ("new", "open", "pending", "hold") and r.assignee_id is not None:
            if r.valid_from < night and (r.valid_to is None or r.valid_to >= night):
                held[r.assignee_id].add(r.id)
    found = jobs.balance_open_work(spark, sf001).collect()
    assert found
    _check(found, excess, held)


def test_reopenings_pass_over_other_states(spark):
    ticket = [
        (1, "open", 7, None, at(1), at(2)),
        (1, "solved", 7, None, at(2), at(3)),
        (1, "closed", 8, None, at(3), at(4)),
        (1, "deleted", 9, None, at(4), at(5)),
        (1, "hold", 9, None, at(5), at(5, 0, 30)),
        (1, "open", 9, None, at(5, 0, 30), at(6)),
        (1, "closed", None, None, at(6), at(7)),
        (1, "new", 5, None, at(7), None),
        (2, "closed", 7, None, at(1), None),
    ]
    assert rows(lifecycle.reopened_tickets(spark.createDataFrame(ticket, PERIODS))) == [
        (1, at(5), at(2), 7, at(6), None),
        (1, at(7), at(6), None, None, None),
    ]


def test_handover_needs_two_known_agents_in_a_row(spark):
    ticket = [
        (1, "closed", 7, None, at(1), at(2)),
        (1, "open", 8, None, at(4), at(5)),  # a delete lies between
        (1, "hold", 8, None, at(5), at(6)),
        (1, "open", None, None, at(6), at(7)),
        (1, "open", 7, None, at(7), at(8)),
        (1, "closed", 9, None, at(8), None),
    ]
    assert rows(lifecycle.handovers(spark.createDataFrame(ticket, PERIODS))) == [(1, at(4), 7, 8)]


def test_share_still_open_counts_tickets_while_they_were_followed(spark):
    periods = [
        (1, "open", 7, "chat", at(1), at(3)),
        (1, "closed", 7, "chat", at(3), None),
        (2, "open", 7, "chat", at(1), None),  # followed for nine days
        (3, "solved", 7, "chat", at(2), at(3)),
        (3, "open", 7, "chat", at(3), None),
        (4, "open", 7, "chat", at(1), at(2)),  # deleted after a day
        (5, "closed", 7, "chat", at(11), None),  # after the anchor day
        (6, "closed", 7, None, at(2), None),
    ]
    created = spark.createDataFrame([(i, dt.date(2018, 3, 1)) for i in range(1, 7)], "id long, created date")
    found = lifecycle.time_to_finish(spark.createDataFrame(periods, PERIODS), created, dt.date(2018, 3, 10))
    assert [tuple(r) for r in found.orderBy("channel", "days").collect()] == [
        (None, 1, 1, 1, 0.0),
        ("chat", 1, 4, 1, 0.75),
        ("chat", 2, 2, 1, 0.375),
    ]
