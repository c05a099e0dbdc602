"""Ticket states over time, open work and missed work, on small built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from deskload.config import ScoreSettings
from deskload.operators.history import open_work_counts, score_open_work, state_periods
from deskload.operators.missed import missed_finished_work

TICKETS = "id long, updated_at timestamp_ntz, status string, assignee_id long, channel string"
CHANGES = (
    "change_id long, ticket_id long, op string, changed_at timestamp_ntz, status string, "
    "assignee_id long, channel string"
)


def at(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2018, 3, day, hour, minute)


def periods(spark, tickets, changes=()):
    found = state_periods(spark.createDataFrame(tickets, TICKETS), spark.createDataFrame(changes, CHANGES))
    return sorted((tuple(r) for r in found.collect()), key=lambda r: (r[0], r[4]))


def test_equal_states_form_one_period_across_hours_and_days(spark):
    rows = [(1, at(1, 9), "open", 7, None), (1, at(1, 9, 30), "open", 7, None), (1, at(3), "open", 7, None)]
    rows += [(1, at(3, 0, 5), "closed", 7, None)]
    assert periods(spark, rows + rows) == [
        (1, "open", 7, None, at(1, 9), at(3, 0, 5)),
        (1, "closed", 7, None, at(3, 0, 5), None),
    ]


def test_a_delete_ends_a_period_and_an_equal_state_after_it_starts_another(spark):
    changes = [
        (1, 5, "insert", at(1), "open", 7, "chat"),
        (2, 5, "delete", at(2), None, None, None),
        (3, 5, "delete", at(3), None, None, None),
        (4, 5, "update", at(4), "open", 7, "chat"),
    ]
    assert periods(spark, [], changes) == [
        (5, "open", 7, "chat", at(1), at(2)),
        (5, "open", 7, "chat", at(4), None),
    ]


def test_a_state_without_any_value_is_no_delete(spark):
    changes = [(1, 5, "insert", at(1), None, None, None), (2, 5, "delete", at(2), None, None, None)]
    assert periods(spark, [], changes) == [(5, None, None, None, at(1), at(2))]


def test_one_state_counts_at_an_instant(spark):
    changes = [(8, 1, "update", at(1), "hold", 9, "chat"), (9, 1, "delete", at(1), None, None, None)]
    changes += [(3, 2, "update", at(1), "open", 9, None), (4, 2, "update", at(1), "hold", 1, None)]
    loaded = [(1, at(1), "open", None, "email"), (1, at(1), "open", 3, None)]
    assert periods(spark, loaded, changes) == [(1, "open", 3, None, at(1), None), (2, "hold", 1, None, at(1), None)]


def test_a_ticket_with_many_changes(spark):
    start = at(1)
    rows = [(1, start + dt.timedelta(minutes=7 * i), ("open", "hold")[i // 2 % 2], 7, None) for i in range(2000)]
    found = periods(spark, rows)
    assert len(found) == 1000
    assert all(a[5] == b[4] and a[1] != b[1] for a, b in zip(found, found[1:]))


def test_open_work_at_day_ends(spark):
    settings = ScoreSettings(dt.date(2018, 3, 31), 21, 7)  # day ends: 17, 24 and 31 March
    tickets = [
        (1, at(1), "open", 7, None),
        (2, at(17, 23, 59), "new", 7, None),
        (3, at(18), "hold", 7, None),
        (3, at(25), "closed", 7, None),
        (4, at(30), "Open", 7, None),
    ]
    changes = [(1, 1, "delete", at(31), None, None, None)]
    changes += [(2, 2, "update", dt.datetime(2018, 4, 1), "closed", 7, None)]
    frames = spark.createDataFrame(tickets, TICKETS), spark.createDataFrame(changes, CHANGES)
    assert [tuple(r) for r in open_work_counts(*frames, settings).collect()] == [(7, [2, 3, 1])]


def test_steady_open_work_that_grows_is_over_loaded(spark):
    tickets = [(i, dt.datetime(2017, 12, 1), "open", 7, None) for i in range(8)] + [(8, at(30), "open", 7, None)]
    scored = score_open_work(
        spark.createDataFrame(tickets, TICKETS), spark.createDataFrame([], CHANGES), ScoreSettings(dt.date(2018, 4, 1))
    )
    assert [tuple(r) for r in scored.collect()] == [(7, 9, 8.0, 0.0, 2)]


def test_missed_work_counts_each_ticket_once(spark):
    rows = [
        (1, at(5), "closed", 7, "chat"),
        (1, at(6), "Closed", 7, None),
        (2, at(5), "\tSOLVED \r\n", 7, "chat"),
        (3, at(5), "solved", 7, None),
        (3, at(5), "Solved", 7, "chat"),
        (4, at(5), "open", 7, "chat"),
        (5, at(5), "closed", None, "chat"),
        (6, at(5), None, 7, "chat"),
        (7, at(1), "closed", 7, "chat"),  # the day before the look-back
    ]
    found = missed_finished_work(spark.createDataFrame(rows + rows, TICKETS), dt.date(2018, 3, 10), 9)
    assert {tuple(r) for r in found.collect()} == {(7, 3, 1, 1), (None, 1, 0, 0)}


@pytest.mark.parametrize("empty", [[], [(1, at(1), None, None, None)]])
def test_nothing_finished_nothing_missed(spark, empty):
    assert missed_finished_work(spark.createDataFrame(empty, TICKETS), dt.date(2018, 3, 10), 9).count() == 0
