"""Alerts for tickets that nobody changes equal a plain search, whatever the batches."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pyarrow.parquet as pq

from deskload.streaming import jobs, stale
from deskload.streaming.feed import CHANGE_SCHEMA

from helpers import rows_of

START = dt.datetime(2018, 1, 1)
WAIT = dt.timedelta(days=7)


def expected_alerts(events):
    """``events`` are rows in the order of the feed's columns; copies share change_id."""
    events = {e[0]: e for e in events}.values()
    until, tickets = max((e[4] for e in events), default=None), {}
    for e in events:
        tickets.setdefault(e[1], []).append(e)
    found = Counter()
    for ticket, rows in tickets.items():
        rows.sort(key=lambda e: (e[4], e[0]))
        for i, event in enumerate(rows):
            _, _, op, changed, _, _, status, agent, channel = max(rows[: i + 1], key=lambda e: (e[3], e[0]))
            due = event[4] + WAIT
            late = i + 1 == len(rows) or rows[i + 1][4] > due
            if late and due <= until and op != "delete" and status in ("new", "open", "pending", "hold"):
                found[ticket, due, changed, status, agent, channel] += 1
    return found


def made_up_events(rng, n):
    """Arrivals on whole days, so that many fall on one instant or exactly a week apart."""
    rows = []
    for i in range(n):
        received = START + dt.timedelta(days=i * 60 // n)
        changed = received - dt.timedelta(days=rng.choice((0, 0, 0, 1, 9)))
        op = rng.choice(("insert", "update", "update", "delete"))
        state = (rng.choice(("open", "hold", "closed", "Open")), rng.choice((1, None)), rng.choice(("chat", None)))
        rows.append((rng.randrange(10**9), rng.randrange(n // 4), op, changed, received, None, *(state if op != "delete" else (None,) * 3)))
    return rows


def test_alerts_equal_a_plain_search_in_any_batches(spark, scratch):
    rng = random.Random(3)
    events = made_up_events(rng, 240)
    want = expected_alerts(events)
    assert len(want) > 40
    # Cuts that part events of one instant; every batch brings copies of older rows.
    for name, cuts in (("one", [0, 240]), ("many", [0, 50, 51, 130, 240])):
        for batch, (low, high) in enumerate(zip(cuts, cuts[1:], strict=False)):
            rows = events[low:high] + rng.sample(events[:high], high // 5)
            df = spark.createDataFrame(rows, CHANGE_SCHEMA)
            stale.alert_batch(df, batch, f"{scratch}/{name}", 7, compact_every=2)
            if batch == 2:  # replayed after a failure
                stale.alert_batch(df, batch, f"{scratch}/{name}", 7, compact_every=2)
            assert rows_of(stale.read_alerts(spark, f"{scratch}/{name}", 7)) == expected_alerts(events[:high])


def test_job_resumes_where_it_stopped(spark, sf001, scratch):
    table = pq.read_table(f"{sf001}/ticket_changes.parquet").sort_by("received_at")
    half = table.num_rows // 2
    os.makedirs(f"{scratch}/landed")
    for i, part in enumerate((table.slice(0, half), table.slice(half))):
        pq.write_table(part, f"{scratch}/landed/ticket_changes-{i}.parquet")
        got = jobs.stream_stale_tickets(spark, f"{scratch}/landed", f"{scratch}/state")
    rows = [tuple(r[c] for c in CHANGE_SCHEMA.names) for r in table.to_pylist()]
    assert rows_of(got) == expected_alerts(rows)
    assert rows_of(jobs.stream_stale_tickets(spark, sf001)) == expected_alerts(rows)


def test_empty_feed(spark, scratch):
    stale.alert_batch(spark.createDataFrame([], CHANGE_SCHEMA), 0, scratch, 7)
    assert stale.read_alerts(spark, scratch, 7).count() == 0
