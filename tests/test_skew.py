"""A hot agent with a third of all rows: results stay exact and the work stays spread."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import random
from collections import defaultdict

from deskload.config import ScoreSettings
from deskload.operators import series as S

AS_OF = dt.date(2018, 4, 1)
SETTINGS = ScoreSettings(AS_OF, 63, 7)


def brute_force_counts(rows):
    """Distinct ids per (agent, status, interval) with shared edge days, by enumeration."""
    start = AS_OF - dt.timedelta(days=63)
    ids = defaultdict(set)
    for ticket, day, agent, status in rows:
        if agent is None:
            continue
        for i in range(9):
            lo, hi = start + dt.timedelta(days=7 * i), start + dt.timedelta(days=7 * (i + 1))
            if lo <= day <= hi:
                ids[(agent, status, i)].add(ticket)
    return {k: len(v) for k, v in ids.items()}


def test_hot_agent_counts_are_exact(spark):
    rng = random.Random(11)
    rows = []
    for n in range(9000):
        agent = 1 if n % 3 == 0 else rng.randint(2, 60)
        day = AS_OF - dt.timedelta(days=rng.randint(-3, 70))
        rows.append((rng.randint(1, 2500), day, agent, rng.choice(["closed", "solved"])))
    rows += rows[:500]  # repeated loads
    rows.append((99999, AS_OF, None, "closed"))
    df = spark.createDataFrame(rows, "id long, updated date, assignee_id long, status string").repartition(7)
    start = AS_OF - dt.timedelta(days=63)
    counts = S.dense_grid_counts(df, "assignee_id", ("status",), start, 9, 7)
    got = {
        (r["assignee_id"], r["status"], i): n
        for r in counts.collect()
        for i, n in enumerate(r["counts"])
        if n
    }
    assert got == brute_force_counts(rows)


def test_first_count_shuffle_is_keyed_by_the_ticket_too(spark):
    df = spark.createDataFrame(
        [(1, AS_OF, 1, "closed")], "id long, updated date, assignee_id long, status string"
    )
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        S.dense_series(df, SETTINGS).explain("formatted")
    exchanges = [line for line in out.getvalue().splitlines() if "hashpartitioning(" in line]
    assert any("id#" in line and "interval_index" in line for line in exchanges), exchanges


def test_sparse_counts_with_random_days_are_exact(spark):
    rng = random.Random(5)
    rows = []
    for n in range(6000):
        agent = 1 if n % 3 == 0 else rng.randint(2, 30)
        day = AS_OF - dt.timedelta(days=rng.randint(-5, 70))
        channel = rng.choice(["email", "chat", "Email", None])
        rows.append((rng.randint(1, 1500), day, agent, rng.choice(["closed", "solved"]), channel))
    df = spark.createDataFrame(rows, "id long, updated date, assignee_id long, status string, channel string")
    expected = defaultdict(set)
    for ticket, day, agent, status, channel in rows:
        age = (AS_OF - day).days
        if channel is not None and 0 <= age < 63:
            expected[(agent, status, channel, age // 7)].add(ticket)
    got = {tuple(r[:4]): r[4] for r in S.sparse_counts(df, SETTINGS).collect()}
    assert got == {k: len(v) for k, v in expected.items()}
