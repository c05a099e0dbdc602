"""Random histories: both scorers equal a brute-force scorer written from the rules."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from hypothesis import given, settings, strategies as st

from deskload.config import ScoreSettings
from deskload.functions.student_t import t_critical
from deskload.operators import series as S
from deskload.operators.scoring import METHODS, dense_scored, sparse_scored

AS_OF = dt.date(2018, 4, 1)
SETTINGS = ScoreSettings(AS_OF, 63, 7)
N = 9


def r2(x: float) -> float:
    return float(np.rint(np.float64(x) * 100) / 100)


def p2(x: float) -> float:
    return round(float(x), 2)


def rate(lo, hi, c):
    if lo is None or hi is None:
        return 2
    if lo == 0 and hi == 0 and c == 0:
        return 0
    if 0 <= c < lo:
        return 0
    if lo <= c <= hi:
        return 1
    return 2


def dense_expected(history, current):
    mean = sum(history) / (N - 1)
    median = float(np.median(history))
    m = r2(mean)
    variance = r2(r2(sum(r2((x - m) * (x - m)) for x in history)) / (N - 1))
    std = p2(math.sqrt(variance))
    sem = p2(std / math.sqrt(N))
    out = {}
    for name, (robust, alpha) in METHODS.items():
        centre = median if robust else mean
        half = sem if alpha is None else t_critical(alpha, N - 2) * std / math.sqrt(N - 1)
        out[name] = rate(int(centre - half), int(centre + half), current)
    return out


def sparse_expected(history, current):
    h = [x for x in history if x > 0]
    k = len(h)
    out = {}
    for name, (robust, alpha) in METHODS.items():
        centre = 0.0 if k == 0 else (float(np.median(h)) if robust else sum(h) / k)
        std = math.sqrt(sum((x - centre) ** 2 for x in h) / (N - 1))
        sem = std / math.sqrt(N)
        if alpha is None:
            lo, hi = centre - sem, centre + sem
        elif k < 2:
            lo = hi = None
        else:
            half = t_critical(alpha, k - 1) * std / math.sqrt(k)
            lo, hi = centre - half, centre + half
        out[name] = rate(lo, hi, current)
    return out


histories = st.lists(
    st.tuples(st.lists(st.integers(0, 25), min_size=8, max_size=8), st.integers(0, 25)),
    min_size=1,
    max_size=6,
)


@settings(max_examples=15, deadline=None)
@given(agents=histories)
def test_scorers_equal_brute_force(spark, agents):
    rows, next_id = [], 1
    for agent, (history, current) in enumerate(agents):
        for i, n in enumerate([*history, current]):
            # Mid-interval days: dense interval i and sparse bucket 8 - i, away from any edge.
            day = AS_OF - dt.timedelta(days=60 - 7 * i)
            for _ in range(n):
                rows.append((next_id, day, agent, "closed", "email"))
                next_id += 1
    # A ticket outside the window keeps every agent in the grid even when all counts are 0.
    for agent in range(len(agents)):
        rows.append((next_id, AS_OF - dt.timedelta(days=400), agent, "closed", "email"))
        next_id += 1
    df = spark.createDataFrame(rows, "id long, updated date, assignee_id long, status string, channel string")
    dense = {r["assignee_id"]: r for r in dense_scored(S.dense_series(df, SETTINGS), N, METHODS).collect()}
    sparse = {r["assignee_id"]: r for r in sparse_scored(S.sparse_series(df, SETTINGS), N, METHODS).collect()}
    assert set(dense) == set(range(len(agents)))
    assert set(sparse) == {a for a, (_, c) in enumerate(agents) if c > 0}
    for agent, (history, current) in enumerate(agents):
        assert {m: dense[agent][m] for m in METHODS} == dense_expected(history, current)
        if current > 0:
            assert {m: sparse[agent][m] for m in METHODS} == sparse_expected(history, current)
