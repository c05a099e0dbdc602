"""Periodic runs against a search of every period, and what collapsing leaves."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from deskload.llm.periodic_runs import collapse_runs, periodic_runs


def _all_runs(ids):
    """Longest stretches of each period; a stretch keeps its smallest period."""
    smallest = {}
    for period in range(1, len(ids)):
        start = 0
        while start + period < len(ids):
            end = start + period
            while end < len(ids) and ids[end] == ids[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                smallest.setdefault((start, end - start), period)
            start = end - period + 1
    return sorted((start, length, period) for (start, length), period in smallest.items())


def _numbered(values):
    seen = {}
    return np.array([seen.setdefault(v, len(seen)) for v in values], np.int64)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_short_alphabets(values):
    assert periodic_runs(_numbered(values)) == _all_runs(values)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=4), st.integers(1, 9)), max_size=8))
def test_repeated_phrases(phrases):
    values = [v for phrase, times in phrases for v in phrase * times]
    assert periodic_runs(_numbered(values)) == _all_runs(values)


def test_a_multiple_of_the_period_is_no_run():
    values = [1, 0, 0, 0] * 7 + [1] + [1, 0, 0, 0] * 9 + [1]
    assert periodic_runs(_numbered(values)) == [(0, 29, 4), (29, 37, 4)]


def test_long_texts():
    assert periodic_runs(np.zeros(200_000, np.int64)) == [(0, 200_000, 1)]
    line = [1, 2, 3, 4, 5, 6, 7]
    values = [v for i in range(20_000) for v in (*line, i + 10)]  # a frequent line, but no run
    assert periodic_runs(_numbered(values)) == []


def test_collapsed_texts(spark, make_docs, odd_texts):
    echo = "a b " + "ha  ho\t" * 5 + "\nend  x"
    docs = make_docs([*odd_texts, (20, echo), (21, "No " * 6), (21, "No " * 6), (22, "no " * 5)])
    found = {}
    for r in collapse_runs(docs).collect():
        found.setdefault(r.record.doc_id, []).append(([tuple(x) for x in r.runs], r.text))
    assert found[20] == [([(2, 10, 2)], "a b ha ho end  x")]
    assert found[21] == [([(0, 6, 1)], "No")] * 2
    assert found[22] == [([], "no no no no no")]
    assert found[0] == found[1] == found[2] == [([], "")]
    assert found[7] == [([(0, 60_000, 2)], "long text")]
    assert len(found[None]) == 1


def test_empty_table(make_docs):
    assert collapse_runs(make_docs([])).collect() == []
