"""Find stretches of text that repeat the same few words over and over, and collapse them.

Such runs come from broken crawls, log output and generators stuck in a loop. A run is
a stretch of words in which words ``period`` apart are equal, at least ``repeats``
periods long, that no neighbouring word extends.

They are read off a text's maximal pairs: two places that begin with the same words and
differ both before and after them. Suffixes are sorted, and the intervals of suffixes
that share their first words are joined from the deepest up. Each interval keeps the
places of its suffixes with the word left of each, its class. Where two intervals join,
the words after two places differ; where their classes differ too, the pair is maximal.
A pair whose places are close enough for the shared words to overlap is exactly one run,
from the first place to the end of the second one's shared words. Only neighbouring
places are compared: one in between would mean a shorter period.

Each text is searched by itself, so the work follows the text and needs no shuffle.

Defined cases: words are separated by ASCII white space and compared as they are; null
and blank texts have no words and no runs; every row is kept, repeated ones too.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 6
REPEATS = 4
RUN = "array<struct<start: bigint, length: bigint, period: bigint>>"


def sorted_suffixes(ids: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the suffixes start, in order, and how many words each shares with the one before.

    Both are empty if no two suffixes share ``least`` words.
    """
    n, length = len(ids), 1
    ranks = [ids]  # by the power of two of words that they compare
    while length < n:
        follows = np.zeros(n, np.int64)
        follows[: n - length] = ranks[-1][length:] + 1
        keys = ranks[-1] * (n + 1) + follows
        order = np.argsort(keys)
        new = np.diff(keys[order]) != 0
        rank = np.zeros(n, np.int64)
        rank[order[1:]] = np.cumsum(new)
        length *= 2
        if new.all():
            break
        ranks.append(rank)
    if 2 * 2 ** (len(ranks) - 1) <= least or n < 2:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    one, other = order[:-1].copy(), order[1:].copy()
    for power in range(len(ranks) - 1, -1, -1):
        inside = np.maximum(one, other) < n
        same = inside & (ranks[power][one * inside] == ranks[power][other * inside])
        one += same << power
        other += same << power
    return order, np.concatenate([[0], other - order[1:]])


def periodic_runs(
    ids: np.ndarray, min_words: int = MIN_WORDS, repeats: int = REPEATS
) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of a text given as word numbers from 0, in order."""
    least = min(max(min_words, repeats * p) - p for p in range(1, min_words + 1))
    order, shared = sorted_suffixes(ids, least)
    places, before, found = order.tolist(), [-1, *ids.tolist()], []

    def joined(one: list[int], other: list[int], depth: int) -> list[int]:
        few, many = (one, other) if len(one) < len(other) else (other, one)
        for x, left, right in zip(few, [-1, *few], [*few[1:], len(before)], strict=False):
            at = bisect(many, x)
            for y in many[max(at - 1, 0) : at + 1]:
                if not left < y < right:
                    continue
                period = abs(x - y)
                if depth + period >= max(min_words, repeats * period) and before[x] != before[y]:
                    found.append((min(x, y), depth + period, period))
        for x in few:
            insort(many, x)
        return many

    deep = np.flatnonzero(shared >= least)
    for cluster in np.split(deep, np.flatnonzero(np.diff(deep) > 1) + 1):
        open_intervals: list[tuple[int, list[int]]] = []
        for rank in [*cluster.tolist(), None]:
            depth = 0 if rank is None else int(shared[rank])
            last = [places[(cluster[-1] if rank is None else rank - 1)]] if len(cluster) else []
            while open_intervals and open_intervals[-1][0] >= depth and last:
                below, members = open_intervals.pop()
                last = joined(members, last, below)
            if rank is not None:
                open_intervals.append((depth, last))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _collapsed(texts: Iterator[pd.Series], min_words: int, repeats: int) -> Iterator[pd.DataFrame]:
    for batch in texts:
        rows = []
        for text in batch:
            words = text.encode().split() if text else []
            numbers: dict[bytes, int] = {}
            ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
            runs = periodic_runs(ids, min_words, repeats)
            if runs:
                edges = np.zeros(len(words) + 1, np.int64)
                for start, length, period in runs:
                    edges[start + period] += 1
                    edges[start + length] -= 1
                words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
            starts, lengths, periods = map(list, zip(*runs, strict=True)) if runs else ([], [], [])
            rows.append((starts, lengths, periods, b" ".join(words).decode()))
        yield pd.DataFrame(rows, columns=["start", "length", "period", "text"])


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, repeats: int = REPEATS) -> DataFrame:
    """(record, runs, text): every row of ``docs`` with its runs, and its words without repeats.

    ``runs`` is an array of RUN in text order, in word positions from 0. ``text`` keeps the
    first period of each run and all other words, joined by single spaces.
    """

    @F.pandas_udf("start array<bigint>, length array<bigint>, period array<bigint>, text string")
    def collapsed(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        return _collapsed(texts, min_words, repeats)

    rest = [c for c in docs.columns if c != "text"]
    found = docs.select(F.struct(*rest).alias("record"), collapsed("text").alias("found"))
    runs = F.arrays_zip("found.start", "found.length", "found.period").cast(RUN)
    return found.select("record", runs.alias("runs"), "found.text")
