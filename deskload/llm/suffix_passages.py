"""Find passages that documents repeat word for word, by a sparse suffix array.

Two documents share a passage of ``min_words`` words where suffixes of both begin
with the same ``min_words`` words. Sorting all suffixes of all texts would take many
times the corpus, so seeds narrow them down: runs of ``SEED_WORDS`` words at positions
that the content itself selects (minimisers). Only suffixes that begin with seeds of
several documents are retained.

These are sorted by their first ``min_words`` words, as one hash, and by document.
Suffixes that begin alike are then neighbours, and each is matched with the first of
them in its task. The sort is partitioned by range, so a passage that very many
documents share is spread over tasks, and the few suffixes at the tasks' borders are
matched with each other afterwards. Matches are extended left and right in both texts
as far as they go. Every word of a passage that an earlier document holds is therefore
in a reported passage.

Defined cases: texts shorter than a passage are never reported; rows without an
id are left out; exact copies share one passage as long as the text; passages
repeated within one document only are not reported; repeated rows count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskload.llm.passages import (
    found_passages,
    in_texts,
    one_per_pair,
    selected_positions,
    whole_runs,
    with_first_holder,
)
from deskload.llm.words import minimisers, sequence_hashes
from deskload.llm.working import stored

MATCHES = ("suffix", "doc_id", "pos", "other_id", "other_pos", "border")
SEED_WORDS = 8
WINDOW = 24
#: A shorter passage need not hold a whole window of seeds.
SHORTEST = WINDOW - 1 + SEED_WORDS


def seeds(docs: DataFrame) -> DataFrame:
    """(seed, doc_id, pos) of every selected run of words."""

    def select(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        runs = sequence_hashes(hashes, SEED_WORDS)
        at = minimisers(runs, WINDOW)
        return at, runs[at]

    return selected_positions(docs, "seed", select)


def suffixes(docs: DataFrame, min_words: int) -> DataFrame:
    """(suffix, doc_id, pos): first words of the suffixes that may repeat, and their first seed."""
    held = with_first_holder(stored(seeds(docs), "suffix-seeds"), "seed")
    return in_texts(
        held, docs, "suffix", lambda hashes, known: whole_runs(hashes, known, min_words, SEED_WORDS, WINDOW)
    )


def _sorted_matches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Matches of sorted suffixes with the first one that begins alike.

    ``border`` marks rows that may have matches in other tasks: the first document's
    among those that begin like the first row, and the first one that begins like the last.
    """
    known = None  # first suffix of those that begin like the last row
    for frame in frames:
        suffix, doc, pos = (frame[c].to_numpy() for c in ("suffix", "doc_id", "pos"))
        if not len(suffix):
            continue
        first = np.flatnonzero(np.concatenate([[True], suffix[1:] != suffix[:-1]]))
        run = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(suffix))))
        other_id, other_pos = doc[first], pos[first]
        if known is None:
            opening = suffix[0], doc[0]
        elif known[0] == suffix[0]:
            other_id[0], other_pos[0] = known[1:]
        known = suffix[-1], other_id[-1], other_pos[-1]
        other_id, other_pos = other_id[run], other_pos[run]
        border = (suffix == opening[0]) & (doc == opening[1])
        found = pd.DataFrame(dict(zip(MATCHES, (suffix, doc, pos, other_id, other_pos, border), strict=True)))
        yield found[border | (other_id != doc)]
    if known is not None:
        yield pd.DataFrame([(*known, *known[1:], True)], columns=MATCHES)


def neighbours(suffixes: DataFrame) -> DataFrame:
    """(doc_id, pos, other_id, other_pos) of suffixes that begin alike in two documents."""
    order = ["suffix", "doc_id", "pos"]
    sorted_suffixes = suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
    types = ("long", "long", "int", "long", "int", "boolean")
    schema = ", ".join(map(" ".join, zip(MATCHES, types, strict=True)))
    found = stored(sorted_suffixes.mapInPandas(_sorted_matches, schema), "suffix-matches", tidy=True)
    # A few rows per task.
    first = F.min(F.struct("doc_id", "pos")).over(Window.partitionBy("suffix"))
    borders = found.where("border").withColumn("first", first)
    borders = borders.select("doc_id", "pos", F.col("first.doc_id").alias("other_id"), F.col("first.pos").alias("other_pos"))
    return found.where("NOT border").select(borders.columns).union(borders.where("doc_id <> other_id"))


def extend(a: np.ndarray, b: np.ndarray, matches: np.ndarray, min_words: int):
    """Longest equal runs of words around the matches."""
    for shift in np.unique(matches[:, 1] - matches[:, 0]).tolist():
        low, high = max(0, -shift), min(len(a), len(b) - shift)
        differ = np.flatnonzero(a[low:high] != b[low + shift : high + shift]) + low
        differ = np.concatenate([[low - 1], differ, [high]])
        at = matches[matches[:, 1] - matches[:, 0] == shift, 0]
        for i in np.unique(np.searchsorted(differ, at)).tolist():
            start, end = int(differ[i - 1]) + 1, int(differ[i])
            if end - start >= min_words:
                yield start, end - start, start + shift, 1.0


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Passages of ``doc_id`` that ``other_id``, a document with a smaller id, holds too.

    ``start`` and ``other_start`` are word positions and ``size`` counts words.
    """
    if min_words < SHORTEST:
        raise ValueError(f"passages of at least {SHORTEST} words can be found")
    matches = neighbours(stored(suffixes(docs, min_words), "suffixes", tidy=True))
    pairs = stored(one_per_pair(matches), "suffix-pairs", tidy=True)
    return found_passages(pairs, docs, lambda a, b, m: extend(a, b, m, min_words))
