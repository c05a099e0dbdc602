"""What the two passage finders share: where to look, and both texts side by side."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskload.llm.words import sequence_hashes, window_minimisers, word_hashes, words
from deskload.llm.working import stored

PASSAGE = "start int, size int, other_start int, similarity double"


def with_texts(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """``pairs`` (doc_id, other_id, ...) with the columns text and other_text."""
    # The same table on both sides of both joins: its shuffle is written once and read twice.
    texts = docs.select(F.col("doc_id").alias("id"), F.col("text").alias("body"))
    one, other = texts.alias("one"), texts.alias("other")
    return (
        pairs.join(one, F.col("doc_id") == F.col("one.id"))
        .join(other, F.col("other_id") == F.col("other.id"))
        .select(*pairs.columns, F.col("one.body").alias("text"), F.col("other.body").alias("other_text"))
    )


def hashes_of(text: str | None) -> np.ndarray:
    return word_hashes(words(text))


def selected_positions(
    docs: DataFrame, value: str, select, *given: str, more: tuple[str, ...] = ()
) -> DataFrame:
    """(``value``, doc_id, pos, ``more``) for the word positions that ``select`` picks in each text.

    ``select`` gets a text's word hashes and the columns ``given``, and returns
    positions, their values and one array for each column of ``more``.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rest = [frame[c] for c in given]
            found = [select(hashes_of(text), *r) for text, *r in zip(frame["text"], *rest, strict=True)]
            if found:
                yield pd.DataFrame(
                    {
                        value: np.concatenate([f[1] for f in found]).view(np.int64),
                        "doc_id": np.repeat(frame["doc_id"].to_numpy(), [len(f[0]) for f in found]),
                        "pos": np.concatenate([f[0] for f in found]),
                    }
                    | {
                        name: np.concatenate([f[i] for f in found]).view(np.int64)
                        for i, name in enumerate(more, 2)
                    }
                )

    known = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", *given)
    return known.mapInPandas(run, ", ".join([f"{value} long, doc_id long, pos int", *(f"{m} long" for m in more)]))


def with_first_holder(found: DataFrame, value: str, *more: str) -> DataFrame:
    """Rows of ``found`` whose value several documents hold, with its first holder.

    ``found`` has ``value``, doc_id, pos and ``more``. The first holder, the document with
    the smallest id, is in other_id, other_pos and so on; ``places`` counts the rows.
    """
    first = found.groupBy(value).agg(
        F.min(F.struct("doc_id", "pos", *more)).alias("first"),
        F.max("doc_id").alias("last_id"),
        F.count("*").alias("places"),
    )
    first = first.where("first.doc_id < last_id").select(
        value,
        F.col("first.doc_id").alias("other_id"),
        *(F.col(f"first.{c}").alias(f"other_{c}") for c in ("pos", *more)),
        "places",
    )
    return found.join(first, value)


def in_texts(places: DataFrame, docs: DataFrame, value: str, select, more: tuple[str, ...] = ()) -> DataFrame:
    """Like ``selected_positions``; ``select`` also gets the text's positions in ``places``."""
    known = places.groupBy("doc_id").agg(F.collect_set("pos").alias("known"))
    return selected_positions(docs.select("doc_id", "text").join(known, "doc_id"), value, select, "known", more=more)


def whole_runs(
    hashes: np.ndarray, known: np.ndarray, min_words: int, seed_words: int, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """The first seed and the hash of each run of ``min_words`` words with only ``known`` seeds.

    Which seeds a run has depends on its own words alone, so equal runs have equal ones.
    """
    seeds = window_minimisers(sequence_hashes(hashes, seed_words), window)
    span = min_words - seed_words - window + 2  # windows in a run
    unknown = np.append(0, np.cumsum(~np.isin(seeds, known)))
    at = np.flatnonzero(unknown[span:] == unknown[:-span])
    return seeds[at], sequence_hashes(hashes, min_words)[at]


def found_passages(pairs: DataFrame, docs: DataFrame, find, parts: int = 1) -> DataFrame:
    """(doc_id, other_id, start, size, other_start, similarity) of all passages.

    ``pairs`` has doc_id, other_id and ``matches``, an array of (pos, other_pos).
    ``find`` gets both texts' word hashes and the matches as an array, and
    returns rows of PASSAGE. A whole text travels with each pair, so many pairs are
    best taken in several ``parts``, one after the other, which bounds the disk they need.
    """
    if parts > 1:
        part = F.pmod(F.xxhash64("doc_id"), F.lit(parts))
        each = (found_passages(pairs.where(part == i), docs, find) for i in range(parts))
        return reduce(DataFrame.union, [stored(found, "passages", tidy=True) for found in each])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in PASSAGE.split(", ")]
        last, other = (None, None), np.empty(0)
        for frame in frames:
            rows = []
            for r in frame.itertuples():
                if last[0] != r.other_id or last[1] != r.other_text:
                    last, other = (r.other_id, r.other_text), hashes_of(r.other_text)
                matches = np.array([(m["pos"], m["other_pos"]) for m in r.matches], np.int64)
                rows += [(r.doc_id, r.other_id, *p) for p in find(hashes_of(r.text), other, matches)]
            yield pd.DataFrame(rows, columns=["doc_id", "other_id", *names])

    return (
        with_texts(pairs, docs)
        .select("doc_id", "other_id", "text", "other_text", "matches")
        .mapInPandas(run, f"doc_id long, other_id long, {PASSAGE}")
        .distinct()
    )


def one_per_pair(matches: DataFrame, *more: Column) -> DataFrame:
    """Matches (doc_id, pos, other_id, other_pos) gathered per pair of documents, with ``more``.

    An array is no longer than its document has words.
    """
    return matches.groupBy("doc_id", "other_id").agg(
        F.collect_set(F.struct("pos", "other_pos")).alias("matches"), *more
    )
