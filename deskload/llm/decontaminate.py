"""Find benchmark items inside documents.

A document is compared with an item through windows of the item's own length in
words. Windows and items get SimHash fingerprints of their word shingles; blocks
of the fingerprints find every pair within a Hamming radius, and the exact
similarity of the weighted shingles (weight: how often one occurs) decides.

Fingerprinting every window of every length would multiply the corpus. Two
similar sequences share most shingles, so only windows that hold enough shingles
of items of their length are fingerprinted. A bitmap of fixed size answers that,
however large the benchmark is; it can let too much through, never too little.
Of overlapping windows, those with fewer such shingles than the next are left out.

Defined cases: items and documents without words match nothing; items shorter
than a shingle match as a whole; an item repeated in a document is reported at
its best place; repeated rows are reported once; null ids are reported as null.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskload.llm.words import sequence_hashes, word_hashes, words

BITMAP_BITS = 1 << 24
CHUNK_BITS = 1 << 15  # what Spark's bitmap functions put in one row
BLOCKS, BLOCK_BITS = 4, 16
#: Each side tries all changes of up to this many bits in a block.
SIDE_BITS = 2
#: Pairs up to this distance differ in at most 2 * SIDE_BITS bits of some block.
RADIUS = BLOCKS * (2 * SIDE_BITS + 1) - 1


def _places(shingles: np.ndarray, size: int) -> np.ndarray:
    """Bitmap places of shingles for items of ``size`` words; 0 stands for any size."""
    mixed = (shingles + np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(40)).astype(np.int64)


def _numbered(shingles: np.ndarray) -> np.ndarray:
    """Tells repeats apart, so that sets of the results compare like weighted shingles."""
    order = np.argsort(shingles, kind="stable")
    run = shingles[order]
    starts = np.flatnonzero(np.append(True, run[1:] != run[:-1]))
    repeat = np.arange(len(run)) - np.repeat(starts, np.diff(np.append(starts, len(run))))
    out = shingles.copy()
    out[order] += repeat.astype(np.uint64)
    return out.view(np.int64)


def _simhash(shingles: np.ndarray) -> int:
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(shingles), bitorder="little").view("<i8")[0])


def _item_prints(frames: Iterator[pd.DataFrame], shingle: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for item_id, text in zip(frame["item_id"], frame["text"], strict=True):
            hashes = word_hashes(words(text))
            if len(hashes):
                s = sequence_hashes(hashes, min(shingle, len(hashes)))
                places = np.unique(np.append(_places(s, 0), _places(s, len(hashes))))
                rows.append((item_id, len(hashes), _simhash(s), _numbered(s), places))
        yield pd.DataFrame(rows, columns=["item_id", "size", "print", "shingles", "places"])


def _windows(
    frames: Iterator[pd.DataFrame], bitmap: np.ndarray, sizes: list[int], shingle: int, least: float
) -> Iterator[pd.DataFrame]:
    """Windows of each size that hold at least the share ``least`` of known shingles."""

    def known(s: np.ndarray, size: int) -> np.ndarray:
        at = _places(s, size)
        return bitmap[at >> 3] >> (at & 7) & 1

    lengths = sorted({min(shingle, size) for size in sizes})
    for frame in frames:
        rows = []
        for doc_id, text in zip(frame["doc_id"], frame["text"], strict=True):
            hashes = word_hashes(words(text))
            for length in lengths:
                s = sequence_hashes(hashes, length)
                fitting = [z for z in sizes if min(shingle, z) == length and z <= len(hashes)]
                if not fitting or known(s, 0).sum() < least * (fitting[0] - length + 1):
                    continue
                for size in fitting:
                    n = size - length + 1
                    total = np.append(0, np.cumsum(known(s, size), dtype=np.int64))
                    held = total[n:] - total[:-n]
                    around = np.concatenate([[-1], held, [-1]])
                    best = (held >= around[:-2]) & (held >= around[2:]) & (held >= least * n)
                    for start in np.flatnonzero(best).tolist():
                        w = s[start : start + n]
                        rows.append((doc_id, start, size, _simhash(w), _numbered(w)))
        yield pd.DataFrame(rows, columns=["doc_id", "start", "size", "print", "shingles"])


def _blocks(fingerprint: Column) -> Column:
    """Each block of the fingerprint with all changes of up to SIDE_BITS bits."""
    changes = [
        sum(1 << b for b in bits)
        for n in range(SIDE_BITS + 1)
        for bits in combinations(range(BLOCK_BITS), n)
    ]
    near = F.array(*map(F.lit, changes))

    def block(i: int) -> Column:
        value = F.shiftright(fingerprint, BLOCK_BITS * i).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))
        return F.transform(near, lambda change: value.bitwiseXOR(change) + (i << BLOCK_BITS))

    return F.flatten(F.array(*map(block, range(BLOCKS))))


def benchmark_matches(
    docs: DataFrame, items: DataFrame, *, shingle: int = 5, similarity: float = 0.8
) -> DataFrame:
    """(doc_id, item_id, start, size, similarity) of items found in documents.

    ``start`` and ``size`` count words. One row per document and item.
    """
    prints = items.select("item_id", "text").mapInPandas(
        lambda rows: _item_prints(rows, shingle),
        "item_id long, size int, print long, shingles array<long>, places array<long>",
    )
    place = F.explode("places").alias("place")
    chunks = (
        prints.select(place)
        .groupBy(F.expr(f"place div {CHUNK_BITS}").alias("chunk"))
        .agg(F.bitmap_construct_agg(F.col("place") % CHUNK_BITS).alias("bits"))
        .collect()  # a bitmap of fixed size, whatever the number of items
    )
    bitmap = np.zeros(BITMAP_BITS // 8, np.uint8)
    for chunk, bits in chunks:
        bitmap[chunk * len(bits) : (chunk + 1) * len(bits)] = np.frombuffer(bits, np.uint8)
    sizes = sorted(r[0] for r in prints.select("size").distinct().collect())

    windows = docs.select("doc_id", "text").mapInPandas(
        lambda rows: _windows(rows, bitmap, sizes, shingle, similarity),
        "doc_id long, start int, size int, print long, shingles array<long>",
    )
    near = windows.select("*", F.explode(_blocks(F.col("print"))).alias("block"))
    wanted = prints.select(
        "item_id",
        "size",
        F.col("print").alias("item_print"),
        F.col("shingles").alias("item_shingles"),
        F.explode(_blocks(F.col("print"))).alias("block"),
    )
    shared = F.size(F.array_intersect("shingles", "item_shingles"))
    either = F.size(F.array_union("shingles", "item_shingles"))
    return (
        near.join(wanted, ["size", "block"])
        .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
        .withColumn("similarity", shared / either)
        .where(F.col("similarity") >= similarity)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("similarity", (-F.col("start")).alias("early"), "size")).alias("best"))
        .select("doc_id", "item_id", (-F.col("best.early")).alias("start"), "best.size", "best.similarity")
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item, with or without an id."""
    row = F.xxhash64("doc_id", "text")
    found = benchmark_matches(docs.select(row.alias("doc_id"), "text"), items)
    held = found.select(F.col("doc_id").alias("held")).distinct()
    return docs.join(held, row == F.col("held"), "left_anti").select(docs.columns)
