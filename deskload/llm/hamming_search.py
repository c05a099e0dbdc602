"""Exact nearest neighbours of binary codes, by multi-index hashing.

A vector's code has one bit per dimension: whether the value is positive. Codes
are indexed by each of their four 16-bit segments. A search looks up the query's
segments with no bit changed, then with one, two and so on. After all segments
are searched to radius ``r``, every code within ``4 * (r + 1) - 1`` bits has been
seen, so the search ends once the k-th best verified distance is no larger.

The index is cut into blocks by a hash of the code; every block answers all
queries by itself and returns its best ``k``, which are then merged. Queries
travel to the blocks packed into arrays, and neither side is ever one task's.
Equal codes are searched once and keep their ``k + 1`` smallest ids, which is all
a result can use, so a vector repeated millions of times costs one code.

Defined cases: null vectors and rows without an id are left out; nulls, NaNs and
zeros in a vector give a zero bit; vectors may have up to 64 dimensions; ties in
distance go to the smaller id; a vector is not its own neighbour; a repeated id
counts once; with fewer than ``k`` other vectors, all of them are returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import window as W

from deskload.llm.working import stored

SEGMENTS, SEGMENT_BITS = 4, 16
INDEX_CODES = 1 << 16  # codes per index block
QUERY_CODES = 1 << 10  # queries per packed array
AT_ONCE = 32  # queries searched together, which bounds the candidates in memory

_CHANGES = [
    np.array([sum(1 << b for b in bits) for bits in combinations(range(SEGMENT_BITS), n)], np.int64)
    for n in range(SEGMENT_BITS + 1)
]


def binary_code(vector: Column) -> Column:
    """64-bit code of a vector: bit i is set when value i is positive."""
    bits = F.transform(
        vector, lambda x, i: F.when((x > 0) & ~F.isnan(x), F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long"))
    )
    return F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))


def nearest_codes(codes: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query: its position, the positions of its ``k`` nearest codes, and their distances.

    Codes at the k-th distance are all returned, so that ids can settle ties.
    """
    segments = [(codes >> np.uint64(SEGMENT_BITS * s) & np.uint64(0xFFFF)).astype(np.int64) for s in range(SEGMENTS)]
    orders = [np.argsort(s, kind="stable") for s in segments]
    starts = [np.searchsorted(s[o], np.arange((1 << SEGMENT_BITS) + 1)) for s, o in zip(segments, orders, strict=True)]
    for first in range(0, len(queries), AT_ONCE):
        asked = queries[first : first + AT_ONCE]
        live = np.arange(len(asked))
        seen = np.zeros((len(asked), len(codes)), bool)
        for radius in range(SEGMENT_BITS + 1):
            for s in range(SEGMENTS):
                value = (asked[live] >> np.uint64(SEGMENT_BITS * s) & np.uint64(0xFFFF)).astype(np.int64)
                keys = (value[:, None] ^ _CHANGES[radius]).ravel()
                begin, size = starts[s][keys], starts[s][keys + 1] - starts[s][keys]
                owner = np.repeat(np.repeat(live, len(_CHANGES[radius])), size)
                inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                seen[owner, orders[s][np.repeat(begin, size) + inside]] = True
            covered = SEGMENTS * (radius + 1) - 1
            for q in live.copy():
                found = np.flatnonzero(seen[q])
                apart = np.bitwise_count(codes[found] ^ asked[q]).astype(np.int64)
                enough = min(k, len(codes))
                if len(found) < enough:
                    continue
                kth = np.partition(apart, enough - 1)[enough - 1]
                if kth <= covered or len(found) == len(codes):
                    near = apart <= kth
                    yield first + int(q), found[near], apart[near]
                    live = live[live != q]
            if not live.size:
                break


def _search(frames: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for codes, queries in zip(frame["codes"], frame["queries"], strict=True):
            index, asked = np.asarray(codes, np.int64), np.asarray(queries, np.int64)
            parts = [
                pd.DataFrame({"query": asked[q], "code": index[at], "distance": apart})
                for q, at, apart in nearest_codes(index.view(np.uint64), asked.view(np.uint64), k)
            ]
            if parts:
                yield pd.concat(parts)


def hamming_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, distance): the ``k`` nearest of ``vectors`` for each query.

    Both tables have vec_id and embedding.
    """

    def coded(df: DataFrame) -> DataFrame:
        known = df.where("vec_id IS NOT NULL AND embedding IS NOT NULL")
        return known.select("vec_id", binary_code(F.col("embedding")).alias("code")).distinct()

    by_id = W.Window.partitionBy("code").orderBy("vec_id")
    index = stored(
        coded(vectors).withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= k + 1),
        "codes",
    )
    asked = stored(coded(queries), "query-codes")
    codes = index.where("place = 1").select("code")
    blocks = max(1, -(-codes.count() // INDEX_CODES))
    packs = max(1, -(-asked.select("code").distinct().count() // QUERY_CODES))

    packed = codes.groupBy(F.pmod(F.xxhash64("code"), F.lit(blocks)).alias("block")).agg(
        F.collect_list("code").alias("codes")
    )
    questions = (
        asked.select(F.col("code").alias("query"))
        .distinct()
        .groupBy(F.pmod(F.xxhash64("query"), F.lit(packs)).alias("pack"))
        .agg(F.collect_list("query").alias("queries"))
        .select("queries", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    )
    found = (
        questions.join(packed, "block")
        .select("codes", "queries")
        .repartition(blocks * packs)
        .mapInPandas(lambda rows: _search(rows, k + 1), "query long, code long, distance int")
    )
    # Of each block's codes only the k + 1 nearest overall can hold a result.
    nearest = W.Window.partitionBy("query").orderBy("distance")
    found = found.withColumn("order", F.rank().over(nearest)).where(F.col("order") <= k + 1)
    ids = found.join(index, "code").select("query", "vec_id", "distance")
    closest = W.Window.partitionBy("query").orderBy("distance", "vec_id")
    best = ids.withColumn("order", F.row_number().over(closest)).where(F.col("order") <= k + 1)
    ranked = W.Window.partitionBy("query_id").orderBy("distance", "vec_id")
    return (
        asked.toDF("query_id", "query")
        .join(best, "query")
        .where("query_id <> vec_id")
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "distance")
    )
