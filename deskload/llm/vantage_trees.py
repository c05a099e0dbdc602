"""Nearest vectors by inner product, through vantage-point trees.

The vectors are cut into cells around a few of their own, and a cell into shards of a
size that one task can hold. Each shard is a vantage-point tree: a node splits its
vectors by their distance to one of them, and the triangle inequality tells from a
query's distance to that one how near the vectors of either half can be.

Every query is first answered in its own cell. Its k-th best result then bounds what
other cells can add, so most of them are left out wherever vectors form clusters, and
the rest return only what is better. Queries travel to shards in packs, so neither a
busy cell nor many queries meet in one task.

A half is left out if ``relax`` times its least possible distance exceeds that of the k-th
best result. One gives the exact neighbours; greater values leave out more, at some loss.
Vectors that spread evenly over many dimensions lie about equally far from everything, so
hardly anything can be left out for them, whatever the index.

Largest inner product is smallest distance once every vector gets one more value that
makes all of them equally long, and queries get a zero there.

Equal vectors are indexed once with their ``k + 1`` smallest ids, which is all that a
result can use.

Defined cases: vectors that are null, all zeros or hold a null or a value that is not
finite take no part, and neither do those of another length than most; rows without an
id are left out; ties go to the smaller id; a row is not its own neighbour; a repeated
row counts once, and of a repeated query id the smallest vector is asked; with fewer
than ``k`` other vectors, all are returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import window as W

from deskload.llm.working import stored

SHARD = 1 << 13  # vectors in a tree
LEAF = 1 << 8  # vectors that are compared without a further split
CELLS = 1 << 10  # cells at most; larger cells have more shards
PACK = 1 << 11  # queries that meet a shard together
RELAX = 4.0

FOUND = "query_id long, ids array<bigint>, score double"


def grown_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of ``points`` that is a tree, and the distances each node splits at.

    A node is a range of the order. Its first point is the vantage point; the nearer and
    the farther half follow. ``edges`` holds, at its place, both halves' least and
    greatest distance to it.
    """
    order, edges = np.arange(len(points)), np.zeros((len(points), 4))
    ranges = [(0, len(points))]
    while ranges:
        low, high = ranges.pop()
        if high - low <= LEAF:
            continue
        rest = order[low + 1 : high]
        apart = np.linalg.norm(points[rest] - points[order[low]], axis=1)
        half = len(rest) // 2
        split = np.argpartition(apart, half)
        order[low + 1 : high], apart = rest[split], apart[split]
        edges[low] = apart[:half].min(), apart[:half].max(), apart[half:].min(), apart[half:].max()
        ranges += [(low + 1, low + 1 + half), (low + 1 + half, high)]
    return order, edges


def search(
    points: np.ndarray, edges: np.ndarray, names: np.ndarray, asked: np.ndarray, floor: np.ndarray, reach: float, k: int, relax: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, point and inner product of the ``k`` best points for each query.

    ``points`` and ``edges`` are a tree, ``names`` settle ties, ``floor`` has the least
    product that is of use to each query and ``reach`` is the length of the longest vector.
    """
    size = (asked**2).sum(axis=1) + reach**2
    floor = floor.copy()
    best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))

    def compare(low: int, high: int, live: np.ndarray) -> None:
        nonlocal best
        scores = asked[live] @ points[low:high].T
        row, at = np.nonzero(scores >= floor[live, None])
        if not len(row):
            return
        touched = np.zeros(len(asked), bool)
        touched[live[row]] = True
        old = touched[best[0]]
        query = np.concatenate([best[0][old], live[row]])
        point = np.concatenate([best[1][old], low + at])
        score = np.concatenate([best[2][old], scores[row, at]])
        order = np.lexsort((names[point], -score, query))
        query, point, score = query[order], point[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        last = place == k - 1
        floor[query[last]] = score[last]
        kept = place < k
        best = tuple(
            np.concatenate([b[~old], new[kept]]) for b, new in zip(best, (query, point, score), strict=True)
        )

    ranges = [(0, len(points), np.arange(len(asked)), np.zeros(len(asked)))]
    while ranges:
        low, high, live, gap = ranges.pop()
        live = live[relax * gap <= np.sqrt(np.maximum(size[live] - 2 * floor[live], 0)) * (1 + 1e-9)]
        if not len(live):
            continue
        if high - low <= LEAF:
            compare(low, high, live)
            continue
        compare(low, low + 1, live)
        apart = np.sqrt(np.maximum(size[live] - 2 * (asked[live] @ points[low]), 0))
        near_min, near_max, far_min, far_max = edges[low]
        middle = low + 1 + (high - low - 1) // 2
        for start, end, least, most in ((middle, high, far_min, far_max), (low + 1, middle, near_min, near_max)):
            ranges.append((start, end, live, np.maximum(np.maximum(least - apart, apart - most), 0)))
    return best


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), np.float64)


def _levelled(points: np.ndarray, reach: float) -> np.ndarray:
    """``points`` with one more value, which makes all of them ``reach`` long."""
    rest = np.sqrt(np.maximum(reach**2 - (points**2).sum(axis=1), 0))
    return np.column_stack([points, rest])


def _usable(vectors: DataFrame) -> DataFrame:
    odd = "exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('Infinity'))"
    known = vectors.where(f"vec_id IS NOT NULL AND embedding IS NOT NULL AND NOT {odd} AND exists(embedding, x -> x <> 0)")
    return known.select("vec_id", "embedding")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, relax: float = RELAX) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest of ``vectors`` for each query.

    Both tables have vec_id and embedding.
    """
    spark = vectors.sparkSession
    sizes = _usable(vectors).select(
        F.size("embedding").alias("dims"),
        F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")).alias("square"),
    )
    common = sizes.groupBy("dims").agg(F.count("*").alias("n"), F.max("square").alias("square"))
    common = common.agg(F.max(F.struct("n", "dims", "square")).alias("most")).first()["most"]
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    reach, alike = common["square"] ** 0.5, F.size("embedding") == common["dims"]

    by_id = W.Window.partitionBy("embedding").orderBy("vec_id")
    distinct = (
        _usable(vectors)
        .where(alike)
        .distinct()
        .withColumn("place", F.row_number().over(by_id))
        .where(F.col("place") <= k + 1)
        .groupBy("embedding")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    )
    distinct = stored(distinct, "vectors")
    cells = min(CELLS, -(-distinct.count() // SHARD))
    picked = distinct.orderBy(F.xxhash64("embedding"), "embedding").select("embedding").limit(cells)
    centres = _levelled(_matrix(picked.toPandas()["embedding"]), reach)

    @F.pandas_udf("cell int, apart double")
    def placed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = _levelled(_matrix(batch), reach) if len(batch) else np.empty((0, centres.shape[1]))
            cell = (points @ centres.T).argmax(axis=1)
            yield pd.DataFrame({"cell": cell, "apart": np.linalg.norm(points - centres[cell], axis=1)})

    index = stored(distinct.withColumn("at", placed("embedding")).select("embedding", "ids", "at.*"), "placed")
    balls = index.groupBy("cell").agg(F.count("*"), F.min("apart"), F.max("apart")).collect()
    shards, least, most = np.ones(cells, int), np.full(cells, np.inf), np.full(cells, -np.inf)
    for cell, count, low, high in balls:
        shards[cell], least[cell], most[cell] = -(-count // SHARD), low, high
    in_cell = F.element_at(F.lit(shards.tolist()), F.col("cell") + 1)

    def grown(frame: pd.DataFrame) -> pd.DataFrame:
        points = _matrix(frame["embedding"])
        order, edges = grown_tree(_levelled(points, reach))
        row = [frame["cell"][0], frame["shard"][0], points[order].tobytes(), edges.tobytes(), frame["ids"].iloc[order].tolist()]
        return pd.DataFrame([row], columns=["cell", "shard", "points", "edges", "ids"])

    trees = index.withColumn("shard", F.pmod(F.xxhash64("embedding"), in_cell).cast("int"))
    trees = trees.groupBy("cell", "shard").applyInPandas(
        grown, "cell int, shard int, points binary, edges binary, ids array<array<bigint>>"
    )
    trees = stored(trees, "trees")

    asked = _usable(queries).where(alike).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    asked = asked.select(F.col("vec_id").alias("query_id"), "embedding", placed("embedding")["cell"].alias("cell"))
    asked = stored(asked, "asked")
    packs = max(1, -(-asked.count() // PACK))

    def answers(key: tuple, tree: pd.DataFrame, frame: pd.DataFrame) -> pd.DataFrame:
        query, point, score, ids = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), []
        if len(tree) and len(frame):
            row = tree.iloc[0]
            points = np.frombuffer(row["points"]).reshape(-1, common["dims"])
            edges, ids = np.frombuffer(row["edges"]).reshape(-1, 4), row["ids"]
            names = np.array([i[0] for i in ids], np.int64)
            asked, floor = _matrix(frame["embedding"]), frame["floor"].to_numpy()
            query, point, score = search(points, edges, names, asked, floor, reach, k + 1, relax)
        found = pd.Series([ids[p] for p in point.tolist()], dtype=object)
        return pd.DataFrame({"query_id": frame["query_id"].to_numpy()[query], "ids": found, "score": score})

    def answered(questions: DataFrame) -> DataFrame:
        """Results for ``questions`` (query_id, embedding, cell, floor) in the cells they name."""
        unit = ["cell", "shard", "pack"]
        sent = questions.select(
            "*",
            F.explode(F.sequence(F.lit(0), in_cell.cast("int") - 1)).alias("shard"),
            F.pmod(F.xxhash64("query_id"), F.lit(packs)).cast("int").alias("pack"),
        )
        copies = trees.withColumn("pack", F.explode(F.sequence(F.lit(0), F.lit(packs - 1))))
        return copies.groupBy(unit).cogroup(sent.groupBy(unit)).applyInPandas(answers, FOUND)

    own = stored(answered(asked.withColumn("floor", F.lit(float("-inf")))), "own-cell")
    found = own
    if cells > 1:
        by_score = W.Window.partitionBy("query_id").orderBy(F.desc("score"))
        floors = own.withColumn("place", F.row_number().over(by_score)).where(F.col("place") == k + 1)
        floors = floors.select("query_id", F.col("score").alias("floor"))

        @F.pandas_udf("array<int>")
        def others(embedding: pd.Series, cell: pd.Series, floor: pd.Series) -> pd.Series:
            if not len(embedding):
                return pd.Series([], dtype=object)
            points = _matrix(embedding)
            size = (points**2).sum(axis=1)[:, None] + reach**2
            apart = np.sqrt(np.maximum(size - 2 * (points @ centres[:, :-1].T), 0))
            gap = np.maximum(np.maximum(least - apart, apart - most), 0)
            near = relax * gap <= np.sqrt(np.maximum(size - 2 * floor.to_numpy()[:, None], 0)) * (1 + 1e-9)
            near[np.arange(len(points)), cell] = False
            return pd.Series([np.flatnonzero(n).tolist() for n in near])

        further = (
            asked.join(floors, "query_id", "left")
            .fillna({"floor": float("-inf")})
            .select("query_id", "embedding", "floor", F.explode(others("embedding", "cell", "floor")).alias("cell"))
        )
        found = own.union(answered(further))
    ranked = W.Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.select("query_id", F.explode("ids").alias("vec_id"), "score")
        .where("query_id <> vec_id")
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
