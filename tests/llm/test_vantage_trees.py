"""Neighbours from vantage-point trees against a comparison with every vector."""

import numpy as np
import pytest

from deskload.llm import vantage_trees
from deskload.llm.vantage_trees import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, cell int"


@pytest.fixture()
def small_shards(monkeypatch):
    monkeypatch.setattr(vantage_trees, "SHARD", 600)
    monkeypatch.setattr(vantage_trees, "PACK", 50)


def _table(spark, rows):
    return spark.createDataFrame([(i, v, 1, 2) for i, v in rows], SCHEMA)


def _nearest(rows, k):
    ids = np.array([i for i, _ in rows])
    points = np.array([v for _, v in rows], float)
    out = {}
    for i, v in zip(ids.tolist(), points, strict=True):
        if i % 20 == 0:
            scores = points @ v
            order = [n for n in np.lexsort((ids, -scores)).tolist() if ids[n] != i][:k]
            out[i] = [(int(ids[n]), float(scores[n])) for n in order]
    return out


def _found(df):
    out = {}
    for r in sorted(df.collect()):
        assert r["rank"] == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append((r.vec_id, r.score))
    return out


@pytest.mark.parametrize("spread", [0, 40])
def test_factor_one_is_exact(spark, small_shards, spread):
    """Whole numbers, so that many products tie; clusters where ``spread`` is not 0."""
    random = np.random.default_rng(spread)
    middles = random.integers(-spread, spread + 1, (7, 4))
    points = middles[random.integers(0, 7, 2500)] + random.integers(-4, 5, (2500, 4))
    points[~points.any(axis=1)] = 1
    rows = [(i, v) for i, v in enumerate(points.tolist())]
    table = _table(spark, [(i, [float(x) for x in v]) for i, v in rows])
    assert _found(nearest_vectors(table, table.where("vec_id % 20 = 0"), 5, relax=1.0)) == _nearest(rows, 5)


def test_default_factor_finds_most(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    found, true = _found(nearest_vectors(table, table.where("vec_id % 20 = 0"))), _nearest(rows, 20)
    hits = [len({i for i, _ in found[q]} & {i for i, _ in true[q]}) for q in true]
    assert sum(hits) >= 0.95 * 20 * len(true)


def test_odd_vectors(spark):
    """Made-up rows: copies, nulls, zeros, values that are not finite, another length, few others."""
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 2.0]) for i in range(0, 50)] + [(7, [1.0, 2.0]), (100, [0.0, 1.0]), (None, [9.0, 9.0])]
    odd = [(101, None), (102, [nan, 1.0]), (103, [inf, 1.0]), (104, [0.0, 0.0]), (105, [None, 1.0]), (106, [9.0]), (120, [])]
    table = _table(spark, rows + odd)
    found = _found(nearest_vectors(table, table.where("vec_id % 20 = 0"), 3))
    assert found == {
        0: [(1, 5.0), (2, 5.0), (3, 5.0)],
        20: [(0, 5.0), (1, 5.0), (2, 5.0)],
        40: [(0, 5.0), (1, 5.0), (2, 5.0)],
        100: [(0, 2.0), (1, 2.0), (2, 2.0)],
    }
    few = _table(spark, [(0, [1.0, 0.0]), (1, [-1.0, 0.0])])
    assert _found(nearest_vectors(few, few.where("vec_id = 0"))) == {0: [(1, -1.0)]}
    assert nearest_vectors(_table(spark, odd), table).collect() == []
    assert nearest_vectors(table, _table(spark, [])).collect() == []
