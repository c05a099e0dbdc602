import random

from deskload.llm.hamming_search import hamming_neighbours

SCHEMA = "vec_id long, embedding array<float>, code string"


def test_equals_brute_force(spark):
    rng = random.Random(2)
    vectors = {i: [rng.gauss(0, 1) for _ in range(64)] for i in range(700)}
    vectors |= {i: vectors[3] for i in range(700, 760)}  # one vector many times
    vectors |= {800: [float("nan")] * 64, 801: [0.0] * 64, 802: [None, 1.0], 803: []}
    code = lambda v: sum(1 << i for i, x in enumerate(v) if x is not None and x > 0)
    codes = {i: code(v) for i, v in vectors.items()}
    rows = [(i, v, "x") for i, v in vectors.items()] + [(3, vectors[3], "y"), (900, None, ""), (None, [1.0], "")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {}
    for r in hamming_neighbours(df, df.where("vec_id % 20 = 0"), 10).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.distance, r.vec_id)
    asked = [i for i in codes if i % 20 == 0]
    assert got == {
        q: dict(enumerate(sorted(((codes[q] ^ c).bit_count(), i) for i, c in codes.items() if i != q)[:10], 1))
        for q in asked
    }


def test_fewer_vectors_than_asked_for(spark):
    df = spark.createDataFrame([(0, [1.0], ""), (20, [-1.0], "")], SCHEMA)
    assert {tuple(r) for r in hamming_neighbours(df, df).collect()} == {(0, 1, 20, 1), (20, 1, 0, 1)}
    none = df.where("vec_id < 0")
    assert hamming_neighbours(none, none).count() == hamming_neighbours(none, df).count() == 0
