import random
from collections import Counter

from deskload.llm.decontaminate import benchmark_matches, drop_contaminated

ITEMS = "item_id long, text string, start int"


def shingles(words, n=5):
    return Counter(tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1)))


def best_similarity(doc, item):
    """The item against every window of its length."""
    d, i = doc.lower().split(), item.lower().split()
    want = shingles(i)
    found = [shingles(d[s : s + len(i)]) for s in range(len(d) - len(i) + 1)] if i else []
    return max(((w & want).total() / (w | want).total() for w in found), default=0)


def test_equals_a_search_of_all_windows(spark, make_docs, odd_texts):
    rng = random.Random(8)
    word = lambda: f"w{rng.randrange(5000)}"
    items = {i: [word() for _ in range(rng.randrange(15, 58))] for i in range(40)}
    items |= {40: ["tiny", "item"], 41: ["the", "same"] * 12, 42: []}
    pairs = [p for p in odd_texts if p[0] is not None]
    for i in range(100, 340):
        text = [word() for _ in range(rng.randrange(0, 200))]
        if i % 2:
            part = list(items[i % 43])
            if i % 3 == 0 and part:
                part[rng.choice([0, -1])] = "CHANGED"
            if i % 5 == 0:
                part = part[: len(part) // 2]
            at = rng.randrange(len(text) + 1)
            text[at:at] = part
        pairs.append((i, " ".join(text).replace("w1", "W1")))
    table = [(i, " ".join(w), 1) for i, w in items.items()] + [(50, None, 1)]
    want = {
        (d, i): s
        for d, t in pairs
        for i, x, _ in table
        if len(t or "") < 100_000 and (s := best_similarity(t or "", x or "")) >= 0.8
    }
    assert len(want) > 50
    bench = spark.createDataFrame(table, ITEMS)
    got = {(r.doc_id, r.item_id): r.similarity for r in benchmark_matches(make_docs(pairs), bench).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)
    kept = {r.doc_id for r in drop_contaminated(make_docs(pairs), bench).collect()}
    assert kept == {d for d, _ in pairs} - {d for d, _ in want}


def test_only_rows_that_hold_an_item_are_dropped(spark, make_docs):
    item = " ".join(f"question{i}" for i in range(20))
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    clean = [(None, "no item here"), (None, None), (1, "none here either"), (2, item[:50])]
    docs = make_docs([*clean, (None, f"before {item} after"), (1, item)])
    kept = [(r.doc_id, r.text) for r in drop_contaminated(docs, bench).collect()]
    assert sorted(kept, key=str) == sorted(clean, key=str)


def test_empty_tables(spark, make_docs, odd_texts):
    bench = spark.createDataFrame([(1, "some item of the benchmark")], "item_id long, text string")
    assert benchmark_matches(make_docs([]), bench).count() == 0
    assert benchmark_matches(make_docs(odd_texts), bench.limit(0)).count() == 0
