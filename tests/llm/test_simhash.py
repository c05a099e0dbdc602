import random
import re

import xxhash

from deskload.llm.components import connected_components
from deskload.llm.simhash import drop_near_duplicates, fingerprint_links, near_duplicate_groups


def simhash(text, shingle=3):
    """Bit by bit in plain Python."""
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    grams = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    """Smallest reachable node, by plain search."""
    found = {}
    for start in sorted(nodes):
        todo = [] if start in found else [start]
        while todo:
            n = todo.pop()
            if n not in found:
                found[n] = start
                todo += [m for m in nodes if m not in found and linked(n, m)]
    return found


def test_groups_equal_a_comparison_of_all_pairs(make_docs, odd_texts):
    rng = random.Random(3)
    base = [f"w{rng.randrange(50)}" for _ in range(400)]
    pairs = list(odd_texts)
    for i in range(10, 60):  # near copies: one word changed
        words = list(base)
        words[rng.randrange(400)] = f"v{i}"
        pairs.append((i, " ".join(words)))
    prints = {i: simhash(t) for i, t in pairs if i is not None}
    want = components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    rows = near_duplicate_groups(make_docs(pairs)).collect()
    assert len(rows) == len(pairs)
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in rows if r.doc_id is not None}
    assert got == {i: (prints[i], want[i]) for i in prints}
    assert [r.component_id for r in rows if r.doc_id is None] == [None]
    kept = [r.doc_id for r in drop_near_duplicates(make_docs(pairs)).collect()]
    assert sorted(kept, key=str) == sorted([*set(want.values()), None], key=str)


def test_one_row_of_a_repeated_first_document_stays(make_docs):
    one, other = "one text that several rows repeat", "quite another text under an id used twice"
    rows = [(1, one), (1, one), (2, one), (2, other), (2, other), (3, other), (None, one), (None, one)]
    kept = [(r.doc_id, r.text) for r in drop_near_duplicates(make_docs(rows)).collect()]
    assert sorted(kept, key=str) == sorted([(1, one), (2, other), (None, one), (None, one)], key=str)


def test_large_and_small_buckets_link_the_same_groups(spark):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(5)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for c in centres for _ in range(60)}
    want = components(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    signed = lambda x: x - 2**64 if x >> 63 else x
    df = spark.createDataFrame([(signed(p),) for p in prints], "f long")
    for limit in (1, 64):
        links = {(r.f % 2**64, r.g % 2**64) for r in fingerprint_links(df, 2, limit).collect()}
        assert all((a ^ b).bit_count() <= 2 for a, b in links)
        assert components(prints, lambda a, b, k=links: (a, b) in k or (b, a) in k) == want


def test_components_of_a_long_chain(spark):
    links = [(i + 1, i) for i in range(100)] + [(200, 201), (201, 200), (5, 5), (None, 3)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == {i: 0 for i in range(101)} | {200: 200, 201: 200}
    assert len(rows) == 103


def test_empty_table(make_docs):
    assert near_duplicate_groups(make_docs([])).count() == 0
