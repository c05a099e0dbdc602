from collections import Counter

from deskload.llm.external_shuffle import shuffle_into_shards


def test_every_record_lands_once_in_equal_gapless_shards(make_docs, odd_texts):
    pairs = [*odd_texts, *((i, f"text {i % 7}") for i in range(100, 400)), (100, "text 2")]
    docs = make_docs(pairs)
    out = shuffle_into_shards(docs, 7, bucket_bytes=1000).collect()
    assert Counter((r.record.doc_id, r.record.text) for r in out) == Counter(pairs)
    places = {}
    for r in out:
        places.setdefault(r.shard, []).append(r.slot)
    assert sorted(places) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in places.values())
    assert max(map(len, places.values())) - min(map(len, places.values())) <= 1
    assert out[0].record.asDict().keys() == set(docs.columns)


def test_order_is_random_and_follows_the_seed(make_docs):
    docs = make_docs([(i, "x") for i in range(500)])

    def order(seed):
        rows = shuffle_into_shards(docs, 1, seed=seed).collect()
        return [r.record.doc_id for r in sorted(rows, key=lambda r: r.slot)]

    first = order(1)
    assert first == order(1) != order(2)
    rising = sum(a < b for a, b in zip(first, first[1:], strict=False))
    assert 180 < rising < 320


def test_fewer_records_than_shards(make_docs):
    assert shuffle_into_shards(make_docs([]), 3).count() == 0
    out = shuffle_into_shards(make_docs([(1, "a"), (2, None)]), 3).collect()
    assert sorted((r.shard, r.slot) for r in out) == [(0, 0), (1, 0)]
