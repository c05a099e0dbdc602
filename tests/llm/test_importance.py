import random

from deskload.llm.importance import importance_resample, kth_largest, ngram_buckets

LABELS = "doc_id long, quality int, toxic int"
INSULTS = ["idiot", "moron", "scum"]  # made up for the test


def corpus(rng, n):
    common = [f"word{i}" for i in range(300)]
    for i in range(n):
        words = rng.choices(common, k=rng.randrange(40, 200))
        bad = i % 5 == 0
        if bad:
            for _ in range(6):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        yield i, " ".join(words), bad


def test_unlabelled_documents_are_told_apart(spark, make_docs):
    rows = list(corpus(random.Random(4), 2000))
    labels = spark.createDataFrame([(i, 1, int(bad)) for i, _, bad in rows if i % 2], LABELS)
    kept = {r.record.doc_id for r in importance_resample(make_docs([r[:2] for r in rows]), labels).collect()}
    unseen = [(i, bad) for i, _, bad in rows if i % 2 == 0]
    assert sum(i in kept for i, bad in unseen if not bad) >= 0.95 * sum(not bad for _, bad in unseen)
    assert sum(i in kept for i, bad in unseen if bad) <= 0.05 * sum(bad for _, bad in unseen)


def test_few_telling_words_in_long_texts_and_stutters_of_unseen_words(spark, make_docs):
    rng = random.Random(8)
    vocabulary = [f"word{i}" for i in range(20_000)]
    rows = []
    for i in range(3000):
        words = rng.choices(vocabulary, k=300)
        if i % 10 == 0:
            words[rng.randrange(300)] = rng.choice(INSULTS)
        if i % 10 == 1:
            words = [w for w in rng.choices(range(10**9), k=30) for _ in range(9)]
        rows.append((i, " ".join(map(str, words))))
    labels = spark.createDataFrame([(i, int(i % 10 != 1), int(i % 10 == 0)) for i, _ in rows if i % 3], LABELS)
    kept = {r.record.doc_id for r in importance_resample(make_docs(rows), labels).collect()}
    unseen = [i for i, _ in rows if i % 3 == 0]
    assert not [i for i in unseen if i % 10 == 1 and i in kept]
    assert sum(i in kept for i in unseen if i % 10 == 0) <= 10  # of 100
    assert sum(i in kept for i in unseen if i % 10 > 1) >= 0.95 * 800


def test_only_third_repeats_share_a_symbol():
    a, b = ngram_buckets("so so so so fine"), ngram_buckets("la la la la fine")
    assert (a == b).tolist() == [False, False, True, True, True]


def test_odd_rows_and_missing_labels(spark, make_docs, odd_texts):
    docs = make_docs([*odd_texts, odd_texts[3]])
    nothing = spark.createDataFrame([(None, None, None), (3, 0, 0)], LABELS)
    assert importance_resample(docs, nothing).count() == docs.count()
    some = spark.createDataFrame([(i, 1, 0) for i in range(9)], LABELS)
    assert 0 < importance_resample(docs, some).count() <= docs.count()
    assert importance_resample(docs.limit(0), some).count() == 0


def test_kth_largest(spark):
    rng = random.Random(6)
    values = [rng.gauss(0, 1) for _ in range(3000)] + [0.5] * 400 + [1e6, -1e6]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 2, 700, 1200, len(values)):
        assert kth_largest(df, k, bins=16, few=50) == sorted(values, reverse=True)[k - 1]
