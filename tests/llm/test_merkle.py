"""Merkle proofs against a plain-Python tree, and what tampering does to them."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from deskload.llm.merkle import folded_root, merkle_proofs, path_digest, record_digest


def _h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _tree(leaves):
    """Root of ``leaves`` and each one's siblings, level by level."""
    siblings = [[] for _ in leaves]
    level = [(digest, [i]) for i, digest in enumerate(leaves)]
    while len(level) > 1:
        above = []
        for start in range(0, len(level), 8):
            run = level[start : start + 8]
            for n, (_, below) in enumerate(run):
                for i in below:
                    siblings[i] += [digest for m, (digest, _) in enumerate(run) if m != n]
            above.append((_h(*(d for d, _ in run)), [i for _, below in run for i in below]))
        level = above
    return level[0][0], siblings


def _expected(rows):
    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    groups = {}
    for doc_id, text, lang in rows:
        groups.setdefault(lang, []).append((doc_id is not None, doc_id or 0, _h(field(doc_id), field(text)), doc_id))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [(sorted(groups[g]), *_tree([r[2] for r in sorted(groups[g])])) for g in order]
    root, above = _tree([t[1] for t in trees])
    return sorted(
        (str(r[3]), r[2], subroot, root, _h(*own, *upper))
        for (members, subroot, siblings), upper in zip(trees, above, strict=True)
        for r, own in zip(members, siblings, strict=True)
    )


def _proofs(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    # Columns named like the operator's own.
    leaves = docs.select("doc_id", "lang", record_digest("doc_id", "text").alias("leaf"), F.lit(1).alias("first"))
    return merkle_proofs(leaves, "leaf", "lang", "doc_id")


@pytest.mark.parametrize(
    "sizes",
    [{"en": 1}, {"en": 9}, {"en": 64, "de": 1}, {None: 3, "en": 601, "Ä": 65, "fr": 8, "": 1}, {f"l{i}": 1 + i % 2 for i in range(70)}],
)
def test_equals_a_plain_tree(spark, sizes):
    rows = [(i * 3, f"text {lang} {i}", lang) for lang, n in sizes.items() for i in range(n)]
    rows[0] = (rows[0][0], None, rows[0][2])
    found = _proofs(spark, rows).select(
        F.col("record.doc_id").cast("string"), "record.leaf", "subroot", "root", path_digest("path"), folded_root("record.leaf", "path")
    )
    found = found.collect()
    assert sorted(tuple(r[:5]) for r in found) == _expected(rows)
    assert all(r[5] == r[3] for r in found)


def test_repeated_rows_and_rows_without_id_are_leaves_too(spark):
    rows = [(None, "a", "en"), (None, None, None), (4, "b", "en"), (4, "b", "en"), (4, "c", "en")] * 3
    found = _proofs(spark, rows).select(F.col("record.doc_id").cast("string"), "record.leaf", "subroot", "root", path_digest("path"))
    assert sorted(tuple("None" if v is None else v for v in r) for r in found.collect()) == _expected(rows)


def test_changed_record_does_not_verify(spark):
    found = _proofs(spark, [(i, "text", "en") for i in range(20)])
    roots = found.select(folded_root(record_digest("record.doc_id", F.lit("Text")), "path").alias("now"), "root").collect()
    assert len(roots) == 20 and all(r.now != r.root for r in roots)


def test_empty_table(spark):
    assert _proofs(spark, []).collect() == []
