import string
from collections import defaultdict

from deskload.llm.line_dedup import LINE_SPACE, dedup_lines, line_dedup_report

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def expected(pairs, min_chars=10, min_docs=2):
    """Line by line in plain Python."""
    holders = defaultdict(set)
    key = lambda line: line.strip(LINE_SPACE).translate(LOWER)
    for i, t in pairs:
        for line in (t or "").split("\n"):
            if i is not None and len(key(line)) >= min_chars:
                holders[key(line)].add(i)
    out = []
    for i, t in pairs:
        lines = (t or "").split("\n")
        kept = [
            x
            for x in lines
            if i is None or len(holders[key(x)]) < min_docs or min(holders[key(x)]) == i
        ]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def test_equals_plain_python(make_docs, odd_texts):
    pairs = [
        *odd_texts,
        (20, "  SAME OLD words, again and again.\t\nkept here\nshort\nshort"),
        (21, "short\nÄHNLICHE Zeile hier\n\n same old words, AGAIN and again."),
        (22, "ähnliche zeile hier\nÄhnliche Zeile hier"),
        (23, "Ähnliche Zeile hier"),
    ]
    for least in (2, 3):
        rows = line_dedup_report(make_docs(pairs), min_docs=least).collect()
        assert sorted(map(tuple, rows), key=str) == expected(pairs, min_docs=least)


def test_other_columns_and_repeated_rows_stay(make_docs):
    docs = make_docs([(2, "a repeated line\nmine"), (2, "a repeated line\nmine"), (1, "A repeated line")])
    out = dedup_lines(docs)
    assert out.columns == docs.columns
    assert sorted(r.text for r in out.collect()) == ["A repeated line", "mine", "mine"]


def test_empty_table(make_docs):
    assert line_dedup_report(make_docs([])).count() == 0
