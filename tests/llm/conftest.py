"""Rows that every text operator has to cope with."""

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, pos int"


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) pairs, with extra columns whose names operators use too."""

    def make(pairs):
        return spark.createDataFrame([(i, t, None, "s", None, "x", 1) for i, t in pairs], SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts: null, empty, blank, repeated, very long, and with rare characters."""
    return [
        (0, None),
        (1, ""),
        (2, " \n\t "),
        (3, "one"),
        (4, "Same old words, again and again.\nSame old words, again and again."),
        (5, "Same old words, again and again."),
        (6, "Σίσυφος naïve café İ\x00 漢字 <|endoftext|> x"),
        (7, "long text " * 30_000),
        (None, "Same old words, again and again."),
        (8, "trailing line\n"),
    ]
