import json
import random
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from deskload.llm import token_store
from deskload.llm.bpe import TextEncoder, decode_documents, encode_documents
from deskload.llm.pieces import PieceEncoder, packed, text_groups
from deskload.llm.token_store import read_token_store, train_dictionary, write_token_store


def library_ids(tokenizer_file, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_bpe_equals_the_tokenizer_library(make_docs, odd_texts, tokenizer_file):
    rng = random.Random(1)
    letters = "aaabbtheinrs'!1éß ́Σ."
    pairs = odd_texts + [(i, "".join(rng.choices(letters, k=80))) for i in range(100, 400)]
    encoded = encode_documents(make_docs(pairs), tokenizer_file)
    rows = decode_documents(encoded, tokenizer_file).collect()
    got = {r.doc_id: (np.frombuffer(r.ids, "<u4").tolist(), r.text) for r in rows}
    tokenizer = Tokenizer.from_file(tokenizer_file)
    ids = library_ids(tokenizer_file, [t for _, t in pairs])
    assert got == {
        i: (x, tokenizer.decode(x, skip_special_tokens=False))
        for (i, _), x in zip(pairs, ids, strict=True)
    }


def test_some_words_need_merging_and_some_do_not(tokenizer_file):
    vocabulary = TextEncoder(open(tokenizer_file).read()).vocabulary
    merged = []
    merge = vocabulary.merge
    vocabulary.merge = lambda w: merged.append(w) or merge(w)
    words = ["thereof\n", "unbelievable\n", "ththinger\n", "zzqxw\n", "international\n"]
    assert vocabulary.encode_words(words) == [merge(w) for w in words]
    assert 0 < len(merged) < len(words)


def test_encoder_remembers_words_and_not_all_their_combinations(tokenizer_file):
    encoder = TextEncoder(Path(tokenizer_file).read_text())
    words = ["apple", "river", "window", "stone", "cloud", "paper", "garden", "silver"]
    texts = [" ".join(f"{a}-{b}-{c}{i}!" for a in words for b in words for c in words) for i in range(60)]
    encoder.encode_texts(texts[:1])
    tracemalloc.start()
    try:
        for text in texts:
            encoder.encode_texts([text])
        kept = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert kept < 1_000_000  # 30,000 different pieces take several times that
    found = [np.frombuffer(i, "<u4").tolist() for i in encoder.encode_texts(texts[:2])]
    assert found == library_ids(tokenizer_file, texts[:2])


def test_few_texts_of_a_batch_are_taken_at_once():
    texts = ["x" * (i % 50) if i % 7 else None for i in range(5000)] + ["y" * 3000, "z"]
    found = list(text_groups(pa.array(texts), 1000))
    assert [t for _, group in found for t in group] == texts
    assert all(texts[start : start + len(group)] == group for start, group in found)
    assert all(len(group) == 1 or sum(len(t or "") for t in group) <= 1000 for _, group in found)
    assert max(len(group) for _, group in text_groups(pa.array([""] * 5000), 1000)) < 1000


def test_store_round_trip_and_single_documents(spark, make_docs, odd_texts, tokenizer_file, scratch):
    pairs = odd_texts + [(i, f"document number {i}") for i in range(3000, 1000, -1)]
    write_token_store(make_docs(pairs), f"{scratch}/store", tokenizer_file, 2)
    rows = sorted(read_token_store(spark, f"{scratch}/store").collect(), key=lambda r: r.start)
    order = sorted(pairs, key=lambda p: (p[0] is not None, p[0] or 0))
    want = [x + [2] for x in library_ids(tokenizer_file, [t for _, t in order])]
    assert [r.doc_id for r in rows] == [i for i, _ in order]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == want
    assert [r.n_tokens for r in rows] == [len(x) for x in want]
    assert [r.start for r in rows] == np.cumsum([0] + [len(x) for x in want])[:-1].tolist()
    one = read_token_store(spark, f"{scratch}/store", [2500, 7]).collect()
    assert {r.doc_id: r.ids for r in one} == {r.doc_id: r.ids for r in rows if r.doc_id in (2500, 7)}


def test_dictionary_learns_from_all_parts_of_a_long_text(make_docs, tokenizer_file):
    parts = [" apple" * 5000, " river" * 5000, " window" * 5000]
    raw = train_dictionary(make_docs([(1, "".join(parts))]), Path(tokenizer_file).read_text(), 0)
    for part in parts:
        ids = np.array(library_ids(tokenizer_file, [part[:60]])[0][2:5], "<u2")
        assert ids.tobytes() in raw


def test_empty_store(spark, make_docs, tokenizer_file, scratch):
    write_token_store(make_docs([]), f"{scratch}/store", tokenizer_file, 2)
    assert read_token_store(spark, f"{scratch}/store").count() == 0


def test_repeated_pieces_are_looked_up_once():
    class Counted(dict):
        lookups = 0

        def get(self, key):
            self.lookups += 1
            return super().get(key)

        def __getitem__(self, key):
            self.lookups += 1
            return super().__getitem__(key)

    encoder = PieceEncoder(lambda pieces: [packed([len(p)] * len(p)) for p in pieces])
    encoder._known = known = Counted()
    found = encoder(["one three " * 5000, None, " \x0b", "three\tone\n"])
    assert [np.frombuffer(i, "<u4").tolist() for i in found] == [([3] * 3 + [5] * 5) * 5000, [], [], [5] * 5 + [3] * 3]
    assert known.lookups < 10


@pytest.mark.parametrize("steps", [["NFC", "Replace", "Lowercase"], ["NFC", "Replace"]])
def test_store_encodes_as_the_library_does(tokenizer_file, odd_texts, data_root, scratch, steps):
    """Word by word where the settings allow it, in whole pieces where they do not."""
    rng = random.Random(2)
    letters = "aAbhtE'srStllM!1éÉß ́Σσ漢.<|>\x1c"
    texts = [t for _, t in odd_texts] + ["".join(rng.choices(letters, k=60)) for _ in range(3000)]
    texts += ["a<|endoftext|>b <|startoftext|><|endoftext|>'S", "don't DON'T we'Ll"]
    texts += pq.read_table(f"{data_root}/sf0.01/documents.parquet")["text"].to_pylist()
    spec = json.loads(Path(tokenizer_file).read_text())
    normalizers = spec["normalizer"]["normalizers"]
    spec["normalizer"]["normalizers"] = [n for n in normalizers if n["type"] in steps]
    Path(f"{scratch}/tokenizer.json").write_text(json.dumps(spec))
    found = [np.frombuffer(i, "<u4").tolist() for i in token_store._encoder(json.dumps(spec))(texts)]
    assert found == library_ids(f"{scratch}/tokenizer.json", texts)
