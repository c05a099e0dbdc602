"""Exact BPE encoding by guessing first and checking the guess.

Greedy longest match proposes the tokens of a word. A proposal is the true BPE
result exactly when every two neighbouring tokens are compatible: no merge
across their border comes before the merges that complete them. That test runs
on all distinct pairs of a batch at once, in numpy. Only words with an
incompatible pair are merged step by step.

Defined cases: null, empty and blank texts have no ids and decode to an empty
text; special tokens inside a text get their own ids; very long words take time
in proportion to their length times its logarithm.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deskload.llm.pieces import ID_TYPE, PieceEncoder, WordEncoder, text_groups
from deskload.llm.word_splitter import WordSplitter

#: Stands for the end of a word inside symbols; byte symbols never use it.
END = "\n"
NEVER = np.int64(1 << 40)
NO_MERGE = (1 << 40, -1)
SHORT_WORD = 40  # symbols
GROUP_CHARS = 1 << 20  # encoded at once
DECODED_ROWS = 256  # at once


def tokens_by_id(spec: dict) -> dict[int, str]:
    """All tokens of a tokenizer's settings, special ones included."""
    tokens = {i: t for t, i in spec["model"]["vocab"].items()}
    return tokens | {t["id"]: t["content"] for t in spec["added_tokens"]}


class BpeVocabulary:
    """Tokens and merges of a byte-level BPE model whose words end in a suffix."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        suffix = model.get("end_of_word_suffix")
        if model["type"] != "BPE" or not suffix or spec.get("decoder"):
            raise ValueError("a BPE model with an end-of-word suffix and no decoder is needed")

        def symbol(token: str) -> str:
            return token.removesuffix(suffix) + END if token.endswith(suffix) else token

        self.ids = {symbol(t): i for t, i in model["vocab"].items()}
        size = max(tokens_by_id(spec)) + 1
        self.size = size
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left = np.array([self.ids[symbol(a)] for a, _ in merges], np.int64)
        right = np.array([self.ids[symbol(b)] for _, b in merges], np.int64)
        made = np.array([self.ids[symbol(a + b)] for a, b in merges], np.int64)
        ranks = np.arange(len(merges), dtype=np.int64)
        self.merges = {
            (a, b): (r, m)
            for a, b, r, m in zip(left.tolist(), right.tolist(), ranks.tolist(), made.tolist(), strict=True)
        }
        keys = left * size + right
        order = np.argsort(keys)
        self._keys, self._key_ranks = keys[order], ranks[order]

        # What each token was last merged from; single symbols have rank -1.
        self._rank = np.full(size, -1, np.int64)
        self._left = np.zeros(size, np.int64)
        self._right = np.zeros(size, np.int64)
        for of, values in ((self._rank, ranks), (self._left, left), (self._right, right)):
            of[made[::-1]] = values[::-1]
        # A token is proposed only if BPE builds it from its own characters.
        clash = self.clashes(left, right, ranks)
        late = np.maximum(self._rank[left], self._rank[right]) >= ranks
        sound = self._rank < 0
        for a, b, m, r, bad in zip(
            left.tolist(), right.tolist(), made.tolist(), ranks.tolist(), (clash | late).tolist(), strict=True
        ):
            if self._rank[m] == r:
                sound[m] = not bad and sound[a] and sound[b]
        self._proposed = {s: i for s, i in self.ids.items() if sound[i]}
        self._longest = max(map(len, self._proposed))

    def clashes(self, left: np.ndarray, right: np.ndarray, until: np.ndarray) -> np.ndarray:
        """Whether a merge joins ``left`` and ``right`` before both are complete.

        Walks back through the merges that built the touching ends of the two
        tokens, latest first. A merge across the border happens if its rank comes
        before both ends change; at equal rank the leftmost merge goes first.
        """
        p, q = left.copy(), right.copy()
        p_end, q_end = until.copy(), until.copy()
        found = np.zeros(len(p), bool)
        live = np.arange(len(p))
        while live.size:
            keys = p[live] * self.size + q[live]
            at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            rank = np.where(self._keys[at] == keys, self._key_ranks[at], NEVER)
            hit = (rank < p_end[live]) & (rank <= q_end[live])
            found[live[hit]] = True
            live = live[~hit]
            p_rank, q_rank = self._rank[p[live]], self._rank[q[live]]
            back = p_rank > q_rank
            i, j = live[back], live[~back & (q_rank >= 0)]
            p_end[i], p[i] = p_rank[back], self._right[p[i]]
            q_end[j], q[j] = self._rank[q[j]], self._left[q[j]]
            live = live[back | (q_rank >= 0)]
        return found

    def propose(self, word: str) -> list[int]:
        """Greedy longest match; ``word`` ends in END, which never stands alone."""
        out, start, size = [], 0, len(word)
        get = self._proposed.get
        while start < size:
            stop = min(size, start + self._longest)
            while (found := get(word[start:stop]) if stop != size - 1 else None) is None:
                stop -= 1
                if stop == start:
                    raise ValueError(f"the vocabulary lacks a symbol of {word[start:]!r}")
            out.append(found)
            start = stop
        return out

    def merge(self, word: str) -> list[int]:
        """BPE step by step: always the lowest-ranked, leftmost pair."""
        parts = [self.ids[c] for c in word[:-2]] + [self.ids[word[-2:]]]
        merges = self.merges
        if len(parts) <= SHORT_WORD:
            # Looking through all pairs is quicker here than keeping a queue of them.
            found = [merges.get(pair, NO_MERGE) for pair in pairwise(parts)]
            while found and (first := min(found)) != NO_MERGE:
                i = found.index(first)
                parts[i : i + 2] = [first[1]]
                del found[i]
                if i:
                    found[i - 1] = merges.get((parts[i - 1], parts[i]), NO_MERGE)
                if i < len(found):
                    found[i] = merges.get((parts[i], parts[i + 1]), NO_MERGE)
            return parts
        after = [*range(1, len(parts)), -1]
        before = [-1, *range(len(parts) - 1)]
        queue = [
            (m[0], i, a, b)
            for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))
            if (m := merges.get((a, b)))
        ]
        heapq.heapify(queue)
        while queue:
            _, i, a, b = heapq.heappop(queue)
            j = after[i]
            if parts[i] != a or j < 0 or parts[j] != b:
                continue
            parts[i], parts[j] = merges[a, b][1], -1
            after[i] = after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y >= 0 and (m := merges.get((parts[x], parts[y]))):
                    heapq.heappush(queue, (m[0], x, parts[x], parts[y]))
        return [p for p in parts if p >= 0]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of each word (byte symbols and END)."""
        proposals = [self.propose(w) for w in words]
        sizes = np.fromiter(map(len, proposals), np.int64, len(proposals))
        ids = np.fromiter((i for p in proposals for i in p), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(words)), sizes)
        inside = owner[:-1] == owner[1:]
        pairs, which = np.unique((ids[:-1] * self.size + ids[1:])[inside], return_inverse=True)
        clash = self.clashes(pairs // self.size, pairs % self.size, np.full(len(pairs), NEVER))
        for i in np.unique(owner[:-1][inside][clash[which]]).tolist():
            proposals[i] = self.merge(words[i])
        return proposals


class TextEncoder:
    """Encodes whole texts word by word.

    Only words are remembered, not the many pieces that differ from them in case or
    punctuation: several workers share the memory of a machine.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.vocabulary = BpeVocabulary(tokenizer_json)
        words = WordEncoder(WordSplitter(tokenizer_json), self._encode_words)
        self.encode_texts = PieceEncoder(words, remembered=0)

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        return self.vocabulary.encode_words([w + END for w in words])


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> TextEncoder:
    return TextEncoder(tokenizer_json)


@lru_cache(maxsize=1)
def _tokens(tokenizer_json: str) -> dict[int, str]:
    return tokens_by_id(json.loads(tokenizer_json))


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, ids) of every row: the ids as little-endian unsigned 32-bit integers."""
    tokenizer_json = Path(tokenizer_file).read_text()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts = _encoder(tokenizer_json).encode_texts
        for batch in batches:
            for start, texts in text_groups(batch.column("text"), GROUP_CHARS):
                doc_ids = batch.column("doc_id").slice(start, len(texts))
                ids = pa.array(encode_texts(texts), pa.binary())
                yield pa.RecordBatch.from_arrays([doc_ids, ids], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` with the ``text`` its ids stand for: the tokens, joined by spaces."""
    tokenizer_json = Path(tokenizer_file).read_text()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _tokens(tokenizer_json).__getitem__
        for batch in batches:
            for start in range(0, len(batch), DECODED_ROWS):
                part = batch.slice(start, DECODED_ROWS)
                ids = (np.frombuffer(x, ID_TYPE).tolist() for x in part.column("ids").to_pylist())
                texts = pa.array([" ".join(map(token, x)) for x in ids], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")
