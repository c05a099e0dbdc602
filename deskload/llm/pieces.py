"""Encode texts piece by piece, remembering the pieces seen before.

A piece is a run of characters between ASCII white space. For tokenizers that
never join text across white space, the ids of a text are the ids of its pieces
one after the other, and natural text repeats most of its pieces. Each Python
worker keeps what it has encoded, up to a fixed number of pieces.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deskload.llm.word_splitter import WordSplitter

#: Ids are held as little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"
GROUP_CHARS = 1 << 22
GROUP_TEXTS = 256
REMEMBERED_WORDS = 250_000
PIECE_END = 0xFFFFFFFF  # no token has this id


def groups(texts: Iterable[str | None], chars: int = GROUP_CHARS) -> Iterator[list[str | None]]:
    """Neighbouring texts in groups of about ``chars`` characters, a longer text alone."""
    group: list[str | None] = []
    size = 0
    for text in texts:
        length = len(text) if text else 0
        if group and size + length > chars:
            yield group
            group, size = [], 0
        group.append(text)
        size += length
    if group:
        yield group


def text_groups(texts: pa.Array, chars: int) -> Iterator[tuple[int, list[str | None]]]:
    """``groups`` of an Arrow column with their start rows; few of its texts become Python strings at once."""
    for start in range(0, len(texts), GROUP_TEXTS):
        for group in groups(texts.slice(start, GROUP_TEXTS).to_pylist(), chars):
            yield start, group
            start += len(group)


def packed(ids: list[int]) -> bytes:
    return np.array(ids, ID_TYPE).tobytes()


class WordEncoder:
    """Encodes pieces word by word; ``encode_new`` gets only words not seen lately, as byte symbols.

    Pieces that differ in case or punctuation share their words, so each word is encoded once.
    """

    def __init__(self, split: WordSplitter, encode_new: Callable[[list[str]], Iterable[list[int]]]) -> None:
        self._split = split
        self._encode_new = encode_new
        self._known: dict[str | int, bytes] = {}

    def __call__(self, pieces: list[str]) -> Iterator[bytes]:
        """The ids of each piece."""
        known = self._known
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        if not known:
            known["\n"] = packed([PIECE_END])
            known.update((i, packed([i])) for i in self._split.special.values())
        words = self._split.lines(pieces)
        new = list(set(words).difference(known))
        if new:
            for word, ids in zip(new, self._encode_new(list(map(self._split.symbols, new))), strict=True):
                known[word] = struct.pack(f"<{len(ids)}I", *ids)
        ids = b"".join(map(known.__getitem__, words))
        start = 0
        for end in (np.flatnonzero(np.frombuffer(ids, ID_TYPE) == PIECE_END) * 4).tolist():
            yield ids[start:end]
            start = end + 4


class PieceEncoder:
    """Turns whole texts into ids; ``encode_new`` gets only pieces not seen lately."""

    def __init__(self, encode_new: Callable[[list[str]], Iterable[bytes]], remembered: int = 700_000) -> None:
        self._encode_new = encode_new
        self._remembered = remembered
        self._known: dict[str, bytes] = {}

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as bytes; none for null and blank texts."""
        known = self._known
        if len(known) > self._remembered:
            known.clear()
        split = pc.ascii_split_whitespace(pa.array([t or "" for t in texts], pa.large_string()))
        numbered = split.values.dictionary_encode()
        pieces = numbered.dictionary.to_numpy(zero_copy_only=False).tolist()
        # Each different piece is looked up once; its ids are then copied to all its places.
        found = list(map(known.get, pieces))
        new = [i for i, ids in enumerate(found) if ids is None]
        if new:
            for i, ids in zip(new, self._encode_new([pieces[i] for i in new]), strict=True):
                known[pieces[i]] = found[i] = ids
        ids = np.frombuffer(b"".join(found), ID_TYPE)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // ids.itemsize
        places = numbered.indices.to_numpy()
        ends = np.append(0, np.cumsum(sizes[places]))
        shift = (np.cumsum(sizes) - sizes)[places] - ends[:-1]
        ids = ids[np.repeat(shift, sizes[places]) + np.arange(ends[-1])]
        edges = ends[split.offsets.to_numpy()].tolist()
        return [ids[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
