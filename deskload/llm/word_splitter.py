"""Splits text into words as a tokenizer's own settings say."""

from __future__ import annotations

import json
import unicodedata

import regex


def _byte_symbols() -> dict[int, str]:
    """Printable Latin-1 bytes stand for themselves, the others for characters from 256 on."""
    plain = {b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)}
    rest = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordSplitter:
    """For tokenizers that compose characters, lower-case them and match words by a pattern."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        if not self.fits(spec):
            raise ValueError("a tokenizer that composes, lower-cases and matches words is needed")
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        pattern = pattern.replace(r"\s", r"\p{White_Space}")
        self._words = regex.compile(pattern)
        self._words_and_ends = regex.compile(pattern + r"|\n")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self._table = {b: s for b, s in _byte_symbols().items() if chr(b) != s}

    @staticmethod
    def fits(spec: dict) -> bool:
        steps = [s["type"] for s in (spec["normalizer"] or {}).get("normalizers", [])]
        splits = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        return steps == ["NFC", "Replace", "Lowercase"] and bool(splits[0].get("invert"))

    def _split(self, piece: str) -> list[str]:
        if not (piece.isascii() and piece.isprintable()):
            # Characters are lowered one by one: a final sigma stays a plain sigma.
            piece = "".join(c.lower() for c in unicodedata.normalize("NFC", piece))
            found = self._words.findall(piece)
            return [w.encode().decode("latin-1").translate(self._table) for w in found]
        return self._words.findall(piece.lower())

    def __call__(self, piece: str) -> list[str | int]:
        """Words of a piece without white space as byte symbols, and special tokens as their ids."""
        if "<" not in piece or not self._special.search(piece):
            return self._split(piece)
        special = self.special
        parts = self._special.split(piece)
        return [w for p in parts for w in ([special[p]] if p in special else self._split(p))]

    def lines(self, pieces: list[str]) -> list[str | int]:
        """Words of all pieces in lower case, special tokens as ids, and a line feed after each piece.

        The pieces hold no white space. Much quicker than piece by piece, as long as most are short.
        """
        text, special, found = "\n".join([*pieces, ""]), self.special, []
        for part in self._special.split(text) if "<" in text else [text]:
            if part in special:
                found.append(special[part])
                continue
            if not part.isascii():
                # A final sigma stays a plain sigma.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            found += self._words_and_ends.findall(part.lower())
        return found

    def symbols(self, word: str) -> str:
        """A word of ``lines`` as byte symbols."""
        if word.isascii() and word.isprintable():
            return word
        return word.encode().decode("latin-1").translate(self._table)
