"""Token ids of a corpus as compressed blocks with access to single documents.

A store is a folder with two Parquet tables, so any file system Spark can write
to will hold it, and failed tasks leave nothing half written:

* ``blocks``: one row per block of neighbouring documents in ascending id order.
  ``frames`` holds one zstandard frame per document, one after the other;
  ``offsets`` says where each begins (and where the last one ends).
  ``doc_ids`` and ``n_tokens`` describe the documents, ``first_id`` and
  ``last_id`` let a reader skip blocks.
* ``dictionary``: the shared zstandard dictionary, trained on serialized id
  arrays, with its SHA-256. Every block repeats the hash, so ids are never read
  with another dictionary than they were written with.

Defined cases: null and empty texts hold the end id alone; rows without a
doc_id come first; equal doc_ids are ordered by their text's hash; an empty
table gives an empty store.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import window as W
from tokenizers import Tokenizer

from deskload.llm.pieces import ID_TYPE, PieceEncoder, WordEncoder, groups, packed
from deskload.llm.word_splitter import WordSplitter

BLOCK_TOKENS = 1 << 20
BLOCK_DOCS = 1024
SAMPLE_DOCS = 2000
SAMPLE_CHARS = 20_000
SAMPLE_PIECES = 10  # of a longer text, evenly spread from its start to its end
DICTIONARY_BYTES = 64 << 10

BLOCKS = (
    "part int, block int, first_id long, last_id long, dictionary string, doc_ids array<long>, "
    "n_tokens array<long>, offsets array<long>, frames binary"
)


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> PieceEncoder:
    # Tasks already use all cores; the library's own threads would only compete.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_new(pieces: list[str]) -> Iterator[bytes]:
        return (packed(e.ids) for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False))

    if not WordSplitter.fits(json.loads(tokenizer_json)):
        return PieceEncoder(encode_new)
    tokenize = tokenizer.model.tokenize

    def encode_words(words: list[str]) -> Iterator[list[int]]:
        return ([token.id for token in tokenize(word)] for word in words)

    return PieceEncoder(WordEncoder(WordSplitter(tokenizer_json), encode_words))


def _width(tokenizer_json: str, end_id: int) -> str:
    """The smallest integer type that holds every id."""
    size = Tokenizer.from_str(tokenizer_json).get_vocab_size(with_added_tokens=True)
    return "<u2" if max(size, end_id + 1) <= 1 << 16 else ID_TYPE


def _serialized(ids: bytes, end_id: int, width: str) -> bytes:
    return np.append(np.frombuffer(ids, ID_TYPE), end_id).astype(width).tobytes()


def _sampled(text: Column) -> Column:
    """Texts of up to ``SAMPLE_CHARS`` characters whole, pieces from all parts of longer ones."""
    size = SAMPLE_CHARS // SAMPLE_PIECES
    step = (F.char_length(text) - size) / (SAMPLE_PIECES - 1)
    pieces = [F.substring(text, (step * i).cast("int") + 1, F.lit(size)) for i in range(SAMPLE_PIECES)]
    return F.when(F.char_length(text) > SAMPLE_CHARS, F.concat_ws(" ", *pieces)).otherwise(text)


def train_dictionary(docs: DataFrame, tokenizer_json: str, end_id: int) -> bytes:
    """A dictionary from the id arrays of at most ``SAMPLE_DOCS`` documents, chosen by hash.

    Only the dictionary comes from a sample. Corpora too small to train on give
    their sampled arrays themselves as the dictionary.
    """
    width = _width(tokenizer_json, end_id)
    every = max(1, docs.count() // SAMPLE_DOCS)
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)
    rows = chosen.select(_sampled(F.col("text")).alias("text")).limit(SAMPLE_DOCS).collect()
    encode = _encoder(tokenizer_json)
    samples = [_serialized(i, end_id, width) for g in groups(r.text for r in rows) for i in encode(g)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def _dictionary(raw: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(raw) if len(raw) >= 8 else None


def write_token_store(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int
) -> None:
    """Encode every whole text of ``docs`` and write the store at ``path``.

    The tokenizer must not join text across white space, and its special tokens
    must hold none. ``end_id`` is appended to each document.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text()
    width = _width(tokenizer_json, end_id)
    raw = train_dictionary(docs, tokenizer_json, end_id)
    digest = hashlib.sha256(raw).hexdigest()

    def blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = _encoder(tokenizer_json)
        packer = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(raw))
        part = TaskContext.get().partitionId()
        number, doc_ids, counts, packed = 0, [], [], []

        def block() -> pd.DataFrame:
            known = [i for i in doc_ids if i is not None]
            offsets = np.cumsum([0, *map(len, packed)])
            row = [
                part, number, min(known, default=None), max(known, default=None), digest,
                doc_ids, counts, offsets, b"".join(packed),
            ]
            out = pd.DataFrame([row], columns=[c.split()[0] for c in BLOCKS.split(", ")])
            return out.astype({"first_id": "Int64", "last_id": "Int64"})

        for frame in frames:
            ids = iter(frame["doc_id"])
            for group in groups(frame["text"]):
                for encoded in encode(group):
                    doc_id = next(ids)
                    data = _serialized(encoded, end_id, width)
                    doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                    counts.append(len(encoded) // 4 + 1)
                    packed.append(packer.compress(data))
                    if sum(counts) >= BLOCK_TOKENS or len(counts) == BLOCK_DOCS:
                        yield block()
                        number, doc_ids, counts, packed = number + 1, [], [], []
        if doc_ids:
            yield block()

    order = F.xxhash64("text")
    (
        docs.select("doc_id", "text", order.alias("tie"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .select("doc_id", "text")
        .mapInPandas(blocks, BLOCKS)
        .write.parquet(f"{path}/blocks")
    )
    about = spark.createDataFrame(
        [(bytearray(raw), digest, width)], "data binary, sha256 string, id_type string"
    )
    about.coalesce(1).write.parquet(f"{path}/dictionary")


def _unpack(about, rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    unpacker = zstandard.ZstdDecompressor(dict_data=_dictionary(bytes(about["data"])))
    for row in (r for frame in rows for r in frame.itertuples()):
        if row.dictionary != about["sha256"]:
            raise ValueError("the block was written with another dictionary")
        view = memoryview(row.frames)
        ids = [
            np.frombuffer(unpacker.decompress(view[a:b]), about["id_type"]).astype(ID_TYPE).tobytes()
            for a, b in zip(row.offsets[:-1], row.offsets[1:], strict=True)
        ]
        starts = row.start + np.cumsum(row.n_tokens) - row.n_tokens
        yield pd.DataFrame(
            {
                "doc_id": pd.array(row.doc_ids, "Int64"),
                "start": starts,
                "n_tokens": row.n_tokens,
                "ids": ids,
            }
        )


def read_token_store(
    spark: SparkSession, path: str, doc_ids: list[int] | None = None
) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of all documents, or of those in ``doc_ids``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian
    unsigned 32-bit integers. With ``doc_ids``, only blocks that can hold them are read.
    """
    about = spark.read.parquet(f"{path}/dictionary").first().asDict()
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    size = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x)
    before = (W.Window.unboundedPreceding, -1)
    sizes = blocks.select("part", "block", size.alias("size"))
    # One row per written file, then the few blocks of each file by themselves.
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size"))
    parts = parts.select(
        "part",
        F.coalesce(F.sum("size").over(W.Window.orderBy("part").rowsBetween(*before)), F.lit(0)).alias("base"),
    )
    in_part = W.Window.partitionBy("part").orderBy("block").rowsBetween(*before)
    starts = (
        sizes.withColumn("inner", F.coalesce(F.sum("size").over(in_part), F.lit(0)))
        .join(parts, "part")
        .select("part", "block", (F.col("base") + F.col("inner")).alias("start"))
    )
    if doc_ids is not None:
        wanted = [F.lit(i).between(F.col("first_id"), F.col("last_id")) for i in doc_ids]
        blocks = blocks.where(F.exists(F.array(*wanted), lambda x: x) if wanted else F.lit(False))
    docs = blocks.join(starts, ["part", "block"]).mapInPandas(
        lambda rows: _unpack(about, rows), "doc_id long, start long, n_tokens long, ids binary"
    )
    return docs if doc_ids is None else docs.where(F.col("doc_id").isin(doc_ids))
