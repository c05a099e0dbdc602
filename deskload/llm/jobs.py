"""The training-data operators as jobs over a folder of tables.

Each job takes ``(spark, tables_dir)``, applies its operator to the whole table
``documents`` (or ``embeddings``) and returns one row per result, with digests
where the operator itself yields texts, ids or files. Reports take their documents as
a DataFrame, so that a caller can prepare them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskload.llm import (
    bpe,
    decontaminate,
    external_shuffle,
    fuzzy_passages,
    hamming_search,
    importance,
    line_dedup,
    merkle,
    periodic_runs,
    simhash,
    suffix_passages,
    token_store,
    vantage_trees,
)
from deskload.session import run_dir

TOKENIZER = "word_bpe_49k.json"
#: Appended to every document of a token store.
END_ID = 2
SHARDS = 24


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def token_store_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as compressed token ids and check-sum what is read back."""
    path = run_dir(spark, "token-store")
    token_store.write_token_store(_table(spark, tables_dir, "documents"), path, tokenizer_file(), END_ID)
    return token_store.read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def fuzzy_passages_shared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share, small differences allowed."""
    return fuzzy_passages.shared_passages(_table(spark, tables_dir, "documents"))


def nearest_by_hamming(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors by binary code for every vector whose id 20 divides."""
    vectors = _table(spark, tables_dir, "embeddings")
    return hamming_search.hamming_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def quality_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that importance resampling keeps, with their weights."""
    docs, labels = (_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return importance.importance_resample(docs, labels).select("record.doc_id", "log_weight")


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode all documents; digests of the ids and of the decoded text."""
    encoded = bpe.encode_documents(_table(spark, tables_dir, "documents"), tokenizer_file())
    return bpe.decode_documents(encoded, tokenizer_file()).select(
        "doc_id",
        F.expr("CAST(octet_length(ids) div 4 AS bigint)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def lines_kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses as repeats, and a digest of what stays."""
    return line_dedup.line_dedup_report(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents hold, with their place and similarity."""
    docs, items = (_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    return decontaminate.benchmark_matches(docs, items)


def shuffled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shuffle all documents into 24 shards; where each went, with size and check-sum."""
    docs = _table(spark, tables_dir, "documents")
    text = F.col("record.text")
    return external_shuffle.shuffle_into_shards(docs, SHARDS).select(
        F.col("record.doc_id").alias("doc_id"),
        external_shuffle.record_bytes(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents repeat word for word."""
    return suffix_passages.repeated_passages(_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, tables_dir, "documents")).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """How many periodic runs each document has, its greatest one, and what collapsing leaves."""
    # Quotients of whole numbers this small differ or tie as doubles just as they do exactly.
    rank = "r -> named_struct('by', r.length / r.period, 'start', -r.start, 'period', -r.period, 'length', r.length)"
    listed = "concat_ws('', transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')))"
    return (
        periodic_runs.collapse_runs(docs.select("doc_id", "text"))
        .withColumn("top", F.expr(f"array_max(transform(runs, {rank}))"))
        .select(
            "record.doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            (-F.col("top.start")).alias("start"),
            "top.length",
            (-F.col("top.period")).alias("period"),
            F.expr("1000 * top.length div -top.period").alias("exponent_milli"),
            F.sha2(F.expr(listed), 256).alias("runs_sha256"),
            F.sha2("text", 256).alias("collapsed_sha256"),
        )
    )


def nearest_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every vector whose id 20 divides."""
    vectors = _table(spark, tables_dir, "embeddings")
    return vantage_trees.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def manifest_report(docs: DataFrame, received_text: Column) -> DataFrame:
    """Proof of every document against the manifest's root, tried on the text that was received."""
    rest = ["doc_id", "source", "lang", "n_chars"]
    leaves = docs.select(
        "doc_id",
        "lang",
        merkle.record_digest(*rest, "text").alias("leaf"),
        merkle.record_digest(*rest, received_text).alias("received"),
    )
    proofs = merkle.merkle_proofs(leaves, "leaf", "lang", "doc_id")
    return proofs.select(
        "record.doc_id",
        "record.leaf",
        "subroot",
        "root",
        merkle.path_digest("path").alias("proof_sha256"),
        merkle.folded_root("record.received", "path").alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
