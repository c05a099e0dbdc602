"""Prepare a document corpus for training, in five stages.

Each stage gets all documents that the one before kept, is written as Parquet
and read again as the next one's input. All but the last return the columns of
``documents``:

1. quality: documents unlike the labelled good ones go,
2. lines: lines that repeat across documents stay in their first holder only,
3. near duplicates: one document of each group of near copies stays,
4. benchmarks: documents that hold a benchmark item go,
5. tokens: every document as the ids of the tokenizer in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskload.llm import bpe, decontaminate, importance, jobs, line_dedup, simhash
from deskload.llm.working import stored


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that importance resampling keeps."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return importance.importance_resample(docs, labels).select("record.*")


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated lines; ``n_chars`` follows the text."""
    return line_dedup.dedup_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, ids, text): token ids, and the text they decode to."""
    encoded = bpe.encode_documents(docs, jobs.tokenizer_file())
    return bpe.decode_documents(encoded, jobs.tokenizer_file())


STAGES = [
    ("quality", quality),
    ("lines", lines),
    ("near duplicates", near_duplicates),
    ("benchmarks", benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
