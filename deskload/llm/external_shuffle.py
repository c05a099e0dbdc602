"""Shuffle a corpus that fits no single memory, and deal it into equal shards.

Two passes: a seeded hash scatters the records uniformly into buckets sized to
fit in memory, then each bucket is put in random order (Fisher-Yates) and
written. The buckets, one after the other, are one random permutation of the
corpus; shard ``s`` is the ``s``-th of ``shards`` equal runs of it, so row
counts differ by one at most.

Defined cases: null ids and null texts are hashed like any other value; an
empty table gives no shards; a record larger than a bucket gets one to itself
or shares it with few others. Columns must be of orderable types (no maps).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import window as W

from deskload.session import run_dir

ROW_OVERHEAD_BYTES = 8


def record_bytes(text: Column) -> Column:
    """Size of a record: its UTF-8 text and a fixed overhead."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_OVERHEAD_BYTES).cast("long")


def shuffle_into_shards(
    docs: DataFrame,
    shards: int,
    *,
    seed: int = 17,
    bucket_bytes: int = 16 << 20,
    path: str | None = None,
) -> DataFrame:
    """Write ``docs`` in random order as ``shards`` folders and read them back.

    The result has each input row as the struct ``record`` (so that no column
    name can clash), its ``shard`` and its gapless position ``slot`` in it.
    ``path`` defaults to a new folder in the session's shared work folder.
    """
    spark = docs.sparkSession
    path = path or run_dir(spark, "shards")
    totals = docs.agg(F.sum(record_bytes(F.col("text"))), F.count("*")).first()
    total_bytes, total_rows = totals[0] or 0, totals[1]
    buckets = max(1, -(-total_bytes // bucket_bytes))

    scattered = docs.select(
        F.struct("*").alias("record"),
        F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(buckets)).alias("bucket"),
    )
    before = W.Window.orderBy("bucket").rowsBetween(W.Window.unboundedPreceding, -1)
    # One row per bucket: the number of records in the buckets before it.
    offsets = (
        scattered.groupBy("bucket")
        .count()
        .select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    )
    # Sorting first makes the order in a bucket independent of how rows arrived.
    shuffled = (
        scattered.groupBy("bucket")
        .agg(F.sort_array(F.collect_list("record")).alias("records"))
        .join(offsets, "bucket")
        .select("offset", F.posexplode(F.shuffle("records", seed)).alias("pos", "record"))
        .select("record", (F.col("offset") + F.col("pos")).alias("place"))
    )
    small, larger = divmod(total_rows, shards)
    head = larger * (small + 1)  # places in the shards that hold one record more
    place = F.col("place")
    in_head = place < head
    dealt = shuffled.select(
        "record",
        F.when(in_head, F.expr(f"place div {small + 1}"))
        .otherwise(F.expr(f"{larger} + (place - {head}) div {max(small, 1)}"))
        .cast("int")
        .alias("shard"),
        F.when(in_head, place % (small + 1))
        .otherwise((place - head) % max(small, 1))
        .cast("long")
        .alias("slot"),
    )
    dealt.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return spark.read.schema(dealt.schema).parquet(path).select("record", "shard", "slot")
