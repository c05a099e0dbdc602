"""Distinct finished tickets per agent, status, channel and interval, from a stream.

Exact distinct counts need to remember which tickets were already counted.
Each micro-batch therefore keeps two small tables up to date:

* ``keys``: every (agent, status, channel, bucket, ticket) seen for the first
  time in that batch -- the batch's distinct keys minus those of all earlier
  batches.  Keys are stored by batch and bucket, so the comparison reads only
  the buckets the batch touches;
* ``counts``: the number of such new keys per (agent, status, channel, bucket).

The current counts are the sums of ``counts`` over all batches.  A replayed
batch compares against the batches before it only and rewrites its own
folders, so restarts never count a ticket twice; late events simply add a key
to their own, older bucket.  Every ``compact_every`` batches the sums so far
are written as a base, so reading the counts merges one base and the batches
after it.  (The key table needs no such step: each key is stored once.)

Buckets are whole intervals counted back from an anchor day: bucket ``b``
spans the days ``as_of - I*b - (I-1)`` to ``as_of - I*b``.  With a look-back
``D`` only ages ``0 <= age < D`` are kept, which gives the sparse scorer's
buckets exactly.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from deskload.session import list_dirs, path_exists
from deskload.streaming.feed import (
    batch_path,
    finished_events,
    read_batches,
    run_available,
    write_batch,
)

KEYS = ("assignee_id", "status", "channel")

KEY_SCHEMA = T.StructType(
    [
        T.StructField("assignee_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("bucket", T.IntegerType()),
        T.StructField("ticket_id", T.LongType()),
        T.StructField("first_at", T.TimestampNTZType()),
    ]
)
COUNT_SCHEMA = T.StructType(
    [*KEY_SCHEMA.fields[:4], T.StructField("ticket_count", T.LongType())]
)


def bucketed(events: DataFrame, as_of: dt.date, interval_days: int, period_days: int | None) -> DataFrame:
    """Finished events as ``keys, bucket, ticket_id, changed_at`` rows."""
    age = F.datediff(F.lit(as_of), F.to_date("changed_at"))
    rows = finished_events(events).withColumn("_age", age)
    if period_days is not None:
        rows = rows.where((F.col("_age") >= 0) & (F.col("_age") < period_days))
    return rows.select(
        *KEYS,
        F.floor(F.col("_age") / F.lit(interval_days)).cast("int").alias("bucket"),
        "ticket_id",
        "changed_at",
    )


def count_batch(
    batch: DataFrame,
    batch_id: int,
    root: str,
    as_of: dt.date,
    interval_days: int,
    period_days: int | None = None,
    compact_every: int | None = None,
) -> None:
    """Record the batch's newly seen keys and their counts under ``root``."""
    spark = batch.sparkSession
    key = [*KEYS, "bucket", "ticket_id"]
    seen = bucketed(batch, as_of, interval_days, period_days).groupBy(*key).agg(F.min("changed_at").alias("first_at"))
    # A batch touches few buckets (its days divided by I); broadcasting them lets
    # partition pruning skip every other bucket's keys of earlier batches.
    buckets = F.broadcast(seen.select("bucket").distinct())
    earlier = read_batches(spark, f"{root}/keys", KEY_SCHEMA, before=batch_id).join(
        buckets, "bucket", "left_semi"
    )
    fresh_keys = seen.join(earlier, key, "left_anti")
    write_batch(
        fresh_keys.select(*[f.name for f in KEY_SCHEMA]), f"{root}/keys", batch_id, partition_by="bucket"
    )
    written = spark.read.schema(KEY_SCHEMA).parquet(batch_path(f"{root}/keys", batch_id))
    increments = written.groupBy(*KEYS, "bucket").agg(F.count(F.lit(1)).alias("ticket_count"))
    write_batch(increments, f"{root}/counts", batch_id)
    if compact_every and (batch_id + 1) % compact_every == 0:
        # Built from an earlier base only, so a replay never reads what it rewrites.
        read_counts(spark, root, through=batch_id, base_through=batch_id - 1).write.mode(
            "overwrite"
        ).parquet(f"{_bases_root(root)}/through={batch_id}")


def start_counts(
    events: DataFrame,
    root: str,
    checkpoint: str,
    as_of: dt.date,
    interval_days: int,
    period_days: int | None = None,
    after_batch=None,
    compact_every: int | None = 50,
) -> StreamingQuery:
    """Run the stream into the key and count tables until all landed files are counted.

    ``after_batch(batch, batch_id)``, if given, runs after each batch's counts
    are written (used to raise alerts on the updated counts).
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        count_batch(batch, batch_id, root, as_of, interval_days, period_days, compact_every)
        if after_batch is not None:
            after_batch(batch, batch_id)

    return run_available(events.writeStream.foreachBatch(handle), checkpoint)


def _bases_root(root: str) -> str:
    return f"{root}/count_bases"


def _latest_base(spark: SparkSession, root: str, through: int | None) -> int | None:
    done = []
    for name in list_dirs(spark, _bases_root(root)):
        batch = int(name.split("=", 1)[1])
        if (through is None or batch <= through) and path_exists(
            spark, f"{_bases_root(root)}/{name}/_SUCCESS"
        ):
            done.append(batch)
    return max(done) if done else None


def read_counts(
    spark: SparkSession,
    root: str,
    keys: Sequence[str] = KEYS,
    through: int | None = None,
    base_through: int | None = None,
) -> DataFrame:
    """Current ``keys, bucket, ticket_count``: the latest base plus later increments."""
    base = _latest_base(spark, root, through if base_through is None else base_through)
    before = None if through is None else through + 1
    increments = read_batches(spark, f"{root}/counts", COUNT_SCHEMA, before=before, after=base)
    if base is not None:
        base_rows = spark.read.schema(COUNT_SCHEMA).parquet(f"{_bases_root(root)}/through={base}")
        increments = base_rows.unionByName(increments)
    return increments.groupBy(*keys, "bucket").agg(
        F.sum("ticket_count").cast("long").alias("ticket_count")
    )


def with_window_dates(counts: DataFrame, as_of: dt.date, interval_days: int) -> DataFrame:
    """Replace ``bucket`` by its first and last day."""
    end = F.date_sub(F.lit(as_of), F.col("bucket") * F.lit(interval_days))
    return counts.select(
        *KEYS,
        F.date_sub(end, F.lit(interval_days - 1)).alias("window_start"),
        end.alias("window_end"),
        "ticket_count",
    )
