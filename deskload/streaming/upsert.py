"""A ticket state table kept current from the change-feed stream.

Each micro-batch upserts the last event of every ticket it touches into the
state table, which is stored as one folder per batch.  Reading the table
resolves each ticket to its newest event over all batches, by ``changed_at``
and then ``change_id``; a delete as the newest event leaves no row.  Because
the newest event is a maximum, redelivered events, late events, batch
boundaries and replays after a restart cannot change the result.

The state holds one row per ticket per batch that touched it; there is no
unbounded streaming state in the query itself.  Every ``compact_every``
batches a base is written -- the newest event of every ticket up to that
batch -- so that readers start from the latest base and merge only the
batches after it, however long the stream has run.  Bases are deterministic
for their batch, so a replayed batch rewrites an identical base.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from deskload.operators.versions import last_events
from deskload.session import list_dirs, path_exists
from deskload.streaming.feed import read_batches, run_available, write_batch

EVENT_STATE_SCHEMA = T.StructType(
    [
        T.StructField("ticket_id", T.LongType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("change_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("assignee_id", T.LongType()),
        T.StructField("channel", T.StringType()),
    ]
)


def _bases_root(state_root: str) -> str:
    # A leading underscore keeps the bases out of the batch folders' listing.
    return f"{state_root}/_bases"


def _latest_base(spark: SparkSession, state_root: str, through: int | None = None) -> int | None:
    """Batch id of the newest complete base (at most ``through``), or None."""
    done = []
    for name in list_dirs(spark, _bases_root(state_root)):
        batch = int(name.split("=", 1)[1])
        if (through is None or batch <= through) and path_exists(
            spark, f"{_bases_root(state_root)}/{name}/_SUCCESS"
        ):
            done.append(batch)
    return max(done) if done else None


def state_events(
    spark: SparkSession, state_root: str, through: int | None = None, base_through: int | None = None
) -> DataFrame:
    """Newest event per ticket up to batch ``through``, from a base and the batches after it.

    The base is the newest one at most ``base_through`` (default ``through``).
    """
    base = _latest_base(spark, state_root, through if base_through is None else base_through)
    before = None if through is None else through + 1
    deltas = read_batches(spark, state_root, EVENT_STATE_SCHEMA, before=before, after=base)
    if base is None:
        return last_events(deltas)
    base_rows = spark.read.schema(EVENT_STATE_SCHEMA).parquet(f"{_bases_root(state_root)}/through={base}")
    return last_events(base_rows.unionByName(deltas))


def upsert_batch(batch: DataFrame, batch_id: int, state_root: str, compact_every: int | None = None) -> None:
    write_batch(last_events(batch), state_root, batch_id)
    if compact_every and (batch_id + 1) % compact_every == 0:
        spark = batch.sparkSession
        # Built from an earlier base only, so that a replay never reads the
        # folder it is about to rewrite.
        state_events(spark, state_root, batch_id, base_through=batch_id - 1).write.mode("overwrite").parquet(
            f"{_bases_root(state_root)}/through={batch_id}"
        )


def start_ticket_state(
    changes: DataFrame, state_root: str, checkpoint: str, compact_every: int | None = 50
) -> StreamingQuery:
    """Run the change stream into the state table until all landed files are applied."""
    writer = changes.writeStream.foreachBatch(
        lambda batch, batch_id: upsert_batch(batch, batch_id, state_root, compact_every)
    )
    return run_available(writer, checkpoint)


def read_ticket_state(spark: SparkSession, state_root: str) -> DataFrame:
    """Current ticket rows: ``id, created_at, updated_at, status, assignee_id, channel``."""
    newest = state_events(spark, state_root)
    return newest.where(F.col("op") != "delete").select(
        F.col("ticket_id").alias("id"),
        "created_at",
        F.col("changed_at").alias("updated_at"),
        "status",
        "assignee_id",
        "channel",
    )
