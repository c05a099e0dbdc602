"""Streaming sources and per-batch table writes.

Change events and exported snapshot files land as files in a folder; a file
stream source picks them up in order of arrival.  Jobs run with the
``availableNow`` trigger: they process everything that has landed, in as many
micro-batches as the source limits allow, and stop; a later run resumes from
the saved progress in the checkpoint folder.

Per-batch outputs are written to one folder per micro-batch id.  Spark replays
a micro-batch with the same id and the same input after a failure, so a
replay rewrites exactly that batch's own folder and nothing else.  The facts
each batch writes (latest events, newly seen ticket keys) are also
idempotent, so a reader that sees a batch twice still gets the same answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from deskload.config import FINISHED_STATUSES
from deskload.session import list_dirs, path_exists

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("ticket_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("assignee_id", T.LongType()),
        T.StructField("channel", T.StringType()),
    ]
)

SNAPSHOT_TEXT_SCHEMA = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in ("_c0", "source_file", "id", "created", "updated", "assignee_id", "status", "channel")
    ]
)


def landed_files(tables_dir: str, name: str) -> str:
    """Glob of the files of table ``name`` landed in ``tables_dir``."""
    return f"{tables_dir}/{name}*.parquet"


def read_stream(
    spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything that has landed, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def finished_events(events: DataFrame) -> DataFrame:
    """Non-delete events of finished tickets with a known agent and channel."""
    return events.where(
        (F.col("op") != "delete")
        & F.col("status").isin(*FINISHED_STATUSES)
        & F.col("assignee_id").isNotNull()
        & F.col("channel").isNotNull()
    )


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: str | None = None) -> None:
    """Write one micro-batch's rows to its own folder under ``root``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(batch_path(root, batch_id))


def read_batches(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    before: int | None = None,
    after: int | None = None,
) -> DataFrame:
    """Rows of the written batches with ``after < batch_id < before`` (bounds optional)."""
    if not path_exists(spark, root) or not any(d.startswith("batch_id=") for d in list_dirs(spark, root)):
        return spark.createDataFrame([], schema)
    with_batch = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    df = spark.read.schema(with_batch).parquet(root)
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    if after is not None:
        df = df.where(F.col("batch_id") > after)
    return df.drop("batch_id")
