"""Validation of exported snapshot files as they land.

Rows are parsed and checked one by one, so the stream needs no state.  Each
micro-batch adds its good rows to the table ``rows`` and its bad rows, as they
came and with a reason, to the table ``quarantine``.  A batch replayed after a
stop rewrites its own part of both tables, so each row lands exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from deskload.sources.snapshots import (
    QUARANTINE_SCHEMA,
    SNAPSHOT_ROW_SCHEMA,
    good_rows,
    parse_snapshot_rows,
    quarantined_rows,
)
from deskload.streaming.feed import read_batches, run_available, write_batch


def start_snapshot_validation(raw: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_snapshot_rows(batch)
        write_batch(good_rows(parsed), f"{root}/rows", batch_id)
        write_batch(quarantined_rows(parsed), f"{root}/quarantine", batch_id)

    return run_available(raw.writeStream.foreachBatch(handle), checkpoint)


def read_good_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, f"{root}/rows", SNAPSHOT_ROW_SCHEMA)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)
