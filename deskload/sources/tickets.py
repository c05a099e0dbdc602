"""Reading the ticket table and cutting the scorers' extract from it.

The extract keeps finished tickets only, with the ticket id, the creation and
update days and a chosen set of fields.  Everything stays lazy: the status
filter and the column list reach the file scan, so a scan of a wide ticket table
reads only the columns a scorer needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskload.config import FINISHED_STATUSES

# Declared schema of the warehouse ticket table, in column order.
TICKET_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("type", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("requester_id", T.LongType()),
        T.StructField("submitter_id", T.LongType()),
        T.StructField("assignee_id", T.LongType()),
        T.StructField("id_project", T.LongType()),
        T.StructField("id_invoice", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("manual_category", T.StringType()),
        T.StructField("auto_category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("feedback_score", T.StringType()),
        T.StructField("feedback_comment", T.StringType()),
    ]
)

DEFAULT_FIELDS = ("assignee_id", "status")
CHANNEL_FIELDS = ("assignee_id", "status", "channel")


def read_tickets(
    spark: SparkSession,
    path: str | None = None,
    *,
    table: str | None = None,
    format: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read the ticket table with its declared schema.

    Give ``path`` for a file-based source (``format`` is any Spark data source,
    e.g. parquet, orc, csv or a warehouse connector) or ``table`` for a catalog
    table.
    """
    if table is not None:
        df = spark.table(table)
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TICKET_SCHEMA])
    return spark.read.format(format).options(**(options or {})).schema(TICKET_SCHEMA).load(path)


def is_finished(status: Column) -> Column:
    return status.isin(*FINISHED_STATUSES)


def finished_only(df: DataFrame, status_col: str = "status") -> DataFrame:
    """Keep rows whose status is exactly one of the finished statuses."""
    return df.where(is_finished(F.col(status_col)))


def ticket_extract(tickets: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """Finished tickets as ``id, created, updated, *fields``.

    ``created``/``updated`` are the calendar days of ``created_at``/``updated_at``
    taken as they are (the timestamps carry no zone).  ``fields`` defaults to
    ``assignee_id, status``.  Repeated rows and nulls are kept.
    """
    fields = list(fields) if fields else list(DEFAULT_FIELDS)
    return finished_only(tickets).select(
        "id",
        F.to_date("created_at").alias("created"),
        F.to_date("updated_at").alias("updated"),
        *fields,
    )


def ticket_extract_ordered(tickets: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """The extract in ascending order of the full ``updated_at`` timestamp."""
    fields = list(fields) if fields else list(DEFAULT_FIELDS)
    return (
        finished_only(tickets)
        .orderBy("updated_at")
        .select(
            "id",
            F.to_date("created_at").alias("created"),
            F.to_date("updated_at").alias("updated"),
            *fields,
        )
    )
