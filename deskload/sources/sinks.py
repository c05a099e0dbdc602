"""Publishing score results to tables.

Results are normalised before they are written: integer columns become
``bigint``, floating columns ``double`` and everything else ``string``, and a
constant ``developer`` column records who published them.  Any Spark data
source can be the target (a file format with a path, or a catalog table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskload.session import path_exists

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FLOATING = (T.FloatType, T.DoubleType)


def normalize_types(df: DataFrame) -> DataFrame:
    """Cast integer columns to bigint, floating columns to double, the rest to string."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, _INTEGRAL):
            target = "long"
        elif isinstance(field.dataType, _FLOATING):
            target = "double"
        else:
            target = "string"
        cols.append(F.col(field.name).cast(target).alias(field.name))
    return df.select(*cols)


def stamp_developer(df: DataFrame, developer: str) -> DataFrame:
    return df.withColumn("developer", F.lit(developer).cast("string"))


def publishable(df: DataFrame, developer: str) -> DataFrame:
    return stamp_developer(normalize_types(df), developer)


def append_results(df: DataFrame, target: str, developer: str, *, format: str = "parquet") -> None:
    """Append normalised, stamped rows to ``target``, creating it when missing.

    ``target`` is a path for a file format, or the name of a catalog table when
    ``format`` is ``table``.
    """
    writer = publishable(df, developer).write.mode("append")
    if format == "table":
        writer.saveAsTable(target)
    else:
        writer.format(format).save(target)


def read_results(spark: SparkSession, target: str, schema: str, format: str = "parquet") -> DataFrame:
    """Rows of a result table that :func:`append_results` wrote; none when it is missing."""
    if format == "table":
        if spark.catalog.tableExists(target):
            return spark.table(target)
    elif path_exists(spark, target):
        return spark.read.format(format).schema(schema).load(target)
    return spark.createDataFrame([], schema)
