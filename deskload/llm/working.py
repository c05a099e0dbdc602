"""Intermediate tables that several later steps read.

Writing such a table to the shared work folder cuts its lineage: a lost
executor costs a re-read, not a recomputation of everything before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from deskload.session import run_dir


#: Lets Spark remove the shuffle files of a write as soon as it is done.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str, tidy: bool = False) -> DataFrame:
    """Write ``df`` to a new folder in the session's shared work folder and read it back.

    ``tidy`` frees the disk that the step's shuffles took at once. Otherwise Spark frees
    it when the driver next collects garbage, which long operators cannot wait for.
    """
    spark = df.sparkSession
    path, before = run_dir(spark, name), spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, str(tidy or before == "true").lower())
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
