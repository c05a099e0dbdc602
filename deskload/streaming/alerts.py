"""Over-load alerts raised while the current interval runs.

After each micro-batch has updated the streamed interval counts, every active
(agent, status, channel) group is rated with the sparse scorer's band (mean
centre, standard-error band over the non-empty history buckets).  A group whose
current count lies above the top of its band for the first time gets one alert
row, for the finished ticket that took the count over the band: its time is
``detected_at`` and ``count_last_period`` the count it made.  While events arrive in
order, batch sizes therefore change nothing.

The band is the one known when the crossing is first seen.  Late events may have moved it
by then, so that an earlier ticket counts as the one that crossed; they never change or
withdraw a raised alert.  Replays compare only against earlier batches' alerts
and rewrite their own folder, so each group is alerted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskload.operators.series import sparse_series_from_counts
from deskload.operators.stats import sparse_band, with_sparse_stats
from deskload.streaming.counts import KEY_SCHEMA, KEYS, read_counts
from deskload.streaming.feed import read_batches, write_batch

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("assignee_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("count_last_period", T.LongType()),
        T.StructField("band_centre", T.DoubleType()),
        T.StructField("band_hi", T.DoubleType()),
        T.StructField("detected_at", T.TimestampNTZType()),
    ]
)


def over_band(counts: DataFrame, n_intervals: int) -> DataFrame:
    """Active groups whose current count is above their band."""
    series = sparse_series_from_counts(counts, KEYS)
    stats = with_sparse_stats(series, n_intervals, robust=False)
    _, hi = sparse_band(n_intervals, None)
    return stats.withColumn("band_hi", F.expr(hi)).where(
        F.col("count_last_period") > F.col("band_hi")
    ).select(
        *KEYS,
        F.col("count_last_period").cast("long"),
        F.col("centre").alias("band_centre"),
        "band_hi",
    )


def at_crossing(groups: DataFrame, tickets: DataFrame) -> DataFrame:
    """``groups`` with the count that crossed the band and, as ``detected_at``, when it did.

    ``tickets`` has the current interval's tickets with their first finish. They are
    counted per hour first, so only one hour of a group is put in order.
    """
    firsts = tickets.join(
        groups.select(*KEYS, (F.floor("band_hi") + 1).alias("crossing")), list(KEYS)
    ).withColumn("hour", F.date_trunc("hour", "first_at"))
    hours = firsts.groupBy(*KEYS, "crossing", "hour").agg(F.count(F.lit(1)).alias("n"))
    so_far = Window.partitionBy(*KEYS).orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    hours = hours.withColumn("before", F.sum("n").over(so_far) - F.col("n")).where(
        "before < crossing AND crossing <= before + n"
    )
    in_order = Window.partitionBy(*KEYS).orderBy("first_at", "ticket_id")
    crossed = (
        firsts.join(hours.select(*KEYS, "hour", "before"), [*KEYS, "hour"])
        .withColumn("place", F.col("before") + F.row_number().over(in_order))
        .where("place = crossing")
        .select(*KEYS, F.col("crossing").alias("count_last_period"), F.col("first_at").alias("detected_at"))
    )
    return groups.drop("count_last_period").join(crossed, list(KEYS))


def alert_batch(spark: SparkSession, batch_id: int, counts_root: str, alerts_root: str, n_intervals: int) -> None:
    """Write the alerts of groups that are over their band since batch ``batch_id``."""
    over = over_band(read_counts(spark, counts_root, through=batch_id), n_intervals)
    earlier = read_batches(spark, alerts_root, ALERT_SCHEMA, before=batch_id).select(*KEYS)
    fresh = over.join(earlier, list(KEYS), "left_anti")
    tickets = read_batches(spark, f"{counts_root}/keys", KEY_SCHEMA, before=batch_id + 1).where("bucket = 0")
    write_batch(at_crossing(fresh, tickets).select(*[f.name for f in ALERT_SCHEMA]), alerts_root, batch_id)


def read_alerts(spark: SparkSession, alerts_root: str) -> DataFrame:
    return read_batches(spark, alerts_root, ALERT_SCHEMA)
