"""Reports built on top of the scorers' outputs.

All of them start from already aggregated data (one row per scored group or
per agent), so they add no pass over the ticket table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskload.functions.classify import NORMAL, OVER_LOADED, UNDER_LOADED


def score_distribution_rows(
    spark: SparkSession, scored: Mapping[str, DataFrame], methods: Sequence[str]
) -> DataFrame:
    """Count rows per (scorer, method, score_value), zero-filled.

    ``scored`` maps a scorer name to its scored rows, holding one score column
    per method name.  The output has one row for every scorer, method and score
    0, 1 and 2, whether or not any row has that score.
    """
    counted = None
    for scorer, df in scored.items():
        long = df.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(m).alias("method"), F.col(m).cast("int").alias("score_value"))
                        for m in methods
                    ]
                )
            ).alias("s")
        ).select(F.lit(scorer).alias("scorer"), "s.method", "s.score_value")
        part = long.groupBy("scorer", "method", "score_value").agg(F.count(F.lit(1)).alias("rows"))
        counted = part if counted is None else counted.unionByName(part)
    frame_schema = T.StructType(
        [
            T.StructField("scorer", T.StringType(), False),
            T.StructField("method", T.StringType(), False),
            T.StructField("score_value", T.IntegerType(), False),
        ]
    )
    frame = spark.createDataFrame(
        [(s, m, v) for s in scored for m in methods for v in (UNDER_LOADED, NORMAL, OVER_LOADED)],
        frame_schema,
    )
    # Both sides hold at most (scorers x methods x 3) rows.
    return F.broadcast(frame).join(
        F.broadcast(counted), ["scorer", "method", "score_value"], "left"
    ).select(
        "scorer", "method", "score_value", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
    )


def over_loaded(detail: DataFrame) -> DataFrame:
    """Rows rated over-loaded, unchanged."""
    return detail.where(F.col("score_value") == OVER_LOADED)


def method_disagreement(comparison: DataFrame, entity: str = "assignee_id") -> DataFrame:
    """Entities whose compared totals are not all equal, with their spread."""
    cols = [F.col("score_value"), F.col("score_value_robust"), F.col("score_value_Student")]
    return comparison.where(
        ~((cols[0] == cols[1]) & (cols[1] == cols[2]))
    ).select(
        entity,
        "score_value",
        "score_value_robust",
        "score_value_Student",
        (F.greatest(*cols) - F.least(*cols)).alias("spread"),
    )


def idle_agents(scored_series: DataFrame, entity: str = "assignee_id") -> DataFrame:
    """Agents with history but nothing finished in the current interval.

    ``scored_series`` is a dense series with a ``score_value`` column.  One
    aggregation gives the current-interval maximum, the history total and the
    agent's average score together.
    """
    per_agent = scored_series.groupBy(entity).agg(
        F.max("count_last_period").alias("_current"),
        F.sum(F.aggregate("history", F.lit(0).cast("long"), lambda a, x: a + x)).alias(
            "history_total"
        ),
        F.avg("score_value").alias("score_value"),
    )
    return per_agent.where((F.col("_current") == 0) & (F.col("history_total") > 0)).select(
        entity, F.col("history_total").cast("long"), "score_value"
    )


def interval_rows(
    counts: DataFrame,
    keys: Sequence[str],
    grid_start,
    n_intervals: int,
    interval_days: int,
) -> DataFrame:
    """Long form of dense count arrays: one row per interval with its dates."""
    exploded = counts.select(*keys, F.posexplode("counts").alias("interval_index", "ticket_count"))
    start = F.date_add(F.lit(grid_start), F.col("interval_index") * F.lit(interval_days))
    return exploded.select(
        *keys,
        F.col("interval_index").cast("int"),
        start.alias("interval_start"),
        F.date_add(start, F.lit(interval_days)).alias("interval_end"),
        F.col("ticket_count").cast("long"),
    )


def status_score_summary(detail: DataFrame) -> DataFrame:
    """Per status: agents rated 0, 1 and 2, and the mean current count."""
    score = F.col("score_value")
    return detail.groupBy("status").agg(
        F.count(F.when(score == UNDER_LOADED, 1)).alias("under_loaded"),
        F.count(F.when(score == NORMAL, 1)).alias("normal"),
        F.count(F.when(score == OVER_LOADED, 1)).alias("over_loaded"),
        F.avg("count_last_period").alias("mean_current_count"),
    )


def score_changes(history: DataFrame, entity: str = "assignee_id") -> DataFrame:
    """Each anchor's total next to the previous anchor's, with the change.

    ``history`` has ``as_of, entity, score_value`` (one row per anchor and
    entity, as the weekly history gives).  A window per entity holds one row
    per anchor, so its size is the number of anchors, not the data size.
    """
    previous = F.lag("score_value").over(Window.partitionBy(entity).orderBy("as_of"))
    return history.select(
        "as_of",
        entity,
        "score_value",
        previous.alias("previous_score"),
        (F.col("score_value") - previous).alias("change"),
    )
