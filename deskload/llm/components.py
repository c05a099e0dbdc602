"""Connected components of a link table, by alternating star contraction.

Every round links each node's neighbours to the smallest node nearby (first the
larger neighbours, then the smaller ones) until every component is a star
around its smallest node. The number of rounds grows with the logarithm of the
component's size, not with the length of its longest chain. All steps are joins
and aggregations over links, so a node with very many links is never gathered
in one task; adaptive execution splits its join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskload.llm.working import stored


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("low", "high")).toDF("node", "other")
    nearest = both.groupBy("node").agg(F.min("other").alias("least"))
    return (
        both.join(nearest, "node")
        .where("other > node")
        .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
    )


def _small_star(links: DataFrame) -> DataFrame:
    nearest = links.groupBy("high").agg(F.min("low").alias("least"))
    return (
        links.join(nearest, "high")
        .select(
            F.explode(
                F.array(
                    F.struct(F.col("low").alias("high"), F.col("least").alias("low")),
                    F.struct(F.col("high"), F.col("least").alias("low")),
                )
            ).alias("link")
        )
        .select("link.high", "link.low")
        .where("high <> low")
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the two-column table ``links``.

    ``component`` is the smallest node that can be reached. Links may repeat and
    run either way; links of a node with itself or with null are ignored.
    """
    a, b = links.columns
    now = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")
    )
    now = stored(now.distinct(), "links")
    state = None
    while True:
        digest = F.bit_xor(F.xxhash64("high", "low"))
        seen = tuple(now.agg(F.count("*"), digest).first())
        if seen == state or seen[0] == 0:
            break
        state = seen
        now = stored(_small_star(_large_star(now)), "links")
    roots = now.select(F.col("low").alias("node")).distinct()
    return now.toDF("node", "component").union(roots.select("node", F.col("node")))
