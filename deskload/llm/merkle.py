"""A manifest that proves every record of a data set against one digest.

Records are the leaves of hash trees, one tree per group, and the trees' own roots
are the leaves of a last tree. Whoever holds its root can check a single record with
the digests of the record's neighbours on each level, without the other records.

The proofs come from pointer jumping. Each node starts with the digests beside it and
a pointer to its parent. One self-join moves every pointer to where its target points
and appends the target's digests, so the distance covered doubles: a tree over 10**11
records takes four joins. Leaves stay with their parent meanwhile, so the joins move an
eighth of the rows, and at most ``FAN_OUT ** distance`` of them meet in one node. Once
that number is large, the nodes looked up are few and Spark broadcasts them.

Positions come from a range-partitioned sort and one count per task, so no group has to
fit one task, however many records it holds.

Defined cases: null groups and null keys come first; equal keys are ordered by digest,
so repeated rows are leaves of their own; a group of one record has that record's digest
as its root, and so has a data set of one group; an empty table gives no rows. Other
columns may have any name and any type that can be sorted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import window as W

from deskload.llm.working import stored

FAN_OUT = 8
#: One step towards the root: the digests left and right of a node, each as one text.
STEP = "struct<before: string, after: string>"


def record_digest(*values: Column | str) -> Column:
    """SHA-256 of a record: each value as ``-`` if null, else its length in bytes, ``:`` and itself."""

    def part(value: Column | str) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, values)), 256)


def in_order(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their position ``at`` in the given order, from 0."""
    # The upper bits of the generated id name the task, the lower 33 count its rows.
    placed = stored(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("id", F.monotonically_increasing_id()),
        "merkle-order",
    )
    placed = placed.withColumn("task", F.shiftright("id", 33))
    sizes = placed.groupBy("task").agg(F.count("*").alias("size"))  # one row per task
    start = F.sum("size").over(W.Window.orderBy("task")) - F.col("size")
    within = F.col("id") - F.shiftleft("task", 33)
    return (
        placed.join(F.broadcast(sizes.select("task", start.alias("before"))), "task")
        .withColumn("at", F.col("before") + within)
        .drop("id", "task", "before")
    )


def _parents(nodes: DataFrame, level: int, *kept: str) -> DataFrame:
    """The nodes above: each holds the digests of up to FAN_OUT neighbours in order."""
    child = F.struct("first", "level", "digest", *kept)
    runs = nodes.groupBy("tree", "size", F.expr(f"at div {FAN_OUT}").alias("at")).agg(
        F.sort_array(F.collect_list(child)).alias("children")
    )
    return runs.select(
        "tree",
        "size",
        "at",
        F.col("children")[0]["first"].alias("first"),
        F.lit(level).alias("level"),
        F.sha2(F.concat_ws("", "children.digest"), 256).alias("digest"),
        "children",
    )


def _beside(i: str = "i") -> Column:
    """The digests left and right of child ``i``."""
    left, right = f"slice(children.digest, 1, {i})", f"slice(children.digest, {i} + 2, {FAN_OUT})"
    return F.expr(f"named_struct('before', concat_ws('', {left}), 'after', concat_ws('', {right}))")


def _proof_steps(runs: list[DataFrame], height: int) -> DataFrame:
    """(first, level, path): for every inner node, the digests beside its way to the root.

    A node is known by the position of the first leaf below it and its level.
    """
    links = reduce(DataFrame.union, [r.select("first", "level", "children") for r in runs])
    links = links.select("*", F.posexplode("children").alias("i", "child")).select(
        "child.first",
        "child.level",
        F.struct("first", "level").alias("up"),
        F.array(_beside()).alias("path"),
    )
    links, distance = stored(links, "merkle-links"), 1
    while distance < height:
        arrived = F.col("up.level") == height
        # A pointer's target is more than ``distance`` levels above the leaves.
        targets = links.where(F.col("level") > distance).select(
            F.struct("first", "level").alias("up"), F.col("up").alias("next"), F.col("path").alias("further")
        )
        moved = (
            links.where(~arrived)
            .join(targets, "up")
            .select("first", "level", F.col("next").alias("up"), F.concat("path", "further").alias("path"))
        )
        links, distance = stored(links.where(arrived).union(moved), "merkle-links"), distance * 2
    return links.drop("up")


def merkle_proofs(records: DataFrame, digest: str, group: str, key: str) -> DataFrame:
    """(record, path, subroot, root) for every row of ``records``.

    The columns named ``digest``, ``group`` and ``key`` hold each record's digest, its
    tree and its order there. All columns are returned in ``record``, so pass narrow
    rows, not texts. ``path`` is an array of STEP from the record to the root.
    """
    leaves = stored(
        records.select(
            F.col(group).alias("group"),
            F.col(key).alias("key"),
            F.col(digest).alias("digest"),
            F.struct("*").alias("record"),
        ),
        "merkle-leaves",
    )
    leaves = in_order(leaves, "group", "key", "digest").withColumnRenamed("at", "first")
    groups = leaves.groupBy("group").agg(F.min("first").alias("start"), F.count("*").alias("size"))
    groups = stored(in_order(groups, "group").withColumnRenamed("at", "tree"), "merkle-groups")
    largest, trees = groups.agg(F.coalesce(F.max("size"), F.lit(0)), F.count("*")).first()

    same = leaves["group"].eqNullSafe(groups["group"])
    nodes = leaves.join(groups, same).select(
        "tree", "size", (F.col("first") - F.col("start")).alias("at"), "first", F.lit(0).alias("level"), "digest", "record"
    )
    alone = F.col("size") == 1
    first = _parents(nodes, 1, "record")
    first = first.withColumn("digest", F.when(alone, F.col("children")[0]["digest"]).otherwise(F.col("digest")))
    first = stored(first.withColumn("level", F.when(alone, 0).otherwise(1)), "merkle-level")

    runs, level, height = [], first, 1
    tops = [level.where(F.col("size") <= FAN_OUT)]
    while largest > FAN_OUT**height:
        level = _parents(level.where(F.col("size") > FAN_OUT**height), height + 1)
        level, height = stored(level, "merkle-level"), height + 1
        runs.append(level)
        tops.append(level.where(F.col("size") <= FAN_OUT**height))
    subroots = reduce(DataFrame.union, [t.select("tree", "first", "level", "digest") for t in tops])
    subroots = stored(subroots, "merkle-subroots")

    level, left = subroots.selectExpr("0L AS tree", f"{trees}L AS size", "tree AS at", "first", "level", "digest"), trees
    while left > 1:
        level, height = stored(_parents(level, height + 1), "merkle-level"), height + 1
        runs.append(level)
        left = -(-left // FAN_OUT)
    root = level.first() if trees else None

    found = first
    above = F.expr(f"CAST(array() AS array<{STEP}>)")
    if runs:
        found = found.join(_proof_steps(runs, height), ["first", "level"], "left")
        above = F.coalesce("path", above)
    return (
        found.withColumn("above", above)
        .join(subroots.select("tree", F.col("digest").alias("subroot")), "tree")
        .select("size", "above", "subroot", "children", F.posexplode("children").alias("i", "child"))
        .select(
            "child.record",
            F.when(alone, F.col("above")).otherwise(F.concat(F.array(_beside()), "above")).alias("path"),
            "subroot",
            F.lit(root["digest"] if root else None).cast("string").alias("root"),
        )
    )


def folded_root(digest: Column | str, path: Column | str) -> Column:
    """The root that a record's digest leads to along its path."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(path, start, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def path_digest(path: Column | str) -> Column:
    """SHA-256 of all digests of a path, from the record's level to the root's."""
    return F.sha2(F.concat_ws("", F.transform(path, lambda step: F.concat(step["before"], step["after"]))), 256)
