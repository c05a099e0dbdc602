"""SimHash near-duplicate groups, found through shared fingerprint blocks.

Each text becomes a 64-bit fingerprint: bit ``i`` is set when it is set in over
half the hashes of the text's word shingles. Texts link when their fingerprints
differ in at most ``max_bits`` bits. Fingerprints are cut into ``max_bits + 3``
blocks, so any close pair agrees on three of them whole; fingerprints that agree
on three blocks meet in a bucket, and their distance is then checked.

A group of thousands of near copies fills a few buckets with very many
fingerprints. Those large buckets are not paired off: two fingerprints at a
distance of at most ``max_bits`` have one halfway between them, so each member
names its surroundings and links to the smallest member that names the same
one. That finds exactly the same groups with work in proportion to the members.

Defined cases: null, empty and blank texts have the fingerprint zero and link
like any other; texts with fewer words than a shingle are one shingle; equal
fingerprints count once in all searches; repeated rows are all returned; rows
without an id are returned with a null component and link nothing.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskload.llm.components import connected_components
from deskload.llm.words import words
from deskload.llm.working import stored

SEED = 42
BITS = 64
#: Shingles hashed at a time, which bounds the memory for a very long text.
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text as a signed 64-bit integer."""
    tokens = words(text)
    if not tokens:
        return 0
    total = max(1, len(tokens) - shingle + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, total, CHUNK):
        part = tokens[start : min(start + CHUNK, total) + shingle - 1]
        grams = zip(*(part[i:] for i in range(shingle)), strict=False)
        if len(part) < shingle:
            grams = [part]
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, grams), repeat(SEED)), np.uint64
        )
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int) -> Column:
    """Column of SimHash fingerprints."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(text)


def _masks(max_bits: int) -> list[int]:
    """For each choice of three blocks, the mask of their bits."""
    edges = np.linspace(0, BITS, max_bits + 4).astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:], strict=False)]
    return [x | y | z for x, y, z in combinations(blocks, 3)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _halfway(max_bits: int, mask: int) -> list[int]:
    """All changes of up to half of ``max_bits`` bits outside ``mask``, none included."""
    free = [1 << i for i in range(BITS) if not mask >> i & 1]
    return [
        _signed(sum(bits)) for n in range(max_bits // 2 + 1) for bits in combinations(free, n)
    ]


def fingerprint_links(prints: DataFrame, max_bits: int, pair_limit: int = 64) -> DataFrame:
    """Links that connect all fingerprints at most ``max_bits`` apart.

    ``prints`` has one column of distinct fingerprints. Buckets of up to
    ``pair_limit`` members are compared pair by pair, larger ones through the
    fingerprints halfway between their members; either way no group is missed.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: links meet halfway between two fingerprints")
    masks = _masks(max_bits)
    f = F.col("f")
    keyed = prints.toDF("f").select(
        "f", F.posexplode(F.array(*[f.bitwiseAND(F.lit(_signed(m))) for m in masks]))
    ).toDF("f", "choice", "block")
    sizes = keyed.groupBy("choice", "block").count().where("count > 1")
    met = stored(keyed.join(sizes, ["choice", "block"]), "fingerprint-buckets")

    few = met.where(F.col("count") <= pair_limit).drop("count")
    pairs = (
        few.join(few.withColumnRenamed("f", "g"), ["choice", "block"])
        .where("f > g")
        .where(F.bit_count(F.col("f").bitwiseXOR(F.col("g"))) <= max_bits)
        .select("f", "g")
    )
    changes = F.array(*[F.array(*map(F.lit, _halfway(max_bits, m))) for m in masks])
    near = (
        met.where(F.col("count") > pair_limit)
        .select("f", "choice", F.explode(F.get(changes, F.col("choice"))).alias("change"))
        .select("f", "choice", F.col("f").bitwiseXOR(F.col("change")).alias("halfway"))
    )
    least = near.groupBy("choice", "halfway").agg(F.min("f").alias("g"))
    stars = near.join(least, ["choice", "halfway"]).where("f > g").select("f", "g")
    return pairs.union(stars).distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row.

    ``component_id`` is the smallest doc_id reachable over links, the row's own included.
    """
    marked = stored(
        docs.select("doc_id", fingerprints(F.col("text"), shingle).alias("fingerprint")),
        "fingerprints",
    )
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    first = stored(first.where("first_id IS NOT NULL"), "first-holders")
    groups = connected_components(fingerprint_links(first.select("fingerprint"), max_bits))
    smallest = (
        first.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .select("fingerprint", F.coalesce("component", "fingerprint").alias("component"), "first_id")
    )
    roots = smallest.groupBy("component").agg(F.min("first_id").alias("root"))
    named = smallest.join(roots, "component").select("fingerprint", "root")
    return marked.join(named, "fingerprint", "left").select(
        "doc_id",
        "fingerprint",
        F.when(F.col("doc_id").isNotNull(), F.col("root")).alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with the smallest doc_id of each near-duplicate group; rows without an id stay.

    If that id has several rows, one row of each fingerprint stays.
    """
    groups = stored(near_duplicate_groups(docs, shingle, max_bits), "near-duplicate-groups")
    known = groups.where("doc_id IS NOT NULL")
    repeated = known.groupBy("doc_id").count().where("count > 1").select("doc_id")
    later = known.where("doc_id <> component_id").select("doc_id")
    single = docs.join(later.union(repeated), "doc_id", "left_anti").select(docs.columns)
    # Rows that share an id are told apart by their fingerprints.
    first = known.where("doc_id = component_id").select("doc_id", F.col("fingerprint").alias("_print"))
    several = (
        docs.join(repeated, "doc_id", "left_semi")
        .withColumn("_print", fingerprints(F.col("text"), shingle))
        .join(first, ["doc_id", "_print"], "left_semi")
        .dropDuplicates(["doc_id", "_print"])
    )
    return single.union(several.select(docs.columns))
