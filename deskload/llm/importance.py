"""Keep the documents that look like good ones, by importance resampling.

Two generative models count hashed n-grams: one over the whole corpus (raw
text), one over labelled good documents (target text). Each n-gram's log-likelihood
ratio is moved toward zero by ``CERTAINTY`` standard errors: otherwise the chance
differences of hundreds of ordinary words outweigh the few words that make a text
toxic. Words in a row that repeat for the third time or more count as one symbol, which
tells stuttered text apart whatever its words are. A document's importance is the
sum of its n-grams' ratios, divided by the root of their number so that long and
short texts compare. Gumbel noise on the importance and
a top-k cut then sample documents without replacement in proportion to their
(tempered) weights.

``k`` follows from the corpus: it is the number of documents that score at
least as well as all but ``lose`` of the good documents held out of the target
model. At most ``max_labels`` labelled rows are used, chosen by hash; counts,
scores and the cut cover all documents.

Defined cases: null, empty and blank texts have no n-grams and importance zero;
documents at exactly the cut all stay; without good labels every row is kept;
labels that are null or belong to no document are ignored.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskload.llm.working import stored

BUCKETS = 1 << 20
TOKEN = re.compile(r"\w+|[^\w\s]+")
SMOOTHING = 0.5
CERTAINTY = 2.0
STUTTER = 0  # stands for the hash of a word that follows itself twice


def ngram_buckets(text: str | None, n: int = 1) -> np.ndarray:
    """Hash bucket of every n-gram of words and punctuation runs, repeats included."""
    tokens = TOKEN.findall(text.lower()) if text else []
    hashes = np.fromiter(map(zlib.crc32, map(str.encode, tokens)), np.uint64, len(tokens))
    stutters = (hashes[2:] == hashes[1:-1]) & (hashes[2:] == hashes[:-2])
    hashes[2:][stutters] = STUTTER
    grams = hashes[: max(0, len(hashes) - n + 1)].copy()
    for i in range(1, n):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(grams)]
        grams ^= grams >> np.uint64(32)
    return (grams % np.uint64(BUCKETS)).astype(np.int64)


def _count(frames: Iterator[pd.DataFrame], n: int) -> Iterator[pd.DataFrame]:
    """N-gram counts of a partition: in all its rows, and in its target rows."""
    raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for frame in frames:
        for text, role in zip(frame["text"], frame["role"], strict=True):
            buckets = ngram_buckets(text, n)
            np.add.at(raw, buckets, 1)
            if role == "target":
                np.add.at(target, buckets, 1)
    used = np.flatnonzero(raw)
    yield pd.DataFrame({"bucket": used, "raw": raw[used], "target": target[used]})


def log_ratios(docs: DataFrame, n: int = 1) -> np.ndarray:
    """Per bucket, the part of the log-likelihood ratio of target to raw text that is certain.

    ``docs`` has the columns text and role ("target" for the target text).
    """
    counts = (
        docs.select("text", "role")
        .mapInPandas(lambda rows: _count(rows, n), "bucket long, raw long, target long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()  # one row per bucket at most
    )
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[counts["bucket"].to_numpy()] = counts["raw"].to_numpy()
    target[counts["bucket"].to_numpy()] = counts["target"].to_numpy()
    share = target.sum() / max(raw.sum(), 1.0)
    expected = raw * share + SMOOTHING
    ratios = np.log((target + SMOOTHING) / expected)
    errors = np.sqrt((1 - share) / expected)
    return (np.sign(ratios) * np.maximum(np.abs(ratios) - CERTAINTY * errors, 0)).astype(np.float32)


def importance(text: Column, ratios: np.ndarray, n: int = 1) -> Column:
    """Column of length-adjusted log importance weights."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        found = (ngram_buckets(t, n) for t in texts)
        return pd.Series([float(ratios[b].sum()) / max(len(b), 1) ** 0.5 for b in found], dtype=float)

    # Spark copies a deterministic function into every later use of its result,
    # a filter included, and would score each text twice.
    return score.asNondeterministic()(text)


def gumbel(seed: int, *columns: str) -> Column:
    """Standard Gumbel noise that depends on the row and the seed alone."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11)
    uniform = (bits + 0.5) / float(1 << 53)
    return -F.log(-F.log(uniform))


def kth_largest(values: DataFrame, k: int, bins: int = 1024, few: int = 10_000) -> float:
    """The k-th largest number of a one-column table, by counting ever finer bins."""
    v = F.col(values.columns[0])
    low, high = values.agg(F.min(v), F.max(v)).first()
    while low < high:
        inside = values.where(v.between(low, high))
        width = (high - low) / bins
        binned = inside.groupBy(
            F.least(F.floor((v - low) / width), F.lit(bins - 1)).alias("bin")
        ).agg(F.count("*").alias("n"), F.min(v).alias("low"), F.max(v).alias("high"))
        for row in sorted(binned.collect(), key=lambda r: -r["bin"]):
            if k <= row["n"]:
                break
            k -= row["n"]
        low, high = row["low"], row["high"]
        if row["n"] <= few:
            rest = values.where(v.between(low, high)).collect()
            return sorted((r[0] for r in rest), reverse=True)[k - 1]
    return low


def importance_resample(
    docs: DataFrame,
    labels: DataFrame,
    *,
    lose: float = 0.01,
    temperature: float = 0.02,
    seed: int = 11,
    max_labels: int = 200_000,
    n: int = 1,
) -> DataFrame:
    """The sampled rows: ``docs`` as the struct ``record``, and their ``log_weight``.

    ``labels`` has doc_id, quality (1 is good) and toxic (0 is clean).
    """
    good = labels.where("quality = 1 AND toxic = 0").select("doc_id").distinct()
    good = good.orderBy(F.xxhash64("doc_id")).limit(max_labels)
    held_out = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(5)) == 0
    roles = good.select("doc_id", F.when(held_out, "held out").otherwise("target").alias("role"))
    # At most max_labels short rows, so every task can hold them.
    marked = docs.select("doc_id", "text").join(F.broadcast(roles), "doc_id", "left")
    ratios = log_ratios(marked, n)

    noise = gumbel(seed, "doc_id", "text") * temperature
    scores = stored(
        marked.select("role", importance(F.col("text"), ratios, n).alias("weight"), noise.alias("noise")),
        "importance",
    )
    cut = scores.where("role = 'held out'").agg(F.percentile_approx("weight", lose, 100_000)).first()[0]
    records = docs.select(
        F.struct("*").alias("record"),
        importance(F.col("text"), ratios, n).alias("log_weight"),
        noise.alias("noise"),
    )
    if cut is None:
        return records.select("record", "log_weight")
    k = scores.where(F.col("weight") >= cut).count()
    least = kth_largest(scores.select(F.col("weight") + F.col("noise")), k)
    return records.where(F.col("log_weight") + F.col("noise") >= least).select("record", "log_weight")
