"""Drop lines that repeat across documents, keeping each in its first holder.

Lines are compared by a key: the line without white space at its ends and with
A-Z in lower case. Keys of at least ``min_chars`` characters held by at least
``min_docs`` documents lose all their lines except those in the document with
the smallest id. Only 128-bit hashes of keys are shuffled, and counts combine
on each task first, so a line that every document holds costs one row per task.

Defined cases: null and empty texts are one empty line and keep it; a document
whose lines all go ends with an empty text; rows without an id keep their lines
and do not count as holders; rows equal in id and text are treated alike.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE_SPACE = " \t\n\x0b\x0c\r"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """What makes two lines equal."""
    trimmed = F.btrim(line, F.lit(LINE_SPACE))
    return F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)


def _with_dropped(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """Each row as the struct ``record`` with the positions of the lines it loses (or null)."""
    version = F.xxhash64(F.coalesce("text", F.lit("")))
    held = (
        docs.where("doc_id IS NOT NULL")
        .select("doc_id", version.alias("version"), F.posexplode(_lines(F.col("text"))))
        .select("doc_id", "version", "pos", line_key(F.col("col")).alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select(
            "doc_id",
            "version",
            "pos",
            F.xxhash64("key").alias("h1"),
            F.xxhash64(F.lit(1), "key").alias("h2"),
        )
    )
    repeated = (
        held.groupBy("h1", "h2")
        .agg(F.min("doc_id").alias("keeper"), F.count_distinct("doc_id").alias("holders"))
        .where(F.col("holders") >= min_docs)
    )
    dropped = (
        held.join(repeated, ["h1", "h2"])
        .where("doc_id > keeper")
        .groupBy("doc_id", "version")
        .agg(F.collect_set("pos").alias("dropped"))
    )
    records = docs.select(
        F.struct("*").alias("record"), F.col("doc_id").alias("doc_id"), version.alias("version")
    )
    return records.join(dropped, ["doc_id", "version"], "left").select("record", "dropped")


def _kept_text() -> Column:
    """The text without its dropped lines; rows that lose none keep theirs as it is."""
    positions = F.sequence(F.lit(0), F.size(_lines(F.col("record.text"))) - 1)
    kept = F.array_except(positions, F.col("dropped"))
    # The one-element array splits the text once, not once per kept line.
    joined = F.transform(
        F.array(F.struct(_lines(F.col("record.text")).alias("lines"), kept.alias("kept"))),
        lambda x: F.array_join(F.transform(x["kept"], lambda i: F.get(x["lines"], i)), "\n"),
    )
    return F.when(F.col("dropped").isNull(), F.col("record.text")).otherwise(joined[0])


def dedup_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``; all other columns stay."""
    found = _with_dropped(docs, min_chars, min_docs)
    return found.select(
        *[
            _kept_text().alias(c) if c == "text" else F.col("record")[c].alias(c)
            for c in docs.columns
        ]
    )


def line_dedup_report(docs: DataFrame, min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """Per document: its id, the kept text, and how many lines it had and lost."""
    return _with_dropped(docs, min_chars, min_docs).select(
        F.col("record.doc_id").alias("doc_id"),
        F.coalesce(_kept_text(), F.lit("")).alias("text"),
        F.size(_lines(F.col("record.text"))).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
