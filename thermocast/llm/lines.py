"""Removes lines that several documents share, such as licences, menus and footers."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocast.llm.workspace import Workspace, packed, read_table, unpacked

BLANKS = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """The line without outer blanks and with A to Z in lower case; other letters keep their case."""
    bare = F.btrim(line, F.lit(BLANKS))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    folded = F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(ascii_only, F.lower(bare)).otherwise(folded)


def drop_shared_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """Drop lines found in at least ``min_docs`` documents, except in the smallest ``doc_id``.

    Lines are compared by :func:`line_key`, as 128-bit hashes; keys under ``min_chars`` code points
    always stay. Returns the columns of ``docs`` with ``text`` replaced by the lines that stay, and
    ``n_lines`` (before dropping) and ``n_dropped``.

    A null or empty text is one empty line. Rows that repeat a ``doc_id`` count as one document.
    A row without ``doc_id`` neither counts as a document nor loses lines. An empty table gives
    an empty result.
    """
    work = Workspace(docs.sparkSession, "lines")
    text = F.coalesce(F.col("text"), F.lit(""))
    # Rows that repeat an id may hold other text, so the text is part of a row's identity.
    rows = docs.select(F.col("doc_id").alias("id"), F.xxhash64(text).alias("version"), text.alias("body"),
                       packed(docs).alias("row"))
    keyed = (rows.where(F.col("id").isNotNull())
             .select("id", "version", F.posexplode(F.split("body", "\n", -1)).alias("pos", "line"))
             .select("id", "version", "pos", line_key(F.col("line")).alias("key"))
             .where(F.char_length("key") >= min_chars)
             .select("id", "version", "pos", F.xxhash64("key").alias("h1"),
                     F.xxhash64(F.lit("second hash"), "key").alias("h2")))
    shared = work.save(keyed.groupBy("h1", "h2")
                       .agg(F.count_distinct("id").alias("n_docs"), F.min("id").alias("first_id"))
                       .where(F.col("n_docs") >= min_docs)
                       .select("h1", "h2", "first_id"), "shared")
    drops = (keyed.join(shared, ["h1", "h2"])
             .where(F.col("id") != F.col("first_id"))
             .groupBy("id", "version").agg(F.sort_array(F.collect_set("pos")).alias("drops")))
    lines = F.split("body", "\n", -1)
    # The lines between one dropped position and the next, for all drops at once.
    edges = F.concat(F.array(F.lit(-1)), F.col("drops"), F.array(F.size(lines)))
    kept = F.flatten(F.transform(
        F.arrays_zip(F.slice("edges", 1, F.size("edges") - 1).alias("a"), F.slice("edges", 2, F.size("edges")).alias("b")),
        lambda e: F.slice(F.col("lines"), e["a"] + 2, e["b"] - e["a"] - 1)))
    joined = (rows.join(drops, ["id", "version"], "left")
              .select("row", "body", "drops", F.when(F.col("drops").isNotNull(), lines).alias("lines"),
                      F.when(F.col("drops").isNotNull(), edges).alias("edges")))
    return joined.select(*unpacked("row", docs.columns, {
        "text": F.when(F.col("drops").isNull(), F.col("body")).otherwise(F.array_join(kept, "\n")),
        "n_lines": (F.length("body") - F.length(F.replace("body", F.lit("\n"), F.lit(""))) + 1).cast("long"),
        "n_dropped": F.coalesce(F.size("drops"), F.lit(0)).cast("long")}))


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many of them other documents already hold, and what stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
