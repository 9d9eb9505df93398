"""Turns raw documents into a training mix, one stage after the other.

Each stage takes ``(spark, docs, data_dir)`` and returns what goes on to the next one. Between
stages the table is written to the shared checkpoint folder, so a lost executor costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocast.llm import decontamination, lines, mixing, simhash, toxicity
from thermocast.llm.workspace import Workspace, read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    labels = read_table(spark, data_dir, "labels").where(~toxicity.held_out(F.col("doc_id")))
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return scored.where(F.col("toxicity") < toxicity.REJECT).select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that an earlier document already holds; ``n_chars`` follows the new text."""
    cut = lines.drop_shared_lines(docs)
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest document of each group of near copies; documents without an id stay."""
    found = simhash.near_duplicates(docs.select("doc_id", "text"))
    copies = found.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    found = decontamination.find_passages(docs, read_table(spark, data_dir, "benchmark"))
    return found.where(F.size("hit_runs") == 0).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix: blocks of text by output shard and position there, with the documents they come from."""
    blocks = mixing.mix_sources(docs, mixing.cycled_weights(docs)).blocks
    return blocks.select("shard", "position", "source", "text", "doc_ids", "words").repartition("shard")


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, from the documents in ``data_dir`` to the mix."""
    work = Workspace(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
