"""Mixes the words of several sources to target shares, in blocks of fixed length."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from thermocast.llm.workspace import Workspace, read_table

BLOCK_WORDS = 64
#: Blocks that an output shard holds on average.
SHARD_BLOCKS = 1 << 14
#: Words that a part holds on average. The documents of a source are dealt to parts and packed there.
PART_WORDS = 1 << 16
#: Slots that one row unfolds into.
SLOTS = 4096
#: Primes above any number of blocks: multiplying by one of them permutes the block numbers.
PRIMES = (1_000_000_000_000_037, 1_000_000_000_000_000_003, 1_000_000_000_000_000_009, 2_305_843_009_213_693_951)


class Mix(NamedTuple):
    """``blocks`` is the mix itself, ``documents`` says where each document's words lie in it."""

    blocks: DataFrame
    documents: DataFrame


def share_out(sources: DataFrame, repeats: int = 3) -> DataFrame:
    """Add ``target`` to ``sources`` (source, source_size, weight): shares of all words by weight.

    No source gives more than ``repeats`` times its size; what it can't give goes to the others by
    weight. With sources in order of what a unit of weight can draw from them, the level that all
    others reach rises up to the last full source and falls after it, so its maximum is the level.
    """
    limit = repeats * F.col("source_size")
    total, before = Window.partitionBy(), Window.orderBy(limit / F.col("weight"), "number").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(total) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    weight = F.sum("weight").over(total) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (sources.withColumn("level", left / weight)
            .withColumn("target", F.least(limit.cast("double"), F.max("level").over(total) * F.col("weight")))
            .drop("level"))


def permuted(number: Column, count: Column, key: Column) -> Column:
    """``number`` below ``count`` as another number below ``count``; one-to-one for each ``key``."""
    prime = F.element_at(F.array(*[F.lit(p) for p in PRIMES]), (F.pmod(F.xxhash64(key), F.lit(len(PRIMES))) + 1).cast("int"))
    shift = F.pmod(F.xxhash64(key, F.lit("shift")), count)
    product = number.cast("decimal(18,0)") * prime.cast("decimal(19,0)")
    return F.pmod((product % count.cast("decimal(19,0)")).cast("long") + shift, count)


def draw_blocks(sources: DataFrame, seed: int) -> DataFrame:
    """(number, slot, block, shard): one row for each block that the mix takes, repeats included.

    Each source has as many slots as its target needs. Slots fall into output shards at random, so
    a shard's counts by source are multinomial while the totals stay exact. The slots of a source
    run through its blocks in a pseudorandom order, then through all of them again in another.
    """
    slots = F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long")
    sized = sources.withColumn("slots", slots)
    shards = F.ceil(F.sum("slots").over(Window.partitionBy()) / SHARD_BLOCKS).cast("long")
    runs = (sized.where("slots > 0").select("number", "blocks", "slots", shards.alias("shards"))
            .withColumn("run", F.explode(F.sequence(F.lit(0), ((F.col("slots") - 1) / SLOTS).cast("long")))))
    low = F.col("run") * SLOTS
    each = runs.repartition("number", "run").select(
        "number", "blocks", "shards", F.explode(F.sequence(low, F.least(low + SLOTS, F.col("slots")) - 1)).alias("slot"))
    turn = F.floor(F.col("slot") / F.col("blocks"))
    return each.select("number", "slot",
                       permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), F.struct(F.lit(seed), "number", turn)).alias("block"),
                       F.pmod(F.xxhash64(F.lit(seed), "number", "slot"), F.col("shards")).alias("shard"))


def lay_out(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Deal the documents of each source to parts; ``place`` is a document's rank in its part, from 1."""
    part = F.pmod(F.xxhash64("doc_id", "version"), F.ceil(F.greatest("source_size", F.lit(1)) / PART_WORDS))
    dealt = (docs.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
             .select("d.*", "number", "source_size", "target", part.alias("part")))
    return dealt.withColumn("place", F.row_number().over(Window.partitionBy("number", "part").orderBy("doc_id", "version")))


def draw_by_part(documents: DataFrame, sources: DataFrame, work: Workspace, block_words: int, seed: int) -> DataFrame:
    """(number, part, sizes, draws): a part's documents in order, and for each of its blocks every draw.

    ``draws`` holds the ``shard`` and ``slot`` of each. The blocks of a source are numbered through all
    its parts, and draws find theirs by that index.
    """
    sized = documents.groupBy("number", "part").agg(F.ceil(F.sum("size") / block_words).cast("long").alias("blocks")).where("blocks > 0")
    over = Window.partitionBy("number").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = work.save(sized.withColumn("begin", F.coalesce(F.sum("blocks").over(over), F.lit(0))), "parts")
    drawn = draw_blocks(sources.join(parts.groupBy("number").agg(F.sum("blocks").alias("blocks")), "number"), seed)
    end = F.col("begin") + F.col("blocks") - 1
    draws = F.collect_list(F.when(F.col("slot").isNotNull(), F.struct("shard", "slot")))
    each = (parts.select("number", "part", F.explode(F.sequence("begin", end)).alias("block"))
            .join(drawn.hint("merge"), ["number", "block"], "left").groupBy("number", "part", "block").agg(draws.alias("draws")))
    sizes = documents.groupBy("number", "part").agg(F.array_sort(F.collect_list(F.struct("place", "start", "size"))).alias("sizes"))
    listed = each.groupBy("number", "part").agg(F.array_sort(F.collect_list(F.struct("block", "draws")))["draws"].alias("draws"))
    return sizes.join(listed.hint("merge"), ["number", "part"])


def pack(texts: DataFrame, draws: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Cut laid-out texts at the borders of blocks and put the pieces of each drawn block together.

    A block's pieces lie in one part, so they meet without another shuffle. ``draws`` tells how many words a
    text has and how many lie before it in its part, so words are matched only once here. It grows with the
    texts, so it is merged with them, in the order that they already have.
    """
    start, size = F.col("start"), F.col("size")
    words = F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), F.lit(0))
    reach = F.sequence(F.floor(start / block_words), F.floor((start + size - 1) / block_words))

    def piece(words: Column, block: Column) -> Column:
        first = F.greatest(block * block_words - start, F.lit(0))
        count = F.least(start + size, (block + 1) * block_words) - start - first
        text = F.array_join(F.slice(words, (first + 1).cast("int"), count.cast("int")), "")
        return F.struct(text.alias("text"), count.alias("words"), F.get("draws", block.cast("int")).alias("draws"))

    # The outer array has one entry; it lets all pieces of a text share one list of words.
    pieces = F.transform(F.array(words), lambda listed: F.transform(reach, lambda block: piece(listed, block)))[0]
    known = F.get("sizes", F.col("place") - 1)
    cut = (texts.join(draws.hint("merge"), ["number", "part"]).withColumns({"start": known["start"], "size": known["size"]})
           .select("number", "source", "part", "place", "doc_id", F.explode(pieces).alias("piece")))
    dealt = cut.select("number", "source", "part", "place", "doc_id", "piece.text", "piece.words", F.explode("piece.draws").alias("draw"))
    found = F.array_sort(F.collect_list(F.struct("place", "doc_id", "words", "text")))
    packed = dealt.select("*", "draw.shard", "draw.slot").groupBy("number", "part", "shard", "slot", "source").agg(found.alias("found"))
    return packed.select("shard", F.xxhash64(F.lit(seed), "slot", "number").alias("position"), "source",
                         F.array_join("found.text", "\n\n").alias("text"), F.col("found.doc_id").alias("doc_ids"),
                         F.col("found.words").alias("words"), "number", "part", F.col("found.place").alias("places"))


def mix_sources(docs: DataFrame, weights: DataFrame, repeats: int = 3, block_words: int = BLOCK_WORDS, seed: int = 7) -> Mix:
    """Mix the texts of ``docs`` by the ``weight`` that ``weights`` has for each ``source``.

    ``blocks`` has a row for each block that the mix takes, as often as it takes it: its output
    ``shard``, its ``position`` there (any order of numbers, so that sources alternate), ``source``, up to
    ``block_words`` words of ``text`` with the white space after each, and the ``doc_ids`` they come from with
    the number of ``words`` from each. An empty line parts documents within a block. Repartition by
    ``shard`` to write each shard's blocks together.

    ``documents`` has a row for each row of ``docs``: ``doc_id``, ``source``, its ``size`` in words,
    ``source_size`` and ``target``. ``number``, ``part`` and ``place`` name it in ``blocks``, where ``places``
    stands beside ``doc_ids``; documents without words have no ``part`` and ``place``.

    Null sources form one source, null and empty texts have no words and are in no block, and
    repeated rows are mixed each on its own. The same rows and seed give the same mix.
    """
    work = Workspace(docs.sparkSession, "mix")
    texts = docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text")).withColumn("version", F.xxhash64("text"))
    size = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    sizes = work.save(texts.select("doc_id", "source", "version", size.alias("size")), "sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).alias("t")
    named = totals.join(weights.alias("w"), F.col("t.source").eqNullSafe(F.col("w.source"))).select("t.source", "source_size", "weight")
    numbered = named.withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    sources = work.save(share_out(numbered, repeats), "sources")
    before = Window.partitionBy("number", "part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    laid = work.save(lay_out(sizes.where("size > 0"), sources).withColumn("start", F.sum("size").over(before) - F.col("size")), "laid")
    draws = work.save(draw_by_part(laid, sources, work, block_words, seed), "draws")
    wordless = (sizes.where("size = 0").alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
                .select("d.*", "number", "source_size", "target"))
    worded = texts.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return Mix(pack(lay_out(worded, sources), draws, block_words, seed), laid.unionByName(wordless, allowMissingColumns=True))


def cycled_weights(docs: DataFrame, cycle: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """A weight for each source: the sources in order, null last, take the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return docs.select("source").distinct().select(
        "source", F.element_at(F.array(*[F.lit(w) for w in cycle]), ((place - 1) % len(cycle) + 1).cast("int")).alias("weight"))


def mix_totals(docs: DataFrame) -> DataFrame:
    """Per document: its words, those of its source, the source's target, and how many the written mix takes."""
    mixed = mix_sources(docs, cycled_weights(docs))
    blocks = Workspace(docs.sparkSession, "mixed").save(mixed.blocks, "blocks")
    home = ["number", "part", "place"]
    taken = (blocks.select("number", "part", F.explode(F.arrays_zip(F.col("places").alias("place"), "words")).alias("of"))
             .groupBy("number", "part", F.col("of.place").alias("place")).agg(F.sum("of.words").alias("taken")))
    return (mixed.documents.join(taken.hint("merge"), home, "left")
            .select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mix_totals(docs).select("doc_id", "size", "source_size", "target", "taken")
