"""The mix as written: its words are recounted from the text of its blocks."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from thermocast.llm import mixing

SPACE = " \t\n\x0b\f\r"


def words_of(text):
    return [w for w in "".join("\n" if c in SPACE else c for c in text or "").split("\n") if w]


@pytest.fixture(scope="module")
def texts():
    """Each word names its document and its position there."""
    sized = {k: 1 + k * 37 % 400 for k in range(60)}
    made = {k: "".join(f"d{k}w{i}" + SPACE[(k + i) % 6] for i in range(n)) for k, n in sized.items()}
    return made | {60: None, 61: "", 62: " \n ", 63: made[5]}


@pytest.mark.parametrize("part_words", [300, 1 << 16])
def test_blocks_hold_the_words_that_the_totals_count(spark, texts, monkeypatch, part_words):
    monkeypatch.setattr(mixing, "PART_WORDS", part_words)
    monkeypatch.setattr(mixing, "SHARD_BLOCKS", 64)
    rows = [(k, text, None if k % 4 == 3 else f"s{k % 4}", 0) for k, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, part long")
    mixed = mixing.mix_sources(docs, mixing.cycled_weights(docs))
    blocks, taken = mixed.blocks.collect(), Counter()
    for block in blocks:
        pieces = iter(words_of(block["text"]))
        assert 0 < sum(block["words"]) <= mixing.BLOCK_WORDS
        for doc, count in zip(block["doc_ids"], block["words"]):
            piece, whole = [next(pieces) for _ in range(count)], words_of(texts[doc])
            first = whole.index(piece[0])
            assert piece == whole[first:first + count]
            taken[doc] += count
        assert next(pieces, None) is None
    totals = {r["doc_id"]: r for r in mixing.mix_totals(docs).collect()}
    assert {k: r["taken"] for k, r in totals.items()} == {k: taken[k] for k in texts}
    assert len({b["shard"] for b in blocks}) > 1
    assert len({(b["shard"], b["position"]) for b in blocks}) == len(blocks)


def test_rows_that_are_equal_are_mixed_each_on_its_own(spark):
    docs = spark.createDataFrame([(1, "one two three", "a")] * 3 + [(None, "four", None)], "doc_id long, text string, source string")
    rows = mixing.mix_totals(docs.withColumn("weight", F.lit(0))).collect()
    assert sorted((r["size"], r["source_size"]) for r in rows) == [(1, 1), (3, 9), (3, 9), (3, 9)]
    assert sum(r["taken"] for r in rows if r["source"] == "a") == 9


def test_blocks_and_draws_are_never_broadcast(spark):
    """There are as many of them as the texts fill, though they unfold from few rows."""
    documents = spark.createDataFrame([(1, 0, 1, 0, 5000), (1, 1, 1, 0, 3000)], "number int, part long, place int, start long, size long")
    sources = spark.createDataFrame([(1, 8000, 16000.0)], "number int, source_size long, target double")
    drawn = mixing.draw_by_part(documents, sources, mixing.Workspace(spark, "mix"), 64, 7)
    plan = drawn._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    assert not re.search(r"BroadcastHashJoin \[[^]]*(block|part)#", plan)
    assert sum(len(draws) for row in drawn.collect() for draws in row.draws) == 252
