"""Finds benchmark passages inside documents by multi-pattern search over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocast.llm.words import Words, find_words, slices
from thermocast.llm.workspace import packed, read_table, unpacked

#: Benchmark text that one search holds in memory; a larger benchmark is searched in several blocks.
BLOCK_BYTES = 16 << 20
TABLE_BITS = 20
LANE_WORDS = 512
FOUND = "struct<n_words:bigint,runs:array<int>,items:array<string>>"


class WindowSearch:
    """All windows of one length: a shift table over blocks of words, then buckets of windows.

    The block of words that ends at a position tells how far the next window's end must be away.
    Where the shift is zero, the window's hash selects a bucket, and its words are compared.
    """

    def __init__(self, windows: dict[bytes, set[str]], length: int):
        self.length, self.block = length, min(3, length)
        self.texts = sorted(windows)
        self.items = [windows[t] for t in self.texts]
        found = find_words(self.texts)
        hashes = found.hashes.reshape(len(self.texts), length)
        reach = length - self.block + 1
        self.shift = np.full(1 << TABLE_BITS, reach, np.uint8 if reach < 256 else np.int64)
        for end in range(self.block - 1, length):
            np.minimum.at(self.shift, self.blocks(hashes, end), length - 1 - end)
        self.keys = self.windows(found.hashes, np.arange(len(self.texts)) * length)
        order = np.argsort(self.keys, kind="stable")
        self.keys, self.order = self.keys[order], order

    def blocks(self, hashes: np.ndarray, end: int) -> np.ndarray:
        """Table cells of the blocks that end at column ``end``."""
        mixed = np.zeros(len(hashes), np.uint64)
        for k in range(self.block):
            mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[:, end - self.block + 1 + k]
        return (mixed >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def windows(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        mixed = np.zeros(len(starts), np.uint64)
        for k in range(self.length):
            mixed = mixed * np.uint64(0xD6E8FEB86659FD93) + hashes[starts + k]
        return mixed

    def search(self, words: Words) -> Iterator[tuple[int, int]]:
        """(first word, window number) of each occurrence."""
        n = len(words.hashes)
        if n < self.length:
            return
        cells = self.blocks(np.lib.stride_tricks.sliding_window_view(words.hashes, self.block), self.block - 1)
        at = np.arange(self.length - 1, n, LANE_WORDS)
        stop = np.minimum(at + LANE_WORDS, n)
        ends = []
        while len(at):
            shift = self.shift[cells[at - self.block + 1]].astype(np.int64)
            ends.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            inside = at < stop
            at, stop = at[inside], stop[inside]
        starts = np.sort(np.concatenate(ends)) - self.length + 1
        owner = np.searchsorted(words.first, starts, side="right")
        starts = starts[starts + self.length <= words.first[np.minimum(owner, len(words.first) - 1)]]
        keys = self.windows(words.hashes, starts)
        low, high = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, side="right")
        for k in np.flatnonzero(high > low).tolist():
            start = int(starts[k])
            text = words.between(start, start + self.length)
            for bucket in self.order[low[k]:high[k]].tolist():
                if self.texts[bucket] == text:
                    yield start, bucket


class PassageSearch:
    """The windows of a block of benchmark items, by length."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        by_length: dict[int, dict[bytes, set[str]]] = {}
        for name, text in items:
            words = find_words([text.encode()])
            n = len(words.starts)
            length = min(window, n)
            for start in range(n - length + 1) if n else ():
                names = by_length.setdefault(length, {}).setdefault(words.between(start, start + length), set())
                names.update([] if name is None else [name])
        self.searches = [WindowSearch(windows, length) for length, windows in sorted(by_length.items())]

    def look(self, texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, set[str]]]:
        """For each text: its number of words, which of them are hit, and the items found."""
        words = find_words(texts)
        edges = np.zeros(len(words.starts) + 1, np.int64)
        items: dict[int, set[str]] = {}
        for search in self.searches:
            for start, bucket in search.search(words):
                edges[start] += 1
                edges[start + search.length] -= 1
                doc = int(np.searchsorted(words.first, start, side="right")) - 1
                items.setdefault(doc, set()).update(search.items[bucket])
        hit = np.cumsum(edges[:-1]) > 0
        for doc in range(len(texts)):
            a, b = words.first[doc], words.first[doc + 1]
            yield int(b - a), hit[a:b], items.get(doc, set())


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``n_words``, ``hit_runs`` and ``items`` to ``docs``.

    Words are runs of letters and digits, A to Z folded. A passage is ``window`` consecutive words
    of a benchmark text, or all words of a shorter one. ``hit_runs`` has the runs of document
    words inside any passage as start, end (exclusive), start, end, and so on; ``items`` the
    ``item_id`` of each benchmark text with a passage there, as strings in order.

    A null or empty text has no words and is never hit; a benchmark row without words matches
    nothing; one without ``item_id`` marks words but isn't listed. Repeated rows are searched like
    any other. An empty benchmark hits nothing. The benchmark is split by hash into blocks of about
    ``block_bytes``, each broadcast on its own, so its size doesn't bound what fits.
    """
    spark = docs.sparkSession
    asked = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("string").alias("name"), "text")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = -(-size // block_bytes) or 1
    found = docs.select(packed(docs).alias("row"), F.coalesce(F.col("text"), F.lit("")).alias("body"))
    found = found.withColumn("found", F.lit(None).cast(FOUND))
    for block in range(n_blocks):
        rows = asked.where(F.pmod(F.xxhash64("name", "text"), F.lit(n_blocks)) == block).collect()
        shared = spark.sparkContext.broadcast([(row[0], row[1]) for row in rows])
        found = found.withColumn("found", _searcher(shared, window)("body", "found"))
    return found.select(*unpacked("row", docs.columns, {
        "n_words": F.col("found.n_words"), "hit_runs": F.col("found.runs"), "items": F.col("found.items")}))


def _searcher(shared, window: int):
    @F.arrow_udf(FOUND)
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        passages = PassageSearch(shared.value, window)
        for texts, earlier in batches:
            counts, runs, items, row = [], [], [], 0
            for part in slices(texts):
                for n, hit, names in passages.look(part):
                    before = earlier[row].as_py()
                    if before:
                        hit = hit.copy()
                        for a, b in zip(before["runs"][::2], before["runs"][1::2]):
                            hit[a:b] = True
                        names = names | set(before["items"])
                    edge = np.concatenate(([False], hit, [False]))
                    counts.append(n)
                    runs.append(np.flatnonzero(edge[1:] != edge[:-1]).tolist() if len(hit) else [])
                    items.append(sorted(names))
                    row += 1
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(runs, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))],
                ["n_words", "runs", "items"])

    return search


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many lie in benchmark passages, and whose passages they are."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate(F.transform("hit_runs", lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)), F.lit(0), lambda a, x: a + x)
    return found.select("doc_id", "n_words", n_hit.cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hit_runs") > 0).alias("contaminated"))
