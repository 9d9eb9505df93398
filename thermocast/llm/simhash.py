"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocast.llm.components import connected_components
from thermocast.llm.workspace import Workspace, read_table

BITS = 64
SEED = 42
#: Shingles hashed at once, and fingerprints of a shared key compared at once.
SHINGLES = 1 << 16
BLOCK = 256


def fingerprint(text: bytes, width: int) -> int:
    """Each bit is set if it is set in over half the hashes of the text's ``width``-word shingles."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    flat = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:len(words) - width + 1].tolist()
    ends = ends[width - 1:].tolist()
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(starts), SHINGLES):
        hashes = np.array([xxhash.xxh64_intdigest(flat[a:b], SEED) for a, b in zip(starts[k:k + SHINGLES], ends[k:k + SHINGLES])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def _fingerprints(width: int):
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = (fingerprint(t.as_py() or b"", width) for t in texts.cast(pa.binary()))
        return pa.array(np.fromiter(found, np.uint64, len(texts)).view(np.int64))

    return fingerprints


def segment_keys(max_bits: int):
    """Keys of which two fingerprints that differ in at most ``max_bits`` bits share one.

    Cut the bits into a ring of ``max_bits`` + 1 segments. Then some segment starts a chain whose
    first k segments differ in at most k - 1 bits together, for every k: its first segment is
    equal, and of the two halves of the second, one is. A key is the place and value of both.
    """
    size = BITS // (max_bits + 1)
    half = size // 2
    mask = lambda n: F.lit((1 << n) - 1)
    keys = []
    for k in range(max_bits + 1):
        second = (k + 1) % (max_bits + 1)
        for part in (0, 1):
            first = F.shiftrightunsigned("print", k * size).bitwiseAND(mask(size))
            rest = F.shiftrightunsigned("print", second * size + part * half).bitwiseAND(mask(half if part == 0 else size - half))
            keys.append(F.struct(F.lit(2 * k + part).alias("place"), F.shiftleft(first, size).bitwiseOR(rest).alias("bits")))
    return F.explode(F.array(*keys))


def _linker(max_bits: int):
    size = BITS // (max_bits + 1)
    ring = [np.uint64(((1 << size) - 1) << (k * size)) for k in range(max_bits + 1)]

    def chained(differ: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Which differences keep to the chain's budget at every length from the key's first segment on."""
        ok = np.ones(len(differ), bool)
        total = np.zeros(len(differ), np.int64)
        masks = np.array(ring)
        for k in range(max_bits + 1):
            total += np.bitwise_count(differ & masks[(place // 2 + k) % (max_bits + 1)])
            ok &= total <= k
        return ok & (np.bitwise_count(differ) <= max_bits)

    def forest(group: np.ndarray, place: np.ndarray, prints: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
        """Links that connect what is near in each group, at most one for each row."""
        found = []
        step = 1
        left = np.arange(len(group) - 1)
        while len(left := left[left + step < len(group)]) and len(left := left[group[left] == group[left + step]]):
            near = left[chained(prints[left] ^ prints[left + step], place[left])]
            found.append(np.stack((near, near + step)))
            step += 1
        a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        low = np.arange(len(group))
        while (low[a] != low[b]).any():
            least = np.minimum(low[a], low[b])
            for end in (a, b):
                np.minimum.at(low, low[end], least)
            low = low[low]
        own = np.flatnonzero(low != np.arange(len(low)))
        return pa.RecordBatch.from_arrays([pa.array(nodes[own]), pa.array(nodes[low[own]])], ["a", "b"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by group; the last group of a batch waits for the next batch."""
        kept = None
        for batch in batches:
            columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(6)]
            if kept is not None:
                columns = [np.concatenate(pair) for pair in zip(kept, columns)]
            change = np.zeros(len(columns[0]), bool)
            for column in columns[:4]:
                change[1:] |= column[1:] != column[:-1]
            last = int(np.flatnonzero(change)[-1]) if change.any() else 0
            kept = [column[last:].copy() for column in columns]
            if last:
                yield forest(np.cumsum(change)[:last], columns[0][:last], columns[4][:last].view(np.uint64), columns[5][:last])
        if kept is not None and len(kept[0]):
            yield forest(np.zeros(len(kept[0]), np.int64), kept[0], kept[4].view(np.uint64), kept[5])

    return link


def near_duplicates(docs: DataFrame, width: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, print, component_id) for each row of ``docs`` (doc_id, text).

    Words are parted by ASCII blanks, A to Z folded. Fingerprints that differ in at most
    ``max_bits`` (1 to 15) bits are linked; ``component_id`` is the smallest ``doc_id`` that links
    reach, the document itself included. Texts without words, null ones too, have the fingerprint
    zero and link like others.

    Equal fingerprints count once from then on. Those that share a key are compared in blocks of
    at most about ``BLOCK`` rows against each other, so that no key needs one large task, and each
    block passes on a spanning forest, not all pairs. A repeated row gets the same result again; a
    row without ``doc_id`` gets the component of its fingerprint, if another row names one.
    """
    work = Workspace(docs.sparkSession, "simhash")
    prints = work.save(docs.select("doc_id", _fingerprints(width)(F.coalesce("text", F.lit(""))).alias("print")), "prints")
    nodes = work.save(prints.groupBy("print").agg(F.min("doc_id").alias("node")).where(F.col("node").isNotNull()), "nodes")
    keyed = nodes.select("print", "node", segment_keys(max_bits).alias("key")).select("key.place", "key.bits", "print", "node")
    shared = work.save(keyed.groupBy("place", "bits").count().where("count > 1")
                       .select("place", "bits", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")), "shared")
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    blocked = (keyed.join(shared, ["place", "bits"]).withColumn("own", own)
               .select("place", "bits", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"), "print", "node")
               .select("place", "bits", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"), "print", "node"))
    links = (blocked.repartition("place", "bits", "p", "q").sortWithinPartitions("place", "bits", "p", "q")
             .mapInArrow(_linker(max_bits), "a long, b long"))
    found = connected_components(links, work).withColumnRenamed("component", "component_id")
    named = work.save(nodes.join(found, "node", "left")
                      .select("print", F.coalesce("component_id", "node").alias("component_id")), "named")
    return prints.join(named, "print", "left").select("doc_id", "print", "component_id")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its fingerprint and the smallest document among its near copies."""
    found = near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
