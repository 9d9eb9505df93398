"""Removes long passages that already occur earlier in the corpus, byte by byte."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thermocast.llm.suffixes import repeats
from thermocast.llm.words import powers
from thermocast.llm.workspace import Workspace, packed, read_table, unpacked

GRAM = 24
#: Bytes of text that a task reads at a time, unless one text has more.
SLICE = 1 << 19
#: Bytes whose suffixes are sorted together, unless one anchor has more.
SHARD = 1 << 24
#: Low bits that hold a place in a text; no text has more bytes.
PLACE = np.uint64((1 << 31) - 1)
#: Bits of the filter that tells which anchors occur again; more repeats only make it prune less.
FILTER_BITS = 28


def anchors(codes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each ``GRAM`` bytes, and for each string of ``width`` bytes where its smallest hash is.

    Equal strings agree on the place within them: of equal leading bits, the first counts.
    """
    up, down = powers(len(codes))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((codes + np.uint64(1)) * up, dtype=np.uint64)))
    grams = (sums[GRAM:] - sums[:-GRAM]) * down[:len(codes) - GRAM + 1]
    grams ^= grams >> np.uint64(31)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    grams ^= grams >> np.uint64(29)
    low = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64)
    span, reach = width - GRAM + 1, 1
    while 2 * reach <= span:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    return grams, np.minimum(low[:len(low) - span + reach], low[span - reach:]) & PLACE


def anchor_runs(texts: list[bytes], width: int) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with one anchor: the joined texts, anchors, text numbers, first and last starts."""
    joined = b"".join(texts)
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
    if len(joined) < width:
        return joined, np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
    grams, found = anchors(np.frombuffer(joined, np.uint8), width)
    owner = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))[:len(found)]
    inside = np.arange(len(found)) + width <= ends[owner]
    fresh = np.ones(len(found), bool)
    fresh[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(fresh & inside)
    stop = np.append(np.flatnonzero(fresh), len(found))
    last = np.minimum(stop[np.searchsorted(stop, first, side="right")] - 1, ends[owner[first]] - width)
    return joined, grams[found[first]], owner[first], first, last


def batches_of(batch: pa.RecordBatch) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts of about ``SLICE``, each with the number of its first row."""
    part, size, begin = [], 0, 0
    for row, text in enumerate(batch.column("body").cast(pa.binary())):
        text = text.as_py()
        if part and size + len(text) > SLICE:
            yield begin, part
            part, size, begin = [], 0, row
        part.append(text)
        size += len(text)
    if part:
        yield begin, part


def _anchor_lister(width: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each anchor of a run of texts once, and whether it occurs there again."""
        for batch in batches:
            for _, part in batches_of(batch):
                found, counts = np.unique(anchor_runs(part, width)[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["anchor", "n"])

    return read


def segments(anchor: np.ndarray, ids: np.ndarray, ties: np.ndarray, start: np.ndarray, size: np.ndarray, pieces: list) -> pa.RecordBatch:
    columns = [*map(pa.array, (anchor, ids, ties, start, size)), pa.array(pieces, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["anchor", "id", "tie", "start", "size", "piece"])


def _segment_reader(shared, width: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bytes around anchors that may occur again; without bytes, what is known to be gone."""
        bits = shared.value
        for batch in batches:
            ids, ties = batch.column("id").to_numpy(), batch.column("tie").to_numpy()
            for begin, part in batches_of(batch):
                joined, found, owner, first, last = anchor_runs(part, width)
                cell = (found & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
                again = np.flatnonzero(bits[cell >> 3] >> (cell & 7).astype(np.uint8) & 1)
                begins = np.cumsum([0, *map(len, part)])
                rows, owner, first = begin + owner[again], owner[again], first[again]
                start, size = first - begins[owner], last[again] - first + width
                pieces = [joined[a:a + n] for a, n in zip(first.tolist(), size.tolist())]
                # Of equal pieces here, only the earliest travels; the others are known to be gone.
                seen: set[bytes] = set()
                copy = np.zeros(len(pieces), bool)
                for k in np.lexsort((start, ties[rows], ids[rows])).tolist():
                    copy[k] = pieces[k] in seen
                    seen.add(pieces[k])
                fresh = np.flatnonzero(~copy)
                yield segments(found[again][fresh].view(np.int64), ids[rows[fresh]], ties[rows[fresh]], start[fresh], size[fresh], [pieces[k] for k in fresh])
                row, low, high = rows[copy], start[copy], (start + size)[copy]
                apart = np.ones(len(row) + 1, bool)
                apart[1:-1] = (row[1:] != row[:-1]) | (low[1:] > high[:-1])
                row, low, high = row[apart[:-1]], low[apart[:-1]], high[apart[1:]]
                yield segments(ids[row] * 0x9E3779B1 + low, ids[row], ties[row], low, high - low, [None] * len(row))

    return read


def repeated_runs(pieces: list[bytes], width: int, folder: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where strings of ``width`` bytes also start in an earlier piece: piece numbers, and the bytes they cover, from and to."""
    again = np.concatenate(([False], repeats(pieces, width, folder), [False]))
    edges = np.flatnonzero(again[1:] != again[:-1])
    first, last = edges[::2], edges[1::2]
    begins = np.cumsum([0, *(len(piece) + 1 for piece in pieces)])
    owner = np.searchsorted(begins, first, side="right") - 1
    return owner, first - begins[owner], last - begins[owner] + width - 1


def _repeat_finder(width: int, folder: str | None):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by anchor. They are taken a shard at a time; the last anchor of one waits for the next."""
        held, size, limit = [], 0, SHARD
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size < limit:
                continue
            table = pa.Table.from_batches(held)
            anchor = table.column("anchor").to_numpy()
            last = int(np.searchsorted(anchor, anchor[-1]))
            if last:
                yield shard(table.slice(0, last))
            held = table.slice(last).to_batches()
            size = sum(part.nbytes for part in held)
            limit = max(SHARD, 2 * size)
        if held:
            yield shard(pa.Table.from_batches(held))

    def shard(table: pa.Table) -> pa.RecordBatch:
        anchor, ids, ties, starts, sizes = (table.column(c).to_numpy() for c in ("anchor", "id", "tie", "start", "size"))
        pieces = table.column("piece").to_pylist()
        # Whole copies of an earlier piece are gone. What is left of an anchor is sorted if it has several pieces.
        seen: set[bytes] = set()
        fresh, known = [], []
        for k in np.lexsort((starts, ties, ids)).tolist():
            (known if pieces[k] is None or pieces[k] in seen else fresh).append(k)
            if pieces[k] is not None:
                seen.add(pieces[k])
        fresh, known = np.array(fresh, np.int64), np.array(known, np.int64)
        _, group, count = np.unique(anchor[fresh], return_inverse=True, return_counts=True)
        fresh = fresh[count[group] > 1]
        at, low, high = known, 0 * known, sizes[known]
        if len(fresh):
            piece, first, last = repeated_runs([pieces[k] for k in fresh.tolist()], width, folder)
            at, low, high = np.concatenate((at, fresh[piece])), np.concatenate((low, first)), np.concatenate((high, last))
        return pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array(ties[at]), pa.array(starts[at] + low), pa.array(starts[at] + high)],
                                          ["id", "tie", "low", "high"])

    return find


@F.arrow_udf(StructType().add("text", "binary").add("spans", "long"))
def _cut(texts: pa.Array, lows: pa.Array, highs: pa.Array) -> pa.Array:
    """Texts without the bytes from each low to its high, and the number of gaps."""
    rows = []
    for text, low, high in zip(texts.cast(pa.binary()), lows, highs):
        text, low = text.as_py(), low.as_py()
        if not low:
            rows.append({"text": text, "spans": 0})
            continue
        edges = np.zeros(len(text) + 1, np.int32)
        np.add.at(edges, low, 1)
        np.add.at(edges, high.as_py(), -1)
        gone = np.cumsum(edges[:-1]) > 0
        rows.append({"text": np.frombuffer(text, np.uint8)[~gone].tobytes(), "spans": int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())})
    return pa.array(rows, pa.struct([("text", pa.binary()), ("spans", pa.int64())]))


def drop_repeated_passages(docs: DataFrame, width: int = 100) -> DataFrame:
    """Add ``kept`` and ``n_spans`` to ``docs``: the UTF-8 bytes of ``text`` that stay, and the gaps.

    Every byte goes that lies in a string of ``width`` bytes which also starts earlier: in a
    document with a smaller ``doc_id``, or further up in the same one. Strings never cross
    documents, and are judged on the texts as they came.

    Strings are dealt out by an anchor, the smallest hash of ``GRAM`` bytes in them, so equal
    strings meet wherever they stand. Only text around anchors that occur again is sent there.
    Tasks sort the suffixes of what they receive by induction, and neighbours in that order that
    share ``width`` bytes are repeats. Long queues of suffixes lie in the shared checkpoint folder
    if it is mounted as a path, else in memory.

    A null text has no bytes. Rows without ``doc_id`` come last. Of rows that repeat an id, those
    with other texts are compared in a fixed order, and identical rows count as one document.
    """
    spark, work = docs.sparkSession, Workspace(docs.sparkSession, "passages")
    rows = docs.select(packed(docs).alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("id"),
                       F.coalesce(F.col("text"), F.lit("")).alias("body")).withColumn("tie", F.hash("body"))
    texts = rows.select("id", "tie", "body")
    listed = texts.mapInArrow(_anchor_lister(width), "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")
    cell = F.col("anchor").bitwiseAND((1 << FILTER_BITS) - 1)
    filled = listed.groupBy(F.shiftright(cell, 15).alias("part")).agg(F.bitmap_construct_agg(cell.bitwiseAND((1 << 15) - 1)).alias("bits"))
    bits = np.zeros((1 << (FILTER_BITS - 15), 1 << 12), np.uint8)
    for part in filled.collect():
        bits[part["part"]] = np.frombuffer(part["bits"], np.uint8)
    shared = spark.sparkContext.broadcast(bits.ravel())
    folder = None if "://" in work.root else work.root
    pieces = texts.mapInArrow(_segment_reader(shared, width), "anchor long, id long, tie int, start long, size long, piece binary")
    gone = (pieces.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(_repeat_finder(width, folder), "id long, tie int, low long, high long")
            .groupBy("id", "tie").agg(F.collect_list("low").alias("low"), F.collect_list("high").alias("high")))
    gone = work.save(gone, "gone")
    cut = rows.join(gone, ["id", "tie"], "left").select("row", _cut("body", "low", "high").alias("cut"))
    return cut.select(*unpacked("row", docs.columns, {"kept": F.col("cut.text"), "n_spans": F.col("cut.spans")}))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its bytes, how many of them repeat earlier text, in how many runs, and what stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return drop_repeated_passages(docs).select("doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"), "n_spans",
                                               F.sha2("kept", 256).alias("kept_sha256"))
