"""Near-duplicate vectors by search in a flat graph that is built shard by shard."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocast.llm.components import connected_components
from thermocast.llm.workspace import Workspace, read_table

#: Vectors that a shard should hold, and shards at most; larger shards are searched in blocks.
SHARD_ROWS = 1000
MOST_SHARDS = 1024
BLOCK_ROWS = 1500
#: Vectors from which the shard centres are drawn and refined on the driver.
CENTRE_ROWS = 20_000
#: Nearest centres whose shards a vector joins.
OVERLAP = 3
#: Candidates, links kept by pruning, its slack, and the width of the greedy search.
CANDIDATES, DEGREE, SLACK, BEAM = 48, 24, 1.2, 24
#: Vectors with links that the recall audit looks for, and how many it compares with all others by then.
AUDIT_ROWS = 200
AUDIT_STEPS = (512, 2048, 8192)
#: Recall below which a wider overlap is tried.
LEAST_RECALL = 0.95


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    scale = np.abs(vectors).max(axis=1, keepdims=True)  # keeps tiny and huge vectors from vanishing
    vectors = vectors / scale
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def find_centres(sample: np.ndarray, count: int) -> np.ndarray:
    """Spherical k-means from evenly spread rows."""
    centres = sample[np.linspace(0, len(sample) - 1, count).astype(int)]
    for _ in range(5):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        norm = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norm > 1e-9, sums / np.maximum(norm, 1e-9), centres)
    return centres


def prune(points: np.ndarray) -> np.ndarray:
    """Robust pruning: each point keeps near points that no kept one is much nearer to; -1 fills up."""
    n = len(points)
    width = min(CANDIDATES, n - 1)
    near = np.empty((n, width), np.int64)
    for low in range(0, n, 512):
        alike = points[low:low + 512] @ points.T
        alike[np.arange(len(alike)), np.arange(low, low + len(alike))] = -2
        part = np.argpartition(-alike, width - 1, axis=1)[:, :width]
        near[low:low + 512] = np.take_along_axis(part, np.argsort(-np.take_along_axis(alike, part, 1), axis=1, kind="stable"), 1)
    kept = np.zeros((n, width), bool)
    for low in range(0, n, 512):
        around = points[near[low:low + 512]]
        between = 1 - around @ around.transpose(0, 2, 1)
        away = 1 - np.einsum("nd,nkd->nk", points[low:low + 512], around)
        free, taken = np.ones(away.shape, bool), kept[low:low + 512]
        for k in range(width):
            taken[:, k] = free[:, k] & (taken.sum(axis=1) < DEGREE)
            free &= ~(taken[:, k, None] & (SLACK * between[:, k] <= away))
    return np.where(kept, near, -1)


def smallest_reached(a: np.ndarray, b: np.ndarray, low: np.ndarray) -> np.ndarray:
    """``low`` after the links from ``a`` to ``b``: for each point, the smallest one that it is joined to."""
    while (low[a] != low[b]).any():
        least = np.minimum(low[a], low[b])
        np.minimum.at(low, low[a], least)
        np.minimum.at(low, low[b], least)
        low = low[low]
    return low


def join_parts(points: np.ndarray, near: list[np.ndarray], least: float) -> int:
    """Link the medoid to one point of each part of the graph that holds near copies; returns the medoid.

    A part is what links of ``least`` or more join. A large cluster has all its links inside, so
    without this no search would enter it.
    """
    medoid = int((points @ points.mean(axis=0)).argmax())
    a, b = np.repeat(np.arange(len(near)), [len(x) for x in near]), np.concatenate(near)
    close = np.concatenate([np.einsum("nd,nd->n", points[a[k:k + (1 << 17)]], points[b[k:k + (1 << 17)]]) >= least for k in range(0, len(a), 1 << 17)] or [a > 0])
    part = smallest_reached(a[close], b[close], np.arange(len(points)))
    while (part != part[part]).any():
        part = part[part]
    near[medoid] = np.union1d(near[medoid], part[a[close]])
    return medoid


def search(points: np.ndarray, near: list[np.ndarray], medoid: int, asked: np.ndarray, least: float) -> np.ndarray:
    """(query, point) pairs that alike by ``least`` or more: greedy from the medoid, then outward in range.

    ``near`` has the neighbours of each point, ``asked`` the points that are queries; each also starts
    from itself. Each round opens the best unopened points of every query; a query ends when none of
    its ``BEAM`` best, and nothing in range, is left.
    """
    flat, sizes = np.concatenate(near), np.fromiter(map(len, near), np.int64, len(near))
    begins = np.cumsum(sizes) - sizes
    queries = points[asked]
    alike = np.full((len(queries), len(points)), -2.0, np.float32)
    alike[:, medoid] = queries @ points[medoid]
    alike[np.arange(len(asked)), asked] = 1
    opened = np.zeros(alike.shape, bool)
    beam = min(BEAM, len(points)) - 1
    while True:
        floor = -np.partition(-alike, beam, axis=1)[:, beam, None]
        waiting = ~opened & (alike > -2) & ((alike >= floor) | (alike >= least))
        if not waiting.any():
            return np.argwhere(alike >= least)
        opened |= waiting
        query, point = np.nonzero(waiting)
        each = sizes[point]
        at = np.arange(each.sum()) + np.repeat(begins[point] - (np.cumsum(each) - each), each)
        reached = np.zeros(alike.shape, bool)
        reached[np.repeat(query, each), flat[at]] = True
        query, point = np.nonzero(reached & (alike == -2))
        for low in range(0, len(query), 1 << 17):
            q, p = query[low:low + (1 << 17)], point[low:low + (1 << 17)]
            alike[q, p] = np.einsum("nd,nd->n", queries[q], points[p])


def _build(frame: pd.DataFrame) -> pd.DataFrame:
    """The pruned links of one group, in both directions."""
    if len(frame) < 2:
        return pd.DataFrame({"node": np.zeros(0, np.int64), "near": np.zeros(0, object)})
    nodes = frame["node"].to_numpy()
    near = prune(unit(np.stack(frame["vector"].to_numpy())).astype(np.float32))
    row, column = np.nonzero(near >= 0)
    ends = np.stack((row, near[row, column]))
    ends = np.concatenate((ends, ends[::-1]), axis=1)
    ends = ends[:, np.argsort(ends[0], kind="stable")]
    lists = np.split(nodes[ends[1]], np.flatnonzero(np.diff(ends[0])) + 1)
    return pd.DataFrame({"node": nodes[np.unique(ends[0])], "near": lists})


def _searcher(least: float):
    def find(frame: pd.DataFrame) -> pd.DataFrame:
        """Per node, its links that this group answers for, and one link towards each connected group."""
        nodes, copies = frame["node"].to_numpy(), frame["copies"].to_numpy()
        own, shards = frame["own"].to_numpy(), np.stack(frame["shards"].to_numpy())
        shard, p, q = (int(frame[c].iloc[0]) for c in ("shard", "p", "q"))
        exact = unit(np.stack(frame["vector"].to_numpy()))
        points = exact.astype(np.float32)
        order = np.argsort(nodes)
        links = []
        for near in frame["near"]:  # of the whole graph, what lies in this group
            near = np.zeros(0, np.int64) if near is None else near
            at = order[np.minimum(np.searchsorted(nodes, near, sorter=order), len(nodes) - 1)]
            links.append(at[nodes[at] == near])
        medoid = join_parts(points, links, least - 1e-4)
        counts, low = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        for start in range(0, len(nodes), 256):
            a, b = search(points, links, medoid, np.arange(start, min(start + 256, len(nodes))), least - 1e-4).T
            a = a + start
            sure = (a != b) & (np.einsum("nd,nd->n", exact[a], exact[b]) >= least)
            a, b = a[sure], b[sure]
            # Two vectors may meet in several groups; the first shard they share answers for them.
            common = (shards[a][:, :, None] == shards[b][:, None, :]).any(axis=2)
            first = np.where(common, shards[a], MOST_SHARDS).min(axis=1) == shard
            block = (own[a] != own[b]) | (p == q)
            np.add.at(counts, a[first & block], copies[b[first & block]])
            low = smallest_reached(a, b, low)
        while (low != low[low]).any():
            low = low[low]
        return pd.DataFrame({"node": nodes, "found": counts, "to": nodes[low]})

    return find


def centres_by_size(points: DataFrame) -> dict[int, np.ndarray]:
    """Shard centres for each vector length that fills more than one shard."""
    centres = {}
    for size, n in points.groupBy("size").count().where(F.col("count") >= 2 * SHARD_ROWS).collect():
        sample = points.where(F.col("size") == size).orderBy("h1", "h2").limit(CENTRE_ROWS).select("vector").toPandas()
        centres[size] = find_centres(unit(np.stack(sample["vector"].to_numpy())), min(MOST_SHARDS, n // SHARD_ROWS)).astype(np.float32)
    return centres


def deal(points: DataFrame, centres: dict[int, np.ndarray], overlap: int, work: Workspace) -> DataFrame:
    """Copy each vector to the shards of its nearest centres, and cut large shards into pairs of blocks.

    Each vector length has shards of its own.
    """
    shared = points.sparkSession.sparkContext.broadcast(centres)

    @F.arrow_udf("array<int>")
    def nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            vectors, sizes = batch.to_numpy(zero_copy_only=False), batch.value_lengths().to_numpy(zero_copy_only=False)
            found = [np.zeros(1, np.int32)] * len(batch)
            for size in np.intersect1d(sizes, list(shared.value)).tolist():
                at, around = np.flatnonzero(sizes == size), shared.value[size]
                width = min(overlap, len(around))
                best = np.argpartition(-(unit(np.stack(vectors[at])).astype(np.float32) @ around.T), width - 1, axis=1)[:, :width]
                for k, row in zip(at.tolist(), best.astype(np.int32)):
                    found[k] = row
            yield pa.array(found, pa.list_(pa.int32()))

    placed = work.save(points.withColumn("shards", nearest("vector")).withColumn("shard", F.explode("shards")), "placed")
    blocks = placed.groupBy("size", "shard").count().select("size", "shard", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    each = placed.join(F.broadcast(blocks), ["size", "shard"]).withColumn("own", own)
    return each.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "node", "vector", "copies", "shards", "size", "shard", "own", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"))


def true_links(points: DataFrame, least: float) -> list[tuple[int, int]]:
    """Vectors that have links, drawn by hash, and how many each has by comparison with all others.

    Draws until ``AUDIT_ROWS`` have links. The last of ``AUDIT_STEPS`` ends it where links are too
    rare for that, as each draw reads the whole table.
    """
    drawn = points.orderBy(F.xxhash64("node"), "node").limit(AUDIT_STEPS[-1]).select("node", "vector", "size").toPandas()
    linked: list[tuple[int, int]] = []
    for low, high in zip((0, *AUDIT_STEPS), AUDIT_STEPS):
        if len(linked) >= AUDIT_ROWS or low >= len(drawn):
            break
        asked = {size: (part["node"].to_numpy(), unit(np.stack(part["vector"].to_numpy()))) for size, part in drawn[low:high].groupby("size")}
        counts = points.select("node", "vector", "copies", "size").mapInArrow(_comparer(points.sparkSession.sparkContext.broadcast(asked), least), "node long, there long")
        linked += [tuple(r) for r in counts.groupBy("node").agg(F.sum("there")).collect()]
    return linked


def _comparer(shared, least: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each query, how many of these vectors link with it, if any."""
        total = {size: np.zeros(len(nodes), np.int64) for size, (nodes, _) in shared.value.items()}
        for batch in batches:
            vectors, sizes, own, copies = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("vector", "size", "node", "copies"))
            for size in np.intersect1d(sizes, list(total)).tolist():
                nodes, queries = shared.value[size]
                same = np.flatnonzero(sizes == size)
                for low in range(0, len(same), 512):
                    at = same[low:low + 512]
                    query, point = np.nonzero(queries @ unit(np.stack(vectors[at])).T >= least)
                    other = nodes[query] != own[at[point]]
                    np.add.at(total[size], query[other], copies[at[point[other]]])
        for size, (nodes, _) in shared.value.items():
            some = total[size] > 0
            yield pa.RecordBatch.from_arrays([pa.array(nodes[some]), pa.array(total[size][some])], ["node", "there"])

    return compare


def recall(found: DataFrame, linked: list[tuple[int, int]]) -> float:
    """The share of its true links that the search found for a vector, on average over ``linked``."""
    if not linked:
        return 1.0
    known = found.sparkSession.createDataFrame(linked, "node long, there long")
    each = known.join(found.groupBy("node").agg(F.sum("found").alias("found")), "node", "left")
    return each.agg(F.avg(F.coalesce("found", F.lit(0)) / F.col("there"))).first()[0]


def near_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for ``vectors`` (vec_id, embedding).

    Links join vectors whose cosine, in double precision, is ``least`` or more; ``component_id`` is
    the smallest id that links reach. Equal vectors are searched once and counted as often as they
    occur. A sample of queries is compared with all vectors; if the search finds too little, it is
    repeated with more overlap between shards, and fails if that doesn't help.

    Vectors that are null, zero, empty or have null or non-finite components link with nothing, and
    others only with vectors of their own length. A repeated id counts as another vector.
    """
    spark, work = vectors.sparkSession, Workspace(vectors.sparkSession, "vectors")
    value = F.col("embedding").cast("array<double>")
    fine = F.size(value) > 0
    fine &= ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = work.save(vectors.select("vec_id", F.when(F.coalesce(fine, F.lit(False)), F.col("embedding")).alias("vector"))
                     .withColumn("h1", F.xxhash64("vector")).withColumn("h2", F.xxhash64(F.lit("second hash"), "vector")), "rows")
    there = rows.where("vector IS NOT NULL AND vec_id IS NOT NULL")
    points = work.save(there.groupBy("h1", "h2").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
                       .withColumn("size", F.size("vector")), "points")
    if points.isEmpty():
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    centres = centres_by_size(points)
    linked = true_links(points, least)
    for overlap in (OVERLAP, 2 * OVERLAP, 4 * OVERLAP):
        dealt = work.save(deal(points, centres, overlap, work), "dealt")
        built = dealt.groupBy("size", "shard", "p", "q").applyInPandas(_build, "node long, near array<long>")
        graph = work.save(built.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")), "graph")
        found = work.save(dealt.join(graph, "node", "left").groupBy("size", "shard", "p", "q")
                          .applyInPandas(_searcher(least), "node long, found long, to long"), "found")
        share = recall(found, linked)
        if share >= LEAST_RECALL:
            break
    else:
        raise RuntimeError(f"the search finds only {share:.1%} of a vector's links on average, less than {LEAST_RECALL:.0%}")
    named = connected_components(found.select(F.col("node").alias("a"), F.col("to").alias("b")).distinct(), work)
    counted = work.save(points.select("h1", "h2", "node", "copies").join(found.groupBy("node").agg(F.sum("found").alias("found")), "node", "left")
                        .join(named, "node", "left")
                        .select("h1", "h2", (F.coalesce("found", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")), "counted")
    own = F.coalesce(F.when(F.col("vector").isNotNull(), F.col("component_id")), F.col("vec_id"))
    return rows.join(counted, ["h1", "h2"], "left").select(
        "vec_id", F.coalesce(F.when(F.col("vector").isNotNull(), F.col("n_links")), F.lit(0)).alias("n_links"), own.alias("component_id"),
        F.coalesce(F.col("vec_id") == own, F.lit(True)).alias("kept"))


def vector_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector: how many others are nearly the same, their smallest id, and whether it is kept."""
    return near_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
