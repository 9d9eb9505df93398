"""Finds toxic passages as word runs whose summed log-odds chance can't explain."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from thermocast.llm.words import Words, find_words, slices
from thermocast.llm.workspace import Workspace, packed, read_table, unpacked

#: Words fall into this many cells by hash, which bounds the model whatever the vocabulary.
CELL_BITS = 18
#: Labelled documents of each class that a fit reads at most.
FIT_ROWS = 10_000
#: Documents that the Dirichlet prior adds for each word, split as the classes are.
PRIOR = 1.0
#: Standard errors by which a word's log-odds are drawn towards zero.
CAUTION = 3.0
#: What every word costs a passage, so that words without a leaning don't prolong it.
DRIFT = 0.05
#: More evidence than this says nothing new.
MOST_EVIDENCE = 50.0
REJECT = 0.7
SCORED = "struct<score:double,passages:array<struct<first:int,last:int,score:double>>>"


@dataclass
class ToxicityModel:
    """Log-odds by cell, the decay rate of chance scores, and the line from evidence to log-odds."""

    weights: np.ndarray
    rate: float = 1.0
    offset: float = -20.0
    slope: float = 0.0

    def passages(self, words: Words) -> Iterator[list[tuple[int, int, float]]]:
        """For each text, every maximal-scoring run of words: first, last, score."""
        cell = cells(words)
        scores = self.weights[cell].astype(np.float64)
        gains = np.flatnonzero(scores > DRIFT)
        sums = np.concatenate(([0.0], np.cumsum(np.where(scores > DRIFT, 0, scores) - DRIFT)))
        bounds = np.searchsorted(gains, words.first)
        for doc, first in enumerate(words.first[:-1].tolist()):
            own = gains[bounds[doc]:bounds[doc + 1]]
            yield [(a - first, b - first, score) for a, b, score in maximal_runs(own, cell[own], scores[own], sums)]

    def evidence(self, best: float, n_words: int) -> float:
        """-log of the probability that the best passage of so many harmless words scores as high."""
        surprise = self.rate * best - np.log(max(n_words, 1))
        return float(min(surprise, MOST_EVIDENCE) if surprise > 20 else -np.log(-np.expm1(-np.exp(min(-surprise, 6.0)))))

    def score(self, evidence: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.offset + self.slope * evidence, -50, 50))))


def cells(words: Words) -> np.ndarray:
    return (words.hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def maximal_runs(gains: np.ndarray, names: np.ndarray, worth: np.ndarray, sums: np.ndarray) -> list[tuple[int, int, float]]:
    """The best-scoring run of words, then the best on either side of it, and so on: first, last, score.

    ``gains`` are the positions of words that raise a score, with their names and what they are
    worth; ``sums`` has what all words before each position cost. A name counts once in a run, as
    repeating it there says nothing new, and again in any other run.
    """
    at, names, worth = gains.tolist(), names.tolist(), worth.tolist()
    before, after = sums[gains].tolist(), sums[gains + 1].tolist()
    runs, rest = [], [(0, len(at))]
    while rest:
        low, stop = rest.pop()
        best, first, last = 0.0, stop, stop
        # Starts that may still lead to the best run. Each scores more than the next one, by ``leads``:
        # a later start that scores as much stays ahead, since what it gains is never less.
        starts: list[int] = []
        leads: list[float] = []
        top = bottom = 0.0  # scores of the first and last start, without the costs up to here
        seen: dict[int, int] = {}
        for k in range(low, stop):
            while starts and bottom <= -before[k]:
                starts.pop()
                bottom += leads.pop() if leads else 0.0
            if starts:
                leads.append(bottom + before[k])
            else:
                top = -before[k]
            starts.append(k)
            bottom = worth[k] - before[k]
            new = bisect_right(starts, seen.get(names[k], -1))  # the starts after the name's last use gain by it
            seen[names[k]] = k
            if new:
                leads[new - 1] -= worth[k]
            else:
                top += worth[k]
            while new and leads[new - 1] <= 1e-9:
                new -= 1
                lead = leads.pop(new)
                starts.pop(new)
                if new:
                    leads[new - 1] += lead
                else:
                    top -= lead
            if starts[0] > last:
                break  # no better run can overlap the best one any more
            if top + after[k] > best + 1e-9:
                best, first, last = top + after[k], starts[0], k
        if best > 0:
            runs.append((at[first], at[last], best))
            rest += [(low, first), (last + 1, stop)]
    return sorted(runs)


@F.arrow_udf(LongType())
def _signature(texts: pa.Array) -> pa.Array:
    """The smallest hash of three consecutive words, on which copies mostly agree."""
    found = []
    for part in slices(texts):
        words = find_words([t + b" x x" for t in part])
        h = np.concatenate((words.hashes, words.hashes[:2]))
        h = (h[:-2] * np.uint64(3) + h[1:-1]) * np.uint64(0x9E3779B97F4A7C15) + h[2:]
        found.append(np.minimum.reduceat(h ^ (h >> np.uint64(31)), words.first[:-1]).view(np.int64))
    return pa.array(np.concatenate(found) if found else np.zeros(0, np.int64))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each class (toxic or not) that use each cell."""
    counts = np.zeros((2, 1 << CELL_BITS), np.int64)
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
        row = 0
        for part in slices(batch.column("text")):
            words = find_words(part)
            doc = np.repeat(np.arange(len(part)), np.diff(words.first))
            used = np.unique((doc << CELL_BITS) | cells(words))
            np.add.at(counts, (toxic[row + (used >> CELL_BITS)], used & ((1 << CELL_BITS) - 1)), 1)
            row += len(part)
    used = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0][used]), pa.array(counts[1][used])], ["cell", "clean", "toxic"])


def word_weights(clean: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Cautious log-odds of each cell, and the rate at which high chance scores get rarer."""
    used = clean + toxic > 0
    share = toxic.sum() / max(1, (clean + toxic).sum())
    a, b = toxic[used] + PRIOR * share, clean[used] + PRIOR * (1 - share)
    n_a, n_b = a.sum(), b.sum()
    odds = np.log(a / np.maximum(n_a - a, 1e-9)) - np.log(b / np.maximum(n_b - b, 1e-9))
    error = CAUTION * np.sqrt(1 / a + 1 / b)
    weights = np.zeros(len(clean), np.float32)
    weights[used] = np.sign(odds) * np.maximum(np.abs(odds) - error, 0)
    steps, share = weights[used].astype(np.float64) - DRIFT, b / n_b
    low, high = 0.0, 100.0
    for _ in range(60):  # the positive root of E[exp(rate * step)] = 1
        rate = (low + high) / 2
        with np.errstate(over="ignore"):
            low, high = (rate, high) if (share * np.exp(rate * steps)).sum() < 1 else (low, rate)
    return weights, max(low, 1e-3)


def fit_line(evidence: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one feature by Newton steps, lightly held to zero."""
    x = np.stack((np.ones(len(evidence)), evidence), axis=1)
    line = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        slope = x.T @ (weight * (toxic - p)) - 1e-3 * line
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        line += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(line[0]), max(0.0, float(line[1]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic 0 or 1) and the texts they name.

    Reads at most ``fit_rows`` labelled documents of each class, chosen by a hash of their id; all
    labels count for how common toxic documents are. Labels without an id or value are left out.
    Without any toxic or any harmless example the model scores every text near 0.
    """
    work = Workspace(docs.sparkSession, "toxicity")
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(share) < 2:
        return ToxicityModel(np.zeros(1 << CELL_BITS, np.float32))
    first = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows) for k in (0, 1)]
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text")
    sample = work.save(texts.join(F.broadcast(first[0].unionAll(first[1])), "doc_id"), "sample")
    # Copies would make the words of one text look like those of many.
    one = F.broadcast(sample.groupBy(_signature("text").alias("signature"), "toxic").agg(F.min("doc_id").alias("doc_id")).select("doc_id"))
    sample = sample.join(one, "doc_id").select("text", "toxic")
    counts = (sample.mapInArrow(_count_words, "cell long, clean long, toxic long")
              .groupBy("cell").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas())
    clean, toxic = np.zeros(1 << CELL_BITS), np.zeros(1 << CELL_BITS)
    clean[counts["cell"]], toxic[counts["cell"]] = counts["clean"], counts["toxic"]
    model = ToxicityModel(*word_weights(clean, toxic))
    seen = sample.select("toxic", _scorer(docs.sparkSession, model, evidence=True)("text")["score"].alias("evidence")).toPandas()
    label = seen["toxic"].to_numpy(np.float64)
    if 0 < label.sum() < len(label):
        weight = np.where(label == 1, share[1] / label.sum(), share[0] / (len(label) - label.sum()))
        model.offset, model.slope = fit_line(seen["evidence"].to_numpy(), label, weight * len(label) / weight.sum() / weight.mean())
    return model


def _scorer(spark: SparkSession, model: ToxicityModel, evidence: bool = False):
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(SCORED)
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for texts in batches:
            rows = []
            for part in slices(texts):
                words = find_words(part)
                for n, runs in zip(np.diff(words.first).tolist(), model.passages(words)):
                    found = model.evidence(max((r[2] for r in runs), default=0.0), n)
                    sure = [dict(zip(("first", "last", "score"), r)) for r in runs if model.score(model.evidence(r[2], n)) >= REJECT]
                    rows.append({"score": found if evidence else model.score(found), "passages": sure})
            yield pa.array(rows, pa.struct([("score", pa.float64()), ("passages", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("score", pa.float64())])))]))

    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_passages`` to ``docs``, from ``text`` alone.

    A passage has its first and last word, counted from 0, and its summed log-odds; only passages
    that would reject the text on their own are listed. Null and empty texts score as harmless as
    can be. Rows are scored one by one, so repeated rows agree and an empty table stays empty.
    """
    scored = docs.select(packed(docs).alias("row"), _scorer(docs.sparkSession, model)(F.coalesce("text", F.lit(""))).alias("found"))
    return scored.select(*unpacked("row", docs.columns, {"toxicity": F.col("found.score"), "toxic_passages": F.col("found.passages")}))


def held_out(doc_id: Column) -> Column:
    """A third of the documents, whose labels no fit may see."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its toxicity, learned without the held-out third, and whether that rejects it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, toxicity_model(spark, data_dir))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= REJECT).cast("int").alias("predicted"))
