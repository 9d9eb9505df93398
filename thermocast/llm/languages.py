"""Tells the language of a text from averaged embeddings of its subwords.

Subwords are runs of two to four bytes within a word and the spaces around it, hashed into buckets
with an embedding each. A linear softmax on their average gives the language. Both are trained by
stochastic gradient descent on a bounded sample, part of which is kept to calibrate the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermocast.llm.words import slices
from thermocast.llm.workspace import packed, read_table, unpacked

#: A to Z fold to lower case; a to z and all bytes of non-ASCII characters stay; the rest are spaces.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
LENGTHS = (2, 3, 4)
BUCKETS = 1 << 16
DIMENSIONS = 16
#: Labelled texts of each language that the model learns from, and subwords drawn evenly from each text.
SAMPLE_TEXTS = 2000
SAMPLE_SUBWORDS = 1024
#: Steps of descent, texts in each, subwords taken of a text, and the first learning rate.
STEPS, BATCH, TAKEN, RATE = 3000, 128, (8, 32, 128), 10.0
#: Every so many sampled texts calibrate instead of training.
CALIBRATION = 5
#: Share of wrong answers that the reliable ones may hold.
ERRORS = 0.01
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a row for each bucket and a column for each language; ``threshold`` parts reliable scores."""

    languages: list[str]
    weights: np.ndarray
    sharpness: float = 1.0
    threshold: float = 0.0

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probabilities of all languages for each text."""
        buckets, first = subwords(texts)
        flat = buckets.ravel()
        count = np.add.reduceat(np.count_nonzero(buckets, axis=1), first)
        totals = [np.add.reduceat(self.weights[:, k][flat].reshape(buckets.shape).sum(axis=1), first, dtype=float) for k in range(len(self.languages))]
        return softmax(self.sharpness * np.stack(totals, axis=1) / np.maximum(count, 1)[:, None])


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def subwords(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the subwords that start at each byte of all texts, one column a length, and each text's first byte.

    Bucket 0 stands for no subword: a run that reaches into the next word, or only spaces.
    """
    codes = np.frombuffer(b" " + b" ".join(texts).translate(LETTERS) + b"    ", np.uint8)
    size = len(codes) - 4
    space = codes == 32
    found = np.zeros((size, len(LENGTHS)), np.int32)
    key = codes[:size].astype(np.uint32)
    inside = ~(space[:size] & space[1:size + 1])
    for column, length in enumerate(LENGTHS):
        key = key | codes[length - 1:size + length - 1].astype(np.uint32) << (8 * (length - 1))
        if length > 2:
            inside = inside & ~space[length - 2:size + length - 2]
        hashed = key if length == 2 else (key * np.uint32(0x9E3779B1)) >> 16
        found[:, column] = np.where(inside, hashed + column * BUCKETS, 0)
    return found, np.cumsum([0] + [len(text) + 1 for text in texts[:-1]])


def _drawn(texts: pa.Array) -> pa.Array:
    """Up to ``SAMPLE_SUBWORDS`` subwords from all over each text."""
    rows = []
    for part in slices(texts):
        found, first = subwords(part)
        for low, high in zip(first, np.append(first[1:], len(found))):
            real = found[low:high][found[low:high] > 0]
            rows.append(real[np.linspace(0, len(real) - 1, min(len(real), SAMPLE_SUBWORDS)).astype(int)] if len(real) else real)
    return pa.array(rows, pa.list_(pa.int32()))


def train(texts: list[np.ndarray], labels: np.ndarray, languages: list[str], seed: int = 5) -> LanguageModel:
    """Learn from the buckets of each text and the place of its language in ``languages``."""
    draw = np.random.default_rng(seed)
    held = np.arange(len(texts)) % CALIBRATION == CALIBRATION - 1
    sizes, k = np.array([len(t) for t in texts]), len(languages)
    start, pool = np.cumsum(sizes) - sizes, np.concatenate(texts)
    learned = np.flatnonzero(~held)
    embeddings = draw.uniform(-1, 1, (len(LENGTHS) * BUCKETS, DIMENSIONS)) / DIMENSIONS
    output = np.zeros((DIMENSIONS, k))
    for step in range(STEPS):
        rate, taken = RATE * (1 - step / STEPS), TAKEN[step % len(TAKEN)]
        batch = draw.choice(learned, BATCH)
        buckets = pool[start[batch][:, None] + draw.integers(0, sizes[batch][:, None], (BATCH, taken))]
        mean = embeddings[buckets].mean(axis=1)
        miss = np.eye(k)[labels[batch]] - softmax(mean @ output)
        change = miss @ output.T * (rate / BATCH)
        output += mean.T @ miss * (rate / BATCH)
        # Embeddings move as far as if each subword alone stood for its text, so that rare ones learn too.
        np.add.at(embeddings, buckets.ravel(), np.repeat(change, taken, axis=0))
    embeddings[0] = 0
    weights = (embeddings @ output).astype(np.float32)
    tests = np.flatnonzero(held)
    if not len(tests):
        return LanguageModel(languages, weights)
    means, truth = np.stack([weights[texts[t]].mean(axis=0, dtype=float) for t in tests]), labels[tests]
    sharpness = min(np.geomspace(0.1, 30, 60), key=lambda s: -np.log(softmax(s * means)[range(len(tests)), truth] + 1e-12).mean())
    scores = softmax(sharpness * means)
    order = np.argsort(-scores.max(axis=1), kind="stable")
    wrong = np.cumsum(scores.argmax(axis=1)[order] != truth[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(wrong <= ERRORS)
    return LanguageModel(languages, weights, float(sharpness), float(scores.max(axis=1)[order[good[-1]]]) if len(good) else 1.0)


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Learn the languages named by ``lang`` from ``text``; rows without a language or without letters don't count.

    At most ``SAMPLE_TEXTS`` different texts of each language are drawn, by a hash of the text. Only
    texts whose hash is low enough for about twice as many leave their task, and copies meet before.
    """
    named = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text", F.xxhash64("text").alias("hash"))
    sizes = {row["lang"]: row["n"] for row in named.groupBy("lang").agg(F.approx_count_distinct("hash").alias("n")).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((len(LENGTHS) * BUCKETS, 0), np.float32))
    limits = F.create_map(*[F.lit(part) for lang, n in sizes.items() for part in (lang, min(1.0, 2 * SAMPLE_TEXTS / n))])
    low = named.where(F.pmod("hash", F.lit(1 << 30)) < F.element_at(limits, F.col("lang")) * (1 << 30))
    texts = low.groupBy("lang", "hash").agg(F.min("text").alias("text"))
    ranked = texts.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("hash")))

    @F.arrow_udf("array<int>")
    def drawn(texts: pa.Array) -> pa.Array:
        return _drawn(texts)

    rows = ranked.where(F.col("place") <= SAMPLE_TEXTS).select("lang", "place", drawn("text").alias("buckets")).toArrow().sort_by([("place", "ascending"), ("lang", "ascending")])
    names = rows.column("lang").to_pylist()
    languages = sorted(set(names))
    texts = rows.column("buckets").combine_chunks()
    texts = np.split(texts.flatten().to_numpy(), texts.offsets.to_numpy()[1:-1] - texts.offsets[0].as_py())
    return train(texts, np.array([languages.index(name) for name in names]), languages)


def detect_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``language``, ``language_score`` (0 to 1) and ``language_reliable`` to ``docs``; columns of these names are replaced.

    The whole ``text`` counts. Null texts, texts without a letter, and all texts if the model knows no
    language are ``und`` with score 0. A score is reliable if, on texts kept from training, answers
    with at least that score were right often enough. Equal texts get equal answers.
    """
    if not model.languages:
        return docs.withColumns({"language": F.lit(UNKNOWN), "language_score": F.lit(0.0), "language_reliable": F.lit(False)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<place:int,score:double>")
    def detect(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores = np.concatenate([shared.value.scores(part) for part in slices(texts)] or [np.zeros((0, 1))])
            yield pa.StructArray.from_arrays([pa.array(scores.argmax(axis=1), pa.int32()), pa.array(scores.max(axis=1))], ["place", "score"])

    told = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(packed(docs).alias("row"), told.alias("told"), detect(F.coalesce("text", F.lit(""))).alias("found"))
    name = F.get(F.array(*[F.lit(language) for language in model.languages]), F.col("found.place"))
    score = F.when(F.col("told"), F.col("found.score")).otherwise(0.0)
    return rows.select(*unpacked("row", docs.columns, {
        "language": F.when(F.col("told"), name).otherwise(UNKNOWN), "language_score": score,
        "language_reliable": F.col("told") & (score >= model.threshold)}))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, from a model that never saw a quarter of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = detect_languages(docs.select("doc_id", "text"), fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), F.col("language_score").alias("score"),
                        F.col("language_reliable").alias("reliable"))
