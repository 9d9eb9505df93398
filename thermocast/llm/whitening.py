"""Whitens vectors by shifted Cholesky QR.

Centred rows A are made orthogonal in a few passes over the table. A pass adds up the Gram matrix of
the rows, factors it on the driver, and the next pass solves each row against the factors so far.
The product R of the factors has A = QR with orthogonal Q, so the singular values and right singular
vectors of R are those of A. Unlike an eigenvalue solver on the covariance, this doesn't square the
rounding errors of small components. The first Gram matrix is shifted, so that it has a factor even
where directions are nearly flat. Only matrices as wide as a vector ever leave the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocast.llm.workspace import Workspace, packed, read_table, unpacked

PASSES = 3
COMPONENTS = 32
#: Directions whose deviation is below this share of the largest one hold rounding errors only.
FLAT = 1e-12


@dataclass(frozen=True)
class Whitening:
    """``axes`` has a row for each component and ``variance`` its variance, falling; 0 where rows don't differ."""

    count: int
    sums: np.ndarray
    axes: np.ndarray
    variance: np.ndarray

    def apply(self, rows: np.ndarray, components: int) -> np.ndarray:
        """Components of unit variance; flat ones are 0."""
        scale = np.sqrt(self.variance[:components])
        scaled = np.divide(self.axes[:components].T, scale, out=np.zeros((len(self.sums), len(scale))), where=scale > 0)
        return centred(rows, self.count, self.sums) @ scaled

    def explained(self) -> np.ndarray:
        """Each component's share of the whole variance."""
        return self.variance / max(self.variance.sum(), np.finfo(float).tiny)


def centred(rows: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """Whole numbers lose no digit here, however far they lie from 0."""
    return (count * rows - sums) / count


def solved(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular ``factor``, column by column."""
    columns = np.array(rows.T, order="C")
    for k in range(len(columns)):
        columns[k] = (columns[k] - factor[:k, k] @ columns[:k]) / factor[k, k]
    return columns.T


def upper_factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """The upper Cholesky factor of a shifted Gram matrix; flat directions raise the shift until there is one."""
    size = np.trace(gram)
    while True:
        try:
            return np.linalg.cholesky(gram + shift * size * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, len(gram) * np.finfo(float).eps)


def add_up(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum of the matrices that ``part`` makes of the rows of the only column; None without rows.

    Each task adds up its own rows. Spark then adds up each line of the matrices over all tasks.
    """
    schema = pa.schema([("line", pa.int32()), ("entries", pa.list_(pa.float64()))])

    def inside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(batch.column(0).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(batch.num_rows, -1))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total), schema.types[1])], schema=schema)

    def across(lines: pa.Table) -> pa.Table:
        entries = np.stack(lines.column("entries").to_numpy()).sum(axis=0)
        return pa.table([lines.column("line")[:1], pa.array([entries], schema.types[1])], schema=schema)

    spec = "line int, entries array<double>"
    found = vectors.mapInArrow(inside, spec).groupBy("line").applyInArrow(across, spec).collect()
    return np.array([row["entries"] for row in sorted(found, key=lambda row: row["line"])]) if found else None


def fit_whitening(vectors: DataFrame) -> Whitening | None:
    """Components of all vectors in the only column; None without rows.

    The vectors have one length and no missing entries. They are read once more than ``PASSES``.
    """
    found = add_up(vectors, lambda rows: np.append(rows.sum(axis=0), len(rows))[None])
    if found is None:
        return None
    sums, count = found[0, :-1], int(found[0, -1])
    width, factors = len(sums), []
    whole = np.eye(width)
    for turn in range(PASSES):
        def gram(rows: np.ndarray) -> np.ndarray:
            rows = centred(rows, count, sums)
            for factor in factors:
                rows = solved(rows, factor)
            return rows.T @ rows

        products = add_up(vectors, gram)
        if not products.any():
            break
        factors.append(upper_factor(products, 11 * width * (count + width + 1) * np.finfo(float).eps / 2 if turn == 0 else 0.0))
        whole = factors[-1] @ whole
    if not factors:
        return Whitening(count, sums, whole, np.zeros(width))
    _, deviation, axes = np.linalg.svd(whole)
    return Whitening(count, sums, axes, np.where(deviation > FLAT * deviation[0], deviation ** 2 / count, 0))


def usable(vector: Column) -> Column:
    """Whether a vector is there, has entries, and all of them are finite."""
    broken = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~broken, F.lit(False))


def identity_error(vectors: DataFrame, model: Whitening, components: int = COMPONENTS) -> float:
    """How far the covariance of the whitened vectors is from the identity, at the most; flat components don't count."""
    def products(rows: np.ndarray) -> np.ndarray:
        white = model.apply(rows, components)
        return white.T @ white

    real = model.variance[:components] > 0
    away = np.abs(add_up(vectors, products) / model.count - np.eye(len(real)))[real][:, real]
    return float(away.max(initial=0))


def whiten(rows: DataFrame, column: str, model: Whitening, components: int = COMPONENTS) -> DataFrame:
    """Add ``whitened``: the first components of the vector in ``column``, null for those without any spread.

    A column of that name is replaced. Vectors must be usable and as long as those of the model.
    """
    @F.arrow_udf("array<double>")
    def transform(vectors: pa.Array) -> pa.Array:
        white = model.apply(vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1), components)
        white = pa.array(white.ravel(), mask=np.tile(model.variance[:components] == 0, len(white)))
        return pa.FixedSizeListArray.from_arrays(white, min(components, len(model.sums))).cast(pa.list_(pa.float64()))

    kept = rows.select(packed(rows).alias("row"), transform(F.col(column)).alias("found"))
    return kept.select(*unpacked("row", rows.columns, {"whitened": F.col("found")}))


def whitened_components(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each vector and component of ``vectors`` (vec_id, embedding), with figures of the fit.

    Entries are kept as whole numbers of 64ths, counted from -1,000,000, so that ``deviation``, the
    sum over all dimensions of (n*x - sum of x)**2, is exact; it is null beyond 64 bits. Vectors that
    are null, empty, or hold null or non-finite entries are left out. Vectors of each length are a
    table of their own, with its own components. Repeated rows count each time.
    """
    work = Workspace(vectors.sparkSession, "whitening")
    entries = F.transform("embedding", lambda c: F.try_add(F.floor(c.cast("double") * 64), F.lit(1_000_000).cast("long")))
    kept = work.save(vectors.where(usable(F.col("embedding"))).select("vec_id", entries.alias("x"), F.size("embedding").alias("width")), "entries")
    result = None
    for width in sorted(row["width"] for row in kept.select("width").distinct().collect()):
        rows = kept.where(F.col("width") == width)
        model = fit_whitening(rows.select("x"))
        sums = F.array(*[F.lit(int(s)).cast("long") for s in model.sums])
        away = F.zip_with("x", sums, lambda x, s: x * model.count - s)
        deviation = F.aggregate(away, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
        shares = F.array(*[F.lit(float(share)) for share in model.explained()[:components]])
        white = whiten(rows.select("vec_id", "x", deviation.alias("deviation")), "x", model, components)
        part = white.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
            "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
            F.get(shares, F.col("place")).alias("explained"), F.lit(identity_error(rows.select("x"), model, components)).alias("identity_error"))
        result = part if result is None else result.unionByName(part)
    if result is None:
        return kept.select("vec_id", F.lit(0).alias("component"), *[F.lit(0).cast("long").alias(c) for c in ("n", "deviation")],
                           *[F.lit(0.0).alias(c) for c in ("whitened", "explained", "identity_error")])
    return result


def whitening_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whitened components of all embeddings."""
    return whitened_components(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
