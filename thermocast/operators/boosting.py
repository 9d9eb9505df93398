"""Tree models of Spark ML behind one small interface.

Features are named columns. ``code=3`` is an indicator for one level of ``code``, columns that a table
lacks are 0, and missing values sort before all others.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, replace

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocast.operators.splits import day_blocks
from thermocast.session import checkpoint_root

#: Stands for a missing value, below all others.
MISSING = -1e12
#: Training rows in one partition. Each level of a tree is a Spark job, so small tables fit fastest in one.
PARTITION_ROWS = 100_000


@dataclass(frozen=True)
class TreeSettings:
    """Trees, their depth, the weight of each, and the shares of rows and features that each sees."""

    trees: int = 30
    depth: int = 5
    rate: float = 0.15
    rows: float = 0.8
    features: float = 0.8
    seed: int = 42

    def with_(self, **kw) -> "TreeSettings":
        return replace(self, **kw)

    def as_dict(self) -> dict:
        return asdict(self)


# Next-day highs and lows.
DAILY = TreeSettings()
# The next hourly reading.
HOURLY = TreeSettings(trees=30, depth=6, rate=0.2, features=0.9)
# Next-day market returns.
MARKET = TreeSettings(trees=20, depth=4, rate=0.1)
# Forests: trees side by side, each on its own draw of rows.
FOREST = TreeSettings(trees=60, depth=7, rows=1.0, features=0.34)


@dataclass(frozen=True)
class TreeModel:
    """A fitted model and its features in order; ``trees`` is null if there were no rows to learn from."""

    features: list[str]
    trees: PipelineModel | None

    def transform(self, df: DataFrame, prediction: str = "prediction") -> DataFrame:
        """Add predictions; a model without trees predicts null."""
        if self.trees is None:
            return df.withColumn(prediction, F.lit(None).cast("double"))
        model = self.trees.stages[0]
        scored = model.transform(df.withColumn("__features", feature_vector(df, self.features)),
                                 {model.featuresCol: "__features", model.predictionCol: prediction})
        return scored.drop("__features")

    def errors(self, df: DataFrame, label: str, loss: str = "squared") -> list[float]:
        """The mean ``squared`` or ``absolute`` error of the first 1, 2, ... boosted trees."""
        rows = labelled(df, self.features, label)
        return [] if self.trees is None or rows.isEmpty() else self.trees.stages[0].evaluateEachIteration(rows, loss)

    def importances(self) -> list[float]:
        """Each feature's share of what all splits gained."""
        return [0.0] * len(self.features) if self.trees is None else self.trees.stages[0].featureImportances.toArray().tolist()


def feature_array(df: DataFrame, features: list[str]) -> Column:
    def value(name: str) -> Column:
        column, _, level = name.partition("=")
        if column not in df.columns:
            return F.lit(0.0)
        number = (F.col(column).eqNullSafe(level) if level else F.col(column)).cast("double")
        return F.coalesce(F.nanvl(number, F.lit(None)), F.lit(MISSING))

    return F.array(*map(value, features))


def feature_vector(df: DataFrame, features: list[str]) -> Column:
    return array_to_vector(feature_array(df, features))


def labelled(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """``features`` and ``label`` of the rows that have a label."""
    return df.where(F.col(label).isNotNull()).select(feature_vector(df, features).alias("features"), F.col(label).cast("double").alias("label"))


def _fit(df: DataFrame, features: list[str], label: str, regressor, count: int | None = None) -> TreeModel:
    """Rows are dealt and sorted by content, so that equal rows give equal models.

    ``df`` is read once, and once more to count its rows with a label unless ``count`` tells their number.
    No copy of the features is kept here.
    """
    checkpoint_root(df.sparkSession)
    rows = df.where(F.col(label).isNotNull())
    count = rows.count() if count is None else count
    if not count:
        return TreeModel(features, None)
    arrays = rows.select(feature_array(df, features).alias("x"), F.col(label).cast("double").alias("label"))
    dealt = arrays.repartition(-(-count // PARTITION_ROWS), "x", "label").sortWithinPartitions("x", "label")
    vectors = dealt.select(array_to_vector("x").alias("features"), "label")
    # Spark ML plans its input twice. Adaptive execution would deal out all rows each time, but the rows of an RDD are dealt out once.
    spark = df.sparkSession
    once = DataFrame(spark._jsparkSession.createDataFrame(vectors._jdf.javaRDD(), vectors._jdf.schema()), spark)
    return TreeModel(features, PipelineModel([regressor.fit(once)]))


def fit_boosted(df: DataFrame, features: list[str], label: str, settings: TreeSettings, count: int | None = None) -> TreeModel:
    """Boosted regression trees on all rows with a label; ``count`` is their number, if the caller knows it."""
    return _fit(df, features, label, GBTRegressor(
        maxIter=settings.trees, maxDepth=settings.depth, stepSize=settings.rate, subsamplingRate=settings.rows,
        featureSubsetStrategy=str(float(settings.features)), seed=settings.seed, maxMemoryInMB=512), count)


def fit_forest(df: DataFrame, features: list[str], label: str, settings: TreeSettings = FOREST, leaf_rows: int = 10) -> TreeModel:
    """A random forest on all rows with a label. For labels of 0 and 1 it predicts the chance of 1."""
    return _fit(df, features, label, RandomForestRegressor(
        numTrees=settings.trees, maxDepth=settings.depth, subsamplingRate=settings.rows, minInstancesPerNode=leaf_rows,
        featureSubsetStrategy=str(float(settings.features)), seed=settings.seed, maxMemoryInMB=512))


def forest_percentiles(model: TreeModel, train: DataFrame, df: DataFrame, keys: list[str], label: str, shares: dict[str, float]) -> DataFrame:
    """``keys`` of the rows of ``df`` with conditional percentiles of ``label``, named by ``shares``.

    A row's percentile is that of the training labels which share its leaf, averaged over all trees,
    so percentiles of one row never cross. ``keys`` tell the rows of ``df`` apart.
    """
    if model.trees is None:
        return df.select(*keys, *[F.lit(None).cast("double").alias(name) for name in shares])

    def leaves(rows: DataFrame, columns: list[str]) -> DataFrame:
        trees = model.trees.stages[0]
        placed = trees.transform(rows.withColumn("__features", feature_vector(rows, model.features)),
                                 {trees.featuresCol: "__features", trees.leafCol: "__leaves", trees.predictionCol: "__prediction"})
        return placed.select(*columns, F.posexplode(vector_to_array("__leaves")).alias("__tree", "__leaf"))

    known = leaves(train.where(F.col(label).isNotNull()), [label]).groupBy("__tree", "__leaf").agg(
        F.percentile_approx(label, list(shares.values()), 1000).alias("__found"))
    met = leaves(df, keys).join(known, ["__tree", "__leaf"])
    return met.groupBy(*keys).agg(*[F.avg(F.col("__found")[k]).alias(name) for k, name in enumerate(shares)])


def walk_forward(rows: DataFrame, day: str, features: list[str], label: str, settings: TreeSettings, blocks: int = 5) -> DataFrame:
    """``rows`` of all but the first block of days, with ``fold`` and a ``prediction`` that saw earlier blocks only.

    The distinct days form contiguous blocks. Fold i learns from blocks 1 to i and predicts block
    i + 1, so the last block is a final holdout.
    """
    # One row for each day of the calendar, so its size is bounded.
    dated = F.broadcast(day_blocks(rows.select(F.col(day).alias("day")).distinct(), blocks).select(F.col("day").alias(day), F.col("block").alias("__block")))
    placed = rows.join(dated, day).persist(StorageLevel.MEMORY_AND_DISK)
    with ThreadPoolExecutor(max_workers=blocks - 1) as pool:
        models = list(pool.map(lambda fold: fit_boosted(placed.where(F.col("__block") <= fold), features, label, settings), range(1, blocks)))
    folds = [model.transform(placed.where(F.col("__block") == fold + 1)).withColumn("fold", F.lit(fold)) for fold, model in enumerate(models, 1)]
    found = folds[0]
    for part in folds[1:]:
        found = found.unionByName(part)
    return found.where(F.col("prediction").isNotNull()).drop("__block")
