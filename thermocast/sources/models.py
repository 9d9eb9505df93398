"""Model store: numbered versions of named models, one of which is in use.

A model's folder holds a folder for each version, with its trees and the ordered list of features,
and a log. Putting a version to use appends a line to the log, and the newest line counts, so files
are never rewritten and a version that is only half written is never in use. Jobs that score look a
model up by its name. They don't care which data it was fitted on, and never refit it.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermocast.operators.boosting import TreeModel
from thermocast.session import checkpoint_root

MANIFEST = "position int, feature string"
LOG = "version int, inputs string, used_at timestamp"
#: The tables that the weather models learn from.
WEATHER = ("hourly_obs", "stations")


def save_model(spark: SparkSession, model: TreeModel, path: str) -> None:
    if model.trees is not None:
        model.trees.write().overwrite().save(f"{path}/trees")
    save_feature_list(spark, model.features, f"{path}/features")


def load_model(spark: SparkSession, path: str, features: str | None = None) -> TreeModel:
    """The model in ``path``. A list of features elsewhere must name the same ones, in any order."""
    listed = load_feature_list(spark, f"{path}/features")
    if features is not None and sorted(load_feature_list(spark, features)) != sorted(listed):
        raise ValueError(f"the features in {features} are not those of the model in {path}")
    return TreeModel(listed, PipelineModel.load(f"{path}/trees") if _exists(spark, f"{path}/trees") else None)


def save_feature_list(spark: SparkSession, features: list[str], path: str) -> None:
    """Store the ordered feature names as ``(position, feature)`` rows."""
    rows = [(i, f.strip()) for i, f in enumerate(features) if f and f.strip()]
    spark.createDataFrame(rows, MANIFEST).coalesce(1).write.mode("overwrite").json(path)


def load_feature_list(spark: SparkSession, path: str) -> list[str]:
    return [r.feature for r in spark.read.schema(MANIFEST).json(path).orderBy("position").collect()]


def model_home(spark: SparkSession, data_dir: str, name: str, spec: dict) -> str:
    """The folder of a model: one for each name, data folder and settings, whatever the folder holds."""
    key = json.dumps({"data": data_dir.rstrip("/"), "spec": spec}, sort_keys=True)
    return f"{checkpoint_root(spark)}/thermocast-models/{name}-{hashlib.md5(key.encode()).hexdigest()[:12]}"


def input_version(spark: SparkSession, data_dir: str, tables: tuple[str, ...] = WEATHER) -> str:
    """A digest of names, sizes and times of the files of some tables."""
    found = []
    for table in tables:
        fs, path = _fs_path(spark, f"{data_dir}/{table}.parquet")
        files = fs.listFiles(path, True) if fs.exists(path) else None
        while files is not None and files.hasNext():
            file = files.next()
            found.append([file.getPath().toString(), int(file.getLen()), int(file.getModificationTime())])
    return hashlib.md5(json.dumps(sorted(found)).encode()).hexdigest()


def model_versions(spark: SparkSession, home: str) -> DataFrame:
    """Every time that a version was put to use, with ``current`` true for the newest."""
    log = spark.read.schema(LOG).json(f"{home}/log") if _exists(spark, f"{home}/log") else spark.createDataFrame([], LOG)
    newest = F.row_number().over(Window.orderBy(F.col("used_at").desc(), F.col("version").desc()))
    return log.withColumn("current", newest == 1)


def use_version(spark: SparkSession, home: str, version: int, inputs: str) -> None:
    row = spark.range(1).select(F.lit(version).alias("version"), F.lit(inputs).alias("inputs"), F.current_timestamp().alias("used_at"))
    row.coalesce(1).write.mode("append").json(f"{home}/log")


def current_model(spark: SparkSession, home: str) -> TreeModel | None:
    """The version in use, or None if the model was never trained."""
    used = model_versions(spark, home).where("current").first()
    return None if used is None else load_model(spark, f"{home}/{used.version}")


def train_model(spark: SparkSession, home: str, inputs: str, fit: Callable[[], TreeModel]) -> TreeModel:
    """Put a model fitted on ``inputs`` to use: the current one if it was, else a new version."""
    past = model_versions(spark, home).collect()
    for used in past:
        if used.current and used.inputs == inputs:
            return load_model(spark, f"{home}/{used.version}")
    model, version = fit(), max((used.version for used in past), default=0) + 1
    save_model(spark, model, f"{home}/{version}")
    use_version(spark, home, version, inputs)
    return model


def train_all(spark: SparkSession, inputs: str, jobs: dict, parallelism: int | None = None) -> dict:
    """Train several independent models side by side: ``{key: (home, fit)}`` to ``{key: model}``.

    The jobs of one small model don't keep a core busy, so by default two models for each core are trained at once.
    """
    parallelism = parallelism or max(8, 2 * spark.sparkContext.defaultParallelism)
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(jobs)))) as pool:
        found = {key: pool.submit(train_model, spark, home, inputs, fit) for key, (home, fit) in jobs.items()}
        return {key: model.result() for key, model in found.items()}


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))
