"""Intermediate tables of one job and small helpers that keep row columns apart from results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocast.session import scratch_path


class Workspace:
    """Parquet tables below the shared checkpoint folder.

    A saved table cuts the lineage, survives lost executors, and carries no partitioning, so a
    later join deals both of its sides out anew and adaptive execution can split hot keys.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = scratch_path(spark, name)
        self._paths: dict[int, str] = {}
        self._count = 0

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` under a new name and read it back."""
        self._count += 1
        path = f"{self.root}/{self._count:03d}-{name}"
        df.write.parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(saved)] = path
        return saved

    def drop(self, saved: DataFrame) -> None:
        """Delete a table that :meth:`save` returned and that nothing reads any more."""
        path = self._paths.pop(id(saved), None)
        if path:
            sc = self.spark.sparkContext
            where = sc._jvm.org.apache.hadoop.fs.Path(path)
            where.getFileSystem(sc._jsc.hadoopConfiguration()).delete(where, True)


def packed(df: DataFrame) -> Column:
    """All columns as one struct, so that working columns can't clash with them."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns])


def unpacked(row: str, columns: list[str], results: dict[str, Column]) -> list[Column]:
    """The packed columns again, then ``results``; a result replaces a column of its name."""
    kept = [F.col(row).getField(c).alias(c) for c in columns if c not in results]
    return kept + [value.alias(name) for name, value in results.items()]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
