"""Tree models against plain expectations, the model store, and the model jobs with few trees."""

from datetime import timedelta
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from thermocast.operators.boosting import DAILY, FOREST, TreeModel, _fit, fit_boosted, fit_forest, forest_percentiles, walk_forward
from thermocast.sources import models

FEW = DAILY.with_(trees=3, depth=3)


@pytest.fixture(scope="module")
def rows(spark):
    df = spark.range(3000).select("id", F.randn(1).alias("a"), F.randn(2).alias("b"), (F.col("id") % 3).cast("string").alias("code"))
    return df.withColumn("y", 2 * F.col("a") + F.when(F.col("code") == "1", 5.0).otherwise(0.0)).cache()


def test_one_split_is_the_best_one(spark):
    df = spark.createDataFrame([(float(x), 10.0 if x > 3 else 2.0) for x in range(8)], "x double, y double")
    one = DAILY.with_(trees=1, depth=1, rate=1.0, rows=1.0, features=1.0)
    got = [r.prediction for r in fit_boosted(df, ["x"], "y", one).transform(df).orderBy("x").collect()]
    assert got == pytest.approx([2.0] * 4 + [10.0] * 4)


def test_equal_rows_give_equal_models_and_errors_fall(rows):
    settings = DAILY.with_(trees=12, rate=0.4)
    model = fit_boosted(rows, ["a", "code=1", "absent"], "y", settings)
    again = fit_boosted(rows.repartition(7), ["a", "code=1", "absent"], "y", settings)
    assert again.transform(model.transform(rows), "again").where("again <> prediction").isEmpty()
    curve = model.errors(rows, "y")
    direct = model.transform(rows).agg(F.avg(F.pow(F.col("y") - F.col("prediction"), 2))).first()[0]
    assert len(curve) == 12 and curve[-1] == pytest.approx(direct) and curve[-1] < curve[0]
    assert sum(model.importances()) == pytest.approx(1) and model.importances()[2] == 0
    other = model.transform(rows.withColumn("code", F.lit("9")), "other")
    assert model.transform(other.withColumn("code", F.lit("0")), "zero").where("other <> zero").isEmpty()


def test_percentiles_come_in_order_and_cover_their_share(rows):
    train, rest = rows.where("id % 5 <> 0"), rows.where("id % 5 = 0")
    # The forest doesn't know ``a``, so most of the label is chance to it.
    forest = fit_forest(train, ["b", "code=1"], "y", FOREST.with_(trees=20))
    found = forest_percentiles(forest, train, rest, ["id"], "y", {"p10": 0.1, "p50": 0.5, "p90": 0.9})
    assert found.where("not (p10 <= p50 and p50 <= p90)").isEmpty() and found.count() == rest.count()
    inside = found.join(rest, "id").agg(F.avg((F.col("y").between(F.col("p10"), F.col("p90"))).cast("double"))).first()[0]
    assert 0.75 < inside < 0.85


def test_missing_values_and_no_rows(rows):
    gaps = rows.withColumn("a", F.when(F.col("id") % 2 == 0, F.col("a")))
    assert fit_boosted(gaps, ["a"], "y", FEW).transform(gaps).where("prediction is null or isnan(prediction)").isEmpty()
    assert fit_boosted(rows.limit(0), ["a"], "y", FEW).transform(rows).where("prediction is not null").isEmpty()


def test_walking_forward_never_sees_later_days(spark):
    """The label is the number of the block, so a forecast can't exceed the blocks it learned from."""
    rows = spark.range(100).select(F.date_add(F.lit("2024-01-01").cast("date"), F.col("id").cast("int")).alias("day"), F.col("id").alias("x"),
                                   F.floor(F.col("id") / 20).alias("y"))
    found = walk_forward(rows, "day", ["x"], "y", DAILY.with_(trees=2, rate=1.0, rows=1.0)).collect()
    assert sorted({(r.fold, r.y) for r in found}) == [(1, 1), (2, 2), (3, 3), (4, 4)] and len(found) == 80
    assert all(r.prediction <= r.fold - 1 + 1e-9 for r in found)


def test_versions_change_with_their_input_only_when_trained(spark, rows, tmp_dir):
    home = models.model_home(spark, tmp_dir, "test", {})
    fits = []

    def fit():
        fits.append(1)
        return fit_boosted(rows, ["a", "b"], "y", FEW.with_(trees=len(fits)))

    assert models.current_model(spark, home) is None
    first = models.train_model(spark, home, "one", fit)
    assert len(models.train_model(spark, home, "one", fit).trees.stages[0].trees) == 1 and len(fits) == 1
    models.train_model(spark, home, "two", fit)
    assert len(models.current_model(spark, home).trees.stages[0].trees) == 2
    models.use_version(spark, home, 1, "one")
    back = models.current_model(spark, home)
    assert back.transform(first.transform(rows), "again").where("again <> prediction").isEmpty()
    assert [(r.version, r.current) for r in models.model_versions(spark, home).orderBy("used_at").collect()] == [(1, False), (2, False), (1, True)]
    models.save_feature_list(spark, ["b", "a"], f"{tmp_dir}/turned")
    assert models.load_model(spark, f"{home}/1", f"{tmp_dir}/turned").features == ["a", "b"]
    models.save_feature_list(spark, ["b", "c"], f"{tmp_dir}/other")
    with pytest.raises(ValueError, match="features"):
        models.load_model(spark, f"{home}/1", f"{tmp_dir}/other")


def test_two_models_for_each_core_are_trained_at_once(spark, tmp_dir):
    n = 2 * spark.sparkContext.defaultParallelism
    together = Barrier(n, timeout=60)

    def fit():
        together.wait()
        return TreeModel(["a"], None)

    assert len(models.train_all(spark, "one", {k: (f"{tmp_dir}/{k}", fit) for k in range(n)})) == n


def test_a_fit_keeps_no_second_copy_of_its_rows(spark):
    seen = []

    class Regressor:
        def fit(self, rows):
            seen.append((spark.sparkContext._jsc.getPersistentRDDs().size(), rows.rdd.getNumPartitions(), rows.count()))

    kept = spark.sparkContext._jsc.getPersistentRDDs().size()
    rows = spark.range(250_000).select(F.col("id").cast("double").alias("a"), (F.col("id") % 7).alias("label"))
    _fit(rows, ["a"], "label", Regressor())
    assert seen == [(kept, 3, 250_000)]


def test_a_fit_deals_its_rows_out_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(value):
        seen.add(1)
        return float(value)

    rows = spark.range(500).select(counted("id").alias("a"), (F.col("id") % 7).alias("label"))
    fit_boosted(rows, ["a"], "label", FEW, 500)
    assert seen.value == 500


def kept_columns(df):
    """The number of columns of each stored table that ``df`` reads."""
    leaves = df._jdf.queryExecution().withCachedData().collectLeaves()
    found = [leaves.apply(i) for i in range(leaves.size())]
    return [leaf.output().size() for leaf in found if leaf.nodeName() == "InMemoryRelation"]
