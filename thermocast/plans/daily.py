"""Daily station tables: local-day rollups, the 28-feature matrix, holdouts and baselines.

The daily table is small (stations x days), so after the first aggregate every job here works on
a few thousand rows per station; series parallelism comes from ``partitionBy(series_id)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermocast.functions.calendar import calendar_columns
from thermocast.functions.numeric import positive_part
from thermocast.functions.timefn import years_before
from thermocast.operators.joins import bounded_broadcast
from thermocast.operators.metrics import mae, rmse
from thermocast.operators.rollup import densify_days
from thermocast.operators.splits import time_holdout
from thermocast.operators.windows import lead_column, prior_rolling_mean, prior_rolling_sum
from thermocast.plans.hourly import hourly_clean, station_zones, with_local_day
from thermocast.session import configure, shared
from thermocast.sources.tables import read_table

DAILY_MEASURES = ["tavg_f", "tmax_f", "tmin_f", "rh_mean", "dew_mean", "wind_mean", "precip_sum"]

# The 28 daily features, in model order.
DAILY_FEATURES = [
    "tavg_f", "tmax_f", "tmin_f", "rh_mean", "dew_mean", "wind_mean", "precip_sum",
    "tavg_lag1", "tmax_lag1", "tmin_lag1", "rh_lag1", "wind_lag1", "precip_lag1",
    "tavg_roll3", "tavg_roll7", "tmax_roll3", "tmax_roll7", "tmin_roll3", "tmin_roll7",
    "rh_roll3", "rh_roll7", "wind_roll3", "wind_roll7", "rain_roll3", "rain_roll7",
    "dow", "doy", "month",
]
DAILY_LABELS = ["tmax_f_D1", "tmin_f_D1"]

# Daily measure -> short prefix used by lag and rolling feature names.
_PREFIX = {"tavg_f": "tavg", "tmax_f": "tmax", "tmin_f": "tmin", "rh_mean": "rh", "wind_mean": "wind",
           "precip_sum": "precip"}


def daily_rollup(readings: DataFrame, keys=("series_id",), day: str = "day") -> DataFrame:
    """Aggregate readings that carry a local ``day`` to one row per key and day.

    Every reading weighs one. Days inside each key's span without readings are inserted with
    ``n_obs`` 0, ``precip_sum`` 0.0 and NULL means and extremes.
    """
    keys = list(keys)
    agg = readings.groupBy(*keys, day).agg(
        F.avg("temperature_2m").alias("tavg_f"),
        F.max("temperature_2m").alias("tmax_f"),
        F.min("temperature_2m").alias("tmin_f"),
        F.avg("relative_humidity_2m").alias("rh_mean"),
        F.avg("dew_point_2m").alias("dew_mean"),
        F.avg("wind_speed_10m").alias("wind_mean"),
        F.sum("precipitation").alias("precip_sum"),
        F.count(F.lit(1)).alias("n_obs"),
    )
    # Empty days: n_obs 0, precip_sum 0.0, every mean and extreme NULL.
    out = densify_days(agg, keys, day, fill={"precip_sum": 0.0, "n_obs": 0})
    return out.select(*keys, day, *DAILY_MEASURES, F.col("n_obs").cast("long").alias("n_obs"))


def daily_observations_from(readings: DataFrame, zones: DataFrame) -> DataFrame:
    # Small (stations x days) and read by several branches of most daily jobs.
    return shared(daily_rollup(with_local_day(readings, zones).drop("timezone")))


def daily_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station and local calendar day, empty days included."""
    configure(spark)
    return daily_observations_from(hourly_clean(spark, data_dir), station_zones(spark, data_dir))


def daily_feature_days(daily: DataFrame, years: int = 10) -> DataFrame:
    """The 28 daily features and next-day Tmax/Tmin labels over each series' trailing years, with gaps as NULL.

    The trailing cut runs before any window, so no feature looks before it.
    """
    last = Window.partitionBy("series_id")
    kept = (daily.withColumn("__last", F.max("day").over(last))
            .where(F.col("day") >= years_before("__last", years)).drop("__last", "n_obs"))
    w = Window.partitionBy("series_id").orderBy("day")
    cols = {"tmax_f_D1": lead_column(w, "tmax_f"), "tmin_f_D1": lead_column(w, "tmin_f")}
    for src, p in _PREFIX.items():
        cols[f"{p}_lag1"] = F.lag(src, 1).over(w)
    for n in (3, 7):
        for src in ("tavg_f", "tmax_f", "tmin_f", "rh_mean", "wind_mean"):
            cols[f"{_PREFIX[src]}_roll{n}"] = prior_rolling_mean(w, src, n)
        cols[f"rain_roll{n}"] = prior_rolling_sum(w, "precip_sum", n)
    cols.update(calendar_columns("day"))
    out = kept.select("series_id", "day", *DAILY_MEASURES, *[v.alias(k) for k, v in cols.items()])
    return out.select("series_id", "day", *DAILY_FEATURES, *DAILY_LABELS)


def daily_features_from(daily: DataFrame, years: int = 10) -> DataFrame:
    """Days whose features and labels are all there: an empty day removes itself and both neighbours."""
    return daily_feature_days(daily, years).na.drop("any")


def daily_feature_matrix(spark: SparkSession, data_dir: str, years: int = 10) -> DataFrame:
    """28 daily features plus the next-day labels per station."""
    return daily_features_from(daily_observations(spark, data_dir), years)


def daily_holdout_from(features: DataFrame, train_frac: float = 0.8) -> DataFrame:
    return time_holdout(features, ["series_id"], "day", train_frac)


def daily_time_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, the first 80% of feature rows in day order train; the rest validate."""
    return daily_holdout_from(daily_feature_matrix(spark, data_dir)).select(
        "series_id", "day", "row_number", "n_rows", "split")


def persistence_slice_from(daily: DataFrame, train_frac: float = 0.8) -> DataFrame:
    w = Window.partitionBy("series_id").orderBy("day")
    d = daily.select("series_id", "day", "tmax_f", F.lag("tmax_f").over(w).alias("prev"),
                     F.lead("tmax_f").over(w).alias("label"))
    complete = d.where(F.col("tmax_f").isNotNull() & F.col("prev").isNotNull() & F.col("label").isNotNull())
    split = time_holdout(complete, ["series_id"], "day", train_frac)
    val = F.col("split") == "validation"
    return split.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count_if(val).alias("n_val"),
        F.avg(F.when(val, F.abs(F.col("label") - F.col("tmax_f")))).alias("mae_today"),
        F.avg(F.when(val, F.abs(F.col("label") - F.col("prev")))).alias("mae_yesterday"),
    )


def persistence_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, errors of "tomorrow's high equals today's" and "... yesterday's" on the last 20%."""
    return persistence_slice_from(daily_observations(spark, data_dir))


def zone_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(series_id, zone_id, zone_weight, base_temp_f)`` per station; 65 F without a zone."""
    stations = read_table(spark, data_dir, "stations").select("series_id", "zone_id", "zone_weight")
    zones = F.broadcast(read_table(spark, data_dir, "zones").select("zone_id", "base_temp_f"))
    out = stations.join(zones, "zone_id", "left")
    return bounded_broadcast(out.select("series_id", "zone_id", "zone_weight",
                                        F.coalesce("base_temp_f", F.lit(65.0)).alias("base_temp_f")))


def degree_days_from(daily: DataFrame, bases: DataFrame) -> DataFrame:
    out = daily.select("series_id", "day", "tavg_f").join(bases, "series_id", "left")
    base = F.coalesce("base_temp_f", F.lit(65.0))
    return out.select("series_id", "day", "tavg_f", base.alias("base_temp_f"),
                      positive_part(base - F.col("tavg_f")).alias("hdd"),
                      positive_part(F.col("tavg_f") - base).alias("cdd"))


def degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily heating and cooling degree days against the station's zone base temperature."""
    return degree_days_from(daily_observations(spark, data_dir), zone_bases(spark, data_dir))


def zone_weather_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone-weight-weighted daily degree-day and temperature index per market zone."""
    dd = degree_days(spark, data_dir)
    bases = zone_bases(spark, data_dir).select("series_id", "zone_id", "zone_weight")
    rows = (dd.join(bases, "series_id", "inner")
            .where(F.col("zone_id").isNotNull() & F.col("zone_weight").isNotNull() & F.col("tavg_f").isNotNull()))
    w = F.col("zone_weight")
    return rows.groupBy("zone_id", "day").agg(
        F.count(F.lit(1)).cast("int").alias("n_stations"),
        F.sum(w).alias("weight_sum"),
        F.try_divide(F.sum(w * F.col("hdd")), F.sum(w)).alias("hdd_index"),
        F.try_divide(F.sum(w * F.col("cdd")), F.sum(w)).alias("cdd_index"),
        F.try_divide(F.sum(w * F.col("tavg_f")), F.sum(w)).alias("tavg_index"),
    )


def climatology_normals_from(daily: DataFrame) -> DataFrame:
    return daily.withColumn("doy", F.dayofyear("day")).groupBy("series_id", "doy").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("tavg_f").alias("tavg_normal"), F.avg("tmax_f").alias("tmax_normal"),
        F.avg("tmin_f").alias("tmin_normal"))


def climatology_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and day of year, mean daily average, maximum and minimum over all years."""
    return climatology_normals_from(daily_observations(spark, data_dir))


def climatology_anomaly_from(daily: DataFrame) -> DataFrame:
    # A window over (series, doy) yields the normal next to each day with the same single
    # shuffle a groupBy would need, and no join back.
    w = Window.partitionBy("series_id", "doy")
    d = daily.withColumn("doy", F.dayofyear("day"))
    return d.select("series_id", "day", "doy",
                    (F.col("tavg_f") - F.avg("tavg_f").over(w)).alias("tavg_anom"),
                    (F.col("tmax_f") - F.avg("tmax_f").over(w)).alias("tmax_anom"),
                    (F.col("tmin_f") - F.avg("tmin_f").over(w)).alias("tmin_anom"))


def climatology_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily departures of average, maximum and minimum temperature from the day-of-year normal."""
    return climatology_anomaly_from(daily_observations(spark, data_dir))


def _baseline_long(holdout: DataFrame) -> DataFrame:
    """Rows of (target, forecaster, label, prediction) for the two persistence baselines."""
    stack = F.expr(
        "stack(4, 'tmax', 'persistence_today', tmax_f_D1, tmax_f,"
        " 'tmax', 'persistence_yesterday', tmax_f_D1, tmax_lag1,"
        " 'tmin', 'persistence_today', tmin_f_D1, tmin_f,"
        " 'tmin', 'persistence_yesterday', tmin_f_D1, tmin_lag1)")
    return holdout.select("series_id", "split", stack.alias("target", "forecaster", "label", "prediction"))


def baseline_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of today's and yesterday's persistence per station, split and target."""
    holdout = daily_holdout_from(daily_feature_matrix(spark, data_dir))
    return _baseline_long(holdout).groupBy("series_id", "split", "target", "forecaster").agg(
        F.count(F.lit(1)).alias("n_rows"), mae("label", "prediction").alias("mae"),
        rmse("label", "prediction").alias("rmse"))


def climatology_baseline_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-of-year climatology from training days only, scored on validation rows."""
    holdout = daily_holdout_from(daily_feature_matrix(spark, data_dir))
    train = holdout.where(F.col("split") == "train")
    clim = train.groupBy("series_id", "doy").agg(F.avg("tmax_f").alias("clim_tmax"), F.avg("tmin_f").alias("clim_tmin"))
    val = holdout.where(F.col("split") == "validation").withColumn("label_doy", F.dayofyear(F.date_add("day", 1)))
    scored = val.join(clim.withColumnRenamed("doy", "label_doy"), ["series_id", "label_doy"], "left")
    stack = F.expr("stack(2, 'tmax', tmax_f_D1, clim_tmax, 'tmin', tmin_f_D1, clim_tmin)")
    long = scored.select("series_id", stack.alias("target", "label", "prediction"))
    agg = long.where(F.col("prediction").isNotNull()).groupBy("series_id", "target").agg(
        F.count(F.lit(1)).alias("n_rows"), mae("label", "prediction").alias("mae"),
        rmse("label", "prediction").alias("rmse"))
    targets = holdout.select("series_id").distinct().select(
        "series_id", F.explode(F.array(F.lit("tmax"), F.lit("tmin"))).alias("target"))
    return targets.join(agg, ["series_id", "target"], "left").select(
        "series_id", "target", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"), "mae", "rmse")


def residual_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """P10/P90 residual intervals around today's persistence, with validation coverage."""
    holdout = daily_holdout_from(daily_feature_matrix(spark, data_dir))
    stack = F.expr("stack(2, 'tmax', tmax_f_D1, tmax_f, 'tmin', tmin_f_D1, tmin_f)")
    long = holdout.select("series_id", "split", stack.alias("target", "label", "forecast"))
    long = long.withColumn("resid", F.col("label") - F.col("forecast"))
    train = long.where(F.col("split") == "train").groupBy("series_id", "target").agg(
        F.count(F.lit(1)).alias("n_train"),
        F.percentile_approx("resid", [0.1, 0.9], 10000).alias("__q"))
    val = long.where(F.col("split") == "validation")
    joined = val.join(train.select("series_id", "target", "__q"), ["series_id", "target"], "inner")
    lo = F.col("forecast") + F.col("__q")[0]
    hi = F.col("forecast") + F.col("__q")[1]
    inside = (lo <= F.col("label")) & (F.col("label") <= hi)
    cov = joined.groupBy("series_id", "target").agg(F.count(F.lit(1)).alias("n_val"),
                                                      F.avg(inside.cast("double")).alias("coverage"))
    return train.join(cov, ["series_id", "target"], "left").select(
        "series_id", "target", "n_train", F.coalesce("n_val", F.lit(0)).cast("long").alias("n_val"),
        F.col("__q")[0].alias("p10"), F.col("__q")[1].alias("p90"), "coverage")


def temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of hourly temperature per station and local month."""
    configure(spark)
    r = with_local_day(hourly_clean(spark, data_dir).select("series_id", "ts", "temperature_2m"),
                       station_zones(spark, data_dir))
    agg = r.groupBy("series_id", F.trunc("day", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("temperature_2m", [0.1, 0.5, 0.9], 10000).alias("q"))
    return agg.select("series_id", "month_start", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                      F.col("q")[2].alias("p90"))


def monthly_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly anomaly level and spread, and the share of missing clock hours, per station."""
    from thermocast.plans.hourly import daily_completeness

    anom = climatology_anomaly(spark, data_dir).withColumn("month_start", F.trunc("day", "month"))
    a = anom.groupBy("series_id", "month_start").agg(
        F.count(F.lit(1)).cast("int").alias("n_days"), F.avg("tavg_anom").alias("mean_tavg_anom"),
        F.stddev_samp("tavg_anom").alias("sd_tavg_anom"))
    comp = daily_completeness(spark, data_dir).withColumn("month_start", F.trunc("day", "month"))
    c = comp.groupBy("series_id", "month_start").agg(
        (F.lit(1.0) - F.sum("hours_with_reading") / F.sum("hours_in_day")).alias("missing_hour_share"))
    return a.join(c, ["series_id", "month_start"], "left")
