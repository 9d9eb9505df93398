"""Market settles and temperature-band contracts: returns, band prices, outcomes and scores.

Bands are identified by ``(series_id, event_day, measure, band_low_f, band_high_f)`` where a NULL
bound is an open side, so band joins use null-safe equality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermocast.functions.numeric import normal_cdf
from thermocast.operators.boosting import MARKET, TreeSettings, walk_forward
from thermocast.operators.dedup import latest_per_key
from thermocast.plans.daily import daily_observations, zone_bases
from thermocast.plans.forecasts import hdd_cdd_surprise
from thermocast.session import configure, shared
from thermocast.sources.tables import read_table

BAND = ["series_id", "event_day", "measure", "band_low_f", "band_high_f"]


def next_day_returns_from(bars: DataFrame) -> DataFrame:
    """Resolve revised settles (latest publication wins) and the return to the next trade day."""
    final = latest_per_key(bars, ["market", "trade_day"], ["published_at", "bar_id"], ["settle"])
    w = Window.partitionBy("market").orderBy("trade_day")
    nxt = F.lead("settle").over(w)
    ret = F.when(F.col("settle").isNotNull() & (F.col("settle") != 0) & nxt.isNotNull(),
                 nxt / F.col("settle") - 1)
    return final.select("market", "trade_day", "settle", F.lead("trade_day").over(w).alias("next_trade_day"),
                        ret.alias("next_return"))


def market_next_day_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trading day's settle and its return to the next trading day, per market."""
    configure(spark)
    return next_day_returns_from(read_table(spark, data_dir, "market_bars"))


def market_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone weather surprises, calendar terms and the lagged return next to the next-day label."""
    configure(spark)
    rets = market_next_day_returns(spark, data_dir)
    w = Window.partitionBy("market").orderBy("trade_day")
    rets = rets.withColumn("ret_lag1", F.lag("next_return").over(w)).where(F.col("next_return").isNotNull())
    zones = F.broadcast(read_table(spark, data_dir, "zones").select("zone_id", "market"))
    sur = hdd_cdd_surprise(spark, data_dir).join(zone_bases(spark, data_dir), "series_id", "inner")
    sur = sur.where(F.col("zone_id").isNotNull() & F.col("zone_weight").isNotNull())
    wgt = F.col("zone_weight")

    def wmean(c):
        ok = F.col(c).isNotNull()
        return F.try_divide(F.sum(F.when(ok, wgt * F.col(c))), F.sum(F.when(ok, wgt)))

    zone_sur = sur.groupBy("zone_id", F.date_sub("valid_day", 1).alias("trade_day")).agg(
        wmean("hdd_surprise").alias("hdd_surprise"), wmean("cdd_surprise").alias("cdd_surprise"))
    out = rets.join(zones, "market", "left").join(zone_sur, ["zone_id", "trade_day"], "left")
    return out.select("market", "zone_id", "trade_day", F.weekday("trade_day").alias("dow"),
                      F.month("trade_day").alias("month"), "hdd_surprise", "cdd_surprise", "ret_lag1",
                      F.col("next_return").alias("label_return"))


def _bands(quotes: DataFrame) -> DataFrame:
    return quotes.select(*BAND).distinct()


def _band_value(daily: DataFrame) -> DataFrame:
    """Observed tmax/tmin per station and day, long by measure."""
    return daily.select("series_id", "day", F.expr("stack(2, 'tmax', tmax_f, 'tmin', tmin_f)").alias("measure", "v"))


def band_probabilities_from(quotes: DataFrame, daily: DataFrame, lookback: int = 7, gap: int = 0) -> DataFrame:
    """Normal-distribution price of each band from ``lookback`` days, up to ``gap`` days before its eve.

    Each contract day is expanded to its ``lookback`` preceding dates and equi-joined with the
    daily table, which keeps the range condition a hash join.
    """
    contracts = quotes.select("series_id", "event_day", "measure").distinct()
    days = contracts.select("*", F.explode(F.sequence(F.date_sub("event_day", lookback + gap),
                                                      F.date_sub("event_day", 1 + gap))).alias("day"))
    vals = days.join(_band_value(daily), ["series_id", "day", "measure"], "inner")
    stats = vals.groupBy("series_id", "event_day", "measure").agg(
        F.count("v").cast("int").alias("n_days"), F.avg("v").alias("mu"), F.stddev_samp("v").alias("sd"))
    bands = _bands(quotes).join(stats, ["series_id", "event_day", "measure"], "left")
    sigma = F.when((F.col("n_days") >= 2) & (F.col("sd") > 0), F.col("sd"))
    bands = bands.withColumn("sigma", sigma)
    f_hi = F.when(F.col("band_high_f").isNull(), F.lit(1.0)).otherwise(
        normal_cdf((F.col("band_high_f") - F.col("mu")) / F.col("sigma")))
    f_lo = F.when(F.col("band_low_f").isNull(), F.lit(0.0)).otherwise(
        normal_cdf((F.col("band_low_f") - F.col("mu")) / F.col("sigma")))
    prob = F.when(F.col("sigma").isNotNull(), f_hi - f_lo)
    return bands.select(*BAND, F.coalesce("n_days", F.lit(0)).alias("n_days"), "mu", "sigma", prob.alias("prob"))


def band_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each quoted band by a normal fitted to the station's last seven days."""
    configure(spark)
    return band_probabilities_from(read_table(spark, data_dir, "contract_quotes"), daily_observations(spark, data_dir))


def contract_outcomes_from(quotes: DataFrame, daily: DataFrame) -> DataFrame:
    obs = _band_value(daily).withColumnRenamed("day", "event_day").withColumnRenamed("v", "observed")
    b = _bands(quotes).join(obs, ["series_id", "event_day", "measure"], "left")
    lo_ok = F.col("band_low_f").isNull() | (F.col("band_low_f") <= F.col("observed"))
    hi_ok = F.col("band_high_f").isNull() | (F.col("observed") < F.col("band_high_f"))
    outcome = F.when(F.col("observed").isNotNull(), (lo_ok & hi_ok).cast("int"))
    return b.select(*BAND, "observed", outcome.alias("outcome"))


def contract_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle every quoted band against the observed daily value."""
    configure(spark)
    return contract_outcomes_from(read_table(spark, data_dir, "contract_quotes"), daily_observations(spark, data_dir))


def quote_edges_from(quotes: DataFrame, probs: DataFrame) -> DataFrame:
    q = quotes.dropDuplicates(["quote_id"])
    crossed = F.coalesce(F.col("yes_bid") > F.col("yes_ask"), F.lit(False))
    mid = F.when(F.col("yes_bid").isNotNull() & ~crossed, (F.col("yes_bid") + F.col("yes_ask")) / 2)
    q = q.select("quote_id", *BAND, "quoted_at", "yes_bid", "yes_ask", crossed.alias("crossed"), mid.alias("mid"))
    p = probs.select(*[F.col(c).alias(f"p_{c}") for c in BAND], "prob")
    cond = None
    for c in BAND:
        t = q[c].eqNullSafe(p[f"p_{c}"])
        cond = t if cond is None else cond & t
    out = q.join(p, cond, "left")
    return out.select("quote_id", *BAND, "quoted_at", "yes_bid", "yes_ask", "crossed", "mid", "prob",
                      (F.col("prob") - F.col("mid")).alias("edge"))


def quote_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market-implied probability of every quote against the model probability, and the edge."""
    configure(spark)
    quotes = read_table(spark, data_dir, "contract_quotes")
    probs = band_probabilities_from(quotes, daily_observations(spark, data_dir))
    return quote_edges_from(quotes, probs)


def probability_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brier scores of model and market probabilities against settled band outcomes."""
    configure(spark)
    quotes = shared(read_table(spark, data_dir, "contract_quotes"))
    daily = daily_observations(spark, data_dir)
    edges = quote_edges_from(quotes, shared(band_probabilities_from(quotes, daily)))
    # Band keys hold NULL bounds; fill them with sentinels so the latest-quote aggregate groups them.
    key = [F.coalesce(F.col(c), F.lit(float("-inf") if c == "band_low_f" else float("inf"))).alias(c)
           if c.startswith("band_") else F.col(c) for c in BAND]
    latest = latest_per_key(edges.select(*key, "quoted_at", "quote_id", "prob", "mid"),
                            BAND, ["quoted_at", "quote_id"], ["prob", "mid"])
    outs = contract_outcomes_from(quotes, daily).select(*key, "outcome").where(F.col("outcome").isNotNull())
    scored = latest.join(outs, BAND, "inner")
    long = scored.select("measure", "outcome", F.expr("stack(2, 'model', prob, 'market', mid)").alias("source", "p"))
    long = long.where(F.col("p").isNotNull())
    d = F.col("p") - F.col("outcome")
    return long.groupBy("measure", "source").agg(
        F.count(F.lit(1)).alias("n"), F.avg(d * d).alias("brier"), F.avg("p").alias("mean_p"),
        F.avg(F.col("outcome").cast("double")).alias("base_rate"))


MARKET_FEATURES = ["dow", "month", "hdd_surprise", "cdd_surprise", "ret_lag1"]


def market_return_model_from(table: DataFrame, settings: TreeSettings = MARKET, k: int = 5) -> DataFrame:
    """Walk-forward boosted trees from weather surprises and calendar terms to next-day returns.

    Missing surprises and the first lagged return count as no signal (0.0).
    """
    rows = table.na.fill(0.0, subset=["hdd_surprise", "cdd_surprise", "ret_lag1"])
    found = walk_forward(rows, "trade_day", MARKET_FEATURES, "label_return", settings, k)
    return found.select("market", "trade_day", "fold", "prediction", "label_return",
                        (F.signum("prediction") * F.signum("label_return") > 0).alias("direction_hit"))


def market_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward predictions of next-day market returns from zone weather surprises."""
    return market_return_model_from(market_feature_table(spark, data_dir))


def fold_report(predictions: DataFrame) -> DataFrame:
    """MAE and directional accuracy per walk-forward fold."""
    return predictions.groupBy("fold").agg(
        F.avg(F.abs(F.col("prediction") - F.col("label_return"))).alias("mae"),
        F.avg(F.col("direction_hit").cast("double")).alias("directional_accuracy"),
        F.count(F.lit(1)).alias("n_rows"))
