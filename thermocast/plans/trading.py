"""Sized positions in temperature-band contracts and an honest settlement backtest.

Positions come from the model edge of each quote (model probability minus market mid) and the
width of the model's forecast interval (P10-P90 of the fitted normal, ``2 * 1.2816 * sigma``):

* **Entry and exit with hysteresis.** A band opens when ``|edge| >= entry`` and stays open while
  ``|edge| >= exit``. Over a band's snapshots in quote order this is decided without recursion:
  a band is open at a snapshot when its latest entry signal is later than its latest exit signal.
* **Size** grows with the edge and shrinks with the interval width, up to a per-band cap.
* **Exposure caps** scale every position of a contract (station, day, measure) and of an event
  day down proportionally when their summed cost would exceed the cap.

The backtest trades only the last snapshot before each event, buys YES at the ask when the edge
is positive and sells YES at the bid when it is negative, settles at the observed outcome and
reports returns on a fixed capital base.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermocast.functions.calendar import meteorological_season
from thermocast.plans.daily import daily_observations
from thermocast.plans.markets import BAND, band_probabilities_from, contract_outcomes_from, quote_edges_from
from thermocast.session import configure, shared
from thermocast.sources.tables import read_table

Z90 = 1.2815515655446004  # standard normal 90th percentile


def positions_from(edges: DataFrame, probs: DataFrame, entry: float = 0.05, exit_: float = 0.02,
                   per_band: float = 100.0, scale: float = 1000.0, ref_width_f: float = 8.0,
                   contract_cap: float = 150.0, day_cap: float = 2000.0) -> DataFrame:
    """Sized positions for every quote snapshot (contracts, side, cost and state)."""
    p = probs.select(*[F.col(c).alias(f"p_{c}") for c in BAND], "sigma")
    cond = None
    for c in BAND:
        t = edges[c].eqNullSafe(p[f"p_{c}"])
        cond = t if cond is None else cond & t
    q = edges.join(p, cond, "left").drop(*[f"p_{c}" for c in BAND])
    q = q.withColumn("width_f", F.lit(2 * Z90) * F.col("sigma"))
    band_w = Window.partitionBy(*BAND).orderBy("quoted_at", "quote_id").rowsBetween(Window.unboundedPreceding, 0)
    strong = F.abs(F.col("edge")) >= entry
    weak = F.col("edge").isNull() | (F.abs(F.col("edge")) < exit_)
    # An edge that has turned against the last entry closes the position until a new entry.
    entered = F.last(F.when(strong, F.signum("edge")), ignorenulls=True).over(band_w)
    q = q.withColumn("closing", weak | (~strong & (F.signum("edge") != entered)))
    last_entry = F.max(F.when(strong, F.col("quoted_at"))).over(band_w)
    last_exit = F.max(F.when(F.col("closing"), F.col("quoted_at"))).over(band_w)
    q = q.withColumn("open", last_entry.isNotNull() & (last_exit.isNull() | (last_entry > last_exit)))
    side = F.when(F.col("open") & (F.col("edge") > 0), "buy_yes").when(F.col("open") & (F.col("edge") < 0), "sell_yes")
    price = F.when(side == "buy_yes", F.col("yes_ask")).when(side == "sell_yes", F.col("yes_bid"))
    widen = F.greatest(F.lit(1.0), F.col("width_f") / F.lit(ref_width_f))
    raw = F.least(F.lit(per_band), F.lit(scale) * F.abs(F.col("edge")) / widen)
    q = q.withColumns({"side": side, "price": price})
    q = q.withColumn("contracts", F.when(F.col("side").isNotNull() & F.col("price").isNotNull(), raw).otherwise(0.0))
    # Cost at risk per contract: the ask for a bought YES, one minus the bid for a sold YES.
    unit = F.when(F.col("side") == "buy_yes", F.col("price")).when(F.col("side") == "sell_yes", 1 - F.col("price"))
    q = q.withColumn("cost", F.coalesce(F.col("contracts") * unit, F.lit(0.0)))
    contract = Window.partitionBy("series_id", "event_day", "measure", "quoted_at")
    day = Window.partitionBy("event_day", "quoted_at")
    k1 = F.least(F.lit(1.0), F.lit(contract_cap) / F.greatest(F.sum("cost").over(contract), F.lit(1e-12)))
    q = q.withColumn("k1", k1)
    k2 = F.least(F.lit(1.0), F.lit(day_cap) / F.greatest(F.sum(F.col("cost") * F.col("k1")).over(day), F.lit(1e-12)))
    q = q.withColumn("k", F.col("k1") * k2)
    state = (F.when(F.col("side").isNull(), "flat").when(strong, "entry").otherwise("hold"))
    return q.select("quote_id", *BAND, "quoted_at", "edge", "width_f", state.alias("state"), "side", "price",
                    (F.col("contracts") * F.col("k")).alias("contracts"), (F.col("cost") * F.col("k")).alias("exposure"))


def position_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sized band positions from model edges and forecast interval widths, with exposure caps.

    Quotes come from the day before the event, so the model's days end one day earlier.
    """
    configure(spark)
    quotes = shared(read_table(spark, data_dir, "contract_quotes"))
    daily = daily_observations(spark, data_dir)
    probs = shared(band_probabilities_from(quotes, daily, gap=1))
    return positions_from(quote_edges_from(quotes, probs), probs)


def backtest_from(positions: DataFrame, outcomes: DataFrame, capital: float = 10_000.0) -> DataFrame:
    """Settle the final position of each band and report returns per season and overall."""
    last = Window.partitionBy(*BAND).orderBy(F.col("quoted_at").desc(), F.col("quote_id").desc())
    final = positions.withColumn("__r", F.row_number().over(last)).where("__r = 1").drop("__r")
    o = outcomes.select(*[F.col(c).alias(f"o_{c}") for c in BAND], "outcome")
    cond = None
    for c in BAND:
        t = final[c].eqNullSafe(o[f"o_{c}"])
        cond = t if cond is None else cond & t
    settled = final.join(o, cond, "inner").where(F.col("outcome").isNotNull() & (F.col("contracts") > 0))
    pnl = F.when(F.col("side") == "buy_yes", F.col("outcome") - F.col("price")).otherwise(F.col("price") - F.col("outcome"))
    trades = settled.withColumn("pnl", F.col("contracts") * pnl)
    daily = trades.groupBy("event_day").agg(F.sum("pnl").alias("pnl"), F.sum("exposure").alias("exposure"),
                                            F.count(F.lit(1)).alias("n_positions"),
                                            F.count_if(F.col("pnl") > 0).alias("n_hits"))
    # One row per event day: the equity curve is a window over the (calendar-bounded) day table.
    eq_w = Window.orderBy("event_day").rowsBetween(Window.unboundedPreceding, 0)
    daily = daily.withColumn("equity", F.lit(capital) + F.sum("pnl").over(eq_w))
    daily = daily.withColumns({"ret": F.col("pnl") / (F.col("equity") - F.col("pnl")),
                               "peak": F.greatest(F.lit(capital), F.max("equity").over(eq_w)),
                               "scope": meteorological_season("event_day")})
    daily = daily.withColumn("drawdown", 1 - F.col("equity") / F.col("peak"))
    both = daily.unionByName(daily.withColumn("scope", F.lit("all")))
    agg = both.groupBy("scope").agg(
        F.count(F.lit(1)).alias("n_days"), F.sum("n_positions").alias("n_positions"),
        (F.sum("n_hits") / F.sum("n_positions")).alias("hit_rate"),
        F.sum("pnl").alias("pnl"), F.avg("ret").alias("mean_ret"), F.stddev_samp("ret").alias("sd_ret"),
        F.min("event_day").alias("first_day"), F.max("event_day").alias("last_day"),
        (F.sum("exposure") / F.lit(capital)).alias("turnover"), F.max("drawdown").alias("max_drawdown"),
        F.avg("exposure").alias("avg_exposure"))
    # A season only lasts its own days; the time of the seasons between doesn't count.
    span = F.when(F.col("scope") == "all", F.datediff("last_day", "first_day") + 1).otherwise(F.col("n_days"))
    years = F.greatest(span, F.lit(1)) / F.lit(365.25)
    growth = (F.lit(capital) + F.col("pnl")) / F.lit(capital)
    cagr = F.when(growth > 0, F.pow(growth, 1 / years) - 1)
    sharpe = F.when(F.col("sd_ret") > 0, F.col("mean_ret") / F.col("sd_ret") * F.lit(math.sqrt(252)))
    return agg.select("scope", "n_days", "n_positions", cagr.alias("cagr"), sharpe.alias("sharpe"), "hit_rate",
                      "turnover", "max_drawdown", "avg_exposure")


def strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """CAGR, Sharpe ratio, hit rate, turnover, maximum drawdown and exposure, by season and overall."""
    configure(spark)
    quotes = shared(read_table(spark, data_dir, "contract_quotes"))
    daily = daily_observations(spark, data_dir)
    probs = shared(band_probabilities_from(quotes, daily, gap=1))
    pos = shared(positions_from(quote_edges_from(quotes, probs), probs))
    return backtest_from(pos, contract_outcomes_from(quotes, daily))
