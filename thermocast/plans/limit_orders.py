"""Backtest of a passive strategy that rests limit orders around each band's fair value.

While a band holds no position, it is bought once the ask falls far enough below the fair value and
sold once the bid rises far enough above it. A position closes at the first later quote whose price
is back at the fair value, and settles at the outcome otherwise.

Positions need no loop over quotes. Quotes at or below the fair value can only open purchases and
close sales, and those at or above it the other way round, so runs of one kind alternate. A run
opens at most one position and the next run's first quote closes it. That quote opens nothing, so a
run whose only trigger is its first quote opens a position just when the run before opened none.
Such runs flip the state and all others set it: a count of flips since the last set run gives it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermocast.operators.joins import null_safe_on
from thermocast.plans.daily import daily_observations
from thermocast.plans.markets import BAND, band_probabilities_from, contract_outcomes_from
from thermocast.session import configure
from thermocast.sources.tables import read_table


def limit_order_positions(quotes: DataFrame, fair: DataFrame, outcomes: DataFrame, margin: float = 0.05) -> DataFrame:
    """One row for each position that the quotes open.

    ``fair`` has the fair value ``prob`` of each band and ``outcomes`` its ``outcome``. Bands without
    a fair value never trade. Crossed quotes are skipped, and a missing bid triggers nothing.
    """
    bands = fair.alias("f").join(outcomes.alias("o"), null_safe_on(fair.alias("f"), outcomes.alias("o"), BAND), "left")
    bands = bands.where(F.col("prob").isNotNull()).select(*[F.col(f"f.{c}").alias(f"b_{c}") for c in BAND], F.col("prob").alias("fair_value"),
                                                          F.col("outcome").cast("double").alias("outcome"))
    q = quotes.dropDuplicates(["quote_id"]).where(F.coalesce(F.col("yes_bid") <= F.col("yes_ask"), F.lit(True)))
    on = F.lit(True)
    for c in BAND:
        on = on & q[c].eqNullSafe(bands[f"b_{c}"])
    q = q.join(bands, on).select("quote_id", "quoted_at", *BAND, "yes_bid", "yes_ask", "fair_value", "outcome")

    p, bid, ask = F.col("fair_value"), F.col("yes_bid"), F.col("yes_ask")
    low, high = ask <= p, F.coalesce(bid >= p, F.lit(False))
    # A bid and an ask that both equal the fair value close either side and open none.
    q = q.withColumn("kind", F.when(low & high, "level").when(low, "buy").when(high, "sell")).where(F.col("kind").isNotNull())
    q = q.withColumn("trigger", F.when(F.col("kind") == "buy", ask <= p - margin).when(F.col("kind") == "sell", bid >= p + margin))
    in_order = Window.partitionBy(*BAND).orderBy("quoted_at", "quote_id")
    q = q.withColumn("starts", ~F.col("kind").eqNullSafe(F.lag("kind").over(in_order)))
    q = q.withColumn("run", F.sum(F.col("starts").cast("int")).over(in_order))

    quote, triggered = F.struct("quoted_at", "quote_id", "yes_bid", "yes_ask"), F.coalesce("trigger", F.lit(False))
    runs = q.groupBy(*BAND, "run", "kind", "fair_value", "outcome").agg(
        F.min(quote).alias("first"), F.min(F.when(triggered, quote)).alias("any"),
        F.min(F.when(triggered & ~F.col("starts"), quote)).alias("later"))
    by_run = Window.partitionBy(*BAND).orderBy("run")
    flips = F.col("any").isNotNull() & F.col("later").isNull()
    runs = runs.withColumn("flips", flips).withColumn("since", F.sum((~F.col("flips")).cast("int")).over(by_run))
    # The first row since a set run is that run itself, unless none was set yet.
    since = Window.partitionBy(*BAND, "since").orderBy("run")
    was_set = F.max(F.when(~F.col("flips"), F.col("later").isNotNull().cast("int"))).over(since)
    state = (F.coalesce(was_set, F.lit(0)) + F.sum(F.col("flips").cast("int")).over(since)) % 2
    runs = runs.withColumn("opens", state == 1)
    runs = runs.withColumns({"closing": F.coalesce(F.lag("opens").over(by_run), F.lit(False)), "exit": F.lead("first").over(by_run)})

    entry = F.when(F.col("closing"), F.col("later")).otherwise(F.col("any"))
    held = runs.where("opens").withColumn("entry", entry)
    bought = F.col("kind") == "buy"
    price = lambda quote, buying: F.when(buying, F.col(f"{quote}.yes_ask")).otherwise(F.col(f"{quote}.yes_bid"))
    held = held.select(F.col("entry.quote_id").alias("entry_quote_id"), *BAND, F.col("kind").alias("side"), "fair_value",
                       price("entry", bought).alias("entry_price"), F.col("exit.quote_id").alias("exit_quote_id"),
                       F.when(F.col("exit").isNull(), F.col("outcome")).otherwise(price("exit", ~bought)).alias("exit_price"))
    gain = F.col("exit_price") - F.col("entry_price")
    return held.withColumn("pnl", F.when(F.col("side") == "buy", gain).otherwise(-gain))


def limit_order_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions of the passive strategy on all quotes.

    Quotes come from the day before the event, so fair values use the seven days that end before it.
    """
    configure(spark)
    quotes, daily = read_table(spark, data_dir, "contract_quotes"), daily_observations(spark, data_dir)
    return limit_order_positions(quotes, band_probabilities_from(quotes, daily, gap=1), contract_outcomes_from(quotes, daily))
