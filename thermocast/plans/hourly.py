"""Landed hourly lines: parsing, cleaning, quarantine and health reports.

``hourly_clean`` is the typed reading table every other hourly and daily job starts from. Lines
are parsed with column expressions only (no Python per row), deduplicated with a partial
aggregate on ``(series_id, ts)`` and cleaned after the winner is chosen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermocast.functions.numeric import parse_code, parse_decimal
from thermocast.functions.timefn import hours_in_local_day, local_day, parse_instant
from thermocast.operators.dedup import latest_per_key
from thermocast.operators.joins import bounded_broadcast
from thermocast.operators.rollup import densify_days
from thermocast.session import configure, shared
from thermocast.sources.tables import CODE, MEASURES, read_table

READING_COLUMNS = MEASURES + [CODE]
HOURLY_SCHEMA = T.StructType(
    [T.StructField("series_id", T.StringType()), T.StructField("ts", T.TimestampType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
    + [T.StructField(CODE, T.ShortType())]
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed view of landed lines: ``ts`` (NULL when unreadable) and parsed measures."""
    parsed = {m: parse_decimal(m) for m in MEASURES}
    parsed[CODE] = parse_code(CODE)
    return lines.select("series_id", F.col("date").alias("date_text"), parse_instant("date").alias("ts"),
                        *[v.alias(k) for k, v in parsed.items()], "source_file", "ingested_at")


def clean_readings(parsed: DataFrame) -> DataFrame:
    """One reading per ``(series_id, ts)`` from parsed lines.

    The latest ``ingested_at`` wins, then the greatest ``source_file``; exact repeats collapse.
    Afterwards a missing precipitation becomes 0.0 and winners missing any other value are dropped,
    even when an older line for the same instant was complete.
    """
    readable = parsed.where(F.col("ts").isNotNull())
    winners = latest_per_key(readable, ["series_id", "ts"], ["ingested_at", "source_file"], READING_COLUMNS)
    filled = winners.withColumn("precipitation", F.coalesce("precipitation", F.lit(0.0)))
    required = [c for c in READING_COLUMNS if c != "precipitation"]
    cond = None
    for c in required:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return filled.where(cond).select("series_id", "ts", *READING_COLUMNS)


def quarantine_lines(parsed: DataFrame) -> DataFrame:
    """Landed lines whose time cannot be read, with the reason."""
    reason = (F.when(F.col("date_text").isNull(), "missing date")
              .when(F.trim("date_text") == "", "empty date")
              .otherwise("unreadable date"))
    return parsed.where(F.col("ts").isNull()).select(
        "series_id", F.col("date_text").alias("date"), "source_file", "ingested_at", reason.alias("reason"))


def hourly_clean_from(lines: DataFrame) -> DataFrame:
    return clean_readings(parse_lines(lines))


def hourly_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, deduplicated, cleaned hourly readings: one row per station and instant."""
    configure(spark)
    return hourly_clean_from(read_table(spark, data_dir, "hourly_obs"))


def hourly_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return quarantine_lines(parse_lines(read_table(spark, data_dir, "hourly_obs")))


def missing_counts(df: DataFrame, columns=None) -> DataFrame:
    """Missing values per column, as ``(column, n_missing)`` rows from one aggregate."""
    columns = list(columns or [c for c in df.columns])
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = F.expr("stack({}, {})".format(len(columns), ", ".join(f"'{c}', `{c}`" for c in columns)))
    return row.select(stack.alias("column", "n_missing"))


def write_hourly_table(df: DataFrame, path: str) -> None:
    """Write hourly readings as Parquet partitioned by year of ``ts``, replacing the folder."""
    (df.withColumn("year", F.year("ts")).write.mode("overwrite").partitionBy("year").parquet(path))


def run_hourly_clean(spark: SparkSession, input_dir: str, output_dir: str) -> dict[str, DataFrame]:
    """Batch job: clean landed lines, write the table and the quarantine, report missing counts.

    Returns the missing-value counts of the winners before the drop, the written table and the
    quarantined lines, each read back from storage.
    """
    configure(spark)
    parsed = shared(parse_lines(read_table(spark, input_dir, "hourly_obs")))
    readable = parsed.where(F.col("ts").isNotNull())
    winners = latest_per_key(readable, ["series_id", "ts"], ["ingested_at", "source_file"], READING_COLUMNS)
    report = missing_counts(winners, READING_COLUMNS)
    write_hourly_table(clean_readings(parsed), f"{output_dir}/hourly")
    quarantine_lines(parsed).write.mode("overwrite").parquet(f"{output_dir}/quarantine")
    return {
        "missing_before_drop": report,
        "hourly": spark.read.parquet(f"{output_dir}/hourly"),
        "quarantine": spark.read.parquet(f"{output_dir}/quarantine"),
    }


def station_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(series_id, timezone)`` of every station, broadcast after a size check."""
    return bounded_broadcast(read_table(spark, data_dir, "stations").select("series_id", "timezone"))


def with_local_day(readings: DataFrame, zones: DataFrame, ts: str = "ts", day: str = "day") -> DataFrame:
    """Attach the local calendar day; readings of series without a station row are left out."""
    return readings.join(zones, "series_id", "inner").withColumn(day, local_day(ts, "timezone"))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and column, landed lines whose time or measure is missing or unparsable."""
    configure(spark)
    parsed = parse_lines(read_table(spark, data_dir, "hourly_obs"))
    cols = ["date"] + READING_COLUMNS
    checks = {"date": F.col("ts").isNull()}
    checks.update({c: F.col(c).isNull() for c in READING_COLUMNS})
    agg = parsed.groupBy("series_id").agg(F.count(F.lit(1)).alias("n_lines"),
                                          *[F.count_if(v).alias(k) for k, v in checks.items()])
    stack = F.expr("stack({}, {})".format(len(cols), ", ".join(f"'{c}', `{c}`" for c in cols)))
    return agg.select("series_id", stack.alias("column", "n_missing"), "n_lines").select(
        "series_id", "column", "n_lines", F.col("n_missing").cast("long"))


def reading_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station instants landed more than once, and whether later lines changed the values."""
    configure(spark)
    parsed = parse_lines(read_table(spark, data_dir, "hourly_obs")).where(F.col("ts").isNotNull())
    tup = F.to_json(F.struct(*[F.col(c) for c in READING_COLUMNS]))
    lines = parsed.select("series_id", "ts", "ingested_at", tup.alias("tuple"))
    per = lines.groupBy("series_id", "ts").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("tuple").alias("n_versions"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.min(F.struct("ingested_at", "tuple")).alias("__first"),
        F.max(F.struct("ingested_at", "tuple")).alias("__last"),
    )
    return per.where(F.col("n_lines") >= 2).select(
        "series_id", "ts", "n_lines", "n_versions", "first_ingested_at", "last_ingested_at",
        (F.col("__first.tuple") != F.col("__last.tuple")).alias("corrected"))


def hourly_gap_report(spark: SparkSession, data_dir: str, threshold_s: int = 3600) -> DataFrame:
    """Gaps longer than ``threshold_s`` between consecutive cleaned readings of each station."""
    from thermocast.operators.gaps import consecutive_gaps

    return consecutive_gaps(hourly_clean(spark, data_dir), "series_id", "ts", threshold_s)


def series_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: readings, first and last instants and their local days."""
    configure(spark)
    readings = hourly_clean(spark, data_dir).select("series_id", "ts")
    agg = readings.groupBy("series_id").agg(F.count(F.lit(1)).alias("n_rows"), F.min("ts").alias("first_ts"),
                                            F.max("ts").alias("last_ts"))
    zones = station_zones(spark, data_dir)
    return agg.join(zones, "series_id", "inner").select(
        "series_id", "n_rows", "first_ts", "last_ts",
        local_day("first_ts", "timezone").alias("first_day"), local_day("last_ts", "timezone").alias("last_day"))


def daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and local day: clock hours, hours with a reading, readings and landed lines."""
    configure(spark)
    zones = station_zones(spark, data_dir)
    lines = parse_lines(read_table(spark, data_dir, "hourly_obs")).where(F.col("ts").isNotNull())
    # One aggregate per instant gives both the reading that counts and the lines that landed for it.
    winner = F.max(F.struct("ingested_at", "source_file", *READING_COLUMNS))
    instants = with_local_day(lines.groupBy("series_id", "ts").agg(winner.alias("winner"), F.count(F.lit(1)).alias("n_lines")), zones)
    needed = F.array(*[F.col("winner")[c].cast("double") for c in READING_COLUMNS if c != "precipitation"])
    kept = ~F.exists(needed, lambda c: c.isNull())
    days = instants.groupBy("series_id", "timezone", "day").agg(
        F.count_distinct(F.when(kept, F.date_trunc("hour", "ts"))).cast("int").alias("hours_with_reading"),
        F.count_if(kept).alias("n_readings"), F.sum("n_lines").alias("n_lines"))
    # Days count from the first to the last one with a reading.
    series, read = Window.partitionBy("series_id"), F.when(F.col("n_readings") > 0, F.col("day"))
    days = days.select("*", F.min(read).over(series).alias("first"), F.max(read).over(series).alias("last"))
    days = days.where(F.col("day").between(F.col("first"), F.col("last"))).drop("first", "last")
    full = densify_days(days, ["series_id", "timezone"], "day", {"hours_with_reading": 0, "n_readings": 0, "n_lines": 0})
    return full.select("series_id", "day", hours_in_local_day("day", "timezone").alias("hours_in_day"), "hours_with_reading", "n_readings",
                       "n_lines").withColumn("complete", F.col("hours_with_reading") == F.col("hours_in_day"))
