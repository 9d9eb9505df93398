"""Archive responses: parallel hourly arrays per fetched window, turned into readings.

A response holds a time index ``(time, time_end, interval)`` and seven arrays bound by position to
the reading columns. Arrays are zipped and exploded in place (a narrow operation); only the final
"latest fetch wins" step shuffles, on ``(series_id, ts)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocast.functions.numeric import nan_to_null, whole_code
from thermocast.operators.dedup import latest_per_key
from thermocast.plans.hourly import READING_COLUMNS, hourly_clean, missing_counts, write_hourly_table
from thermocast.session import configure, shared
from thermocast.sources.tables import ARCHIVE_VARIABLES, read_table


def _expected_length() -> F.Column:
    h = F.col("hourly")
    return F.when(h.interval > 0, ((h.time_end - h.time) / h.interval).cast("int"))


def _array_length(i: int) -> F.Column:
    arr = F.get(F.col("hourly.variables"), i)
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))


def length_violations_from(responses: DataFrame) -> DataFrame:
    """One row per response and variable whose array length differs from the time index."""
    n = _expected_length()
    per_var = F.array(*[F.struct(F.lit(v).alias("variable"), _array_length(i).alias("actual"))
                        for i, v in enumerate(ARCHIVE_VARIABLES)])
    rows = responses.select("response_id", "series_id", n.alias("expected"), F.explode(per_var).alias("v"))
    return rows.where(F.col("expected").isNull() | (F.col("v.actual") != F.col("expected"))).select(
        "response_id", "series_id", "v.variable", F.col("expected").cast("int").alias("expected"),
        F.col("v.actual").cast("int").alias("actual"))


def archive_length_check(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Every archive array whose length differs from its time index.

    With ``strict``, raises ``ValueError`` naming one violation if there is any.
    """
    configure(spark)
    out = length_violations_from(read_table(spark, data_dir, "archive_responses"))
    if strict:
        for r in out.take(1):
            raise ValueError(f"archive response {r.response_id}: {r.variable} has {r.actual} values, expected {r.expected}")
    return out


def _is_valid() -> F.Column:
    n = _expected_length()
    cond = n.isNotNull()
    for i in range(len(ARCHIVE_VARIABLES)):
        cond = cond & (_array_length(i) == n)
    return cond


def _archive_rows(responses: DataFrame) -> DataFrame:
    """One row per value position of the valid responses, incomplete ones too."""
    valid = responses.where(_is_valid())
    arrays = [F.get(F.col("hourly.variables"), i) for i in range(len(ARCHIVE_VARIABLES))]
    zipped = valid.select("series_id", "response_id", "fetched_at", "hourly.time", "hourly.interval",
                          F.posexplode(F.arrays_zip(*arrays)).alias("pos", "v"))
    fields = {name: F.col("v").getField(str(i)) for i, name in enumerate(ARCHIVE_VARIABLES)}
    values = {m: nan_to_null(fields[m]) for m in ARCHIVE_VARIABLES[:-1]}
    values["precipitation"] = F.coalesce(values["precipitation"], F.lit(0.0))
    values["weather_code"] = whole_code(fields["weather_code"])
    return zipped.select(
        "series_id", "response_id", "fetched_at",
        F.timestamp_seconds(F.col("time") + F.col("pos") * F.col("interval")).alias("ts"),
        *[v.alias(k) for k, v in values.items()])


def archive_readings_from(responses: DataFrame) -> DataFrame:
    """Cleaned hourly rows from valid responses; the latest fetch wins per station and instant."""
    rows = _archive_rows(responses)
    cond = None
    for c in READING_COLUMNS:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    rows = rows.where(cond)
    return latest_per_key(rows, ["series_id", "ts"], ["fetched_at", "response_id"], READING_COLUMNS)


def archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned hourly row per archive station and instant."""
    configure(spark)
    return archive_readings_from(read_table(spark, data_dir, "archive_responses"))


def run_archive_ingest(spark: SparkSession, input_dir: str, output_dir: str) -> dict[str, DataFrame]:
    """Batch job: check, quarantine, explode and write archive readings as Parquet and CSV."""
    from thermocast.sources.files import write_local_csv

    configure(spark)
    responses = read_table(spark, input_dir, "archive_responses")
    length_violations_from(responses).write.mode("overwrite").parquet(f"{output_dir}/quarantine")
    readings = archive_readings_from(responses)
    write_hourly_table(readings, f"{output_dir}/hourly")
    written = spark.read.parquet(f"{output_dir}/hourly").drop("year")
    zones = responses.select("series_id", "timezone", "fetched_at", "response_id")
    tz = latest_per_key(zones, ["series_id"], ["fetched_at", "response_id"], ["timezone"])
    write_local_csv(written.join(tz, "series_id", "inner"), f"{output_dir}/csv")
    return {"hourly": written, "quarantine": spark.read.parquet(f"{output_dir}/quarantine"),
            "missing": missing_counts(_archive_rows(responses), READING_COLUMNS)}


def location_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive station: returned coordinates, zone, variables and covered time range."""
    configure(spark)
    r = read_table(spark, data_dir, "archive_responses")
    latest = F.max(F.struct("fetched_at", "response_id", "latitude", "longitude", "elevation",
                            "utc_offset_seconds", "timezone")).alias("l")
    agg = r.groupBy("series_id").agg(latest, F.count(F.lit(1)).alias("n_responses"),
                                     F.min("hourly.time").alias("t0"), F.max("hourly.time_end").alias("t1"))
    return agg.select("series_id", "l.latitude", "l.longitude", "l.elevation", "l.utc_offset_seconds",
                      "l.timezone", "n_responses", F.timestamp_seconds("t0").alias("first_time"),
                      F.timestamp_seconds("t1").alias("last_time_end"),
                      F.array(*[F.lit(v) for v in ARCHIVE_VARIABLES]).alias("variables"))


def archive_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive station: responses, windows, covered, overlapping, kept and dropped hours."""
    configure(spark)
    # Read by three branches (counts, covered hours, kept rows): keep the responses once.
    r = shared(read_table(spark, data_dir, "archive_responses"))
    per = r.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count_distinct("hourly.time", "hourly.time_end").alias("n_windows"),
        F.count_if(~_is_valid()).alias("n_invalid"))
    h = F.col("hourly")
    n = _expected_length()
    hours = (r.where(n > 0)
             .select("series_id", h.time.alias("t0"), h.time_end.alias("t1"),
                     F.explode(F.sequence(F.lit(0), n - 1)).alias("i"), h.interval.alias("step"))
             .select("series_id", "t0", "t1", (F.col("t0") + F.col("i") * F.col("step")).alias("instant"))
             .distinct())
    per_instant = hours.groupBy("series_id", "instant").agg(F.count(F.lit(1)).alias("n_win"))
    cov = per_instant.groupBy("series_id").agg(F.count(F.lit(1)).alias("hours_covered"),
                                               F.count_if(F.col("n_win") >= 2).alias("hours_overlapping"))
    kept = archive_readings_from(r).groupBy("series_id").agg(F.count(F.lit(1)).alias("hours_kept"))
    out = per.join(cov, "series_id", "left").join(kept, "series_id", "left")
    z = F.lit(0).cast("long")
    return out.select(
        "series_id", "n_responses", "n_windows", "n_invalid",
        F.coalesce("hours_covered", z).alias("hours_covered"),
        F.coalesce("hours_overlapping", z).alias("hours_overlapping"),
        F.coalesce("hours_kept", z).alias("hours_kept"),
        (F.coalesce("hours_covered", z) - F.coalesce("hours_kept", z)).alias("hours_dropped"))


def combined_readings_from(archive: DataFrame, upload: DataFrame) -> DataFrame:
    rows = (archive.withColumn("source", F.lit("archive")).withColumn("__p", F.lit(0))
            .unionByName(upload.withColumn("source", F.lit("upload")).withColumn("__p", F.lit(1))))
    return latest_per_key(rows, ["series_id", "ts"], ["__p"], READING_COLUMNS + ["source"])


def all_station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and uploaded readings in one hourly table; the upload wins on a shared instant."""
    configure(spark)
    return combined_readings_from(archive_ingest(spark, data_dir), hourly_clean(spark, data_dir))


def run_all_station_readings(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Batch job: write the combined table as Parquet partitioned by year and read it back."""
    write_hourly_table(all_station_readings(spark, input_dir), output_dir)
    return spark.read.parquet(output_dir).drop("year")

