"""Explicit schemas and readers for the landed tables.

Every scan names its schema, so a drifting file fails loudly instead of silently changing types,
and Catalyst can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from thermocast.session import spread_shuffles

# The six numeric measures of an hourly reading, in the order the archive binds its arrays.
MEASURES = [
    "temperature_2m",
    "relative_humidity_2m",
    "dew_point_2m",
    "precipitation",
    "wind_speed_10m",
    "apparent_temperature",
]
CODE = "weather_code"
# Archive arrays bind by position to these seven names.
ARCHIVE_VARIABLES = MEASURES + [CODE]

HOURLY_OBS_SCHEMA = T.StructType(
    [T.StructField("series_id", T.StringType()), T.StructField("date", T.StringType())]
    + [T.StructField(m, T.StringType()) for m in ARCHIVE_VARIABLES]
    + [T.StructField("source_file", T.StringType()), T.StructField("ingested_at", T.TimestampType())]
)

ARCHIVE_RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("elevation", T.DoubleType()),
    T.StructField("utc_offset_seconds", T.IntegerType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("hourly", T.StructType([
        T.StructField("time", T.LongType()),
        T.StructField("time_end", T.LongType()),
        T.StructField("interval", T.IntegerType()),
        T.StructField("variables", T.ArrayType(T.ArrayType(T.DoubleType()))),
    ])),
    T.StructField("fetched_at", T.TimestampType()),
])

STATIONS_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("elevation_m", T.DoubleType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("zone_id", T.StringType()),
    T.StructField("zone_weight", T.DoubleType()),
    T.StructField("feed", T.StringType()),
    T.StructField("opened_on", T.DateType()),
])

ZONES_SCHEMA = T.StructType([
    T.StructField("zone_id", T.StringType()),
    T.StructField("zone_name", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("base_temp_f", T.DoubleType()),
])

FORECAST_RUNS_SCHEMA = T.StructType([
    T.StructField("forecast_id", T.LongType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("issued_at", T.TimestampType()),
    T.StructField("valid_day", T.DateType()),
    T.StructField("lead_days", T.IntegerType()),
    T.StructField("tmax_f", T.DoubleType()),
    T.StructField("tmin_f", T.DoubleType()),
    T.StructField("tavg_f", T.DoubleType()),
    T.StructField("precip_in", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()),
])

MARKET_BARS_SCHEMA = T.StructType([
    T.StructField("bar_id", T.LongType()),
    T.StructField("market", T.StringType()),
    T.StructField("trade_day", T.DateType()),
    T.StructField("settle", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
])

CONTRACT_QUOTES_SCHEMA = T.StructType([
    T.StructField("quote_id", T.LongType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("event_day", T.DateType()),
    T.StructField("measure", T.StringType()),
    T.StructField("band_low_f", T.DoubleType()),
    T.StructField("band_high_f", T.DoubleType()),
    T.StructField("yes_bid", T.DoubleType()),
    T.StructField("yes_ask", T.DoubleType()),
    T.StructField("quoted_at", T.TimestampType()),
])

SCHEMAS = {
    "hourly_obs": HOURLY_OBS_SCHEMA,
    "archive_responses": ARCHIVE_RESPONSE_SCHEMA,
    "stations": STATIONS_SCHEMA,
    "zones": ZONES_SCHEMA,
    "forecast_runs": FORECAST_RUNS_SCHEMA,
    "market_bars": MARKET_BARS_SCHEMA,
    "contract_quotes": CONTRACT_QUOTES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a table below a data folder: ``<dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """The folder to stream a table from, and the file name to look for there if the table is a single file."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return (data_dir, path.getName()) if fs.getFileStatus(path).isFile() else (table_path(data_dir, name), None)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its explicit schema."""
    spread_shuffles(spark, table_path(data_dir, name))
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
