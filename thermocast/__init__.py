"""thermocast: weather time-series cleaning, feature engineering and forecasting on Spark.

The package is organised by role:

* ``functions``  column expressions (time parsing, local days, numeric parsing, calendar terms)
* ``sources``    readers and writers for landed tables, CSV/Parquet/JSON sinks, model stores
* ``operators``  reusable DataFrame -> DataFrame building blocks (dedup, windows, rollups, splits, metrics)
* ``plans``      the jobs themselves, each a function of ``(spark, data_dir)`` returning a DataFrame
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
