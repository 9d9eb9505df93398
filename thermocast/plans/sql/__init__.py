"""Reference SQL (DuckDB dialect) stating what several deterministic jobs return.

Each statement reads the landed tables registered as views under their own names; statements
that build on the cleaned or daily tables are composed with them as common table expressions.
The test suite compares the Spark jobs with these statements.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text()


def _with(body: str, **ctes: str) -> str:
    parts = ",\n".join(f"{k} AS (\n{v}\n)" for k, v in ctes.items())
    body = body.strip()
    if body.upper().startswith("WITH "):
        return f"WITH {parts},\n{body[5:]}"
    return f"WITH {parts}\n{body}"


def _strip(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--")).strip()


CLEAN = _strip(_text("cleaned_hourly_readings.sql"))
DAILY = _with(_strip(_text("daily_station_observations.sql")), clean=CLEAN)

FEATURES = _with(_strip(_text("daily_features_and_labels.sql")), daily=DAILY)
DEGREE_DAYS = _with(_strip(_text("station_degree_days.sql")), daily=DAILY)
HOLDOUT_FULL = _with("SELECT f.*, h.row_number, h.n_rows, h.split FROM features f JOIN holdout h USING (series_id, day)",
                     features=FEATURES, holdout=_with(_strip(_text("daily_holdout_roles.sql")), features=FEATURES))
ANOM = _with(_strip(_text("day_of_year_departures.sql")), daily=DAILY)
ALIGNED = _with(_strip(_text("forecasts_known_in_time.sql")), daily=DAILY)
ENSEMBLE = _strip(_text("model_ensemble_means.sql"))
ARCHIVE = _strip(_text("archive_hourly_readings.sql"))
NORMALS = _with(_strip(_text("day_of_year_normals.sql")), daily=DAILY)

ORACLES = {
    "hourly_clean": CLEAN,
    "daily_observations": DAILY,
    "persistence_slice": _with(_strip(_text("persistence_errors.sql")), daily=DAILY),
    "degree_days": DEGREE_DAYS,
    "daily_feature_matrix": FEATURES,
    "daily_time_holdout": _with(_strip(_text("daily_holdout_roles.sql")), features=FEATURES),
    "contract_outcomes": _with(_strip(_text("band_settlements.sql")), daily=DAILY),
    "climatology_anomaly": _with(_strip(_text("day_of_year_departures.sql")), daily=DAILY),
    "zone_weather_index": _with(_strip(_text("zone_degree_day_index.sql")), dd=DEGREE_DAYS),
    "hourly_gap_report": _with(_strip(_text("reading_gaps.sql")), clean=CLEAN),
    "archive_ingest": ARCHIVE,
    "archive_coverage": _with(_strip(_text("archive_hour_coverage.sql")), kept=ARCHIVE),
    "all_station_readings": _with(_strip(_text("combined_station_readings.sql")), arch=ARCHIVE, clean=CLEAN),
    "location_metadata": _strip(_text("archive_station_metadata.sql")),
    "baseline_score_report": _with(_strip(_text("persistence_baseline_errors.sql")), holdout=HOLDOUT_FULL),
    "climatology_baseline_score": _with(_strip(_text("climatology_forecast_errors.sql")), holdout=HOLDOUT_FULL),
    "climatology_normals": _with(_strip(_text("day_of_year_normals.sql")), daily=DAILY),
    "series_extent": _with(_strip(_text("station_reading_extent.sql")), clean=CLEAN),
    "market_next_day_returns": _strip(_text("market_settle_returns.sql")),
    "market_feature_table": _with(_strip(_text("market_weather_features.sql")),
                                  rets=_strip(_text("market_settle_returns.sql")),
                                  sur=_with(_strip(_text("degree_day_surprises.sql")), ens=ENSEMBLE, normals=NORMALS)),
    "archive_length_check": _strip(_text("archive_array_mismatches.sql")),
}
