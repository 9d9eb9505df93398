"""What one task reads doesn't grow with the tables."""

import os

from thermocast import session
from thermocast.session import SCAN_BYTES, configure
from thermocast.sources.tables import read_table


def test_scans_are_cut_small_unless_the_session_names_a_size(spark):
    key = "spark.sql.files.maxPartitionBytes"
    fresh = spark.newSession()
    configure(fresh)
    assert int(fresh.conf.get(key)) == SCAN_BYTES
    fresh.conf.set(key, "1m")
    configure(fresh)
    assert fresh.conf.get(key) == "1m"


def test_shuffles_get_more_partitions_with_a_larger_table(spark, sf0001, monkeypatch):
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    fresh = spark.newSession()
    read_table(fresh, sf0001, "hourly_obs")
    assert fresh.conf.get(key, None) is None
    size = os.path.getsize(f"{sf0001}/hourly_obs.parquet")
    monkeypatch.setattr(session, "SCAN_BYTES", size // 20)
    read_table(fresh, sf0001, "hourly_obs")
    assert int(fresh.conf.get(key)) in (20, 21)
    fresh.conf.set(key, "50")
    read_table(fresh, sf0001, "hourly_obs")
    assert fresh.conf.get(key) == "50"
