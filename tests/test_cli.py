"""The command-line entry points, driven in-process on the smallest tables."""

import os

from thermocast import cli


def test_clean_and_archive_write_tables(spark, sf0001, tmp_dir, capsys):
    cli.main(["clean", "--input", sf0001, "--output", os.path.join(tmp_dir, "clean")])
    assert spark.read.parquet(os.path.join(tmp_dir, "clean", "hourly")).count() > 0
    assert os.path.isdir(os.path.join(tmp_dir, "clean", "quarantine"))
    cli.main(["archive", "--input", sf0001, "--output", os.path.join(tmp_dir, "archive")])
    assert spark.read.parquet(os.path.join(tmp_dir, "archive", "hourly")).count() > 0
    csv = spark.read.option("header", True).csv(os.path.join(tmp_dir, "archive", "csv"))
    assert "date" in csv.columns
    assert "n_missing" in capsys.readouterr().out
