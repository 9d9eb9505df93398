"""Archive records that the reader skips by their headers."""

import pytest
from pyspark.sql import functions as F

from thermocast.llm import warc
from thermocast.llm.workspace import Workspace


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    """Three pages; the record of page 2 claims a digest that its payload doesn't have."""
    path = str(tmp_path_factory.mktemp("archives"))
    pages = spark.createDataFrame([(1, "http://a.example/1", "one"), (2, "http://b.example/2", "two"), (3, "http://a.example/3", "one")],
                                  "page_id long, url string, html string")
    records = warc.page_records(pages, Workspace(spark, "test"))
    false = F.when(F.col("target_uri").contains("b.example"), "A" * 32).otherwise(F.col("payload_digest"))
    warc.write_archives(records.withColumn("payload_digest", false), path)
    return path


def uris(records):
    return sorted(r["target_uri"] for r in records.select("target_uri").collect())


def test_unwanted_payloads_are_not_decoded(spark, archives):
    assert spark.conf.get("spark.sql.python.filterPushdown.enabled", "false") == "false"
    with pytest.raises(Exception, match="does not have the digest"):
        warc.read_archives(spark, archives).collect()
    assert uris(warc.read_archives(spark, archives, prefixes={"target_uri": "http://a."})) == ["http://a.example/1", "http://a.example/3"]
    assert uris(warc.read_archives(spark, archives, only={"record_type": ["revisit"]})) == ["http://a.example/3"]
    assert uris(warc.read_archives(spark, archives, only={"record_type": []})) == []


def test_conditions_on_other_columns_are_refused(spark, archives):
    with pytest.raises(Exception, match="no header column is named payload"):
        warc.read_archives(spark, archives, only={"payload": ["one"]}).collect()
