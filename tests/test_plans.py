"""Physical-plan properties the jobs rely on at scale."""

from thermocast.plans import hourly


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_combines_before_the_shuffle(spark, sf0001):
    p = _plan(hourly.hourly_clean(spark, sf0001))
    lines = p.splitlines()
    aggs = [i for i, line in enumerate(lines) if "Aggregate" in line]
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert len(aggs) >= 2 and exchanges and min(aggs) < min(exchanges) < max(aggs)
