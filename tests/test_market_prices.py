"""Band prices and edges of one made-up contract, worked out by hand."""

import datetime as dt
from statistics import NormalDist, mean, stdev

import pytest

from thermocast.plans import markets

DAY = dt.date(2024, 6, 10)
HIGHS = [70.0, 72.0, 75.0, 71.0, 69.0, 74.0, 73.0]
QUOTES = "quote_id long, series_id string, event_day date, measure string, band_low_f double, band_high_f double, quoted_at timestamp, yes_bid double, yes_ask double"


@pytest.fixture(scope="module")
def quotes(spark):
    at = dt.datetime(2024, 6, 9, 20)
    rows = [(1, "s", DAY, "tmax", None, 70.0, at, 0.1, 0.2), (2, "s", DAY, "tmax", 70.0, 74.0, at, 0.5, 0.6),
            (3, "s", DAY, "tmax", 74.0, None, at, 0.4, 0.3), (4, "t", DAY, "tmax", 70.0, 74.0, at, None, 0.6)]
    return spark.createDataFrame(rows + rows[:1], QUOTES)


@pytest.fixture(scope="module")
def daily(spark):
    """Seven days before the event, the event itself, and one day too old to count."""
    days = [(DAY - dt.timedelta(k + 1), high) for k, high in enumerate(HIGHS)] + [(DAY, 74.0), (DAY - dt.timedelta(8), 0.0)]
    return spark.createDataFrame([("s", day, high, 50.0) for day, high in days], "series_id string, day date, tmax_f double, tmin_f double")


def test_bands_are_priced_by_the_last_seven_days(quotes, daily):
    got = {(r.series_id, r.band_low_f): r for r in markets.band_probabilities_from(quotes, daily).collect()}
    below = NormalDist(mean(HIGHS), stdev(HIGHS)).cdf
    want = {None: below(70), 70.0: below(74) - below(70), 74.0: 1 - below(74)}
    for low, prob in want.items():
        assert (got["s", low].n_days, got["s", low].mu) == (7, pytest.approx(mean(HIGHS)))
        assert got["s", low].prob == pytest.approx(prob, abs=1e-6)
    assert (got["t", 70.0].n_days, got["t", 70.0].prob) == (0, None)


def test_edges_compare_the_price_with_the_middle_of_the_quote(quotes, daily):
    prices = markets.band_probabilities_from(quotes, daily)
    prob = {(r.series_id, r.band_low_f): r.prob for r in prices.collect()}
    rows = markets.quote_edges_from(quotes, prices).collect()
    got = {r.quote_id: r for r in rows}
    assert len(rows) == 4
    assert got[1].edge == pytest.approx(prob["s", None] - 0.15) and got[2].edge == pytest.approx(prob["s", 70.0] - 0.55)
    assert (got[3].crossed, got[3].mid, got[3].edge) == (True, None, None)
    assert (got[4].mid, got[4].edge) == (None, None)


def test_a_band_holds_its_lower_bound_alone(quotes, daily):
    got = {(r.series_id, r.band_low_f): r.outcome for r in markets.contract_outcomes_from(quotes, daily).collect()}
    assert got == {("s", None): 0, ("s", 70.0): 0, ("s", 74.0): 1, ("t", 70.0): None}
