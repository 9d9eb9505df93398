"""Positions of the passive strategy against a plain loop over made-up quotes."""

import datetime as dt
import random

import pytest

from thermocast.plans.limit_orders import limit_order_positions

DAY = dt.date(2024, 6, 10)
QUOTES = "quote_id long, series_id string, event_day date, measure string, band_low_f double, band_high_f double, quoted_at timestamp, yes_bid double, yes_ask double"
BAND = "series_id string, event_day date, measure string, band_low_f double, band_high_f double"


def replay(quotes, fair, outcome, margin=0.05):
    """Entry, side, exit, exit price and gain of each position of one band."""
    held, done = None, []
    for number, bid, ask in quotes:
        if bid is not None and bid > ask:
            continue
        if held is None:
            if ask <= fair - margin:
                held = (number, "buy", ask)
            elif bid is not None and bid >= fair + margin:
                held = (number, "sell", bid)
        elif held[1] == "buy" and bid is not None and bid >= fair:
            done.append((*held, number, bid, bid - held[2]))
            held = None
        elif held[1] == "sell" and ask <= fair:
            done.append((*held, number, ask, held[2] - ask))
            held = None
    if held:
        gain = None if outcome is None else (outcome - held[2]) * (1 if held[1] == "buy" else -1)
        done.append((*held, None, outcome, gain))
    return done


def run(spark, bands):
    """``bands`` maps a band's lower bound to its fair value, outcome and quotes."""
    at = dt.datetime(2024, 6, 9)
    rows = [(n, "s", DAY, "tmax", low, None, at + dt.timedelta(minutes=k), bid, ask)
            for low, (_, _, quotes) in bands.items() for k, (n, bid, ask) in enumerate(quotes)]
    random.Random(1).shuffle(rows)
    fair = spark.createDataFrame([("s", DAY, "tmax", low, None, band[0]) for low, band in bands.items()], f"{BAND}, prob double")
    outcomes = spark.createDataFrame([("s", DAY, "tmax", low, None, band[1]) for low, band in bands.items()], f"{BAND}, outcome int")
    got = limit_order_positions(spark.createDataFrame(rows + rows[:2], QUOTES), fair, outcomes).collect()
    return sorted((r.entry_quote_id, r.side, r.entry_price, r.exit_quote_id, r.exit_price, r.pnl) for r in got)


def test_a_band_opens_closes_reopens_and_settles(spark):
    quotes = [(1, 0.48, 0.50), (2, 0.40, 0.44), (3, 0.42, 0.46), (4, 0.56, 0.58), (5, 0.57, 0.60), (6, None, 0.49), (7, 0.60, 0.40),
              (8, 0.30, 0.35)]
    # Bought at 2, closed at 4, which opens nothing; sold at 5, closed at 6; 7 is crossed; bought at 8, settled.
    assert run(spark, {None: (0.5, 1, quotes)}) == [
        (2, "buy", 0.44, 4, 0.56, pytest.approx(0.12)), (5, "sell", 0.57, 6, 0.49, pytest.approx(0.08)), (8, "buy", 0.35, None, 1.0, pytest.approx(0.65))]


def test_random_quotes_match_a_loop(spark):
    draw = random.Random(7)
    bands, number = {}, 0
    for band in range(60):
        quotes = []
        for _ in range(draw.choice([0, 1, 3, 12, 40])):
            number += 1
            middle = draw.choice([0.4, 0.44, 0.45, 0.5, 0.55, 0.56, 0.6])
            quotes.append((number, draw.choice([None, middle, middle - 0.05, middle + 0.05]), middle))
        bands[float(band)] = (0.5, draw.choice([0, 1, None]), quotes)
    want = sorted(p for fair, outcome, quotes in bands.values() for p in replay(quotes, fair, outcome))
    got = run(spark, bands)
    assert [g[:5] for g in got] == [w[:5] for w in want] and len(want) > 60
    assert [g[5] for g in got] == [w[5] if w[5] is None else pytest.approx(w[5]) for w in want]


def test_a_band_without_a_fair_value_never_trades(spark):
    assert run(spark, {1.0: (None, 1, [(1, 0.1, 0.2)]), 2.0: (0.5, 1, [(2, 0.1, 0.2)])}) == [(2, "buy", 0.2, None, 1.0, pytest.approx(0.8))]
