"""Forecasts, their backtests and experiment tests against plain loops over the same rows."""

import collections
import math

import numpy as np
import pytest

from sparkstats.plans import ads, flights
from sparkstats.plans.expected_sql import expected_sql
from tests.oracle import data_dir, duck

SF = "sf0.01"


def test_departure_forecast_matches_a_loop(spark):
    days = duck("SELECT origin, try_cast(printf('%04d-%02d-%02d', year, month, dayofmonth) AS DATE) AS day, count(*) AS n FROM flights GROUP BY ALL", data_dir(SF))
    days = days.dropna()
    last, expected = days.day.max(), {}
    for origin, own in days.groupby("origin"):
        count = {(last - d).days: n for d, n in zip(own.day, own.n)}
        y = [count.get(k, 0) for k in range(max(count), -1, -1)]
        best = None
        for alpha in (k / 10 for k in range(1, 10)):
            level, error = {}, 0.0
            for t, value in enumerate(y):
                e = value - level.get(t % 7, value)
                level[t % 7] = level.get(t % 7, value) + alpha * e
                error += e * e
            if best is None or round(error, 6) < best[0]:
                best = round(error, 6), alpha, level
        expected[origin] = best[1], [best[2].get((len(y) + k) % 7) for k in range(7)]
    found = collections.defaultdict(list)
    for r in sorted(flights.airport_departure_forecast(spark, data_dir(SF)).collect()):
        assert r.alpha == expected[r.origin][0]
        found[r.origin].append(r.forecast)
    assert found.keys() == expected.keys()
    for origin, (_, values) in expected.items():
        assert [v is None for v in found[origin]] == [v is None for v in values]
        assert [v for v in found[origin] if v is not None] == pytest.approx([v for v in values if v is not None])


def test_weekdays_without_a_value_have_no_level():
    alpha, levels = flights.weekly_smoothing(np.array([3.0, 5.0]))
    assert alpha == 0.1 and levels[:2].tolist() == [3, 5] and np.isnan(levels[2:]).all()


def test_experiment_tags_match_a_loop(spark):
    lines = duck(expected_sql()["ad_lines_parse"], data_dir(SF))
    shows, clicks = collections.Counter(), collections.Counter()
    for text, click in zip(lines.tags, lines.click):
        for tag in {t.strip(" ") for t in (text or "").split(",")} - {"", "-"}:
            shows[tag] += 1
            clicks[tag] += int(click == 1)
    n, hits = len(lines), int((lines.click == 1).sum())
    found = {r.tag: r for r in ads.ad_experiment_tests(spark, data_dir(SF)).collect()}
    assert {t: (r.shows, r.clicks, r.rest_shows, r.rest_clicks) for t, r in found.items()} == {
        t: (shows[t], clicks[t], n - shows[t], hits - clicks[t]) for t in shows}
    for t, r in found.items():
        z = (clicks[t] / shows[t] - (hits - clicks[t]) / (n - shows[t])) / math.sqrt(hits / n * (1 - hits / n) * (1 / shows[t] + 1 / (n - shows[t])))
        assert r.z == pytest.approx(z) and r.p_value == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), abs=1e-9)
