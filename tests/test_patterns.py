"""Change points against a search over all splits, and modes against numpy."""

from __future__ import annotations

import datetime as dt
import time
from itertools import combinations

import numpy as np
import pytest

from heliomap.operators import patterns
from heliomap.sources.tables import read_table


def test_segments_equal_a_search_over_all_splits():
    rng = np.random.default_rng(3)
    for trial in range(60):
        n = int(rng.integers(1, 11))
        x = np.round(rng.normal(0, 0.2, n) + (np.arange(n) > n // 2) * rng.integers(0, 3), int(rng.integers(0, 3)))
        penalty = float(rng.choice([0, 0.1, 1]))
        cost = lambda starts: sum(((p - p.mean()) ** 2).sum() + penalty for p in np.split(x, starts[1:]))
        options = [(0, *inner) for size in range(n) for inner in combinations(range(1, n), size)]
        least = min(map(cost, options))
        found = tuple(patterns.segment_starts(x, penalty))
        assert cost(found) == pytest.approx(least, abs=1e-9)
        assert len(found) == min(len(o) for o in options if cost(o) <= least + 1e-9)


def test_segments_of_long_series_equal_a_search_that_drops_nothing():
    rng = np.random.default_rng(5)
    for steps in (0, 3):
        x = rng.normal(0, 0.2, 150) + np.repeat(rng.normal(0, steps, 5), 30)
        sse = lambda a, b: ((x[a:b] - x[a:b].mean()) ** 2).sum()
        best, starts = [0.0], [()]
        for end in range(1, len(x) + 1):
            cost, at = min((best[at] + sse(at, end) + 0.5, at) for at in range(end))
            best.append(cost)
            starts.append((*starts[at], at))
        assert tuple(patterns.segment_starts(x, 0.5)) == starts[-1]


def test_dropped_starts_keep_the_search_short():
    """A steady series has no shift that would rule out earlier starts by cost alone."""
    x = np.random.default_rng(6).normal(0, 0.2, 20_000)
    began = time.process_time()
    assert patterns.segment_starts(x, 3 * np.log(len(x)) * 0.04) == [0]
    assert time.process_time() - began < 2


def made_up_tables(spark, series):
    at = dt.datetime(2030, 1, 1)
    return (spark.createDataFrame([(s, y, at, v) for s, y, v in series], "site_id long, year int, delivered_at timestamp, ghi array<smallint>"),
            spark.createDataFrame([(s,) for s in {s for s, _, _ in series} - {99}], "site_id long"),
            spark.createDataFrame([(y, 2.0 if y < 2015 else 0.0, 365) for y in range(2005, 2016)], "year int, scale_factor double, n_steps int"))


def test_change_points_find_a_recalibrated_site(spark):
    season = lambda n: 200 + 100 * np.sin(np.arange(n) / 58)
    noise = np.random.default_rng(1).normal(1, 0.02, 400)
    year = lambda n, cut, factor: [int(v * f * (1 if i < cut else factor)) for i, (v, f) in enumerate(zip(season(n), noise))]
    series = [(1, 2007, year(365, 400, 1)), (1, 2008, year(370, 100, 1.5)), (1, 2009, year(365, 0, 1.5)), (2, 2007, [None, 5]), (3, 2007, None),
              (4, 2007, []), (5, 2007, [0, 0, 0]), (6, 2015, [1, 2]), (99, 2007, [1, 2])]
    found = {}
    for r in patterns.irradiance_change_points(*made_up_tables(spark, series)).orderBy("site_id", "segment").collect():
        found.setdefault(r.site_id, []).append(r)
    assert found.keys() == {1, 2, 5}
    # The new level also moves the usual reading of the days after 10 April, so the year before has a step there too.
    assert {dt.date(2007, 1, 1), dt.date(2007, 4, 10), dt.date(2008, 4, 10)} <= {r.first_date for r in found[1]}
    assert found[1][-1].last_date == dt.date(2009, 12, 31) and sum(r.n_days for r in found[1]) == 365 + 366 + 365
    assert (found[2][0].first_date, found[2][0].n_days, found[2][0].level) == (dt.date(2007, 1, 2), 1, 1.0) and len(found[5]) == 1


def test_modes_equal_numpy(spark, sf001):
    tables = [read_table(spark, sf001, n) for n in ("ghi_series", "grid_sites", "irradiance_files")]
    rows = []
    for r in patterns.current_series(*tables).where("ghi is not null").collect():
        leap = r.year % 4 == 0
        values = r.ghi[:366 if leap else 365]
        values = values[:59] + values[60:] if leap else values
        if len(values) == 365 and None not in values:
            rows.append(np.array(values) / r.scale_factor)
    centred = np.array(rows) - np.mean(rows, axis=0)
    _, size, directions = np.linalg.svd(centred, full_matrices=False)
    found = {}
    for r in patterns.irradiance_modes(*tables).orderBy("mode", "month", "day").collect():
        found.setdefault((r.mode, r.explained), []).append(r.loading)
    assert len(found) == 4
    for (mode, explained), loading in found.items():
        assert explained == pytest.approx(size[mode - 1] ** 2 / (size ** 2).sum())
        assert abs(np.dot(loading, directions[mode - 1])) == pytest.approx(1, abs=1e-6)


def test_modes_of_few_series(spark):
    constant = lambda v: [v] * 365
    modes = lambda *series: patterns.irradiance_modes(*made_up_tables(spark, list(series)))
    assert modes((1, 2007, constant(5))).count() == 0
    assert {r.mode for r in modes((1, 2007, constant(5)), (2, 2007, constant(7)), (3, 2007, [1])).collect()} == {1}
