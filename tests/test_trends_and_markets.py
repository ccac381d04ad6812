"""Trends, smoothing, density, anomalies and market comparisons against plain calculations."""

from __future__ import annotations

import numpy as np
import pytest

from heliomap.operators import potential, reports, smoothing, spatial, trends
from heliomap.plans import queries as q

from .compare import assert_same_rows, rows_of_spark

CELL_YEARS = "geohash string, year int, avg_ghi double, n_sites long"


def test_variability_and_trend(spark):
    values = {"9q8y": {2005: 10.0, 2006: 14.0, 2008: 12.0, 2009: 19.0}, "9q8z": {2005: 5.0, 2006: 5.0, 2007: 5.0}, "9q9p": {2010: 8.0}}
    rows = [(g, y, v, 1) for g, years in values.items() for y, v in years.items()] + [(None, 2005, 1.0, 1), ("9q8y", 2007, None, 0)]
    table = spark.createDataFrame(rows, CELL_YEARS)
    varied, fitted = [], []
    for g, years in values.items():
        x, y = np.array(list(years), float), np.array(list(years.values()))
        sd = float(y.std(ddof=1)) if len(y) > 1 else None
        varied.append((g, len(y), y.mean(), sd, None if sd is None else sd / y.mean(), y.min(), y.max()))
        if len(y) >= 3:
            slope, start = np.polyfit(x - 2005, y, 1)
            rest, total = ((y - start - slope * (x - 2005)) ** 2).sum(), ((y - y.mean()) ** 2).sum()
            fitted.append((g, len(y), slope, int(x.max()), start + slope * (x.max() - 2004), 1 - rest / total if total else None))
    assert_same_rows(rows_of_spark(trends.ghi_interannual_variability(table)), [tuple(map(_plain, r)) for r in varied])
    assert_same_rows(rows_of_spark(trends.ghi_trend_forecast(table)), [tuple(map(_plain, r)) for r in fitted], rel=1e-6, abs_=1e-6)


def _plain(value):
    return value.item() if hasattr(value, "item") else value


def test_smoothing_solves_its_equations(spark):
    # Two neighbours and a cell far away: w * (v - raw) equals the pull of the neighbour.
    table = spark.createDataFrame([("9q8y", 2005, 10.0, 1), ("9q8z", 2005, 40.0, 3), ("dr5r", 2005, 7.0, 1), ("9q8z", 2006, 9.0, 1)], CELL_YEARS)
    got = {(r.geohash, r.year): r.smoothed_ghi for r in smoothing.irradiance_smoothing(table).collect()}
    a, b = np.linalg.solve([[2.0, -1.0], [-1.0, 4.0]], [10.0, 120.0])
    assert got == pytest.approx({("9q8y", 2005): a, ("9q8z", 2005): b, ("dr5r", 2005): 7.0, ("9q8z", 2006): 9.0}, rel=1e-5)


def test_site_density(spark):
    sites = spark.createDataFrame([("9q8y",), ("9q8y",), (None,)], "geohash string")
    planes = spark.createDataFrame([("9q8y",), ("dr5r",), ("dr5r",), (None,)], "geohash string")
    radiation = spark.createDataFrame([(37.75, -122.4, 2005), (37.75, -122.4, 2006), (37.75, -122.4, 2006), (None, None, 2007)],
                                      "latitude double, longitude double, year int")
    assert sorted(map(tuple, spatial.cell_site_density(sites, radiation, planes).collect())) == [("9q8y", 2, 2, 1), ("dr5r", 0, 0, 2)]


def test_precision_summary_and_disagreement(spark, sf0001):
    market = q.market(spark, sf0001)
    rows = market.collect()
    area = lambda matched: sum(r.tot_developable_area or 0 for r in rows if r.avg_ghi is not None or not matched)
    expected = (4, len(rows), sum(r.avg_ghi is not None for r in rows), area(False), area(True), sum(r.solar_power or 0 for r in rows))
    assert_same_rows(rows_of_spark(reports.precision_summary(market, 4)), [expected])

    zips = spark.createDataFrame([(2005, "1", "C", None, 5.0, 30.0), (2005, "2", "C", "S", 1.0, 9.0)],
                                 "year int, zip string, city string, state string, solar_power double, tot_developable_area double")
    cells = spark.createDataFrame([(2005, "1", "C", None, 10.0, 0.0, 2e8), (2005, "1", "C", None, 15.0, 5.0, None)],
                                  "year int, zip string, city string, state string, tot_flatarea_m2 double, tot_slopearea_m2 double, avg_ghi double")
    got = rows_of_spark(potential.zip_cell_disagreement(zips, cells))
    assert_same_rows(got, [(2005, "1", "C", None, 5.0, 2, 2.0, -3.0, 0.0), (2005, "2", "C", "S", 1.0, 0, None, None, None)])
