"""Outlines, surveys, current series and daily series on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from heliomap.operators import adjacency, cells, daily_series, quality, surveys, tilt
from heliomap.operators.radiation import latest_series_deliveries
from heliomap.plans import jobs
from heliomap.plans import queries as q

from .compare import assert_same_rows, rows_of_spark

ROOF = ("gid long, bldg_fid long, year int, zip string, city string, state string, footprint_m2 double, slope double, aspect double, "
        "flatarea_m2 double, slopearea_m2 double, the_geom_4326 string, source_dir string")


def _square(x, y, side=1.0, turned=False):
    """A square in units of 1e-4 degrees, standing on a corner if turned."""
    c = [(0, 0), (side, 0), (side, side), (0, side), (0, 0)] if not turned else \
        [(side / 2, 0), (side, side / 2), (side / 2, side), (0, side / 2), (side / 2, 0)]
    return "POLYGON((" + ",".join(f"{(x + a) * 1e-4:.7f} {(y + b) * 1e-4:.7f}" for a, b in c) + "))"


def _planes(spark, rows):
    """Rows of (building, directory, outline)."""
    return spark.createDataFrame([(i, b, 2000 + int(d[-2:]), "12345", "C", "S", 9.0, 0.0, None, 2.0, None, g, d)
                                  for i, (b, d, g) in enumerate(rows)], ROOF)


def test_outlines_touch():
    ring = lambda *points: [np.array(points, float).ravel()]
    unit = ring((0, 0), (1, 0), (1, 1), (0, 1), (0, 0))
    assert adjacency.outlines_touch(unit, ring((1, 1), (2, 1), (2, 2), (1, 1)))            # one corner
    assert adjacency.outlines_touch(unit, ring((.4, .4), (.6, .4), (.5, .6), (.4, .4)))     # inside
    assert adjacency.outlines_touch(unit, ring((-1, .4), (2, .4), (2, .6), (-1, .6), (-1, .4)))  # crossing without corners inside
    assert not adjacency.outlines_touch(unit, ring((1.8, 0.9), (1.9, 1.9), (0.9, 1.9), (1.8, 0.9)))  # only the boxes meet
    holed = unit + ring((.2, .2), (.8, .2), (.8, .8), (.2, .8), (.2, .2))
    assert not adjacency.outlines_touch(holed, ring((.4, .4), (.6, .4), (.5, .6), (.4, .4)))
    assert adjacency.outlines_touch(unit, ring((.5, .5)), True, False)


def test_adjacency_groups_follow_outlines(spark):
    stray = "POLYGON((-50 -1,0 0,-50 1,-50 -1))"  # reaches the first house of the terrace
    rows = [(i, "a_08", _square(i, 0)) for i in range(30)]                    # a terrace
    rows += [(100, "a_08", _square(50, 50, 2, True)), (101, "a_08", _square(51.6, 51.6, 2, True))]  # boxes meet, outlines do not
    rows += [(200, "a_08", stray), (201, "a_08", None), (202, "a_12", _square(3, 0))]
    got = {r.gid: r for r in adjacency.building_adjacency_groups(_planes(spark, rows)).collect()}
    assert len({got[i].group_id for i in range(30)}) == 1 and got[0].group_size == 32 and got[0].n_buildings == 32
    assert got[30].group_id != got[31].group_id and got[32].group_id == got[0].group_id
    assert 33 not in got and got[34].group_id == got[0].group_id


def test_touching_outlines_of_all_sizes_equal_all_pairs(spark):
    rng = random.Random(4)
    texts = {_square(rng.uniform(0, 400), rng.uniform(0, 400), side, rng.random() < 0.3)
             for side in (1, 1, 1, 5, 40, 300, 20_000) for _ in range(15)} | {"POINT(-111 40)"}
    found = adjacency.shapes(spark.createDataFrame([(t,) for t in texts], "the_geom_4326 string")).cache()
    got = {(r.src, r.dst) for r in adjacency.touching_pairs(found).collect()}
    outlines = {r.shape_id: ([np.array(x) for x in r.rings], r.closed) for r in found.collect()}
    expected = {(a, b) for a in outlines for b in outlines
                if a < b and adjacency.outlines_touch(outlines[a][0], outlines[b][0], outlines[a][1], outlines[b][1])}
    assert got == expected and len(got) > 100


def test_survey_changes(spark):
    rows = [(1, "a_08", _square(0, 0)), (2, "a_08", _square(10, 0)), (3, "a_08", None),
            (11, "a_12", _square(0.5, 0.5)), (2, "a_12", _square(90, 0)), (4, "b_10", _square(0, 0))]
    got = {(r.survey_dir, r.other_dir, r.bldg_fid): r.status for r in surveys.roof_survey_changes(_planes(spark, rows + rows[:1])).collect()}
    assert got == {("a_08", "a_12", 1): "kept", ("a_08", "a_12", 2): "gone", ("a_08", "a_12", 3): "unknown",
                   ("a_12", "a_08", 11): "kept", ("a_12", "a_08", 2): "new"}


def test_filter_on_geometry_results(spark, odd):
    anchors = q.run_geometry_anchors(spark, odd)
    wanted = [r for r in anchors.collect() if r.anchor_lat is not None and 30 < r.anchor_lat < 40]
    assert anchors.where("anchor_lat > 30 and anchor_lat < 40").count() == len(wanted) > 0


def test_plane_potential_moves_no_outlines_to_join(spark, odd):
    planes = spark.read.parquet(f"{odd}/roof_planes.parquet")
    gazetteer = spark.read.parquet(f"{odd}/zip_gazetteer.parquet")
    from heliomap.operators.potential import plane_potential
    plan = plane_potential(planes, gazetteer, q.annual_radiation(spark, odd))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


@pytest.mark.parametrize("text, kind", [
    ("GEOMETRYCOLLECTION(POINT(1 2),POLYGON((0 0,1 0,1 1,5 5)))", "INVALID"),
    ("GEOMETRYCOLLECTION(GEOMETRYCOLLECTION(GEOMETRYCOLLECTION(POINT(1 2))),POINT EMPTY)", "GEOMETRYCOLLECTION"),
    ("GEOMETRYCOLLECTION(_)", "INVALID")])
def test_collections(spark, text, kind):
    from heliomap.functions import wkt
    df = wkt.with_geometry(spark.createDataFrame([(text,)], "t string"), "t", "g")
    assert df.select(wkt.geometry_kind("t", F.col("g"))).first()[0] == kind


def test_current_series_upsert(spark, odd):
    series = spark.read.parquet(f"{odd}/ghi_series.parquet")
    early = series.where(F.dayofmonth("delivered_at") % 2 == 0)
    folder = tempfile.mkdtemp(prefix="current-") + "/table"
    for part in (series.subtract(early), early, series):  # late, then early, then all again
        table = jobs.update_current_series(spark, part, folder)
    expected = latest_series_deliveries(series)
    got = table.withColumn("n_deliveries", F.size("deliveries").cast("long")).select(*expected.columns)
    assert_same_rows(rows_of_spark(got), rows_of_spark(expected))


def test_quarantine_tables(spark):
    folder = tempfile.mkdtemp(prefix="quarantine-") + "/sites"
    sites = spark.createDataFrame([(1, 40.0, -100.0), (2, None, 1.0), (3, 95.0, 1.0)], "site_id long, latitude double, longitude double")
    checked = quality.quarantine_grid_sites(sites)
    both = quality.write_quarantine(checked, folder)
    assert_same_rows(rows_of_spark(both), rows_of_spark(checked))
    assert {r.site_id: r.reason for r in spark.read.parquet(f"{folder}/accepted=false").collect()} == {2: "missing", 3: "out_of_range"}
    assert [r.site_id for r in spark.read.parquet(f"{folder}/accepted=true").collect()] == [1]


def test_tilt(spark):
    rows = [(slope, aspect) for slope in (0.0, 30.0, 80.0) for aspect in (0.0, 90.0, 180.0)]
    base = _planes(spark, [(1, "a_08", None)]).drop("slope", "aspect", "zip", "slopearea_m2", "flatarea_m2")
    planes = base.join(spark.createDataFrame([(s, a, f"{10000 + i}", 100.0, 0.0) for i, (s, a) in enumerate(rows)],
                                             "slope double, aspect double, zip string, slopearea_m2 double, flatarea_m2 double"), how="cross")
    gazetteer = spark.createDataFrame([(f"{10000 + i}", 40.0, -100.0) for i in range(9)], "zip string, latitude double, longitude double")
    means = cells.locate_zips(planes, gazetteer).select("geohash", "year", F.lit(1e9).alias("avg_ghi")).distinct()
    got = {rows[int(r.zip5) - 10000]: r for r in tilt.tilted_roof_potential(planes, gazetteer, means).collect()}
    assert all(r.level_power == pytest.approx(100) for r in got.values())
    assert got[0.0, 180.0].tilted_power == pytest.approx(100)
    assert got[30.0, 180.0].tilted_power > 110 > 95 > got[30.0, 90.0].tilted_power > got[30.0, 0.0].tilted_power > 30
    # A steep roof that faces north has diffuse and reflected light only.
    sky = (1 + np.cos(np.radians(80))) / 2
    assert got[80.0, 0.0].tilted_power == pytest.approx(100 * (tilt.DIFFUSE_SHARE * sky + tilt.GROUND_REFLECTION * (1 - sky)))


def test_outlines_are_tested_together_as_one_by_one(monkeypatch):
    """Made-up outlines of several sizes, some with a hole and some that are lines."""
    rng = random.Random(4)

    def outline():
        x, y, corners = rng.random() * 3, rng.random() * 3, rng.choice([3, 4, 4, 4, 6])
        at = sorted(rng.random() * 2 * np.pi for _ in range(corners))
        ring = lambda size: np.array([c for a in [*at, at[0]] for c in (x + size * np.cos(a), y + size * np.sin(a))])
        return [ring(1), ring(0.5)][:rng.choice([1, 1, 2])]

    pairs = [(outline(), outline(), rng.random() < 0.9, rng.random() < 0.9) for _ in range(400)]
    expected = [adjacency.outlines_touch(*pair) for pair in pairs]
    assert 50 < sum(expected) < 350
    for together in (1, 10_000):
        monkeypatch.setattr(adjacency, "TESTED_TOGETHER", together)
        assert adjacency.pairs_touch(pairs).tolist() == expected


def test_typical_year_shuffles_series_not_days(spark):
    """Made-up empty tables are enough to see how the rows travel."""
    series = spark.createDataFrame([], "site_id long, year int, delivered_at timestamp, ghi array<int>")
    files = spark.createDataFrame([], "year int, file_name string, dataset string, scale_factor double, units string, step_minutes int, n_steps int")
    plan = daily_series.typical_solar_year(series, spark.createDataFrame([], "site_id long"), files)._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "Window" not in plan
