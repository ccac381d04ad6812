"""WKT parsing, centroids, anchors and areas against hand-computed cases and an
independent Python reading of every roof geometry."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from heliomap.functions import wkt
from heliomap.functions.geohash import geohash
from heliomap.operators import cells, rooftops

from . import python_geometry as ref

HAND = [
    ("POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0))", (2, 2), (2, 2), "POLYGON"),
    ("POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 2 1, 2 2, 1 2, 1 1))", (61 / 30, 61 / 30), (61 / 30, 61 / 30), "POLYGON"),
    ("POLYGON ((0 0, 4 0, 4 1, 1 1, 1 4, 0 4, 0 0))", (19 / 14, 19 / 14), (19 / 14, 19 / 14), "POLYGON"),
    ("POLYGON ((0 0, 0 4, 4 4, 4 0, 0 0))", (2, 2), (2, 2), "POLYGON"),
    ("POLYGON ((-111.89101 40.76081, -111.89098 40.76081, -111.89098 40.76084, -111.89101 40.76081))",
     (-111.89099, 40.76082), (-111.89099, 40.76082), "POLYGON"),
    ("MULTIPOLYGON (((0 4, 2 4, 2 6, 0 6, 0 4)), ((4 0, 6 0, 6 2, 4 2, 4 0)))", (3, 3), (0, 0), "MULTIPOLYGON"),
    ("POINT (1 2)", (1, 2), (1, 2), "POINT"),
    ("LINESTRING (0 0, 2 0, 2 2)", (1.5, 0.5), (1.5, 0.5), "LINESTRING"),
    ("polygon z ((0 0 1, 4 0 1, 4 4 1, 0 4 1, 0 0 1))", (2, 2), (2, 2), "POLYGON"),
    ("  MultiPoint ((1 1), (3 3)) ", (2, 2), (2, 2), "MULTIPOINT"),
    ("POLYGON ((0 0, 1 1, 2 2, 0 0))", (1, 1), (1, 1), "POLYGON"),
    ("POLYGON EMPTY", None, None, "EMPTY"),
    ("POLYGON ((0 0, 1 0, 1 1))", None, None, "INVALID"),
    ("POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0)", None, None, "INVALID"),
    ("not wkt", None, None, "INVALID"),
    ("GEOMETRYCOLLECTION (POINT (1 2))", None, None, "GEOMETRYCOLLECTION"),
    (None, None, None, "NULL"),
]


def test_hand_cases(spark):
    df = spark.createDataFrame([(t,) for t, *_ in HAND], "g string")
    df = wkt.with_geometry(df, "g", "pg")
    df = wkt.with_centroid(df, "pg", "c")
    df = wkt.with_anchor(df, "pg", "a")
    rows = df.select("g", "c", "a", wkt.geometry_kind("g", F.col("pg")).alias("k")).collect()
    for (text, c, a, kind), row in zip(HAND, rows):
        assert row.k == kind, text
        for got, exp in ((row.c, c), (row.a, a)):
            if exp is None:
                assert got is None, text
            else:
                assert math.isclose(got.lon, exp[0], abs_tol=1e-9) and math.isclose(got.lat, exp[1], abs_tol=1e-9), text


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_centroids_and_anchors_match_python(spark, request, tables):
    base = request.getfixturevalue(tables)
    planes = spark.read.parquet(os.path.join(base, "roof_planes.parquet"))
    got = cells.geometry_anchors(planes.select("gid", "bldg_fid", "source_dir", "the_geom_4326")) \
        .select("anchor_lat", "anchor_lon").collect()
    cen = cells.geometry_centroids(planes).select("centroid_lat", "centroid_lon").collect()
    texts = [r[0] for r in planes.select("the_geom_4326").collect()]
    got_a = sorted((r.anchor_lon, r.anchor_lat) for r in got if r.anchor_lat is not None)
    exp_a = sorted(a for a in (ref.anchor(t) for t in texts) if a is not None)
    got_c = sorted((r.centroid_lon, r.centroid_lat) for r in cen if r.centroid_lat is not None)
    exp_c = sorted(c for c in (ref.centroid(t) for t in texts) if c is not None)
    assert len(got_a) == len(exp_a) and len(got_c) == len(exp_c)
    for g, e in zip(got_a + got_c, exp_a + exp_c):
        assert math.isclose(g[0], e[0], abs_tol=1e-9) and math.isclose(g[1], e[1], abs_tol=1e-9)


def test_plane_area_check_square(spark):
    # A 0.001° square at the equator: (0.001 · π/180 · R)² within 0.5%.
    side = 0.001 * math.pi / 180 * 6371008.8
    df = spark.createDataFrame([(1, 1, "d_05", 10.0, 5.0, "POLYGON ((0 0, 0.001 0, 0.001 0.001, 0 0.001, 0 0))")],
                               "gid long, bldg_fid long, source_dir string, flatarea_m2 double, slopearea_m2 double, the_geom_4326 string")
    row = rooftops.plane_area_check(df).first()
    assert abs(row.geom_area_m2 - side * side) / (side * side) < 0.005
    assert row.ratio == pytest.approx(15.0 / row.geom_area_m2)


def test_geohash_prefix_law(spark):
    pts = spark.range(0, 2000).select(((F.rand(1) * 180) - 90).alias("lat"), ((F.rand(2) * 360) - 180).alias("lon"))
    cols = [geohash("lat", "lon", p).alias(f"g{p}") for p in range(1, 13)]
    for r in pts.select(*cols).collect():
        for p in range(1, 12):
            assert r[p].startswith(r[p - 1])


def test_geohash_plane_fallback_to_zip(spark, odd):
    planes = spark.read.parquet(os.path.join(odd, "roof_planes.parquet"))
    gz = spark.read.parquet(os.path.join(odd, "zip_gazetteer.parquet"))
    out = cells.geohash_roof_planes(planes, gz)
    assert out.count() == planes.count()
    bad = out.where((F.col("geohash").isNull() & F.col("source").isNotNull())
                    | (F.col("geohash").isNotNull() & F.col("source").isNull())).count()
    assert bad == 0
