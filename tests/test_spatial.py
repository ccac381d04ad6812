"""Radius searches, gap filling and regions against brute-force Python versions."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F
from heliomap.plans import queries as q


def _ok(lat, lon):
    return (lat is not None and lon is not None and not math.isnan(lat) and not math.isnan(lon)
            and -90 <= lat <= 90 and -180 <= lon <= 180)


def test_nearest_zip_wide_radius_and_wrap(spark):
    # Made-up points for the test: a site near the date line and one near the pole.
    sites = spark.createDataFrame([(1, 10.0, 179.99), (2, 89.9, 0.0), (3, None, 1.0)],
                                  "site_id long, latitude double, longitude double")
    gz = spark.createDataFrame([("00001", "A", "AA", 10.0, -179.99), ("00002", "B", "BB", 89.9, 180.0),
                                ("00003", "C", "CC", 10.0, 178.0)],
                               "zip string, city string, state string, latitude double, longitude double")
    from heliomap.operators.spatial import nearest_zip
    got = {r.site_id: r.zip for r in nearest_zip(sites, gz, 25.0).collect()}
    assert got == {1: "00001", 2: "00002", 3: None}


def test_market_regions_equal_union_find(spark, sf001):
    from heliomap.functions.geohash import decode_cell
    got = q.run_market_regions(spark, sf001)
    rows = got.select("geohash", "region", "region_size", *decode_cell(F.col("geohash"), 4)).collect()
    cells = {r[0]: (r[3], r[4]) for r in rows}
    parent = {c: c for c in cells}

    def find(c):
        while parent[c] != c:
            parent[c] = parent[parent[c]]
            c = parent[c]
        return c
    by_xy = {v: k for k, v in cells.items()}
    for c, (x, y) in cells.items():
        for dx in (-1, 0, 1):
            for dy in (-1, 0, 1):
                n = by_xy.get(((x + dx) % 1024, y + dy))
                if n is not None:
                    a, b = find(c), find(n)
                    if a != b:
                        parent[max(a, b)] = min(a, b)
    groups = {}
    for c in cells:
        groups.setdefault(find(c), []).append(c)
    for r in rows:
        members = groups[find(r[0])]
        assert r[1] == min(members) and r[2] == len(members)


def test_cell_gap_fill_equals_ring_scan(spark, sf001):
    from heliomap.functions.geohash import decode_cell
    got = {(r.geohash, r.year): r for r in q.run_cell_gap_fill(spark, sf001).collect()}
    known = q.run_cell_irradiance_by_year(spark, sf001).where(F.col("geohash").isNotNull() & F.col("avg_ghi").isNotNull())
    kx = known.select("year", "avg_ghi", *decode_cell(F.col("geohash"), 4)).collect()
    table = {}
    for r in kx:
        table[(r[2], r[3], r[0])] = r[1]
    tx = q.market(spark, sf001).where(F.col("geohash").isNotNull() & F.col("avg_ghi").isNull()) \
        .select("geohash", "year", *decode_cell(F.col("geohash"), 4)).distinct().collect()
    assert len(tx) == len(got)
    for t in tx:
        exp = None
        for k in range(1, 4):
            vals = [table[((t[2] + dx) % 1024, t[3] + dy, t[1])] for dx in range(-k, k + 1) for dy in range(-k, k + 1)
                    if max(abs(dx), abs(dy)) == k and ((t[2] + dx) % 1024, t[3] + dy, t[1]) in table]
            if vals:
                exp = (k, sum(vals) / len(vals), len(vals))
                break
        r = got[(t[0], t[1])]
        if exp is None:
            assert r.ring is None
        else:
            assert r.ring == exp[0] and r.n_cells == exp[2] and math.isclose(r.filled_ghi, exp[1], rel_tol=1e-9)


def test_components_of_a_long_chain_and_a_sparse_grid(spark):
    import random
    from heliomap.operators.graph import connected_components
    rng = random.Random(9)
    names = rng.sample(range(10 ** 6), 1000)
    chain = list(zip(names, names[1:]))
    cells = {(x, y) for x in range(60) for y in range(40) if rng.random() < 0.6}
    number = {c: 2_000_000 + i for i, c in enumerate(rng.sample(sorted(cells), len(cells)))}
    grid = [(number[c], number[d]) for c in cells for d in ((c[0] + 1, c[1]), (c[0], c[1] + 1)) if d in cells]
    root = {i: i for i in [*names, *number.values()]}
    def top(i):
        while root[i] != i:
            i = root[i]
        return i
    for a, b in chain + grid:
        low, high = sorted((top(a), top(b)))
        root[high] = low
    found = connected_components(spark.createDataFrame([(i,) for i in root], "id long"),
                                 spark.createDataFrame(chain + grid, "src long, dst long")).collect()
    assert {r.id: r.component for r in found} == {i: top(i) for i in root}
