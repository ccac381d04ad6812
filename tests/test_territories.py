"""Sales territories: connected, near the target size, and not to be cut further."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from heliomap.functions.geohash import geohash_from_cell
from heliomap.operators import territories
from heliomap.plans import queries as q

N_COLS = 1024


def is_connected(cells):
    """Flood fill, independent of the operator's own tests of connection."""
    rest, edge = set(cells), [next(iter(cells))]
    while edge:
        x, y = edge.pop()
        near = {c for c in rest if (c[0] - x) % N_COLS in (0, 1, N_COLS - 1) and abs(c[1] - y) <= 1}
        rest -= near
        edge += near
    return not rest


def check_territories(region, parts, target):
    """``region`` maps connected cells to their size."""
    assert sorted(c for p in parts for c in p) == sorted(region)
    size = lambda cells: sum(region[c] for c in cells)
    for part in parts:
        assert is_connected(part)
        assert size(part) >= target * (1 - 1e-9) or len(parts) == 1
        assert size(part) <= (5 * target + max(region[c] for c in part)) * (1 + 1e-9)
        across = {c: (c[0] + N_COLS // 2) % N_COLS for c in part} if max(part)[0] - min(part)[0] > N_COLS // 2 else {c: c[0] for c in part}
        for place in (across, {c: c[1] for c in part}):
            for line in set(place.values()):
                low, high = [c for c in part if place[c] <= line], [c for c in part if place[c] > line]
                if high and min(size(low), size(high)) >= target * (1 + 1e-9):
                    assert not (is_connected(low) and is_connected(high))


def comb(teeth, length):
    """A spine with long teeth: straight lines along it leave the teeth apart."""
    return [(x, 0) for x in range(2 * teeth)] + [(2 * i, y) for i in range(teeth) for y in range(1, length)]


def star(length):
    return [(500, 500)] + [(500 + dx * i, 500 + dy * i) for dx, dy in ((1, 1), (1, -1), (-1, 1), (-1, -1)) for i in range(1, length)]


def grown(rng, count, start):
    cells = [start]
    while len(cells) < count:
        x, y = rng.choice(cells)
        new = ((x + rng.randint(-1, 1)) % N_COLS, y + rng.randint(-1, 1))
        cells += [new] * (new not in cells)
    return cells


def test_regions_of_all_shapes():
    rng = random.Random(8)
    shapes = [comb(12, 9), star(30), [(5, 5)], [(x, 3) for x in range(N_COLS)]]
    shapes += [grown(rng, rng.randint(2, 150), start) for start in ((0, 50), (1023, 99), (300, 300)) for _ in range(12)]
    n_parts = 0
    for shape in shapes:
        for sizes in (lambda: 1.0, lambda: rng.choice([0.0, 0.0, 1.0, 30.0])):
            region = {c: sizes() for c in shape}
            for target in (sum(region.values()) / k for k in (1, 3, 20) if any(region.values())):
                parts = territories.cut_region(region, target, N_COLS)
                n_parts += len(parts)
                if len(shape) < N_COLS:
                    check_territories(region, parts, target)
    assert n_parts > 500


def test_market_rows(spark):
    at = [(x, y) for x in range(30) for y in range(10)] + [(500, 500), (1023, 4)]
    rows = [(x, y, float((x * y) % 7)) for x, y in at] + [(0, 0, None), (500, 500, -9.0), (None, None, 5.0)]
    market = spark.createDataFrame(rows, "x long, y long, solar_power double").select(geohash_from_cell("x", "y", 4).alias("geohash"), "solar_power", "x")
    got = territories.sales_territories(market, n=10).collect()
    assert len(got) == len(at)
    total = sum((x * y) % 7 for x, y in at if x != 500)
    sizes = {r["territory"]: r["territory_market"] for r in got}
    assert sum(sizes.values()) == pytest.approx(total) and 3 <= len(sizes) <= 11
    assert all(r["territory"] == min(o["geohash"] for o in got if o["territory"] == r["territory"]) for r in got)
    assert [r["territory_market"] for r in got if r["cell_market"] == 0 and r["territory"] == r["geohash"]].count(0.0) == 1
    assert territories.sales_territories(market.where("false")).count() == 0
    assert {r["territory_market"] for r in territories.sales_territories(market.withColumn("solar_power", F.lit(None).cast("double"))).collect()} == {0.0}


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_territories_of_the_tables(spark, folder, request):
    base = request.getfixturevalue(folder)
    got = q.run_sales_territories(spark, base).collect()
    expected = q.run_current_market(spark, base).where("geohash is not null").groupBy("geohash").agg(F.sum("solar_power").alias("s")).collect()
    assert {r["geohash"]: r["cell_market"] for r in got} == pytest.approx({r["geohash"]: max(r["s"] or 0.0, 0.0) for r in expected})
