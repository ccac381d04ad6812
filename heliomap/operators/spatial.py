"""Spatial searches: nearest neighbours within a radius and neighbouring cells.

Radius search is an equi-join on a square grid whose side is the search radius:
every target point is copied to each grid cell its search window touches (about
3 x 3 cells away from the poles, widened in longitude towards them and wrapped at
±180°), every probe point falls in exactly one cell, and the join on the cell
yields every pair that can lie within the radius.  Pairs are then filtered by the
great-circle distance and reduced with ``min`` over (distance, key), so ties go to
the smaller key.  No pair farther than about two radii apart is ever formed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geodesy import EARTH_RADIUS_MILES, haversine_miles, search_cell_degrees
from ..functions.geohash import decode_cell, geohash, geohash_from_cell, grid_size, valid_point
from .cells import gazetteer_points

DEFAULT_RADIUS_MILES = 25.0


def _grid(radius_miles: float):
    # The side divides 360 degrees, so that the columns meet at the date line.
    n_cols = max(1, int(360.0 / search_cell_degrees(radius_miles)))
    side = 360.0 / n_cols
    n_rows = int(math.ceil(180.0 / side))
    return side, n_rows, n_cols


def _cell_of(lat: F.Column, lon: F.Column, side: float, n_rows: int, n_cols: int):
    row = F.least(F.floor((lat + F.lit(90.0)) / F.lit(side)), F.lit(n_rows - 1)).cast("int")
    col = F.pmod(F.floor((lon + F.lit(180.0)) / F.lit(side)).cast("int"), F.lit(n_cols))
    return row, col


def _covering_cells(lat: F.Column, lon: F.Column, radius_miles: float, side: float,
                    n_rows: int, n_cols: int) -> F.Column:
    """Array of struct<row, col> of every grid cell within the point's search window."""
    ang = math.degrees(float(radius_miles) / EARTH_RADIUS_MILES)
    margin = 1e-9
    lat_lo = F.greatest(lat - F.lit(ang + margin), F.lit(-90.0))
    lat_hi = F.least(lat + F.lit(ang + margin), F.lit(90.0))
    row_lo = F.floor((lat_lo + F.lit(90.0)) / F.lit(side)).cast("int")
    row_hi = F.least(F.floor((lat_hi + F.lit(90.0)) / F.lit(side)), F.lit(n_rows - 1)).cast("int")
    reaches_pole = (lat + F.lit(ang) >= F.lit(90.0)) | (lat - F.lit(ang) <= F.lit(-90.0))
    # Longitude half-width of a spherical cap of angular radius ``ang``.
    ratio = F.lit(math.sin(math.radians(ang))) / F.cos(F.radians(lat))
    dlon = F.degrees(F.asin(F.least(ratio, F.lit(1.0)))) + F.lit(margin)
    full = reaches_pole | (ratio >= F.lit(1.0)) | (dlon * 2 >= F.lit(360.0 - side))
    col_lo = F.when(full, F.lit(0)).otherwise(F.floor((lon - dlon + F.lit(180.0)) / F.lit(side)).cast("int"))
    col_hi = F.when(full, F.lit(n_cols - 1)).otherwise(F.floor((lon + dlon + F.lit(180.0)) / F.lit(side)).cast("int"))
    rows = F.sequence(row_lo, row_hi)
    cols = F.array_distinct(F.transform(F.sequence(col_lo, col_hi), lambda c: F.pmod(c, F.lit(n_cols))))
    return F.flatten(F.transform(rows, lambda r: F.transform(cols, lambda c: F.struct(r.alias("row"), c.alias("col")))))


def radius_pairs(probes: DataFrame, probe_keys: list[str], targets: DataFrame, target_keys: list[str],
                 radius_miles: float = DEFAULT_RADIUS_MILES) -> DataFrame:
    """Every (probe, target) pair within ``radius_miles``, with ``distance_miles``.

    ``probes`` and ``targets`` carry ``latitude`` and ``longitude``; rows with
    unusable coordinates take part in no pair.  Keys of both sides are kept.
    """
    side, n_rows, n_cols = _grid(radius_miles)
    p = probes.where(valid_point("latitude", "longitude")).select(
        *probe_keys, F.col("latitude").alias("__p_lat"), F.col("longitude").alias("__p_lon"))
    row, col = _cell_of(F.col("__p_lat"), F.col("__p_lon"), side, n_rows, n_cols)
    p = p.withColumn("__row", row).withColumn("__col", col)
    t = targets.where(valid_point("latitude", "longitude")).select(
        *target_keys, F.col("latitude").alias("__t_lat"), F.col("longitude").alias("__t_lon"))
    t = t.withColumn("__cell", F.explode(_covering_cells(F.col("__t_lat"), F.col("__t_lon"),
                                                         radius_miles, side, n_rows, n_cols)))
    t = t.select(*target_keys, "__t_lat", "__t_lon", F.col("__cell.row").alias("__row"),
                 F.col("__cell.col").alias("__col"))
    pairs = p.join(t, ["__row", "__col"])
    dist = haversine_miles("__p_lat", "__p_lon", "__t_lat", "__t_lon")
    pairs = pairs.withColumn("distance_miles", dist).where(F.col("distance_miles") <= F.lit(float(radius_miles)))
    return pairs.select(*probe_keys, *target_keys, "distance_miles")


def nearest_zip(grid_sites: DataFrame, zip_gazetteer: DataFrame,
                radius_miles: float = DEFAULT_RADIUS_MILES) -> DataFrame:
    """Every site with the nearest gazetteer ZIP within the radius, or nulls.

    Sites sharing a point are searched once: distinct points are matched and the
    answer is joined back to every site.
    """
    points = grid_sites.select("latitude", "longitude").distinct() \
        .withColumn("__pid", F.struct("latitude", "longitude"))
    cands = zip_gazetteer.select("zip", "latitude", "longitude")
    pairs = radius_pairs(points, ["__pid"], cands, ["zip"], radius_miles)
    best = pairs.groupBy("__pid").agg(F.min(F.struct("distance_miles", "zip")).alias("__best"))
    best = best.select(F.col("__pid.latitude").alias("__b_lat"), F.col("__pid.longitude").alias("__b_lon"), "__best")
    sites = grid_sites.select("site_id", "latitude", "longitude")
    cond = (sites["latitude"] == best["__b_lat"]) & (sites["longitude"] == best["__b_lon"])
    joined = sites.join(best, cond, "left")
    return joined.select("site_id", F.col("__best.zip").alias("zip"),
                         F.col("__best.distance_miles").alias("distance_miles"))


def zip_nearest_site_ghi(zip_gazetteer: DataFrame, radiation: DataFrame,
                         radius_miles: float = DEFAULT_RADIUS_MILES) -> DataFrame:
    """For every gazetteer ZIP and year, the total of the nearest site with data
    that year within the radius (ties to the smaller site_id)."""
    zips = gazetteer_points(zip_gazetteer).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select("zip", "latitude", "longitude")
    totals = radiation.where(F.col("ghi").isNotNull() & valid_point("latitude", "longitude"))
    sites = totals.select("site_id", "latitude", "longitude").distinct()
    pairs = radius_pairs(zips, ["zip"], sites, ["site_id"], radius_miles)
    per_year = pairs.join(totals.select("site_id", "year", "ghi"), "site_id")
    best = per_year.groupBy("zip", "year").agg(F.min(F.struct("distance_miles", "site_id", "ghi")).alias("b"))
    return best.select("zip", F.col("year").cast("int").alias("year"), F.col("b.site_id").alias("site_id"),
                       F.col("b.distance_miles").alias("distance_miles"), F.col("b.ghi").alias("ghi"))


def derived_zip_centroids(plane_anchors: DataFrame, zip_gazetteer: DataFrame) -> DataFrame:
    """Each ZIP's location estimated from its planes' anchors, against the gazetteer.

    ``plane_anchors`` holds ``zip5``, ``anchor_lat`` and ``anchor_lon`` per plane.
    """
    flag = F.col("zip5").isNotNull() & F.col("anchor_lat").isNotNull() & F.col("anchor_lon").isNotNull()
    anchored = plane_anchors.where(flag)
    est = anchored.groupBy("zip5").agg(
        F.count("*").cast("long").alias("n_planes"),
        F.avg("anchor_lat").alias("latitude"), F.avg("anchor_lon").alias("longitude"))
    gz = gazetteer_points(zip_gazetteer).select(F.col("zip").alias("__gz_zip"),
                                                F.col("latitude").alias("gazetteer_lat"),
                                                F.col("longitude").alias("gazetteer_lon"))
    out = est.join(gz, est["zip5"] == gz["__gz_zip"], "left")
    offset = F.when(F.col("gazetteer_lat").isNotNull() & F.col("gazetteer_lon").isNotNull(),
                    haversine_miles("latitude", "longitude", "gazetteer_lat", "gazetteer_lon"))
    return out.select("zip5", "n_planes", "latitude", "longitude", "gazetteer_lat", "gazetteer_lon",
                      offset.alias("offset_miles"))


def neighbour_offsets(max_ring: int) -> list[tuple[int, int, int]]:
    """(ring, dx, dy) of every cell whose Chebyshev distance is 1..max_ring."""
    out = []
    for dx in range(-max_ring, max_ring + 1):
        for dy in range(-max_ring, max_ring + 1):
            k = max(abs(dx), abs(dy))
            if k >= 1:
                out.append((k, dx, dy))
    return out


def with_neighbours(df: DataFrame, geohash_col: str, precision: int, max_ring: int,
                    out: str = "neighbour") -> DataFrame:
    """One row per (input row, neighbouring cell within ``max_ring``) with ``ring``.

    Columns wrap around the globe; rows beyond the poles do not exist.  A cell
    reached twice through the wrap is kept once per ring.
    """
    n_cols, n_rows = grid_size(precision)
    x, y = decode_cell(F.col(geohash_col), precision)
    offsets = F.array(*[F.struct(F.lit(k).alias("ring"), F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for k, dx, dy in neighbour_offsets(max_ring)])
    d = df.withColumn("__x", x).withColumn("__y", y).withColumn("__o", F.explode(offsets))
    ny = F.col("__y") + F.col("__o.dy")
    nx = F.pmod(F.col("__x") + F.col("__o.dx"), F.lit(n_cols))
    d = d.where((ny >= 0) & (ny < n_rows)).withColumn("ring", F.col("__o.ring")) \
        .withColumn(out, geohash_from_cell(nx, ny, precision))
    return d.drop("__x", "__y", "__o")


def cell_gap_fill(targets: DataFrame, known: DataFrame, precision: int = 4, max_ring: int = 3) -> DataFrame:
    """Fill (geohash, year) targets from the nearest ring of cells with data.

    ``targets`` holds (geohash, year); ``known`` holds (geohash, year, avg_ghi).
    ring is the least k in 1..max_ring whose ring cells have means of the same
    year; filled_ghi is the unweighted mean of those means and n_cells their count.
    """
    t = targets.select("geohash", "year").distinct()
    around = with_neighbours(t, "geohash", precision, max_ring).select("geohash", "year", "ring", "neighbour").distinct()
    k = known.where(F.col("geohash").isNotNull() & F.col("avg_ghi").isNotNull()).select(
        F.col("geohash").alias("neighbour"), "year", F.col("avg_ghi").alias("__g"))
    hits = around.join(k, ["neighbour", "year"])
    per_ring = hits.groupBy("geohash", "year", "ring").agg(
        F.avg("__g").alias("filled_ghi"), F.count("*").cast("long").alias("n_cells"))
    best = per_ring.groupBy("geohash", "year").agg(F.min(F.struct("ring", "filled_ghi", "n_cells")).alias("b"))
    out = t.join(best, ["geohash", "year"], "left")
    return out.select("geohash", F.col("year").cast("int").alias("year"), F.col("b.ring").cast("int").alias("ring"),
                      F.col("b.filled_ghi").alias("filled_ghi"), F.col("b.n_cells").alias("n_cells"))


def cell_edges(cells: DataFrame, precision: int) -> DataFrame:
    """Pairs (src, dst) of distinct cells that touch (eight neighbours, columns wrap)."""
    c = cells.select(F.col("geohash").alias("src")).distinct()
    around = with_neighbours(c, "src", precision, 1, out="dst").select("src", "dst")
    present = cells.select(F.col("geohash").alias("dst")).distinct()
    return around.join(present, "dst").where(F.col("src") != F.col("dst")).select("src", "dst").distinct()


def cell_site_density(site_cells: DataFrame, radiation: DataFrame, plane_cells: DataFrame,
                      precision: int = 4) -> DataFrame:
    """Sites, years with irradiance and planes per cell, for cells on either side."""
    s = site_cells.where(F.col("geohash").isNotNull()).groupBy("geohash").agg(
        F.count("*").cast("long").alias("n_sites"))
    r = radiation.withColumn("geohash", geohash("latitude", "longitude", precision)) \
        .where(F.col("geohash").isNotNull()).groupBy("geohash").agg(
            F.count_distinct("year").cast("long").alias("n_years"))
    p = plane_cells.where(F.col("geohash").isNotNull()).groupBy("geohash").agg(
        F.count("*").cast("long").alias("n_planes"))
    out = s.join(r, "geohash", "full_outer").join(p, "geohash", "full_outer")
    return out.select("geohash", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                   for c in ("n_sites", "n_years", "n_planes")])
