"""Placing sites, ZIP codes and roof planes in geohash cells, and cell irradiance.

Sites and roofs never share a key: they meet only through space.  A geohash cell
at precision ``p`` (default 4, about 0.35° x 0.18°) turns that spatial match into an
equi-join.  Every lookup here is reduced to one row per key before it is joined,
so joins on ZIP or cell never multiply roof area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import wkt
from ..functions.duckdb_sql import (RADIATION_CTE, cell_means_cte, finite_sql, gazetteer_cte,
                                    geohash_sql, zip5_sql)
from ..functions.geohash import geohash
from ..functions.zipcodes import zip5


def _finite(c: str) -> F.Column:
    col = F.col(c)
    return F.when(col.isNotNull() & ~F.isnan(col), col)


def geohash_sites(grid_sites: DataFrame, precision: int = 4) -> DataFrame:
    """Every site with its geohash cell (null for unusable coordinates)."""
    return grid_sites.select("site_id", "latitude", "longitude",
                             geohash("latitude", "longitude", precision).alias("geohash"))


def zip_gazetteer_unique(zip_gazetteer: DataFrame) -> DataFrame:
    """One row per gazetteer ZIP: its row count, sorted city names, smallest state,
    and the means of its usable (non-null, non-NaN) latitudes and longitudes."""
    return zip_gazetteer.groupBy("zip").agg(
        F.count("*").alias("n_rows"),
        F.array_sort(F.collect_set("city")).alias("cities"),
        F.min("state").alias("state"),
        F.avg(_finite("latitude")).alias("latitude"),
        F.avg(_finite("longitude")).alias("longitude"),
    ).select("zip", F.col("n_rows").cast("long").alias("n_rows"), "cities", "state",
             "latitude", "longitude")


def gazetteer_points(zip_gazetteer: DataFrame) -> DataFrame:
    """Gazetteer reduced to one point per ZIP (means of usable coordinates) and the
    number of rows behind it."""
    return zip_gazetteer.groupBy("zip").agg(
        F.avg(_finite("latitude")).alias("latitude"),
        F.avg(_finite("longitude")).alias("longitude"),
        F.count("*").alias("n_rows"),
    )


def locate_zips(df: DataFrame, zip_gazetteer: DataFrame, precision: int = 4,
                zip_col: str = "zip") -> DataFrame:
    """Add ``zip5``, the gazetteer ``latitude``/``longitude`` and ``geohash`` of each
    row's ZIP, all null when the ZIP is malformed or unknown.

    The gazetteer is first reduced to one row per ZIP, so the left join keeps the
    row count.  Adaptive execution broadcasts it when its measured size is small and
    falls back to a sort-merge join otherwise.
    """
    points = gazetteer_points(zip_gazetteer).select(
        F.col("zip").alias("__gz_zip"), F.col("latitude").alias("__gz_lat"),
        F.col("longitude").alias("__gz_lon"))
    keyed = df.withColumn("zip5", zip5(F.col(zip_col)))
    joined = keyed.join(points, keyed["zip5"] == points["__gz_zip"], "left")
    return joined.withColumn("geohash", geohash("__gz_lat", "__gz_lon", precision)) \
        .withColumnRenamed("__gz_lat", "zip_latitude").withColumnRenamed("__gz_lon", "zip_longitude") \
        .drop("__gz_zip")


def zip_cells(roof_planes: DataFrame, zip_gazetteer: DataFrame, precision: int = 4) -> DataFrame:
    """Every distinct raw ZIP text of the roof planes with its normalized ZIP,
    gazetteer location and geohash cell."""
    zips = roof_planes.select("zip").distinct()
    located = locate_zips(zips, zip_gazetteer, precision)
    return located.select("zip", "zip5", F.col("zip_latitude").alias("latitude"),
                          F.col("zip_longitude").alias("longitude"), "geohash")


def cell_irradiance_by_year(radiation: DataFrame, precision: int = 4) -> DataFrame:
    """Mean annual site irradiance per (geohash, year); null cells form one group."""
    cells = radiation.withColumn("geohash", geohash("latitude", "longitude", precision))
    return cells.groupBy("geohash", "year").agg(
        F.avg("ghi").alias("avg_ghi"), F.count("*").alias("n_sites")
    ).select("geohash", F.col("year").cast("int").alias("year"), "avg_ghi",
             F.col("n_sites").cast("long").alias("n_sites"))


def cell_irradiance_all_years(radiation: DataFrame, precision: int = 4) -> DataFrame:
    """Mean annual site irradiance per geohash over every year supplied."""
    cells = radiation.withColumn("geohash", geohash("latitude", "longitude", precision))
    return cells.groupBy("geohash").agg(
        F.avg("ghi").alias("avg_ghi"), F.count("*").alias("n_site_years")
    ).select("geohash", "avg_ghi", F.col("n_site_years").cast("long").alias("n_site_years"))


def with_plane_cells(roof_planes: DataFrame, zip_gazetteer: DataFrame, precision: int = 4) -> DataFrame:
    """Add ``geohash`` and ``source`` to every roof plane.

    The cell is that of the geometry's anchor (south-west corner of the bounding
    box for a MULTIPOLYGON, otherwise the centroid); when the geometry is null,
    empty, malformed or a collection, that of the row's ZIP.  ``source`` says which
    rule placed the plane, null when neither could.  Parsing never fails the job.
    """
    df = wkt.with_geometry(roof_planes, "the_geom_4326", "__geom")
    df = wkt.with_anchor(df, "__geom", "__anchor")
    df = df.withColumn("__geo_cell", geohash(F.col("__anchor.lat"), F.col("__anchor.lon"), precision))
    df = locate_zips(df, zip_gazetteer, precision)
    df = df.withColumnRenamed("geohash", "__zip_cell")
    df = df.withColumn("__zip_cell", F.when(F.col("__anchor").isNull(), F.col("__zip_cell")))
    df = df.withColumn("geohash", F.coalesce("__geo_cell", "__zip_cell")).withColumn(
        "source",
        F.when(F.col("__geo_cell").isNotNull(), "geometry").when(F.col("__zip_cell").isNotNull(), "zip"))
    return df.drop("__geom", "__anchor", "__geo_cell", "__zip_cell", "zip5", "zip_latitude", "zip_longitude")


def geohash_roof_planes(roof_planes: DataFrame, zip_gazetteer: DataFrame, precision: int = 4) -> DataFrame:
    """Each roof plane's cell, by geometry or else by ZIP."""
    cols = roof_planes.select("gid", "bldg_fid", "source_dir", "zip", "the_geom_4326")
    return with_plane_cells(cols, zip_gazetteer, precision).select(
        "gid", "bldg_fid", "source_dir", "geohash", "source")


def geometry_centroids(roof_planes: DataFrame) -> DataFrame:
    """Centroid latitude and longitude of every roof plane's geometry."""
    df = wkt.with_geometry(roof_planes.select("gid", "bldg_fid", "source_dir", "the_geom_4326"),
                           "the_geom_4326", "__geom")
    df = wkt.with_centroid(df, "__geom", "__c")
    return df.select("gid", "bldg_fid", "source_dir", F.col("__c.lat").alias("centroid_lat"),
                     F.col("__c.lon").alias("centroid_lon"))


def geometry_anchors(roof_planes: DataFrame) -> DataFrame:
    """The anchor point of every roof plane and whether it is a MULTIPOLYGON."""
    df = wkt.with_geometry(roof_planes.select("gid", "bldg_fid", "source_dir", "the_geom_4326"),
                           "the_geom_4326", "__geom")
    df = wkt.with_anchor(df, "__geom", "__a")
    return df.select("gid", "bldg_fid", "source_dir", F.col("__a.lat").alias("anchor_lat"),
                     F.col("__a.lon").alias("anchor_lon"),
                     F.when(F.col("__geom.valid"), F.col("__geom.gtype") == "MULTIPOLYGON").alias("is_multipolygon"))


# SQL (DuckDB) stating the results above; the test suite compares them.
GEOHASH_SITES_SQL = f"""
SELECT site_id, latitude, longitude, {geohash_sql("latitude", "longitude", 4)} AS geohash FROM grid_sites"""

ZIP_GAZETTEER_UNIQUE_SQL = f"""
SELECT zip, count(*) AS n_rows, list_sort(list_distinct(list(city))) AS cities, min(state) AS state,
       avg({finite_sql("latitude")}) AS latitude, avg({finite_sql("longitude")}) AS longitude
FROM zip_gazetteer GROUP BY zip"""

ZIP_CELLS_SQL = "WITH z AS (SELECT DISTINCT zip FROM roof_planes)" + gazetteer_cte(4) + f"""
SELECT z.zip, {zip5_sql("z.zip")} AS zip5, gz.latitude, gz.longitude, gz.geohash
FROM z LEFT JOIN gz ON gz.zip = {zip5_sql("z.zip")}"""

CELL_IRRADIANCE_BY_YEAR_SQL = "WITH " + RADIATION_CTE + cell_means_cte(4) + """
SELECT geohash, year, avg_ghi, n_sites FROM cell_year"""

CELL_IRRADIANCE_ALL_YEARS_SQL = "WITH " + RADIATION_CTE + cell_means_cte(4) + """
SELECT geohash, avg(ghi) AS avg_ghi, count(*) AS n_site_years FROM rad_cells GROUP BY geohash"""
