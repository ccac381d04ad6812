"""Roof-plane totals, clean-up and checks.

Group keys are the raw delivered values: nulls form their own groups and case or
white-space variants stay apart, so no rooftop area is silently merged or lost.
All sums skip nulls (null when every value is null) and keep negative values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import wkt
from ..functions.duckdb_sql import gazetteer_cte, zip5_sql
from ..functions.zipcodes import zip5
from .cells import locate_zips, with_plane_cells

ROOF_COLUMNS = ("gid", "bldg_fid", "year", "zip", "city", "state", "footprint_m2", "slope",
                "aspect", "flatarea_m2", "slopearea_m2", "the_geom_4326", "source_dir")


def _area_sums():
    return [
        F.count("*").cast("long").alias("n_planes"),
        F.sum("footprint_m2").alias("tot_footprint_m2"),
        F.sum("flatarea_m2").alias("tot_flatarea_m2"),
        F.sum("slopearea_m2").alias("tot_slopearea_m2"),
    ]


def project_rooftops(roof_planes: DataFrame) -> DataFrame:
    """The eight rooftop columns the market needs; the geometry is dropped."""
    return roof_planes.select("bldg_fid", "footprint_m2", "slopearea_m2", "flatarea_m2",
                              "zip", "city", "state", "year")


def rooftop_totals_by_zip(roof_planes: DataFrame) -> DataFrame:
    """Plane count and area sums per raw (year, zip, city, state).

    Partial aggregation runs before the shuffle, so a city holding a large share
    of all planes sends only one partial row per group and task.
    """
    return roof_planes.groupBy("year", "zip", "city", "state").agg(*_area_sums()).select(
        F.col("year").cast("int").alias("year"), "zip", "city", "state", "n_planes",
        "tot_footprint_m2", "tot_flatarea_m2", "tot_slopearea_m2")


def rooftop_totals_by_zip_cell(roof_planes: DataFrame, zip_gazetteer: DataFrame,
                               precision: int = 4) -> DataFrame:
    """Plane count and area sums per raw (year, zip, geohash, city, state), each plane
    placed by its geometry, or by its ZIP when the geometry is unusable."""
    cols = roof_planes.select("year", "zip", "city", "state", "footprint_m2", "flatarea_m2",
                              "slopearea_m2", "the_geom_4326")
    placed = with_plane_cells(cols, zip_gazetteer, precision)
    return placed.groupBy("year", "zip", "geohash", "city", "state").agg(*_area_sums()).select(
        F.col("year").cast("int").alias("year"), "zip", "geohash", "city", "state", "n_planes",
        "tot_footprint_m2", "tot_flatarea_m2", "tot_slopearea_m2")


def dedupe_roof_planes(roof_planes: DataFrame) -> DataFrame:
    """Each distinct roof-plane row once; nulls equal nulls, text compared exactly."""
    return roof_planes.select(*ROOF_COLUMNS).dropDuplicates()


def directory_year(source_dir) -> F.Column:
    """2000 plus the two digits after the last underscore of the directory name."""
    col = F.col(source_dir) if isinstance(source_dir, str) else source_dir
    digits = F.regexp_extract(col, r"_([0-9]{2})$", 1)
    return F.when(digits != "", F.lit(2000) + digits.cast("int"))


def misfiled_planes(roof_planes: DataFrame) -> DataFrame:
    """Planes whose stated year differs from their delivery directory's year."""
    df = roof_planes.select("gid", "bldg_fid", "source_dir", "year",
                            directory_year("source_dir").alias("dir_year"))
    return df.where(~F.col("year").eqNullSafe(F.col("dir_year"))).select(
        "gid", "bldg_fid", "source_dir", F.col("year").cast("int").alias("year"),
        F.col("dir_year").cast("int").alias("dir_year"))


def building_rollup(roof_planes: DataFrame) -> DataFrame:
    """Buildings from their distinct plane rows: plane count, footprint counted once,
    usable areas, usable share of the footprint and the ZIPs they carry."""
    distinct = dedupe_roof_planes(roof_planes)
    agg = distinct.groupBy("bldg_fid").agg(
        F.count("*").cast("long").alias("n_planes"),
        F.max("footprint_m2").alias("footprint_m2"),
        F.sum("flatarea_m2").alias("tot_flatarea_m2"),
        F.sum("slopearea_m2").alias("tot_slopearea_m2"),
        F.array_sort(F.collect_set("zip")).alias("zips"),
    )
    share = F.when(F.col("footprint_m2") > 0,
                   (F.col("tot_flatarea_m2") + F.col("tot_slopearea_m2")) / F.col("footprint_m2"))
    return agg.select("bldg_fid", "n_planes", "footprint_m2", "tot_flatarea_m2", "tot_slopearea_m2",
                      share.alias("usable_share"), "zips")


def quarantine_roof_planes(roof_planes: DataFrame, zip_gazetteer: DataFrame,
                           precision: int = 4) -> DataFrame:
    """Every plane with the first reason it is rejected, or null when accepted.

    Reasons, in order: 'duplicate' (a copy beyond the first of an exactly repeated
    row), 'bad_area', 'bad_zip', 'bad_geometry', 'misfiled'.  Validation never fails
    the job: bad geometry and bad numbers only set a reason.
    """
    base = roof_planes.select(*ROOF_COLUMNS)
    # Copies of one row are identical, so which copy counts as the first does not
    # change the output.  Counting copies per distinct row keeps the work a grouping.
    counted = base.groupBy(*ROOF_COLUMNS).agg(F.count("*").alias("__copies"))
    copies = counted.select("*", F.explode(F.sequence(F.lit(1), F.col("__copies"))).alias("__copy"))
    df = wkt.with_geometry(copies, "the_geom_4326", "__geom")
    df = wkt.with_anchor(df, "__geom", "__anchor")
    df = df.withColumn("__zip5", zip5(F.col("zip")))
    known = zip_gazetteer.select(F.col("zip").alias("__gzz")).distinct().withColumn("__known", F.lit(True))
    df = df.join(known, F.col("__zip5") == F.col("__gzz"), "left")
    bad_area = (F.col("flatarea_m2").isNull() | (F.col("flatarea_m2") < 0)
                | F.col("slopearea_m2").isNull() | (F.col("slopearea_m2") < 0)
                | F.col("footprint_m2").isNull() | ~(F.col("footprint_m2") > 0))
    suffix = F.regexp_extract(F.col("source_dir"), r"_([0-9]{2})$", 1)
    misfiled = F.lpad((F.col("year") % 100).cast("string"), 2, "0") != suffix
    reason = (F.when(F.col("__copy") > 1, "duplicate")
              .when(bad_area, "bad_area")
              .when(F.col("__known").isNull(), "bad_zip")
              .when(F.col("__anchor").isNull(), "bad_geometry")
              .when(misfiled, "misfiled"))
    return df.select(*ROOF_COLUMNS, reason.alias("reason"))


def geometry_kind_summary(roof_planes: DataFrame) -> DataFrame:
    """Geometry kinds and validity per delivery directory, with the longest text."""
    df = wkt.with_geometry(roof_planes.select("source_dir", "the_geom_4326"), "the_geom_4326", "__geom")
    df = df.withColumn("kind", wkt.geometry_kind("the_geom_4326", F.col("__geom")))
    return df.groupBy("source_dir", "kind").agg(
        F.count("*").cast("long").alias("n_planes"),
        F.max(F.length("the_geom_4326")).cast("int").alias("max_length"))


def plane_area_check(roof_planes: DataFrame) -> DataFrame:
    """Reported usable area against the polygon's area on the sphere."""
    df = wkt.with_geometry(roof_planes.select("gid", "bldg_fid", "source_dir", "flatarea_m2",
                                              "slopearea_m2", "the_geom_4326"), "the_geom_4326", "__geom")
    df = wkt.with_sphere_area(df, "__geom", "geom_area_m2")
    df = df.where(F.col("geom_area_m2") > 0)
    reported = F.col("flatarea_m2") + F.col("slopearea_m2")
    return df.select("gid", "bldg_fid", "source_dir", "geom_area_m2", reported.alias("reported_area_m2"),
                     (reported / F.col("geom_area_m2")).alias("ratio"))


def orientation_sector(slope="slope", aspect="aspect") -> F.Column:
    """'flat', a compass sector of the aspect ('N', 'E', 'S', 'W') or 'unknown'."""
    s, a = F.col(slope), F.col(aspect)
    return (F.when(s.isNull(), "unknown")
            .when(s == 0, "flat")
            .when(a.isNull() | F.isnan(a), "unknown")
            .when((a >= 315) | (a < 45), "N")
            .when(a < 135, "E")
            .when(a < 225, "S")
            .otherwise("W"))


def roof_orientation_mix(roof_planes: DataFrame) -> DataFrame:
    """Usable area per state, city and orientation sector (null parts count as 0)."""
    area = F.coalesce(F.col("flatarea_m2"), F.lit(0.0)) + F.coalesce(F.col("slopearea_m2"), F.lit(0.0))
    df = roof_planes.select("state", "city", orientation_sector().alias("sector"), area.alias("area"))
    return df.groupBy("state", "city", "sector").agg(
        F.count("*").cast("long").alias("n_planes"), F.sum("area").alias("area"))


def unknown_zip_report(roof_planes: DataFrame, zip_gazetteer: DataFrame) -> DataFrame:
    """Raw ZIPs that cannot be located, why, and the roof area behind them."""
    per_zip = roof_planes.groupBy("zip").agg(
        F.count("*").cast("long").alias("n_planes"),
        F.sum("flatarea_m2").alias("__flat"), F.sum("slopearea_m2").alias("__slope"))
    located = locate_zips(per_zip, zip_gazetteer)
    known = zip_gazetteer.select(F.col("zip").alias("__gzz")).distinct().withColumn("__in_gz", F.lit(True))
    located = located.join(known, F.col("zip5") == F.col("__gzz"), "left")
    unlocated = located.where(F.col("zip_latitude").isNull() | F.col("zip_longitude").isNull())
    cause = (F.when(F.col("zip5").isNull(), "malformed")
             .when(F.col("__in_gz").isNull(), "not_in_gazetteer")
             .otherwise("no_coordinates"))
    dev = F.col("__flat") + F.col("__slope")
    return unlocated.select("zip", "zip5", cause.alias("cause"), "n_planes", dev.alias("dev_area"))


# SQL (DuckDB) stating the results above; the test suite compares them.
ROOFTOP_TOTALS_BY_ZIP_SQL = """
SELECT year::INTEGER AS year, zip, city, state, count(*) AS n_planes, sum(footprint_m2) AS tot_footprint_m2,
       sum(flatarea_m2) AS tot_flatarea_m2, sum(slopearea_m2) AS tot_slopearea_m2
FROM roof_planes GROUP BY year, zip, city, state"""

DEDUPE_ROOF_PLANES_SQL = """
SELECT DISTINCT gid, bldg_fid, year, zip, city, state, footprint_m2, slope, aspect, flatarea_m2,
       slopearea_m2, the_geom_4326, source_dir FROM roof_planes"""

MISFILED_PLANES_SQL = """
WITH d AS (SELECT gid, bldg_fid, source_dir, year,
                  2000 + CAST(nullif(regexp_extract(source_dir, '_([0-9]{2})$', 1), '') AS INTEGER) AS dir_year
           FROM roof_planes)
SELECT gid, bldg_fid, source_dir, year::INTEGER AS year, dir_year::INTEGER AS dir_year
FROM d WHERE year IS DISTINCT FROM dir_year"""

BUILDING_ROLLUP_SQL = """
WITH d AS (SELECT DISTINCT * FROM roof_planes),
b AS (SELECT bldg_fid, count(*) AS n_planes, max(footprint_m2) AS footprint_m2,
             sum(flatarea_m2) AS tot_flatarea_m2, sum(slopearea_m2) AS tot_slopearea_m2,
             list_sort(list_distinct(list(zip) FILTER (WHERE zip IS NOT NULL))) AS zips
      FROM d GROUP BY bldg_fid)
SELECT bldg_fid, n_planes, footprint_m2, tot_flatarea_m2, tot_slopearea_m2,
       CASE WHEN footprint_m2 > 0 THEN (tot_flatarea_m2 + tot_slopearea_m2) / footprint_m2 END AS usable_share,
       coalesce(zips, []) AS zips
FROM b"""

ROOF_ORIENTATION_MIX_SQL = """
WITH s AS (
  SELECT state, city,
         CASE WHEN slope IS NULL THEN 'unknown' WHEN slope = 0 THEN 'flat'
              WHEN aspect IS NULL OR isnan(aspect) THEN 'unknown'
              WHEN aspect >= 315 OR aspect < 45 THEN 'N' WHEN aspect < 135 THEN 'E'
              WHEN aspect < 225 THEN 'S' ELSE 'W' END AS sector,
         coalesce(flatarea_m2, 0) + coalesce(slopearea_m2, 0) AS area
  FROM roof_planes)
SELECT state, city, sector, count(*) AS n_planes, sum(area) AS area FROM s GROUP BY state, city, sector"""

UNKNOWN_ZIP_REPORT_SQL = "WITH z AS (SELECT zip, count(*) AS n_planes, sum(flatarea_m2) AS f, sum(slopearea_m2) AS s " \
    "FROM roof_planes GROUP BY zip)" + gazetteer_cte(4) + f""",
k AS (SELECT DISTINCT zip FROM zip_gazetteer),
j AS (SELECT z.*, {zip5_sql("z.zip")} AS zip5 FROM z)
SELECT j.zip, j.zip5,
       CASE WHEN j.zip5 IS NULL THEN 'malformed' WHEN k.zip IS NULL THEN 'not_in_gazetteer'
            ELSE 'no_coordinates' END AS cause,
       j.n_planes, j.f + j.s AS dev_area
FROM j LEFT JOIN gz ON gz.zip = j.zip5 LEFT JOIN k ON k.zip = j.zip5
WHERE gz.latitude IS NULL OR gz.longitude IS NULL"""

LOAD_ROOFTOP_YEAR_SQL = """
WITH y AS (SELECT min(regexp_extract(source_dir, '_([0-9]{2})$', 1)) AS suffix FROM roof_planes
           WHERE regexp_extract(source_dir, '_([0-9]{2})$', 1) <> '')
SELECT bldg_fid, footprint_m2, slopearea_m2, flatarea_m2, zip, city, state, year
FROM roof_planes, y WHERE regexp_matches(source_dir, '_' || y.suffix || '$')"""
