"""Successive roof surveys of the same places.

A delivery directory is named after its place and the last two digits of its year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.duckdb_sql import RADIATION_CTE, cell_means_cte, gazetteer_cte, zip5_sql
from ..functions.zipcodes import zip5
from .adjacency import outline_id, shapes, touching_pairs
from .cells import cell_irradiance_all_years, locate_zips
from .potential import solar_power
from .rooftops import dedupe_roof_planes, directory_year

def survey_order(roof_planes: DataFrame) -> DataFrame:
    """One row per survey: source_dir, its place and survey year, and the next older survey and the next newer one."""
    order = Window.partitionBy("place").orderBy("survey")
    return roof_planes.select("source_dir").distinct().withColumns({"place": F.regexp_extract("source_dir", r"^(.*)_[0-9]{2}$", 1), "survey": directory_year("source_dir")}) \
        .withColumns({"older": F.lag("source_dir").over(order), "newer": F.lead("source_dir").over(order)})


def current_market(roof_planes: DataFrame, zip_gazetteer: DataFrame, radiation: DataFrame, precision: int = 4) -> DataFrame:
    """Today's market per normalized ZIP: the newest survey of every place under its cell's long-run irradiance.

    Surveys are chosen first, so that rows of older ones need no comparison.
    Exactly repeated rows count once.  Areas are totalled before ZIPs are located.
    """
    newest = survey_order(roof_planes).where(F.col("newer").isNull()).select("source_dir")
    planes = dedupe_roof_planes(roof_planes.join(newest, "source_dir", "left_semi")).withColumn("survey", directory_year("source_dir"))
    totals = planes.groupBy(zip5(F.col("zip")).alias("zip")).agg(
        F.min("survey").alias("first_survey"), F.max("survey").alias("last_survey"), F.count("*").alias("n_planes"),
        (F.sum("flatarea_m2") + F.sum("slopearea_m2")).alias("dev_area"))
    means = cell_irradiance_all_years(radiation, precision).select("geohash", "avg_ghi")
    return locate_zips(totals, zip_gazetteer, precision).join(means, "geohash", "left").select(
        "zip5", "geohash", "first_survey", "last_survey", "n_planes", "dev_area", "avg_ghi",
        solar_power("dev_area", "avg_ghi").alias("solar_power"))


def roof_survey_changes(roof_planes: DataFrame) -> DataFrame:
    """Buildings that are new, gone or kept between a place's successive surveys.

    Every building of two compared surveys gives a row for each survey that holds it.  It is
    'kept' if one of its outlines touches an outline of the other survey, whatever the ids,
    'unknown' if it has no usable outline, and otherwise 'new' in the newer and 'gone' in the older one.
    """
    order = survey_order(roof_planes)
    compared = order.select("source_dir", F.explode(F.array(
        F.struct(F.col("older").alias("other_dir"), F.lit("new").alias("alone")),
        F.struct(F.col("newer").alias("other_dir"), F.lit("gone").alias("alone")))).alias("c")) \
        .select("source_dir", "c.*").where(F.col("other_dir").isNotNull())
    found = shapes(roof_planes).checkpoint()
    area = F.coalesce("flatarea_m2", F.lit(0.0)) + F.coalesce("slopearea_m2", F.lit(0.0))
    rows = dedupe_roof_planes(roof_planes).select("source_dir", "bldg_fid", area.alias("area"), outline_id(F.col("the_geom_4326")).alias("shape_id"))
    shaped = rows.join(found.select("shape_id"), "shape_id").select("source_dir", "bldg_fid", "shape_id").distinct()
    pairs = touching_pairs(found).toDF("shape_id", "other_shape")
    same = found.select("shape_id", F.col("shape_id").alias("other_shape"))
    links = pairs.union(pairs.select("other_shape", "shape_id")).union(same)
    others = shaped.select(F.col("source_dir").alias("other_dir"), F.col("shape_id").alias("other_shape")).distinct()
    kept = shaped.join(compared, "source_dir").join(links, "shape_id").join(others, ["other_dir", "other_shape"]) \
        .select("source_dir", "other_dir", "bldg_fid").distinct().withColumn("kept", F.lit(True))
    known = shaped.select("source_dir", "bldg_fid").distinct().withColumn("known", F.lit(True))
    buildings = rows.groupBy("source_dir", "bldg_fid").agg(F.sum("area").alias("dev_area"))
    status = F.when(F.col("known").isNull(), "unknown").when(F.col("kept"), "kept").otherwise(F.col("alone"))
    return buildings.join(compared, "source_dir").join(known, ["source_dir", "bldg_fid"], "left") \
        .join(kept, ["source_dir", "other_dir", "bldg_fid"], "left") \
        .select(F.col("source_dir").alias("survey_dir"), "other_dir", "bldg_fid", status.alias("status"), "dev_area")


# SQL (DuckDB) stating the first result above; the test suite compares it.
CURRENT_MARKET_SQL = "WITH " + RADIATION_CTE + cell_means_cte(4) + gazetteer_cte(4) + f""",
s AS (SELECT DISTINCT *, left(source_dir, length(source_dir) - 3) AS place, 2000 + right(source_dir, 2)::INTEGER AS survey FROM roof_planes),
z AS (SELECT {zip5_sql("zip")} AS zip5, min(survey) AS first_survey, max(survey) AS last_survey, count(*) AS n_planes,
             sum(flatarea_m2) + sum(slopearea_m2) AS dev_area
      FROM s WHERE survey = (SELECT max(survey) FROM s t WHERE t.place = s.place) GROUP BY 1),
m AS (SELECT geohash, avg(ghi) AS avg_ghi FROM rad_cells GROUP BY geohash)
SELECT z.zip5, gz.geohash, first_survey, last_survey, n_planes, dev_area, avg_ghi, dev_area * avg_ghi / 1e9 AS solar_power
FROM z LEFT JOIN gz ON gz.zip = z.zip5 LEFT JOIN m ON m.geohash = gz.geohash"""
