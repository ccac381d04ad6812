"""Solar energy reaching usable roofs.

solar_power = developable area (flat + sloped, m²) × mean annual GHI of the cell
(Wh/m²) / 1e9, in GWh.  The GHI is the plain sum of the stored daily values over the
year divided by the scale factor; no panel efficiency, tilt or time-step factor is
applied, so the figure is the energy that falls on the roof, not what a system
would produce.

Three placements exist:

* ``zip_potential`` (the flagship): rooftop area totalled per (year, zip, city,
  state) first, then located once per group by the ZIP's gazetteer point, and
  matched to the cell's mean of the same year;
* ``zip_cell_potential``: each plane located by its own geometry (or its ZIP),
  totalled per cell, matched to the same year;
* ``plane_potential``: one row per plane, matched to the cell's mean over all
  years.

Rooftops that find no irradiance stay in the result with null ``avg_ghi`` and
``solar_power``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.duckdb_sql import market_cte
from ..functions.frames import small_side, stored
from .cells import (cell_irradiance_all_years, cell_irradiance_by_year, locate_zips,
                    with_plane_cells)
from .rooftops import project_rooftops, rooftop_totals_by_zip

COUNTRY = "United States"
GWH_PER_WH = 1e9

MARKET_COLUMNS = ("geohash", "year", "zip", "city", "state", "country", "tot_footprint_m2",
                  "tot_flatarea_m2", "tot_slopearea_m2", "tot_developable_area", "solar_power",
                  "avg_ghi")


def solar_power(area, avg_ghi) -> F.Column:
    """Energy in GWh on ``area`` m² under ``avg_ghi`` Wh/m²: area × ghi / 1e9."""
    a = F.col(area) if isinstance(area, str) else area
    g = F.col(avg_ghi) if isinstance(avg_ghi, str) else avg_ghi
    return a * g / F.lit(GWH_PER_WH)


def _known_cells(cell_means: DataFrame) -> DataFrame:
    return cell_means.where(F.col("geohash").isNotNull())


def zip_potential(roof_planes: DataFrame, zip_gazetteer: DataFrame, radiation: DataFrame,
                  precision: int = 4) -> DataFrame:
    """The ZIP market: energy per raw (year, zip, city, state), located by the ZIP.

    Plan: project the eight rooftop columns (the geometry is never read), total
    them per group with map-side partial aggregation, locate each group's ZIP once
    in the gazetteer reduced to one row per ZIP, and left-join the per-(cell, year)
    mean of the annual site totals.  Every join is many-to-one on a reduced side,
    so the row count is that of the rooftop groups.
    """
    totals = rooftop_totals_by_zip(project_rooftops(roof_planes)).drop("n_planes")
    return market_of_totals(totals, zip_gazetteer, radiation, precision)


def market_of_totals(totals: DataFrame, zip_gazetteer: DataFrame, radiation: DataFrame,
                     precision: int = 4) -> DataFrame:
    """The ZIP market of roof areas already totalled per (year, zip, city, state)."""
    return market_of_means(totals, zip_gazetteer, cell_means(radiation, precision), precision)


def cell_means(radiation: DataFrame, precision: int = 4) -> DataFrame:
    """Mean annual irradiance (geohash, year, avg_ghi) of the located cells."""
    return _known_cells(cell_irradiance_by_year(radiation, precision)).select("geohash", "year", "avg_ghi")


def market_of_means(totals: DataFrame, zip_gazetteer: DataFrame, means: DataFrame, precision: int = 4) -> DataFrame:
    """The ZIP market of totalled roof areas under the given ``cell_means``."""
    located = locate_zips(totals, zip_gazetteer, precision)
    market = located.join(means, ["geohash", "year"], "left")
    dev = F.col("tot_flatarea_m2") + F.col("tot_slopearea_m2")
    return market.select(
        "geohash", F.col("year").cast("int").alias("year"), "zip", "city", "state",
        F.lit(COUNTRY).alias("country"), "tot_footprint_m2", "tot_flatarea_m2", "tot_slopearea_m2",
        dev.alias("tot_developable_area"), solar_power(dev, F.col("avg_ghi")).alias("solar_power"),
        "avg_ghi")


def zip_cell_potential_unrounded(roof_planes: DataFrame, zip_gazetteer: DataFrame,
                                 radiation: DataFrame, precision: int = 4) -> DataFrame:
    """Energy per raw (year, zip, geohash, city, state), each plane placed by its own
    geometry (or its ZIP), matched to the cell's mean of the same year; unrounded."""
    cols = roof_planes.select("year", "zip", "city", "state", "footprint_m2", "flatarea_m2",
                              "slopearea_m2", "the_geom_4326")
    placed = with_plane_cells(cols, zip_gazetteer, precision)
    totals = placed.groupBy("year", "zip", "geohash", "city", "state").agg(
        F.sum("footprint_m2").alias("tot_footprint_m2"),
        F.sum("flatarea_m2").alias("tot_flatarea_m2"),
        F.sum("slopearea_m2").alias("tot_slopearea_m2"))
    means = cell_means(radiation, precision)
    market = totals.join(means, ["geohash", "year"], "left")
    dev = F.col("tot_flatarea_m2") + F.col("tot_slopearea_m2")
    return market.select(
        "geohash", F.col("year").cast("int").alias("year"), "zip", "city", "state",
        F.lit(COUNTRY).alias("country"), "tot_footprint_m2", "tot_flatarea_m2", "tot_slopearea_m2",
        dev.alias("tot_developable_area"), solar_power(dev, F.col("avg_ghi")).alias("solar_power"),
        "avg_ghi")


def round_market(market: DataFrame) -> DataFrame:
    """Round area to 3 places and energy and GHI to 2, half away from zero.
    Energy is computed from unrounded inputs first."""
    return market.withColumn("tot_developable_area", F.round("tot_developable_area", 3)) \
        .withColumn("solar_power", F.round("solar_power", 2)) \
        .withColumn("avg_ghi", F.round("avg_ghi", 2))


def zip_cell_potential(roof_planes: DataFrame, zip_gazetteer: DataFrame, radiation: DataFrame,
                       precision: int = 4) -> DataFrame:
    """The geometry-located market, rounded (area 3 places, energy and GHI 2)."""
    return round_market(zip_cell_potential_unrounded(roof_planes, zip_gazetteer, radiation, precision))


def plane_cells_with_mean(roof_planes: DataFrame, zip_gazetteer: DataFrame, radiation: DataFrame,
                          precision: int = 4) -> DataFrame:
    """Every plane with its cell and the cell's mean GHI over all years (unrounded).

    The means are written first, so that their row count tells whether they can go to the
    planes; outlines are then never shuffled.  If the planes must be shuffled, those without
    a cell are spread by building instead of meeting in one task.
    """
    placed = with_plane_cells(roof_planes, zip_gazetteer, precision)
    means = stored(_known_cells(cell_irradiance_all_years(radiation, precision)).select(
        F.col("geohash").alias("__cell"), F.col("avg_ghi").alias("cell_mean_ghi")), "cell-means")
    key = F.coalesce("geohash", F.concat(F.lit("none-"), F.col("bldg_fid").cast("string")))
    return placed.withColumn("__key", key).join(small_side(means), F.col("__key") == F.col("__cell"), "left") \
        .drop("__key", "__cell")


def plane_potential(roof_planes: DataFrame, zip_gazetteer: DataFrame, radiation: DataFrame,
                    precision: int = 4) -> DataFrame:
    """Energy per roof plane, placed by geometry (or ZIP), under the cell's mean GHI
    over every year; the plane's own year is not used for the match."""
    df = plane_cells_with_mean(roof_planes, zip_gazetteer, radiation, precision)
    dev = F.col("flatarea_m2") + F.col("slopearea_m2")
    return df.select(
        "bldg_fid", F.col("year").cast("int").alias("year"), "zip", "gid", "city", "state",
        F.lit(COUNTRY).alias("country"), "footprint_m2", "flatarea_m2", "slopearea_m2",
        "the_geom_4326", F.round(dev, 3).alias("dev_area"),
        F.round(solar_power(dev, F.col("cell_mean_ghi")), 2).alias("solar_power"),
        F.round("cell_mean_ghi", 2).alias("avg_ghi"))


def building_potential(roof_planes: DataFrame, zip_gazetteer: DataFrame, radiation: DataFrame,
                       precision: int = 4, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Energy per building (``bldg_fid``), summed over its planes, unrounded.

    ``group_cols`` keeps extra grouping keys (such as state and city) so that a
    building carried by several groups is measured within each one.
    """
    cols = roof_planes.select("bldg_fid", "zip", "flatarea_m2", "slopearea_m2", "the_geom_4326", *group_cols)
    df = plane_cells_with_mean(cols, zip_gazetteer, radiation, precision)
    area = F.col("flatarea_m2") + F.col("slopearea_m2")
    matched = area.isNotNull() & F.col("cell_mean_ghi").isNotNull()
    return df.groupBy(*group_cols, "bldg_fid").agg(
        F.count("*").cast("long").alias("n_planes"),
        F.sum(area).alias("dev_area"),
        F.count(F.when(matched, 1)).cast("long").alias("matched_planes"),
        F.sum(F.when(matched, solar_power(area, F.col("cell_mean_ghi")))).alias("solar_power"),
    )


def top_buildings_by_city(roof_planes: DataFrame, zip_gazetteer: DataFrame, radiation: DataFrame,
                          k: int = 10, state: str | None = None, precision: int = 4) -> DataFrame:
    """The k buildings with the most potential in every raw (state, city).

    Ranking is a window over each city's buildings; ``row_number`` with a ``<= k``
    filter lets Spark keep only the top k per partition group before the final
    window (a group limit), so a city with millions of buildings never sorts them
    all in one task's memory beyond its top k.
    """
    planes = roof_planes if state is None else roof_planes.where(F.col("state") == state)
    per_bldg = building_potential(planes, zip_gazetteer, radiation, precision, ("state", "city"))
    per_bldg = per_bldg.where(F.col("solar_power").isNotNull())
    w = _rank_window(("state", "city"), F.col("solar_power").desc(), F.col("bldg_fid").asc())
    ranked = per_bldg.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("state", "city", F.col("rank").cast("int").alias("rank"), "bldg_fid", "solar_power")


def _rank_window(partition, *order):
    from pyspark.sql import Window
    return Window.partitionBy(*partition).orderBy(*order)


def zip_cell_disagreement(zip_market: DataFrame, cell_market_unrounded: DataFrame) -> DataFrame:
    """ZIP-located against geometry-located energy for every ZIP market row.

    Both markets are first reduced to one row per (year, zip, city, state) and then
    joined null-safely on that key.
    """
    key = ("year", "zip", "city", "state")
    dev = F.col("tot_flatarea_m2") + F.col("tot_slopearea_m2")
    cells = cell_market_unrounded.groupBy(*key).agg(
        F.count("*").cast("long").alias("n_cells"),
        F.sum(solar_power(dev, F.col("avg_ghi"))).alias("cell_solar_power"),
        F.sum(dev).alias("cell_area"),
    )
    z = zip_market.select(*key, F.col("solar_power").alias("zip_solar_power"),
                          F.col("tot_developable_area").alias("zip_area"))
    cond = [z[c].eqNullSafe(cells[c]) for c in key]
    joined = z.join(cells, cond, "left")
    return joined.select(
        *[z[c] for c in key], "zip_solar_power",
        F.coalesce(F.col("n_cells"), F.lit(0)).cast("long").alias("n_cells"),
        "cell_solar_power",
        (F.col("cell_solar_power") - F.col("zip_solar_power")).alias("diff"),
        (F.col("cell_area") - F.col("zip_area")).alias("area_diff"),
    )


# SQL (DuckDB) stating the flagship result; the test suite compares it.
ZIP_POTENTIAL_SQL = market_cte(4) + """
SELECT geohash, year, zip, city, state, country, tot_footprint_m2, tot_flatarea_m2, tot_slopearea_m2,
       tot_developable_area, solar_power, avg_ghi FROM market"""
