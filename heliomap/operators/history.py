"""The ZIP market as it was known on each day that irradiance was delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .cells import geohash_sites
from .potential import solar_power
from .radiation import series_total, usable_years


def cell_history(ghi_series: DataFrame, grid_sites: DataFrame, irradiance_files: DataFrame, precision: int = 4) -> DataFrame:
    """Mean irradiance of each cell and year from day to day: geohash, year, valid_from, valid_until, avg_ghi.

    Every delivery replaces what its site had before, so a day changes the cell's sum and count
    by the difference.  Running totals of these whole numbers give each day's mean without computing any
    day anew.  Days are UTC; a null list takes its site's total away.
    """
    usable = usable_years(irradiance_files).select("year", "scale_factor")
    rows = ghi_series.join(F.broadcast(usable.select("year")), "year", "left_semi").select(
        "site_id", "year", "delivered_at", F.to_date("delivered_at").alias("day"), series_total(F.col("ghi")).alias("total"))
    daily = rows.groupBy("site_id", "year", "day").agg(F.max_by("total", "delivered_at").alias("total"))
    before = F.lag("total").over(Window.partitionBy("site_id", "year").orderBy("day"))
    known = lambda total: F.when(total.isNull(), 0).otherwise(1)
    zero = F.lit(0)
    changes = daily.withColumn("before", before).select(
        "site_id", "year", "day", (F.coalesce("total", zero) - F.coalesce("before", zero)).alias("more"),
        (known(F.col("total")) - known(F.col("before"))).alias("sites"))
    cells = geohash_sites(grid_sites, precision).where(F.col("geohash").isNotNull()).select("site_id", "geohash")
    days = changes.join(cells, "site_id").groupBy("geohash", "year", "day").agg(F.sum("more").alias("more"), F.sum("sites").alias("sites"))
    order = Window.partitionBy("geohash", "year").orderBy("day")
    total, sites = (F.sum(c).over(order) for c in ("more", "sites"))
    return days.withColumns({"total": total, "known": sites, "valid_until": F.lead("day").over(order)}) \
        .join(F.broadcast(usable), "year").select(
            "geohash", "year", F.col("day").alias("valid_from"), "valid_until",
            F.when(F.col("known") > 0, F.col("total") / F.col("scale_factor") / F.col("known")).alias("avg_ghi"))


def market_as_of(market: DataFrame, history: DataFrame) -> DataFrame:
    """Every row of a ZIP market with its energy in each period of its cell's history.

    The market known on a day is the row whose valid_from is that day or the latest one
    before it.  Market rows whose cell and year had no delivery give no rows.
    """
    rows = market.select("geohash", "year", "zip", "city", "state", "tot_developable_area").join(history, ["geohash", "year"])
    return rows.select("year", "zip", "city", "state", "valid_from", "valid_until", "avg_ghi",
                       solar_power("tot_developable_area", "avg_ghi").alias("solar_power"))
