"""Year-to-year behaviour of cell irradiance: variability and linear trend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _usable(cell_years: DataFrame) -> DataFrame:
    return cell_years.where(F.col("geohash").isNotNull() & F.col("avg_ghi").isNotNull())


def ghi_interannual_variability(cell_years: DataFrame) -> DataFrame:
    """Per cell: years, mean, sample standard deviation, coefficient of variation,
    least and greatest of the yearly mean irradiance."""
    agg = _usable(cell_years).groupBy("geohash").agg(
        F.count("*").cast("long").alias("n_years"),
        F.avg("avg_ghi").alias("mean_ghi"),
        F.stddev_samp("avg_ghi").alias("stddev_ghi"),
        F.min("avg_ghi").alias("min_ghi"),
        F.max("avg_ghi").alias("max_ghi"))
    sd = F.when(F.col("n_years") > 1, F.col("stddev_ghi"))
    cv = F.when((F.col("mean_ghi") != 0) & sd.isNotNull(), sd / F.col("mean_ghi"))
    return agg.select("geohash", "n_years", "mean_ghi", sd.alias("stddev_ghi"), cv.alias("cv"),
                      "min_ghi", "max_ghi")


def ghi_trend_forecast(cell_years: DataFrame, min_years: int = 3) -> DataFrame:
    """Ordinary least-squares line of each cell's yearly mean against the year, and
    its value the year after the last one.  Cells with fewer than ``min_years``
    years are left out; r2 is null when every value is equal.

    The fit needs only per-cell sums, so it is one aggregation with partial
    aggregation before the shuffle.
    """
    d = _usable(cell_years).select("geohash", F.col("year").cast("double").alias("x"),
                                   F.col("avg_ghi").alias("y"), "year")
    agg = d.groupBy("geohash").agg(
        F.count("*").cast("long").alias("n_years"),
        F.avg("x").alias("mx"), F.avg("y").alias("my"),
        F.covar_pop("x", "y").alias("cxy"), F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"),
        F.max("year").alias("last_year"), F.min("y").alias("ymin"), F.max("y").alias("ymax"))
    agg = agg.where(F.col("n_years") >= int(min_years))
    slope = F.col("cxy") / F.col("vx")
    intercept = F.col("my") - slope * F.col("mx")
    forecast = intercept + slope * (F.col("last_year") + 1).cast("double")
    r2 = F.when(F.col("ymax") > F.col("ymin"),
                F.lit(1.0) - F.greatest(F.col("vy") - slope * F.col("cxy"), F.lit(0.0)) / F.col("vy"))
    return agg.select("geohash", "n_years", slope.alias("slope_per_year"),
                      F.col("last_year").cast("int").alias("last_year"), forecast.alias("forecast"),
                      r2.alias("r2"))
