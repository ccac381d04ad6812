"""Approximate aggregates with stated error bounds, for cheap passes over all rows.

* distinct buildings per city: mergeable distinct-count sketches, exact for small cities;
* quantiles: Greenwald-Khanna sketches (``percentile_approx``), rank error at most
  n / accuracy;
* heavy ZIPs: a mergeable sketch of frequent items (``approx_top_k``);
* sampled market: a Bernoulli sample of planes, scaled by the sampling fraction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.zipcodes import zip5

# Binary logarithm of the buckets of a distinct-count sketch: 14 keep the relative standard deviation below 1%.
SKETCH_BITS = 14
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_buildings_by_city(roof_planes: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated distinct buildings and exact plane count per raw (state, city).

    A sketch stores its first values as they are, so small cities are counted exactly.
    """
    return roof_planes.groupBy("state", "city").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("bldg_fid", sketch_bits)).cast("double").alias("approx_buildings"),
        F.count("*").cast("long").alias("n_planes"))


def approx_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float], names: list[str],
                     count_name: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of ``value`` per group, with the exact count."""
    d = df.where(F.col(value).isNotNull())
    agg = d.groupBy(*keys).agg(F.count("*").cast("long").alias(count_name),
                               F.percentile_approx(value, probs, accuracy).alias("__q"))
    return agg.select(*keys, count_name, *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def approx_cell_ghi_quantiles(radiation_cells: DataFrame) -> DataFrame:
    """Median and 90th percentile of site annual totals per (geohash, year)."""
    d = radiation_cells.where(F.col("geohash").isNotNull())
    return approx_quantiles(d, ["geohash", "year"], "ghi", [0.5, 0.9], ["median", "p90"], "n_sites")


def approx_plane_area_quantiles(roof_planes: DataFrame) -> DataFrame:
    """10th, 50th and 90th percentiles of usable area per plane in every state."""
    d = roof_planes.select("state", (F.col("flatarea_m2") + F.col("slopearea_m2")).alias("area"))
    return approx_quantiles(d, ["state"], "area", [0.1, 0.5, 0.9], ["p10", "p50", "p90"], "n_planes")


def approx_heavy_zips(roof_planes: DataFrame, report_share: float = 0.005, floor_share: float = 0.004,
                      tracked: int = 10_000) -> DataFrame:
    """ZIPs (normalized) carrying at least ``report_share`` of all rows with a ZIP.

    One pass keeps a sketch of the ``tracked`` most frequent ZIPs.  Its counts are off by at
    most 3.5 rows per tracked ZIP and N rows, far less than half the gap between the two
    shares, so reporting from the midpoint on reports every ZIP at ``report_share`` and none
    below ``floor_share``.
    """
    share = (report_share + floor_share) / 2
    z = roof_planes.select(zip5(F.col("zip")).alias("zip5")).where(F.col("zip5").isNotNull())
    found = z.agg(F.count("*").alias("n"), F.expr(f"approx_top_k(zip5, {int(1 / share) + 1}, {tracked})").alias("top"))
    return found.select("n", F.explode("top").alias("t")).where(F.col("t.count") >= share * F.col("n")) \
        .select(F.col("t.item").alias("zip5"), F.col("t.count").alias("approx_planes"))


def sampled_roof_planes(roof_planes: DataFrame, fraction: float, seed: int = 17) -> DataFrame:
    """A Bernoulli sample of planes; each row is kept independently with ``fraction``."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    return roof_planes.sample(withReplacement=False, fraction=float(fraction), seed=int(seed))


def scale_sampled_market(market: DataFrame, fraction: float) -> DataFrame:
    """State market sizes of a market built from a sample, scaled up by 1/fraction."""
    return market.groupBy("state").agg(
        F.count("*").cast("long").alias("sampled_rows"),
        (F.sum("solar_power") / F.lit(float(fraction))).alias("est_market_size"),
        (F.sum("tot_developable_area") / F.lit(float(fraction))).alias("est_developable_area"),
    ).withColumn("fraction", F.lit(float(fraction)))
