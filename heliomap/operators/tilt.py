"""Energy on tilted roofs.

The market formula takes every roof for level.  Here a sloped area receives direct light
by the angle at which the noon sun of the equinox meets it, diffuse light by the share of
the sky it sees, and light reflected from the ground by the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.zipcodes import zip5
from .cells import locate_zips
from .potential import solar_power

DIFFUSE_SHARE = 0.4
GROUND_REFLECTION = 0.2


def tilted_roof_potential(roof_planes: DataFrame, zip_gazetteer: DataFrame, means: DataFrame, precision: int = 4) -> DataFrame:
    """Energy per year and normalized ZIP with (``tilted_power``) and without (``level_power``) tilt.

    ``means`` holds geohash, year and avg_ghi.  Planes of a ZIP with the same slope and aspect
    are totalled before ZIPs are located.  A plane that faces away from the noon sun gets no
    direct light.  One without a known slope counts as level, one without a known aspect as
    facing east or west.
    """
    known = lambda c: F.when(~F.isnan(c), F.radians(c))
    area, flat = F.coalesce("slopearea_m2", F.lit(0.0)), F.coalesce("flatarea_m2", F.lit(0.0))
    alike = roof_planes.groupBy("year", zip5(F.col("zip")).alias("zip"), F.coalesce(known("slope"), F.lit(0.0)).alias("slope"),
                                F.coalesce(-F.cos(known("aspect")), F.lit(0.0)).alias("south")).agg(
        F.sum(flat).alias("flat"), F.sum(area).alias("sloped"))
    located = locate_zips(alike, zip_gazetteer, precision)
    level = F.cos("slope")
    direct = F.greatest(level + F.tan(F.radians("zip_latitude")) * F.sin("slope") * F.col("south"), F.lit(0.0))
    share = (1 - DIFFUSE_SHARE) * direct + DIFFUSE_SHARE * (1 + level) / 2 + GROUND_REFLECTION * (1 - level) / 2
    totals = located.groupBy("year", "zip5", "geohash").agg(
        F.sum(F.col("flat") + F.col("sloped")).alias("dev_area"), F.sum(F.col("flat") + F.col("sloped") * share).alias("lit"))
    return totals.join(means, ["geohash", "year"], "left").select(
        F.col("year").cast("int").alias("year"), "zip5", "dev_area", "avg_ghi", solar_power("dev_area", "avg_ghi").alias("level_power"),
        solar_power("lit", "avg_ghi").alias("tilted_power"))
