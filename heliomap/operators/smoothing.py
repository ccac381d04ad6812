"""Smoothing of cell irradiance over neighbouring cells.

A cell with few sites gives a noisy mean.  The smoothed values balance two pulls: every cell is
drawn to its own raw mean (weight: its number of sites) and to the values of those of its eight
neighbours that have one in the same year (weight ``neighbour_weight`` each).  This is one sparse
system of linear equations over all cells.  Conjugate gradients solve it: each round is one join
along the neighbour links and two sums, and the number of rounds does not grow with the map.
Rounds are written to the shared folder, so a lost executor repeats part of one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.frames import stored
from .spatial import with_neighbours

CELL = ["geohash", "year"]


def _sum(df: DataFrame, value) -> float:
    return df.agg(F.sum(value)).first()[0] or 0.0


def irradiance_smoothing(cell_years: DataFrame, precision: int = 4, neighbour_weight: float = 1.0,
                         tolerance: float = 1e-6) -> DataFrame:
    """Smoothed mean per (geohash, year), with the raw mean, site count and rounds.

    The search ends when what is left of the equations' error is ``tolerance`` times its start.
    Rows without a cell or mean are left out.
    """
    base = stored(cell_years.where(F.col("geohash").isNotNull() & F.col("avg_ghi").isNotNull())
                  .select(*CELL, F.col("avg_ghi").alias("raw"), F.col("n_sites").cast("double").alias("w")), "smoothing-cells")
    edges = stored(with_neighbours(base.select(*CELL), "geohash", precision, 1).select(*CELL, "neighbour")
                   .join(base.select(F.col("geohash").alias("neighbour"), "year"), ["neighbour", "year"])
                   .where(F.col("neighbour") != F.col("geohash")).distinct(), "smoothing-links")

    def around(df: DataFrame, value: str) -> DataFrame:
        """Every cell's sum of a column over its neighbours."""
        near = df.select(F.col("geohash").alias("neighbour"), "year", value)
        return edges.join(near, ["neighbour", "year"]).groupBy(*CELL).agg(F.sum(value).alias("near"), F.count("*").alias("n_near"))

    # Starting from the raw means, the error of a cell's equation is the pull of its neighbours.
    near = F.coalesce("near", F.lit(0.0))
    links = F.coalesce("n_near", F.lit(0))
    error = F.lit(neighbour_weight) * (near - links * F.col("raw"))
    state = stored(base.join(around(base, "raw"), CELL, "left").select(
        *CELL, F.col("raw").alias("v"), error.alias("r"), (F.col("w") + neighbour_weight * links).alias("d"))
        .withColumn("p", F.col("r") / F.col("d")), "smoothing-round")
    left = start = _sum(state, F.col("r") * F.col("r") / F.col("d"))
    rounds = 0
    while left > tolerance ** 2 * start:
        rounds += 1
        pulled = stored(state.join(around(state, "p"), CELL, "left").select(
            *state.columns, (F.col("d") * F.col("p") - neighbour_weight * near).alias("q")), "smoothing-pull")
        step = left / _sum(pulled, F.col("p") * F.col("q"))
        moved = pulled.select(*CELL, (F.col("v") + step * F.col("p")).alias("v"), (F.col("r") - step * F.col("q")).alias("r"), "d", "p")
        before, left = left, _sum(moved, F.col("r") * F.col("r") / F.col("d"))
        state = moved.withColumn("p", F.col("r") / F.col("d") + left / before * F.col("p"))
    return base.join(state, CELL).select(
        "geohash", F.col("year").cast("int").alias("year"), F.col("raw").alias("avg_ghi"), F.col("w").cast("long").alias("n_sites"),
        F.col("v").alias("smoothed_ghi"), F.lit(rounds).alias("rounds"))
