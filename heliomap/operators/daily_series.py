"""Daily irradiance: typical years, and gaps filled from neighbouring sites."""

from __future__ import annotations

from calendar import isleap

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.frames import stored
from .radiation import SATURATED, usable_years
from .spatial import DEFAULT_RADIUS_MILES, radius_pairs

# Distances between distributions closer than this count as equal.
EQUAL_DISTANCE = 1e-9
CALENDAR = pd.date_range("2001-01-01", "2001-12-31")  # a year without 29 February
# So many nearest sites are asked at first for missing days.
FIRST_ASKED = 4


def newest_series(ghi_series: DataFrame, grid_sites: DataFrame, irradiance_files: DataFrame) -> DataFrame:
    """The newest delivery per known site and usable year: site_id, year, scale_factor, n_steps, ghi."""
    usable = F.broadcast(usable_years(irradiance_files))
    return ghi_series.join(usable, "year").groupBy("site_id", "year", "scale_factor", "n_steps") \
        .agg(F.max_by("ghi", "delivered_at").alias("ghi")).join(grid_sites.select("site_id"), "site_id", "left_semi")


def _typical_months(key: tuple, series: pd.DataFrame) -> pd.DataFrame:
    """One site's typical year from its series of year, ghi and scale_factor."""
    series = series.sort_values("year")
    years, readings = series["year"].to_numpy(), np.full((len(series), len(CALENDAR)), np.nan)
    for row, year, ghi, scale in zip(readings, years.tolist(), series["ghi"], series["scale_factor"]):
        own = np.asarray(ghi, float)
        own = (np.delete(own, 59) if isleap(year) and len(own) > 59 else own)[:len(row)] / scale  # 29 February is day 59
        row[:len(own)] = own
    found = []
    for month in range(1, 13):
        days = CALENDAR.month == month
        full = ~np.isnan(readings[:, days]).any(axis=1)
        if not full.any():
            continue
        own = readings[full][:, days]
        share = (own[:, None] <= own[..., None]).mean(axis=2)
        distance = np.abs(share - np.searchsorted(np.sort(own, axis=None), own, "right") / own.size).mean(axis=1)
        typical = int((distance <= distance.min() + EQUAL_DISTANCE).argmax())
        found.append(pd.DataFrame({"site_id": key[0], "month": month, "day": CALENDAR.day[days], "source_year": years[full][typical], "ghi": own[typical]}))
    return pd.concat(found) if found else pd.DataFrame(columns=["site_id", "month", "day", "source_year", "ghi"])


def typical_solar_year(ghi_series: DataFrame, grid_sites: DataFrame, irradiance_files: DataFrame) -> DataFrame:
    """A year of daily irradiance per site, each calendar month taken from its most typical year.

    A year's month takes part if it has a reading on every day.  The most typical one is that
    whose distribution of daily values lies closest to the distribution over all years; the
    earlier year wins a tie.  29 February is left out.  Whole series are shuffled, not
    their days, and a task holds one site at a time.
    """
    series = newest_series(ghi_series, grid_sites, irradiance_files).where(F.col("ghi").isNotNull()) \
        .select("site_id", "year", F.col("ghi").cast("array<double>").alias("ghi"), F.col("scale_factor").cast("double").alias("scale_factor"))
    return series.groupBy("site_id").applyInPandas(_typical_months, "site_id long, month int, day int, source_year int, ghi double")


def _nearest_readings(gaps: DataFrame, series: DataFrame, sites: DataFrame, radius_miles: float) -> DataFrame:
    """Readings for missing days from the nearest site that has one: site_id, year, days of (day, value).

    The nearest sites are asked first and farther ones only for days that are still missing, so
    few series travel.  Each time four times as many sites are asked, until no gap or site is left.
    """
    near = Window.partitionBy("site_id").orderBy("distance_miles", "other")
    pairs = radius_pairs(sites, ["site_id"], sites.withColumnRenamed("site_id", "other"), ["other"], radius_miles) \
        .where(F.col("site_id") != F.col("other")).join(gaps.select("site_id").distinct(), "site_id", "left_semi")
    ranked = stored(pairs.select("site_id", "other", F.row_number().over(near).alias("rank")), "near-sites")
    last, asked, more = ranked.agg(F.max("rank")).first()[0] or 0, 0, FIRST_ASKED
    lenders = series.select(F.col("site_id").alias("other"), "year", "ghi")
    found = gaps.select("site_id", "year", F.array().cast("array<struct<day:int,value:int>>").alias("days")).where("false")
    while asked < last and not gaps.isEmpty():
        readings = F.filter(F.transform("missing", lambda day: F.struct(day.alias("day"), F.get("ghi", day).cast("int").alias("value"))),
                            lambda x: x["value"].isNotNull())
        best = gaps.join(ranked.where(F.col("rank").between(asked + 1, asked + more)), "site_id").join(lenders, ["other", "year"]) \
            .select("site_id", "year", "rank", F.explode(readings).alias("o")) \
            .groupBy("site_id", "year", "o.day").agg(F.min_by("o.value", "rank").alias("value"))
        new = stored(best.groupBy("site_id", "year").agg(F.collect_list(F.struct("day", "value")).alias("days")), "filled-days")
        found = found.union(new)
        left = F.when(F.col("days").isNull(), F.col("missing")).otherwise(F.array_except("missing", "days.day"))
        gaps = stored(gaps.join(new, ["site_id", "year"], "left").select("site_id", "year", left.alias("missing"))
                      .where(F.size("missing") > 0), "open-days")
        asked, more = asked + more, more * 4
    return found


def repaired_series(ghi_series: DataFrame, grid_sites: DataFrame, irradiance_files: DataFrame,
                    radius_miles: float = DEFAULT_RADIUS_MILES) -> DataFrame:
    """Every series with its missing days taken from the nearest site that has a reading.

    A day is missing if its reading is null, absent or saturated.  Filled days never fill
    others.  Returns site_id, year, scale_factor, n_missing, n_filled and ghi, a list of
    n_steps readings that are null where no site within ``radius_miles`` has one.
    """
    usable = lambda day: F.when(F.get("ghi", day) < SATURATED, F.get("ghi", day))
    steps = F.when(F.col("n_steps") > 0, F.sequence(F.lit(0), F.col("n_steps") - 1)).otherwise(F.array().cast("array<int>"))
    series = stored(newest_series(ghi_series, grid_sites, irradiance_files).withColumn("ghi", F.transform(steps, usable))
                    .withColumn("missing", F.filter(steps, lambda day: F.get("ghi", day).isNull())), "series-days")
    sites = grid_sites.select("site_id", "latitude", "longitude")
    gaps = series.where(F.size("missing") > 0).select("site_id", "year", "missing")
    filled = _nearest_readings(gaps, series, sites, radius_miles).groupBy("site_id", "year").agg(
        F.map_from_entries(F.flatten(F.collect_list("days"))).alias("filled"))
    value = F.transform("ghi", lambda x, day: F.coalesce(x, F.try_element_at("filled", day)))
    return series.join(filled, ["site_id", "year"], "left").select(
        "site_id", F.col("year").cast("int").alias("year"), "scale_factor", F.size("missing").alias("n_missing"),
        F.coalesce(F.size("filled"), F.lit(0)).alias("n_filled"), value.alias("ghi"))


def repaired_totals(repaired: DataFrame) -> DataFrame:
    """Annual totals of ``repaired_series``; null for a series without any reading."""
    known = F.filter("ghi", lambda x: x.isNotNull())
    total = F.aggregate(known, F.lit(0).cast("long"), lambda acc, x: acc + x)
    return repaired.select("site_id", "year", "n_missing", "n_filled",
                           F.when(F.size(known) > 0, total / F.col("scale_factor")).alias("ghi"))


# SQL (DuckDB) stating the typical year; the test suite compares it.
TYPICAL_SOLAR_YEAR_SQL = """
WITH l AS (SELECT g.site_id, g.year, f.scale_factor, arg_max(g.ghi, g.delivered_at) AS ghi
           FROM ghi_series g JOIN irradiance_files f ON f.year = g.year AND f.scale_factor > 0
           WHERE g.site_id IN (SELECT site_id FROM grid_sites) GROUP BY ALL),
e AS (SELECT site_id, year, scale_factor, unnest(ghi) AS v, unnest(range(len(ghi))) AS i FROM l),
d AS (SELECT site_id, year, v / scale_factor AS ghi, make_date(year, 1, 1) + i::INTEGER AS date FROM e WHERE v IS NOT NULL),
m AS (SELECT site_id, year, month(date) AS month, day(date) AS day, ghi, CASE month(date) WHEN 2 THEN 28 ELSE day(last_day(date)) END AS length
      FROM d WHERE year(date) = year AND NOT (month(date) = 2 AND day(date) = 29)),
c AS (SELECT site_id, month, year, list(ghi) AS own FROM m GROUP BY ALL HAVING count(*) = max(length)),
p AS (SELECT site_id, month, flatten(list(own)) AS pool FROM c GROUP BY ALL),
x AS (SELECT site_id, month, year, pool, own, unnest(own) AS v FROM c JOIN p USING (site_id, month)),
s AS (SELECT site_id, month, year, avg(abs(len(list_filter(own, lambda a: a <= v)) / len(own) - len(list_filter(pool, lambda a: a <= v)) / len(pool))) AS distance
      FROM x GROUP BY ALL),
t AS (SELECT site_id, month, min(year) AS year FROM s
      WHERE distance <= (SELECT min(distance) FROM s o WHERE o.site_id = s.site_id AND o.month = s.month) + 1e-9 GROUP BY ALL)
SELECT site_id, month::INTEGER AS month, day::INTEGER AS day, year::INTEGER AS source_year, ghi FROM t JOIN m USING (site_id, month, year)"""
