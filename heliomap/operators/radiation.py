"""Irradiance series: current deliveries, annual site totals and their checks.

A year's irradiance arrives as one daily series per site (``ghi_series``), possibly
several times: exact repeats, and later corrected deliveries.  The newest delivery
of a (site, year) is the valid one.  Stored values are scaled integers; dividing
the year's sum by the year's ``scale_factor`` gives Wh/m².  No time-step or
efficiency factor is applied.

Every reduction happens before a shuffle: a series is summed inside its row with
``aggregate`` (no explode), and only (site, year, delivered_at, total) travels to
the grouping that picks the newest delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.duckdb_sql import RADIATION_CTE, geohash_sql
from ..functions.geohash import geohash

# Stored value of a saturated reading.
SATURATED = 32767


def usable_years(irradiance_files: DataFrame, years=None) -> DataFrame:
    """Years whose series can be scaled: a present, positive ``scale_factor``.

    ``irradiance_files`` holds one row per year, so this table is bounded by the
    number of years and is always safe to broadcast.
    """
    df = irradiance_files.where(F.col("scale_factor").isNotNull() & (F.col("scale_factor") > 0))
    if years is not None:
        df = df.where(F.col("year").isin([int(y) for y in years]))
    return df.select("year", "scale_factor", "n_steps")


def rejected_years(irradiance_files: DataFrame, years=None) -> DataFrame:
    """Requested years that cannot be ingested, with the reason."""
    df = irradiance_files
    if years is not None:
        df = df.where(F.col("year").isin([int(y) for y in years]))
    return df.where(F.col("scale_factor").isNull() | ~(F.col("scale_factor") > 0)).select(
        "year", F.lit("scale factor missing or not positive").alias("reason"))


def series_total(ghi) -> F.Column:
    """Sum of a series' non-null elements as a long; 0 for an empty or all-null
    list, null for a null list."""
    return F.aggregate(ghi, F.lit(0).cast("long"), lambda acc, x: acc + F.coalesce(x.cast("long"), F.lit(0).cast("long")))


def latest_totals(ghi_series: DataFrame) -> DataFrame:
    """Newest delivery per (site_id, year), reduced to its raw total.

    Rows equal in (site_id, year, delivered_at) are copies, so the newest one is
    unique in value.  Map-side partial aggregation keeps one candidate per key and
    task, so a site with many deliveries does not skew the shuffle.
    """
    per_row = ghi_series.select(
        "site_id", "year", "delivered_at",
        series_total(F.col("ghi")).alias("total"),
    )
    # Plain numbers, unlike structs, are aggregated by hashing without a sort.
    return per_row.groupBy("site_id", "year").agg(
        F.max("delivered_at").alias("delivered_at"), F.max_by("total", "delivered_at").alias("total"))


def latest_series_deliveries(ghi_series: DataFrame) -> DataFrame:
    """One current series per (site_id, year): the newest delivery's list, as stored,
    and the number of distinct deliveries.  Applying it to its own output plus the
    same input changes nothing, because it only ever keeps the newest delivery."""
    return ghi_series.groupBy("site_id", "year").agg(
        F.max_by(F.struct("delivered_at", "ghi"), F.col("delivered_at")).alias("l"),
        F.count_distinct("delivered_at").alias("n_deliveries"),
    ).select("site_id", "year", F.col("l.delivered_at").alias("delivered_at"),
             F.col("l.ghi").alias("ghi"), "n_deliveries")


def upsert_current_series(current: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Merge deliveries into a table of current series: (site_id, year, delivered_at, ghi, deliveries).

    A newer delivery replaces an older one and an older one never replaces a newer one.
    ``deliveries`` holds every delivery time seen, so merging the same rows again changes
    nothing.
    """
    columns = ("site_id", "year", "delivered_at", "ghi")
    new = deliveries.select(*columns, F.array("delivered_at").alias("deliveries"))
    return current.select(*columns, "deliveries").union(new).groupBy("site_id", "year").agg(
        F.max("delivered_at").alias("delivered_at"), F.max_by("ghi", "delivered_at").alias("ghi"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("deliveries")))).alias("deliveries"))


def ingest_radiation(ghi_series: DataFrame, grid_sites: DataFrame, irradiance_files: DataFrame,
                     years=None) -> DataFrame:
    """Annual irradiance total per site and usable year, with the site's coordinates.

    ghi = (sum of the newest delivery's non-null values) / scale_factor; 0 for an
    empty or all-null series, null for a null list.  Series without a site and sites
    without a series give no row.  Coordinates are copied unchanged.
    """
    usable = usable_years(irradiance_files, years)
    series = ghi_series.join(F.broadcast(usable.select("year")), "year", "left_semi")
    totals = latest_totals(series)
    sites = grid_sites.select("site_id", "latitude", "longitude")
    scaled = totals.join(F.broadcast(usable.select("year", "scale_factor")), "year")
    out = scaled.join(sites, "site_id")
    return out.select(
        "site_id", "latitude", "longitude",
        (F.col("total").cast("double") / F.col("scale_factor")).alias("ghi"),
        F.col("year").cast("int").alias("year"),
    )


def site_alignment_report(ghi_series: DataFrame, grid_sites: DataFrame) -> DataFrame:
    """Per series year: how many distinct sites the series and the site records
    share, and how many appear on one side only."""
    series_ids = ghi_series.select("year", "site_id").distinct()
    site_ids = grid_sites.select("site_id").distinct()
    n_sites = site_ids.select(F.count("*")).scalar()
    matched = (series_ids.join(site_ids.withColumn("known", F.lit(1)), "site_id", "left")
               .groupBy("year").agg(
                   F.count("*").alias("n_series_sites"),
                   F.count("known").alias("matched")))
    out = matched.select(
        F.col("year").cast("int").alias("year"),
        n_sites.cast("long").alias("n_sites"),
        F.col("n_series_sites").cast("long").alias("n_series_sites"),
        F.col("matched").cast("long").alias("matched"),
        (F.col("n_series_sites") - F.col("matched")).cast("long").alias("series_only"),
        (n_sites - F.col("matched")).cast("long").alias("sites_only"),
    )
    return out.withColumn("aligned", (F.col("series_only") == 0) & (F.col("sites_only") == 0))


def site_daily_readings(ghi_series: DataFrame) -> DataFrame:
    """Current series in long form: one row per non-null day value, unscaled."""
    latest = ghi_series.groupBy("site_id", "year").agg(
        F.max_by(F.struct("delivered_at", "ghi"), F.col("delivered_at")).alias("l"))
    exploded = latest.select("site_id", "year", F.posexplode(F.col("l.ghi")).alias("pos", "ghi_raw"))
    return exploded.where(F.col("ghi_raw").isNotNull()).select(
        "site_id", "year", (F.col("pos") + 1).cast("int").alias("step"),
        F.col("ghi_raw").cast("smallint").alias("ghi_raw"))


def series_quality_report(ghi_series: DataFrame, grid_sites: DataFrame,
                          irradiance_files: DataFrame) -> DataFrame:
    """Grade each current series; the first failing check names its status."""
    latest = ghi_series.groupBy("site_id", "year").agg(
        F.max_by(F.struct("delivered_at", "ghi"), F.col("delivered_at")).alias("l"),
        F.count_distinct("delivered_at").alias("n_deliveries"))
    g = F.col("l.ghi")
    graded = latest.select(
        "site_id", "year", "n_deliveries",
        F.when(g.isNotNull(), F.size(g)).alias("n_values"),
        F.when(g.isNotNull(), F.size(F.filter(g, lambda x: x.isNull()))).alias("n_null"),
        F.when(g.isNotNull(), F.size(F.filter(g, lambda x: x == SATURATED))).alias("n_saturated"),
    )
    files = F.broadcast(irradiance_files.select("year", "n_steps", "scale_factor"))
    sites = grid_sites.select("site_id").distinct().withColumn("has_site", F.lit(True))
    out = graded.join(files, "year", "left").join(sites, "site_id", "left")
    has_site = F.coalesce(F.col("has_site"), F.lit(False))
    status = (F.when(~has_site, "no_site")
              .when(F.col("scale_factor").isNull() | ~(F.col("scale_factor") > 0), "bad_scale")
              .when(F.col("n_values").isNull(), "null_series")
              .when(F.col("n_steps").isNotNull() & (F.col("n_values") < F.col("n_steps")), "short")
              .when(F.col("n_null") > 0, "gaps")
              .when(F.col("n_saturated") > 0, "saturated")
              .otherwise("ok"))
    return out.select(
        "site_id", F.col("year").cast("int").alias("year"),
        F.col("n_steps").cast("int").alias("n_expected"),
        F.col("n_values").cast("int").alias("n_values"),
        F.col("n_null").cast("int").alias("n_null"),
        F.col("n_saturated").cast("int").alias("n_saturated"),
        F.col("n_deliveries").cast("long").alias("n_deliveries"),
        has_site.alias("has_site"),
        status.alias("status"),
    )


def monthly_site_totals(ghi_series: DataFrame, grid_sites: DataFrame,
                        irradiance_files: DataFrame, years=None) -> DataFrame:
    """Scaled irradiation per site, year and calendar month of the current series.

    Element i (1-based) is day i of that year's calendar, so leap years carry
    29 February.  Months are summed inside the row (no explode): for each month the
    slice of the list between the month's first and last day of year.
    """
    usable = usable_years(irradiance_files, years)
    series = ghi_series.join(F.broadcast(usable.select("year")), "year", "left_semi")
    latest = series.groupBy("site_id", "year").agg(
        F.max_by(F.struct("delivered_at", "ghi"), F.col("delivered_at")).alias("l"))
    latest = latest.where(F.col("l.ghi").isNotNull())
    latest = latest.join(F.broadcast(usable.select("year", "scale_factor")), "year")
    latest = latest.join(grid_sites.select("site_id", "latitude", "longitude"), "site_id")
    month_start = [F.dayofyear(F.make_date(F.col("year"), F.lit(m), F.lit(1))) for m in range(1, 13)]
    month_len = [F.dayofmonth(F.last_day(F.make_date(F.col("year"), F.lit(m), F.lit(1)))) for m in range(1, 13)]
    months = F.array(*[F.struct(F.lit(m + 1).alias("month"), month_start[m].alias("start"), month_len[m].alias("len"))
                       for m in range(12)])
    g = F.col("l.ghi")

    def month_total(mo):
        part = F.slice(g, mo["start"], mo["len"])
        total = F.aggregate(part, F.lit(0).cast("long"),
                            lambda acc, x: acc + F.coalesce(x.cast("long"), F.lit(0).cast("long")))
        return F.struct(mo["month"].alias("month"), total.alias("total"))

    per_month = latest.select(
        "site_id", "year", "latitude", "longitude", "scale_factor",
        F.explode(F.transform(months, month_total)).alias("m"))
    return per_month.select(
        "site_id", "year", "latitude", "longitude", F.col("m.month").cast("int").alias("month"),
        (F.col("m.total").cast("double") / F.col("scale_factor")).alias("ghi"))


def monthly_ghi_by_cell(ghi_series: DataFrame, grid_sites: DataFrame,
                        irradiance_files: DataFrame, precision: int = 4) -> DataFrame:
    """Mean monthly irradiation of the sites of each cell, year and month."""
    monthly = monthly_site_totals(ghi_series, grid_sites, irradiance_files)
    cells = monthly.withColumn("geohash", geohash("latitude", "longitude", precision)).where(
        F.col("geohash").isNotNull())
    return cells.groupBy("geohash", "year", "month").agg(
        F.avg("ghi").alias("avg_ghi"), F.count("*").alias("n_sites")
    ).select("geohash", F.col("year").cast("int").alias("year"), "month", "avg_ghi",
             F.col("n_sites").cast("long").alias("n_sites"))


# SQL (DuckDB) stating the results above; the test suite compares them.
_LATEST = """r AS (SELECT *, row_number() OVER (PARTITION BY site_id, year ORDER BY delivered_at DESC) AS rn
       FROM ghi_series),
n AS (SELECT site_id, year, count(DISTINCT delivered_at) AS n_deliveries FROM ghi_series GROUP BY site_id, year),
latest AS (SELECT r.site_id, r.year, r.delivered_at, r.ghi, n.n_deliveries
           FROM r JOIN n USING (site_id, year) WHERE r.rn = 1)"""

INGEST_RADIATION_SQL = "WITH " + RADIATION_CTE + """
SELECT site_id, latitude, longitude, ghi, year FROM radiation"""

SITE_ALIGNMENT_REPORT_SQL = """
WITH s AS (SELECT DISTINCT site_id FROM grid_sites),
t AS (SELECT DISTINCT year, site_id FROM ghi_series),
n AS (SELECT count(*) AS n FROM s),
m AS (SELECT t.year, count(*) AS n_series_sites, count(s.site_id) AS matched
      FROM t LEFT JOIN s ON s.site_id = t.site_id GROUP BY t.year)
SELECT m.year::INTEGER AS year, n.n AS n_sites, m.n_series_sites, m.matched,
       m.n_series_sites - m.matched AS series_only, n.n - m.matched AS sites_only,
       (m.n_series_sites - m.matched = 0 AND n.n - m.matched = 0) AS aligned
FROM m, n"""

LATEST_SERIES_DELIVERIES_SQL = "WITH " + _LATEST + """
SELECT site_id, year, delivered_at, ghi, n_deliveries FROM latest"""

SITE_DAILY_READINGS_SQL = "WITH " + _LATEST + """,
e AS (SELECT site_id, year, unnest(ghi) AS ghi_raw, generate_subscripts(ghi, 1) AS step
      FROM latest WHERE ghi IS NOT NULL)
SELECT site_id, year, step::INTEGER AS step, ghi_raw FROM e WHERE ghi_raw IS NOT NULL"""

SERIES_QUALITY_REPORT_SQL = "WITH " + _LATEST + """,
g AS (SELECT DISTINCT site_id FROM grid_sites),
q AS (
  SELECT l.site_id, l.year, f.n_steps AS n_expected, f.scale_factor, l.n_deliveries,
         len(l.ghi)::INTEGER AS n_values,
         CASE WHEN l.ghi IS NOT NULL THEN len(list_filter(l.ghi, lambda x: x IS NULL)) END::INTEGER AS n_null,
         CASE WHEN l.ghi IS NOT NULL THEN len(list_filter(l.ghi, lambda x: x = 32767)) END::INTEGER AS n_saturated,
         g.site_id IS NOT NULL AS has_site
  FROM latest l LEFT JOIN irradiance_files f ON f.year = l.year LEFT JOIN g ON g.site_id = l.site_id
)
SELECT site_id, year, n_expected, n_values, n_null, n_saturated, n_deliveries, has_site,
       CASE WHEN NOT has_site THEN 'no_site'
            WHEN scale_factor IS NULL OR NOT scale_factor > 0 THEN 'bad_scale'
            WHEN n_values IS NULL THEN 'null_series'
            WHEN n_values < n_expected THEN 'short'
            WHEN n_null > 0 THEN 'gaps'
            WHEN n_saturated > 0 THEN 'saturated'
            ELSE 'ok' END AS status
FROM q"""

MONTHLY_GHI_BY_CELL_SQL = "WITH " + _LATEST + """,
usable AS (SELECT year, scale_factor FROM irradiance_files WHERE scale_factor > 0),
cur AS (SELECT l.site_id, l.year, l.ghi, u.scale_factor, g.latitude, g.longitude
        FROM latest l JOIN usable u ON u.year = l.year JOIN grid_sites g ON g.site_id = l.site_id
        WHERE l.ghi IS NOT NULL),
e AS (SELECT site_id, year, unnest(ghi) AS v, generate_subscripts(ghi, 1) AS step FROM cur),
d AS (SELECT site_id, year, month(make_date(year, 1, 1) + (step - 1)::INTEGER) AS month,
             sum(coalesce(v, 0))::BIGINT AS total
      FROM e WHERE step <= dayofyear(make_date(year, 12, 31)) GROUP BY ALL),
months AS (SELECT unnest(range(1, 13)) AS month),
sm AS (SELECT c.site_id, c.year, m.month, c.latitude, c.longitude,
              coalesce(d.total, 0)::DOUBLE / c.scale_factor AS ghi
       FROM cur c CROSS JOIN months m
       LEFT JOIN d ON d.site_id = c.site_id AND d.year = c.year AND d.month = m.month),
cells AS (SELECT *, """ + geohash_sql("latitude", "longitude", 4) + """ AS geohash FROM sm)
SELECT geohash, year::INTEGER AS year, month::INTEGER AS month, avg(ghi) AS avg_ghi, count(*) AS n_sites
FROM cells WHERE geohash IS NOT NULL GROUP BY geohash, year, month"""
