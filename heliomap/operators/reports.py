"""Reports on the ZIP market: selections, rankings, shares and trends.

These are the dashboard's views (map of states, top cities, top ZIPs) and the
follow-up questions a market team asks of the same table.  Market size is the sum
of ``solar_power``, nulls skipped and null when every value is null.  Selections
compare text exactly, so case and white space matter and a null never matches.

Every report aggregates before it ranks: rankings run over one row per group, and
top-k per group uses ``row_number`` with a ``<= k`` filter, which Spark turns into a
partial group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.duckdb_sql import market_cte
from .cells import geohash_sites
from .radiation import latest_series_deliveries, usable_years


def filter_market(market: DataFrame, year: int | None = None, state: str | None = None,
                  city: str | None = None) -> DataFrame:
    """Market rows matching every given selection; absent ones select everything."""
    cond = F.lit(True)
    if year is not None:
        cond = cond & (F.col("year") == int(year))
    if state is not None:
        cond = cond & (F.col("state") == state)
    if city is not None:
        cond = cond & (F.col("city") == city)
    return market.where(cond)


def market_by_state(market: DataFrame, year: int) -> DataFrame:
    """Market size, developable area and row count of each state in one year."""
    return filter_market(market, year=year).groupBy("state").agg(
        F.sum("solar_power").alias("market_size"),
        F.sum("tot_developable_area").alias("tot_developable_area"),
        F.count("*").cast("long").alias("n_rows"))


def _top(df: DataFrame, keys: tuple[str, ...], k: int) -> DataFrame:
    order = [F.col("market_size").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in keys]
    # A global top-k: the sort's limit keeps k rows per task before one small merge.
    top = df.orderBy(*order).limit(int(k))
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def top_cities(market: DataFrame, k: int = 10, year: int | None = None,
               state: str | None = None) -> DataFrame:
    """The k largest (state, city) markets, largest first, ties by state and city."""
    groups = filter_market(market, year=year, state=state).groupBy("state", "city").agg(
        F.sum("solar_power").alias("market_size"))
    return _top(groups, ("state", "city"), k).select("rank", "state", "city", "market_size")


def top_zips(market: DataFrame, k: int = 10, year: int | None = None, state: str | None = None,
             city: str | None = None) -> DataFrame:
    """The k largest raw-ZIP markets, largest first, ties by ZIP."""
    groups = filter_market(market, year=year, state=state, city=city).groupBy("zip").agg(
        F.sum("solar_power").alias("market_size"))
    return _top(groups, ("zip",), k).select("rank", "zip", "market_size")


def top_zips_per_state(market: DataFrame, year: int, k: int = 5) -> DataFrame:
    """The k largest ZIP markets inside every state in one year."""
    groups = filter_market(market, year=year).groupBy("state", "zip").agg(
        F.sum("solar_power").alias("market_size"))
    w = Window.partitionBy("state").orderBy(F.col("market_size").desc_nulls_last(),
                                           F.col("zip").asc_nulls_last())
    ranked = groups.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= int(k))
    return ranked.select("state", F.col("rank").cast("int").alias("rank"), "zip", "market_size")


def market_year_over_year(market: DataFrame) -> DataFrame:
    """Each market row against the same (zip, city, state) one year earlier.

    A null-safe self-join on the group key and year − 1: each side has one row per
    key, so the join keeps the row count.
    """
    cur = market.select("year", "zip", "city", "state", "solar_power")
    prev = market.select((F.col("year") + 1).alias("p_year"), F.col("zip").alias("p_zip"),
                         F.col("city").alias("p_city"), F.col("state").alias("p_state"),
                         F.col("solar_power").alias("prev_solar_power"))
    cond = ((cur["year"] == prev["p_year"]) & cur["zip"].eqNullSafe(prev["p_zip"])
            & cur["city"].eqNullSafe(prev["p_city"]) & cur["state"].eqNullSafe(prev["p_state"]))
    joined = cur.join(prev, cond, "left")
    change = F.col("solar_power") - F.col("prev_solar_power")
    pct = F.when(F.col("prev_solar_power") != 0, change / F.col("prev_solar_power"))
    return joined.select("year", "zip", "city", "state", "solar_power", "prev_solar_power",
                         change.alias("change"), pct.alias("pct_change"))


def state_year_totals(market: DataFrame) -> DataFrame:
    """Market size per (year, state)."""
    return market.groupBy("year", "state").agg(F.sum("solar_power").alias("market_size"))


def state_year_ranking(market: DataFrame) -> DataFrame:
    """States ranked by market size within every year; ties share a rank."""
    totals = state_year_totals(market)
    w = Window.partitionBy("year").orderBy(F.col("market_size").desc_nulls_last())
    rank = F.when(F.col("market_size").isNotNull(), F.rank().over(w))
    return totals.select("year", "state", "market_size", rank.cast("int").alias("rank"))


def city_share_of_state(market: DataFrame) -> DataFrame:
    """Each city's share of its state's market in every year."""
    cities = market.groupBy("year", "state", "city").agg(F.sum("solar_power").alias("city_market"))
    w = Window.partitionBy("year", "state")
    state_market = F.sum("city_market").over(w)
    out = cities.withColumn("state_market", state_market)
    share = F.when(F.col("state_market") != 0, F.col("city_market") / F.col("state_market"))
    return out.select("year", "state", "city", "city_market", "state_market", share.alias("share"))


def market_by_year_national(market: DataFrame) -> DataFrame:
    """National rows, developable area, matched area and market size per year."""
    return market.groupBy("year").agg(
        F.count("*").cast("long").alias("n_rows"),
        F.sum("tot_developable_area").alias("tot_developable_area"),
        F.sum(F.when(F.col("solar_power").isNotNull(), F.col("tot_developable_area"))).alias("matched_area"),
        F.sum("solar_power").alias("market_size"))


def market_cube(market: DataFrame) -> DataFrame:
    """Market totals of every level from nation to ZIP, per year and over all years, in one pass.

    ``level`` tells a subtotal from a group whose own city or ZIP is null.  ``year`` is null
    for all years together.
    """
    places = [["state", "city", "zip"][:n] for n in range(4)]
    sets = [[F.col(c) for c in (*year, *place)] for place in places for year in (["year"], [])]
    level = F.when(F.grouping("state") == 1, "nation").when(F.grouping("city") == 1, "state").when(F.grouping("zip") == 1, "city").otherwise("zip")
    return market.groupingSets(sets, "year", "state", "city", "zip").agg(
        level.alias("level"), F.count("*").alias("n_rows"), F.sum("tot_developable_area").alias("tot_developable_area"),
        F.sum("solar_power").alias("market_size")).select(
        "level", "year", "state", "city", "zip", "n_rows", "tot_developable_area", "market_size")


def daily_state_energy(market: DataFrame, ghi_series: DataFrame, grid_sites: DataFrame, irradiance_files: DataFrame,
                       precision: int = 4) -> DataFrame:
    """Each state's market spread over the days of the year: state, year, day and energy.

    A cell's irradiation on a day is the mean over its sites' current series, missing days
    counted as 0, so a year's days add up to the state's market size.  Areas are totalled
    per state and cell before they meet the days.
    """
    usable = usable_years(irradiance_files).select("year", "scale_factor")
    cells = geohash_sites(grid_sites, precision).where(F.col("geohash").isNotNull()).select("site_id", "geohash")
    series = latest_series_deliveries(ghi_series).where(F.col("ghi").isNotNull()).join(F.broadcast(usable), "year").join(cells, "site_id")
    counts = series.groupBy("geohash", "year").agg(F.count("*").alias("n_series"))
    days = series.select("geohash", "year", "scale_factor", F.posexplode("ghi").alias("day", "value")).where(F.col("value").isNotNull()) \
        .groupBy("geohash", "year", "day", "scale_factor").agg(F.sum("value").alias("value")).join(counts, ["geohash", "year"])
    areas = market.where(F.col("solar_power").isNotNull()).groupBy("state", "geohash", "year").agg(F.sum("tot_developable_area").alias("area"))
    energy = F.col("area") * (F.col("value") / F.col("scale_factor") / F.col("n_series")) / 1e9
    return areas.join(days, ["geohash", "year"]).groupBy("state", "year", (F.col("day") + 1).alias("day")).agg(F.sum(energy).alias("energy"))


def cumulative_market_by_state(market: DataFrame) -> DataFrame:
    """Running total of each state's market size over the years."""
    totals = state_year_totals(market)
    w = Window.partitionBy("state").orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return totals.select("state", "year", "market_size", F.sum("market_size").over(w).alias("cumulative"))


def zip_match_coverage(market: DataFrame) -> DataFrame:
    """Share of roof area per (year, state) the market located and matched."""
    agg = market.groupBy("year", "state").agg(
        F.count("*").cast("long").alias("n_rows"),
        F.count("geohash").cast("long").alias("n_located"),
        F.count("avg_ghi").cast("long").alias("n_matched"),
        F.sum("tot_developable_area").alias("area"),
        F.sum(F.when(F.col("avg_ghi").isNotNull(), F.col("tot_developable_area"))).alias("__matched_area"))
    share = F.when(F.col("area") != 0, F.coalesce(F.col("__matched_area"), F.lit(0.0)) / F.col("area"))
    return agg.select("year", "state", "n_rows", "n_located", "n_matched", "area", share.alias("matched_share"))


def precision_summary(market: DataFrame, precision: int) -> DataFrame:
    """One row describing a market computed at ``precision``."""
    matched = F.col("avg_ghi").isNotNull()
    return market.agg(
        F.count("*").cast("long").alias("n_rows"),
        F.count(F.when(matched, 1)).cast("long").alias("n_matched"),
        F.sum("tot_developable_area").alias("area"),
        F.sum(F.when(matched, F.col("tot_developable_area"))).alias("matched_area"),
        F.sum("solar_power").alias("market_size"),
    ).select(F.lit(int(precision)).alias("precision"), "*")


# SQL (DuckDB) stating the reports over the full market; the test suite compares
# them.  Reports with a required year use the latest market year.
_M = market_cte(4)

FILTER_MARKET_SQL = _M + "\nSELECT * FROM market"

MARKET_BY_STATE_SQL = _M + """
SELECT state, sum(solar_power) AS market_size, sum(tot_developable_area) AS tot_developable_area,
       count(*) AS n_rows
FROM market WHERE year = (SELECT max(year) FROM market) GROUP BY state"""

TOP_CITIES_SQL = _M + """,
g AS (SELECT state, city, sum(solar_power) AS market_size FROM market GROUP BY state, city)
SELECT (row_number() OVER (ORDER BY market_size DESC NULLS LAST, state ASC NULLS LAST, city ASC NULLS LAST))::INTEGER
         AS rank, state, city, market_size
FROM g ORDER BY rank LIMIT 10"""

TOP_ZIPS_SQL = _M + """,
g AS (SELECT zip, sum(solar_power) AS market_size FROM market GROUP BY zip)
SELECT (row_number() OVER (ORDER BY market_size DESC NULLS LAST, zip ASC NULLS LAST))::INTEGER AS rank,
       zip, market_size
FROM g ORDER BY rank LIMIT 10"""

TOP_ZIPS_PER_STATE_SQL = _M + """,
g AS (SELECT state, zip, sum(solar_power) AS market_size FROM market
      WHERE year = (SELECT max(year) FROM market) GROUP BY state, zip),
r AS (SELECT state, (row_number() OVER (PARTITION BY state ORDER BY market_size DESC NULLS LAST,
                                        zip ASC NULLS LAST))::INTEGER AS rank, zip, market_size FROM g)
SELECT * FROM r WHERE rank <= 5"""

MARKET_YEAR_OVER_YEAR_SQL = _M + """
SELECT m.year, m.zip, m.city, m.state, m.solar_power, p.solar_power AS prev_solar_power,
       m.solar_power - p.solar_power AS change,
       CASE WHEN p.solar_power <> 0 THEN (m.solar_power - p.solar_power) / p.solar_power END AS pct_change
FROM market m LEFT JOIN market p
  ON p.year = m.year - 1 AND p.zip IS NOT DISTINCT FROM m.zip AND p.city IS NOT DISTINCT FROM m.city
 AND p.state IS NOT DISTINCT FROM m.state"""

STATE_YEAR_RANKING_SQL = _M + """,
g AS (SELECT year, state, sum(solar_power) AS market_size FROM market GROUP BY year, state)
SELECT year, state, market_size,
       CASE WHEN market_size IS NOT NULL THEN
         (rank() OVER (PARTITION BY year ORDER BY market_size DESC NULLS LAST))::INTEGER END AS rank
FROM g"""

CITY_SHARE_OF_STATE_SQL = _M + """,
g AS (SELECT year, state, city, sum(solar_power) AS city_market FROM market GROUP BY year, state, city),
s AS (SELECT *, sum(city_market) OVER (PARTITION BY year, state) AS state_market FROM g)
SELECT year, state, city, city_market, state_market,
       CASE WHEN state_market <> 0 THEN city_market / state_market END AS share
FROM s"""

MARKET_BY_YEAR_NATIONAL_SQL = _M + """
SELECT year, count(*) AS n_rows, sum(tot_developable_area) AS tot_developable_area,
       sum(tot_developable_area) FILTER (WHERE solar_power IS NOT NULL) AS matched_area,
       sum(solar_power) AS market_size
FROM market GROUP BY year"""

CUMULATIVE_MARKET_BY_STATE_SQL = _M + """,
g AS (SELECT state, year, sum(solar_power) AS market_size FROM market GROUP BY state, year)
SELECT state, year, market_size,
       sum(market_size) OVER (PARTITION BY state ORDER BY year
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative
FROM g"""

ZIP_MATCH_COVERAGE_SQL = _M + """,
g AS (SELECT year, state, count(*) AS n_rows, count(geohash) AS n_located, count(avg_ghi) AS n_matched,
             sum(tot_developable_area) AS area,
             sum(tot_developable_area) FILTER (WHERE avg_ghi IS NOT NULL) AS matched_area
      FROM market GROUP BY year, state)
SELECT year, state, n_rows, n_located, n_matched, area,
       CASE WHEN area <> 0 THEN coalesce(matched_area, 0) / area END AS matched_share
FROM g"""

MARKET_CUBE_SQL = _M + """
SELECT CASE WHEN grouping(state) = 1 THEN 'nation' WHEN grouping(city) = 1 THEN 'state' WHEN grouping(zip) = 1 THEN 'city' ELSE 'zip' END AS level,
       year, state, city, zip, count(*) AS n_rows, sum(tot_developable_area) AS tot_developable_area, sum(solar_power) AS market_size
FROM market GROUP BY GROUPING SETS ((year), (), (year, state), (state), (year, state, city), (state, city), (year, state, city, zip), (state, city, zip))"""

DAILY_STATE_ENERGY_SQL = _M + """,
s AS (SELECT c.geohash, r.year, u.scale_factor, r.ghi FROM ranked r JOIN usable u USING (year) JOIN rad_cells c ON c.site_id = r.site_id AND c.year = r.year
      WHERE rn = 1 AND r.ghi IS NOT NULL),
k AS (SELECT geohash, year, count(*) AS n FROM s GROUP BY ALL),
e AS (SELECT geohash, year, scale_factor, unnest(ghi) AS value, generate_subscripts(ghi, 1) AS day FROM s),
d AS (SELECT geohash, year, day, sum(value) / any_value(scale_factor) AS value FROM e WHERE value IS NOT NULL GROUP BY ALL)
SELECT state, year, day::INTEGER AS day, sum(tot_developable_area * d.value / k.n) / 1e9 AS energy
FROM market JOIN d USING (geohash, year) JOIN k USING (geohash, year) WHERE solar_power IS NOT NULL GROUP BY ALL"""
