"""SQL fragments (DuckDB dialect) that state what the queries compute.

They build the SQL kept beside each operator, which the test suite runs
in DuckDB over the same tables to check the Spark results.  They are plain text
builders; nothing here runs on Spark.
"""

from __future__ import annotations

from .geohash import ALPHABET, lat_bits, lon_bits


def geohash_sql(lat: str, lon: str, precision: int = 4) -> str:
    """Geohash text of a point, null for null, NaN or out-of-range coordinates."""
    nx, ny = lon_bits(precision), lat_bits(precision)
    x = f"least(floor(({lon} + 180) / 360 * {float(1 << nx)}), {(1 << nx) - 1})::BIGINT"
    y = f"least(floor(({lat} + 90) / 180 * {float(1 << ny)}), {(1 << ny) - 1})::BIGINT"
    chars = []
    for k in range(precision):
        terms = []
        for t in range(5):
            i = 5 * k + t
            if i % 2 == 0:
                bit = f"((({x}) >> {nx - 1 - i // 2}) & 1)"
            else:
                bit = f"((({y}) >> {ny - 1 - i // 2}) & 1)"
            terms.append(f"({bit} << {4 - t})")
        chars.append(f"substring('{ALPHABET}', ({' + '.join(terms)})::INTEGER + 1, 1)")
    ok = (f"({lat} IS NOT NULL AND {lon} IS NOT NULL AND NOT isnan({lat}) AND NOT isnan({lon}) "
          f"AND {lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180)")
    return f"(CASE WHEN {ok} THEN {' || '.join(chars)} END)"


def zip5_sql(col: str) -> str:
    """Normalized five-digit ZIP of a raw ZIP text, or null."""
    base = f"regexp_replace(regexp_replace({col}, '^\\s+|\\s+$', '', 'g'), '-[0-9]{{4}}$', '')"
    return f"(CASE WHEN regexp_matches({base}, '^[0-9]{{1,5}}$') THEN lpad({base}, 5, '0') END)"


def finite_sql(col: str) -> str:
    return f"(CASE WHEN {col} IS NOT NULL AND NOT isnan({col}) THEN {col} END)"


# Annual site totals of the newest delivery of every usable (site, year).
RADIATION_CTE = """
usable AS (SELECT year, scale_factor FROM irradiance_files WHERE scale_factor > 0),
ranked AS (
  SELECT s.*, row_number() OVER (PARTITION BY site_id, year ORDER BY delivered_at DESC) AS rn
  FROM ghi_series s WHERE year IN (SELECT year FROM usable)
),
radiation AS (
  SELECT r.site_id, g.latitude, g.longitude,
         CASE WHEN r.ghi IS NULL THEN NULL
              ELSE coalesce(list_sum(list_transform(r.ghi, lambda x: coalesce(x, 0)::BIGINT)), 0) END::DOUBLE
           / u.scale_factor AS ghi,
         r.year::INTEGER AS year
  FROM ranked r JOIN usable u USING (year) JOIN grid_sites g USING (site_id)
  WHERE r.rn = 1
)"""


def cell_means_cte(precision: int = 4) -> str:
    """CTE ``cell_year`` with the mean annual site total per (geohash, year)."""
    return f""",
rad_cells AS (SELECT *, {geohash_sql('latitude', 'longitude', precision)} AS geohash FROM radiation),
cell_year AS (SELECT geohash, year, avg(ghi) AS avg_ghi, count(*) AS n_sites FROM rad_cells GROUP BY geohash, year)"""


def gazetteer_cte(precision: int = 4) -> str:
    """CTE ``gz`` with one point and cell per gazetteer ZIP."""
    return f""",
gz0 AS (SELECT zip, avg({finite_sql('latitude')}) AS latitude, avg({finite_sql('longitude')}) AS longitude
        FROM zip_gazetteer GROUP BY zip),
gz AS (SELECT *, {geohash_sql('latitude', 'longitude', precision)} AS geohash FROM gz0)"""


def market_cte(precision: int = 4) -> str:
    """CTEs ending in ``market``: the ZIP market over all planes and usable years."""
    return "WITH " + RADIATION_CTE + cell_means_cte(precision) + gazetteer_cte(precision) + f""",
totals AS (
  SELECT year, zip, city, state, sum(footprint_m2) AS tot_footprint_m2,
         sum(flatarea_m2) AS tot_flatarea_m2, sum(slopearea_m2) AS tot_slopearea_m2
  FROM roof_planes GROUP BY year, zip, city, state
),
market AS (
  SELECT gz.geohash, t.year::INTEGER AS year, t.zip, t.city, t.state, 'United States' AS country,
         t.tot_footprint_m2, t.tot_flatarea_m2, t.tot_slopearea_m2,
         t.tot_flatarea_m2 + t.tot_slopearea_m2 AS tot_developable_area,
         (t.tot_flatarea_m2 + t.tot_slopearea_m2) * c.avg_ghi / 1e9 AS solar_power,
         c.avg_ghi
  FROM totals t
  LEFT JOIN gz ON gz.zip = {zip5_sql('t.zip')}
  LEFT JOIN cell_year c ON c.geohash = gz.geohash AND c.year = t.year
)"""
