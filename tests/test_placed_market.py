"""Markets located by roof geometry against SQL over outlines read in plain Python, and market selections."""

from __future__ import annotations

import pandas as pd
import pytest

from heliomap.functions.duckdb_sql import RADIATION_CTE, cell_means_cte, gazetteer_cte, geohash_sql, zip5_sql
from heliomap.operators import reports
from heliomap.plans import queries as q

from . import python_geometry
from .compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

PLACED = "WITH " + RADIATION_CTE + cell_means_cte(4) + gazetteer_cte(4) + f""",
anchored AS (SELECT p.*, a.lat IS NOT NULL AS has_anchor, {geohash_sql('a.lat', 'a.lon', 4)} AS own_cell
             FROM roof_planes p LEFT JOIN anchors a ON a.outline = p.the_geom_4326),
placed AS (SELECT p.*, coalesce(own_cell, CASE WHEN NOT has_anchor THEN gz.geohash END) AS geohash,
                  CASE WHEN own_cell IS NOT NULL THEN 'geometry' WHEN NOT has_anchor AND gz.geohash IS NOT NULL THEN 'zip' END AS source
           FROM anchored p LEFT JOIN gz ON gz.zip = {zip5_sql('p.zip')}),
cell_mean AS (SELECT geohash, avg(ghi) AS mean FROM rad_cells GROUP BY geohash),
totals AS (SELECT year, zip, geohash, city, state, count(*) AS n_planes, sum(footprint_m2) AS tot_footprint_m2,
                  sum(flatarea_m2) AS tot_flatarea_m2, sum(slopearea_m2) AS tot_slopearea_m2 FROM placed GROUP BY ALL)
"""
STATEMENTS = {
    q.run_geohash_roof_planes: "SELECT gid, bldg_fid, source_dir, geohash, source FROM placed",
    q.run_rooftop_totals_by_zip_cell: "SELECT * FROM totals",
    q.run_zip_cell_potential: """
        SELECT t.*, 'United States' AS country, round(tot_flatarea_m2 + tot_slopearea_m2, 3) AS tot_developable_area,
               round((tot_flatarea_m2 + tot_slopearea_m2) * c.avg_ghi / 1e9, 2) AS solar_power, round(c.avg_ghi, 2) AS avg_ghi
        FROM totals t LEFT JOIN cell_year c USING (geohash, year)""",
    q.run_plane_potential: """
        SELECT p.*, 'United States' AS country, round(flatarea_m2 + slopearea_m2, 3) AS dev_area,
               round((flatarea_m2 + slopearea_m2) * mean / 1e9, 2) AS solar_power, round(mean, 2) AS avg_ghi
        FROM placed p LEFT JOIN cell_mean m USING (geohash)""",
}


@pytest.mark.parametrize("run", STATEMENTS, ids=lambda run: run.__name__)
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_placed_results_equal_sql(spark, request, tables, run):
    base = request.getfixturevalue(tables)
    con = duck(base)
    outlines = [r[0] for r in con.sql("SELECT DISTINCT the_geom_4326 FROM roof_planes WHERE the_geom_4326 IS NOT NULL").fetchall()]
    found = [(t, *(python_geometry.anchor(t) or (None, None))) for t in outlines]
    con.register("anchors", pd.DataFrame(found, columns=["outline", "lon", "lat"]).astype({"lon": float, "lat": float}).dropna())
    df = run(spark, base)
    assert_same_rows(rows_of_spark(df), rows_of_duck(con, PLACED + STATEMENTS[run], df.columns), label=run.__name__)


def test_market_selections(spark):
    rows = [(2008, "UT", "A", 1), (2008, "UT", None, 2), (2009, "UT", "A", 3), (2008, "MA", "A", 4), (2008, "ut", "a ", 5)]
    market = spark.createDataFrame(rows, "year int, state string, city string, n int")
    select = lambda **kw: {r.n for r in reports.filter_market(market, **kw).collect()}
    assert select() == {1, 2, 3, 4, 5}
    assert select(year=2008) == {1, 2, 4, 5} and select(state="UT") == {1, 2, 3} and select(city="A") == {1, 3, 4}
    assert select(year=2008, state="UT", city="A") == {1} and select(year=2010) == set()
