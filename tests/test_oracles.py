"""Every query with a SQL statement of its result equals it, on sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from heliomap.oracles import ORACLE_SQL
from heliomap.plans import queries as q

from .compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

QUERIES = {
    "ingest_radiation": q.run_ingest_radiation,
    "site_alignment_report": q.run_site_alignment_report,
    "latest_series_deliveries": q.run_latest_series_deliveries,
    "site_daily_readings": q.run_site_daily_readings,
    "series_quality_report": q.run_series_quality_report,
    "monthly_ghi_by_cell": q.run_monthly_ghi_by_cell,
    "geohash_sites": q.run_geohash_sites,
    "zip_gazetteer_unique": q.run_zip_gazetteer_unique,
    "zip_cells": q.run_zip_cells,
    "cell_irradiance_by_year": q.run_cell_irradiance_by_year,
    "cell_irradiance_all_years": q.run_cell_irradiance_all_years,
    "rooftop_totals_by_zip": q.run_rooftop_totals_by_zip,
    "dedupe_roof_planes": q.run_dedupe_roof_planes,
    "misfiled_planes": q.run_misfiled_planes,
    "building_rollup": q.run_building_rollup,
    "roof_orientation_mix": q.run_roof_orientation_mix,
    "unknown_zip_report": q.run_unknown_zip_report,
    "load_rooftop_year": q.run_load_rooftop_year,
    "quarantine_grid_sites": q.run_quarantine_grid_sites,
    "zip_potential": q.run_zip_potential,
    "multi_year_market": q.run_multi_year_market,
    "filter_market": q.run_filter_market,
    "market_by_state": q.run_market_by_state,
    "top_cities": q.run_top_cities,
    "top_zips": q.run_top_zips,
    "top_zips_per_state": q.run_top_zips_per_state,
    "market_year_over_year": q.run_market_year_over_year,
    "state_year_ranking": q.run_state_year_ranking,
    "city_share_of_state": q.run_city_share_of_state,
    "market_by_year_national": q.run_market_by_year_national,
    "cumulative_market_by_state": q.run_cumulative_market_by_state,
    "current_market": q.run_current_market,
    "typical_solar_year": q.run_typical_solar_year,
    "market_cube": q.run_market_cube,
    "daily_state_energy": q.run_daily_state_energy,
    "city_spelling_groups": q.run_city_spelling_groups,
    "overdue_deliveries": q.run_overdue_deliveries,
    "zip_match_coverage": q.run_zip_match_coverage,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_query_matches_sql(spark, request, tables, name):
    base = request.getfixturevalue(tables)
    df = QUERIES[name](spark, base)
    actual = rows_of_spark(df)
    expected = rows_of_duck(duck(base), ORACLE_SQL[name], df.columns)
    assert_same_rows(actual, expected, rel=1e-9, abs_=1e-6, label=f"{name}@{tables}")
