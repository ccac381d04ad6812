"""SQL statements of query results, by query name, gathered from the operator modules.

Each entry is DuckDB SQL over the input tables registered as views under their
names; the test suite runs it beside the Spark query and compares the rows.
Queries whose result SQL cannot state (geometry parsing, approximate sketches,
models, streams) have no entry and are checked against brute-force versions.
"""

from __future__ import annotations

from .operators import cells, daily_series, places, potential, quality, radiation, reports, rooftops, surveys
from .streaming import overdue

ORACLE_SQL: dict[str, str] = {
    "ingest_radiation": radiation.INGEST_RADIATION_SQL,
    "site_alignment_report": radiation.SITE_ALIGNMENT_REPORT_SQL,
    "latest_series_deliveries": radiation.LATEST_SERIES_DELIVERIES_SQL,
    "site_daily_readings": radiation.SITE_DAILY_READINGS_SQL,
    "series_quality_report": radiation.SERIES_QUALITY_REPORT_SQL,
    "monthly_ghi_by_cell": radiation.MONTHLY_GHI_BY_CELL_SQL,
    "geohash_sites": cells.GEOHASH_SITES_SQL,
    "zip_gazetteer_unique": cells.ZIP_GAZETTEER_UNIQUE_SQL,
    "zip_cells": cells.ZIP_CELLS_SQL,
    "cell_irradiance_by_year": cells.CELL_IRRADIANCE_BY_YEAR_SQL,
    "cell_irradiance_all_years": cells.CELL_IRRADIANCE_ALL_YEARS_SQL,
    "rooftop_totals_by_zip": rooftops.ROOFTOP_TOTALS_BY_ZIP_SQL,
    "dedupe_roof_planes": rooftops.DEDUPE_ROOF_PLANES_SQL,
    "misfiled_planes": rooftops.MISFILED_PLANES_SQL,
    "building_rollup": rooftops.BUILDING_ROLLUP_SQL,
    "roof_orientation_mix": rooftops.ROOF_ORIENTATION_MIX_SQL,
    "unknown_zip_report": rooftops.UNKNOWN_ZIP_REPORT_SQL,
    "load_rooftop_year": rooftops.LOAD_ROOFTOP_YEAR_SQL,
    "quarantine_grid_sites": quality.QUARANTINE_GRID_SITES_SQL,
    "zip_potential": potential.ZIP_POTENTIAL_SQL,
    "multi_year_market": potential.ZIP_POTENTIAL_SQL,
    "daily_market_refresh": potential.ZIP_POTENTIAL_SQL,
    "filter_market": reports.FILTER_MARKET_SQL,
    "market_by_state": reports.MARKET_BY_STATE_SQL,
    "top_cities": reports.TOP_CITIES_SQL,
    "top_zips": reports.TOP_ZIPS_SQL,
    "top_zips_per_state": reports.TOP_ZIPS_PER_STATE_SQL,
    "market_year_over_year": reports.MARKET_YEAR_OVER_YEAR_SQL,
    "state_year_ranking": reports.STATE_YEAR_RANKING_SQL,
    "city_share_of_state": reports.CITY_SHARE_OF_STATE_SQL,
    "market_by_year_national": reports.MARKET_BY_YEAR_NATIONAL_SQL,
    "cumulative_market_by_state": reports.CUMULATIVE_MARKET_BY_STATE_SQL,
    "current_market": surveys.CURRENT_MARKET_SQL,
    "typical_solar_year": daily_series.TYPICAL_SOLAR_YEAR_SQL,
    "market_cube": reports.MARKET_CUBE_SQL,
    "daily_state_energy": reports.DAILY_STATE_ENERGY_SQL,
    "city_spelling_groups": places.CITY_SPELLING_GROUPS_SQL,
    "overdue_deliveries": overdue.OVERDUE_DELIVERIES_SQL,
    "zip_match_coverage": reports.ZIP_MATCH_COVERAGE_SQL,
}
