"""Ready-made queries over a folder of input tables.

Each ``run_<name>(spark, base_dir, ...)`` reads the tables below ``base_dir`` (one
Parquet file or folder per table), applies the operators and returns the result
as a DataFrame without collecting it.  Jobs that write (ingest, multi-year market,
streams) write below the session's shared checkpoint folder and return the table
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cells, potential, radiation, reports, rooftops
from ..session import new_run_dir
from ..sources.tables import load_rooftop_year, read_outlines, read_table
from . import jobs

FLAGSHIP_PRECISION = 4


def _t(spark: SparkSession, base_dir: str, name: str, columns=None) -> DataFrame:
    return read_table(spark, base_dir, name, columns)


def annual_radiation(spark: SparkSession, base_dir: str, years=None) -> DataFrame:
    """Annual site totals over every usable year (or ``years``)."""
    return radiation.ingest_radiation(_t(spark, base_dir, "ghi_series"), _t(spark, base_dir, "grid_sites"),
                                      _t(spark, base_dir, "irradiance_files"), years)


def market(spark: SparkSession, base_dir: str, precision: int = FLAGSHIP_PRECISION) -> DataFrame:
    """The ZIP market over all roof planes and years."""
    return potential.zip_potential(_t(spark, base_dir, "roof_planes"), _t(spark, base_dir, "zip_gazetteer"),
                                   annual_radiation(spark, base_dir), precision)


# --- irradiance -----------------------------------------------------------------

def run_site_alignment_report(spark, base_dir):
    return radiation.site_alignment_report(_t(spark, base_dir, "ghi_series"), _t(spark, base_dir, "grid_sites"))


def run_latest_series_deliveries(spark, base_dir):
    """All deliveries merged into a fresh current-series table, read back."""
    current = jobs.update_current_series(spark, _t(spark, base_dir, "ghi_series"), new_run_dir(spark, "current_series"))
    return current.select("site_id", "year", "delivered_at", "ghi", F.size("deliveries").cast("long").alias("n_deliveries"))


def run_site_daily_readings(spark, base_dir):
    return radiation.site_daily_readings(_t(spark, base_dir, "ghi_series"))


def run_series_quality_report(spark, base_dir):
    return radiation.series_quality_report(_t(spark, base_dir, "ghi_series"), _t(spark, base_dir, "grid_sites"),
                                           _t(spark, base_dir, "irradiance_files"))


def run_ingest_radiation(spark, base_dir, years=None):
    """Ingest every usable year into a fresh dataset and return it read back."""
    out = new_run_dir(spark, "radiation_annual")
    report = jobs.ingest_radiation_job(spark, base_dir, out, years)
    if not report["years"]:
        return annual_radiation(spark, base_dir, [])
    return spark.read.parquet(out).select("site_id", "latitude", "longitude", "ghi",
                                          F.col("year").cast("int").alias("year"))


def run_cell_irradiance_by_year(spark, base_dir, precision=4):
    return cells.cell_irradiance_by_year(annual_radiation(spark, base_dir), precision)


def run_cell_irradiance_all_years(spark, base_dir, precision=4):
    return cells.cell_irradiance_all_years(annual_radiation(spark, base_dir), precision)


def run_monthly_ghi_by_cell(spark, base_dir, precision=4):
    return radiation.monthly_ghi_by_cell(_t(spark, base_dir, "ghi_series"), _t(spark, base_dir, "grid_sites"),
                                         _t(spark, base_dir, "irradiance_files"), precision)


# --- cells and geometry ---------------------------------------------------------

def run_geohash_sites(spark, base_dir, precision=4):
    return cells.geohash_sites(_t(spark, base_dir, "grid_sites"), precision)


def run_geohash_roof_planes(spark, base_dir, precision=4):
    return cells.geohash_roof_planes(read_outlines(spark, base_dir), _t(spark, base_dir, "zip_gazetteer"),
                                     precision)


def run_geometry_centroids(spark, base_dir):
    return cells.geometry_centroids(read_outlines(spark, base_dir))


def run_geometry_anchors(spark, base_dir):
    return cells.geometry_anchors(read_outlines(spark, base_dir))


def run_zip_cells(spark, base_dir, precision=4):
    return cells.zip_cells(_t(spark, base_dir, "roof_planes"), _t(spark, base_dir, "zip_gazetteer"), precision)


def run_zip_gazetteer_unique(spark, base_dir):
    return cells.zip_gazetteer_unique(_t(spark, base_dir, "zip_gazetteer"))


# --- rooftops -------------------------------------------------------------------

def run_load_rooftop_year(spark, base_dir, year=None):
    """One delivery year's planes; by default the earliest delivery directory year."""
    if year is None:
        suffix = F.regexp_extract("source_dir", r"_([0-9]{2})$", 1)
        first = _t(spark, base_dir, "roof_planes", ("source_dir",)).where(suffix != "") \
            .agg(F.min(suffix)).first()[0]
        year = 2000 + int(first) if first is not None else 2000
    return load_rooftop_year(spark, base_dir, int(year))


def run_rooftop_totals_by_zip(spark, base_dir):
    return rooftops.rooftop_totals_by_zip(_t(spark, base_dir, "roof_planes"))


def run_rooftop_totals_by_zip_cell(spark, base_dir, precision=4):
    return rooftops.rooftop_totals_by_zip_cell(read_outlines(spark, base_dir),
                                               _t(spark, base_dir, "zip_gazetteer"), precision)


def run_dedupe_roof_planes(spark, base_dir):
    return rooftops.dedupe_roof_planes(_t(spark, base_dir, "roof_planes"))


def run_misfiled_planes(spark, base_dir):
    return rooftops.misfiled_planes(_t(spark, base_dir, "roof_planes"))


def run_building_rollup(spark, base_dir):
    return rooftops.building_rollup(_t(spark, base_dir, "roof_planes"))


def run_quarantine_roof_planes(spark, base_dir):
    """Roof planes in a table of accepted and one of rejected rows, read back together."""
    from ..operators import quality
    checked = rooftops.quarantine_roof_planes(read_outlines(spark, base_dir), _t(spark, base_dir, "zip_gazetteer"))
    return quality.write_quarantine(checked, new_run_dir(spark, "roof_planes_checked"))


def run_geometry_kind_summary(spark, base_dir):
    return rooftops.geometry_kind_summary(read_outlines(spark, base_dir))


def run_plane_area_check(spark, base_dir):
    return rooftops.plane_area_check(read_outlines(spark, base_dir))


def run_roof_orientation_mix(spark, base_dir):
    return rooftops.roof_orientation_mix(_t(spark, base_dir, "roof_planes"))


def run_unknown_zip_report(spark, base_dir):
    return rooftops.unknown_zip_report(_t(spark, base_dir, "roof_planes"), _t(spark, base_dir, "zip_gazetteer"))


def run_quarantine_grid_sites(spark, base_dir):
    from ..operators import quality
    checked = quality.quarantine_grid_sites(_t(spark, base_dir, "grid_sites"))
    return quality.write_quarantine(checked, new_run_dir(spark, "grid_sites_checked"))


# --- potential ------------------------------------------------------------------

def run_zip_potential(spark, base_dir, precision=FLAGSHIP_PRECISION):
    """Flagship: the ZIP market over all roof planes and usable years."""
    return market(spark, base_dir, precision)


def run_zip_cell_potential(spark, base_dir, precision=4):
    return potential.zip_cell_potential(read_outlines(spark, base_dir), _t(spark, base_dir, "zip_gazetteer"),
                                        annual_radiation(spark, base_dir), precision)


def run_plane_potential(spark, base_dir, precision=4):
    return potential.plane_potential(read_outlines(spark, base_dir), _t(spark, base_dir, "zip_gazetteer"),
                                     annual_radiation(spark, base_dir), precision)


def run_building_potential(spark, base_dir, precision=4):
    return potential.building_potential(read_outlines(spark, base_dir), _t(spark, base_dir, "zip_gazetteer"),
                                        annual_radiation(spark, base_dir), precision)


def run_top_buildings_by_city(spark, base_dir, k=10, state=None, precision=4):
    return potential.top_buildings_by_city(read_outlines(spark, base_dir), _t(spark, base_dir, "zip_gazetteer"),
                                           annual_radiation(spark, base_dir), k, state, precision)


def run_zip_cell_disagreement(spark, base_dir, precision=4):
    rad = annual_radiation(spark, base_dir)
    roofs, gaz = read_outlines(spark, base_dir), _t(spark, base_dir, "zip_gazetteer")
    zm = potential.zip_potential(roofs, gaz, rad, precision)
    cm = potential.zip_cell_potential_unrounded(roofs, gaz, rad, precision)
    return potential.zip_cell_disagreement(zm, cm)


def run_precision_sensitivity(spark, base_dir, precisions=(3, 4, 5, 6)):
    rad = annual_radiation(spark, base_dir)
    roofs, gaz = _t(spark, base_dir, "roof_planes"), _t(spark, base_dir, "zip_gazetteer")
    out = None
    for p in precisions:
        one = reports.precision_summary(potential.zip_potential(roofs, gaz, rad, p), p)
        out = one if out is None else out.unionByName(one)
    return out


# --- market reports -------------------------------------------------------------

def _latest_market_year(m: DataFrame) -> F.Column:
    return m.select(F.max("year")).scalar()


def run_filter_market(spark, base_dir, year=None, state=None, city=None):
    return reports.filter_market(market(spark, base_dir), year, state, city)


def run_market_by_state(spark, base_dir, year=None):
    """State market sizes of ``year``; by default the latest year of the market."""
    m = market(spark, base_dir)
    if year is not None:
        return reports.market_by_state(m, year)
    m = m.where(F.col("year") == _latest_market_year(m))
    return m.groupBy("state").agg(
        F.sum("solar_power").alias("market_size"),
        F.sum("tot_developable_area").alias("tot_developable_area"),
        F.count("*").cast("long").alias("n_rows"))


def run_top_cities(spark, base_dir, k=10, year=None, state=None):
    return reports.top_cities(market(spark, base_dir), k, year, state)


def run_top_zips(spark, base_dir, k=10, year=None, state=None, city=None):
    return reports.top_zips(market(spark, base_dir), k, year, state, city)


def run_top_zips_per_state(spark, base_dir, year=None, k=5):
    """Top ZIPs per state in ``year``; by default the latest year of the market."""
    m = market(spark, base_dir)
    if year is None:
        m = m.where(F.col("year") == _latest_market_year(m))
        groups = m.groupBy("state", "zip").agg(F.sum("solar_power").alias("market_size"))
        from pyspark.sql import Window
        w = Window.partitionBy("state").orderBy(F.col("market_size").desc_nulls_last(), F.col("zip").asc_nulls_last())
        ranked = groups.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= int(k))
        return ranked.select("state", F.col("rank").cast("int").alias("rank"), "zip", "market_size")
    return reports.top_zips_per_state(m, year, k)


def run_market_year_over_year(spark, base_dir):
    return reports.market_year_over_year(market(spark, base_dir))


def run_state_year_ranking(spark, base_dir):
    return reports.state_year_ranking(market(spark, base_dir))


def run_city_share_of_state(spark, base_dir):
    return reports.city_share_of_state(market(spark, base_dir))


def run_market_by_year_national(spark, base_dir):
    return reports.market_by_year_national(market(spark, base_dir))


def run_cumulative_market_by_state(spark, base_dir):
    return reports.cumulative_market_by_state(market(spark, base_dir))


def run_zip_match_coverage(spark, base_dir):
    return reports.zip_match_coverage(market(spark, base_dir))


# --- batch jobs -----------------------------------------------------------------

def _all_file_years(spark, base_dir) -> list[int]:
    return sorted(int(r[0]) for r in _t(spark, base_dir, "irradiance_files").select("year").collect())


def _market_table(spark, path):
    schema = "geohash string, zip string, city string, state string, country string, tot_footprint_m2 double, tot_flatarea_m2 double, " \
             "tot_slopearea_m2 double, tot_developable_area double, solar_power double, avg_ghi double, year int"
    return spark.read.schema(schema).parquet(path).select(*potential.MARKET_COLUMNS)


def run_multi_year_market(spark, base_dir, year_start=None, year_end=None, precision=4):
    """The multi-year market job over every year on file (or the given range),
    written to a fresh folder and read back."""
    years = _all_file_years(spark, base_dir)
    start = years[0] if year_start is None else int(year_start)
    end = years[-1] if year_end is None else int(year_end)
    out = new_run_dir(spark, "multi_year_market")
    result = jobs.multi_year_market_job(spark, base_dir, out, range(start, end + 1), precision)
    return _market_table(spark, result["market_path"])


def run_daily_market_refresh(spark, base_dir, years=jobs.DEFAULT_REFRESH_YEARS, precision=4):
    """One scheduled run into a fresh market folder, read back."""
    out = new_run_dir(spark, "daily_market_refresh")
    result = jobs.daily_market_refresh_job(spark, base_dir, out, years, precision)
    return _market_table(spark, result["market_path"])


# --- spatial --------------------------------------------------------------------

def run_nearest_zip(spark, base_dir, radius_miles=25.0):
    from ..operators import spatial
    return spatial.nearest_zip(_t(spark, base_dir, "grid_sites"), _t(spark, base_dir, "zip_gazetteer"), radius_miles)


def run_zip_nearest_site_ghi(spark, base_dir, radius_miles=25.0):
    from ..operators import spatial
    return spatial.zip_nearest_site_ghi(_t(spark, base_dir, "zip_gazetteer"), annual_radiation(spark, base_dir),
                                        radius_miles)


def run_derived_zip_centroids(spark, base_dir):
    from ..functions import wkt
    from ..functions.zipcodes import zip5
    from ..operators import spatial
    planes = read_outlines(spark, base_dir, ("zip", "the_geom_4326"))
    p = wkt.with_geometry(planes, "the_geom_4326", "__geom")
    p = wkt.with_anchor(p, "__geom", "__a")
    p = p.select(zip5(F.col("zip")).alias("zip5"), F.col("__a.lat").alias("anchor_lat"),
                 F.col("__a.lon").alias("anchor_lon"))
    return spatial.derived_zip_centroids(p, _t(spark, base_dir, "zip_gazetteer"))


def run_cell_gap_fill(spark, base_dir, max_ring=3, precision=4):
    from ..operators import spatial
    m = market(spark, base_dir, precision)
    targets = m.where(F.col("geohash").isNotNull() & F.col("avg_ghi").isNull()).select("geohash", "year")
    known = cells.cell_irradiance_by_year(annual_radiation(spark, base_dir), precision)
    return spatial.cell_gap_fill(targets, known, precision, max_ring)


def run_market_regions(spark, base_dir, precision=4):
    from ..operators import graph, spatial
    zc = cells.zip_cells(_t(spark, base_dir, "roof_planes"), _t(spark, base_dir, "zip_gazetteer"), precision)
    cs = zc.where(F.col("geohash").isNotNull()).select("geohash").distinct()
    edges = spatial.cell_edges(cs, precision)
    labels = graph.connected_components(cs.select(F.col("geohash").alias("id")), edges)
    sized = graph.component_sizes(labels)
    return sized.select(F.col("id").alias("geohash"), F.col("component").alias("region"),
                        F.col("size").alias("region_size"))


def run_cell_site_density(spark, base_dir, precision=4):
    from ..operators import spatial
    sites = cells.geohash_sites(_t(spark, base_dir, "grid_sites"), precision)
    planes = cells.geohash_roof_planes(read_outlines(spark, base_dir), _t(spark, base_dir, "zip_gazetteer"),
                                       precision)
    return spatial.cell_site_density(sites, annual_radiation(spark, base_dir), planes, precision)


# --- trends and approximate aggregates ------------------------------------------

def run_ghi_interannual_variability(spark, base_dir):
    from ..operators import trends
    return trends.ghi_interannual_variability(run_cell_irradiance_by_year(spark, base_dir))


def run_ghi_trend_forecast(spark, base_dir):
    from ..operators import trends
    return trends.ghi_trend_forecast(run_cell_irradiance_by_year(spark, base_dir))


def run_approx_buildings_by_city(spark, base_dir):
    from ..operators import approx
    return approx.approx_buildings_by_city(_t(spark, base_dir, "roof_planes"))


def run_approx_cell_ghi_quantiles(spark, base_dir, precision=4):
    from ..functions.geohash import geohash
    from ..operators import approx
    rad = annual_radiation(spark, base_dir).withColumn("geohash", geohash("latitude", "longitude", precision))
    return approx.approx_cell_ghi_quantiles(rad)


def run_approx_plane_area_quantiles(spark, base_dir):
    from ..operators import approx
    return approx.approx_plane_area_quantiles(_t(spark, base_dir, "roof_planes"))


def run_approx_heavy_zips(spark, base_dir):
    from ..operators import approx
    return approx.approx_heavy_zips(_t(spark, base_dir, "roof_planes"))


def run_sampled_market_by_state(spark, base_dir, fraction=0.1, seed=17):
    """State market sizes estimated from a sample of the roof planes."""
    from ..operators import approx
    planes = approx.sampled_roof_planes(_t(spark, base_dir, "roof_planes"), fraction, seed)
    m = potential.zip_potential(planes, _t(spark, base_dir, "zip_gazetteer"), annual_radiation(spark, base_dir))
    return approx.scale_sampled_market(m, fraction)


# --- streams --------------------------------------------------------------------

def _stream_of(spark, base_dir, name, max_files_per_trigger=None):
    from ..sources.tables import table_path
    from ..streaming import streams
    schema = _t(spark, base_dir, name).schema
    return streams.read_stream(spark, table_path(base_dir, name), schema, max_files_per_trigger)


def run_stream_series_totals(spark, base_dir):
    from ..streaming import streams
    return streams.stream_series_totals(spark, _stream_of(spark, base_dir, "ghi_series"),
                                        _t(spark, base_dir, "grid_sites"), _t(spark, base_dir, "irradiance_files"),
                                        new_run_dir(spark, "stream_series_totals"))


def run_stream_cell_irradiance(spark, base_dir, precision=4):
    from ..streaming import streams
    return streams.stream_cell_irradiance(spark, _stream_of(spark, base_dir, "ghi_series"),
                                          _t(spark, base_dir, "grid_sites"), _t(spark, base_dir, "irradiance_files"),
                                          new_run_dir(spark, "stream_cell_irradiance"), precision)


def run_stream_zip_totals(spark, base_dir):
    from ..streaming import streams
    return streams.stream_zip_totals(spark, _stream_of(spark, base_dir, "roof_planes"),
                                     new_run_dir(spark, "stream_zip_totals"))


def run_stream_zip_potential(spark, base_dir, precision=4):
    from ..streaming import streams
    return streams.stream_zip_potential(spark, _stream_of(spark, base_dir, "roof_planes"),
                                        _t(spark, base_dir, "zip_gazetteer"), annual_radiation(spark, base_dir),
                                        new_run_dir(spark, "stream_zip_potential"), precision)


def run_stream_delivery_counts(spark, base_dir):
    from ..streaming import streams
    return streams.stream_delivery_counts(spark, _stream_of(spark, base_dir, "ghi_series"),
                                          new_run_dir(spark, "stream_delivery_counts"))


def run_stream_late_corrections(spark, base_dir):
    from ..streaming import streams
    return streams.stream_late_corrections(spark, _stream_of(spark, base_dir, "ghi_series"),
                                           new_run_dir(spark, "stream_late_corrections"))


# --- models, smoothing and adjacency ---------------------------------------------


def run_irradiance_smoothing(spark, base_dir, precision=4):
    from ..operators import smoothing
    return smoothing.irradiance_smoothing(run_cell_irradiance_by_year(spark, base_dir, precision), precision)


def run_building_adjacency_groups(spark, base_dir):
    from ..operators import adjacency
    return adjacency.building_adjacency_groups(_t(spark, base_dir, "roof_planes"))


# --- surveys, typical years and tilt -----------------------------------------------

def run_current_market(spark, base_dir, precision=4):
    from ..operators import surveys
    return surveys.current_market(_t(spark, base_dir, "roof_planes"), _t(spark, base_dir, "zip_gazetteer"),
                                  annual_radiation(spark, base_dir), precision)


def run_roof_survey_changes(spark, base_dir):
    from ..operators import surveys
    return surveys.roof_survey_changes(read_outlines(spark, base_dir))


def run_typical_solar_year(spark, base_dir):
    from ..operators import daily_series
    return daily_series.typical_solar_year(_t(spark, base_dir, "ghi_series"), _t(spark, base_dir, "grid_sites"),
                                           _t(spark, base_dir, "irradiance_files"))


def run_repair_irradiance_series(spark, base_dir, radius_miles=25.0):
    """Write the repaired daily series and return their annual totals."""
    from ..functions.frames import stored
    from ..operators import daily_series
    repaired = daily_series.repaired_series(_t(spark, base_dir, "ghi_series"), _t(spark, base_dir, "grid_sites"),
                                            _t(spark, base_dir, "irradiance_files"), radius_miles)
    return daily_series.repaired_totals(stored(repaired, "repaired_series"))


def run_tilted_roof_potential(spark, base_dir, precision=4):
    from ..operators import tilt
    return tilt.tilted_roof_potential(_t(spark, base_dir, "roof_planes"), _t(spark, base_dir, "zip_gazetteer"),
                                      potential.cell_means(annual_radiation(spark, base_dir), precision), precision)


# --- history, overlaps, places and distant sites --------------------------------------

def run_market_as_of(spark, base_dir, precision=4):
    from ..operators import history
    known = history.cell_history(*(_t(spark, base_dir, n) for n in ("ghi_series", "grid_sites", "irradiance_files")), precision)
    return history.market_as_of(market(spark, base_dir, precision), known)


def run_overlap_free_roof_area(spark, base_dir):
    from ..operators import overlap
    return overlap.overlap_free_roof_area(read_outlines(spark, base_dir))


def run_city_spelling_groups(spark, base_dir, max_distance=2):
    from ..operators import places
    return places.city_spelling_groups(_t(spark, base_dir, "roof_planes"), _t(spark, base_dir, "zip_gazetteer"), max_distance)


def run_market_cube(spark, base_dir, precision=4):
    return reports.market_cube(market(spark, base_dir, precision))


def run_daily_state_energy(spark, base_dir, precision=4):
    return reports.daily_state_energy(market(spark, base_dir, precision), *(_t(spark, base_dir, n) for n in (
        "ghi_series", "grid_sites", "irradiance_files")), precision)


def run_sales_territories(spark, base_dir, precision=4, n=100):
    from ..operators import territories
    return territories.sales_territories(run_current_market(spark, base_dir, precision), precision, n)


def run_overdue_deliveries(spark, base_dir):
    from ..streaming import overdue
    return overdue.overdue_deliveries(spark, _stream_of(spark, base_dir, "ghi_series"), new_run_dir(spark, "overdue_deliveries"))


def _series_tables(spark, base_dir):
    return [_t(spark, base_dir, n) for n in ("ghi_series", "grid_sites", "irradiance_files")]


def run_irradiance_change_points(spark, base_dir):
    from ..operators import patterns
    return patterns.irradiance_change_points(*_series_tables(spark, base_dir))


def run_irradiance_modes(spark, base_dir, k=4):
    from ..operators import patterns
    return patterns.irradiance_modes(*_series_tables(spark, base_dir), k)
