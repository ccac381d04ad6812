"""Physical plans: the flagship never reads geometry, core plans run no Python,
spatial searches are equi-joins, and filters reach the scans."""

from __future__ import annotations

from heliomap.plans import queries as q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_scan_skips_geometry(spark, sf001):
    plan = _plan(q.run_zip_potential(spark, sf001))
    roof_scans = [line for line in plan.splitlines() if "roof_planes" in line and "FileScan" in line]
    assert roof_scans and all("the_geom_4326" not in line for line in roof_scans)


def test_core_plans_run_no_python(spark, sf001):
    for fn in (q.run_zip_potential, q.run_zip_cell_potential, q.run_plane_potential, q.run_ingest_radiation,
               q.run_geohash_roof_planes, q.run_top_cities):
        plan = _plan(fn(spark, sf001))
        for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
            assert node not in plan, (fn.__name__, node)


def test_radius_search_is_an_equi_join(spark, sf001):
    plan = _plan(q.run_nearest_zip(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_year_filter_reaches_scan(spark, sf001):
    from heliomap.sources.tables import load_rooftop_year
    plan = _plan(load_rooftop_year(spark, sf001, 2011))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert any("StringEndsWith(source_dir" in line for line in scans)
    assert all("the_geom_4326" not in line for line in scans)


def test_newest_delivery_is_found_without_a_sort(spark, sf001):
    from heliomap.operators.radiation import latest_totals
    plan = _plan(latest_totals(spark.read.parquet(f"{sf001}/ghi_series.parquet")))
    assert "HashAggregate" in plan and "SortAggregate" not in plan
