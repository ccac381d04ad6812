"""Batch jobs rerun and resume safely; approximate answers keep their bounds; the
sloped-area model predicts held-out planes better than their mean."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from heliomap.operators import approx
from heliomap.plans import jobs
from heliomap.plans import queries as q

from .compare import assert_same_rows, rows_of_spark


def test_multi_year_market_rerun_and_resume(spark, odd):
    out = tempfile.mkdtemp(prefix="market-")
    years = range(2005, 2016)
    r1 = jobs.multi_year_market_job(spark, odd, out, years, run_id="a")
    first = rows_of_spark(spark.read.parquet(r1["market_path"]))
    jobs.multi_year_market_job(spark, odd, out, years, run_id="a")   # resumes: nothing left to do
    jobs.multi_year_market_job(spark, odd, out, years, run_id="b")   # a new run replaces its years
    again = rows_of_spark(spark.read.parquet(r1["market_path"]))
    assert_same_rows(again, first, label="rerun")
    expected = q.run_zip_potential(spark, odd)
    got = spark.read.parquet(r1["market_path"]).select(*expected.columns)
    assert_same_rows(rows_of_spark(got), rows_of_spark(expected), abs_=1e-6, label="market")


def test_a_changed_table_leaves_the_market_of_a_fresh_run(spark, odd):
    """A corrected directory, a scale factor taken back and a shorter range: nothing of the earlier run stays."""
    folder, used = tempfile.mkdtemp(prefix="tables-"), tempfile.mkdtemp(prefix="market-")
    for name in ("zip_gazetteer", "grid_sites", "ghi_series"):
        os.symlink(f"{odd}/{name}.parquet", f"{folder}/{name}.parquet")
    planes, files = (spark.read.parquet(f"{odd}/{name}.parquet") for name in ("roof_planes", "irradiance_files"))
    misfiled = planes.where("year = 2008").limit(1).withColumn("year", F.lit(2003))

    def market(out, years, planes, files):
        planes.write.mode("overwrite").parquet(f"{folder}/roof_planes.parquet")
        files.write.mode("overwrite").parquet(f"{folder}/irradiance_files.parquet")
        result = jobs.multi_year_market_job(spark, folder, out, years)
        annual = spark.read.parquet(result["radiation_path"]).select("site_id", "year", "ghi")
        return rows_of_spark(q._market_table(spark, result["market_path"])), rows_of_spark(annual)

    before = market(used, range(2007, 2011), planes.union(misfiled), files)
    assert any(r[1] == 2003 for r in before[0])
    unusable = files.withColumn("scale_factor", F.when(F.col("year") != 2008, F.col("scale_factor")).otherwise(0.0))
    for args in ((range(2007, 2011), planes, unusable), (range(2008, 2010), planes, unusable)):
        for got, fresh in zip(market(used, *args), market(tempfile.mkdtemp(prefix="market-"), *args)):
            assert_same_rows(got, fresh, abs_=1e-6)
        assert len(fresh) < len(before[1])


def test_second_run_of_a_day_takes_late_deliveries_and_a_stopped_run_resumes(spark, odd, monkeypatch):
    folder, out, years = tempfile.mkdtemp(prefix="tables-"), tempfile.mkdtemp(prefix="market-"), (2008, 2009)
    for name in ("irradiance_files", "zip_gazetteer", "grid_sites", "roof_planes"):
        os.symlink(f"{odd}/{name}.parquet", f"{folder}/{name}.parquet")
    series = spark.read.parquet(f"{odd}/ghi_series.parquet")
    series.write.parquet(f"{folder}/ghi_series.parquet")
    energy = lambda run: spark.read.parquet(run["market_path"]).agg(F.sum("solar_power")).first()[0]
    before = energy(jobs.daily_market_refresh_job(spark, folder, out, years))
    # A made-up late delivery that corrects every series to one unit a day.
    late = series.withColumn("delivered_at", F.expr("timestamp '2030-01-01'")).withColumn("ghi", F.expr("array(cast(1 as smallint))"))
    late.write.mode("append").parquet(f"{folder}/ghi_series.parquet")
    added, ingest = [], jobs._ingest_years

    def stops_at_2009(tables, years, *rest):
        added.extend(years)
        if added == [2008, 2009]:
            raise RuntimeError("stopped")
        ingest(tables, years, *rest)

    monkeypatch.setattr(jobs, "_ingest_years", stops_at_2009)
    with pytest.raises(RuntimeError):
        jobs.daily_market_refresh_job(spark, folder, out, years, years_per_pass=1)
    after = energy(jobs.daily_market_refresh_job(spark, folder, out, years, years_per_pass=1))
    assert added == [2008, 2009, 2009]
    assert 0 < after < before / 100


def test_ingest_refuses_existing_year_unless_replacing(spark, odd):
    out = tempfile.mkdtemp(prefix="rad-") + "/annual"
    rep = jobs.ingest_radiation_job(spark, odd, out)
    assert 2015 in rep["rejected"]
    with pytest.raises(FileExistsError):
        jobs.ingest_radiation_job(spark, odd, out)
    jobs.ingest_radiation_job(spark, odd, out, mode="replace")
    assert spark.read.parquet(out).count() == q.annual_radiation(spark, odd).count()


def test_approx_buildings_within_five_percent(spark, sf001):
    got = q.run_approx_buildings_by_city(spark, sf001)
    exact = spark.read.parquet(os.path.join(sf001, "roof_planes.parquet")).groupBy("state", "city").agg(
        F.count_distinct("bldg_fid").alias("e"))
    for r in got.join(exact, [got.state.eqNullSafe(exact.state), got.city.eqNullSafe(exact.city)]).collect():
        assert abs(r.approx_buildings - r.e) <= 0.05 * r.e


def test_small_cities_are_within_five_percent(spark):
    planes = spark.range(20_000 * 19).selectExpr("'S' as state", "cast(id % 20000 as string) as city", "id * 7919 as bldg_fid")
    found = approx.approx_buildings_by_city(planes).agg(F.min("approx_buildings"), F.max("approx_buildings"), F.count("*")).first()
    assert 19 * 0.95 <= found[0] <= found[1] <= 19 * 1.05 and found[2] == 20_000


def test_heavy_zips_bounds(spark, sf001):
    from heliomap.functions.zipcodes import zip5
    z = spark.read.parquet(os.path.join(sf001, "roof_planes.parquet")).select(zip5(F.col("zip")).alias("z")) \
        .where(F.col("z").isNotNull())
    n = z.count()
    exact = {r.z: r.c for r in z.groupBy("z").agg(F.count("*").alias("c")).collect()}
    got = {r.zip5: r.approx_planes for r in q.run_approx_heavy_zips(spark, sf001).collect()}
    for zz, c in exact.items():
        if c >= 0.005 * n:
            assert zz in got
        if c < 0.004 * n:
            assert zz not in got
    for zz, a in got.items():
        assert abs(a - exact[zz]) <= 0.001 * n


def test_quantiles_within_rank_tolerance(spark, sf001):
    got = q.run_approx_plane_area_quantiles(spark, sf001).collect()
    planes = spark.read.parquet(os.path.join(sf001, "roof_planes.parquet"))
    vals = {}
    for r in planes.select("state", (F.col("flatarea_m2") + F.col("slopearea_m2")).alias("a")).collect():
        if r.a is not None:
            vals.setdefault(r.state, []).append(r.a)
    for r in got:
        v = sorted(vals[r.state])
        n = len(v)
        assert r.n_planes == n
        for qq, got_v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            exact_rank = next(i for i in range(1, n + 1) if i >= qq * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got_v]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * n)
