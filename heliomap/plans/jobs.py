"""Batch jobs that read the input tables, write datasets and can be rerun safely.

* ``ingest_radiation_job``: series → annual site totals, written by year;
* ``ingest_matrix_job``: yearly irradiance matrices → the same dataset, with any site fields;
* ``multi_year_market_job``: ingest the years of a range, then size their ZIP market,
  logging every finished year so a restarted run resumes there;
* ``daily_market_refresh_job``: the scheduled entry point over the configured
  years; every run leaves the same table for the same inputs.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..functions.frames import stored
from ..operators import potential, radiation
from ..sources import matrix, sinks
from ..sources.tables import read_table, scan_years

DEFAULT_REFRESH_YEARS = tuple(range(2005, 2015))


def load_inputs(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The five input tables, each checked for its required columns."""
    names = ("irradiance_files", "zip_gazetteer", "grid_sites", "ghi_series", "roof_planes")
    return {n: read_table(spark, base_dir, n) for n in names}


def series_site_counts(ghi_series: DataFrame, grid_sites: DataFrame) -> dict[str, int]:
    """Distinct site ids found only among the series, and only among the sites."""
    s = ghi_series.select("site_id").distinct().withColumn("in_series", F.lit(1))
    g = grid_sites.select("site_id").distinct().withColumn("in_sites", F.lit(1))
    row = s.join(g, "site_id", "full_outer").agg(
        F.count(F.when(F.col("in_sites").isNull(), 1)).alias("series_without_site"),
        F.count(F.when(F.col("in_series").isNull(), 1)).alias("sites_without_series"),
    ).first()
    return {"series_without_site": int(row[0]), "sites_without_series": int(row[1])}


def ingest_radiation_job(spark: SparkSession, base_dir: str, output_path: str, years=None,
                         mode: str = "errorifexists") -> dict:
    """Ingest annual radiation for ``years`` (default: every year on file).

    Years whose scale factor is missing or not positive are rejected and reported.
    The result is written as Parquet partitioned by year; an existing year fails
    the job unless ``mode`` is 'replace'.  Returns a report of what was done.
    """
    t = load_inputs(spark, base_dir)
    files = t["irradiance_files"]
    requested = sorted(int(r[0]) for r in (
        files if years is None else files.where(F.col("year").isin([int(y) for y in years]))
    ).select("year").distinct().collect())
    rejected = {int(r["year"]): r["reason"] for r in radiation.rejected_years(files, requested).collect()}
    if years is not None:
        for y in years:
            if int(y) not in requested:
                rejected[int(y)] = "year not on file"
    accepted = [y for y in requested if y not in rejected]
    report = {"years": accepted, "rejected": rejected}
    report.update(series_site_counts(t["ghi_series"], t["grid_sites"]))
    if accepted:
        annual = radiation.ingest_radiation(t["ghi_series"], t["grid_sites"], files, accepted)
        sinks.write_annual_parquet(annual, output_path, mode, years=accepted)
    report["output_path"] = output_path
    return report


def ingest_matrix_job(spark: SparkSession, matrix_path: str, output_path: str, years, fields=("latitude", "longitude"),
                      mode: str = "errorifexists") -> DataFrame:
    """Reduce the matrix in ``<matrix_path>/<year>`` of every year to annual site totals.

    The totals are written as Parquet by year, with the site ``fields`` named, and the
    dataset is returned.  Years are taken in order; one whose site records do not match its
    matrix stops the run before it is written.  A year that exists already fails unless
    ``mode`` is 'replace'.
    """
    for year in sorted(set(map(int, years))):
        sinks.write_annual_parquet(matrix.scan_matrix(spark, f"{matrix_path}/{year}", year, fields), output_path, mode, years=[year])
    return spark.read.parquet(output_path).select(*fields, "ghi", F.col("year").cast("int").alias("year"))


def update_current_series(spark: SparkSession, deliveries: DataFrame, table_path: str) -> DataFrame:
    """Upsert deliveries into the current-series table at ``table_path``, which is made if absent.

    The table has one row per site and year (see ``radiation.upsert_current_series``) and is
    partitioned by year.  Only the years that were delivered are rewritten, from a copy
    written first, so a run that stops halfway can simply be repeated.
    """
    try:
        current = spark.read.parquet(table_path)
    except AnalysisException:
        current = spark.createDataFrame([], deliveries.select("site_id", "year", "delivered_at", "ghi").schema) \
            .withColumn("deliveries", F.array("delivered_at"))
    years = [r[0] for r in deliveries.select("year").distinct().collect()]
    merged = stored(radiation.upsert_current_series(current.where(F.col("year").isin(years)), deliveries), "series-merged")
    sinks.write_annual_parquet(merged, table_path, "replace")
    return spark.read.schema(merged.schema).parquet(table_path)


def _read_log(spark: SparkSession, log_path: str, run_id: str) -> set[str]:
    try:
        log = spark.read.parquet(log_path)
    except AnalysisException:
        return set()
    return {r[0] for r in log.where(F.col("run_id") == run_id).select("step").distinct().collect()}


def _log_steps(spark: SparkSession, log_path: str, run_id: str, steps: list[str]) -> None:
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    rows = [(run_id, step, now) for step in steps]
    spark.createDataFrame(rows, "run_id string, step string, finished_at timestamp") \
        .coalesce(1).write.mode("append").parquet(log_path)


def _ingest_years(tables: dict[str, DataFrame], years: list[int], path: str, first: bool) -> None:
    """Write the annual radiation of ``years`` in one pass over the series.

    The first pass of a run replaces the whole dataset, so that years which have become
    unusable, empty or unwanted since the last run are gone; later passes replace their years.
    """
    annual = radiation.ingest_radiation(tables["ghi_series"], tables["grid_sites"], tables["irradiance_files"], years)
    annual.write.mode("overwrite").option("partitionOverwriteMode", "static" if first else "dynamic").partitionBy("year").parquet(path)


def multi_year_market_job(spark: SparkSession, base_dir: str, out_dir: str, years, precision: int = 4,
                          run_id: str | None = None, years_per_pass: int | None = None) -> dict:
    """Ingest the radiation of ``years``, then size the ZIP market of their roof planes.

    Layout below ``out_dir``: ``radiation_annual/year=…``, ``market/year=…`` and the step log
    ``runs``.  After every run both tables hold exactly what a run into a new folder would
    write.  The market is computed before it replaces the earlier one, so a failed run
    leaves that in place.

    Finished years are logged.  A run that was stopped and is started again with the same
    ``run_id``, years and precision goes on with its first unfinished year; a new ``run_id``
    recomputes all years and so picks up late deliveries.  The series are read once for
    all years, or once for every ``years_per_pass`` years, which gives a long run more points to resume at.
    """
    years = sorted({int(y) for y in years})
    run_id = run_id or uuid.uuid4().hex
    run_key = _run_key(run_id, years, precision)
    radiation_path, market_path, log_path = f"{out_dir}/radiation_annual", f"{out_dir}/market", f"{out_dir}/runs"
    done = _read_log(spark, log_path, run_key)
    t = load_inputs(spark, base_dir)
    left = [y for y in years if f"year:{y}" not in done]
    size = years_per_pass or max(1, len(left))
    for at in range(0, len(left), size):
        _ingest_years(t, left[at:at + size], radiation_path, left[at] == years[0])
        _log_steps(spark, log_path, run_key, [f"year:{y}" for y in left[at:at + size]])
    if years and "market" not in done:
        schema = radiation.ingest_radiation(t["ghi_series"], t["grid_sites"], t["irradiance_files"], []).schema
        annual = spark.read.schema(schema).parquet(radiation_path)
        market = stored(potential.zip_potential(scan_years(t["roof_planes"], years), t["zip_gazetteer"], annual, precision), "market-new")
        market.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("year").parquet(market_path)
        _log_steps(spark, log_path, run_key, ["market"])
    return {"run_id": run_id, "years": years, "market_path": market_path,
            "radiation_path": radiation_path, "log_path": log_path}


def _run_key(run_id: str, years: list[int], precision: int) -> str:
    """A run is resumed only with the parameters it began with."""
    return f"{run_id}|{','.join(map(str, years))}|{precision}"


def daily_market_refresh_job(spark: SparkSession, base_dir: str, out_dir: str,
                             years=DEFAULT_REFRESH_YEARS, precision: int = 4,
                             run_id: str | None = None, years_per_pass: int | None = None) -> dict:
    """The scheduled daily run: ingest, then process the configured years.

    Runs are numbered within the UTC day.  An unfinished run of the day is resumed; after
    a finished one, the next run takes a new number and recomputes every year with the
    deliveries that have arrived since.
    """
    if run_id is None:
        day, number = _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%d"), 1
        wanted = sorted({int(y) for y in years})
        while "market" in _read_log(spark, f"{out_dir}/runs", _run_key(f"{day}.{number}", wanted, precision)):
            number += 1
        run_id = f"{day}.{number}"
    return multi_year_market_job(spark, base_dir, out_dir, years, precision, run_id, years_per_pass)
