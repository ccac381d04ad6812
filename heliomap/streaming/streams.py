"""Structured Streaming versions of the irradiance and rooftop jobs.

Every stream follows one pattern:

1. ``readStream`` over a table folder (new files are new rows, in any order and
   batching);
2. stream-static joins with small lookup tables, then a stateful aggregation
   keyed by the result's key, in update mode, so each micro-batch emits the
   current value of every key it touched;
3. ``foreachBatch`` writes that batch's rows to ``<table>/batch=<id>``.  Writing a
   batch again overwrites the same folder, so a query restarted from its
   checkpoint neither loses nor double-counts rows;
4. the current table is the newest batch's row per key (``current_rows``).

No watermark is set: late rows are never dropped, and state is kept per key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..functions.frames import stored
from ..operators import potential
from ..operators.cells import cell_irradiance_by_year
from ..operators.radiation import series_total, usable_years


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a table given as a folder of Parquet files or as one Parquet file.

    A single file is streamed through its parent folder with a file-name filter;
    a folder is streamed as is.  ``schema`` is required, as for any file stream.
    """
    norm = path.rstrip("/")
    parent, name = norm.rsplit("/", 1)
    location = spark._jvm.org.apache.hadoop.fs.Path(norm)
    store = location.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    if store.getFileStatus(location).isFile():
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def batch_writer(table_path: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each micro-batch to its own folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = prepare(batch) if prepare is not None else batch
        out.write.mode("overwrite").parquet(f"{table_path}/batch={int(batch_id)}")
    return write


def _snapshots(spark: SparkSession, table_path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{table_path}_snapshots")
    except AnalysisException:
        return None


def current_rows(spark: SparkSession, table_path: str, key: list[str]) -> DataFrame:
    """Newest row per key of a streamed table.

    The result is written as a snapshot beside the table.  The next call starts from the
    newest snapshot and reads only the batches after it, so the cost of a run does not grow with the
    number of runs before it.
    """
    log, snapshots = spark.read.parquet(table_path), _snapshots(spark, table_path)
    last = log.agg(F.max("batch")).first()[0]
    if last is None:  # no batch has had a row yet
        return log.drop("batch")
    if snapshots is not None:
        upto = snapshots.agg(F.max("batch")).first()[0]
        if upto == last:
            return snapshots.where(F.col("batch") == last).drop("batch")
        log = log.where(F.col("batch") > upto).unionByName(snapshots.where(F.col("batch") == upto))
    cols = [c for c in log.columns if c != "batch"]
    latest = log.groupBy(*key).agg(F.max_by(F.struct(*cols), F.col("batch")).alias("r"))
    rows = latest.select(*[F.col(f"r.{c}").alias(c) for c in cols])
    rows.write.mode("overwrite").parquet(f"{table_path}_snapshots/batch={last}")
    return spark.read.schema(rows.schema).parquet(f"{table_path}_snapshots/batch={last}")


def run_to_end(query) -> None:
    """Wait for an available-now query and raise its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start(agg: DataFrame, table_path: str, checkpoint: str, prepare=None):
    return (agg.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(batch_writer(table_path, prepare))
            .trigger(availableNow=True)
            .start())


# --- irradiance streams ---------------------------------------------------------

def latest_totals_stream(series: DataFrame, irradiance_files: DataFrame) -> DataFrame:
    """Streaming newest raw total per usable (site_id, year)."""
    usable = F.broadcast(usable_years(irradiance_files).select("year"))
    rows = series.join(usable, "year", "left_semi").select(
        "site_id", "year", "delivered_at", series_total(F.col("ghi")).alias("total"))
    return rows.groupBy("site_id", "year").agg(F.max_by("total", "delivered_at").alias("total"))


def stream_series_totals(spark: SparkSession, series: DataFrame, grid_sites: DataFrame,
                         irradiance_files: DataFrame, out_dir: str) -> DataFrame:
    """Keep annual site totals current as deliveries arrive; returns the table."""
    agg = latest_totals_stream(series, irradiance_files)
    scale = usable_years(irradiance_files).select("year", "scale_factor")
    sites = grid_sites.select("site_id", "latitude", "longitude")

    def prepare(batch: DataFrame) -> DataFrame:
        b = batch.join(F.broadcast(scale), "year").join(sites, "site_id")
        return b.select("site_id", "latitude", "longitude",
                        (F.col("total").cast("double") / F.col("scale_factor")).alias("ghi"),
                        F.col("year").cast("int").alias("year"))

    table = f"{out_dir}/series_totals"
    run_to_end(_start(agg, table, f"{out_dir}/checkpoint", prepare))
    return current_rows(spark, table, ["site_id", "year"])


def stream_cell_irradiance(spark: SparkSession, series: DataFrame, grid_sites: DataFrame,
                           irradiance_files: DataFrame, out_dir: str, precision: int = 4) -> DataFrame:
    """Maintain the mean annual irradiance per (geohash, year) as deliveries arrive.

    The stream keeps one total per site and year, in which a correction replaces the earlier
    delivery; the cells' means are taken from that table.
    """
    return cell_irradiance_by_year(stream_series_totals(spark, series, grid_sites, irradiance_files, out_dir), precision)


def stream_delivery_counts(spark: SparkSession, series: DataFrame, out_dir: str) -> DataFrame:
    """Deliveries per UTC day of arrival; no row is dropped for lateness.

    The stream keeps one count per (day, site, year); the day's distinct site-years
    and totals are then summed from the current table.
    """
    late = F.col("delivered_at") >= F.make_timestamp(F.col("year") + 2, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    agg = series.groupBy(F.window("delivered_at", "1 day").alias("w"), "site_id", "year").agg(
        F.count("*").alias("n"), F.count(F.when(late, 1)).alias("n_late"))

    def prepare(batch: DataFrame) -> DataFrame:
        return batch.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                            "site_id", "year", "n", "n_late")

    table = f"{out_dir}/delivery_counts"
    run_to_end(_start(agg, table, f"{out_dir}/checkpoint", prepare))
    cur = current_rows(spark, table, ["window_start", "site_id", "year"])
    return cur.groupBy("window_start", "window_end").agg(
        F.sum("n").cast("long").alias("n_rows"), F.count("*").cast("long").alias("n_site_years"),
        F.sum("n_late").cast("long").alias("n_late"))


def changed_days(a, b) -> F.Column:
    """Positions where two series differ: different values, exactly one null, or a
    position present in only one list.  A null list counts as empty."""
    a = F.coalesce(a, F.array().cast("array<smallint>"))
    b = F.coalesce(b, F.array().cast("array<smallint>"))
    n = F.greatest(F.size(a), F.size(b))

    def differs(i):
        in_a, in_b = i < F.size(a), i < F.size(b)
        va, vb = F.get(a, i), F.get(b, i)
        return F.when(in_a != in_b, 1).when(in_a & ~va.eqNullSafe(vb), 1).otherwise(0)

    idx = F.sequence(F.lit(0), n - 1)
    return F.when(n == 0, F.lit(0)).otherwise(
        F.aggregate(idx, F.lit(0), lambda acc, i: acc + differs(i))).cast("int")


def stream_late_corrections(spark: SparkSession, series: DataFrame, out_dir: str) -> DataFrame:
    """Site-years delivered more than once, with the days the newest delivery changed."""
    agg = series.groupBy("site_id", "year").agg(
        F.min("delivered_at").alias("first_delivered"), F.max("delivered_at").alias("last_delivered"),
        F.min_by("ghi", "delivered_at").alias("first_ghi"), F.max_by("ghi", "delivered_at").alias("last_ghi"),
        F.collect_set("delivered_at").alias("times"))
    table = f"{out_dir}/late_corrections"
    run_to_end(_start(agg, table, f"{out_dir}/checkpoint"))
    cur = current_rows(spark, table, ["site_id", "year"])
    cur = cur.where(F.size("times") >= 2)
    return cur.select("site_id", F.col("year").cast("int").alias("year"), "first_delivered", "last_delivered",
                      F.size("times").cast("long").alias("n_deliveries"),
                      changed_days(F.col("first_ghi"), F.col("last_ghi")).alias("changed_days"))


# --- rooftop streams ------------------------------------------------------------

def _zip_totals_stream(planes: DataFrame) -> DataFrame:
    return planes.groupBy("year", "zip", "city", "state").agg(
        F.count("*").alias("n_planes"), F.sum("footprint_m2").alias("tot_footprint_m2"),
        F.sum("flatarea_m2").alias("tot_flatarea_m2"), F.sum("slopearea_m2").alias("tot_slopearea_m2"))


def stream_zip_totals(spark: SparkSession, planes: DataFrame, out_dir: str) -> DataFrame:
    """Roof area per (year, zip, city, state) accumulated as directories arrive."""
    def prepare(batch: DataFrame) -> DataFrame:
        return batch.select(F.col("year").cast("int").alias("year"), "zip", "city", "state",
                            F.col("n_planes").cast("long").alias("n_planes"),
                            "tot_footprint_m2", "tot_flatarea_m2", "tot_slopearea_m2")

    table = f"{out_dir}/zip_totals"
    run_to_end(_start(_zip_totals_stream(planes), table, f"{out_dir}/checkpoint", prepare))
    return current_rows(spark, table, ["year", "zip", "city", "state"])


def stream_zip_potential(spark: SparkSession, planes: DataFrame, zip_gazetteer: DataFrame,
                         radiation: DataFrame, out_dir: str, precision: int = 4) -> DataFrame:
    """The ZIP market maintained as roof-plane directories arrive.

    Each micro-batch's changed groups are located and matched against the static
    gazetteer and cell means, and upserted; a group's row always reflects every
    plane seen so far.
    """
    means = stored(potential.cell_means(radiation, precision), "cell-means")

    def prepare(batch: DataFrame) -> DataFrame:
        return potential.market_of_means(batch.drop("n_planes"), zip_gazetteer, means, precision)

    table = f"{out_dir}/zip_potential"
    run_to_end(_start(_zip_totals_stream(planes), table, f"{out_dir}/checkpoint", prepare))
    return current_rows(spark, table, ["year", "zip", "city", "state"]).select(*potential.MARKET_COLUMNS)
