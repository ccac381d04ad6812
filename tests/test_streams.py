"""Streams equal their batch queries once the whole table has arrived, whatever the
batching and order, and a restart from the checkpoint neither loses nor repeats rows."""

from __future__ import annotations

import os
import random
import tempfile

from heliomap.plans import queries as q
from heliomap.streaming import streams

from .compare import assert_same_rows, rows_of_spark


def _same(a, b, label):
    assert_same_rows(rows_of_spark(a), rows_of_spark(b.select(*a.columns)), rel=1e-9, abs_=1e-6, label=label)


def test_stream_series_totals(spark, odd):
    _same(q.run_stream_series_totals(spark, odd), q.annual_radiation(spark, odd), "series_totals")


def test_stream_cell_irradiance(spark, odd):
    _same(q.run_stream_cell_irradiance(spark, odd), q.run_cell_irradiance_by_year(spark, odd), "cell")


def test_stream_zip_totals(spark, sf001):
    _same(q.run_stream_zip_totals(spark, sf001), q.run_rooftop_totals_by_zip(spark, sf001), "zip_totals")


def test_stream_zip_potential(spark, odd):
    _same(q.run_stream_zip_potential(spark, odd), q.run_zip_potential(spark, odd), "zip_potential")


def _split_series(spark, base, parts, seed):
    """Write the series as ``parts`` files with rows dealt out in random order."""
    rows = spark.read.parquet(os.path.join(base, "ghi_series.parquet")).collect()
    random.Random(seed).shuffle(rows)
    folder = tempfile.mkdtemp(prefix="series-parts-")
    schema = spark.read.parquet(os.path.join(base, "ghi_series.parquet")).schema
    for i in range(parts):
        spark.createDataFrame(rows[i::parts], schema).coalesce(1).write.parquet(f"{folder}/part{i}")
    return folder, schema


def _copy_part(spark, src, dst, i):
    spark.read.parquet(f"{src}/part{i}").coalesce(1).write.mode("overwrite").parquet(f"{dst}/p{i}")


def test_series_totals_any_batching_and_restart(spark, odd):
    src, schema = _split_series(spark, odd, 4, seed=3)
    live = tempfile.mkdtemp(prefix="series-live-")
    out = tempfile.mkdtemp(prefix="series-out-")
    sites = spark.read.parquet(os.path.join(odd, "grid_sites.parquet"))
    files = spark.read.parquet(os.path.join(odd, "irradiance_files.parquet"))
    # First two deliveries, then stop; then two more with the same checkpoint.
    for i in (0, 1):
        _copy_part(spark, src, live, i)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").option("recursiveFileLookup", "true").parquet(live)
    streams.stream_series_totals(spark, stream, sites, files, out)
    for i in (2, 3):
        _copy_part(spark, src, live, i)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").option("recursiveFileLookup", "true").parquet(live)
    result = streams.stream_series_totals(spark, stream, sites, files, out)
    _same(result, q.annual_radiation(spark, odd), "restart")


def test_stream_delivery_counts(spark, odd):
    from pyspark.sql import functions as F
    got = q.run_stream_delivery_counts(spark, odd)
    s = spark.read.parquet(os.path.join(odd, "ghi_series.parquet"))
    day = F.date_trunc("day", "delivered_at")
    late = F.col("delivered_at") >= F.make_timestamp(F.col("year") + 2, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    exp = s.groupBy(day.alias("window_start")).agg(
        F.count("*").alias("n_rows"), F.count_distinct("site_id", "year").alias("n_site_years"),
        F.count(F.when(late, 1)).alias("n_late")).withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 1 DAY"))
    _same(got, exp, "delivery_counts")


def test_stream_late_corrections(spark, odd):
    got = {(r.site_id, r.year): r for r in q.run_stream_late_corrections(spark, odd).collect()}
    by_key = {}
    for r in spark.read.parquet(os.path.join(odd, "ghi_series.parquet")).collect():
        by_key.setdefault((r.site_id, r.year), {})[r.delivered_at] = r.ghi
    expected = {}
    for k, d in by_key.items():
        if len(d) < 2:
            continue
        first, last = min(d), max(d)
        a, b = d[first] or [], d[last] or []
        n = max(len(a), len(b))
        changed = sum(1 for i in range(n) if (i < len(a)) != (i < len(b)) or (i < len(a) and a[i] != b[i]))
        expected[k] = (first, last, len(d), changed)
    assert set(got) == set(expected)
    for k, (first, last, n, changed) in expected.items():
        r = got[k]
        assert (r.first_delivered, r.last_delivered, r.n_deliveries, r.changed_days) == (first, last, n, changed), k
