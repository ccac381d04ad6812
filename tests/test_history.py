"""The market's history equals a full run on the deliveries up to each day."""

from __future__ import annotations

from pyspark.sql import functions as F

from heliomap.operators import history, potential, radiation
from heliomap.sources.tables import read_table

from .compare import assert_same_rows, rows_of_spark


def test_every_day_equals_a_run_on_the_deliveries_so_far(spark, odd):
    series, sites, files, planes, gazetteer = (read_table(spark, odd, n) for n in (
        "ghi_series", "grid_sites", "irradiance_files", "roof_planes", "zip_gazetteer"))
    market = lambda rows: potential.zip_potential(planes, gazetteer, radiation.ingest_radiation(rows, sites, files))
    columns = ["year", "zip", "city", "state", "avg_ghi", "solar_power"]
    known = history.market_as_of(market(series), history.cell_history(series, sites, files)).cache()
    days = [r[0] for r in known.select("valid_from").distinct().orderBy("valid_from").collect()]
    assert len(days) >= 20
    for day in {days[0], days[len(days) // 3], days[len(days) // 2], days[-1]}:
        valid = known.where((F.col("valid_from") <= day) & (F.col("valid_until").isNull() | (F.col("valid_until") > day)))
        fresh = market(series.where(F.to_date("delivered_at") <= day)).where("avg_ghi is not null")
        assert_same_rows(rows_of_spark(valid.where("avg_ghi is not null").select(columns)), rows_of_spark(fresh.select(columns)), label=str(day))
