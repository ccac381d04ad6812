"""Overdue deliveries: timers, late rows and a stopped stream."""

from __future__ import annotations

import datetime as dt

from heliomap.streaming import overdue
from heliomap.streaming.streams import read_stream

SCHEMA = "site_id long, year int, delivered_at timestamp"


def test_reports_follow_the_clock_and_survive_a_restart(spark, tmp_path):
    table, out = str(tmp_path / "series"), str(tmp_path / "out")

    def deliver(*rows):
        spark.createDataFrame([(s, y, dt.datetime(*d)) for s, y, d in rows], SCHEMA).coalesce(1).write.mode("append").parquet(table)

    def run():
        found = overdue.overdue_deliveries(spark, read_stream(spark, table, SCHEMA, 1), out)
        return {(r.site_id, r.year): r.delivered_at and r.delivered_at.year for r in found.collect()}

    deliver((1, 2005, (2006, 2, 1)), (2, 2005, (2006, 2, 1)))
    assert run() == {}
    deliver((1, 2006, (2007, 2, 1)))
    assert run() == {}
    # Another site's delivery moves the clock past the second site's due time.
    deliver((3, 2006, (2007, 5, 1)))
    assert run() == {(2, 2006): None}
    reported = lambda: spark.read.parquet(f"{out}/overdue").count()
    assert run() == {(2, 2006): None} and reported() == 1
    deliver((2, 2006, (2007, 6, 1)))
    assert run() == {(2, 2006): 2007} and reported() == 2
    # A row read late, though delivered in time, takes the report back.
    deliver((2, 2006, (2007, 3, 1)))
    assert run() == {} and reported() == 3
