"""Sites whose next yearly irradiance series has not arrived in time, reported as deliveries stream in.

Each site has a state with its earliest delivery of every year and what was reported.  A
timer wakes the site when its next series is due, so no further row of that site is needed.
Rows may arrive in any order: one that was delivered before its due time but is read after it takes
the report back.

Timers follow the watermark, and Spark drops rows that are older than it.  The rows for the
state therefore carry a time that never comes, and a second branch of the same stream, which
only moves the clock, carries the delivery times; the watermark is the lower of the two.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from .streams import batch_writer, current_rows, run_to_end

DUE_MONTH = 4  # of the year after the series' own
_NEVER = "timestamp '2250-01-01 00:00:00'"
_REPORTS = "site_id long, year int, due long, delivered long, overdue boolean"


def due_micros(year: int) -> int:
    """When the series of a year is due, in microseconds since 1970 UTC."""
    return int(dt.datetime(year + 1, DUE_MONTH, 1, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def _reports(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Reports that new deliveries of a site, or the clock, add, change or take back."""
    earliest, told = ({int(y): t for y, t in part.items()} for part in json.loads(state.get[0])) if state.exists else ({}, {})
    if not state.hasTimedOut:
        for frame in frames:
            for year, delivered in zip(frame["year"].tolist(), frame["delivered"].tolist()):
                earliest[year] = min(delivered, earliest.get(year, delivered))
    now = state.getCurrentWatermarkMs() * 1000
    rows, waiting = [], []
    for year in sorted(y + 1 for y in earliest):
        due, delivered = due_micros(year), earliest.get(year)
        if due > now:
            waiting.append(due)
            continue
        overdue = delivered is None or delivered >= due
        if overdue != (year in told) or overdue and told[year] != delivered:
            rows.append((key[0], year, due, delivered, overdue))
            told.pop(year, None)
            if overdue:
                told[year] = delivered
    state.update((json.dumps([earliest, told]),))
    if waiting:
        state.setTimeoutTimestamp(min(waiting) // 1000 - 1)
    yield pd.DataFrame(rows, columns=["site_id", "year", "due", "delivered", "overdue"]).astype({"delivered": "Int64"})


def overdue_deliveries(spark: SparkSession, series: DataFrame, out_dir: str) -> DataFrame:
    """Run a stream of deliveries to its end and return the series that are overdue.

    A site's series of a year is expected if the site has delivered one of the year before.
    Columns: site_id, year, due_at and delivered_at, the earliest delivery, null if none came.
    Running again with the same ``out_dir`` goes on from the checkpoint there.
    """
    rows = series.select("site_id", F.col("year").cast("int").alias("year"), F.unix_micros("delivered_at").alias("delivered"), "delivered_at")
    data = rows.withColumn("delivered_at", F.expr(_NEVER)).withWatermark("delivered_at", "0 seconds")
    # Passes the watermark, which notes the latest time, and is then left out.
    clock = rows.withWatermark("delivered_at", "0 seconds").where(F.col("delivered_at") >= F.expr(_NEVER))
    reports = data.union(clock).groupBy("site_id").applyInPandasWithState(
        _reports, _REPORTS, "deliveries string", "update", GroupStateTimeout.EventTimeTimeout)
    table = f"{out_dir}/overdue"
    run_to_end(reports.writeStream.outputMode("update").option("checkpointLocation", f"{out_dir}/checkpoint")
               .foreachBatch(batch_writer(table)).trigger(availableNow=True).start())
    return current_rows(spark, table, ["site_id", "year"]).where("overdue").select(
        "site_id", "year", F.timestamp_micros("due").alias("due_at"), F.timestamp_micros("delivered").alias("delivered_at"))


# SQL (DuckDB) stating the result once all deliveries have arrived; the test suite compares it.
OVERDUE_DELIVERIES_SQL = f"""
WITH d AS (SELECT site_id, year, min(delivered_at) AS delivered_at FROM ghi_series GROUP BY ALL),
e AS (SELECT site_id, year + 1 AS year, make_timestamptz(year + 2, {DUE_MONTH}, 1, 0, 0, 0, 'UTC') AS due_at FROM d)
SELECT site_id, year::INTEGER AS year, due_at, delivered_at FROM e LEFT JOIN d USING (site_id, year)
WHERE due_at <= (SELECT max(delivered_at) FROM ghi_series) AND (delivered_at IS NULL OR delivered_at >= due_at)"""
