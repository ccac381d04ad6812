"""Patterns of daily irradiance: dates on which a site's level shifts, and the modes shared by all sites."""

from __future__ import annotations

import datetime as dt
from calendar import isleap as _is_leap
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .radiation import latest_series_deliveries, usable_years

_TIE = 1e-10
BLOCK = 16  # positions whose costs are computed together
DAYS = 365  # of a year without 29 February


def current_series(ghi_series: DataFrame, grid_sites: DataFrame, irradiance_files: DataFrame) -> DataFrame:
    """The newest series of every known site and usable year: site_id, year, ghi and scale_factor."""
    usable = usable_years(irradiance_files).select("year", "scale_factor")
    return latest_series_deliveries(ghi_series.join(F.broadcast(usable.select("year")), "year", "left_semi")) \
        .join(F.broadcast(usable), "year").join(grid_sites.select("site_id").distinct(), "site_id", "left_semi") \
        .select("site_id", "year", "ghi", "scale_factor")


def segment_starts(values: np.ndarray, penalty: float) -> list[int]:
    """Where the segments begin that minimize squared deviations from their means plus a penalty each.

    The best cost up to every position builds on those before it.  Against a cut at a later position, a start
    can only win with a segment mean in some range, whatever follows.  Every start keeps the
    range that later positions leave it, and is dropped when that is empty, which keeps the search exact
    and short.  Equal costs go to fewer segments.
    """
    x = values - values.mean()
    n = len(x)
    sums = np.concatenate([[0], np.cumsum(x)])
    last = [0] * (n + 1)
    # Of every live start: its position, the sum before it, the best cost up to it less the squares
    # before it, the number of segments before it, and its range of means.
    live = np.array([[0.0], [0.0], [0.0], [0.0], [-np.inf], [np.inf]])
    for first in range(1, n + 1, BLOCK):
        ends = np.arange(first, min(first + BLOCK, n + 1))
        starts, before, costs, pieces, lowest, highest = live
        shifts, lengths = sums[ends, None] - before, ends[:, None] - starts
        inner = costs - shifts * shifts / lengths
        least = inner.min(axis=1)
        chosen = np.where(inner <= least[:, None] + _TIE, pieces, np.inf).argmin(axis=1)
        new: list[tuple[int, float, float, float]] = []
        for end, total, cost, start, count in zip(ends.tolist(), sums[ends].tolist(), least.tolist(), starts[chosen].tolist(), pieces[chosen].tolist()):
            for at, earlier, own, parts in new:  # starts within the block
                other = own - (total - earlier) ** 2 / (end - at)
                if other < cost - _TIE or other <= cost + _TIE and parts < count:
                    cost, start, count = other, at, parts
            last[end] = int(start)
            new.append((end, total, cost + penalty, count + 1))
        ahead = new[-1][2] + _TIE - inner[-1]
        middle, half = shifts[-1] / lengths[-1], np.sqrt(np.maximum(ahead, 0) / lengths[-1])
        np.maximum(lowest, middle - half, out=lowest)
        np.minimum(highest, middle + half, out=highest)
        added = np.array([(*start, -np.inf, np.inf) for start in new]).T
        live = np.concatenate([live[:, (ahead >= 0) & (lowest <= highest)], added], axis=1)
    found, at = [], n
    while at:
        at = last[at]
        found.append(at)
    return found[::-1]


def _segments(key: tuple, series: pd.DataFrame) -> pd.DataFrame:
    """The segments of one site's readings over all its years."""
    days, calendar, readings = [], [], []
    for year, ghi, scale in series.sort_values("year").itertuples(index=False, name=None):
        dates = np.arange(f"{year:04d}-01-01", f"{year + 1:04d}-01-01", dtype="datetime64[D]")[:len(ghi)]
        own = np.asarray(ghi, float)[:len(dates)] / scale
        known = ~np.isnan(own)
        number = np.arange(len(dates))
        days.append(dates[known])
        # 29 February is day 59 of a leap year, and no day of the others.
        calendar.append((number + ((number >= 59) & (not _is_leap(year))))[known])
        readings.append(own[known])
    columns = ["site_id", "segment", "first_date", "last_date", "n_days", "level"]
    if not sum(map(len, days)):
        return pd.DataFrame(columns=columns)
    days, values = np.concatenate(days), pd.Series(np.concatenate(readings))
    usual = values.groupby(np.concatenate(calendar)).transform("mean")
    ratios = (values / usual.where(usual != 0)).fillna(1.0).to_numpy()
    n = len(ratios)
    penalty = 3 * np.log(n) * (np.diff(ratios) ** 2).mean() / 2 if n > 1 else 0.0
    starts = segment_starts(ratios, penalty)
    rows = [(key[0], i, days[a].item(), days[b - 1].item(), b - a, ratios[a:b].mean()) for i, (a, b) in enumerate(zip(starts, [*starts[1:], n]), 1)]
    return pd.DataFrame(rows, columns=columns)


def irradiance_change_points(ghi_series: DataFrame, grid_sites: DataFrame, irradiance_files: DataFrame) -> DataFrame:
    """Every site's readings cut where their level shifts: site_id, segment, first_date, last_date, n_days, level.

    A reading counts relative to the site's mean on that day of the year, so seasons are no
    shifts.  A task holds one site at a time, whose length is that of its record.
    """
    series = current_series(ghi_series, grid_sites, irradiance_files).where(F.col("ghi").isNotNull())
    rows = series.select("site_id", "year", F.col("ghi").cast("array<double>").alias("ghi"), F.col("scale_factor").cast("double").alias("scale_factor"))
    return rows.groupBy("site_id").applyInPandas(
        lambda key, frame: _segments(key, frame[["year", "ghi", "scale_factor"]]),
        "site_id long, segment int, first_date date, last_date date, n_days int, level double")


def day_products(series: DataFrame) -> np.ndarray:
    """Sums over all rows of the products of every two days, behind a leading constant 1 for counts and sums.

    Every task adds up its own rows; only these matrices are shuffled, row by row.
    """
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((DAYS + 1, DAYS + 1))
        for batch in batches:
            days = np.column_stack([np.ones(len(batch)), np.stack(batch["days"])]) if len(batch) else np.zeros((0, DAYS + 1))
            total += days.T @ days
        yield pd.DataFrame({"day": range(DAYS + 1), "products": list(total)})

    def added(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"day": [key[0]], "products": [np.sum(np.stack(parts["products"]), axis=0)]})

    schema = "day int, products array<double>"
    rows = series.mapInPandas(partial, schema).groupBy("day").applyInPandas(added, schema).collect()
    return np.array([r.products for r in sorted(rows, key=lambda r: r.day)] or np.zeros((DAYS + 1, DAYS + 1)))


def irradiance_modes(ghi_series: DataFrame, grid_sites: DataFrame, irradiance_files: DataFrame, k: int = 4) -> DataFrame:
    """The k daily patterns along which the sites' years vary most: mode, month, day, loading, explained.

    Only complete years count, 29 February left out.  The products of days are summed where the series lie; one
    matrix of days by days reaches the driver, whatever the number of sites.
    """
    leap = F.dayofyear(F.make_date("year", F.lit(12), F.lit(31))) == 366
    days = F.when(leap, F.concat(F.slice("ghi", 1, 59), F.slice("ghi", 61, DAYS - 59))).otherwise(F.slice("ghi", 1, DAYS))
    series = current_series(ghi_series, grid_sites, irradiance_files).select(days.alias("days"), "scale_factor") \
        .where((F.size("days") == DAYS) & ~F.exists("days", lambda v: v.isNull()))
    sums = day_products(series.select(F.transform("days", lambda v: v / F.col("scale_factor")).alias("days")))
    count, totals = sums[0, 0], sums[0, 1:]
    shares, patterns = np.linalg.eigh(sums[1:, 1:] - np.outer(totals, totals) / max(count, 1.0))
    shares, patterns = shares[::-1][:k] / max(shares.sum(), 1e-300), patterns[:, ::-1]
    calendar = [dt.date(2001, 1, 1) + dt.timedelta(i) for i in range(DAYS)]
    found = [(mode + 1, day.month, day.day, float(patterns[i, mode]), share)
             for mode, share in enumerate(shares.tolist()) if share > _TIE and count > 1 for i, day in enumerate(calendar)]
    return ghi_series.sparkSession.createDataFrame(found, "mode int, month int, day int, loading double, explained double")
