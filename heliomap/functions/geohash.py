"""Geohash cells as native Spark column expressions.

A geohash of precision ``p`` splits longitude into ``2**ceil(5p/2)`` columns and
latitude into ``2**floor(5p/2)`` rows.  The integer column ``x`` and row ``y`` of a
point are interleaved from the top bit, longitude first, and every five bits pick
one character of the base-32 alphabet.  Everything here is built from ``floor``,
shifts and ``substring`` so it stays inside whole-stage code generation; no
Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The standard geohash base-32 alphabet, in digit order.
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

MIN_PRECISION = 1
MAX_PRECISION = 12


def _check_precision(precision: int) -> int:
    p = int(precision)
    if not MIN_PRECISION <= p <= MAX_PRECISION:
        raise ValueError(f"geohash precision must be in 1..12, got {precision!r}")
    return p


def lon_bits(precision: int) -> int:
    """Number of longitude bits in a geohash of this precision."""
    return (5 * _check_precision(precision) + 1) // 2


def lat_bits(precision: int) -> int:
    """Number of latitude bits in a geohash of this precision."""
    return (5 * _check_precision(precision)) // 2


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_point(lat, lon) -> Column:
    """True when both coordinates are present, not NaN and inside the globe."""
    lat, lon = _as_col(lat), _as_col(lon)
    return (
        lat.isNotNull()
        & lon.isNotNull()
        & ~F.isnan(lat)
        & ~F.isnan(lon)
        & lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0)
    )


def cell_x(lon, precision: int) -> Column:
    """Integer grid column of a longitude; null for an unusable value."""
    lon = _as_col(lon)
    n = lon_bits(precision)
    size = 1 << n
    x = F.least(F.floor((lon + F.lit(180.0)) / F.lit(360.0) * F.lit(float(size))), F.lit(size - 1))
    ok = lon.isNotNull() & ~F.isnan(lon) & lon.between(-180.0, 180.0)
    return F.when(ok, x.cast("long"))


def cell_y(lat, precision: int) -> Column:
    """Integer grid row of a latitude; null for an unusable value."""
    lat = _as_col(lat)
    n = lat_bits(precision)
    size = 1 << n
    y = F.least(F.floor((lat + F.lit(90.0)) / F.lit(180.0) * F.lit(float(size))), F.lit(size - 1))
    ok = lat.isNotNull() & ~F.isnan(lat) & lat.between(-90.0, 90.0)
    return F.when(ok, y.cast("long"))


def geohash_from_cell(x, y, precision: int) -> Column:
    """Geohash text of grid column ``x`` and row ``y``; null if either is null."""
    p = _check_precision(precision)
    x, y = _as_col(x), _as_col(y)
    nx, ny = lon_bits(p), lat_bits(p)
    chars = []
    for k in range(p):
        idx = None
        for t in range(5):
            i = 5 * k + t
            if i % 2 == 0:
                bit = F.shiftright(x, nx - 1 - i // 2).bitwiseAND(F.lit(1))
            else:
                bit = F.shiftright(y, ny - 1 - i // 2).bitwiseAND(F.lit(1))
            term = F.shiftleft(bit, 4 - t)
            idx = term if idx is None else idx + term
        chars.append(F.substring(F.lit(ALPHABET), (idx + F.lit(1)).cast("int"), F.lit(1)))
    return F.when(x.isNotNull() & y.isNotNull(), F.concat(*chars))


def geohash(lat, lon, precision: int = 4) -> Column:
    """Geohash cell of a point; null for null, NaN or out-of-range coordinates.

    A point on a cell edge goes to the north or east cell, and (90, 180) is all 'z'.
    """
    lat, lon = _as_col(lat), _as_col(lon)
    ok = valid_point(lat, lon)
    return F.when(ok, geohash_from_cell(cell_x(lon, precision), cell_y(lat, precision), precision))


def decode_cell(gh, precision: int) -> tuple[Column, Column]:
    """Grid column and row of a geohash text of exactly this precision."""
    p = _check_precision(precision)
    gh = _as_col(gh)
    nx, ny = lon_bits(p), lat_bits(p)
    x = F.lit(0).cast("long")
    y = F.lit(0).cast("long")
    for k in range(p):
        idx = (F.instr(F.lit(ALPHABET), F.substring(gh, k + 1, 1)) - F.lit(1)).cast("long")
        for t in range(5):
            i = 5 * k + t
            bit = F.shiftright(idx, 4 - t).bitwiseAND(F.lit(1))
            if i % 2 == 0:
                x = x + F.shiftleft(bit, nx - 1 - i // 2)
            else:
                y = y + F.shiftleft(bit, ny - 1 - i // 2)
    ok = gh.isNotNull() & (F.length(gh) == p) & gh.rlike(f"^[{ALPHABET}]+$")
    return F.when(ok, x), F.when(ok, y)


def grid_size(precision: int) -> tuple[int, int]:
    """Number of grid columns and rows at this precision."""
    return 1 << lon_bits(precision), 1 << lat_bits(precision)
