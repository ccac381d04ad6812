"""Roof area with overlapping outlines counted once.

A survey's covered area is the sum of its distinct outlines' areas less what is counted more
than once.  That excess is measured cell by cell on a grid, so no task ever holds a
connected group of roofs, however far it reaches, and outlines whose boxes meet no other's
are left out of it.  Outlines that are too large for the fine grid have a coarser one of their own.  Each
cell counts what its own outlines add to the larger ones above it, so every point is
counted on one grid only.

Within a cell the plane is cut at every corner and crossing into vertical slabs, in which
edges do not cross.  Counting ring crossings upwards tells which strips lie in an outline,
and each strip's area on the sphere is exact for edges that are straight in degrees.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ..functions.frames import stored, with_settled
from ..functions.geodesy import EARTH_RADIUS_M
from ..functions.outlines import distinct_outlines, vertices
from .adjacency import LEVEL_STEP, meeting_boxes, outline_id
from .rooftops import dedupe_roof_planes

CELL_DEGREES = 0.001
Polygon = list[np.ndarray]  # a shell and its holes, each as x, y, x, y, ...


def _edges(polygons: list[Polygon], origin: tuple[float, float]) -> list[np.ndarray]:
    """Edges from left to right as x0, y0, x1, slope, polygon and ring; vertical ones bound no strip."""
    rings = [(number, ring, np.asarray(flat, float).reshape(-1, 2) - origin) for number, p in enumerate(polygons) for ring, flat in enumerate(p)]
    a, b = (np.concatenate([xy[part] for _, _, xy in rings]) for part in (slice(None, -1), slice(1, None)))
    owner = [np.repeat([r[i] for r in rings], [max(0, len(r[2]) - 1) for r in rings]) for i in (0, 1)]
    turned = (a[:, 0] > b[:, 0])[:, None]
    (x0, y0), (x1, y1) = np.where(turned, b, a).T, np.where(turned, a, b).T
    wide = x0 < x1
    return [c[wide] for c in (x0, y0, x1)] + [(y1 - y0)[wide] / (x1 - x0)[wide]] + [o[wide] for o in owner]


def _cuts(x0: np.ndarray, y0: np.ndarray, x1: np.ndarray, slope: np.ndarray, window: tuple[float, float, float, float]) -> np.ndarray:
    """Where slabs begin and end: corners, crossings and the window's borders."""
    left, low, right, high = window
    level, order = y0 - slope * x0, np.argsort(x0)
    n = np.searchsorted(x0[order], x1[order]) - np.arange(len(order)) - 1  # edges that begin farther right, above or below this one
    i = np.repeat(np.arange(len(order)), n)
    i, j = order[i], order[np.arange(len(i)) - np.repeat(np.cumsum(n) - n, n) + i + 1]
    with np.errstate(divide="ignore", invalid="ignore"):
        crossings = (level[j] - level[i]) / (slope[i] - slope[j])
        borders = [(y - level) / slope for y in (low, high)]
        inside = (crossings > np.maximum(x0[i], x0[j])) & (crossings < np.minimum(x1[i], x1[j]))
        found = [x0, x1, crossings[inside], *(b[(b > x0) & (b < x1)] for b in borders), [left, right]]
    cuts = np.unique(np.concatenate(found))
    return cuts[(cuts >= left) & (cuts <= right) & np.isfinite(cuts)]


def covered_area(polygons: list[Polygon], window: tuple[float, float, float, float] | None = None) -> float:
    """Area in m² of the points in at least one polygon, within ``window`` (x0, y0, x1, y1) if given.

    A point is inside a ring if a ray from it crosses the ring an odd number of times.  Every
    ring crosses a slab an even number of times, so counts that rise and fall with the
    crossings are back at zero where the next slab or polygon begins.
    """
    if not len(polygons):
        return 0.0
    origin = float(polygons[0][0][0]), float(polygons[0][0][1])
    x0, y0, x1, slope, number, ring = _edges(polygons, origin)
    if not len(x0):
        return 0.0
    left, low, right, high = (-math.inf, -math.inf, math.inf, math.inf) if window is None else \
        tuple(w - o for w, o in zip(window, origin * 2))
    cuts = _cuts(x0, y0, x1, slope, (left, low, right, high))
    first = np.searchsorted(cuts, np.maximum(x0, left))
    n = np.maximum(0, np.searchsorted(cuts, np.minimum(x1, right)) - first)
    edge = np.repeat(np.arange(len(n)), n)  # one entry for each slab that an edge crosses
    slab = np.arange(len(edge)) + np.repeat(first - np.cumsum(n) + n, n)
    height = lambda x: y0[edge] + slope[edge] * (x - x0[edge])
    a, b = cuts[slab], cuts[slab + 1]
    middle, number, ring = height((a + b) / 2), number[edge], ring[edge]
    turns = 1 - 2 * (np.arange(len(edge)) % 2)  # into a ring and out of it
    order = np.lexsort((middle, number, slab) if len(polygons) > 1 else (middle, slab))  # upwards in each polygon
    enters = turns
    if ring.any():
        step = np.empty(len(edge), int)
        step[np.lexsort((middle, ring, number, slab))] = turns
        inside = np.cumsum((step * np.where(ring == 0, 1, 2))[order]) == 1  # in the shell and in no hole
        enters = np.diff(inside.astype(int), prepend=0)
    if len(polygons) > 1:
        together = np.lexsort((middle[order], slab[order]))
        order = order[together]
        enters = np.diff((np.cumsum(enters[together]) > 0).astype(int), prepend=0)
    # Clamped edges stay straight, as slabs also end where an edge meets the window.
    ya, yb = (np.clip(height(x), low, high)[order] for x in (a, b))
    sine = np.sin(np.radians(origin[1] + (ya + yb) / 2)) * np.sinc(np.radians(yb - ya) / 2 / math.pi)  # mean along the edge
    return float(-(enters * sine * np.radians(b - a)[order]).sum()) * EARTH_RADIUS_M ** 2


def excess_area(own: list[list[Polygon]], above: list[list[Polygon]], window: tuple[float, float, float, float]) -> float:
    """Area in the window that the ``own`` outlines count more than once or share with those ``above``."""
    boxes = np.array([(min(r[::2].min() for p in s for r in p), min(r[1::2].min() for p in s for r in p),
                       max(r[::2].max() for p in s for r in p), max(r[1::2].max() for p in s for r in p)) for s in own + above])
    meet = (boxes[:, None, :2] <= boxes[None, :, 2:]).all(2)
    meet &= meet.T
    np.fill_diagonal(meet, False)
    touched = meet.any(1)
    above = [s for s, t in zip(above, touched[len(own):]) if t]
    own = [s for s, t in zip(own, touched) if t]
    if not own:
        return 0.0
    flat = lambda shapes: [p for s in shapes for p in s]
    together = covered_area(flat(own + above), window) - covered_area(flat(above), window)
    return max(0.0, sum(covered_area(s, window) for s in own) - together)


def areas(outlines: pa.Array) -> np.ndarray:
    """``covered_area`` of each outline.

    Most are one ring that runs once around the mean of its corners, always turning the same
    way.  Such a ring never meets itself, so the strips below its edges add up to its area.
    """
    xy, n_corners, n_rings = vertices(outlines)
    if not len(xy):
        return np.array([covered_area([]) for _ in n_rings])
    starts = np.append(0, np.cumsum(n_corners)[:-1])
    total = lambda values: np.add.reduceat(values, starts)
    x, y = xy.T
    dx, dy = (c - np.repeat(total(c) / n_corners, n_corners) for c in (x, y))
    after = np.append(np.arange(1, len(x)), 0)
    after[starts + n_corners - 1] = starts + n_corners - 1  # the last corner begins no edge
    cross = dx * dy[after] - dy * dx[after]
    turned = total(np.arctan2(cross, dx * dx[after] + dy * dy[after]))
    cross[starts + n_corners - 1] = cross[starts]
    around = ((np.minimum.reduceat(cross, starts) > 0) | (np.maximum.reduceat(cross, starts) < 0)) & (np.abs(turned) < 3 * math.pi)
    middle, half = np.radians(y + y[after]) / 2, np.radians(y[after] - y) / 2
    sine = np.sin(middle) * np.sinc(half / math.pi)  # mean along the edge
    strips = np.abs(total(np.radians(x[after] - x) * sine)) * EARTH_RADIUS_M ** 2
    first = np.append(0, np.cumsum(n_rings)[:-1])
    easy = (n_rings == 1) & around[first]
    found = strips[first]
    for i in np.flatnonzero(~easy):
        found[i] = covered_area([[np.array(ring) for ring in part] for part in outlines[int(i)].as_py()])
    return found


@F.arrow_udf(DoubleType())
def _area(outlines: pa.Array) -> pa.Array:
    return pa.array(areas(outlines))


@F.pandas_udf(DoubleType())
def _excess(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
    for own, above, *window in batches:
        yield pd.Series([excess_area(list(a), list(b), w) for a, b, *w in zip(own, above, *window)], dtype=float)


def outline_areas(roof_planes: DataFrame) -> DataFrame:
    """Every distinct (multi)polygon with an area: shape_id, polygons, area_m2 and its box x0, y0, x1, y1."""
    df = distinct_outlines(roof_planes, "the_geom_4326").where("closed")
    df = with_settled(df.withColumn("__area", _area("parts")), "area_m2", F.col("__area")).where(F.col("area_m2") > 0)
    return df.select(outline_id(F.col("the_geom_4326")).alias("shape_id"), F.col("parts").alias("polygons"), "area_m2", "x0", "y0", "x1", "y1")


def overlap_free_roof_area(roof_planes: DataFrame, cell_degrees: float = CELL_DEGREES) -> DataFrame:
    """Per survey (source_dir): n_shapes, summed_area_m2 and covered_area_m2, overlaps counted once.

    ``n_shapes`` counts distinct rows whose outline has an area.  Rows without a well-formed
    polygon are left out, and so are surveys without any.
    """
    shapes = stored(outline_areas(roof_planes), "outline-areas")
    rows = dedupe_roof_planes(roof_planes).groupBy("source_dir", outline_id(F.col("the_geom_4326")).alias("shape_id")).agg(F.count("*").alias("n"))
    held = stored(rows.join(shapes.select("shape_id", "area_m2"), "shape_id"), "survey-outlines")
    steps = F.log(F.greatest(F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0")) / cell_degrees) / math.log(LEVEL_STEP)
    boxes = held.select("source_dir", "shape_id").join(shapes.select("shape_id", "x0", "y0", "x1", "y1"), "shape_id")
    pairs = meeting_boxes(boxes, cell_degrees, ["source_dir"])
    crowded = stored(pairs.select("source_dir", F.explode(F.array("src", "dst")).alias("shape_id")).distinct(), "crowded-outlines")
    sized = shapes.join(crowded.select("shape_id").distinct(), "shape_id", "left_semi").withColumn("level", F.greatest(F.lit(0), F.ceil(steps).cast("int")))
    sized = stored(sized, "outlines-in-crowds")
    levels = sorted(r[0] for r in sized.select("level").distinct().collect())  # one for each size of grid in use
    side = F.lit(cell_degrees) * F.pow(F.lit(LEVEL_STEP), F.col("level"))
    cell = lambda c: F.floor(F.col(c) / side).cast("long")
    placed = sized.withColumn("cx", F.explode(F.sequence(cell("x0"), cell("x1")))).withColumn("cy", F.explode(F.sequence(cell("y0"), cell("y1"))))
    key = ["source_dir", "level", "cx", "cy"]
    entered = crowded.join(placed, "shape_id")
    cells = entered.groupBy(*key).agg(F.collect_list("polygons").alias("own"))
    if len(levels) > 1:
        up = F.explode(F.filter(F.array(*map(F.lit, levels)), lambda level: level > F.col("level")))
        over = lambda c: F.floor(F.col(c) / F.pow(F.lit(LEVEL_STEP), F.col("up") - F.col("level"))).cast("long")
        above = cells.select(*key, up.alias("up")).select(*key, "up", over("cx").alias("ux"), over("cy").alias("uy")) \
            .join(entered.select("source_dir", F.col("level").alias("up"), F.col("cx").alias("ux"), F.col("cy").alias("uy"), "polygons"),
                  ["source_dir", "up", "ux", "uy"]).groupBy(*key).agg(F.collect_list("polygons").alias("above"))
        cells = cells.join(above, key, "left")
    else:
        cells = cells.withColumn("above", F.lit(None).cast(cells.schema["own"].dataType))
    cells = cells.withColumn("above", F.coalesce("above", F.array().cast(cells.schema["own"].dataType))).where(F.size("own") + F.size("above") > 1)
    borders = [F.col("cx") * side, F.col("cy") * side, (F.col("cx") + 1) * side, (F.col("cy") + 1) * side]
    excess = cells.select("source_dir", _excess("own", "above", *borders).alias("excess")).groupBy("source_dir").agg(F.sum("excess").alias("excess"))
    sums = held.groupBy("source_dir").agg(F.sum("n").alias("n_shapes"), F.sum(F.col("n") * F.col("area_m2")).alias("summed_area_m2"),
                                          F.sum("area_m2").alias("distinct_area"))
    return sums.join(excess, "source_dir", "left").select(
        "source_dir", "n_shapes", "summed_area_m2", (F.col("distinct_area") - F.coalesce("excess", F.lit(0.0))).alias("covered_area_m2"))
