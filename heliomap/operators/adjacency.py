"""Groups of roof planes whose outlines touch or overlap, across building ids.

Equal outlines, such as those of one roof in the surveys of several years, are one shape.
Boxes are joined on grid cells of several sizes.  A shape's own cell size fits its box, from
``cell_degrees`` (about 55 m at the default) upwards in steps of ``LEVEL_STEP``.  Its box is entered in the
cells of that size and of every larger size in use, and looked up in its own, so two shapes
meet at the size of the larger one, whatever their sizes are, and a box meets few cells of
each.  Pairs whose boxes meet are formed once, in the first cell that both boxes share.  Only
then are outlines attached and tested: two shapes touch if edges cross, a corner of one lies on
an edge of the other (within about a centimetre), or one lies inside the other.  Connected
components of the touching pairs are the structures.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from ..functions.outlines import distinct_outlines
from ..session import ensure_checkpoint_dir
from .graph import connected_components

DEFAULT_CELL_DEGREES = 0.0005
LEVEL_STEP = 8.0
TOLERANCE_DEGREES = 1e-7
TESTED_TOGETHER = 400_000  # pairs of coordinates, which bounds the memory of a test


def _edges(rings: list[np.ndarray]) -> np.ndarray:
    """Edges (x0, y0, x1, y1) of rings given as x, y, x, y, ...; a single point is an edge of length 0.

    Leading axes hold several outlines of the same numbers of corners.
    """
    points = [np.asarray(r, dtype=float) for r in rings]
    points = [p.reshape(*p.shape[:-1], -1, 2) for p in points]
    return np.concatenate([np.concatenate([p[..., :-1, :], p[..., 1:, :]] if p.shape[-2] > 1 else [p, p], -1) for p in points], -2)


def _reaches(points: np.ndarray, edges: np.ndarray, closed: bool) -> np.ndarray:
    """Whether a point lies on one of the edges or, for ``closed`` rings, between them."""
    points, edges = points[..., :, None, :], edges[..., None, :, :]
    a, d = edges[..., :2], edges[..., 2:] - edges[..., :2]
    away = points - a
    along = np.clip((away * d).sum(-1) / np.maximum((d * d).sum(-1), 1e-300), 0, 1)
    found = (np.hypot(*np.moveaxis(away - along[..., None] * d, -1, 0)) <= TOLERANCE_DEGREES).any((-2, -1))
    if not closed:
        return found
    spans = (a[..., 1] > points[..., 1]) != (edges[..., 3] > points[..., 1])
    with np.errstate(divide="ignore", invalid="ignore"):
        right = away[..., 0] < d[..., 0] * away[..., 1] / d[..., 1]
    return found | ((spans & right).sum(-1) % 2 == 1).any(-1)


def _meet(one: np.ndarray, other: np.ndarray, one_closed: bool, other_closed: bool) -> np.ndarray:
    """Whether outlines given by their edges share a point, for each pair of them."""
    def sides(line: np.ndarray, points: np.ndarray) -> np.ndarray:
        start = line[..., :, None, :2]
        d, away = line[..., :, None, 2:] - start, points[..., None, :, :] - start
        return np.sign(d[..., 0] * away[..., 1] - d[..., 1] * away[..., 0])

    crossing = (sides(one, other[..., :2]) * sides(one, other[..., 2:]) < 0) \
        & np.swapaxes(sides(other, one[..., :2]) * sides(other, one[..., 2:]) < 0, -1, -2)
    return crossing.any((-2, -1)) | _reaches(one[..., :2], other, other_closed) | _reaches(one[..., 2:], other, other_closed) \
        | _reaches(other[..., :2], one, one_closed) | _reaches(other[..., 2:], one, one_closed)


def outlines_touch(a: list[np.ndarray], b: list[np.ndarray], a_closed: bool = True, b_closed: bool = True) -> bool:
    """Whether two outlines share a point.  Closed ones are areas, in which inner rings are holes."""
    return bool(_meet(_edges(a), _edges(b), a_closed, b_closed))


def pairs_touch(pairs: list[tuple[list[np.ndarray], list[np.ndarray], bool, bool]]) -> np.ndarray:
    """``outlines_touch`` of many pairs; those with the same numbers of corners are tested together."""
    alike: dict[tuple, list[int]] = {}
    for i, (a, b, *closed) in enumerate(pairs):
        alike.setdefault((*map(len, a), None, *map(len, b), *closed), []).append(i)
    found = np.zeros(len(pairs), bool)
    for key, members in alike.items():
        corners = key.index(None)
        step = max(1, TESTED_TOGETHER // (sum(key[:corners]) * sum(key[corners + 1:-2])))
        for at in range(0, len(members), step):
            some = members[at:at + step]
            one, other = (_edges([np.stack(rings) for rings in zip(*(pairs[i][side] for i in some))]) for side in (0, 1))
            found[some] = _meet(one, other, *key[-2:])
    return found


@F.pandas_udf(BooleanType())
def _touch(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
    for columns in batches:
        yield pd.Series(pairs_touch(list(zip(*columns))), dtype=bool)


def outline_id(text: Column) -> Column:
    """The id that equal outlines share."""
    return F.xxhash64(text)


def shapes(roof_planes: DataFrame) -> DataFrame:
    """One row per distinct usable outline: shape_id, rings, closed, and its box x0, y0, x1, y1."""
    return distinct_outlines(roof_planes, "the_geom_4326").select(
        outline_id(F.col("the_geom_4326")).alias("shape_id"), F.flatten("parts").alias("rings"), "closed", "x0", "y0", "x1", "y1")


def meeting_boxes(shapes: DataFrame, cell_degrees: float = DEFAULT_CELL_DEGREES, within: Sequence[str] = ()) -> DataFrame:
    """Pairs (src, dst) of different shapes whose boxes meet, src below dst.

    Only shapes that are equal in the columns ``within``, which are never null, are compared.
    """
    # A margin of the tolerance lets boxes meet that are a rounding error apart.
    grown = [(F.col(c) + F.lit(sign * TOLERANCE_DEGREES)).alias(c) for c, sign in (("x0", -1), ("y0", -1), ("x1", 1), ("y1", 1))]
    steps = F.log(F.greatest(F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0")) / cell_degrees) / math.log(LEVEL_STEP)
    boxes = shapes.select(*within, "shape_id", *grown).withColumn("level", F.greatest(F.lit(0), F.ceil(steps).cast("int")))
    # One number for each size of cell in use, which are few as sizes grow in steps.
    levels = F.array(*[F.lit(r[0]) for r in boxes.select("level").distinct().collect()]).cast("array<int>")

    def entered(name: str, own: bool) -> DataFrame:
        at = F.array("level") if own else F.filter(levels, lambda level: level >= F.col("level"))
        cell = lambda c: F.floor(F.col(c) / (F.lit(cell_degrees) * F.pow(F.lit(LEVEL_STEP), F.col("at")))).cast("long")
        rows = boxes.withColumn("at", F.explode(at)).withColumns({"first_x": cell("x0"), "first_y": cell("y0")}) \
            .withColumn("cx", F.explode(F.sequence("first_x", cell("x1")))).withColumn("cy", F.explode(F.sequence("first_y", cell("y1"))))
        return rows.select(*within, "at", "cx", "cy", *[F.col(c).alias(f"{name}_{c}") for c in (*boxes.columns, "first_x", "first_y") if c not in within])

    first = (F.col("cx") == F.greatest("a_first_x", "b_first_x")) & (F.col("cy") == F.greatest("a_first_y", "b_first_y"))
    return entered("a", True).join(entered("b", False), [*within, "at", "cx", "cy"]).where(
        ((F.col("a_level") > F.col("b_level")) | (F.col("a_shape_id") < F.col("b_shape_id"))) & first
        & (F.col("a_x0") <= F.col("b_x1")) & (F.col("b_x0") <= F.col("a_x1"))
        & (F.col("a_y0") <= F.col("b_y1")) & (F.col("b_y0") <= F.col("a_y1"))) \
        .select(*within, F.least("a_shape_id", "b_shape_id").alias("src"), F.greatest("a_shape_id", "b_shape_id").alias("dst"))


def touching_pairs(shapes: DataFrame, cell_degrees: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """Pairs (src, dst) of different shapes that touch, src below dst."""
    outline = lambda end: shapes.select(F.col("shape_id").alias(end), F.col("rings").alias(f"{end}_rings"), F.col("closed").alias(f"{end}_closed"))
    return meeting_boxes(shapes, cell_degrees).join(outline("src"), "src").join(outline("dst"), "dst") \
        .where(_touch("src_rings", "dst_rings", "src_closed", "dst_closed")).select("src", "dst")


def building_adjacency_groups(roof_planes: DataFrame, cell_degrees: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """Every distinct plane with a usable outline, the id of its structure, and the
    structure's number of planes and of buildings."""
    ensure_checkpoint_dir(roof_planes.sparkSession)
    found = shapes(roof_planes).checkpoint()
    labels = connected_components(found.select(F.col("shape_id").alias("id")), touching_pairs(found, cell_degrees))
    planes = roof_planes.select("gid", "bldg_fid", "source_dir", outline_id(F.col("the_geom_4326")).alias("id")).distinct()
    planes = planes.join(labels, "id").withColumnRenamed("component", "group_id")
    sizes = planes.groupBy("group_id").agg(F.count("*").alias("group_size"), F.count_distinct("bldg_fid").alias("n_buildings"))
    return planes.join(sizes, "group_id").select("gid", "bldg_fid", "source_dir", "group_id", "group_size", "n_buildings")
