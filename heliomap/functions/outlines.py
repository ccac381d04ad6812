"""Outlines of geometries as plain lists of coordinates, read many at a time.

An outline is an array of parts, each an array of rings, each x, y, x, y, ...  Polygons
in their usual spelling are read together, as one list of numbers for a whole batch of texts.
``wkt.with_geometry`` reads every other text and decides what is well-formed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from . import wkt
from .frames import with_settled

PARTS = ArrayType(ArrayType(ArrayType(DoubleType())))
ARROW_PARTS = pa.list_(pa.list_(pa.list_(pa.float64())))
BOX = StructType([StructField(end, DoubleType()) for end in ("x0", "y0", "x1", "y1")])
_NUM = r"-?[0-9]{1,9}(?:\.[0-9]{1,17})?"
_RING = rf"\({_NUM} {_NUM}(?:, ?{_NUM} {_NUM})*\)"
_POLY = rf"\({_RING}(?:, ?{_RING})*\)"
_PLAIN = rf"\A(?:POLYGON ?{_POLY}|MULTIPOLYGON ?\({_POLY}(?:, ?{_POLY})*\))\z"
_NUMBERS_ONLY = bytes(c if chr(c) in "-.0123456789" else 32 for c in range(256))


def _lists(starts: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)).astype(np.int32)), values)


def plain_parts(texts: pa.Array) -> pa.Array:
    """The parts of each (multi)polygon in its usual spelling; null for other texts and for rings that are not closed."""
    plain = pc.fill_null(pc.match_substring_regex(texts, _PLAIN), False).to_numpy(zero_copy_only=False)
    chosen = texts.filter(pa.array(plain)).to_pylist()
    if not chosen:
        return pa.nulls(len(texts), ARROW_PARTS)
    joined = "\n".join(chosen).encode()
    text = np.frombuffer(joined, np.uint8)
    numbers = np.fromstring(joined.translate(_NUMBERS_ONLY), sep=" ")
    opens, number = text == ord("("), (text == ord("-")) | ((text >= ord("0")) & (text <= ord("9")))
    rings = np.flatnonzero(opens[:-1] & number[1:])
    corners = np.append(rings, 1 + np.flatnonzero((text[1:] == ord(",")) & number[:-1]))  # each follows a bracket or a comma
    first = np.searchsorted(np.sort(corners), rings)  # of each ring
    polygons = np.flatnonzero(opens[rings - 1])
    lines = np.append(0, np.flatnonzero(text == ord("\n")))
    members = np.searchsorted(rings[polygons], lines)
    last = np.append(first[1:], len(corners)) - 1
    xy = numbers.reshape(-1, 2)
    closed = (last - first >= 3) & (xy[first] == xy[last]).all(1)
    usable = np.logical_and.reduceat(closed, polygons[members])
    parts = _lists(members, _lists(polygons, _lists(2 * first, pa.array(numbers))))
    at = np.full(len(texts), -1)
    at[plain] = np.where(usable, np.arange(len(chosen)), -1)
    return parts.take(pa.array(at, mask=at < 0))


def vertices(outlines: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All corners (x, y) of many outlines, the number of each ring's corners and of each outline's rings."""
    rings = outlines.flatten().flatten()
    per_part = pc.list_value_length(outlines.flatten()).to_numpy(zero_copy_only=False)
    ends = np.cumsum(pc.list_value_length(outlines).to_numpy(zero_copy_only=False))
    n_rings = np.diff(np.append(0, np.append(0, np.cumsum(per_part))[ends]))
    return rings.flatten().to_numpy(zero_copy_only=False).reshape(-1, 2), pc.list_value_length(rings).to_numpy(zero_copy_only=False) // 2, n_rings


@F.arrow_udf(PARTS)
def _plain_parts(texts: pa.Array) -> pa.Array:
    return plain_parts(texts)


@F.arrow_udf(BOX)
def _box(outlines: pa.Array) -> pa.Array:
    xy, n_corners, n_rings = vertices(outlines)
    starts = np.append(0, np.cumsum(n_corners))[np.append(0, np.cumsum(n_rings))[:-1]]
    ends = [f.reduceat(xy[:, axis], starts) if len(starts) else np.zeros(0) for f in (np.minimum, np.maximum) for axis in (0, 1)]
    return pa.StructArray.from_arrays([pa.array(e) for e in ends], BOX.names)


def distinct_outlines(table: DataFrame, text_col: str) -> DataFrame:
    """Every distinct text with a corner once: the text, its parts, whether it is ``closed`` (has an inside), and its box x0, y0, x1, y1."""
    df = table.select(text_col).distinct().withColumn("__read", _plain_parts(text_col))
    df = with_settled(df, "__plain", F.col("__read")).drop("__read")
    df = wkt.with_geometry(df.withColumn("__other", F.when(F.col("__plain").isNull(), F.col(text_col))), "__other", "__geom")
    flat = F.transform("__geom.parts", lambda part: F.transform(part, lambda ring: F.flatten(F.transform(ring, lambda v: F.array(v["x"], v["y"])))))
    filled = F.filter(F.transform(flat, lambda part: F.filter(part, lambda ring: F.size(ring) > 0)), lambda part: F.size(part) > 0)
    df = df.select(text_col, F.coalesce("__plain", filled).alias("parts"),
                   (F.col("__plain").isNotNull() | F.col("__geom.gtype").isin(*wkt.POLYGONAL)).alias("closed"))
    df = df.where(F.size("parts") > 0).withColumn("__box", _box("parts"))
    return with_settled(df, "__ends", F.col("__box")).select(text_col, "parts", "closed", "__ends.*")
