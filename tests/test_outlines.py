"""Outlines read and measured many at a time, against reading and measuring each on its own."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from heliomap.functions import outlines
from heliomap.operators import overlap

from . import python_geometry

SQUARE = "(0 0, 4 0, 4.5 4, 0 4, 0 0)"
TEXTS = [f"POLYGON ({SQUARE})", None, f"POLYGON({SQUARE},(1 1,2 1,2 2,1 1))", f"MULTIPOLYGON (({SQUARE}, (1 1, 2 1, 2 2, 1 1)), ((-7 -7, -6 -7, -6 -6.25, -7 -7)))",
         "POLYGON ((0 0, 1 0, 1 1, 0 1))", "POINT (1 2)", f"POLYGON ({SQUARE}", "POLYGON EMPTY", f"polygon ({SQUARE})", "POLYGON ((0 0, 1 1, 0 0))", f"POLYGON Z ({SQUARE})"]


def flat(parts):
    return [[[c for vertex in ring for c in vertex] for ring in part] for part in parts]


def test_usual_spellings_are_read_together():
    found = outlines.plain_parts(pa.array(TEXTS)).to_pylist()
    assert found == [flat(python_geometry.parse(t)[1]) if i in (0, 2, 3) else None for i, t in enumerate(TEXTS)]
    assert outlines.plain_parts(pa.array([None, "POINT (1 2)"])).to_pylist() == [None, None]


def test_distinct_outlines_of_all_spellings(spark):
    table = spark.createDataFrame([(t,) for t in TEXTS * 2], "t string")
    got = {r.t: r for r in outlines.distinct_outlines(table, "t").collect()}
    assert got.keys() == {TEXTS[i] for i in (0, 2, 3, 5, 8, 10)}
    assert got[TEXTS[8]].parts == got[TEXTS[10]].parts == got[TEXTS[0]].parts
    assert [got[TEXTS[3]][end] for end in ("x0", "y0", "x1", "y1")] == [-7, -7, 4.5, 4]
    assert {t for t, r in got.items() if not r.closed} == {"POINT (1 2)"}


def test_areas_of_many_outlines_equal_those_of_each():
    rng = random.Random(5)

    def ring(corners, depth):
        """Made-up corners around a point, some of them far enough inwards for edges to cross."""
        turns = sorted(rng.uniform(0, 2 * math.pi) for _ in range(corners))
        points = [(round(-93 + 1e-4 * r * math.cos(w), 7), round(28 + 1e-4 * r * math.sin(w), 7)) for w in turns for r in [rng.uniform(1 - depth, 1)]]
        return [c for p in (*points, points[0]) for c in p]

    shapes = [[[ring(n, depth) for _ in range(rings)] for _ in range(parts)] for n in (3, 4, 9, 200) for depth in (0, 0.9, 1.5) for rings, parts in ((1, 1), (2, 1), (1, 2))]
    expected = [overlap.covered_area([[np.array(r) for r in p] for p in s]) for s in shapes]
    assert overlap.areas(pa.array(shapes, outlines.ARROW_PARTS)).tolist() == pytest.approx(expected, rel=1e-6)
