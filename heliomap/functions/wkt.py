"""Well-known-text geometry as native Spark column expressions.

Roof planes carry their outline as WKT in EPSG:4326 (x = longitude, y = latitude).
This module parses that text with Java regular expressions and Spark's higher-order
array functions, so the work stays inside the JVM, never throws, and needs no
per-row Python.  A geometry is parsed once into::

    struct<gtype: string, valid: boolean, empty: boolean,
           parts: array<array<array<struct<x: double, y: double>>>>>

``parts`` lists polygons (or lines, or one point list), each a list of rings, each a
list of vertices.  Z and M values are ignored.  Text that is not well-formed WKT,
has an unclosed or too-short polygon ring, or is null gives ``valid`` false/null and
no parts.  ``gtype`` is the upper-case geometry word for well-formed text.

From the parsed value the module derives centroids (area-weighted for polygons,
shell minus holes whatever the ring direction; length-weighted for lines; the mean
for points; a zero-area polygon falls back to its outline), the south-west corner
of the bounding box, and areas on the sphere.  Sums are taken relative to the first
vertex, which keeps full precision for small roofs far from the origin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import with_settled
from .geodesy import EARTH_RADIUS_M

# Grammar pieces for the compact form made by ``_compact``: upper case, single
# spaces, and no spaces next to parentheses or commas.
_NUM = r"[-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
_COORD = rf"{_NUM}(?: {_NUM}){{1,3}}"
_COORDS = rf"{_COORD}(?:,{_COORD})*+"
_LINE = rf"{_COORD}(?:,{_COORD})++"
_RING = rf"\({_COORDS}\)"
_POLY = rf"\({_RING}(?:,{_RING})*+\)"
_PT_ITEM = rf"(?:\({_COORD}\)|{_COORD})"
_TAG = r"(?: (?:ZM|Z|M))?"

_BODY = {
    "POINT": rf"\({_COORD}\)",
    "LINESTRING": rf"\({_LINE}\)",
    "POLYGON": _POLY,
    "MULTIPOINT": rf"\({_PT_ITEM}(?:,{_PT_ITEM})*+\)",
    "MULTILINESTRING": rf"\(\({_LINE}\)(?:,\({_LINE}\))*+\)",
    "MULTIPOLYGON": rf"\({_POLY}(?:,{_POLY})*+\)",
}
_MEMBER = "(?:" + "|".join(
    rf"{name}{_TAG}(?:{body}| EMPTY)" for name, body in _BODY.items()
) + ")"
# A collection whose members have all been folded into the mark "_".
_FOLDED = rf"GEOMETRYCOLLECTION{_TAG}(?:\(_(?:,_)*+\)| EMPTY)"
_ANY_POLYGON = rf"POLYGON{_TAG}(?:{_BODY['MULTIPOLYGON']}|{_POLY})"

POLYGONAL = ("POLYGON", "MULTIPOLYGON")
LINEAR = ("LINESTRING", "MULTILINESTRING")
PUNTAL = ("POINT", "MULTIPOINT")


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _compact(text: Column) -> Column:
    s = F.upper(text)
    s = F.regexp_replace(s, r"\s+", " ")
    s = F.regexp_replace(s, r" ?([(),]) ?", "$1")
    return F.trim(s)


def _strip(body: Column, depth: int) -> Column:
    op, cl = r"\(" * depth, r"\)" * depth
    return F.regexp_replace(body, rf"^{op}|{cl}$", "")


def _coords(ring_text: Column) -> Column:
    def to_xy(c):
        nums = F.split(c, " ")
        return F.struct(
            F.get(nums, 0).try_cast("double").alias("x"),
            F.get(nums, 1).try_cast("double").alias("y"),
        )

    return F.transform(F.split(ring_text, ","), to_xy)


def _rings(texts: Column) -> Column:
    return F.transform(texts, _coords)


def _is_collection(text: Column) -> Column:
    """Whether compact text is a well-formed collection, nested to any depth.

    Simple members are folded into a mark, then collections of marks into a mark, once for
    every collection in the text.
    """
    depth = F.regexp_count(text, F.lit("GEOMETRYCOLLECTION"))
    folded = F.aggregate(F.sequence(F.lit(1), depth), F.regexp_replace(text, _MEMBER, "_"),
                         lambda acc, _: F.regexp_replace(acc, _FOLDED, "_"))
    return ~text.contains("_") & (folded == "_")


def _temp(name: str) -> str:
    return f"__wkt_{name}"


def with_geometry(df: DataFrame, text_col: str, out: str = "geom") -> DataFrame:
    """Add column ``out`` holding the parsed geometry of WKT column ``text_col``.

    Parsing runs in stages, each kept in its own column, so every regular
    expression is evaluated once per row.
    """
    text = F.col(text_col)
    s, word, empty, body, formed, parts = (_temp(n) for n in ("s", "word", "empty", "body", "formed", "parts"))
    df = df.withColumn(s, _compact(text))
    df = (df.withColumn(word, F.regexp_extract(F.col(s), rf"^([A-Z]+){_TAG}(?:\(| EMPTY$)", 1))
            .withColumn(empty, F.col(s).rlike(rf"^[A-Z]+{_TAG} EMPTY$"))
            .withColumn(body, F.regexp_extract(F.col(s), rf"^[A-Z]+{_TAG}(\(.*\))$", 1)))
    w, b, e = F.col(word), F.col(body), F.col(empty)
    formed_expr = F.lit(False)
    for name, pattern in _BODY.items():
        formed_expr = F.when(w == name, e | b.rlike(rf"^{pattern}$")).otherwise(formed_expr)
    df = df.withColumn(formed, formed_expr)
    df = df.withColumn(formed, F.when(w == "GEOMETRYCOLLECTION", _is_collection(F.col(s))).otherwise(F.col(formed)))
    f = F.col(formed)
    parts_expr = (
        F.when(w == "MULTIPOLYGON",
               F.transform(F.split(_strip(b, 3), r"\)\),\(\("),
                           lambda p: _rings(F.split(p, r"\),\("))))
        .when(w == "POLYGON", F.array(_rings(F.split(_strip(b, 2), r"\),\("))))
        .when(w == "MULTILINESTRING", F.array(_rings(F.split(_strip(b, 2), r"\),\("))))
        .when(w == "LINESTRING", F.array(F.array(_coords(_strip(b, 1)))))
        .when(w.isin(*PUNTAL), F.array(F.array(_coords(F.regexp_replace(b, r"[()]", "")))))
    )
    use_parts = f & ~e & (w != "GEOMETRYCOLLECTION")
    df = df.withColumn(parts, F.when(use_parts, parts_expr))
    pa = F.col(parts)

    def ring_closed(r):
        n = F.size(r)
        first, last = F.get(r, 0), F.get(r, n - 1)
        return (n >= 4) & (first["x"] == last["x"]) & (first["y"] == last["y"])

    member_rings = F.flatten(F.transform(F.regexp_extract_all(F.col(s), F.lit(_ANY_POLYGON), 0),
                                         lambda p: F.regexp_extract_all(p, F.lit(r"\(([^()]+)\)"), 1)))
    closed = F.when(w.isin(*POLYGONAL) & pa.isNotNull(),
                    F.forall(F.flatten(pa), ring_closed)) \
        .when(f & (w == "GEOMETRYCOLLECTION"), F.forall(_rings(member_rings), ring_closed)).otherwise(F.lit(True))
    valid = F.when(text.isNotNull(), f & F.coalesce(closed, F.lit(False)))
    df = with_settled(df, out, F.struct(
        F.when(valid, w).alias("gtype"),
        valid.alias("valid"),
        F.when(valid, e).alias("empty"),
        F.when(valid, pa).alias("parts"),
    ))
    return df.drop(s, word, empty, body, formed, parts)


def geometry_kind(text, parsed: Column) -> Column:
    """'NULL', 'INVALID', 'EMPTY', or the upper-case geometry type without Z."""
    text = _as_col(text)
    return (
        F.when(text.isNull(), F.lit("NULL"))
        .when(~parsed["valid"], F.lit("INVALID"))
        .when(parsed["empty"], F.lit("EMPTY"))
        .otherwise(parsed["gtype"])
    )


def _ring_sums(ring: Column, x0: Column, y0: Column) -> Column:
    """Sums over one ring, vertices shifted by (x0, y0).

    ``s.a2`` is twice the signed area, ``s.mx``/``s.my`` six times the first
    moments, ``s.l`` the length, ``s.lx``/``s.ly`` the length-weighted midpoints;
    ``p.px``/``p.py`` sum the vertices and ``n`` counts them.
    """
    n = F.size(ring)
    m = F.greatest(n - 1, F.lit(0))
    segs = F.zip_with(F.slice(ring, 1, m), F.slice(ring, 2, m), lambda a, b: F.struct(
        (a["x"] - x0).alias("ax"), (a["y"] - y0).alias("ay"),
        (b["x"] - x0).alias("bx"), (b["y"] - y0).alias("by")))
    zero = F.lit(0.0)
    init = F.struct(zero.alias("a2"), zero.alias("mx"), zero.alias("my"),
                    zero.alias("l"), zero.alias("lx"), zero.alias("ly"))

    def step(acc, g):
        cross = g["ax"] * g["by"] - g["bx"] * g["ay"]
        length = F.sqrt((g["bx"] - g["ax"]) * (g["bx"] - g["ax"]) + (g["by"] - g["ay"]) * (g["by"] - g["ay"]))
        return F.struct(
            (acc["a2"] + cross).alias("a2"),
            (acc["mx"] + (g["ax"] + g["bx"]) * cross).alias("mx"),
            (acc["my"] + (g["ay"] + g["by"]) * cross).alias("my"),
            (acc["l"] + length).alias("l"),
            (acc["lx"] + length * (g["ax"] + g["bx"]) / 2).alias("lx"),
            (acc["ly"] + length * (g["ay"] + g["by"]) / 2).alias("ly"),
        )

    pts = F.aggregate(
        ring, F.struct(zero.alias("px"), zero.alias("py")),
        lambda acc, p: F.struct((acc["px"] + (p["x"] - x0)).alias("px"),
                                (acc["py"] + (p["y"] - y0)).alias("py")))
    return F.struct(F.aggregate(segs, init, step).alias("s"), pts.alias("p"),
                    n.cast("double").alias("n"))


def _indexed_rings(parts: Column) -> Column:
    """All rings as array<struct<i, r>>, i being the ring's index in its part."""
    return F.flatten(F.transform(parts, lambda part: F.transform(
        part, lambda ring, i: F.struct(i.alias("i"), ring.alias("r")))))


def with_centroid(df: DataFrame, geom_col: str = "geom", out: str = "centroid") -> DataFrame:
    """Add struct<lon, lat> centroid of a parsed geometry; null when there is none.

    Polygons: area-weighted, shells count positive and holes negative whatever
    the ring direction, parts weighted by area.  A polygon of zero area uses its
    outline as a line; lines use length-weighted segment midpoints; points and
    zero-length lines use the mean vertex.  Collections and empty or invalid
    geometries give null.
    """
    g = F.col(geom_col)
    origin, stats, tot = _temp("origin"), _temp("stats"), _temp("tot")
    df = df.withColumn(origin, F.get(F.get(F.get(g["parts"], 0), 0), 0))
    x0, y0 = F.col(origin)["x"], F.col(origin)["y"]
    df = df.withColumn(stats, F.transform(
        _indexed_rings(g["parts"]),
        lambda e: F.struct(e["i"].alias("i"), _ring_sums(e["r"], x0, y0).alias("v"))))
    zero = F.lit(0.0)
    keys = ("sa", "sx", "sy", "l", "lx", "ly", "px", "py", "n")
    init = F.struct(*(zero.alias(k) for k in keys))

    def add(acc, e):
        v = e["v"]
        sign = F.when(e["i"] == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
        orient = F.signum(v["s"]["a2"])
        return F.struct(
            (acc["sa"] + sign * F.abs(v["s"]["a2"])).alias("sa"),
            (acc["sx"] + sign * orient * v["s"]["mx"]).alias("sx"),
            (acc["sy"] + sign * orient * v["s"]["my"]).alias("sy"),
            (acc["l"] + v["s"]["l"]).alias("l"),
            (acc["lx"] + v["s"]["lx"]).alias("lx"),
            (acc["ly"] + v["s"]["ly"]).alias("ly"),
            (acc["px"] + v["p"]["px"]).alias("px"),
            (acc["py"] + v["p"]["py"]).alias("py"),
            (acc["n"] + v["n"]).alias("n"),
        )

    df = df.withColumn(tot, F.aggregate(F.col(stats), init, add))
    t = F.col(tot)
    use_area = g["gtype"].isin(*POLYGONAL) & (t["sa"] != 0)
    use_line = ~use_area & ~g["gtype"].isin(*PUNTAL) & (t["l"] > 0)
    dx = (F.when(use_area, t["sx"] / (F.lit(3.0) * t["sa"]))
          .when(use_line, t["lx"] / t["l"])
          .when(t["n"] > 0, t["px"] / t["n"]))
    dy = (F.when(use_area, t["sy"] / (F.lit(3.0) * t["sa"]))
          .when(use_line, t["ly"] / t["l"])
          .when(t["n"] > 0, t["py"] / t["n"]))
    ok = g["valid"] & ~g["empty"] & (g["gtype"] != "GEOMETRYCOLLECTION") & x0.isNotNull()
    df = with_settled(df, out, F.when(ok, F.struct((x0 + dx).alias("lon"), (y0 + dy).alias("lat"))))
    return df.drop(origin, stats, tot)


def bbox_southwest(parsed: Column) -> Column:
    """Least x and least y over all vertices, as struct<lon, lat>."""
    pts = F.flatten(F.flatten(parsed["parts"]))
    minx = F.array_min(F.transform(pts, lambda p: p["x"]))
    miny = F.array_min(F.transform(pts, lambda p: p["y"]))
    return F.when(minx.isNotNull() & miny.isNotNull(),
                  F.struct(minx.alias("lon"), miny.alias("lat")))


def with_anchor(df: DataFrame, geom_col: str = "geom", out: str = "anchor") -> DataFrame:
    """Add the point that stands for a geometry: the bounding box's south-west
    corner for a MULTIPOLYGON, otherwise the centroid (struct<lon, lat>)."""
    c = _temp("centroid")
    df = with_centroid(df, geom_col, c)
    g = F.col(geom_col)
    df = with_settled(df, out, F.when(g["gtype"] == "MULTIPOLYGON", bbox_southwest(g)).otherwise(F.col(c)))
    return df.drop(c)


def with_sphere_area(df: DataFrame, geom_col: str = "geom", out: str = "area_m2",
                     radius: float = EARTH_RADIUS_M) -> DataFrame:
    """Add the area of a POLYGON or MULTIPOLYGON on a sphere, shells minus holes, m².

    Vertices are mapped to Lambert's cylindrical equal-area projection
    (x = R·λ, y = R·sin φ) and measured with the shoelace formula, shifted to the
    first vertex.  For roof-sized rings this is the spherical area far inside any
    practical tolerance.  Null for other geometry types.
    """
    g = F.col(geom_col)
    origin, ringa = _temp("origin"), _temp("ringa")
    df = df.withColumn(origin, F.get(F.get(F.get(g["parts"], 0), 0), 0))
    lam0, phi0 = F.radians(F.col(origin)["x"]), F.radians(F.col(origin)["y"])
    r = F.lit(float(radius))

    def proj(p):
        phi = F.radians(p["y"])
        # sin(phi) - sin(phi0), written to keep precision for nearby latitudes.
        dv = F.lit(2.0) * F.cos((phi + phi0) / 2) * F.sin((phi - phi0) / 2)
        return F.struct(((F.radians(p["x"]) - lam0) * r).alias("u"), (dv * r).alias("v"))

    def ring_area2(e):
        q = F.transform(e["r"], proj)
        m = F.greatest(F.size(q) - 1, F.lit(0))
        crosses = F.zip_with(F.slice(q, 1, m), F.slice(q, 2, m),
                             lambda a, b: a["u"] * b["v"] - b["u"] * a["v"])
        a2 = F.abs(F.aggregate(crosses, F.lit(0.0), lambda acc, c: acc + c))
        return F.when(e["i"] == 0, a2).otherwise(-a2)

    df = df.withColumn(ringa, F.transform(_indexed_rings(g["parts"]), ring_area2))
    total2 = F.aggregate(F.col(ringa), F.lit(0.0), lambda acc, a: acc + a)
    df = with_settled(df, out, F.when(g["valid"] & g["gtype"].isin(*POLYGONAL) & ~g["empty"], total2 / 2))
    return df.drop(origin, ringa)
