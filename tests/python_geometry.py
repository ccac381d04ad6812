"""An independent plain-Python reading of WKT, used to check the Spark expressions."""

from __future__ import annotations

import re

_TOKEN = re.compile(r"\s*([A-Za-z]+|[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?|[(),])")


def _tokens(text):
    pos, out = 0, []
    text = text.strip()
    while pos < len(text):
        m = _TOKEN.match(text, pos)
        if not m:
            raise ValueError("bad token")
        out.append(m.group(1))
        pos = m.end()
    return out


class _P:
    def __init__(self, toks):
        self.t, self.i = toks, 0

    def peek(self):
        return self.t[self.i] if self.i < len(self.t) else None

    def take(self, want=None):
        tok = self.peek()
        if tok is None or (want is not None and tok.upper() != want):
            raise ValueError("unexpected")
        self.i += 1
        return tok

    def coord(self):
        nums = []
        while self.peek() not in (None, ",", ")"):
            nums.append(float(self.take()))
        if not 2 <= len(nums) <= 4:
            raise ValueError("coord")
        return nums[0], nums[1]

    def coords(self):
        self.take("(")
        out = [self.coord()]
        while self.peek() == ",":
            self.take()
            out.append(self.coord())
        self.take(")")
        return out

    def list_of(self, item):
        self.take("(")
        out = [item()]
        while self.peek() == ",":
            self.take()
            out.append(item())
        self.take(")")
        return out

    def geometry(self):
        word = self.take().upper()
        if self.peek() and self.peek().upper() in ("Z", "M", "ZM"):
            self.take()
        if self.peek() and self.peek().upper() == "EMPTY":
            self.take()
            return word, None
        if word == "POINT":
            return word, [[[self.list_of(self.coord)[0]]]]
        if word == "LINESTRING":
            c = self.coords()
            if len(c) < 2:
                raise ValueError("line")
            return word, [[c]]
        if word == "POLYGON":
            return word, [self.list_of(self.coords)]
        if word == "MULTIPOLYGON":
            return word, self.list_of(lambda: self.list_of(self.coords))
        if word == "MULTIPOINT":
            def item():
                if self.peek() == "(":
                    return self.list_of(self.coord)[0]
                return self.coord()
            return word, [[self.list_of(item)]]
        if word == "MULTILINESTRING":
            return word, [self.list_of(self.coords)]
        if word == "GEOMETRYCOLLECTION":
            self.list_of(self.geometry)
            return word, None
        raise ValueError("type")


def parse(text):
    """(type, parts) or None when invalid; parts None for empty or collections."""
    if text is None:
        return None
    try:
        p = _P(_tokens(text))
        g = p.geometry()
        if p.peek() is not None:
            return None
    except (ValueError, IndexError):
        return None
    word, parts = g
    if word in ("POLYGON", "MULTIPOLYGON") and parts:
        for poly in parts:
            for ring in poly:
                if len(ring) < 4 or ring[0] != ring[-1]:
                    return None
    return g


def centroid(text):
    g = parse(text)
    if g is None or g[1] is None:
        return None
    word, parts = g
    x0, y0 = parts[0][0][0]
    sa = sx = sy = ln = lx = ly = px = py = n = 0.0
    for poly in parts:
        for k, ring in enumerate(poly):
            a2 = mx = my = 0.0
            for (ax, ay), (bx, by) in zip(ring, ring[1:]):
                ax, ay, bx, by = ax - x0, ay - y0, bx - x0, by - y0
                cr = ax * by - bx * ay
                a2 += cr
                mx += (ax + bx) * cr
                my += (ay + by) * cr
                seg = ((bx - ax) ** 2 + (by - ay) ** 2) ** 0.5
                ln += seg
                lx += seg * (ax + bx) / 2
                ly += seg * (ay + by) / 2
            for x, y in ring:
                px += x - x0
                py += y - y0
                n += 1
            sign = 1.0 if k == 0 else -1.0
            orient = (a2 > 0) - (a2 < 0)
            sa += sign * abs(a2)
            sx += sign * orient * mx
            sy += sign * orient * my
    if word in ("POLYGON", "MULTIPOLYGON") and sa != 0:
        return x0 + sx / (3 * sa), y0 + sy / (3 * sa)
    if word not in ("POINT", "MULTIPOINT") and ln > 0:
        return x0 + lx / ln, y0 + ly / ln
    return x0 + px / n, y0 + py / n


def anchor(text):
    g = parse(text)
    if g is None or g[1] is None:
        return None
    if g[0] == "MULTIPOLYGON":
        pts = [p for poly in g[1] for ring in poly for p in ring]
        return min(p[0] for p in pts), min(p[1] for p in pts)
    return centroid(text)
