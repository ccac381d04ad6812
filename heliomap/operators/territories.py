"""Connected sales territories of similar market size.

Market cells that touch form regions.  A region is halved again and again, at best along one
meridian or parallel, as long as both parts stay connected and reach the target size.  A shape
that no straight line halves, such as a comb, is cut along the branches of a depth-first tree.

Regions are found by joins over the whole table.  One task then cuts one region.  Its rows are
cells that hold a gazetteer ZIP, so their number is bounded by the ZIP codes, not by the planes.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.frames import stored
from ..functions.geohash import decode_cell, grid_size
from .graph import connected_components
from .spatial import cell_edges

# A territory above this many targets (plus its largest cell) can always be cut: a cell has at most
# four neighbours that do not touch each other, so the smallest branch of a depth-first tree that
# reaches the target stays below four targets and that cell.
MOST_TARGETS = 5

Cell = tuple[int, int]


def touching(cell: Cell, cells: Iterable[Cell], n_cols: int) -> list[Cell]:
    """The cells that touch ``cell``, columns wrapping around the globe."""
    x, y = cell
    around = {((x + dx) % n_cols, y + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)} - {cell}
    return sorted(c for c in around if c in cells)


def connected_starts(lines: list[list[Cell]], n_cols: int) -> list[bool]:
    """For every i, whether the cells of the first i + 1 lines are connected."""
    root: dict[Cell, Cell] = {}

    def find(cell: Cell) -> Cell:
        while root[cell] != cell:
            root[cell] = cell = root[root[cell]]
        return cell

    parts, connected = 0, []
    for line in lines:
        for cell in line:
            root[cell] = cell
            parts += 1
            for other in touching(cell, root, n_cols):
                a, b = find(cell), find(other)
                if a != b:
                    root[a] = b
                    parts -= 1
        connected.append(parts == 1)
    return connected


def grid_lines(cells: dict[Cell, float], n_cols: int) -> list[list[list[Cell]]]:
    """The cells by row from south to north, and by column from west to east.

    Columns start behind the territory's gap, wherever on the globe that is.  A territory all
    around the globe has no gap and is not cut by one meridian.
    """
    rows, columns = {}, {}
    for x, y in sorted(cells):
        rows.setdefault(y, []).append((x, y))
        columns.setdefault(x, []).append((x, y))
    west = next((x for x in sorted(columns) if (x - 1) % n_cols not in columns), None)
    east = [] if west is None else [columns[x] for x in sorted(columns, key=lambda x: (x - west) % n_cols)]
    return [[rows[y] for y in sorted(rows)], east]


def straight_cut(cells: dict[Cell, float], target: float, n_cols: int) -> set[Cell] | None:
    """One side of the most even straight cut into two connected parts that reach the target."""
    total, best, side = sum(cells.values()), -1.0, None
    for lines in grid_lines(cells, n_cols):
        before, after = connected_starts(lines, n_cols), connected_starts(lines[::-1], n_cols)[::-1]
        size = 0.0
        for i in range(len(lines) - 1):
            size += sum(cells[c] for c in lines[i])
            smaller = min(size, total - size)
            if before[i] and after[i + 1] and smaller >= target and smaller > best:
                best, side = smaller, {c for line in lines[:i + 1] for c in line}
    return side


def branch_cut(cells: dict[Cell, float], n_cols: int) -> set[Cell]:
    """The branch of a depth-first tree whose size comes closest to half the territory."""
    start = min(cells)
    above, order, path = {start: start}, [start], [(start, iter(touching(start, cells, n_cols)))]
    while path:
        cell, others = path[-1]
        new = next((c for c in others if c not in above), None)
        if new is None:
            path.pop()
        else:
            above[new] = cell
            order.append(new)
            path.append((new, iter(touching(new, cells, n_cols))))
    size, count = dict(cells), dict.fromkeys(cells, 1)
    for cell in order[:0:-1]:
        size[above[cell]] += size[cell]
        count[above[cell]] += count[cell]
    top = max(order[1:], key=lambda c: min(size[c], size[start] - size[c]))
    at = order.index(top)
    return set(order[at:at + count[top]])


def cut_region(cells: dict[Cell, float], target: float, n_cols: int) -> list[set[Cell]]:
    """The territories of one connected region, given as market size by (column, row)."""
    open_parts, done = [cells], []
    while open_parts:
        part = open_parts.pop()
        side = straight_cut(part, target, n_cols)
        if side is None and len(part) > 1 and sum(part.values()) > MOST_TARGETS * target + max(part.values()):
            side = branch_cut(part, n_cols)
        if side is None:
            done.append(set(part))
        else:
            open_parts += [{c: v for c, v in part.items() if c in side}, {c: v for c, v in part.items() if c not in side}]
    return done


def sales_territories(market: DataFrame, precision: int = 4, n: int = 100) -> DataFrame:
    """The market's cells in about ``n`` territories: geohash, cell_market, territory, territory_market.

    ``market`` has geohash and solar_power.  A cell without a positive market counts as 0, and rows
    without a cell are left out.  The target is the total market / n.  Every territory is connected;
    one below the target is a region of its own.  A territory is named after its smallest geohash.
    """
    x, y = decode_cell(F.col("geohash"), precision)
    power = F.greatest(F.coalesce(F.sum("solar_power"), F.lit(0.0)), F.lit(0.0))
    cells = stored(market.where(F.col("geohash").isNotNull()).groupBy("geohash").agg(power.alias("cell_market"))
                   .select("geohash", "cell_market", x.alias("x"), y.alias("y")), "market-cells")
    target = (cells.agg(F.sum("cell_market")).first()[0] or 0.0) / n
    n_cols = grid_size(precision)[0]

    def cut(region: pd.DataFrame) -> pd.DataFrame:
        at = list(zip(region["x"].tolist(), region["y"].tolist()))
        names = dict(zip(at, region["geohash"]))
        of_cell = {c: min(names[o] for o in part) for part in cut_region(dict(zip(at, region["cell_market"].tolist())), target, n_cols) for c in part}
        return region[["geohash", "cell_market"]].assign(territory=[of_cell[c] for c in at])

    regions = connected_components(cells.select(F.col("geohash").alias("id")), cell_edges(cells, precision))
    parts = stored(cells.join(regions.withColumnRenamed("id", "geohash"), "geohash").groupBy("component")
                   .applyInPandas(cut, "geohash string, cell_market double, territory string"), "sales-territories")
    sizes = parts.groupBy("territory").agg(F.sum("cell_market").alias("territory_market"))
    return parts.join(sizes, "territory").select("geohash", "cell_market", "territory", "territory_market")
