"""Connected components of large graphs as iterative Spark joins.

The edge set is rewritten until every component is a star around its smallest
vertex.  A round has two steps: the large step links every larger neighbour of a
vertex to the smallest vertex it knows, the small step does so with the smaller
neighbours.  Both keep the components as they are, and together they shorten even
long chains by a large factor a round, so the number of rounds grows with the
logarithm of the graph, not with its diameter.  There is no limit on rounds: the loop
ends when only stars are left.

The driver only learns whether a round is the last.  Each round's edges are written to
the shared checkpoint folder, which cuts the lineage, lets a lost executor repeat one round
only, and tells Spark their size, so the joins of the last, small rounds need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.frames import join_side, stored


def _large_step(edges: DataFrame, n_edges: int) -> DataFrame:
    """Link the larger neighbours of every vertex to its smallest known vertex."""
    both = edges.union(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo"))).toDF("node", "near")
    least = both.groupBy("node").agg(F.min("near").alias("m")).select("node", F.least("node", "m").alias("m"))
    return both.where(F.col("near") > F.col("node")).join(join_side(least, 2 * n_edges), "node") \
        .select(F.col("near").alias("hi"), F.col("m").alias("lo")).distinct()


def _small_step(edges: DataFrame, n_edges: int) -> DataFrame:
    """Link every vertex and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = edges.join(join_side(least, n_edges), "hi").where(F.col("lo") != F.col("m")).select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.union(least.select("hi", F.col("m").alias("lo"))).distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether every vertex has at most one smaller neighbour, which has none itself."""
    ends = edges.select(F.col("hi").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")) \
        .union(edges.select("lo", F.lit(0), F.lit(1)))
    degrees = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return degrees.where((F.col("up") > 1) | ((F.col("up") == 1) & (F.col("down") == 1))).isEmpty()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex of its component.

    ``vertices`` has column ``id``; ``edges`` has ``src`` and ``dst`` (either
    direction is enough; loops and repeats do no harm).  Returns (id, component) with
    one row per distinct vertex; a vertex without edges is its own component.
    """
    state = stored(edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")).distinct(), "component-edges")
    while not _are_stars(state):
        n_edges = state.count()  # no step adds edges
        state = stored(_small_step(_large_step(state, n_edges), n_edges), "component-edges")
    roots = state.select(F.col("hi").alias("id"), F.col("lo").alias("root"))
    return vertices.select("id").distinct().join(join_side(roots, state.count()), "id", "left") \
        .select("id", F.coalesce("root", "id").alias("component"))


def component_sizes(labels: DataFrame) -> DataFrame:
    """Add ``size``, the number of vertices sharing each vertex's component."""
    sizes = labels.groupBy("component").agg(F.count("*").cast("long").alias("size"))
    return labels.join(sizes, "component")
