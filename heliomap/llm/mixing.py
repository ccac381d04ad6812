"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words.  Where the target exceeds the source, each
document first gets whole copies that are certain.  The remaining words are drawn: a
document's rank is its random odds divided by its inclusion odds, and the source's
documents are taken in the order of their ranks until the target is filled.  Inclusion
odds grow with a document's length, so longer documents are likelier to be taken.

Running totals over a source of any size need no sort in one task: ranks fall into bins
of about a thousand documents, the totals run over the bins, and only the bin in which
the target falls is decided document by document.  Words that this bin leaves open go on to the
later bins in the same way, until the target is met or no remaining document fits.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.frames import small_side, stored
from .tables import word_count

WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3
BIN_DOCUMENTS = 1000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target`` to one row per source (source, size, documents).

    The sources in code point order, null last, take ``weights`` in turn and share the
    total size by them.  A target stops at ``max_copies`` times its source's size, and the
    excess goes to the others by weight until no target is above.

    Sources are ranked by how early they reach their limit.  A source is at its limit if
    the share that those before it leave over exceeds the limit, which running sums tell
    without repeating the allocation.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    limits = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)) \
        .withColumn("limit", F.col("size").cast("double") * max_copies)
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = by_limit.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    total = F.sum("size").over(everything).cast("double")
    left = total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    left_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    full = F.col("limit") * left_weight <= F.col("weight") * left
    marked = limits.withColumn("total", total).withColumn("full", full)
    sum_where = lambda flag, name: F.coalesce(F.sum(F.when(flag, F.col(name))).over(everything), F.lit(0.0))
    level = F.try_divide(F.col("total") - sum_where(F.col("full"), "limit"), sum_where(~F.col("full"), "weight"))
    return marked.withColumn("level", level).withColumn(
        "target", F.when(F.col("full"), F.col("limit")).otherwise(F.least("limit", F.col("weight") * F.col("level")))) \
        .select("source", "size", "documents", "target")


def _rank(size: Column, mean_size: Column, seed: int) -> Column:
    """Pareto rank between 0 and 1: random odds over inclusion odds.

    The inclusion odds are the source's common odds times the document's length relative
    to the mean.  The common odds do not change the order within a source and are left out.
    """
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("_mix_id"), size), 11).cast("double") + 0.5) / float(1 << 53)
    odds = u / (1 - u) * mean_size / F.greatest(size, F.lit(1))
    return odds / (1 + odds)


def _fill(rows: pd.DataFrame) -> pd.DataFrame:
    """Take documents in rank order, each one that still fits into the words left."""
    rows = rows.sort_values(["rank", "_mix_id", "_mix_size"], na_position="last")
    rows["words"] = rows["_mix_size"] * rows["repeats"]
    left, taken = int(rows["gap"].iloc[0]), []
    for words in rows["words"]:
        taken.append(words <= left)
        left -= words if taken[-1] else 0
    return rows.loc[taken, ["_mix_id", "_mix_source", "_mix_size", "words"]]


def _drawn(rows: DataFrame, room: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Take documents in rank order, each one that still fits into its source's words left.

    ``rows`` has _mix_id, _mix_source, _mix_size, rank and bin; ``room`` has s, start (0) and
    room, the words to fill.  Documents longer than the room never fit.  The others are taken
    bin by bin up to the bin that holds more than the room, which is filled document by
    document.  What it leaves is the room for the bins after it.

    Returns spans (s, start, room, stop): documents of up to room words in the bins from start
    to before stop, or to the last if stop is null, are taken.  And the single documents taken
    besides: c_id, c_source, c_size.
    """
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    single = ", ".join(f"{c} {kinds[c]}" for c in ("_mix_id", "_mix_source", "_mix_size")) + ", words long"
    columns = rows.columns
    spans, chosen = [], []
    while True:
        fitting = rows.join(small_side(room), F.col("_mix_source").eqNullSafe(F.col("s"))) \
            .where((F.col("bin") >= F.col("start")) & F.col("_mix_size").between(1, F.col("room")))
        if spans:
            fitting = stored(fitting, "mix-rest")
            if fitting.isEmpty():
                break
        bins = fitting.groupBy("s", "bin", "room").agg(F.sum("_mix_size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("s").orderBy("bin"))
        cut = bins.withColumn("upto", upto).where(F.col("upto") > F.col("room")).groupBy(F.col("s").alias("cut_source")).agg(
            F.min("bin").alias("stop"), F.min_by(F.col("room") - F.col("upto") + F.col("words"), "bin").alias("gap"))
        span = stored(room.join(cut, F.col("s").eqNullSafe(F.col("cut_source")), "left").drop("cut_source"), "mix-spans")
        spans.append(span.drop("gap"))
        edges = span.where(F.col("stop").isNotNull()).select(F.col("s").alias("cut_source"), "stop", "gap")
        edge = fitting.join(small_side(edges), F.col("s").eqNullSafe(F.col("cut_source")) & (F.col("bin") == F.col("stop"))) \
            .groupBy("_mix_source", "_mix_id", "_mix_size", "rank", "gap").agg(F.count("*").alias("repeats"))
        taken = stored(edge.groupBy("_mix_source").applyInPandas(_fill, single), "mix-edge")
        chosen.append(taken.drop("words"))
        filled = taken.groupBy("_mix_source").agg(F.sum("words").alias("filled"))
        left = F.col("gap") - F.coalesce("filled", F.lit(0))
        room = stored(edges.join(filled, F.col("cut_source").eqNullSafe(F.col("_mix_source")), "left").where(left > 0).select(
            F.col("cut_source").alias("s"), (F.col("stop") + 1).alias("start"), left.alias("room")), "mix-room")
        if room.isEmpty():
            break
        rows = fitting.select(*columns)
    return reduce(DataFrame.union, spans), reduce(DataFrame.union, chosen).toDF("c_id", "c_source", "c_size")


def with_copies(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES,
                seed: int = 7) -> DataFrame:
    """Add to every document how often the mix takes it.

    Reads doc_id, source and text.  Adds _mix_size (words of the text), _mix_source_size,
    _mix_target (of the source, in words) and _mix_copies.  Null texts and texts without
    words have size 0.  Documents without a source are one source.  Rows that agree in
    doc_id, source and size are taken or left together.  The same input gives the same mix.
    """
    # The documents' own columns stay within one, so that none meets a column added here.
    sized = documents.select(F.struct("*").alias("_mix_row"), word_count(F.col("text")).alias("_mix_size"),
                             F.col("doc_id").alias("_mix_id"), F.col("source").alias("_mix_source"))
    slim = stored(sized.select("_mix_id", "_mix_source", "_mix_size"), "mix-sizes")
    per_source = slim.groupBy(F.col("_mix_source").alias("source")).agg(
        F.sum("_mix_size").alias("size"), F.count("*").alias("documents"))
    rate = F.coalesce(F.try_divide("target", "size"), F.lit(0.0))
    plan = stored(source_targets(per_source, weights, max_copies).select(
        F.col("source").alias("s"), F.col("size").alias("_mix_source_size"), F.col("target").alias("_mix_target"),
        F.floor(rate).alias("whole"), (F.col("target") - F.floor(rate) * F.col("size")).alias("rest"),
        F.greatest(F.lit(1.0), F.col("size") / F.col("documents")).alias("mean_size"),
        F.ceil(F.col("documents") / BIN_DOCUMENTS).alias("bins")), "mix-plan")

    def ranked(rows: DataFrame, plan: DataFrame) -> DataFrame:
        rows = rows.join(small_side(plan), F.col("_mix_source").eqNullSafe(F.col("s")))
        rows = rows.withColumn("rank", _rank(F.col("_mix_size"), F.col("mean_size"), seed))
        return rows.withColumn("bin", F.floor(F.col("rank") * F.col("bins")))

    room = stored(plan.select("s", F.lit(0).cast("long").alias("start"), F.round("rest").cast("long").alias("room"))
                  .where(F.col("room") > 0), "mix-room")
    spans, chosen = _drawn(ranked(slim, plan).select(*slim.columns, "rank", "bin"), room)
    spans = spans.groupBy(F.col("s").alias("span_source")).agg(F.collect_list(F.struct("start", "stop", "room")).alias("spans"))
    plan = stored(plan.join(spans, F.col("s").eqNullSafe(F.col("span_source")), "left").drop("span_source"), "mix-cuts")
    chosen = stored(chosen.withColumn("chosen", F.lit(1)), "mix-chosen")
    full = ranked(sized, plan).join(small_side(chosen), F.col("_mix_id").eqNullSafe(F.col("c_id"))
                                    & F.col("_mix_source").eqNullSafe(F.col("c_source"))
                                    & (F.col("_mix_size") == F.col("c_size")), "left")
    inside = F.exists("spans", lambda x: (F.col("bin") >= x["start"]) & (x["stop"].isNull() | (F.col("bin") < x["stop"]))
                      & (F.col("_mix_size") <= x["room"]))
    extra = F.when(inside, 1).otherwise(F.coalesce("chosen", F.lit(0)))
    return full.withColumn("_mix_copies", (F.col("whole") + extra).cast("int")) \
        .select("_mix_row.*", "_mix_size", "_mix_source_size", "_mix_target", "_mix_copies")


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with its own columns."""
    mixed = with_copies(documents, weights, max_copies).where(F.col("_mix_copies") > 0)
    return mixed.withColumn("_mix_copy", F.explode(F.sequence(F.lit(1), F.col("_mix_copies")))).select(*documents.columns)
