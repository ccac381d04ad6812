"""Shards of nearly equal size from indivisible groups, by Karmarkar-Karp differencing.

Documents with equal texts form a group that stays in one shard.  Differencing starts with
one partial partition per group and repeatedly combines the two with the largest spread
between their shards, the fullest shard of one with the emptiest of the other, until one
partition is left.

One task cannot hold all groups of a large corpus, so small groups are first combined into
piles, in blocks of bounded size and by the same method, again and again until few enough
are left.  Groups large enough to matter by themselves are never piled up.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.frames import small_side, stored

SHARDS = 16
BLOCK_ITEMS = 20_000   # items combined in one task or, at the end, on the driver
SLOT_ROWS = 20_000     # rows numbered in one task


def balanced_parts(sizes: list[int], parts: int) -> list[int]:
    """The part of each item, chosen by largest differencing so that part sums are near equal."""
    heap = [(-size, i, (size,) + (0,) * (parts - 1), (i,) + (None,) * (parts - 1)) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    made = len(heap)
    while len(heap) > 1:
        _, _, sums, items = heapq.heappop(heap)
        _, _, other_sums, other_items = heapq.heappop(heap)
        joined = sorted(((a + b, j) for j, (a, b) in enumerate(zip(sums, reversed(other_sums)))), reverse=True)
        merged = [(x, y) if x is not None and y is not None else y if x is None else x
                  for x, y in zip(items, reversed(other_items))]
        least = joined[-1][0]
        heapq.heappush(heap, (least - joined[0][0], made, tuple(s - least for s, _ in joined), tuple(merged[j] for _, j in joined)))
        made += 1
    result = [0] * len(sizes)
    for part, tree in enumerate(heap[0][3] if heap else ()):
        stack = [tree]
        while stack:
            node = stack.pop()
            if isinstance(node, tuple):
                stack.extend(node)
            elif node is not None:
                result[node] = part
    return result


def _pile_up(level: str, parts: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A function that combines one block's items into ``parts`` named piles."""
    def piles(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "key"], ascending=False)
        chosen = balanced_parts(rows["size"].tolist(), parts)
        return pd.DataFrame({"key": rows["key"], "size": rows["size"],
                             "pile": [f"{level}-{rows['block'].iloc[0]}-{p}" for p in chosen]})

    return piles


def assign_groups(groups: DataFrame, shards: int = SHARDS) -> DataFrame:
    """A shard for every group: (key, shard) from one row per group (key string, size long)."""
    total = groups.agg(F.sum("size")).first()[0] or 0
    # At most BLOCK_ITEMS groups can reach this size.
    large = F.col("size") * BLOCK_ITEMS >= F.lit(total)
    levels, items = [], groups
    while (count := items.count()) > 2 * BLOCK_ITEMS:
        blocks, level = -(-count // BLOCK_ITEMS), f"pile-{len(levels)}"

        small = items.where(~large).withColumn("block", F.pmod(F.xxhash64("key", F.lit(level)), F.lit(blocks)))
        piled = stored(small.groupBy("block").applyInPandas(_pile_up(level, shards), "key string, size long, pile string"), "shard-piles")
        levels.append(piled.select("key", "pile"))
        items = stored(items.where(large).select("key", "size").union(
            piled.groupBy("pile").agg(F.sum("size").alias("size"))), "shard-items")
    rows = sorted(((r["key"], r["size"]) for r in items.select("key", "size").collect()), key=lambda r: (-r[1], r[0]))
    parts = balanced_parts([size for _, size in rows], shards)
    found = groups.sparkSession.createDataFrame([(k, p) for (k, _), p in zip(rows, parts)], "key string, shard int")
    for piled in reversed(levels):
        inner = piled.join(found.withColumnRenamed("key", "pile"), "pile").select("key", "shard")
        found = found.union(inner)
    return found


def shard_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and place of every document: (doc_id, size, text_crc32, group_key, shard, slot).

    ``size`` is the text's UTF-8 length plus 1, so that empty documents count too; a null
    text counts as empty.  Documents with equal texts share a shard.  ``slot`` numbers each
    shard's documents from 0 without gaps.  Repeated rows are separate documents.
    """
    text = F.coalesce("text", F.lit(""))
    slim = stored(documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                   F.crc32(text.cast("binary")).alias("text_crc32"), F.md5(text.cast("binary")).alias("group_key")),
                  "shard-documents")
    groups = stored(slim.groupBy(F.col("group_key").alias("key")).agg(F.sum("size").alias("size")), "shard-groups")
    shard_of = assign_groups(groups, shards).withColumnRenamed("key", "group_key")
    chunks = max(1, -(-slim.count() // (SLOT_ROWS * shards)))
    placed = stored(slim.join(shard_of, "group_key").withColumn(
        "chunk", F.pmod(F.xxhash64("doc_id", "size"), F.lit(chunks))), "shard-rows")
    counts = placed.groupBy("shard", "chunk").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("chunk")) - F.col("n")
    starts = stored(counts.select("shard", "chunk", before.alias("before")), "shard-starts")
    place = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("doc_id", "text_crc32")) - 1
    return placed.withColumn("place", place).join(small_side(starts), ["shard", "chunk"]) \
        .select("doc_id", "size", "text_crc32", "group_key", "shard", (F.col("before") + F.col("place")).cast("long").alias("slot"))
