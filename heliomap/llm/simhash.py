"""Near-duplicates by SimHash fingerprints and deletion variants.

A 64-bit fingerprint is the bitwise majority over the hashes of a text's word shingles.
To find all fingerprints within three bits without comparing all pairs, a fingerprint is
cut into two 32-bit halves: of at most three differing bits, one half holds at most one.
Each half is indexed 32 times, every time with another bit left out, so two halves that
differ in one bit or none share a variant.  Variants are joined on equality and every
match is verified on the full fingerprint.  Equal fingerprints are one node throughout,
so copies of a text never form pairs.

Texts from one template can share a half and differ widely in the other.  Where a half is that
common, its variants are split by the other half in the same way: of its two quarters, one
again differs by at most one bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..functions.frames import join_side, small_side, stored

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
HALF = 32
QUARTER = 16
DENSE_HALF = 500  # a half that more fingerprints share has its variants split further
_SUM_BLOCK = 255  # so many bits add up in one byte


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a whole text, 0 for a text without words.

    A-Z is lower-cased, words are split at ASCII white space, and every shingle counts as
    often as it occurs.  A text with fewer words than ``width`` is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    if len(words) <= width:
        hashes = np.array([digest(joined, SEED)], np.uint64)
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = [0, *ends[:-width].tolist()]
        stops = (ends[width - 1:] - 1).tolist()
        hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, stops)), np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _SUM_BLOCK):
        part = hashes[at:at + _SUM_BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.uint8)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint_column(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a text column as bigint."""
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, width) for t in texts], dtype="int64")

    return F.pandas_udf(hashed, "long")(text)


def deletion_variants(fingerprints: DataFrame, *others: str) -> DataFrame:
    """64 rows (variant, fp) per fingerprint: each half without each of its bits.  Named other columns stay.

    The variant holds the left-out bit's number above the half's other bits.
    """
    variants = [half.bitwiseAND(F.lit(~(1 << bit))).bitwiseOR(F.lit((side * HALF + bit) << HALF))
                for side, half in enumerate(_halves()) for bit in range(HALF)]
    return fingerprints.select(F.explode(F.array(*variants)).alias("variant"), "fp", *others)


def _halves() -> tuple[Column, Column]:
    return F.col("fp").bitwiseAND(F.lit((1 << HALF) - 1)), F.shiftrightunsigned("fp", HALF)


def _common_variants(fingerprints: DataFrame) -> DataFrame:
    """The variants of every half that more than DENSE_HALF fingerprints share."""
    low, high = _halves()
    side = F.explode(F.array(F.struct(F.lit(0).alias("side"), low.alias("half")), F.struct(F.lit(1).alias("side"), high.alias("half"))))
    common = fingerprints.select(side.alias("h")).groupBy("h.side", "h.half").count().where(F.col("count") > DENSE_HALF)
    whole = F.when(F.col("side") == 0, F.col("half")).otherwise(F.shiftleft("half", HALF)).alias("fp")
    variants = deletion_variants(common.select(whole, "side"), "side")
    return variants.where(F.shiftright("variant", HALF + 5) == F.col("side")).select("variant").distinct()


def _split_common(variants: DataFrame, common: DataFrame) -> DataFrame:
    """Add ``part``: 0 for ordinary variants; common ones get a row for each variant of the other half's quarters."""
    low, high = _halves()
    other = F.when(F.shiftright("variant", HALF + 5) == 0, high).otherwise(low)
    quarters = other.bitwiseAND(F.lit((1 << QUARTER) - 1)), F.shiftright(other, QUARTER)
    parts = [quarter.bitwiseAND(F.lit(~(1 << bit))).bitwiseOR(F.lit((1 + side * QUARTER + bit) << QUARTER))
             for side, quarter in enumerate(quarters) for bit in range(QUARTER)]
    marked = variants.join(small_side(common.withColumn("common", F.lit(True))), "variant", "left")
    return marked.select("variant", "fp", F.explode(F.when(F.col("common"), F.array(*parts)).otherwise(F.array(F.lit(0).cast("long")))).alias("part"))


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """All pairs (src, dst) of different fingerprints that differ in at most ``max_bits`` bits.

    ``fingerprints`` has a column ``fp`` of distinct values; ``max_bits`` is 3 at most.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves with one free bit cover at most three differing bits")
    variants, keys = deletion_variants(fingerprints), ["variant"]
    common = stored(_common_variants(fingerprints), "common-halves")
    if not common.isEmpty():
        variants, keys = _split_common(variants, common), ["variant", "part"]
    a, b = variants.withColumnRenamed("fp", "src"), variants.withColumnRenamed("fp", "dst")
    differing = F.col("src").bitwiseXOR(F.col("dst"))
    # A pair meets in one variant of a half that differs in one bit, and in all 32 of a half
    # that is equal, of which only the first counts.
    within = F.expr("""
        case when variant < shiftleft(32L, 32) then (src ^ dst) & 4294967295L
             else shiftrightunsigned(src ^ dst, 32) end
        in (shiftleft(1L, cast(shiftright(variant, 32) & 31 as int)),
            if(shiftright(variant, 32) & 31 = 0, 0L, -1L))""")
    # 64 variants a fingerprint are too many to send to every executor.
    return a.join(b.hint("merge"), keys).where((F.col("src") < F.col("dst")) & (F.bit_count(differing) <= max_bits) & within) \
        .select("src", "dst").distinct()


def near_duplicate_groups(documents: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of every document: (doc_id, text_hash, fp, component_id).

    Two documents belong to one group if a chain of fingerprints within ``max_bits`` bits
    connects them; ``component_id`` is the group's smallest doc_id.  Null and empty texts
    have fingerprint 0 and are linked like any other.  A group whose ids are all null has a
    null component_id.  Repeated rows stay repeated.
    """
    marked = stored(documents.select("doc_id", F.xxhash64("text").alias("text_hash"),
                                     fingerprint_column(F.col("text"), width).alias("fp")), "simhash")
    nodes = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    n_nodes = nodes.count()
    labels = connected_components(nodes.select(F.col("fp").alias("id")), fingerprint_links(nodes.select("fp"), max_bits))
    named = nodes.join(join_side(labels.withColumnRenamed("id", "fp"), n_nodes), "fp")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = named.join(join_side(smallest, n_nodes), "component").select("fp", "component_id")
    return marked.join(join_side(ids, n_nodes), "fp").select("doc_id", "text_hash", "fp", "component_id")


def drop_near_duplicates(documents: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one document of every group, the one with the smallest doc_id.

    Of rows that repeat this doc_id within the group, the one with the smallest text hash
    stays, once.  All columns are kept.
    """
    key = "_simhash_row"
    row_key = F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("null")), F.col("text_hash").cast("string"))
    groups = near_duplicate_groups(documents, width, max_bits)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))) \
        .groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fp")).alias("fp")) \
        .agg(F.first("doc_id").alias("doc_id"), F.min("text_hash").alias("text_hash")).select(row_key.alias(key))
    rows = documents.withColumn("_simhash_text", F.xxhash64("text")).withColumn(
        key, F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("null")), F.col("_simhash_text").cast("string")))
    return rows.join(small_side(stored(kept, "kept-documents")), key).dropDuplicates([key]).select(*documents.columns)
