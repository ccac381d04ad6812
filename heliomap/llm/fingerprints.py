"""Bottom-k sketches of word shingles.

A sketch is the sorted array of the k smallest distinct hashes of a text's shingles.  It
stands for the whole text: sketches of parts merge into the sketch of the union, and two
sketches estimate how much their texts resemble each other, how much of one the other
contains, and how many distinct shingles a text has.  Everything is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import WORD, bind, window_hashes

SKETCH_SIZE = 128
SHINGLE_WORDS = 5


def sketch(text: Column, k: int = SKETCH_SIZE, width: int = SHINGLE_WORDS) -> Column:
    """The k smallest distinct shingle hashes in ascending order.

    A text with fewer words than ``width`` is one shingle; null and texts without words
    have an empty sketch.  White space does not matter, letter case does.
    """
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)
    return F.slice(F.sort_array(F.array_distinct(window_hashes(words, width))), 1, k)


def merge(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of two texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the union's shingles that both texts hold, from 0 to 1.

    Looks at the k smallest hashes of the union and counts those in both sketches.  Two
    empty sketches are alike (1), an empty and another one are not (0).
    """
    both = bind(merge(a, b, k), lambda u: F.try_divide(F.size(F.array_intersect(u, F.array_intersect(a, b))), F.size(u)))
    return F.coalesce(both, F.lit(1.0))


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below k.

    Hashes spread evenly, so the k-th smallest tells how densely they lie.
    """
    position = (F.get(a, F.lit(k - 1)).cast("double") + float(1 << 63)) / float(1 << 64)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / position)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first text's shingles that the second holds; 1 for an empty first text."""
    union = distinct_shingles(merge(a, b, k), k)
    share = F.try_divide(resemblance(a, b, k) * union, distinct_shingles(a, k))
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), share))


def encode(a: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits per hash, packed in base 64."""
    packed = F.unhex(F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), ""))
    return F.regexp_replace(F.base64(packed), "[\r\n]", "")


def merged_sketches(parts: DataFrame, key: str, column: str, k: int = SKETCH_SIZE) -> DataFrame:
    """One sketch per key from any number of parts: (key, column).

    Hashes are made distinct and ranked per key, so no key's sketches meet in one array.
    Keys whose sketches are all empty or null are left out.
    """
    hashes = parts.select(key, F.explode(column).alias("_hash")).distinct()
    smallest = hashes.withColumn("_rank", F.row_number().over(Window.partitionBy(key).orderBy("_hash"))).where(F.col("_rank") <= k)
    return smallest.groupBy(key).agg(F.sort_array(F.collect_list("_hash")).alias(column))
