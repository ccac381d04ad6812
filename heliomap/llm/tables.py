"""Helpers shared by the text operators: words and tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of characters other than the six ASCII white space characters.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it.

    Catalyst copies an expression into every place that refers to it, and inside
    array functions it is then computed again for each element.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def window_hashes(words: Column, width: int) -> Column:
    """64-bit hashes of all runs of ``width`` words; a shorter text is one run, an empty one has none."""
    def hashed(each: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(each) - (width - 1), F.lit(1)))
        return F.when(F.size(each) == 0, F.array().cast("array<bigint>")) \
            .otherwise(F.transform(starts, lambda i: F.xxhash64(F.slice(each, i, width))))

    return bind(F.transform(words, lambda w: F.xxhash64(w)), hashed)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """One table of the input folder."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")
