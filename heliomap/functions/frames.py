"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_run_dir

# A stored table of at most this many narrow rows (some MB) is sent to every executor.
BROADCAST_ROWS = 100_000


def with_settled(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a costly column that later filters use as it is.

    Catalyst moves a filter below the projections that compute its columns and then
    repeats their expressions inside the filter, once per reference.  A generator (each
    row explodes into itself) stops the filter above the computed column.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the cluster's shared folder and read it back.

    Later steps start from the written rows: a lost executor repeats only its own
    tasks, and rows computed once are not computed again by each use.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_side(table: DataFrame, rows: int) -> DataFrame:
    """Mark a table of at most so many rows for broadcast if they are few, and otherwise for a join by shuffling.

    Left alone, Spark guesses a table's size from compressed files and does not see that
    exploded rows multiply, so it may collect millions of rows on the driver.
    """
    return F.broadcast(table) if rows <= BROADCAST_ROWS else table.hint("merge")


def small_side(table: DataFrame) -> DataFrame:
    """Mark a stored table for broadcast or for a join by shuffling, as its row count demands."""
    return join_side(table, table.count())
