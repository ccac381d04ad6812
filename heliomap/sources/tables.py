"""Readers for the input tables, with the column check done up front."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` below ``base_dir`` (a Parquet file or folder)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, *paths: str, required: dict | None = None,
                 table: str = "input", columns: tuple[str, ...] | None = None) -> DataFrame:
    """Read Parquet paths or globs, local or on object storage, and check columns.

    ``columns`` limits both the check and the projection, so the scan reads only
    those columns.
    """
    df = spark.read.parquet(*paths)
    if required is not None:
        schemas.check_columns(df, required, table, columns)
    if columns is not None:
        df = df.select(*columns)
    return df


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: tuple[str, ...] | None = None) -> DataFrame:
    """Read one of the known input tables from ``base_dir`` with its column check."""
    return scan_parquet(spark, table_path(base_dir, name), required=schemas.TABLES[name],
                        table=name, columns=columns)


def read_outlines(spark: SparkSession, base_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """The roof planes for jobs that parse their outlines, which takes far longer than reading them.

    One row group is read by one task.  A table of fewer row groups than cores is dealt
    out evenly, so that all cores parse; a larger one stays where it lies.
    """
    planes = read_table(spark, base_dir, "roof_planes", columns)
    cores = spark.sparkContext.defaultParallelism
    return planes if planes.rdd.getNumPartitions() >= cores else planes.repartition(cores)


def directory_year_suffix(year: int) -> str:
    """The two-digit suffix that names a year's rooftop delivery directories."""
    return f"{int(year) % 100:02d}"


def in_directory_years(years) -> F.Column:
    """Rows whose ``source_dir`` ends in '_' plus a year's last two digits."""
    suffixes = sorted({directory_year_suffix(y) for y in years})
    # Suffix tests reach the Parquet reader, a regular expression would not.
    return reduce(or_, (F.col("source_dir").endswith(f"_{s}") for s in suffixes), F.lit(False))


def scan_years(roof_planes: DataFrame, years) -> DataFrame:
    """Roof planes delivered in the directories of the given years."""
    return roof_planes.where(in_directory_years(list(years)))


def load_rooftop_year(spark: SparkSession, base_dir: str, year: int) -> DataFrame:
    """One year's roof planes, chosen by delivery directory, with the eight market
    columns; the geometry is never read."""
    planes = read_table(spark, base_dir, "roof_planes",
                        columns=schemas.MARKET_ROOF_COLUMNS + ("source_dir",))
    return scan_years(planes, [year]).select(*schemas.MARKET_ROOF_COLUMNS)
