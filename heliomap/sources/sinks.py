"""Writers: year-partitioned Parquet datasets and relational tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

WRITE_MODES = ("errorifexists", "replace", "append")


def existing_years(spark: SparkSession, path: str) -> set[int]:
    """Years already present in a dataset partitioned by ``year`` (empty if none).

    Only the partition column is selected, so Spark answers from file listing and
    footers; the result is bounded by the number of years.
    """
    try:
        df = spark.read.parquet(path)
    except AnalysisException:
        return set()
    if "year" not in df.columns:
        return set()
    return {int(r[0]) for r in df.select("year").distinct().collect() if r[0] is not None}


def write_annual_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                         years=None) -> None:
    """Write ``df`` as Parquet partitioned by ``year``.

    * ``errorifexists`` (default): fail if any year being written already exists;
    * ``replace``: replace exactly the years being written (dynamic partition
      overwrite), leaving every other year untouched;
    * ``append``: add files to the years.

    ``years`` names the years being written when the caller knows them; otherwise
    they are read from ``df``.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, got {mode!r}")
    spark = df.sparkSession
    if mode == "errorifexists":
        present = existing_years(spark, path)
        if present:
            wanted = set(int(y) for y in years) if years is not None else {
                int(r[0]) for r in df.select("year").distinct().collect() if r[0] is not None}
            clash = sorted(present & wanted)
            if clash:
                raise FileExistsError(f"years {clash} already exist at {path}; ask for replacement")
        writer = df.write.mode("append")
    elif mode == "replace":
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = df.write.mode("append")
    # Each task writes the years it holds; no shuffle is added before the write.
    writer.partitionBy("year").parquet(path)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict[str, str] | None = None, batch_size: int = 10000,
               num_partitions: int | None = None) -> None:
    """Write a table to a relational database over JDBC.

    Spark creates the table when it is absent; ``append`` (the default) adds rows
    and ``overwrite`` replaces the table.  Every task opens its own connection and
    inserts in batches of ``batch_size``; ``num_partitions`` caps the number of
    concurrent connections.  Credentials come from ``properties`` (user,
    password, driver).
    """
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table) \
        .option("batchsize", str(int(batch_size))).mode(mode)
    if num_partitions is not None:
        writer = writer.option("numPartitions", str(int(num_partitions)))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def read_jdbc(spark: SparkSession, url: str, table: str,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read a relational table back over JDBC."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def write_market_table(df: DataFrame, table: str = "solar_power", mode: str = "append",
                       url: str | None = None, properties: dict[str, str] | None = None) -> None:
    """Store a market result in table ``table``: over JDBC when ``url`` is given,
    otherwise as a table of the session's catalog.  Appends by default."""
    if url is not None:
        write_jdbc(df, url, table, mode, properties)
        return
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    df.write.mode(mode).format("parquet").saveAsTable(table)


def with_year(df: DataFrame, year: int) -> DataFrame:
    """Stamp a constant ``year`` column."""
    return df.withColumn("year", F.lit(int(year)).cast("int"))
