"""Reader of a yearly time x site irradiance matrix, from any storage that Spark reads.

A year's folder holds

* ``attributes.json``: one object with ``n_sites`` (the matrix width) and ``scale_factor``;
* ``sites/``: Parquet records of the sites, with their column in the matrix as ``position``;
* ``ghi/``: the matrix cut into blocks of neighbouring sites.  A block is an ``.npy`` file of
  all time steps x its sites, named for its first site's position (``3000.npy``).

Each task reads whole blocks and sums them over time, so only one total per site leaves
it.  A block must fit a task's memory: 1,000 sites of half-hourly readings take 35 MB.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _block_totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sum every site's column of each block over all time steps."""
    for batch in batches:
        for first, content in zip(batch["first"], batch["content"]):
            totals = np.load(io.BytesIO(content), allow_pickle=False).sum(axis=0, dtype=np.int64)
            yield pd.DataFrame({"position": first + np.arange(len(totals)), "total": totals})


def scan_matrix(spark: SparkSession, path: str, year: int, fields: Iterable[str]) -> DataFrame:
    """Annual total per site of one year's matrix: (*fields, ghi, year).

    ``fields`` names the site records' fields to keep, of any type; they are copied
    unchanged.  ghi is the site's sum over time, divided by the scale factor.  Raises
    ValueError, before any block is read, if the number of records differs from the
    matrix width or the scale factor is not positive.  A site whose block is missing
    fails the query when it runs.
    """
    attributes = spark.read.schema("n_sites long, scale_factor double").json(f"{path}/attributes.json").first()
    records = spark.read.parquet(f"{path}/sites")
    n_records = records.count()
    if attributes is None or n_records != attributes.n_sites:
        raise ValueError(f"{path}: {n_records} site records for a matrix of {attributes and attributes.n_sites} sites")
    if not (attributes.scale_factor or 0) > 0:
        raise ValueError(f"{path}: scale factor {attributes.scale_factor} is not positive")
    blocks = spark.read.format("binaryFile").option("pathGlobFilter", "*.npy").load(f"{path}/ghi")
    first = F.regexp_extract("path", r"(\d+)\.npy$", 1).cast("long").alias("first")
    totals = blocks.select(first, "content").mapInPandas(_block_totals, "position long, total long")
    total = F.coalesce("total", F.raise_error(F.concat(F.lit(f"{path}: no block for site "), F.col("position").cast("string"))).cast("long"))
    return records.join(totals, "position", "left").select(
        *fields, (total / F.lit(attributes.scale_factor)).alias("ghi"), F.lit(int(year)).alias("year"))
