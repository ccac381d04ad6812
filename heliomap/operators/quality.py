"""Checks that set rows aside with a reason instead of failing a job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def site_reason(lat="latitude", lon="longitude") -> F.Column:
    """Why a site cannot be placed on the map, or null: 'missing', 'nan' or
    'out_of_range', the first that applies."""
    la, lo = F.col(lat), F.col(lon)
    return (F.when(la.isNull() | lo.isNull(), "missing")
            .when(F.isnan(la) | F.isnan(lo), "nan")
            .when(~la.between(-90.0, 90.0) | ~lo.between(-180.0, 180.0), "out_of_range"))


def quarantine_grid_sites(grid_sites: DataFrame) -> DataFrame:
    """Every site with the reason it is rejected, null when it can be placed."""
    return grid_sites.select("site_id", "latitude", "longitude", site_reason().alias("reason"))


def write_quarantine(df: DataFrame, path: str) -> DataFrame:
    """Write accepted rows (null ``reason``) to ``path/accepted=true`` and rejected rows to
    the quarantine table ``path/accepted=false``, in one pass, and return all rows read back."""
    df.withColumn("accepted", F.col("reason").isNull()).write.partitionBy("accepted").parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


# SQL (DuckDB) stating the result above; the test suite compares it.
QUARANTINE_GRID_SITES_SQL = """
SELECT site_id, latitude, longitude,
       CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
            WHEN isnan(latitude) OR isnan(longitude) THEN 'nan'
            WHEN NOT (latitude BETWEEN -90 AND 90) OR NOT (longitude BETWEEN -180 AND 180) THEN 'out_of_range'
       END AS reason
FROM grid_sites"""
