"""Required columns of the input tables.

Every reader checks the required columns and their types before any row is read,
and passes extra columns through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

IRRADIANCE_FILES = {
    "year": T.IntegerType(),
    "scale_factor": T.DoubleType(),
    "n_steps": T.IntegerType(),
}

ZIP_GAZETTEER = {
    "zip": T.StringType(),
    "city": T.StringType(),
    "state": T.StringType(),
    "latitude": T.DoubleType(),
    "longitude": T.DoubleType(),
}

GRID_SITES = {
    "site_id": T.LongType(),
    "latitude": T.DoubleType(),
    "longitude": T.DoubleType(),
}

GHI_SERIES = {
    "site_id": T.LongType(),
    "year": T.IntegerType(),
    "delivered_at": T.TimestampType(),
    "ghi": T.ArrayType(T.ShortType()),
}

ROOF_PLANES = {
    "gid": T.LongType(),
    "bldg_fid": T.LongType(),
    "year": T.IntegerType(),
    "zip": T.StringType(),
    "city": T.StringType(),
    "state": T.StringType(),
    "footprint_m2": T.DoubleType(),
    "flatarea_m2": T.DoubleType(),
    "slopearea_m2": T.DoubleType(),
    "the_geom_4326": T.StringType(),
    "source_dir": T.StringType(),
}

# The eight rooftop columns the ZIP market needs; the geometry is never read.
MARKET_ROOF_COLUMNS = ("bldg_fid", "footprint_m2", "slopearea_m2", "flatarea_m2",
                       "zip", "city", "state", "year")

TABLES = {
    "irradiance_files": IRRADIANCE_FILES,
    "zip_gazetteer": ZIP_GAZETTEER,
    "grid_sites": GRID_SITES,
    "ghi_series": GHI_SERIES,
    "roof_planes": ROOF_PLANES,
}


def _same_type(actual: T.DataType, expected: T.DataType) -> bool:
    if isinstance(expected, T.ArrayType):
        return isinstance(actual, T.ArrayType) and _same_type(actual.elementType, expected.elementType)
    if isinstance(expected, T.TimestampType):
        return isinstance(actual, (T.TimestampType, T.TimestampNTZType))
    return type(actual) is type(expected)


def check_columns(df: DataFrame, required: dict[str, T.DataType], table: str = "input",
                  columns: tuple[str, ...] | None = None) -> DataFrame:
    """Raise ``ValueError`` naming every missing or mistyped required column."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    wanted = required if columns is None else {c: required[c] for c in columns}
    problems = []
    for name, dtype in wanted.items():
        if name not in fields:
            problems.append(f"missing column {name}")
        elif not _same_type(fields[name], dtype):
            problems.append(f"column {name} is {fields[name].simpleString()}, expected {dtype.simpleString()}")
    if problems:
        raise ValueError(f"{table}: " + "; ".join(problems))
    return df
