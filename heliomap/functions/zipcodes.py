"""ZIP code normalization as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zip5(raw) -> Column:
    """Five-digit ZIP used for gazetteer lookups, or null when the text is no ZIP.

    The text is trimmed of white space, a trailing ``-dddd`` (ZIP+4) suffix is cut,
    and one to five digits are left-padded with zeros.  Anything else is null, so
    ``lpad`` never truncates a longer value.
    """
    raw = _as_col(raw)
    trimmed = F.regexp_replace(raw, r"^\s+|\s+$", "")
    base = F.regexp_replace(trimmed, r"-[0-9]{4}$", "")
    return F.when(base.rlike(r"^[0-9]{1,5}$"), F.lpad(base, 5, "0"))
