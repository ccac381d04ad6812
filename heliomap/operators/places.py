"""Spellings of one city brought together under its gazetteer name.

Two texts within d edits of each other become equal if at most d characters are left out of
each.  Names and candidates are therefore joined on (state, text with up to d characters left
out), and only the pairs that meet are measured, instead of all pairs of a state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def name_form(name: Column) -> Column:
    """A name in lower case, trimmed, each run of white space made one space."""
    return F.trim(F.regexp_replace(F.lower(name), r"\s+", " "))


def shortened(text: Column, max_deletions: int) -> Column:
    """The text and all texts that leaving out up to ``max_deletions`` characters makes of it."""
    without = lambda v: F.transform(F.filter(F.sequence(F.lit(0), F.length(v)), lambda i: i > 0),
                                    lambda i: F.concat(F.substr(v, F.lit(1), i - 1), F.substr(v, i + 1)))
    found = F.array(text)
    for _ in range(max_deletions):
        found = F.array_distinct(F.concat(found, F.flatten(F.transform(found, without))))
    return found


def city_spelling_groups(roof_planes: DataFrame, zip_gazetteer: DataFrame, max_distance: int = 2) -> DataFrame:
    """Every raw (state, city) with the gazetteer name it is a spelling of: state, city, place, distance, n_planes.

    The place is the state's gazetteer name with the fewest edits, at most ``max_distance``, ties going to the smaller
    text.  Without one it is the city's own form and the distance is null.
    """
    names = roof_planes.where(F.col("city").isNotNull()).groupBy("state", "city").agg(F.count("*").alias("n_planes")) \
        .withColumn("form", name_form(F.col("city")))
    places = zip_gazetteer.select("state", name_form(F.col("city")).alias("place")).distinct()
    short = lambda df, name: df.select("state", name, F.explode(shortened(F.col(name), max_distance)).alias("short"))
    pairs = short(names.select("state", "form").distinct(), "form").join(short(places, "place"), ["state", "short"]) \
        .select("state", "form", "place").distinct().withColumn("distance", F.levenshtein("form", "place"))
    best = pairs.where(F.col("distance") <= max_distance).groupBy("state", "form").agg(F.min(F.struct("distance", "place")).alias("best"))
    return names.join(best, ["state", "form"], "left").select(
        "state", "city", F.coalesce("best.place", "form").alias("place"), "best.distance", "n_planes")


# SQL (DuckDB) stating the result by comparing all pairs of a state; the test suite compares it.
_FORM = "trim(regexp_replace(lower(city), '\\s+', ' ', 'g'))"
CITY_SPELLING_GROUPS_SQL = f"""
WITH n AS (SELECT state, city, {_FORM} AS form, count(*) AS n_planes FROM roof_planes WHERE city IS NOT NULL GROUP BY ALL),
g AS (SELECT DISTINCT state, {_FORM} AS place FROM zip_gazetteer),
b AS (SELECT n.state, n.city, min((levenshtein(form, place), place)) AS best
      FROM n JOIN g USING (state) WHERE levenshtein(form, place) <= 2 GROUP BY ALL)
SELECT state, city, coalesce(best[2], form) AS place, best[1]::INTEGER AS distance, n_planes FROM n LEFT JOIN b USING (state, city)"""
