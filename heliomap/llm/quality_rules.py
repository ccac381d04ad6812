"""Quality rules: a table of thresholds compiled into one Spark projection.

A rule bounds one measured quantity of a text.  All measurements and all rules become a
single nested expression, so a text is split once and read once, without user functions
and without a shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import WORD, bind, window_hashes

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = ("the of and to in is that it for was with as on be at by this from are or "
              "der die das und ist von zu den mit im ein eine nicht sich auf für dem des "
              "le la les de des et est un une du que qui dans pour au en sur pas par "
              "el los las y del se no con una su al lo como es").split()
# Signs that may stand before or after a word.
PUNCTUATION = ".,;:!?¡¿…\"'“”„‘’‚«»()[]{}*_-–—"


class Rule(NamedTuple):
    """Texts pass while ``low <= metric <= high``."""

    name: str
    metric: str
    low: float
    high: float


RULES = (
    Rule("word_length", "mean_word_length", 2.0, 15.0),
    Rule("symbols", "symbol_ratio", 0.0, 0.06),
    Rule("capitals", "capital_ratio", 0.0, 0.5),
    Rule("stop_words", "stop_word_ratio", 0.04, 1.0),
    Rule("repeated_lines", "duplicate_line_ratio", 0.0, 0.5),
)


def _repeated_words(words: Column, width: int = WINDOW_WORDS) -> Column:
    """Words inside windows of ``width`` words that the text holds twice or more.

    Windows are compared by 64-bit hashes.  Only texts in which some hash repeats are
    sorted: neighbours with equal hashes give the positions, and each position adds the
    words up to the next one, ``width`` at most.
    """
    hashes = window_hashes(words, width)

    def covered(h: Column) -> Column:
        pairs = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        repeated = lambda s: F.filter(s, lambda x, i: F.coalesce(
            (x["h"] == F.get(s, i + 1)["h"]) | (x["h"] == F.get(s, i - 1)["h"]),
            x["h"] == F.get(s, i + 1)["h"], x["h"] == F.get(s, i - 1)["h"], F.lit(False)))
        places = bind(pairs, lambda s: F.sort_array(F.transform(repeated(s), lambda x: x["i"])))
        steps = bind(places, lambda p: F.transform(
            p, lambda x, i: F.least(F.lit(width), F.coalesce(F.get(p, i + 1) - x, F.lit(width)))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    some = bind(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))
    return F.when(F.size(words) > width, some).otherwise(F.lit(0))


def _measures(text: Column) -> Column:
    """All counts of one text as a struct."""
    def counted(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
        duplicates = bind(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup")))
        left_after = lambda kept: F.length(F.regexp_replace(text, kept, ""))
        return F.struct(
            F.size(words).cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            left_after(r"[^#*$%&|<>]+").cast("long").alias("n_symbols"), duplicates.alias("lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"), left_after(r"[^\p{Lu}]+").alias("n_capitals"),
            F.size(F.filter(words, lambda w: F.lower(F.btrim(w, F.lit(PUNCTUATION))).isin(STOP_WORDS))).alias("n_stop_words"))

    return bind(F.regexp_extract_all(text, F.lit(WORD), 0), counted)


def apply_quality_rules(documents: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = MIN_WORDS,
                        max_repeat_percent: int = MAX_REPEAT_PERCENT) -> DataFrame:
    """Counts and verdict of every document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept and failed_rules (names, in the order of the table).  A document is
    kept if it has ``min_words`` words, not too many of them in repeated passages, and
    passes every rule.  Null and empty texts have no words and are not kept.
    """
    names = {"mean_word_length", "symbol_ratio", "capital_ratio", "stop_word_ratio", "duplicate_line_ratio"}
    if unknown := {r.metric for r in rules} - names:
        raise ValueError(f"unknown metrics: {sorted(unknown)}")
    m = F.col("_measures")
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    metrics = {
        "mean_word_length": share(m["word_chars"], m["n_words"]),
        "symbol_ratio": share(m["n_symbols"], m["word_chars"]),
        "capital_ratio": share(m["n_capitals"], m["word_chars"]),
        "stop_word_ratio": share(m["n_stop_words"], m["n_words"]),
        "duplicate_line_ratio": share(m["lines"]["n_dup"], m["lines"]["n_lines"]),
    }
    failed = F.array_compact(F.array(*[F.when(~metrics[r.metric].between(r.low, r.high), F.lit(r.name)) for r in rules])) \
        if rules else F.array().cast("array<string>")
    base_failed = (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > max_repeat_percent * m["n_words"])
    return documents.select("doc_id", _measures(F.coalesce("text", F.lit(""))).alias("_measures")).select(
        "doc_id", m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"), m["n_symbols"].alias("n_symbols"),
        m["lines"]["n_dup"].cast("long").alias("n_dup_lines"), m["n_repeat_words"].alias("n_repeat_words"),
        base_failed.alias("base_failed"), failed.alias("failed_rules")) \
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
