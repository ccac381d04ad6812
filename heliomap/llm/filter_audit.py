"""What each of several filters contributes, whatever their order, kept as a stream.

Every text fails some of the conditions A to E, which is all that an order of filters
needs to know: counters per part of the corpus and set of failed conditions answer for
every order.  A to D follow from the text alone.  E asks whether a smaller doc_id has the same
text, which any later file may change.

Files are processed as micro-batches until none is left.  A keyed state holds each text's
smallest id so far and what that id was counted as.  When a smaller id arrives, the
earlier document's count is taken back and made again with E failed.  About a thousand
texts share one state, as a call into Python for each text would cost more than all other work.  Every micro-batch
adds its changes to the counters in a folder of its own, written again if the batch is
repeated, so a run resumed from its checkpoint counts every document once.

Copies of a text are combined before they meet in one task.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions.frames import stored
from ..streaming.streams import batch_writer, run_to_end
from .tables import WORD, bind

FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
FILES_PER_BATCH = 1000
TEXTS_PER_GROUP = 1000
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
SYMBOLS = "[#$%&*|]"
_LAST_ID = (1 << 63) - 1
_KINDS = ["part", "good", "toxic"]
_ROWS = "text_group long, text_key string, failed int, part string, good boolean, toxic boolean, first_id long, n_first long, n long"
_CHANGES = "part string, good boolean, toxic boolean, failed int, n long"


def failed_conditions(text: Column) -> Column:
    """The conditions among A to D that a text fails, as bits 1, 2, 4 and 8.

    A: fewer than 50 words.  B: under 65% of the words are distinct.  C: capital letters
    A-Z are more than 5% of the characters.  D: the text holds one of # $ % & * |.
    """
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    rest = F.when(100 * capitals > MAX_CAPITAL_PERCENT * F.length(text), 4).otherwise(0) + F.when(text.rlike(SYMBOLS), 8).otherwise(0)
    few = lambda words: F.when(F.size(words) < MIN_WORDS, 1).otherwise(0) \
        + F.when(100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words), 2).otherwise(0)
    return bind(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), few) + rest


def _combine(rows: pd.DataFrame) -> pd.DataFrame:
    """One row per text and kind of document: its smallest id, rows with that id, and all rows."""
    keys = ["text_group", "text_key", "failed", *_KINDS]
    if not rows.duplicated("text_key").any():
        return rows
    least = rows.groupby(keys, sort=False)["first_id"].transform("min")
    rows = rows.assign(n_first=rows["n_first"].where(rows["first_id"] == least, 0))
    return rows.groupby(keys, sort=False, as_index=False).agg({"first_id": "min", "n_first": "sum", "n": "sum"})


def _combined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    yield from map(_combine, batches)


def _changes(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Counter changes that the new documents of a group of texts cause.

    The state maps each text to its smallest id and, per kind, how many rows with that id
    count as the first.
    """
    texts = json.loads(state.get[0]) if state.exists else {}
    counted: Counter[tuple] = Counter()
    for frame in frames:
        columns = [frame[c].tolist() for c in ("text_key", "failed", *_KINDS, "first_id", "n_first", "n")]
        for text, failed, part, good, toxic, first_id, n_first, n in zip(*columns):
            least, first = texts.get(text, (None, []))
            if least is None or first_id < least:
                for *earlier, m in first:
                    counted[*earlier, failed] -= m
                    counted[*earlier, failed + REPEATED] += m
                least, first = first_id, []
            ahead = n_first if first_id == least else 0
            if ahead:
                first.append([part, good, toxic, ahead])
            texts[text] = least, first
            counted[part, good, toxic, failed] += ahead
            counted[part, good, toxic, failed + REPEATED] += n - ahead
    state.update((json.dumps(texts),))
    yield pd.DataFrame([(*kind, n) for kind, n in counted.items() if n], columns=[*_KINDS, "failed", "n"])


def count_failures(documents: DataFrame, labels: DataFrame, out_dir: str, groups: int = 1) -> DataFrame:
    """Run a stream of documents to its end and return the counters.

    ``documents`` is a streaming DataFrame with doc_id, text and source; other columns are not read.  ``labels`` has
    doc_id, quality and toxic.  ``groups`` is the number of states that texts are spread over, one for
    about ``TEXTS_PER_GROUP`` documents.  ``out_dir`` keeps the checkpoint and the changes; running
    again with the same folder and groups goes on with the files that came since.

    Returns part, good, toxic, failed (bits of A to E) and n.  A null text is an empty one, a
    null source is the part ''.  A null doc_id counts as larger than all others.  Rows that
    repeat a doc_id are not smaller than each other, so all of them count as the first.
    """
    spark = documents.sparkSession
    flags = stored(labels.groupBy(F.col("doc_id").alias("_labelled")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")), "audit-labels")
    text, no = F.coalesce("text", F.lit("")), F.lit(False)
    rows = documents.select(
        F.substring(F.sha2(text, 256), 1, 32).alias("text_key"), failed_conditions(text).alias("failed"),
        F.coalesce("source", F.lit("")).alias("part"), "doc_id").join(flags, F.col("doc_id") == F.col("_labelled"), "left").select(
        F.pmod(F.xxhash64("text_key"), F.lit(groups)).alias("text_group"), "text_key", "failed", "part", F.coalesce("good", no).alias("good"), F.coalesce("toxic", no).alias("toxic"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID)).alias("first_id"), F.lit(1).cast("long").alias("n_first"), F.lit(1).cast("long").alias("n"))
    changes = rows.mapInPandas(_combined, _ROWS).groupBy("text_group").applyInPandasWithState(
        _changes, _CHANGES, "texts string", "update", GroupStateTimeout.NoTimeout)
    out_dir = f"{out_dir}/groups={groups}"
    totals = lambda batch: batch.groupBy(*_KINDS, "failed").agg(F.sum("n").alias("n"))
    run_to_end(changes.writeStream.outputMode("update").option("checkpointLocation", f"{out_dir}/checkpoint")
               .foreachBatch(batch_writer(f"{out_dir}/changes", totals)).trigger(availableNow=True).start())
    return totals(spark.read.schema(f"{_CHANGES}, batch int").parquet(f"{out_dir}/changes")).where(F.col("n") != 0)


def filter_steps(spark: SparkSession) -> DataFrame:
    """Every step of every order of the filters: filter_order, step, own (its filter's bit) and before (earlier ones' bits)."""
    rows = []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            own = 1 << FILTERS.index(name)
            rows.append(("".join(order), step, own, before))
            before |= own
    return spark.createDataFrame(rows, "filter_order string, step int, own int, before int")


def filter_interactions(counters: DataFrame) -> DataFrame:
    """What every step of every filter order does to each part, from ``count_failures``.

    Columns: part, filter_order, step; kept and removed by the step; redundant, failing its
    filter but removed earlier; unique_fails, failing no other filter; good_lost and toxic_lost,
    removed documents with these labels; shapley, what the filter removes over all orders together.
    A part without documents has no rows.
    """
    cases = filter_steps(counters.sparkSession).withColumn("failed", F.explode(F.sequence(F.lit(0), F.lit((1 << len(FILTERS)) - 1))))
    fails = F.col("failed").bitwiseAND(F.col("own")) != 0
    gone = F.col("failed").bitwiseAND(F.col("before")) != 0
    removed = fails & ~gone
    rows = counters.join(F.broadcast(cases), "failed")
    n_orders = len(list(permutations(FILTERS)))
    # A document is removed by each of the filters it fails in equally many orders.
    share = F.when(fails, F.col("n") * F.lit(n_orders) / F.bit_count("failed")).otherwise(0)
    total = lambda case, name: F.sum(F.when(case, F.col("n")).otherwise(0)).cast("long").alias(name)
    return rows.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone, "kept"), total(removed, "removed"), total(fails & gone, "redundant"),
        total(F.col("failed") == F.col("own"), "unique_fails"), total(removed & F.col("good"), "good_lost"),
        total(removed & F.col("toxic"), "toxic_lost"), F.round(F.sum(share)).cast("long").alias("shapley"))
