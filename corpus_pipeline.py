"""From raw documents to packed training sequences.

Five stages, each a function of (session, documents, tables folder) that returns the next
stage's documents: drop toxic documents, keep one of each group of near-duplicates, replace
personal data, mix the sources to their target weights, and pack the rest into sequences.
Every stage is written as Parquet and read again, so what each one kept can be inspected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliomap.llm import mixing, packing, queries, simhash, surrogates, toxicity
from heliomap.functions.frames import stored
from heliomap.llm.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the folder's labels, lets pass."""
    scored = toxicity.with_toxicity(docs, queries.toxicity_model(spark, sf_dir), "_toxicity")
    return scored.where(F.col("_toxicity") < queries.TOXIC_FROM).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data replaced by surrogates."""
    return surrogates.replace_personal_data(docs, queries.surrogate_key())


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, repeated as often as it takes them."""
    return mixing.mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences with their tokens."""
    return packing.pack(docs, queries.tokenizer_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
