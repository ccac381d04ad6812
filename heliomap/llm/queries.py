"""Runs of the text operators over a folder of tables.

Each function takes a session and the folder and returns one row per document, page or
sequence, with digests in place of long outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.frames import stored
from ..session import new_run_dir
from ..streaming.streams import read_stream
from . import (alignment, filter_audit, main_text, mixing, packing, pieces, quality_classifier, quality_rules, sharding, simhash,
               surrogates, toxicity)
from .tables import read_table

GOOD_FROM = 0.3
TOXIC_FROM = 0.5
RANKS_FILE = "byte_bpe_50k.tiktoken"
PIECES_FILE = "piece_bpe_32k.model"


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all ids, never used in training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def _training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))


def toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    """A model of labels.toxic from the folder's documents."""
    return toxicity.fit(toxicity.training_rows(read_table(spark, sf_dir, "documents"), _training_labels(spark, sf_dir), "toxic"))


def surrogate_key() -> str:
    """The secret for surrogates from the environment; without it, a fixed value for trial runs."""
    return os.environ.get("SURROGATE_KEY", "trial")


def tokenizer_ranks() -> dict[bytes, int]:
    """Merge ranks of the tokenizer in the folder that TOKENIZER_DIR names."""
    return packing.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


def piece_model() -> bytes:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE))


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    return mixing.with_copies(documents).select(
        "doc_id", F.col("_mix_size").alias("size"), F.col("_mix_source_size").alias("source_size"), F.col("_mix_target").alias("target"),
        (F.col("_mix_size") * F.col("_mix_copies")).alias("taken"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and rule verdict of every document."""
    return quality_rules.apply_quality_rules(read_table(spark, sf_dir, "documents"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learned quality of every document."""
    documents = read_table(spark, sf_dir, "documents")
    rows = toxicity.training_rows(documents, _training_labels(spark, sf_dir), "quality", quality_classifier.MAX_TRAINING_DOCS)
    scored = quality_classifier.with_quality(documents.select("doc_id", "text"), quality_classifier.fit(rows), "score")
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def private_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with personal data replaced, and how many values were."""
    return surrogates.replace_personal_data(read_table(spark, sf_dir, "documents"), surrogate_key(), "n_replaced")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every training sequence, with a checksum in place of its tokens."""
    pieces = packing.pack(read_table(spark, sf_dir, "documents"), tokenizer_ranks())
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document, shards of nearly equal bytes."""
    return sharding.shard_documents(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = toxicity.with_toxicity(documents, toxicity_model(spark, sf_dir), "score")
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    extracted = main_text.with_main_text(pages, main_text.fit(main_text.marked_articles(pages)), "text")
    return extracted.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five filters remove from each source, in every order."""
    table = read_table(spark, sf_dir, "documents")
    stream = read_stream(spark, f"{sf_dir}/documents.parquet", table.schema, filter_audit.FILES_PER_BATCH)
    counters = filter_audit.count_failures(stream, read_table(spark, sf_dir, "labels"), new_run_dir(spark, "filter-audit"),
                                           1 + table.count() // filter_audit.TEXTS_PER_GROUP)
    return filter_audit.filter_interactions(counters)


def piece_round_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to, as digests."""
    encoded = pieces.encode(read_table(spark, sf_dir, "documents"), piece_model())
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def token_alignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How two tokenizers' tokens of every document align, groups as a digest."""
    ranks, model = tokenizer_ranks(), piece_model()
    pairs = alignment.linkable_pairs(ranks, alignment.piece_bytes(model))
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = stored(alignment.align_tokens(read_table(spark, sf_dir, "documents"), ranks, model, pairs).select(
        "doc_id", "n_a", "n_b", "n_groups", F.size("links").cast("long").alias("n_links"), "n_overlaps", groups, "links"), "aligned-tokens")
    counts = alignment.link_counts(aligned, len(pairs))
    return alignment.with_link_strength(aligned, pairs, counts).drop("links")
