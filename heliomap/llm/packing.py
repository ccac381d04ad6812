"""Training sequences by power-of-two decomposition.

A document's tokens are cut into pieces whose lengths are powers of two: as many of the
longest length as fit, then the binary digits of the rest.  Each piece is a sequence of its
own, so no sequence crosses documents and none needs padding.  Pieces of equal length
share a bucket, from which equal batches can be drawn.

Documents are tokenized where they lie; nothing is shuffled.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

MAX_LENGTH = 2048
END_OF_TEXT = 1
TEXT_BORDER = "<|endoftext|>"  # a text that holds this marker gets its one id, the first after the ranks

# Splits text into the parts that byte-pair merges do not cross (byte-level BPE of 50k tokens).
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a file of merge ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def piece_lengths(n: int, max_length: int = MAX_LENGTH) -> list[int]:
    """Powers of two that add up to ``n``, longest first, none above ``max_length``."""
    rest = n % max_length
    return [max_length] * (n // max_length) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(documents: DataFrame, ranks: dict[bytes, int], max_length: int = MAX_LENGTH) -> DataFrame:
    """One row per sequence: doc_id, start, length, tokens, doc_tokens, sequence_id, offset, bucket.

    ``tokens`` holds the ids as little-endian unsigned 32-bit numbers; every document ends
    with the end-of-text id.  ``start`` counts the document's ids before the piece, and
    ``bucket`` is the binary logarithm of the length.  Null texts count as empty: their only
    token is the end-of-text id.  Repeated rows give repeated sequences, each with its own id.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    schema = T.StructType([documents.schema["doc_id"], *[
        T.StructField(name, kind) for name, kind in (
            ("start", T.LongType()), ("length", T.LongType()), ("tokens", T.BinaryType()), ("doc_tokens", T.LongType()),
            ("sequence_id", T.LongType()), ("offset", T.LongType()), ("bucket", T.IntegerType()))]])

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=shared.value,
                                    special_tokens={TEXT_BORDER: len(shared.value)})
        sequence = TaskContext.get().partitionId() << 40
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.encode(text or "", allowed_special="all")
                ids.append(END_OF_TEXT)
                data, start = np.array(ids, "<u4").tobytes(), 0
                for length in piece_lengths(len(ids), max_length):
                    rows.append((doc_id, start, length, data[4 * start:4 * (start + length)], len(ids), sequence, 0,
                                 length.bit_length() - 1))
                    start += length
                    sequence += 1
            yield pd.DataFrame(rows, columns=schema.names)

    return documents.select("doc_id", "text").mapInPandas(pieces, schema)
