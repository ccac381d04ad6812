"""Encoding to and decoding from SentencePiece ids by a table of distinct words.

The tokenizer writes every space as a marker and puts one before the text.  No piece of a
suitable model holds a marker behind another character, so no piece reaches from one marked
word (a run of markers and what follows up to the next one) into another.  Each distinct
marked word is therefore segmented once, and a text's ids are those of its words, joined
in their order.

The table of words belongs to a task and starts anew when it is full, and texts are taken
in blocks, so memory is bounded.  Texts stay where they lie; nothing is shuffled.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

MARK = "▁"  # stands for a space within pieces
MARKED_WORD = re.compile(f"{MARK}+[^{MARK}]*")
MAX_TABLE_CHARS = 2_000_000
BLOCK_BYTES = 1_000_000


def read_model(path: str) -> bytes:
    """The bytes of a SentencePiece model file, which tasks build their tokenizer from."""
    with open(path, "rb") as file:
        return file.read()


def blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of about ``BLOCK_BYTES`` of text; a longer text is a block of its own."""
    size = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    block = (np.cumsum(size) - size) // BLOCK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(size)]
    yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if a < b)


def int_lists(arrays: list[np.ndarray]) -> pa.ListArray:
    """Integer arrays as one Arrow column."""
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, arrays)], dtype=np.int32), pa.array(np.concatenate(arrays), pa.int32()))


class WordTable:
    """The ids of distinct marked words, each segmented once while the table lasts."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = map(self.pieces.id_to_piece, range(self.pieces.get_piece_size()))
        if any(MARK in name.lstrip(MARK) for name in names):
            raise ValueError("this model's pieces cross word borders, so words cannot be segmented on their own")
        self.ids: dict[str, bytes] = {}
        self.chars = 0

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of whole texts; a null text counts as empty and has none."""
        if self.chars > MAX_TABLE_CHARS:
            self.ids, self.chars = {}, 0
        words = [MARKED_WORD.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        new = list(set(chain.from_iterable(words)) - self.ids.keys())
        # The tokenizer adds the first marker itself, though not to an empty text.
        for word, ids in zip(new, self.pieces.encode([w[1:] for w in new], num_threads=1)):
            self.ids[word] = array("i", ids or [self.pieces.piece_to_id(MARK)]).tobytes()
            self.chars += len(word)
        return [np.frombuffer(b"".join(map(self.ids.__getitem__, found)), np.int32) for found in words]


def encode(documents: DataFrame, model: bytes) -> DataFrame:
    """One row per document: doc_id, ids without begin or end ids, and ``decoded``, the text they stand for.

    A null or empty text has no ids and decodes to an empty text.  Repeated rows stay
    repeated; columns other than doc_id and text are not read.
    """
    schema = T.StructType([documents.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(model)
        for rows in chain.from_iterable(map(blocks, batches)):
            ids = table.encode(rows["text"].to_pylist())
            decoded = table.pieces.decode([i.tolist() for i in ids], num_threads=1)
            yield pa.RecordBatch.from_arrays([rows["doc_id"], int_lists(ids), pa.array(decoded, pa.string())], schema.names)

    return documents.select("doc_id", "text").mapInArrow(encoded, schema)
