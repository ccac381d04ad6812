"""Alignment of two tokenizers' tokens by coalescing their byte intervals.

Tokenizer A is a byte-level BPE given by merge ranks, B a SentencePiece model.  Both cut the same
bytes, so every token is an interval.  All intervals of a block of texts are sorted by start;
the running maximum of their ends tells where groups break: where a start reaches it, no
token of either side is open.  Within the groups, overlapping intervals are expanded to
pairs, and the pairs that end together are the links.

Of two tokens that end together, the bytes of one are the end of the other's.  The pairs
that can be linked therefore follow from the vocabularies: at most one for each byte of
their tokens, some hundred thousand, however large the corpus.  A corpus-wide
count of links is one number for each of them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .packing import PATTERN
from .pieces import MARK, WordTable, blocks, int_lists


def piece_bytes(model: bytes) -> list[bytes]:
    """The bytes that each piece stands for: UTF-8 with markers as spaces, or one byte."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    return [bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace(MARK, " ").encode() for i, name in enumerate(names)]


def linkable_pairs(a_tokens: dict[bytes, int], b_tokens: list[bytes]) -> np.ndarray:
    """All pairs of an A id and a B id of which one's bytes end the other's, as sorted ``a << 32 | b``."""
    b_ids = defaultdict(list)
    for i, token in enumerate(b_tokens):
        b_ids[token].append(i)
    ends = lambda token: (token[i:] for i in range(len(token)))
    pairs = {a << 32 | b for token, a in a_tokens.items() for end in ends(token) for b in b_ids.get(end, ())}
    pairs |= {a_tokens[end] << 32 | b for b, token in enumerate(b_tokens) for end in ends(token) if end in a_tokens}
    return np.array(sorted(pairs), np.int64)


def coalesce(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group number of every A and every B interval.

    Each side's intervals follow each other without a gap from 0, and both sides end together.
    """
    starts = np.concatenate([a_ends, b_ends])
    starts[0], starts[1:len(a_ends)] = 0, a_ends[:-1]
    starts[len(a_ends)], starts[len(a_ends) + 1:] = 0, b_ends[:-1]
    ends = np.concatenate([a_ends, b_ends])
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    groups = np.empty(len(order), np.int64)
    groups[order] = np.concatenate([[0], np.cumsum(starts[order][1:] >= reach[:-1])])
    return groups[:len(a_ends)], groups[len(a_ends):]


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of an A and a B interval that share a byte."""
    first = np.searchsorted(b_ends, np.concatenate([[0], a_ends[:-1]]), "right")
    counts = np.searchsorted(b_ends, a_ends, "left") + 1 - first
    a = np.repeat(np.arange(len(a_ends)), counts)
    return a, np.arange(len(a)) - np.repeat(np.cumsum(counts) - counts, counts) + first[a]


class Aligner:
    """Both tokenizers with their token bytes, and the writing of groups as text."""

    def __init__(self, ranks: dict[bytes, int], model: bytes, pairs: np.ndarray):
        self.a = tiktoken.Encoding("alignment", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = WordTable(model)
        self.pairs, self.b_bytes = pairs, piece_bytes(model)
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_sizes[list(ranks.values())] = list(map(len, ranks))
        self.b_sizes = np.array(list(map(len, self.b_bytes)), np.int64)
        # Ids as text, followed by the sign between tokens of one side or the one at its end.
        self.names = [f"{i}{sign}" for n, end in ((len(self.a_sizes), "|"), (len(self.b_sizes), ";")) for i in range(n) for sign in (",", end)]

    def tokens(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """A's ids of each text behind a space and B's of the text, or none if B does not keep its bytes."""
        none, a, b = np.empty(0, np.int32), [], self.b.encode(texts)
        for k, text in enumerate(texts):
            # A is byte-level and keeps all bytes.
            if text and b"".join(map(self.b_bytes.__getitem__, b[k].tolist())) == b" " + text.encode():
                a.append(self.a.encode_to_numpy(" " + text, disallowed_special=()))
            else:
                a.append(none)
                b[k] = none
        return a, b

    def align(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, int, str, np.ndarray]]:
        """For each text: tokens of A and of B, groups, overlapping pairs, groups as text, and links."""
        sides = self.tokens(texts)
        a, b = (np.concatenate(side).astype(np.int64) for side in sides)
        a_upto, b_upto = (np.cumsum([0, *map(len, side)]) for side in sides)
        if not len(a):
            yield from ((0, 0, 0, 0, "", np.empty(0, np.int32)) for _ in texts)
            return
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        a_group, b_group = coalesce(a_ends, b_ends)
        n_groups = int(a_group[-1]) + 1
        a_counts, b_counts = np.bincount(a_group, minlength=n_groups), np.bincount(b_group, minlength=n_groups)
        # A group's tokens are written one side after the other.
        written = np.empty(len(a) + len(b), np.int64)
        last = lambda group: np.append(group[1:] != group[:-1], True)
        written[np.arange(len(a)) + (np.cumsum(b_counts) - b_counts)[a_group]] = 2 * a + last(a_group)
        written[np.arange(len(b)) + np.cumsum(a_counts)[b_group]] = 2 * (len(self.a_sizes) + b) + last(b_group)
        names = list(map(self.names.__getitem__, written.tolist()))
        i, j = overlaps(a_ends, b_ends)
        together = a_ends[i] == b_ends[j]
        links = np.searchsorted(self.pairs, a[i[together]] << 32 | b[j[together]]).astype(np.int32)
        link_upto, pair_upto = np.searchsorted(i[together], a_upto), np.searchsorted(i, a_upto)
        group_upto = np.append(a_group, n_groups)[a_upto]
        for k in range(len(texts)):
            text = "".join(names[a_upto[k] + b_upto[k]:a_upto[k + 1] + b_upto[k + 1]])
            yield (int(a_upto[k + 1] - a_upto[k]), int(b_upto[k + 1] - b_upto[k]), int(group_upto[k + 1] - group_upto[k]),
                   int(pair_upto[k + 1] - pair_upto[k]), text[:-1], links[link_upto[k]:link_upto[k + 1]])


def align_tokens(documents: DataFrame, ranks: dict[bytes, int], model: bytes, pairs: np.ndarray) -> DataFrame:
    """One row per document: doc_id, n_a, n_b, n_groups, n_overlaps, groups, links.

    ``groups`` is the alignment as text, ``a1,a2|b1;a3|b2,b3``: the ids of A and B in each
    group.  ``links`` has the number in ``pairs`` (see ``linkable_pairs``) of every pair of
    tokens that end together.  Special tokens' names in a text are ordinary text.  A null or
    empty text, or one that B does not keep byte by byte, has no tokens, groups or links.
    Repeated rows stay repeated; columns other than doc_id and text are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast((ranks, model, pairs))
    schema = T.StructType([documents.schema["doc_id"], *[T.StructField(n, T.LongType()) for n in ("n_a", "n_b", "n_groups", "n_overlaps")],
                           T.StructField("groups", T.StringType()), T.StructField("links", T.ArrayType(T.IntegerType()))])

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)
        for rows in chain.from_iterable(map(blocks, batches)):
            *counts, groups, links = zip(*aligner.align(rows["text"].to_pylist()))
            yield pa.RecordBatch.from_arrays([rows["doc_id"], *(pa.array(c, pa.int64()) for c in counts), pa.array(groups, pa.string()), int_lists(links)],
                                             schema.names)

    return documents.select("doc_id", "text").mapInArrow(aligned, schema)


def link_counts(aligned: DataFrame, n_pairs: int) -> np.ndarray:
    """How often each linkable pair is linked in the whole corpus.

    At most one row per linkable pair reaches the driver.
    """
    rows = aligned.select(F.explode("links").alias("pair")).groupBy("pair").count().toPandas()
    counts = np.zeros(n_pairs, np.int64)
    counts[rows["pair"]] = rows["count"]
    return counts


def with_link_strength(aligned: DataFrame, pairs: np.ndarray, counts: np.ndarray) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to aligned documents.

    ``count_sum`` adds up the corpus-wide counts of a document's links; ``n_best`` counts the links whose
    count no other pair of the same B id exceeds.
    """
    b = pairs & 0xFFFFFFFF
    highest = np.zeros(int(b.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, b, counts)
    shared = aligned.sparkSession.sparkContext.broadcast((counts, counts == highest[b]))

    def strength(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counts, best = shared.value
        for arrays in batches:
            yield pd.DataFrame({"n_best": [int(best[links].sum()) for links in arrays],
                                "count_sum": [int(counts[links].sum()) for links in arrays]}, dtype="int64")

    found = F.pandas_udf(strength, "n_best long, count_sum long")(F.col("links"))
    return aligned.withColumn("_strength", found).select("*", "_strength.*").drop("_strength")
