"""Filter audit, SentencePiece table and token alignment against brute-force versions, on rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
from itertools import permutations

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from heliomap.llm import alignment, filter_audit, packing, pieces
from heliomap.streaming.streams import read_stream

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [None, "", " ", "   ", "a", " a", "a ", "two  spaces   three", "line\nline\r\n\ttab", "a▁b", "▁", "naïve café – 東京 🙂", "<s> <0x41> <|endoftext|> </s>",
         "It's 12345 o'clock!!!", "\x00\x7f​\xa0x", "word " * 3000, "ab" * 5000, "don't stop, won't stop " * 7, "é" * 60]


@pytest.fixture(scope="module")
def model():
    return pieces.read_model(f"{FOLDER}/piece_bpe_32k.model")


@pytest.fixture(scope="module")
def documents(spark):
    """(doc_id, text, ids, links) with a repeated row, a null id and columns that the operators might add themselves."""
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(4, "a", "x", 1), (None, "no id", "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, links int").repartition(3).cache()


def test_pieces_equal_those_of_the_library(documents, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = pieces.encode(documents, model).collect()
    assert len(found) == len(TEXTS) + 2
    for row in found:
        text = "no id" if row["doc_id"] is None else TEXTS[row["doc_id"]]
        ids = library.encode(text or "")
        assert row["ids"] == ids and row["decoded"] == library.decode(ids)


def test_a_full_word_table_starts_anew(model, monkeypatch):
    monkeypatch.setattr(pieces, "MAX_TABLE_CHARS", 3)
    table = pieces.WordTable(model)
    for text in ("one two three four five", "one  two ", "six"):
        assert table.encode([text])[0].tolist() == table.pieces.encode(text)
    assert len(table.ids) == 1


def spelled_alignment(text, a_tokenizer, b_tokenizer):
    """Tokens with their byte ends, groups as text, and linked id pairs, one offset at a time."""
    def ends(ids, size):
        at, out = 0, []
        for i in ids:
            at += size(i)
            out.append((at, i))
        return out

    def b_bytes(i):
        piece = b_tokenizer.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b_tokenizer.is_byte(i) else piece.replace("▁", " ").encode()

    b_ids = b_tokenizer.encode(text or "")
    if not text or b"".join(map(b_bytes, b_ids)) != f" {text}".encode():
        return [], [], "", []
    a = ends(a_tokenizer.encode(" " + text, add_special_tokens=False).ids, lambda i: len(a_tokenizer.id_to_token(i)))
    b = ends(b_ids, lambda i: len(b_bytes(i)))
    cuts = sorted({at for at, _ in a} & {at for at, _ in b})
    groups, before = [], 0
    for cut in cuts:
        groups.append("|".join(",".join(str(i) for at, i in side if before < at <= cut) for side in (a, b)))
        before = cut
    return a, b, ";".join(groups), [(dict(a)[cut], dict(b)[cut]) for cut in cuts]


def test_alignment_equals_one_spelled_out(documents, model):
    a_tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    a_tokenizer.encode_special_tokens = True
    b_tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
    ranks = packing.read_ranks(f"{FOLDER}/byte_bpe_50k.tiktoken")
    pairs = alignment.linkable_pairs(ranks, alignment.piece_bytes(model))
    aligned = alignment.align_tokens(documents, ranks, model, pairs).cache()
    counts = alignment.link_counts(aligned, len(pairs))
    rows = alignment.with_link_strength(aligned, pairs, counts).collect()
    assert len(rows) == len(TEXTS) + 2
    expected = {i: spelled_alignment(t, a_tokenizer, b_tokenizer) for i, t in enumerate(TEXTS)} | {None: spelled_alignment("no id", a_tokenizer, b_tokenizer)}
    corpus = [link for r in rows for link in expected[r["doc_id"]][3]]
    number = {link: corpus.count(link) for link in set(corpus)}
    highest = {}
    for (_, b), n in number.items():
        highest[b] = max(n, highest.get(b, 0))
    for row in rows:
        a, b, groups, links = expected[row["doc_id"]]
        assert (row["n_a"], row["n_b"], row["groups"]) == (len(a), len(b), groups)
        assert row["n_groups"] == len(links)
        assert [(pairs[i] >> 32, pairs[i] & 0xFFFFFFFF) for i in row["links"]] == links
        assert row["n_overlaps"] == (len({at for at, _ in a} | {at for at, _ in b}))
        assert row["count_sum"] == sum(number[link] for link in links)
        assert row["n_best"] == sum(number[link] == highest[link[1]] for link in links)


def test_token_operators_take_empty_tables(documents, model):
    none = documents.where("false")
    ranks = packing.read_ranks(f"{FOLDER}/byte_bpe_50k.tiktoken")
    pairs = alignment.linkable_pairs(ranks, alignment.piece_bytes(model))
    aligned = alignment.align_tokens(none, ranks, model, pairs)
    assert alignment.with_link_strength(aligned, pairs, alignment.link_counts(aligned, len(pairs))).count() == 0
    assert pieces.encode(none, model).count() == 0


def audited_texts():
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    long = lambda n, distinct=True: " ".join(word() if distinct else "same" for _ in range(n))
    kinds = [None, "", "few words", long(60), long(60, False), long(50).upper(), long(70) + " 5$", "A# b", long(49)]
    return [rng.choice(kinds) if rng.random() < 0.7 else long(rng.randint(40, 60)) for _ in range(120)]


def failing(text, earlier):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {name for name, fails in (
        ("A", len(words) < 50), ("B", 100 * len(set(words)) < 65 * len(words)),
        ("C", 100 * len(re.findall("[A-Z]", text)) > 5 * len(text)), ("D", re.search(r"[#$%&*|]", text)), ("E", earlier)) if fails}


def interactions_one_by_one(rows, quality, toxic):
    """Apply every order of the filters to every document in turn."""
    least = {}
    for i, text, _ in rows:
        least[text or ""] = min(least.get(text or "", i), i)
    result = {}
    for order in permutations("ABCDE"):
        for i, text, source in rows:
            fails, removed = failing(text or "", least[text or ""] < i), False
            for step, name in enumerate(order, 1):
                r = result.setdefault((source or "", "".join(order), step), dict.fromkeys(
                    ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"), 0))
                now = name in fails and not removed
                r["removed"] += now
                r["good_lost"] += now and quality.get(i) == 1
                r["toxic_lost"] += now and toxic.get(i) == 1
                r["redundant"] += name in fails and removed
                r["unique_fails"] += fails == {name}
                removed |= now
                r["kept"] += not removed
    for (part, order, step), r in result.items():
        r["shapley"] = sum(other["removed"] for (p, o, s), other in result.items() if p == part and o[s - 1] == order[step - 1])
    return result


def test_filter_audit_takes_back_earlier_counts(spark, tmp_path):
    rows = [(i, t, [None, "", "web", "books"][i % 4]) for i, t in enumerate(audited_texts())]
    labels = {i: (i % 3 == 0) + 0 for i in range(0, 120, 2)}
    toxic = {i: (i % 5 == 0) + 0 for i in range(0, 120, 2)}
    label_rows = spark.createDataFrame([(i, labels[i], toxic[i]) for i in labels], "doc_id long, quality int, toxic int")
    schema = "doc_id long, text string, source string, failed string"
    table = str(tmp_path / "documents")
    # Larger ids arrive first, so that almost every file takes counts back.
    for part in (rows[80:], rows[40:80]):
        spark.createDataFrame([(*r, "x") for r in part], schema).coalesce(1).write.mode("append").parquet(table)
    run = lambda: filter_audit.count_failures(read_stream(spark, table, schema, 1), label_rows, str(tmp_path / "out"), 3)
    assert run().agg(F.sum("n")).first()[0] == 80
    spark.createDataFrame([(*r, "x") for r in rows[:40]], schema).coalesce(1).write.mode("append").parquet(table)
    found = {(r["part"], r["filter_order"], r["step"]): r.asDict() for r in filter_audit.filter_interactions(run()).collect()}
    expected = interactions_one_by_one(rows, labels, toxic)
    assert found.keys() == expected.keys()
    for key, row in expected.items():
        assert {c: found[key][c] for c in row} == row


def test_filter_audit_of_odd_rows(spark, tmp_path):
    schema, table = "doc_id long, text string, source string", str(tmp_path / "documents")
    labels = spark.createDataFrame([(1, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    spark.createDataFrame([], schema).write.parquet(table)
    run = lambda out: filter_audit.count_failures(read_stream(spark, table, schema), labels, str(tmp_path / out))
    assert filter_audit.filter_interactions(run("none")).count() == 0
    # Row 1 is repeated; the row without an id comes after all others.
    spark.createDataFrame([(1, "t", "a"), (1, "t", "a"), (2, "t", "a"), (None, "t", "a")], schema).write.mode("append").parquet(table)
    found = {(r["failed"], r["toxic"]): r["n"] for r in run("some").collect()}
    assert found == {(1, True): 2, (1 + filter_audit.REPEATED, False): 2}
