"""SentencePiece encoding: best paths by brute force, and exact round trips."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame

from loadline.llm.pieces import decode_pieces, encode_pieces, piece_table
from tests.conftest import data_root


def best_score(word, scores):
    best = [0.0] + [None] * len(word)
    for end in range(1, len(word) + 1):
        best[end] = max(best[a] + scores.get(word[a:end], -1e6 if end - a == 1 else -1e12) for a in range(max(0, end - 16), end))
    return best[-1]


def test_round_trip_and_highest_score(spark, make_docs):
    texts = ["Hello world", " two  spaces ", "é 𝄞 tab\there\n\nlines", "a" * 500, "▁".replace("▁", "x"), "", None, "unbelievably", "Hello world"]
    pieces = piece_table(spark)
    encoded = encode_pieces(make_docs(texts), pieces)
    back = {r.doc_id: r.text for r in decode_pieces(encoded, pieces).collect()}
    assert back == {i: t or "" for i, t in enumerate(texts)}
    table = pieces.toPandas()
    scores = dict(zip(table.piece, table.score, strict=True))
    for r in encoded.where("doc_id in (0, 7)").collect():
        want = sum(best_score("▁" + w, scores) for w in texts[r.doc_id].split(" "))
        assert sum(table.score[r.ids]) == pytest.approx(want)
    assert encode_pieces(make_docs(["a"]).limit(0), pieces).count() == 0


def test_long_words_and_rare_parts_take_the_best_path(spark, make_docs):
    # The address and the letters are made up for this test.
    rng = random.Random(3)
    address = "https://example.org/" + "/".join(rng.choice(["about", "unbelievable", "x9", "Stories"]) for _ in range(12))
    texts = [address, "the " + "a" * 3000, "".join(rng.choice("etaoin") for _ in range(1500)), " " * 70 + "end  ", address, "the the end"]
    pieces = piece_table(spark)
    table = pieces.toPandas()
    scores = dict(zip(table.piece, table.score, strict=True))
    docs = make_docs(texts)
    encoded = encode_pieces(docs, pieces, common_chars=2000)
    for r in encoded.collect():
        want = best_score("▁" + texts[r.doc_id].replace(" ", "▁"), scores)
        assert sum(table.score[r.ids]) == pytest.approx(want)
    assert {r.doc_id: r.text for r in decode_pieces(encoded, pieces).collect()} == dict(enumerate(texts))
    repeated = encode_pieces(docs.union(docs), pieces, common_chars=1)
    assert sorted(map(tuple, repeated.collect())) == sorted(2 * [tuple(r) for r in encoded.collect()])


def test_documents_round_trip(spark):
    docs = spark.read.parquet(str(data_root() / "sf0.001" / "documents.parquet"))
    pieces = piece_table(spark)
    back = dict(decode_pieces(encode_pieces(docs, pieces), pieces).select("doc_id", "text").collect())
    assert back == dict(docs.select("doc_id", "text").collect())


def test_rare_words_are_neither_shuffled_nor_written(spark, make_docs, monkeypatch):
    # Made-up words, each in one text, and texts that spell the names of byte and control pieces.
    texts = [f"zq{i}x vb{i}é {i}" for i in range(50)] + ["<0x41> <control 0> <s></s><unk>"]
    monkeypatch.setattr(DataFrame, "write", property(lambda _: pytest.fail("an intermediate table is written")))
    pieces = piece_table(spark)
    encoded = encode_pieces(make_docs(texts, partitions=1).coalesce(1).checkpoint(), pieces)
    assert "Exchange" not in encoded._jdf.queryExecution().executedPlan().toString()
    assert {r.doc_id: r.text for r in decode_pieces(encoded, pieces).collect()} == dict(enumerate(texts))
