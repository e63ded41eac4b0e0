"""Packing by curve and by best fit: every id once, whole, and in order."""

from __future__ import annotations

import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from loadline.llm.curve_packing import hilbert_positions, pack_along_curve
from loadline.llm.fit_packing import best_fit, pack_best_fit
from loadline.llm.queries import curve_packed_documents
from loadline.llm.tokens import WordEncoder, tokenizer_path
from tests.conftest import data_root

ODD = [None, "", " ", "\n\n", "one word", "one word", "Ünï code ΑΣ σς", "<|endoftext|> as text", "it's x" * 3000, "é ́a", "a\x1cb\x85c", "İstanbul ΣΑΣ. don't,., A.B a,b. Å ⅷ ²x"]


def expected_ids(text, end):
    return [*Tokenizer.from_file(tokenizer_path()).encode(text or "", add_special_tokens=False).ids, end]


def test_words_of_plain_letters_skip_the_whole_tokenizer():
    encoder = WordEncoder(tokenizer_path())
    expected = expected_ids("Plain words\nand plain letters", 1)[:-1]
    encoder.tokenizer = None
    assert encoder.encode(pa.array(["Plain words\nand plain letters"]))[0].tolist() == expected


def test_marks_after_letters_that_split_when_normalised(monkeypatch):
    monkeypatch.setattr("loadline.llm.tokens.REMEMBERED_WORDS", 8)
    encoder = WordEncoder(tokenizer_path())
    texts = ["\u0958. \u0958", "İ! e\u0301, é,", None, "", "a b. c, d e! f", "\u0958. a b."]
    for kind in (pa.string(), pa.large_string()):
        got = [encoder.encode(pa.array([text], kind))[0].tolist() for text in texts]
        assert got == [expected_ids(text, 1)[:-1] for text in texts]


def test_curve_neighbours_touch():
    cells = np.array(list(product(range(8), repeat=3)))
    order = np.argsort(positions := hilbert_positions(cells, 3))
    assert sorted(positions) == list(range(512))
    assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()


def test_curve_packing_keeps_every_id_once(make_docs):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in pack_along_curve(make_docs(ODD), length=64, end_id=1).collect():
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert len(ids) == row.length > 0
        pieces[row.doc_id].append((row.start, ids, row.doc_tokens))
        sequences[row.sequence_id].append((row.offset, row.length))
    for doc_id, text in enumerate(ODD):
        got = [x for _, ids, _ in sorted(pieces[doc_id]) for x in ids]
        assert got == expected_ids(text, 1)
        assert {x[2] for x in pieces[doc_id]} == {len(got)}
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 64 and end & (end - 1) == 0


def test_curve_packing_query_matches_the_tokenizer(spark):
    folder = str(data_root() / "sf0.001")
    texts = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    ids = {k: np.array(expected_ids(v, 1), "<u4") for k, v in texts.items()}
    seen = dict.fromkeys(texts, 0)
    for row in curve_packed_documents(spark, folder).orderBy("doc_id", "start").collect():
        assert row.start == seen[row.doc_id]
        seen[row.doc_id] += row.length
        assert zlib.crc32(ids[row.doc_id][row.start : seen[row.doc_id]].tobytes()) == row.ids_crc32
    assert seen == {k: len(v) for k, v in ids.items()}


def test_best_fit_leaves_the_least_room():
    assert [sorted(x) for x in best_fit(np.array([4, 6, 5, 3, 2]), 10)] == [[0, 1], [2, 3, 4]]
    sizes = np.random.default_rng(0).integers(1, 65, 3000)
    packed = best_fit(sizes, 64)
    assert sorted(i for x in packed for i in x) == list(range(3000))
    rooms = []
    for size in sorted(sizes.tolist(), reverse=True):
        fits = [r for r in rooms if r >= size]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else 64) - size)
    assert sorted(64 - sizes[x].sum() for x in packed) == sorted(rooms)


def test_best_fit_packing_round_trip(make_docs):
    pieces = defaultdict(dict)
    for row in pack_best_fit(make_docs(ODD), length=64, end_id=49407).collect():
        ids, positions = (np.frombuffer(x, "<u2") for x in (row.token_ids, row.position_ids))
        assert len(ids) == len(positions) == 64 and row.cu_seqlens[0] == 0
        for doc_id, start, a, b in zip(row.doc_ids, row.doc_starts, row.cu_seqlens[:-1], row.cu_seqlens[1:], strict=True):
            assert positions[a:b].tolist() == list(range(b - a))
            pieces[doc_id][start] = ids[a:b].tolist()
        assert not ids[row.cu_seqlens[-1] :].any()
    for doc_id, text in enumerate(ODD):
        assert [x for _, ids in sorted(pieces[doc_id].items()) for x in ids] == expected_ids(text, 49407)


@pytest.mark.parametrize("pack", [pack_along_curve, pack_best_fit])
def test_packing_reads_only_its_columns(make_docs, pack):
    odd = make_docs(["a b"]).withColumnsRenamed({"lang": "sequence_id", "source": "ids"})
    assert pack(odd).count() == pack(odd.select("doc_id", "text")).count()
    assert pack(odd.limit(0)).count() == 0
