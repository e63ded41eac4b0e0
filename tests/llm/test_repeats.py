"""Shared strings of 50 bytes, inside one task and over a whole table, against brute force."""

from __future__ import annotations

import random

import numpy as np

from loadline.llm import repeated_text
from loadline.llm.repeated_text import remove_repeated_text
from loadline.llm.repeats import WINDOW, anchored_strings, first_owners, strings_of_texts


def made_up_texts(seed, n=60):
    rng = random.Random(seed)
    passages = ["".join(rng.choice("abé \n\0") for _ in range(rng.randrange(40, 160))) for _ in range(8)]
    texts = [None, "", "x" * 49, "x" * 50, "x" * 51, "ab" * 400, "ba" * 300]
    for _ in range(n):
        texts.append("".join(rng.choice([*passages, "".join(rng.choice("abcdef") for _ in range(rng.randrange(80)))]) for _ in range(rng.randrange(1, 7))))
    return texts


def test_strings_hold_every_window_and_agree():
    seen = {}
    for text in made_up_texts(1):
        raw = (text or "").encode()
        found = anchored_strings(raw)
        assert sum(found.windows) == max(0, len(raw) - WINDOW + 1)
        for start, windows, anchor, content in zip(*(x.tolist() for x in found), strict=True):
            assert seen.setdefault(content, raw[start : start + windows + WINDOW - 1]) == raw[start : start + windows + WINDOW - 1]
            for i in range(start, start + windows):
                assert seen.setdefault(raw[i : i + WINDOW], anchor) == anchor


def test_first_owners_equal_brute_force():
    rng = random.Random(3)
    base = "".join(rng.choice("ab") for _ in range(200)).encode()
    strings = [base[a : a + rng.randrange(50, 77)] for a in (rng.randrange(120) for _ in range(40))] + [b"a" * 60, b"a" * 55, b"\xff\0" * 30]
    owners = np.array([rng.randrange(100) for _ in strings])
    least = {}
    for text, owner in zip(strings, owners.tolist(), strict=True):
        for i in range(len(text) - 49):
            least[text[i : i + 50]] = min(owner, least.get(text[i : i + 50], owner))
    for text, got in zip(strings, first_owners(strings, owners), strict=True):
        assert got.tolist() == [least[text[i : i + 50]] for i in range(len(text) - 49)]


def cut_by_brute_force(rows):
    first = {}
    raws = [(i, (t or "").encode()) for i, t in rows]
    for i, raw in raws:
        for at in range(len(raw) - 49):
            first[raw[at : at + 50]] = min(i, first.get(raw[at : at + 50], i))
    out = []
    for i, raw in raws:
        gone = {b for at in range(len(raw) - 49) if first[raw[at : at + 50]] < i for b in range(at, at + 50)}
        spans = sum(b - 1 not in gone for b in gone)
        out.append((i, len(raw), len(gone), spans, bytes(x for b, x in enumerate(raw) if b not in gone)))
    return out


def test_table_equals_brute_force(make_docs):
    texts = made_up_texts(7, 200)
    got = remove_repeated_text(make_docs(texts, 5)).orderBy("doc_id").collect()
    assert [(r.doc_id, len((r.text or "").encode()), sum(s.end - s.start for s in r.removed), len(r.removed), bytes(r.kept)) for r in got] == cut_by_brute_force(list(enumerate(texts)))
    assert {r.source for r in got} == {"made-up"}


def test_strings_beside_a_frequent_passage_are_not_compared_at_once(make_docs, monkeypatch):
    def few(strings, owners):
        assert len(strings) < 100
        return first_owners(strings, owners)

    monkeypatch.setattr(repeated_text, "first_owners", few)
    monkeypatch.setattr(repeated_text, "COMPARED_BYTES", 1000)
    monkeypatch.setattr(repeated_text, "CROWD", 20, raising=False)
    rng = random.Random(5)
    word = lambda n: "".join(rng.choice("abcdefghij") for _ in range(n))
    passage, ends = word(120), [word(30) for _ in range(40)]
    texts = [word(30) + rng.choice(ends)[rng.randrange(20) :] + passage + rng.choice(ends)[: rng.randrange(30)] + word(30) for _ in range(400)] + made_up_texts(9)
    got = remove_repeated_text(make_docs(texts, 5)).orderBy("doc_id").collect()
    assert [(r.doc_id, len((r.text or "").encode()), sum(s.end - s.start for s in r.removed), len(r.removed), bytes(r.kept)) for r in got] == cut_by_brute_force(list(enumerate(texts)))


def test_odd_tables(spark, make_docs):
    assert remove_repeated_text(make_docs(["a"]).limit(0)).count() == 0
    rows = spark.createDataFrame([(1, "y" * 60, "k"), (1, "y" * 60, "k"), (None, "y" * 60, None), (None, None, None)], "doc_id long, text string, kept string")
    got = sorted((r.doc_id or 9, bytes(r.kept)) for r in remove_repeated_text(rows).collect())
    assert got == [(1, b"y" * 60), (1, b"y" * 60), (9, b""), (9, b"")]


def test_texts_searched_together_have_the_strings_of_each():
    rng = random.Random(8)
    texts = [bytes(rng.choices(b"ab ", k=n)) for n in (0, 300, 49, 50, 51, 0, 10, 700, 1, 120)]
    for got, text in zip(strings_of_texts(texts), texts, strict=True):
        assert [x.tolist() for x in got] == [x.tolist() for x in anchored_strings(text)]
    assert all(len(x.start) == 0 for x in strings_of_texts([b"", b"short"]))
