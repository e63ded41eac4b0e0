"""Runs of repeating words against a search that compares all words at all distances."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadline.llm.word_runs import PRIME, find_runs, residue, run_digests, transform, word_runs


def plain_runs(words):
    """(start, length, period) of all runs, with the smallest period of each."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if end > at and length >= max(24, 3 * period):
                found.setdefault((at, length), period)
            at = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def runs_of(documents):
    words = np.array([w for d in documents for w in d], np.int64)
    found = [[] for _ in documents]
    for doc, *run in find_runs(words, np.cumsum([0, *map(len, documents)])).tolist():
        found[doc].append(tuple(run))
    return found


@pytest.mark.parametrize("n", [16, 64, 128, 1024, 16384])
def test_transforms_are_exact(n):
    x = residue(np.random.default_rng(n).integers(0, PRIME, (2, n)).astype(float))
    assert (residue(transform(transform(x), inverse=True) * pow(n, -1, PRIME)) == x).all()


repeated = st.builds(lambda part, times: (part * times)[: len(part) * times - times // 2], st.lists(st.integers(0, 3), min_size=1, max_size=30), st.integers(1, 30))


@settings(deadline=None, max_examples=200)
@given(st.lists(st.lists(repeated | st.lists(st.integers(0, 9), max_size=40), max_size=4).map(lambda parts: sum(parts, [])), max_size=5))
def test_finds_what_plain_comparison_finds(documents):
    assert runs_of(documents) == [plain_runs(d) for d in documents]


def test_large_blocks():
    rng = np.random.default_rng(5)
    documents = [np.resize(rng.integers(0, 500, period), size).tolist() for period, size in ((1500, 4700), (1, 3000), (257, 4000), (600, 1799))]
    assert runs_of(documents) == [[(0, 4700, 1500)], [(0, 3000, 1)], [(0, 4000, 257)], []]


def test_documents(spark, make_docs):
    texts = [None, "", " \t ", "a b " * 30, "x" + " y" * 23, "x" + " y\n" * 24, "lead " + "one two three " * 9 + "end", "word " * 5000, "é ü " * 12, "a b " * 30]
    docs = make_docs(texts).selectExpr("*", "1 as runs", "2 as start", "'x' as collapsed")
    got = {r.doc_id: r for r in word_runs(docs).collect()}
    digests = {r.doc_id: r for r in run_digests(docs).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words)
        left = " ".join(w for k, w in enumerate(words) if not any(s + p <= k < s + n for s, n, p in runs))
        assert [tuple(r) for r in got[i].runs] == runs
        assert got[i].collapsed == left
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None, None, None))
        assert digests[i][1:6] == (len(runs), *best, best[0] if best[0] is None else 1000 * best[1] // best[2])
        assert digests[i].runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert digests[i].collapsed_sha256 == hashlib.sha256(left.encode()).hexdigest()
    assert run_digests(docs.limit(0)).count() == 0
