"""Exact copies against a comparison of whole texts, and the trie by itself."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st

from loadline.llm import exact_copies as module
from loadline.llm.exact_copies import Node, exact_copies, terminal
from loadline.llm.queries import documents_without_copies
from tests.conftest import data_root


def expected(rows):
    """(doc_id, text) rows grouped by plain comparison."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id))
    found = []
    for text, members in groups.items():
        best = min(members)[2]
        sha = hashlib.sha256(text.encode()).hexdigest()
        found += [(m[2], best, len(members), m[2] == best, sha) for m in members]
    return sorted(found, key=repr)


def got(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_groups_equal_texts(spark):
    long = "word " * 50_000
    texts = ["a b", "ab", "a\tb\n", "", None, " \x0b", " ", "é", "é", "ab ", long, long + "x", long.strip()] + ["hot copy"] * 300 + [f"own {i % 40}" for i in range(100)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, "hot copy"), (None, "hot copy"), (None, "alone"), (0, "a b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    clashing = docs.selectExpr("*", "1 as part", "'x' as sha", "2 as size", "3 as owner")
    assert got(exact_copies(clashing)) == expected(rows)
    named = docs.selectExpr("cast(doc_id as string) as id", "text as body")
    assert got(exact_copies(named, "id", "body")) == expected([(None if i is None else str(i), t) for i, t in rows])
    assert exact_copies(docs.limit(0)).count() == 0


def test_texts_passed_on_early_meet_again(make_docs, monkeypatch):
    texts = [f"text {i % 9} " + "x" * (i % 9) for i in range(60)]
    plain = got(exact_copies(make_docs(texts)))
    monkeypatch.setattr(module, "HELD_BYTES", 20)
    assert got(exact_copies(make_docs(texts))) == plain == expected(enumerate(texts))


@given(st.lists(st.binary(max_size=6) | st.text("ab", max_size=9).map(str.encode)))
def test_trie_tells_texts_apart(texts):
    root, seen = Node(), {}
    for text in texts:
        assert terminal(root, text) is seen.setdefault(text, terminal(root, text))
    for text in texts:
        assert terminal(root, text) is seen[text]
    assert len({id(node) for node in seen.values()}) == len(seen)


def test_documents_table(spark):
    folder = str(data_root() / "odd")
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    assert got(documents_without_copies(spark, folder)) == expected(map(tuple, rows))
