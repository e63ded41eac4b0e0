"""Rule counts against plain Python, and the exactness of the binomial test."""

from __future__ import annotations

import re
from fractions import Fraction
from math import comb

import pytest
from pyspark.sql import functions as F

from loadline.llm.quality_rules import apply_rules, binomial_tail, measured, word_counts
from loadline.llm.queries import rule_filtered_documents
from tests.conftest import data_root

ODD = [None, "", " \n ", "a b c d e", "a b c d e f a b c d e", "x\ny\nx\n\n \n \nx ", "Ä# | é\x0bz\x1cq", "w " * 30_000, "a b c d e a b c d e a b", "\n".join("same line of five words" for _ in range(4))]


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = {}
    for w in windows:
        seen[w] = seen.get(w, 0) + 1
    covered = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_equal_plain_python(spark, make_docs):
    got = make_docs(ODD).select("doc_id", *(c.alias(n) for n, c in list(word_counts(F.col("text")).items())[:5])).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == [counts(t) for t in ODD]


def test_query_counts_whole_documents(spark):
    folder = str(data_root() / "odd")
    texts = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    rows = rule_filtered_documents(spark, folder).collect()
    assert len(rows) == 1000
    for r in rows:
        want = counts(texts[r.doc_id])
        assert tuple(r)[1:6] == want
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (r.base_failed and r.kept)


@pytest.mark.parametrize(("n", "k"), [(1, 0), (700, 0), (700, 3), (5000, 30), (5000, 45)])
def test_binomial_tail_is_exact(spark, n, k):
    got = spark.range(1).select(binomial_tail(F.lit(float(n)), F.lit(float(k)), 0.01)).first()[0]
    want = float(sum(comb(n, i) * Fraction(1, 100) ** i * Fraction(99, 100) ** (n - i) for i in range(k + 1)))
    assert got == pytest.approx(want, rel=1e-8)


def test_good_documents_stay_and_marked_ones_go(spark):
    rows = [(i, " ".join(f"w{i}x{j}" + "#" * (i % 10 == 0) for j in range(40)), "en") for i in range(4000)]
    docs = measured(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    judged = apply_rules(docs, spark.range(4000).select(F.col("id").alias("doc_id"), (F.col("id") % 10 != 0).alias("good")))
    assert {r.doc_id for r in judged.where("not kept").collect()} == set(range(0, 4000, 10))
    assert apply_rules(docs, spark.range(0).select(F.col("id").alias("doc_id"), F.lit(True).alias("good"))).where("kept").count() == 4000
