"""The pipeline's stages on the corpus tables, and on rows with nulls."""

from __future__ import annotations

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES, run
from tests.conftest import data_root


def test_packs_what_the_stages_keep(spark):
    folder = str(data_root() / "sf0.001")
    ids = {r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()}
    packed = run(spark, folder).select("doc_id", "length").toPandas()
    assert len(ids) / 2 < packed.doc_id.nunique() < len(ids)
    assert set(packed.doc_id) <= ids


@pytest.mark.parametrize(("name", "stage"), STAGES[:-1])
def test_stages_keep_columns_and_plain_documents(spark, make_docs, name, stage):
    folder = str(data_root() / "sf0.001")
    texts = ["The quiet river turned east before it met the old stone bridge near our town."] + [None, ""]
    docs = make_docs(texts)
    got = stage(spark, docs, folder)
    assert got.schema.simpleString() == docs.schema.simpleString()
    if name != "quality classifier":
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, docs.collect()))
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_cutting_text_keeps_columns_of_the_same_name(spark, make_docs):
    passage = " ".join(f"passage{i}" for i in range(20))
    docs = make_docs([f"first {passage} a", f"second {passage} b", None]).selectExpr("*", "doc_id * 10 as kept", "'own' as removed")
    got = {r.doc_id: r for r in corpus_pipeline.cut_repeated_text(spark, docs, "").collect()}
    assert [(got[i].kept, got[i].removed) for i in range(3)] == [(0, "own"), (10, "own"), (20, "own")]
    assert passage in got[0].text and passage not in got[1].text and got[2].text is None
