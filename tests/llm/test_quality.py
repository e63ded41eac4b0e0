"""Quality scores: held-out accuracy, calibration and odd texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from loadline.llm.quality import isotonic, quality_score, text_statistics, train_quality
from loadline.llm.queries import document_quality
from tests.conftest import data_root


def test_held_out_labels_are_predicted(spark):
    folder = str(data_root() / "sf0.1")
    scored = document_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").toPandas()
    good, bad = (scored.score[scored.quality == x].to_numpy() for x in (1, 0))
    assert (good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2 > 0.97
    assert (scored.predicted == scored.quality).mean() > 0.95
    assert scored.score.between(0, 1).all()


def test_isotonic_joins_falling_steps():
    centres, levels = isotonic(np.arange(4.0), np.array([0.0, 0.8, 0.4, 1.0]), np.array([1, 1, 1, 1]))
    assert centres.tolist() == [0, 1.5, 3]
    assert np.allclose(levels, [0, 0.6, 1])


def test_odd_texts_score_like_any(spark, make_docs):
    docs = make_docs([None, "", "\n", "a", "word " * 50_000, "a", "Ä퟿"]).select("doc_id", text_statistics(F.col("text")).alias("statistics"))
    unlabelled = train_quality(docs.withColumn("label", F.lit(None).cast("int")))
    assert {r.score for r in docs.select(quality_score(F.col("statistics"), unlabelled).alias("score")).collect()} == {1.0}
    model = train_quality(docs.withColumn("label", (F.col("doc_id") % 2).cast("int")))
    scores = {r.doc_id: r.score for r in docs.select("doc_id", quality_score(F.col("statistics"), model).alias("score")).collect()}
    assert len(scores) == 7 and all(0 <= x <= 1 for x in scores.values())
    assert scores[0] == scores[1] and scores[3] == scores[5]
    assert docs.limit(0).select(quality_score(F.col("statistics"), model)).count() == 0
