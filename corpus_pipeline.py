"""Turns a table of documents into packed training sequences, in five stages.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame: the documents it
keeps, with all their columns, or from the last stage the packed pieces. ``run``
writes each stage's result to shared storage before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadline.llm.curve_packing import pack_along_curve
from loadline.llm.marks import without
from loadline.llm.near_duplicates import near_duplicates
from loadline.llm.personal_data import redacted
from loadline.llm.quality import quality_score, text_statistics, train_quality
from loadline.llm.queries import GOOD, table
from loadline.llm.repeated_text import kept_text, remove_repeated_text
from loadline.llm.storage import staged


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the text, and its length where the table has one."""
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else changed


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the classifier, trained on all labels, finds bad."""
    labels = table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    measured = docs.select("doc_id", text_statistics(F.col("text")).alias("statistics"))
    model = train_quality(staged(measured.join(labels, "doc_id"), "labelled-statistics"))
    return docs.where(quality_score(text_statistics(F.col("text")), model) >= GOOD)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents whose five-word shingles overlap by 80 % or more, keep the one with the least id.

    Texts without words are copies of nothing. Ids must not repeat: rows that share one stay or go together.
    """
    copies = near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return without(docs, staged(copies, "copies"))


def cut_repeated_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut text of 50 bytes and more that a document with a smaller id holds too.

    Null texts stay null. Columns of the table that are named like those of the cut, ``kept`` and ``removed``, stay as they are.
    """
    aside = {c: f"_own_{c}" for c in ("kept", "removed") if c in docs.columns}
    cut = remove_repeated_text(docs.withColumnsRenamed(aside))
    text = F.when(F.size("removed") > 0, kept_text(F.col("kept"))).otherwise(F.col("text"))
    cut = with_text(cut.withColumn("text", text), F.col("text")).drop("kept", "removed")
    return cut.withColumnsRenamed({own: c for c, own in aside.items()}).select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return with_text(docs, redacted(F.col("text")))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens, near neighbours together."""
    return pack_along_curve(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated text", cut_repeated_text),
    ("personal data", redact_personal_data),
    ("curve packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
