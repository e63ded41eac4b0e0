"""The corpus operators over the tables of one folder.

Each function takes ``(spark, data_dir)`` and returns a DataFrame; ``data_dir``
holds ``documents.parquet`` and the other corpus tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadline.llm.bit_slices import top_matches
from loadline.llm.curve_packing import pack_along_curve
from loadline.llm.exact_copies import exact_copies
from loadline.llm.fit_packing import pack_best_fit
from loadline.llm.near_duplicates import near_duplicates
from loadline.llm.personal_data import KINDS, personal_data
from loadline.llm.pieces import encode_pieces, piece_table
from loadline.llm.quality import quality_score, text_statistics, train_quality
from loadline.llm.quality_rules import apply_rules, measured
from loadline.llm.repeated_text import remove_repeated_text
from loadline.llm.storage import staged
from loadline.llm.token_alignment import alignment_digests


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def curve_packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = pack_along_curve(table(spark, data_dir, "documents"), length=2048, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def fit_packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as an id matrix of 2048 columns, with segment ends and positions."""
    return pack_best_fit(table(spark, data_dir, "documents"))


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = table(spark, data_dir, "documents").select("doc_id", personal_data(F.col("text")).alias("spans"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    plain = F.filter("spans", lambda s: s.plain)
    counted = lambda kind: F.size(F.filter(plain, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(counted, KINDS), F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


#: Documents with at least this probability of being good are kept.
GOOD = 0.7


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    texts = staged(table(spark, data_dir, "documents").select("doc_id", text_statistics(F.col("text")).alias("statistics")), "quality")
    labels = table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    model = train_quality(texts.join(labels, "doc_id"))
    scored = texts.select("doc_id", held_out.alias("held_out"), quality_score(F.col("statistics"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles overlap by 85 % or more."""
    return near_duplicates(table(spark, data_dir, "documents"), words=3, percent=85)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document earlier ones already hold, and a checksum of what is left."""
    cut = remove_repeated_text(table(spark, data_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s.end - s.start)
    return cut.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches, among all embeddings, of every fiftieth one."""
    vectors = table(spark, data_dir, "embeddings")
    return top_matches(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def rule_filtered_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts that rules use."""
    rows = staged(measured(table(spark, data_dir, "documents")), "quality-rules")
    labels = table(spark, data_dir, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    return apply_rules(rows, labels).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def piece_encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as SentencePiece ids."""
    return encode_pieces(table(spark, data_dir, "documents"), piece_table(spark))


def documents_without_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies but for white space, and which of each group stays."""
    return exact_copies(table(spark, data_dir, "documents"))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the ids of two tokenizers line up in every document."""
    return alignment_digests(table(spark, data_dir, "documents"))
