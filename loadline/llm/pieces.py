"""SentencePiece encoding and decoding of whole documents.

The path through a text's pieces with the highest total score is found where the text is read,
so encoding shuffles and writes nothing, however many rare words the texts hold.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Stands for a space in pieces.
SPACE = "▁"

#: Score of a character that no piece holds and that its bytes stand for; below that of any piece.
BYTES_SCORE = -1e6

#: Characters, in all, of the texts that a task encodes together; a longer text goes by itself.
COMMON_CHARS = 1 << 19


def piece_table(spark: SparkSession, path: str | None = None) -> DataFrame:
    """``id``, ``piece``, ``score`` and ``raw`` (the bytes it stands for, in hex) of a SentencePiece model file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        special = model.is_control(i) or model.is_unknown(i)
        raw = piece[3:5] if model.is_byte(i) else "" if special else piece.replace(SPACE, " ").encode().hex()
        rows.append((i, None if special or model.is_byte(i) else piece, float(model.get_score(i)), raw.upper()))
    return spark.createDataFrame(rows, "id int, piece string, score double, raw string")


def _best_path_tokenizer(pieces: DataFrame):
    """A tokenizer that takes the path with the highest score and spells other characters in bytes."""
    from tokenizers import Tokenizer, models

    # It scores an unknown character 10 below the last entry, so texts never match the names of bytes and control pieces.
    unused = BYTES_SCORE + 10
    vocabulary = []
    for r in pieces.orderBy("id").collect():
        if r.piece is None:
            vocabulary.append((f"<0x{r.raw}>" if r.raw else f"<control {r.id}>", unused))
        else:
            vocabulary.append((r.piece, unused if SPACE in r.piece.lstrip(SPACE) else r.score))
    return Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))


def _together(sizes: list[int], most: int) -> Iterator[slice]:
    """Consecutive texts with at most ``most`` characters in all, or a single one."""
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > most:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if sizes:
        yield slice(start, len(sizes))


def encode_pieces(docs: DataFrame, pieces: DataFrame, id_col: str = "doc_id", text_col: str = "text", common_chars: int = COMMON_CHARS) -> DataFrame:
    """``doc_id`` and ``ids`` of each row's text: of all ways to cut it into pieces, the one with the highest score.

    As in the library of that name a text starts with a space, and characters without
    a piece are spelt in bytes. Pieces don't reach from one word into the next.
    ``decode_pieces`` gives the text back. A null or empty text has no ids; a text's
    own ``▁`` reads as a space. An empty table gives an empty one, and other columns are left out.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    tokenizer = docs.sparkSession.sparkContext.broadcast(_best_path_tokenizer(pieces))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for batch in batches:
            for at in _together(pc.utf8_length(batch.column("text")).fill_null(0).to_pylist(), common_chars):
                part = batch.slice(at.start, at.stop - at.start)
                spaced = pc.replace_substring(part.column("text").fill_null(""), " ", SPACE).to_pylist()
                found = tokenizer.value.encode_batch_fast([SPACE + text if text else "" for text in spaced], add_special_tokens=False)
                ids = [x.ids for x in found]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(ends, pa.array(np.fromiter(chain.from_iterable(ids), np.int32, ends[-1])))
                yield pa.record_batch([part.column("doc_id"), lists], names=["doc_id", "ids"])

    return texts.mapInArrow(encode, T.StructType([texts.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def decode_pieces(encoded: DataFrame, pieces: DataFrame) -> DataFrame:
    """Replace ``ids`` by the ``text`` they stand for. The piece table travels to every task as one row."""
    table = pieces.agg(F.transform(F.sort_array(F.collect_list(F.struct("id", "raw"))), lambda p: p["raw"]).alias("_raw"))
    raw = F.array_join(F.transform("ids", lambda i: F.get("_raw", i)), "")
    text = F.substr(F.decode(F.unhex(raw), "UTF-8"), F.lit(2))
    return encoded.join(F.broadcast(table)).withColumn("text", text).drop("ids", "_raw")
