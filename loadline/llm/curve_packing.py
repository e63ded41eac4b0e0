"""Packs documents into training sequences so that similar documents share them.

Every document gets a hashed vector of its tokens, projected to three dimensions
and placed on a Hilbert curve. Rows are range-sorted by that position, and each
range is cut into full sequences, so a sequence holds neighbours on the curve.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadline.llm.storage import staged
from loadline.llm.tokens import encoded_slices, id_field, tokenizer_path

#: Buckets of the hashed document vector, dimensions kept of it, grid bits for each.
BUCKETS, DIMENSIONS, BITS = 512, 3, 16

#: Bytes of ids in one outgoing batch.
BATCH_BYTES = 8 << 20


def hilbert_positions(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of grid coordinates below ``2**bits``."""
    axes = cells.astype(np.int64).T.copy()
    for level in reversed(range(1, bits)):
        low = (1 << level) - 1
        for axis in axes:
            high = (axis >> level) & 1 == 1
            swapped = np.where(high, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(high, low, swapped)
            axis ^= swapped
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    flips = np.zeros(axes.shape[1], np.int64)
    for level in range(1, bits):
        flips ^= ((axes[-1] >> level) & 1) * ((1 << level) - 1)
    axes ^= flips
    position = np.zeros(axes.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            position = position << 1 | (axis >> level) & 1
    return position


def curve_positions(documents: list[np.ndarray]) -> np.ndarray:
    """Where documents, given by their token ids, lie on the curve."""
    spread = np.array([np.bincount((ids.astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(23), minlength=BUCKETS) for ids in documents])
    vectors = np.sqrt(spread)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    directions = np.random.default_rng(7).standard_normal((BUCKETS, DIMENSIONS))
    directions -= directions.mean(axis=0)
    cells = (1 << BITS) / (1 + np.exp(-3 * (vectors @ directions)))
    return hilbert_positions(np.minimum(cells, (1 << BITS) - 1), BITS)


class Sequences:
    """Cuts a stream of documents into sequences and gathers the pieces as rows."""

    def __init__(self, length: int, first_id: int) -> None:
        self.length, self.next_id = length, first_id
        self.open: list[tuple[object, int, int, np.ndarray]] = []
        self.room = length
        self.rows: list[tuple] = []
        self.bytes = 0

    def add(self, doc_id: object, ids: np.ndarray) -> None:
        start = 0
        while start < len(ids):
            piece = ids[start : start + self.room]
            self.open.append((doc_id, start, len(ids), piece))
            self.room -= len(piece)
            start += len(piece)
            if not self.room:
                self.close()

    def close(self) -> None:
        offset = 0
        for doc_id, start, total, piece in self.open:
            self.rows.append((doc_id, start, len(piece), total, self.next_id, offset, piece.astype("<u4").tobytes()))
            offset += len(piece)
            self.bytes += 4 * len(piece)
        self.next_id += bool(self.open)
        self.open, self.room = [], self.length

    def finish(self) -> None:
        """Cut what is left into sequences whose lengths are powers of two, which need no padding."""
        left, rest = self.open, self.length - self.room
        self.open = []
        while rest:
            self.room = size = 1 << (rest.bit_length() - 1)
            while self.room:
                doc_id, start, total, piece = left.pop(0)
                if len(piece) > self.room:
                    left.insert(0, (doc_id, start + self.room, total, piece[self.room :]))
                    piece = piece[: self.room]
                self.open.append((doc_id, start, total, piece))
                self.room -= len(piece)
            self.close()
            rest -= size

    def take(self, schema: pa.Schema) -> pa.RecordBatch:
        columns = zip(*self.rows, strict=True) if self.rows else [[] for _ in schema]
        batch = pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
        self.rows, self.bytes = [], 0
        return batch


def pack_along_curve(docs: DataFrame, tokenizer: str | None = None, length: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens, near neighbours together.

    Returns one row per piece: ``doc_id``, ``start`` (the document's ids before
    it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and
    ``token_ids`` (little-endian unsigned 32-bit). Every id of every document, with
    the closing ``end_id``, lies in exactly one piece. Sequences are full, but for
    the last ones of each range of the curve, whose lengths are powers of two; so
    nothing needs padding.

    A null or empty text is a document of ``end_id`` alone. Repeated rows and null
    ids are packed like any others; other columns are not read. An empty table gives
    no rows.
    """
    path = tokenizer or tokenizer_path()
    id_type = id_field(docs, id_col)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, documents in encoded_slices(batches, path, end_id):
            yield pa.record_batch([pa.array(curve_positions(documents)), ids, pa.array([x.astype("<u4" if x.itemsize > 2 else "<u2").tobytes() for x in documents], pa.binary()), pa.array([x.itemsize for x in documents], pa.int32())], names=["position", "doc_id", "ids", "width"])

    placed = T.StructType([T.StructField("position", T.LongType()), id_type, T.StructField("ids", T.BinaryType()), T.StructField("width", T.IntegerType())])
    encoded = staged(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(encode, placed), "curve-packing")
    ordered = encoded.repartitionByRange("position", "doc_id").sortWithinPartitions("position", "doc_id").withColumn("part", F.spark_partition_id())

    pieces = T.StructType([id_type, *(T.StructField(name, T.LongType()) for name in ("start", "length", "doc_tokens", "sequence_id", "offset")), T.StructField("token_ids", T.BinaryType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = schema = None
        for batch in batches:
            if sequences is None and batch.num_rows:
                sequences = Sequences(length, batch.column("part")[0].as_py() << 40)
                schema = pa.schema([("doc_id", batch.schema.field("doc_id").type), *((name, pa.int64()) for name in ("start", "length", "doc_tokens", "sequence_id", "offset")), ("token_ids", pa.binary())])
            for doc_id, ids, width in zip(*(batch.column(c) for c in ("doc_id", "ids", "width")), strict=True):
                sequences.add(doc_id.as_py(), np.frombuffer(ids.as_py(), f"<u{width.as_py()}"))
                if sequences.bytes > BATCH_BYTES:
                    yield sequences.take(schema)
        if sequences:
            sequences.finish()
            yield sequences.take(schema)

    return ordered.mapInArrow(pack, pieces)
