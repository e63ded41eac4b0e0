"""Packs documents into fixed-length id matrices by best-fit decreasing.

Packing is local to a run of documents in their input order, so rows are never
shuffled; a run holds thousands of pieces, enough to fill sequences almost fully.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadline.llm.tokens import encoded_slices, id_field, tokenizer_path

#: Tokens packed together; this bounds a task's memory.
RUN_TOKENS = 4_000_000


class OpenSequences:
    """Sequences by free room, in a segment tree that finds the least sufficient room."""

    def __init__(self, length: int) -> None:
        self.leaves = 1 << length.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(length + 1)]

    def put(self, room: int, sequence: int) -> None:
        self.by_room[room].append(sequence)
        self._count(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """The fullest sequence with room for ``size``, with its room; none if all are too full."""
        node = size + self.leaves
        while not self.filled[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.filled[2 * node])
        room = node - self.leaves
        self._count(room, -1)
        return self.by_room[room].pop(), room

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.filled[node] += change
            node >>= 1


def best_fit(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Group items into sequences: the largest first, each where it leaves the least room."""
    sequences: list[list[int]] = []
    free = OpenSequences(length)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        found = free.take(size)
        if found is None:
            found = len(sequences), length
            sequences.append([])
        sequence, room = found
        sequences[sequence].append(item)
        if room > size:
            free.put(room - size, sequence)
    return sequences


def pack_best_fit(docs: DataFrame, tokenizer: str | None = None, length: int = 2048, end_id: int = 49407, pad_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into rows of exactly ``length`` ids.

    Returns one row per sequence: ``sequence_id``; ``token_ids``, one row of the id
    matrix, padded with ``pad_id``; ``position_ids``, which start at 0 again with each
    piece; both little-endian unsigned, two bytes an id where the vocabulary and
    ``length`` allow, else four. ``cu_seqlens`` holds 0 and the end of each piece,
    ``doc_ids`` and ``doc_starts`` say whose ids a piece holds and from where.
    Documents longer than a sequence are cut, and no id is lost.

    A null or empty text is a document of ``end_id`` alone. Repeated rows and null
    ids are packed like any others; other columns are not read. An empty table gives
    no rows.
    """
    path = tokenizer or tokenizer_path()
    id_type = id_field(docs, id_col)
    schema = T.StructType([T.StructField("token_ids", T.BinaryType()), T.StructField("position_ids", T.BinaryType()), T.StructField("cu_seqlens", T.ArrayType(T.IntegerType())), T.StructField("doc_ids", T.ArrayType(id_type.dataType)), T.StructField("doc_starts", T.ArrayType(T.LongType()))])

    def rows(pieces: list[tuple[object, int, np.ndarray]], id_arrow: pa.DataType) -> Iterator[pa.RecordBatch]:
        width = pieces[0][2].dtype if length <= 1 << 16 else np.dtype("<u4")
        sequences = best_fit(np.array([len(x[2]) for x in pieces]), length)
        counting = np.arange(length, dtype=width)
        for at in range(0, len(sequences), 512):
            out: list[list] = [[], [], [], [], []]
            for members in sequences[at : at + 512]:
                own = [pieces[i] for i in members]
                ids, positions = np.full(length, pad_id, width), np.zeros(length, width)
                ends = np.cumsum([0, *(len(x[2]) for x in own)])
                for (_, _, piece), start, end in zip(own, ends[:-1], ends[1:], strict=True):
                    ids[start:end] = piece
                    positions[start:end] = counting[: end - start]
                for column, value in zip(out, (ids.tobytes(), positions.tobytes(), ends.tolist(), [x[0] for x in own], [x[1] for x in own]), strict=True):
                    column.append(value)
            types = [pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(id_arrow), pa.list_(pa.int64())]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(out, types, strict=True)], names=schema.names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run: list[tuple[object, int, np.ndarray]] = []
        held = 0
        for doc_ids, documents in encoded_slices(batches, path, end_id):
            for doc_id, ids in zip(doc_ids.to_pylist(), documents, strict=True):
                run += [(doc_id, start, ids[start : start + length]) for start in range(0, len(ids), length)]
                held += len(ids)
            if held >= RUN_TOKENS:
                yield from rows(run, doc_ids.type)
                run, held = [], 0
        if run:
            yield from rows(run, doc_ids.type)

    packed = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(pack, schema)
    return packed.select(F.monotonically_increasing_id().alias("sequence_id"), *schema.names)
