"""Groups documents whose texts are equal, byte by byte, in compressed radix tries.

A trie's path to a text starts with the text's length and a hash of its content, so
tries can be split by those two: every text of one length and hash meets in one
partition, sorted, and a branch is finished as soon as the next one begins. Finished
branches leave memory, so a task holds one branch and never a whole partition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes of distinct texts that a task holds before it passes them on.
HELD_BYTES = 16 << 20

#: Deleted from texts before they are compared: space and the control characters from tab to carriage return.
WHITE_SPACE = b" \t\n\x0b\f\r"


class Node:
    """A node of a trie: the bytes that lead to it, its branches by first byte, and the owner of the text that ends here."""

    __slots__ = ("branches", "label", "owner")

    def __init__(self, label: bytes = b"") -> None:
        self.label, self.branches, self.owner = label, {}, None


def shared_length(a: bytes, b: bytes) -> int:
    """How many leading bytes two strings have in common, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def terminal(root: Node, text: bytes) -> Node:
    """The node at which ``text`` ends; made, and an edge split where needed, if the trie lacks it."""
    node, at = root, 0
    while at < len(text):
        child = node.branches.get(text[at])
        if child is None:
            child = node.branches[text[at]] = Node(text[at:])
        elif not text.startswith(child.label, at):
            shared = shared_length(child.label, text[at : at + len(child.label)])
            upper = node.branches[text[at]] = Node(child.label[:shared])
            child.label = child.label[shared:]
            upper.branches[child.label[0]] = child
            child = upper
        node, at = child, at + len(child.label)
    return node


def rank(length: int, doc_id: object) -> tuple:
    """Orders rows of equal texts, the one that stays first: most characters, then the smallest id, nulls last."""
    return (-length, doc_id is None, doc_id)


class Group:
    """Copies of one text: how many, which row stays, and what else is known of them."""

    __slots__ = ("best", "parts", "sha", "size", "text")

    def __init__(self, text: bytes, sha: bytes) -> None:
        self.text, self.sha, self.size, self.best, self.parts = text, sha, 0, None, []

    def add(self, size: int, best: tuple) -> None:
        self.size += size
        if self.best is None or best < self.best:
            self.best = best


def _schema(docs: DataFrame) -> T.StructType:
    """Rows that travel: documents without a text, and owners of texts without a document."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return T.StructType.fromDDL(f"doc_id {kind}, part int, sha binary, n_bytes long, bucket long, text binary, size long, length long, owner {kind}")


def _local_owners(docs: DataFrame) -> DataFrame:
    """Equal texts of one task come together first, so that a text with very many copies travels once a task."""
    schema = _schema(docs)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, root, groups = TaskContext.get().partitionId(), 0, Node(), []
        arrow = None

        def owners() -> pa.RecordBatch:
            columns = [
                [None] * len(groups), [part] * len(groups), [g.sha for g in groups], [len(g.text) for g in groups],
                [int.from_bytes(g.sha[:8], "big", signed=True) for g in groups], [g.text for g in groups],
                [g.size for g in groups], [-g.best[0] for g in groups], [g.best[2] for g in groups],
            ]
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, arrow, strict=True)], names=schema.names)

        for batch in batches:
            ids = batch.column(0)
            arrow = [ids.type, pa.int32(), pa.binary(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), ids.type]
            texts, shas = batch.column(1).fill_null(""), []
            lengths = pc.utf8_length(texts).to_pylist()
            for doc_id, length, text in zip(ids.to_pylist(), lengths, texts.cast(pa.binary()), strict=True):
                text = text.as_py().translate(None, WHITE_SPACE)
                node = terminal(root, text)
                if node.owner is None:
                    node.owner = Group(text, hashlib.sha256(text).digest())
                    groups.append(node.owner)
                    held += len(text)
                node.owner.add(1, rank(length, doc_id))
                shas.append(node.owner.sha)
                if held > HELD_BYTES:
                    yield owners()
                    held, root, groups = 0, Node(), []
            n = len(ids)
            nothing = [pa.nulls(n, t) for t in arrow[5:]]
            # Documents are dealt out evenly: a bucket of their own number, before all real lengths.
            yield pa.record_batch([ids, pa.array([part] * n, pa.int32()), pa.array(shas, pa.binary()), pa.array([-1] * n, pa.int64()), pa.array(range(n), pa.int64()), *nothing], names=schema.names)
        if groups:
            yield owners()

    return docs.mapInArrow(find, schema)


def _owners(rows: DataFrame) -> DataFrame:
    """Give every owner of a task's texts the group that its text has over all tasks."""
    schema = rows.schema

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        branch, root, groups = None, Node(), []

        def finished() -> Iterator[pa.RecordBatch]:
            for g in groups:
                n = len(g.parts)
                columns = [[None] * n, g.parts, [g.sha] * n, [len(g.text)] * n, [0] * n, [None] * n, [g.size] * n, [-g.best[0]] * n, [g.best[2]] * n]
                yield columns

        for batch in batches:
            done = []
            travels = pc.less(batch.column(3), 0)
            yield batch.filter(travels)
            rest = batch.filter(pc.invert(travels))
            for part, sha, n_bytes, bucket, text, size, length, owner in zip(*(c.to_pylist() for c in rest.columns[1:]), strict=True):
                if branch != (n_bytes, bucket):
                    done += finished()
                    branch, root, groups = (n_bytes, bucket), Node(), []
                node = terminal(root, text)
                if node.owner is None:
                    node.owner = Group(text, sha)
                    groups.append(node.owner)
                node.owner.add(size, rank(length, owner))
                node.owner.parts.append(part)
            if done:
                yield _joined(done, batch.schema)
            last = batch.schema
        if groups:
            yield _joined(list(finished()), last)

    return rows.mapInArrow(find, schema)


def _joined(pieces: list[list[list]], schema: pa.Schema) -> pa.RecordBatch:
    columns = ([x for piece in column for x in piece] for column in zip(*pieces, strict=True))
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group rows whose texts are equal once white space is deleted; null counts as empty.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the id of the row that stays: the
    one with the most characters, then the smallest id, null last), ``group_size``, ``kept`` (whether
    the row has that id, so rows that repeat an id stay together) and ``text_sha256`` of the
    text without white space. An empty table gives an empty result; further columns are ignored.
    """
    rows = _local_owners(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")))
    met = _owners(rows.repartition("n_bytes", "bucket").sortWithinPartitions("n_bytes", "bucket"))
    # A task's copies of one text are at most its own rows, however many copies there are in all.
    copies = Window.partitionBy("sha", "part")
    group = F.max(F.when(F.col("n_bytes") >= 0, F.struct("size", "owner"))).over(copies)
    found = met.select("doc_id", "n_bytes", "sha", group.alias("group")).where("n_bytes < 0")
    kept = F.col("doc_id").eqNullSafe(F.col("group.owner"))
    return found.select("doc_id", F.col("group.owner").alias("keep_id"), F.col("group.size").alias("group_size"), kept.alias("kept"), F.lower(F.hex("sha")).alias("text_sha256"))
