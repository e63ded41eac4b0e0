"""Removes text of 50 bytes and more that an earlier document already holds.

Texts are dealt into blocks once. Blocks send the hashes of their anchors to
buckets and learn which ones other documents hold too; only strings around those
are then sent. Each bucket joins equal strings, finds the windows that different
strings share with a Burrows-Wheeler transform, and tells every block which windows
an earlier document holds. A string travels once for each block, however many
documents repeat it.

Text beside a frequent passage differs from document to document, so a few anchors
can have very many strings. The windows of those are dealt out by their own hashes
instead, and only equal ones meet.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadline.llm.repeats import WINDOW, Strings, first_owners, single_windows, strings_of_texts

#: Text of one block; blocks for each partition, which even out their sizes.
BLOCK_BYTES, BLOCKS_EACH = 8 << 20, 4

#: Bytes of strings compared at once.
COMPARED_BYTES = 1 << 18

#: Bytes of short texts that are searched for anchors at once.
SEARCHED_BYTES = 1 << 16

#: Strings around one anchor, counted in each block, from which on their windows are dealt out singly.
CROWD = 1 << 13

#: Bytes of an anchor's hash that tell it from others in the first exchange.
SHORT = 5

LAST_ID = np.iinfo(np.int64).max


def _pack(values: np.ndarray | bytes, kind: str = "u1") -> bytes:
    raw = values if isinstance(values, bytes) else values.astype(kind).tobytes()
    return zstandard.compress(raw, 1)


def _unpack(columns: Iterable[pa.Scalar], kind: str) -> list[np.ndarray]:
    return [np.frombuffer(zstandard.decompress(x.as_py()), kind) for x in columns]


def _joined(columns: Iterable[pa.Scalar], kind: str) -> np.ndarray:
    return np.concatenate([*_unpack(columns, kind), np.empty(0, kind)])


def _short(anchors: np.ndarray) -> np.ndarray:
    return anchors >> np.uint64(64 - 8 * SHORT)


def _places(anchors: np.ndarray, bucket: np.ndarray | int) -> np.ndarray:
    """Short anchors together with their buckets, as one number."""
    return anchors << np.uint64(64 - 8 * SHORT) | np.asarray(bucket, np.uint64)


def _chosen(strings: Strings, which: np.ndarray) -> Strings:
    return Strings(*(x[which] for x in strings))


def _documents(block: pa.Table) -> Iterator[tuple[int, int, bytes]]:
    """(row, id, bytes) of a block's texts by rising id; rows without an id come last."""
    ids = block.column("doc_id").fill_null(LAST_ID).to_numpy()
    texts = block.column("text")
    for row in np.argsort(ids, kind="stable").tolist():
        text = texts[row].as_py()
        yield row, int(ids[row]), text.encode() if text else b""


def _with_strings(block: pa.Table) -> Iterator[tuple[int, int, bytes, Strings]]:
    """The documents of a block with their strings."""
    lot, size = [], 0
    for document in _documents(block):
        lot.append(document)
        size += len(document[2])
        if size >= SEARCHED_BYTES:
            yield from ((*own, found) for own, found in zip(lot, strings_of_texts([x[2] for x in lot]), strict=True))
            lot, size = [], 0
    yield from ((*own, found) for own, found in zip(lot, strings_of_texts([x[2] for x in lot]), strict=True))


def _dealt(anchors: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """The positions of anchors that belong to each bucket."""
    bucket = (anchors % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    for own in np.split(order, cuts[1:]) if len(order) else []:
        yield int(bucket[own[0]]), own


def _member(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which values a sorted table holds."""
    if not len(table):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def remove_repeated_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut from each text all bytes covered by a 50-byte string that also starts in a text with a smaller id.

    Texts are UTF-8 bytes, strings never reach across documents and are judged on the
    input. Returns the columns ``doc_id``, ``text`` and all others of ``docs`` (an integer
    id is needed), with ``kept`` (the bytes left, in a row) and ``removed`` (spans cut,
    as an array of start and end). Columns of ``docs`` named ``kept`` or ``removed`` are
    replaced.

    A null or empty text keeps nothing and loses nothing. A row without an id comes
    after all others; rows with the same id do not cut each other. An empty table gives
    no rows.
    """
    spark = docs.sparkSession
    rows = docs.withColumnsRenamed({id_col: "doc_id", text_col: "text"}).drop("kept", "removed").withColumn("doc_id", F.col("doc_id").cast("long"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // (BLOCK_BYTES * BLOCKS_EACH)))
    blocks, buckets = partitions * BLOCKS_EACH, partitions
    dealt = rows.withColumn("_block", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks))).repartition(partitions, "_block")
    packed = lambda names: T.StructType([T.StructField("_bucket", T.LongType()), T.StructField("_block", T.LongType()), *(T.StructField(n, T.BinaryType()) for n in names)])

    def batch(rows: list[tuple], names: tuple[str, ...]) -> pa.Table:
        columns = list(zip(*rows, strict=True)) or [[]] * (2 + len(names))
        return pa.table({n: pa.array(c, pa.binary() if i > 1 else pa.int64()) for i, (n, c) in enumerate(zip(("_bucket", "_block", *names), columns, strict=True))})

    anchor_columns, shared_columns = ("anchors", "several", "more"), ("anchors", "crowded")

    def own_anchors(block: pa.Table) -> pa.Table:
        """Each distinct anchor once, and twice if several of the block's documents hold it; and how many more strings than one it has."""
        found = [x for *_, x in _with_strings(block)]
        anchors, count = np.unique(np.concatenate([np.unique(x.anchor) for x in found]), return_counts=True)
        different = np.unique(np.concatenate([x.content for x in found]), return_index=True)[1]
        strings = np.bincount(np.searchsorted(anchors, np.concatenate([x.anchor for x in found])[different]), minlength=len(anchors))
        more = np.repeat(np.maximum(strings, 1) - 1, np.minimum(count, 2))
        anchors = np.repeat(anchors, np.minimum(count, 2))
        more[1:][anchors[1:] == anchors[:-1]] = 0
        number, out = block.column("_block")[0].as_py(), []
        for bucket, own in _dealt(anchors, buckets):
            several = own[more[own] > 0]
            out.append((bucket, number, pack_short(anchors[own]), pack_short(anchors[several]), _pack(more[several], "<u4")))
        return batch(out, anchor_columns)

    def pack_short(anchors: np.ndarray) -> bytes:
        return _short(anchors).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :SHORT].tobytes()

    def unpack_short(raw: bytes) -> np.ndarray:
        wide = np.zeros((len(raw) // SHORT, 8), np.uint8)
        wide[:, :SHORT] = np.frombuffer(raw, np.uint8).reshape(-1, SHORT)
        return wide.view("<u8").ravel()

    def shared_anchors(bucket: pa.Table) -> pa.Table:
        """Tell each block which of its anchors occur in several documents, and which of those have a crowd of strings."""
        number = bucket.column("_bucket")[0].as_py()
        sent = [unpack_short(x.as_py()) for x in bucket.column("anchors")]
        anchors, count = np.unique(np.concatenate(sent), return_counts=True)
        shared = anchors[count > 1]
        strings = count.copy()
        for several, more in zip(bucket.column("several"), _unpack(bucket.column("more"), "<u4"), strict=True):
            np.add.at(strings, np.searchsorted(anchors, unpack_short(several.as_py())), more)
        crowded = anchors[(count > 1) & (strings >= CROWD)]
        replies = ((block.as_py(), np.unique(own[_member(own, shared)])) for block, own in zip(bucket.column("_block"), sent, strict=True))
        return batch([(number, block, _pack(own, "<u8"), _pack(_places(own[_member(own, crowded)], number), "<u8")) for block, own in replies if len(own)], shared_columns)

    string_columns = ("content", "anchor", "sizes", "first", "further", "bytes")

    def shared_strings(block: pa.Table, replies: pa.Table) -> pa.Table:
        """Each distinct string around a shared anchor, with the first and last document that holds it; of a crowd, each window's hash without its bytes."""
        if not block.num_rows or not replies.num_rows:
            return batch([], string_columns)
        shared, crowded = (np.unique(_joined(replies.column(n), "<u8")) for n in shared_columns)
        parts, pieces = [], []
        for _, doc_id, text, found in _with_strings(block):
            found = _chosen(found, _member(_short(found.anchor), shared))
            found = _chosen(found, np.unique(found.content, return_index=True)[1])
            if len(crowded):
                apart = _member(_places(_short(found.anchor), found.anchor % np.uint64(buckets)), crowded)
                windows = single_windows(text, _chosen(found, apart))
                windows = _chosen(windows, np.unique(windows.content, return_index=True)[1])
                found = _chosen(found, ~apart)
                parts.append((windows.content, windows.anchor, windows.content, np.full(len(windows.start), doc_id)))
                pieces += [b""] * len(windows.start)
            parts.append((found.content, found.anchor, found.anchor, np.full(len(found.start), doc_id)))
            pieces += [text[a : a + n + WINDOW - 1] for a, n in zip(found.start.tolist(), found.windows.tolist(), strict=True)]
        if not pieces:
            return batch([], string_columns)
        content, anchor, dealt_by, owner = map(np.concatenate, zip(*parts, strict=True))
        order = np.argsort(content, kind="stable")
        start = np.flatnonzero(np.diff(content[order], prepend=~content[order[:1]]))
        first, last = order[start], order[np.append(start[1:], len(order)) - 1]
        number, out = block.column("_block")[0].as_py(), []
        for bucket, own in _dealt(dealt_by[first], buckets):
            own = own[np.argsort(anchor[first[own]])]  # strings that are alike compress well side by side
            texts = [pieces[i] for i in first[own].tolist()]
            out.append((bucket, number, _pack(content[first[own]], "<u8"), _pack(anchor[first[own]] >> np.uint64(32), "<u4"), _pack(bytes(map(len, texts))), _pack(owner[first[own]], "<i8"), _pack(owner[last[own]] - owner[first[own]], "<i8"), _pack(b"".join(texts))))
        return batch(out, string_columns)

    held_columns = ("content", "offset", "windows", "owner", "crowded")

    def earlier_windows(bucket: pa.Table) -> pa.Table:
        """For each string, the first document that holds each of its windows, in runs."""
        joined = {n: _joined(bucket.column(n), kind) for n, kind in zip(string_columns, ("<u8", "<u4", "u1", "<i8", "<i8", "u1"), strict=True)}
        counts = [len(x) for x in _unpack(bucket.column("sizes"), "u1")]
        ends = np.cumsum(joined["sizes"], dtype=np.int64)
        text = joined["bytes"].tobytes()
        content, example, same = np.unique(joined["content"], return_index=True, return_inverse=True)
        owner = np.full(len(content), LAST_ID)
        np.minimum.at(owner, same, joined["first"])
        # A single window, or a string whose anchor no other string has, can only be held whole.
        size, around = joined["sizes"][example].astype(np.int64), joined["anchor"][example]
        single = size == 0
        group = np.unique(around, return_inverse=True)[1]
        whole = single | (np.bincount(group, ~single)[group] == 1)
        several = np.flatnonzero(~whole)
        runs = [np.column_stack([x := np.flatnonzero(whole), np.zeros_like(x), np.where(single, 1, size - WINDOW + 1)[x], owner[x]])]
        # Windows with different anchors differ, so strings are compared a few anchors at a time.
        several = several[np.argsort(group[several], kind="stable")]
        first = np.flatnonzero(np.diff(group[several], prepend=-1))
        share = np.cumsum(joined["sizes"][example[several]], dtype=np.int64)[first] // COMPARED_BYTES
        for own in np.split(several, first[1:][np.diff(share) > 0]) if len(several) else []:
            strings = [text[ends[i] - joined["sizes"][i] : ends[i]] for i in example[own].tolist()]
            for number, owners in zip(own.tolist(), first_owners(strings, owner[own]), strict=True):
                start = np.flatnonzero(np.diff(owners, prepend=-owners[:1] - 1))
                runs.append(np.column_stack([np.full(len(start), number), start, np.diff(start, append=len(owners)), owners[start]]))
        runs = np.concatenate(runs)
        runs = runs[np.argsort(runs[:, 0], kind="stable")]
        of = np.searchsorted(runs[:, 0], np.arange(len(content) + 1))
        out, at = [], 0
        for block, n in zip(bucket.column("_block").to_pylist(), counts, strict=True):
            own, last = same[at : at + n], (joined["first"] + joined["further"])[at : at + n]
            at += n
            many = of[own + 1] - of[own]
            picked = runs[np.repeat(of[own] - np.cumsum(many) + many, many) + np.arange(many.sum())]
            picked = picked[picked[:, 3] < np.repeat(last, many)]
            if len(picked):
                out.append((0, block, _pack(content[picked[:, 0]], "<u8"), _pack(picked[:, 1], "u1"), _pack(picked[:, 2], "u1"), _pack(picked[:, 3], "<i8"), _pack(np.unique(around[picked[single[picked[:, 0]], 0]]), "<u4")))
        return batch(out, held_columns)

    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def cut(block: pa.Table, replies: pa.Table) -> pa.Table:
        """Cut the windows that earlier documents hold."""
        content, offset, windows, owner, crowded = (_joined(replies.column(n), kind) for n, kind in zip(held_columns, ("<u8", "u1", "u1", "<i8", "<u4"), strict=True))
        crowded = np.unique(crowded)
        order = np.argsort(content, kind="stable")
        content, offset, windows, owner = content[order], offset[order].astype(np.int64), windows[order].astype(np.int64), owner[order]
        kept, removed = [b""] * block.num_rows, [[]] * block.num_rows
        for row, doc_id, text, found in _with_strings(block):
            if len(crowded):
                apart = single_windows(text, _chosen(found, _member(found.anchor >> np.uint64(32), crowded)))
                found = Strings(*map(np.concatenate, zip(found, apart, strict=True)))
            low, high = np.searchsorted(content, found.content), np.searchsorted(content, found.content, "right")
            many = high - low
            run = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
            start = np.repeat(found.start, many)
            earlier = owner[run] < doc_id
            start, run = start[earlier] + offset[run[earlier]], run[earlier]
            spans = merged(start, start + windows[run] + WINDOW - 1)
            at, left = 0, []
            for a, b in spans:
                left.append(text[at:a])
                at = b
            kept[row], removed[row] = b"".join([*left, text[at:]]), [{"start": a, "end": b} for a, b in spans]
        return block.drop_columns("_block").append_column("kept", pa.array(kept, pa.binary())).append_column("removed", pa.array(removed, pa.list_(span)))

    anchors = dealt.select("_block", "doc_id", "text").groupBy("_block").applyInArrow(own_anchors, packed(anchor_columns))
    shared = anchors.groupBy("_bucket").applyInArrow(shared_anchors, packed(shared_columns))
    strings = dealt.groupBy("_block").cogroup(shared.groupBy("_block")).applyInArrow(shared_strings, packed(string_columns))
    held = strings.groupBy("_bucket").applyInArrow(earlier_windows, packed(held_columns))
    result = T.StructType([*rows.schema, T.StructField("kept", T.BinaryType()), T.StructField("removed", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])))])
    return dealt.groupBy("_block").cogroup(held.groupBy("_block")).applyInArrow(cut, result)


def merged(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """The union of spans, as spans that do not touch."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    first = np.flatnonzero(np.concatenate([[True], starts[1:] > reach[:-1]])) if len(starts) else np.empty(0, np.int64)
    return list(zip(starts[first].tolist(), reach[np.append(first[1:], len(starts)) - 1].tolist(), strict=True)) if len(first) else []


def kept_text(kept: Column) -> Column:
    """Kept bytes as text, without characters of which a cut left only a part."""
    return F.translate(F.make_valid_utf8(kept.cast("string")), "\ufffd", "")
