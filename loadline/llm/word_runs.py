"""Finds stretches of words that repeat with a period, such as a sentence said over and over.

A run of period q holds, for a block size B with B <= q < 2B, a whole aligned block of B
words that comes again q words later. So for each block size, doubling from 8, every
block is compared with the words after it at all such distances at once: the sum of squared
differences is a convolution, and it is zero where the block comes again. Sums are exact,
modulo a prime, by number-theoretic transforms. From each such place words are then
compared one by one, which settles where a run starts and ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A run has at least this many words, and this many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3

#: Words of the smallest block. Runs of shorter periods are long enough to hold such a block twice.
BLOCK = 8

#: 7 * 2**20 + 1, and a generator of its multiplicative group. Sums of 64 products of residues stay exact in double precision.
PRIME, GENERATOR = 7_340_033, 3

#: Longest transform done as one matrix product, and numbers transformed together.
MATRIX, TOGETHER = 64, 1 << 16

#: Words that are searched together, unless one document has more.
WORDS_TOGETHER = 1 << 20


def residue(x: np.ndarray) -> np.ndarray:
    """Whole numbers modulo the prime, between minus half of it and half of it."""
    return x - np.rint(x * (1 / PRIME)) * PRIME


@lru_cache(maxsize=128)
def powers(size: int, rows: int, columns: int, inverse: bool) -> np.ndarray:
    """The matrix of w**(row * column), where w is a root of unity of order ``size``."""
    root = pow(GENERATOR, (PRIME - 1) // size * (-1 if inverse else 1), PRIME)
    each = np.ones(size, np.int64)
    for i in range(1, size):
        each[i] = each[i - 1] * root % PRIME
    return residue(each[np.outer(np.arange(rows), np.arange(columns)) % size].astype(float))


def transform(x: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The number-theoretic transform of each row, or its inverse times the row's length.

    Long rows are cut in two directions. Their transform comes in another order than that
    of the frequencies, and the inverse expects that order.
    """
    n = x.shape[-1]
    if n <= MATRIX:
        return residue(x @ powers(n, n, n, inverse))
    rows = min(MATRIX, 1 << (n.bit_length() - 1) // 2)
    across = lambda y: residue(powers(rows, rows, rows, inverse) @ y)
    along = lambda y: transform(y.reshape(-1, n // rows), inverse).reshape(-1, rows, n // rows)
    turn = powers(n, rows, n // rows, inverse)
    x = x.reshape(-1, rows, n // rows)
    return (across(residue(along(x) * turn)) if inverse else along(residue(across(x) * turn))).reshape(-1, n)


def recurrences(codes: np.ndarray, end: int, block: int, first: int) -> tuple[np.ndarray, np.ndarray]:
    """Where aligned blocks before ``end`` come again ``first`` to ``first + block - 1`` places later: starts and distances.

    ``codes`` goes on for three blocks after ``end``. Different words may share a code, so a few places are wrong; none is missing.
    """
    starts, distances = [], []
    squares = np.concatenate([[0.0], np.cumsum(residue(codes * codes))])
    lags = first + np.arange(block)
    windows = np.lib.stride_tricks.sliding_window_view(codes[first:], 2 * block)[::block]
    count = -(-end // block)
    for at in range(0, count, max(1, TOGETHER // (2 * block))):
        here = np.arange(at, min(count, at + max(1, TOGETHER // (2 * block)))) * block
        mirrored = np.zeros((len(here), 2 * block))
        mirrored[:, :block] = codes[here[0] : here[-1] + block].reshape(-1, block)[:, ::-1]
        products = transform(residue(transform(mirrored) * transform(windows[at : at + len(here)])), inverse=True)[:, block - 1 : -1]
        products = residue(products * pow(2 * block, -1, PRIME))
        places = here[:, None] + lags
        own = squares[here + block] - squares[here]
        rows, columns = np.nonzero(residue(own[:, None] + squares[places + block] - squares[places] - 2 * products) == 0)
        starts.append(here[rows])
        distances.append(lags[columns])
    return np.concatenate(starts), np.concatenate(distances)


def stretch(words: np.ndarray, place: int, distance: int) -> tuple[int, int]:
    """The bounds of the places around ``place`` whose words come again ``distance`` later."""
    ends = []
    for left, right in ((words[:place][::-1], words[: place + distance][::-1]), (words[place:], words[place + distance :])):
        at, size = 0, 64
        while at < min(len(left), len(right)):
            a, b = left[at : at + size], right[at : at + size]
            length = min(len(a), len(b))
            differ = a[:length] != b[:length]
            if differ.any():
                at += int(differ.argmax())
                break
            at, size = at + length, size * 2
        ends.append(at)
    return place - ends[0], place + ends[1]


def find_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """All runs of several documents: rows of document, start, length and period, in this order.

    ``words`` holds the documents' words as numbers from 0 and ``bounds`` where each starts, then their end.
    """
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    order = order[sizes[order] >= LEAST_WORDS]
    if not len(order):
        return np.zeros((0, 4), np.int64)
    # The longest come first, so that larger blocks need only look at the beginning. Numbers below 0 part the documents; none comes twice.
    begins = np.concatenate([[0], np.cumsum(sizes[order] + 1)])
    text = -1 - np.arange(begins[-1] + 4 * max(BLOCK, int(sizes[order[0]])))
    for begin, doc in zip(begins.tolist(), order.tolist(), strict=False):
        text[begin : begin + sizes[doc]] = words[bounds[doc] : bounds[doc + 1]]
    codes = residue((text * 2_654_435_761 % PRIME).astype(float))

    found: dict[tuple[int, int], int] = {}
    known_end, known_period = np.zeros(len(text), np.int64), np.ones(len(text), np.int64)
    block, first = BLOCK, 1
    while LEAST_PERIODS * first <= sizes[order[0]]:
        end = int(begins[np.count_nonzero(sizes[order] >= LEAST_PERIODS * first)])
        starts, distances = recurrences(codes[: end + 4 * block], end, block, first)
        # Multiples of a period that is known tell nothing new.
        new = (distances % known_period[starts] != 0) | (starts + distances + block > known_end[starts])
        starts, distances = starts[new], distances[new]
        steps = np.arange(block)
        same = [bool((text[i + steps] == text[i + d + steps]).all()) for i, d in zip(starts.tolist(), distances.tolist(), strict=True)]
        places = set(zip(starts[same].tolist(), distances[same].tolist(), strict=True))
        runs = []
        for start, distance in places:
            if (start - block, distance) not in places:
                left, right = stretch(text, start, distance)
                if right - left + distance >= max(LEAST_WORDS, LEAST_PERIODS * distance):
                    key = left, right + distance
                    found[key] = min(distance, found.get(key, distance))
                    runs.append(key)
        for left, right in sorted(runs, key=lambda run: run[1]):
            inside = slice(left, right)
            further = known_end[inside] < right
            known_period[inside][further] = found[left, right]
            known_end[inside][further] = right
        block, first = (BLOCK, BLOCK) if first == 1 else (2 * block, 2 * block)
    if not found:
        return np.zeros((0, 4), np.int64)
    rows = np.array([(left, right - left, period) for (left, right), period in found.items()])
    which = np.searchsorted(begins, rows[:, 0], "right") - 1
    rows = np.column_stack([order[which], rows[:, 0] - begins[which], rows[:, 1:]])
    return rows[np.lexsort(rows.T[::-1])]


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, and where those of each text start and end."""
    rows = pc.ascii_split_whitespace(texts.fill_null(""))
    real = pc.greater(pc.binary_length(rows.flatten()), 0)
    counts = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    return rows.flatten().filter(real), counts[rows.offsets.to_numpy() - rows.offsets[0].as_py()]


def word_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find all runs of repeating words, and collapse each to its first period.

    Returns one row per row of ``docs``: ``doc_id``, ``runs`` (``start`` word, ``length`` and smallest
    ``period`` in words, by start and period) and ``collapsed``: the words that no run repeats, joined by one space.
    Words are parted by ASCII white space. A run is as long as its period allows, at least 24 words and three periods.
    Texts without words, null ones too, have no runs and an empty ``collapsed``; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    run = T.StructType.fromDDL("start long, length long, period long")
    schema = T.StructType([T.StructField("doc_id", texts.schema["doc_id"].dataType), T.StructField("runs", T.ArrayType(run)), T.StructField("collapsed", T.StringType())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy()) // (6 * WORDS_TOGETHER)
            cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                yield collapse(batch.slice(start, end - start))

    def collapse(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, bounds = _split(batch.column(1))
        found = find_runs(words.dictionary_encode().indices.to_numpy().astype(np.int64), bounds)
        kept = np.ones(len(words), bool)
        for doc, start, length, period in found.tolist():
            kept[bounds[doc] + start + period : bounds[doc] + start + length] = False
        left = np.concatenate([[0], np.cumsum(kept)])[bounds]
        collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(kept))), " ")
        fields = pa.StructArray.from_arrays([pa.array(c) for c in found[:, 1:].T], names=run.names)
        runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(found[:, 0], np.arange(batch.num_rows + 1)), pa.int32()), fields)
        return pa.record_batch([batch.column(0), runs, collapsed], names=schema.names)

    return texts.mapInArrow(find, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """Of every document's runs: how many, the one with most periods, and checksums of them all and of the collapsed text."""
    found = word_runs(docs)
    most = F.aggregate("runs", F.lit(None).cast("struct<start:long,length:long,period:long>"), lambda best, run: F.when(best.isNull() | (run.length * best.period > best.length * run.period), run).otherwise(best))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    return found.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.*",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
