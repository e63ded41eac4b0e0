"""Exact nearest rows by inner product, on an index of bit slices.

Components are whole numbers. A block of rows is stored as bitmaps, one for each bit
of each component; a query's scores for all rows of the block come from adding those
bitmaps, and the best rows from reading the sum's bitmaps from the highest down.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadline.llm.storage import staged

#: Rows of an index block, queries that meet a block in one task, least tasks for a block.
BLOCK_ROWS, GROUP_QUERIES, LEAST_GROUPS = 1 << 15, 4096, 8

#: Greatest sum of squared components, so that every score fits 64 bits.
LARGEST = 1 << 62


class Slices:
    """Bitmaps of a block: ``bits`` for each component, of components less their smallest value."""

    def __init__(self, rows: np.ndarray) -> None:
        self.rows, self.low = rows, rows.min(axis=0)
        above = (rows - self.low).astype(np.uint64)
        self.bits = max(1, int(above.max()).bit_length())
        self.words = -(-len(rows) // 64)
        planes = np.zeros((rows.shape[1], self.bits, self.words * 64), np.uint8)
        for bit in range(self.bits):
            planes[:, bit, : len(rows)] = (above.T >> np.uint64(bit)) & np.uint64(1)
        self.maps = np.packbits(planes, axis=2, bitorder="little").view("<u8")
        everything = np.zeros(self.words * 64, np.uint8)
        everything[: len(rows)] = 1
        self.everything = np.packbits(everything, bitorder="little").view("<u8")


def signed_digits(value: int) -> list[tuple[int, int]]:
    """``value`` as few powers of two, each added or taken away."""
    digits, place = [], 0
    while value:
        if value & 1:
            sign = 2 - (value & 3)
            digits.append((place, sign))
            value -= sign
        value >>= 1
        place += 1
    return digits


def summed(slices: Slices, query: np.ndarray) -> list[np.ndarray]:
    """The bitmaps, lowest first, of every row's score, less a constant."""
    terms: dict[int, list[np.ndarray]] = {}
    for component, value in enumerate(query.tolist()):
        for place, sign in signed_digits(value):
            for bit, bitmap in enumerate(slices.maps[component]):
                terms.setdefault(place + bit, []).append(bitmap if sign > 0 else ~bitmap)
    total, place = [], 0
    carried = np.empty((0, slices.words), np.uint64)
    while len(carried) or place <= max(terms, default=-1):
        own = np.concatenate([carried, np.array(terms.get(place, []), np.uint64).reshape(-1, slices.words)])
        carries = []
        while len(own) > 1:
            third = max(1, len(own) // 3)
            a, b = own[:third], own[third : 2 * third]
            c = own[2 * third : 3 * third] if len(own) > 2 else np.zeros_like(a)
            half = a ^ b
            carries.append((a & b) | (half & c))
            own = np.concatenate([half ^ c, own[3 * third :]])
        total.append(own[0] if len(own) else np.zeros(slices.words, np.uint64))
        carried = np.concatenate([*carries, np.empty((0, slices.words), np.uint64)])
        place += 1
    return total


def best_rows(slices: Slices, query: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` allowed rows with the highest scores; of equal ones, the first."""
    sure, open_ = np.zeros_like(allowed), allowed
    for bitmap in reversed(summed(slices, query)):
        wanted = sure | (open_ & bitmap)
        count = int(np.bitwise_count(wanted).sum())
        if count > k:
            open_ = open_ & bitmap
        else:
            sure, open_ = wanted, open_ & ~bitmap
            if count == k:
                break
    rows = lambda bitmap: np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
    found = rows(sure)
    return np.concatenate([found, rows(open_)[: k - len(found)]])


def quantised(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector``: floor(256 x) of each component, for vectors whose components are all finite."""
    wide = F.transform(vector_col, lambda x: x.cast("double"))
    finite = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(wide, lambda x: F.floor(x * 256))
    most = F.array_max(F.transform(wide, F.abs)) * 256 + 1
    whole = F.when(F.size(vector_col) * most * most < LARGEST, whole).otherwise(F.raise_error(F.lit("vector components are too large for scores of 64 bits")))
    return vectors.where(finite & (F.size(vector_col) > 0) & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.min(whole).alias("vector"))


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each query.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, on components turned
    to floor(256 x). Equal scores follow the smaller id. A query never matches the row
    with its own id; where there are fewer rows, all are returned.

    Vectors that are null or empty, hold null, NaN or infinite components, or lack an id,
    take no part. Of rows with the same id the smallest vector counts. Vectors of other
    lengths than the query's do not match it. Components so large that a score might not fit 64 bits
    (beyond some 10**6 for a thousand components) stop the job. Other columns are not read.
    """
    rows = staged(quantised(vectors, id_col, vector_col), "bit-slices")
    asked = quantised(queries, id_col, vector_col)
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    groups = max(LEAST_GROUPS, -(-asked.count() // GROUP_QUERIES))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = rows.select("id", "vector", F.size("vector").alias("length"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")).withColumn("group", every(groups))
    wanted = asked.select("id", "vector", F.size("vector").alias("length"), F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("group")).withColumn("block", every(blocks))

    def search(block: pa.Table, own: pa.Table) -> pa.Table:
        out: list[list] = [[], [], []]
        if block.num_rows and own.num_rows:
            block = block.sort_by("id")
            matrix = lambda t: t.column("vector").combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)
            slices, ids = Slices(matrix(block)), block.column("id").to_numpy()
            for query_id, query in zip(own.column("id").to_pylist(), matrix(own), strict=True):
                allowed = slices.everything.copy()
                at = np.searchsorted(ids, query_id)
                if at < len(ids) and ids[at] == query_id:
                    allowed[at >> 6] &= ~(np.uint64(1) << np.uint64(at & 63))
                found = best_rows(slices, query, allowed, k)
                for column, values in zip(out, ([query_id] * len(found), ids[found].tolist(), (slices.rows[found] @ query).tolist()), strict=True):
                    column += values
        return pa.table([pa.array(c, pa.int64()) for c in out], names=["query_id", "vec_id", "score"])

    keys = ("length", "block", "group")
    found = index.groupBy(*keys).cogroup(wanted.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
