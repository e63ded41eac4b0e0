"""Tells most rows apart from a set of ids without moving them.

A join would shuffle whole texts to find a few. A bitmap of hashed ids has a fixed
size, so every task can hold it; rows that it lets through still need an exact join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the map, 8 MB; and bits that one row of its aggregate holds.
BITS, ROW_BITS = 1 << 26, 1 << 15


class Marks:
    """A bitmap of the ids in the column ``doc_id`` of ``ids``."""

    def __init__(self, ids: DataFrame) -> None:
        bit = self.bit(F.col("doc_id"))
        rows = ids.groupBy(F.floor(bit / ROW_BITS).alias("row")).agg(F.bitmap_construct_agg(bit % ROW_BITS).alias("bits")).collect()
        bitmap = np.zeros((BITS // ROW_BITS, ROW_BITS // 8), np.uint8)
        for row in rows:
            bitmap[row.row] = np.frombuffer(row.bits, np.uint8)
        self.bitmap = ids.sparkSession.sparkContext.broadcast(bitmap.ravel())

    @staticmethod
    def bit(doc_id: Column) -> Column:
        return F.pmod(F.xxhash64(doc_id), F.lit(BITS))

    @staticmethod
    def holds(bitmap: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Which of the hashed ids a bitmap holds."""
        return (bitmap[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).astype(bool)

    def maybe(self, doc_id: Column) -> Column:
        """False where an id is surely not in the set."""
        bitmap = self.bitmap

        @F.arrow_udf("boolean")
        def test(bits: pa.Array) -> pa.Array:
            return pa.array(Marks.holds(bitmap.value, bits.to_numpy()))

        return test(self.bit(doc_id))


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not in ``ids``."""
    found = docs.withColumn("_maybe", Marks(ids).maybe(F.col("doc_id")))
    rest = found.where("_maybe").join(ids, "doc_id", "left_anti")
    return found.where("not _maybe").unionByName(rest).select(docs.columns)
