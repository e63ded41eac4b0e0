"""Groups documents whose sets of word shingles almost agree.

Identical sets are joined first and stand for one node. Sketches of the sets, made
with one permutation, are cut into bands; nodes that share a band meet in a bucket
and are compared with one node of it alone, so pairs grow with the rows and not
with their square. Only links confirmed on the full sets count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadline.llm.components import connected_components
from loadline.llm.marks import Marks
from loadline.llm.shingles import band_keys, one_permutation_sketch, shingle_sets
from loadline.llm.storage import staged

#: Bands of a sketch and bins in each. Two sets that overlap by 0.8 share no band once in 300,000 times.
BANDS, ROWS = 32, 5

#: Documents whose shingles are held at once.
SLICE = 512


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_shingles", T.LongType()), T.StructField("same", T.BinaryType()), T.StructField("bands", T.ArrayType(T.LongType()))])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                sets = shingle_sets(part.column("text"), words)
                same = [xxhash.xxh3_128_digest(x.tobytes()) if len(x) else None for x in sets]
                bands = [band_keys(one_permutation_sketch(x, BANDS * ROWS), ROWS) if len(x) else None for x in sets]
                yield pa.record_batch([part.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(same, pa.binary()), pa.array(bands, pa.list_(pa.int64()))], names=schema.names)

    return docs.mapInArrow(sketch, schema)


def _sets(docs: DataFrame, involved: Marks, words: int) -> DataFrame:
    """Full shingle sets of the marked documents; the test shares the worker that reads their texts."""
    bitmap = involved.bitmap

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(Marks.holds(bitmap.value, batch.column("bit").to_numpy())))
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                yield pa.record_batch([part.column("doc_id"), pa.array([x.tobytes() for x in shingle_sets(part.column("text"), words)], pa.binary())], names=["doc_id", "shingles"])

    return docs.withColumn("bit", Marks.bit(F.col("doc_id"))).mapInArrow(sets, T.StructType([docs.schema["doc_id"], T.StructField("shingles", T.BinaryType())]))


def _candidates(sketches: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Edges from each node to the centre of its buckets, ``node`` and ``other``.

    The centre is the node that meets most others over all bands: of many copies with
    edits of their own, that is the one nearest to their common source.
    """
    nodes = sketches.join(classes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    members = nodes.select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("size"), F.explode("bands").alias("band"))
    met = members.groupBy("band").agg(F.count("*").alias("met")).where("met > 1")
    members = staged(members.join(met, "band"), "near-buckets")
    members = members.join(members.groupBy("node").agg(F.sum("met").alias("meets")), "node")
    centre = F.max_by(F.struct(F.col("node").alias("other"), F.col("size").alias("other_size")), F.struct("meets", F.xxhash64("node")))
    pairs = members.join(members.groupBy("band").agg(centre.alias("centre")), "band").select("node", "size", "centre.*")
    near = 100 * F.least("size", "other_size") >= percent * F.greatest("size", "other_size")
    return pairs.where(near & (F.col("node") != F.col("other"))).select("node", "other").distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents linked by an overlap (intersection over union) of at least ``percent`` %.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (size of its set of
    ``words``-word shingles), ``component_id`` (the least id that links lead to) and
    ``kept`` (whether that is its own). Texts without words, null ones too, have no
    shingles and are linked with nothing. Repeated rows share an id and so their group.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sketches = staged(_sketches(texts, words), "near-sketches")
    classes = sketches.where("same is not null").groupBy("same").agg(F.min("doc_id").alias("node"))
    edges = staged(_candidates(sketches, classes, percent), "near-edges")

    involved = Marks(edges.select(F.explode(F.array("node", "other")).alias("doc_id")))
    sets = staged(_sets(texts, involved, words).dropDuplicates(["doc_id"]), "near-sets")

    @F.arrow_udf("boolean")
    def overlap(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for x, y in zip(left, right, strict=True):
            a, b = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            both = len(np.intersect1d(a, b, assume_unique=True))
            found.append(100 * both >= percent * (len(a) + len(b) - both))
        return pa.array(found, pa.bool_())

    pairs = edges.join(sets.select(F.col("doc_id").alias("node"), F.col("shingles").alias("left")), "node").join(sets.select(F.col("doc_id").alias("other"), F.col("shingles").alias("right")), "other")
    components = connected_components(pairs.where(overlap("left", "right")).select("node", "other"))

    groups = classes.join(components, "node", "left").select("same", F.coalesce("component", "node").alias("group"))
    found = sketches.join(groups, "same", "left").select("doc_id", "n_shingles", F.coalesce("group", "doc_id").alias("component_id"))
    return found.withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id")))
