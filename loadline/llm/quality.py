"""Scores texts for quality with a kernel classifier learnt from labelled documents.

Whole texts become a few statistics. Random Fourier features of them stand in for
a Gaussian kernel; ridge weights come from normal equations summed by partition,
and isotonic regression on rows kept apart turns raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Random features, and the ridge penalty for each labelled row.
FEATURES, RIDGE = 256, 1e-4

#: Partitions of the normal equations; the driver adds up one small matrix from each.
SUMS = 16

#: Score steps for calibration.
STEPS = 1000

BYTE_GROUPS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".", b",", b"!?", b"#*$%&", b"|<>[]{}\\/=_~^@+", b"-'\"():;", b"\n", b" \t", bytes(range(128, 256)))
GROUP_OF = np.full(256, len(BYTE_GROUPS))
for number, members in enumerate(BYTE_GROUPS):
    GROUP_OF[list(members)] = number
STATISTICS = len(BYTE_GROUPS) + 7


def statistics_of(text: str | None) -> np.ndarray:
    """Shares of character groups, and how long, how varied and how repetitive words and lines are."""
    raw = (text or "").encode("utf-8", "replace")
    words = (text or "").split()
    lines = [x for x in (text or "").split("\n") if x.strip()]
    bytes_ = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    groups = np.bincount(GROUP_OF, bytes_, len(BYTE_GROUPS) + 1)[:-1]
    n = max(1, len(words))
    distinct = len(set(words))
    shape = (
        np.log1p(len(words)) / 4,
        np.log1p(len(raw) / n),
        distinct / n,
        np.log1p(distinct) / np.log1p(n),
        sum(map(eq, words, words[1:])) / n,
        len(set(lines)) / max(1, len(lines)),
        np.log1p(n / max(1, len(lines))) / 4,
    )
    return np.concatenate([np.sqrt(groups / max(1, len(raw))), shape])


def text_statistics(text: Column) -> Column:
    """Statistics of whole texts, as an array of doubles; a null text counts as empty."""

    @F.arrow_udf("array<double>")
    def column(texts: pa.Array) -> pa.Array:
        values = [statistics_of(t.as_py()) for t in texts]
        return pa.FixedSizeListArray.from_arrays(pa.array(np.concatenate(values) if values else np.empty(0)), STATISTICS).cast(pa.list_(pa.float64()))

    return column(text)


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)


class QualityModel:
    """Maps statistics to the probability of the good label."""

    def __init__(self, centre: np.ndarray, scale: np.ndarray) -> None:
        random = np.random.default_rng(11)
        self.centre, self.scale = centre, np.maximum(scale, 1e-3)
        self.directions = random.standard_normal((STATISTICS, FEATURES)) / np.sqrt(STATISTICS)
        self.phases = random.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)
        self.knots, self.levels = np.array([0.0]), np.array([1.0])

    def features(self, rows: np.ndarray) -> np.ndarray:
        near = np.clip((rows - self.centre) / self.scale, -8, 8)
        return np.hstack([np.cos(near @ self.directions + self.phases) * np.sqrt(2 / FEATURES), np.ones((len(rows), 1))])

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return np.clip(self.features(rows) @ self.weights, -0.5, 1.5)

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(rows), self.knots, self.levels)


def isotonic(values: np.ndarray, means: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step function nearest to ``means``, as the centre and level of each step."""
    blocks: list[list[float]] = []
    for value, mean, weight in zip(values, means, weights, strict=True):
        blocks.append([value * weight, mean * weight, weight])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    steps = np.array(blocks)
    return steps[:, 0] / steps[:, 2], steps[:, 1] / steps[:, 2]


def train_quality(rows: DataFrame, most_rows: int = 400_000) -> QualityModel:
    """Learn from ``statistics`` and ``label`` (1 good, 0 bad) of labelled rows.

    About ``most_rows`` rows are used, chosen by a hash of their statistics where
    there are more; a quarter of them only calibrates. Rows without a label count
    for nothing. Without labelled rows every text scores 1, since nothing is known
    against it.
    """
    labelled = rows.where(F.col("label").isin(0, 1)).select("statistics", F.col("label").cast("double").alias("label"))
    ticket = F.xxhash64("statistics", F.lit(3))
    moments = [f(F.col("statistics")[i]) for i in range(STATISTICS) for f in (F.avg, F.stddev_pop)]
    total, *found = labelled.agg(F.count("*"), *moments).first()
    if not total:
        return QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS))
    model = QualityModel(*np.array(found, float).reshape(-1, 2).T)
    chosen = labelled.where(F.pmod(ticket, F.lit(1_000_000)) < int(min(1, most_rows / total) * 1_000_000))
    calibrating = F.pmod(F.xxhash64("statistics", F.lit(5)), F.lit(4)) == 0

    def normal_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z = model.features(matrix(batch.column("statistics")))
            sums += z.T @ np.column_stack([z, batch.column("label").to_numpy()])
        yield pa.record_batch([pa.array([sums.tobytes()])], names=["sums"])

    parts = chosen.where(~calibrating).repartition(SUMS).mapInArrow(normal_equations, "sums binary").collect()
    sums = sum(np.frombuffer(x.sums).reshape(FEATURES + 1, FEATURES + 2) for x in parts)
    gram, target = sums[:, :-1], sums[:, -1]
    model.weights = np.linalg.solve(gram + RIDGE * max(1, gram[-1, -1]) * np.eye(len(gram)), target)

    @F.arrow_udf("double")
    def raw(statistics: pa.Array) -> pa.Array:
        return pa.array(model.raw(matrix(statistics)))

    step = F.round(raw("statistics") * STEPS)
    bins = chosen.where(calibrating).groupBy(step.alias("step")).agg(F.avg("label").alias("mean"), F.count("*").alias("n")).orderBy("step").collect()
    if bins:
        values, means, weights = np.array(bins, float).T
        model.knots, model.levels = isotonic(values / STEPS, means, weights)
    else:
        model.knots, model.levels = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return model


def quality_score(statistics: Column, model: QualityModel) -> Column:
    """The probability, from 0 to 1, that a text with these statistics is good."""

    @F.arrow_udf("double")
    def score(values: pa.Array) -> pa.Array:
        return pa.array(model.score(matrix(values)))

    return score(statistics)
