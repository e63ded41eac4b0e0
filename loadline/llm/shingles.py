"""Hashed word shingles of whole texts, and sketches of their sets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly; equal numbers stay equal."""
    x = (x ^ (x >> np.uint64(32))) * MIX[0]
    x = (x ^ (x >> np.uint64(29))) * MIX[1]
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """For each text, its distinct shingles of ``words`` words as sorted 64-bit hashes.

    A-Z is lower-cased and words are parted by ASCII white space. A text with fewer
    words is one shingle; one without words, or null, has none.
    """
    spaced = pc.replace_substring_regex(pc.ascii_lower(texts.fill_null("")), "[\\t-\\r]", " ")
    rows = pc.split_pattern(spaced, " ")
    flat = rows.flatten().dictionary_encode()
    hashes = np.array([xxhash.xxh3_64_intdigest(x) if x else 0 for x in flat.dictionary.to_pylist()], np.uint64)
    codes = flat.indices.to_numpy()
    real = np.array([bool(x) for x in flat.dictionary.to_pylist()], bool)[codes]
    bounds = np.concatenate([[0], np.cumsum(real)])[rows.offsets.to_numpy()]
    sequence = hashes[codes[real]]
    sets = []
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        own = sequence[start:end]
        width = min(words, len(own))
        shingles = np.full(max(0, len(own) - width + 1) if width else 0, width, np.uint64)
        for i in range(width):
            shingles = mixed(shingles + own[i : len(own) - width + 1 + i])
        sets.append(np.unique(shingles))
    return sets


def one_permutation_sketch(shingles: np.ndarray, bins: int) -> np.ndarray:
    """The least hash in each of ``bins`` equal ranges of the hash space.

    An empty bin borrows from another one, found by hashing its number and the attempt;
    two sets borrow alike, so bins agree as often as the sets overlap.
    """
    where = ((shingles >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(where, prepend=-1))
    sketch, filled = np.zeros(bins, np.uint64), np.zeros(bins, bool)
    sketch[where[first]], filled[where[first]] = shingles[first], True
    empty, attempt = np.flatnonzero(~filled), 1
    while len(empty) and len(first):
        source = (mixed((empty + attempt * bins).astype(np.uint64)) % np.uint64(bins)).astype(np.int64)
        found = filled[source]
        sketch[empty[found]] = sketch[source[found]] + np.uint64(attempt)
        empty, attempt = empty[~found], attempt + 1
    return sketch


def band_keys(sketch: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each band of ``rows`` bins."""
    bands = sketch.reshape(-1, rows)
    keys = np.arange(len(bands), dtype=np.uint64)
    for column in bands.T:
        keys = mixed(keys + column)
    return keys.view(np.int64)
