"""Aligns the token ids that two tokenizers give the same text.

Tokens of both that end at the same byte are linked, and such ends cut both id lists
into groups that cover the same text. Neither tokenizer joins characters across a
single space or line break between words, so both always end a token there: the distinct
words of some thousand texts are encoded and aligned once, and a text is its words in a row.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadline.llm.storage import staged
from loadline.llm.tokens import tokenizer_path

#: White space other than space and line break, as a regular expression's class; it and ``JOINED`` need care.
OTHER_SPACE = "\\t\\x0b-\\r\\x1c-\\x1f\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}"

#: Put before a part of a text that no space precedes.
JOINED = "\x01"

#: Texts with white space at either end, or more than one such character in a row.
IRREGULAR = f"^[ \\n]|[ \\n]$|[ \\n][ \\n]|[{OTHER_SPACE}\\x01]"

#: Where an irregular text can be cut all the same: before a single space between words.
CUT = re.compile(r"(?<=\S)(?= \S)")

#: Documents whose words are aligned together, words that are encoded together, and documents put together at once.
SLICE, WORDS, DOCUMENTS = 2048, 1 << 14, 256


def align(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where tokens of both kinds end together, given how many bytes each token stands for, at least one.

    Returns these ends in bytes, and how many tokens of either kind lie before each.
    """
    a_ends = dict(zip(np.cumsum(a_sizes).tolist(), range(1, len(a_sizes) + 1), strict=True))
    b_ends = dict(zip(np.cumsum(b_sizes).tolist(), range(1, len(b_sizes) + 1), strict=True))
    shared = sorted(a_ends.keys() & b_ends.keys())
    return np.array(shared, np.int64), np.array([a_ends[e] for e in shared], np.int64), np.array([b_ends[e] for e in shared], np.int64)


def joined(values: pa.Array, ends: np.ndarray, mark: str | bytes) -> pa.Array:
    """Consecutive values joined, up to each of the ``ends``."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), values), mark)


def _byte_values() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if printable, else the next one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [x for x in range(256) if x not in plain]
    return {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(rest)}


class Vocabulary:
    """What each id of a tokenizer stands for, and how many bytes that is."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.bytes = pa.array(tokens, pa.binary())
        self.sizes = np.array(list(map(len, tokens)))

    def spell(self, ids: list[list[int]]) -> pa.Array:
        """The bytes of each list of ids."""
        flat = pa.array(list(chain.from_iterable(ids)), pa.int64())
        return joined(self.bytes.take(flat), np.cumsum(list(map(len, ids))), b"")


class WordAligner:
    """Encodes words with a byte-level tokenizer and a SentencePiece model and aligns their ids."""

    def __init__(self, byte_level: str, pieces: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True
        values = _byte_values()
        tokens = {i: bytes(values.get(c, 0) for c in token) for token, i in self.a.get_vocab().items()}
        self.a_vocabulary = Vocabulary([tokens.get(i, b"") for i in range(max(tokens) + 1)])
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        names = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        self.b_vocabulary = Vocabulary([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)])
        self.numbers = pa.array(list(map(str, range(max(len(self.a_vocabulary.sizes), len(self.b_vocabulary.sizes))))))
        # A word that no space precedes is encoded behind a line break, which never joins with it.
        self.line_break = len(self.b.encode("\n"))

    def words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array, pa.Array]:
        """For each word: how many ids of either kind, how many groups, these as text, and links.

        A word that the tokens of either kind don't give back has -1 ids.
        """
        texts = [w[1:] if w.startswith(JOINED) else f" {w}" for w in words]
        a = [e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        b = self.b.encode([t[1:] if t.startswith(" ") else f"\n{t}" for t in texts], num_threads=1)
        b = [ids if t.startswith(" ") else ids[self.line_break :] for t, ids in zip(texts, b, strict=True)]
        raw = pa.array([t.encode() for t in texts], pa.binary())
        lost = ~pc.and_(pc.equal(self.a_vocabulary.spell(a), raw), pc.equal(self.b_vocabulary.spell(b), raw)).to_numpy(zero_copy_only=False)
        for i in np.flatnonzero(lost):
            a[i] = b[i] = []
        a_ids, b_ids = (np.fromiter(chain.from_iterable(x), np.int64) for x in (a, b))
        n_a, n_b = (np.array(list(map(len, x)), np.int64) for x in (a, b))
        shared, a_cuts, b_cuts = align(self.a_vocabulary.sizes[a_ids], self.b_vocabulary.sizes[b_ids])
        ends = np.searchsorted(shared, np.cumsum(np.where(lost, 0, pc.binary_length(raw).to_numpy())), "right")
        listed = pc.binary_join_element_wise(joined(self.numbers.take(pa.array(a_ids)), a_cuts, ","), joined(self.numbers.take(pa.array(b_ids)), b_cuts, ","), "|")
        links = pa.array(a_ids[a_cuts - 1] << 32 | b_ids[b_cuts - 1])
        links = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), links)
        return np.where(lost, -1, n_a), n_b, np.diff(ends, prepend=0), joined(listed, ends, ";"), links


@lru_cache(maxsize=1)
def word_aligner(byte_level: str, pieces: str) -> WordAligner:
    """The worker's aligner; it outlives a task."""
    return WordAligner(byte_level, pieces)


def parts_of(texts: pa.Array) -> pa.Array:
    """Each text's words, in the spelling that ``WordAligner.words`` takes; an empty text is one word without tokens."""
    spaced = pc.replace_substring(texts, "\n", f" {JOINED}\n {JOINED}")
    rows = pc.split_pattern(spaced, " ")
    odd = pc.fill_null(pc.match_substring_regex(texts, IRREGULAR), False)
    if not pc.any(odd).as_py():
        return rows
    spelt = lambda part: part[1:] if part.startswith(" ") and not part.startswith(f" {JOINED}") else JOINED + part
    cut = lambda text: list(map(spelt, CUT.split(f" {text}")))
    return pa.array([cut(t.as_py()) if o else r.as_py() for t, o, r in zip(texts, odd.to_pylist(), rows, strict=True)], pa.list_(pa.string()))


def put_together(codes: np.ndarray, bounds: np.ndarray, sizes: list[np.ndarray], listed: pa.Array, links: pa.Array) -> list[pa.Array]:
    """What is known of some texts' words, joined for each text; a text with a word that its tokens don't give back has nothing.

    ``codes`` are the places of all words in ``sizes``, ``listed`` and ``links``, and ``bounds`` parts them by text.
    """
    total = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])
    good, counts = total(sizes[0][codes] < 0) == 0, np.diff(bounds)
    codes = codes[np.repeat(good, counts)]
    bounds = np.concatenate([[0], np.cumsum(np.where(good, counts, 0))])
    totals = [total(s[codes]) for s in sizes]
    ends = pa.array(np.concatenate([[0], np.cumsum(totals[2])]), pa.int32())
    return [*map(pa.array, totals), joined(listed.take(pa.array(codes)), bounds[1:], ";"), pa.ListArray.from_arrays(ends, links.take(pa.array(codes)).flatten())]


def align_tokens(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the ids of a byte-level tokenizer (A) with those of a SentencePiece model (B).

    Both encode each text with a space before it, without special tokens. Returns one row per row of ``docs``:
    ``doc_id``, ``n_a``, ``n_b`` and ``n_groups``; ``alignment``, the groups as text (A's ids, ``|``, B's ids, parted by ``;``); and
    ``links``, ``a << 32 | b`` for each two tokens ``a`` and ``b`` that end together. A null or empty text, or one that the
    tokens of either don't give back, has no tokens. Other columns are ignored.
    """
    paths = byte_level or tokenizer_path("byte_bpe_50k.json"), pieces or tokenizer_path("piece_bpe_32k.model")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = T.StructType.fromDDL(f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, alignment string, links array<long>")

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = word_aligner(*paths)
        for batch in (batch.slice(at, SLICE) for batch in batches for at in range(0, batch.num_rows, SLICE)):
            rows = parts_of(batch.column(1).cast(pa.string()))
            words = rows.flatten().dictionary_encode()
            lots = [aligner.words(words.dictionary[at : at + WORDS].to_pylist()) for at in range(0, len(words.dictionary), WORDS)]
            if not lots:
                lots = [aligner.words([])]
            *sizes, listed, links = zip(*lots, strict=True)
            sizes, listed, links = list(map(np.concatenate, sizes)), pa.concat_arrays(listed), pa.concat_arrays(links)
            codes = words.indices.to_numpy()
            ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(rows), 0).to_numpy())])
            for at in range(0, batch.num_rows, DOCUMENTS):
                own = ends[at : at + DOCUMENTS + 1]
                yield pa.record_batch([batch.column(0).slice(at, DOCUMENTS), *put_together(codes[own[0] : own[-1]], own - own[0], sizes, listed, links)], names=schema.names)

    return texts.mapInArrow(aligned, schema)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked: ``pair``, ``count``, and ``best``, whether no other pair of its B id is linked more often."""
    counts = aligned.select(F.explode("links").alias("pair")).groupBy("pair").count()
    return counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF))))


def link_strength(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """For each ``row`` of ``aligned`` with links: ``n_best``, how many are the best of their B id, and ``count_sum``, all their counts.

    Of two tokens that end together one's bytes end in the other's. So the vocabularies bound how many
    different pairs there are (each token has no more endings than bytes), and every task can hold their counts.
    """
    links = aligned.select("row", F.explode("links").alias("pair")).join(F.broadcast(counts), "pair")
    return links.groupBy("row").agg(F.count_if("best").alias("n_best"), F.sum("count").alias("count_sum"))


def alignment_digests(docs: DataFrame) -> DataFrame:
    """Of every document: how many tokens, groups and links it has, how usual the links are, and a checksum of the groups."""
    digest = F.when(F.col("alignment") == "", "").otherwise(F.sha2("alignment", 256))
    slim = align_tokens(docs).withColumns({"groups_sha256": digest, "row": F.monotonically_increasing_id()}).drop("alignment")
    # Rows get their numbers once, in the written copy.
    slim = staged(slim, "aligned-tokens")
    found = slim.withColumn("n_links", F.size("links").cast("long")).drop("links").join(link_strength(slim, link_counts(slim)), "row", "left")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_best", "count_sum")], "groups_sha256")
