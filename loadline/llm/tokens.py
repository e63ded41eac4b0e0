"""Token ids of whole documents, encoded in Arrow batches."""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: Distinct words a Python worker remembers before it starts over.
REMEMBERED_WORDS = 1_000_000

#: Words encoded together as one text.
WORDS_TOGETHER = 256


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


#: Marks that a tokenizer parts from the letters before them; an apostrophe can join letters.
CLOSING_MARKS = string.punctuation.replace("'", "")


class Codes:
    """Token ids of many words in one array, with the place and number of each word's ids."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.ids, self.sizes = ids, sizes
        self.starts = np.cumsum(sizes) - sizes

    def take(self, order: np.ndarray) -> Codes:
        """The ids of the words numbered ``order``, in a row."""
        sizes = self.sizes[order]
        shifts = self.starts[order] - (np.cumsum(sizes) - sizes)
        return Codes(self.ids[np.repeat(shifts, sizes) + np.arange(sizes.sum())], sizes)


class WordEncoder:
    """Encodes texts word by word with a tokenizer that drops white space and case.

    Such a tokenizer never joins characters across a space, so a text's ids are
    its words' ids in a row, and each distinct word is encoded once. Marks after
    a word of letters are a word of their own. Ids are little-endian numbers of
    ``dtype``, two bytes wide where the vocabulary allows.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self.tokenizer = Tokenizer.from_file(path)
        # Lower-case ASCII letters need no normalising and no search for word borders.
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = WhitespaceSplit()
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(1 + max(vocabulary.values()), bool)
        self.ends_word[[number for token, number in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of every text, whole; a null text has none."""
        spaced = pc.replace_substring(texts.fill_null(""), "\n", " ")
        # Special tokens are told from ordinary text before its case is dropped.
        plain = pc.if_else(pc.match_substring(spaced, "<|"), spaced, pc.ascii_lower(spaced))
        rows = pc.split_pattern(plain, " ")
        words = rows.flatten().dictionary_encode()
        found = self._codes(words.dictionary).take(words.indices.to_numpy())
        ends = np.concatenate([[0], np.cumsum(found.sizes)])
        return np.split(found.ids, ends[rows.offsets.to_numpy()[1:-1]])

    def _codes(self, words: pa.Array) -> Codes:
        """The ids of distinct words."""
        parts = parted(words.cast(pa.large_string())).dictionary_encode()
        if len(self.known) + len(parts.dictionary) > REMEMBERED_WORDS:
            self._forget()
        places = pc.index_in(parts.dictionary, value_set=self.known)
        new = parts.dictionary.filter(places.is_null())
        if len(new):
            codes = self._encoded(new)
            places = places.fill_null(-1).to_numpy().copy()
            places[places < 0] = len(self.known) + np.arange(len(new))
            self.known = pa.concat_arrays([self.known, new])
            self.codes = Codes(np.concatenate([self.codes.ids, codes.ids]), np.concatenate([self.codes.sizes, codes.sizes]))
        pairs = self.codes.take(np.asarray(places)[parts.indices.to_numpy()])
        return Codes(pairs.ids, pairs.sizes.reshape(-1, 2).sum(axis=1))

    def _forget(self) -> None:
        self.known, self.codes = pa.array([""], pa.large_string()), Codes(np.zeros(0, self.dtype), np.zeros(1, np.int64))

    def _encoded(self, words: pa.Array) -> Codes:
        """Encode words: those of letters together, which is faster, others each by itself."""
        plain = pc.and_(pc.ascii_is_alpha(words), pc.ascii_is_lower(words)).to_numpy(zero_copy_only=False)
        letters = of_letters(words).to_numpy(zero_copy_only=False)
        kinds = [(np.flatnonzero(plain), self._together, self.letters), (np.flatnonzero(letters & ~plain), self._together, self.tokenizer), (np.flatnonzero(~letters), self._each, self.tokenizer)]
        found = [encode(words.take(pa.array(at))[i : i + WORDS_TOGETHER].to_pylist(), tokenizer) for at, encode, tokenizer in kinds for i in range(0, len(at), WORDS_TOGETHER)]
        codes = Codes(*(np.concatenate(x) for x in zip(*((x.ids, x.sizes) for x in found), strict=True)))
        return codes.take(np.argsort(np.concatenate([at for at, _, _ in kinds])))

    def _each(self, words: list[str], tokenizer: Tokenizer) -> Codes:
        ids = [encoding.ids for encoding in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return Codes(np.fromiter(chain.from_iterable(ids), self.dtype), np.fromiter(map(len, ids), np.int64, len(ids)))

    def _together(self, words: list[str], tokenizer: Tokenizer) -> Codes:
        """Encode words of letters as one text and part them at each word's end."""
        ids = np.array(tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, self.dtype)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        return Codes(ids, np.diff(ends, prepend=0)) if len(ends) == len(words) else self._each(words, tokenizer)


def of_letters(words: pa.Array) -> pa.Array:
    """Whether each word has only letters, also once its accents are joined or split and its case is dropped."""
    return pc.and_not(pc.utf8_is_alpha(pc.utf8_normalize(words, form="NFC")), pc.match_substring(words, "İ"))


def parted(words: pa.Array) -> pa.Array:
    """Two strings for each word: its letters and the marks after them, or the whole word and nothing."""
    bodies = pc.utf8_rtrim(words, characters=CLOSING_MARKS)
    sizes = np.where(of_letters(bodies), pc.binary_length(bodies), pc.binary_length(words))
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset :][: len(words) + 1]
    cuts = np.append(np.column_stack([offsets[:-1], offsets[:-1] + sizes]).ravel(), offsets[-1])
    return pa.LargeStringArray.from_buffers(2 * len(words), pa.py_buffer(cuts), words.buffers()[2])


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder; it outlives a task, and so do the words it knows."""
    return WordEncoder(path)


def encoded_slices(batches: Iterator[pa.RecordBatch], path: str, end_id: int, rows: int = 1024) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Ids of columns (id, text), each document ending in ``end_id``, ``rows`` documents at a time."""
    encoder = word_encoder(path)
    end = np.array([end_id], encoder.dtype)
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            yield part.column(0), [np.concatenate([ids, end]) for ids in encoder.encode(part.column(1))]


def id_field(docs: DataFrame, id_col: str) -> T.StructField:
    """The schema entry of a document's id, under the name the operators return."""
    return T.StructField("doc_id", docs.schema[id_col].dataType)
