"""Aligned ids against both tokenizers run over whole texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from loadline.llm.queries import aligned_documents
from loadline.llm.token_alignment import alignment_digests
from tests.conftest import data_root

FOLDER = os.environ["TOKENIZER_DIR"]


def byte_characters():
    """The printable stand-ins of all bytes, taken from how the tokenizer's decoder reads them."""
    from tokenizers.pre_tokenizers import ByteLevel

    found, shows = {}, ByteLevel(add_prefix_space=False, use_regex=False)
    for text in map(chr, [*range(0x800), *range(0x800, 0xD800, 64), *range(0xE000, 0x10000, 64), *range(0x10000, 0x110000, 0x1000)]):
        shown = "".join(part for part, _ in shows.pre_tokenize_str(text))
        found |= dict(zip(shown, text.encode(), strict=True))
    return found


def expected(rows):
    a_tokens = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    a_tokens.encode_special_tokens = True
    b_tokens = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    shown, found, counts = byte_characters(), {}, Counter()
    for doc_id, text in rows:
        raw, lists = f" {text}".encode(), []
        a = a_tokens.encode(f" {text}", add_special_tokens=False)
        lists.append([(i, bytes(shown[c] for c in t)) for i, t in zip(a.ids, a.tokens, strict=True)])
        b = b_tokens.encode(text or "")
        lists.append([(i, bytes([int(p[3:5], 16)]) if b_tokens.is_byte(i) else p.replace("▁", " ").encode()) for i, p in zip(b, map(b_tokens.id_to_piece, b), strict=True)])
        if not text or any(b"".join(part for _, part in own) != raw for own in lists):
            found[doc_id] = None
            continue
        ends = []
        for own in lists:
            at, places = 0, {}
            for i, part in own:
                at += len(part)
                places[at] = i
            ends.append(places)
        shared = dict.fromkeys(e for e in ends[0] if e in ends[1])
        links = [(ends[0][e], ends[1][e]) for e in shared]
        parts = ["".join(f"{i};" if e in shared else f"{i}," for e, i in places.items()).split(";")[:-1] for places in ends]
        groups = ";".join(map("|".join, zip(*parts, strict=True)))
        found[doc_id] = len(lists[0]), len(lists[1]), links, hashlib.sha256(groups.encode()).hexdigest()
        counts.update(links)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    none = (0, 0, 0, 0, 0, 0, "")
    return {i: none if f is None else (f[0], f[1], len(f[2]), len(f[2]), sum(counts[p] == most[p[1]] for p in f[2]), sum(counts[p] for p in f[2]), f[3]) for i, f in found.items()}


def test_odd_texts(spark, make_docs):
    # Made-up texts with unusual white space, characters without a token, and control strings.
    texts = [None, "", " ", "a", "two  spaces and   three", " lead", "trail ", "line\nbreak\n\nblank\n", "tab\there", "a \n b", "ab  c", "　x y", "x\x1f y", "▁ low", "a▁b c", "<|endoftext|> and </s> <unk> <0x0A>"]
    texts += ["é é ﬁ ① 漢字仮名 🙂👍🏽 \x00 \x01a \x01", "don't can't we'll 12345 3.14 ... !?", "word " * 3000 + "end", "x" * 5000, "don't can't we'll 12345 3.14 ... !?", "\n", "\nfirst", "r\r\nn"]
    docs = make_docs(texts).selectExpr("*", "1 as links", "'x' as n_a", "3 as pair")
    got = {r.doc_id: tuple(r)[1:] for r in alignment_digests(docs).collect()}
    assert got == expected(enumerate(texts))
    assert alignment_digests(docs.limit(0)).count() == 0


def test_documents_table(spark):
    folder = str(data_root() / "odd")
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    assert {r.doc_id: tuple(r)[1:] for r in aligned_documents(spark, folder).collect()} == expected(map(tuple, rows))
