"""Finds personal data in texts, also where it is disguised, and can redact it.

Plain identifiers are found first. Texts that hold look-alike letters, spelled
digits or written-out ``at`` and ``dot`` are then rewritten to plain characters,
searched again, and the spans found there are mapped back to the source text.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds of personal data, in the order in which their spans are listed.
KINDS = ("email", "ip", "card", "phone")

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive repeats take a run of digits at once, so long runs cost no more than their length.
DOTTED = re.compile(r"[0-9]++(?:((?:\.[0-9]++){3}))?")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Cyrillic, Greek and Turkish letters that look like a Latin one, each above its twin.
LOOKALIKES = str.maketrans(
    "АВЕЅІЈКМНОРСТУХаеѕіјорсухԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοıİ",
    "ABESIJKMHOPCTYXaesijopcyxdqwABEZHIKMNOPTYXoiI",
)

DIGIT_WORDS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")
WORD = rf"\b(?:{'|'.join(DIGIT_WORDS)})\b"
OPEN, CLOSE, GAP = r"[\[({<]\s{0,3}", r"\s{0,3}[\])}>]", r"\s{0,3}"
DISGUISED = re.compile(
    rf"(?P<at>{GAP}{OPEN}(?:at|@){CLOSE}{GAP}|\s{{1,3}}at\s{{1,3}}(?=[a-z0-9-]{{1,63}}\s{{1,3}}dot\s))"
    rf"|(?P<dot>{GAP}{OPEN}(?:dot|\.){CLOSE}{GAP}|\s{{1,3}}dot\s{{1,3}}(?=\w))"
    rf"|(?P<plus>\bplus\s{{1,3}}(?={WORD}|[0-9]))"
    rf"|(?P<digit>{WORD})(?:[\s-]{{1,3}}(?={WORD}))?",
    re.IGNORECASE,
)
#: Cheap signs, in lower-case text: without any of these, ``DISGUISED`` finds nothing.
SIGNS = ("dot", "plus", *DIGIT_WORDS)
BRACKETED = re.compile(rf"{OPEN}(?:at|@|\.){CLOSE}")


class PlainLetters(dict):
    """Character table: look-alikes and compatibility forms of an ASCII character become that character."""

    def __missing__(self, code: int) -> int:
        plain = unicodedata.normalize("NFKC", chr(code))
        self[code] = ord(plain) if len(plain) == 1 and " " < plain <= "~" else LOOKALIKES.get(code, code)
        return self[code]


PLAIN = PlainLetters()


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    at = text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_PART))
        free = at + 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", free)


def addresses(text: str) -> Iterator[tuple[int, int]]:
    for found in DOTTED.finditer(text):
        if found[1] and all(len(x := part.lstrip("0")) < 4 and int(x or 0) <= 255 for part in found[0].split(".")):
            yield found.span()


def cards(text: str) -> Iterator[tuple[int, int]]:
    for found in DIGITS.finditer(text):
        digits = found[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            yield found.span()


def phones(text: str) -> Iterator[tuple[int, int]]:
    if "+" in text:
        for found in PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, found[0])) <= 15:
                yield found.span()


FINDERS = dict(zip(KINDS, (emails, addresses, cards, phones), strict=True))


class Rewritten:
    """A text with disguises replaced, which knows where each character came from."""

    def __init__(self, text: str) -> None:
        parts: list[str] = []
        #: For each run: its first position here, its source position, and the source's end if it was replaced.
        self.starts, self.sources, self.replaced = [0], [0], [0]
        size = at = 0

        def add(part: str, source: int, end: int) -> None:
            nonlocal size
            if part:
                self.starts.append(size)
                self.sources.append(source)
                self.replaced.append(end)
                parts.append(part)
                size += len(part)

        for found in DISGUISED.finditer(text):
            plain = {"at": "@", "dot": ".", "plus": "+"}.get(found.lastgroup) or str(DIGIT_WORDS.index(found["digit"].lower()))
            add(text[at : found.start()], at, 0)
            # A digit's span ends with its word, not with the space that joins it to the next.
            add(plain, found.start(), found.end("digit") if found["digit"] else found.end())
            at = found.end()
        add(text[at:], at, 0)
        self.text = "".join(parts)

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The source span of a span of this text."""
        first, last = bisect_right(self.starts, start) - 1, bisect_right(self.starts, end - 1) - 1
        begin = self.sources[first] + (0 if self.replaced[first] else start - self.starts[first])
        return begin, self.replaced[last] or self.sources[last] + end - self.starts[last]


def uncovered(start: int, end: int, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The parts of a span that no span of ``taken``, which is sorted, covers."""
    for a, b in taken:
        if a < end and b > start:
            if start < a:
                yield start, a
            start = max(start, b)
    if start < end:
        yield start, end


def may_be_disguised(text: str) -> bool:
    """False where ``DISGUISED`` surely finds nothing."""
    lower = text.lower()
    return any(sign in lower for sign in SIGNS) or BRACKETED.search(lower) is not None


def find_spans(text: str | None) -> list[tuple[str, int, int, bool]]:
    """Spans (kind, start, end, plain) in code points, by kind and then start."""
    text = text or ""
    plain = {kind: list(find(text)) for kind, find in FINDERS.items()}
    added: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    letters = text if text.isascii() else text.translate(PLAIN)
    if may_be_disguised(letters):
        other = Rewritten(letters)
    elif letters != text:
        other = None
    else:
        return [(kind, *span, True) for kind in KINDS for span in plain[kind]]
    taken = sorted(x for spans in plain.values() for x in spans)
    for kind, find in FINDERS.items():
        for span in find(other.text if other else letters):
            for part in uncovered(*(other.source(*span) if other else span), taken):
                if any(map(str.isalnum, text[slice(*part)])):
                    added[kind].append(part)
    return [(kind, *span, own) for kind in KINDS for span, own in sorted([*((x, True) for x in plain[kind]), *((x, False) for x in added[kind])])]


def redact(text: str | None) -> str | None:
    """The text with each identifier, or overlapping ones together, replaced by its kind in capitals."""
    if text is None:
        return None
    out, at = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end, _ in find_spans(text)):
        if start >= at:
            out += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


SPANS = "array<struct<kind:string,start:long,end:long,plain:boolean>>"
SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("plain", pa.bool_())]))


def personal_data(text: Column) -> Column:
    """Spans of personal data in a text column, as an array of (kind, start, end, plain).

    Positions count code points, ``end`` is exclusive. ``plain`` spans are the
    leftmost, non-overlapping matches of each kind in the text as it stands; the
    others were disguised and never overlap a plain span. Null and empty texts have
    none.
    """

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end", "plain"), x, strict=True)) for x in find_spans(t)] for t in texts.to_pylist()], SPANS_ARROW)

    return spans(text)


def redacted(text: Column) -> Column:
    """A text column with personal data replaced by ``<EMAIL>``, ``<IP>``, ``<CARD>`` or ``<PHONE>``; null stays null."""

    @F.arrow_udf("string")
    def replace(texts: pa.Array) -> pa.Array:
        return pa.array([redact(t) for t in texts.to_pylist()], pa.string())

    return replace(text)
