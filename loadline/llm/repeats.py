"""Long byte strings that documents share, found with numpy inside one task.

Equal strings of ``WINDOW`` bytes hold the same anchor: their least-hashed piece of
``PIECE`` bytes. So strings can be dealt out by their anchors and compared there.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from loadline.llm.shingles import mixed

#: Length of the shared strings, and of the anchors chosen in them.
WINDOW, PIECE = 50, 24

#: Odd numbers that weigh the parts of a hash.
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)

#: Windows searched at once.
STRETCH = 1 << 20


class Strings(NamedTuple):
    """Runs of neighbouring windows with one anchor, as strings: first window, number of windows, hash of anchor and of all bytes."""

    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


NONE = Strings(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64))


def anchored_strings(text: bytes) -> Strings:
    """The strings that together hold every window of a text."""
    parts = [_stretch(text[at : at + STRETCH + WINDOW - 1], at) for at in range(0, max(0, len(text) - WINDOW + 1), STRETCH)]
    return Strings(*map(np.concatenate, zip(*parts, strict=True))) if parts else NONE


def strings_of_texts(texts: list[bytes]) -> list[Strings]:
    """``anchored_strings`` of each text; short texts are searched together."""
    ends = np.cumsum([len(x) for x in texts])
    if not WINDOW <= sum(map(len, texts)) <= STRETCH:
        return [anchored_strings(x) for x in texts]
    found = _stretch(b"".join(texts), 0, ends)
    cuts = [0, *np.searchsorted(found.start, ends).tolist()]
    return [Strings(found.start[a:b] - (end - len(x)), *(part[a:b] for part in found[1:])) for a, b, end, x in zip(cuts[:-1], cuts[1:], ends.tolist(), texts, strict=True)]


def _stretch(text: bytes, at: int, ends: np.ndarray = NONE.start) -> Strings:
    """Strings of a stretch of text; no window reaches over one of ``ends``."""
    words = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    pieces = mixed(words[:-16] * FACTORS[0] + words[8:-8] * FACTORS[1] + words[16:] * FACTORS[2])
    low = np.uint64(STRETCH * 2 - 1)
    least = (pieces & ~low) | np.arange(len(pieces), dtype=np.uint64)
    reach, width = 1, WINDOW - PIECE + 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[: reach - width], least[width - reach :])
    anchor = (least & low).astype(np.int64)
    across = (ends[:, None] - np.arange(1, WINDOW)).ravel()
    anchor[across[(across >= 0) & (across < len(anchor))]] = -1
    start = np.flatnonzero(np.diff(anchor, prepend=-2))
    windows = np.diff(start, append=len(anchor))
    start, windows = (x[anchor[start] >= 0] for x in (start, windows))
    last = windows + WINDOW - 1 - PIECE
    # Four pieces cover a string, whatever its length.
    content = mixed(windows.astype(np.uint64) + sum(pieces[start + last * third // 3] * factor for third, factor in enumerate(FACTORS)))
    return Strings(start + at, windows, pieces[anchor[start]], content)


def single_windows(text: bytes, strings: Strings) -> Strings:
    """Every window of a text's strings as a string of its own."""
    many = strings.windows
    start = np.repeat(strings.start - np.cumsum(many) + many, many) + np.arange(many.sum())
    content = np.zeros(len(start), np.uint64)
    if len(start):
        words = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
        for at in (*range(0, WINDOW - 8, 8), WINDOW - 8):
            content = mixed(content + words[start + at] * FACTORS[0])
    return Strings(start, np.ones_like(start), np.repeat(strings.anchor, many), content)


def suffix_order(text: np.ndarray, string: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Suffixes of several strings in order. ``text`` holds characters from 1 up, and a 0 that ends each string.

    ``string`` is each position's string and ``left`` how many characters follow it in
    that string; equal suffixes follow the order of their strings.
    """
    codes = (np.cumsum(np.bincount(text) > 0) - 1)[text]
    bits = int(codes.max()).bit_length() or 1
    width = 63 // bits
    key = codes.copy()
    for i in range(1, width):
        key <<= bits
        key[: len(text) - i] |= np.where(left[: len(text) - i] >= i, codes[i:], 0)
    # A rank is the first place of a group of equal suffixes, so only groups of several are sorted again.
    order, slots, rank = np.arange(len(text)), np.arange(len(text)), np.empty(len(text), np.int64)
    while True:
        within = np.argsort(key)
        own, key = order[slots][within], key[within]
        order[slots] = own
        new = np.diff(key, prepend=~key[:1]) != 0
        rank[own] = slots[np.flatnonzero(new)[np.cumsum(new) - 1]]
        slots = slots[~(new & np.append(new[1:], True))]
        if not len(slots):
            return order
        own = order[slots]
        ahead = rank[np.minimum(own + width, len(text) - 1)] + string[-1] + 1
        key = rank[own] << 32 | np.where(left[own] >= width, ahead, string[own])
        width *= 2


def long_prefix_classes(text: np.ndarray, order: np.ndarray, strings: int, least: int) -> np.ndarray:
    """Where, in suffix order, a suffix shares fewer than ``least`` characters with the one before.

    Works on the Burrows-Wheeler transform. Sorting its characters maps each suffix to
    the one that is longer by one character. A longer suffix parts from its neighbour
    one character later than the least parting between the two it came from; so
    partings are derived breadth-first by rising length, and none beyond ``least``.
    """
    transform = text[order - 1]
    longer = np.argsort(transform, kind="stable")
    parted = np.zeros(len(text), bool)
    parted[:strings] = True
    parted[strings:] = np.diff(transform[longer[strings - 1 :]]) != 0
    parted[strings] = True
    open_ = np.flatnonzero(~parted)
    above, below = longer[open_ - 1], longer[open_]
    # Where the two came from neighbours, the parting that reaches it has one place; others are searched.
    near = below - above == 1
    reached = np.zeros(len(text), np.int64)
    reached[below[near]] = open_[near]
    open_, above, below = open_[~near], above[~near], below[~near]
    new = np.flatnonzero(parted)
    for _ in range(1, least):
        found = np.searchsorted(new, below, "right") > np.searchsorted(new, above, "right")
        beside = reached[new]
        new = np.sort(np.concatenate([beside[beside > 0], open_[found]]))
        if not len(new):
            break
        parted[new] = True
        open_, above, below = open_[~found], above[~found], below[~found]
    return parted


def first_owners(strings: list[bytes], owners: np.ndarray) -> list[np.ndarray]:
    """For every window of every string, the least owner of a string that holds the same window."""
    sizes = np.array([len(x) + 1 for x in strings])
    ends = np.cumsum(sizes)
    text = np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(np.int16) + 1
    text[ends - 1] = 0
    string = np.repeat(np.arange(len(strings)), sizes)
    left = np.repeat(ends - 1, sizes) - np.arange(len(text))
    order = suffix_order(text, string, left)
    starts = np.flatnonzero(long_prefix_classes(text, order, len(strings), WINDOW))
    least = np.minimum.reduceat(owners[string[order]], starts)
    found = np.empty(len(text), owners.dtype)
    found[order] = np.repeat(least, np.diff(starts, append=len(text)))
    return [found[end - size : end - WINDOW] for end, size in zip(ends.tolist(), sizes.tolist(), strict=True)]
