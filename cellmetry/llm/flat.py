"""Texts of an Arrow batch as flat numpy arrays: bytes, character classes, words.

The text operators work on a slice of texts at a time, laid end to end in one byte array,
so that numpy touches every byte a fixed number of times and no Python runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex

#: Character classes. White space comes last, so `>= SPACE` tests for it.
OTHER, LETTER, NUMBER, SPACE, WHITE = range(5)

#: Texts are taken together until a slice holds this many bytes; one longer text is a slice of its own.
SLICE_BYTES = 4_000_000

#: The endings that GPT-2 style split patterns part from a word, after an apostrophe.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


def texts_of(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """The column as one large_string array, a null text as an empty one."""
    column = column.cast(pa.large_string()).fill_null("")
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) for runs of whole texts of about `most` bytes."""
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def one_text(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a single text."""
    data = np.frombuffer(text.encode(), np.uint8)
    return data, np.array([0, len(data)])


@lru_cache(1)
def class_table() -> np.ndarray:
    """Class of every code point, from the Unicode properties that split patterns use."""
    points = [*range(0xD800), *range(0xE000, 0x110000)]
    every = "".join(map(chr, points))
    table = np.full(len(points), OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\p{White_Space}+", WHITE)):
        for found in regex.finditer(pattern, every):
            table[found.start() : found.end()] = kind
    whole = np.full(0x110000, OTHER, np.uint8)
    whole[points] = table
    whole[ord(" ")] = SPACE
    return whole


def classes(data: np.ndarray) -> np.ndarray:
    """Class of each byte's character; the bytes of one UTF-8 character share its class."""
    table = class_table()
    out = table[:256][data]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        padded = np.concatenate([data, np.zeros(3, np.uint8)])
        a, b, c, d = (padded[lead + k].astype(np.int32) for k in range(4))
        point = np.where(a < 0xE0, (a & 0x1F) << 6 | b & 0x3F, (a & 0x0F) << 12 | (b & 0x3F) << 6 | c & 0x3F)
        point = np.where(a < 0xF0, point, (a & 0x07) << 18 | (b & 0x3F) << 12 | (c & 0x3F) << 6 | d & 0x3F)
        kind = table[point]
        for k, longer in enumerate((0, 0xC0, 0xE0, 0xF0)):
            at = a >= longer
            out[lead[at] + k] = kind[at]
    return out


def _endings(data: np.ndarray, start: np.ndarray, first: np.ndarray) -> None:
    """Part 's, 't, 're and the like where an apostrophe begins a word; changes `start`."""
    mark = np.flatnonzero((data == ord("'")) & start)
    if not len(mark):
        return
    after = np.concatenate([data, np.zeros(2, np.uint8)])
    stop = np.concatenate([first, np.ones(3, bool)])
    one, two = after[mark + 1], after[mark + 2]
    inside = ~stop[mark + 1]
    for ending in ENDINGS:
        hit = inside & (one == ord(ending[0]))
        if len(ending) == 2:
            hit &= (two == ord(ending[1])) & ~stop[mark + 2]
        at = mark[hit]
        start[at + 1] = False
        rest = at + 1 + len(ending)
        start[rest[rest < len(start)]] = True


def words_with_space(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words begin under the GPT-2 pattern, by which a word takes one space before it.

    The pattern is `'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+`.
    Every byte belongs to the word that begins at or before it.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    kind = classes(data)
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    first = first[:-1]
    white = kind >= SPACE
    group = np.minimum(kind, SPACE)
    start = first.copy()
    start[1:] |= group[1:] != group[:-1]
    # The last character of a run of white space stands alone or, if a space, goes to the next word.
    last = np.flatnonzero(white[:-1] & ~white[1:] & ~first[1:])
    taken = last[kind[last] == SPACE] + 1
    while (inner := (data[last] & 0xC0) == 0x80).any():
        last = last - inner
    start[last] = True
    start[taken] = False
    _endings(data, start, first)
    return np.flatnonzero(start)


def words_without_space(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each word where white space is dropped and every digit stands alone.

    The pattern is `'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+`.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    kind = classes(data)
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    first = first[:-1]
    group = np.minimum(kind, SPACE)
    start = first.copy()
    start[1:] |= group[1:] != group[:-1]
    start |= (kind == NUMBER) & ((data & 0xC0) != 0x80)
    _endings(data, start, first)
    begin = np.flatnonzero(start)
    end = np.append(begin[1:], len(data))
    word = group[begin] != SPACE
    return begin[word], end[word]


def plain_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each word, a run of bytes other than ASCII white space."""
    white = np.ones(len(data) + 2, bool)
    white[1:-1] = (data == 32) | ((data >= 9) & (data <= 13))
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    begin = np.flatnonzero(~white[1:] & (white[:-1] | cut))
    end = np.flatnonzero(~white[:-1] & (white[1:] | cut))
    return begin, end


def word_hashes(data: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, eight at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", padded.tobytes(), strides=(1,))
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    keep = np.array([0] + [0xFFFFFFFFFFFFFFFF >> 64 - 8 * k for k in range(1, 9)], np.uint64)
    out = length.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    at, k = np.arange(len(begin)), 0
    where, left = begin, length
    while len(at):
        part = eight[where] & np.where(left >= 8, full, keep[np.minimum(left, 8)])
        mixed = (out[at] ^ part) * np.uint64(0xD6E8FEB86659FD93)
        out[at] = mixed ^ mixed >> np.uint64(32)
        more = left > 8
        at, where, left, k = at[more], where[more] + 8, left[more] - 8, k + 1
    return out * np.uint64(0xFF51AFD7ED558CCD)


def distinct_words(data: np.ndarray, begin: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of each word's distinct form, index of one word of each form)."""
    codes, forms = pd.factorize(word_hashes(data, begin, length))
    one = np.empty(len(forms), np.int64)
    one[codes] = np.arange(len(codes))
    return codes, one


def ranges(begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The indices begin[0], begin[0]+1, ... of all ranges, one range after the other."""
    total = np.cumsum(length)
    return np.arange(total[-1] if len(total) else 0) + np.repeat(begin - total + length, length)
