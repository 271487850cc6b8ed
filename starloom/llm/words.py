"""Words and word shingles of Arrow text columns as 64-bit hashes, without a Python loop per word.

A batch of texts is one byte buffer. A running sum of ``code[byte] * R**position``
gives the hash of every word as a difference of two sums, so hashing costs a
few array passes whatever the number of words. ``A-Z`` count as lower case. Two
different words or shingles share a hash with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SLICE_BYTES = 1 << 20
_RATIO = 0x9E3779B97F4A7C15
_INVERSE = pow(_RATIO, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def separators(extra: str = "") -> np.ndarray:
    """A table of the bytes between words: space, tab to carriage return, and ``extra``."""
    table = np.zeros(256, bool)
    table[[0x20, *range(0x09, 0x0E), *extra.encode()]] = True
    return table


WHITE_SPACE = separators()
PUNCTUATION = separators("".join(chr(c) for c in range(0x21, 0x7F) if not chr(c).isalnum()))


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_RATIO))
    codes[0x41:0x5B] = codes[0x61:0x7B]
    return codes


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_CODES = _byte_codes()


def _power_table(ratio: int, size: int) -> np.ndarray:
    """``ratio**0 .. ratio**(size-1)`` modulo 2**64, kept for the next batch."""
    table = _powers.get(ratio)
    if table is None or len(table) < size:
        steps = np.full(max(size, _SLICE_BYTES), ratio, np.uint64)
        steps[0] = 1
        table = np.multiply.accumulate(steps)
        if size <= 4 * _SLICE_BYTES:
            _powers[ratio] = table
    return table


@dataclass
class Words:
    """Words of consecutive texts; those of text ``i`` are ``first[i]:first[i + 1]``.

    ``start`` and ``end`` are byte positions in ``data``.
    """

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's offsets; NULL counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = WHITE_SPACE) -> Words:
    """Hash all words of the texts that ``offsets`` cuts ``data`` into."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~between[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    end = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _power_table(_RATIO, len(data))[: len(data)], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * _power_table(_INVERSE, len(data))[start])
    return Words(hashes, np.searchsorted(start, offsets), start, end, data)


def slices(texts: pa.Array, between: np.ndarray = WHITE_SPACE) -> Iterator[tuple[int, Words]]:
    """Words of a column in slices of about a megabyte: (index of the first text, words)."""
    data, offsets = text_buffer(texts)
    low, n = 0, len(offsets) - 1
    while low < n:
        high = int(np.searchsorted(offsets, offsets[low] + _SLICE_BYTES, side="right")) - 1
        high = min(max(high, low + 1), n)
        part = offsets[low : high + 1]
        yield low, hash_words(data[part[0] : part[-1]], part - part[0], between)
        low = high


def shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words in each text, and where each text's begin.

    A text with fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    counts = np.diff(words.first)
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    padded = np.concatenate([words.hashes, np.zeros(width, np.uint64)])
    n = len(words.hashes)
    # Words of the same text from each word on, at most ``width``.
    left = np.repeat(words.first[1:], counts) - np.arange(n)
    short = np.repeat(counts < width, counts)
    total = np.zeros(n, np.uint64)
    for k, factor in enumerate(factors):
        term = padded[k : n + k] * factor
        total += np.where(left > k, term, np.uint64(0)) if short.any() else term
    begins = np.zeros(n, bool)
    begins[words.first[:-1][counts > 0]] = True
    keep = np.where(short, begins, left >= width)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    return mix(total[keep]), np.concatenate([[0], np.cumsum(sizes)])
