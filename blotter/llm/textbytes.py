"""Numpy views of Arrow text columns, and word hashes computed on them without Python strings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

# The ASCII white space that separates words: space and 0x09 to 0x0D.
WHITE_SPACE = b" \t\n\x0b\x0c\r"


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about ``size`` UTF-8 bytes.

    Yields the first row of each run, its bytes, and the n + 1 bounds of its n
    texts.  A null text is empty; a text longer than ``size`` is a run of its own.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        yield row, raw[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
        row = end


def spaced_lower(texts: pa.Array) -> pa.Array:
    """The texts in lower case with a space before and after; null is empty."""
    nothing, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    lower = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), nothing))
    return pc.binary_join_element_wise(nothing, lower, nothing, space)


_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: np.uint64, n: int) -> np.ndarray:
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        known = np.full(max(n, BLOCK_BYTES * 2), base, np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if len(known) <= BLOCK_BYTES * 2:
            _powers[int(base)] = known
    return known[:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def rolling_sums(data: np.ndarray) -> np.ndarray:
    """Running sums of a polynomial of the bytes, from which ``string_ranks`` takes the hash of any string."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers_of(_BASE, len(data)), out=sums[1:])
    return sums


def string_ranks(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the strings between ``starts`` and ``ends``; equal strings have equal hashes."""
    return mixed((sums[ends] - sums[starts]) * _powers_of(_INVERSE, len(sums))[starts])


def hashed_words(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of a run of texts, and the n + 1 word bounds of its n texts.

    ``inside`` tells for each byte value whether it belongs to a word.
    """
    member = inside[data]
    before, after = np.empty_like(member), np.empty_like(member)
    if len(data):
        before[1:], after[:-1] = member[:-1], member[1:]
        before[bounds[:-1][bounds[:-1] < len(data)]] = False
        after[bounds[1:][bounds[1:] > 0] - 1] = False
    starts, ends = np.flatnonzero(member & ~before), np.flatnonzero(member & ~after) + 1
    return string_ranks(rolling_sums(data), starts, ends), np.searchsorted(starts, bounds)
