"""Fingerprints of documents that stay alike when part of the text changes.

Context-triggered piecewise hashing: a rolling hash of seven bytes ends a chunk wherever
it is divisible by the block size, so an edit moves the chunk ends near it and no others.
Seven bytes that recur in a text end a limited number of chunks, so a text of nothing but
repeated lines has a short signature as well.
Each chunk becomes one letter of a signature.  The block size is the power of two at which
a text of that length has 32 to 64 chunks; a fingerprint ``size:signature:signature`` also
holds the signature at twice that size.  Two fingerprints are compared by edit distance where they
have a signature at the same block size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelscope.llm.text_arrays import mix, rolling_hashes, slices_by_bytes

CONTEXT = 7
#: Least number of chunks to expect; a text has up to twice as many.
CHUNKS = 32
#: How often the same seven bytes may end a chunk of a text.
RECURRENCES = 16
_PIECE = 1 << 17
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


def _letters(values: np.ndarray) -> np.ndarray:
    return _LETTERS[(mix(values) & np.uint64(63)).astype(np.int64)]


def _chunk_ends(data: np.ndarray, bounds: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, level, running sum of hashes) where a chunk ends at block size 2**least of its text.

    A chunk that ends at a level also ends at all lower ones; the last byte ends one at all levels.  Long texts are read in
    pieces, so memory grows with the chunks and not with the bytes.
    """
    size = np.diff(bounds)
    lowest = np.repeat(least, size)
    heads = bounds[:-1, None] + np.arange(CONTEXT - 1)
    heads = heads[heads < bounds[1:, None]]
    last = bounds[1:][size > 0] - 1
    found, total = [], np.zeros(1, np.uint64)
    for a in range(0, len(data), _PIECE):
        piece = data[a:a + _PIECE]
        hashes = rolling_hashes(_CODES[data[max(0, a - CONTEXT + 1):a + _PIECE]], CONTEXT)
        hashes = np.append(np.zeros(len(piece) - len(hashes), np.uint64), hashes)
        own = heads[(heads >= a) & (heads < a + len(piece))] - a
        hashes[own] = _CODES[piece[own]]
        level = np.bitwise_count((hashes & -hashes) - np.uint64(1))
        level[last[(last >= a) & (last < a + len(piece))] - a] = 64
        sums = np.cumsum(hashes) + total
        total = sums[-1:]
        at = np.flatnonzero(level >= lowest[a:a + len(piece)])
        found.append((at + a, hashes[at], level[at], sums[at]))
    at, hashes, level, sums = (np.concatenate(x) for x in zip(*found))
    text = np.searchsorted(bounds, at, "right") - 1
    context = hashes + mix(text.astype(np.uint64))
    order = np.argsort(context, kind="stable")
    first = np.searchsorted(context[order], context[order])
    ends = np.sort(order[(np.arange(len(order)) - first < RECURRENCES) | (level[order] == 64)])
    return text[ends], level[ends], sums[ends]


def _fingerprints(texts: pa.Array) -> list[str]:
    """Fingerprint of each text of a slice from ``slices_by_bytes``."""
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    if not len(data):
        return ["1::"] * len(texts)
    bounds, n = bounds - bounds[0], len(texts)
    size = np.diff(bounds)
    short = size <= 2 * CHUNKS
    power = np.where(short, 0, np.log2(np.maximum(size, 1) / CHUNKS).astype(np.int64))
    text, level, sums = _chunk_ends(data, bounds, np.maximum(power, 1).astype(np.uint8))

    def signatures(least: np.ndarray) -> list[str]:
        ends = level >= least[text]
        letters = _letters(np.diff(sums[ends], prepend=np.uint64(0))).tobytes().decode()
        stops = np.cumsum(np.bincount(text[ends], minlength=n)).tolist()
        return [letters[a:b] for a, b in zip([0, *stops], stops)]

    fine, coarse = signatures(power), signatures(power + 1)
    for i in np.flatnonzero(short):
        fine[i] = _letters(_CODES[data[bounds[i]:bounds[i + 1]]]).tobytes().decode()
    return [f"{1 << p}:{x}:{y}" for p, x, y in zip(power.tolist(), fine, coarse)]


def fingerprint(text: Column) -> Column:
    """Fingerprint of a whole text; equal texts have equal ones, and a null text counts as empty.

    A text of up to 64 bytes has one letter per byte.
    """
    @F.arrow_udf("string")
    def fingerprints(column: pa.Array) -> pa.Array:
        return pa.array([f for _, texts in slices_by_bytes(column) for f in _fingerprints(texts)], pa.string())
    return fingerprints(text)


def likeness(one: Column, other: Column) -> Column:
    """Likeness of two fingerprints from 0 to 1: one minus edit distance by length of the longer signature.

    It is 0 if the block sizes differ by more than a factor of two, 1 for two empty texts
    and null if either fingerprint is null.
    """
    a, b = F.split(one, ":"), F.split(other, ":")
    size_a, size_b = a[0].cast("long"), b[0].cast("long")

    def alike(x: Column, y: Column) -> Column:
        longest = F.greatest(F.length(x), F.length(y))
        return F.when(longest == 0, 1.0).otherwise(1 - F.levenshtein(x, y) / longest)
    return (F.when(size_a == size_b, alike(a[1], b[1])).when(size_a == 2 * size_b, alike(a[1], b[2]))
            .when(size_b == 2 * size_a, alike(a[2], b[1])).when(size_a.isNotNull() & size_b.isNotNull(), 0.0))
