"""Words, word hashes and rolling window hashes of whole Arrow batches of texts.

A word is a run of bytes other than space and the control characters tab to
carriage return.  All functions work on the UTF-8 bytes of many texts at once,
so the cost per text is small and no per-word Python objects are made.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_CODES[IS_SPACE] = 0
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]

#: Separators of normalised words: every ASCII character but letters and digits.
_NOT_ALPHANUMERIC = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_PLAIN_CODES = np.where(_NOT_ALPHANUMERIC, np.uint64(0), _LOWER_CODES)

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_powers = {True: np.ones(1, np.uint64), False: np.ones(1, np.uint64)}


def _powers_of_base(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of the hash base (or of its inverse) modulo 2**64."""
    if len(_powers[inverse]) < n:
        factors = np.full(max(n, 1 << 20), pow(_BASE, -1, 1 << 64) if inverse else _BASE, np.uint64)
        factors[0] = 1
        _powers[inverse] = np.multiply.accumulate(factors)
    return _powers[inverse][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """Words of several texts: byte spans in ``data``; text i has words first[i]:first[i + 1]."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def slices_by_bytes(texts: pa.Array, limit: int = 1 << 20) -> Iterator[tuple[int, pa.Array]]:
    """(first row, texts) slices of about ``limit`` bytes; a longer text is a slice of its own."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
        yield row, texts.slice(row, stop - row)
        row = stop


def words_of(texts: pa.Array, fold_case: bool = False, plain: bool = False) -> Words:
    """Words of a slice from ``slices_by_bytes``; ``fold_case`` hashes A-Z as a-z.

    ``plain`` also folds case, and ASCII punctuation separates words as white space does.
    """
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8)[bounds[0]:bounds[-1]] if body else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(texts) + 1, np.int64), none.view(np.uint64))
    inside = ~(_NOT_ALPHANUMERIC if plain else IS_SPACE)[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edge = bounds[(bounds > 0) & (bounds < len(data))]
    opens[edge] = inside[edge]
    closes[edge - 1] = inside[edge - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = np.zeros(0, np.uint64)
    if len(start):
        codes = (_PLAIN_CODES if plain else _LOWER_CODES if fold_case else _BYTE_CODES)[data]
        sums = np.add.reduceat(codes * _powers_of_base(len(data)), start)
        hashes = mix(sums * _powers_of_base(len(data), inverse=True)[start])
    return Words(data, start, end, np.searchsorted(start, bounds), hashes)


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hash of every ``length`` consecutive words, from one running sum."""
    n = len(hashes)
    if n < length:
        return np.zeros(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers_of_base(n))])
    windows = (sums[length:] - sums[:-length]) * _powers_of_base(n, inverse=True)[:n - length + 1]
    return mix(windows + np.uint64(length))


def bitmap_of(values: DataFrame, bits: int) -> np.ndarray:
    """Bitmap of 2**bits bits in which the low bits of each ``value`` name a set bit."""
    slot = F.col("value").bitwiseAND((1 << bits) - 1)
    cells = (values.select(F.shiftright(slot, 6).alias("cell"), F.expr("shiftleft(1L, cast(value & 63 as int))").alias("bit"))
             .groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow())
    bitmap = np.zeros(1 << max(bits - 6, 0), np.uint64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return bitmap
