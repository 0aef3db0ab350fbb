"""Removal of word windows that occur earlier in the corpus.

A window is a fixed number of consecutive words of one document.  Every window
gets a Rabin-Karp hash; Spark finds the hashes that occur more than once, and
all but the first occurrence (by doc_id, then position) are cut, overlapping
windows merging into maximal intervals.

Most windows of a corpus are unique, so shuffling one row per word is avoided.
Each window is first represented by its least six-word hash, its anchor.  Equal
windows have equal anchors, and neighbouring windows mostly share one, so
counting anchors costs about one row per eight words.  Anchors that recur set
a bit in a bitmap of fixed size, which every task receives; only windows whose
anchor's bit is set are counted themselves.  False hits in the bitmap cost
time, never results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.llm.text_arrays import Words, bitmap_of, mix, rolling_hashes, slices_by_bytes, words_of

ANCHOR_WORDS = 6
_START_BITS = 32


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(window starts, anchor position, anchor hash) of all windows that lie within one text."""
    grams = rolling_hashes(words.hashes, min(ANCHOR_WORDS, window))
    span = window - min(ANCHOR_WORDS, window) + 1
    least, at, width = grams, np.arange(len(grams)), 1
    while width < span:
        step = min(width, span - width)
        later = least[step:] < least[:-step]
        at = np.where(later, at[step:], at[:-step])
        least = np.where(later, least[step:], least[:-step])
        width += step
    room = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(len(words.hashes))
    starts = np.flatnonzero(room >= window)
    return starts, at[starts], least[starts]


def _anchor_rows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices_by_bytes(batch.column("text")):
                _, at, value = _anchors(words_of(texts), window)
                new = np.flatnonzero(np.diff(at, prepend=-1))
                yield pa.RecordBatch.from_pydict({"value": value[new].view(np.int64)})
    return run


def _recurring_anchor_bits(docs: DataFrame, window: int, bits: int) -> np.ndarray:
    """Bitmap of 2**bits bits with the bit of each anchor that occurs at two places or more."""
    recurring = (docs.select("text").mapInArrow(_anchor_rows(window), "value long")
                 .groupBy("value").count().where("count > 1"))
    return bitmap_of(recurring, bits)


def _candidate_rows(window: int, bits: int, bitmap):
    """Rows (hash, doc, row, place): windows to compare, and intervals known to be repeats.

    ``place`` is the start of a window or interval, and above ``_START_BITS`` the number of windows in the
    interval.  Windows that recur within one Arrow batch are settled here: the first stays a
    candidate, the others become intervals.  So however many copies a passage has, each batch
    sends on one row per window of it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = bitmap.value
        for batch in batches:
            found = []
            for row, texts in slices_by_bytes(batch.column("text")):
                words = words_of(texts)
                starts, _, anchor = _anchors(words, window)
                slot = anchor & np.uint64((1 << bits) - 1)
                hit = (marked[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) > 0
                starts = starts[hit]
                text = words.text_of_word()[starts]
                found.append((rolling_hashes(words.hashes, window)[starts].view(np.int64),
                              row + text, starts - words.first[text]))
            if not found:
                continue
            value, row, place = (np.concatenate(x) for x in zip(*found))
            doc, key = batch.column("doc").to_numpy()[row], batch.column("row").to_numpy()[row]
            order = np.lexsort((place, key, doc, value))
            value, doc, key, place = value[order], doc[order], key[order], place[order]
            again = _repeats(value, doc, key, place)
            yield _rows(value[~again], doc[~again], key[~again], place[~again])
            doc, key, place = doc[again], key[again], place[again]
            order = np.lexsort((place, key))
            doc, key, place = doc[order], key[order], place[order]
            opens = np.flatnonzero((np.diff(key, prepend=0) != 0) | (np.diff(place, prepend=-2) != 1))
            length = np.diff(np.append(opens, len(key)))
            doc, key, place = doc[opens], key[opens], place[opens]
            spread = mix(key.view(np.uint64) + mix(place.view(np.uint64))).view(np.int64)
            yield _rows(spread, doc, key, (length << _START_BITS) + place)
    return run


def _rows(value, doc, key, place) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"hash": value, "doc": doc, "row": key, "place": place})


def _repeats(value: np.ndarray, *place: np.ndarray) -> np.ndarray:
    """In rows sorted by hash and place: which do not lie where their hash first occurs."""
    if not len(value):
        return np.zeros(0, bool)
    opens = np.flatnonzero(np.append(True, value[1:] != value[:-1]))
    first = np.repeat(opens, np.diff(np.append(opens, len(value))))
    return np.any([part != part[first] for part in place], axis=0)


def _repeat_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by hash, document, row and place: the intervals to remove."""
    last = [np.zeros(0, np.int64)] * 4
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(c).to_numpy() for c in ("hash", "doc", "row", "place")]
        known = columns[3] >= 1 << _START_BITS
        yield pa.RecordBatch.from_pydict({"row": columns[2][known], "place": columns[3][known]})
        rows = [np.append(a, b[~known]) for a, b in zip(last, columns)]
        again = _repeats(*rows)
        again[:len(last[0])] = False
        yield pa.RecordBatch.from_pydict({"row": rows[2][again], "place": rows[3][again] + (1 << _START_BITS)})
        if len(rows[0]):
            head = np.searchsorted(rows[0], rows[0][-1])
            last = [x[head:head + 1] for x in rows]


def _cut_rows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts = batch.column("cuts")
            out = {"doc_id": batch.column("doc_id"), "n_words": [], "n_removed": [], "text": []}
            for row, texts in slices_by_bytes(batch.column("text")):
                words = words_of(texts)
                data = words.data.tobytes()
                for i in range(len(texts)):
                    a, b = words.first[i], words.first[i + 1]
                    edges = np.zeros(b - a + 1, np.int64)
                    ranges = cuts[row + i].values
                    if ranges is not None and len(ranges):
                        place = ranges.to_numpy()
                        start = place & ((1 << _START_BITS) - 1)
                        np.add.at(edges, start, 1)
                        np.add.at(edges, start + (place >> _START_BITS) + window - 1, -1)
                    kept = a + np.flatnonzero(np.cumsum(edges[:-1]) == 0)
                    out["n_words"].append(b - a)
                    out["n_removed"].append(b - a - len(kept))
                    spans = zip(words.start[kept].tolist(), words.end[kept].tolist())
                    out["text"].append(b" ".join([data[s:e] for s, e in spans]).decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays(
                [out["doc_id"], pa.array(out["n_words"], pa.int64()), pa.array(out["n_removed"], pa.int64()),
                 pa.array(out["text"], pa.string())], list(out))
    return run


def remove_repeated_windows(docs: DataFrame, window: int = 20, filter_bits: int = 27) -> DataFrame:
    """Cut every word that lies in a window of ``window`` words which starts earlier elsewhere.

    Returns (doc_id, n_words, n_removed, text) per input row, ``text`` being the
    kept words joined by single spaces.  A null text has no words.  Earlier means
    a smaller doc_id, or the same document and a smaller position; a null doc_id
    comes last.  Repeated rows are one document and get the same result;
    different texts under one doc_id are ordered by a hash of the text.  Other
    input columns are ignored.  ``filter_bits`` sizes the anchor bitmap sent to
    every task (27: 16 MB); larger corpora profit from more.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit((1 << 63) - 1)).cast("long").alias("doc"),
                       F.xxhash64("doc_id", "text").alias("row"))
    bitmap = spark.sparkContext.broadcast(_recurring_anchor_bits(rows, window, filter_bits))
    cuts = (rows.select("doc", "row", "text").mapInArrow(_candidate_rows(window, filter_bits, bitmap),
                                                         "hash long, doc long, row long, place long")
            .repartition("hash").sortWithinPartitions("hash", "doc", "row", "place")
            .mapInArrow(_repeat_rows, "row long, place long")
            .groupBy("row").agg(F.collect_list("place").alias("cuts")))
    return (rows.join(cuts, "row", "left").select("doc_id", "text", "cuts")
            .mapInArrow(_cut_rows(window), "doc_id long, n_words long, n_removed long, text string"))
