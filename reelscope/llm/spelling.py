"""Spelling variants: words that differ by one letter, found with k-d trees over letter counts.

One inserted or deleted letter changes one letter count by one, a replaced letter two of
them.  So a word's variants have the same length or one letter more or less, and their
letter counts lie within an L1 distance of two.  Words of each length are divided by a k-d
tree; a search visits only the boxes within that distance, first in the tree of the word's
own length, then in that of the next length, and compares the order of letters last.

The top of each tree is grown from a sample and cuts a length into cells of bounded size.
Every cell is one task's group: its own words, and those from elsewhere whose search
reaches its box.  The lower part of the tree is grown there.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.session import reliable_checkpoint

_RUN = re.compile("[A-Za-zÀ-ÿ]+")
#: Counted letters: a to z have a slot each, accented ones share six.
_SLOTS = np.array([c - 97 if 97 <= c < 123 else 26 + c % 6 for c in range(256)])
LEAF_WORDS = 32
SAMPLE_WORDS = 200_000
_BLOCK = 65_536


@dataclass
class Box:
    """A node of a k-d tree over letter counts: the least and greatest counts inside, and two halves or a leaf's rows."""

    low: np.uint64
    high: np.uint64
    rows: np.ndarray
    halves: tuple[Box, Box] | None = None
    number: int = 0


def grow_tree(counts: np.ndarray, leaf: float, tight: bool) -> Box:
    """Halve the words at the letter count that divides them best, until a box holds at most ``leaf``.

    The boxes of a ``tight`` tree end at the words inside.  The others cover the whole space,
    so that words which weren't there when the tree grew have a leaf too.
    """
    root, leaves = Box(np.uint64(0), ~np.uint64(0), np.arange(len(counts))), 0
    stack = [root]
    while stack:
        box = stack.pop()
        inside = counts[box.rows]
        bits = np.unpackbits(inside.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        share = bits.mean(0) if len(inside) else np.zeros(64)
        best = int(np.abs(share - 0.5).argmin())
        if len(inside) > leaf and 0 < share[best] < 1:
            bit, more = np.uint64(1 << best), bits[:, best] > 0
            box.halves = Box(box.low, box.high & ~bit, box.rows[~more]), Box(box.low | bit, box.high, box.rows[more])
            stack += box.halves
        else:
            box.number, leaves = leaves, leaves + 1
        if tight and len(inside):
            box.low, box.high = np.bitwise_and.reduce(inside), np.bitwise_or.reduce(inside)
    return root


def boxes_within(root: Box, counts: np.ndarray, radius: int) -> Iterator[tuple[Box, np.ndarray]]:
    """(leaf, rows of ``counts`` within the L1 radius of its box), skipping boxes that no row reaches."""
    stack = [(root, np.arange(len(counts)))]
    while stack:
        box, rows = stack.pop()
        own = counts[rows]
        rows = rows[np.bitwise_count(box.low & ~own) + np.bitwise_count(own & ~box.high) <= radius]
        if len(rows) and box.halves:
            stack += [(half, rows) for half in box.halves]
        elif len(rows):
            yield box, rows


def _letters(words: list[str], length: int) -> np.ndarray:
    """Letter codes of words of one length, one row each."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(-1, length)


def _letter_counts(letters: np.ndarray) -> np.ndarray:
    """Letter counts of each word, up to two of each letter, packed into 64 bits.

    A slot has one bit for a first and one for a second letter, so the L1 distance of two
    count vectors is the number of bits in which they differ.
    """
    slots = np.arange(len(letters))[:, None] * 32 + _SLOTS[letters]
    counts = np.bincount(slots.ravel(), minlength=len(letters) * 32).reshape(-1, 32, 1)
    return np.packbits(counts > np.arange(2), axis=None, bitorder="little").view(np.uint64)


def _one_edit_apart(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Which rows differ by one replaced letter or, with one letter more in ``other``, by an inserted one."""
    if one.shape[1] == other.shape[1]:
        return (one != other).sum(1) == 1
    head = np.logical_and.accumulate(one == other[:, :-1], axis=1).sum(1)
    tail = np.logical_and.accumulate((one == other[:, 1:])[:, ::-1], axis=1).sum(1)
    return head + tail >= one.shape[1]


def _word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = Counter()
        for text in batch.column("text"):
            # Only A to Z change case: bytes.lower leaves other letters alone.
            found.update(_RUN.findall((text.as_py() or "").encode().lower().decode()))
        yield pa.RecordBatch.from_pydict({"word": pa.array(found, pa.string()), "n": pa.array(found.values(), pa.int64())})


def count_words(docs: DataFrame, letters: int = 5, occurrences: int = 3) -> DataFrame:
    """(word, n) of all runs of Latin letters with enough letters and occurrences; A-Z count as a-z."""
    return (docs.select("text").mapInArrow(_word_rows, "word string, n long").where(F.length("word") >= letters)
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= occurrences))


def _cell_rows(trees: dict[int, Box]):
    """Rows (length, cell, word, n, home): each word in its own cell and as a guest in the cells it searches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("length").to_numpy()
            for length in np.unique(size).tolist():
                rows = pa.Table.from_batches([batch]).take(np.flatnonzero(size == length))
                counts = _letter_counts(_letters(rows["word"].to_pylist(), length))
                own = np.zeros(len(rows), np.int64)
                for box, at in boxes_within(trees[length], counts, 0):
                    own[at] = box.number
                # A pair of one length is found once, in the cell with the larger number.
                visits = [(length, box.number, at[own[at] <= box.number]) for box, at in boxes_within(trees[length], counts, 2)]
                if length + 1 in trees:
                    visits += [(length + 1, box.number, at) for box, at in boxes_within(trees[length + 1], counts, 1)]
                for tree, cell, at in visits:
                    guests = rows.take(at)
                    yield pa.RecordBatch.from_pydict({
                        "length": np.full(len(at), tree), "cell": np.full(len(at), cell), "word": guests["word"].combine_chunks(),
                        "n": guests["n"].combine_chunks(), "home": (own[at] == cell) & (tree == length)})
    return run


def _near_rows(table: pa.Table) -> pa.Table:
    """(word, near, near_n) in both directions for the pairs of one cell."""
    length = table["length"][0].as_py()
    table = table.sort_by("word")
    words, n, home = np.array(table["word"].to_pylist(), object), table["n"].to_numpy(), table["home"].to_numpy()
    members = np.flatnonzero(home)
    size = np.array([len(w) for w in words])
    pairs = [np.zeros((0, 2), np.int64)]
    if len(members):
        own = _letters(words[members], length)
        own_counts = _letter_counts(own)
        root = grow_tree(own_counts, LEAF_WORDS, tight=True)
        for guest_length, radius in ((length, 2), (length - 1, 1)):
            of_length = np.flatnonzero(size == guest_length)
            for a in range(0, len(of_length), _BLOCK):
                guests = of_length[a:a + _BLOCK]
                letters = _letters(words[guests], guest_length)
                counts = _letter_counts(letters)
                for box, at in boxes_within(root, counts, radius):
                    for b in range(0, len(box.rows), LEAF_WORDS):
                        rows = box.rows[b:b + LEAF_WORDS]
                        i, j = np.nonzero(np.bitwise_count(counts[at][:, None] ^ own_counts[rows]) <= radius)
                        i, j = at[i], rows[j]
                        once = ~home[guests[i]] | (guests[i] < members[j])
                        i, j = i[once], j[once]
                        near = _one_edit_apart(letters[i], own[j])
                        pairs.append(np.stack([guests[i[near]], members[j[near]]], axis=1))
    one, other = np.concatenate(pairs).T
    one, other = np.append(one, other), np.append(other, one)
    return pa.table({"word": pa.array(words[one], pa.string()), "near": pa.array(words[other], pa.string()), "near_n": n[other]})


def near_words(words: DataFrame, cell_words: int = 8192) -> DataFrame:
    """(word, near, near_n) for all ordered pairs of ``words`` (word, n) that are one edit apart.

    ``cell_words`` is about the number of words that one task compares with each other.
    """
    sized = words.select("word", "n", F.length("word").cast("long").alias("length"))
    totals = {r.length: r["count"] for r in sized.groupBy("length").count().collect()}
    sample = sized.orderBy(F.xxhash64("word")).limit(SAMPLE_WORDS).select("word").toArrow()["word"].to_pylist()
    trees = {}
    for length, total in totals.items():
        part = [w for w in sample if len(w) == length]
        counts = _letter_counts(_letters(part, length))
        trees[length] = grow_tree(counts, max(1.0, cell_words * len(part) / total), tight=False)
        for box in _all_boxes(trees[length]):
            box.rows = np.zeros(0, np.int64)
    return (sized.mapInArrow(_cell_rows(trees), "length long, cell long, word string, n long, home boolean")
            .groupBy("length", "cell").applyInArrow(_near_rows, "word string, near string, near_n long"))


def _all_boxes(box: Box) -> Iterator[Box]:
    stack = [box]
    while stack:
        box = stack.pop()
        yield box
        stack += box.halves or ()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): follow forms to the last, doubling the stride each time."""
    hops = reliable_checkpoint(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = hops.select(F.col("word").alias("root"), F.col("root").alias("further"))
        further = reliable_checkpoint(hops.join(ahead, "root", "left")
                                      .select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        hops = further.select("word", "root")
        if further.where("moved").isEmpty():
            return hops


def group_spellings(docs: DataFrame, letters: int = 5, occurrences: int = 3, ratio: int = 2,
                    cell_words: int = 8192) -> DataFrame:
    """Group rare spellings with the common words that they are one letter away from.

    Words are runs of Latin letters with at least ``letters`` letters and ``occurrences``
    occurrences in all texts; A-Z count as a-z, null texts have none.  A word's form is the
    most frequent of its near words (ties: the first in code-point order) if that is at
    least ``ratio`` times as frequent as the word.  Only the text column is read, and
    repeated rows count each.

    Returns (word, form, root, n, n_near, form_n): ``root`` is where forms lead to in the
    end, the word itself if it has none; ``n_near`` counts its near words.
    """
    words = reliable_checkpoint(count_words(docs, letters, occurrences))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(words, cell_words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    enough = -F.col("best.rank") >= ratio * F.col("n")
    found = reliable_checkpoint(words.join(near, "word", "left").select(
        "word", F.when(enough, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(enough, -F.col("best.rank")).alias("form_n")))
    roots = _roots(found.where("form is not null"))
    return (found.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
