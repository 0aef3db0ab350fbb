"""Search for benchmark items in training texts.

The items form an index with BM25 weights, each relative to the item's own score, so that
an item quoted in full scores 1.  Every text is read as overlapping passages.  Each
passage is a query that retrieves all items above a threshold by block-max WAND, for many
passages at once.  An inverted list per word holds the blocks of items with that word and its largest weight in each.
A passage's words are taken from the lowest largest weight up.  Those before the pivot, where their sum first reaches
the threshold, can't bring an item there on their own, so their lists are opened only if the others leave a block in
reach.  Items are scored only in blocks whose bounds together reach the threshold.  A hit counts only if
the passage holds enough of the item's question and of its answer, word sequence by
word sequence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.llm.text_arrays import Words, rolling_hashes, slices_by_bytes, words_of

K1, B = 1.2, 0.75
BLOCK = 4
SEQUENCE_WORDS = 3
#: Items per index.  A larger benchmark is searched index by index, so each stays small enough to send to every task.
INDEX_ITEMS = 1_000
#: Passages searched at once.
PASSAGES = 2_048


def split_item(text: str) -> tuple[str, str]:
    """(question, answer): the last sentence or line of an item is its answer, if there are several."""
    parts = re.findall(r"[^.!?\n]*[.!?\n]+|[^.!?\n]+$", text.strip())
    return ("".join(parts[:-1]), parts[-1]) if len(parts) > 1 else (text, "")


def _sequences(texts: list[str]) -> list[np.ndarray]:
    """Distinct word sequences of each text; a shorter text counts as one sequence."""
    out = []
    for _, part in slices_by_bytes(pa.array(texts, pa.string())):
        words = words_of(part, plain=True)
        for a, b in zip(words.first[:-1], words.first[1:]):
            out.append(np.unique(rolling_hashes(words.hashes[a:b], min(SEQUENCE_WORDS, max(1, b - a)))))
    return out


@dataclass
class ItemStatistics:
    """What the weights need to know of all items of a benchmark, however many indexes hold them."""

    n_items: int
    mean_words: float
    longest: int
    vocabulary: np.ndarray  #: sorted word hashes
    held: np.ndarray  #: number of items that hold each word


def _item_words(texts: pa.Array) -> list[np.ndarray]:
    """The word hashes of each text, in order."""
    rows = []
    for _, part in slices_by_bytes(texts):
        words = words_of(part, plain=True)
        rows += [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
    return rows


def _word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each item with their counts, and the item's number of words."""
    for batch in batches:
        for row in _item_words(batch.column("text")):
            word, count = np.unique(row, return_counts=True)
            yield pa.RecordBatch.from_pydict({
                "word": word.view(np.int64), "n": count.astype(np.int64), "size": np.full(len(word), len(row), np.int64)})


def item_statistics(items: DataFrame, n_items: int) -> ItemStatistics:
    """Statistics of the ``text`` column of ``n_items`` items."""
    words = (items.select("text").mapInArrow(_word_rows, "word long, n long, size long").groupBy("word")
             .agg(F.count(F.lit(1)).alias("held"), F.sum("n").alias("n"), F.max("size").alias("longest")).toArrow())
    vocabulary, held, n, longest = (words[c].to_numpy() for c in ("word", "held", "n", "longest"))
    vocabulary = vocabulary.view(np.uint64)
    order = np.argsort(vocabulary)
    return ItemStatistics(n_items, n.sum() / n_items, int(longest.max()), vocabulary[order], held[order])


def _members(starts: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place in ``lists``, position) of every entry of some lists; list i holds positions starts[i]:starts[i + 1]."""
    sizes = starts[lists + 1] - starts[lists]
    owner = np.repeat(np.arange(len(lists)), sizes)
    return owner, np.arange(len(owner)) + (starts[lists] - np.cumsum(sizes) + sizes)[owner]


@dataclass
class BenchmarkIndex:
    """BM25 weights of some items: item i has the terms and weights starts[i]:starts[i + 1]."""

    item_ids: np.ndarray
    questions: list[np.ndarray]
    answers: list[np.ndarray]
    vocabulary: np.ndarray  #: sorted word hashes
    term_of: np.ndarray  #: the term of each; terms are numbered by their largest weight
    starts: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    most: np.ndarray  #: largest weight of each term
    lists: np.ndarray  #: term t has the inverted list lists[t]:lists[t + 1] of blocks and bounds
    blocks: np.ndarray
    bounds: np.ndarray  #: largest weight of the term in the block
    longest: int

    @classmethod
    def build(cls, item_ids: list, texts: list[str], known: ItemStatistics | None = None) -> BenchmarkIndex:
        """Index items that have at least one word each; ``known`` describes the whole benchmark if these are a part."""
        parts, rows = [split_item(t) for t in texts], _item_words(pa.array(texts, pa.string()))
        sizes = np.array([len(r) for r in rows])
        vocabulary, term = np.unique(np.concatenate(rows), return_inverse=True)
        pairs, count = np.unique(np.repeat(np.arange(len(rows)), sizes) * len(vocabulary) + term, return_counts=True)
        item, term = pairs // len(vocabulary), pairs % len(vocabulary)
        known = known or ItemStatistics(len(rows), sizes.mean(), int(sizes.max()), vocabulary, np.bincount(term))
        held = known.held[np.searchsorted(known.vocabulary, vocabulary)][term]
        rarity = np.log(1 + (known.n_items - held + 0.5) / (held + 0.5))
        weights = rarity * count * (K1 + 1) / (count + K1 * (1 - B + B * sizes[item] / known.mean_words))
        weights = weights / np.bincount(item, weights)[item]
        most = np.zeros(len(vocabulary))
        np.maximum.at(most, term, weights)
        order = np.argsort(most, kind="stable")
        term_of = np.argsort(order)
        term, n_blocks = term_of[term], -(-len(rows) // BLOCK)
        entries, entry = np.unique(term * n_blocks + item // BLOCK, return_inverse=True)
        bounds = np.zeros(len(entries))
        np.maximum.at(bounds, entry, weights)
        return cls(np.array(item_ids), _sequences([q for q, _ in parts]), _sequences([a for _, a in parts]), vocabulary, term_of,
                   np.searchsorted(item, np.arange(len(rows) + 1)), term, weights, most[order],
                   np.searchsorted(entries // n_blocks, np.arange(len(vocabulary) + 1)), entries % n_blocks, bounds, known.longest)

    def retrieve(self, query: np.ndarray, term: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """(query, item) pairs that score at least ``threshold``, for queries given as distinct (query, term) rows in order."""
        n_items, n_blocks, enough = len(self.item_ids), -(-len(self.item_ids) // BLOCK), threshold - 1e-9
        n_queries = int(query[-1]) + 1
        sums = np.cumsum(self.most[term])
        before = np.append(0.0, sums)[np.searchsorted(query, np.arange(n_queries))]
        opened = sums - before[query] >= enough  # from the pivot on

        def bounds(rows: np.ndarray) -> np.ndarray:
            owner, entry = _members(self.lists, term[rows])
            block = query[rows][owner] * n_blocks + self.blocks[entry]
            return np.bincount(block, self.bounds[entry], n_queries * n_blocks).reshape(n_queries, n_blocks)

        reach = bounds(opened)
        rest = np.bincount(query[~opened], self.most[term[~opened]], n_queries)
        possible = (reach > 0) & (reach + rest[:, None] >= enough)
        reach += bounds(~opened & possible.any(1)[query])
        found, block = np.nonzero(possible & (reach >= enough))
        found, item = np.repeat(found, BLOCK), (block[:, None] * BLOCK + np.arange(BLOCK)).ravel()
        found, item = found[item < n_items], item[item < n_items]
        holds = np.zeros((n_queries, len(self.most)), bool)
        holds[query, term] = True
        owner, entry = _members(self.starts, item)
        score = np.bincount(owner, self.weights[entry] * holds[found[owner], self.terms[entry]], len(item))
        return found[score >= enough], item[score >= enough]

    def leaks(self, texts: pa.Array, threshold: float, overlap: float) -> list[set[int]]:
        """Confirmed items (by position in the index) of each text of a slice."""
        out = [set() for _ in range(len(texts))]
        words = words_of(texts, plain=True)
        word = np.minimum(np.searchsorted(self.vocabulary, words.hashes), len(self.vocabulary) - 1)
        at = np.flatnonzero(self.vocabulary[word] == words.hashes)
        # Passages of two strides, one stride apart, so any item lies within one of them.
        stride = max(32, self.longest)
        text = words.text_of_word()[at]
        place = (at - words.first[text]) // stride
        first = np.concatenate([[0], np.cumsum(-(-np.diff(words.first) // stride) + 1)])
        passage = first[text] + place
        keys = np.unique(np.concatenate([passage, passage + 1]) * len(self.vocabulary) + np.tile(self.term_of[word[at]], 2))
        passage, term = keys // len(self.vocabulary), keys % len(self.vocabulary)
        numbers, query = np.unique(passage, return_inverse=True)
        for start in range(0, len(numbers), PASSAGES):
            part = slice(*np.searchsorted(query, [start, start + PASSAGES]))
            found, item = self.retrieve(query[part] - start, term[part], threshold)
            opens = np.flatnonzero(np.diff(found, prepend=-1))
            for number, items in zip(numbers[start + found[opens]], np.split(item, opens[1:])):
                row = int(np.searchsorted(first, number, "right")) - 1
                out[row].update(self._confirmed(words, row, int(number - first[row] - 1) * stride, 2 * stride,
                                                set(items.tolist()) - out[row], overlap))
        return out

    def _confirmed(self, words: Words, row: int, start: int, length: int, items: set[int], overlap: float) -> set[int]:
        """Those items of which the passage at word ``start`` of a text holds enough, word sequence by word sequence."""
        if not items:
            return items
        begin, end = words.first[row], words.first[row + 1]
        held = words.hashes[max(begin, begin + start):min(end, begin + start + length)]
        sequences = np.concatenate([rolling_hashes(held, n + 1) for n in range(SEQUENCE_WORDS)])
        share = lambda part: np.isin(part, sequences).mean() if len(part) else 1.0
        return {i for i in items if share(self.questions[i]) >= overlap and share(self.answers[i]) >= overlap}


def build_indexes(benchmark: DataFrame) -> list[BenchmarkIndex]:
    """Indexes over the (item_id, text) rows of a benchmark; items without a word are left out."""
    items = benchmark.where(F.col("item_id").isNotNull() & F.col("text").rlike("[0-9A-Za-z]|[^\\x00-\\x7F]")).select("item_id", "text")
    n_items = items.count()
    parts = -(-n_items // INDEX_ITEMS)
    known, indexes = item_statistics(items, n_items) if n_items else None, []
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).orderBy("item_id", "text").toArrow()
        if len(rows):
            indexes.append(BenchmarkIndex.build(rows["item_id"].to_pylist(), rows["text"].to_pylist(), known))
    return indexes


def leaked_items(text: Column, indexes: list[BenchmarkIndex], threshold: float = 0.5, overlap: float = 0.5) -> Column:
    """Sorted ids of the benchmark items that a whole text contains; empty for clean and null texts.

    ``threshold`` is the least share of an item's own BM25 score, ``overlap`` the least share of the
    word sequences of its question, and of its answer, that one passage must hold.
    """
    def search(index: BenchmarkIndex) -> Column:
        @F.arrow_udf("array<long>")
        def find(column: pa.Array) -> pa.Array:
            found = [hits for _, texts in slices_by_bytes(column) for hits in index.leaks(texts, threshold, overlap)]
            return pa.array([[int(index.item_ids[i]) for i in hits] for hits in found], pa.list_(pa.int64()))
        return find(text)
    nothing = F.array().cast("array<long>")
    return F.array_sort(F.array_distinct(F.concat(nothing, *map(search, indexes))))
