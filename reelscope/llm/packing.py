"""Packing of tokenised documents into training sequences of a fixed length.

Documents keep their order.  Within a block of consecutive documents, a dynamic
program chooses where sequences end: at the end of a document for free, at the end
of a sentence for a small penalty, elsewhere for a large one, plus one per token of
padding.  A monotone queue holds the possible starts of the current sequence, so the
program takes constant time per possible cut.

Each task packs the rows of its own partition; nothing is shuffled or gathered.  A
partition leaves at most one poorly filled sequence per block.
"""

from __future__ import annotations

import os
from array import array
from collections import deque
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

SENTENCE_PENALTY = 12
MIDDLE_PENALTY = 200
#: Tokens packed together; bounds the memory of a task.
BLOCK_TOKENS = 1_000_000
_MIDDLE_STEP = 64
#: Recent words whose ids a task remembers, and as many older ones; more would take hundreds of MB.
_CACHED_WORDS = 150_000
#: Symbols that end many words and never join the letters before them.
_SYMBOLS = b".,;:!?%&$#*"


class _RecentWords(dict):
    """Results of ``encode`` for the words looked up lately.

    When ``_CACHED_WORDS`` are held, they become the older ones and those before them are
    forgotten.  A word that recurs is taken over from the older ones, so frequent words stay.
    """

    def __init__(self, encode: Callable[[bytes], bytes]):
        super().__init__()
        self._encode = encode
        self._older: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        ids = self._older.get(word)
        if ids is None:
            ids = self._encode(word)
        if len(self) >= _CACHED_WORDS:
            self._older = dict(self)
            self.clear()
        self[word] = ids
        return ids


class WordTokenizer:
    """Token ids of whole texts, remembering those of recent words.

    For tokenizers that drop white space, so that a text's ids are those of its words
    in turn.  Ids are kept as little-endian unsigned 32-bit bytes.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._words = _RecentWords(self._encode_word)
        to_units = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._letters = {c: to_units(c)[0][0] for c in map(chr, range(0x250)) if c.isalpha() and c == c.lower()}
        vocabulary = self._tokenizer.get_vocab()
        self.ends_sentence = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_sentence[[i for t, i in vocabulary.items() if t.endswith((".</w>", "!</w>", "?</w>"))]] = True

    def encode(self, text: str | None) -> bytes:
        text = text or ""
        # An upper-case copy of a special token is ordinary text, so such texts go whole.
        if "<|" in text and any(s in text.lower() for s in self._special):
            return self._encode_whole(text)
        return b"".join(map(self._words.__getitem__, text.encode("utf-8", "replace").lower().split()))

    def _encode_word(self, word: bytes) -> bytes:
        """The ids of a new word.

        A run of letters is one unit for the tokenizer's model, and the symbols after it are another,
        so most words need no normalising and splitting.
        """
        stem = word.rstrip(_SYMBOLS)
        unit = self._unit(stem)
        if not unit:
            return self._encode_whole(word.decode())
        if len(stem) < len(word):
            return self._words[stem] + self._words[word[len(stem):]]
        return array("I", [t.id for t in self._tokenizer.model.tokenize(unit)]).tobytes()

    def _unit(self, word: bytes) -> str:
        """The form in which the model reads a word of lower-case Latin letters; empty for other words."""
        if word.isalpha():
            return word.decode()
        try:
            return "".join([self._letters[c] for c in word.decode()])
        except KeyError:
            return ""

    def _encode_whole(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this Python worker, kept with its known words from task to task."""
    return WordTokenizer(definition)


def choose_cuts(cuts: np.ndarray, penalty: np.ndarray, length: int) -> np.ndarray:
    """Positions where sequences end, minimising padding plus penalties.

    ``cuts`` are ascending possible positions from 0 to the last token, at most
    ``length`` apart; ``penalty`` is the cost of ending a sequence at each.
    """
    at, extra = cuts.tolist(), penalty.tolist()
    best, came_from = [0] * len(at), [0] * len(at)
    queue = deque([(0, 0, 0)])  # (cost up to a start plus its position, position, index), least first
    for j in range(1, len(at)):
        end = at[j]
        while queue[0][1] < end - length:
            queue.popleft()
        cost, _, came_from[j] = queue[0]
        best[j] = cost + length - end + extra[j]
        key = best[j] + end
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, end, j))
    ends, j = [], len(at) - 1
    while j:
        ends.append(at[j])
        j = came_from[j]
    return np.array(ends[::-1], np.int64)


def _possible_cuts(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sentences = np.flatnonzero(ends_sentence[ids]) + 1
    cuts = np.unique(np.concatenate([[0], doc_ends, sentences]))
    gaps = np.diff(cuts)
    wide = np.flatnonzero(gaps > 4 * _MIDDLE_STEP)
    middle = [np.arange(cuts[i] + _MIDDLE_STEP, cuts[i + 1], _MIDDLE_STEP) for i in wide]
    every = np.unique(np.concatenate([cuts, *middle]))
    penalty = np.full(len(every), MIDDLE_PENALTY)
    penalty[np.searchsorted(every, cuts)] = SENTENCE_PENALTY
    penalty[np.searchsorted(every, doc_ends)] = 0
    return every, penalty


def _pieces(block: list[tuple[int | None, bytes]], first_sequence: int, length: int,
            ends_sentence: np.ndarray) -> tuple[pa.RecordBatch, int]:
    data = b"".join(ids for _, ids in block)
    doc_ends = np.cumsum([len(ids) // 4 for _, ids in block])
    ends = choose_cuts(*_possible_cuts(np.frombuffer(data, "<u4"), doc_ends, ends_sentence), length)
    stops = np.union1d(ends, doc_ends)
    starts = np.append(0, stops[:-1])
    doc, sequence = np.searchsorted(doc_ends, starts, "right"), np.searchsorted(ends, starts, "right")
    doc_starts, sequence_starts = np.append(0, doc_ends), np.append(0, ends)
    return pa.RecordBatch.from_pydict({
        "doc_id": pa.array([block[i][0] for i in doc], pa.int64()),
        "start": starts - doc_starts[doc], "length": stops - starts,
        "ids": pa.array([data[4 * a:4 * b] for a, b in zip(starts.tolist(), stops.tolist())], pa.binary()),
        "doc_tokens": doc_starts[doc + 1] - doc_starts[doc],
        "sequence_id": first_sequence + sequence, "offset": starts - sequence_starts[sequence]}), len(ends)


def _pack_rows(definition, length: int, end_id: int):
    end = array("I", [end_id]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        sequence, block, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    ids = tokenizer.encode(text)
                    block.append((doc_id, ids + end))
                    size += len(ids) // 4 + 1
                    if size >= BLOCK_TOKENS:
                        rows, n = _pieces(block, sequence, length, tokenizer.ends_sentence)
                        yield rows
                        sequence, block, size = sequence + n, [], 0
        if block:
            yield _pieces(block, sequence, length, tokenizer.ends_sentence)[0]
    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """Tokenise ``docs`` and pack them, each followed by ``end_id``, into sequences of ``length``.

    Returns one row per piece: doc_id, start (tokens of the document before it), length,
    ids (little-endian unsigned 32-bit integers), doc_tokens, sequence_id and offset in the
    sequence.  A null or empty text is its end token alone.  Repeated rows are packed each.
    Other input columns are ignored.  The tokenizer file is read where this is called and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    return docs.select("doc_id", "text").mapInArrow(
        _pack_rows(definition, length, end_id),
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
