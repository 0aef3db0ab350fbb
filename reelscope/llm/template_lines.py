"""Removal of boilerplate lines: templates that recur across documents.

Lines are sorted into a tree of fixed depth, as log lines are: by their number of words and
then by their leading words.  Within a leaf, lines are compared word by word.  They have a
common template if they agree in all places but one variable field, which is at most a
quarter of what follows the leading words.  Words with digits, such as dates and counters,
agree with each other.  Short lines have no variable field but those.

A line is boilerplate if its template occurs in many documents of which no two are near
copies.  The lines of a document with many copies recur as well, but a group of near copies
counts once, whatever its size; those lines are left for near-duplicate removal, which keeps
one whole copy.

Most lines lie in leaves that few rows share.  A bitmap of the others keeps those lines out of
everything that follows; its false hits cost time, never results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.llm.near_duplicates import fingerprints, row_key, sketch_groups
from reelscope.llm.text_arrays import bitmap_of, mix, slices_by_bytes, words_of
from reelscope.session import reliable_checkpoint

LEADING = 2
#: Lines with fewer words have no variable field.
FIELD_LINE_WORDS = 8
#: Places within a line at which a variable field is looked for.
FIELD_PLACES = 7
_SALTS = 16
_IS_DIGIT = np.isin(np.arange(256), np.arange(48, 58))


def _line_templates(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """(text, line number, number of words, leaf, templates) of each line with a word, in a slice of texts.

    ``templates`` has a row per line and a column per place of the variable field.
    """
    words = words_of(texts, fold_case=True)
    text = words.text_of_word()
    digits = np.append(0, np.cumsum(_IS_DIGIT[words.data]))
    hashes = np.where(digits[words.end] > digits[words.start], np.uint64(1), words.hashes)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts)]
    breaks = np.flatnonzero(words.data == 10)
    line = np.searchsorted(breaks, words.start) + text
    opens = np.flatnonzero(np.diff(line, prepend=-1))
    n = np.diff(np.append(opens, len(line)))
    place = np.arange(len(line)) - np.repeat(opens, n)
    sums = np.append(np.uint64(0), np.cumsum(mix(hashes + mix(place.astype(np.uint64)))))
    leading = np.where(n >= FIELD_LINE_WORDS, LEADING, n)
    leaf = mix(sums[opens + leading] - sums[opens] + n.astype(np.uint64))
    field = -(-(n - leading) // 4)
    start = leading[:, None] + (n - leading - field)[:, None] * np.arange(FIELD_PLACES) // (FIELD_PLACES - 1)
    at = opens[:, None] + start
    fixed = (sums[opens + n] - sums[opens])[:, None] - (sums[at + field[:, None]] - sums[at])
    templates = mix(fixed + mix(leaf[:, None] + start.astype(np.uint64)))
    text = text[opens]
    number = line[opens] - (np.searchsorted(breaks, offsets - offsets[0]) + np.arange(len(texts)))[text]
    return text, number, n, leaf, templates


def _leaf_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(value, rows): how many texts of a batch have a line in each leaf."""
    for batch in batches:
        found = [np.zeros(0, np.uint64)]
        for _, texts in slices_by_bytes(batch.column("text")):
            text, _, _, leaf, _ = _line_templates(texts)
            order = np.lexsort((text, leaf))
            text, leaf = text[order], leaf[order]
            found.append(leaf[(np.diff(text, prepend=-1) != 0) | (np.diff(leaf, prepend=np.uint64(0)) != 0)])
        leaf, rows = np.unique(np.concatenate(found), return_counts=True)
        yield pa.RecordBatch.from_pydict({"value": leaf.view(np.int64), "rows": rows})


def _candidate_rows(bitmap):
    """Rows (row, node, n_shingles, sketch, lines) of the texts that have a line in a shared leaf."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = bitmap.value
        for batch in batches:
            for row, texts in slices_by_bytes(batch.column("text")):
                text, number, n, leaf, templates = _line_templates(texts)
                slot = leaf & np.uint64(len(marked) * 64 - 1)
                hit = np.flatnonzero(marked[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1))
                if not len(hit):
                    continue
                of_line = np.sort(templates[hit].view(np.int64), axis=1)
                new = np.append(np.full((len(hit), 1), True), np.diff(of_line, axis=1) != 0, axis=1)
                source = hit[np.nonzero(new)[0]]
                chosen, counts = np.unique(text[source], return_counts=True)
                lines = pa.StructArray.from_arrays([pa.array(number[source].astype(np.int32)), pa.array(n[source]),
                                                    pa.array(of_line[new])], ["line", "words", "template"])
                nodes, sizes, sketches = fingerprints(texts.take(pa.array(chosen)))
                yield pa.RecordBatch.from_pydict({
                    "row": batch.column("row").take(pa.array(row + chosen)), "node": nodes, "n_shingles": sizes, "sketch": sketches,
                    "lines": pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), lines)})
    return run


def boilerplate_lines(docs: DataFrame, documents: int = 10, long_documents: int = 5, long_words: int = 5,
                      filter_bits: int = 27) -> DataFrame:
    """(row, lines): the numbers of each row's boilerplate lines, from 0; ``row`` is the ``row_key``.

    A template counts if it lies in at least ``documents`` groups of near copies, a document
    without copies being a group.  A line of ``long_words`` words or more hardly recurs by
    chance, so ``long_documents`` groups are enough for it.  ``filter_bits`` sizes the bitmap
    of leaves that every task receives (27: 16 MB).
    """
    rows = docs.select(row_key(docs).alias("row"), "text")
    leaves = (rows.select("text").mapInArrow(_leaf_rows, "value long, rows long").groupBy("value")
              .agg(F.sum("rows").alias("rows")).where(F.col("rows") >= min(documents, long_documents)))
    bitmap = docs.sparkSession.sparkContext.broadcast(bitmap_of(leaves, filter_bits))
    candidates = reliable_checkpoint(rows.mapInArrow(
        _candidate_rows(bitmap), "row long, node long, n_shingles long, sketch array<long>, "
        "lines array<struct<line: int, words: long, template: long>>"))
    groups = sketch_groups(candidates.select("node", "n_shingles", "sketch").dropDuplicates(["node"]))
    places = (candidates.select("node", F.explode("lines.template").alias("template")).distinct().join(groups, "node", "left")
              .select("template", F.coalesce("label", "node").alias("label")).distinct())
    long = (candidates.select(F.explode("lines").alias("line")).where(F.col("line.words") >= long_words)
            .select("line.template", F.lit(True).alias("long")).distinct())
    known = (places.groupBy("template").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min(documents, long_documents))
             .join(long, "template", "left").where((F.col("n") >= documents) | (F.col("long") & (F.col("n") >= long_documents)))
             .select("template", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt")))
    # Salted, since a template may lie in a large share of all rows.
    return (candidates.select("row", F.pmod("row", F.lit(_SALTS)).cast("int").alias("salt"), F.explode("lines").alias("line"))
            .select("row", "salt", "line.line", "line.template").join(known, ["template", "salt"])
            .groupBy("row").agg(F.collect_set("line").alias("lines")))


def cut_template_lines(docs: DataFrame, **limits: int) -> DataFrame:
    """Cut all boilerplate lines; returns (doc, n_lines, n_dropped, text) per input row.

    ``doc`` is the input row with all its columns.  Other lines stay as they are, in order.  A null text stays
    null with no lines; a text of nothing but boilerplate becomes empty.  Repeated rows get the same result.
    ``limits`` are those of ``boilerplate_lines``.
    """
    found = boilerplate_lines(docs, **limits)
    lines = F.split("doc.text", "\n")
    kept = F.filter(lines, lambda _, i: ~F.array_contains("lines", i))
    return (docs.select(F.struct(*docs.columns).alias("doc"), row_key(docs).alias("row")).join(found, "row", "left")
            .select("doc", F.when(F.col("doc.text").isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
                    F.coalesce(F.size("lines"), F.lit(0)).alias("n_dropped"),
                    F.when(F.col("lines").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n")).alias("text")))


def drop_template_lines(docs: DataFrame, **limits: int) -> DataFrame:
    """(doc_id, n_lines, n_dropped, text) of ``cut_template_lines``; other input columns are ignored."""
    return cut_template_lines(docs.select("doc_id", "text"), **limits).select("doc.doc_id", "n_lines", "n_dropped", "text")
