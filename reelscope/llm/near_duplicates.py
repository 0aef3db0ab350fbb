"""Near-duplicate documents: every pair whose five-word shingle sets overlap by 75 %.

1. Each distinct shingle set gets a bottom-k sketch: its k least shingle hashes.
2. Inverted lists over the retained hashes give each sketch's overlap with the
   rest of the corpus.  A set that shares too few retained hashes with all other
   sets together cannot have a partner and is done.  For the others, the rarest
   shared hashes decide which sets may be linked (prefix filtering), so passages
   that many documents share do not bring unrelated documents together.
3. Sets connected by such hashes form a family.  Each family is compared inside
   tasks: sketches of the union estimate the similarity, full shingle sets
   confirm it.  Tasks return a spanning forest of the links, never all pairs.  A
   large family is dealt into blocks, each pair of blocks being one task's work.
4. Connected components over the links are the groups of copies.

With sketches of 64 hashes, a pair at exactly 75 % passes step 2 unless fewer than
32 of the 64 least hashes of its union are common, a chance below 1 in 100,000.
Sets of at most 48 shingles are compared without any such chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.llm.text_arrays import mix, rolling_hashes, slices_by_bytes, words_of
from reelscope.operators.graph import connected_components
from reelscope.session import reliable_checkpoint

SHINGLE_WORDS = 5
SKETCH_SIZE = 64
LEAST_PERCENT = 75
#: Shingles of a family compared in one task, for each side of a pair of blocks.
BLOCK_SHINGLES = 2_000_000
#: Estimates of a true 75 % from 64 hashes fall below this once in 100,000 pairs; full sets decide above it.
LEAST_ESTIMATE = 0.5
_PADDING = np.iinfo(np.int64).max


def _shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a slice; a shorter text is one shingle."""
    words = words_of(texts, fold_case=True)
    shingles = rolling_hashes(words.hashes, SHINGLE_WORDS).view(np.int64)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= SHINGLE_WORDS or a == b:
            yield np.unique(shingles[a:max(a, b - SHINGLE_WORDS + 1)])
        else:
            yield rolling_hashes(words.hashes[a:b], b - a).view(np.int64)


def fingerprints(column: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    """(node, size, sketch) of each text's shingle set; equal sets have equal nodes, a set without shingles has none."""
    nodes, sizes, sketches = [], [], []
    for _, texts in slices_by_bytes(column):
        for shingles in _shingle_sets(texts):
            total = mix(np.add.reduce(mix(shingles.view(np.uint64)), keepdims=True)).view(np.int64)[0]
            nodes.append(int(total) if len(shingles) else None)
            sizes.append(len(shingles))
            sketches.append(shingles[:SKETCH_SIZE])
    return pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(sketches, pa.list_(pa.int64()))


def _fingerprint_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, sizes, sketches = fingerprints(batch.column("text"))
        yield pa.RecordBatch.from_pydict({"row": batch.column("row"), "node": nodes, "n_shingles": sizes, "sketch": sketches,
                                          "carried": batch.column("carried")})


def _least_overlap(size: Column) -> Column:
    """Retained hashes that a set must share with any partner."""
    return F.when(size <= SKETCH_SIZE * 3 // 4, F.ceil(size * LEAST_PERCENT / 100)).otherwise(SKETCH_SIZE // 2)


def _families(sets: DataFrame) -> DataFrame:
    """(node, family) of the sets that may have a partner, by inverted lists of retained hashes."""
    entries = sets.select("node", "n_shingles", F.explode("sketch").alias("value"))
    lists = entries.groupBy("value").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    shared = (entries.join(lists, "value").groupBy("node")
              .agg(F.max("n_shingles").alias("size"),
                   F.sort_array(F.collect_list(F.struct("holders", "value"))).alias("shared"))
              .withColumn("prefix", F.size("shared") - _least_overlap(F.col("size")).cast("int") + 1)
              .where("prefix > 0")
              .select("node", F.explode(F.slice("shared", F.lit(1), F.col("prefix"))).alias("entry"))
              .select("node", F.col("entry.value").alias("value")))
    shared = reliable_checkpoint(shared)
    leaders = shared.groupBy("value").agg(F.min("node").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
    edges = reliable_checkpoint(
        shared.join(leaders, "value").where("node != leader")
        .select(F.col("leader").alias("src"), F.col("node").alias("dst")).distinct())
    return _components(edges).withColumnRenamed("label", "family")


def _components(edges: DataFrame) -> DataFrame:
    """(node, label) of all nodes that have an edge."""
    nodes = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()
    return connected_components(nodes, edges)


def _union_estimates(common: np.ndarray, sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated similarity of a sketch and each row of ``others``, by the sketch of their union.

    The union is known up to the lower end of the two sketches.  ``common`` counts the hashes of
    ``sketch`` in the other set, so estimates err upwards.  Short sketches are padded with the largest number.
    """
    end = np.minimum(sketch[-1], others[:, -1])
    own = np.searchsorted(sketch[sketch < _PADDING], end, "right")
    union = own + ((others <= end[:, None]) & (others < _PADDING)).sum(1) - common
    return common / np.maximum(1, union)


def _linked(sets: list[np.ndarray]) -> np.ndarray:
    """The group of each set: the least index among the sets that links lead to.

    A set is compared with all others at once, first the one that has most in common with
    them.  Sets that are already in a group are passed over at first.  Links between groups remain to be found, and those have an end outside the
    largest group, so its members are never compared: near copies of one text take linear time.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(np.concatenate(sets), kind="stable")
    values = np.concatenate(sets)[order]
    opens = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    length = np.diff(np.append(opens, len(values)))
    list_of = np.empty(len(values), np.int64)
    list_of[order] = np.repeat(np.arange(len(opens)), length)
    holders, bounds = owner[order], np.append(0, np.cumsum(sizes))
    sketches = np.full((len(sets), SKETCH_SIZE), _PADDING)
    for i, values in enumerate(sets):
        sketches[i, :min(SKETCH_SIZE, len(values))] = values[:SKETCH_SIZE]
    group, compared, alone = np.arange(len(sets)), np.zeros(len(sets), bool), np.ones(len(sets), bool)

    def common(lists: np.ndarray) -> np.ndarray:
        """How many of these inverted lists hold each set."""
        n = length[lists]
        at = np.repeat(opens[lists] - np.append(0, np.cumsum(n)[:-1]), n) + np.arange(n.sum())
        return np.bincount(holders[at], minlength=len(sets))

    def compare(i: int) -> None:
        compared[i] = True
        retained = common(list_of[bounds[i]:min(bounds[i] + SKETCH_SIZE, bounds[i + 1])])
        near = np.flatnonzero((retained >= min(SKETCH_SIZE, sizes[i]) // 3) & (group != group[i]))
        near = near[_union_estimates(retained[near], sketches[i], sketches[near]) >= LEAST_ESTIMATE]
        if len(near):
            both = common(list_of[bounds[i]:bounds[i + 1]])[near]
            near = near[100 * both >= LEAST_PERCENT * (sizes[i] + sizes[near] - both)]
            if len(near):
                joined = np.isin(group, np.append(group[near], group[i]))
                group[joined], alone[joined] = group[joined].min(), False

    shared = np.add.reduceat(length[list_of], bounds[:-1]) / sizes
    for i in np.argsort(-shared, kind="stable"):
        if alone[i]:
            compare(i)
    largest = np.bincount(group).argmax()
    for i in np.flatnonzero((group != largest) & ~compared):
        compare(i)
    return group


def _links(nodes: pa.ChunkedArray, sets: list[np.ndarray]) -> pa.Table:
    """Links of one family (or pair of its blocks): each set with the first set of its group."""
    group, node = _linked(sets), nodes.to_numpy()
    linked = group != np.arange(len(group))
    return pa.table({"src": node[group[linked]], "dst": node[linked]})


def _text_links(table: pa.Table) -> pa.Table:
    text = table.column("text").combine_chunks()
    text = text.chunk(0) if isinstance(text, pa.ChunkedArray) else text
    return _links(table.column("node"), [s for _, texts in slices_by_bytes(text) for s in _shingle_sets(texts)])


def _sketch_links(table: pa.Table) -> pa.Table:
    return _links(table.column("node"), [np.array(s, np.int64) for s in table.column("sketch").to_pylist()])


def _comparisons(families: DataFrame, sizes: DataFrame) -> DataFrame:
    """(node, family, low, high): every pair of its family's blocks in which a set is compared.

    ``sizes`` has the columns node and n, the values to compare.
    """
    blocks = (families.join(sizes, "node").groupBy("family").agg(F.sum("n").alias("total"))
              .select("family", F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int").alias("blocks")))
    block, other = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"), F.col("other")
    return (families.join(blocks, "family").withColumn("block", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("node", "family", F.least("block", other).alias("low"), F.greatest("block", other).alias("high")).distinct())


def sketch_groups(sets: DataFrame) -> DataFrame:
    """(node, label) of the sets (node, n_shingles, sketch) with near copies, judged by their sketches alone.

    That is close to ``copy_groups`` for less work: no text is read again.
    """
    sets = sets.where("node is not null")
    members = _comparisons(_families(sets), sets.select("node", F.size("sketch").alias("n")))
    links = (members.join(sets.select("node", "sketch"), "node")
             .groupBy("family", "low", "high").applyInArrow(_sketch_links, "src long, dst long"))
    return _components(reliable_checkpoint(links))


def row_key(docs: DataFrame) -> Column:
    """Hash of a row's doc_id and text; only repeated rows share it."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def copy_groups(docs: DataFrame, carried: Column) -> DataFrame:
    """(row, n_shingles, label, carried) per input row; near copies have the same label.

    ``row`` is the ``row_key``.  A text without words has no label.
    """
    rows = docs.select(row_key(docs).alias("row"), "text", carried.alias("carried"))
    prints = reliable_checkpoint(rows.mapInArrow(
        _fingerprint_rows, "row long, node long, n_shingles long, sketch array<long>, carried "
        + rows.schema["carried"].dataType.simpleString()))
    owners = prints.where("node is not null").groupBy("node").agg(F.min("row").alias("row"))
    sets = prints.where("node is not null").select("node", "n_shingles", "sketch").dropDuplicates(["node"])
    families = _families(sets)
    sizes = prints.where("node is not null").groupBy("node").agg(F.max("n_shingles").alias("n"))
    members = _comparisons(families, sizes).join(owners, "node")
    links = (rows.select("row", "text").join(members, "row").dropDuplicates(["node", "low", "high"])
             .select("node", "family", "low", "high", "text")
             .groupBy("family", "low", "high").applyInArrow(_text_links, "src long, dst long"))
    groups = _components(reliable_checkpoint(links))
    return (prints.select("row", "node", "n_shingles", "carried").join(groups, "node", "left")
            .select("row", "n_shingles", F.coalesce("label", "node").alias("label"), "carried"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents connected by links of at least 75 % shingle similarity.

    Returns (doc_id, n_shingles, component_id, kept) per input row.
    component_id is the least doc_id of the group, and ``kept`` marks the
    document that has it.  Null, empty and wordless texts have no shingles and no
    partners.  A row with a null doc_id is kept only where it is alone.  Repeated rows of one doc_id
    stay together.  Other input columns are ignored.
    """
    placed = copy_groups(docs, F.col("doc_id")).withColumnRenamed("carried", "doc_id")
    firsts = placed.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("first"))
    component = F.when(F.col("label").isNull(), F.col("doc_id")).otherwise(F.col("first"))
    return (placed.join(firsts, "label", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept")))
