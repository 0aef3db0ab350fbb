"""Most similar texts by the cosine of their weighted words.

Comparing all texts grows with the square of their number.  Instead, texts are put in
an order in which similar ones tend to be close, cut into blocks of a fixed size, and
compared within each block.  Several independent orders give each text several blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.session import stored

_SIGNS = 16
_COLUMNS = 1024


def _order_code(seed: int) -> F.Column:
    """Signs of a text's products with ``_SIGNS`` random directions, as one number."""
    bits = F.xxhash64("word", F.lit(seed))
    sums = [F.sum(F.when(F.shiftright(bits, i).bitwiseAND(1) == 1, F.col("weight")).otherwise(-F.col("weight")))
            for i in range(_SIGNS)]
    return reduce(lambda a, b: a + b, [(s > 0).cast("int") * (1 << i) for i, s in enumerate(sums)])


def _similarities(words: list[np.ndarray], weights: list[np.ndarray]) -> np.ndarray:
    """Cosines of all texts of a block; a text with itself gets -1."""
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    _, column, count = np.unique(np.concatenate(words), return_inverse=True, return_counts=True)
    weight = np.concatenate([w / np.linalg.norm(w) for w in weights])
    shared = count[column] > 1
    row, weight = row[shared], weight[shared]
    column = (np.cumsum(count > 1) - 1)[column[shared]]
    found = np.zeros((len(words), len(words)))
    width = int(column.max(initial=-1)) + 1
    for start in range(0, width, _COLUMNS):
        here = (column >= start) & (column < start + _COLUMNS)
        part = np.zeros((len(words), min(_COLUMNS, width - start)))
        part[row[here], column[here] - start] = weight[here]
        found += part @ part.T
    np.fill_diagonal(found, -1)
    return found


def _best_in_blocks(key: Sequence[str], k: int, block: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame(columns=[*key, "words", "weights"]), *batches], ignore_index=True)
        for at in np.array_split(np.arange(len(rows)), -(-len(rows) // block) or 1):
            if len(at) < 2:
                continue
            part = rows.iloc[at]
            found = _similarities(list(part["words"]), list(part["weights"]))
            n = min(k, len(at) - 1)
            best = np.argpartition(found, -n, axis=1)[:, -n:]
            text, other = np.repeat(np.arange(len(at)), n), best.ravel()
            yield pd.DataFrame({**{c: part[c].to_numpy()[text] for c in key},
                                **{f"similar_{c}": part[c].to_numpy()[other] for c in key},
                                "similarity": np.minimum(found[text, other], 1.0)})
    return run


def most_similar(texts: DataFrame, key: Sequence[str], words: str = "words", k: int = 5,
                 orders: int = 4, block: int = 4096) -> DataFrame:
    """The ``k`` most similar other texts of each text, with rank and similarity.

    ``key`` names string columns that identify a text, ``words`` its array of words.  A word weighs its
    occurrences times ln(texts / texts with the word); texts without any weight are left out.  Up to
    ``block`` texts the result is exact; beyond that some better matches may be missed, fewer with more
    ``orders`` or larger blocks.  Work grows in proportion to the number of texts.
    """
    key, n = list(key), texts.count()
    counts = texts.select(*key, F.explode(words).alias("word")).groupBy(*key, "word").agg(F.count(F.lit(1)).alias("tf"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df")).where(F.col("df") < n)
    weighted = counts.join(spread, "word").withColumn("weight", F.col("tf") * F.log(F.lit(n) / F.col("df")))
    features = F.collect_list(F.struct(F.xxhash64("word").alias("word"), "weight"))
    vectors = stored(
        weighted.groupBy(*key).agg(features.alias("f"), *[_order_code(i).alias(f"order_{i}") for i in range(orders)])
        .select(*key, F.col("f.word").alias("words"), F.col("f.weight").alias("weights"),
                *[f"order_{i}" for i in range(orders)]), "word_weights")
    schema = ", ".join([f"{p}{c} string" for p in ("", "similar_") for c in key] + ["similarity double"])
    found = [vectors.repartitionByRange(max(1, n // (2 * block)), f"order_{i}", *key)
             .sortWithinPartitions(f"order_{i}", *key).select(*key, "words", "weights")
             .mapInPandas(_best_in_blocks(key, k, block), schema) for i in range(orders if n > block else 1)]
    others = [f"similar_{c}" for c in key]
    best = Window.partitionBy(*key).orderBy(F.desc("similarity"), *others)
    # Dealt out by text, repeated matches meet as well, so the matches travel once.
    return (reduce(DataFrame.union, found).repartition(*key).dropDuplicates([*key, *others])
            .withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= k)
            .select(*key, "rank", *others, "similarity"))
