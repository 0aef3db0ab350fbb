"""Bounded samples of labelled documents for training on the driver."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int) -> pa.Table:
    """(text, label) of at most ``size`` documents, chosen by a hash of doc_id among ``labels``.

    Ids are chosen before any text is read, so only the sample's texts reach the driver.
    """
    order = F.xxhash64("doc_id")
    chosen = labels.dropDuplicates(["doc_id"]).orderBy(order).limit(size)
    return (docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
            .orderBy(order, "text").limit(size).select("text", "label").toArrow())
