"""From raw documents to training sequences, in five stages.

``STAGES`` lists (name, function) pairs.  Each function takes (spark, docs, data_dir) and
returns what it leaves of ``docs``, with the same columns; the last returns packed
token sequences.  ``run`` applies them to the documents table of a folder, writing each
stage's result to the shared work folder before the next one reads it, so a lost
executor never costs more than the current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm import decontamination, language
from reelscope.llm.near_duplicates import copy_groups, row_key
from reelscope.llm.packing import pack_documents
from reelscope.llm.template_lines import cut_template_lines
from reelscope.session import fresh_dir
from reelscope.sources.catalog import read_table

#: Mean probability below which a text is not taken for any known language.
LEAST_LANGUAGE_SCORE = 0.35


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters and those that fit none of the languages of the labelled rows."""
    model = language.train_on(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language.identify(F.col("text"), model)["score"] >= LEAST_LANGUAGE_SCORE)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut recurring template lines; documents stay, with their other lines."""
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = (F.when(F.col("n_dropped") > 0, F.char_length("text")).otherwise(F.col("doc.n_chars"))
                          .cast(docs.schema["n_chars"].dataType))
    return cut_template_lines(docs).select([new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row, that of the least doc_id, of each group of near copies; a null doc_id comes last."""
    placed = copy_groups(docs, F.col("doc_id")).where("label is not null")
    firsts = placed.groupBy("label").agg(F.min(F.struct(F.col("carried").isNull(), "carried", "row"))["row"].alias("first"))
    copies = placed.join(firsts, "label").where("row != first").select("row").distinct()
    repeated = placed.groupBy("row").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("row")
    left = docs.select(F.struct(*docs.columns).alias("doc"), row_key(docs).alias("row")).join(copies, "row", "left_anti")
    once = left.join(repeated, "row", "left_semi").dropDuplicates(["row"])
    return left.join(repeated, "row", "left_anti").union(once).select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that quote an item of the benchmark table."""
    indexes = decontamination.build_indexes(read_table(spark, data_dir, "benchmark"))
    return docs.where(F.size(decontamination.leaked_items(F.col("text"), indexes)) == 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens, using the tokenizer in the TOKENIZER_DIR folder."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("boilerplate lines", drop_boilerplate),
    ("near duplicates", keep_one_copy),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the packed pieces."""
    docs, folder = read_table(spark, data_dir, "documents"), fresh_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
