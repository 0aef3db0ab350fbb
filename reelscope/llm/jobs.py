"""Ready-made corpus jobs: functions of (spark, data_dir) over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm import decontamination, language
from reelscope.llm.clusters import cluster_vectors
from reelscope.llm.near_duplicates import near_duplicates
from reelscope.llm.packing import pack_documents
from reelscope.llm.quality_model import score_documents, train_on
from reelscope.llm.quality_rules import measure_quality
from reelscope.llm.repeated_windows import remove_repeated_windows
from reelscope.llm.sharding import assign_shards
from reelscope.llm.template_lines import drop_template_lines
from reelscope.llm.warc import archive_round_trip
from reelscope.sources.catalog import read_table


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near copies, and whether it is the one to keep."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def cut_repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what is left."""
    cut = remove_repeated_windows(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page as it comes back from the written archives."""
    records = archive_round_trip(read_table(spark, data_dir, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences of 4096 tokens.

    The tokenizer file ``word_bpe_49k.json`` lies in the folder that TOKENIZER_DIR names.
    """
    pieces = pack_documents(read_table(spark, data_dir, "documents"),
                            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def shard_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    placed = assign_shards(read_table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def _fold(parts: int) -> Column:
    """The fold of a document, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model score of every document; fold 1 of 3 is held out of the training labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(_fold(3) != 1)
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    return (score_documents(docs, train_on(docs, labels))
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and the verdict of the quality rules."""
    return measure_quality(read_table(spark, data_dir, "documents"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; fold 2 of 4 is held out of the training rows."""
    docs = read_table(spark, data_dir, "documents")
    model = language.train_on(docs.where(_fold(4) != 2))
    found = docs.select("doc_id", language.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"),
                        F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that each document contains, and whether there are any."""
    indexes = decontamination.build_indexes(read_table(spark, data_dir, "benchmark"))
    found = read_table(spark, data_dir, "documents").select(
        "doc_id", decontamination.leaked_items(F.col("text"), indexes).alias("item_ids"))
    return found.select("doc_id", (F.size("item_ids") > 0).alias("contaminated"), "item_ids")


def cut_template_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the boilerplate lines that recur across documents."""
    return drop_template_lines(read_table(spark, data_dir, "documents"))


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen clusters of the embedding vectors of 64 components."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))
