"""Prepares documents for training: toxic ones go, near-copies and repeated passages too, and the rest is packed.

Each stage takes ``(spark, docs, folder)`` and returns a table; the result of a stage is stored and read again as the
next one's documents. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmart.llm import packing, simhash, substring_dedup, toxicity
from chartmart.llm.common import read_table, stored
from chartmart.llm.vocabulary import load_vocabulary
from chartmart.session import fresh_work_dir

#: Documents with this score or more go.
TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a model of the folder's labels finds toxic."""
    model = toxicity.learn_from_tables(docs, read_table(spark, folder, "labels"))
    return toxicity.score(docs, model).where(F.col("toxicity") < TOXIC).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose fingerprints link."""
    return simhash.keep_one_of_each(docs, fresh_work_dir(spark, "near-copies"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that start earlier in the collection; documents with nothing left go."""
    done = substring_dedup.remove_repeated_words(docs, fresh_work_dir(spark, "repeated-words"))
    cut = done.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    return cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048."""
    return packing.pack(docs, load_vocabulary("byte_bpe_50k.json"), fresh_work_dir(spark, "packing"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    work, docs = fresh_work_dir(spark, "pipeline"), read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), work, name)
    return docs
