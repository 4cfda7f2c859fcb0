"""The corpus operators with production settings, each over a whole table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmart.llm import archives, exact_dedup, exact_search, fill_middle, graph_search, packing, records, simhash, substring_dedup, suffix_dedup, tokens, toxicity
from chartmart.llm.common import read_table, sha256_text
from chartmart.llm.vocabulary import load_vocabulary
from chartmart.session import fresh_work_dir

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    done = tokens.encode_and_decode(read_table(spark, folder, "documents"), load_vocabulary(WORD_VOCABULARY))
    return done.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                       sha256_text(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
                       sha256_text(F.col("decoded")).alias("decoded_sha256"))


def record_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token records and read them back: place, length and checksum of each sequence."""
    work = fresh_work_dir(spark, "records")
    index = records.write_records(read_table(spark, folder, "documents"), load_vocabulary(WORD_VOCABULARY), 2, work)
    return records.read_records(index, work).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packing.pack(read_table(spark, folder, "documents"), load_vocabulary(BYTE_VOCABULARY), fresh_work_dir(spark, "packing"))


def shared_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Cut strings of 50 bytes that an earlier document has; digests of what is left."""
    done = suffix_dedup.remove_shared_bytes(read_table(spark, folder, "documents"), fresh_work_dir(spark, "shared-bytes"))
    return done.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("bigint").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def repeated_words_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Cut windows of 20 words that start earlier; digests of the kept words, joined by single spaces."""
    done = substring_dedup.remove_repeated_words(read_table(spark, folder, "documents"), fresh_work_dir(spark, "repeated-words"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return done.select("doc_id", "n_words", "n_removed", sha256_text(words).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints over 3-word shingles, and groups of those at 3 or fewer differing bits."""
    return simhash.near_copies(read_table(spark, folder, "documents"), fresh_work_dir(spark, "near-copies"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by layered graphs."""
    return graph_search.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def top_integer_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 highest integer inner products of every fiftieth vector, exactly."""
    return exact_search.top_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives, equal payloads once, and read every record back."""
    work = fresh_work_dir(spark, "archives")
    captures = archives.write_archives(read_table(spark, folder, "pages"), work)
    return archives.read_archives(captures, work).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents by a model of the labelled ones that aren't held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.learn_from_tables(docs, read_table(spark, folder, "labels"))
    return toxicity.score(docs, model).select("doc_id", toxicity.held_out("doc_id").alias("held_out"), F.col("toxicity").alias("score"),
                                              (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))


def fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents with their middle lines last; digests of the outputs and of the texts rebuilt from them."""
    done = fill_middle.fill_in_middle(read_table(spark, folder, "documents"), seed=7)
    back = fill_middle.restored(F.col("output"), F.col("form"))
    return done.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       sha256_text(F.col("output")).alias("output_sha256"), sha256_text(back).alias("restored_sha256"))


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of each document among those of equal text, and whether it is the one that stays."""
    done = exact_dedup.equal_texts(read_table(spark, folder, "documents"), fresh_work_dir(spark, "equal-texts"))
    return done.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
