"""The jobs of this package over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.llm import (
    chat_format,
    fingerprint_dedup,
    language_id,
    language_model,
    line_dedup,
    line_quality,
    packing,
    page_text,
    sharding,
    source_mix,
    vector_dedup,
)
from monthwise.sources.tables import read_table

SEQUENCE_TOKENS = 2048
SHARDS = 40
# What a document takes in a shard beside its text.
ROW_BYTES = 16


def rank_file() -> str:
    """The byte-pair ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def bucket(id_column: str, parts: int) -> F.Column:
    """A fixed share of rows by id, for held-out tests."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")), F.lit(0)) % parts


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of each piece of each document, and its place in sequences of 2048 tokens."""
    docs = read_table(spark, sf_dir, "documents")
    pieces = packing.token_pieces(docs, rank_file(), SEQUENCE_TOKENS)
    return packing.place_pieces(pieces, SEQUENCE_TOKENS)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's fingerprint and group of near copies."""
    return fingerprint_dedup.near_duplicates(read_table(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = bucket("doc_id", 5) == 0
    model = language_id.train(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"),
                        language_id.identify(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score",
                    F.size("found.spans").alias("n_spans")))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without later copies of repeated passages, and the lines deleted."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_runs(docs, report="deleted")


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix to target weights takes."""
    taken, _ = source_mix.plan_mix(read_table(spark, sf_dir, "documents"))
    return taken.select(F.col("id").alias("doc_id"), "source", "size", "source_size", "target",
                        (F.col("size") * F.col("times")).alias("taken"))


def formatted_conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every conversation, read back from its training string."""
    return chat_format.conversation_digests(read_table(spark, sf_dir, "conversations"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict on every document, from marks on its lines."""
    docs = read_table(spark, sf_dir, "documents")
    model = line_quality.train(docs, read_table(spark, sf_dir, "labels"))
    return line_quality.rate_documents(docs, model)


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of vectors with one label and nearly one direction."""
    return vector_dedup.near_duplicates(read_table(spark, sf_dir, "embeddings"))


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return (page_text.main_text(read_table(spark, sf_dir, "pages"))
            .withColumn("n_chars", F.length("text").cast("long")))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How probable each document is, by a model of nine tenths of them."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = bucket("doc_id", 10) == 0
    return language_model.score_texts(docs, ~held_out).withColumn("held_out", held_out)


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's shard and place in it, with shards alike in bytes."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.shard_rows(docs, SHARDS, F.col("size"), ["doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
