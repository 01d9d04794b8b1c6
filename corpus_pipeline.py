"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps; all but
the last return the columns of ``documents``. A stage's result is written and
read again, so the next one starts from a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.llm import fingerprint_dedup, language_id, line_dedup, packing, source_mix
from monthwise.llm.common import WORD_PATTERN, stored
from monthwise.llm.queries import SEQUENCE_TOKENS, rank_file
from monthwise.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents mostly in one of the languages that the documents are labelled with."""
    return language_id.with_language(docs, language_id.train(docs))


def unrepeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without later copies of repeated passages; those with no word left go."""
    cut = line_dedup.without_repeated_runs(docs).where(F.col("text").rlike(WORD_PATTERN))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return fingerprint_dedup.without_near_duplicates(docs)


def weighted_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return source_mix.mix_sources(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each piece of each document, and its place in the training sequences."""
    pieces = packing.token_pieces(docs, rank_file(), SEQUENCE_TOKENS)
    return packing.place_pieces(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("language", known_languages),
    ("lines", unrepeated_lines),
    ("near_copies", distinct_documents),
    ("mix", weighted_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
