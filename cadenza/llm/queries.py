"""The corpus operators applied to the tables of a data folder, with production settings.

Every function takes ``(spark, folder)`` and returns its full result. Where an operator
returns texts, ids or vectors, the query returns digests of them that can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import (fuzzy_passages, mixing, near_duplicates, packing,
                         quality_model, ranked_search, repeated_bytes, segment_search,
                         surrogates, term_fingerprints, token_store, vantage_trees,
                         vector_codes)
from cadenza.llm.tables import table
from cadenza.session import new_checkpoint_dir

# Documents scored below this are rejected.
GOOD_QUALITY = 0.3
# Every twentieth vector is a query against all others.
QUERY_STEP = 20


def tokenizer_file(name: str) -> str:
    """A tokenizer file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's cell, tokens, sampling probability, and whether it is sampled."""
    return mixing.mixed(table(spark, folder, "documents")).select(
        "row.doc_id", "source", "lang", "topic", "tokens", "probability", "sampled")


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 1,024 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"),
                                  tokenizer_file("byte_bpe_50k.json"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned from the labelled ones not held out."""
    docs = table(spark, folder, "documents")
    model = quality_model.fit_quality(docs, table(spark, folder, "labels"))
    return quality_model.score_quality(docs, model).select(
        "doc_id", quality_model.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a new token store, read it back, and describe what it holds."""
    path = new_checkpoint_dir(spark, "token-store")
    token_store.write_tokens(table(spark, folder, "documents"),
                             tokenizer_file("word_bpe_49k.json"), path)
    return token_store.with_checksum(token_store.read_tokens(spark, path))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth one, by inner product."""
    return vantage_trees.nearest_neighbours(table(spark, folder, "embeddings"),
                                            F.col("vec_id") % QUERY_STEP == 0)


def best_whole_number_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector, with components in 64ths."""
    return segment_search.exact_top_k(table(spark, folder, "embeddings"),
                                      F.col("vec_id") % QUERY_STEP == 0)


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal data and secrets replaced."""
    return surrogates.with_surrogates(table(spark, folder, "documents"),
                                      surrogates.surrogate_key(spark))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar documents that each document belongs to, on pairs of words."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), words=2)


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without byte strings of 200 that occur elsewhere."""
    return repeated_bytes.without_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def passages_in_several_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 40 words or more that a document shares with an earlier one."""
    return fuzzy_passages.shared_passages(table(spark, folder, "documents"))


def fingerprints_after_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's term fingerprint, and how it survives replacing half of the text."""
    return term_fingerprints.edit_report(table(spark, folder, "documents"))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that share the most telling terms with each benchmark item."""
    return ranked_search.ranked_search(table(spark, folder, "benchmark"),
                                       table(spark, folder, "documents"))


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as a code of eight codebook entries, with what the code loses."""
    return vector_codes.compressed_vectors(table(spark, folder, "embeddings"))
