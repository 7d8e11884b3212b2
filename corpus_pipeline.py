"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, folder)`` that returns a DataFrame; its result is
written as Parquet and read back as the next stage's ``docs``. All but the last return the
columns of ``docs``. ``folder`` holds the ``labels`` that quality is learned from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import mixing, near_duplicates, packing, quality_model, surrogates
from cadenza.llm.queries import GOOD_QUALITY, tokenizer_file
from cadenza.llm.tables import table, written


def reject_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents whose text the quality model scores as poor. Documents without a
    text, and rows with a null ``doc_id``, are judged like any other."""
    model = quality_model.fit_quality(docs, table(spark, folder, "labels"))
    return quality_model.keep_good(docs, model, GOOD_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of similar ones, and one row of every ``doc_id``.
    Rows with a null ``doc_id`` stay."""
    groups = near_duplicates.near_duplicates(docs)
    surplus = groups.filter(~F.col("kept")).select(F.col("doc_id").alias("surplus_id")).distinct()
    kept = docs.join(surplus, docs["doc_id"] == surplus["surplus_id"], "left_anti")
    # A repeated row is its own duplicate: ids that occur once need no comparison of rows.
    repeated = written(docs.groupBy(F.col("doc_id").alias("repeated_id")).agg(
        F.count("*").alias("rows")).filter("rows > 1 and repeated_id is not null")
        .select("repeated_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    again = kept["doc_id"] == repeated["repeated_id"]
    return kept.join(repeated, again, "left_anti").unionByName(
        kept.join(repeated, again, "left_semi").dropDuplicates(["doc_id"]))


def replace_private(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put surrogates in place of personal data and secrets, and keep ``n_chars`` true. Null and
    empty texts stay as they are, and repeated rows are changed alike."""
    changed = surrogates.with_surrogates(docs, surrogates.surrogate_key(spark))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed


def sample_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents so that sources, languages and topics have their target shares."""
    return mixing.mixed(docs).filter("sampled").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in training sequences; one row per piece."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", reject_poor),
    ("near_duplicates", drop_near_duplicates),
    ("private_data", replace_private),
    ("mixture", sample_mixture),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"corpus-{name}")
    return docs
