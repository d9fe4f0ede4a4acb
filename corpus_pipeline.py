"""From raw documents to packed training sequences, in five stages.

Toxic documents go, one document of each group of near duplicates stays, secrets
are masked, the sources are interleaved by weight, and the rest is packed in that
order. Every
stage works on all that the one before it kept. Its result is written to the
shared folder and read again, so a lost executor never costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lares.llm import mixing, packing, secrets, simhash, toxicity
from lares.llm.jobs import PACKING_VOCABULARY, SEQUENCE_TOKENS, table
from lares.llm.rows import attach, with_places
from lares.llm.staging import stage
from lares.llm.tokens import tokenizer_file


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents below the severity from which a text counts as toxic."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, table(spark, tables_dir, "labels")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each component of near duplicates."""
    return simhash.keep_one(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    masked = secrets.mask_secrets(docs)
    changed = F.contains("text", F.lit(secrets.MASK))
    return masked.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))


def interleave_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents in the order of the mix."""
    mixed = mixing.mix_sources(with_places(docs, "doc_id", "source"))
    return attach(docs, mixed, "position").orderBy("position").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in the training sequences, which follow the order of the stored mix."""
    return packing.pack_in_order(docs, tokenizer_file(PACKING_VOCABULARY), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", interleave_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    docs = table(spark, tables_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
