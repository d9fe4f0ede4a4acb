"""The corpus operators over a folder of tables: functions of (spark, tables_dir).

The folder holds ``documents.parquet`` (doc_id, text, source, ...),
``labels.parquet`` (doc_id, quality, toxic), ``embeddings.parquet`` (vec_id,
embedding) and ``pages.parquet`` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lares.llm import (
    maintext,
    mixing,
    ngrams,
    packing,
    passages,
    phrases,
    pivots,
    quality,
    secrets,
    simhash,
    tokenfiles,
    toxicity,
)
from lares.llm.tokens import tokenizer_file
from lares.session import scratch_path

SEQUENCE_TOKENS = 2048
PACKING_VOCABULARY = "word_bpe_49k.json"
FILE_VOCABULARY = "byte_bpe_50k.json"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of at most 2048 tokens."""
    docs = table(spark, tables_dir, "documents")
    return packing.pack_documents(docs, tokenizer_file(PACKING_VOCABULARY), SEQUENCE_TOKENS)


def toxic_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of every document, by a model fitted on the labelled ones."""
    docs = table(spark, tables_dir, "documents")
    return toxicity.score_severity(docs, toxicity.train(docs, table(spark, tables_dir, "labels")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slot and position of every document in a mix whose sources count by the root of their size."""
    return mixing.mix_sources(table(spark, tables_dir, "documents").select("doc_id", "source"))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents"))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to Parquet files; start, length and checksum as read back."""
    path = scratch_path(spark, "tokens")
    tokenfiles.write_token_files(table(spark, tables_dir, "documents"), path, tokenizer_file(FILE_VOCABULARY))
    return tokenfiles.with_checksums(tokenfiles.read_token_files(spark, path))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best inner products of every twentieth embedding with all others."""
    return pivots.nearest_vectors(table(spark, tables_dir, "embeddings"))


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places in documents that look like secrets, each with the forest's verdict; values are cut short."""
    found = secrets.scan_secrets(table(spark, tables_dir, "documents"))
    shown = F.concat(F.substring("value", 1, 4), F.lit("..."))
    return found.select("doc_id", "at", F.length("value").alias("length"), shown.alias("value"), "chance", "secret")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document and whether the certified rules keep it."""
    return quality.judge_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document; a fifth, drawn by a checksum of the id, is held out of training."""
    docs = table(spark, tables_dir, "documents")
    return ngrams.score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 5 == 1)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one."""
    return passages.repeated_passages(table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page, without what stands around it."""
    return maintext.extract_main_text(table(spark, tables_dir, "pages"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together more than apart."""
    return phrases.collocations(table(spark, tables_dir, "documents"))
