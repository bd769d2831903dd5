"""The text operations applied to whole tables: each function takes the session and the tables' folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.decontamination import benchmark_leaks
from riskweave.llm.exact_dedup import exact_duplicates
from riskweave.llm.html_text import extract_text
from riskweave.llm.licenses import license_notices
from riskweave.llm.packing import pack_documents
from riskweave.llm.quality import Network, crc_remainder, fit_quality, quality_score
from riskweave.llm.simhash import near_duplicates
from riskweave.llm.substring_dedup import repeated_passages
from riskweave.llm.suffix_levels import repeated_bytes
from riskweave.llm.token_ids import tokenizer_file
from riskweave.llm.token_store import read_token_store, write_token_store
from riskweave.session import new_output_dir


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


#: Score from which a document counts as good.
GOOD_FROM = 0.7


def learned_quality(spark: SparkSession, docs: DataFrame, tables: str) -> Network | None:
    """The quality model of ``docs``, learnt from the ids labelled good; a quarter of the ids is held out."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    return fit_quality(docs, labels.filter((F.col("quality") == 1) & (crc_remainder("doc_id", 4) != 2)))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for every document."""
    docs = _documents(spark, tables)
    model = learned_quality(spark, docs, tables)
    return (docs.select("doc_id", F.coalesce(crc_remainder("doc_id", 4) == 2, F.lit(False)).alias("held_out"),
                        quality_score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int")))


def leaked_benchmark_items(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, names or units."""
    return benchmark_leaks(_documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"))


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are exact copies, and which one of each group stays."""
    return exact_duplicates(_documents(spark, tables), hash_all=True)


def document_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most three bits."""
    return near_duplicates(_documents(spark, tables))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens."""
    return pack_documents(_documents(spark, tables), tokenizer_file("word_bpe_49k.json"))


def stored_token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Writes the token store of all documents to the shared folder and reads every document back."""
    path = new_output_dir(spark, "token-store")
    write_token_store(_documents(spark, tables), path, tokenizer_file("byte_bpe_50k.json"))
    return (read_token_store(spark, path)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(spark.read.parquet(f"{tables}/pages.parquet"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """The license notices in all documents."""
    return license_notices(_documents(spark, tables))


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the passages that an earlier one holds."""
    return (repeated_passages(_documents(spark, tables))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")))


def documents_without_repeated_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the strings of 50 bytes that an earlier one holds."""
    return (repeated_bytes(_documents(spark, tables))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
