"""Turns raw documents into packed training sequences, stage by stage.

Each stage reads the whole table that its predecessor kept and returns the table
that the next one gets, with the columns of ``documents``; the last returns the packed pieces.
Rows without an id cannot be named by a decision on groups, so these stages keep them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskweave.llm.decontamination import benchmark_leaks
from riskweave.llm.exact_dedup import exact_duplicates
from riskweave.llm.packing import pack_documents
from riskweave.llm.quality import quality_score
from riskweave.llm.queries import GOOD_FROM, learned_quality
from riskweave.llm.simhash import near_duplicates
from riskweave.llm.token_ids import tokenizer_file
from riskweave.session import new_output_dir


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality model accepts; all of them if no label is there to learn from."""
    model = learned_quality(spark, docs, tables)
    return docs if model is None else docs.filter(quality_score(model) >= GOOD_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _without(docs, exact_duplicates(docs).filter("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of linked fingerprints."""
    return _without(docs, near_duplicates(docs).filter("component_id <> doc_id"))


def drop_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, benchmark_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet")))


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The remaining documents in sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [("quality", keep_good), ("exact_copies", drop_copies), ("near_copies", drop_near_copies),
          ("benchmark_leaks", drop_leaks), ("packing", pack)]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    folder = new_output_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
