"""From raw documents to packed training sequences, in five stages.

Each stage is a function (spark, docs, location) -> DataFrame. Its result is written as Parquet
and read again as the next stage's documents, so a stage that fails can be run again alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rxstar.llm import jobs, mixing, packing, pseudonyms, quality_rules, simhash
from rxstar.sources.tables import output_path


def drop_poor_text(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop short, repetitive and incompressible documents."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Replace personal data by pseudonyms of the same format."""
    return pseudonyms.pseudonymise(docs, jobs.pseudonym_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Take from each source what its weight allows, repeating small sources."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_folder())


STAGES = [
    ("quality_rules", drop_poor_text),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the documents at `location`; the stages' tables stay in the shared folder."""
    folder = output_path(spark, "corpus", uuid.uuid4().hex)
    docs = jobs.corpus_table(spark, location, "documents")
    for name, stage in STAGES:
        stage(spark, docs, location).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
