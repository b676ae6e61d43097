"""Named jobs over the corpus tables at a location: (spark, location) -> DataFrame."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxstar.llm import language_id, language_model, mixing, neighbours, packing, pseudonyms, quality_rules, simhash, token_counts, whitening
from rxstar.sources.session import ship_package
from rxstar.sources.storage import read_if_exists
from rxstar.sources.tables import output_path, table_path

KEY_SETTING = "spark.rxstar.pseudonymKey"


def corpus_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(table_path(location, name))


def pseudonym_key(spark: SparkSession) -> str:
    """The secret key of the pseudonyms: the session's setting.

    Without one, a random key is made on first use and kept in the shared folder, so that all jobs with
    that folder give the same pseudonyms and nobody else can undo them.
    """
    path = output_path(spark, "pseudonym_key")
    key = spark.conf.get(KEY_SETTING, None)
    if not key and read_if_exists(spark, path) is None:
        spark.range(1).select(F.lit(secrets.token_hex(32)).alias("key")).write.mode("ignore").parquet(path)
    return key or spark.read.parquet(path).first()["key"]


def tokenizer_folder() -> str:
    """The folder of tokenizer files, named by TOKENIZER_DIR; it must exist on every machine."""
    return os.environ["TOKENIZER_DIR"]


def mix_sources(spark: SparkSession, location: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    return mixing.mix_report(corpus_table(spark, location, "documents"))


def find_neighbours(spark: SparkSession, location: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    return neighbours.neighbour_report(corpus_table(spark, location, "embeddings"))


def classify_documents(spark: SparkSession, location: str) -> DataFrame:
    """Each document's perplexity under a model of trusted text, and whether it passes its language's limit.

    Trusted are the documents labelled as of good quality and not toxic.
    """
    trusted = corpus_table(spark, location, "labels").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    trusted = trusted.filter("quality = 1 and toxic = 0")
    return language_model.classify_quality(corpus_table(spark, location, "documents"), trusted)


def identify_languages(spark: SparkSession, location: str) -> DataFrame:
    """Each document's language, predicted from its text."""
    return language_id.language_report(corpus_table(spark, location, "documents"))


def group_near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Each document's fingerprint and the group of near duplicates it is in."""
    return simhash.near_duplicate_report(corpus_table(spark, location, "documents"))


def pseudonymise_documents(spark: SparkSession, location: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms."""
    return pseudonyms.pseudonymise(corpus_table(spark, location, "documents"), pseudonym_key(spark))


def pack_sequences(spark: SparkSession, location: str) -> DataFrame:
    """Where each piece of each tokenized document lies in the packed training sequences."""
    return packing.pack_documents(corpus_table(spark, location, "documents"), tokenizer_folder(), keep_ids=False)


def apply_quality_rules(spark: SparkSession, location: str) -> DataFrame:
    """Each document's quality measures and verdict."""
    return quality_rules.quality_report(corpus_table(spark, location, "documents"))


def count_tokens(spark: SparkSession, location: str) -> DataFrame:
    """Each document's size in bytes and in tokens of the sentencepiece vocabulary."""
    return token_counts.count_tokens(corpus_table(spark, location, "documents"), os.path.join(tokenizer_folder(), "piece_bpe_32k.model"))


def whiten_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """All embeddings along their main components, scaled to unit variance."""
    return whitening.whitening_report(corpus_table(spark, location, "embeddings"))
