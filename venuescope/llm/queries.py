"""The subpackage's jobs over the tables of a data folder, each a function of
``(spark, data_dir)`` with the operator's usual settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venuescope.llm.language_id import document_languages
from venuescope.llm.language_model import document_scores
from venuescope.llm.near_duplicates import near_duplicate_groups
from venuescope.llm.nearest_neighbours import nearest_neighbours
from venuescope.llm.packing import piece_digests
from venuescope.llm.quality_classifier import document_quality_scores
from venuescope.llm.quality_rules import quality_verdicts
from venuescope.llm.source_mix import mixed_sizes
from venuescope.llm.substring_dedup import passage_digests
from venuescope.llm.token_rollups import corpus_token_totals
from venuescope.llm.url_filter import judge_urls


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def repeated_passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once passages of 50 words and more that
    an earlier document holds are removed."""
    return passage_digests(_read(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates, by runs of four words."""
    return near_duplicate_groups(_read(spark, data_dir, "documents"), shingle=4)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's verdict by the quality rules, and the counts behind it."""
    return quality_verdicts(_read(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return piece_digests(_read(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    return mixed_sizes(_read(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest other vectors of every twentieth embedding."""
    return nearest_neighbours(_read(spark, data_dir, "embeddings"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to allow or block by their address alone."""
    return judge_urls(_read(spark, data_dir, "pages"))


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a model of the corpus."""
    return document_scores(_read(spark, data_dir, "documents"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document by its characters."""
    return document_languages(_read(spark, data_dir, "documents"))


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version."""
    return corpus_token_totals(_read(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good each document is by its words, as learned from labels."""
    return document_quality_scores(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"))
