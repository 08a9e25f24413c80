"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns a
DataFrame, which is written as Parquet and read again: a lost executor repeats
one stage at most.  All stages but the last return documents with their
columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuescope.llm.near_duplicates import near_duplicate_groups
from venuescope.llm.packing import packed_sequences
from venuescope.llm.quality_rules import judge
from venuescope.llm.source_mix import mixed_documents
from venuescope.llm.substring_dedup import remove_repeated_passages
from venuescope.sources.sinks import write_table


#: What the stages read.  All other columns travel in one of their own, so their
#: names can't clash with what a stage adds.
READ = ("doc_id", "text", "lang", "source")
SPACE = " \t\n\x0b\f\r"


def _packed(docs: DataFrame) -> DataFrame:
    others = [F.col(f"`{c}`") for c in docs.columns if c not in READ]
    return docs.select(*READ, F.struct(*others, F.lit(0).alias("_")).alias("others"))


def _unpacked(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*[F.col(c) if c in READ else F.col(f"others.`{c}`") for c in columns])


def keep_prose(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules.  Null, empty and short texts fail."""
    return _unpacked(judge(_packed(docs)).where("quality.kept"), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates.  Rows that repeat an id and
    its text count once; documents without an id or without words stay."""
    left_out = near_duplicate_groups(docs).where("not kept").select("doc_id").distinct()
    rows = _packed(docs).withColumn("same", F.xxhash64("text"))
    # Few rows are repeated, so only these are grouped with their texts.
    repeated = rows.groupBy("doc_id", "same").count().where("count > 1").toDF("again", "alike", "count")
    repeated = write_table(repeated, "repeated_documents")
    is_repeated = F.col("doc_id").eqNullSafe(F.col("again")) & (F.col("same") == F.col("alike"))
    copies = rows.join(repeated, is_repeated, "left_semi").dropDuplicates(["doc_id", "same"])
    once = rows.join(repeated, is_repeated, "left_anti").unionByName(copies)
    return _unpacked(once.join(left_out, "doc_id", "left_anti"), docs.columns)


def remove_shared_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that earlier documents hold; ``n_chars``
    counts what is left.  Documents of which nothing is left go."""
    left = _unpacked(remove_repeated_passages(_packed(docs)), docs.columns).where(F.rtrim("text", F.lit(SPACE)) != "")
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return _unpacked(mixed_documents(_packed(docs)), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the documents, packed into training sequences."""
    return packed_sequences(docs)


STAGES = [
    ("quality rules", keep_prose),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", remove_shared_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
