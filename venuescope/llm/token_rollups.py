"""Token totals by source, language and tokenizer version, kept by deltas.

A ledger folder holds signed rows.  A batch of changes adds +tokens for an
inserted document, -tokens for a deleted one, and both for one whose count,
source or language was revised; so totals are plain sums and no document is
counted anew.  Each batch also leaves its own sums, a few rows, and totals read
only these.

A batch is committed by one row of the ledger's log that names its folder.  A
batch whose id is in the log is skipped, and folders without a log row count for
nothing.  If two writers commit one batch, the first folder by name counts.  Let
one writer at a time commit different batches: two that revise one document at
once would both take back its old count.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuescope.llm.tokens import WordEncoder, default_tokenizer
from venuescope.llm.words import blocks, split_words
from venuescope.session import new_run_dir
from venuescope.sources.sinks import write_table

LOG = "batch_id string, folder string"
KEYS = ["doc_id", "source", "lang", "tokenizer"]
DELTAS = "doc_id long, source string, lang string, tokenizer string, tokens long, documents long, folder string"
SUMS = "source string, lang string, tokenizer string, documents long, tokens long, folder string"


class TokenLedger:
    """The ledger in ``path``, a folder that all executors reach."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _stored(self, table: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/{table}")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _committed(self, table: str, schema: str) -> DataFrame:
        """The rows of ``table`` in the folders that the log names."""
        folders = self._stored("log", LOG).groupBy("batch_id").agg(F.min("folder").alias("folder")).select("folder")
        return self._stored(table, schema).join(folders, "folder", "left_semi").drop("folder")

    def deltas(self) -> DataFrame:
        """The signed rows of all committed batches."""
        return self._committed("deltas", DELTAS)

    def apply(self, batch_id: str, changes: DataFrame) -> bool:
        """Commit ``changes``, one row for each document and tokenizer version:
        ``doc_id``, ``source``, ``lang``, ``tokenizer`` and ``tokens``, which is
        null for a deletion.  Exact repeats count once; of several rows for one
        document and version the largest count holds.  Each row without an id is
        a document of its own, which can't be revised.  False if the batch was
        committed before."""
        if not self._stored("log", LOG).where(F.col("batch_id") == batch_id).isEmpty():
            return False
        changes = changes.withColumn("_row_", F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()))
        new = changes.groupBy("doc_id", "tokenizer", "_row_").agg(F.max_by(F.struct("source", "lang", "tokens"), F.coalesce("tokens", F.lit(-1))).alias("x")).select("doc_id", "tokenizer", "x.*")
        new = write_table(new, "token_changes")  # read twice below, counted once
        old = self.deltas().join(new.select("doc_id", "tokenizer"), ["doc_id", "tokenizer"], "left_semi")
        rows = (
            old.select(*KEYS, (-F.col("tokens")).alias("tokens"), (-F.col("documents")).alias("documents"))
            .union(new.where("tokens is not null").select(*KEYS, "tokens", F.lit(1).cast("long")))
            .groupBy(*KEYS)
            .agg(F.sum("tokens").alias("tokens"), F.sum("documents").alias("documents"))
            .where("tokens <> 0 or documents <> 0")
        )
        folder = f"batch-{uuid.uuid4().hex}"
        written = write_table(rows, "deltas", f"{self.path}/deltas/folder={folder}")
        write_table(_sums(written), "sums", f"{self.path}/sums/folder={folder}")
        self.spark.createDataFrame([(batch_id, folder)], LOG).coalesce(1).write.mode("append").parquet(f"{self.path}/log")
        return True

    def totals(self) -> DataFrame:
        """``documents`` and ``tokens`` by source, language and tokenizer."""
        return _sums(self._committed("sums", SUMS)).where("documents <> 0")


def _sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy("source", "lang", "tokenizer").agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


def token_counts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The changes that insert ``docs``: each document's number of words
    (version ``words``) and of tokens of the tokenizer file (``word_bpe_49k``
    by default).  A null text has none."""
    path = tokenizer or default_tokenizer()
    version = path.rsplit("/", 1)[-1].removesuffix(".json")
    with open(path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    counted = docs.select("doc_id", "source", "lang", "text").mapInArrow(lambda batches: _count(batches, shared.value), "doc_id long, source string, lang string, words long, tokens long")
    versions = F.array(F.struct(F.lit("words").alias("tokenizer"), F.col("words").alias("tokens")), F.struct(F.lit(version).alias("tokenizer"), F.col("tokens").alias("tokens")))
    return counted.select("doc_id", "source", "lang", F.inline(versions))


def _count(batches: Iterator[pa.RecordBatch], tokenizer_json: str) -> Iterator[pa.RecordBatch]:
    encoder = WordEncoder(tokenizer_json)
    for batch in batches:
        for at, to, text in blocks(batch["text"]):
            _, edges = encoder.encode(text)
            keys = [batch[c].slice(at, to - at) for c in ("doc_id", "source", "lang")]
            yield pa.record_batch([keys[0].cast(pa.int64()), *keys[1:], pa.array(split_words(text).counts), pa.array(np.diff(edges))], ["doc_id", "source", "lang", "words", "tokens"])


def corpus_token_totals(docs: DataFrame) -> DataFrame:
    """The totals of a new ledger with ``docs`` as its first batch."""
    ledger = TokenLedger(docs.sparkSession, new_run_dir(docs.sparkSession, "token_ledger"))
    ledger.apply("documents", token_counts(docs))
    return ledger.totals()
