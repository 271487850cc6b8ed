"""Token totals by source, language and tokenizer version, kept by signed changes.

A batch of changes becomes a small table of differences: an insert adds its
text's tokens, a delete takes them away, a revision adds the difference. The
totals are the sum of all committed differences, so no document is counted
again. A batch counts once, however often it is sent: its differences are
written first and then named in the commit log. If two runs of one batch both
commit, readers use the attempt with the smallest name.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.tokens import WORD_VOCABULARY, in_slices, vocabulary_path, word_tokenizer
from starloom.session import new_run_dir
from starloom.sources.sinks import read_parquet_or_none
from starloom.sources.tables import table_path

_KEYS = ("source", "lang", "tokenizer_version")


def _count(vocabulary: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(vocabulary)
        for batch in batches:
            totals = []
            for column in ("text", "previous_text"):
                texts = batch.column(column).fill_null("").to_pylist()
                totals.append(
                    [len(ids) // 4 for part in in_slices(texts) for ids in tokenizer.encode(part)]
                )
            tokens = pa.array([new - old for new, old in zip(*totals)], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("source"), batch.column("lang"), batch.column("documents"), tokens],
                names=["source", "lang", "documents", "tokens"],
            )

    return count


def token_changes(changes: DataFrame, vocabulary: str) -> DataFrame:
    """Signed ``documents`` and ``tokens`` by ``source`` and ``lang`` of a batch of changes.

    ``changes`` has ``change`` (``insert``, ``delete`` or ``revise``),
    ``source``, ``lang``, ``text`` (the new text; of an insert or revision) and
    ``previous_text`` (the old text; of a delete or revision; the column may be
    missing). A document that moves to another source or language is a delete
    and an insert. NULL texts have no tokens, NULL sources and languages are
    groups of their own, and a repeated row counts each time. An unknown
    ``change`` is an error.
    """
    if "previous_text" not in changes.columns:
        changes = changes.withColumn("previous_text", F.lit(None).cast("string"))
    kind = F.col("change")
    signed = changes.select(
        F.col("source").cast("string"),
        F.col("lang").cast("string"),
        F.when(kind == "insert", 1).when(kind == "delete", -1).when(kind == "revise", 0)
        .otherwise(F.raise_error(F.concat(F.lit("unknown change: "),
                                          F.coalesce(kind, F.lit("NULL")))).cast("int"))
        .cast("long").alias("documents"),
        F.when(kind != "delete", F.col("text")).alias("text"),
        F.when(kind != "insert", F.col("previous_text")).alias("previous_text"),
    )
    counted = signed.mapInArrow(
        _count(vocabulary), "source string, lang string, documents long, tokens long"
    )
    return counted.groupBy("source", "lang").agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")
    )


class TokenTotals:
    """Totals under one shared folder; nothing in it is overwritten or deleted."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> DataFrame | None:
        return read_parquet_or_none(self.spark, f"{self.root}/commits")

    def apply(
        self, batch_id: str, changes: DataFrame, vocabulary: str, tokenizer_version: str
    ) -> bool:
        """Commit a batch; False if it was committed before (nothing is written then)."""
        commits = self._commits()
        if commits is not None and not commits.filter(F.col("batch_id") == batch_id).isEmpty():
            return False
        attempt = uuid.uuid4().hex
        token_changes(changes, vocabulary).withColumn(
            "tokenizer_version", F.lit(tokenizer_version)
        ).withColumn("attempt", F.lit(attempt)).write.parquet(f"{self.root}/changes/{attempt}")
        self.spark.createDataFrame([(batch_id, attempt)], "batch_id string, attempt string").coalesce(
            1
        ).write.mode("append").parquet(f"{self.root}/commits")
        return True

    def read(self) -> DataFrame:
        """Current ``documents`` and ``tokens`` by source, language and tokenizer version."""
        commits = self._commits()
        if commits is None:
            return self.spark.createDataFrame(
                [], ", ".join(f"{key} string" for key in _KEYS) + ", documents long, tokens long"
            )
        valid = commits.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
        changes = self.spark.read.parquet(f"{self.root}/changes/*")
        return (
            changes.join(valid, "attempt", "left_semi")
            .groupBy(*_KEYS)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .filter("documents != 0 or tokens != 0")
        )


def count_corpus_tokens(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Totals after a first load of the documents table."""
    documents = spark.read.parquet(table_path(source_dir, "documents"))
    totals = TokenTotals(spark, new_run_dir(spark, "token-totals"))
    totals.apply(
        "first load",
        documents.select("source", "lang", "text", F.lit("insert").alias("change")),
        vocabulary_path(tokenizer_dir),
        WORD_VOCABULARY.removesuffix(".json"),
    )
    return totals.read()
