"""From raw documents to training sequences.

Each stage works on all documents that the one before kept, written as Parquet
between stages. All but the last keep the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.decontamination import drop_leaks
from starloom.llm.language import PIECE_VOCABULARY, UNDETERMINED, fit_languages, identify_languages
from starloom.llm.ngram_join import keep_one_of_each
from starloom.llm.packing import power_of_two_pieces
from starloom.llm.pii import fit_tagger, redact
from starloom.llm.tokens import vocabulary_path
from starloom.sources.sinks import materialise
from starloom.sources.tables import table_path

LEAST_LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and those whose language stays unclear.

    If no text has its language in ``lang``, there is nothing to learn from, and
    all texts with a letter stay.
    """
    model = fit_languages(docs, vocabulary_path(name=PIECE_VOCABULARY))
    if model is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return (
        identify_languages(docs, model)
        .filter((F.col("lang_pred") != UNDETERMINED) & (F.col("lang_score") >= LEAST_LANGUAGE_SCORE))
        .select(*docs.columns)
    )


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return drop_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by the names of its kinds."""
    return redact(docs, fit_tagger(docs)).withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and cut into sequences; a row for each sequence."""
    return power_of_two_pieces(docs, vocabulary_path())


STAGES = [
    ("language", known_language),
    ("near copies", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table.

    The sequences lie in a folder for each length, so a trainer that draws a
    batch from one length reads only that.
    """
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        by = ["length"] if stage is packed else []
        docs = materialise(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}", *by)
    return docs
