"""Training sequences by power-of-two decomposition.

Every document is cut into pieces whose lengths are powers of two: as many
full-length pieces as fit, then the binary digits of the rest. Each piece is a
sequence of its own. A trainer draws its batches from one length at a time, so
no sequence needs padding and none crosses two documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.tokens import in_slices, vocabulary_path, word_tokenizer
from starloom.sources.tables import table_path

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1


def binary_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two, largest first, that add up to ``tokens``; none over ``longest``."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [
        1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1
    ]


def power_of_two_pieces(
    documents: DataFrame,
    vocabulary: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize ``documents`` (``doc_id``, ``text``) and cut them into sequences.

    Returns a row for each piece: ``doc_id``, ``start`` (ids of the document
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens`` and ``sequence_id``. A NULL or empty text is the end id
    alone. Repeated rows and NULL ids are documents like any other; other
    columns are ignored. ``sequence_tokens`` must be a power of two.
    """
    if sequence_tokens < 1 or sequence_tokens & (sequence_tokens - 1):
        raise ValueError("sequence_tokens must be a power of two")
    end = np.asarray([end_id], "<u4").tobytes()
    schema = pa.schema(
        [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
         ("ids", pa.binary()), ("doc_tokens", pa.int64())]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(vocabulary)
        for batch in batches:
            doc_ids = iter(batch.column(0).to_pylist())
            for texts in in_slices(batch.column(1).fill_null("").to_pylist()):
                rows: list[tuple] = []
                for ids in tokenizer.encode(texts):
                    ids, doc_id, start = ids + end, next(doc_ids), 0
                    total = len(ids) // 4
                    for length in binary_lengths(total, sequence_tokens):
                        piece = ids[4 * start : 4 * (start + length)]
                        rows.append((doc_id, start, length, piece, total))
                        start += length
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)],
                    schema=schema,
                )

    pieces = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, start long, length long, ids binary, doc_tokens long"
    )
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id())


def pack_documents(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sequences of the documents table, with a checksum in place of each piece's ids."""
    documents = spark.read.parquet(table_path(source_dir, "documents"))
    return describe_pieces(power_of_two_pieces(documents, vocabulary_path(tokenizer_dir)))


def describe_pieces(pieces: DataFrame) -> DataFrame:
    """The layout of the sequences: every piece starts its own, at offset 0."""
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", F.lit(0).cast("long").alias("offset"),
    )
