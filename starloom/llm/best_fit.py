"""Documents packed into as few training sequences as possible, without cutting short ones.

How many pieces there are of each length says all that the packing depends on,
and that table is no longer than a sequence, whatever the size of the corpus.
It is planned in three steps:

1. Large pieces are sorted into groups of equally many, and every length counts
   as the largest of its group. For these few sizes, the fullest combinations
   that fit a sequence are chosen and repeated as often as possible.
2. The actual pieces take the places of the sizes. They may be shorter, which
   leaves some room.
3. Small pieces go, longest first, to the sequence with the least room that fits.

Spark numbers the pieces of each length, and the plan gives each number its place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starloom.llm.chunks import BYTE_VOCABULARY, byte_tokenizer
from starloom.llm.tokens import in_slices, vocabulary_path
from starloom.sources.sinks import materialise
from starloom.sources.tables import table_path

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
_SLICE_CHARS = 1 << 22
#: Few groups are repeated often, many waste little room. The plan with fewer sequences is taken.
_GROUPS = 32, 1024
#: Pieces up to this part of a sequence are small.
_SMALL_PART = 8


def cut_documents(
    documents: DataFrame, vocabulary: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT
) -> DataFrame:
    """Tokenize ``documents`` (``doc_id``, ``text``), and cut those that fill more than one sequence.

    Returns ``doc_id``, ``piece``, ``start`` (ids of the document before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit). The first piece takes
    what is left over by full ones. A NULL or empty text is the end id alone.
    Repeated rows and NULL ids are documents like any other.
    """
    end = np.asarray([end_id], "<u4")
    schema = pa.schema(
        [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(vocabulary)
        for batch in batches:
            doc_ids = iter(batch.column(0).to_pylist())
            for texts in in_slices(batch.column(1).fill_null("").to_pylist(), _SLICE_CHARS):
                rows: list[tuple] = []
                for text in texts:
                    ids, doc_id = np.concatenate([tokenizer.encode(text), end]).astype("<u4").tobytes(), next(doc_ids)
                    total = len(ids) // 4
                    bounds = [0, *range((total - 1) % sequence_tokens + 1, total + 1, sequence_tokens)]
                    for piece, (low, high) in enumerate(zip(bounds, bounds[1:])):
                        rows.append((doc_id, piece, low, high - low, ids[4 * low : 4 * high]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)], schema=schema
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary"
    )


def _fullest(sizes: np.ndarray, left: np.ndarray, capacity: int) -> np.ndarray:
    """How many of each size (largest first) fill a sequence best, the largest one left included."""
    chosen = np.zeros(len(sizes), int)
    largest = int(np.flatnonzero(left)[0])
    chosen[largest] = 1
    room = capacity - int(sizes[largest])
    # For each sum, the size that reached it first; larger sizes come first.
    reached = np.full(room + 1, -1)
    reached[0] = len(sizes)
    for k in range(largest, len(sizes)):
        size = int(sizes[k])
        for _ in range(min(int(left[k]) - chosen[k], room // size)):
            new = np.flatnonzero((reached[:-size] >= 0) & (reached[size:] < 0)) + size if size <= room else []
            if not len(new):
                break
            reached[new] = k
    total = int(np.flatnonzero(reached >= 0)[-1])
    while total:
        k = reached[total]
        chosen[k] += 1
        total -= int(sizes[k])
    return chosen


def plan_sequences(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length, as rows of five numbers.

    Each row places pieces ``first`` to ``first + n - 1`` of a ``length`` into as
    many consecutive sequences, at the same ``offset``: (length, first, n,
    sequence, offset).
    """
    plans = [_plan(counts, capacity, groups) for groups in _GROUPS]
    return min(plans, key=lambda plan: (plan[:, 2] + plan[:, 3]).max(initial=0))


def _plan(counts: np.ndarray, capacity: int, groups: int) -> np.ndarray:
    plan = [(capacity, 0, int(counts[capacity]), 0, 0)] if counts[capacity] else []
    sequences = int(counts[capacity])
    free: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    with_room = 0

    def add(room: int, first: int, n: int) -> None:
        nonlocal with_room
        free[room].append((first, n))
        with_room |= 1 << room

    small = capacity // _SMALL_PART
    large = np.arange(capacity - 1, small, -1)
    large = large[counts[large] > 0]
    ends = np.cumsum(counts[large])
    total = int(ends[-1]) if len(ends) else 0
    # Positions in the row of all large pieces, longest first; a group's first one is its largest.
    starts = np.unique(np.arange(groups) * total // groups) if total else np.zeros(0, int)
    position, left = starts.copy(), np.diff(np.append(starts, total))
    sizes = large[np.searchsorted(ends, starts, side="right")]
    while left.any():
        chosen = _fullest(sizes, left, capacity)
        used = np.flatnonzero(chosen)
        repeats = int((left[used] // chosen[used]).min())
        begins = []
        for k in used:
            begins += [int(position[k]) + j * repeats for j in range(chosen[k])]
            position[k] += chosen[k] * repeats
            left[k] -= chosen[k] * repeats
        # Cut the repetitions where a place's actual length changes.
        cuts = {0, repeats}
        for begin in begins:
            low, high = np.searchsorted(ends, [begin, begin + repeats], side="right")
            cuts.update(int(end) - begin for end in ends[low:high] if end - begin < repeats)
        cuts = sorted(cuts)
        for low, high in zip(cuts, cuts[1:]):
            offset = 0
            for begin in begins:
                of = int(np.searchsorted(ends, begin + low, side="right"))
                first = begin + low - int(ends[of] - counts[large[of]])
                plan.append((int(large[of]), first, high - low, sequences + low, offset))
                offset += int(large[of])
            add(capacity - offset, sequences + low, high - low)
        sequences += repeats
    for length in range(small, 0, -1):
        first, todo = 0, int(counts[length])
        while todo:
            fits = with_room >> length
            if not fits:
                new = -(-todo // (capacity // length))
                add(capacity, sequences, new)
                sequences += new
                continue
            room = length + (fits & -fits).bit_length() - 1
            sequence, n = free[room].pop()
            if not free[room]:
                with_room ^= 1 << room
            now = min(n, todo)
            plan.append((length, first, now, sequence, capacity - room))
            if now < n:
                add(room, sequence + now, n - now)
            if room > length:
                add(room - length, sequence, now)
            first, todo = first + now, todo - now
    return np.array(plan, np.int64).reshape(-1, 5)


def fit_sequences(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with all their columns, and the ``sequence_id`` and ``offset`` of each.

    Of the columns only ``length`` (1 to ``sequence_tokens``) matters. Sequences
    are numbered from 0, and their pieces leave no gaps. No pieces give no rows.
    """
    columns = pieces.columns
    at = columns.index("length")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(sequence_tokens + 1, np.int64)
        for batch in batches:
            length = batch.column(at).to_numpy()
            order = np.argsort(length, kind="stable")
            sorted_lengths = length[order]
            place = np.empty(len(length), np.int64)
            place[order] = np.arange(len(length)) - np.searchsorted(sorted_lengths, sorted_lengths)
            place += seen[length]
            seen += np.bincount(length, minlength=len(seen))
            yield batch.append_column("_place", pa.array(place))

    def with_longs(*names: str) -> StructType:
        return StructType([*pieces.schema.fields, *(StructField(name, LongType()) for name in names)])

    numbered = materialise(pieces.mapInArrow(number, with_longs("_place")).withColumn("_task", F.spark_partition_id()), "pieces")
    per_task = materialise(numbered.groupBy("length", "_task").count(), "piece-counts")
    counts = np.zeros(sequence_tokens + 1, np.int64)
    for row in per_task.groupBy("length").agg(F.sum("count").alias("n")).collect():
        counts[row["length"]] = row["n"]
    plan = plan_sequences(counts, sequence_tokens)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    by_length = np.searchsorted(plan[:, 0], np.arange(sequence_tokens + 2))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column(at).to_numpy(), batch.column(len(columns)).to_numpy()
            row = np.empty(len(length), np.int64)
            for own in np.unique(length):
                low, high = by_length[own], by_length[own + 1]
                same = length == own
                row[same] = low + np.searchsorted(plan[low:high, 1], rank[same], side="right") - 1
            sequence = plan[row, 3] + rank - plan[row, 1]
            yield (
                batch.select(columns).append_column("sequence_id", pa.array(sequence))
                .append_column("offset", pa.array(plan[row, 4]))
            )

    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("length", "_task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    return (
        numbered.join(before, ["length", "_task"])
        .select(*columns, (F.col("_place") + F.col("_before")).alias("_rank"))
        .mapInArrow(place, with_longs("sequence_id", "offset"))
    )


def pack_whole_documents(
    documents: DataFrame, vocabulary: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT
) -> DataFrame:
    """The pieces of ``documents`` with their ids and their places in the sequences."""
    return fit_sequences(cut_documents(documents, vocabulary, sequence_tokens, end_id), sequence_tokens)


def pack_corpus(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Places of the documents table's pieces, with a checksum instead of each one's ids."""
    documents = spark.read.parquet(table_path(source_dir, "documents"))
    pieces = cut_documents(documents, vocabulary_path(tokenizer_dir, BYTE_VOCABULARY))
    return fit_sequences(
        pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    )
