"""How the tokens of two tokenizers line up over a corpus.

Where tokens of both tokenizers end at the same byte, a text is cut into
groups. Tokens of one group are linked. How many documents hold a pair of
linked ids shows which id of one vocabulary stands for which of the other.

Equal texts are aligned once and count as often as they occur. Both tokenizers
end a token before every space, so a text's groups are those of its chunks
between spaces, and each task aligns a chunk once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.chunks import BYTE_VOCABULARY, ByteTokenizer, distinct_chunks, in_one_text, joined_chunks
from starloom.llm.language import PIECE_VOCABULARY
from starloom.llm.tokens import in_slices, vocabulary_path
from starloom.sources.sinks import materialise
from starloom.sources.tables import table_path

#: A pair is one number: the first id, then this many bits for the second.
_SECOND_BITS = 15
_KEPT_CHUNKS = 1_000_000
#: Pairs whose counts every task holds. Rarer ones are looked up by a join.
_COMMON_PAIRS = 1 << 20
_COUNTED_AT_ONCE = 1 << 22
_SLICE_CHARS = 1 << 22
_KEY = ["key_one", "key_two"]


class ChunkAligner:
    """Aligned chunks, numbered as they come; measures of each in arrays by number."""

    def __init__(self, byte_vocabulary: str, piece_vocabulary: str):
        from sentencepiece import SentencePieceProcessor

        self._first = ByteTokenizer(byte_vocabulary, specials_are_text=True)
        self._second = SentencePieceProcessor(model_file=piece_vocabulary)
        self._first_bytes = [self._first.tokens[i] for i in range(len(self._first.tokens))]
        size = self._second.get_piece_size()
        if size > 1 << _SECOND_BITS:
            raise ValueError("the second vocabulary is too large")
        self._second_bytes = [
            bytes([int(piece[3:5], 16)]) if self._second.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self._second.id_to_piece, range(size)))
        ]
        self._first_sizes = np.array([len(token) for token in self._first_bytes])
        self._second_sizes = np.array([len(token) for token in self._second_bytes])
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[str] = []
        #: Of each chunk: tokens of both, groups, links, and whether the tokens don't give back the text.
        self.measures = np.zeros((0, 5), np.int64)
        #: The linked pairs of all chunks, one after the other, and where those of each begin.
        self.pairs = np.zeros(0, np.int64)
        self.begins = np.zeros(0, np.int64)
        self._new: list[tuple[np.ndarray, np.ndarray]] = []

    def learn(self, chunks: list[str]) -> None:
        """Align new chunks, each of which stands after a space."""
        self._together([chunk for chunk in chunks if in_one_text(chunk)])
        for chunk in chunks:
            if chunk not in self.number:
                self._align([chunk])
        measures, pairs = zip(*self._new)
        self._new = []
        self.measures = np.concatenate([self.measures, *measures])
        self.pairs = np.concatenate([self.pairs, *pairs])
        self.begins = np.cumsum(self.measures[:, 3]) - self.measures[:, 3]

    def _together(self, chunks: list[str]) -> None:
        """Align chunks as one text, or in halves if its tokens don't give it back."""
        if chunks and not self._align(chunks):
            half = len(chunks) // 2
            self._together(chunks[:half])
            self._together(chunks[half:])

    def _align(self, chunks: list[str]) -> bool:
        """Align chunks that stand one after the other. Returns false, and keeps nothing, if several have wrong tokens."""
        texts = joined_chunks(chunks)
        one = np.concatenate([self._first.encode(text) for text in texts]).astype(np.int64)
        # The second tokenizer adds a space itself, but makes a lone one a token only after other text.
        others = self._second.encode([text[1:] for text in texts], num_threads=1) if chunks != [""] else [self._second.encode("a ")[1:]]
        other = np.array([i for ids in others for i in ids])
        whole = "".join(texts).encode()
        if any(b"".join([table[i] for i in ids.tolist()]) != whole for table, ids in ((self._first_bytes, one), (self._second_bytes, other))):
            if len(chunks) == 1:
                self._keep(chunks, [""], np.array([[0, 0, 0, 0, 1]]), np.zeros(0, np.int64))
            return len(chunks) == 1
        ends = [np.cumsum(sizes[ids]) for sizes, ids in ((self._first_sizes, one), (self._second_sizes, other))]
        common = np.intersect1d(*ends, assume_unique=True)
        # Tokens of both sides in each group, and the groups of each chunk.
        cuts = [np.concatenate([[0], np.searchsorted(end, common) + 1]) for end in ends]
        wide, high = (np.diff(cut) for cut in cuts)
        links = wide * high
        of_group = np.repeat(np.arange(len(links)), links)
        each = np.arange(len(of_group)) - np.repeat(np.cumsum(links) - links, links)
        pairs = one[cuts[0][of_group] + each // high[of_group]] << _SECOND_BITS | other[cuts[1][of_group] + each % high[of_group]]
        names = [list(map(str, ids.tolist())) for ids in (one, other)]
        groups = [
            f"{names[0][a]}|{names[1][c]}" if b - a == d - c == 1 else f"{','.join(names[0][a:b])}|{','.join(names[1][c:d])}"
            for a, b, c, d in zip(cuts[0].tolist(), cuts[0][1:].tolist(), cuts[1].tolist(), cuts[1][1:].tolist())
        ]
        last = np.searchsorted(common, np.cumsum([len(chunk.encode()) + 1 for chunk in chunks])) + 1
        first = np.concatenate([[0], last[:-1]])
        before = np.concatenate([[0], np.cumsum(links)])
        measures = np.stack([
            cuts[0][last] - cuts[0][first], cuts[1][last] - cuts[1][first], last - first, before[last] - before[first], 0 * last,
        ], axis=1)
        self._keep(chunks, [";".join(groups[a:b]) for a, b in zip(first.tolist(), last.tolist())], measures, pairs)
        return True

    def _keep(self, chunks: list[str], groups: list[str], measures: np.ndarray, pairs: np.ndarray) -> None:
        self.number.update(zip(chunks, range(len(self.groups), len(self.groups) + len(chunks))))
        self.groups += groups
        self._new.append((measures, pairs))


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def align_texts(texts: DataFrame, byte_vocabulary: str, piece_vocabulary: str) -> DataFrame:
    """Align each row of ``texts`` (``key_one``, ``key_two``, ``copies``, ``text``).

    Returns the keys and ``copies`` with ``n_a``, ``n_b`` (tokens), ``n_groups``,
    ``n_links``, ``groups_sha256``, and the distinct linked ``pairs`` and how
    ``often`` each occurs, as little-endian 64 and 32-bit numbers. A text that
    its tokens don't give back has none.
    """
    fields = [(name, pa.int64()) for name in (*_KEY, "copies", "n_a", "n_b", "n_groups", "n_links")]
    schema = pa.schema([*fields, ("groups_sha256", pa.string()), ("pairs", pa.binary()), ("often", pa.binary())])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = ChunkAligner(byte_vocabulary, piece_vocabulary)
        for batch in batches:
            low = 0
            for part in in_slices(batch.column(3).to_pylist(), _SLICE_CHARS):
                keys = [batch.column(k).slice(low, len(part)) for k in range(3)]
                low += len(part)
                yield pa.RecordBatch.from_arrays([*keys, *_aligned(aligner, part)], schema=schema)

    return texts.select(*_KEY, "copies", "text").mapInArrow(
        align,
        "key_one long, key_two long, copies long, n_a long, n_b long, n_groups long, n_links long,"
        " groups_sha256 string, pairs binary, often binary",
    )


def _aligned(aligner: ChunkAligner, texts: list[str]) -> list[pa.Array]:
    if len(aligner.groups) > _KEPT_CHUNKS:
        aligner.forget()
    chunks, places, sizes = distinct_chunks(texts)
    number = aligner.number
    new = [chunk for chunk in chunks if chunk not in number]
    if new:
        aligner.learn(new)
    numbers = [number[name] for name in chunks]
    measures = aligner.measures[numbers]
    chunk = np.array(numbers, np.int64)[places]
    totals = np.stack([_sums(measures[places, k], sizes) for k in range(5)])
    right = totals[4] == 0
    totals[:, ~right] = 0
    groups, of_text, ends = [aligner.groups[k] for k in numbers], places.tolist(), np.cumsum(sizes).tolist()
    hashes = [
        hashlib.sha256(";".join([groups[k] for k in of_text[low:high]]).encode()).hexdigest() if ok else ""
        for low, high, ok in zip([0, *ends], ends, right)
    ]
    # Distinct chunks of each text first, then the distinct pairs of these.
    text = np.repeat(np.arange(len(texts)), sizes)
    keep = right[text]
    own, times = np.unique(text[keep] << 32 | chunk[keep], return_counts=True)
    own_chunk = own & 0xFFFFFFFF
    width = aligner.measures[own_chunk, 3]
    shift = aligner.begins[own_chunk] - np.cumsum(width) + width
    pairs = aligner.pairs[np.repeat(shift, width) + np.arange(width.sum())]
    places = np.repeat(own >> 32, width) << 32 | pairs
    order = np.argsort(places, kind="stable")
    places, often = places[order], np.repeat(times, width)[order]
    first = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]])) if len(places) else np.zeros(0, int)
    often = np.add.reduceat(often, first) if len(first) else often
    places = places[first]
    bounds = np.searchsorted(places >> 32, np.arange(len(texts) + 1)).tolist()
    pairs, often = (places & 0xFFFFFFFF).astype("<i8"), often.astype("<u4")
    return [
        *(pa.array(totals[k]) for k in range(4)), pa.array(hashes, pa.string()),
        pa.array([pairs[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()),
        pa.array([often[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()),
    ]


def _joined(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all rows, and how many each row has."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), kind), np.array([len(x) for x in values], int) // np.dtype(kind).itemsize


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many documents link each ``pair``, and whether that is the most for its first id (``best``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0

        def add() -> tuple[np.ndarray, np.ndarray]:
            pairs, docs = (np.concatenate(x) for x in zip(*held))
            order = np.argsort(pairs, kind="stable")
            pairs, docs = pairs[order], docs[order]
            first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
            return pairs[first], np.add.reduceat(docs, first)

        for batch in batches:
            pairs, sizes = _joined(batch.column(0), "<i8")
            if len(pairs):
                held.append((pairs, np.repeat(batch.column(1).to_numpy(), sizes)))
                rows += len(pairs)
            if rows > _COUNTED_AT_ONCE:
                held = [add()]
                rows = 0
        if held:
            pairs, docs = add()
            for low in range(0, len(pairs), 200_000):
                cut = slice(low, low + 200_000)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[cut]), pa.array(docs[cut])], names=["pair", "docs"])

    counts = materialise(
        aligned.select("pairs", "copies").mapInArrow(count, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs")),
        "pair-counts",
    ).withColumn("first", F.shiftright("pair", _SECOND_BITS))
    most = counts.groupBy("first").agg(F.max("docs").alias("most"))
    return counts.join(most, "first").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))


def _common(counts: DataFrame) -> tuple[int, pa.Table]:
    """Pairs of at least so many documents that there are at most ``_COMMON_PAIRS`` of them."""
    sizes = counts.groupBy(F.floor(F.log2("docs")).cast("int").alias("power")).count().collect()
    least, total = 62, 0
    for row in sorted(sizes, key=lambda row: -row["power"]):
        total += row["count"]
        if total > _COMMON_PAIRS:
            break
        least = row["power"]
    return 1 << least, counts.filter(F.col("docs") >= F.lit(1 << least)).orderBy("pair").toArrow()


def measure_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` (links of best pairs) and ``count_sum`` (counts over all links)."""
    least, common = _common(counts)
    known = common["pair"].to_numpy()
    docs, best = common["docs"].to_numpy(), common["best"].to_numpy().astype(np.int64)
    kept = [*_KEY, "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]

    def looked_up(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(known):
            return np.zeros(len(pairs), int), np.zeros(len(pairs), bool)
        at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
        return at, known[at] == pairs

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, sizes = _joined(batch.column("pairs"), "<i8")
            often, _ = _joined(batch.column("often"), "<u4")
            at, found = looked_up(pairs)
            often = np.where(found, often, 0).astype(np.int64)
            found_best, found_docs = (x[at] if len(known) else np.zeros(len(at), np.int64) for x in (best, docs))
            yield (
                batch.select(kept).append_column("n_best", pa.array(_sums(often * found_best, sizes)))
                .append_column("count_sum", pa.array(_sums(often * found_docs, sizes)))
            )

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, sizes = _joined(batch.column("pairs"), "<i8")
            often, _ = _joined(batch.column("often"), "<u4")
            rare = ~looked_up(pairs)[1]
            row = np.repeat(np.arange(len(batch)), sizes)[rare]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key_one").take(pa.array(row)), batch.column("key_two").take(pa.array(row)),
                 pa.array(pairs[rare]), pa.array(often[rare].astype(np.int64))],
                names=[*_KEY, "pair", "often"],
            )

    rare = (
        aligned.select(*_KEY, "pairs", "often").mapInArrow(others, "key_one long, key_two long, pair long, often long")
        .join(counts.filter(F.col("docs") < F.lit(least)), "pair")
        .groupBy(*_KEY).agg(
            F.sum(F.when(F.col("best"), F.col("often")).otherwise(0)).alias("rare_best"),
            F.sum(F.col("often") * F.col("docs")).alias("rare_sum"),
        )
    )
    measured = aligned.mapInArrow(
        sums,
        "key_one long, key_two long, n_a long, n_b long, n_groups long, n_links long,"
        " groups_sha256 string, n_best long, count_sum long",
    )
    return measured.join(rare, _KEY, "left").select(
        *kept, (F.col("n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"),
    )


def align_documents(documents: DataFrame, byte_vocabulary: str, piece_vocabulary: str) -> DataFrame:
    """Alignment measures of ``documents`` (``doc_id``, ``text``), a row for each.

    Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``,
    ``count_sum`` and ``groups_sha256``. A NULL or empty text, or one that its
    tokens don't give back, has zeros and an empty hash. Repeated rows are
    documents of their own; other columns are ignored.
    """
    keys = F.xxhash64("text").alias("key_one"), F.xxhash64(F.lit(1), "text").alias("key_two")
    texts = documents.filter("text != ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    aligned = materialise(
        align_texts(texts.select(*keys, "copies", "text"), byte_vocabulary, piece_vocabulary), "aligned"
    )
    counts = materialise(pair_counts(aligned), "pairs")
    measured = materialise(measure_links(aligned, counts), "alignment")
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), *keys).join(measured, _KEY, "left")
        .select(
            "doc_id", *(F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in numbers),
            F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"),
        )
    )


def align_corpus(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of a byte-level and a sentence-piece vocabulary over the documents table."""
    return align_documents(
        spark.read.parquet(table_path(source_dir, "documents")),
        vocabulary_path(tokenizer_dir, BYTE_VOCABULARY), vocabulary_path(tokenizer_dir, PIECE_VOCABULARY),
    )
