"""Phrases whose words stand together more often than chance, by language.

Phrases grow word by word: one of k words can only be frequent if its first and
last k - 1 words are. Each length takes one pass over the texts, in which a
phrase is a pair of the frequent phrase before and the next word.

Tasks count pairs in tiles addressed by rank: the commonest phrases and words
have ranks, so a pair of them is a cell of a dense table, and one ``bincount``
counts a whole slice. Pairs outside the table are sorted and counted as
coordinates. Frequent phrases are ranked anew for the next length. Ranks only
speed up counting; a phrase is known by the hash of its words and language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.words import hash_words, mix, text_buffer
from starloom.sources.sinks import materialise
from starloom.sources.tables import table_path

LEAST_COUNT = 100
MOST_WORDS = 5
TOP_PHRASES = 2000
_RANKS = 1024
#: A filter of frequent phrases has this many bits. A full one lets rare phrases be counted, which changes no result.
_FILTER_BITS = 26
_FILTER_PART_BITS = 16
_SLOT_BITS = 20
_SLICE_BYTES = 1 << 20
#: Different words or pairs that a task holds before it hands on their counts.
_COORDINATES = 1 << 20

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BETWEEN = _BREAKS.copy()
_BETWEEN[[0x20, 0x09]] = True


def join_hashes(first: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The hash of a phrase from that of its words but the last, and the last word's."""
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + following)


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[int, int, object, np.ndarray, np.ndarray]]:
    """Words of consecutive texts, about a megabyte at a time.

    Yields the first and last text, the words, their hashes with the language
    of column 1 (a hash), and whether the next word belongs to the same piece.
    """
    data, offsets = text_buffer(batch.column(0))
    language = mix(batch.column(1).to_numpy().view(np.uint64))
    low, n = 0, len(offsets) - 1
    while low < n:
        high = int(np.searchsorted(offsets, offsets[low] + _SLICE_BYTES, side="right")) - 1
        high = min(max(high, low + 1), n)
        part = offsets[low : high + 1]
        own = data[part[0] : part[-1]]
        words = hash_words(own, part - part[0], _BETWEEN)
        counts = np.diff(words.first)
        hashes = mix(words.hashes ^ np.repeat(language[low:high], counts))
        together = np.zeros(len(hashes), bool)
        if len(hashes) > 1:
            breaks = np.concatenate([[0], np.cumsum(_BREAKS[own])])
            together[:-1] = breaks[words.start[1:]] == breaks[words.end[:-1]]
            ends = words.first[1:]
            together[ends[(ends > 0) & (ends <= len(hashes))] - 1] = False
        yield low, high, words, hashes, together
        low = high


def count_words(texts: DataFrame) -> DataFrame:
    """Occurrences of each word of ``texts`` (``text``, ``language``, ``lang``): ``node``, ``lang``, ``phrase``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        for batch in batches:
            names = batch.column(2)
            for low, _, words, hashes, _ in _slices(batch):
                found, at, times = np.unique(hashes, return_index=True, return_counts=True)
                known = np.concatenate([own for own, _ in held])
                held.append((found, times))
                if len(held) > 16:
                    held = [_sum_up(held)]
                new = ~np.isin(found, known)
                text = np.searchsorted(words.first, at[new], side="right") - 1 + low
                start, end = words.start[at[new]].tolist(), words.end[at[new]].tolist()
                own = words.data.tobytes()
                phrases = [own[a:b].lower().decode() for a, b in zip(start, end)]
                yield _word_rows(found[new], np.zeros(int(new.sum()), np.int64), phrases, names.take(pa.array(text)))
                if len(held[0][0]) > _COORDINATES:
                    found, times = _sum_up(held)
                    yield _word_rows(found, times, [None] * len(found), pa.nulls(len(found), pa.string()))
                    held = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        found, times = _sum_up(held)
        yield _word_rows(found, times, [None] * len(found), pa.nulls(len(found), pa.string()))

    return (
        texts.select("text", "language", "lang").mapInArrow(count, "node long, n long, phrase string, lang string")
        .groupBy("node").agg(F.sum("n").alias("n"), F.max("phrase").alias("phrase"), F.max("lang").alias("lang"))
    )


def _word_rows(nodes: np.ndarray, times: np.ndarray, phrases: list, names: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(nodes.view(np.int64)), pa.array(times), pa.array(phrases, pa.string()), names.cast(pa.string())],
        names=["node", "n", "phrase", "lang"],
    )


def _sum_up(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    nodes, times = (np.concatenate(x) for x in zip(*held))
    found, at = np.unique(nodes, return_inverse=True)
    total = np.zeros(len(found), np.int64)
    np.add.at(total, at, times)
    return found, total


class Frequent:
    """What each task holds of the frequent phrases of one length: a filter, and those with ranks."""

    def __init__(self, phrases: DataFrame):
        """``phrases`` has ``node`` and ``n``."""
        ranked = phrases.orderBy(F.desc("n"), "node").limit(_RANKS).select("node").toArrow()["node"].to_numpy()
        self.ranked = ranked.view(np.uint64)
        self.slots = np.full(1 << _SLOT_BITS, -1, np.int16)
        self.slots[(self.ranked >> np.uint64(64 - _SLOT_BITS)).astype(int)[::-1]] = np.arange(len(ranked))[::-1]
        bucket = F.shiftrightunsigned("node", 64 - _FILTER_BITS)
        size = 1 << _FILTER_PART_BITS

        def pack(rows: pa.Table) -> pa.Table:
            bits = np.zeros(size, bool)
            bits[rows.column("low").to_numpy()] = True
            return pa.table({"part": rows.column("part")[:1], "bits": [np.packbits(bits).tobytes()]})

        parts = (
            phrases.select(
                F.shiftright(bucket, _FILTER_PART_BITS).alias("part"), F.pmod(bucket, F.lit(size)).alias("low")
            ).distinct().groupBy("part").applyInArrow(pack, "part long, bits binary").collect()
        )
        self.filter = np.zeros(1 << (_FILTER_BITS - 3), np.uint8)
        for row in parts:
            self.filter[row["part"] * size // 8 : (row["part"] + 1) * size // 8] = np.frombuffer(row["bits"], np.uint8)

    def holds(self, nodes: np.ndarray) -> np.ndarray:
        """Whether phrases may be frequent; never false for one that is."""
        bucket = (nodes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)
        return (self.filter[bucket >> 3] >> (7 - (bucket & 7)).astype(np.uint8) & 1).astype(bool)

    def ranks(self, nodes: np.ndarray) -> np.ndarray:
        """The rank of each phrase, or -1."""
        found = self.slots[(nodes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)]
        if not len(self.ranked):
            return found
        return np.where(self.ranked[found] == nodes, found, -1)


class PairCounter:
    """Counts of pairs: a dense tile for those with ranks, sorted coordinates for the others."""

    def __init__(self, first: Frequent, following: Frequent):
        self._sides = first, following
        self._tile = np.zeros(_RANKS * _RANKS, np.int64)
        self._held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self._size = 0

    def add(self, first: np.ndarray, following: np.ndarray) -> None:
        one, other = (side.ranks(nodes).astype(np.int64) for side, nodes in zip(self._sides, (first, following)))
        ranked = (one >= 0) & (other >= 0)
        self._tile += np.bincount(one[ranked] * _RANKS + other[ranked], minlength=len(self._tile))
        self._held.append((first[~ranked], following[~ranked], np.ones(int((~ranked).sum()), np.int64)))
        self._size += len(self._held[-1][0])
        if self._size > _COORDINATES:
            self._held = [self._coordinates()]
            self._size = len(self._held[0][0])

    def take_full(self) -> Iterator[pa.RecordBatch]:
        """Hand on the coordinates if most are different pairs, so that a task's memory has a bound."""
        if 2 * self._size > _COORDINATES and len(self._held) == 1:
            held, self._held, self._size = self._held[0], [], 0
            yield from _pair_rows(*held)

    def _coordinates(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        first, following, times = (np.concatenate(x) for x in zip(*self._held))
        nodes = join_hashes(first, following)
        order = np.argsort(nodes)
        nodes = nodes[order]
        new = np.flatnonzero(np.concatenate([[True], nodes[1:] != nodes[:-1]])) if len(nodes) else np.zeros(0, int)
        times = np.add.reduceat(times[order], new) if len(new) else times
        return first[order[new]], following[order[new]], times

    def batches(self) -> Iterator[pa.RecordBatch]:
        cells = np.flatnonzero(self._tile)
        parts = [(self._sides[0].ranked[cells // _RANKS], self._sides[1].ranked[cells % _RANKS], self._tile[cells])] if len(cells) else []
        if self._held:
            parts.append(self._coordinates())
        for part in parts:
            yield from _pair_rows(*part)


def _pair_rows(first: np.ndarray, following: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
    for low in range(0, len(first), 200_000):
        part = slice(low, low + 200_000)
        yield pa.RecordBatch.from_arrays(
            [pa.array(first[part].view(np.int64)), pa.array(following[part].view(np.int64)), pa.array(n[part])],
            names=["first", "following", "n"],
        )


def count_phrases(texts: DataFrame, shorter: list[Frequent]) -> DataFrame:
    """Counts of the phrases one word longer than the last of ``shorter`` (frequent words, pairs, ...).

    Returns the hash of the ``first`` words, that of the last, ``following``
    word, and ``n``. Phrases without a chance to be frequent are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PairCounter(shorter[-1], shorter[0])
        for batch in batches:
            for _, _, _, hashes, together in _slices(batch):
                # ``at``: where a phrase of the length at hand begins; ``nodes``: its hash.
                at = np.flatnonzero(shorter[0].holds(hashes))
                nodes = hashes[at]
                for length, frequent in enumerate(shorter[1:], 2):
                    at, nodes = _longer(at, nodes, hashes, together, length - 1)
                    keep = frequent.holds(nodes)
                    at, nodes = at[keep], nodes[keep]
                begins, before, last = _pairs(at, nodes, together, len(shorter))
                counter.add(before, hashes[last])
                yield from counter.take_full()
        yield from counter.batches()

    return (
        texts.select("text", "language").mapInArrow(count, "first long, following long, n long")
        .groupBy("first", "following").agg(F.sum("n").alias("n"))
    )


def _named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first, following = (batch.column(name).to_numpy().view(np.uint64) for name in ("first", "following"))
        yield batch.append_column("node", pa.array(join_hashes(first, following).view(np.int64)))


def _pairs(at: np.ndarray, nodes: np.ndarray, together: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrases of ``length`` words followed by another of the same piece: begins, hashes, and the word after."""
    follows = np.zeros(len(at), bool)
    follows[:-1] = at[1:] == at[:-1] + 1
    follows &= together[at + length - 1]
    return at[follows], nodes[follows], at[follows] + length


def _longer(at, nodes, hashes, together, length: int) -> tuple[np.ndarray, np.ndarray]:
    begins, before, last = _pairs(at, nodes, together, length)
    return begins, join_hashes(before, hashes[last])


def _score(a: Column, n: Column, left: Column, right: Column) -> Column:
    """``floor(1000 * a * n / (left * right))`` in whole numbers of up to 38 digits."""
    exact = [value.cast("decimal(19,0)") for value in (a, n, left, right)]
    top = (exact[0] * exact[1]).cast("decimal(34,0)") * F.lit(1000).cast("decimal(4,0)")
    return F.call_function("div", top.cast("decimal(38,0)"), (exact[2] * exact[3]).cast("decimal(38,0)"))


def mine_collocations(
    documents: DataFrame, least_count: int = LEAST_COUNT, most_words: int = MOST_WORDS, top: int = TOP_PHRASES
) -> DataFrame:
    """The ``top`` phrases of each language in ``documents`` (``text``, ``lang``; NULL: ``und``).

    A phrase has 2 to ``most_words`` words of one piece between punctuation and
    occurs at least ``least_count`` times. Cut in two, it scores 1000 times its
    count ``a`` over the count expected from both parts (``l`` and ``r``) among
    all ``n`` words; the cut with the lowest score counts. A phrase that occurs
    only within a longer frequent one is left out. Returns ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``. Texts without words
    add nothing, and no texts give no rows.
    """
    texts = documents.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    texts = texts.filter("text is not null").withColumn("language", F.xxhash64("lang"))
    words = materialise(count_words(texts), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = words.filter(F.col("n") >= least_count)
    levels = [frequent.select("node", "n", "phrase", "lang", F.array("node").alias("words"))]
    held = [Frequent(frequent)]
    for length in range(2, most_words + 1):
        counts = count_phrases(texts, held).filter(F.col("n") >= least_count)
        counts = materialise(counts.mapInArrow(_named, "first long, following long, n long, node long"), "phrase-counts")
        before = levels[-1].select(F.col("node").alias("first"), "lang", "words", F.col("phrase").alias("start"))
        last = levels[0].select(F.col("node").alias("following"), F.col("phrase").alias("end"))
        level = counts.join(before, "first").join(last, "following").select(
            "node", "n", F.concat_ws(" ", "start", "end").alias("phrase"), "lang",
            F.concat("words", F.array("following")).alias("words"),
        )
        levels.append(materialise(level, "phrases"))
        if length < most_words:
            held.append(Frequent(levels[-1]))
    every = levels[0]
    for level in levels[1:]:
        every = every.union(level)
    return _best_phrases(materialise(every, "all-phrases"), totals, top)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each cut of a phrase after its first ``k`` words, the hashes of both parts."""
    for batch in batches:
        rows: list[tuple[int, int, int, int]] = []
        for node, words in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            own = np.array(words, np.int64).view(np.uint64)
            for k in range(1, len(own)):
                rows.append((node, k, *(_phrase_node(part) for part in (own[:k], own[k:]))))
        columns = list(zip(*rows)) if rows else [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names=["node", "k", "left", "right"])


def _phrase_node(words: np.ndarray) -> int:
    node = words[:1]
    for k in range(1, len(words)):
        node = join_hashes(node, words[k : k + 1])
    return int(node.view(np.int64)[0])


def _best_phrases(phrases: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    """Score, filter and rank ``phrases`` (``node``, ``n``, ``phrase``, ``lang``, ``words``), single words included."""
    counts = phrases.select("node", "n")
    candidates = phrases.filter(F.size("words") > 1)
    cuts = materialise(
        candidates.select("node", "words").mapInArrow(_parts, "node long, k long, left long, right long"), "phrase-cuts"
    )
    # A longer phrase holds two that are one word shorter: without its last word, and without its first.
    within = cuts.join(phrases.select("node", "n", F.size("words").alias("size")), "node")
    covered = (
        within.filter("k = size - 1").select(F.col("left").alias("node"), "n")
        .union(within.filter("k = 1").select(F.col("right").alias("node"), "n"))
        .groupBy("node").agg(F.max("n").alias("longer"))
    )
    left = counts.select(F.col("node").alias("left"), F.col("n").alias("l"))
    right = counts.select(F.col("node").alias("right"), F.col("n").alias("r"))
    scored = (
        cuts.join(left, "left").join(right, "right")
        .join(candidates.select("node", "phrase", "lang", F.col("n").alias("a")), "node")
        .join(covered, "node", "left").filter("longer is null or longer < a")
        .join(totals, "lang")
        .withColumn("score", _score(F.col("a"), F.col("total"), F.col("l"), F.col("r")))
        .groupBy("node").agg(F.min(F.struct("score", "k", "lang", "phrase", "a", "l", "r", "total")).alias("best"))
        .select("best.*")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
        .select(
            "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score",
        )
    )


def corpus_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The best phrases of each language of the documents table."""
    return mine_collocations(spark.read.parquet(table_path(source_dir, "documents")))
