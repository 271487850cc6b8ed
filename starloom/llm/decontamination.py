"""Documents that contain benchmark items, found by greedy string tiling.

Runs of shared words are found through the hashes of all five-word runs. From
them the longest match is marked first, then the longest among the words still
free, and so on. The share of an item's words under such tiles shows a leak
even if its sentences stand in another order.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.words import PUNCTUATION, shingle_hashes, slices
from starloom.sources.tables import table_path

#: Fewest words of a tile, and the share of an item under tiles that makes a leak.
TILE_WORDS = 5
LEAKED_SHARE = 0.6
#: Characters of benchmark text that one pass over the documents looks for.
BLOCK_CHARS = 20_000_000
#: Letters of scripts without spaces between words, or else punctuation of these scripts.
_UNSPACED = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\x{30FC}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
    r"|[\x{3000}-\x{3003}\x{3008}-\x{3020}\x{30FB}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}]"
)


def _spaced(texts: pa.Array) -> pa.Array:
    """The texts with each letter of a script without spaces as a word of its own."""
    return pc.replace_substring_regex(texts, _UNSPACED, r" \1 ")


def greedy_tiles(
    in_item: np.ndarray, in_text: np.ndarray, width: int
) -> list[tuple[int, int, int]]:
    """Non-overlapping matches (item word, text word, words), longest first.

    ``in_item`` and ``in_text`` are the places where the same ``width`` words
    begin in both. Ties go to the earlier place in the item, then in the text.
    """
    order = np.lexsort((in_item, in_text - in_item))
    item, text = in_item[order], in_text[order]
    breaks = np.flatnonzero((np.diff(item) != 1) | (np.diff(text) != 1)) + 1
    begins = np.concatenate([[0], breaks])
    lengths = np.diff(np.concatenate([begins, [len(item)]])) + width - 1
    queue = list(zip((-lengths).tolist(), item[begins].tolist(), text[begins].tolist()))
    heapq.heapify(queue)
    base = int(text.min())
    item_used = np.zeros(int(item.max()) + width, bool)
    text_used = np.zeros(int(text.max()) + width - base, bool)
    tiles = []
    while queue:
        length, i, t = heapq.heappop(queue)
        length = -length
        used = item_used[i : i + length] | text_used[t - base : t - base + length]
        if not used.any():
            item_used[i : i + length] = text_used[t - base : t - base + length] = True
            tiles.append((i, t, length))
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[True], used, [True]]).astype(np.int8)))
        for low, high in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if high - low >= width:
                heapq.heappush(queue, (low - high, i + low, t + low))
    return tiles


@dataclass
class _Leak:
    row: int
    item: int
    share: float
    tiles: int
    longest: int


class BenchmarkIndex:
    """All runs of ``width`` words of the items, by hash."""

    def __init__(self, texts: list[str | None], width: int, share: float):
        self.width, self.share = width, share
        hashes, items, places, self.words = [], [], [], []
        for _, words in slices(_spaced(pa.array(texts, pa.string())), PUNCTUATION):
            found, first = shingle_hashes(words, width)
            for k, count in enumerate(np.diff(words.first).tolist()):
                if count >= width:
                    hashes.append(found[first[k] : first[k + 1]])
                    items.append(np.full(len(hashes[-1]), len(self.words)))
                    places.append(np.arange(len(hashes[-1])))
                self.words.append(count)
        joined = np.concatenate([np.zeros(0, np.uint64), *hashes])
        order = np.argsort(joined, kind="stable")
        self.hashes = joined[order]
        self.items = np.concatenate([np.zeros(0, np.int64), *items])[order]
        self.places = np.concatenate([np.zeros(0, np.int64), *places])[order]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.hashes >> np.uint64(44)] = True

    def leaks(self, texts: pa.Array) -> Iterator[_Leak]:
        for low, words in slices(_spaced(texts), PUNCTUATION):
            hashes, first = shingle_hashes(words, self.width)
            at = np.flatnonzero(self.seen[hashes >> np.uint64(44)])
            left = np.searchsorted(self.hashes, hashes[at], side="left")
            times = np.searchsorted(self.hashes, hashes[at], side="right") - left
            if not times.sum():
                continue
            entry = np.repeat(left, times) + np.arange(times.sum()) - np.repeat(
                np.cumsum(times) - times, times
            )
            at = np.repeat(at, times)
            row = np.searchsorted(first, at, side="right") - 1
            item, place = self.items[entry], self.places[entry]
            order = np.lexsort((item, row))
            row, item, place, at = row[order], item[order], place[order], at[order]
            cuts = np.flatnonzero((np.diff(row) != 0) | (np.diff(item) != 0)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(row)]):
                total = self.words[item[a]]
                # Tiles cover no more words than the shared runs do.
                if min(total, (b - a) * self.width) < self.share * total:
                    continue
                tiles = greedy_tiles(place[a:b], at[a:b] - first[row[a]], self.width)
                covered = sum(length for _, _, length in tiles)
                if covered >= self.share * total:
                    yield _Leak(
                        low + int(row[a]), int(item[a]), covered / total, len(tiles), tiles[0][2]
                    )


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list]:
    """The items in parts of about ``block_chars`` characters, one part on the driver at a time."""
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = size // block_chars + 1
    for part in range(parts):
        chosen = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        yield chosen.select(F.col("item_id").cast("long"), "text").orderBy("item_id", "text").collect()


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    tile_words: int = TILE_WORDS,
    leaked_share: float = LEAKED_SHARE,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Pairs of a document and a benchmark item whose words it covers to ``leaked_share``.

    Words are compared without case and punctuation; in scripts without spaces
    each letter counts as a word. Returns ``doc_id``,
    ``item_id``, ``coverage``, ``tiles`` and ``longest_tile`` (words). NULL and
    empty texts, and items under ``tile_words`` words, match nothing. Repeated
    documents or items give repeated pairs.
    """
    schema = pa.schema(
        [("doc_id", pa.int64()), ("item_id", pa.int64()), ("coverage", pa.float64()),
         ("tiles", pa.int32()), ("longest_tile", pa.int32())]
    )
    columns = "doc_id long, item_id long, coverage double, tiles int, longest_tile int"
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    found = None
    for items in _blocks(benchmark, block_chars):
        index = BenchmarkIndex([item["text"] for item in items], tile_words, leaked_share)
        names = [item["item_id"] for item in items]

        def search(batches, index=index, names=names):
            for batch in batches:
                doc_ids = batch.column(0)
                rows = [
                    (doc_ids[x.row].as_py(), names[x.item], x.share, x.tiles, x.longest)
                    for x in index.leaks(batch.column(1))
                ]
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(schema.names, row)) for row in rows], schema=schema
                )

        pairs = documents.mapInArrow(search, columns)
        found = pairs if found is None else found.unionAll(pairs)
    return found


def drop_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    tile_words: int = TILE_WORDS,
    leaked_share: float = LEAKED_SHARE,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """The documents, with all their columns, that ``find_leaks`` pairs with no item."""
    for items in _blocks(benchmark, block_chars):
        index = BenchmarkIndex([item["text"] for item in items], tile_words, leaked_share)

        def clean(batches, index=index):
            for batch in batches:
                keep = np.ones(len(batch), bool)
                keep[[leak.row for leak in index.leaks(batch.column("text"))]] = False
                yield batch.filter(pa.array(keep))

        documents = documents.mapInArrow(clean, documents.schema)
    return documents


def leaked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leaks of the benchmark table's items into the documents table."""
    return find_leaks(
        spark.read.parquet(table_path(source_dir, "documents")),
        spark.read.parquet(table_path(source_dir, "benchmark")),
    )
