"""Similarity join of documents on their sets of word n-grams, exact at any skew.

Sets are joined step by step, and joined sets are never compared again:

1. Twice, sets that agree on one token (the smallest, then the largest hash) meet
   in blocks of bounded size. This joins groups of near copies, however large.
2. Two sets with a Jaccard similarity of at least p percent share a token among
   the rarest few of each (the prefix). So all sets that share a prefix token
   meet, unless they are joined already.

Where sets meet, signature trees over their bitmaps find clusters that may be
similar. The token sets of a cluster then go to one task, which compares them
exactly. Tasks return what belongs together, not pairs, so a group of any
similarity costs rows in proportion to its size.

Rarity comes from a table of counts with a fixed number of bins. Any order of
tokens gives exact results; a good one keeps tokens that many documents share
out of the prefixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.llm.signature_tree import BITMAP_BITS, bitmap, join_similar_rows, own_bitmaps
from starloom.llm.words import mix, shingle_hashes, slices
from starloom.sources.sinks import materialise
from starloom.sources.tables import table_path

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
_COUNT_BITS = 18
_COUNT_PARTS = 256
_SALTS = 64
#: Sets, and tokens of them, that one task compares at once; larger groups are dealt out in blocks.
_BLOCK = 2048
_BLOCK_TOKENS = 1_000_000
#: Of larger sets a bitmap shows a sample. It must reach two thirds of the similarity: for
#: similar sets (75 %) that fails with a chance below 2**-64, like two equal hashes.
_VIEW_TOKENS = 1024


def _sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    for _, words in slices(texts):
        hashes, first = shingle_hashes(words, width)
        for low, high in zip(first[:-1].tolist(), first[1:].tolist()):
            yield np.unique(hashes[low:high])


def _node(tokens: np.ndarray) -> int:
    """A signed 64-bit name of a set; equal sets have equal names."""
    places = mix(np.arange(len(tokens), dtype=np.uint64))
    return int(mix(np.sum(mix(tokens ^ places), keepdims=True)).astype(np.int64)[0])


def _views(tokens: np.ndarray, percent: int) -> list[dict]:
    """Bitmaps of a set: of all its tokens, or of a sample if there are many.

    View ``v`` holds one token in ``2**v`` of sets with up to ``_VIEW_TOKENS * 2**v``.
    A set that could be similar to a longer one of the next view is in that one too.
    """
    views, view = [], max(0, (len(tokens) - 1) // _VIEW_TOKENS).bit_length()
    last = max(0, (100 * len(tokens) // percent - 1) // _VIEW_TOKENS).bit_length()
    for v in range(view, last + 1):
        sample = tokens[(tokens >> np.uint64(32)) & np.uint64((1 << v) - 1) == 0]
        views.append({"view": v, "seen": len(sample), "bits": bitmap(sample)})
    return views


def _describe(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """A row for each document, and the token counts of each task in rows with a ``part``."""
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("node", pa.int64()),
         ("views", pa.list_(pa.struct([("view", pa.int32()), ("seen", pa.int64()), ("bits", pa.binary())]))),
         ("least", pa.int64()), ("most", pa.int64()), ("text_key", pa.int64()),
         ("part", pa.int32()), ("counts", pa.binary())]
    )

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _COUNT_BITS, np.int64)
        for batch in batches:
            rows = []
            for tokens in _sets(batch.column(1), width):
                if len(tokens):
                    rows.append((len(tokens), _node(tokens), _views(tokens, percent), *tokens[[0, -1]].view(np.int64).tolist()))
                else:
                    rows.append((0, None, None, None, None))
                np.add.at(counts, tokens >> np.uint64(64 - _COUNT_BITS), 1)
            described = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(values, field.type) for values, field in zip(described, list(schema)[1:])),
                 batch.column(2), pa.nulls(len(rows), pa.int32()), pa.nulls(len(rows), pa.binary())],
                schema=schema,
            )
        parts = [part.tobytes() for part in np.split(counts, _COUNT_PARTS)]
        none = [pa.nulls(_COUNT_PARTS, field.type) for field in list(schema)[:7]]
        yield pa.RecordBatch.from_arrays(
            [*none, pa.array(range(_COUNT_PARTS), pa.int32()), pa.array(parts, pa.binary())], schema=schema
        )

    return documents.withColumn("text_key", F.xxhash64("text")).mapInArrow(
        describe,
        "doc_id long, n_shingles long, node long,"
        " views array<struct<view: int, seen: long, bits: binary>>, least long, most long,"
        " text_key long, part int, counts binary",
    )


def _token_levels(described: DataFrame) -> np.ndarray:
    """How far the documents of each bin of tokens exceed the usual number (0: not at all)."""

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), np.int64) for x in rows.column("counts"))
        return pa.table({"part": rows.column("part")[:1].cast(pa.int32()), "counts": [total.tobytes()]})

    parts = (
        described.filter("part is not null").select("part", "counts")
        .groupBy("part").applyInArrow(add, "part int, counts binary").collect()
    )
    if not parts:
        return np.zeros(1 << _COUNT_BITS, np.uint8)
    counts = np.concatenate([np.frombuffer(row["counts"], np.int64) for row in sorted(parts)])
    usual = float(np.median(counts))
    above = counts - usual - 8 * np.sqrt(usual) - 8
    return np.where(above > 0, np.log2(np.maximum(above, 1)) + 1, 0).astype(np.uint8)


def _prefixes(documents: DataFrame, levels: np.ndarray, width: int, percent: int) -> DataFrame:
    """Prefix tokens of each set. Common tokens are dealt out by ``salt`` as well."""

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            tokens, nodes, sizes = [], [], []
            for own in _sets(batch.column(0), width):
                if not len(own) or (node := _node(own)) in seen:
                    continue
                seen.add(node)
                length = len(own) - -(-percent * len(own) // 100) + 1
                level = levels[own >> np.uint64(64 - _COUNT_BITS)]
                chosen = own[np.argsort(level, kind="stable")[:length]] if level.any() else own[:length]
                tokens.append(chosen)
                nodes.append(node)
                sizes.append(len(chosen))
            if not tokens:
                continue
            token, node = np.concatenate(tokens), np.repeat(np.array(nodes, np.int64), sizes)
            common = levels[token >> np.uint64(64 - _COUNT_BITS)] > 0
            salt = np.where(common, node % _SALTS + 1, 0).astype(np.int8)
            for at in range(0, len(token), 200_000):
                cut = slice(at, at + 200_000)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(token[cut].view(np.int64)), pa.array(node[cut]), pa.array(salt[cut])],
                    names=["token", "node", "salt"],
                )

    return documents.select("text").mapInArrow(prefixes, "token long, node long, salt byte")


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by token and node, the distinct ones whose token has another node.

    Rows of common tokens (with a salt) pass, since their others may be elsewhere.
    """
    held = np.zeros((3, 0), np.int64)
    held_shared = False
    for batch in batches:
        new = np.stack([column.to_numpy(zero_copy_only=False).astype(np.int64) for column in batch.columns])
        rows = np.concatenate([held, new], axis=1)
        if rows.shape[1] > 1:
            fresh = np.ones(rows.shape[1], bool)
            fresh[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
            rows = rows[:, fresh]
        same = rows[0, 1:] == rows[0, :-1]
        shared = np.zeros(rows.shape[1], bool)
        shared[1:] |= same
        shared[:-1] |= same
        if rows.shape[1]:
            shared[0] |= held_shared and held.shape[1] > 0
            keep = (shared | (rows[2] > 0))[:-1]
            held, held_shared = rows[:, -1:], bool(shared[-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[0, :-1][keep]), pa.array(rows[1, :-1][keep])], names=["token", "node"]
            )
    if held.shape[1] and (held_shared or held[2, 0] > 0):
        yield pa.RecordBatch.from_arrays([pa.array(held[0]), pa.array(held[1])], names=["token", "node"])


def _in_cells(rows: DataFrame, group: str, weight: Column, most: int) -> DataFrame:
    """Rows of groups with several components, one for each ``cell`` in which they meet others.

    Groups over ``most`` in weight are cut into blocks. The blocks of a group's
    heaviest component meet those of other components only, so a few sets that
    stand apart from a large component don't multiply its rows.
    """
    totals = (
        rows.groupBy(group, "component").agg(F.sum(weight).alias("weight"))
        .groupBy(group).agg(
            F.max(F.struct("weight", "component")).alias("main"),
            F.sum("weight").alias("weight"), F.count(F.lit(1)).alias("components"),
        )
        .filter("components > 1")
        .select(
            group, F.col("main.component").alias("main"),
            F.ceil(F.col("main.weight") / most).alias("wide"),
            F.ceil((F.col("weight") - F.col("main.weight")) / most).alias("high"),
        )
    )
    own, wide, high, zero = F.col("own"), F.col("wide"), F.col("high"), F.lit(0).cast("long")
    is_main = F.col("component") == F.col("main")
    others = F.sequence(zero, high - 1)
    cells = F.when(is_main, F.transform(others, lambda k: own * high + k)).otherwise(
        F.concat(
            F.transform(F.sequence(zero, wide - 1), lambda k: k * high + own),
            F.transform(
                F.filter(others, lambda k: k != own),
                lambda k: (wide + F.least(own, k)) * high + F.greatest(own, k),
            ),
        )
    )
    return (
        rows.join(totals, group)
        .withColumn("own", F.pmod(F.xxhash64("node"), F.when(is_main, wide).otherwise(high)))
        .withColumn("cells", cells).drop("main", "wide", "high", "own")
    )


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by their first two columns, cut only between groups of equal ones.

    With each table comes the number of each row's group.
    """
    held: list[pa.RecordBatch] = []
    last = None

    def joined() -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(held)
        one, two = (table.column(k).to_numpy() for k in (0, 1))
        starts = np.ones(len(one), int)
        starts[1:] = (one[1:] != one[:-1]) | (two[1:] != two[:-1])
        return table, np.cumsum(starts)

    for batch in batches:
        if not len(batch):
            continue
        one, two = (batch.column(k).to_numpy() for k in (0, 1))
        if held and last != (one[0], two[0]):
            yield joined()
            held = []
        last = one[-1], two[-1]
        ends = np.flatnonzero((one[1:] != one[:-1]) | (two[1:] != two[:-1])) + 1
        if len(ends):
            held.append(batch.slice(0, int(ends[-1])))
            yield joined()
            held, batch = [], batch.slice(int(ends[-1]))
        held.append(batch)
    if held:
        yield joined()


def _meet(rows: DataFrame, group: str, percent: int, clusters: bool) -> DataFrame:
    """Join the rows of each ``group`` and ``cell`` whose bitmaps allow the similarity.

    With ``clusters``, returns ``node``, ``component`` and ``cluster`` of the
    sets joined with another component. Otherwise returns components (``a``,
    ``b``) that belong together.
    """

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole, numbers in _whole_groups(batches):
            sampled = whole.column("view").to_numpy() > 0
            for mask, least in ((~sampled, percent), (sampled, percent * 2 // 3)):
                if not mask.any():
                    continue
                table, groups = whole.filter(pa.array(mask)), numbers[mask]
                component, seen, node = (table.column(name).to_numpy() for name in ("component", "seen", "node"))
                bits = np.frombuffer(b"".join(table.column("bits").to_pylist()), np.uint64).reshape(len(table), -1)
                first = join_similar_rows(bits, seen, seen, component, groups, least)
                if not clusters:
                    yield _links(component, component[first])
                    continue
                mixed = np.zeros(len(first), bool)
                mixed[first[component != component[first]]] = True
                keep = mixed[first]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node[keep]), pa.array(component[keep]), pa.array(node[first[keep]])],
                    names=["node", "component", "cluster"],
                )

    return (
        rows.withColumn("cell", F.col("cell") * 64 + F.col("view"))
        .select(group, "cell", "component", "seen", "node", "view", "bits")
        .repartition(group, "cell").sortWithinPartitions(group, "cell", "component", "seen")
        .mapInArrow(meet, "node long, component long, cluster long" if clusters else "a long, b long")
    )


def _links(one: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
    """The distinct pairs of different values."""
    pairs = np.unique(np.stack([one, other])[:, one != other], axis=1)
    return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])


def _similar(members: DataFrame, nodes: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Components (``a``, ``b``) of which some sets of one cluster have the similarity.

    ``members`` has ``node``, ``component`` and ``cluster``. Only their
    documents' texts are read again.
    """
    weight = F.greatest("n_shingles", F.lit(_BLOCK_TOKENS // _BLOCK))
    members = members.join(nodes.select("node", "doc_id", "n_shingles"), "node")
    members = _in_cells(members, "cluster", weight, _BLOCK_TOKENS).select(
        F.col("doc_id").alias("owner"), "node", "component", "cluster", "cells"
    )
    owned = documents.join(members, F.coalesce("doc_id", F.lit(0)) == F.col("owner")).select(
        "text", "node", "component", "cluster", "cells"
    )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch.column("node").to_numpy()
            sets = [own if len(own) and _node(own) == node else None for own, node in zip(_sets(batch.column("text"), width), nodes)]
            tokens = pa.array([None if own is None else own.tobytes() for own in sets], pa.binary())
            yield (
                batch.select(["node", "component", "cluster", "cells"]).append_column("tokens", tokens)
                .filter(tokens.is_valid())
            )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, groups in _whole_groups(batches):
            component = table.column("component").to_numpy()
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("tokens")]
            sizes = np.array([len(own) for own in sets])
            bits, described, exact = own_bitmaps(np.concatenate(sets), sizes, groups)

            def confirm(a: np.ndarray, b: np.ndarray) -> np.ndarray:
                common = np.array([len(np.intersect1d(sets[i], sets[j], assume_unique=True)) for i, j in zip(a, b)])
                return (100 + percent) * common >= percent * (sizes[a] + sizes[b])

            first = join_similar_rows(
                bits, sizes, described, component, groups, percent, None if exact else confirm
            )
            yield _links(component, component[first])

    return (
        owned.mapInArrow(build, "node long, component long, cluster long, cells array<long>, tokens binary")
        .select("cluster", F.explode("cells").alias("cell"), "component", "tokens")
        .repartition("cluster", "cell").sortWithinPartitions("cluster", "cell", "component")
        .mapInArrow(compare, "a long, b long")
    )


def _joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (``node``, ``component``) after ``links`` have joined some components."""
    links = materialise(links, "ngram-links")
    if links.isEmpty():
        return labels
    moved = connected_components(links).select(F.col("node").alias("component"), F.col("component").alias("next"))
    return materialise(
        labels.join(moved, "component", "left").select("node", F.coalesce("next", "component").alias("component")),
        "ngram-labels",
    )


def _in_components(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Rows of ``documents`` with the ``component`` of their n-gram set; NULL without words."""
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = materialise(_describe(documents, width, percent), "ngram-sets")
    levels = _token_levels(described)
    described = described.filter("part is null")
    # One document stands for all with the same set.
    nodes = materialise(
        described.filter("node is not null")
        .select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), "node", "n_shingles", "views", "least", "most")
        .dropDuplicates(["node"]),
        "ngram-nodes",
    )
    labels = nodes.select("node", F.col("node").alias("component"))
    views = nodes.select("node", F.inline("views"))

    for token in ("least", "most"):
        keyed = nodes.select("node", F.col(token).alias("token")).join(labels, "node")
        blocks = keyed.groupBy("token").agg(
            F.ceil(F.count(F.lit(1)) / _BLOCK).alias("blocks"), F.min("component").alias("low"), F.max("component").alias("high")
        ).filter("low != high").select("token", "blocks")
        rows = keyed.join(blocks, "token").select(
            "token", "node", "component", F.pmod(F.xxhash64("node", F.lit(token)), "blocks").alias("cell")
        )
        members = _meet(rows.join(views, "node"), "token", percent, clusters=True).distinct()
        members = materialise(members, "ngram-clusters")
        labels = _joined(labels, _similar(members, nodes, documents, width, percent))

    postings = materialise(
        _prefixes(documents, levels, width, percent)
        .repartition("token", "salt").sortWithinPartitions("token", "node")
        .select("token", "node", "salt").mapInArrow(_shared, "token long, node long"),
        "ngram-postings",
    )
    rows = _in_cells(postings.join(labels, "node"), "token", F.lit(1), _BLOCK)
    rows = rows.withColumn("cell", F.explode("cells")).join(views, "node")
    near = materialise(_meet(rows, "token", percent, clusters=False).distinct(), "ngram-near")
    if not near.isEmpty():
        clusters = connected_components(near).select(F.col("node").alias("component"), F.col("component").alias("cluster"))
        labels = _joined(labels, _similar(labels.join(clusters, "component"), nodes, documents, width, percent))
    return described.select("doc_id", "n_shingles", "node", "text_key").join(labels, "node", "left")


def join_similar(
    documents: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT
) -> DataFrame:
    """Group ``documents`` (``doc_id``, ``text``) whose n-gram sets are similar, also over others.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id``
    that links lead to, the own one included) and ``text_key``, a hash of the text. A text with fewer than
    ``width`` words is one n-gram. One without words, or NULL, has none and
    links with nothing. Each repeated row is returned, and rows without an id
    take the component of their group if it has an id.
    """
    named = _in_components(documents, width, percent)
    smallest = named.filter("node is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_key"
    )


def keep_one_of_each(documents: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``documents`` with all their columns, but of each similar group only that with the smallest id.

    Of a group without ids, or with several texts under that id, one stays too, and
    so does one of rows that repeat an id and a text. Texts without words all stay.
    """
    wordless = F.when(F.col("component").isNull(), F.struct("doc_id", "text_key"))
    kept = (
        _in_components(documents, width, percent)
        .groupBy("component", wordless.alias("wordless"))
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key")).alias("first"))
        .select(F.col("first.doc_id").alias("_kept_id"), F.col("first.text_key").alias("_kept_text"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("_kept_id")) & (F.xxhash64("text") == F.col("_kept_text"))
    once = Window.partitionBy("_kept_id", "_kept_text").orderBy("_kept_text")
    return (
        documents.join(kept, same).withColumn("_repeat", F.row_number().over(once))
        .filter("_repeat = 1").select(*documents.columns)
    )


def corpus_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of similar documents in the documents table."""
    return join_similar(spark.read.parquet(table_path(source_dir, "documents"))).drop("text_key")
