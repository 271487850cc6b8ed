"""Shards of nearly equal bytes that keep equal texts together.

Longest-processing-time scheduling puts groups, largest first, on the least
loaded shard. The scheduler never sees every group: those too small to matter
alone are first hashed into a fixed number of bundles, and only the bundles
and the few large groups go through its heap, at any size of the corpus.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.sources.tables import table_path

SHARDS = 16
BUNDLES_PER_SHARD = 512


def longest_first(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """Schedule items on ``shards`` machines; equal sizes go by their key."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for key, size in sorted(sizes.items(), key=lambda item: (-item[1], item[0])):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        placed[key] = shard
    return placed


def shard_documents(
    documents: DataFrame, shards: int = SHARDS, bundles_per_shard: int = BUNDLES_PER_SHARD
) -> DataFrame:
    """Give each document (``doc_id``, ``text``) a shard and a gapless slot in it.

    Returns ``doc_id``, ``size`` (bytes of the text plus 1), ``text_crc32``,
    ``shard`` and ``slot``. Equal texts share a shard, and NULL texts count as
    empty ones. A group with over a bundle's share of all bytes is scheduled
    alone; there are at most ``shards * bundles_per_shard`` such groups, and as
    many bundles. Slots follow a hash of the id, so no shard is numbered in
    one task. Repeated rows and NULL ids each get a slot.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("_text"),
    )
    bundles = shards * bundles_per_shard
    bundle = F.pmod("_text", F.lit(bundles))
    groups = rows.groupBy("_text").agg(F.sum("size").alias("size"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    large = F.col("size") > total / bundles
    # Bundles have the keys 0 to bundles - 1; large groups follow.
    items = (
        groups.groupBy(F.when(large, F.col("_text")).alias("_text"), bundle.alias("bundle"))
        .agg(F.sum("size").alias("size"))
        .collect()
    )
    loads = {item["bundle"]: item["size"] for item in items if item["_text"] is None}
    alone = {bundles + k: item for k, item in enumerate(
        sorted((item for item in items if item["_text"] is not None), key=lambda x: x["_text"])
    )}
    placed = longest_first(loads | {key: item["size"] for key, item in alone.items()}, shards)
    of_bundle = spark.createDataFrame(
        [(key, placed[key]) for key in loads], "_bundle long, _usual int"
    )
    of_group = spark.createDataFrame(
        [(item["_text"], placed[key]) for key, item in alone.items()], "_text long, _own int"
    )
    sharded = (
        rows.withColumn("_bundle", bundle)
        .join(F.broadcast(of_bundle), "_bundle", "left")
        .join(F.broadcast(of_group), "_text", "left")
        .withColumn("shard", F.coalesce("_own", "_usual"))
    )
    return _with_slots(sharded).select("doc_id", "size", "text_crc32", "shard", "slot")


def _with_slots(sharded: DataFrame) -> DataFrame:
    """Number each shard's rows from 0: a row's place in its part plus the parts before."""
    parts = int(sharded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(parts))
    sharded = sharded.withColumn("_part", part)
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sharded.groupBy("shard", "_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("shard", "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    )
    order = Window.partitionBy("shard", "_part").orderBy("doc_id", "text_crc32", "size", "_text")
    return (
        sharded.withColumn("_place", F.row_number().over(order))
        .join(F.broadcast(offsets), ["shard", "_part"])
        .withColumn("slot", (F.col("_before") + F.col("_place") - 1).cast("long"))
    )


def shard_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shards of the documents table, balanced by bytes."""
    documents = spark.read.parquet(table_path(source_dir, "documents"))
    return shard_documents(documents).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
