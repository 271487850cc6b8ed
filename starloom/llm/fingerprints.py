"""Document fingerprints by one-permutation MinHash, in Spark SQL functions alone.

Every run of five words is hashed once. The top bits of a hash name a bin, and
each bin keeps its smallest hash. A bin without any borrows from a full bin: it
tries a few bins in an order of its own, then takes the one that a hash of both
numbers ranks first (optimal densification). Equal bins so stay as likely as
the texts are similar. Only the lowest eight bits of
each bin are stored; chance matches among those are subtracted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.sources.tables import table_path

SHINGLE_WORDS = 5
BIN_BITS = 7
STORED_BITS = 8
WHITE_SPACE = r"[\x20\x09-\x0D]+"
_RANGES_PER_PARTITION = 8
_TRIES = 4


def with_shingles(
    rows: DataFrame, text: str, out: str, width: int = SHINGLE_WORDS, between: str = WHITE_SPACE
) -> DataFrame:
    """Add ``out``: hashes of all runs of ``width`` words of the column ``text``.

    A shorter text is one run, and an empty or NULL one has none. Words are
    lower-cased and cut at the pattern ``between``. Every step is a column of its own:
    a lambda would otherwise evaluate the earlier steps anew for each word.
    """
    words, hashed = f"_words_{out}", f"_hashed_{out}"
    split = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), between)
    runs = F.transform(
        F.slice(hashed, 1, F.greatest(F.size(hashed) - (width - 1), F.lit(0))),
        lambda h, i: F.xxhash64(h, *(F.get(hashed, i + k) for k in range(1, width))),
    )
    return (
        rows.withColumn(words, F.array_remove(split, ""))
        .withColumn(hashed, F.transform(words, lambda w: F.xxhash64(w)))
        .withColumn(
            out,
            F.when(F.size(hashed) >= width, runs)
            .when(F.size(hashed) > 0, F.array(F.xxhash64(F.array_join(words, " "))))
            .otherwise(F.array().cast("array<bigint>")),
        )
        .drop(words, hashed)
    )


def with_fingerprint(
    rows: DataFrame, text: str, out: str, bin_bits: int = BIN_BITS
) -> DataFrame:
    """Add the column ``out``: one stored byte for each bin, as an array.

    A text without words has an empty array. Equal texts have equal fingerprints.
    """
    steps = ("runs", "ordered", "bins", "known", "full")
    runs, ordered, bins, known, full = (f"_{step}_{out}" for step in steps)
    shift = 64 - bin_bits
    half, largest = 1 << (bin_bits - 1), (1 << shift) - 1
    number = lambda h: F.shiftright(h, shift)
    is_empty = lambda h: h.bitwiseAND(largest) == largest
    # The largest hash of every bin: what stays first in a bin if the text has none there.
    ends = F.array(*[F.lit((k << shift) | largest).cast("long") for k in range(-half, half)])
    first = F.filter(
        ordered,
        lambda h, i: (i == 0) | (number(h) != number(F.get(ordered, F.greatest(i - 1, F.lit(0))))),
    )

    def stored(h: Column, i: Column) -> Column:
        tried = [
            F.get(known, F.pmod(F.xxhash64(i, F.lit(k)), F.lit(2 * half)).cast("int"))
            for k in range(_TRIES)
        ]
        ranked = F.array_min(
            F.transform(full, lambda g: F.struct(F.xxhash64(i, number(g)), g.alias("hash")))
        )
        picked = F.coalesce(F.get(known, i), *tried, ranked.getField("hash"))
        return picked.bitwiseAND((1 << STORED_BITS) - 1).cast("short")

    return (
        with_shingles(rows, text, runs)
        .withColumn(ordered, F.sort_array(F.concat(runs, ends)))
        .withColumn(bins, first)
        .withColumn(known, F.transform(bins, lambda h: F.when(~is_empty(h), h)))
        .withColumn(full, F.filter(known, lambda h: h.isNotNull()))
        .withColumn(
            out,
            F.when(F.size(full) == 0, F.array().cast("array<smallint>"))
            .otherwise(F.transform(known, stored)),
        )
        .drop(runs, ordered, bins, known, full)
    )


def packed(fingerprint: Column) -> Column:
    """The stored bytes as a string of two hexadecimal digits each."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda b: F.lpad(F.hex(b), 2, "0")), ""))


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of common shingles (0 to 1), corrected for chance matches.

    Two texts without words are alike; a text without words is unlike any other.
    """
    same = F.size(F.filter(F.zip_with(one, other, lambda a, b: a == b), lambda equal: equal))
    chance = 1 / (1 << STORED_BITS)
    share = (same / F.size(one) - chance) / (1 - chance)
    return (
        F.when((F.size(one) == 0) & (F.size(other) == 0), 1.0)
        .when((F.size(one) == 0) | (F.size(other) == 0) | other.isNull(), 0.0)
        .otherwise(F.greatest(share, F.lit(0.0)))
    )


def with_next(documents: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>``: the value of the next row by ``doc_id``; the first follows the last.

    The ids are cut into ranges, and each range gets a copy of the row that
    follows it. Every window then holds one range, and rows move once.
    """
    spark = documents.sparkSession
    ranges = _RANGES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    lowest = -(1 << 63)
    rows = documents.withColumn("_place", F.coalesce(F.col("doc_id").cast("long"), F.lit(lowest)))
    shares = [k / ranges for k in range(ranges)]
    starts = sorted(
        set(rows.agg(F.percentile_approx("_place", shares, 20 * ranges)).first()[0] or [])
        | {row[0] for row in rows.agg(F.min("_place")).collect() if row[0] is not None}
    )
    if not starts:
        return rows.withColumns({f"next_{c}": F.col(c) for c in columns}).drop("_place")
    cuts = F.array(*[F.lit(start).cast("long") for start in starts])
    number = F.size(F.filter(cuts, lambda start: start <= F.col("_place"))) - 1
    rows = rows.withColumn("_range", number)
    heads = rows.filter(F.col("_place").isin(starts)).withColumn(
        "_range", F.when(F.col("_range") == 0, len(starts) - 1).otherwise(F.col("_range") - 1)
    )
    in_order = Window.partitionBy("_range").orderBy("_copy", "_place", *columns)
    both = rows.withColumn("_copy", F.lit(0)).unionByName(heads.withColumn("_copy", F.lit(1)))
    return (
        both.withColumns({f"next_{c}": F.lead(c).over(in_order) for c in columns})
        .filter("_copy = 0")
        .drop("_copy", "_range", "_place")
    )


def fingerprint_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint each document and an edited copy that ends with the next one's beginning.

    The last quarter of the text gives way to as many characters of the next
    document (by id; the first follows the last). The result shows how alike the
    fingerprints of the text and its copy are, and those of the text and the
    next one.
    """
    documents = spark.read.parquet(table_path(source_dir, "documents")).select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    )
    rows = with_next(with_fingerprint(documents, "text", "print"), ["text", "print"])
    quarter = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(
        F.substring(F.col("text"), F.lit(1), F.length("text") - quarter),
        F.substring(F.col("next_text"), F.lit(1), quarter),
    )
    rows = with_fingerprint(rows.withColumn("edited", edited), "edited", "edited_print")
    return rows.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        packed(F.col("print")).alias("fingerprint"),
        packed(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )
