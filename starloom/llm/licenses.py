"""License notices in documents, in Spark SQL functions alone.

Texts are read in overlapping windows of words. MinHash bands of the notices
name the runs of words by which a window finds those it may hold. A notice then
counts if the window contains most of its runs, and all those that tell its
license from similar ones. Each band looks among all runs of a window, so that
other notices beside a short one cannot hide it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.fingerprints import with_shingles
from starloom.sources.tables import table_path

_GNU = [
    ("GPL", "GNU General Public License", ["2", "3"]),
    ("LGPL", "GNU Library General Public License", ["2"]),
    ("LGPL", "GNU Lesser General Public License", ["2.1", "3"]),
    ("AGPL", "GNU Affero General Public License", ["3"]),
]
_CREATIVE_COMMONS = [
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]


def _gnu_notices() -> list[tuple[str, str]]:
    """Headers name a family, and most a version too: such a text has both."""
    out = []
    for family, name, versions in _GNU:
        published = f"«{name} as published» by the Free Software Foundation"
        out.append((family, f"under the terms of the {published}"))
        for version in versions:
            license = f"{family}-{version if '.' in version else version + '.0'}"
            out += [
                (license, f"under the «{name}, version {version}»"),
                (license, f"under the «{name} v{version}»"),
                (license, f"{published}, «either version {version} of the License»"),
                (license, f"{published}, «version {version} of the License»"),
            ]
    return out


def _creative_commons_notices() -> list[tuple[str, str]]:
    return [
        (f"CC-{short}-{version}", notice)
        for short, name in _CREATIVE_COMMONS
        for version in ("2.0", "2.5", "3.0", "4.0")
        for notice in (
            f"Licensed under «CC {short} {version}»",
            f"under a «Creative Commons {name} {version}»",
            f"under the «Creative Commons {name} {version}»",
        )
    ]


#: Notices as their licenses or stewards word them; one license may have several.
#: Words in « » tell a license from its neighbours.
NOTICES = [
    *_gnu_notices(),
    *_creative_commons_notices(),
    ("Apache-2.0", "Licensed under the «Apache License, Version 2».0"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", "«names of its contributors may be used to endorse or promote products» derived from this software"),
    ("BSL-1.0", "Distributed under the «Boost Software License, Version 1».0"),
    ("BSL-1.0", "free of charge, to «any person or organization obtaining a copy of the software»"),
    ("0BSD", "this software for any purpose «with or without fee is hereby granted. THE SOFTWARE»"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights"),
    ("CC0-1.0", "Licensed under «CC0 1.0»"),
    ("EPL-1.0", "under the terms of the «Eclipse Public License v1».0"),
    ("EPL-2.0", "under the terms of the «Eclipse Public License v2».0"),
    ("EPL-2.0", "under the terms of the «Eclipse Public License 2».0"),
    ("ISC", "this software for any purpose «with or without fee is hereby granted, provided that» the above"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to «any person obtaining a copy of this software»"),
    ("MPL-1.1", "are subject to the «Mozilla Public License Version 1.1»"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the «Mozilla Public License, v. 2».0"),
    ("OFL-1.1", "licensed under the «SIL Open Font License, Version 1.1»"),
    ("Unlicense", "This is «free and unencumbered software released into the public domain»"),
    ("Zlib", "must not claim that you wrote the original software"),
    ("reserved", "All rights reserved"),
]
#: Notices are short, so three words make a run.
RUN_WORDS = 3
CONTAINED_SHARE = 0.75
#: A band misses a notice with a quarter of its runs changed one time in four, all 16 almost never.
BANDS = 16
MOST_NOTICES = 10_000
_BETWEEN = r"[^\p{L}\p{N}]+"
_TELLING = "«([^»]+)»"


def _notice_runs(notices: DataFrame, run_words: int) -> tuple[list, int]:
    """Each notice's runs and telling runs, and the most runs of any. At most ``MOST_NOTICES`` notices."""
    phrase = F.explode_outer(F.regexp_extract_all("notice", F.lit(_TELLING), 1)).alias("phrase")
    phrases = with_shingles(notices.select("license", "notice", phrase), "phrase", "telling", run_words, _BETWEEN)
    marked = phrases.groupBy("license", "notice").agg(F.flatten(F.collect_list("telling")).alias("telling"))
    rows = with_shingles(marked, "notice", "runs", run_words, _BETWEEN)
    found = (
        rows.select(
            "license", F.sort_array(F.array_distinct("runs")).alias("runs"),
            F.sort_array(F.array_intersect("telling", "runs")).alias("telling"),
        )
        .filter(F.size("runs") > 0).distinct().limit(MOST_NOTICES + 1).collect()
    )
    if len(found) > MOST_NOTICES:
        raise ValueError(f"more than {MOST_NOTICES} notices")
    found = sorted((row["license"] or "", row["runs"], row["telling"]) for row in found)
    return found, max((len(runs) for _, runs, _ in found), default=0)


def scan_licenses(
    documents: DataFrame,
    notices: DataFrame,
    run_words: int = RUN_WORDS,
    contained_share: float = CONTAINED_SHARE,
    bands: int = BANDS,
) -> DataFrame:
    """Licenses whose notices (``license``, ``notice``) stand in ``documents``.

    Returns ``doc_id``, ``license``, ``contained`` (largest share of a notice's
    runs in one window) and ``windows``. Case and punctuation do not count.
    NULL and empty texts hold no notice; repeated rows of one id are reported
    once. Notices under ``run_words`` words are found only as a whole text. Words
    of a notice in « », ``run_words`` or more, must all stand in the document.
    """
    spark = documents.sparkSession
    found, longest = _notice_runs(notices, run_words)
    table = spark.createDataFrame(
        [(k, *notice) for k, notice in enumerate(found)],
        "notice long, license string, runs array<long>, telling array<long>",
    )
    every = F.array(*[F.lit(run).cast("long") for run in sorted({r for _, runs, _ in found for r in runs})])
    every = every.cast("array<long>")

    def smallest(salt: Column) -> Column:
        ranked = F.transform("runs", lambda run: F.struct(F.xxhash64(run, salt), run.alias("run")))
        return F.array_min(ranked).getField("run")

    salts = [F.xxhash64(F.lit(k), F.lit("band")) for k in range(bands)]
    banded = table.select("*", F.explode(F.array_distinct(F.array(*map(smallest, salts)))).alias("run"))

    # A window holds twice the longest notice and begins every half window.
    step = max(longest, 1)
    hits = F.filter(
        F.transform("_runs", lambda run, i: F.struct(F.floor(i / step).alias("part"), run.alias("run"))),
        lambda hit: F.array_contains("_shared", hit.getField("run")),
    )
    parts = F.transform("_hits", lambda hit: hit.getField("part"))
    in_window = F.filter(
        "_hits",
        lambda hit: (hit.getField("part") == F.col("window"))
        | (hit.getField("part") == F.col("window") + 1),
    )
    windows = (
        with_shingles(documents.select(F.col("doc_id").cast("long"), "text"), "text", "_runs", run_words, _BETWEEN)
        .withColumn("_shared", F.array_intersect("_runs", every))
        # Not a filter: pushed below the hashing, it would repeat that for every word.
        .select("doc_id", F.when(F.size("_shared") > 0, hits).alias("_hits"))
        .select(
            "doc_id", "_hits",
            F.explode_outer(F.array_union(parts, F.transform(parts, lambda part: part - 1))).alias("window"),
        )
        .filter("window is not null")
        .select(
            "doc_id", "window",
            F.array_distinct(F.transform(in_window, lambda hit: hit.getField("run"))).alias("held"),
        )
    )
    share = F.size(F.array_intersect("held", "runs")) / F.size("runs")
    return (
        windows.withColumn("run", F.explode("held"))
        .join(F.broadcast(banded), "run")
        .withColumn("contained", share)
        .filter((F.col("contained") >= contained_share) & (F.size(F.array_except("telling", "held")) == 0))
        .groupBy("doc_id", "license")
        .agg(F.max("contained").alias("contained"), F.count_distinct("window").alias("windows"))
    )


def corpus_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """License notices in the documents table."""
    return scan_licenses(
        spark.read.parquet(table_path(source_dir, "documents")),
        spark.createDataFrame(NOTICES, "license string, notice string"),
    )
