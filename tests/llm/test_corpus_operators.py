"""Corpus operators on small made-up rows, odd ones included, against plain versions."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

import corpus_pipeline
from starloom.llm import (
    decontamination, fingerprints, language, licenses, ngram_join, packing, pii, sharding,
    token_counts, toxicity,
)
from starloom.llm.tagger import Tagger
from starloom.llm.tokens import vocabulary_path, word_tokenizer

SCHEMA = "doc_id long, text string, length int, shard string, node string, toxic string"


def _texts() -> list[tuple]:
    rng = random.Random(4)
    words = [f"w{k}" for k in range(400)]
    base = [rng.choice(words) for _ in range(120)]
    rows = [(k, " ".join(base[:k] + ["new"] + base[k + 1 :])) for k in range(0, 120, 10)]
    rows += [(k, " ".join(rng.choice(words) for _ in range(60))) for k in range(200, 210)]
    rows += [(300, None), (301, ""), (302, "One two"), (303, "one  TWO\n"), (304, " \t "), (304, " \t "),
             (None, "no id at all"), (305, "same row"), (305, "same row"), (306, "long " * 30_000), (307, "é ☃ 𝄞 x")]
    return rows


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(*row, 1, "s", "n", "t") for row in _texts()], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return frozenset(tuple(words[k : k + 5]) for k in range(len(words) - 4)) or frozenset([tuple(words)] if words else [])


def test_similar_documents_form_the_components_of_a_full_comparison(documents, nothing):
    rows = [(doc_id, _shingles(text)) for doc_id, text in _texts()]
    group = list(range(len(rows)))
    for a, (_, one) in enumerate(rows):
        for b, (_, other) in enumerate(rows[:a]):
            if one and other and 100 * len(one & other) >= 75 * len(one | other):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    ids = {g: min((d for (d, _), h in zip(rows, group) if h == g and d is not None), default=None) for g in group}
    want = sorted(((d, len(s), ids[g]) for (d, s), g in zip(rows, group)), key=repr)
    got = ngram_join.join_similar(documents).select("doc_id", "n_shingles", "component_id")
    assert sorted(map(tuple, got.collect()), key=repr) == want
    assert ngram_join.join_similar(nothing).count() == 0


def test_one_of_each_similar_group_stays_whatever_its_ids(spark):
    base = [f"w{k}" for k in range(60)]
    near = lambda k: " ".join(base[:k] + ["new"] + base[k + 1 :])
    far = lambda k: " ".join(f"{word}-{k}" for word in base)
    rows = [(1, near(0)), (1, near(59)), (2, near(1)), (None, far(1)), (None, far(1) + " end"), (1, far(2)), (3, ""), (4, None)]
    kept = ngram_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(kept) == 5 and {row.doc_id for row in kept} == {None, 1, 3, 4}
    assert sum(row.text in (near(0), near(59)) for row in kept) == 1


def test_sequences_hold_every_id_once(documents, nothing):
    path = vocabulary_path()
    rows = packing.power_of_two_pieces(documents, path).collect()
    assert all(row.length & (row.length - 1) == 0 and row.length <= 2048 for row in rows)
    assert len({row.sequence_id for row in rows}) == len(rows)
    full = word_tokenizer(path)._full
    for doc_id, text in _texts():
        if doc_id in (304, 305):
            continue
        own = sorted((row.start, row.ids) for row in rows if row.doc_id == doc_id)
        ids = np.frombuffer(b"".join(bytes(ids) for _, ids in own), "<u4").tolist()
        assert ids == [*full.encode(text or "", add_special_tokens=False).ids, 1]
    assert packing.power_of_two_pieces(nothing, path).count() == 0


def test_the_pipeline_writes_sequences_by_length(spark, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    source = data_dir("sf0.001")
    sequences = corpus_pipeline.run(spark, source)
    plain = packing.power_of_two_pieces(spark.read.parquet(f"{source}/documents.parquet"), vocabulary_path())
    assert sequences.dtypes == plain.dtypes and sequences.count() == plain.count()
    of_one_length = sequences.filter("length = 8").select(F.input_file_name().alias("file"), F.length("ids").alias("bytes"))
    assert {("/length=8/" in row.file, row.bytes) for row in of_one_length.collect()} == {(True, 32)}


def test_token_totals_follow_changes_and_count_a_batch_once(spark, scratch_dir):
    schema = "change string, source string, lang string, text string, previous_text string"
    totals, path = token_counts.TokenTotals(spark, scratch_dir), vocabulary_path()
    assert totals.read().count() == 0
    first = spark.createDataFrame(
        [("insert", "a", "en", "one two three", None), ("insert", "a", None, None, None)], schema
    )
    assert totals.apply("1", first, path, "v1")
    assert not totals.apply("1", first, path, "v1")
    second = spark.createDataFrame(
        [("revise", "a", "en", "one", "one two three"), ("delete", "a", None, None, None)], schema
    )
    assert totals.apply("2", second, path, "v1")
    assert [tuple(row) for row in totals.read().collect()] == [("a", "en", "v1", 1, 1)]


def test_shards_are_even_gapless_and_keep_equal_texts_together(documents, nothing):
    rows = sharding.shard_documents(documents, shards=3).collect()
    assert len(rows) == len(_texts())
    for shard in range(3):
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))
    assert len({row.shard for row in rows if row.doc_id in (300, 301)}) == 1
    assert {row.text_crc32 for row in rows if row.doc_id == 302} == {zlib.crc32(b"One two")}
    assert sharding.shard_documents(nothing).count() == 0


def test_fingerprints_estimate_similarity(spark, documents, nothing):
    rows = {
        row.doc_id: row for row in fingerprints.with_next(
            fingerprints.with_fingerprint(documents, "text", "print"), ["text", "print"]
        ).withColumn("near", fingerprints.likeness(F.col("print"), F.col("next_print"))).collect()
    }
    texts = dict(_texts())
    for doc_id, after in ((10, 20), (110, 200), (300, 301), (302, 303), (307, None)):
        one, other = _shingles(texts[doc_id]), _shingles(texts[after])
        exact = len(one & other) / len(one | other) if one | other else 1.0
        assert rows[doc_id].next_text == texts[after]
        assert abs(rows[doc_id].near - exact) < 0.2
    assert fingerprints.with_next(nothing, ["text"]).count() == 0


def test_reordered_benchmark_passages_are_found(spark, documents):
    item = [f"b{k}" for k in range(40)]
    docs = spark.createDataFrame(
        [(1, "x " + " ".join(item[20:] + ["mid"] + item[:20]).upper() + "!"), (2, " ".join(item[:15])), (3, None)],
        "doc_id long, text string",
    )
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "short")], "item_id long, text string")
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert [(row.doc_id, row.item_id, row.coverage, row.tiles) for row in found] == [(1, 7, 1.0, 2)]
    assert [row.doc_id for row in decontamination.drop_leaks(docs, benchmark).collect()] == [2, 3]
    assert decontamination.find_leaks(documents, benchmark.limit(0)).count() == 0


def test_benchmark_items_without_spaces_are_found(spark):
    # Made-up items and documents.
    items = ["秋天的早晨，老人沿着河边慢慢走回村里的小屋。", "ชายชราเดินกลับบ้านริมแม่น้ำในตอนเช้า", "コーヒーを飲みながら、古い手紙を読みました。"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = [(k, f"前文{item.replace('，', ' ')}后文 and more") for k, item in enumerate(items)] + [(9, "今天下雨，我们留在家里。")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert sorted((row.doc_id, row.item_id, row.coverage) for row in found) == [(k, k, 1.0) for k in range(3)]
    assert [row.doc_id for row in decontamination.drop_leaks(docs, benchmark).collect()] == [9]


def test_license_notices_are_found_in_place(spark, documents):
    notices = spark.createDataFrame(licenses.NOTICES, "license string, notice string")
    docs = spark.createDataFrame(
        [(1, "word " * 50 + "Released under the MIT License. " + "word " * 50), (2, "a license of MIT"), (3, None)],
        "doc_id long, text string",
    )
    found = licenses.scan_licenses(docs, notices).collect()
    assert [(row.doc_id, row.license) for row in found] == [(1, "MIT")]
    assert licenses.scan_licenses(documents, notices).count() == 0


def test_similar_licenses_are_told_apart(spark):
    header = "under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License"
    # Made-up documents around the licenses' own wording.
    texts = {
        "This work is licensed under the GNU General Public License, version 2": {"GPL-2.0"},
        "This work is licensed under the GNU General Public License, version 3": {"GPL-3.0"},
        "This work is licensed under the GNU Affero General Public License, version 3": {"AGPL-3.0"},
        header.format("General Public License", "2"): {"GPL", "GPL-2.0"},
        header.format("Affero General Public License", "3"): {"AGPL", "AGPL-3.0"},
        header.format("Lesser General Public License", "2.1"): {"LGPL", "LGPL-2.1"},
        "Licensed under CC BY 4.0": {"CC-BY-4.0"},
        "Licensed under CC BY-NC-SA 4.0": {"CC-BY-NC-SA-4.0"},
        "Licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License": {"CC-BY-SA-3.0"},
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted, provided that the above copyright notice appears in all copies": {"ISC"},
        "This is free and unencumbered software released into the public domain.": {"Unlicense"},
        "All rights reserved. Redistribution and use in source and binary forms, with or without modification, "
        "are permitted. Released under the MIT License": {"reserved", "BSD", "MIT"},
    }
    rows = [(k, "word " * (7 * k) + text + " word" * 20) for k, text in enumerate(texts)]
    notices = spark.createDataFrame(licenses.NOTICES, "license string, notice string")
    every = [(100 + k, notice) for k, (_, notice) in enumerate(licenses.NOTICES)]
    found = {}
    for row in licenses.scan_licenses(spark.createDataFrame(rows + every, "doc_id long, text string"), notices).collect():
        found.setdefault(row.doc_id, set()).add(row.license)
    assert [found.get(k) for k in range(len(texts))] == list(texts.values())
    for k, (license, _) in enumerate(licenses.NOTICES):
        others = found[100 + k] - {license}
        assert license in found[100 + k] and all(license.startswith(other + "-") for other in others)


def test_rules_find_the_same_spans_as_plain_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = random.Random(0)
    # Made-up values, whole and broken.
    parts = ["a", "@", ".", "1", "255", "-", " ", "+", "é", "a.b@c.d", "12.3.4.5", "4111111111111111", "+1 (555) 123-4567"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        found = pii.rule_spans(text)
        assert [(s, e) for s, k, e in found if k == 0] == [m.span() for m in email.finditer(text)]
        assert all(pii.is_valid(pii.KINDS[k], text[s:e]) for s, k, e in found)


def test_redaction_keeps_other_columns_and_nulls(documents):
    rows = pii.redact(documents, Tagger(9)).select("doc_id", "text", "node").collect()
    assert len(rows) == len(_texts())
    assert [row.text for row in rows if row.doc_id == 300] == [None]


def test_languages_of_held_out_documents(spark, nothing, documents):
    source = data_dir("sf0.01")
    truth = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "lang")
    rows = language.corpus_languages(spark, source).join(truth, "doc_id").filter("held_out").collect()
    assert np.mean([row.lang == row.lang_pred for row in rows]) > 0.98
    assert {row.lang_pred for row in language.identify_languages(documents, None).collect()} == {"und"}
    assert language.fit_languages(nothing.withColumn("lang", F.lit("en")), vocabulary_path(name=language.PIECE_VOCABULARY)) is None


def test_a_language_with_few_documents_keeps_its_words(spark):
    rows = [("en", "the small house and the old tree")] * 50 + [("de", "der kleine Baum und das alte Haus")]
    labelled = spark.createDataFrame(rows, "lang string, text string")
    model = language.fit_languages(labelled, vocabulary_path(name=language.PIECE_VOCABULARY), sample_words=6)
    assert model.languages == ["de", "en"]
    found = language.identify_languages(labelled.distinct(), model).collect()
    assert all(row.lang == row.lang_pred for row in found)


def test_unlabelled_documents_pass_the_language_stage(spark, documents):
    unlabelled = documents.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(spark, unlabelled, "")
    with_letters = [doc_id for doc_id, text in _texts() if re.search(r"[^\W\d_]", text or "")]
    assert kept.columns == unlabelled.columns
    assert sorted((row.doc_id for row in kept.collect()), key=repr) == sorted(with_letters, key=repr)


def test_toxic_words_are_learned(spark):
    rng = random.Random(1)
    words = [f"{a}{b}" for a in "bcdfg" for b in ("an", "el", "or", "un")]
    text = lambda toxic: " ".join(rng.choice(words) for _ in range(30)) + (" slur" if toxic else "")
    rows = [(k, text(k % 4 == 0), int(k % 4 == 0)) for k in range(600)] + [(900, None, 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.filter("doc_id < 400"), table.select("doc_id", "toxic"), None)
    scores = {row.doc_id: row.toxicity for row in toxicity.score_toxicity(table, model).collect()}
    right = [(scores[k] >= toxicity.DECISION) == bool(toxic) for k, _, toxic in rows if k >= 400]
    assert np.mean(right) > 0.95
    assert toxicity.fit_toxicity(table, table.select("doc_id", F.lit(0).alias("toxic")), None) is None


def test_toxicity_is_learned_from_all_labelled_texts(spark):
    """Few texts that training starts with do not decide which words are known. The texts are made up for the test."""
    text = lambda k: f"some words of text{k % 7} number{k % 9}" + (" slur" if k % 4 == 0 else "") + (" seldom" if k % 100 == 1 else "")
    table = spark.createDataFrame([(k, text(k), int(k % 4 == 0)) for k in range(2000)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table, table.select("doc_id", "toxic"), None, 20)
    (buckets, _), = toxicity.word_buckets(pa.array(["seldom"]))
    assert (model.network.rows[buckets] > 0).all()
    scores = toxicity.score_toxicity(table, model).join(table, "doc_id")
    assert scores.filter((F.col("toxicity") >= toxicity.DECISION) == (F.col("toxic") == 1)).count() > 1900


def test_word_ids_equal_the_vocabularys_own():
    """Texts made up for the test: word endings, marks, white space of all kinds and names of special tokens."""
    from tokenizers import Tokenizer

    parts = ["'s", "'", "re", "ll", "d", "''", " ", " ", "\n", "A", "É", "é", "İ", "12", ",", "-",
             "<|endoftext|>", "中", "\U0001f600", "Σ", "कि", "\U00020001", "word"]
    rng = random.Random(3)
    texts = ["", *("".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(5000))]
    own = Tokenizer.from_file(vocabulary_path())
    ids = [np.frombuffer(found, "<u4").tolist() for found in word_tokenizer(vocabulary_path()).encode(texts)]
    assert ids == [own.encode(text, add_special_tokens=False).ids for text in texts]
