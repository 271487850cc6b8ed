"""Collocations against a plain count of all phrases, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from starloom.llm import collocations

SCHEMA = "lang string, text string, n int, node string, phrase string"


def _rows() -> list[tuple]:
    rng = random.Random(2)
    words = ["New", "york", "CITY", "é", "of", "the", "a", "big", "x-1", "été"]
    glue = [" ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", "! "]
    rows = []
    for k in range(300):
        text = "".join(rng.choice(words[: 4 + k % 7]) + rng.choice(glue) for _ in range(rng.randint(0, 40)))
        rows.append((("en", "fr", None)[k % 3], text + ("the New York City" if k % 2 else ""), 1, "n", "p"))
    return [*rows, ("en", None, 1, "n", "p"), ("en", "", 1, "n", "p"), ("de", " .\n", 1, "n", "p"),
            ("fr", "again and again " * 3000, 1, "n", "p"), ("fr", "same row", 1, "n", "p"), ("fr", "same row", 1, "n", "p")]


def _plain(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for lang, text, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    found = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        within = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= own[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            if p not in within:
                score, k = min((1000 * a * total[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("least, top, ranks", [(5, 2000, 1024), (12, 7, 3)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, least, top, ranks):
    monkeypatch.setattr(collocations, "_RANKS", ranks)
    monkeypatch.setattr(collocations, "_COORDINATES", 500)
    rows = spark.createDataFrame(_rows(), SCHEMA)
    got = collocations.mine_collocations(rows, least, top=top)
    assert sorted(map(tuple, got.collect())) == _plain(_rows(), least, top)


def test_counting_rare_pairs_holds_few_at_a_time(monkeypatch):
    class Unranked:
        def ranks(self, nodes):
            return np.full(len(nodes), -1)

    monkeypatch.setattr(collocations, "_COORDINATES", 1000)
    counter, rows = collocations.PairCounter(Unranked(), Unranked()), []
    for k in range(100):
        nodes = np.arange(90 * k, 90 * k + 100, dtype=np.uint64)
        counter.add(nodes, nodes)
        rows += counter.take_full()
        assert sum(len(part[0]) for part in counter._held) <= 1100
    rows += counter.batches()
    counts = Counter()
    for batch in rows:
        for first, n in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            counts[first] += n
    assert counts == Counter(node for k in range(100) for node in range(90 * k, 90 * k + 100))


def test_no_texts_have_no_phrases(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_scores_beyond_64_bits_are_exact(spark):
    values = [(10**12 + 7, 10**13 + 9, 10**12 + 11, 10**12 + 13), (100, 10**14, 100, 100)]
    rows = spark.createDataFrame(values, "a long, n long, l long, r long")
    found = rows.select(collocations._score(*(rows[name] for name in rows.columns))).collect()
    assert [row[0] for row in found] == [1000 * a * n // (left * right) for a, n, left, right in values]
