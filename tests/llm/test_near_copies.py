"""Large groups of near copies: exact components, at a cost in proportion to the group."""

from __future__ import annotations

import random

from starloom.llm import ngram_join

GROUP = 1000


def _edited(rng: random.Random, edits: int) -> list[list[str]]:
    """Made-up texts of 200 words that differ from one another in a few places."""
    base = [f"w{rng.randrange(10**6)}" for _ in range(200)]
    texts = [list(base) for _ in range(GROUP)]
    for words in texts:
        for _ in range(edits):
            words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return texts


def _components(texts: list[list[str]]) -> list[int]:
    sets = [frozenset(zip(*(words[k:] for k in range(5)))) for words in texts]
    first = list(range(len(sets)))

    def find(k: int) -> int:
        while first[k] != k:
            k = first[k]
        return k

    for a, one in enumerate(sets):
        for b in range(a):
            if 175 * len(one & sets[b]) >= 75 * (len(one) + len(sets[b])):
                low, high = sorted((find(a), find(b)))
                first[high] = low
    return [find(k) for k in range(len(sets))]


def test_barely_similar_copies_join_without_listing_pairs(spark, monkeypatch):
    # Four edits each: of the half million pairs, few are similar, and these link nearly all texts.
    texts = _edited(random.Random(1), edits=4)
    rows = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(texts)], "doc_id long, text string")
    written, write = {}, ngram_join.materialise

    def counted(df, tag, *by):
        table = write(df, tag, *by)
        written[tag] = written.get(tag, 0) + table.count()
        return table

    monkeypatch.setattr(ngram_join, "materialise", counted)
    found = {row.doc_id: row.component_id for row in ngram_join.join_similar(rows).collect()}
    assert [found[k] for k in range(GROUP)] == _components(texts)
    assert written["ngram-clusters"] <= 2 * GROUP
    assert written["ngram-links"] + written.get("ngram-near", 0) <= 2 * GROUP
