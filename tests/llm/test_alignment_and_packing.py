"""Token alignment and best-fit packing against plain versions, on made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from starloom.llm import alignment, best_fit
from starloom.llm.chunks import BYTE_VOCABULARY, ByteTokenizer, letters_of_bytes
from starloom.llm.language import PIECE_VOCABULARY
from starloom.llm.tokens import vocabulary_path

SCHEMA = "doc_id long, text string, length int, pairs string, sequence_id string, copies string"
BYTES = vocabulary_path(name=BYTE_VOCABULARY)
PIECES = vocabulary_path(name=PIECE_VOCABULARY)


def _texts() -> list[str | None]:
    """Made-up texts; many have odd white space, signs and names of special tokens."""
    rng = random.Random(5)
    parts = ["a", "the", " ", " ", " ", "  ", "\n", "\t", " ", "é", "x.", "<|endoftext|>", "</s>", "Hello", "'s", "123",
             "▁", "\x1c", "。", "\r\n", " \n", "𝄞", "<0x41>", "unbelievable"]
    odd = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 14))) for _ in range(400)]
    return [*odd, None, "", "same text", "same text", "same text", " ", "long " * 30_000, "x" * 5_000]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k or None, text, 1, "p", "s", "c") for k, text in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA)


def _linked(text: str | None, first, second) -> tuple[list[int], list[int], list[tuple[list[int], list[int]]]]:
    """Tokens of a text, and its groups, found by walking over the tokens' bytes."""
    if not text:
        return [], [], []
    one = first.encode(" " + text, add_special_tokens=False)
    letters = letters_of_bytes()
    a = [bytes(letters[c] for c in token) for token in one.tokens]
    ids = second.encode(text)
    b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in ids for p in [second.id_to_piece(i)]]
    if b"".join(a) != (" " + text).encode() or b"".join(b) != (" " + text).encode():
        return [], [], []
    groups, i, j = [], 0, 0
    while i < len(a):
        left, right, start = len(a[i]), len(b[j]), (i, j)
        i, j = i + 1, j + 1
        while left != right:
            if left < right:
                left, i = left + len(a[i]), i + 1
            else:
                right, j = right + len(b[j]), j + 1
        groups.append((one.ids[start[0] : i], ids[start[1] : j]))
    return one.ids, ids, groups


@pytest.mark.parametrize("common", [1 << 20, 20])
def test_alignment_equals_a_walk_over_the_bytes(documents, monkeypatch, common):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    monkeypatch.setattr(alignment, "_COMMON_PAIRS", common)
    first, second = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    every = [_linked(text, first, second) for text in _texts()]
    links = [Counter((a, b) for one, other in groups for a in one for b in other) for _, _, groups in every]
    docs = Counter(pair for own in links for pair in own)
    most = defaultdict(int)
    for (a, _), n in docs.items():
        most[a] = max(most[a], n)
    want = []
    for k, ((a, b, groups), own) in enumerate(zip(every, links)):
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        want.append((
            k or None, len(a), len(b), len(groups), sum(own.values()),
            sum(n for pair, n in own.items() if docs[pair] == most[pair[0]]), sum(n * docs[pair] for pair, n in own.items()),
            hashlib.sha256(text.encode()).hexdigest() if groups else "",
        ))
    got = [tuple(row) for row in alignment.align_documents(documents, BYTES, PIECES).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert sum(row[1] > 0 for row in want) > 200


@pytest.mark.parametrize("specials_are_text", [False, True])
def test_byte_tokens_equal_those_of_the_vocabulary_file(specials_are_text):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(BYTES)
    plain.encode_special_tokens = specials_are_text
    own = ByteTokenizer(BYTES, specials_are_text)
    letters = [f"a{chr(c)}b {chr(c)}1" for c in range(0x20000) if not 0xD800 <= c < 0xE000]
    for text in [*filter(None, _texts()), *letters[::7], " " * 1_000_000, "\n" * 1_000_000 + "x"]:
        assert own.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_no_documents_align_to_no_rows(documents):
    assert alignment.align_documents(documents.limit(0), BYTES, PIECES).count() == 0
    assert best_fit.pack_whole_documents(documents.limit(0), BYTES).count() == 0


def test_sequences_are_full_and_hold_every_id_once(documents):
    rows = best_fit.pack_whole_documents(documents, BYTES, 64).collect()
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(BYTES)
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for row in rows:
        by_document[row.doc_id].append(row)
        by_sequence[row.sequence_id].append((row.offset, row.length))
        assert len(row.ids) == 4 * row.length <= 4 * 64
    for k, text in enumerate(_texts()):
        own = sorted(by_document[k or None], key=lambda row: row.piece)
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(b"".join(bytes(row.ids) for row in own), "<u4").tolist() == ids
        assert [row.length for row in own[1:]] == [64] * ((len(ids) - 1) // 64)
        assert [row.start for row in own] == [sum(row.length for row in own[:j]) for j in range(len(own))]
    for places in by_sequence.values():
        places.sort()
        assert [offset for offset, _ in places] == [sum(n for _, n in places[:j]) for j in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert len(by_sequence) <= 1.01 * sum(row.length for row in rows) / 64 + 1


def test_no_plan_needs_more_than_first_fit_decreasing():
    rng = np.random.default_rng(3)
    for mean, spread, size in ((5.7, 1.0, 3000), (6.5, 0.4, 3000), (4.0, 0.5, 500), (7.2, 0.2, 400)):
        lengths = np.minimum(rng.lognormal(mean, spread, size).astype(int) + 1, 2048)
        plan = best_fit.plan_sequences(np.bincount(lengths, minlength=2049), 2048)
        rooms: list[int] = []
        for length in sorted(lengths.tolist(), reverse=True):
            fits = next((k for k, room in enumerate(rooms) if room >= length), None)
            if fits is None:
                rooms.append(2048 - length)
            else:
                rooms[fits] -= length
        assert (plan[:, 3] + plan[:, 2]).max() <= 1.01 * len(rooms)
