"""Personal data in texts: fixed rules for standard forms, and a trained tagger for others.

The rules find e-mail addresses, IP addresses, card and phone numbers as they
are usually written. A character-level bidirectional LSTM with CRF transitions
adds those in other forms (``name @ host.org``, ``030 / 1234567``). It is trained
on spans written into passages of the corpus in many forms. It reads a text in
overlapping windows; each character takes its tag from the window in which it
is most central, and spans are then read off the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.sampling import chance
from starloom.llm.tagger import WINDOW, Tagger, character_ids
from starloom.sources.tables import table_path

KINDS = ("email", "ip", "card", "phone")
#: Passages of the corpus that the tagger is trained on.
SAMPLE_PASSAGES = 3000
_STEP = WINDOW // 2
_BATCH = 2048

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Possessive repeats: a run that can't match is read once, however long it is.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TRIGGER = re.compile("[0-9@]")
_DIGITS = re.compile("[0-9]")


def passes_luhn(digits: str) -> bool:
    """The check digit rule of card numbers."""
    doubled = "0246813579"
    total = sum(int(doubled[int(d)] if k % 2 else d) for k, d in enumerate(reversed(digits)))
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at, free = text.find("@"), 0
    while at >= 0:
        host = _HOST.match(text, at + 1)
        start = at
        if host:
            while start > free and text[start - 1] in _LOCAL:
                start -= 1
        if start < at:
            free = host.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def is_valid(kind: str, value: str) -> bool:
    """Whether a value of the right form can be real: number ranges, lengths, check digit."""
    digits = "".join(_DIGITS.findall(value))
    if kind == "ip":
        parts = re.split(r"[^0-9]+", value)
        return len(parts) == 4 and all(part and int(part[-4:]) <= 255 and not part[:-4].strip("0") for part in parts)
    if kind == "card":
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, kind, end) by the fixed rules, in order; kinds as numbers."""
    spans = [(start, 0, end) for start, end in _emails(text)]
    for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
        spans += [
            (m.start(), kind, m.end()) for m in pattern.finditer(text) if is_valid(KINDS[kind], m[0])
        ]
    return sorted(spans)


def _digits(rng: np.random.Generator, n: int) -> str:
    return "".join(map(str, rng.integers(0, 10, n)))


def _written(rng: np.random.Generator, kind: int, words: list[str]) -> str:
    """A made-up value of a kind, in one of the forms that people write."""
    pick = lambda *options: options[rng.integers(len(options))]
    if kind == 0:
        name = pick(*words).strip(".,").lower() or "ann"
        name += pick("", ".", "_", "-") + pick(_digits(rng, 2), *words[:3]).strip(".,").lower()
        sign = pick("@", "@", "@", " @ ", " @", "@ ", "(@)", "[@]")
        return name + sign + pick("mail", "post", "web", "inbox") + pick("", _digits(rng, 1)) + pick(".", ".", " . ") + pick("example.com", "org", "net", "de")
    if kind == 1:
        return pick(".", ".", " . ", "[.]").join(str(n) for n in rng.integers(0, 256, 4))
    if kind == 2:
        digits = _digits(rng, 15)
        digits += next(d for d in "0123456789" if passes_luhn(digits + d))
        mark = pick("", "", " ", "-", ".", "/", "  ")
        return mark.join(digits[k : k + 4] for k in range(0, 16, 4))
    area, rest = _digits(rng, 3), _digits(rng, 7)
    return pick(
        f"+{pick('1', '44', '49', '33')} ({area}) {rest[:3]}-{rest[3:]}", f"({area}) {rest[:3]}-{rest[3:]}",
        f"0{area} / {rest}", f"0{area}-{rest}", f"00{pick('49', '33', '1')} {area} {rest}", f"+49/{area}/{rest}",
        f"{area}-{rest[:3]}-{rest[3:]}",
    )


def _other(rng: np.random.Generator) -> str:
    """A made-up number or sign that is no personal data."""
    pick = lambda *options: options[rng.integers(len(options))]
    return pick(
        f"{_digits(rng, 1)}.{_digits(rng, 1)}.", f"{_digits(rng, 2)}.{_digits(rng, 2)}", _digits(rng, int(rng.integers(1, 9))),
        f"{rng.integers(1900, 2100)}-{rng.integers(1, 13):02}-{rng.integers(1, 29):02}", "".join(rng.choice(list("0123456789abcdef"), 40)),
        f"{_digits(rng, 2)}:{_digits(rng, 2)}", f"${_digits(rng, 3)},{_digits(rng, 3)}", _digits(rng, 24), "@", f"v{_digits(rng, 1)}.{_digits(rng, 1)}.{_digits(rng, 2)}",
    )


def training_windows(passages: list[str], seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Windows with labelled spans: values in many forms written into clean passages.

    Tag 0 is other text; kind k begins with tag 2k + 1 and goes on with 2k + 2.
    """
    rng = np.random.default_rng(seed)
    ids = np.zeros((len(passages), WINDOW), np.int64)
    tags = np.zeros((len(passages), WINDOW), np.int64)
    for row, passage in enumerate(passages):
        words = _TRIGGER.sub("", passage).split() or ["text"]
        kind = int(rng.integers(0, 6))
        value = _written(rng, kind, words) if kind < 4 else _other(rng)
        cut = int(rng.integers(0, len(words) + 1))
        before = " ".join(words[:cut]) + str(rng.choice([" ", " ", "\n", "(", '"']))
        after = str(rng.choice([" ", " ", ". ", ", ", ")", '"', "!!", "\n"])) + " ".join(words[cut:])
        # The value may stand anywhere in the window, and partly outside it.
        shift = int(rng.integers(-8, WINDOW - 8))
        text, start = before + value + after, len(before)
        low = max(0, start - max(shift, 0) + max(-shift, 0))
        part = text[low : low + WINDOW]
        ids[row, : len(part)] = character_ids(part)
        if kind < 4:
            tags[row, max(0, start - low) : max(0, start + len(value) - low)] = 2 * kind + 2
            if 0 <= start - low < WINDOW:
                tags[row, start - low] = 2 * kind + 1
    return ids, tags


def fit_tagger(documents: DataFrame, passages: int = SAMPLE_PASSAGES) -> Tagger:
    """Train on about ``passages`` documents' middles, chosen by a hash of the text."""
    count = max(documents.count(), 1)
    middle = F.substring(F.col("text"), (F.length("text") / 2).cast("int"), F.lit(2 * WINDOW))
    rows = (
        documents.filter(F.length("text") > 20).filter(chance("text", "passage") < 2 * passages / count)
        .select(middle.alias("passage")).limit(passages).collect()
    )
    found = sorted({row["passage"] for row in rows}) or ["text"]
    repeated = [found[k % len(found)] for k in range(passages)]
    return Tagger(2 * len(KINDS) + 1).fit(*training_windows(repeated))


def _window_starts(text: str) -> list[int]:
    """Starts of the windows to decode: those with a digit or ``@``, and their neighbours.

    No kind of personal data goes without one, so other windows can't add a span.
    """
    last = max(0, -(-(len(text) - WINDOW) // _STEP))
    starts: set[int] = set()
    found = _TRIGGER.search(text)
    while found:
        part = found.start() // _STEP
        starts.update(range(max(0, part - 2), min(last, part + 1) + 1))
        found = _TRIGGER.search(text, (part + 1) * _STEP)
    return [k * _STEP for k in sorted(starts)]


def tagged_spans(tagger: Tagger, texts: list[str]) -> list[list[tuple[int, int, int]]]:
    """Spans (start, kind, end) that the tagger finds in each text."""
    windows = [(k, start) for k, text in enumerate(texts) for start in _window_starts(text)]
    best: dict[int, np.ndarray] = {}
    edge = (WINDOW - _STEP) // 2
    for at in range(0, len(windows), _BATCH):
        part = windows[at : at + _BATCH]
        ids = np.zeros((len(part), WINDOW), np.int64)
        for row, (k, start) in enumerate(part):
            own = character_ids(texts[k][start : start + WINDOW])
            ids[row, : len(own)] = own
        for (k, start), tags in zip(part, tagger.decode(ids)):
            text_tags = best.setdefault(k, np.zeros(len(texts[k]) + WINDOW, np.int8))
            # The middle of a window counts; a text's ends have no other window.
            low = edge if start else 0
            high = WINDOW if start + WINDOW >= len(texts[k]) else WINDOW - edge
            text_tags[start + low : start + high] = tags[low:high]
    spans: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for k, tags in best.items():
        kinds = (tags[: len(texts[k])] + 1) // 2
        begins = (tags[: len(texts[k])] % 2 == 1) | (np.diff(kinds, prepend=0) != 0)
        cuts = np.append(np.flatnonzero(begins), len(kinds)).tolist()
        for start, end in zip(cuts, cuts[1:]):
            if kinds[start]:
                value = texts[k][start:end]
                start += len(value) - len(value.lstrip())
                end -= len(value) - len(value.rstrip())
                spans[k].append((start, int(kinds[start]) - 1, end))
    return spans


def _is_plausible(kind: int, value: str) -> bool:
    if kind == 0:
        return bool(re.fullmatch(r"[^\s@]+\s?[(\[]?@[)\]]?\s?[\w-]+(\s?\.\s?[\w-]+)+", value))
    return bool(re.fullmatch(r"[+(]*[0-9](?:[^\w]{0,3}[0-9])*", value)) and is_valid(KINDS[kind], value)


def find_spans(tagger: Tagger | None, texts: list[str]) -> list[tuple[list, list]]:
    """Spans by rule and spans that the tagger adds, of each text.

    The tagger adds only plausible values that no other span touches.
    """
    some = [k for k, text in enumerate(texts) if _TRIGGER.search(text)]
    found: list[tuple[list, list]] = [([], []) for _ in texts]
    tagged = tagged_spans(tagger, [texts[k] for k in some]) if tagger else [[] for _ in some]
    for k, more in zip(some, tagged):
        text, rules = texts[k], rule_spans(texts[k])
        starts = np.array([s[0] for s in rules], np.int64)
        reach = np.maximum.accumulate([s[2] for s in rules]) if rules else starts
        added = []
        for start, kind, end in more:
            before = int(np.searchsorted(starts, end))
            # Digits next to a span belong to a longer number that no rule allows.
            alone = not (text[start - 1 : start].isalnum() or text[end : end + 1].isalnum())
            if alone and (not before or reach[before - 1] <= start) and _is_plausible(kind, text[start:end]):
                added.append((start, kind, end))
        found[k] = rules, added
    return found


_SPANS = "array<struct<start: long, kind: int, end: long>>"
_SPAN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))


def find_personal_data(documents: DataFrame, tagger: Tagger | None) -> DataFrame:
    """``doc_id``, ``by_rule`` and ``added``: spans of each text, in code points.

    NULL and empty texts have none. Repeated rows each get their spans; other
    columns are ignored. ``kind`` is a place in ``KINDS``.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("start", "kind", "end")
        as_rows = lambda spans: [dict(zip(names, span)) for span in spans]
        for batch in batches:
            found = find_spans(tagger, batch.column(1).fill_null("").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([as_rows(x[k]) for x in found], _SPAN_TYPE) for k in (0, 1))],
                names=["doc_id", "by_rule", "added"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, f"doc_id long, by_rule {_SPANS}, added {_SPANS}"
    )


def redact(documents: DataFrame, tagger: Tagger | None) -> DataFrame:
    """``documents`` with ``[EMAIL]`` and the like in place of personal data in ``text``."""

    def clean(text: str, spans: list[tuple[int, int, int]]) -> str:
        parts, last = [], 0
        for start, kind, end in sorted(spans):
            if start >= last:
                parts += [text[last:start], f"[{KINDS[kind].upper()}]"]
            last = max(last, end)
        return "".join([*parts, text[last:]])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = batch.column(at).to_pylist()
            found = find_spans(tagger, [text or "" for text in texts])
            new = [text and clean(text, [*rules, *added]) for text, (rules, added) in zip(texts, found)]
            yield batch.set_column(at, batch.schema.field(at), pa.array(new, batch.schema.field(at).type))

    return documents.mapInArrow(write, documents.schema)


def _as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined, by start and then by kind."""
    name = lambda span: F.element_at(F.array(*map(F.lit, KINDS)), span.getField("kind") + 1)
    parts = F.transform(
        F.array_sort(spans), lambda span: F.concat_ws(":", name(span), span.getField("start"), span.getField("end"))
    )
    return F.array_join(parts, ",")


def corpus_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts and a checksum by rule, and all spans."""
    documents = spark.read.parquet(table_path(source_dir, "documents"))
    found = find_personal_data(documents, fit_tagger(documents))
    counts = [
        F.size(F.filter("by_rule", _of_kind(kind))).cast("long").alias(f"n_{name}")
        for kind, name in enumerate(KINDS)
    ]
    return found.select(
        "doc_id", *counts, F.sha2(_as_text(F.col("by_rule")).cast("binary"), 256).alias("base_sha256"),
        _as_text(F.concat("by_rule", "added")).alias("spans"),
    )


def _of_kind(kind: int):
    return lambda span: span.getField("kind") == kind
