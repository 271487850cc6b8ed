"""Language identification with unigram pieces, summed over all ways to cut a word.

Each language has a probability for every piece of a fixed public vocabulary.
A word's likelihood is the sum over all its segmentations into pieces, found
with the forward algorithm; a text's is the product over its words. The piece
probabilities are fitted by expectation maximisation on each language's
commonest words in a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.sampling import sample_by_label
from starloom.llm.tokens import vocabulary_path
from starloom.llm.words import PUNCTUATION, Words, mix, separators, slices
from starloom.sources.sinks import materialise
from starloom.sources.tables import table_path

PIECE_VOCABULARY = "piece_bpe_32k.model"
UNDETERMINED = "und"
#: Documents and distinct words of each language that the model is fitted on.
SAMPLE_DOCUMENTS = 1000
SAMPLE_WORDS = 40_000

_LETTERS = PUNCTUATION | separators("0123456789")
_LONGEST_PIECE = 12
_LONGEST_WORD = 32
_KEPT_WORDS = 1 << 19
_STEP = np.uint64(0xD6E8FEB86659FD93)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))
_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)


def _prefix_sums(letters: np.ndarray) -> np.ndarray:
    """Running hash sums of each row of bytes; a piece's hash is a difference of two."""
    sums = np.zeros((len(letters), letters.shape[1] + 1), np.uint64)
    powers = np.multiply.accumulate(np.r_[np.uint64(1), np.full(letters.shape[1] - 1, _STEP)])
    np.cumsum(_BYTES[letters] * powers, axis=1, out=sums[:, 1:])
    return sums


class Pieces:
    """Hashes of the vocabulary's pieces; every single byte is a piece too."""

    def __init__(self, pieces: list[bytes]):
        hashes = [_BYTES]
        for length in range(2, _LONGEST_PIECE + 1):
            same = sorted({piece for piece in pieces if len(piece) == length})
            if same:
                letters = np.frombuffer(b"".join(same), np.uint8).reshape(-1, length)
                hashes.append(_prefix_sums(letters)[:, -1])
        self.hashes = np.unique(np.concatenate(hashes))
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.hashes >> np.uint64(44)] = True

    @classmethod
    def read(cls, path: str) -> Pieces:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        named = (
            model.id_to_piece(i)
            for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        )
        return cls([piece.replace("▁", "").lower().encode() for piece in named])

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows whose hash is a piece's, and the piece."""
        rows = np.flatnonzero(self.seen[hashes >> np.uint64(44)])
        found = np.minimum(np.searchsorted(self.hashes, hashes[rows]), len(self.hashes) - 1)
        right = self.hashes[found] == hashes[rows]
        return rows[right], found[right]


def _lattice(pieces: Pieces, letters: np.ndarray, lengths: np.ndarray):
    """Yield (start, end, rows, piece) of all pieces in the words, by end then start.

    Words are sorted by length, longest first.
    """
    sums = _prefix_sums(letters)
    backs = np.multiply.accumulate(np.r_[np.uint64(1), np.full(letters.shape[1], _BACK)])
    for end in range(1, letters.shape[1] + 1):
        reach = int(np.searchsorted(-lengths, -end, side="right"))
        for start in range(max(0, end - _LONGEST_PIECE), end):
            hashes = (sums[:reach, end] - sums[:reach, start]) * backs[start]
            yield start, end, *pieces.find(hashes)


def word_likelihoods(
    pieces: Pieces, chances: np.ndarray, letters: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Log-likelihood of each word in each language, over all segmentations."""
    order = np.argsort(-lengths, kind="stable")
    letters, lengths = letters[order], lengths[order]
    forward = np.zeros((letters.shape[1] + 1, len(letters), chances.shape[1]))
    forward[0] = 1
    for start, end, rows, piece in _lattice(pieces, letters, lengths):
        forward[end][rows] += forward[start][rows] * chances[piece]
    out = np.empty((len(letters), chances.shape[1]))
    out[order] = np.log(forward[lengths, np.arange(len(letters))])
    return out


def fit_pieces(
    pieces: Pieces, words: list[bytes], counts: np.ndarray, rounds: int = 4
) -> np.ndarray:
    """Piece probabilities of each language from ``counts[word, language]``."""
    letters, lengths, word = _cut(words)
    order = np.argsort(-lengths, kind="stable")
    letters, lengths, counts = letters[order], lengths[order], counts[word[order]]
    edges = [edge for edge in _lattice(pieces, letters, lengths) if len(edge[2])]
    size, languages = len(pieces.hashes), counts.shape[1]
    chances = np.full((size, languages), 1 / size)
    for _ in range(rounds):
        forward = np.zeros((letters.shape[1] + 1, len(letters), languages))
        forward[0] = 1
        for start, end, rows, piece in edges:
            forward[end][rows] += forward[start][rows] * chances[piece]
        backward = np.zeros_like(forward)
        last = np.arange(len(letters))
        backward[lengths, last] = counts / forward[lengths, last]
        expected = np.zeros((size, languages))
        for start, end, rows, piece in reversed(edges):
            through = backward[end][rows] * chances[piece]
            backward[start][rows] += through
            through *= forward[start][rows]
            for k in range(languages):
                expected[:, k] += np.bincount(piece, through[:, k], size)
        chances = expected + 0.05
        chances /= chances.sum(axis=0)
    return chances


def _cut(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words as rows of bytes, long ones over several rows: (bytes, lengths, word of a row)."""
    rows = [
        (word[at : at + _LONGEST_WORD], k)
        for k, word in enumerate(words)
        for at in range(0, len(word), _LONGEST_WORD)
    ]
    width = max((len(row) for row, _ in rows), default=1)
    letters = np.frombuffer(b"".join(row.ljust(width, b"\0") for row, _ in rows), np.uint8)
    lengths = np.fromiter((len(row) for row, _ in rows), np.int64, len(rows))
    return letters.reshape(-1, width), lengths, np.fromiter((k for _, k in rows), np.int64, len(rows))


class LanguageModel:
    """Piece probabilities of each language, and the likelihoods of words seen lately."""

    def __init__(self, languages: list[str], pieces: Pieces, chances: np.ndarray):
        self.languages, self.pieces, self.chances = languages, pieces, chances
        self._known: np.ndarray | None = None

    def __getstate__(self):
        return self.__dict__ | {"_known": None, "_values": None}

    def log_likelihoods(self, words: Words) -> np.ndarray:
        """One row for each text and a column for each language; 0 for texts without words."""
        if self._known is None:
            self._known = np.zeros(_KEPT_WORDS, np.uint64)
            self._values = np.zeros((_KEPT_WORDS, len(self.languages)), np.float32)
        slot = words.hashes & np.uint64(_KEPT_WORDS - 1)
        values = self._values[slot]
        missing = np.flatnonzero(self._known[slot] != words.hashes)
        if len(missing):
            _, one, each = np.unique(words.hashes[missing], return_index=True, return_inverse=True)
            one = missing[one]
            data = words.data.tobytes()
            new = [
                data[start:end].lower()
                for start, end in zip(words.start[one].tolist(), words.end[one].tolist())
            ]
            letters, lengths, word = _cut(new)
            scores = np.zeros((len(new), len(self.languages)))
            np.add.at(scores, word, word_likelihoods(self.pieces, self.chances, letters, lengths))
            values[missing] = scores[each]
            self._known[slot[one]], self._values[slot[one]] = 0, 0
            self._values[slot[one]] = scores
            self._known[slot[one]] = words.hashes[one]
        sums = np.zeros((len(words.first) - 1, len(self.languages)))
        full = np.flatnonzero(np.diff(words.first))
        if len(full):
            sums[full] = np.add.reduceat(values, words.first[full], axis=0, dtype=np.float64)
        return sums

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest language of each text (its index) and that language's probability."""
        parts = [self.log_likelihoods(words) for _, words in slices(texts, _LETTERS)]
        scores = np.concatenate(parts or [np.zeros((0, len(self.languages)))])
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        return chance.argmax(axis=1), chance.max(axis=1)


def fit_languages(
    labelled: DataFrame,
    vocabulary: str,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_words: int = SAMPLE_WORDS,
) -> LanguageModel | None:
    """Fit on ``text`` and ``lang``; None if no labelled text has a letter."""
    sample = sample_by_label(labelled.select("text", "lang"), "lang", sample_documents)
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1)).alias("word")
    counted = materialise(sample.select("lang", word).groupBy("lang", "word").count(), "language-words")
    languages = sorted(row["lang"] for row in counted.select("lang").distinct().collect())
    if not languages:
        return None
    pieces = Pieces.read(vocabulary)
    chances = []
    # One at a time: a language's probabilities depend on its own words alone.
    for language in languages:
        rows = (
            counted.filter(F.col("lang") == language).orderBy(F.desc("count"), "word")
            .limit(sample_words).collect()
        )
        counts = np.array([[row["count"]] for row in rows], float)
        chances.append(fit_pieces(pieces, [row["word"].encode() for row in rows], counts))
    return LanguageModel(languages, pieces, np.hstack(chances))


def identify_languages(texts: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (its probability, 0 to 1) to every row.

    A NULL text, one without a letter, and any text if there is no model, is
    ``und`` with score 0. All columns are kept; a column that already has one
    of the two names is replaced. Repeated rows each get their result.
    """
    texts = texts.drop("lang_pred", "lang_score", "_letters")
    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    if model is None:
        return texts.withColumns(
            {"lang_pred": F.lit(UNDETERMINED), "lang_score": F.lit(0.0)}
        )
    names = np.array([*model.languages, UNDETERMINED], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = model.predict(batch.column(text))
            known = np.asarray(batch.column("_letters").to_numpy(zero_copy_only=False), bool)
            columns = [c for name, c in zip(batch.schema.names, batch.columns) if name != "_letters"]
            yield pa.RecordBatch.from_arrays(
                [
                    *columns,
                    pa.array(names[np.where(known, best, -1)], pa.string()),
                    pa.array(np.where(known, score, 0.0), pa.float64()),
                ],
                names=[*(n for n in batch.schema.names if n != "_letters"), "lang_pred", "lang_score"],
            )

    schema = texts.withColumns({"lang_pred": F.lit(""), "lang_score": F.lit(0.0)}).schema
    return texts.withColumn("_letters", letters).mapInArrow(predict, schema)


def held_out(fold: int, folds: int) -> Column:
    """True for documents whose id's checksum leaves the remainder ``fold``."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return F.coalesce(checksum % folds == fold, F.lit(False))


def corpus_languages(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    documents = spark.read.parquet(table_path(source_dir, "documents"))
    model = fit_languages(
        documents.filter(~held_out(2, 4)), vocabulary_path(tokenizer_dir, PIECE_VOCABULARY)
    )
    return identify_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out(2, 4).alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )
