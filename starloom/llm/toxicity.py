"""Toxicity scores from a small convolutional network over hashed words.

Words are hashed into a fixed number of buckets, and each bucket that enough of
the labelled texts use has an embedding. Filters of one to three words slide over
the whole text, each keeps its largest response, and a logistic layer turns
these into a score. All labelled documents take part. Training starts on as many
as one process can hold; if there are more, every task then trains on from there
with its own share of all of them, and what the tasks have learned is averaged.
Each language then gets the threshold that separates its validation rows best,
and scores are shifted so that the threshold lies at ``DECISION`` everywhere.
The language is the one predicted from the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.language import PIECE_VOCABULARY, LanguageModel, fit_languages, held_out
from starloom.llm.sampling import chance, sample_by_label
from starloom.llm.tokens import vocabulary_path
from starloom.llm.words import PUNCTUATION, slices
from starloom.sources.sinks import materialise
from starloom.sources.tables import table_path

DECISION = 0.7
#: Labelled documents of each class that training starts on.
STARTING_DOCUMENTS = 4000
#: Batches of 64 texts that training starts with, however many documents there are.
TRAINING_STEPS = 600
#: Texts of a batch when all documents are gone through; toxic ones are few among them.
_LARGE_BATCH = 256
#: Share of the labelled documents that set the thresholds and are not trained on.
_CHECKED = 0.2
#: Steps in which logits are counted to find the thresholds.
_LOGIT_STEP = 0.01
_BUCKET_BITS = 20
#: Texts that must use a bucket; rarer ones would only be learned by heart.
_LEAST_TEXTS = 4
_DIMENSIONS = 12
_FILTERS = 12
_WIDTHS = (1, 2, 3)
_LEFT_OUT = 0.3


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def word_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the words of some texts, and where each text's begin."""
    for _, words in slices(texts, PUNCTUATION):
        yield (words.hashes >> np.uint64(64 - _BUCKET_BITS)).astype(np.int32), words.first


class ToxicityNetwork:
    """Embeddings of the buckets ``known``, filters and output weights."""

    def __init__(self, known: np.ndarray, seed: int = 0):
        # Row 0 stands for all other words; it stays zero and so moves no score.
        self.rows = np.zeros(1 << _BUCKET_BITS, np.int32)
        self.rows[known] = np.arange(1, len(known) + 1)
        rng = np.random.default_rng(seed)
        normal = lambda spread, *shape: (spread * rng.standard_normal(shape)).astype(np.float32)
        self.embeddings = normal(0.01, len(known) + 1, _DIMENSIONS)
        self.embeddings[0] = 0
        self.filters = [normal(0.3, width, _DIMENSIONS, _FILTERS) for width in _WIDTHS]
        self.filter_bias = [np.zeros(_FILTERS, np.float32) for _ in _WIDTHS]
        self.weights = normal(0.1, len(_WIDTHS) * _FILTERS)
        self.bias = np.full(1, -1, np.float32)
        self.tables: list[list[np.ndarray]] | None = None

    def __getstate__(self):
        return self.__dict__ | {"tables": None}

    def parameters(self) -> list[np.ndarray]:
        return [self.embeddings, *self.filters, *self.filter_bias, self.weights, self.bias]

    def prepare(self) -> None:
        """Multiply embeddings and filters once, so that scoring only adds rows."""
        self.tables = [[self.embeddings @ part for part in filters] for filters in self.filters]

    def responses(self, ids: np.ndarray, first: np.ndarray, places: bool = False):
        """Largest response of every filter in each text (0 at least), and where it was.

        ``ids`` are rows of the embeddings, ``first`` tells where each text's begin.
        """
        full = np.flatnonzero(np.diff(first))
        pooled = np.zeros((len(first) - 1, len(_WIDTHS) * _FILTERS), np.float32)
        where = np.full(pooled.shape, -1)
        if not len(full):
            return pooled, where
        left = np.repeat(first[1:], np.diff(first)) - np.arange(len(ids))
        for k, width in enumerate(_WIDTHS):
            response = np.zeros((len(ids), _FILTERS), np.float32)
            reach = len(ids) - width + 1
            if reach < 1:
                continue
            for j in range(width):
                response[:reach] += self.tables[k][j][ids[j : reach + j]]
            response[:reach] += self.filter_bias[k]
            response[left < width] = 0
            columns = slice(k * _FILTERS, (k + 1) * _FILTERS)
            pooled[full, columns] = np.maximum(np.maximum.reduceat(response, first[full]), 0)
            if places:
                for row in full:
                    part = response[first[row] : first[row + 1]]
                    best = part.argmax(axis=0)
                    where[row, columns] = np.where(part.max(axis=0) > 0, first[row] + best, -1)
        return pooled, where

    def logits(self, parts: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """One for each text of ``parts``, which are as ``word_buckets`` gives them."""
        if self.tables is None:
            self.prepare()
        found = [self.responses(self.rows[buckets], first)[0] @ self.weights + self.bias for buckets, first in parts]
        return np.concatenate([np.zeros(0, np.float32), *found])

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, steps: int = TRAINING_STEPS, seed: int = 0):
        """Train on texts given as buckets; classes weigh the same."""
        rng = np.random.default_rng(seed)
        weight = class_weights(labels.mean())[labels.astype(int)]
        training = Training(self, rng)
        while training.steps < steps:
            order = rng.permutation(len(texts))
            for at in range(0, len(order), 64):
                rows = order[at : at + 64]
                training.step([texts[row] for row in rows], labels[rows], weight[rows])
            self.embeddings *= 0.9
        self.prepare()

    def _gradients(self, ids, first, labels, weight):
        used, local = np.unique(ids, return_inverse=True)
        embedded = self.embeddings[used]
        self.tables = [[embedded @ part for part in filters] for filters in self.filters]
        pooled, where = self.responses(local, first, places=True)
        error = (_sigmoid(pooled @ self.weights + self.bias) - labels) * weight / len(labels)
        error = error.astype(np.float32)
        to_pooled = error[:, None] * self.weights * (where >= 0)
        of_embeddings = np.zeros_like(embedded)
        of_filters = [np.zeros_like(f) for f in self.filters]
        of_bias = []
        for k, width in enumerate(_WIDTHS):
            columns = slice(k * _FILTERS, (k + 1) * _FILTERS)
            row, column = np.nonzero(where[:, columns] >= 0)
            place, slope = where[:, columns][row, column], to_pooled[:, columns][row, column]
            for j in range(width):
                word = local[place + j]
                np.add.at(of_embeddings, word, slope[:, None] * self.filters[k][j][:, column].T)
                np.add.at(of_filters[k][j].T, column, slope[:, None] * embedded[word])
            of_bias.append(np.bincount(column, slope, _FILTERS).astype(np.float32))
        return [
            (used, of_embeddings), *of_filters, *of_bias, error @ pooled + 1e-4 * self.weights,
            error.sum(keepdims=True),
        ]


def class_weights(toxic_share: float) -> np.ndarray:
    """Weights of a clean and of a toxic row, with which both classes weigh the same."""
    return 0.5 / np.maximum([1 - toxic_share, toxic_share], 1e-6)


class Training:
    """Steps of Adam on a network. Each leaves out other words, so that no score hangs on one rare word."""

    def __init__(self, network: ToxicityNetwork, rng: np.random.Generator, pace: float = 1.0):
        self.network, self.rng, self.pace, self.steps = network, rng, pace, 0
        self.first_moment = [np.zeros_like(p) for p in network.parameters()]
        self.second_moment = [np.zeros_like(p) for p in network.parameters()]

    def step(self, texts: list[np.ndarray], labels: np.ndarray, weight: np.ndarray) -> None:
        network = self.network
        kept = [network.rows[text[self.rng.random(len(text)) >= _LEFT_OUT]] for text in texts]
        first = np.concatenate([[0], np.cumsum([len(text) for text in kept])])
        gradients = network._gradients(np.concatenate(kept), first, labels, weight)
        self.steps += 1
        for p, g, m, v in zip(network.parameters(), gradients, self.first_moment, self.second_moment):
            if p is network.embeddings:
                # Only rows that the batch touched move.
                touched, g = g
                m[touched] += 0.1 * (g - m[touched])
                v[touched] += 0.01 * (g * g - v[touched])
                p[touched] -= 0.01 * m[touched] / (np.sqrt(v[touched]) + 1e-6)
                p[0] = 0
                continue
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            rate = self.pace * 0.005 * np.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
            p -= rate * m / (np.sqrt(v) + 1e-8)


def best_threshold(logits: np.ndarray, toxic: np.ndarray, rows: np.ndarray) -> float:
    """The middle of the gap at which toxic and clean rows are told apart best.

    ``toxic`` of the ``rows`` with each logit are toxic. By the F-score that weighs
    precision twice as much as recall, since most rows are clean.
    """
    order = np.argsort(-logits, kind="stable")
    hits = np.cumsum(toxic[order])
    quality = 1.25 * hits / (np.cumsum(rows[order]) + 0.25 * hits[-1])
    cut = int(quality.argmax())
    above = logits[order[cut]]
    below = logits[order[cut + 1]] if cut + 1 < len(order) else above - 2
    return float(above + below) / 2


class ToxicityModel:
    """A trained network with a threshold for each predicted language."""

    def __init__(self, network: ToxicityNetwork, languages: LanguageModel | None, thresholds: np.ndarray):
        self.network, self.languages, self.thresholds = network, languages, thresholds

    def _shift(self, texts: pa.Array) -> np.ndarray:
        if self.languages is None:
            return np.full(len(texts), self.thresholds[0])
        return self.thresholds[self.languages.predict(texts)[0]]

    def score(self, texts: pa.Array) -> np.ndarray:
        at_decision = np.log(DECISION / (1 - DECISION))
        return _sigmoid(self.network.logits(word_buckets(texts)).astype(float) - self._shift(texts) + at_decision)


def _buckets(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(ids, np.int32) for ids in batch.column("ids").to_pylist()]


def encode_labelled(documents: DataFrame, labels: DataFrame, languages: LanguageModel | None) -> DataFrame:
    """All labelled documents as buckets, written once: ``ids``, ``toxic``, ``checked``, ``language``.

    ``checked`` rows set the thresholds, and only these get a language.
    """
    known = labels.filter("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    # Labels grow with the documents, so they are never sent to every task.
    rows = documents.select("doc_id", "text").join(known.hint("merge"), "doc_id").select(
        "text", "toxic", (chance("doc_id", "thresholds") < _CHECKED).alias("checked"), "doc_id"
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, toxic, checked, doc_id = batch.columns
            ids = [
                part[first[k] : first[k + 1]].tobytes()
                for part, first in word_buckets(text)
                for k in range(len(first) - 1)
            ]
            language = np.zeros(len(batch), np.int32)
            chosen = np.asarray(checked.to_numpy(zero_copy_only=False), bool)
            if languages and chosen.any():
                language[chosen] = languages.predict(text.filter(checked))[0]
            yield pa.RecordBatch.from_arrays(
                [doc_id, pa.array(ids, pa.binary()), toxic, checked, pa.array(language)],
                names=["doc_id", "ids", "toxic", "checked", "language"],
            )

    id_type = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, ids binary, toxic int, checked boolean, language int"
    return materialise(rows.mapInArrow(encode, schema), "labelled-words")


def shared_buckets(rows: DataFrame) -> np.ndarray:
    """Buckets that at least ``_LEAST_TEXTS`` of all ``rows`` use; there are 2^20 at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = np.zeros(1 << _BUCKET_BITS, np.int64)
        for batch in batches:
            for text in _buckets(batch):
                uses[np.unique(text)] += 1
        used = np.flatnonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(uses[used])], names=["bucket", "uses"])

    counted = rows.select("ids").mapInArrow(count, "bucket int, uses long").groupBy("bucket").agg(F.sum("uses").alias("uses"))
    return np.sort(np.array([row[0] for row in counted.filter(F.col("uses") >= _LEAST_TEXTS).select("bucket").collect()], int))


def train_on_all(network: ToxicityNetwork, rows: DataFrame, toxic_share: float) -> None:
    """Let each task train ``network`` on with its share of ``rows``, and move it by the average change.

    Parameters are averaged in pieces of a fixed width, each over the tasks that
    changed it and by the number of their batches. A task holds one batch of texts.
    """
    weights = class_weights(toxic_share)
    pieces = [f"p{k}" for k in range(_DIMENSIONS)]

    def flat(of: ToxicityNetwork) -> np.ndarray:
        values = np.concatenate([p.ravel() for p in of.parameters()])
        return np.pad(values, (0, -len(values) % _DIMENSIONS)).reshape(-1, _DIMENSIONS)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = flat(network)
        training = Training(network, np.random.default_rng(0), pace=0.2)
        texts, labels = [], []
        for batch in batches:
            for text, toxic in zip(_buckets(batch), batch.column("toxic").to_pylist()):
                texts.append(text)
                labels.append(toxic)
                if len(texts) == _LARGE_BATCH:
                    training.step(texts, np.array(labels, float), weights[labels])
                    texts, labels = [], []
        if texts:
            # A smaller last batch weighs less, as its rows are fewer.
            training.step(texts, np.array(labels, float), weights[labels] * len(texts) / _LARGE_BATCH)
        change = flat(network) - before
        moved = np.flatnonzero(change.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(moved.astype(np.int32)), pa.array(np.full(len(moved), training.steps, np.int32)),
             *(pa.array(change[moved, k].astype(float)) for k in range(_DIMENSIONS))],
            names=["piece", "steps", *pieces],
        )

    schema = "piece int, steps int, " + ", ".join(f"{name} double" for name in pieces)
    changes = rows.select("ids", "toxic").mapInArrow(train, schema).groupBy("piece").agg(
        *((F.sum(F.col(name) * F.col("steps")) / F.sum("steps")).alias(name) for name in pieces)
    ).toArrow()
    values = flat(network)
    values[changes["piece"].to_numpy()] += np.stack([changes[name].to_numpy() for name in pieces], axis=1)
    values, at = values.ravel(), 0
    for p in network.parameters():
        p[...] = values[at : at + p.size].reshape(p.shape)
        at += p.size
    network.prepare()


def language_thresholds(network: ToxicityNetwork, checked: DataFrame, languages: int) -> np.ndarray:
    """For each language the logit from which on its ``checked`` rows are best called toxic."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _buckets(batch)
            first = np.concatenate([[0], np.cumsum([len(text) for text in texts])]).astype(int)
            logits = network.logits([(np.concatenate([np.zeros(0, np.int32), *texts]), first)])
            steps = np.round(np.clip(logits, -100, 100) / _LOGIT_STEP).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("language"), pa.array(steps), batch.column("toxic")], names=["language", "step", "toxic"]
            )

    counts = checked.select("ids", "language", "toxic").mapInArrow(score, "language int, step int, toxic int").groupBy(
        "language", "step"
    ).agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("rows")).orderBy("language", "step").toArrow()
    language, step, toxic, rows = (counts[name].to_numpy() for name in ("language", "step", "toxic", "rows"))
    enough = lambda own: min(toxic[own].sum(), (rows - toxic)[own].sum()) >= 10
    best = lambda own: best_threshold(step[own] * _LOGIT_STEP, toxic[own], rows[own])
    everywhere = np.full(len(step), True)
    if enough(everywhere):
        # Rows of several languages can share a logit.
        steps, at = np.unique(step, return_inverse=True)
        overall = best_threshold(steps * _LOGIT_STEP, np.bincount(at, toxic), np.bincount(at, rows))
    else:
        overall = 0.0
    return np.array([best(language == k) if enough(language == k) else overall for k in range(languages)])


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    languages: LanguageModel | None,
    starting_documents: int = STARTING_DOCUMENTS,
) -> ToxicityModel | None:
    """Fit on all ``documents`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic``) name.

    A document labelled more than once is toxic if any label says so; labels
    other than 0 and 1 are left out. None unless both labels occur. Training
    starts on ``starting_documents`` of each label and goes on with all others.
    A fifth of the documents sets the thresholds. A language with fewer than ten
    toxic rows among them takes the threshold of all languages together, and
    if these have fewer, the network's own even chance is the threshold.
    """
    encoded = encode_labelled(documents, labels, languages)
    trained = encoded.filter(~F.col("checked"))
    count, toxic = trained.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    if not count or toxic in (0, count):
        return None
    network = ToxicityNetwork(shared_buckets(trained))
    start = sorted(sample_by_label(trained, "toxic", starting_documents, key="doc_id").select("ids", "toxic").collect())
    network.fit([np.frombuffer(row["ids"], np.int32) for row in start], np.array([row["toxic"] for row in start], float))
    if len(start) < count:
        train_on_all(network, trained, toxic / count)
    thresholds = language_thresholds(network, encoded.filter("checked"), len(languages.languages) if languages else 1)
    return ToxicityModel(network, languages, thresholds)


def score_toxicity(texts: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id`` and ``toxicity`` (0 to 1; toxic from ``DECISION`` on) of every row.

    NULL and empty texts are scored as texts without words. Without a model
    every score is 0. Repeated rows each get their score; other columns are ignored.
    """
    texts = texts.select(F.col("doc_id").cast("long"), "text")
    if model is None:
        return texts.select("doc_id", F.lit(0.0).alias("toxicity"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.score(batch.column(1)), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], names=["doc_id", "toxicity"])

    return texts.mapInArrow(score, "doc_id long, toxicity double")


def corpus_toxicity(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    documents = spark.read.parquet(table_path(source_dir, "documents"))
    labels = spark.read.parquet(table_path(source_dir, "labels")).select("doc_id", "toxic")
    learned = documents.filter(~held_out(1, 3))
    languages = fit_languages(learned, vocabulary_path(tokenizer_dir, PIECE_VOCABULARY))
    model = fit_toxicity(learned, labels, languages)
    return score_toxicity(documents, model).select(
        "doc_id", held_out(1, 3).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= DECISION).cast("int").alias("predicted"),
    )
