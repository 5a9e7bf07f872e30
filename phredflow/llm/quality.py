"""Quality of texts, by the labels of the most similar labelled texts."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from phredflow.llm.sampling import held_out, labelled_sample
from phredflow.llm.store import settle
from phredflow.llm.text import gather, slices, words

#: Labelled documents of each label that the model is fitted on and keeps as neighbours.
SAMPLE_DOCUMENTS = 2000

#: Tasks that read the labelled sample.
SAMPLE_TASKS = 8

TERMS = 4000
DIMENSIONS = 48
NEIGHBOURS = 25

#: A document is good if its score reaches this.
THRESHOLD = 0.3

#: Characters of the longest word that is a term of its own, and of a piece of a word's form.
LONGEST_WORD = 40
FORM_PIECE = 12

#: Steps and spare axes of the search for the latent space's axes.
STEPS = 30
SPARE_AXES = 16

#: Terms of words that a task remembers at a time.
REMEMBERED_WORDS = 1 << 17

_RUNS = [(re.compile(pattern), mark) for pattern, mark in ((r"[^\W\d_a-zß-öø-ÿ]{2,}", "AA"), (r"[^\W\d_A-ZÀ-ÖØ-Þ]+", "a"), (r"\d+", "0"))]


def word_terms(word: str) -> list[str]:
    """A word's form, with runs of letters and digits cut short, and the word in lower case.

    Long forms count in pieces. Long words, such as sentences of a script without spaces, count as
    their pairs of characters.
    """
    form = word
    for pattern, mark in _RUNS:
        form = pattern.sub(mark, form)
    forms = [f"form {form[i : i + FORM_PIECE]}" for i in range(0, len(form), FORM_PIECE)]
    word = word.lower()
    return forms + ([word] if len(word) <= LONGEST_WORD else [word[i : i + 2] for i in range(len(word) - 1)])


@dataclass
class TermCounter:
    """Counts of known terms per text: words and their forms, or one term for a word that repeats the one before."""

    terms: dict[str, int]
    _places: dict[str, tuple[int, ...]] = field(default_factory=dict)

    def _known(self, word: str) -> tuple[int, ...]:
        places = self._places.get(word)
        if places is None:
            places = tuple(self.terms[term] for term in word_terms(word) if term in self.terms)
            if len(word) <= LONGEST_WORD:
                self._places[word] = places
        return places

    def __call__(self, column: pa.Array) -> np.ndarray:
        codes, known, bounds = words(column)
        if len(self._places) > REMEMBERED_WORDS:
            self._places.clear()
        places = [self._known(word) for word in known]
        sizes = np.fromiter(map(len, places), np.int64, len(places))
        flat = np.fromiter(chain.from_iterable(places), np.int64, sizes.sum())
        row = np.repeat(np.arange(len(column)), np.diff(bounds))
        again = np.append(False, (codes[1:] == codes[:-1]) & (row[1:] == row[:-1]))[: len(codes)]
        new, repeats = codes[~again], row[again] if "again" in self.terms else row[:0]
        rows = np.concatenate([np.repeat(row[~again], sizes[new]), repeats])
        columns = np.concatenate([gather(flat, (np.cumsum(sizes) - sizes)[new], sizes[new]), np.full(len(repeats), self.terms.get("again", 0))])
        counts = np.bincount(rows * len(self.terms) + columns, minlength=len(column) * len(self.terms))
        return counts.reshape(len(column), len(self.terms)).astype(np.float32)


@dataclass
class QualityModel:
    """Labelled texts as unit vectors in a latent space, and the way into it."""

    terms: dict[str, int]
    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    share: float

    def project(self, counts: np.ndarray) -> np.ndarray:
        return _unit(_weighted(counts, self.weights) @ self.axes)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled texts, weighted by cosine."""
        if not len(self.labels):
            return np.full(len(counts), self.share)
        cosines = self.project(counts) @ self.vectors.T
        nearest = np.argpartition(-cosines, min(NEIGHBOURS, len(self.labels)) - 1, axis=1)[:, :NEIGHBOURS]
        weight = np.maximum(np.take_along_axis(cosines, nearest, 1), 0) ** 4
        total = weight.sum(1)
        return np.where(total > 1e-9, (weight * self.labels[nearest]).sum(1) / np.maximum(total, 1e-9), self.share).clip(0, 1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    weighted = np.sqrt(counts)
    weighted *= weights.astype(np.float32)
    return _unit(weighted)


def _texts_with_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each term occurs."""
    for batch in slices(batches):
        seen: Counter[str] = Counter()
        codes, known, bounds = words(batch["text"])
        for a, b in zip(bounds, bounds[1:]):
            seen.update({term for code in np.unique(codes[a:b]) for term in word_terms(known[code])})
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["term", "n"])


def _term_counts(batches: Iterable[pa.RecordBatch], terms: dict[str, int]) -> Iterator[pa.RecordBatch]:
    """The places and counts of the terms that each text has."""
    counter = TermCounter(terms)
    for batch in slices(batches):
        for start in range(0, len(batch), 1000):
            part = batch.slice(start, 1000)
            counts = counter(part["text"])
            row, places = np.nonzero(counts)
            bounds = pa.array(np.searchsorted(row, np.arange(len(part) + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(bounds, pa.array(flat)) for flat in (places.astype(np.int32), counts[row, places])]
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["quality"], *lists], ["doc_id", "quality", "places", "counts"])


def _leading_axes(rows: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` leading right singular vectors of ``rows``, by repeated multiplication."""
    axes = np.random.default_rng(0).normal(size=(rows.shape[1], min(n + SPARE_AXES, rows.shape[1]))).astype(np.float32)
    for _ in range(STEPS):
        axes, _ = np.linalg.qr(rows.T @ (rows @ axes))
    _, _, turn = np.linalg.svd(rows @ axes, full_matrices=False)
    return axes @ turn.T[:, :n]


def fit_quality_model(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> QualityModel:
    """Learn from at most ``sample`` documents of each value of ``labels.quality``.

    Spark picks the terms that most of these texts have and counts them in each. The driver gets
    the counts of the terms that each text has. It holds them as one matrix, weighted in place, whose
    leading singular vectors span the latent space.
    """
    chosen = F.broadcast(labelled_sample(labels.where("quality in (0, 1)"), "quality", sample))
    texts = documents.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "text", F.col("quality").cast("int").alias("quality"))
    texts = settle(texts.repartition(SAMPLE_TASKS, F.xxhash64("doc_id")), "labelled-texts")
    seen = texts.select("text").mapInArrow(_texts_with_terms, "term string, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    picked = [row.term for row in seen.orderBy(F.desc("n"), "term").limit(TERMS - 1).collect()] + ["again"]
    terms = {term: i for i, term in enumerate(picked)}
    kind = texts.schema["doc_id"].dataType.simpleString()
    rows = texts.mapInArrow(partial(_term_counts, terms=terms), f"doc_id {kind}, quality int, places array<int>, counts array<float>").toArrow().sort_by("doc_id")
    quality = rows["quality"].to_numpy().astype(np.float64)
    if not len(quality):
        return QualityModel(terms, np.ones(len(terms)), np.zeros((len(terms), 0), np.float32), np.zeros((0, 0)), quality, 0.5)
    places = pc.list_flatten(rows["places"]).to_numpy()
    weights = np.log((1 + len(rows)) / (1 + np.bincount(places, minlength=len(terms)))) + 0.1
    texts_terms = np.zeros((len(rows), len(terms)), np.float32)
    texts_terms[pc.list_parent_indices(rows["places"]).to_numpy(), places] = pc.list_flatten(rows["counts"]).to_numpy()
    for start in range(0, len(rows), 100):
        texts_terms[start : start + 100] = _weighted(texts_terms[start : start + 100], weights)
    axes = _leading_axes(texts_terms, DIMENSIONS)
    return QualityModel(terms, weights, axes, _unit(texts_terms @ axes), quality, float(quality.mean()))


def _score(batches: Iterable[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    counter = TermCounter(model.terms)
    for batch in slices(batches, limit=1 << 19):
        for start in range(0, len(batch), 1000):
            part = batch.slice(start, 1000)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(model.score(counter(part["text"])), pa.float64())], ["doc_id", "score"])


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Quality of every whole text: ``doc_id, score, predicted``.

    A text without known terms, null and empty ones among them, gets the share of label 1 in the
    sample. ``predicted`` is 1 from a score of 0.3 on. Rows that repeat an id or a text are rows of
    their own; columns besides ``doc_id`` and ``text`` are not read.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    scores = documents.select("doc_id", "text").mapInArrow(partial(_score, model=model), f"doc_id {kind}, score double")
    return scores.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def held_out_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document by a model that four fifths of the labelled ones may teach."""
    model = fit_quality_model(documents, labels.where(~held_out(0, 5)))
    return score_quality(documents, model).select("doc_id", held_out(0, 5).alias("held_out"), "score", "predicted")


def _scored_rows(batches: Iterable[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    """Whole rows with the score of their text."""
    counter = TermCounter(model.terms)
    for batch in batches:
        rows = batch["row"]
        texts = pa.RecordBatch.from_arrays([pc.struct_field(rows, "text"), rows], ["text", "row"])
        for part in slices([texts], limit=1 << 19):
            for start in range(0, len(part), 1000):
                some = part.slice(start, 1000)
                yield pa.RecordBatch.from_arrays([some["row"], pa.array(model.score(counter(some["text"])), pa.float64())], ["row", "score"])


def drop_poor_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those predicted to be poor; all columns stay as they are.

    Each row is judged by its own text, so rows that repeat an id, or have none, stay or go by
    themselves. Null and empty texts get the share of label 1 among the labelled ones.
    """
    model = fit_quality_model(documents, labels.where(~held_out(0, 5)))
    rows = documents.select(F.struct("*").alias("row"))
    scored = rows.mapInArrow(partial(_scored_rows, model=model), StructType([rows.schema["row"], StructField("score", DoubleType())]))
    return scored.where(F.col("score") >= THRESHOLD).select("row.*")
