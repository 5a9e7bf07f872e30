"""Language of texts: known words first, then ever shorter pieces of unknown ones."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phredflow.llm.sampling import held_out, labelled_sample
from phredflow.llm.store import settle
from phredflow.llm.text import gather, slices, words

#: Documents per language that the model is fitted on.
SAMPLE_DOCUMENTS = 2000

#: Words that the model knows, and n-grams of each length: the most frequent ones of the sample.
MOST_TERMS = 50_000

LONGEST_GRAM = 3
UNKNOWN = "und"


def _grams(known: list[str], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Character n-grams of each word with a space at either end, as integers, and the words' bounds."""
    points = np.frombuffer("".join(f" {word} " for word in known).encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    sizes = np.fromiter(map(len, known), np.int64, len(known)) + 2
    grams = np.zeros(len(points), np.int64)
    for i in range(n):
        grams |= np.append(points[i:], np.zeros(i, np.int64))[: len(points)] << 21 * i
    counts = np.maximum(sizes - n + 1, 0)
    starts = np.cumsum(sizes) - sizes
    bounds = np.concatenate([[0], np.cumsum(counts)])
    return grams[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)], bounds


@dataclass
class LanguageModel:
    """Log frequencies by language of words and of character n-grams, longest n-grams first."""

    languages: list[str]
    words: dict[str, int]
    word_scores: np.ndarray
    grams: list[tuple[int, np.ndarray, np.ndarray]]

    def score(self, known: list[str]) -> np.ndarray:
        """Log frequency of each word in each language."""
        scores = np.zeros((len(known), len(self.languages)))
        place = np.fromiter((self.words.get(word, -1) for word in known), np.int64, len(known))
        scores[place >= 0] = self.word_scores[place[place >= 0]]
        left = np.flatnonzero(place < 0)
        for n, keys, values in self.grams:
            if not len(left) or not len(keys):
                continue
            grams, bounds = _grams([known[i] for i in left], n)
            at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
            hit = np.flatnonzero(keys[at] == grams)
            word = np.searchsorted(bounds, hit, "right") - 1
            found, first, counts = np.unique(word, return_index=True, return_counts=True)
            if len(found):
                scores[left[found]] = np.add.reduceat(values[at[hit]], first, axis=0) / counts[:, None]
                left = np.delete(left, found)
        return scores


def _letters(column: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.replace_substring_regex(pc.fill_null(column, ""), r"[^\pL\pM\s]+", " "))


_TERM = "lang string, size int, word string, gram bigint, n bigint"


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each language has each word (``size`` 0) and each n-gram of ``size`` characters."""
    for batch in slices(batches):
        languages = batch["lang"].dictionary_encode()
        codes, known, bounds = words(_letters(batch["text"]))
        grams = [(size, *_grams(known, size)) for size in range(1, LONGEST_GRAM + 1)]
        of_word = np.repeat(languages.indices.to_numpy(), np.diff(bounds))
        for i, language in enumerate(languages.dictionary.to_pylist()):
            present, counts = np.unique(codes[of_word == i], return_counts=True)
            parts = [(0, pa.array([known[code] for code in present], pa.string()), np.zeros(len(present), np.int64), counts)]
            for size, flat, ends in grams:
                sizes = np.diff(ends)[present]
                keys, place = np.unique(gather(flat, ends[present], sizes), return_inverse=True)
                parts.append((size, pa.nulls(len(keys), pa.string()), keys, np.bincount(place, np.repeat(counts, sizes), len(keys)).astype(np.int64)))
            for size, spelled, keys, n in parts:
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(n), pa.string()), pa.array(np.full(len(n), size, np.int32)), spelled, pa.array(keys), pa.array(n, pa.int64())], ["lang", "size", "word", "gram", "n"])


def fit_language_model(documents: DataFrame, sample: int = SAMPLE_DOCUMENTS, most: int = MOST_TERMS) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of at most ``sample`` documents of each language.

    Spark counts words and n-grams, and picks the ``most`` frequent words and n-grams of each length;
    only those reach the driver. Words that occur once in a language are left to the n-grams.
    """
    chosen = F.broadcast(labelled_sample(documents, "lang", sample))
    counts = documents.select("doc_id", "text").join(chosen, "doc_id").select("text", "lang").mapInArrow(_count, _TERM)
    counts = counts.groupBy("size", "word", "gram", "lang").agg(F.sum("n").alias("n")).where("size > 0 or n > 1")
    terms = settle(counts.groupBy("size", "word", "gram").agg(F.sum("n").alias("total"), F.collect_list(F.struct("lang", "n")).alias("by_lang")), "language-terms")
    sums = terms.select("size", F.inline("by_lang")).groupBy("size", "lang").agg(F.sum("n").alias("n")).collect()
    distinct = {row["size"]: row["n"] for row in terms.groupBy("size").agg(F.count("*").alias("n")).collect()}
    languages = sorted({row["lang"] for row in sums})
    totals = np.zeros((LONGEST_GRAM + 1, len(languages)))
    for row in sums:
        totals[row["size"], languages.index(row["lang"])] = row["n"]

    order = Window.partitionBy("size").orderBy(F.desc("total"), "word", "gram")
    by_lang = F.transform(F.array(*map(F.lit, languages)), lambda name: F.coalesce(F.get(F.filter("by_lang", lambda at: at["lang"] == name), 0)["n"], F.lit(0)))
    frequent = terms.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= most)
    table = frequent.select("size", "word", "gram", by_lang.alias("counts")).toArrow() if languages else None

    def scored(size: int) -> tuple[pa.Table, np.ndarray]:
        rows = table.filter(pc.equal(table["size"], size)).sort_by([("gram", "ascending"), ("word", "ascending")]).combine_chunks()
        counts = rows["counts"].combine_chunks().flatten().to_numpy().reshape(len(rows), len(languages))
        return rows, np.log((counts + 0.1) / (totals[size] + 0.1 * distinct.get(size, 0)))

    if not languages:
        return LanguageModel([], {}, np.zeros((0, 0)), [])
    known, scores = scored(0)
    grams = [(size, rows["gram"].to_numpy(), values) for size in range(LONGEST_GRAM, 0, -1) for rows, values in [scored(size)]]
    return LanguageModel(languages, {word: i for i, word in enumerate(known["word"].to_pylist())}, scores, grams)


def _predict(batches: Iterable[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        codes, known, bounds = words(_letters(batch["text"]))
        totals = np.zeros((len(batch), max(1, len(model.languages))))
        full = np.flatnonzero(np.diff(bounds))
        if model.languages and len(full):
            totals[full] = np.add.reduceat(model.score(known)[codes], bounds[full], axis=0)
        chance = np.exp(totals - totals.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        has_letter = pc.fill_null(pc.match_substring_regex(batch["text"], r"\pL"), False).to_numpy(zero_copy_only=False) & bool(model.languages)
        best = chance.argmax(1)
        names = [model.languages[i] if ok else UNKNOWN for i, ok in zip(best, has_letter)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names, pa.string()), pa.array(np.where(has_letter, chance.max(1), 0.0))], ["doc_id", "lang_pred", "score"])


def predict_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every whole text: ``doc_id, lang_pred, score``.

    A word the model knows counts with its frequency in each language. An unknown word counts with
    the mean of its longest known n-grams. ``score`` is the share of the likeliest language. Text
    that is null or has no letter gives ``und`` and 0, as does a model without languages. Rows that
    repeat an id or a text are rows of their own; columns besides ``doc_id`` and ``text`` are not read.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(partial(_predict, model=model), f"doc_id {kind}, lang_pred string, score double")


def held_out_languages(documents: DataFrame) -> DataFrame:
    """Predict every document's language from a model that three quarters of them may teach."""
    model = fit_language_model(documents.where(~held_out(2, 4)))
    return predict_language(documents, model).select("doc_id", held_out(2, 4).alias("held_out"), "lang_pred", "score")
