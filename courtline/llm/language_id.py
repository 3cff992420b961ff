"""Language identification by words first, then by shorter and shorter character n-grams.

Training counts words and character n-grams per language with Spark on a
sample of labelled documents that is bounded for each language. A known word scores by its log frequency
in each language. An unseen word scores by the longest of its n-grams that are
known: all known 4-grams, else 3-grams, and so on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.common import ids_and_texts

UNDETERMINED = "und"
LETTERS = regex.compile(r"\p{L}+")
LONGEST_GRAM = 4
# About how many documents of a language are learned from; all, if it has no more.
# This bounds the model, which comes to the driver and is broadcast.
SAMPLE_DOCUMENTS = 8_000
# Unseen words whose scores a task keeps.
CACHED_WORDS = 400_000
RESULT_SCHEMA = "doc_id bigint, lang_pred string, score double"


@dataclass
class LanguageModel:
    """Log frequencies of words and n-grams; one column of ``scores`` per language."""

    languages: list[str]
    rows: dict[str, int]
    grams: dict[str, int]
    scores: np.ndarray


def fit(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Learn from ``doc_id``, ``text`` and ``lang``; rows without a language or text are skipped.

    About ``sample_documents`` rows of each language are used, chosen by a hash of
    the id, and all rows of a language that has no more than that.
    """
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    # One row per language, so the sizes can be broadcast.
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("size"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000_000)) / 1_000_000_000
    sample = known.join(F.broadcast(sizes), "lang").where(place * F.col("size") < sample_documents)
    words = (
        sample.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("item"))
        .where("item <> ''")
        .groupBy("lang", "item")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    padded = F.concat(F.lit("<"), F.col("item"), F.lit(">"))
    sizes = range(1, LONGEST_GRAM + 1)
    grams = words.select(
        "lang", "n", F.explode(F.flatten(F.array(*[_grams(padded, size) for size in sizes]))).alias("item")
    )
    grams = grams.groupBy("lang", "item").agg(F.sum("n").alias("n"))
    return _model(_counts(words), _counts(grams))


def _grams(word: Column, size: int) -> Column:
    """All substrings of ``size`` characters; a shorter word is its own."""
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(word) - size + 1))
    return F.transform(starts, lambda i: F.substr(word, i, F.lit(size)))


def _counts(counts: DataFrame) -> list[tuple[str, str, int]]:
    """All items of the sampled documents with their language and count."""
    found = counts.select("lang", "item", "n").toArrow()
    return list(zip(*[found.column(c).to_pylist() for c in ("lang", "item", "n")]))


def _model(words: list[tuple[str, str, int]], grams: list[tuple[str, str, int]]) -> LanguageModel:
    languages = sorted({lang for lang, _, _ in words})
    column = {lang: i for i, lang in enumerate(languages)}
    tables, ids = [], []
    start = 0
    for counts in (words, grams):
        items = {item: start + i for i, item in enumerate(sorted({item for _, item, _ in counts}))}
        n = np.zeros((len(items), len(languages)), np.float64)
        for lang, item, count in counts:
            n[items[item] - start, column[lang]] += count
        if len(items):
            # What a language lacks is equally unlikely in all, however little text a language has.
            n += 0.5 * n.sum(axis=0) / n.sum(axis=0).max()
        tables.append(np.log(n / n.sum(axis=0)) if len(items) else n)
        ids.append(items)
        start += len(items)
    scores = np.concatenate(tables).astype(np.float32)
    return LanguageModel(languages, ids[0], ids[1], scores)


class Scorer:
    """Scores documents; keeps the vectors of unseen words up to a bounded number."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self._reset()

    def _reset(self) -> None:
        self.row = dict(self.model.rows)
        self.scores = self.model.scores

    def _grams_of(self, word: str) -> list[int]:
        """The known n-grams of the longest length that has any."""
        padded, grams = f"<{word}>", self.model.grams
        for size in range(LONGEST_GRAM, 0, -1):
            found = [
                grams[g] for i in range(len(padded) - size + 1) if (g := padded[i : i + size]) in grams
            ]
            if found:
                return found
        return []

    def _learn(self, unseen: list[str]) -> None:
        known = [self._grams_of(w) for w in unseen]
        sizes = np.array([len(k) for k in known])
        made = np.zeros((len(unseen), len(self.model.languages)), np.float32)
        if sizes.any():
            filled = sizes > 0
            starts = np.cumsum(sizes[filled]) - sizes[filled]
            flat = np.fromiter((i for k in known for i in k), np.int64, int(sizes.sum()))
            made[filled] = np.add.reduceat(self.model.scores[flat], starts) / sizes[filled, None]
        base = len(self.scores)
        self.row.update((w, base + i) for i, w in enumerate(unseen))
        self.scores = np.concatenate([self.scores, made])

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """Language and its probability for every text; without a letter: undetermined, 0."""
        if len(self.row) > len(self.model.rows) + CACHED_WORDS:
            self._reset()
        words = [LETTERS.findall(t.lower()) for t in texts]
        unseen = {w for of_text in words for w in of_text if w not in self.row}
        if unseen:
            self._learn(list(unseen))
        langs, probabilities = [], []
        for of_text in words:
            if not of_text or not self.model.languages:
                langs.append(UNDETERMINED)
                probabilities.append(0.0)
                continue
            at = np.fromiter(map(self.row.__getitem__, of_text), np.int64, len(of_text))
            total = self.scores[at].sum(axis=0, dtype=np.float64)
            odds = np.exp(total - total.max())
            best = int(odds.argmax())
            langs.append(self.model.languages[best])
            probabilities.append(float(odds[best] / odds.sum()))
        return langs, probabilities


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every document.

    Null texts and texts without a letter are ``und`` with score 0, as is
    everything when the model has learned no language. Ties go to the language
    that sorts first. One row comes back for each input row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(LanguageModel(**shared.value))
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                langs, scores = scorer.predict(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                    ["doc_id", "lang_pred", "score"],
                )

    return ids_and_texts(docs, id_col, text_col).mapInArrow(run, RESULT_SCHEMA)


def keep_identified(docs: DataFrame, model: LanguageModel, least_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text has a language that the model names with ``least_score`` or more."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(LanguageModel(**shared.value))
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                langs, scores = scorer.predict([t or "" for t in part.column("text").to_pylist()])
                keep = [a != UNDETERMINED and s >= least_score for a, s in zip(langs, scores)]
                yield part.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
