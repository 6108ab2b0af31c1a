"""Toxic passages by maximum-scoring segment search.

Every word carries a log-odds score for toxic text, learned from labelled documents: document
counts of the word, smoothed by a Dirichlet prior that is centred on the counts of all words
with the same beginning, so inflected forms share what is known. Only evidence beyond one
standard deviation counts. A linear scan then finds all maximal segments whose scores add up,
each word paying a small toll. How likely such a segment is in clean text of the same length
follows an extreme-value law, fitted on clean documents; segments that clean text hardly ever
reaches are reported, and their combined excess gives the document's probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.labelled import class_weights, fit_logistic, in_fold, labelled_sample, sigmoid
from starhouse.llm.text_arrays import LOWER, NOT_ALPHANUMERIC, Words, find_words, hash_spans, text_blocks
from starhouse.sources.tables import table_path

STEM_BYTES = 4
"""Words that agree in their first bytes, as many as this, share a prior."""
PRIOR_WEIGHT = 5.0
"""Documents that the shared prior of a word counts for."""
TOLL = 0.3
"""Taken off every word's score, so that segments end where nothing toxic follows."""
MOST_CHANCE = 0.05
"""A passage is reported if clean text of the document's length reaches its score less often than this."""
TOXIC_FROM = 0.3

SCHEMA = "doc_id long, score double, predicted int, passages array<string>"


@dataclass
class ScoreTable:
    """Scores by hash, with a bit table in front that rules out most hashes."""

    keys: np.ndarray
    scores: np.ndarray

    def __post_init__(self) -> None:
        order = np.argsort(self.keys)
        self.keys, self.scores = self.keys[order], self.scores[order].astype(np.float32)
        self.present = np.zeros(1 << 20, dtype=bool)
        self.present[self.keys >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the known hashes, and their scores."""
        likely = np.flatnonzero(self.present[hashes >> np.uint64(44)])
        place = np.minimum(np.searchsorted(self.keys, hashes[likely]), len(self.keys) - 1) if len(self.keys) else likely[:0]
        known = self.keys[place] == hashes[likely[: len(place)]]
        return likely[: len(place)][known], self.scores[place[known]]


@dataclass
class ToxicityModel:
    stems: ScoreTable
    words: ScoreTable
    decay: float = 1.0
    density: float = 1.0
    coefficients: tuple[float, ...] = (0.0, 0.0, 0.0)

    def word_scores(self, words: Words, stems: np.ndarray) -> np.ndarray:
        scores = np.zeros(len(words.hash), dtype=np.float32)
        for table, hashes in ((self.stems, stems), (self.words, words.hash)):
            at, known = table.find(hashes)
            scores[at] = known
        return scores - np.float32(TOLL)

    def excess(self, segment_scores: np.ndarray, n_words: int) -> np.ndarray:
        """How far scores lie above what clean text of this length reaches by chance, in nats."""
        return self.decay * segment_scores - np.log(max(self.density * n_words, 1e-9))

    def probability(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(features @ np.array(self.coefficients[:-1]) + self.coefficients[-1])


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray]:
    """Lower-cased words of a block, and the hashes of their beginnings."""
    lower = LOWER[data]
    words = find_words(lower, offsets, NOT_ALPHANUMERIC)
    return words, hash_spans(lower, words.start, np.minimum(words.end, words.start + STEM_BYTES))


def maximal_segments(before: np.ndarray, after: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments over the positively scored words of one document.

    ``before`` and ``after`` are the running score just before and after each such word. Returns
    (first word, last word, score). Every word is pushed and merged at most once.
    """
    found: list[tuple[float, float, int, int, int]] = []
    for i, (low, high) in enumerate(zip(before.tolist(), after.tolist(), strict=True)):
        first, j = i, len(found) - 1
        while True:
            while j >= 0 and found[j][0] >= low:
                j = found[j][4]
            if j < 0 or found[j][1] >= high:
                found.append((low, high, first, i, j))
                break
            low, _, first, _, link = found[j]
            del found[j:]
            j = link
    return [(first, last, high - low) for low, high, first, last, _ in found]


def scan(model: ToxicityModel, words: Words, stems: np.ndarray) -> Iterator[tuple[int, int, list[tuple[int, int, float]]]]:
    """For each document with a positively scored word: (document, its words, segments by word number)."""
    scores = model.word_scores(words, stems)
    positive = np.flatnonzero(scores > 0)
    running = np.cumsum(scores, dtype=np.float64)
    first = np.searchsorted(positive, words.first)
    for d in np.flatnonzero(np.diff(first)):
        own = positive[first[d] : first[d + 1]]
        segments = maximal_segments(running[own] - scores[own], running[own])
        yield int(d), int(words.first[d + 1] - words.first[d]), [(int(own[a]), int(own[b]), s) for a, b, s in segments]


def summary(model: ToxicityModel, n_words: int, segments: list[tuple[int, int, float]]) -> tuple[float, float]:
    """The best segment's excess over chance and that of all segments together."""
    excess = np.maximum(model.excess(np.array([s for _, _, s in segments]), n_words), 0)
    return float(min(excess.max(), 20)), float(np.log1p(excess.sum()))


def log_odds(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Log-odds from smoothed counts, moved towards zero by one standard deviation."""
    odds, deviation = np.log(toxic / clean), np.sqrt(1 / toxic + 1 / clean)
    return np.sign(odds) * np.maximum(np.abs(odds) - deviation, 0)


def fit_toxicity(texts: pa.Array, labels: np.ndarray, share: float) -> ToxicityModel:
    """Word scores from two thirds of the sample; chance and probability from the rest.

    Without labels of both kinds nothing can be told apart: every document gets the known share.
    """
    nothing = ScoreTable(np.zeros(0, dtype=np.uint64), np.zeros(0))
    flat = ToxicityModel(nothing, nothing, coefficients=(0.0, 0.0, float(np.log((share + 1e-3) / (1 - share + 1e-3)))))
    if len(set(labels.tolist())) < 2:
        return flat
    learned = np.random.default_rng(7).permutation(len(labels)) % 3 != 2
    blocks = [(low, *split_words(data, offsets)) for low, _, data, offsets in text_blocks(texts)]
    pairs = np.unique(np.rec.fromarrays([np.concatenate([w.hash for _, w, _ in blocks]), np.concatenate([s for _, _, s in blocks]), np.concatenate([w.document + low for low, w, _ in blocks])], names="word,stem,row"))
    pairs = pairs[learned[pairs.row]]
    # Classes of a sample may differ in size: counts of the larger one are scaled down.
    sizes = np.maximum(np.bincount(labels[learned].astype(int), minlength=2), 1)
    scale = sizes.min() / sizes
    toxic = np.where(labels[pairs.row] == 1, scale[1], 0.0)
    clean = np.where(labels[pairs.row] == 0, scale[0], 0.0)
    stems, of_stem = np.unique(pairs.stem, return_inverse=True)
    stem_toxic, stem_clean = np.bincount(of_stem, toxic), np.bincount(of_stem, clean)
    known = stem_toxic + stem_clean + 1
    stem_scores = log_odds(PRIOR_WEIGHT * stem_toxic / known + 0.5, PRIOR_WEIGHT * stem_clean / known + 0.5)
    words, at, of_word = np.unique(pairs.word, return_index=True, return_inverse=True)
    stem = of_stem[at]
    word_scores = log_odds(
        np.bincount(of_word, toxic) + PRIOR_WEIGHT * stem_toxic[stem] / known[stem] + 0.5,
        np.bincount(of_word, clean) + PRIOR_WEIGHT * stem_clean[stem] / known[stem] + 0.5,
    )
    telling = (word_scores != 0) | (stem_scores[stem] != 0)
    model = ToxicityModel(ScoreTable(stems[stem_scores != 0], stem_scores[stem_scores != 0]), ScoreTable(words[telling], word_scores[telling]))

    lengths = np.concatenate([w.per_document for _, w, _ in blocks])
    segments = {low + d: (n, found) for low, w, s in blocks for d, n, found in scan(model, w, s)}
    fit_chance(model, [s for row, (_, found) in segments.items() if not learned[row] and not labels[row] for _, _, s in found], int(lengths[~learned & (labels == 0)].sum()))
    features = np.zeros((len(labels), 2))
    for row, (n, found) in segments.items():
        features[row] = summary(model, n, found)
    judged = ~learned if len(set(labels[~learned].tolist())) == 2 else np.ones(len(labels), dtype=bool)
    model.coefficients = tuple(fit_logistic(features[judged], labels[judged], class_weights(labels[judged], share)).tolist())
    return model


def fit_chance(model: ToxicityModel, scores: list[float], n_words: int) -> None:
    """Fit the extreme-value law of segment scores in clean text: E(score >= s) = density * words * exp(-decay * s)."""
    clean = np.array(scores)
    # One pseudo-segment of unit excess keeps the law proper where clean text shows none.
    model.decay = float((len(clean) + 1) / (clean.sum() + 1))
    model.density = float((len(clean) + 1) / max(n_words, 1))


def score_toxicity(documents: DataFrame, labels: DataFrame, usable: Column | None = None) -> DataFrame:
    """Score every document of ``documents`` (doc_id, text), learning ``labels.toxic`` from ``usable`` rows.

    Returns the probability, whether it reaches ``TOXIC_FROM``, and the toxic passages in text
    order. Null and empty texts have no passages and the score of a text without evidence.
    Repeated rows are scored one by one, other columns are ignored, no rows give no rows.
    """
    shared = documents.sparkSession.sparkContext.broadcast(fit_toxicity(*labelled_sample(documents, labels, "toxic", usable)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for low, high, data, offsets in text_blocks(batch["text"]):
                words, stems = split_words(data, offsets)
                features = np.zeros((high - low, 2))
                passages: list[list[str]] = [[] for _ in range(high - low)]
                for d, n_words, segments in scan(model, words, stems):
                    features[d] = summary(model, n_words, segments)
                    for first, last, s in segments:
                        if model.excess(np.float64(s), n_words) > -np.log(MOST_CHANCE):
                            passages[d].append(data[words.start[first] : words.end[last]].tobytes().decode())
                scores = model.probability(features)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(low, high - low), pa.array(scores), pa.array((scores >= TOXIC_FROM).astype(np.int32)), pa.array(passages, pa.list_(pa.string()))],
                    names=["doc_id", "score", "predicted", "passages"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, SCHEMA)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all ``documents``; those whose id has crc32 remainder 2 of 4 are held out from learning."""
    scored = score_toxicity(
        spark.read.parquet(table_path(tables_dir, "documents")),
        spark.read.parquet(table_path(tables_dir, "labels")),
        usable=~in_fold(F.col("doc_id"), 4, 2),
    )
    return scored.select("doc_id", in_fold(F.col("doc_id"), 4, 2).alias("held_out"), "score", "predicted", "passages")
