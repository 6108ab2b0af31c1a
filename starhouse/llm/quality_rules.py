"""Quality rules: exact text measures with fixed limits, then an n-gram classifier.

A document fails the base rules if it has fewer than ten words, or if more than a fifth of
its words lie in five-word windows that the text holds at least twice. The others are judged
by a logistic regression over hashed words, word pairs and four-byte character n-grams. It is
fitted on labelled rows, calibrated on rows it did not see, and compared with a fixed limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.labelled import class_weights, fit_logistic, labelled_sample, sigmoid
from starhouse.llm.text_arrays import WHITESPACE, Words, find_words, hash_spans, mix, repeats, spans_between, sums_per_document, text_blocks
from starhouse.sources.tables import table_path

FEWEST_WORDS = 10
MOST_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
KEEP_FROM = 0.3
"""Lowest calibrated probability of good quality that keeps a document."""

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True

FEATURE_BITS = 17
"""Each of the three n-gram kinds has two to this power hashed weights."""

SCORE_SCHEMA = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, quality_score double"


def measure(data: np.ndarray, offsets: np.ndarray, words: Words) -> dict[str, np.ndarray]:
    """The exact measures of each document of a block."""
    # Every byte but a UTF-8 continuation byte begins a code point; separators are one byte each.
    points = sums_per_document((data & 0xC0) != 0x80, offsets)
    spaces = sums_per_document(WHITESPACE[data], offsets)
    line_start, line_end = spans_between(data == 10, offsets)
    written = np.searchsorted(words.start, line_start) < np.searchsorted(words.start, line_end)
    line_start, line_end = line_start[written], line_end[written]
    line_first = np.searchsorted(line_start, offsets)
    line_document = np.repeat(np.arange(len(offsets) - 1), np.diff(line_first))
    again, _ = repeats(hash_spans(data, line_start, line_end), line_document)
    return {
        "n_words": words.per_document,
        "word_chars": points - spaces,
        "n_symbols": sums_per_document(SYMBOLS[data], offsets),
        "n_dup_lines": sums_per_document(again, line_first),
        "n_repeat_words": sums_per_document(in_repeated_window(words), words.first),
    }


def in_repeated_window(words: Words) -> np.ndarray:
    """Whether each word lies in a window of words that its document holds more than once."""
    n = len(words.hash) - WINDOW_WORDS + 1
    covered = np.zeros(len(words.hash), dtype=bool)
    if n <= 0:
        return covered
    key = words.hash[:n].copy()
    for k in range(1, WINDOW_WORDS):
        key = key * np.uint64(0x9E3779B97F4A7C15) + words.hash[k : n + k]
    document = words.document
    whole = np.flatnonzero(document[:n] == document[WINDOW_WORDS - 1 :])
    _, repeated = repeats(mix(key[whole]), document[whole])
    for k in range(WINDOW_WORDS):
        covered[whole[repeated] + k] = True
    return covered


def within_documents(features: np.ndarray, first: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Leave out the n-grams that reach over a document's end by up to ``reach`` places."""
    inside = np.ones(first[-1], dtype=bool)
    for back in range(1, reach + 1):
        last = first[1:] - back
        inside[last[last >= first[:-1]]] = False
    return features[inside[: len(features)]], np.append(0, np.cumsum(np.maximum(np.diff(first) - reach, 0)))


def feature_kinds(data: np.ndarray, offsets: np.ndarray, words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashed features by kind, as (feature numbers in text order, first feature of each document)."""
    shift = np.uint64(64 - FEATURE_BITS)
    single = (words.hash >> shift).astype(np.int32)
    pairs = (mix(words.hash[:-1] + np.uint64(3) * words.hash[1:]) >> shift).astype(np.int32) if len(words.hash) > 1 else single[:0]
    wide = data.astype(np.uint32)
    if len(wide) >= 4:
        grams = wide[:-3] | (wide[1:-2] << np.uint32(8)) | (wide[2:-1] << np.uint32(16)) | (wide[3:] << np.uint32(24))
        grams = ((grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURE_BITS)).astype(np.int32)
    else:
        grams = single[:0]
    return [(single, words.first), within_documents(pairs, words.first, 1), within_documents(grams, offsets, 3)]


@dataclass
class NgramClassifier:
    """Logistic regression on the shares of hashed n-grams, with its calibration."""

    weights: np.ndarray
    slope: float
    intercept: float

    def logits(self, kinds: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        total = np.zeros(len(kinds[0][1]) - 1)
        for own, (features, first) in zip(self.weights, kinds, strict=True):
            total += sums_per_document(own[features], first) / np.maximum(np.diff(first), 1)
        return total

    def probability(self, kinds: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        return sigmoid(self.slope * self.logits(kinds) + self.intercept)


def fit_classifier(texts: pa.Array, labels: np.ndarray, share: float, epochs: int = 8, rate: float = 2.0) -> NgramClassifier:
    """Fit by AdaGrad on four fifths of the sample and calibrate on the rest.

    Documents that fail the base rules are not used. Without both classes every document gets
    the known share, or 1 if nothing is known, so nothing is rejected for lack of labels.
    """
    rows, kept = [], []
    for low, high, data, offsets in text_blocks(texts):
        words = find_words(data, offsets, WHITESPACE)
        passed = ~base_failed(words.per_document, sums_per_document(in_repeated_window(words), words.first))
        kinds = feature_kinds(data, offsets, words)
        for d in np.flatnonzero(passed):
            rows.append([f[first[d] : first[d + 1]] for f, first in kinds])
            kept.append(low + d)
    labels = labels[kept]
    weights = np.zeros((3, 1 << FEATURE_BITS), dtype=np.float32)
    if len(set(labels.tolist())) < 2:
        return NgramClassifier(weights, 0.0, 8.0 if not len(labels) or share > 0.5 else -8.0)
    held = np.arange(len(rows)) % 5 == 4
    if len(set(labels[held].tolist())) < 2 or len(set(labels[~held].tolist())) < 2:
        held[:] = False
    balance = class_weights(labels, 0.5)
    squares = np.full_like(weights, 1e-6)
    random = np.random.default_rng(7)
    for _ in range(epochs):
        for i in random.permutation(np.flatnonzero(~held)):
            logit = sum(float(own[f].mean()) for own, f in zip(weights, rows[i], strict=True) if len(f))
            error = float(balance[i] * (sigmoid(np.float64(logit)) - labels[i]))
            for own, seen, f in zip(weights, squares, rows[i], strict=True):
                if len(f):
                    used, counts = np.unique(f, return_counts=True)
                    gradient = error * counts / len(f)
                    seen[used] += gradient**2
                    own[used] -= rate * gradient / np.sqrt(seen[used])
    judged = np.flatnonzero(held) if held.any() else np.arange(len(rows))
    logits = np.array([sum(float(own[f].mean()) for own, f in zip(weights, rows[i], strict=True) if len(f)) for i in judged])
    slope, intercept = fit_logistic(logits[:, None], labels[judged], class_weights(labels[judged], share))
    return NgramClassifier(weights, float(slope), float(intercept))


def base_failed(n_words: np.ndarray, n_repeat_words: np.ndarray) -> np.ndarray:
    return (n_words < FEWEST_WORDS) | (100 * n_repeat_words > MOST_REPEATED_PERCENT * n_words)


def judge_block(model: NgramClassifier, data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Measures and verdict of each document of a block."""
    words = find_words(data, offsets, WHITESPACE)
    found = measure(data, offsets, words)
    failed = base_failed(found["n_words"], found["n_repeat_words"])
    score = model.probability(feature_kinds(data, offsets, words))
    return found | {"base_failed": failed, "kept": ~failed & (score >= KEEP_FROM), "quality_score": score}


def judge_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Measures and verdict of every document of ``documents`` (doc_id, text), learned from ``labels.quality``.

    Null and empty texts have no words and fail the base rules. Repeated rows are judged one by
    one, and other columns are ignored. An empty table gives an empty result.
    """
    shared = documents.sparkSession.sparkContext.broadcast(fit_classifier(*labelled_sample(documents, labels, "quality")))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_blocks(batch["text"]):
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"].slice(low, high - low)} | judge_block(shared.value, data, offsets))

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(judge, SCORE_SCHEMA)


def keep_good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that ``judge_documents`` keeps, unchanged and with all columns."""
    shared = documents.sparkSession.sparkContext.broadcast(fit_classifier(*labelled_sample(documents, labels, "quality")))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_blocks(batch["text"]):
                yield batch.slice(low, high - low).filter(pa.array(judge_block(shared.value, data, offsets)["kept"]))

    return documents.mapInArrow(keep, documents.schema)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every row of the ``documents`` table."""
    return judge_documents(spark.read.parquet(table_path(tables_dir, "documents")), spark.read.parquet(table_path(tables_dir, "labels")))
