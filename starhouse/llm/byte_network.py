"""Quality scores from a small convolutional network over bytes, written in numpy.

The whole document is cut into overlapping chunks of bytes. A byte's symbol also tells whether
the last eight bytes repeat what stood just before them. Learned filters slide over the embedded
symbols; each keeps its strongest response in a chunk. The strongest chunk and the average chunk
are combined into one probability, calibrated on documents the network did not learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.labelled import class_weights, fit_logistic, in_fold, labelled_sample, sigmoid
from starhouse.llm.text_arrays import text_blocks
from starhouse.sources.tables import table_path

CHUNK, CHUNK_STEP = 256, 192
GROUP = 4
"""Filters span two groups of this many bytes and move by one group."""
WIDTH, FILTERS = 8, 16
REPEAT_RUN, LONGEST_LAG = 8, 36
PADDING = 512
GOOD_FROM = 0.3

SCHEMA = "doc_id long, score double, predicted int"


def chunk_symbols(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(document of each chunk, symbols by chunk and place), some thousand chunks at a time."""
    sizes = np.diff(offsets)
    counts = np.where(sizes > 0, np.maximum(-(-(sizes - CHUNK + CHUNK_STEP) // CHUNK_STEP), 1), 0)
    document = np.repeat(np.arange(len(sizes)), counts)
    start = offsets[document] + (np.arange(len(document)) - np.repeat(np.cumsum(counts) - counts, counts)) * CHUNK_STEP
    for low in range(0, len(document), 1024):
        own = document[low : low + 1024]
        places = start[low : low + 1024, None] + np.arange(CHUNK)
        outside = places >= offsets[own + 1][:, None]
        chunks = data[np.minimum(places, len(data) - 1)]
        repeated = np.zeros(chunks.shape, dtype=bool)
        for lag in range(1, LONGEST_LAG + 1):
            run = chunks[:, lag:] == chunks[:, :-lag]
            for k in (1, 2, 4):  # after these steps a run of eight equal bytes is left
                run = run[:, k:] & run[:, :-k]
            repeated[:, lag + REPEAT_RUN - 1 :] |= run
        symbols = chunks.astype(np.int16) + np.int16(256) * repeated
        symbols[outside] = PADDING
        yield own, symbols


@dataclass
class ByteNetwork:
    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def random(cls, seed: int = 3) -> ByteNetwork:
        r = np.random.default_rng(seed)
        embedding = r.normal(0, 0.5, (PADDING + 1, WIDTH))
        embedding[PADDING] = 0
        filters = r.normal(0, 0.25, (2, GROUP * WIDTH, FILTERS))
        return cls(*(x.astype(np.float32) for x in (embedding, filters, np.zeros(FILTERS), r.normal(0, 0.1, 2 * FILTERS + 1))))

    def respond(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of each filter in each chunk, and the group where it begins."""
        groups = self.embedding[symbols].reshape(len(symbols), CHUNK // GROUP, -1)
        responses = groups[:, :-1] @ self.filters[0] + groups[:, 1:] @ self.filters[1]
        at = responses.argmax(axis=1)
        best = np.take_along_axis(responses, at[:, None], axis=1)[:, 0] + self.bias
        return np.maximum(best, 0), at

    def features(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each document: the strongest and the average chunk response of every filter."""
        n = len(offsets) - 1
        most, total, chunks = np.zeros((n, FILTERS), dtype=np.float32), np.zeros((n, FILTERS)), np.zeros(n)
        for document, symbols in chunk_symbols(data, offsets):
            best, _ = self.respond(symbols)
            first = np.flatnonzero(np.diff(document, prepend=-1))
            own = document[first]
            most[own] = np.maximum(most[own], np.maximum.reduceat(best, first, axis=0))
            total[own] += np.add.reduceat(best, first, axis=0)
            chunks[own] += np.diff(np.append(first, len(document)))
        return np.column_stack([most, total / np.maximum(chunks, 1)[:, None]])

    def logits(self, features: np.ndarray) -> np.ndarray:
        return features @ self.output[:-1] + self.output[-1]

    def probability(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * self.logits(self.features(data, offsets)).astype(np.float64) + self.intercept)

    def gradients(self, chunks: list[np.ndarray], labels: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
        """Gradients of the weighted log loss over a few documents, each given by its chunks."""
        symbols = np.concatenate(chunks)
        sizes = np.array([len(c) for c in chunks])
        first = np.cumsum(sizes) - sizes
        best, at = self.respond(symbols)
        most, mean = np.maximum.reduceat(best, first, axis=0), np.add.reduceat(best, first, axis=0) / sizes[:, None]
        features = np.column_stack([most, mean])
        error = (weights * (sigmoid(self.logits(features)) - labels) / len(labels)).astype(np.float32)
        document = np.repeat(np.arange(len(sizes)), sizes)
        # The strongest chunk and the average chunk both pass the error on to the responses.
        back = error[document, None] * (self.output[:FILTERS] * (best == most[document]) + self.output[FILTERS:-1] / sizes[document, None])
        back *= best > 0
        chunk, which = np.nonzero(back)
        g, group = back[chunk, which].astype(np.float32), at[chunk, which]
        places = group[:, None] * GROUP + np.arange(2 * GROUP)
        seen = symbols[chunk[:, None], places]
        inputs = self.embedding[seen].reshape(len(g), 2, -1)
        filters = np.zeros_like(self.filters)
        embedding = np.zeros_like(self.embedding)
        for f in range(FILTERS):
            own = which == f
            filters[:, :, f] = np.einsum("n,nik->ik", g[own], inputs[own])
        pushed = (g[:, None, None] * self.filters[:, :, which].transpose(2, 0, 1)).reshape(-1, WIDTH)
        for w in range(WIDTH):
            embedding[:, w] = np.bincount(seen.ravel(), pushed[:, w], PADDING + 1)
        embedding[PADDING] = 0
        return [embedding, filters, back.sum(axis=0).astype(np.float32), np.append(error @ features, error.sum()).astype(np.float32)]


def fit_network(texts: pa.Array, labels: np.ndarray, share: float, epochs: int = 6, batch: int = 32, rate: float = 0.01) -> ByteNetwork:
    """Fit by Adam on four fifths of the sample, and calibrate on the rest.

    Without labels of both kinds every document gets the known share, or 1 if nothing is known.
    """
    network = ByteNetwork.random()
    if len(set(labels.tolist())) < 2:
        network.slope, network.intercept = 0.0, 8.0 if not len(labels) or share > 0.5 else -8.0
        return network
    chunks: list[np.ndarray] = []
    kept = []
    for low, high, data, offsets in text_blocks(texts):
        parts: dict[int, list[np.ndarray]] = {}
        for document, symbols in chunk_symbols(data, offsets):
            for d in np.unique(document):
                parts.setdefault(int(d), []).append(symbols[document == d])
        for d, own in parts.items():
            chunks.append(np.concatenate(own))
            kept.append(low + d)
    labels = labels[kept]
    random = np.random.default_rng(11)
    held = random.permutation(len(labels)) % 5 == 4
    if len(set(labels[held].tolist())) < 2 or len(set(labels[~held].tolist())) < 2:
        held[:] = False
    balance = class_weights(labels, 0.5)
    parameters = [network.embedding, network.filters, network.bias, network.output]
    means, squares, step = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters], 0
    for _ in range(epochs if len(labels) > 1000 else 3 * epochs):
        order = random.permutation(np.flatnonzero(~held))
        for low in range(0, len(order), batch):
            own, step = order[low : low + batch], step + 1
            for p, m, s, g in zip(parameters, means, squares, network.gradients([chunks[i] for i in own], labels[own], balance[own]), strict=True):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    judged = np.flatnonzero(held) if held.any() else np.arange(len(labels))
    responses = []
    for i in judged:
        best, _ = network.respond(chunks[i])
        responses.append(np.append(best.max(axis=0), best.mean(axis=0)))
    slope, intercept = fit_logistic(network.logits(np.array(responses))[:, None], labels[judged], class_weights(labels[judged], share))
    network.slope, network.intercept = float(slope), float(intercept)
    return network


def score_quality(documents: DataFrame, labels: DataFrame, usable: Column | None = None) -> DataFrame:
    """Probability of good quality for every document of ``documents`` (doc_id, text).

    Learned from ``labels.quality`` of ``usable`` rows. ``predicted`` says whether the score
    reaches ``GOOD_FROM``. Null and empty texts have no chunks and get the score of a text
    without any response. Repeated rows are scored one by one; other columns are ignored; no
    rows give no rows.
    """
    shared = documents.sparkSession.sparkContext.broadcast(fit_network(*labelled_sample(documents, labels, "quality", usable)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_blocks(batch["text"]):
                found = shared.value.probability(data, offsets)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(low, high - low), pa.array(found), pa.array((found >= GOOD_FROM).astype(np.int32))], names=["doc_id", "score", "predicted"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, SCHEMA)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all ``documents``; those whose id has crc32 remainder 0 of 5 are held out from learning."""
    held_out = in_fold(F.col("doc_id"), 5, 0)
    scored = score_quality(spark.read.parquet(table_path(tables_dir, "documents")), spark.read.parquet(table_path(tables_dir, "labels")), usable=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
