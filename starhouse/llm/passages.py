"""Removal of passages that documents repeat, by hashed runs of consecutive sentences.

A sentence ends at a full stop, question or exclamation mark before white space, and at a line
break. One of more than twelve words is cut where its words say so: of any twelve in a row, after
the one with the smallest hash. So no piece is longer than twelve words, and a repeated passage is
cut alike in all places, but for its first and last words, whatever stands before it on the line.

From each sentence on, and up to each sentence, the shortest run of at least thirty words is
hashed; such a run always holds three sentences or more. Runs with equal hashes are joined over
the whole corpus. The first one, by document id and place, stays; every sentence that another one
covers is removed. Every sentence of a repeated passage of fifty words lies in such a run. Where a
passage begins or ends within a sentence, up to twelve words stay at that end, and it is found for
certain from seventy words on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from starhouse.llm.text_arrays import LOWER, WHITESPACE, Words, find_words, sequence_hashes, text_blocks
from starhouse.sources.tables import table_path

LONGEST_SENTENCE = 12
RUN_WORDS = 30

SENTENCE_END = np.zeros(256, dtype=bool)
SENTENCE_END[list(b".!?")] = True


def smallest_in_windows(values: np.ndarray, size: int) -> np.ndarray:
    """Index of the smallest value, the first one of equals, in each window of ``size`` values."""
    at, width = np.arange(len(values)), 1
    while width < size:
        step = min(width, size - width)
        left, right = at[:-step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        width += step
    return at


def sentence_bounds(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word and end word of every sentence, and the index of each document's first sentence.

    The words' hashes decide where long sentences are cut, so they must not depend on case.
    """
    n = len(words.start)
    if not n:
        return words.start, words.start, np.zeros(len(words.first), dtype=np.int64)
    breaks = np.flatnonzero(data == 10)
    ends = SENTENCE_END[data[words.end - 1]]
    ends[:-1] |= np.searchsorted(breaks, words.end[:-1]) < np.searchsorted(breaks, words.start[1:])
    ends[words.first[1:][words.first[1:] > words.first[:-1]] - 1] = True
    if n > LONGEST_SENTENCE:
        ended = np.append(0, np.cumsum(ends))
        within = ended[LONGEST_SENTENCE:] == ended[:-LONGEST_SENTENCE]
        ends[smallest_in_windows(words.hash, LONGEST_SENTENCE)[within]] = True
    starts = np.append(0, np.flatnonzero(ends)[:-1] + 1)
    return starts, np.append(starts[1:], n), np.searchsorted(starts, words.first)


def hashed_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, first and last sentence (counted from the document's first) and hash of all runs."""
    words = find_words(LOWER[data], offsets, WHITESPACE)
    start, end, first = sentence_bounds(data, words)
    if not len(start):
        return (np.zeros(0, dtype=np.int64),) * 3 + (np.zeros(0, dtype=np.uint64),)
    document = np.repeat(np.arange(len(first) - 1), np.diff(first))
    every = np.arange(len(start))
    last = np.searchsorted(end, start + RUN_WORDS)
    onward = (last < len(start)) & (document[np.minimum(last, len(start) - 1)] == document)
    begin = np.searchsorted(start, end - RUN_WORDS, "right") - 1
    back = (begin >= 0) & (document[np.maximum(begin, 0)] == document)
    runs = np.unique(np.concatenate([every[onward] * len(start) + last[onward], begin[back] * len(start) + every[back]]))
    a, b = runs // len(start), runs % len(start)
    return document[a], a - first[document[a]], b - first[document[a]], sequence_hashes(words.hash, start[a], end[b])


def runs_of(documents: DataFrame) -> DataFrame:
    """All hashed runs: hash, doc_id, and the first and last sentence in the upper and lower half of ``run``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_blocks(batch["text"]):
                document, first, last, hashes = hashed_runs(data, offsets)
                ids = batch["doc_id"].slice(low, high - low).take(pa.array(document))
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), ids, pa.array((first << 32) | last)], names=["hash", "doc_id", "run"])

    return documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").mapInArrow(find, "hash long, doc_id long, run long")


def repeated_runs(documents: DataFrame) -> DataFrame:
    """doc_id and ``runs``: where each document repeats what stands earlier, in it or in another one."""
    runs = runs_of(documents)
    first = runs.groupBy("hash").agg(F.min(F.struct("doc_id", "run")).alias("first"), F.count("*").alias("n")).where("n > 1")
    # A computed key makes Spark shuffle these few rows anew, and only a join of two shuffles is
    # split where one passage is shared by very many documents.
    first = first.select(F.col("hash").bitwiseXOR(F.lit(0)).alias("hash"), "first")
    return runs.join(first, "hash").where(F.struct("doc_id", "run") > F.col("first")).groupBy("doc_id").agg(F.collect_set("run").alias("runs"))


def cut_runs(text: str, runs: list[int]) -> tuple[str, int]:
    """The text without the sentences of these runs, and how many those are."""
    content = text.encode()
    data = np.frombuffer(content, dtype=np.uint8)
    words = find_words(LOWER[data], np.array([0, len(data)]), WHITESPACE)
    start, _, _ = sentence_bounds(data, words)
    gone = np.zeros(len(start) + 1, dtype=np.int64)
    for run in runs:
        gone[min(run >> 32, len(start))] += 1
        gone[min((run & 0xFFFFFFFF) + 1, len(start))] -= 1
    gone = np.cumsum(gone)[:-1] > 0
    places = np.append(words.start[start], len(data)).tolist()
    kept = b"".join(content[places[i] : places[i + 1]] for i in np.flatnonzero(~gone))
    return (content[: places[0]] + kept).decode(), int(gone.sum())


def remove_repeated_passages(documents: DataFrame, removed: str = "removed_sentences") -> DataFrame:
    """``documents`` (doc_id, text, any other columns) without repeated passages.

    Adds the number of sentences removed from each row. Texts may become empty; null, empty and
    short texts stay as they are, and so do rows with a null doc_id. Rows that share a doc_id
    count as one document, so a repeated row is no repetition. No rows give no rows.
    """
    kept = documents.drop(removed)
    names = kept.columns
    own = repeated_runs(kept).select(F.col("doc_id").alias("_id"), F.col("runs").alias("_runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, len(whole), 500):
                batch = whole.slice(low, 500)
                texts, counts = batch["text"].to_pylist(), np.zeros(len(batch), dtype=np.int32)
                for i in np.flatnonzero(batch["_runs"].is_valid().to_numpy(zero_copy_only=False)):
                    if texts[i] is not None:
                        texts[i], counts[i] = cut_runs(texts[i], batch["_runs"][int(i)].as_py())
                columns = [pa.array(texts, batch["text"].type) if name == "text" else batch[name] for name in names]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(counts)], names=[*names, removed])

    return kept.join(own, F.col("doc_id") == F.col("_id"), "left").drop("_id").mapInArrow(cut, StructType([*kept.schema, StructField(removed, IntegerType())]))


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove repeated passages from all ``documents``."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    return remove_repeated_passages(documents.select("doc_id", "text"))
