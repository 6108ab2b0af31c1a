"""Language identification by cross-parsing entropy.

For each language a suffix automaton is built from labelled text; it accepts exactly the
substrings of that text. A document is cut greedily into the longest phrases the automaton
accepts. Text in the same language needs few, long phrases. The number of phrases, times the
bits that point at a place in the labelled text, per byte of the document, estimates the cross
entropy; the language with the lowest estimate wins.

The automata step through many documents at once: texts are laid side by side in lanes of
``LANE_BYTES``, and one numpy lookup moves all lanes of all languages on by one byte. A phrase
ends at the end of a lane, alike for every language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.llm.labelled import in_fold
from starhouse.llm.text_arrays import LOWER, text_blocks
from starhouse.sources.tables import table_path

LANE_BYTES = 256
UNKNOWN = "und"
LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True

SCHEMA = "doc_id long, lang_pred string, score double"


def language_texts(documents: DataFrame, usable: Column | None = None, documents_per_language: int = 30, longest: int = 20_000, bytes_per_language: int = 16_000) -> dict[str, bytes]:
    """Labelled text of every language in ``lang``, as many bytes of it at most as given.

    Documents are taken in the order of a hash of their id. Those of more than ``longest``
    characters are not learned from, which bounds what reaches Spark's driver.
    """
    known = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & (F.length("text") <= longest))
    if usable is not None:
        known = known.where(usable)
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("doc_id", "lang").withColumn("place", F.row_number().over(first)).where(F.col("place") <= documents_per_language)
    # Three short values for each chosen document, of which there are few per language.
    rows = known.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"]).orderBy("lang", "place").collect()
    texts: dict[str, bytearray] = {}
    for row in rows:
        text = texts.setdefault(row["lang"], bytearray())
        if len(text) < bytes_per_language:
            text += row["text"].lower().encode() + b"\n"
    return {lang: bytes(text[:bytes_per_language]) for lang, text in sorted(texts.items())}


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton whose paths from state 0 spell all substrings."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in symbols:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and c not in moves[state]:
            moves[state][c] = new
            state = link[state]
        if state >= 0:
            target = moves[state][c]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while state >= 0 and moves[state].get(c) == target:
                    moves[state][c] = copy
                    state = link[state]
        last = new
    return moves


class CrossParser:
    """All languages' automata in one lookup table."""

    def __init__(self, texts: dict[str, bytes]):
        self.languages = sorted(texts)
        seen = np.zeros(256, dtype=bool)
        for text in texts.values():
            seen[np.frombuffer(text, dtype=np.uint8)] = True
        seen &= LETTERS
        # Symbol 0 fills up lanes, 1 stands for all that is no letter, 2 for letters never seen.
        self.symbol = np.where(LETTERS, 2, 1).astype(np.uint8)
        self.symbol[np.flatnonzero(seen)] = np.arange(3, 3 + seen.sum())
        width = 3 + int(seen.sum())
        tables, roots, states = [], [], 0
        for lang in self.languages:
            moves = suffix_automaton(self.symbol[np.frombuffer(texts[lang], dtype=np.uint8)].tolist())
            table = np.full((len(moves), width), -1, dtype=np.int64)
            for state, own in enumerate(moves):
                table[state, list(own)] = list(own.values())
            # Where no phrase goes on, the next one starts with this symbol; the lowest bit counts it.
            restart = np.maximum(table[0], 0)
            table = np.where(table < 0, ((restart + states) * width) * 2 + 1, ((table + states) * width) * 2)
            table[:, 0] = (np.arange(len(moves)) + states) * width * 2
            roots.append(states * width)
            states += len(moves)
            tables.append(table.ravel())
        self.table = np.concatenate(tables) if tables else np.zeros(0, dtype=np.int64)
        if self.table.size and self.table.max() < 1 << 31:
            self.table = self.table.astype(np.int32)
        self.roots = np.array(roots, dtype=self.table.dtype)
        self.bits = np.log2([max(len(texts[lang]), 2) for lang in self.languages])

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Phrases that each document (row) needs in each language (column)."""
        symbols = np.append(self.symbol[data], np.uint8(0))
        lanes = -(-np.diff(offsets) // LANE_BYTES)
        document = np.repeat(np.arange(len(lanes)), lanes)
        nth = np.arange(len(document)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        start, end = offsets[document] + nth * LANE_BYTES, offsets[document + 1]
        counts = np.zeros((len(self.languages), len(document)), dtype=np.int32)
        # Groups of lanes keep the working memory small for any length of text.
        for low in range(0, len(document), 4096):
            own = slice(low, low + 4096)
            state = np.repeat(self.roots[:, None], len(start[own]), axis=1)
            for step in range(int(min(LANE_BYTES, (end[own] - start[own]).max()))):
                at = start[own] + step
                move = self.table[state + symbols[np.where(at < end[own], at, len(data))]]
                counts[:, own] += move & 1
                state = move >> 1
        total = np.zeros((len(lanes), len(self.languages)))
        np.add.at(total, document, counts.T + 1)
        return total


@lru_cache(maxsize=1)
def parser_of(texts: tuple[tuple[str, bytes], ...]) -> CrossParser:
    """The parser of these texts, built once in each Python process."""
    return CrossParser(dict(texts))


def identify_languages(documents: DataFrame, labelled: DataFrame | None = None, usable: Column | None = None) -> DataFrame:
    """Predicted language of every document of ``documents`` (doc_id, text).

    Languages are learned from ``labelled`` (doc_id, text, lang), by default the documents
    themselves, as far as ``usable`` allows. A text that is null or has no letter is ``und``
    with score 0, and so is every text if no language is known. The score compares phrase
    counts: 1 if no other language comes near, 1/n if n languages tie; ties go to the first
    name in sort order. Repeated rows are predicted one by one; no rows give no rows.
    """
    shared = documents.sparkSession.sparkContext.broadcast(language_texts(documents if labelled is None else labelled, usable))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = parser_of(tuple(shared.value.items()))
        for batch in batches:
            for low, high, data, offsets in text_blocks(pc.utf8_lower(batch["text"])):
                chosen, score = predict(parser, LOWER[data], offsets)
                names = pa.array([UNKNOWN if c < 0 else parser.languages[c] for c in chosen], pa.string())
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(low, high - low), names, pa.array(score)], names=["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(identify, SCHEMA)


def predict(parser: CrossParser, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the best language of each document, -1 for none, and its score."""
    n = len(offsets) - 1
    if not parser.languages:
        return np.full(n, -1), np.zeros(n)
    phrases = parser.phrases(data, offsets)
    best = np.argmin(phrases * parser.bits, axis=1)
    needed = phrases * parser.bits / parser.bits[best][:, None]
    score = 1 / np.exp(np.minimum(needed[np.arange(n), best][:, None] - needed, 0)).sum(axis=1)
    ascii_letters = np.concatenate([[0], np.cumsum((data >= ord("a")) & (data <= ord("z")))])
    for d in np.flatnonzero(np.diff(ascii_letters[offsets]) == 0):
        if not any(map(str.isalpha, data[offsets[d] : offsets[d + 1]].tobytes().decode())):
            best[d], score[d] = -1, 0.0
    return best, score


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict all ``documents``; those whose id has crc32 remainder 1 of 3 are held out from learning."""
    held_out = in_fold(F.col("doc_id"), 3, 1)
    found = identify_languages(spark.read.parquet(table_path(tables_dir, "documents")), usable=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
