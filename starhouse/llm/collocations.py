"""Phrases whose words belong together, counted by dynamic itemset counting.

Texts are dealt into shards that are read in turn, over and over. A word is counted from the start.
A longer phrase is counted as soon as both phrases that it consists of but for its last or first
word have reached the threshold, which may be in the middle of a cycle; counting it ends when it
has been counted in every shard once. So phrases of all lengths are counted side by side, and most
rare ones never. The threshold for a shard is its share of the whole: what is frequent in all of
them together reaches it in one of them. So the counts of each step stand for themselves, and are
added up only at the end.

Which phrases have reached the threshold is kept in a table of fixed size, by hash. Phrases that
share a place in it may be counted without need, which costs time but changes no count: phrases
are counted by their words, completely if they are frequent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.text_arrays import LOWER, find_words, mix, text_blocks
from starhouse.operators.windows import top_n_per_group
from starhouse.sources.scratch import scratch_folder
from starhouse.sources.tables import table_path

SHARDS = 2
SLOT_BITS = 22
NEVER = 255
BLOCK_BYTES = 4 << 20

PIECE_END = np.zeros(256, dtype=bool)
PIECE_END[list(b".,;:!?\n\x0b\x0c\r")] = True
SEPARATORS = PIECE_END.copy()
SEPARATORS[list(b" \t")] = True

COUNTS = "lang string, phrase string, n long"


class PhraseCounter:
    """Counts the phrases of one step, in blocks of texts.

    ``since[k]`` tells for each slot in which step its phrases of ``k + 1`` words were first seen
    often enough.
    """

    def __init__(self, step: int, since: list[np.ndarray]):
        self.step, self.since = step, since

    def due(self, start: np.ndarray) -> np.ndarray:
        """Whether phrases that may be counted after step ``start`` have not been counted in this shard yet."""
        return (start < self.step) & (self.step <= start + SHARDS)

    def count(self, data: np.ndarray, offsets: np.ndarray, languages: pa.DictionaryArray) -> Iterator[pa.RecordBatch]:
        data = LOWER[data]
        words = find_words(data, offsets, SEPARATORS)
        if not len(words.hash):
            return
        names = languages.dictionary
        language = languages.indices.to_numpy()[words.document]
        piece = np.searchsorted(np.flatnonzero(PIECE_END[data]), words.start) + words.document
        hashes = words.hash ^ language_hashes(names)[language]
        start = np.zeros(len(hashes), dtype=np.int16)
        texts = None
        if self.step <= SHARDS:
            # The number of all words, under the phrase of no words.
            yield pa.RecordBatch.from_arrays([names, pa.array([""] * len(names)), pa.array(np.bincount(language, minlength=len(names)))], names=["lang", "phrase", "n"])
        for size in range(1, len(self.since) + 2):
            if size > 1:
                if len(hashes) < 2:
                    return
                known = self.since[size - 2][slots(hashes)].astype(np.int16)
                start = np.maximum(known[:-1], known[1:])
                start[start == NEVER] = NEVER << 4
                hashes = longer(hashes)
            at = np.flatnonzero(self.due(start) & (piece[: len(start)] == piece[size - 1 :]))
            if len(at):
                texts = texts or BlockTexts(data, words.start, words.end)
                first, counts = texts.distinct(language, len(names), at, size)
                yield pa.RecordBatch.from_arrays([names.take(pa.array(language[first])), texts.phrases(first, size), pa.array(counts)], names=["lang", "phrase", "n"])


def language_hashes(names: pa.Array) -> np.ndarray:
    return mix(np.array([int.from_bytes(name.encode(), "little") % ((1 << 61) - 1) for name in names.to_pylist()], dtype=np.uint64))


def longer(hashes: np.ndarray) -> np.ndarray:
    """Hashes of the phrases with one word more."""
    return mix(hashes[:-1] * np.uint64(3) + hashes[1:])


def slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def slots_of_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of words and slot of each phrase (lang, phrase)."""
    for batch in batches:
        for low, high, data, offsets in text_blocks(batch["phrase"]):
            languages = batch["lang"].slice(low, high - low).dictionary_encode()
            words = find_words(data, offsets, SEPARATORS)
            hashes = words.hash ^ language_hashes(languages.dictionary)[languages.indices.to_numpy()[words.document]]
            found = np.zeros(high - low, dtype=np.int32)
            for size in range(1, int(words.per_document.max()) + 1):
                own = words.per_document == size
                found[own] = slots(hashes[words.first[:-1][own]])
                hashes = longer(hashes)
            yield pa.RecordBatch.from_arrays([pa.array(words.per_document.astype(np.int32)), pa.array(found)], names=["size", "slot"])


class BlockTexts:
    """The words of a block, one after the other with a space after each."""

    def __init__(self, data: np.ndarray, start: np.ndarray, end: np.ndarray):
        self.place = np.append(0, np.cumsum(end - start + 1))
        letters = np.ones(self.place[-1], dtype=bool)
        letters[self.place[1:] - 1] = False
        self.data = np.full(self.place[-1], 0x20, dtype=np.uint8)
        self.data[letters] = data[~SEPARATORS[data]]
        strings = pa.StringArray.from_buffers(len(start), pa.py_buffer(self.place.astype(np.int32)), pa.py_buffer(self.data))
        coded = strings.dictionary_encode()
        self.word, self.words = coded.indices.to_numpy().astype(np.int64), len(coded.dictionary)

    def distinct(self, language: np.ndarray, languages: int, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and count of the distinct phrases of ``size`` words that start at ``at``, by language."""
        ids, bound = language[at].astype(np.int64), languages
        for k in range(size):
            if bound * self.words >= 1 << 63:
                ids, bound = np.unique(ids, return_inverse=True)[1], len(ids)
            ids, bound = ids * self.words + self.word[at + k], bound * self.words
        _, first, counts = np.unique(ids, return_index=True, return_counts=True)
        return at[first], counts.astype(np.int64)

    def phrases(self, first: np.ndarray, size: int) -> pa.Array:
        start, end = self.place[first], self.place[first + size] - 1
        places = np.append(0, np.cumsum(end - start))
        content = self.data[np.arange(places[-1]) + np.repeat(start - places[:-1], end - start)]
        return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(places), pa.py_buffer(content)).cast(pa.string())


def count_phrases(documents: DataFrame, folder: str, least: int, most_words: int) -> DataFrame:
    """Occurrences of phrases (key, n), to be added up; complete for those with ``least`` or more.

    The empty phrase has the number of all words of a language. The counts are read from ``folder``, which must exist until they have been used.
    """
    spark = documents.sparkSession
    dealt = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text", (F.monotonically_increasing_id() % SHARDS).cast("int").alias("shard"))
    dealt.where("text is not null").write.partitionBy("shard").parquet(f"{folder}/texts")
    texts = spark.read.schema("lang string, text string, shard int").parquet(f"{folder}/texts")
    since = [np.full(1 << SLOT_BITS, NEVER, dtype=np.uint8) for _ in range(most_words - 1)]
    step, last = 0, SHARDS
    while step < last:
        step += 1
        shared = spark.sparkContext.broadcast((step, since))

        def count(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            counter = PhraseCounter(*shared.value)
            for batch in batches:
                for low, high, data, offsets in text_blocks(batch["text"], BLOCK_BYTES):
                    yield from counter.count(data, offsets, batch["lang"].slice(low, high - low).dictionary_encode())

        counted = texts.where(F.col("shard") == (step - 1) % SHARDS).select("lang", "text").mapInArrow(count, COUNTS)
        # Phrases hold no tabs, so one string can stand for both, in half the room.
        counted.groupBy(F.concat("phrase", F.lit("\t"), "lang").alias("key")).agg(F.sum("n").alias("n")).write.parquet(f"{folder}/counts/step={step}")
        own = phrases_and_languages(spark.read.schema("key string, n long").parquet(f"{folder}/counts/step={step}").where(F.col("n") * SHARDS >= least))
        shorter = own.where((F.col("phrase") != "") & (F.size(F.split("phrase", " ")) < most_words)).select("lang", "phrase")
        # At most as many rows as the tables have slots, whatever the size of the corpus.
        often = shorter.mapInArrow(slots_of_phrases, "size int, slot int").distinct().toArrow()
        sizes, places = often["size"].to_numpy(), often["slot"].to_numpy()
        for size, table in enumerate(since, 1):
            new = places[sizes == size]
            new = new[table[new] == NEVER]
            table[new] = step
            if len(new):
                last = step + SHARDS
        shared.unpersist()
    return spark.read.schema("key string, n long").parquet(f"{folder}/counts")


def phrases_and_languages(counts: DataFrame) -> DataFrame:
    phrase = F.substring_index("key", "\t", 1)
    return counts.select(F.substr("key", F.length(phrase) + 2).alias("lang"), phrase.alias("phrase"), "n")


def without_word(words: Column, first: bool) -> Column:
    """The phrase without its first or its last word."""
    return F.array_join(F.slice(words, 2 if first else 1, F.size(words) - 1), " ")


def score_of_cut() -> Column:
    """a * a / (l * r) in millionths, rounded down; exact, though the products may pass 64 bits."""
    return F.expr("(1000000BD * cast(a as decimal(15, 0)) * cast(a as decimal(15, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")


def find_collocations(documents: DataFrame, least: int = 10, most_words: int = 3, phrases: int = 2000, covered_percent: int = 50) -> DataFrame:
    """The phrases of two to ``most_words`` words of each language that are most of the time used as a whole.

    Texts are lower-cased (A-Z) and cut at punctuation and line breaks; phrases don't reach over
    cuts. A phrase with ``a`` occurrences, ``least`` or more, is cut in two parts that occur ``l``
    and ``r`` times; its score is a * a / (l * r) in millionths, for the cut where that is lowest.
    Phrases that stand in a longer one for ``covered_percent`` of their occurrences or more are
    left out. The first ``phrases`` of each language are returned, with the number ``n`` of words
    in the language. Null languages are called ``und``; null and empty texts have no words;
    repeated rows count each time; other columns are ignored; no rows give no phrases.
    """
    spark = documents.sparkSession
    with scratch_folder(spark, "phrases") as folder:
        counts = count_phrases(documents, folder, least, most_words)
        summed = phrases_and_languages(counts.groupBy("key").agg(F.sum("n").alias("n"))).where((F.col("n") >= least) | (F.col("phrase") == "")).checkpoint()
    totals = summed.where("phrase = ''").select("lang", "n")
    known = summed.where("phrase <> ''").withColumn("size", F.size(F.split("phrase", " ")))
    words = F.split("phrase", " ")
    candidates = known.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), words.alias("words"))

    inside = F.explode(F.array(without_word(F.col("words"), False), without_word(F.col("words"), True))).alias("phrase")
    covered = candidates.where("size > 2").select("lang", inside, "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = candidates.join(covered, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))

    cuts = F.explode(F.transform(F.sequence(F.lit(1), F.col("size") - 1), lambda k: F.struct(
        k.alias("k"), F.array_join(F.slice("words", F.lit(1), k), " ").alias("first"), F.array_join(F.slice("words", k + 1, F.col("size")), " ").alias("rest"))))
    cut = own.select("lang", "phrase", "a", cuts.alias("cut")).select("lang", "phrase", "a", "cut.*")
    left = known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    scored = cut.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).withColumn("score", score_of_cut())
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    ranked = top_n_per_group(lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"), ["lang"], [F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc()], phrases)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collocations of all ``documents``."""
    return find_collocations(spark.read.parquet(table_path(tables_dir, "documents")))
