"""Benchmark decontamination by latent semantic retrieval.

Documents are cut into passages of twenty words, every five words, and for items of at most ten words
into passages of half that length, so that no item drowns in other words. Passages are TF-IDF vectors over
hashed words, with document frequencies counted over all documents. A randomised singular value
decomposition of all passages and of the benchmark gives a small, whitened latent space. For that,
the tasks add every passage with a random sign to one of a few rows; these random mixtures span
nearly the same space as the passages, and only they meet on Spark's driver. Every passage
is projected, and those with a high cosine to part of a benchmark item are candidates. A candidate
counts as a leak if the longest common subsequence of item and document, word by word, covers
nearly the whole item, or most of it together with the item's answer, as in a paraphrase.

The benchmark is the query set: it is compared with every passage, in blocks of items.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.text_arrays import LOWER, NOT_ALPHANUMERIC, Words, find_words, text_blocks
from starhouse.sources.tables import table_path

STEP_WORDS = 5
PASSAGE_WORDS = 4 * STEP_WORDS
TERM_BITS = 14
RANK = 128
"""With fewer dimensions, the search is slower: more passages look like an item and are checked word by word."""
LEAST_COSINE = 0.32
LEAST_SHARED = 0.5
"""Share of a candidate passage's words, or of a shorter item's, that the other side must hold.

Where ``MOSTLY`` of an item's words stand in a document, and others or none in place of the rest,
one of the passages there reaches this share, wherever the item begins.
"""
NEARLY_WHOLE = 0.85
MOSTLY = 0.65
ANSWER_WORDS = 5
"""The answer of an item is its last words, as many as this."""
ANSWER_SHARE = 0.6
MIXTURES = 2 * RANK
"""Random mixtures of all passages that stand for them when the latent space is fitted."""
STRETCH_WORDS = 512
"""Candidates for the same item that begin in one such stretch of a text are first looked at together."""
ITEMS_TOGETHER = 512
"""Items whose words are counted in all passages at once."""
ITEMS_AT_ONCE = 20_000

SCHEMA = "doc_id long, item_id long, coverage double"


def terms_of(words: Words) -> np.ndarray:
    return (words.hash >> np.uint64(64 - TERM_BITS)).astype(np.int64)


def passage_sums(words: Words, table: np.ndarray, size: int = PASSAGE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum of ``table[term]`` over each passage of ``size`` words, with the passage's document and first word.

    ``table`` has a last row of zeros, which fills up incomplete steps.
    """
    counts = words.per_document
    steps = -(-counts // STEP_WORDS)
    first_step = np.append(0, np.cumsum(steps))
    slots = np.full(first_step[-1] * STEP_WORDS, len(table) - 1, dtype=np.int64)
    slots[np.arange(len(words.hash)) + np.repeat(first_step[:-1] * STEP_WORDS - words.first[:-1], counts)] = terms_of(words)
    sums = np.empty((first_step[-1], table.shape[1]), dtype=table.dtype)
    for low in range(0, len(sums), 2048):
        part = table[slots[low * STEP_WORDS : (low + 2048) * STEP_WORDS]]
        part.reshape(-1, STEP_WORDS, table.shape[1]).sum(axis=1, dtype=table.dtype, out=sums[low : low + 2048])
    document = np.repeat(np.arange(len(counts)), steps)
    place = np.arange(len(sums)) - first_step[document]
    passages = sums
    for ahead in (1, 2) if size == PASSAGE_WORDS else (1,):
        follows = np.flatnonzero(document[ahead:] == document[:-ahead])
        longer = passages.copy()
        longer[follows] += passages[follows + ahead]
        passages = longer
    # The last steps of a longer document are no passages of their own.
    own = place <= np.maximum(steps - size // STEP_WORDS, 0)[document]
    return passages[own], document[own], (place * STEP_WORDS + words.first[document])[own]


@dataclass
class Items:
    """Benchmark items of one block, as words and as parts of passage length."""

    ids: list
    words: list[list[int]]
    part_item: np.ndarray
    part_terms: list[np.ndarray]

    @classmethod
    def of(cls, ids: list, texts: pa.Array) -> Items:
        own, part_item, part_terms = [], [], []
        for low, _, data, offsets in text_blocks(texts):
            words = find_words(LOWER[data], offsets, NOT_ALPHANUMERIC)
            terms = terms_of(words)
            for d in range(len(offsets) - 1):
                a, b = int(words.first[d]), int(words.first[d + 1])
                own.append(words.hash[a:b].tolist())
                if b > a:
                    for start in sorted({*range(a, max(b - PASSAGE_WORDS, a) + 1, PASSAGE_WORDS), max(b - PASSAGE_WORDS, a)}):
                        part_item.append(low + d)
                        part_terms.append(terms[start : min(start + PASSAGE_WORDS, b)])
        return cls(ids, own, np.array(part_item, dtype=np.int64), part_terms)

    def part_sums(self, table: np.ndarray) -> np.ndarray:
        return np.array([table[t].sum(axis=0) for t in self.part_terms], dtype=np.float32).reshape(len(self.part_terms), table.shape[1])


@dataclass
class Corpus:
    """What the latent space needs to know of all documents: its size does not grow with them."""

    idf: np.ndarray
    mixtures: np.ndarray
    passages: int


def mix_passages(mixtures: np.ndarray, words: Words, random: np.random.Generator) -> int:
    """Add the term counts of each passage, with a random sign, to a random row; return the number of passages."""
    steps = -(-words.per_document // STEP_WORDS)
    last = np.maximum(steps - PASSAGE_WORDS // STEP_WORDS, 0)
    document, terms = words.document, terms_of(words)
    step = (np.arange(len(terms)) - words.first[document]) // STEP_WORDS
    first_step = np.append(0, np.cumsum(steps))[document]
    drawn = random.integers(0, 2 * len(mixtures), steps.sum())
    cells = mixtures.reshape(-1)
    for back in range(PASSAGE_WORDS // STEP_WORDS):
        inside = np.flatnonzero((step >= back) & (step - back <= last[document]))
        row = drawn[(first_step + step)[inside] - back]
        np.add.at(cells, (row >> 1) * mixtures.shape[1] + terms[inside], (2 * (row & 1) - 1).astype(cells.dtype))
    return int((last + 1)[steps > 0].sum())


def summarize_corpus(documents: DataFrame) -> Corpus:
    """Inverse document frequency of every hashed term, and mixtures of all passages, in one pass over all documents."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n, passages = np.zeros(1 << TERM_BITS, dtype=np.int64), 0, 0
        mixtures = np.zeros((MIXTURES, 1 << TERM_BITS), dtype=np.int32)
        random = np.random.default_rng(TaskContext.get().partitionId())
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch["text"]):
                words = find_words(LOWER[data], offsets, NOT_ALPHANUMERIC)
                both = np.zeros((64, 1 << TERM_BITS), dtype=bool)
                terms, document = terms_of(words), words.document
                for low in range(0, len(offsets) - 1, 64):
                    own = slice(words.first[low], words.first[min(low + 64, len(offsets) - 1)])
                    both[:] = False
                    both[document[own] - low, terms[own]] = True
                    found += both.sum(axis=0)
                n += len(offsets) - 1
                passages += mix_passages(mixtures, words, random)
        if n:
            counts = np.append(found, [n, passages])
            yield pa.RecordBatch.from_pydict({"row": np.arange(-1, MIXTURES, dtype=np.int32), "sums": [counts.tobytes(), *(own.astype(np.int64).tobytes() for own in mixtures)]})

    def add(tables: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(own.as_buffer(), dtype=np.int64) for own in tables["sums"])
        return pa.table({"row": tables["row"][:1], "sums": [total.tobytes()]})

    # Few tasks for each core, since every task gives all mixtures.
    tasks = 3 * documents.sparkSession.sparkContext.defaultParallelism
    partial = documents.select("text").coalesce(tasks).mapInArrow(summarize, "row int, sums binary")
    counts, mixtures = np.zeros((1 << TERM_BITS) + 2, dtype=np.int64), np.zeros((MIXTURES, 1 << TERM_BITS), dtype=np.float32)
    for own in partial.groupBy("row").applyInArrow(add, "row int, sums binary").toLocalIterator():
        sums = np.frombuffer(own["sums"], dtype=np.int64)
        if own["row"] < 0:
            counts = sums
        else:
            mixtures[own["row"]] = sums
    # Words of every document keep a little weight, so that a tiny corpus works too.
    idf = np.maximum(np.log(counts[-2] + 1) - np.log(counts[:-2] + 1), 0.01).astype(np.float32)
    return Corpus(idf, mixtures, int(counts[-1]))


def latent_space(corpus: Corpus, items: Items, rounds: int = 2) -> np.ndarray:
    """Whitened latent coordinates of every hashed term, weighted by its idf; the last row is zero.

    The benchmark's parts weigh as much as all passages, so the space can tell them apart.
    """
    idf = corpus.idf

    def product(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(A'A) times ``factor`` and the factor's Gram matrix under A, for the passages and parts A."""
        table = np.vstack([factor * idf[:, None], np.zeros((1, factor.shape[1]))]).astype(np.float32)
        mixed = corpus.mixtures @ table[:-1]
        own = items.part_sums(table)
        weight = corpus.passages / max(len(own), 1) + 1
        from_items = np.zeros_like(table)
        if len(own):
            sizes = [len(t) for t in items.part_terms]
            add_rows(from_items, np.concatenate(items.part_terms), own, np.repeat(np.arange(len(own)), sizes))
        return (corpus.mixtures.T @ mixed + weight * from_items[:-1]) * idf[:, None], mixed.T @ mixed + weight * (own.T @ own)

    factor = np.random.default_rng(5).standard_normal((len(idf), RANK + 10))
    for _ in range(rounds):
        factor, _ = product(np.linalg.qr(factor)[0])
    factor = np.linalg.qr(factor)[0]
    _, gram = product(factor)
    strengths, turns = np.linalg.eigh(gram)
    strongest = np.argsort(-strengths)[:RANK]
    strongest = strongest[strengths[strongest] > 1e-6 * max(strengths.max(), 1e-9)]
    space = (factor @ turns[:, strongest]) / np.sqrt(strengths[strongest]) * idf[:, None]
    return np.vstack([space, np.zeros((1, space.shape[1]))]).astype(np.float32)


def add_rows(target: np.ndarray, at: np.ndarray, values: np.ndarray, rows: np.ndarray) -> None:
    """Add ``values[rows]`` to ``target[at]``, repeats included."""
    if len(at):
        order = np.argsort(at, kind="stable")
        found, first = np.unique(at[order], return_index=True)
        target[found] += np.add.reduceat(values[rows[order]], first, axis=0)


def common_subsequence(places: dict[int, int], size: int, other: list[int]) -> int:
    """Length of the longest common subsequence; ``places`` has a bit for each position of a word."""
    row, full = (1 << size) - 1, (1 << size) - 1
    for word in other:
        mask = places.get(word)
        if mask:
            taken = row & mask
            row = ((row + taken) | (row - taken)) & full
    return size - row.bit_count()


class Searcher:
    """Finds the items of one block in documents."""

    def __init__(self, items: Items, space: np.ndarray):
        self.items, self.space = items, space
        parts = items.part_sums(space)
        self.parts = parts / np.maximum(np.linalg.norm(parts, axis=1), 1e-9)[:, None]
        self.sizes = np.array([len(words) for words in items.words], dtype=np.int64)
        self.places: dict[int, dict[int, int]] = {}
        short = self.sizes[items.part_item] <= PASSAGE_WORDS // 2
        self.groups = []
        for low in range(0, len(items.words), ITEMS_TOGETHER):
            within = (items.part_item >= low) & (items.part_item < low + ITEMS_TOGETHER)
            for size, own in ((PASSAGE_WORDS, within & ~short), (PASSAGE_WORDS // 2, within & short)):
                if own.any():
                    self.groups.append((size, low, np.flatnonzero(own)))

    def terms_held(self, low: int, own: np.ndarray) -> np.ndarray:
        """For every term, which of the items from ``low`` on hold it, as ones and zeros."""
        held = np.zeros(((1 << TERM_BITS) + 1, min(ITEMS_TOGETHER, len(self.sizes) - low)), dtype=np.uint8)
        for part in own:
            held[self.items.part_terms[part], self.items.part_item[part] - low] = 1
        return held

    def candidates(self, words: Words) -> set[tuple[int, int, int]]:
        """(document, item, first word) of the passages that may hold part of an item."""
        found: set[tuple[int, int, int]] = set()
        if not len(words.hash):
            return found
        projected = {}
        for length, lowest, own in self.groups:
            if length not in projected:
                sums, document, first = passage_sums(words, self.space, length)
                sums /= np.maximum(np.linalg.norm(sums, axis=1), 1e-9)[:, None]
                projected[length] = sums, document, first, np.minimum(words.first[1:][document] - first, length)
            sums, document, first, size = projected[length]
            shared = passage_sums(words, self.terms_held(lowest, own), length)[0]
            parts, part_item = self.parts[own], self.items.part_item[own]
            at_once = max(1, (1 << 19) // len(parts))
            for low in range(0, len(sums), at_once):
                near = np.flatnonzero(sums[low : low + at_once] @ parts.T >= LEAST_COSINE)
                passage = near // len(parts)
                item = part_item.take(near - passage * len(parts))
                passage += low
                likely = shared[passage, item - lowest] >= LEAST_SHARED * np.minimum(size.take(passage), self.sizes.take(item))
                passage, item = passage[likely], item[likely]
                found.update(zip(document[passage].tolist(), item.tolist(), first[passage].tolist(), strict=True))
        return found

    def places_of(self, item: int) -> dict[int, int]:
        """For each word of the item, a bit for each of its positions."""
        places = self.places.get(item)
        if places is None:
            places = self.places[item] = {}
            for i, word in enumerate(self.items.words[item]):
                places[word] = places.get(word, 0) | 1 << i
        return places

    def may_hold(self, item: int, region: list[int]) -> bool:
        """Whether enough of the item's words stand in the region, in any order."""
        places = self.places_of(item)
        return sum(places[word].bit_count() for word in places.keys() & region) >= MOSTLY * len(self.items.words[item])

    def coverage(self, item: int, region: list[int]) -> float:
        """Share of the item that the region holds in order, or 0 if that makes no leak."""
        if not self.may_hold(item, region):
            return 0.0
        words, places = self.items.words[item], self.places_of(item)
        share = common_subsequence(places, len(words), region) / len(words)
        if share >= NEARLY_WHOLE:
            return share
        answer = words[-ANSWER_WORDS:]
        if share >= MOSTLY and len(set(answer) & set(region)) >= ANSWER_SHARE * len(set(answer)):
            return share
        return 0.0

    def search(self, words: Words) -> dict[tuple[int, int], float]:
        """Best coverage by (document, item)."""
        found: dict[tuple[int, int], float] = {}
        stretches = groupby(sorted(self.candidates(words)), lambda own: (own[0], own[1], own[2] // STRETCH_WORDS))
        for (document, item, _), candidates in stretches:
            starts = [first for _, _, first in candidates]
            size = len(self.items.words[item])
            begin = max(int(words.first[document]), starts[0] - size)
            stretch = words.hash[begin : min(int(words.first[document + 1]), starts[-1] + PASSAGE_WORDS + size)].tolist()
            if not self.may_hold(item, stretch):
                continue
            for first in starts:
                if found.get((document, item), 0.0) >= 1:
                    break
                share = self.coverage(item, stretch[max(first - size - begin, 0) : first + PASSAGE_WORDS + size - begin])
                if share > found.get((document, item), 0.0):
                    found[document, item] = share
        return found


def searchers(documents: DataFrame, benchmark: DataFrame) -> Iterator[tuple[Items, np.ndarray]]:
    """For each block of the benchmark's items: the items and the latent space to compare them in."""
    queries = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    blocks = -(-queries.count() // ITEMS_AT_ONCE)
    corpus = summarize_corpus(documents) if blocks else None
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id", "text").toArrow()
        items = Items.of(own["item_id"].to_pylist(), own["text"].combine_chunks() if len(own) else pa.array([], pa.string()))
        yield items, latent_space(corpus, items)


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of documents (doc_id, text) and benchmark items (item_id, text) that the document holds.

    ``coverage`` is the share of the item's words found in order. Null, empty and wordless texts
    leak nothing and are never found. An item may be found in any number of documents and the
    other way round; repeated rows give repeated pairs. Other columns are ignored; an empty
    table on either side gives no pairs.
    """
    spark = documents.sparkSession
    result = spark.createDataFrame([], SCHEMA)
    for block in searchers(documents, benchmark):
        shared = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            searcher = Searcher(*shared.value)
            for batch in batches:
                for low, _, data, offsets in text_blocks(batch["text"]):
                    found = searcher.search(find_words(LOWER[data], offsets, NOT_ALPHANUMERIC))
                    if found:
                        ids = batch["doc_id"].take(pa.array([low + d for d, _ in found]))
                        yield pa.RecordBatch.from_arrays([ids, pa.array([searcher.items.ids[i] for _, i in found], pa.int64()), pa.array(list(found.values()))], names=["doc_id", "item_id", "coverage"])

        result = result.unionByName(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, SCHEMA))
    return result


def drop_leaking_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` in which ``find_leaks`` finds nothing, unchanged and with all columns."""
    kept = documents
    for block in searchers(documents, benchmark):
        shared = documents.sparkSession.sparkContext.broadcast(block)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            searcher = Searcher(*shared.value)
            for batch in batches:
                for low, high, data, offsets in text_blocks(batch["text"]):
                    clean = np.ones(high - low, dtype=bool)
                    clean[[d for d, _ in searcher.search(find_words(LOWER[data], offsets, NOT_ALPHANUMERIC))]] = False
                    yield batch.slice(low, high - low).filter(pa.array(clean))

        kept = kept.mapInArrow(keep, documents.schema)
    return kept


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All items of ``benchmark`` found in ``documents``."""
    return find_leaks(spark.read.parquet(table_path(tables_dir, "documents")), spark.read.parquet(table_path(tables_dir, "benchmark")))
