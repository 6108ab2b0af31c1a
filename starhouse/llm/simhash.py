"""Near-duplicate documents by SimHash fingerprints and fuzzy keys from the Golay code.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's word shingles. Two
texts are linked if their fingerprints differ in at most three bits. To find such pairs without
comparing all, a fingerprint is cut into segments of 23, 23 and 18 bits. Three errors leave at
least two segments with one error at most. The perfect binary Golay code assigns every 23-bit
word its one codeword within three errors, so a word one error away lies within four of that
codeword. Each pair of segments is therefore stored under the codewords it decodes to and
looked up under all codewords within four errors: one for a seventh of the words, six for the
others. The join finds every link and few other pairs; the exact bit distance settles those.

Exact copies meet in one fingerprint before the join, and at most 43,744 other fingerprints lie
within three bits of one, so no group of copies, however large, is expanded into pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starhouse.llm.components import connected_components
from starhouse.llm.text_arrays import text_blocks
from starhouse.session import ensure_checkpoint_dir
from starhouse.sources.tables import table_path

SHINGLE_WORDS = 3
MOST_DIFFERENT_BITS = 3
HASH_SEED = 42
SEGMENTS = ((0, 23), (23, 23), (46, 18))
"""First bit and width of the segments; the last one is filled up with zeros to 23 bits."""
GENERATOR = 0b101011100011
"""The Golay code's generator polynomial, x^11 + x^9 + x^7 + x^6 + x^5 + x + 1."""

PIECE_BYTES = 1 << 20
SPACE = re.compile(rb"[\x20\x09-\x0D]")


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority bits over the hashes of all shingles, repeats included; 0 for a text without words.

    ASCII letters are lower-cased. Fewer words than a shingle has are hashed as one. Long texts
    are worked through piece by piece.
    """
    votes, total, start, carried = np.zeros(64, dtype=np.int64), 0, 0, []
    while start < len(text):
        end = start + PIECE_BYTES
        if end < len(text):
            space = SPACE.search(text, end)
            end = space.start() if space else len(text)
        words = carried + text[start:end].lower().split()
        carried, start = words[-(shingle_words - 1) :] if shingle_words > 1 else [], end
        if len(words) >= shingle_words:
            total += _vote(words, shingle_words, votes)
    if not total and carried:
        total = _vote(carried, len(carried), votes)
    return int(np.packbits(2 * votes > total, bitorder="little").view("<u8")[0])


def _vote(words: list[bytes], size: int, votes: np.ndarray) -> int:
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:-1].tolist()]
    hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts, (ends[size - 1 :] - 1).tolist(), strict=False)], dtype="<u8")
    for low in range(0, len(hashes), 1 << 14):
        votes += np.unpackbits(hashes[low : low + (1 << 14)].view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return len(hashes)


def syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator; zero for codewords."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= ((rest >> bit) & 1) * (GENERATOR << (bit - 11))
    return rest


@lru_cache(maxsize=1)
def error_patterns() -> np.ndarray:
    """By syndrome: the errors of up to three bits, then the five of four bits, -1 where there are none."""
    table = np.full((2048, 6), -1, dtype=np.int64)
    for weight in range(5):
        errors = np.array([sum(1 << i for i in places) for places in combinations(range(23), weight)], dtype=np.int64)
        found = syndromes(errors)
        order = np.argsort(found, kind="stable")
        found, errors = found[order], errors[order]
        nth = np.arange(len(found)) - np.searchsorted(found, found)
        table[found, nth + (weight == 4)] = errors
    return table


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each fingerprint, the three keys it is stored under and the keys it is looked up under (-1: none).

    A codeword is named by its upper 12 bits. A key joins two codewords with the number of the
    segment that is left out.
    """
    patterns, near = error_patterns(), []
    for first, width in SEGMENTS:
        segment = ((fingerprints >> np.uint64(first)) & np.uint64((1 << width) - 1)).astype(np.int64)
        own = patterns[syndromes(segment)]
        near.append(np.where(own < 0, -1, (segment[:, None] ^ own) >> 11))
    stored, looked_up = [], []
    for left_out, (a, b) in enumerate(((1, 2), (0, 2), (0, 1))):
        both = (near[a][:, :, None] << 12) | near[b][:, None, :]
        keys = np.where((near[a][:, :, None] < 0) | (near[b][:, None, :] < 0), -1, both | (left_out << 24))
        stored.append(keys[:, 0, 0])
        looked_up.append(keys.reshape(len(fingerprints), -1))
    return np.column_stack(stored), np.concatenate(looked_up, axis=1)


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, others: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, ``others`` (bigint columns) and fingerprint (as a signed bigint) of every document; null texts have no words."""
    names = ["doc_id", *others]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_blocks(batch["text"]):
                content = data.tobytes()
                found = [fingerprint(content[a:b], shingle_words) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([*(batch[name].slice(low, high - low) for name in names), pa.array(np.array(found, dtype=np.uint64).view(np.int64))], names=[*names, "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), *others, "text").mapInArrow(compute, ", ".join(f"{name} long" for name in [*names, "fingerprint"]))


def near_links(nodes: DataFrame) -> DataFrame:
    """All pairs of ``nodes`` (node, fingerprint), with distinct fingerprints, that differ in few bits, as (a, b)."""

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 4096):
                own = batch.slice(low, 4096)
                stored, looked_up = fuzzy_keys(own["fingerprint"].to_numpy().view(np.uint64))
                used = looked_up >= 0
                lists = [
                    pa.ListArray.from_arrays(np.arange(len(own) + 1, dtype=np.int32) * 3, stored.ravel().astype(np.int32)),
                    pa.ListArray.from_arrays(np.append(0, np.cumsum(used.sum(axis=1))).astype(np.int32), looked_up[used].astype(np.int32)),
                ]
                yield pa.RecordBatch.from_arrays([own["node"], own["fingerprint"], *lists], names=["node", "fingerprint", "stored", "looked_up"])

    keyed = nodes.select("node", "fingerprint").mapInArrow(add_keys, "node long, fingerprint long, stored array<int>, looked_up array<int>")
    stored = keyed.select(F.explode("stored").alias("key"), F.col("node").alias("a"), F.col("fingerprint").alias("fa"))
    looked_up = keyed.select(F.explode("looked_up").alias("key"), F.col("node").alias("b"), F.col("fingerprint").alias("fb"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("fa").bitwiseXOR(F.col("fb"))) <= MOST_DIFFERENT_BITS)
    return stored.join(looked_up, "key").where(near).select("a", "b").distinct()


def group_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Fingerprint and group of every document of ``documents`` (doc_id, text).

    A group is all that is linked, directly or through others; ``component_id`` is its smallest
    doc_id. Texts without words share fingerprint zero and are linked like any others. There is
    a row for each input row, repeated ones too; other columns are ignored. A null doc_id
    belongs to its text's group and never names one: the group of null ids alone is null.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    # Two numbers a document, written once so that texts are hashed once.
    found = fingerprints(documents, shingle_words).checkpoint()
    nodes = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    components = connected_components(near_links(nodes.select(F.col("fingerprint").alias("node"), "fingerprint")))
    grouped = nodes.join(components, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("group")).checkpoint()
    # A computed key, so that Spark can split a group of very many fingerprints.
    named = grouped.groupBy("group").agg(F.min("first").alias("component_id")).select(F.col("group").bitwiseXOR(F.lit(0)).alias("group"), "component_id")
    groups = grouped.join(named, "group").select("fingerprint", "component_id")
    return found.join(groups, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row of each group of near duplicates, unchanged and with all columns.

    That is the row with the smallest doc_id, and of several with that doc_id the one with the
    smallest hash. Only texts make a group: rows that share a doc_id but no text are apart. A row
    without a doc_id stays only if its whole group has none.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    rows = documents.withColumn("_row", F.xxhash64("doc_id", "text"))
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "_row")
    nodes = fingerprints(rows, shingle_words, ("_row",)).groupBy("fingerprint").agg(F.min(order).alias("first")).checkpoint()
    components = connected_components(near_links(nodes.select(F.col("fingerprint").alias("node"), "fingerprint")))
    groups = nodes.join(components, F.col("fingerprint") == F.col("node"), "left").groupBy(F.coalesce("component", "fingerprint").alias("group"))
    first = groups.agg(F.min("first").alias("first")).select("first._row")
    return rows.join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(documents.columns)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all rows of the ``documents`` table."""
    return group_near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")))
