"""Byte-pair encoding and decoding with a segment tree over adjacent pairs.

A word starts as one symbol per byte. The tree's leaves hold the merge rank of every adjacent
pair, its root the lowest rank, leftmost first. Each merge changes at most three leaves, so a
word of n bytes takes O(n log n) steps however long it is. Encoded words are remembered in each
Python process, since most words of a text have been seen before.

The vocabulary is a ``tokenizers`` JSON file of the kind that lower-cases text, drops white
space and marks word ends. Ids and decoded texts equal those of that library.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.token_columns import RememberedWords, add_decoded, add_tokens, joined_tokens
from starhouse.sources.tables import table_path

NO_MERGE = 1 << 62

NEW_CAPITALS = {
    0x1C89: 0x1C8A, 0xA7CB: 0x0264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5, 0xA7DA: 0xA7DB, 0xA7DC: 0x019B,
    **{capital: capital + 0x20 for capital in range(0x10D50, 0x10D66)}, **{capital: capital + 0x1B for capital in range(0x16EA0, 0x16EB9)},
}
"""Capital letters, with their small ones, that Unicode has added since version 15.1."""


NEW_LETTERS = [
    (0x558, 0x558), (0x58B, 0x58C), (0x88F, 0x88F), (0xC5C, 0xC5C), (0xCDC, 0xCDC), (0x208F, 0x208F), (0x209D, 0x209F), (0xA7CE, 0xA7CF),
    (0xA7DD, 0xA7DD), (0xA7E2, 0xA7E2), (0xA7F1, 0xA7F1), (0xAB6C, 0xAB6D), (0x107BB, 0x107BF), (0x10940, 0x10959), (0x10EC5, 0x10EC7),
    (0x10ED9, 0x10EEE), (0x11B0A, 0x11B0A), (0x11DB0, 0x11DDB), (0x11DE0, 0x11DE9), (0x11DF1, 0x11DF1), (0x1246F, 0x1246F), (0x12475, 0x1247F),
    (0x12550, 0x12686), (0x16EA0, 0x16EB8), (0x16EBB, 0x16ED3), (0x16FF2, 0x16FF6), (0x187F8, 0x187FF), (0x18CD6, 0x18CDA), (0x18D09, 0x18D20),
    (0x18D80, 0x18DF2), (0x18E00, 0x19191), (0x191A0, 0x191D2), (0x1B123, 0x1B128), (0x1B168, 0x1B168), (0x1D6A6, 0x1D6A6), (0x1DF1F, 0x1DF24),
    (0x1DF2B, 0x1DF81), (0x1DF90, 0x1DF96), (0x1DFCD, 0x1DFFF), (0x1E6C0, 0x1E6DE), (0x1E6E0, 0x1E6E2), (0x1E6E4, 0x1E6E5), (0x1E6E7, 0x1E6ED),
    (0x1E6F0, 0x1E6F4), (0x1E6FE, 0x1E6FF), (0x2B73A, 0x2B73F), (0x2B81E, 0x2B81E), (0x2CEA2, 0x2CEAD), (0x323B0, 0x33479), (0x3D000, 0x3FC3F),
]
"""Ranges of the letters and digits that Unicode has added since version 16. The vocabulary's rules count them as symbols."""


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes, in order, for the
    characters from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class WordEncoder(RememberedWords):
    """Encodes and decodes with one vocabulary; unseen words are encoded on first use."""

    def __init__(self, definition: bytes):
        super().__init__()
        read = json.loads(definition)
        steps = [step["type"] for step in read["normalizer"]["normalizers"]]
        model, split = read["model"], read["pre_tokenizer"]["pretokenizers"][0]
        if steps != ["NFC", "Replace", "Lowercase"] or model["end_of_word_suffix"] is None or not split["invert"]:
            raise ValueError("the vocabulary file is not of the lower-casing kind with word ends")
        vocabulary = model["vocab"]
        pattern, new = split["pattern"]["Regex"], "".join(f"{chr(a)}-{chr(b)}" for a, b in NEW_LETTERS)
        self.pieces = regex.compile(pattern)
        self.new = re.compile(f"[{new}{''.join(map(chr, NEW_CAPITALS))}]")
        self.old_pieces = regex.compile(pattern.replace(r"\p{L}", rf"[\p{{L}}--[{new}]]").replace(r"\p{N}", rf"[\p{{N}}--[{new}]]"), regex.VERSION1)
        self.special = {token["content"]: token["id"] for token in read["added_tokens"]}
        self.special_text = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        suffix = model["end_of_word_suffix"]
        self.inner = [vocabulary[c] for c in byte_symbols()]
        self.final = [vocabulary[c + suffix] for c in byte_symbols()]
        self.width = len(vocabulary) + len(self.special)
        self.rank, self.merged = {}, []
        for rank, (left, right) in enumerate(model["merges"]):
            self.rank[vocabulary[left] * self.width + vocabulary[right]] = rank
            self.merged.append(vocabulary[left + right])
        tokens = [""] * (1 + max([*vocabulary.values(), *self.special.values()]))
        for token, number in (vocabulary | self.special).items():
            tokens[number] = token
        self.tokens = pa.array(tokens, pa.string())

    def encode_word(self, word: str) -> list[int]:
        *inner, final = word.encode()
        return self.merge([*(self.inner[b] for b in inner), self.final[final]])

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply the lowest-ranked merge, leftmost first, until no adjacent pair has one."""
        n, rank, width = len(symbols), self.rank, self.width
        if n == 1:
            return symbols
        leaves = 1 << (n - 2).bit_length()
        tree = [NO_MERGE] * (2 * leaves)
        for i in range(n - 1):
            found = rank.get(symbols[i] * width + symbols[i + 1])
            if found is not None:
                tree[leaves + i] = found * leaves + i
        for node in range(leaves - 1, 0, -1):
            left, right = tree[2 * node], tree[2 * node + 1]
            tree[node] = left if left < right else right
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        while tree[1] != NO_MERGE:
            lowest, i = divmod(tree[1], leaves)
            gone = after[i]
            follower = after[i] = after[gone]
            symbols[i] = self.merged[lowest]
            changed = [(gone, NO_MERGE), (i, NO_MERGE)]
            if follower < n:
                before[follower] = i
                found = rank.get(symbols[i] * width + symbols[follower])
                if found is not None:
                    changed[1] = (i, found * leaves + i)
            if i:
                earlier = before[i]
                found = rank.get(symbols[earlier] * width + symbols[i])
                changed.append((earlier, NO_MERGE if found is None else found * leaves + earlier))
            for at, value in changed:
                node = leaves + at
                if node >= 2 * leaves:  # the last symbol starts no pair
                    continue
                tree[node] = value
                while node > 1:
                    other = tree[node ^ 1]
                    lower = value if value < other else other
                    node >>= 1
                    if tree[node] == lower:
                        break
                    tree[node] = value = lower
        kept, i = [], 0
        while i < n:
            kept.append(symbols[i])
            i = after[i]
        return kept

    def encode(self, text: str) -> bytes:
        """Token ids of a text, as little-endian 32-bit integers."""
        if self.special_text is None or "<" not in text:
            return self.encode_plain(text)
        parts = self.special_text.split(text)
        return b"".join(np.int32(self.special[part]).tobytes() if i % 2 else self.encode_plain(part) for i, part in enumerate(parts))

    def encode_plain(self, text: str) -> bytes:
        if not text.isascii():
            # Each capital sigma becomes the plain small one, also at the end of a word.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
            if self.new.search(text):
                return b"".join(map(self.__getitem__, self.old_pieces.findall(text.translate(NEW_CAPITALS).lower())))
        return b"".join(map(self.__getitem__, self.pieces.findall(text.lower())))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        return joined_tokens(self.tokens, ids, " ")


@lru_cache(maxsize=1)
def encoder_of(definition: bytes) -> WordEncoder:
    """The encoder of a vocabulary file's contents, made once in each Python process."""
    return WordEncoder(definition)


def read_definition(vocabulary_path: str) -> bytes:
    with open(vocabulary_path, "rb") as file:
        return file.read()


def encode_texts(documents: DataFrame, vocabulary_path: str, text: str = "text", ids: str = "token_ids", decoded: str | None = None) -> DataFrame:
    """Add the token ids of each text and, if ``decoded`` names a column, the text read back from them.

    Null and empty texts get an empty array. Special tokens are recognized where their strings
    stand in a text; none are added. Columns of the same names are replaced; rows are otherwise
    kept as they are.
    """
    return add_tokens(documents, read_definition(vocabulary_path), encoder_of, text, ids, decoded)


def decode_ids(encoded: DataFrame, vocabulary_path: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add the text that an array of token ids stands for: the tokens, joined by spaces.

    A null array gives a null text. The column ``decoded`` is replaced if it exists.
    """
    return add_decoded(encoded, read_definition(vocabulary_path), encoder_of, ids, decoded)


def token_digests(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Encode and decode all ``documents``: token count, and digests of the ids and of the decoded text.

    The vocabulary defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return encode_texts(documents, path, decoded="decoded").select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
