"""SentencePiece encoding and decoding, exact for merge-type models, by backtracking.

A merge-type model joins the neighbouring symbols whose union has the best score, the leftmost of
equals, until nothing can be joined. The result is the only way to cut a text into pieces such
that any two neighbours, joined and merged anew, come apart into the same two pieces. So instead
of merging, the encoder looks for that cut: it takes the longest piece that starts at a place,
found in a trie, and falls back to shorter ones while the piece doesn't go with the one before it.
Places from which no piece leads on are marked and never tried again, so the time grows with the
length of a text and not with the number of ways to cut it.

No piece goes on after a word's end, so words are encoded one by one and remembered for a while.
Characters that are no pieces are written as their bytes.
"""

from __future__ import annotations

import codecs
import os
import re
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby, pairwise
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from starhouse.llm.token_columns import RememberedWords, add_decoded, add_tokens, joined_tokens
from starhouse.sources.tables import table_path

SPACE = "▁"
"""Stands for a space in a model's pieces."""

LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
"""Latin letters, as ranges. They share no piece with other characters but a space before them."""

codecs.register_error("each_byte", lambda error: ("�", error.start + 1))


@dataclass(frozen=True)
class PieceModel:
    """What a model file says: normal pieces with their scores, and what every id decodes to."""

    pieces: tuple[tuple[str, int, float], ...]
    unknown: int
    byte_ids: tuple[int, ...]
    decoded: tuple[bytes, ...]

    @classmethod
    def read(cls, path: str) -> PieceModel:
        """Read a model file; ValueError if it isn't of the kind that this module encodes."""
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        kind, rules = type(model.pieces[0]), model.normalizer_spec
        normal = tuple((p.piece, i, p.score) for i, p in enumerate(model.pieces) if p.type == kind.NORMAL)
        single = {piece for piece, _, _ in normal if len(piece) == 1}
        plain = rules.name == "identity" and rules.add_dummy_prefix and rules.escape_whitespaces and not rules.remove_extra_whitespaces
        if (
            model.trainer_spec.model_type != model.trainer_spec.BPE
            or not plain
            or any(p.type in (kind.USER_DEFINED, kind.UNUSED) for p in model.pieces)
            or any(SPACE in piece.lstrip(SPACE) or not single.issuperset(piece) for piece, _, _ in normal)
        ):
            raise ValueError(f"{path} is no merge-type model of unchanged texts whose pieces end with a word")
        byte_ids, decoded = [-1] * 256, []
        for i, piece in enumerate(model.pieces):
            if piece.type == kind.BYTE:
                byte_ids[int(piece.piece[1:-1], 16)] = i
                decoded.append(bytes([int(piece.piece[1:-1], 16)]))
            elif piece.type == kind.UNKNOWN:
                decoded.append(model.trainer_spec.unk_surface.encode())
            else:
                decoded.append(b"" if piece.type == kind.CONTROL else piece.piece.replace(SPACE, " ").encode())
        if -1 in byte_ids:
            raise ValueError(f"{path} has no pieces for single bytes")
        return cls(normal, model.trainer_spec.unk_id, tuple(byte_ids), tuple(decoded))


class Compatibility(dict):
    """Whether two pieces, joined and merged anew, come apart again.

    The key is the first piece's id times the number of pieces, plus the second one's id. With
    that number itself as the first id, it says whether the second piece comes out of a merge.
    """

    def __init__(self, codec: PieceCodec):
        super().__init__()
        self.codec = codec

    def __missing__(self, key: int) -> bool:
        if len(self) >= self.codec.most:
            self.clear()
        before, piece = divmod(key, len(self.codec.size))
        pair = [self.codec.piece[i] for i in (before, piece) if i < len(self.codec.size)]
        self[key] = found = self.codec.merge("".join(pair)) == pair
        return found


class PieceCodec(RememberedWords):
    """Encodes and decodes with one model."""

    def __init__(self, model: PieceModel):
        super().__init__()
        self.id = {piece: i for piece, i, _ in model.pieces}
        self.rank = {piece: -score for piece, _, score in model.pieces}
        self.unknown, self.byte_ids = model.unknown, model.byte_ids
        self.tokens = pa.array(model.decoded, pa.binary())
        self.piece = [""] * len(model.decoded)
        self.trie = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece, i, _ in model.pieces:
            self.piece[i] = piece
            self.trie.add_word(piece, i)
        self.widest = max(map(len, self.id), default=0)
        self.single = frozenset(piece for piece in self.id if len(piece) == 1)
        self.shorter = [self.id.get(next((p[:k] for k in range(len(p) - 1, 0, -1) if p[:k] in self.id), ""), -1) for p in self.piece]
        self.shorter.append(-1)
        self.size = [*map(len, self.piece)]
        self.goes_with = Compatibility(self)
        mixed = re.compile(f"[{LETTERS}][^{LETTERS}]|[^{LETTERS}{SPACE}][{LETTERS}]")
        split = not any(map(mixed.search, self.id))
        self.words = re.compile(f"{SPACE}*[{LETTERS}]+|{SPACE}*[^{SPACE}{LETTERS}]+|{SPACE}+" if split else f"{SPACE}*[^{SPACE}]+|{SPACE}+")

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        return b"".join(map(self.__getitem__, self.words.findall(SPACE + text.replace(" ", SPACE))))

    def encode_word(self, word: str) -> list[int]:
        whole = self.id.get(word)
        if whole is not None and self.goes_with[len(self.size) * len(self.size) + whole]:
            return [whole]
        if self.single.issuperset(word):
            return self.cut(word)
        found = []
        for known, run in groupby(word, self.single.__contains__):
            run = "".join(run)
            found += self.cut(run) if known else [self.byte_ids[b] for b in run.encode()]
        return found

    def piece_at(self, word: str, at: int) -> int:
        """The longest piece that starts at a place, whose character is a piece."""
        ahead = word[at : at + self.widest]
        ahead = ahead[: self.trie.longest_prefix(ahead)]
        while ahead not in self.id:
            ahead = ahead[:-1]
        return self.id[ahead]

    def cut(self, word: str) -> list[int]:
        """The pieces of a word, all of whose characters are pieces."""
        size, shorter, goes_with, pieces = self.size, self.shorter, self.goes_with, len(self.size)
        failed = bytearray(len(word) + 1)
        found, before, at = [], pieces, 0
        while at < len(word):
            piece = self.piece_at(word, at)
            while True:
                while piece >= 0 and (failed[at + size[piece]] or not goes_with[before * pieces + piece]):
                    piece = shorter[piece]
                if piece >= 0:
                    break
                failed[at] = 1
                piece = found.pop()
                at -= size[piece]
                before, piece = found[-1] if found else pieces, shorter[piece]
            found.append(piece)
            before, at = piece, at + size[piece]
        return found

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text by the definition: join the best neighbours, leftmost first."""
        symbols, rank = list(text), self.rank
        unions = [rank.get(a + b, inf) for a, b in pairwise(symbols)]
        while unions and (best := min(unions)) < inf:
            at = unions.index(best)
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
            del unions[at]
            if at:
                unions[at - 1] = rank.get(symbols[at - 1] + symbols[at], inf)
            if at < len(unions):
                unions[at] = rank.get(symbols[at] + symbols[at + 1], inf)
        return symbols

    def decode(self, ids: pa.ListArray) -> pa.Array:
        joined = joined_tokens(self.tokens, ids, b"")
        try:
            texts = joined.cast(pa.string())
        except pa.ArrowInvalid:  # bytes that are no whole character
            texts = pa.array([None if row is None else row.decode("utf-8", "each_byte") for row in joined.to_pylist()], pa.string())
        # Encoding put a space before the text, and only the text for an unknown piece has its own.
        starts, values = ids.offsets.to_numpy()[:-1], ids.values.to_numpy()
        unknown = np.zeros(len(starts), dtype=bool)
        inside = starts < len(values)
        unknown[inside] = values[starts[inside]] == self.unknown
        return pc.if_else(pc.and_(pc.starts_with(texts, " "), pa.array(~unknown)), pc.utf8_slice_codeunits(texts, 1), texts)


@lru_cache(maxsize=1)
def codec_of(model: PieceModel) -> PieceCodec:
    """The codec of a model, made once in each Python process."""
    return PieceCodec(model)


def encode_pieces(documents: DataFrame, model_path: str, text: str = "text", ids: str = "piece_ids", decoded: str | None = None) -> DataFrame:
    """Add the ids of each text and, if ``decoded`` names a column, the text read back from them.

    Null and empty texts get an empty array. No ids for a text's begin or end are added, and such
    strings within a text are ordinary text. Columns of the same names are replaced; rows are
    otherwise kept as they are, repeated ones too.
    """
    return add_tokens(documents, PieceModel.read(model_path), codec_of, text, ids, decoded)


def decode_pieces(encoded: DataFrame, model_path: str, ids: str = "piece_ids", decoded: str = "decoded") -> DataFrame:
    """Add the text that an array of ids stands for; a null array gives a null text."""
    return add_decoded(encoded, PieceModel.read(model_path), codec_of, ids, decoded)


def piece_digests(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Encode and decode all ``documents``: number of ids, and digests of the ids and of the decoded text.

    The model defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return encode_pieces(documents, path, decoded="decoded").select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
