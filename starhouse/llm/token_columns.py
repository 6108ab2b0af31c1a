"""Token columns: a codec's ids and decoded texts, added to a table in one pass."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from struct import pack
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from starhouse.llm.text_arrays import text_blocks

ROWS_AT_ONCE = 32


class Codec(Protocol):
    """Turns texts into ids and back. It may remember words within a task."""

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit integers."""

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; null for a null list."""

    def clear(self) -> None:
        """Forget all remembered words."""


class RememberedWords(dict):
    """Ids of words seen before, as little-endian 32-bit integers.

    Both the number of words and their length are bounded, so the memory is: longer words are
    encoded anew each time.
    """

    most = 200_000
    longest = 64

    def __missing__(self, word: str) -> bytes:
        ids = self.encode_word(word)
        found = pack(f"<{len(ids)}i", *ids)
        if len(word) <= self.longest:
            if len(self) >= self.most:
                self.clear()
            self[word] = found
        return found

    def encode_word(self, word: str) -> list[int]:
        raise NotImplementedError


def add_tokens(documents: DataFrame, definition: object, codec_of: Callable[[object], Codec], text: str, ids: str, decoded: str | None = None) -> DataFrame:
    """Add the ids of each text and, if ``decoded`` names a column, the text read back from them.

    Null texts count as empty. Columns of these names are replaced; rows are otherwise kept as
    they are. The words that a codec remembers are freed at the end of each task.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)
    added = [ids, decoded] if decoded else [ids]
    kept = documents.drop(*added)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(shared.value)
        try:
            for batch in batches:
                for low, high, data, offsets in text_blocks(batch[text]):
                    content = data.tobytes()
                    found = [codec.encode(content[a:b].decode()) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
                    ends = np.cumsum([0, *map(len, found)]) // 4
                    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), dtype="<i4")))
                    own = batch.slice(low, high - low)
                    columns = [lists, decode_lists(codec, lists)] if decoded else [lists]
                    yield pa.RecordBatch.from_arrays([*own.columns, *columns], names=[*own.schema.names, *added])
        finally:
            codec.clear()

    types = [StructField(ids, ArrayType(IntegerType())), *([StructField(decoded, StringType())] if decoded else [])]
    return kept.mapInArrow(encode, StructType([*kept.schema, *types]))


def add_decoded(encoded: DataFrame, definition: object, codec_of: Callable[[object], Codec], ids: str, decoded: str) -> DataFrame:
    """Add the text that each array of ids stands for; a null array gives a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(definition)
    kept = encoded.drop(decoded)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(shared.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, decode_lists(codec, batch[ids])], names=[*batch.schema.names, decoded])

    return kept.mapInArrow(decode, StructType([*kept.schema, StructField(decoded, StringType())]))


def decode_lists(codec: Codec, lists: pa.ListArray) -> pa.Array:
    """Decode a few rows at a time, so that the tokens of all rows never stand side by side."""
    parts = [codec.decode(lists.slice(low, ROWS_AT_ONCE)) for low in range(0, len(lists), ROWS_AT_ONCE)]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.string())


def joined_tokens(tokens: pa.Array, ids: pa.ListArray, between: str | bytes) -> pa.Array:
    """The tokens of each list, joined; ``tokens`` has a token's string or bytes at its id."""
    first = ids.offsets[0].as_py()
    strings = tokens.take(ids.values.slice(first, ids.offsets[-1].as_py() - first))
    if between or not len(strings):
        joined = pc.binary_join(pa.ListArray.from_arrays(pc.subtract(ids.offsets, first), strings), pa.scalar(between, strings.type))
    else:  # the tokens already stand side by side
        _, ends, content = strings.buffers()
        ends = np.frombuffer(ends, dtype=np.int32)[ids.offsets.to_numpy() - first]
        joined = pa.Array.from_buffers(strings.type, len(ids), [None, pa.py_buffer(ends), content])
    return pc.if_else(ids.is_valid(), joined, None)
