"""SentencePiece ids for whole documents, through a table of distinct chunks.

SentencePiece marks every blank and merges characters into pieces. In models
whose pieces have markers only at their front, no merge crosses from a letter
to a marker, so a text falls into chunks (markers and the characters up to the
next marker) that are segmented independently. Natural text repeats its words,
so each task segments a distinct chunk once, keeps its ids in a table and joins
them back by position.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructField, StructType

from encore.llm.common import size_groups

MARK = "▁"
TABLE_ROWS = 100_000
GROUP_SIZE = 2_000_000
IDS = ArrayType(IntegerType())
CHUNKS = re.compile(" +[^ ]*")


def chunks_of(text: str) -> list[str]:
    """A text's chunks, each without its first marker; further markers stay as blanks."""
    if not text:
        return []
    text = text.replace(MARK, " ")
    if "  " in text or text[0] == " " or text[-1] == " ":
        return [c[1:] for c in CHUNKS.findall(" " + text)]
    return text.split(" ")


class ChunkTable:
    """Ids of the chunks met lately: two generations of at most ``rows`` chunks, so memory is bounded."""

    def __init__(self, model: bytes, rows: int = TABLE_ROWS):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.rows = rows
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any(MARK in p.lstrip(MARK) for p in pieces):
            raise ValueError("the model has pieces that cross a whitespace marker")
        # a marker with nothing after it; ids are kept as packed 32-bit numbers
        self.lone = {"": array("i", [self.model.piece_to_id(MARK)]).tobytes()}
        self.new, self.old = dict(self.lone), {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; each of their distinct chunks is segmented at most once."""
        split = [chunks_of(t) for t in texts]
        if len(self.new) > self.rows:
            self.old, self.new = self.new, dict(self.lone)
        new, old, missing = self.new, self.old, []
        for chunk in set(chain.from_iterable(split)).difference(new):
            known = old.get(chunk)
            if known is None:
                missing.append(chunk)
            else:
                new[chunk] = known
        for lo in range(0, len(missing), 10_000):
            part = missing[lo:lo + 10_000]
            new.update((c, array("i", ids).tobytes()) for c, ids in zip(part, self.model.encode(part, num_threads=1)))
        return [np.frombuffer(b"".join(map(new.__getitem__, chunks)), np.int32) for chunks in split]


def _model_bytes(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def _sizes(values: pa.Array) -> list[int]:
    length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    return pc.fill_null(length(values), 0).to_pylist()


def _add_column(docs: DataFrame, name: str, kind: DataType, source: str,
                make: Callable[[], Callable[[pa.Array], pa.Array]]) -> DataFrame:
    """``docs`` with a column computed from ``source``, a few megabytes at a time; other columns pass through."""
    docs = docs.drop(name) if name != source else docs
    at = docs.columns.index(source)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for lo, hi in size_groups(_sizes(batch.column(at)), GROUP_SIZE):
                part = batch.slice(lo, hi - lo)
                yield pa.RecordBatch.from_arrays([*part.columns, compute(part.column(at))], [*part.schema.names, name])

    return docs.mapInArrow(add, StructType([*docs.schema.fields, StructField(name, kind)]))


def encode_pieces(docs: DataFrame, model: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Add ``ids_col``: the ids that the sentencepiece library gives for the whole text, without begin or end ids.

    ``model`` is the path, on the machine that runs this call, of a
    SentencePiece BPE model whose pieces carry whitespace markers only at the
    front (others raise an error). Null and empty texts have no ids. All rows
    and other columns of ``docs`` stay; a column named ``ids_col`` is replaced.
    """
    content = _model_bytes(model)

    def make() -> Callable[[pa.Array], pa.Array]:
        table = ChunkTable(content)

        def encode(texts: pa.Array) -> pa.Array:
            ids = table.encode([t or "" for t in texts.to_pylist()])
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
        return encode
    return _add_column(docs, ids_col, IDS, text_col, make)


def decode_pieces(docs: DataFrame, model: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Add ``text_col``: the text that the library decodes from the ids of each row (null: empty)."""
    content = _model_bytes(model)

    def make() -> Callable[[pa.Array], pa.Array]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=content)

        def decode(ids: pa.Array) -> pa.Array:
            return pa.array([processor.decode(row) if row else "" for row in ids.to_pylist()], pa.string())
        return decode
    return _add_column(docs, text_col, StringType(), ids_col, make)
