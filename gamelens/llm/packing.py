"""Pack tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gamelens.llm import textbytes as tb

#: Words whose token ids a worker keeps; beyond it the store starts anew.
WORD_STORE = 800_000

_PIECES = "id {}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class WordIds(dict):
    """Token ids, as little-endian bytes, of text between two blanks.

    No token of a word-level vocabulary spans white space, so a text's ids are
    those of its blank-separated parts in order.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.stops = {x: self._encode(x) for x in (b",", b".")}

    def _encode(self, part: bytes) -> bytes:
        return np.array(self.tokenizer.encode(part.decode(), add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, part: bytes) -> bytes:
        # A comma or full stop after an ASCII letter is always a token of its own.
        if part[-1:] in self.stops and part[-2:-1].isalpha():
            ids = self[part[:-1]] + self.stops[part[-1:]]
        else:
            ids = self._encode(part)
        if len(self) >= WORD_STORE:
            self.clear()
        self[part] = ids
        return ids

    def ids(self, text: bytes) -> bytes:
        # Special tokens are matched before lower-casing, so texts that may hold one keep their case.
        if b"<|" not in text:
            text = text.lower()
        return b"".join(map(self.__getitem__, text.replace(b"\n", b" ").split(b" ")))


_stores: dict[int, WordIds] = {}


class Packer:
    """Sum-of-squares packing of pieces into windows of ``size`` tokens.

    ``levels[h]`` counts the open windows that hold ``h`` tokens.  A piece goes
    to the level for which the sum of the squared counts is least afterwards;
    opening a new window competes with the levels in use.
    """

    def __init__(self, size: int, first_sequence: int):
        self.size, self.next = size, first_sequence
        self.levels = np.zeros(size + 1, np.int64)
        self.open: dict[int, list[list]] = {}

    def add(self, document, ids: bytes) -> Iterator[tuple]:
        """Place a document; yields the pieces of each window that becomes full."""
        total, start = len(ids) // 4, 0
        while total - start >= self.size:
            yield from self._close([(document, total, start, ids[4 * start:4 * (start + self.size)])])
            start += self.size
        length = total - start
        if not length:
            return
        fits = self.size - length
        change = self.levels[length:] - self.levels[:fits + 1]
        change[-1] = -self.levels[fits]
        usable = self.levels[:fits + 1] > 0
        level = int(np.argmin(np.where(usable, 2 * change + 2 - (np.arange(fits + 1) == fits), np.iinfo(np.int64).max)))
        if not usable[level] or 2 * self.levels[length] + 1 < 2 * change[level] + 2 - (level == fits):
            level, window = 0, []
        else:
            window = self.open[level].pop()
            self.levels[level] -= 1
        window.append((document, total, start, ids[4 * start:]))
        if level + length == self.size:
            yield from self._close(window)
        else:
            self.open.setdefault(level + length, []).append(window)
            self.levels[level + length] += 1

    def finish(self) -> Iterator[tuple]:
        """Lay what is still open end to end, cutting pieces at window ends.

        The last, shorter stretch is cut into sequences whose lengths are
        powers of two, so that nothing needs padding.
        """
        rest = [piece for level in sorted(self.open, reverse=True) for window in self.open[level] for piece in window]
        left = sum(len(piece[3]) // 4 for piece in rest)
        window, room = [], 0
        for document, total, start, ids in rest:
            while ids:
                if not room:
                    room = self.size if left >= self.size else 1 << (left.bit_length() - 1)
                    left -= room
                taken = ids[:4 * room]
                window.append((document, total, start, taken))
                start, ids, room = start + len(taken) // 4, ids[4 * room:], room - len(taken) // 4
                if not room:
                    yield from self._close(window)
                    window = []

    def _close(self, window: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for document, total, start, ids in window:
            yield document, start, len(ids) // 4, zlib.crc32(ids), total, self.next, offset
            offset += len(ids) // 4
        self.next += 1


def _pack(tokenizer: str, size: int, end_id: int, schema: pa.Schema):
    end = np.array([end_id], "<u4").tobytes()

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def run(batches):
        key = zlib.crc32(tokenizer.encode())
        store = _stores.get(key) or _stores.setdefault(key, WordIds(tokenizer))
        packer = Packer(size, TaskContext.get().partitionId() << 40)
        rows: list[tuple] = []
        for batch in batches:
            documents = batch.column(0).to_pylist()
            for row, data, offsets in tb.text_slices(batch.column(1)):
                data = data.tobytes()
                for i in range(len(offsets) - 1):
                    rows += packer.add(documents[row + i], store.ids(data[offsets[i]:offsets[i + 1]]) + end)
            if len(rows) >= 10_000:
                yield table(rows)
                rows = []
        rows += packer.finish()
        if rows:
            yield table(rows)
    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   sequence_tokens: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack every document's token ids into sequences of ``sequence_tokens``.

    A document's ids are those of its text (null: empty) and ``end_id``.  Long
    documents fill whole sequences first; the remainder is placed by the
    sum-of-squares rule.  Each partition packs its own documents, without a
    shuffle, and closes its last windows without padding: see
    :meth:`Packer.finish`.

    Returns one row per piece: ``id_col``, ``start`` (ids of the document
    before it), ``length``, ``ids_crc32`` (of the ids as little-endian unsigned
    32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in it.
    Repeated rows and null ids are packed like any others.  The vocabulary must
    not have tokens that span white space.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = _PIECES.format(texts.schema["id"].dataType.simpleString())
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    return (texts.mapInArrow(_pack(tokenizer, sequence_tokens, end_id, arrow), schema)
            .withColumnRenamed("id", id_col))
