"""Remove passages that an earlier document already has, byte by byte."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from gamelens.llm import textbytes as tb

#: Bytes of an anchor: of all anchors in a window, the one with the least hash stands for the window.
ANCHOR = 20
#: Bytes of text that are searched together, and those whose questions are answered together, on average.
CHUNK_BYTES, PART_BYTES = 4 << 20, 32 << 20

#: A smaller document has the key; other documents have other keys of the same group.
_COVERED, _DIVIDED = 1, 2
_QUESTIONS = "part int, chunk long, keys binary, groups binary, ids binary, covered binary, open binary"
_ANSWERS = "chunk long, part int, codes binary, covered binary, open binary"


def _in_order(chunk: pa.Table) -> pa.Table:
    """The documents of a chunk by id, in the same order each time; those without an id come last."""
    return chunk.select(["id", "text"]).sort_by([("id", "ascending"), ("text", "ascending")]).combine_chunks()


def _slices(docs: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """``(place in the chunk, bytes, row offsets, ids)`` of the documents that have an id."""
    docs = docs.slice(0, len(docs) - docs["id"].null_count)
    if not len(docs):
        return
    ids, place = docs["id"].to_numpy(), 0
    for row, data, offsets in tb.text_slices(pa.concat_arrays(docs["text"].chunks)):
        yield place, data, offsets, ids[row:row + len(offsets) - 1]
        place += len(data)


def _runs(data: np.ndarray, offsets: np.ndarray, length: int):
    """Runs of windows with the same anchor: hashes of the anchor and of the run's text, first window, end, document."""
    count, reach = len(data) - length + 1, length - ANCHOR + 1
    if count < 1:
        return np.zeros((2, 0), np.uint64), *np.zeros((3, 0), np.int64)
    sums, starts = tb.prefix_hash(data), np.arange(len(data) - ANCHOR + 1)
    grams = tb.span_hash(sums, starts, starts + ANCHOR)
    # The first place of the minimum is kept by packing hash and place into one number.
    packed = (grams & ~np.uint64(0xFFFFFFFF)) | starts.astype(np.uint64)
    width = 1
    while 2 * width <= reach:
        packed = np.minimum(packed[:-width], packed[width:])
        width *= 2
    packed = np.minimum(packed[:count], packed[reach - width:reach - width + count])
    # Windows lie within one document.
    edges, fits = np.zeros(len(data) + 1, np.int8), np.diff(offsets) >= length
    edges[offsets[:-1][fits]] += 1
    edges[offsets[1:][fits] - length + 1] -= 1
    inside = np.cumsum(edges[:count], dtype=np.int8) > 0
    new = np.ones(count, bool)
    new[1:] = (packed[1:] != packed[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new & inside)
    breaks = np.append(np.flatnonzero(new | ~inside), count)
    end = breaks[np.searchsorted(breaks, first, "right")]
    anchors = tb.mix(grams[(packed[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)])
    # 48 bits tell the texts around one anchor apart.
    texts = tb.span_hash(sums, first, end + length - 1) & ~np.uint64(0xFFFF)
    return (np.stack([anchors, texts]), first, end,
            np.searchsorted(offsets, first, "right") - 1)


def _chunk_runs(docs: pa.Table, length: int):
    """``(anchors, texts, first, end, ids)`` of all runs of a chunk."""
    found = []
    for place, data, offsets, ids in _slices(docs):
        hashes, first, end, owner = _runs(data, offsets, length)
        found.append((*hashes, first + place, end + place, ids[owner]))
    return [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.uint64)] * 2 + [np.zeros(0, np.int64)] * 3


def _open_windows(docs: pa.Table, is_open: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, place and document id of the windows that are marked as open."""
    found = []
    for place, data, offsets, ids in _slices(docs):
        at = np.flatnonzero(is_open[place:place + len(data)])
        if len(at):
            found.append((tb.span_hash(tb.prefix_hash(data), at, at + length), at + place,
                          ids[np.searchsorted(offsets, at, "right") - 1]))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.uint64), *np.zeros((2, 0), np.int64))


def _planes(values: np.ndarray) -> bytes:
    """The first bytes of all numbers, then their second ones and so on, which compresses far better."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _numbers(bodies: pa.ChunkedArray, dtype: type) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.concatenate([np.frombuffer(x, np.uint8).reshape(size, -1).T.copy().view(dtype).ravel()
                           for x in bodies.to_pylist()])


class _Questions:
    """The distinct keys of a chunk, each with the least id that has it there, dealt to parts.

    Keys of one group meet in one part.
    """

    def __init__(self, keys: np.ndarray, ids: np.ndarray, parts: int, groups: np.ndarray | None = None):
        _, first, self.which = np.unique(keys, return_index=True, return_inverse=True)
        spread = (keys if groups is None else groups)[first]
        part = ((spread >> np.uint64(40)) % np.uint64(parts)).astype(np.int32)
        self.order = np.lexsort((first, part))
        self.known = ids[first][self.which] < ids
        self.keys, self.ids, self.part = keys[first][self.order], ids[first][self.order], part[self.order]
        self.groups = None if groups is None else spread[self.order].astype(np.uint32)

    def rows(self) -> Iterator[tuple]:
        bounds = np.append(np.flatnonzero(np.diff(self.part, prepend=-1)), len(self.part))
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield (int(self.part[a]), _planes(self.keys[a:b]),
                   None if self.groups is None else _planes(self.groups[a:b]), _planes(self.ids[a:b]), None, None)

    def read(self, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """For each key given: whether a smaller document has it, and whether it is the first one of a divided group."""
        codes = np.zeros(len(self.order), np.uint8)
        codes[self.order] = np.frombuffer(b"".join(answers.sort_by("part")["codes"].to_pylist()), np.uint8)
        codes = codes[self.which]
        covered = self.known | (codes & _COVERED > 0)
        return covered, (codes & _DIVIDED > 0) & ~covered


def _question_table(chunk: int, rows: list[tuple]) -> pa.Table:
    part, *bodies = zip(*rows) if rows else [()] * 6
    return pa.table([pa.array(part, pa.int32()), pa.array([chunk] * len(part), pa.int64()),
                     *(pa.array(c, pa.binary()) for c in bodies)],
                    ["part", "chunk", "keys", "groups", "ids", "covered", "open"])


def _run_questions(length: int, parts: int):
    def run(chunk: pa.Table) -> pa.Table:
        anchors, texts, _, _, ids = _chunk_runs(_in_order(chunk), length)
        return _question_table(chunk["chunk"][0].as_py(), list(_Questions(texts, ids, parts, anchors).rows()))
    return run


def _answer(questions: pa.Table) -> pa.Table:
    """Which keys a smaller document also has, and which groups have several keys in several documents."""
    keys, ids = _numbers(questions["keys"], np.uint64), _numbers(questions["ids"], np.int64)
    codes = np.zeros(len(keys), np.uint8)
    if len(keys):
        order = np.argsort(keys)
        names, owners = keys[order], ids[order]
        begin = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
        sizes, least = np.diff(np.append(begin, len(keys))), np.minimum.reduceat(owners, begin)
        codes[order] = (np.repeat(least, sizes) < owners) * _COVERED
        if not questions["groups"].null_count:
            groups = _numbers(questions["groups"], np.uint32)[order][begin]
            by_group = np.argsort(groups)
            groups, least = groups[by_group], least[by_group]
            at = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
            divided = np.empty(len(begin), bool)
            divided[by_group] = np.repeat(np.minimum.reduceat(least, at) < np.maximum.reduceat(least, at),
                                          np.diff(np.append(at, len(begin))))
            codes[order] |= np.repeat(divided, sizes) * np.uint8(_DIVIDED)
    ends = np.cumsum([len(x) // 8 for x in questions["keys"].to_pylist()])
    return pa.table({"chunk": questions["chunk"], "part": questions["part"],
                     "codes": pa.array([codes[a:b].tobytes() for a, b in zip(np.append(0, ends[:-1]), ends)], pa.binary()),
                     "covered": questions["covered"], "open": questions["open"]})


def _marks(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """True from each start up to its end; the stretches do not overlap."""
    edges = np.zeros(size + 1, np.int8)
    edges[starts] += 1
    np.subtract.at(edges, ends, 1)
    return np.cumsum(edges[:-1], dtype=np.int8) > 0


def _window_questions(length: int, parts: int):
    def run(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        docs = _in_order(chunk)
        anchors, texts, first, end, ids = _chunk_runs(docs, length)
        if not len(ids):
            return _question_table(0, [])
        covered, divided = _Questions(texts, ids, parts, anchors).read(answers)
        covered, is_open = (_marks(first[x], end[x], int(end[-1])) for x in (covered, divided))
        hashes, _, ids = _open_windows(docs, is_open, length)
        number = chunk["chunk"][0].as_py()
        return _question_table(number, [
            (number % parts, b"", None, b"", np.packbits(covered).tobytes(), np.packbits(is_open).tobytes()),
            *_Questions(hashes, ids, parts).rows()])
    return run


def _digest(length: int, parts: int):
    def run(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        docs = _in_order(chunk)
        texts = pc.fill_null(docs["text"], "")
        offsets = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64))
        hit = np.zeros(offsets[-1], bool)
        for name in ("covered", "open"):
            bits = b"".join(answers[name].drop_null().to_pylist())
            bits = np.unpackbits(np.frombuffer(bits, np.uint8)).astype(bool)[:len(hit)]
            if name == "covered":
                hit[:len(bits)] = bits
            elif len(bits):
                hashes, place, ids = _open_windows(docs, np.append(bits, np.zeros(len(hit) - len(bits), bool)), length)
                hit[place[_Questions(hashes, ids, parts).read(answers)[0]]] = True
        # A byte is removed if one of the windows that reach it is hit.
        before = np.append(np.zeros(length, np.int64), np.cumsum(hit))
        removed = before[length:] > before[:-length] if len(hit) else hit
        total = np.append(0, np.cumsum(removed))
        rises = removed.copy()
        rises[1:] &= ~removed[:-1]
        begins = offsets[:-1][np.diff(offsets) > 0]
        rises[begins] = removed[begins]
        runs = np.append(0, np.cumsum(rises))
        kept = []
        for text, a, b in zip(texts, offsets[:-1], offsets[1:]):
            data = text.as_buffer()
            kept.append(hashlib.sha256(np.frombuffer(data, np.uint8)[~removed[a:b]] if total[b] > total[a] else data)
                        .hexdigest())
        return pa.table({"id": docs["id"], "n_bytes": np.diff(offsets), "n_removed": np.diff(total[offsets]),
                         "n_spans": np.diff(runs[offsets]), "kept_sha256": pa.array(kept, pa.string())})
    return run


def remove_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """Remove each byte inside a string of ``length`` bytes that also starts in a document with a smaller id.

    Equal windows have the same anchor, so they lie in runs of windows around
    equal anchors.  Texts stay in chunks, which ask by hash: first whether a
    smaller document has a whole run, then, only where the texts around an
    anchor differ, whether one has a single window.  Ids are integers.

    Returns one row per document: ``id_col``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept_sha256`` of what remains.
    Null and short texts lose nothing; so do rows without an id.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    # All three passes read the same shuffled texts.
    chunks = texts.withColumn("chunk", F.pmod(F.xxhash64("id", "text"), F.lit(size // CHUNK_BYTES + 1))).groupBy("chunk")
    runs = (chunks.applyInArrow(_run_questions(length, parts), _QUESTIONS)
            .groupBy("part").applyInArrow(_answer, _ANSWERS))
    windows = (chunks.cogroup(runs.groupBy("chunk")).applyInArrow(_window_questions(length, parts), _QUESTIONS)
               .groupBy("part").applyInArrow(_answer, _ANSWERS))
    return (chunks.cogroup(windows.groupBy("chunk"))
            .applyInArrow(_digest(length, parts), "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
            .withColumnRenamed("id", id_col))
