"""Find and remove benchmark passages in training documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from gamelens.llm import textbytes as tb
from gamelens.llm.fm_index import FMIndex
from gamelens.session import materialize

#: Bytes of training text under one index.
SHARD_BYTES = 4 << 20
#: Bytes of benchmark text that are searched for in one pass over the documents.
BLOCK_BYTES = 32 << 20

_HITS = "array<struct<first_word: long, n_words: long, start: long, end: long>>"
_HIT_TYPE = pa.list_(pa.struct([(x, pa.int64()) for x in ("first_word", "n_words", "start", "end")]))


class Phrases:
    """The word windows of one block of benchmark items, as rows of word numbers."""

    def __init__(self, ids: list, texts: list, window: int):
        self.ids = np.array([None if x is None else str(x) for x in ids], object)
        hashes, rows, owners = [], [], []
        for row, data, offsets in tb.text_slices(pa.array(texts, pa.large_string())):
            data = tb.LOWER[data]
            starts, ends, first = tb.words(data, offsets, tb.ALPHANUMERIC)
            word = tb.span_hash(tb.prefix_hash(data), starts, ends)
            hashes.append(word)
            for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
                size = min(window, b - a)
                for at in range(a, b - size + 1 if size else a):
                    rows.append(np.pad(word[at:at + size], (window - size, 0)))
                    owners.append(row + i)
        self.vocabulary = np.unique(np.concatenate(hashes or [np.zeros(0, np.uint64)]))
        table = np.array(rows, np.uint64).reshape(-1, window)
        numbers = np.where(table == 0, 0, np.searchsorted(self.vocabulary, table) + 1)
        self.phrases, which = np.unique(numbers, axis=0, return_inverse=True)
        order = np.argsort(which.ravel(), kind="stable")
        self.owners = np.array(owners, np.int64)[order]
        self.owner_start = np.searchsorted(which.ravel()[order], np.arange(len(self.phrases) + 1))
        self.lengths = (self.phrases > 0).sum(axis=1)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Word numbers from 1; 0 for words that no benchmark item has."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)


def _occurrences(phrases: Phrases, numbers: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word positions at which phrases begin, and the phrase at each."""
    none = np.zeros(0, np.int64)
    if not len(phrases.phrases) or not numbers.any():
        return none, none
    # Words outside the benchmark, and ends of documents, end every match: one separator stands for each such gap.
    known = np.flatnonzero(numbers)
    document = np.searchsorted(first, known, "right")
    breaks = np.concatenate([[True], (np.diff(known) > 1) | (np.diff(document) > 0)])
    starts = np.flatnonzero(breaks)
    lengths = np.diff(np.append(starts, len(known)))
    use = np.repeat(lengths >= phrases.lengths.min(), lengths)
    known, breaks = known[use], breaks[use]
    if not len(known):
        return none, none
    place = np.arange(len(known)) + np.cumsum(breaks)
    symbols = np.zeros(place[-1] + 2, np.int64)
    symbols[place] = numbers[known]
    word_at = np.zeros(len(symbols), np.int64)
    word_at[place] = known
    index = FMIndex(symbols, len(phrases.vocabulary))
    low, high = index.search(phrases.phrases)
    found = np.flatnonzero(high > low)
    counts = (high - low)[found]
    rows = np.repeat(low[found] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
    return word_at[index.locate(rows)], np.repeat(found, counts)


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[list[int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return [(a, b) for a, b in out]


def _search(block, keep_text: bool):
    """One pass: add the block's hits to those that earlier passes found."""
    def run(batches) -> Iterator[pa.RecordBatch]:
        phrases = block.value
        for batch in batches:
            columns = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
            n_words, all_hits, all_items = [], [], []
            for row, data, offsets in tb.text_slices(columns["text"], SHARD_BYTES):
                data = tb.LOWER[data]
                starts, ends, first = tb.words(data, offsets, tb.ALPHANUMERIC)
                at, which = _occurrences(phrases, phrases.numbers(tb.span_hash(tb.prefix_hash(data), starts, ends)),
                                         first)
                n_words.append(np.diff(first))
                order = np.argsort(at, kind="stable")
                at, which = at[order], which[order]
                cuts = np.searchsorted(at, first)
                for i in range(len(first) - 1):
                    before_hits = columns["hits"][row + i].as_py()
                    items = set(columns["items"][row + i].as_py())
                    found = slice(cuts[i], cuts[i + 1])
                    if cuts[i] == cuts[i + 1]:
                        all_hits.append(before_hits)
                        all_items.append(sorted(items))
                        continue
                    for p in np.unique(which[found]):
                        owners = phrases.owners[phrases.owner_start[p]:phrases.owner_start[p + 1]]
                        items.update(x for x in phrases.ids[owners] if x is not None)
                    spans = [(h["first_word"], h["first_word"] + h["n_words"]) for h in before_hits]
                    spans += zip((at[found] - first[i]).tolist(),
                                 (at[found] - first[i] + phrases.lengths[which[found]]).tolist())
                    all_hits.append([{"first_word": a, "n_words": b - a,
                                      "start": int(starts[first[i] + a] - offsets[i]),
                                      "end": int(ends[first[i] + b - 1] - offsets[i])} for a, b in _merge(spans)])
                    all_items.append(sorted(items))
            out = {"id": columns["id"], "text": columns["text"],
                   "n_words": pa.array(np.concatenate(n_words or [[]]).astype(np.int64)),
                   "hits": pa.array(all_hits, _HIT_TYPE), "items": pa.array(all_items, pa.list_(pa.string()))}
            if not keep_text:
                del out["text"]
            yield pa.RecordBatch.from_pydict(out)
    return run


def _blocks(benchmark: DataFrame, window: int, limit: int) -> Iterator[Phrases]:
    ids, texts, size = [], [], 0
    for item, text in benchmark.toLocalIterator():
        ids.append(item)
        texts.append(text)
        size += len(text or "")
        if size >= limit:
            yield Phrases(ids, texts, window)
            ids, texts, size = [], [], 0
    if ids:
        yield Phrases(ids, texts, window)


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", window: int = 10,
                  keep_text: bool = False, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Find every window of ``window`` benchmark words in the documents.

    Words are runs of ASCII letters and digits and of non-ASCII characters,
    A-Z in lower case.  An item with fewer words, but not none, is one window.
    Each shard of training text gets an FM-index over the words that the
    benchmark knows; all windows are searched for in it together.

    The benchmark is the query set.  It passes through the session in blocks
    of ``block_bytes``, each broadcast for one pass over the documents, so its
    size bounds no memory.

    Returns one row per document: ``id_col``, the text if ``keep_text``,
    ``n_words``, ``hits`` (merged word runs with their byte range in the text)
    and ``items`` (ids of the items found, as sorted strings).  Null and empty
    texts have no words.  An item without an id marks hits but is not listed.
    """
    context = docs.sparkSession.sparkContext
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.expr(f"cast(array() as {_HITS})").alias("hits"),
                        F.expr("cast(array() as array<string>)").alias("items"))
    rows = benchmark.select(item_col, item_text_col)
    blocks = _blocks(rows, window, block_bytes)
    block = next(blocks, None) or Phrases([], [], window)
    while block:
        after = next(blocks, None)
        text = ", text string" if after or keep_text else ""
        found = found.mapInArrow(_search(context.broadcast(block), bool(text)),
                                 f"id {id_type}{text}, n_words long, hits {_HITS}, items array<string>")
        if after:
            found = materialize(found).drop("n_words")
        block = after
    return found.withColumnsRenamed({"id": id_col, "text": text_col})


def contamination_digest(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts per document of :func:`find_passages`, with a digest of the items found."""
    return found.select(
        id_col, "n_words",
        F.aggregate("hits", F.lit(0).cast("long"), lambda a, h: a + h["n_words"]).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"))


def remove_passages(found: DataFrame, text_col: str = "text") -> DataFrame:
    """Cut the hits of :func:`find_passages` out of the texts; each leaves one space."""
    data, start = F.col(text_col).cast("binary"), F.lit(1)
    ends = F.concat(F.array(F.lit(0).cast("long")), F.col("hits.end"))
    starts = F.concat(F.col("hits.start"), F.array(F.octet_length(text_col).cast("long")))
    kept = F.transform(F.arrays_zip(ends.alias("a"), starts.alias("b")),
                       lambda x: F.substring(data, (x["a"] + start).cast("int"), (x["b"] - x["a"]).cast("int"))
                       .cast("string"))
    return found.withColumn(text_col, F.when(F.size("hits") > 0, F.trim(F.array_join(kept, " "))).otherwise(
        F.col(text_col)))
