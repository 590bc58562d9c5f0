"""Find phrases whose words occur together far more often than chance, by prefix-free parsing.

Texts are cut where their own words say so, so a passage gives the same chunks
wherever it is copied.  Phrases are then counted inside the distinct chunks,
each weighted by how often the parse uses it.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from gamelens.llm import textbytes as tb
from gamelens.session import materialize

#: Mean number of words between two places where a text is cut.
CHUNK_WORDS = 32
#: A filter of frequent phrases has two to the power of this many bits (8 MB), whatever the size of the corpus.
FILTER_BITS = 26
#: Distinct phrases that a task adds up before it sends them on.
COUNTED_PHRASES = 1 << 20

_STEP = np.uint64(0x100000001B3)
_SEPARATOR = tb.byte_set((0x0A, 0x0D)) | np.isin(np.arange(256), list(b".,;:!?"))
_BLANK = tb.byte_set((0x09, 0x09), (0x20, 0x20))
_PLAIN = np.where(_SEPARATOR, 0x0A, np.where(_BLANK, 0x20, tb.LOWER)).astype(np.uint8)


def _words(data: np.ndarray, offsets: np.ndarray):
    """Starts, ends and hashes of the words, each text's first word, and where each word's piece ends."""
    starts, ends, first = tb.words(data, offsets, ~(_SEPARATOR | _BLANK))
    hashes = tb.span_hash(tb.prefix_hash(data), starts, ends)
    piece = np.cumsum(_SEPARATOR[data])[starts] if len(starts) else starts
    opens = np.ones(len(starts) + 1, bool)
    opens[1:-1] = piece[1:] != piece[:-1]
    opens[first] = True
    heads = np.flatnonzero(opens)
    return starts, ends, hashes, first, np.repeat(heads[1:], np.diff(heads))


def _parse(longest: int):
    """Cut each text into chunks, each followed by what a phrase that starts in it may need of the next one."""
    def run(batches):
        for batch in batches:
            lang = batch.column(0)
            for row, data, offsets in tb.text_slices(batch.column(1)):
                data = _PLAIN[data]
                starts, ends, hashes, first, piece_end = _words(data, offsets)
                if not len(starts):
                    continue
                cut = tb.mix(hashes * _STEP + np.roll(hashes, -1)) % np.uint64(CHUNK_WORDS) == 0
                cut[first[:-1][first[:-1] < first[1:]]] = True
                begin = np.flatnonzero(cut)
                end = np.append(begin[1:], len(starts))
                last = np.minimum(end + longest - 1, piece_end[end - 1])
                text = data.tobytes()
                chunks = [text[a:b] for a, b in zip(starts[begin].tolist(), ends[last - 1].tolist())]
                owner = row + np.searchsorted(first, begin, "right") - 1
                yield pa.RecordBatch.from_arrays([lang.take(pa.array(owner)), pa.array((end - begin).astype(np.int32)),
                                                  pa.array(chunks, pa.binary()).cast(pa.string())], ["lang", "words", "chunk"])
    return run


def _contains(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    cells = keys >> np.uint64(64 - FILTER_BITS)
    return (bits[cells >> np.uint64(6)] >> (cells & np.uint64(63)) & np.uint64(1)).astype(bool)


def _phrases(batch: pa.RecordBatch, sizes: range, filters: list):
    """Phrases that start in the batch's chunks and may be frequent: bytes, bounds, hash, weight and row of each.

    A phrase is frequent only if it is so without its last and without its
    first word; ``filters`` tells this for phrases of one word, of two, and so on.
    """
    weights = batch.column(3).to_numpy()
    lang = batch.column(0).dictionary_encode()
    names = [hashlib.blake2b(x.encode(), digest_size=8).digest() for x in lang.dictionary.to_pylist()]
    languages = np.frombuffer(b"".join(names), "<u8")[lang.indices.to_numpy()]
    for row, data, offsets in tb.text_slices(batch.column(2), 4 * tb.SLICE_BYTES):
        starts, ends, hashes, first, piece_end = _words(data, offsets)
        chunk = np.repeat(np.arange(len(first) - 1), np.diff(first)) + row
        mine = np.arange(len(starts)) - first[chunk - row] < batch.column(1).to_numpy()[chunk]
        at, key, able = np.arange(len(starts)), languages[chunk], np.ones(len(starts) + 1, bool)
        for size in range(1, sizes.stop):
            at = at[at + size - 1 < piece_end[at]]
            at = at[able[at + (size > 1)]]
            key[at] = key[at] * _STEP + hashes[at + size - 1]
            if size <= len(filters):
                at = at[_contains(filters[size - 1].value, tb.mix(key[at]))]
            if size in sizes:
                own = at[mine[at]]
                yield data, starts[own], ends[own + size - 1], tb.mix(key[own]), weights[chunk[own]], chunk[own]
            able = np.zeros(len(starts) + 1, bool)
            able[at] = True


def _sums(keys: np.ndarray, weights: np.ndarray):
    """The distinct keys, the sum of each one's weights, and its first place."""
    order = np.argsort(keys, kind="stable")
    new = np.flatnonzero(np.concatenate([[True], keys[order][1:] != keys[order][:-1]])) if len(keys) else order
    return keys[order][new], np.add.reduceat(weights[order], new) if len(keys) else weights, order[new]


def _count_hashes(size: int, filters: list):
    """How often the phrases of ``size`` words occur, by hash, and a part of the chunks where each one stands."""
    def run(batches):
        found, held = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))], 0

        def table():
            keys, counts, parts = (np.concatenate(x) for x in zip(*found))
            key, n, place = _sums(keys, counts)
            return key, n, parts[place]

        def rows(key, n, part):
            return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n), pa.array(part)], ["key", "n", "part"])

        for batch in batches:
            part = batch.column(4).to_numpy()
            for _, _, _, key, weight, row in _phrases(batch, range(size, size + 1), filters):
                key, n, place = _sums(key, weight)
                found.append((key, n, part[row[place]]))
                held += len(key)
            if held > 2 * COUNTED_PHRASES:
                found = [table()]
                held = len(found[0][0])
                if held > COUNTED_PHRASES:
                    yield rows(*found[0])
                    found, held = [tuple(x[:0] for x in found[0])], 0
        yield rows(*table())
    return run


def _texts(longest: int, filters: list, places):
    """The texts of the frequent phrases, each from the part of the chunks that ``places`` holds for it."""
    def table(found: dict) -> pa.RecordBatch:
        lang, phrase = zip(*found.values()) if found else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(np.array(list(found), np.uint64).view(np.int64)), pa.array(lang, pa.string()),
                                           pa.array(phrase, pa.binary()).cast(pa.string())], ["key", "lang", "phrase"])

    def run(batches):
        found: dict = {}
        for batch in batches:
            part = batch.column(4).to_numpy().view(np.uint64)
            for data, starts, ends, key, _, row in _phrases(batch, range(1, longest + 1), filters):
                own = np.flatnonzero(_contains(places.value, key ^ part[row]))
                for k, i in zip(*(x.tolist() for x in np.unique(key[own], return_index=True))):
                    if k not in found:
                        i = own[i]
                        phrase = data[starts[i]:ends[i]].tobytes()
                        found[k] = batch.column(0)[int(row[i])].as_py(), b" ".join(phrase.split())
            if len(found) > COUNTED_PHRASES // 4:
                yield table(found)
                found = {}
        yield table(found)
    return run


def _filter(rows: DataFrame, hashes: Column):
    """A filter that passes all the hashes, and few others."""
    cell = F.shiftrightunsigned(hashes, 64 - FILTER_BITS)
    words = (rows.select(cell.alias("cell")).groupBy(F.shiftright("cell", 6).alias("at"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(cell & 63 as int)))").alias("bits")).toArrow())
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bits[words.column("at").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return rows.sparkSession.sparkContext.broadcast(bits)


def _frequent_phrases(chunks: DataFrame, longest: int, least: int) -> tuple[DataFrame, list]:
    """``(key, a, part)`` of each frequent phrase, by hash, and a filter of these hashes for each number of words."""
    filters, found = [], []
    for size in range(1, longest + 1):
        counts = chunks.mapInArrow(_count_hashes(size, list(filters)), "key long, n long, part long")
        # Any part will do, as the phrase has the same text in all of them.
        found.append(materialize(counts.groupBy("key").agg(F.sum("n").alias("a"), F.first("part").alias("part"))
                                 .where(F.col("a") >= least)))
        filters.append(_filter(found[-1], F.col("key")))
    return reduce(DataFrame.union, found), filters


def _phrase_texts(chunks: DataFrame, frequent: DataFrame, filters: list) -> DataFrame:
    """``(key, lang, phrase)`` of the frequent phrases, and of a few others.

    A phrase is read in one part of the chunks only, so the rows do not
    multiply with the tasks that meet it.
    """
    places = _filter(frequent, F.col("key").bitwiseXOR(F.col("part")))
    return chunks.mapInArrow(_texts(len(filters), filters, places), "key long, lang string, phrase string")


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 5,
                  least: int = 100) -> tuple[DataFrame, DataFrame]:
    """Count phrases of up to ``longest`` words with ``least`` or more occurrences, and all words.

    Returns ``(lang, phrase, a)`` and, per language, ``(lang, n)`` with the
    number of words.  Each pass over the distinct chunks counts the phrases of
    one size by hashes of 64 bits, and tells what the next size can consist of;
    the last pass reads the texts of the frequent ones.  The filters between them
    are of fixed size.  They may let more pass in a very large corpus, but never
    drop a frequent phrase.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    chunks = materialize(texts.mapInArrow(_parse(longest), "lang string, words int, chunk string")
                         .groupBy("lang", "words", "chunk").agg(F.count("*").alias("n"))
                         .withColumn("part", F.xxhash64(F.spark_partition_id())))
    frequent, filters = _frequent_phrases(chunks, longest, least)
    texts = _phrase_texts(chunks, frequent, filters).dropDuplicates(["key"])
    counts = texts.join(frequent, "key").select("lang", "phrase", "a")
    return materialize(counts), chunks.groupBy("lang").agg(F.sum(F.col("words") * F.col("n")).alias("n"))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 5, least: int = 100,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose parts attract each other most.

    A-Z are lower-cased; punctuation and line ends separate pieces, blanks
    separate words, and phrases lie within a piece.  A phrase of two or more
    words is a candidate if it occurs ``least`` times.  Cut in two, its score is
    1000 times its count times all words, over the product of its parts' counts,
    rounded down; the cut with the lowest score counts, the first of equal ones.
    A candidate that never occurs outside a longer one is left out.

    Null texts have no words, and a null language is ``und``.  Returns ``lang``,
    ``rank``, ``phrase``, its count ``a``, the counts ``l`` and ``r`` of its
    parts, ``n`` and ``score``.
    """
    return rank_phrases(*phrase_counts(docs, text_col, lang_col, longest, least), top)


def rank_phrases(counts: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    """Score and rank counted phrases: see :func:`collocations` and :func:`phrase_counts`."""

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    size = F.size("words")
    phrases = counts.withColumn("words", F.split("phrase", " ")).where(size > 1)
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, size - F.col("k")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(count)), ["lang", side])
    score = F.expr("(1000BD * cast(a as decimal(19, 0)) * cast(n as decimal(15, 0))) div (cast(l as decimal(19, 0)) * r)")
    scored = (cuts.join(totals, "lang").groupBy("lang", "phrase", "a", "n")
              .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))

    # A phrase that always stands in a longer one always stands in one that is longer by one word.
    inner = (phrases.where(size > 2).select("lang", "a", F.explode(F.array(part(F.lit(1), size - 1), part(F.lit(2), size - 1))).alias("phrase"))
             .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    free = scored.join(inner, ["lang", "phrase"], "left").where("longer is null or longer < a")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
