"""Group spelling variants: words that differ by one letter, found over a reduced alphabet."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from gamelens.llm import textbytes as tb
from gamelens.session import materialize

#: Letters are hashed to this many symbols.  Fewer give smaller neighbourhoods, but more words to verify.
SYMBOLS = 8
#: Distinct words that a task counts before it sends its counts on.
COUNTED_WORDS = 400_000

_BASE = 0x9E3779B97F4A7C15 | 1


def letter_runs(data: np.ndarray, offsets: np.ndarray):
    """Runs of A-Z, a-z and the characters U+00C0 to U+00FF, which all start with the byte C3 in UTF-8.

    Returns starts, ends and each text's first run, as :func:`textbytes.words` does.
    """
    inside = tb.byte_set((0x41, 0x5A), (0x61, 0x7A), (0xC3, 0xC3))[data]
    inside[1:] |= data[:-1] == 0xC3
    return tb.words(inside.view(np.uint8), offsets, tb.byte_set((1, 1)))


def _count(batches):
    def table(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()).cast(pa.string()),
                                           pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    counts: Counter = Counter()
    for batch in batches:
        for _, data, offsets in tb.text_slices(batch.column(0)):
            starts, ends, _ = letter_runs(data, offsets)
            text = tb.LOWER[data].tobytes()
            counts.update([text[a:b] for a, b in zip(starts.tolist(), ends.tolist())])
            if len(counts) > COUNTED_WORDS:
                yield table(counts)
                counts = Counter()
    yield table(counts)


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each word of the texts occurs: ``(word, n)``; null texts have none.

    Words are runs of Latin letters (A-Z and U+00C0 to U+00FF); only A-Z are lower-cased.
    """
    return docs.select(text_col).mapInArrow(_count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _neighbourhoods(batches):
    """The reduced form of each word, then the forms one edit away, as hashes.

    Two forms one edit apart need to meet once only: the longer one generates
    the deletion, and of two equally long ones the one with the lower symbol
    the replacement.  The hash of an edited form follows from those of the
    parts around the edit, so a word of n letters costs n steps.
    """
    symbols = np.arange(1, SYMBOLS + 1, dtype=np.uint64)[:, None]
    for batch in batches:
        forms = []
        for word in batch.column(0).to_pylist():
            code = np.array([ord(c) for c in word], np.uint64)
            code = (tb.mix(code * np.uint64(_BASE)) >> np.uint64(40)) % np.uint64(SYMBOLS) + np.uint64(1)
            n, power = len(code), tb.powers(_BASE, len(code) + 1)
            before = np.zeros(n + 1, np.uint64)
            np.cumsum(code * power[:n], out=before[1:])
            # What follows each symbol, moved one place to the left.
            moved = np.zeros(n, np.uint64)
            np.cumsum(code[1:] * power[:n - 1], out=moved[1:])
            deleted = np.unique(before[:n] + moved[-1] - moved)
            replaced = (before[-1] + (symbols - code) * power[:n])[symbols > code]
            forms.append(np.concatenate([before[-1:], deleted, replaced]).view(np.int64))
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in forms])]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([*forms, np.zeros(0, np.int64)])))],
            ["word", "n", "forms"])


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct words that differ by one inserted, deleted or replaced character.

    ``words`` has columns ``word`` (not empty) and ``n``.  Letters are hashed to
    a few symbols.  The neighbourhood of one edit around each reduced word is
    looked up among the reduced words, and the words found are compared in
    full.  Returns ``(word, n, other, other_n)``, each pair from both sides.
    """
    reduced = materialize(words.select("word", "n").mapInArrow(_neighbourhoods, "word string, n long, forms array<long>"))
    own = reduced.select(F.struct("word", "n").alias("b"), F.element_at("forms", 1).alias("form"))
    pairs = (reduced.select(F.struct("word", "n").alias("a"), F.posexplode("forms").alias("edit", "form")).join(own, "form")
             .where(((F.col("edit") > 0) | (F.col("a.word") < F.col("b.word")))
                    & (F.call_function("levenshtein", F.col("a.word"), F.col("b.word"), F.lit(1)) == 1)))
    return (pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"))
            .select("p.a.word", "p.a.n", F.col("p.b.word").alias("other"), F.col("p.b.n").alias("other_n")))


def spelling_variants(words: DataFrame, least_letters: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """Link each word to the spelling that it is most likely a variant of.

    ``words`` has columns ``word`` and ``n``, each word once; null and shorter or
    rarer words than stated are left out.  A word's form is its most frequent
    near word (ties: the first in code-point order), if that is at least
    ``ratio`` (2 or more) times as frequent.

    Returns ``word``, ``form`` or null, ``root`` (where the chain of forms ends;
    the word itself if it has none), ``n``, ``n_near`` and ``form_n``.
    """
    words = materialize(words.where((F.length("word") >= least_letters) & (F.col("n") >= least_count)).select("word", "n"))
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("form"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    form = F.when(-F.col("best.rank") >= ratio * F.col("n"), F.struct("best.form", (-F.col("best.rank")).alias("form_n")))
    linked = materialize(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form["form"].alias("form"), form["form_n"].alias("form_n")))
    # Counts at least double with each form, so chains are short, and each step doubles the distance covered.
    roots = linked.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        roots = materialize(roots)
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return linked.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
