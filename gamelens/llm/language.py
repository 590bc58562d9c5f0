"""Language identification by error-correcting output codes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from gamelens.llm import textbytes as tb

#: Hashed classes of letter triples.
BUCKETS = 1 << 13
UNDETERMINED = "und"

_LETTERS = np.where(tb.byte_set((97, 122), (128, 255)), np.arange(256), 32).astype(np.uint32)


@dataclass
class Model:
    """Languages, their codewords (+1 and -1), and each bit's weight per letter triple."""
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def _triples(data: np.ndarray) -> np.ndarray:
    """The hashed triple of letters that ends at each byte; other bytes count as blanks."""
    x = _LETTERS[tb.LOWER[data]]
    key = x.copy()
    key[1:] += x[:-1] << np.uint32(8)
    key[2:] += x[:-2] << np.uint32(16)
    return (key * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)


def _count(batches):
    for batch in batches:
        languages = np.array(batch.column(0).to_pylist(), object)
        totals: dict[str, np.ndarray] = {}
        for row, data, offsets in tb.text_slices(batch.column(1)):
            triples = _triples(data)
            for i in range(len(offsets) - 1):
                total = totals.setdefault(languages[row + i], np.zeros(BUCKETS, np.int64))
                total += np.bincount(triples[offsets[i]:offsets[i + 1]], minlength=BUCKETS)
        for language, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(used), pa.string()),
                                              pa.array(used.astype(np.int32)), pa.array(total[used])],
                                             ["language", "bucket", "n"])


def codewords(n: int) -> np.ndarray:
    """Codewords of ``n`` languages: rows of a Hadamard matrix, which differ in half of their bits."""
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < 2 * n:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    code = matrix[1:n + 1, 1:]
    return code[:, (code != code[:1]).any(axis=0)] if n > 1 else code


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Model:
    """Learn from all documents with a language.

    The letter triples of each language are counted on the cluster; only these
    counts, ``BUCKETS`` per language, reach the session.  Each bit splits the
    languages in two, and its classifier weighs a triple by how much likelier
    it is on one side.
    """
    counts = (docs.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("language"), text_col)
              .mapInArrow(_count, "language string, bucket int, n long")
              .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts.language.unique())
    table = np.full((len(languages), BUCKETS), 0.5)
    table[np.searchsorted(languages, counts.language) if len(languages) else [], counts.bucket] += counts.n
    table /= table.sum(axis=1, keepdims=True)
    code = codewords(len(languages)) if languages else np.zeros((0, 1), np.int64)
    sides = [np.stack([table[code[:, b] == s].mean(axis=0) if (code[:, b] == s).any() else np.full(BUCKETS, 1 / BUCKETS)
                       for b in range(code.shape[1])]) for s in (1, -1)]
    weights = np.log(sides[0]) - np.log(sides[1])
    # How far a bit's classifier lies on the right side for texts of a language says how much it is trusted there.
    trust = np.maximum(code * (table @ weights.T), 1e-3)
    return Model(languages, code, weights.astype(np.float32), trust / trust.sum(axis=1, keepdims=True))


def _predict(model: Model, sharpness: float):
    def run(batches):
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            best, scores, unsure = [], [], []
            for row, data, offsets in tb.text_slices(batch.column(1)):
                n = len(offsets) - 1
                triples = _triples(data)
                letters = np.concatenate([[0], np.cumsum(_LETTERS[tb.LOWER[data]] != 32)])
                has_letter = letters[offsets[1:]] > letters[offsets[:-1]]
                plain = np.concatenate([[0], np.cumsum(data < 128, dtype=np.int64)])
                for i in np.flatnonzero(has_letter & (plain[offsets[1:]] - plain[offsets[:-1]] < np.diff(offsets))):
                    text = data[offsets[i]:offsets[i + 1]].tobytes().decode("utf-8", "replace")
                    has_letter[i] = any(map(str.isalpha, text))
                used = np.flatnonzero(np.diff(offsets))
                margin = np.zeros((n, len(model.weights)))
                for b, weight in enumerate(model.weights):
                    if len(used):
                        margin[used, b] = np.add.reduceat(weight[triples], offsets[:-1][used], dtype=np.float64)
                margin /= np.maximum(np.diff(offsets), 1)[:, None]
                if len(model.languages):
                    loss = np.stack([(t * np.log1p(np.exp(-sharpness * margin * c))).sum(axis=1)
                                     for c, t in zip(model.code, model.trust)], axis=1)
                    likely = np.exp(-sharpness * (loss - loss.min(axis=1, keepdims=True)))
                    likely /= likely.sum(axis=1, keepdims=True)
                else:
                    likely, has_letter = np.ones((n, 1)), np.zeros(n, bool)
                ordered = np.sort(likely, axis=1)
                best.append(np.where(has_letter, likely.argmax(axis=1), len(model.languages)))
                scores.append(np.where(has_letter, ordered[:, -1], 0.0))
                unsure.append(~has_letter | (ordered[:, -1] < 2 * (ordered[:, -2] if ordered.shape[1] > 1 else 0)))
            which = np.concatenate(best or [[]]).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[which], pa.string()),
                 pa.array(np.concatenate(scores or [[]]).astype(np.float64)),
                 pa.array(np.concatenate(unsure or [[]]).astype(bool))], ["id", "lang_pred", "score", "ambiguous"])
    return run


def identify_language(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text",
                      sharpness: float = 8.0) -> DataFrame:
    """Predict the language of every whole text.

    Each bit's classifier gives a margin.  The language whose codeword has the
    least loss against the margins wins, its bits weighted by how reliable
    they are for that language.

    Returns ``id_col``, ``lang_pred`` (``und`` without any letter, or if no
    language is known), ``score`` (0 to 1) and ``ambiguous`` (the runner-up is
    at least half as likely).
    """
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), text_col)
            .mapInArrow(_predict(model, sharpness), f"id {id_type}, lang_pred string, score double, ambiguous boolean")
            .withColumnRenamed("id", id_col))
