"""Document quality from a linear-chain conditional random field over lines."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from gamelens.llm import textbytes as tb

#: Labelled documents of each class that the model is fitted on at most.
TRAINING_DOCUMENTS = 2000

_UPPER = tb.byte_set((65, 90))
_LOWER = tb.byte_set((97, 122), (128, 255))
_DIGIT = tb.byte_set((48, 57))
_COMMON = tb.byte_set((32, 32), (39, 39), (44, 46), (58, 59), (63, 63))
_OTHER = ~(_UPPER | _LOWER | _DIGIT | _COMMON)
_KINDS = [t.astype(np.float32) for t in (_UPPER, _DIGIT, _OTHER)]


@dataclass
class Model:
    """Weights of the state "good" over "bad" for each feature, and of each transition."""
    weights: np.ndarray
    transitions: np.ndarray


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the lines of each text, and each text's first line.

    Every text has a line, if only an empty one.
    """
    breaks = np.flatnonzero(data == 10)
    text = np.searchsorted(offsets, breaks, "right") - 1
    starts = np.concatenate([offsets[:-1], breaks + 1])
    owner = np.concatenate([np.arange(len(offsets) - 1), text])
    order = np.lexsort((starts, owner))
    first = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(offsets) - 1))]).astype(np.int64)
    starts = starts[order]
    ends = np.append(starts[1:] - 1, 0)
    ends[first[1:] - 1] = offsets[1:]
    return starts, ends, first


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line and of its neighbours, its length, and each text's first line."""
    starts, ends, first = _lines(data, offsets)
    length = (ends - starts).astype(np.float32)

    def share(values: np.ndarray, total: np.ndarray, at: np.ndarray = starts, to: np.ndarray = ends) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
        return ((sums[to] - sums[at]) / np.maximum(total, 1)).astype(np.float32)

    # Square roots let a few odd characters per word count.
    columns = [np.sqrt(share(kind[data], length)) for kind in _KINDS]
    begin, end, _ = tb.words(data, offsets, tb.NOT_SPACE)
    word = tb.span_hash(tb.prefix_hash(data), begin, end)
    at, to = np.searchsorted(begin, starts), np.searchsorted(begin, ends)
    count = (to - at).astype(np.float32)
    repeated = np.concatenate([[False], word[1:] == word[:-1]])[:len(word)]
    columns += [share(repeated, count, at, to), np.minimum(length / np.maximum(count, 1), 40) / 10,
                np.log1p(length) / 8]
    own = np.stack(columns, axis=1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.hstack([own, before, after, np.ones((len(own), 1), np.float32)]), length, first


def marginals(good: np.ndarray, transitions: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all texts at once.

    ``good`` is each line's score for the state "good"; "bad" scores 0.
    Returns the probability of "good" per line and the expected count of each
    transition.
    """
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    begin, counts = first[:-1][order], counts[order]
    step = np.exp(transitions - transitions.max())
    node = np.stack([1 / (1 + np.exp(good)), 1 / (1 + np.exp(-good))], axis=1)
    forward, backward = node.copy(), np.ones_like(node)
    longest = int(counts[0]) if len(counts) else 0
    live = np.searchsorted(-counts, -np.arange(1, longest + 1), "right")
    for t in range(1, longest):
        at = begin[:live[t]] + t
        f = (forward[at - 1] @ step) * node[at]
        forward[at] = f / f.sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(longest - 1, 0, -1):
        at = begin[:live[t]] + t
        message = backward[at] * node[at]
        joint = forward[at - 1][:, :, None] * step * message[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        b = message @ step.T
        backward[at - 1] = b / b.sum(axis=1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1), pairs


def fit(features: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int = 300, rate: float = 0.1,
        decay: float = 1e-4) -> Model:
    """Fit the field by gradient ascent on its log-likelihood; a text's lines carry its label."""
    line_labels = np.repeat(labels, np.diff(first)).astype(float)
    wanted = np.zeros((2, 2))
    for label in (0, 1):
        wanted[label, label] = (np.diff(first)[labels == label] - 1).sum()
    model = Model(np.zeros(features.shape[1]), np.zeros((2, 2)))
    moments = [np.zeros(model.weights.size + 4), np.zeros(model.weights.size + 4)]
    for i in range(1, steps + 1):
        p, pairs = marginals(features @ model.weights, model.transitions, first)
        gradient = np.concatenate([features.T @ (line_labels - p), (wanted - pairs).ravel()]) / max(1, len(p))
        gradient -= decay * np.concatenate([model.weights, model.transitions.ravel()])
        moments[0] = 0.9 * moments[0] + 0.1 * gradient
        moments[1] = 0.99 * moments[1] + 0.01 * gradient ** 2
        move = rate * (moments[0] / (1 - 0.9 ** i)) / (np.sqrt(moments[1] / (1 - 0.99 ** i)) + 1e-8)
        model.weights += move[:-4]
        model.transitions += move[-4:].reshape(2, 2)
    return model


def _training_rows(batches):
    for batch in batches:
        values, counts = [], []
        for _, data, offsets in tb.text_slices(batch.column(1)):
            features, _, first = line_features(data, offsets)
            values += [features[a:b].astype(np.float32).tobytes() for a, b in zip(first[:-1], first[1:])]
            counts += np.diff(first).tolist()
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int32()), pa.array(values, pa.binary())],
                                         ["label", "lines", "features"])


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", per_class: int = TRAINING_DOCUMENTS) -> Model:
    """Fit a model on at most ``per_class`` labelled documents of each class.

    They are picked by a hash of their ids, so the choice does not depend on
    the order of rows.  Without any labelled document every score is 0.5.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    picked = None
    for label in (0, 1):
        some = known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(per_class)
        picked = some if picked is None else picked.union(some)
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .join(F.broadcast(picked), "id").select("label", "text")
            .mapInArrow(_training_rows, "label int, lines int, features binary").toPandas())
    size = line_features(np.zeros(0, np.uint8), np.zeros(2, np.int64))[0].shape[1]
    if not len(rows):
        return Model(np.zeros(size), np.zeros((2, 2)))
    features = np.frombuffer(b"".join(rows.features), np.float32).reshape(-1, size).astype(float)
    return fit(features, np.concatenate([[0], np.cumsum(rows.lines)]).astype(np.int64), rows.label.to_numpy())


def _score(model: Model):
    def run(batches):
        for batch in batches:
            scores = []
            for _, data, offsets in tb.text_slices(batch.column(1)):
                features, length, first = line_features(data, offsets)
                p, _ = marginals(features @ model.weights, model.transitions, first)
                weight = length + 1e-3
                scores.append(np.add.reduceat(p * weight, first[:-1]) / np.add.reduceat(weight, first[:-1]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate(scores or [[]]).astype(np.float64))],
                [*batch.schema.names, "score"])
    return run


def score_quality(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text",
                  keep_text: bool = False) -> DataFrame:
    """Score every whole text: the share of its characters in lines that look good.

    Returns ``id_col``, the text if ``keep_text``, and ``score`` from 0 to 1.
    Null and empty texts are one empty line and get that line's score.
    """
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    scored = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
              .mapInArrow(_score(model), f"id {id_type}, text string, score double"))
    return (scored if keep_text else scored.drop("text")).withColumnsRenamed({"id": id_col, "text": text_col})
