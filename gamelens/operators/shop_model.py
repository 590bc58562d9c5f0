"""Shop-return forecast: a random forest of the gap between appearances.

Rows with the same attributes and gap are counted once, and each tree draws how
often it takes them.  So a tree grows from sums per combination of attributes,
whose number hardly rises with the number of appearances.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from gamelens.operators.shop import confidence_score
from gamelens.session import materialize

CATEGORIES = ["type", "rarity", "series"]
MODEL_NAME = "random_forest_shop_gap"
MIN_TRAINING_ROWS = 20
#: Drawn rows that a leaf has at least.
LEAF_ROWS = 2
#: Groups of attribute combinations that are drawn together; their number is part of the seed.
BUCKETS = 64

#: The appearance index, split at thresholds, and the categories by hash, split into one value and all others.
_FEATURES = ["x0", "x1", "x2", "x3"]
_TREE = "tree int, feature array<long>, value array<long>, child array<long>, mean array<double>"


def _features(index: str) -> list[Column]:
    return [F.col(index).cast("long").alias("x0"), *[F.xxhash64(c).alias(x) for c, x in zip(CATEGORIES, _FEATURES[1:])]]


def _matrix(table: pa.Table) -> np.ndarray:
    return np.column_stack([table[x].to_numpy() for x in _FEATURES])


def _draw(num_trees: int, seed: int):
    """For each tree, the number and the sum of the gaps that it draws of every combination of features."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([(x, "ascending") for x in [*_FEATURES, "gap"]])
        x, gap, n = _matrix(table), table["gap"].to_numpy(), table["n"].to_numpy()
        begin = np.flatnonzero(np.append(True, (x[1:] != x[:-1]).any(axis=1)))
        rng = np.random.default_rng((seed, table["bucket"][0].as_py()))
        rows = []
        for tree in range(num_trees):
            # A row is drawn Poisson(1) times, so n equal rows are drawn Poisson(n) times.
            times = rng.poisson(n)
            count, total = np.add.reduceat(times, begin), np.add.reduceat(times * gap, begin)
            drawn = count > 0
            rows.append((tree, x[begin][drawn].tobytes(), np.stack([count, total], axis=1)[drawn].astype(float).tobytes()))
        return pa.table({name: pa.array(c, t) for name, c, t in zip(
            ("tree", "features", "sums"), zip(*rows), (pa.int32(), pa.binary(), pa.binary()))})
    return run


def _best_splits(x: np.ndarray, node: np.ndarray, w: np.ndarray, s: np.ndarray, size: np.ndarray, total: np.ndarray):
    """``(feature, value)`` of the split of each node that lowers the variance most; feature -1 if none does."""
    best = total ** 2 / size * (1 + 1e-12)
    feature, value = np.full(len(size), -1), np.zeros(len(size), np.int64)
    for j in range(x.shape[1]):
        order = np.lexsort((x[:, j], node))
        at, v = node[order], x[order, j]
        begin = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (v[1:] != v[:-1])))
        at, v = at[begin], v[begin]
        left, left_sum = np.add.reduceat(w[order], begin), np.add.reduceat(s[order], begin)
        first = np.searchsorted(at, np.arange(len(size)))
        if j == 0:
            left, left_sum = (np.cumsum(c) - (np.cumsum(c) - c)[first][at] for c in (left, left_sum))
            v = v + np.append(v[1:], 0)  # twice the threshold
        right = size[at] - left
        score = np.where((left >= LEAF_ROWS) & (right >= LEAF_ROWS),
                         left_sum ** 2 / left + (total[at] - left_sum) ** 2 / np.maximum(right, 1), -np.inf)
        top = np.maximum.reduceat(score, first)
        nodes, place = np.unique(at[score == top[at]], return_index=True)
        chosen = v[np.flatnonzero(score == top[at])[place]]
        better = top > best
        best[better], feature[better], value[better] = top[better], j, chosen[better]
    return feature, value


def _goes_left(x: np.ndarray, feature: np.ndarray, value: np.ndarray) -> np.ndarray:
    mine = np.take_along_axis(x, feature[:, None], 1)[:, 0]
    return np.where(feature == 0, 2 * mine <= value, mine == value)


def _grow(max_depth: int):
    """Grow one tree, level by level."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("features")
        x = np.frombuffer(b"".join(table["features"].to_pylist()), np.int64).reshape(-1, len(_FEATURES))
        w, s = np.frombuffer(b"".join(table["sums"].to_pylist()), float).reshape(-1, 2).T
        node, count, levels = np.zeros(len(x), np.int64), 1, []
        known = 0
        while count:
            size, total = np.bincount(node, w, count), np.bincount(node, s, count)
            if len(levels) < max_depth:
                feature, value = _best_splits(x, node, w, s, size, total)
            else:
                feature, value = np.full(count, -1), np.zeros(count, np.int64)
            split = feature >= 0
            rank, known = np.cumsum(split) - 1, known + count
            levels.append((feature, value, np.where(split, known + 2 * rank, -1), total / size))
            stays = split[node]
            x, w, s, node = x[stays], w[stays], s[stays], node[stays]
            node = 2 * rank[node] + ~_goes_left(x, feature[node], value[node])
            count = 2 * int(split.sum())
        return pa.table({"tree": table["tree"][:1], **{
            name: [np.concatenate(c)] for name, c in zip(("feature", "value", "child", "mean"), zip(*levels))}})
    return run


def _apply_tree(rows: pa.Table, tree: pa.Table) -> pa.Table:
    x = _matrix(rows)
    feature, value, child, mean = (tree[c].combine_chunks().flatten().to_numpy() for c in ("feature", "value", "child", "mean"))
    node = np.zeros(len(x), np.int64)
    while len(inner := np.flatnonzero(child[node] >= 0)):
        at = node[inner]
        node[inner] = child[at] + ~_goes_left(x[inner], feature[at], value[at])
    return rows.select(_FEATURES).append_column("gap", pa.array(mean[node]))


def train_shop_gap_model(training: DataFrame, num_trees: int = 200, seed: int = 42,
                         max_depth: int = 30) -> DataFrame | None:
    """Fit the forest, one row per tree; ``None`` when there are fewer than 20 training rows."""
    if training.limit(MIN_TRAINING_ROWS).count() < MIN_TRAINING_ROWS:
        return None
    rows = (training.select(*_features("appearance_index"), F.col("days_since_previous").cast("double").alias("gap"))
            .groupBy(*_FEATURES, "gap").agg(F.count("*").alias("n")))
    drawn = (rows.withColumn("bucket", F.pmod(F.xxhash64(*_FEATURES), F.lit(BUCKETS))).groupBy("bucket")
             .applyInArrow(_draw(num_trees, seed), "tree int, features binary, sums binary"))
    return materialize(drawn.groupBy("tree").applyInArrow(_grow(max_depth), _TREE))


def predict_shop_returns(features: DataFrame, cosmetics: DataFrame, model: DataFrame,
                         as_of_col: Column, model_name: str = MODEL_NAME) -> DataFrame:
    """Score items with at least three blocks, feeding the block count as the index."""
    cat = cosmetics.select("cosmetic_id", *[F.coalesce(c, F.lit("unknown")).alias(c)
                                            for c in CATEGORIES])
    todo = (features.where(F.col("appearances_count") >= 3)
            .join(cat, "cosmetic_id")
            .withColumn("appearance_index", F.col("appearances_count").cast("double")))
    todo = todo.select("*", *_features("appearance_index"))
    # Each tree answers once per combination of features; decimals add up alike in any order.
    predictions = (todo.select(*_FEATURES).distinct().crossJoin(model.select(F.col("tree").alias("by"))).groupBy("by")
                   .cogroup(model.groupBy("tree"))
                   .applyInArrow(_apply_tree, ", ".join(f"{x} long" for x in _FEATURES) + ", gap double")
                   .groupBy(*_FEATURES).agg(F.avg(F.col("gap").cast("decimal(28,12)")).cast("double").alias("prediction")))
    scored = todo.join(predictions, _FEATURES)
    days = F.bround(F.greatest(F.lit(0.0), F.col("prediction") - F.col("days_since_last_seen")), 2)
    return scored.select(
        "cosmetic_id",
        days.alias("predicted_days_until_next"),
        F.date_add(as_of_col, F.bround(days, 0).cast("int")).alias("predicted_next_shop_date"),
        confidence_score(F.col("appearances_count")).alias("confidence_score"),
        F.lit(model_name).alias("model_name"),
        F.to_json(F.struct("appearances_count", "days_since_last_seen", "avg_gap_days",
                           "type", "rarity", "series")).alias("features"),
    )
