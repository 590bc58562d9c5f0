"""Exact Jaccard join of word n-gram sets by T-occurrence search.

Two sets can only be similar if one of them occurs in at least T of the other's
inverted lists.  The search merges a set's short lists, looks the few sets found
there up in its long lists by binary search, and keeps those that reach T.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from gamelens.llm import textbytes as tb
from gamelens.llm.components import connected_components
from gamelens.session import materialize

#: Shingles of the sets that are searched in one task.
BLOCK_SHINGLES = 1 << 21
#: Expected number of sets that every block of a divided cluster has in common.
PIVOTS = 16
#: Cost of a binary search against that of merging one list entry; it decides how many lists count as long.
PROBE_COST = 0.0085


def _sets(column: pa.Array, size: int):
    """The sorted distinct shingle hashes of each text."""
    for _, data, offsets in tb.text_slices(column):
        data = tb.LOWER[data]
        starts, ends, first = tb.words(data, offsets, tb.NOT_SPACE)
        hashes, begin = tb.word_shingles(tb.span_hash(tb.prefix_hash(data), starts, ends), first, size)
        for a, b in zip(begin[:-1], begin[1:]):
            yield np.unique(hashes[a:b].view(np.int64))


def _least_overlap(n, percent: int):
    """Shingles that a set of ``n`` has in common with any similar set."""
    return (n * percent + 99) // 100


def _name(values: np.ndarray) -> int:
    """An identity of a set: the sum of its mixed members is the same in any order."""
    return int(tb.mix(values.view(np.uint64)).sum(dtype=np.uint64).view(np.int64))


def _sketch(size: int):
    """The set size of each text and an identity of the set."""
    def run(batches):
        for batch in batches:
            rows = [(len(x), _name(x)) for x in _sets(batch.column(2), size)]
            n, node = np.array(rows, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(n), pa.array(node)],
                                             ["id", "key", "n", "node"])
    return run


def _heads(size: int, percent: int):
    """The least hashes of each text's set; similar sets share some of them."""
    def run(batches):
        for batch in batches:
            heads, names = [np.zeros(0, np.int64)], []
            for values in _sets(batch.column(0), size):
                n = len(values)
                heads.append(values[:n - _least_overlap(n, percent) + max(1, n // 10)])
                names.append(_name(values))
            nodes = np.repeat(np.array(names, np.int64), [len(x) for x in heads[1:]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(heads)), pa.array(nodes)], ["h", "node"])
    return run


def whole_sets(size: int):
    """An identity, the size and the shingle hashes of each text's set."""
    def run(batches):
        for batch in batches:
            sets = list(_sets(batch.column(0), size))
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in sets])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array([_name(x) for x in sets], pa.int64()), pa.array([len(x) for x in sets], pa.int64()),
                 pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([*sets, np.zeros(0, np.int64)]), pa.int64()))],
                ["node", "n", "shingles"])
    return run


class _Index:
    """Inverted lists of some sets, of which only the shingles that occur in several sets are given."""

    def __init__(self, sizes: np.ndarray, shingles: pa.ListArray, percent: int):
        self.sizes, self.percent, self.count = sizes, percent, len(sizes)
        self.offsets = shingles.offsets.to_numpy() - shingles.offsets[0].as_py()
        _, self.terms = np.unique(shingles.flatten().to_numpy(), return_inverse=True)
        # One sorted array holds all lists: each entry is its list's number, then the set's.
        self.entries = np.sort(self.terms * self.count + np.repeat(np.arange(self.count), np.diff(self.offsets)))
        self.begin = np.searchsorted(self.entries, np.arange(self.terms.max(initial=-1) + 2) * self.count)
        self.lengths = np.diff(self.begin)

    def centre(self) -> int:
        """The set whose lists are longest in total: most likely a member of the largest group."""
        total = np.concatenate([[0], np.cumsum(self.lengths[self.terms])])
        return int(np.argmax(total[self.offsets[1:]] - total[self.offsets[:-1]]))

    def similar(self, q: int) -> np.ndarray:
        """All sets that are similar to set ``q``."""
        terms = self.terms[self.offsets[q]:self.offsets[q + 1]]
        least = _least_overlap(int(self.sizes[q]), self.percent)
        if len(terms) < least:
            return np.zeros(0, np.int64)
        terms = terms[np.argsort(self.lengths[terms], kind="stable")]
        n_long = min(least - 1, int(least / (PROBE_COST * math.log2(self.lengths[terms[-1]] + 1) + 1)))
        short, long = terms[:len(terms) - n_long], terms[len(terms) - n_long:]
        merged = np.concatenate([self.entries[self.begin[t]:self.begin[t + 1]] for t in short]) % self.count
        overlap = np.bincount(merged, minlength=self.count)
        found = np.flatnonzero(overlap >= least - n_long)
        overlap = overlap[found]
        for part in np.array_split(np.arange(len(found)), 1 + len(found) * n_long // BLOCK_SHINGLES):
            wanted = long[:, None] * self.count + found[part]
            at = np.minimum(np.searchsorted(self.entries, wanted), len(self.entries) - 1)
            overlap[part] += (self.entries[at] == wanted).sum(axis=0)
        union = self.sizes[found] + self.sizes[q] - overlap
        return found[overlap * 100 >= union * self.percent]


def _join_block(percent: int):
    """Links that join the components of a block's sets.

    One component, the main one, need not ask: every link between it and others
    is found from the other end.  Without a given one it is that of the central set.
    """
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        node, component, asks, main = (table.column(x).to_numpy() for x in ("node", "component", "asks", "main"))
        index = _Index(table.column("n").to_numpy(), table.column("shingles").combine_chunks(), percent)
        _, label = np.unique(component, return_inverse=True)
        owner, links = list(range(len(node))), []

        def top(x: int) -> int:
            while owner[x] != x:
                owner[x] = owner[owner[x]]
                x = owner[x]
            return x

        queue = np.flatnonzero(asks).tolist()
        home = int(np.argmax(main)) if main.any() else None
        if asks.all():
            home = index.centre()
            queue.insert(0, home)
        for i, q in enumerate(queue):
            if i and home is not None and top(label[q]) == top(label[home]):
                continue
            for x in index.similar(q).tolist():
                a, b = top(label[x]), top(label[q])
                if a != b:
                    owner[a] = b
                    links.append((node[q], node[x]))
        ends = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"u": ends.min(axis=1), "v": ends.max(axis=1)})
    return run


def _shared(rows: DataFrame) -> DataFrame:
    """The rows ``(h, node)`` whose shingle other sets have too, with the ``length`` of its list."""
    # Both sides read the same two columns under the same condition, which later joins would add to one side only.
    # So the rows are made, shuffled and kept on disk once.
    dealt = rows.select("h", "node").where("h is not null and node is not null").repartition("h")
    lists = (dealt.groupBy("h").agg(F.count("node").alias("length"), F.min("node").alias("lo"), F.max("node").alias("hi"))
             .where("lo < hi").select("h", "length"))
    return dealt.join(lists, "h")


def _clusters(sets: DataFrame, percent: int) -> DataFrame:
    """Sets that may be similar to another one, by cluster, with the shingles they share.

    A set's rarest shingles are the short lists of the search.  Sets that meet
    in one of these lists belong to one cluster, so a passage that many texts
    share does not bring them together.
    """
    rows = _shared(sets.select("node", F.explode("shingles").alias("h")))
    shared = F.sort_array(F.collect_set(F.struct("length", "h")))
    least = F.expr(f"(n * {percent} + 99) div 100").cast("int")
    known = materialize(rows.groupBy("node").agg(F.transform(shared, lambda x: x["h"]).alias("shingles"))
                        .join(sets.select("node", "n").distinct(), "node").where(F.size("shingles") >= least))
    short = known.select("node", F.explode(F.slice("shingles", F.lit(1), F.size("shingles") - least + 1)).alias("h"))
    hubs = short.groupBy("h").agg(F.min("node").alias("v"), F.max("node").alias("last")).where("v < last")
    met = connected_components(short.join(hubs, "h").where("node <> v").select(F.col("node").alias("u"), "v").distinct())
    # The least node of a cluster is not listed by itself.
    clusters = met.union(met.select(F.col("component").alias("node"), "component").distinct())
    return materialize(known.join(clusters.withColumnRenamed("component", "cluster"), "node"))


def _block_count(shingles: Column) -> Column:
    return F.ceil(shingles / BLOCK_SHINGLES).cast("int")


def set_links(clusters: DataFrame, percent: int) -> DataFrame:
    """Map each linked set to the smallest one it can reach.

    A cluster that is too large for one task is divided into blocks with some
    sets in common.  Sets that are then still outside the cluster's largest
    component meet the cluster's other blocks as well.
    """
    def join(rows: DataFrame, *keys: str) -> DataFrame:
        return (rows.select(*keys, "node", "n", "component", "asks", "main", "shingles").groupBy(*keys)
                .applyInArrow(_join_block(percent), "u long, v long"))

    weight = F.size("shingles")
    sizes = clusters.groupBy("cluster").agg(_block_count(F.sum(weight)).alias("blocks"), F.count("*").alias("members"))
    rows = clusters.join(sizes, "cluster").withColumn("at", F.abs(F.xxhash64("node") % (1 << 40)))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    own = F.array((F.col("at") % F.col("blocks")).cast("int"))
    pivot = F.floor(F.col("at") / 1024) % F.greatest(F.lit(1), F.floor(F.col("members") / PIVOTS)) == 0
    blocks = rows.withColumn("i", F.explode(F.when(pivot, every).otherwise(own)))
    alone = {"component": F.col("node"), "asks": F.lit(True), "main": F.lit(False)}
    found = materialize(join(blocks.withColumns(alone), "cluster", "i"))
    labels = connected_components(found)

    divided = rows.where("blocks > 1").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    parts = divided.groupBy("cluster", "component").agg(F.sum(weight).alias("w"))
    main = (parts.groupBy("cluster").agg(F.max(F.struct("w", "component")).alias("main"), F.sum("w").alias("w"))
            .select("cluster", F.col("main.component").alias("largest"),
                    _block_count(F.col("w") - F.col("main.w")).alias("stray_blocks")).where("stray_blocks > 0"))
    divided = divided.join(main, "cluster").withColumn("main", F.col("component") == F.col("largest"))
    strays = (divided.where("not main").withColumn("asks", F.lit(True)).withColumn("i", F.explode(every))
              .withColumn("j", (F.col("at") % F.col("stray_blocks")).cast("int")))
    others = (divided.withColumn("asks", F.lit(False)).withColumn("i", F.explode(own))
              .withColumn("j", F.explode(F.sequence(F.lit(0), F.col("stray_blocks") - 1))))
    more = materialize(join(strays.unionByName(others), "cluster", "i", "j"))
    if more.isEmpty():
        return labels
    return connected_components(labels.select(F.col("node").alias("u"), F.col("component").alias("v")).union(more))


def similar_sets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5,
                 percent: int = 80) -> DataFrame:
    """Join documents whose word-shingle sets overlap by ``percent`` of their union or more.

    Words are runs of other than ASCII white space, A-Z in lower case.  A text
    with fewer words than ``shingle`` has its whole sequence as one shingle; an
    empty or null text has none and is linked with nothing.  Shingles are
    compared by hashes of 64 bits; nothing else is approximate.

    Equal sets are searched once.  A first pass over each set's least hashes
    leaves out the sets that share too few of them with any other.  The rest
    are searched by cluster, and each cluster returns only the links that join
    its groups, so copies are never expanded into all pairs.

    Returns one row per input row: ``id_col``, ``n_shingles`` and
    ``component_id``, the smallest id that can be reached by links, itself
    included.  Rows with a null id take part and never give the smallest id.
    """
    text = F.col(text_col)
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.coalesce(text, F.lit("")), id_col).alias("key"),
                        text.alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    sketches = materialize(texts.mapInArrow(_sketch(shingle), f"id {id_type}, key long, n long, node long"))
    nodes = materialize(sketches.where("n > 0").groupBy("node").agg(
        F.min("id").alias("least_id"), F.min("key").alias("key"), F.max("n").alias("n"), F.count("*").alias("copies")))

    # Hashing the texts again costs less than keeping the heads of all sets on disk.
    heads = texts.select("text").mapInArrow(_heads(shingle, percent), "h long, node long")
    least = F.greatest(F.lit(1), F.expr(f"(n * {percent} + 99) div 100 div 10"))
    able = materialize(_shared(heads).groupBy("node").agg(F.count("*").alias("c")).join(nodes, "node")
                       .where(F.col("c") >= least * F.col("copies")).select("key"))
    sets = texts.join(able, "key", "left_semi").select("text").mapInArrow(whole_sets(shingle), "node long, n long, shingles array<long>")
    labels = set_links(_clusters(materialize(sets), percent), percent)

    groups = nodes.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = groups.groupBy("component").agg(F.min("least_id").alias("component_id"))
    return (sketches.select("id", "n", "node").join(groups.join(first, "component").select("node", "component_id"), "node", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")))
