"""Near-duplicate documents: MinHash bands, exact search among candidates, connected groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from gamelens.llm import textbytes as tb
from gamelens.llm.components import connected_components
from gamelens.llm.similarity_join import set_links, whole_sets
from gamelens.session import materialize

#: Minima per document, in bands of ROWS.  A pair at similarity 0.8 shares no band with probability 6e-5.
BANDS, ROWS = 32, 6

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64)


def _shingles(column: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Shingle hashes of slices of the column, with each text's first one."""
    for _, data, offsets in tb.text_slices(column):
        data = tb.LOWER[data]
        starts, ends, first = tb.words(data, offsets, tb.NOT_SPACE)
        yield tb.word_shingles(tb.span_hash(tb.prefix_hash(data), starts, ends), first, size)


def _minima(hashes: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """For each non-empty text, the minimum of each universal hash function over its shingles."""
    out = np.empty((len(_FACTORS), len(begin)), np.uint64)
    work = np.empty_like(hashes)
    for i, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
        np.multiply(hashes, factor, out=work)
        np.add(work, shift, out=work)
        out[i] = np.minimum.reduceat(work, begin)
    return (out >> np.uint64(24)).T


def _sketch(size: int):
    """Per document: set size, an identity of the set, and band keys."""
    def run(batches):
        for batch in batches:
            counts, sets, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros((0, BANDS), np.uint64)]
            for hashes, begin in _shingles(batch.column(2), size):
                lengths = np.diff(begin)
                full = np.flatnonzero(lengths)
                distinct = [np.unique(hashes[a:b]) for a, b in zip(begin[:-1], begin[1:])]
                counts.append(np.array([len(x) for x in distinct], np.int64))
                # A sum of mixed members is the same for equal sets in any order.
                sets.append(np.array([tb.mix(x).sum(dtype=np.uint64) for x in distinct], np.uint64).view(np.int64))
                band = np.zeros((len(lengths), BANDS), np.uint64)
                if len(full):
                    least = _minima(hashes, begin[:-1][full])
                    for r in range(ROWS):
                        band[full] = band[full] * np.uint64(0x100000001B3) + least[:, r::ROWS]
                    band[full] = tb.mix(band[full] + np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9E3779B9))
                keys.append(band)
            band = np.concatenate(keys).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(np.concatenate(counts)), pa.array(np.concatenate(sets)),
                pa.ListArray.from_arrays(np.arange(len(band) + 1, dtype=np.int32) * BANDS, pa.array(band.ravel()))],
                ["id", "key", "n_shingles", "node", "bands"])
    return run


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle: int = 5, threshold: float = 0.8) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``threshold`` or more.

    Words are runs of other than ASCII white space, A-Z in lower case.  A text
    with fewer words than ``shingle`` has its whole sequence as one shingle;
    an empty or null text has none and is linked with nothing.

    Equal sets are one node.  Nodes that share a band of MinHash minima are
    candidates, and those connected in this way form a cluster.  Each cluster is
    searched exactly on the full sets and returns only the links that join its
    groups, so however many copies there are, they are never expanded into pairs.

    Returns one row per input row: ``id_col``, ``n_shingles``,
    ``component_id`` (the smallest id that can be reached, itself included)
    and ``kept`` (it is that id).  Rows that share an id share the decision; a
    null id is never kept unless its group has no other id.
    """
    text = F.col(text_col)
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.coalesce(text, F.lit("")), id_col).alias("key"),
                        text.alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    sketches = materialize(texts.mapInArrow(_sketch(shingle), f"id {id_type}, key long, n_shingles long, node long, "
                                            "bands array<long>"))
    nodes = materialize(sketches.where("n_shingles > 0").groupBy("node").agg(
        F.min("id").alias("least_id"), F.min("key").alias("key"), F.first("bands").alias("bands")))

    rows = nodes.select("node", F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.min("node").alias("v"), F.max("node").alias("last")).where("v < last")
    met = connected_components(rows.join(shared, "band").where("node <> v").select(F.col("node").alias("u"), "v").distinct())
    clusters = met.union(met.select(F.col("component").alias("node"), "component").distinct())
    wanted = nodes.join(clusters, "node").select("key")
    sets = (texts.join(wanted.hint("shuffle_hash"), "key", "left_semi").select("text")
            .mapInArrow(whole_sets(shingle), "node long, n long, shingles array<long>").dropDuplicates(["node"]))
    labels = set_links(materialize(sets.join(clusters.withColumnRenamed("component", "cluster"), "node")),
                       round(threshold * 100))

    groups = (nodes.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node")))
    least = groups.groupBy("component").agg(F.min("least_id").alias("component_id"))
    owners = groups.join(least, "component").select("node", "component_id")
    return (sketches.join(owners, "node", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))
