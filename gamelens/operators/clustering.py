"""Multi-start k-means: one model for all points, or one model per group.

* One model (``kmeans_global``): the centroids, k x starts vectors, stay on
  the driver as in MLlib; every iteration is one pass in which each
  partition returns only its per-(start, cluster) sums.
* Per-group models of up to ``TASK_POINTS`` points (``kmeans_in_tasks``): every
  group is fitted by the task that holds it, so no centroids leave the task.
* Per-group models of more points (``kmeans_grouped``): each Lloyd iteration
  is one Spark job; every point meets the packed centroid list of its group,
  and new centroids are partial-then-final averages per (group, start,
  cluster), so a group with a third of all points is split across all map
  tasks.  The centroid table is checkpointed to the shared checkpoint folder
  after each iteration, which cuts the lineage and survives executor loss.

Both kinds of per-group models begin with the same points and take the same
steps.  Starts are seeded deterministically.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from gamelens.session import shared_dir


#: Iterations after which a fit stops even if centroids still move.
MAX_ITERATIONS = 50
#: Groups of up to so many points are fitted inside one task.
TASK_POINTS = 10_000


def _sqdist(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda u, v: (u - v) * (u - v)), F.lit(0.0),
                       lambda acc, t: acc + t)


def standardize(df: DataFrame, group_cols: Sequence[str], feature_cols: Sequence[str],
                eps: float = 0.0, zero_scale_to_one: bool = True, prefix: str = "z_") -> DataFrame:
    """Add ``z_<feature>`` = (x - group mean) / (population deviation + eps).

    With ``zero_scale_to_one`` a feature that is constant inside its group is
    divided by 1 instead of 0.
    """
    g = list(group_cols) or ["_all"]
    base = df if group_cols else df.withColumn("_all", F.lit(0))
    stats = base.groupBy(*g).agg(
        *[F.avg(c).alias(f"_m_{c}") for c in feature_cols],
        *[F.stddev_pop(c).alias(f"_s_{c}") for c in feature_cols])
    # Groups may be as many as players; a broadcast would send them all through the driver.
    j = base.join(stats.hint("merge") if group_cols else stats, g)
    for c in feature_cols:
        sd = F.col(f"_s_{c}") + F.lit(eps)
        if zero_scale_to_one:
            sd = F.when(sd == 0, F.lit(1.0)).otherwise(sd)
        j = j.withColumn(f"{prefix}{c}", (F.col(c) - F.col(f"_m_{c}")) / sd)
    drop = [f"_m_{c}" for c in feature_cols] + [f"_s_{c}" for c in feature_cols]
    if not group_cols:
        drop.append("_all")
    return j.drop(*drop)


def _nearest_per_start(x: Column, cents: Column, n_starts: int) -> Column:
    """Per start, the (squared distance, cluster) of the nearest centroid.

    ``cents`` is an array of (s, c, centroid) structs sorted by (s, c).
    """
    dists = F.transform(cents, lambda e: F.struct(
        e["_s"].alias("s"), _sqdist(e["_cent"], x).alias("d"), e["_c"].alias("c")))
    return F.transform(
        F.sequence(F.lit(0), F.lit(n_starts - 1)),
        lambda s: F.array_min(F.transform(F.filter(dists, lambda e: e["s"] == s),
                                          lambda e: F.struct(e["d"].alias("d"), e["c"].alias("c")))))


def _assign_numpy(x, cents):
    """Nearest centroid per start: labels (n, S) and squared distances (n, S)."""
    import numpy as np

    d = ((x[:, None, None, :] - cents[None]) ** 2).sum(-1)
    lab = d.argmin(-1)
    return lab, np.take_along_axis(d, lab[..., None], -1)[..., 0]


def kmeans_global(points: DataFrame, id_col: str, feature_cols: Sequence[str], k: int = 3,
                  n_starts: int = 10, seed: int = 42, max_iter: int = MAX_ITERATIONS,
                  tol: float = 1e-4) -> tuple[DataFrame, DataFrame]:
    """One k-means over all points with ``n_starts`` starts.

    As in MLlib, the centroids (k x starts vectors, a fixed bound) live on
    the driver; each iteration is one pass over the cached points in which
    every partition returns only its per-(start, cluster) sums, so the data
    never leaves the executors.
    """
    import numpy as np
    import pandas as pd

    feats = list(feature_cols)
    dim = len(feats)
    pts = points.select(F.col(id_col).alias("_id"), *[F.col(c).cast("double").alias(f"f{i}")
                                                      for i, c in enumerate(feats)]).persist()
    fcols = [f"f{i}" for i in range(dim)]
    cand = pts.select("_id", *fcols, F.explode(F.sequence(F.lit(0), F.lit(n_starts - 1))).alias("_s"))
    cand = cand.withColumn("_h", F.xxhash64(F.col("_id").cast("string"), F.col("_s"), F.lit(seed)))
    w = Window.partitionBy("_s").orderBy("_h", "_id")
    init = (cand.withColumn("_c", (F.row_number().over(w)).cast("int")).where(F.col("_c") <= k)
            .select("_s", (F.col("_c") - 1).alias("_c"), *fcols).collect())
    cents = np.zeros((n_starts, k, dim))
    for r in init:
        cents[r["_s"], r["_c"]] = [r[c] for c in fcols]
    sum_schema = "s int, c int, n long, d double, " + ", ".join(f"{c} double" for c in fcols)

    def partial_sums(current):
        def run(batches):
            for pdf in batches:
                if pdf.empty:
                    continue
                x = pdf[fcols].to_numpy(dtype=float)
                lab, dist = _assign_numpy(x, current)
                rows = []
                for s in range(n_starts):
                    for c in range(k):
                        m = lab[:, s] == c
                        if m.any():
                            rows.append([s, c, int(m.sum()), float(dist[m, s].sum())]
                                        + x[m].sum(axis=0).tolist())
                yield pd.DataFrame(rows, columns=["s", "c", "n", "d"] + fcols)
        sums = (pts.select(*fcols).mapInPandas(run, sum_schema)
                .groupBy("s", "c").agg(F.sum("n").alias("n"), F.sum("d").alias("d"),
                                       *[F.sum(c).alias(c) for c in fcols]))
        return sums.collect()

    for _ in range(max_iter):
        new = cents.copy()
        for r in partial_sums(cents):
            new[r["s"], r["c"]] = np.array([r[c] for c in fcols]) / r["n"]
        shift = ((new - cents) ** 2).sum(axis=(1, 2)).max()
        cents = new
        if shift <= tol:
            break
    cost = np.zeros(n_starts)
    for r in partial_sums(cents):
        cost[r["s"]] += r["d"]
    best = cents[int(cost.argmin())][None]

    def label(batches):
        for pdf in batches:
            x = pdf[fcols].to_numpy(dtype=float)
            lab, dist = _assign_numpy(x, best)
            yield pd.DataFrame({"_id": pdf["_id"], "cluster": lab[:, 0].astype("int32"),
                                "sq_distance": dist[:, 0]})

    id_type = points.schema[id_col].dataType.simpleString()
    # The cached points served the fit; the lazy assignments recompute them from lineage.
    pts.unpersist()
    assignments = pts.mapInPandas(label, f"_id {id_type}, cluster int, sq_distance double") \
        .withColumnRenamed("_id", id_col)
    spark = points.sparkSession
    centroids = spark.createDataFrame([(c, [float(v) for v in best[0, c]]) for c in range(k)],
                                      "cluster int, centroid array<double>")
    return assignments, centroids


def kmeans_grouped(points: DataFrame, group_cols: Sequence[str], id_col: str,
                   feature_cols: Sequence[str], k: int = 3, n_starts: int = 10, seed: int = 42,
                   max_iter: int = MAX_ITERATIONS, tol: float = 1e-4) -> tuple[DataFrame, DataFrame]:
    """Fit k-means per group with ``n_starts`` starts; keep the lowest-cost start.

    Returns ``(assignments, centroids)``: each point's ``cluster`` (0..k-1)
    and squared distance, and each group's centroids with their sizes.
    """
    spark = points.sparkSession
    shared_dir(spark)
    g = list(group_cols) or ["_all"]
    dim = len(feature_cols)
    pts = points.select(
        *(group_cols or [F.lit(0).alias("_all")]), F.col(id_col).alias("_id"),
        F.array(*[F.col(c).cast("double") for c in feature_cols]).alias("_x"))
    pts = pts.checkpoint()

    cand = pts.select(*g, "_id", "_x", F.explode(F.sequence(F.lit(0), F.lit(n_starts - 1))).alias("_s"))
    cand = cand.withColumn("_h", F.xxhash64(F.col("_id").cast("string"), F.col("_s"), F.lit(seed)))
    w = Window.partitionBy(*g, "_s").orderBy("_h", "_id")
    cents = (cand.withColumn("_c", F.row_number().over(w).cast("int"))
             .where(F.col("_c") <= k)
             .select(*g, F.col("_s").cast("int").alias("_s"), (F.col("_c") - 1).alias("_c"), F.col("_x").alias("_cent"))
             .checkpoint())

    def assign(cents_df: DataFrame) -> DataFrame:
        packed = cents_df.groupBy(*g).agg(
            F.array_sort(F.collect_list(F.struct("_s", "_c", "_cent"))).alias("_cents"))
        j = pts.join(packed, g)
        dists = F.transform("_cents", lambda e: F.struct(
            e["_s"].alias("s"), _sqdist(e["_cent"], F.col("_x")).alias("d"), e["_c"].alias("c")))
        best = F.transform(
            F.sequence(F.lit(0), F.lit(n_starts - 1)),
            lambda s: F.array_min(F.transform(F.filter(dists, lambda e: e["s"] == s),
                                              lambda e: F.struct(e["d"].alias("d"), e["c"].alias("c")))))
        return (j.select(*g, "_id", "_x", F.posexplode(best).alias("_s", "_b"))
                .where(F.col("_b").isNotNull())
                .select(*g, "_id", "_x", F.col("_s").cast("int").alias("_s"),
                        F.col("_b.c").alias("_c"), F.col("_b.d").alias("_d")))

    for _ in range(max_iter):
        a = assign(cents)
        new = a.groupBy(*g, "_s", "_c").agg(
            F.array(*[F.avg(F.col("_x")[i]) for i in range(dim)]).alias("_new"))
        merged = (cents.join(new, [*g, "_s", "_c"], "left")
                  .select(*g, "_s", "_c", F.coalesce("_new", "_cent").alias("_cent"),
                          _sqdist(F.coalesce("_new", "_cent"), F.col("_cent")).alias("_shift")))
        merged = merged.checkpoint()
        shift = merged.agg(F.max("_shift")).first()[0]
        cents = merged.drop("_shift")
        if shift is None or shift <= tol:
            break

    a = assign(cents).checkpoint()
    cost = a.groupBy(*g, "_s").agg(F.sum("_d").alias("_cost"))
    best = cost.groupBy(*g).agg(F.min_by("_s", F.struct("_cost", "_s")).alias("_s"))
    chosen = a.join(best, [*g, "_s"])
    assignments = chosen.select(*g, F.col("_id").alias(id_col), F.col("_c").alias("cluster"),
                                F.col("_d").alias("sq_distance"))
    sizes = chosen.groupBy(*g, "_c").agg(F.count(F.lit(1)).alias("size"))
    centroids = (cents.join(best, [*g, "_s"]).join(sizes, [*g, "_c"], "left")
                 .select(*g, F.col("_c").alias("cluster"), F.col("_cent").alias("centroid"),
                         F.coalesce("size", F.lit(0)).alias("size")))
    if not group_cols:
        assignments, centroids = assignments.drop("_all"), centroids.drop("_all")
    return assignments, centroids


def _fit_group(x, order, k: int, max_iter: int):
    """Labels and squared distances of the best of several starts; ``order`` ranks the points per start."""
    import numpy as np

    cents = x[order[:, :k]]
    n_starts, k, dim = cents.shape

    def assign():
        # Dimensions are added one by one, in the order that the distributed iterations use.
        # An unknown distance counts as the least, also as there.
        d = np.zeros((len(x), n_starts, k))
        for i in range(dim):
            d += (x[:, None, None, i] - cents[None, :, :, i]) ** 2
        lab = d.argmin(-1)
        return lab, np.take_along_axis(d, lab[..., None], -1)[..., 0]

    known, filled = (~np.isnan(x)).astype(float), np.nan_to_num(x)
    for _ in range(max_iter):
        member = (assign()[0][..., None] == np.arange(k)).astype(float)
        counts = np.einsum("nsk,nd->skd", member, known)
        with np.errstate(invalid="ignore"):
            means = np.einsum("nsk,nd->skd", member, filled) / counts
        new = np.where(member.any(0)[..., None], means, cents)
        still = np.array_equal(new, cents, equal_nan=True)
        cents = new
        if still:
            break
    lab, dist = assign()
    cost = np.where(np.isnan(dist).all(0), -np.inf, np.nansum(dist, axis=0))
    best = int(cost.argmin())
    return lab[:, best], dist[:, best]


def kmeans_in_tasks(points: DataFrame, group_cols: Sequence[str], id_col: str, feature_cols: Sequence[str],
                    k: int = 3, n_starts: int = 10, seed: int = 42, max_iter: int = MAX_ITERATIONS) -> DataFrame:
    """The assignments of ``kmeans_grouped`` for groups that fit into one task each."""
    import numpy as np
    import pyarrow as pa

    keys, feats = list(group_cols), list(feature_cols)
    starts = F.transform(F.sequence(F.lit(0), F.lit(n_starts - 1)),
                         lambda s: F.xxhash64(F.col(id_col).cast("string"), s, F.lit(seed)))
    rows = points.select(*keys, id_col, *[F.col(c).cast("double").alias(c) for c in feats], starts.alias("_h"))
    schema = ", ".join(f"`{c}` {points.schema[c].dataType.simpleString()}" for c in [*keys, id_col])

    def fit(table: pa.Table) -> pa.Table:
        x = np.column_stack([table[c].to_numpy() for c in feats]).astype(float)
        hashes = table["_h"].combine_chunks().flatten().to_numpy().reshape(len(x), n_starts)
        lab, dist = _fit_group(x, hashes.argsort(axis=0, kind="stable").T, k, max_iter)
        return (table.select([*keys, id_col]).append_column("cluster", pa.array(lab, pa.int32()))
                .append_column("sq_distance", pa.array(dist, pa.float64(), from_pandas=True)))

    return rows.groupBy(*keys).applyInArrow(fit, schema + ", cluster int, sq_distance double")


def kmeans(points: DataFrame, group_cols: Sequence[str], id_col: str, feature_cols: Sequence[str],
           k: int = 3, n_starts: int = 10, seed: int = 42) -> DataFrame:
    """Assign every point to a cluster of its group's best k-means fit.

    One model for all points (no group columns) keeps the centroids on the
    driver.  Of per-group models, those of large groups are fitted together by
    distributed iterations, all others inside tasks.
    """
    keys, args = list(group_cols), (id_col, feature_cols, k, n_starts, seed)
    if not keys:
        return kmeans_global(points, *args)[0]
    large = points.groupBy(*keys).count().where(F.col("count") > TASK_POINTS).select(*keys)
    if large.isEmpty():
        return kmeans_in_tasks(points, keys, *args)
    small = kmeans_in_tasks(points.join(large, keys, "left_anti"), keys, *args)
    return small.unionByName(kmeans_grouped(points.join(large, keys, "left_semi"), keys, *args)[0])
