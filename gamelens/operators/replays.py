"""Decoded replays: stored rows, per-replay features, daily and batch
summaries, per-player metrics, trends, play style and player matching.

Per-player summaries are grouped aggregates.  Trend slopes are computed
from running sums (n, sum x, sum y, sum xy, sum xx) so they need no second
pass over a player's rows; play-style models use the grouped k-means, which
fits players inside tasks and only those with very many replays by distributed
iterations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from gamelens.operators import clustering as C
from gamelens.operators.sequence import with_previous

ZERO_FILLED = ["eliminations", "deaths", "damage_to_players", "damage_from_players",
               "accuracy_percent", "assists", "revives", "materials_gathered", "materials_used",
               "total_traveled", "team_eliminations"]
STYLE_FEATURES = ["kd", "damage_to_players", "damage_ratio", "inverse_placement",
                  "materials_gathered", "materials_used", "total_traveled"]


def _z(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def replay_features(replays: DataFrame) -> DataFrame:
    """Zero-filled feature row per replay with kd, damage ratio, inverse placement."""
    filled = replays.select("replay_id", "player_id", "display_name", "placement", "created_at",
                            *[_z(c).alias(c) for c in ZERO_FILLED])
    return filled.select(
        "replay_id", "player_id", "placement",
        (F.col("eliminations") / F.greatest(F.col("deaths"), F.lit(1))).cast("double").alias("kd"),
        (F.col("damage_to_players") / F.greatest(F.col("damage_from_players"), F.lit(1)))
         .cast("double").alias("damage_ratio"),
        F.when(F.col("placement").isNull(), F.lit(0.0))
         .otherwise(1.0 / F.greatest(F.col("placement"), F.lit(1))).alias("inverse_placement"),
        F.col("damage_to_players").cast("int").alias("damage_to_players"),
        F.col("accuracy_percent").cast("double").alias("accuracy_percent"),
        F.col("materials_gathered").cast("int").alias("materials_gathered"),
        F.col("materials_used").cast("int").alias("materials_used"),
        F.col("total_traveled").cast("double").alias("total_traveled"),
        "created_at", "display_name")


def _kd_of_sums(elims: Column, deaths: Column) -> Column:
    return F.when(F.coalesce(deaths, F.lit(0)) == 0, elims.cast("double")).otherwise(elims / deaths)


def replay_stats_daily(replays: DataFrame) -> DataFrame:
    agg = replays.groupBy("player_id", "display_name", "playlist",
                          F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("matches"), F.count_if(F.col("placement") == 1).alias("wins"),
        F.sum("damage_to_players").cast("long").alias("total_damage"),
        F.avg("placement").alias("avg_placement"), F.avg("eliminations").alias("avg_eliminations"),
        F.avg("deaths").alias("avg_deaths"), F.avg("damage_to_players").alias("avg_damage"),
        F.avg("accuracy_percent").alias("avg_accuracy"),
        F.sum("eliminations").alias("_e"), F.sum("deaths").alias("_d"))
    return agg.select("player_id", "display_name", "playlist", "day", "matches", "wins",
                      "total_damage", "avg_placement", "avg_eliminations", "avg_deaths", "avg_damage",
                      "avg_accuracy", _kd_of_sums(F.coalesce("_e", F.lit(0)), F.col("_d")).alias("kd"))


def replay_batch_summary(replays: DataFrame) -> DataFrame:
    agg = replays.groupBy("player_id", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("matches"), F.count_if(F.col("placement") == 1).alias("wins"),
        F.sum(_z("eliminations")).cast("long").alias("kills"),
        F.sum(_z("team_eliminations")).cast("long").alias("team_kills"),
        F.sum(_z("deaths")).cast("long").alias("deaths"),
        F.sum(_z("damage_to_players")).cast("long").alias("damage_dealt"),
        F.sum(_z("damage_from_players")).cast("long").alias("damage_taken"),
        F.avg(_z("eliminations")).alias("avg_kills"), F.avg(_z("damage_to_players")).alias("avg_damage"),
        F.avg("placement").alias("avg_placement"), F.avg("accuracy_percent").alias("avg_accuracy"))
    return agg.select("player_id", "day", "matches", "wins", "kills", "team_kills", "deaths",
                      "damage_dealt", "damage_taken", _kd_of_sums(F.col("kills"), F.col("deaths")).alias("kd"),
                      "avg_kills", "avg_damage", "avg_placement", "avg_accuracy")


def replay_player_metrics(features: DataFrame) -> DataFrame:
    f = features.where(F.col("player_id").isNotNull())
    def mean4(c):
        return F.coalesce(F.round(F.avg(c), 4), F.lit(0.0))
    agg = f.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("matches"), F.count_if(F.col("placement") == 1).alias("wins"),
        mean4("kd").alias("avg_kd"), mean4("placement").alias("avg_placement"),
        mean4("damage_to_players").alias("avg_damage"), mean4("accuracy_percent").alias("avg_accuracy"))
    return agg.withColumn("score_per_match", F.col("avg_damage"))


def analysis_snapshots(metrics: DataFrame, as_of: Column) -> DataFrame:
    """Analysis-snapshot rows of the per-player replay metrics."""
    return metrics.select(
        F.col("player_id").alias("account_id"), F.col("avg_kd").alias("kd"),
        F.when(F.col("matches") > 0, F.col("wins") * 100.0 / F.col("matches")).alias("win_rate"),
        F.col("matches").cast("int").alias("matches"), F.lit(None).cast("int").alias("kills"),
        "score_per_match", as_of.alias("created_at"))


def progress_rows(metrics: DataFrame, as_of: Column, prefix: str = "fortnite_replay_") -> DataFrame:
    """Long (account, metric, value) progress rows of the replay metrics."""
    names = ["matches", "wins", "avg_kd", "avg_placement", "avg_damage", "avg_accuracy"]
    stacked = F.stack(F.lit(len(names)), *[x for n in names for x in
                                           (F.lit(prefix + n), F.col(n).cast("double"))])
    return metrics.select(F.col("player_id").alias("account_id"),
                          stacked.alias("metric_name", "metric_value"),
                          F.lit(0.0).alias("delta"), as_of.alias("created_at"))


def _slope(sums: dict) -> Column:
    n, sx, sy, sxy, sxx = (sums[k] for k in ("n", "sx", "sy", "sxy", "sxx"))
    den = n * sxx - sx * sx
    return F.when((n >= 2) & (den != 0), (n * sxy - sx * sy) / den)


def replay_trends(features: DataFrame) -> DataFrame:
    """Per-player least-squares slopes over replays in upload order."""
    f = features.where(F.col("player_id").isNotNull())
    seq = with_previous(f, ["player_id"], ["created_at", "replay_id"], [], seq_col="_i")
    x = (F.col("_i") - 1).cast("double")
    metrics = {"kd": "kd", "placement": "placement", "damage": "damage_to_players",
               "accuracy": "accuracy_percent"}
    aggs = [F.max_by("kd", "_i").alias("_last_kd")]
    for name, col in metrics.items():
        y = F.col(col).cast("double")
        has = y.isNotNull()
        aggs += [F.count_if(has).alias(f"{name}_n"), F.sum(F.when(has, x)).alias(f"{name}_sx"),
                 F.sum(y).alias(f"{name}_sy"), F.sum(F.when(has, x * y)).alias(f"{name}_sxy"),
                 F.sum(F.when(has, x * x)).alias(f"{name}_sxx")]
    agg = seq.groupBy("player_id").agg(*aggs)
    out = [F.col("player_id")]
    slopes = {}
    for name in metrics:
        sums = {k: F.col(f"{name}_{k}") for k in ("n", "sx", "sy", "sxy", "sxx")}
        slopes[name] = F.round(_slope(sums), 6)
        out.append(slopes[name].alias(f"{name}_slope"))
    def label(s, up, down):
        return F.when(s > up, "mejorando").when(s < down, "empeorando").otherwise("estable")
    for name in ("kd", "placement", "damage", "accuracy"):
        if name == "placement":
            lab = F.when(slopes[name] < -0.1, "mejorando").when(slopes[name] > 0.1, "empeorando") \
                .otherwise("estable")
        else:
            lab = label(slopes[name], 0.01, -0.01)
        out.append(lab.alias(f"{name}_trend"))
    out.append(F.greatest(F.lit(0.0), F.col("_last_kd") + F.coalesce(slopes["kd"], F.lit(0.0)))
               .alias("next_kd"))
    return agg.select(*out)


def replay_playstyle(features: DataFrame, n_starts: int = 10, seed: int = 42) -> DataFrame:
    """Per-player k-means of replays; the largest cluster's centroid names the style."""
    f = features.where(F.col("player_id").isNotNull())
    counts = f.groupBy("player_id").agg(F.count(F.lit(1)).alias("replays"))
    # There are as many counts as players, so they are not sent through the driver.
    f = f.join(counts.where(F.col("replays") >= 3).hint("merge"), "player_id")
    z = C.standardize(f.select("player_id", "replay_id", *[F.col(c).cast("double").alias(c)
                                                           for c in STYLE_FEATURES]),
                      ["player_id"], STYLE_FEATURES)
    zcols = [f"z_{c}" for c in STYLE_FEATURES]
    from gamelens.session import materialize
    z = materialize(z)
    assign = materialize(C.kmeans(z, ["player_id"], "replay_id", zcols, k=3, n_starts=n_starts,
                                  seed=seed))
    j = z.join(assign.hint("merge"), ["player_id", "replay_id"])
    cents = j.groupBy("player_id", "cluster").agg(
        F.count(F.lit(1)).alias("size"), *[F.avg(c).alias(c) for c in zcols])
    # At most three clusters per player reach this window.
    w = Window.partitionBy("player_id").orderBy(F.desc("size"), F.asc("cluster"))
    top = cents.withColumn("_r", F.row_number().over(w)).where("_r = 1")
    style = (F.when((F.col("z_kd") > 0.5) & (F.col("z_damage_to_players") > 0.5), "Agresivo")
             .when(F.col("z_materials_gathered") > 0.5, "Constructor").otherwise("Estrategico"))
    return top.join(counts.hint("merge"), "player_id").select("player_id", "replays", style.alias("playstyle"))


def clean_player_id(c: Column) -> Column:
    cleaned = F.regexp_replace(F.upper(c), "[^A-Z0-9]", "")
    return F.when(cleaned != "", cleaned)


def normalize_replays(replays: DataFrame) -> DataFrame:
    """Stored replay rows: one per (replay, cleaned player id), null ids equal."""
    r = replays.select(
        "replay_id", clean_player_id(F.col("player_id")).alias("player_id"), "file_name",
        F.substring(F.trim("display_name"), 1, 80).alias("display_name"),
        F.round("placement").cast("int").alias("placement"),
        F.round("eliminations").cast("int").alias("eliminations"),
        F.round("deaths").cast("int").alias("deaths"), "created_at")
    key = F.coalesce("player_id", F.lit("\u0000"))
    order = F.struct("created_at", "file_name", "display_name")
    agg = r.groupBy("replay_id", key.alias("_k")).agg(
        F.max_by(F.struct("player_id", "display_name", "placement", "eliminations", "deaths",
                          "created_at"), order).alias("_last"),
        F.min_by("file_name", order).alias("file_name"))
    return agg.select("replay_id", "_last.player_id", "file_name", "_last.display_name",
                      "_last.placement", "_last.eliminations", "_last.deaths", "_last.created_at")


def replays_for_players(snapshots: DataFrame, replays: DataFrame) -> DataFrame:
    """Replays of each tracked player by id, else by display name (any case)."""
    from gamelens.operators.common import latest_per_key

    latest = latest_per_key(snapshots.where(F.col("account_id").isNotNull())
                            .select("account_id", "display_name", "captured_at", "stats"),
                            ["account_id"], ["captured_at", "display_name", "stats"])
    players = latest.select("account_id", "display_name").distinct()
    by_id = (players.select("account_id", clean_player_id(F.col("account_id")).alias("_pid"))
             .join(replays.select(F.col("player_id").alias("_pid"), "replay_id"), "_pid")
             .select("account_id", "replay_id", F.lit("id").alias("matched_by")))
    rest = players.join(by_id.select("account_id").distinct(), "account_id", "left_anti")
    by_name = (rest.select("account_id", F.lower("display_name").alias("_n"))
               .join(replays.select(F.lower("display_name").alias("_n"), "replay_id"), "_n")
               .select("account_id", "replay_id", F.lit("name").alias("matched_by")))
    return by_id.unionByName(by_name).distinct()
