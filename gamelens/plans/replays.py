"""Queries over decoded replay rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gamelens.operators import replays as R
from gamelens.session import materialize
from gamelens.sources.stored import stored_for
from gamelens.sources.tables import read_table


def _replays(spark, base):
    return read_table(spark, base, "replay_matches")


def replay_features(spark: SparkSession, base: str) -> DataFrame:
    return R.replay_features(_replays(spark, base)).drop("created_at", "display_name")


_FEATURES = """
rf AS (
  SELECT replay_id, player_id, placement, created_at,
         coalesce(eliminations, 0) / greatest(coalesce(deaths, 0), 1) AS kd,
         coalesce(damage_to_players, 0) / greatest(coalesce(damage_from_players, 0), 1) AS damage_ratio,
         CASE WHEN placement IS NULL THEN 0.0 ELSE 1.0 / greatest(placement, 1) END AS inverse_placement,
         CAST(coalesce(damage_to_players, 0) AS INTEGER) AS damage_to_players,
         CAST(coalesce(accuracy_percent, 0) AS DOUBLE) AS accuracy_percent,
         CAST(coalesce(materials_gathered, 0) AS INTEGER) AS materials_gathered,
         CAST(coalesce(materials_used, 0) AS INTEGER) AS materials_used,
         CAST(coalesce(total_traveled, 0) AS DOUBLE) AS total_traveled
  FROM replay_matches)
"""

REPLAY_FEATURES_SQL = "WITH " + _FEATURES + """
SELECT replay_id, player_id, placement, kd, damage_ratio, inverse_placement, damage_to_players,
       accuracy_percent, materials_gathered, materials_used, total_traveled FROM rf
"""


def replay_stats_daily(spark: SparkSession, base: str) -> DataFrame:
    return R.replay_stats_daily(_replays(spark, base))


REPLAY_STATS_DAILY_SQL = """
SELECT player_id, display_name, playlist, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS matches, count(*) FILTER (WHERE placement = 1) AS wins,
       CAST(sum(damage_to_players) AS BIGINT) AS total_damage, avg(placement) AS avg_placement,
       avg(eliminations) AS avg_eliminations, avg(deaths) AS avg_deaths,
       avg(damage_to_players) AS avg_damage, avg(accuracy_percent) AS avg_accuracy,
       CASE WHEN coalesce(sum(deaths), 0) = 0 THEN CAST(coalesce(sum(eliminations), 0) AS DOUBLE)
            ELSE sum(eliminations) / sum(deaths) END AS kd
FROM replay_matches GROUP BY ALL
"""


def replay_batch_summary(spark: SparkSession, base: str) -> DataFrame:
    return R.replay_batch_summary(_replays(spark, base))


REPLAY_BATCH_SUMMARY_SQL = """
WITH g AS (
  SELECT player_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS matches,
         count(*) FILTER (WHERE placement = 1) AS wins,
         CAST(sum(coalesce(eliminations, 0)) AS BIGINT) AS kills,
         CAST(sum(coalesce(team_eliminations, 0)) AS BIGINT) AS team_kills,
         CAST(sum(coalesce(deaths, 0)) AS BIGINT) AS deaths,
         CAST(sum(coalesce(damage_to_players, 0)) AS BIGINT) AS damage_dealt,
         CAST(sum(coalesce(damage_from_players, 0)) AS BIGINT) AS damage_taken,
         avg(coalesce(eliminations, 0)) AS avg_kills, avg(coalesce(damage_to_players, 0)) AS avg_damage,
         avg(placement) AS avg_placement, avg(accuracy_percent) AS avg_accuracy
  FROM replay_matches GROUP BY ALL)
SELECT player_id, day, matches, wins, kills, team_kills, deaths, damage_dealt, damage_taken,
       CASE WHEN deaths = 0 THEN CAST(kills AS DOUBLE) ELSE kills / deaths END AS kd,
       avg_kills, avg_damage, avg_placement, avg_accuracy
FROM g
"""


def replay_player_metrics(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Metrics per player, also added to the analysis snapshots and the progress rows as of the newest replay."""
    replays = _replays(spark, base)
    metrics = materialize(R.replay_player_metrics(R.replay_features(replays)))
    as_of = F.lit(replays.agg(F.max("created_at")).first()[0]).cast("timestamp")
    snapshots, progress = R.analysis_snapshots(metrics, as_of), R.progress_rows(metrics, as_of)
    stored_for(snapshots, ["account_id", "created_at"], store, "analysis-snapshots").insert(snapshots)
    stored_for(progress, ["account_id", "metric_name", "created_at"], store, "progress").insert(progress)
    return metrics


REPLAY_PLAYER_METRICS_SQL = "WITH " + _FEATURES + """
SELECT player_id, count(*) AS matches, count(*) FILTER (WHERE placement = 1) AS wins,
       coalesce(round(avg(kd), 4), 0.0) AS avg_kd, coalesce(round(avg(placement), 4), 0.0) AS avg_placement,
       coalesce(round(avg(damage_to_players), 4), 0.0) AS avg_damage,
       coalesce(round(avg(accuracy_percent), 4), 0.0) AS avg_accuracy,
       coalesce(round(avg(damage_to_players), 4), 0.0) AS score_per_match
FROM rf WHERE player_id IS NOT NULL GROUP BY player_id
"""


def replay_trends(spark: SparkSession, base: str) -> DataFrame:
    return R.replay_trends(R.replay_features(_replays(spark, base)))


REPLAY_TRENDS_SQL = "WITH " + _FEATURES + """,
i AS (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY created_at, replay_id) - 1 AS x
  FROM rf WHERE player_id IS NOT NULL),
g AS (
  SELECT player_id,
         round(CASE WHEN count(kd) >= 2 THEN regr_slope(kd, x) END, 6) AS kd_slope,
         round(CASE WHEN count(placement) >= 2 THEN regr_slope(placement, x) END, 6) AS placement_slope,
         round(CASE WHEN count(damage_to_players) >= 2 THEN regr_slope(damage_to_players, x) END, 6)
           AS damage_slope,
         round(CASE WHEN count(accuracy_percent) >= 2 THEN regr_slope(accuracy_percent, x) END, 6)
           AS accuracy_slope,
         arg_max(kd, x) AS last_kd
  FROM i GROUP BY player_id)
SELECT player_id, kd_slope, placement_slope, damage_slope, accuracy_slope,
       CASE WHEN kd_slope > 0.01 THEN 'mejorando' WHEN kd_slope < -0.01 THEN 'empeorando' ELSE 'estable' END AS kd_trend,
       CASE WHEN placement_slope < -0.1 THEN 'mejorando' WHEN placement_slope > 0.1 THEN 'empeorando'
            ELSE 'estable' END AS placement_trend,
       CASE WHEN damage_slope > 0.01 THEN 'mejorando' WHEN damage_slope < -0.01 THEN 'empeorando'
            ELSE 'estable' END AS damage_trend,
       CASE WHEN accuracy_slope > 0.01 THEN 'mejorando' WHEN accuracy_slope < -0.01 THEN 'empeorando'
            ELSE 'estable' END AS accuracy_trend,
       greatest(0.0, last_kd + coalesce(kd_slope, 0.0)) AS next_kd
FROM g
"""


def replay_playstyle(spark: SparkSession, base: str) -> DataFrame:
    """Per-player play style from a k-means of that player's replays."""
    return R.replay_playstyle(R.replay_features(_replays(spark, base)))


def normalize_replays(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Clean replay rows, taken into the stored ones."""
    rows = R.normalize_replays(_replays(spark, base))
    return stored_for(rows, ["replay_id", "player_id"], store, "replays").upsert(rows, newest="created_at")


NORMALIZE_REPLAYS_SQL = """
WITH r AS (
  SELECT replay_id,
         CASE WHEN regexp_replace(upper(player_id), '[^A-Z0-9]', '', 'g') <> ''
              THEN regexp_replace(upper(player_id), '[^A-Z0-9]', '', 'g') END AS player_id,
         file_name, substring(trim(display_name), 1, 80) AS display_name,
         CAST(round(placement) AS INTEGER) AS placement, CAST(round(eliminations) AS INTEGER) AS eliminations,
         CAST(round(deaths) AS INTEGER) AS deaths, created_at
  FROM replay_matches),
g AS (
  SELECT replay_id, coalesce(player_id, chr(0)) AS k,
         arg_max(struct_pack(player_id := player_id, display_name := display_name, placement := placement,
                             eliminations := eliminations, deaths := deaths, created_at := created_at),
                 struct_pack(c := created_at, f := file_name, d := display_name)) AS l,
         arg_min(file_name, struct_pack(c := created_at, f := file_name, d := display_name)) AS file_name
  FROM r GROUP BY ALL)
SELECT replay_id, l.player_id AS player_id, file_name, l.display_name AS display_name,
       l.placement AS placement, l.eliminations AS eliminations, l.deaths AS deaths,
       l.created_at AS created_at
FROM g
"""


def replays_for_players(spark: SparkSession, base: str) -> DataFrame:
    return R.replays_for_players(read_table(spark, base, "player_snapshots"), _replays(spark, base))


REPLAYS_FOR_PLAYERS_SQL = """
WITH latest AS (
  SELECT account_id, arg_max(display_name, struct_pack(c := captured_at, d := display_name, s := stats))
           AS display_name
  FROM player_snapshots WHERE account_id IS NOT NULL GROUP BY account_id),
by_id AS (
  SELECT l.account_id, r.replay_id, 'id' AS matched_by
  FROM latest l JOIN replay_matches r
    ON r.player_id = regexp_replace(upper(l.account_id), '[^A-Z0-9]', '', 'g')),
by_name AS (
  SELECT l.account_id, r.replay_id, 'name' AS matched_by
  FROM latest l JOIN replay_matches r ON lower(r.display_name) = lower(l.display_name)
  WHERE l.account_id NOT IN (SELECT account_id FROM by_id))
SELECT DISTINCT * FROM (SELECT * FROM by_id UNION ALL SELECT * FROM by_name)
"""
