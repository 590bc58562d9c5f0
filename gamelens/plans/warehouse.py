"""Warehouse report queries: newest rows, catalogs, backlog, counts, summaries,
exports, the shop prediction mart, cache lookups and the tournament agenda."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gamelens.operators import lol as L
from gamelens.operators import players as PL
from gamelens.operators import shop as S
from gamelens.operators.predictions import current_predictions
from gamelens.operators import shop_model as SM
from gamelens.operators import telemetry as T
from gamelens.operators import tournaments as TR
from gamelens.operators import warehouse as W
from gamelens.plans import telemetry as PT
from gamelens.plans.sqljson import jnum, jstr
from gamelens.sources.tables import read_table
from gamelens.streaming import messages as M


def _t(spark, base, name):
    return read_table(spark, base, name)


def latest_reliability(spark: SparkSession, base: str, n: int = 12) -> DataFrame:
    """The newest rows of the daily reliability mart."""
    return W.latest_reliability(T.mart_api_reliability_daily(T.fact_api_calls(_t(spark, base, "api_calls"))), n)


LATEST_RELIABILITY_SQL = ("SELECT * FROM (" + PT.MART_API_RELIABILITY_DAILY_SQL + ") "
                          "ORDER BY date_key DESC, total_calls DESC, api_source, action LIMIT 12")


def latest_stream_metrics(spark: SparkSession, base: str, n: int = 12) -> DataFrame:
    """The newest minute-metric rows, with error rate and mean duration."""
    return W.latest_stream_metrics(T.rebuild_minute_metrics(_t(spark, base, "api_calls")), n)


LATEST_STREAM_METRICS_SQL = f"""
SELECT window_start, action, api_source, total_events, success_count, error_count,
       {PT._sql_ratio('error_count * 100', 'total_events', 2)} AS error_rate_pct,
       {PT._sql_ratio('total_duration_ms', 'total_events', 2)} AS avg_duration_ms,
       min_duration_ms, max_duration_ms, last_event_at
FROM ({PT.REBUILD_MINUTE_METRICS_SQL})
ORDER BY window_start DESC, total_events DESC, action, api_source LIMIT 12
"""


def action_catalog(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The first actions of the action dimension by domain and name."""
    return W.action_catalog(T.dim_api_action(_t(spark, base, "api_calls")), n)


ACTION_CATALOG_SQL = ("SELECT * FROM (" + PT.DIM_API_ACTION_SQL + ") "
                      "ORDER BY domain, action, api_source LIMIT 20")


def outbox_backlog(spark: SparkSession, base: str) -> DataFrame:
    """Relay backlog: outbox messages per published flag, with oldest and newest."""
    outbox = W.mark_published(T.build_outbox(_t(spark, base, "api_calls")),
                              _t(spark, base, "api_messages"))
    return W.outbox_backlog(outbox)


_MESSAGE_IDS = f"""
ids AS (
  SELECT DISTINCT coalesce({jstr('v', '$.id')}, {jstr('v', '$.event_id')}) AS id FROM (
    SELECT CASE WHEN trim(raw_value) LIKE '{{%}}' AND json_valid(trim(raw_value))
                THEN CASE WHEN json_type(trim(raw_value)) = 'OBJECT' THEN CAST(trim(raw_value) AS JSON) END
           END AS v
    FROM api_messages))
"""

OUTBOX_BACKLOG_SQL = "WITH " + _MESSAGE_IDS + """
SELECT (i.id IS NOT NULL) AS published, count(*) AS messages, min(c.created_at) AS oldest,
       max(c.created_at) AS newest
FROM api_calls c LEFT JOIN (SELECT id FROM ids WHERE id IS NOT NULL) i ON c.id = i.id
GROUP BY ALL
"""


def _views(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    calls = _t(spark, base, "api_calls")
    apps = _t(spark, base, "cosmetic_shop_appearances")
    fact = T.fact_api_calls(calls)
    return {
        "dim_date": T.dim_date(calls, apps),
        "dim_api_action": T.dim_api_action(calls),
        "dim_player": PL.dim_player(_t(spark, base, "player_snapshots")),
        "dim_cosmetic": W.dim_cosmetic(_t(spark, base, "cosmetics")),
        "dim_champion": L.dim_champion(_t(spark, base, "champion_catalog")),
        "fact_api_calls": fact,
        "fact_shop_appearances": S.fact_shop_appearances(apps),
        "mart_api_reliability_daily": T.mart_api_reliability_daily(fact),
        "stream_minute_metrics": T.rebuild_minute_metrics(calls),
        "stream_dead_letters": M.dead_letters(M.decode_messages(_t(spark, base, "api_messages")))
        .dropDuplicates(["partition_id", "offset_value"]),
    }


def warehouse_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """One (vista, filas) row for each of the ten warehouse views."""
    return W.warehouse_row_counts(_views(spark, base))


def _view_sql() -> dict[str, str]:
    from gamelens.plans import players as PP
    from gamelens.plans import shop as PS
    from gamelens.plans import lol as PLOL
    from gamelens.plans import streams as PST
    return {
        "dim_date": PT.DIM_DATE_SQL, "dim_api_action": PT.DIM_API_ACTION_SQL,
        "dim_player": PP.DIM_PLAYER_SQL, "dim_cosmetic": "SELECT cosmetic_id FROM cosmetics",
        "dim_champion": PLOL.DIM_CHAMPION_SQL, "fact_api_calls": PT.FACT_API_CALLS_SQL,
        "fact_shop_appearances": PS.FACT_SHOP_APPEARANCES_SQL,
        "mart_api_reliability_daily": PT.MART_API_RELIABILITY_DAILY_SQL,
        "stream_minute_metrics": PT.REBUILD_MINUTE_METRICS_SQL,
        "stream_dead_letters": PST.STREAM_DEAD_LETTERS_SQL,
    }


WAREHOUSE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS vista, count(*) AS filas FROM ({sql})" for name, sql in _view_sql().items())


def warehouse_summary(spark: SparkSession, base: str) -> DataFrame:
    """One row of view counts plus the number of items with a quick return estimate."""
    apps = _t(spark, base, "cosmetic_shop_appearances")
    feats = S.cosmetic_features(_t(spark, base, "cosmetics"), apps)
    preds = S.quick_shop_prediction(feats, S.default_as_of(apps))
    return W.warehouse_summary(_views(spark, base), preds)


def lake_summary(spark: SparkSession, base: str) -> DataFrame:
    """One row of lake counts at the newest logged call."""
    calls = _t(spark, base, "api_calls")
    apps = _t(spark, base, "cosmetic_shop_appearances")
    as_of = calls.agg(F.max("created_at")).scalar()
    feats = S.cosmetic_features(_t(spark, base, "cosmetics"), apps)
    preds = S.quick_shop_prediction(feats, S.default_as_of(apps))
    return W.lake_summary(calls, _t(spark, base, "player_snapshots"), S.extract_daily_shop(calls), apps,
                          preds, T.key_responses(calls), as_of)


def recent_calls(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ten newest logged calls."""
    calls = _t(spark, base, "api_calls").select("id", "action", "api_source", "response_status",
                                                "duration_ms", "created_at")
    return W.recent_rows(calls, "created_at", n, ["id"])


RECENT_CALLS_SQL = """
SELECT id, action, api_source, response_status, duration_ms, created_at FROM api_calls
ORDER BY created_at DESC, id LIMIT 10
"""


def dim_cosmetic(spark: SparkSession, base: str) -> DataFrame:
    return W.dim_cosmetic(_t(spark, base, "cosmetics"))


DIM_COSMETIC_SQL = """
SELECT cosmetic_id AS cosmetic_key, name, description, type, rarity, series, set_name,
       introduced_chapter, introduced_season, added_at, image_icon, gameplay_tags
FROM cosmetics
"""


def export_shop_appearances(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """The 100 newest shop appearances with item name, type and rarity."""
    return W.export_shop_appearances(_t(spark, base, "cosmetic_shop_appearances"),
                                     _t(spark, base, "cosmetics"), n)


EXPORT_SHOP_APPEARANCES_SQL = """
SELECT a.id, a.cosmetic_id, c.name, c.type, c.rarity, a.shop_date, a.source, a.regular_price,
       a.final_price, a.ingested_at
FROM cosmetic_shop_appearances a JOIN cosmetics c USING (cosmetic_id) ORDER BY a.shop_date DESC, a.id LIMIT 100
"""


def export_lol_snapshots(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """The 100 newest LoL profiles with their first ranked and first mastery entries."""
    return W.export_lol_snapshots(_t(spark, base, "lol_player_snapshots"), n)


def _first(col: str, field: str) -> str:
    return jstr(f"(CASE WHEN json_valid({col}) THEN CAST({col} AS JSON) END)", f"$[0].{field}")


def _first_num(col: str, field: str, typ: str) -> str:
    v = f"(CASE WHEN json_valid({col}) THEN CAST({col} AS JSON) END)"
    return f"CAST(trunc({jnum(v, f'$[0].{field}')}) AS {typ})"


EXPORT_LOL_SNAPSHOTS_SQL = f"""
SELECT puuid, game_name, tag_line, platform, summoner_level,
       {_first('ranked_data', 'queueType')} AS queue_type, {_first('ranked_data', 'tier')} AS tier,
       {_first('ranked_data', 'rank')} AS division,
       {_first_num('ranked_data', 'leaguePoints', 'INTEGER')} AS league_points,
       {_first_num('ranked_data', 'wins', 'INTEGER')} AS wins,
       {_first_num('ranked_data', 'losses', 'INTEGER')} AS losses,
       {_first_num('mastery_data', 'championId', 'BIGINT')} AS top_champion_key,
       {_first_num('mastery_data', 'championPoints', 'BIGINT')} AS top_champion_points, captured_at
FROM (SELECT * FROM lol_player_snapshots ORDER BY captured_at DESC, puuid LIMIT 100)
"""


def mart_shop_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Every catalog item with its recurrence features and latest stored prediction."""
    cosmetics = _t(spark, base, "cosmetics")
    stored = current_predictions(_t(spark, base, "cosmetic_predictions"))
    return W.mart_shop_predictions(cosmetics, S.cosmetic_features(cosmetics, _t(spark, base, "cosmetic_shop_appearances")),
                                   stored.drop("prediction_id").withColumnRenamed("created_at", "predicted_at"))


def cache_lookups(spark: SparkSession, base: str) -> DataFrame:
    """Each logged call against the newest stored response of its request key."""
    calls = _t(spark, base, "api_calls")
    requests = calls.select(F.col("id").alias("request_id"), T.request_key().alias("request_key"),
                            F.col("created_at").alias("requested_at"))
    responses = T.key_responses(calls).join(calls.select("id", "created_at"), "id").select(
        F.col("id").alias("response_id"), "request_key", F.col("created_at").alias("responded_at"),
        "expires_at")
    return W.responses_as_of(requests, responses, allow_stale=True)


CACHE_LOOKUPS_SQL = """
WITH r AS (""" + PT.KEY_RESPONSES_SQL + """),
req AS (
  SELECT id AS request_id,
         regexp_replace(action, '-cached$', '') || ':' || coalesce(array_to_string(list_transform(
           list_sort(json_keys(parameters)), lambda x: x || '=' || coalesce(
             json_extract_string(parameters, '$."' || x || '"'), 'null')), '&'), '') AS request_key,
         created_at AS t, 0 AS side, CAST(NULL AS VARCHAR) AS rid, CAST(NULL AS TIMESTAMPTZ) AS exp
  FROM api_calls),
resp AS (
  SELECT NULL AS request_id, r.request_key, c.created_at AS t, 1 AS side, r.id AS rid, r.expires_at AS exp
  FROM r JOIN api_calls c USING (id)),
u AS (
  SELECT *, last_value(rid IGNORE NULLS) OVER w AS response_id, last_value(exp IGNORE NULLS) OVER w AS expires_at
  FROM (SELECT * FROM req UNION ALL SELECT * FROM resp)
  WINDOW w AS (PARTITION BY request_key ORDER BY t, side, rid, request_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT request_id, request_key, t AS requested_at, response_id, expires_at,
       CASE WHEN response_id IS NULL THEN 'miss' WHEN expires_at > t THEN 'fresh' ELSE 'stale' END
         AS cache_status
FROM u WHERE side = 0
"""


def tournament_agenda(spark: SparkSession, base: str) -> DataFrame:
    """Live and upcoming tournaments by next start, then the latest past ones."""
    from gamelens.plans.tournaments import tournament_status
    return W.tournament_agenda(tournament_status(spark, base))


def validate_api_calls(spark: SparkSession, base: str) -> DataFrame:
    """Every logged call with the first failed validation rule, or null."""
    return W.validate_api_calls(_t(spark, base, "api_calls")).select(
        "id", "action", "api_source", "response_status", "created_at", "reason")


def _allowed() -> str:
    return ", ".join(f"'{a}'" for a in T.ALLOWED_ACTIONS)


VALIDATE_API_CALLS_SQL = f"""
SELECT id, action, api_source, response_status, created_at,
       CASE WHEN id IS NULL THEN 'missing_id' WHEN action IS NULL THEN 'missing_action'
            WHEN created_at IS NULL THEN 'missing_created_at'
            WHEN action NOT IN ({_allowed()}) THEN 'disallowed_action' END AS reason
FROM api_calls
"""


def slim_events(spark: SparkSession, base: str) -> DataFrame:
    """Outbox messages without bodies, as relayed by the slim publisher."""
    return W.slim_events(T.build_outbox(_t(spark, base, "api_calls")))
