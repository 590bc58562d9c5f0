"""Queries over the API call log: star schema, reliability and traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gamelens.operators import telemetry as T
from gamelens.operators.warehouse import export_csv
from gamelens.session import materialize, new_run_dir
from gamelens.sources.stored import stored_for
from gamelens.sources.tables import read_table


def _calls(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "api_calls")


# Exact half-away-from-zero rounding of an integer ratio, shared by the SQL below.
def _sql_ratio(num: str, den: str, digits: int) -> str:
    scale = 10 ** digits
    return (f"(sign({num}) * ((2 * {scale} * abs({num}) + {den}) // (2 * {den})) / {float(scale)})")


def _sql_ratio_int(num: str, den: str) -> str:
    return f"CAST(sign({num}) * ((2 * abs({num}) + {den}) // (2 * {den})) AS BIGINT)"


_UTC_DAY = "CAST(created_at AT TIME ZONE 'UTC' AS DATE)"


def fact_api_calls(spark: SparkSession, base: str) -> DataFrame:
    """Call fact: date key, source (null as 'unknown'), call and error counters."""
    return T.fact_api_calls(_calls(spark, base))


FACT_API_CALLS_SQL = f"""
SELECT id, {_UTC_DAY} AS date_key, action, coalesce(api_source, 'unknown') AS api_source,
       response_status, duration_ms, 1 AS call_count,
       CASE WHEN response_status >= 400 THEN 1 ELSE 0 END AS error_count
FROM api_calls
"""


def mart_api_reliability_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily reliability per source and action: volume, latency, error rate."""
    return T.mart_api_reliability_daily(T.fact_api_calls(_calls(spark, base)))


MART_API_RELIABILITY_DAILY_SQL = f"""
WITH g AS (
  SELECT {_UTC_DAY} AS date_key, coalesce(api_source, 'unknown') AS api_source, action,
         count(*) AS total_calls, sum(duration_ms) AS s, count(duration_ms) AS n,
         max(duration_ms) AS max_duration_ms,
         count(*) FILTER (WHERE response_status >= 400) AS errors
  FROM api_calls GROUP BY ALL)
SELECT date_key, api_source, action, total_calls,
       CASE WHEN n > 0 THEN {_sql_ratio('s', 'n', 2)} END AS avg_duration_ms,
       max_duration_ms, errors,
       {_sql_ratio('100 * errors', 'total_calls', 2)} AS error_rate_pct
FROM g
"""


def api_calls_hourly(spark: SparkSession, base: str) -> DataFrame:
    return T.api_calls_hourly(_calls(spark, base))


API_CALLS_HOURLY_SQL = """
SELECT date_trunc('hour', created_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour,
       action, api_source, count(*) AS calls, avg(duration_ms) AS avg_duration_ms,
       count(*) FILTER (WHERE response_status >= 400) AS errors
FROM api_calls GROUP BY ALL
"""


def api_calls_daily(spark: SparkSession, base: str) -> DataFrame:
    return T.api_calls_daily(_calls(spark, base))


API_CALLS_DAILY_SQL = f"""
SELECT {_UTC_DAY} AS day, action, count(*) AS calls, avg(duration_ms) AS avg_duration_ms,
       max(duration_ms) AS max_duration_ms,
       count(*) FILTER (WHERE response_status >= 400) AS errors
FROM api_calls GROUP BY ALL
"""


def source_reliability(spark: SparkSession, base: str) -> DataFrame:
    return T.source_reliability(_calls(spark, base))


SOURCE_RELIABILITY_SQL = f"""
WITH g AS (
  SELECT api_source, count(*) AS total_calls,
         count(*) FILTER (WHERE response_status < 400) AS successes,
         count(*) FILTER (WHERE response_status >= 400) AS failures,
         sum(duration_ms) AS s, count(duration_ms) AS n
  FROM api_calls GROUP BY api_source)
SELECT api_source, total_calls, successes, failures,
       CASE WHEN n > 0 THEN {_sql_ratio('s', 'n', 2)} END AS avg_duration_ms,
       {_sql_ratio('100 * failures', 'total_calls', 2)} AS error_rate_pct,
       CAST(row_number() OVER (ORDER BY total_calls DESC, api_source ASC NULLS LAST) AS INTEGER)
         AS rank_order
FROM g
"""


def source_daily_performance(spark: SparkSession, base: str) -> DataFrame:
    return T.source_daily_performance(_calls(spark, base))


SOURCE_DAILY_PERFORMANCE_SQL = f"""
WITH g AS (
  SELECT {_UTC_DAY} AS day, api_source, count(*) AS calls, sum(duration_ms) AS s,
         count(duration_ms) AS n, max(duration_ms) AS max_duration_ms,
         count(*) FILTER (WHERE response_status >= 400) AS errors
  FROM api_calls GROUP BY ALL)
SELECT day, api_source, calls,
       CASE WHEN n > 0 THEN {_sql_ratio_int('s', 'n')} END AS avg_duration_ms,
       max_duration_ms, errors
FROM g
"""


def action_distribution(spark: SparkSession, base: str) -> DataFrame:
    return T.action_distribution(_calls(spark, base), 20)


ACTION_DISTRIBUTION_SQL = f"""
WITH g AS (
  SELECT action, api_source, count(*) AS calls, sum(duration_ms) AS s, count(duration_ms) AS n
  FROM api_calls GROUP BY ALL)
SELECT action, api_source, calls,
       CASE WHEN n > 0 THEN {_sql_ratio_int('s', 'n')} END AS avg_duration_ms
FROM g ORDER BY calls DESC, action ASC, api_source ASC NULLS LAST LIMIT 20
"""


def calls_by_action(spark: SparkSession, base: str) -> DataFrame:
    return T.calls_by_action(_calls(spark, base))


CALLS_BY_ACTION_SQL = """
SELECT action, count(*) AS calls, avg(duration_ms) AS avg_duration_ms,
       max(duration_ms) AS max_duration_ms
FROM api_calls GROUP BY action
"""


def errors_by_status(spark: SparkSession, base: str) -> DataFrame:
    return T.errors_by_status(_calls(spark, base))


ERRORS_BY_STATUS_SQL = """
SELECT response_status, count(*) AS calls FROM api_calls
WHERE response_status >= 400 GROUP BY response_status
"""


def recent_traffic(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Hourly traffic over the last day and per-minute traffic over the last hour."""
    return T.recent_traffic(_calls(spark, base), as_of)


RECENT_TRAFFIC_SQL = """
WITH m AS (SELECT max(created_at) AS as_of FROM api_calls)
SELECT 'hour' AS grain,
       date_trunc('hour', created_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS bucket,
       count(*) AS calls, avg(duration_ms) AS avg_duration_ms
FROM api_calls, m
WHERE created_at >= as_of - INTERVAL 24 HOUR AND created_at <= as_of GROUP BY ALL
UNION ALL
SELECT 'minute' AS grain,
       date_trunc('minute', created_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS bucket,
       count(*) AS calls, avg(duration_ms) AS avg_duration_ms
FROM api_calls, m
WHERE created_at >= as_of - INTERVAL 1 HOUR AND created_at <= as_of GROUP BY ALL
"""


def dim_api_action(spark: SparkSession, base: str) -> DataFrame:
    return T.dim_api_action(_calls(spark, base))


DIM_API_ACTION_SQL = """
WITH p AS (SELECT DISTINCT action, api_source FROM api_calls)
SELECT CAST(row_number() OVER (ORDER BY action, api_source ASC NULLS LAST) AS BIGINT) AS action_key,
       action, coalesce(api_source, 'unknown') AS api_source,
       CASE WHEN action LIKE '%cached' THEN 'cache'
            WHEN action IN ('shop', 'cosmetic-search', 'cosmetic-ingest', 'cosmetic-features')
              THEN 'cosmetics'
            WHEN action LIKE 'lol-%' THEN 'league-of-legends'
            WHEN action IN ('tournaments', 'leaderboard', 'player-tournament-placements',
                            'tournament-player-stats') THEN 'tournaments'
            WHEN action IN ('lookup', 'stats', 'tracker-stats', 'fortnite-api-stats',
                            'ranked-current') THEN 'player'
            ELSE 'other' END AS domain
FROM p
"""


def dim_date(spark: SparkSession, base: str) -> DataFrame:
    return T.dim_date(_calls(spark, base), read_table(spark, base, "cosmetic_shop_appearances"))


DIM_DATE_SQL = f"""
WITH d AS (SELECT {_UTC_DAY} AS date_key FROM api_calls
           UNION SELECT shop_date FROM cosmetic_shop_appearances)
SELECT date_key, CAST(year(date_key) AS INTEGER) AS year, CAST(month(date_key) AS INTEGER) AS month,
       CAST(day(date_key) AS INTEGER) AS day, CAST(dayofweek(date_key) AS INTEGER) AS weekday,
       strftime(date_key, '%a') AS day_name
FROM d WHERE date_key IS NOT NULL
"""


def key_responses(spark: SparkSession, base: str) -> DataFrame:
    return T.key_responses(_calls(spark, base))


KEY_RESPONSES_SQL = """
WITH c AS (
  SELECT id, regexp_replace(action, '-cached$', '') AS base, parameters, created_at
  FROM api_calls WHERE response_status = 200 AND response_body IS NOT NULL),
k AS (
  SELECT *, CASE
      WHEN base IN ('lookup', 'lol-account', 'lol-profile', 'lol-static-champions') THEN 1440
      WHEN base = 'player-tournament-placements' THEN 720
      WHEN base IN ('lol-mastery', 'tournaments', 'tournament-player-stats') THEN 360
      WHEN base IN ('stats', 'tracker-stats', 'fortnite-api-stats', 'shop') THEN 60
      WHEN base IN ('lol-ranked', 'leaderboard') THEN 30 ELSE 15 END AS ttl
  FROM c)
SELECT id,
       base || ':' || coalesce(array_to_string(list_transform(list_sort(json_keys(parameters)),
           lambda x: x || '=' || coalesce(json_extract_string(parameters, '$."' || x || '"'), 'null')), '&'), '')
         AS request_key,
       CAST(ttl AS INTEGER) AS ttl_minutes,
       created_at + to_minutes(CAST(ttl AS BIGINT)) AS expires_at
FROM k
"""


def build_outbox(spark: SparkSession, base: str) -> DataFrame:
    """One outbox message per call with the 13-field envelope."""
    return T.build_outbox(_calls(spark, base))


def guard_message_size(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Relay outcome per outbox message under the broker size limit.

    What is too large even without its body goes into a table of dead letters, and all ids into one of published messages.
    """
    rows = materialize(T.guard_message_size(T.build_outbox(_calls(spark, base))))
    dead = rows.where("outcome = 'dead'").select(F.col("id").alias("offset_value"), F.col("message").alias("raw_value"))
    stored_for(dead, ["offset_value"], store, "dead-letters").upsert(dead)
    stored_for(rows.select("id", "published"), ["id"], store, "published").upsert(rows)
    return rows.drop("message")


def archive_responses(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """The archived response bodies, after adding those of calls that the archive lacks."""
    rows = T.archive_responses(_calls(spark, base))
    table = stored_for(rows, ["api_call_id"], store, "responses")
    table.insert(rows)
    return table.read()


ARCHIVE_RESPONSES_SQL = """
SELECT id AS api_call_id, response_body, created_at FROM api_calls WHERE response_body IS NOT NULL
"""


def build_call_log(spark: SparkSession, base: str) -> DataFrame:
    return T.build_call_log(_calls(spark, base))


def export_api_calls(spark: SparkSession, base: str) -> DataFrame:
    """The exported rows; the CSV file lies in a new folder under the shared folder."""
    rows = T.export_api_calls(_calls(spark, base), 100)
    export_csv(rows, new_run_dir(spark, "export-api-calls"))
    return rows


EXPORT_API_CALLS_SQL = """
SELECT id, action, api_source, response_status, duration_ms, response_size, endpoint_url, created_at
FROM api_calls ORDER BY created_at DESC, id DESC LIMIT 100
"""


def rebuild_minute_metrics(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Minute metrics replayed from the whole call log, in the place of the stored ones."""
    rows = T.rebuild_minute_metrics(_calls(spark, base))
    return stored_for(rows, ["window_start", "action", "api_source"], store, "minute-metrics").replace(rows)


REBUILD_MINUTE_METRICS_SQL = """
SELECT date_trunc('minute', created_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
       action, CASE WHEN trim(api_source) <> '' THEN api_source ELSE 'unknown' END AS api_source,
       count(*) AS total_events,
       count(*) FILTER (WHERE response_status > 0 AND response_status < 400) AS success_count,
       count(*) FILTER (WHERE response_status >= 400) AS error_count,
       CAST(sum(coalesce(duration_ms, 0)) AS BIGINT) AS total_duration_ms,
       CAST(sum(coalesce(response_size, 0)) AS BIGINT) AS total_response_size,
       CAST(min(coalesce(duration_ms, 0)) AS BIGINT) AS min_duration_ms,
       CAST(max(coalesce(duration_ms, 0)) AS BIGINT) AS max_duration_ms,
       min(created_at) AS first_event_at, max(created_at) AS last_event_at
FROM api_calls GROUP BY ALL
"""
