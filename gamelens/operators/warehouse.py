"""Warehouse reports and exports over the star schema and the landed tables.

These are the small read-side jobs of the warehouse: newest reliability and
stream-metric rows, the action catalog, the relay backlog, row counts and
one-row summaries, the shop prediction mart, CSV exports, the as-of cache
lookup and the tournament agenda.  Top-k reports are ``orderBy().limit()``
with a unique final key, which Spark plans as a per-partition top-k
(``TakeOrderedAndProject``): no full sort and no shuffle of the input.
One-row summaries are global aggregates (partial per task, one final row).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from gamelens.functions import jsonx as J
from gamelens.functions.numeric import ratio_round
from gamelens.operators.common import latest_per_key
from gamelens.operators.telemetry import ALLOWED_ACTIONS, MAX_MESSAGE_BYTES

# Views of the warehouse and the names they are reported under.
WAREHOUSE_VIEWS = ["dim_date", "dim_api_action", "dim_player", "dim_cosmetic", "dim_champion",
                   "fact_api_calls", "fact_shop_appearances", "mart_api_reliability_daily",
                   "stream_minute_metrics", "stream_dead_letters"]
PARAMETERS_TRUNCATED = '{"truncated":true}'


def latest_reliability(mart: DataFrame, n: int = 12) -> DataFrame:
    """Newest reliability rows: newest day first, then most calls."""
    return mart.orderBy(F.desc("date_key"), F.desc("total_calls"), F.asc("api_source"),
                        F.asc("action")).limit(n)


def latest_stream_metrics(metrics: DataFrame, n: int = 12) -> DataFrame:
    """Newest minute-metric rows with error rate and mean duration (2 decimals)."""
    out = metrics.select(
        "window_start", "action", "api_source", "total_events", "success_count", "error_count",
        ratio_round(F.col("error_count") * 100, "total_events", 2).alias("error_rate_pct"),
        ratio_round("total_duration_ms", "total_events", 2).alias("avg_duration_ms"),
        "min_duration_ms", "max_duration_ms", "last_event_at")
    return out.orderBy(F.desc("window_start"), F.desc("total_events"), F.asc("action"),
                       F.asc("api_source")).limit(n)


def action_catalog(dim: DataFrame, n: int = 20) -> DataFrame:
    """The first actions of the action dimension by domain and name."""
    return dim.orderBy("domain", "action", "api_source").limit(n)


def message_ids(messages: DataFrame) -> DataFrame:
    """Event ids carried by topic messages (camelCase or alias envelope)."""
    v = F.when(J.is_object_text(F.col("raw_value")), F.try_parse_json(F.trim("raw_value")))
    ids = F.coalesce(J.vstr(v, "$.id"), J.vstr(v, "$.event_id"))
    return messages.select(ids.alias("id")).where(F.col("id").isNotNull())


def mark_published(outbox: DataFrame, messages: DataFrame) -> DataFrame:
    """The outbox with ``published`` true for every message seen on the topic."""
    sent = message_ids(messages).distinct().withColumn("_sent", F.lit(True))
    return (outbox.drop("published").join(sent, "id", "left")
            .withColumn("published", F.coalesce("_sent", F.lit(False))).drop("_sent"))


def outbox_backlog(outbox: DataFrame) -> DataFrame:
    """Message count, oldest and newest per ``published`` flag."""
    return outbox.groupBy("published").agg(
        F.count(F.lit(1)).alias("messages"), F.min("created_at").alias("oldest"),
        F.max("created_at").alias("newest"))


def slim_events(outbox: DataFrame, max_bytes: int = MAX_MESSAGE_BYTES) -> DataFrame:
    """Outbox payloads without their body; still oversize ones lose their parameters too."""
    v = F.parse_json("payload")
    keys = ["id", "action", "parameters", "sourceIp", "userAgent", "responseStatus", "responseSize",
            "durationMs", "apiSource", "endpointUrl", "responseBodyTruncated", "timestamp"]
    slim = F.to_json(F.struct(*[F.try_variant_get(v, f"$.{k}", "variant").alias(k) for k in keys]))
    marker = F.to_json(F.struct(
        *[(F.parse_json(F.lit(PARAMETERS_TRUNCATED)) if k == "parameters"
           else F.try_variant_get(v, f"$.{k}", "variant")).alias(k) for k in keys]))
    out = outbox.withColumn("_slim", slim)
    return out.select(
        "id", "topic", "event_key",
        F.when(F.octet_length("_slim") > max_bytes, marker).otherwise(F.col("_slim")).alias("payload"),
        (F.octet_length("_slim") > max_bytes).alias("parameters_truncated"), "created_at")


def warehouse_row_counts(views: Mapping[str, DataFrame]) -> DataFrame:
    """One (vista, filas) row per view."""
    parts = [df.agg(F.count(F.lit(1)).alias("filas")).select(F.lit(name).alias("vista"), "filas")
             for name, df in views.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_summary(views: Mapping[str, DataFrame], predictions: DataFrame) -> DataFrame:
    """One row of counts: dimensions, facts, reliability rows, predicted items,
    stream windows and dead letters."""
    def count(name, df, cond=None):
        d = df if cond is None else df.where(cond)
        return d.agg(F.count(F.lit(1)).alias(name))
    rows = [count(f"{k}_rows", v) for k, v in views.items()]
    rows.append(predictions.agg(F.countDistinct("cosmetic_id").alias("predicted_items")))
    out = rows[0]
    for r in rows[1:]:
        out = out.crossJoin(r)
    return out


def lake_summary(api_calls: DataFrame, snapshots: DataFrame, shop_daily: DataFrame,
                 appearances: DataFrame, predictions: DataFrame, cache: DataFrame,
                 as_of: Column) -> DataFrame:
    """One row of lake counts at ``as_of``: calls, calls that day, snapshots,
    shop tables, predictions, and total, stale and historical cache entries
    (stale: expired; historical: every entry but one per request key)."""
    day = F.to_date(as_of)
    calls = api_calls.agg(F.count(F.lit(1)).alias("calls"),
                          F.count_if(F.to_date("created_at") == day).alias("calls_today"))
    cache_counts = cache.agg(
        F.count(F.lit(1)).alias("cache_entries"),
        F.count_if(F.col("expires_at") < as_of).alias("stale_cache_entries"),
        (F.count(F.lit(1)) - F.countDistinct("request_key")).alias("historical_cache_entries"))
    parts = [calls, snapshots.agg(F.count(F.lit(1)).alias("player_snapshots")),
             shop_daily.agg(F.count(F.lit(1)).alias("daily_shops")),
             appearances.agg(F.count(F.lit(1)).alias("shop_appearances")),
             predictions.agg(F.count(F.lit(1)).alias("predictions")), cache_counts]
    out = parts[0]
    for p in parts[1:]:
        out = out.crossJoin(p)
    return out


def recent_rows(df: DataFrame, ts: str, n: int, tiebreak: list[str]) -> DataFrame:
    """The ``n`` newest rows by ``ts`` (ties by ``tiebreak``)."""
    return df.orderBy(F.desc(ts), *[F.asc_nulls_last(c) for c in tiebreak]).limit(n)


def dim_cosmetic(cosmetics: DataFrame) -> DataFrame:
    """Cosmetic dimension: twelve catalog columns keyed by ``cosmetic_key``."""
    return cosmetics.select(
        F.col("cosmetic_id").alias("cosmetic_key"), "name", "description", "type", "rarity", "series",
        "set_name", "introduced_chapter", "introduced_season", "added_at", "image_icon",
        "gameplay_tags")


def export_shop_appearances(appearances: DataFrame, cosmetics: DataFrame, n: int = 100) -> DataFrame:
    """The newest appearances by shop day, with the item's name, type and rarity."""
    cat = cosmetics.select("cosmetic_id", "name", "type", "rarity")
    return appearances.join(cat, "cosmetic_id").orderBy(F.desc("shop_date"), F.asc("id")).limit(n).select(
        "id", "cosmetic_id", "name", "type", "rarity", "shop_date", "source", "regular_price",
        "final_price", "ingested_at")


def export_lol_snapshots(snapshots: DataFrame, n: int = 100) -> DataFrame:
    """The newest LoL profiles with the first ranked entry and the first mastery entry."""
    top = snapshots.orderBy(F.desc("captured_at"), F.asc("puuid")).limit(n)
    r = F.try_element_at(J.varray(F.try_parse_json("ranked_data"), "$"), F.lit(1))
    m = F.try_element_at(J.varray(F.try_parse_json("mastery_data"), "$"), F.lit(1))
    return top.select(
        "puuid", "game_name", "tag_line", "platform", "summoner_level",
        J.vstr(r, "$.queueType").alias("queue_type"), J.vstr(r, "$.tier").alias("tier"),
        J.vstr(r, "$.rank").alias("division"), J.vnum(r, "$.leaguePoints").try_cast("int").alias("league_points"),
        J.vnum(r, "$.wins").try_cast("int").alias("wins"), J.vnum(r, "$.losses").try_cast("int").alias("losses"),
        J.vnum(m, "$.championId").try_cast("long").alias("top_champion_key"),
        J.vnum(m, "$.championPoints").try_cast("long").alias("top_champion_points"), "captured_at")


def mart_shop_predictions(cosmetics: DataFrame, features: DataFrame, predictions: DataFrame) -> DataFrame:
    """Every catalog item with its recurrence features and its latest prediction."""
    latest = latest_per_key(predictions, ["cosmetic_id"], ["predicted_at", "model_name"])
    feats = features.select("cosmetic_id", "appearances_count", "first_seen", "last_seen",
                            "days_since_last_seen", "avg_gap_days", "estimated_days_until_return")
    return (cosmetics.select("cosmetic_id", "name", "type", "rarity", "series", "image_icon")
            .join(feats, "cosmetic_id", "left").join(latest, "cosmetic_id", "left"))


def responses_as_of(requests: DataFrame, responses: DataFrame, allow_stale: bool = False) -> DataFrame:
    """As-of join: for each request the newest response of its key stored
    before the request time, labelled ``fresh`` (still valid), ``stale`` or
    ``miss``.  A response at the same instant as a request is not yet stored.

    Both sides are unioned and ordered per key; ``last(ignorenulls)`` carries
    the newest response forward.  Rows per key are the calls for one
    (action, parameters) pair, so the window partitions stay small.
    """
    req = requests.select("request_id", "request_key", F.col("requested_at").alias("_t"),
                          F.lit(0).alias("_side"), F.lit(None).cast("string").alias("_rid"),
                          F.lit(None).cast("timestamp").alias("_exp"))
    resp = responses.select(F.lit(None).cast("string").alias("request_id"), "request_key",
                            F.col("responded_at").alias("_t"), F.lit(1).alias("_side"),
                            F.col("response_id").alias("_rid"), F.col("expires_at").alias("_exp"))
    w = (Window.partitionBy("request_key").orderBy("_t", "_side", "_rid", "request_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = req.unionByName(resp).select(
        "*", F.last("_rid", ignorenulls=True).over(w).alias("response_id"),
        F.last("_exp", ignorenulls=True).over(w).alias("expires_at"))
    status = (F.when(F.col("response_id").isNull(), "miss")
              .when(F.col("expires_at") > F.col("_t"), "fresh").otherwise("stale"))
    out = both.where(F.col("_side") == 0).select(
        "request_id", "request_key", F.col("_t").alias("requested_at"), "response_id", "expires_at",
        status.alias("cache_status"))
    if not allow_stale:
        out = out.withColumn("response_id", F.when(F.col("cache_status") == "fresh", F.col("response_id")))
    return out


def tournament_agenda(statuses: DataFrame, first: int = 5, past: int = 12) -> DataFrame:
    """Live and upcoming events by next start (none last), split into the first
    ``first`` and the rest, then the ``past`` most recently ended events."""
    active = statuses.where(F.col("status").isin("live", "upcoming"))
    w = Window.orderBy(F.asc_nulls_last("next_begin"), F.asc("event_id"))
    # Active events are few (a calendar's worth), so one ordered window is small.
    ranked = active.withColumn("position", F.row_number().over(w).cast("int"))
    ranked = ranked.withColumn("section", F.when(F.col("position") <= first, "featured").otherwise("more"))
    ended = (statuses.where(F.col("status") == "past")
             .orderBy(F.desc_nulls_last("last_end"), F.asc("event_id")).limit(past))
    ended = ended.withColumn("position", F.row_number().over(
        Window.orderBy(F.desc_nulls_last("last_end"), F.asc("event_id"))).cast("int")).withColumn(
        "section", F.lit("past"))
    return ranked.unionByName(ended)


def validate_api_calls(api_calls: DataFrame) -> DataFrame:
    """Every call with ``reason`` null when valid, else the first failed rule:
    a missing id, action or time, or an action outside the allowed list."""
    reason = (F.when(F.col("id").isNull(), "missing_id")
              .when(F.col("action").isNull(), "missing_action")
              .when(F.col("created_at").isNull(), "missing_created_at")
              .when(~F.col("action").isin(ALLOWED_ACTIONS), "disallowed_action"))
    return api_calls.withColumn("reason", reason)


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header: non-null values quoted, inner quotes
    doubled, nulls left empty (the empty string is written as ``""``)."""
    def cell(name: str, kind: str) -> Column:
        text = (F.date_format(name, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'") if kind == "timestamp"
                else F.col(name).cast("string"))
        return F.coalesce(F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')), F.lit(""))

    header = ",".join(df.columns)
    # Lines are complete, so the writer gets one column and a separator and quote that no text holds.
    (df.select(F.concat_ws(",", *[cell(*c) for c in df.dtypes]).alias(header))
     .write.mode("overwrite").option("header", "true").option("sep", "\u0001").option("quote", "\u0002")
     .option("escape", "\u0002").option("emptyValue", "").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(path))


def read_event_log(spark: SparkSession, path: str) -> DataFrame:
    """Stored JSON envelopes (one per line) as topic-shaped rows for decoding."""
    from gamelens.streaming import messages as M

    lines = spark.read.text(path).select(F.col("value").alias("raw_value"))
    raw = lines.select(F.lit("event-log").alias("topic"), F.lit(0).alias("partition_id"),
                       F.monotonically_increasing_id().alias("offset_value"),
                       F.lit(None).cast("string").alias("message_key"), "raw_value",
                       F.lit(None).cast("timestamp").alias("received_at"))
    return M.decode_messages(raw)
