"""API-call telemetry: fact table, reliability marts, traffic reports.

All aggregates here are plain grouped aggregates over the call log.  Spark
runs them as a partial (map-side) aggregate, a shuffle of one small row per
group and partition, and a final aggregate, so a hot action, source or day
never lands whole in one task.  Means of integer latencies are carried as
exact (sum, count) pairs and rounded with integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from gamelens.functions.numeric import ratio_round, ratio_round_int

# Allowed call actions: 'unknown', 22 names and their "-cached" twins (45).
BASE_ACTIONS = [
    "lookup", "stats", "tracker-stats", "fortnite-api-stats", "ranked-current",
    "shop", "cosmetic-search", "cosmetic-ingest", "cosmetic-features",
    "tournaments", "leaderboard", "player-tournament-placements",
    "tournament-player-stats", "lol-account", "lol-profile", "lol-ranked",
    "lol-mastery", "lol-matches", "lol-match", "lol-overview",
    "lol-static-champions", "fortnite-replay-parse",
]
ALLOWED_ACTIONS = ["unknown"] + BASE_ACTIONS + [a + "-cached" for a in BASE_ACTIONS]

# Cache lifetime in minutes per base action; every other action lives 15.
CACHE_TTL_MINUTES = {
    "lookup": 1440, "lol-account": 1440, "lol-profile": 1440, "lol-static-champions": 1440,
    "player-tournament-placements": 720,
    "lol-mastery": 360, "tournaments": 360, "tournament-player-stats": 360,
    "stats": 60, "tracker-stats": 60, "fortnite-api-stats": 60, "shop": 60,
    "lol-ranked": 30, "leaderboard": 30,
}
DEFAULT_TTL_MINUTES = 15

# Action domains of the action dimension, tested in this order.
COSMETIC_ACTIONS = ["shop", "cosmetic-search", "cosmetic-ingest", "cosmetic-features"]
TOURNAMENT_ACTIONS = ["tournaments", "leaderboard", "player-tournament-placements",
                      "tournament-player-stats"]
PLAYER_ACTIONS = ["lookup", "stats", "tracker-stats", "fortnite-api-stats", "ranked-current"]

MAX_MESSAGE_BYTES = 900_000


def is_error(status: Column) -> Column:
    """Status 400 and above; a null status is not an error."""
    return F.coalesce(status >= 400, F.lit(False))


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def fact_api_calls(api_calls: DataFrame) -> DataFrame:
    """Call fact of the star schema: one row per call with additive counters."""
    return api_calls.select(
        "id",
        F.to_date("created_at").alias("date_key"),
        "action",
        F.coalesce("api_source", F.lit("unknown")).alias("api_source"),
        "response_status",
        "duration_ms",
        F.lit(1).alias("call_count"),
        F.when(is_error(F.col("response_status")), 1).otherwise(0).alias("error_count"),
    )


def mart_api_reliability_daily(fact: DataFrame) -> DataFrame:
    """Daily reliability per source and action from the call fact."""
    agg = fact.groupBy("date_key", "api_source", "action").agg(
        F.count(F.lit(1)).alias("total_calls"),
        F.sum("duration_ms").alias("_dur_sum"),
        F.count("duration_ms").alias("_dur_n"),
        F.max("duration_ms").alias("max_duration_ms"),
        F.sum("error_count").cast("long").alias("errors"),
    )
    return agg.select(
        "date_key", "api_source", "action", "total_calls",
        ratio_round("_dur_sum", "_dur_n", 2).alias("avg_duration_ms"),
        "max_duration_ms", "errors",
        ratio_round(F.col("errors") * 100, "total_calls", 2).alias("error_rate_pct"),
    )


def api_calls_hourly(api_calls: DataFrame) -> DataFrame:
    return api_calls.groupBy(
        F.date_trunc("hour", "created_at").alias("hour"), "action", "api_source"
    ).agg(
        F.count(F.lit(1)).alias("calls"),
        F.avg("duration_ms").alias("avg_duration_ms"),
        _count_if(F.col("response_status") >= 400).alias("errors"),
    )


def api_calls_daily(api_calls: DataFrame) -> DataFrame:
    return api_calls.groupBy(F.to_date("created_at").alias("day"), "action").agg(
        F.count(F.lit(1)).alias("calls"),
        F.avg("duration_ms").alias("avg_duration_ms"),
        F.max("duration_ms").alias("max_duration_ms"),
        _count_if(F.col("response_status") >= 400).alias("errors"),
    )


def source_reliability(api_calls: DataFrame) -> DataFrame:
    """League table of sources, busiest first (null source is its own row)."""
    agg = api_calls.groupBy("api_source").agg(
        F.count(F.lit(1)).alias("total_calls"),
        _count_if(F.col("response_status") < 400).alias("successes"),
        _count_if(F.col("response_status") >= 400).alias("failures"),
        F.sum("duration_ms").alias("_s"),
        F.count("duration_ms").alias("_n"),
    )
    # One row per source: the ranking window sees a handful of rows.
    w = Window.orderBy(F.desc("total_calls"), F.asc_nulls_last("api_source"))
    return agg.select(
        "api_source", "total_calls", "successes", "failures",
        ratio_round("_s", "_n", 2).alias("avg_duration_ms"),
        ratio_round(F.col("failures") * 100, "total_calls", 2).alias("error_rate_pct"),
        F.row_number().over(w).alias("rank_order"),
    )


def source_daily_performance(api_calls: DataFrame) -> DataFrame:
    agg = api_calls.groupBy(F.to_date("created_at").alias("day"), "api_source").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("duration_ms").alias("_s"),
        F.count("duration_ms").alias("_n"),
        F.max("duration_ms").alias("max_duration_ms"),
        _count_if(F.col("response_status") >= 400).alias("errors"),
    )
    return agg.select("day", "api_source", "calls",
                      ratio_round_int("_s", "_n").alias("avg_duration_ms"),
                      "max_duration_ms", "errors")


def action_distribution(api_calls: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` busiest (action, source) pairs: a partial aggregate, then top-k."""
    agg = api_calls.groupBy("action", "api_source").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("duration_ms").alias("_s"),
        F.count("duration_ms").alias("_n"),
    )
    return (agg.orderBy(F.desc("calls"), F.asc("action"), F.asc_nulls_last("api_source"))
            .limit(n)
            .select("action", "api_source", "calls",
                    ratio_round_int("_s", "_n").alias("avg_duration_ms")))


def calls_by_action(api_calls: DataFrame) -> DataFrame:
    return api_calls.groupBy("action").agg(
        F.count(F.lit(1)).alias("calls"),
        F.avg("duration_ms").alias("avg_duration_ms"),
        F.max("duration_ms").alias("max_duration_ms"),
    )


def errors_by_status(api_calls: DataFrame) -> DataFrame:
    return (api_calls.where(F.col("response_status") >= 400)
            .groupBy("response_status").agg(F.count(F.lit(1)).alias("calls")))


def recent_traffic(api_calls: DataFrame, as_of=None) -> DataFrame:
    """Calls per hour over the last 24 h and per minute over the last hour.

    ``as_of`` defaults to the newest call, read as a scalar subquery so the
    plan stays lazy and the range filter still reaches the scan.
    """
    calls = api_calls.select("created_at", "duration_ms")
    if as_of is None:
        as_of_col = api_calls.agg(F.max("created_at")).scalar()
    else:
        as_of_col = F.lit(as_of).cast("timestamp")
    out = []
    for grain, span in (("hour", "24 HOURS"), ("minute", "1 HOURS")):
        lo = as_of_col - F.expr(f"INTERVAL {span}")
        part = (calls.where((F.col("created_at") >= lo) & (F.col("created_at") <= as_of_col))
                .groupBy(F.date_trunc(grain, "created_at").alias("bucket"))
                .agg(F.count(F.lit(1)).alias("calls"), F.avg("duration_ms").alias("avg_duration_ms"))
                .select(F.lit(grain).alias("grain"), "bucket", "calls", "avg_duration_ms"))
        out.append(part)
    return out[0].unionByName(out[1])


def action_domain(action: Column) -> Column:
    return (F.when(action.endswith("cached"), "cache")
            .when(action.isin(COSMETIC_ACTIONS), "cosmetics")
            .when(action.startswith("lol-"), "league-of-legends")
            .when(action.isin(TOURNAMENT_ACTIONS), "tournaments")
            .when(action.isin(PLAYER_ACTIONS), "player")
            .otherwise("other"))


def dim_api_action(api_calls: DataFrame) -> DataFrame:
    """Numbered (action, source) pairs with their domain.

    The distinct pairs are bounded by the allowed actions times the sources
    (a few hundred rows), so the global numbering window is tiny.
    """
    pairs = api_calls.select("action", "api_source").distinct()
    w = Window.orderBy(F.asc("action"), F.asc_nulls_last("api_source"))
    return pairs.select(
        F.row_number().over(w).cast("long").alias("action_key"),
        "action",
        F.coalesce("api_source", F.lit("unknown")).alias("api_source"),
        action_domain(F.col("action")).alias("domain"),
    )


def dim_date(api_calls: DataFrame, appearances: DataFrame) -> DataFrame:
    """Calendar rows for every day seen in calls or shop appearances."""
    days = (api_calls.select(F.to_date("created_at").alias("date_key"))
            .union(appearances.select(F.col("shop_date").alias("date_key")))
            .where(F.col("date_key").isNotNull())
            .distinct())
    return days.select(
        "date_key",
        F.year("date_key").alias("year"),
        F.month("date_key").alias("month"),
        F.dayofmonth("date_key").alias("day"),
        (F.dayofweek("date_key") - 1).alias("weekday"),
        F.date_format("date_key", "E").alias("day_name"),
    )


def request_key() -> Column:
    """``action:k=v&...`` with the base action and the parameters sorted by name."""
    base = F.regexp_replace("action", "-cached$", "")
    params = F.from_json("parameters", "map<string,string>")
    pairs = F.transform(F.array_sort(F.map_entries(params)),
                        lambda e: F.concat(e["key"], F.lit("="), F.coalesce(e["value"], F.lit("null"))))
    return F.concat(base, F.lit(":"), F.coalesce(F.array_join(pairs, "&"), F.lit("")))


def key_responses(api_calls: DataFrame) -> DataFrame:
    """Canonical cache key and expiry for each successful call with a body."""
    ok = api_calls.where((F.col("response_status") == 200) & F.col("response_body").isNotNull())
    base = F.regexp_replace("action", "-cached$", "")
    ttl = F.coalesce(
        F.element_at(F.create_map(*[x for k, v in CACHE_TTL_MINUTES.items()
                                    for x in (F.lit(k), F.lit(v))]), base),
        F.lit(DEFAULT_TTL_MINUTES))
    return ok.select(
        "id",
        request_key().alias("request_key"),
        ttl.cast("int").alias("ttl_minutes"),
        F.timestamp_add("MINUTE", ttl, F.col("created_at")).alias("expires_at"),
    )


def outbox_payload(c: dict[str, Column], truncated: Column) -> Column:
    """The 13-field camelCase envelope, nulls written out."""
    body = F.when(~truncated, F.try_parse_json(c["response_body"]))
    return F.to_json(F.struct(
        c["id"].alias("id"),
        c["action"].alias("action"),
        F.try_parse_json(c["parameters"]).alias("parameters"),
        c["source_ip"].alias("sourceIp"),
        c["user_agent"].alias("userAgent"),
        c["response_status"].alias("responseStatus"),
        c["response_size"].alias("responseSize"),
        c["duration_ms"].alias("durationMs"),
        c["api_source"].alias("apiSource"),
        c["endpoint_url"].alias("endpointUrl"),
        body.alias("responseBody"),
        truncated.alias("responseBodyTruncated"),
        F.date_format(c["created_at"], "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("timestamp"),
    ), {"ignoreNullFields": "false"})


def build_outbox(api_calls: DataFrame, max_bytes: int = MAX_MESSAGE_BYTES) -> DataFrame:
    """One outbox message per logged call; oversize bodies are dropped."""
    cols = {name: F.col(name) for name in api_calls.columns}
    truncated = F.coalesce(F.col("response_size") > max_bytes, F.lit(False))
    return api_calls.select(
        "id",
        F.lit("api-calls").alias("topic"),
        F.col("action").alias("event_key"),
        outbox_payload(cols, truncated).alias("payload"),
        F.lit(False).alias("published"),
        "created_at",
    )


def guard_message_size(outbox: DataFrame, max_bytes: int = MAX_MESSAGE_BYTES) -> DataFrame:
    """Relay outcome per outbox message: sent, truncated or dead.

    An oversize payload loses its body, gains a truncation flag and a reason;
    if it is still oversize it becomes a dead letter.  Every message counts
    as published afterwards.
    """
    size = F.octet_length("payload")
    v = F.parse_json("payload")
    stripped = F.to_json(F.struct(
        *[F.try_variant_get(v, f"$.{k}", "variant").alias(k) for k in (
            "id", "action", "parameters", "sourceIp", "userAgent", "responseStatus",
            "responseSize", "durationMs", "apiSource", "endpointUrl")],
        F.lit(None).cast("string").alias("responseBody"),
        F.lit(True).alias("responseBodyTruncated"),
        F.try_variant_get(v, "$.timestamp", "variant").alias("timestamp"),
        F.lit("message exceeded broker size limit").alias("reason"),
    ), {"ignoreNullFields": "false"})
    guarded = outbox.select("id", "payload", size.alias("_size")).withColumn(
        "_new", F.when(F.col("_size") > max_bytes, stripped))
    new_size = F.octet_length("_new")
    return guarded.select(
        "id",
        F.when(F.col("_size") <= max_bytes, "sent")
         .when(new_size <= max_bytes, "truncated").otherwise("dead").alias("outcome"),
        F.when(F.col("_size") <= max_bytes, F.col("_size"))
         .when(new_size <= max_bytes, new_size).cast("long").alias("bytes"),
        F.lit(True).alias("published"),
        F.when(F.col("_size") <= max_bytes, F.col("payload")).otherwise(F.col("_new")).alias("message"),
    )


def archive_responses(api_calls: DataFrame) -> DataFrame:
    """Bodies of the calls that have one."""
    return api_calls.where(F.col("response_body").isNotNull()).select(
        F.col("id").alias("api_call_id"), "response_body", "created_at")


def build_call_log(api_calls: DataFrame) -> DataFrame:
    """The call log with source, body size and client address derived from what was landed."""
    url = F.coalesce("endpoint_url", F.lit(""))
    source = (F.when(F.col("action").startswith("lol-"), "riot")
              .when(F.col("action").isin("fortnite-replay-parse", "fortnite-replay-parse-cached"), "fortnite-replay-parser"))
    for name in ("osirion", "tracker-gg", "fortnite-api"):
        source = source.when(url.contains(name), name)
    return api_calls.select(
        "id", "action", source.otherwise("unknown").alias("api_source"),
        F.when(F.col("source_ip") != "unknown", F.col("source_ip")).alias("source_ip"),
        F.coalesce("user_agent", F.lit("unknown")).alias("user_agent"), "response_status",
        F.coalesce(F.octet_length("response_body"), F.lit(0)).cast("long").alias("response_size"),
        "duration_ms", "created_at")


def export_api_calls(api_calls: DataFrame, n: int = 100) -> DataFrame:
    return (api_calls.orderBy(F.desc("created_at"), F.desc("id")).limit(n)
            .select("id", "action", "api_source", "response_status", "duration_ms",
                    "response_size", "endpoint_url", "created_at"))


def minute_metrics(events: DataFrame) -> DataFrame:
    """Per-minute counters by action and source from normalised events.

    ``events`` carries ``event_time``, ``action``, ``api_source``,
    ``response_status``, ``duration_ms`` and ``response_size``.  Missing
    durations and sizes count as 0 in sums, minima and maxima.
    """
    dur = F.coalesce(F.col("duration_ms").cast("long"), F.lit(0))
    size = F.coalesce(F.col("response_size").cast("long"), F.lit(0))
    st = F.col("response_status")
    return events.groupBy(
        F.date_trunc("minute", "event_time").alias("window_start"), "action", "api_source"
    ).agg(
        F.count(F.lit(1)).alias("total_events"),
        _count_if((st > 0) & (st < 400)).alias("success_count"),
        _count_if(st >= 400).alias("error_count"),
        F.sum(dur).alias("total_duration_ms"),
        F.sum(size).alias("total_response_size"),
        F.min(dur).alias("min_duration_ms"),
        F.max(dur).alias("max_duration_ms"),
        F.min("event_time").alias("first_event_at"),
        F.max("event_time").alias("last_event_at"),
    )


def merge_minute_metrics(stored: DataFrame, partial: DataFrame) -> DataFrame:
    """Late-data merge: counters add, bounds take least and greatest."""
    keys = ["window_start", "action", "api_source"]
    return stored.unionByName(partial).groupBy(*keys).agg(
        F.sum("total_events").alias("total_events"),
        F.sum("success_count").alias("success_count"),
        F.sum("error_count").alias("error_count"),
        F.sum("total_duration_ms").alias("total_duration_ms"),
        F.sum("total_response_size").alias("total_response_size"),
        F.min("min_duration_ms").alias("min_duration_ms"),
        F.max("max_duration_ms").alias("max_duration_ms"),
        F.min("first_event_at").alias("first_event_at"),
        F.max("last_event_at").alias("last_event_at"),
    )


def calls_as_events(api_calls: DataFrame) -> DataFrame:
    """The call log read as metric events (blank or null source = unknown)."""
    src = F.when(F.trim("api_source") != "", F.col("api_source")).otherwise("unknown")
    return api_calls.select(
        F.col("created_at").alias("event_time"), "action", src.alias("api_source"),
        "response_status", "duration_ms", "response_size")


def rebuild_minute_metrics(api_calls: DataFrame) -> DataFrame:
    """The minute metrics recomputed from the whole call log."""
    return minute_metrics(calls_as_events(api_calls))
