"""Tournaments: regional feeds, event windows, prizes, status, placements
and the competitive profile of every account.

Placements are keyed by (account, event window).  The current placement is
a ``max_by`` aggregate (pre-aggregated per map task), and the profile is a
grouped aggregate per account, so an account with a third of all captures
never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from gamelens.functions import jsonx as J
from gamelens.operators.common import latest_per_key, top_n_per_key

PLACEMENT_ACTIONS = ["player-tournament-placements", "player-tournament-placements-cached"]


def merge_tournament_feeds(feeds: DataFrame) -> DataFrame:
    """One tournament per event id: the newest fetch wins (then the last feed region)."""
    latest = latest_per_key(feeds, ["event_id"], ["fetched_at", "feed_region"])
    v = F.try_parse_json("payload")
    return latest.select(
        "event_id", "feed_region",
        F.try_variant_get(v, "$.regions", "array<string>").alias("regions"),
        F.coalesce(F.size(J.varray(v, "$.eventWindows")), F.lit(0)).cast("int").alias("window_count"),
        "fetched_at", "payload")


def main_location(window: Column) -> Column:
    """The score location of a window that is marked as main, else its first one."""
    locs = J.varray(window, "$.scoreLocations")
    main = F.get(F.filter(locs, lambda l: J.vbool(l, "$.isMain") == F.lit(True)), 0)
    return F.coalesce(main, F.get(locs, 0))


def flatten_tournament_windows(tournaments: DataFrame) -> DataFrame:
    """One row per event window; an event without windows keeps one row."""
    v = F.try_parse_json("payload")
    name = J.first_nonblank(J.vstr(v, "$.displayData.longFormatTitle"),
                            J.vstr(v, "$.displayData.titleLine1"),
                            J.vstr(v, "$.displayData.tournamentDisplayId"), F.col("event_id"))
    rows = tournaments.select("event_id", name.alias("name"),
                              F.explode_outer(J.varray(v, "$.eventWindows")).alias("w"))
    loc = main_location(F.col("w"))
    wid = J.vstr("w", "$.eventWindowId")
    return rows.select(
        "event_id", wid.alias("event_window_id"), "name",
        F.try_to_timestamp(J.vstr("w", "$.beginTime")).alias("begin_time"),
        F.try_to_timestamp(J.vstr("w", "$.endTime")).alias("end_time"),
        J.vnum("w", "$.round").try_cast("int").alias("round"),
        J.vnum("w", "$.matchCap").try_cast("int").alias("match_cap"),
        F.when(F.col("w").isNotNull(),
               F.coalesce(J.nonblank(J.vstr(loc, "$.leaderboardEventId")), F.col("event_id")))
         .alias("leaderboard_event_id"),
        F.when(F.col("w").isNotNull(),
               F.coalesce(J.nonblank(J.vstr(loc, "$.leaderboardEventWindowId")), wid))
         .alias("leaderboard_window_id"))


def tournament_prizes(tournaments: DataFrame) -> DataFrame:
    """Payout rows per window from its main score location, in array order."""
    v = F.try_parse_json("payload")
    wins = tournaments.select("event_id", F.explode(J.varray(v, "$.eventWindows")).alias("w"))
    loc = main_location(F.col("w"))
    tables = wins.select("event_id", J.vstr("w", "$.eventWindowId").alias("event_window_id"),
                         F.posexplode(J.varray(loc, "$.payoutTables")).alias("t_pos", "t"))
    ranks = tables.select("*", F.posexplode(J.varray("t", "$.ranks")).alias("r_pos", "r"))
    pays = ranks.select("*", F.posexplode(J.varray("r", "$.payouts")).alias("p_pos", "p"))
    order = [F.col("t_pos"), F.col("r_pos"), F.col("p_pos")]
    # One window's payout list is bounded by its prize table.
    w = Window.partitionBy("event_id", "event_window_id").orderBy(*order)
    return pays.select(
        "event_id", "event_window_id", F.row_number().over(w).cast("int").alias("position"),
        J.vnum("r", "$.threshold").alias("threshold"), J.vnum("p", "$.quantity").alias("quantity"),
        J.vstr("p", "$.rewardType").alias("reward_type"), J.vstr("p", "$.value").alias("value"),
        ((F.col("t_pos") == 0) & (F.col("r_pos") == 0) & (F.col("p_pos") == 0)).alias("is_top"))


def tournament_status(windows: DataFrame, as_of: Column) -> DataFrame:
    """live / upcoming / past per event at ``as_of`` with current and next round."""
    w = windows.withColumn("_as_of", as_of)
    live = (F.col("begin_time") <= F.col("_as_of")) & (F.col("_as_of") <= F.col("end_time"))
    later = F.col("begin_time") > F.col("_as_of")
    agg = w.groupBy("event_id").agg(
        F.max(F.coalesce(live, F.lit(False))).alias("_live"),
        F.max(F.coalesce(later, F.lit(False))).alias("_later"),
        F.max_by(F.when(live, F.col("event_window_id")),
                 F.when(live, F.struct("begin_time", "event_window_id"))).alias("current_window"),
        F.min_by(F.when(later, F.struct("begin_time", "event_window_id")),
                 F.when(later, F.struct("begin_time", "event_window_id"))).alias("_next"),
        F.count("event_window_id").cast("int").alias("window_count"),
        F.min("begin_time").alias("first_begin"), F.max("end_time").alias("last_end"),
        F.first("_as_of").alias("_as_of"))
    status = F.when(F.col("_live"), "live").when(F.col("_later"), "upcoming").otherwise("past")
    nb = F.col("_next.begin_time")
    return agg.select(
        "event_id", status.alias("status"), "current_window",
        F.col("_next.event_window_id").alias("next_window"), nb.alias("next_begin"),
        F.coalesce(nb <= F.col("_as_of") + F.expr("INTERVAL 24 HOURS"), F.lit(False)).alias("soon"),
        "window_count", "first_begin", "last_end")


def upsert_placements(placements: DataFrame) -> DataFrame:
    """Current placement per (account, window): the newest capture wins every column."""
    cols = ["account_id", "event_window_id", "event_id", "epic_username", "placement", "points",
            "eliminations", "avg_placement", "total_matches", "captured_at"]
    order = [F.col("captured_at"), F.col("placement").isNull(), F.col("placement"), F.col("points")]
    return latest_per_key(placements.select(*cols), ["account_id", "event_window_id"], order)


def tournament_profile(current: DataFrame) -> DataFrame:
    p = current.where(F.col("placement") > 0)
    pl = F.col("placement")
    agg = p.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("events"), F.min(pl).alias("best_placement"),
        F.avg(pl).alias("avg_placement"),
        *[F.count_if(pl <= t).alias(f"top_{t}") for t in (10, 25, 100, 500, 1000)],
        F.avg("points").alias("avg_points"), F.avg("eliminations").alias("avg_eliminations"),
        F.avg(100.0 / F.log10(F.greatest(pl, F.lit(2)).cast("double"))).alias("_rank_part"))
    raw = (F.col("_rank_part") + 24 * F.col("top_10") + 14 * F.col("top_25") + 7 * F.col("top_100")
           + 2.5 * F.col("top_500") + 0.55 * F.least(F.col("events"), F.lit(60)))
    return agg.select("account_id", "events", "best_placement", "avg_placement", "top_10", "top_25",
                      "top_100", "top_500", "top_1000", "avg_points", "avg_eliminations",
                      F.round(F.least(F.lit(100.0), raw), 2).alias("profile_score"))


def competitive_level(profile: DataFrame) -> DataFrame:
    s, b = F.col("profile_score"), F.col("best_placement")
    level = (F.when((s >= 88) | (b <= 10) | (F.col("top_25") >= 2) | (F.col("top_100") >= 5), 5)
             .when((s >= 72) | (b <= 75) | (F.col("top_100") >= 2) | (F.col("top_500") >= 6), 4)
             .when((s >= 36) | (b <= 1000), 3).otherwise(2))
    return profile.select("account_id", "profile_score", level.cast("int").alias("level"))


def tournament_summary(current: DataFrame) -> DataFrame:
    pl = F.col("placement")
    pos = F.when(pl > 0, pl)
    agg = current.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("events"), F.min(pos).alias("best_placement"),
        F.sum(pos).alias("_s"), F.count(pos).alias("_n"),
        F.count_if(pos <= 100).alias("top_100"), F.count_if(pos <= 1000).alias("top_1000"),
        F.avg(F.coalesce("points", F.lit(0.0))).alias("_pts"))
    from gamelens.functions.numeric import ratio_round_int
    return agg.select("account_id", "events", "best_placement",
                      ratio_round_int("_s", "_n").alias("avg_placement"), "top_100", "top_1000",
                      F.round("_pts", 0).cast("long").alias("avg_points"))


def extract_placements(api_calls: DataFrame) -> DataFrame:
    """Placement rows from successful placement calls, one per (account, window)."""
    calls = api_calls.where(F.col("action").isin(PLACEMENT_ACTIONS) & (F.col("response_status") == 200))
    body = J.parse_object(F.col("response_body"), unwrap_string=False)
    params = F.try_parse_json("parameters")
    c = J.evaluate_once(calls, ["id", "created_at"], _b=body, _p=params).where(
        F.col("_b").isNotNull())
    rows = c.select("id", "created_at", "_b", "_p",
                    F.posexplode(J.varray("_b", "$.placements")).alias("pos", "e"))
    def nonneg(path):
        x = J.vnum("e", path)
        return F.when(x >= 0, x)
    out = rows.select(
        F.coalesce(J.vstr("e", "$.accountId"), J.vstr("_b", "$.accountId"),
                   J.vstr("_p", "$.accountId"), J.vstr("_p", "$.epicIds")).alias("account_id"),
        J.vstr("e", "$.eventId").alias("event_id"),
        J.vstr("e", "$.eventWindowId").alias("event_window_id"),
        nonneg("$.placement").try_cast("int").alias("placement"),
        nonneg("$.points").alias("points"), nonneg("$.eliminations").alias("eliminations"),
        F.col("created_at").alias("captured_at"), "id", "pos",
    ).where(J.nonblank(F.col("event_window_id")).isNotNull())
    best = latest_per_key(out, ["account_id", "event_window_id"], ["captured_at", "id", "pos"])
    return best.select("account_id", "event_id", "event_window_id", "placement", "points",
                       "eliminations", "captured_at")


def recent_finished_windows(current: DataFrame, windows: DataFrame, as_of: Column,
                            n: int = 100) -> DataFrame:
    """Each account's newest finished windows (undated ones count as finished)."""
    n = min(int(n), 200)
    ends = windows.where(F.col("event_window_id").isNotNull()).groupBy("event_window_id").agg(
        F.max("end_time").alias("end_time"))
    j = current.select("account_id", "event_window_id", "placement").join(ends, "event_window_id", "left")
    done = j.where(F.col("end_time").isNull() | (F.col("end_time") <= as_of))
    top = top_n_per_key(done, ["account_id"],
                        [F.desc_nulls_last("end_time"), F.asc("event_window_id")], n)
    return top.select("account_id", "position", "event_window_id", "end_time", "placement")


# Region aliases of the tournament filter, after upper-casing and keeping letters.
REGION_ALIASES = {"NAEAST": "NAE", "NAWEST": "NAW", "NACENTRAL": "NAC"}


def normalize_region(region: Column) -> Column:
    """Upper-case letters only, with the long North-America names shortened."""
    r = F.regexp_replace(F.upper(region), "[^A-Z]", "")
    out = r
    for long, short in REGION_ALIASES.items():
        out = F.when(r == long, F.lit(short)).otherwise(out)
    return out


def filter_tournaments(tournaments: DataFrame, windows: DataFrame, regions: list[str] | None = None,
                       text: str | None = None) -> DataFrame:
    """Merged tournaments listed in any of ``regions`` whose name contains
    ``text`` (ignoring case), latest window first.  Empty filters keep all."""
    names = windows.groupBy("event_id").agg(F.first("name").alias("name"),
                                            F.max("begin_time").alias("latest_begin"))
    t = tournaments.join(names, "event_id", "left")
    norm = F.transform(F.coalesce("regions", F.array().cast("array<string>")), normalize_region)
    t = t.withColumn("norm_regions", norm)
    if regions:
        wanted = F.array(*[normalize_region(F.lit(r)) for r in regions])
        t = t.where(F.arrays_overlap("norm_regions", wanted))
    if text:
        t = t.where(F.lower(F.coalesce("name", "event_id")).contains(text.lower()))
    return t.select("event_id", "name", "norm_regions", "window_count", "latest_begin").orderBy(
        F.desc_nulls_last("latest_begin"), "event_id")


def merge_tournament_profiles(live: DataFrame, stored: DataFrame) -> DataFrame:
    """One profile per account from a live and a stored profile.

    When one side has no events the other is taken whole; otherwise best and
    mean placement take the smaller value and every other measure the larger,
    ignoring nulls.
    """
    smaller = {"best_placement", "avg_placement"}
    measures = [c for c in live.columns if c != "account_id"]
    a = live.select("account_id", *[F.col(c).alias(f"l_{c}") for c in measures])
    b = stored.select("account_id", *[F.col(c).alias(f"s_{c}") for c in measures])
    j = a.join(b, "account_id", "full")
    l_none = F.coalesce(F.col("l_events"), F.lit(0)) == 0
    s_none = F.coalesce(F.col("s_events"), F.lit(0)) == 0
    out = []
    for c in measures:
        lc, sc = F.col(f"l_{c}"), F.col(f"s_{c}")
        both = F.least(lc, sc) if c in smaller else F.greatest(lc, sc)
        out.append(F.when(l_none, sc).when(s_none, lc).otherwise(both).alias(c))
    return j.select("account_id", *out)
