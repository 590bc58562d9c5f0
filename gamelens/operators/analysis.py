"""Player analysis: per-mode statistics merged across stat providers, ranked
history by season track, blended classification stats, the S-to-E tier, a
next-season rank forecast and the long per-account report combining them.

Every step is keyed by account.  Per-account inputs are first reduced to a
bounded number of rows (the latest payload per provider and time frame, the
latest rank payload, the latest placements) with map-side pre-aggregation,
so an account that holds a large share of the calls never lands whole in
one task.  Arrays that stay per account (season tracks, a handful of modes)
are bounded by the payload, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from gamelens.functions import jsonx as J
from gamelens.functions.numeric import js_round
from gamelens.operators import players as PL
from gamelens.operators import tournaments as TR
from gamelens.operators.common import latest_per_key, prefer_source, top_n_per_key
from gamelens.session import materialize

# Stat providers by base action, in order of preference when merging.
STAT_PROVIDERS = [("stats", "osirion", 0), ("fortnite-api-stats", "fortnite-api", 1),
                  ("tracker-stats", "tracker-gg", 2)]
# Game modes read from a per-mode breakdown, and the input groups tried in order.
MODES = ["solo", "duo", "trio", "squad", "ltm"]
INPUT_GROUPS = ["all", "keyboardMouse", "gamepad", "touch"]
# Where a rank payload may hold its list of modes, tried in order.
RANK_LIST_PATHS = ["$", "$.modes", "$.ranks", "$.rankings", "$.accountRanks", "$.data.modes",
                   "$.data.ranks", "$.data.rankings", "$.data.accountRanks"]
# Rank names (token match, accents removed) and their value 1-8.
RANK_VALUE_NAMES = [
    (("bronze", "bronce"), 1), (("silver", "plata"), 2), (("gold", "oro"), 3),
    (("platinum", "platino"), 4), (("diamond", "diamante"), 5), (("elite",), 6),
    (("champion", "campeon", "as", "ace"), 7), (("unreal",), 8),
]
# Tier names below Elite, from score 1 upward in steps of three divisions.
SCORE_TIER_NAMES = ["Bronce", "Plata", "Oro", "Platino", "Diamante"]
CURRENT_TRACK = "l3ague"


def _nz(c: Column) -> Column:
    """``c`` unless null or zero (a falsy number in the providers' JavaScript)."""
    return F.when(c != 0, c)


def _or(*cols: Column, default=0.0) -> Column:
    return F.coalesce(*[_nz(c) for c in cols], F.lit(default))


# ---------------------------------------------------------------------------
# Per-mode statistics


def stat_payloads(api_calls: DataFrame) -> DataFrame:
    """The newest successful stats payload per account, time frame and provider."""
    base = F.regexp_replace("action", "-cached$", "")
    provider = F.lit(None).cast("string")
    priority = F.lit(None).cast("int")
    for action, name, rank in reversed(STAT_PROVIDERS):
        provider = F.when(base == action, F.lit(name)).otherwise(provider)
        priority = F.when(base == action, F.lit(rank)).otherwise(priority)
    calls = api_calls.where(base.isin([a for a, _, _ in STAT_PROVIDERS])
                            & (F.col("response_status") == 200))
    calls = J.evaluate_once(calls, ["id", "action", "created_at", "response_body"],
                            _bv=J.parse_object(F.col("response_body")), _pv=F.try_parse_json("parameters"))
    b, p = F.col("_bv"), F.col("_pv")
    rows = calls.select(
        "id", "created_at", "response_body", provider.alias("provider"), priority.alias("priority"),
        F.coalesce(J.vstr(p, "$.accountId"), J.vstr(b, "$.accountId"), J.vstr(b, "$.account_id"))
         .alias("account_id"),
        F.coalesce(F.lower(J.nonblank(J.vstr(p, "$.timeWindow"))), F.lit("lifetime")).alias("timeframe"),
        b.isNotNull().alias("_ok"), J.vstr(b, "$.error").alias("_err"))
    rows = rows.where(F.col("_ok") & F.col("_err").isNull() & F.col("account_id").isNotNull())
    return latest_per_key(rows.drop("_ok", "_err"), ["account_id", "timeframe", "provider"],
                          ["created_at", "id"])


MODE_FIELDS = ["matches", "wins", "kills", "deaths", "kd", "win_rate", "kills_per_match",
               "minutes_played", "score"]


def with_mode_fields(df: DataFrame, v: str) -> DataFrame:
    """Add one mode's counters read from the variant column ``v``.

    Deaths default to matches - wins, kd to kills / deaths, win rate to
    wins / matches and kills per match to kills / matches when a provider
    leaves them out or at zero; without wins, they follow the win rate.
    Fields are derived in stages so each JSON path is read once.
    """
    raw = {"_mp": "matchesPlayed", "_ma": "matches", "_tm": "totalMatches", "_wi": "wins",
           "_wr": "winRate", "_ki": "kills", "_de": "deaths", "_kd": "kd", "_kpm": "killsPerMatch",
           "minutes_played": "minutesPlayed", "score": "score"}
    df = df.select("*", *[J.vnum(F.col(v), f"$.{k}").alias(c) for c, k in raw.items()])
    df = df.withColumns({
        "matches": _or(F.col("_mp"), F.col("_ma"), F.col("_tm")),
        "kills": F.coalesce("_ki", F.lit(0.0)),
        "minutes_played": F.coalesce("minutes_played", F.lit(0.0)),
        "score": F.coalesce("score", F.lit(0.0))})
    df = df.withColumn("wins", F.coalesce(
        F.col("_wi"), F.when(F.col("_wr").isNotNull(), F.round(F.col("matches") * F.col("_wr") / 100.0)),
        F.lit(0.0)))
    df = df.withColumn("deaths", F.coalesce(_nz(F.col("_de")), F.col("matches") - F.col("wins")))
    m, k, d, w = F.col("matches"), F.col("kills"), F.col("deaths"), F.col("wins")
    df = df.withColumns({
        "kd": F.coalesce(_nz(F.col("_kd")), F.when(d > 0, k / d), F.lit(0.0)),
        "win_rate": F.coalesce(_nz(F.col("_wr")), F.when(m > 0, w / m * 100.0), F.lit(0.0)),
        "kills_per_match": F.coalesce(_nz(F.col("_kpm")), F.when(m > 0, k / m), F.lit(0.0))})
    return df.drop("_mp", "_ma", "_tm", "_wi", "_wr", "_ki", "_de", "_kd", "_kpm")


def _first_object(v: Column, paths: list[str]) -> Column:
    found = [F.when(J.vtype(v, p).startswith("OBJECT"), F.try_variant_get(v, p, "variant"))
             for p in paths]
    return F.coalesce(*found)


def _entry(name: str, kind: str, v: Column) -> Column:
    return F.struct(F.lit(name).alias("mode"), F.lit(kind).alias("kind"), v.alias("v"))


def mode_stats(api_calls: DataFrame) -> DataFrame:
    """Per account, time frame and mode: counters from the preferred provider.

    A payload is read in any of three shapes: a per-input-group breakdown
    (``data.stats.all.solo`` ...), a per-mode map (``stats.solo`` or
    ``groupedStats.solo``) with an ``all`` or ``overall`` block, or one flat
    block of lifetime counters, read as mode ``overall``.  Without an overall
    block the modes are summed.  Per account and time frame the first
    provider of ``STAT_PROVIDERS`` that has any mode wins whole.
    """
    key = ["account_id", "timeframe", "provider"]
    pay = stat_payloads(api_calls).select(*key, "priority", "created_at",
                                          J.parse_object(F.col("response_body")).alias("_b"))
    pay = pay.withColumn("_g", _first_object(F.col("_b"), [f"$.data.stats.{g}" for g in INPUT_GROUPS]))
    pay = pay.withColumn("_k", F.coalesce(_first_object(F.col("_b"), ["$.groupedStats", "$.stats"]),
                                          F.col("_b")))
    g, k = F.col("_g"), F.col("_k")
    grouped = F.array(*[_entry(m, "mode", F.try_variant_get(g, f"$.{m}", "variant")) for m in MODES],
                      _entry("overall", "explicit", F.try_variant_get(g, "$.overall", "variant")))
    blocked = F.array(*[_entry(m, "mode", F.try_variant_get(k, f"$.{m}", "variant"))
                        for m in MODES if m != "ltm"],
                      _entry("overall", "explicit", _first_object(k, ["$.all", "$.overall"])),
                      _entry("overall", "flat", k))
    entries = pay.select(*key, "priority", "created_at",
                         F.explode(F.when(g.isNotNull(), grouped).otherwise(blocked)).alias("e"))
    entries = entries.select(*key, "priority", "created_at", "e.mode", "e.kind", "e.v")
    rows = with_mode_fields(entries, "v").drop("v").where(F.col("matches") > 0)
    modes = rows.where(F.col("kind") == "mode")
    summed = modes.groupBy(*key, "priority", "created_at").agg(
        *[F.sum(c).alias(c) for c in ("matches", "wins", "kills", "score", "minutes_played")])
    sd = F.col("matches") - F.col("wins")
    summed = summed.select(
        *key, "priority", "created_at", F.lit("overall").alias("mode"), F.lit("summed").alias("kind"),
        "matches", "wins", "kills", sd.alias("deaths"),
        F.when(sd > 0, F.col("kills") / sd).otherwise(0.0).alias("kd"),
        (F.col("wins") / F.col("matches") * 100.0).alias("win_rate"),
        (F.col("kills") / F.col("matches")).alias("kills_per_match"), "minutes_played", "score")
    overall = rows.where(F.col("kind") != "mode").unionByName(summed)
    # Each payload has at most three overall candidates: explicit, flat, summed.
    rank = F.when(F.col("kind") == "explicit", 0).when(F.col("kind") == "flat", 1).otherwise(2)
    overall = latest_per_key(overall.withColumn("_r", rank), key, ["_r"], earliest=True).drop("_r")
    both = modes.unionByName(overall.select(*modes.columns))
    # At most one payload per provider and time frame remains per account.
    chosen = prefer_source(both, ["account_id", "timeframe"], "priority")
    return chosen.select(
        "account_id", "timeframe", "mode", "provider",
        *[F.col(c).cast("long").alias(c) for c in ("matches", "wins", "kills", "deaths")],
        "kd", "win_rate", "kills_per_match", "minutes_played", "score",
        F.col("created_at").alias("captured_at"))


# ---------------------------------------------------------------------------
# Ranked history


def rank_value(name: Column) -> Column:
    """Rank value 1 (bronze) to 8 (unreal) of a rank name; 0 when unknown."""
    norm = F.translate(F.lower(F.trim(name)), PL._ACCENTED, PL._PLAIN)
    out = F.lit(0)
    for names, value in reversed(RANK_VALUE_NAMES):
        out = F.when(norm.rlike(r"\b(" + "|".join(names) + r")\b"), F.lit(value)).otherwise(out)
    return F.when(name.isNull(), F.lit(0)).otherwise(out)


def rank_score(name: Column, progress: Column) -> Column:
    """Score 1-18 of a rank name and progress; 0 when the name is unknown."""
    _, score = PL.rank_tier_score(name, progress)
    return F.coalesce(score, F.lit(0.0))


def score_to_rank_name(score: Column) -> Column:
    """The rank name of a score, clamped to 1-18."""
    s = F.greatest(F.lit(1.0), F.least(F.lit(18.0), score))
    idx = F.floor(s - 1)
    tier = F.try_element_at(F.array(*[F.lit(n) for n in SCORE_TIER_NAMES]),
                        (F.floor(idx / 3) + 1).cast("int"))
    division = F.try_element_at(F.array(F.lit("I"), F.lit("II"), F.lit("III")), (idx % 3 + 1).cast("int"))
    return (F.when(score.isNull(), F.lit(None))
            .when(s >= 18, "Unreal").when(s >= 17, "Campeon").when(s >= 16, "Elite")
            .otherwise(F.concat_ws(" ", F.coalesce(tier, F.lit("Bronce")), division)))


def _division_name(v: Column) -> Column:
    as_text = J.nonblank(F.when(J.vtype(v) == "STRING", F.try_variant_get(v, "$", "string")))
    return F.coalesce(as_text, J.first_nonblank(J.vstr(v, "$.divisionName"), J.vstr(v, "$.name"),
                                                J.vstr(v, "$.displayName")))


def _priority(category: str, rt: Column, track: Column) -> Column:
    combined = F.lower(F.concat_ws(" ", rt, track))
    reload = combined.rlike("blastberry|reload")
    side = combined.rlike("delmar|feral|squareclub|figment|sparks")
    if category == "reload":
        return (F.when(~reload, F.lit(None))
                .when(rt.isin("ranked-blastberry-combined", "ranked-reload-combined"), 0)
                .when(rt.contains("blastberry") | rt.contains("reload"), 1).otherwise(2))
    return (F.when(reload | side, F.lit(None))
            .when(rt == "ranked-br-combined", 0).when(rt == "ranked-br", 1)
            .when(rt == "ranked-zb-combined", 2).when(rt == "ranked-zb", 3)
            .when(rt.contains("br") | rt.contains("zb"), 4)
            .when(rt.startswith("ranked-"), 5))


def season_label(track: Column) -> Column:
    num = F.regexp_extract(track, r"(\d+)", 1)
    n = F.when(num != "", num.try_cast("long"))
    cleaned = F.trim(F.regexp_replace(F.regexp_replace(F.regexp_replace(
        track, r"(?i)ranked[-_]?br[-_]?", ""), r"(?i)combined", ""), r"(?i)blastberry", "Reload "))
    return (F.when(F.lower(track) == CURRENT_TRACK, F.lit("Actual"))
            .when(n.isNull(), F.when(cleaned != "", cleaned).otherwise(track))
            .when(n > 20, F.concat(F.lit("Temp. "), n.cast("string")))
            .otherwise(F.concat(F.lit("Temp. "), (n + 1).cast("string"))))


def latest_rank_payloads(snapshots: DataFrame) -> DataFrame:
    """Each account's newest snapshot that carries rank data."""
    rows = snapshots.where(F.col("account_id").isNotNull() & F.col("ranked_data").isNotNull()).select(
        "account_id", "captured_at", "ranked_data")
    return latest_per_key(rows, ["account_id"], ["captured_at", "ranked_data"])


def ranked_history(snapshots: DataFrame) -> DataFrame:
    """Season tracks of each account's newest rank payload, for ``br`` and ``reload``.

    Per track the entry of best priority wins (the first on a tie).  Rows are
    numbered per account and category: the current track last, then by the
    number in the track id, update time and id.
    """
    pay = latest_rank_payloads(snapshots)
    v = F.try_parse_json(F.trim("ranked_data"))
    lists = [F.filter(J.varray(v, p), lambda e: J.vtype(e).startswith("OBJECT")) for p in RANK_LIST_PATHS]
    modes = F.coalesce(*[F.when(F.size(a) > 0, a) for a in lists])
    ex = pay.select("account_id", "captured_at", F.posexplode(modes).alias("pos", "m"))
    rt = F.lower(F.coalesce(J.nonblank(J.vstr("m", "$.rankingType")), F.lit("")))
    track = F.coalesce(J.nonblank(J.vstr("m", "$.rankingTrackId")), J.nonblank(J.vstr("m", "$.trackId")),
                       F.lit("unknown"))
    cur = F.coalesce(_division_name(F.try_variant_get("m", "$.currentDivision", "variant")), F.lit(""))
    high = F.coalesce(_division_name(F.try_variant_get("m", "$.highestDivision", "variant")), F.lit(""))
    base = ex.select("account_id", "captured_at", "pos", "m", rt.alias("ranking_type_lc"),
                     track.alias("track_id"), cur.alias("current_name"), high.alias("highest_name"),
                     J.nonblank(J.vstr("m", "$.rankingType")).alias("ranking_type"))
    parts = []
    for category in ("br", "reload"):
        pr = _priority(category, F.col("ranking_type_lc"), F.col("track_id"))
        parts.append(base.withColumn("category", F.lit(category)).withColumn("priority", pr)
                     .where(F.col("priority").isNotNull()
                            & ((F.col("current_name") != "") | (F.col("highest_name") != ""))))
    cand = parts[0].unionByName(parts[1])
    best = latest_per_key(cand, ["account_id", "category", "track_id"], ["priority", "pos"],
                          earliest=True)
    m = F.col("m")
    first_progress = F.coalesce(*[F.when(J.vnum(m, f"$.{k}") >= 0, J.vnum(m, f"$.{k}"))
                                  for k in ("promotionProgress", "currentProgress", "progress",
                                            "percentage")], F.lit(0.0))
    highest = F.when(F.col("highest_name") != "", F.col("highest_name")).otherwise(F.col("current_name"))
    high_progress = F.when((F.col("highest_name") != "") & (F.col("highest_name") == F.col("current_name")),
                           first_progress).otherwise(F.lit(100.0))
    updated = J.vstr(m, "$.lastUpdatedAt")
    upd_num = F.coalesce(J.vnum(m, "$.lastUpdatedAt"),
                         F.unix_millis(F.try_to_timestamp(updated)).cast("double"), F.lit(0.0))
    num = F.regexp_extract("track_id", r"(\d+)", 1)
    out = best.select(
        "account_id", "category", "track_id", season_label(F.col("track_id")).alias("season_label"),
        F.coalesce("ranking_type", F.lit("")).alias("ranking_type"), updated.alias("last_updated_at"),
        F.col("current_name").alias("current_rank"), highest.alias("highest_rank"),
        F.coalesce(_nz(J.vnum(m, "$.promotionProgress")), F.lit(0.0)).alias("progress"),
        J.vnum(m, "$.currentPlayerRanking").try_cast("long").alias("global_ranking"),
        rank_value(F.col("current_name")).alias("rank_value"),
        rank_value(highest).alias("highest_rank_value"),
        rank_score(F.col("current_name"), first_progress).alias("rank_score"),
        rank_score(highest, high_progress).alias("highest_rank_score"),
        (F.lower("track_id") == CURRENT_TRACK).alias("_cur"),
        F.when(num != "", num.try_cast("long")).alias("_num"), upd_num.alias("_upd"), "captured_at")
    # A payload lists a bounded number of tracks, so this window is small per account.
    w = Window.partitionBy("account_id", "category").orderBy(
        "_cur", F.asc_nulls_last("_num"), "_upd", "track_id")
    return out.withColumn("seq", F.row_number().over(w).cast("int")).drop("_cur", "_num", "_upd")


def rank_forecast(history: DataFrame, category: str = "br") -> DataFrame:
    """Next-season rank score per account from its ranked history.

    Over positive season values: next = last + 0.65 * slope + 0.35 * mean of
    up to four last differences, clamped to 1-18; confidence from the mean
    absolute residual of the line.  Means are rounded to 2 decimals.  One
    season carries forward with low confidence.
    """
    score = F.coalesce(*[F.when(F.col(c) != 0, F.col(c).cast("double")) for c in
                         ("highest_rank_score", "rank_score", "highest_rank_value", "rank_value")])
    seasons = history.where(F.col("category") == category).select("account_id", "seq", score.alias("score"))
    account = Window.partitionBy("account_id")
    in_order = account.orderBy("seq")
    line = (seasons.where("score > 0")
            .select("account_id", "score", (F.row_number().over(in_order) - 1).alias("x"),
                    (F.col("score") - F.lag("score").over(in_order)).alias("change"))
            .select("*", F.count("*").over(account).alias("n"), F.regr_slope("score", "x").over(account).alias("slope"),
                    js_round(F.avg("score").over(account), 2).alias("mid_score"),
                    js_round(F.avg("x").over(account), 2).alias("mid_x")))
    off_line = F.abs(F.col("score") - F.col("mid_score") - F.col("slope") * (F.col("x") - F.col("mid_x")))
    fitted = line.groupBy("account_id").agg(
        F.count("*").cast("int").alias("ranked_seasons"), F.max("slope").alias("slope"),
        F.max_by("score", "x").alias("last_score"), js_round(F.avg(off_line), 2).alias("error"),
        js_round(F.avg(F.when(F.col("x") >= F.col("n") - 4, F.col("change"))), 2).alias("recent"))
    moving, single = F.col("ranked_seasons") >= 2, (F.col("seasons") == 1) & (F.col("ranked_seasons") == 1)
    blended = F.when(moving, 0.65 * F.col("slope") + 0.35 * F.col("recent"))
    predicted = F.when(moving | single, F.greatest(F.lit(1.0), F.least(
        F.lit(18.0), F.col("last_score") + F.coalesce(blended, F.lit(0.0)))))
    return (seasons.groupBy("account_id").agg(F.count("*").alias("seasons")).join(fitted, "account_id", "left")
            .fillna(0, ["ranked_seasons"])
            .select("account_id", "ranked_seasons", F.when(moving, F.col("slope")).alias("slope"),
                    blended.alias("blended_slope"),
                    F.when(moving | single, F.col("last_score")).alias("last_score"),
                    predicted.alias("predicted_score"), score_to_rank_name(predicted).alias("predicted_rank"),
                    F.when((F.col("ranked_seasons") >= 4) & (F.col("error") < 0.75), "alta")
                    .when((F.col("ranked_seasons") >= 3) & (F.col("error") < 1.5), "media")
                    .otherwise("baja").alias("confidence"),
                    F.when(single, "hold").when(~moving, "insufficient").when(blended > 0.35, "rising")
                    .when(blended < -0.35, "falling").otherwise("stable").alias("direction")))


# ---------------------------------------------------------------------------
# Blended stats and tier


def _lifetime_and_season(snapshots: DataFrame) -> DataFrame:
    """Lifetime block and newest past season of each account's newest stats snapshot."""
    s = snapshots.where(F.col("account_id").isNotNull() & F.col("stats").isNotNull()).select(
        "account_id", "captured_at", "stats")
    latest = latest_per_key(s, ["account_id"], ["captured_at", "stats"])
    v = latest.select("account_id", J.parse_object(F.col("stats")).alias("_v"))
    v = v.select("account_id", F.coalesce(_first_object(F.col("_v"), ["$.stats"]), F.col("_v")).alias("_life"),
                 F.try_element_at(J.varray("_v", "$.pastSeasons"), F.lit(-1)).alias("_last"))
    v = v.withColumn("_season", F.try_variant_get("_last", "$.stats", "variant"))
    life = with_mode_fields(v.select("account_id", "_life"), "_life")
    season = with_mode_fields(v.where(F.col("_last").isNotNull()).select("account_id", "_season"),
                              "_season")
    return (life.select("account_id", F.struct(*MODE_FIELDS).alias("life"))
            .join(season.select("account_id", F.struct(*MODE_FIELDS).alias("season")),
                  "account_id", "left"))


def blend_stats(snapshots: DataFrame) -> DataFrame:
    """Weighted kd, win rate and kills per match of lifetime and season stats.

    The season weighs 0.7 from 100 season matches, 0.6 from 50, 0.45 from
    10; below 10 the lifetime alone counts, and the season alone when there
    is no lifetime.
    """
    ls = _lifetime_and_season(snapshots)
    lm, sm = F.col("life.matches"), F.coalesce(F.col("season.matches"), F.lit(0.0))
    has_life = F.col("life").isNotNull() & (lm > 0)
    has_season = F.col("season").isNotNull()
    w = F.when(sm >= 100, 0.7).when(sm >= 50, 0.6).otherwise(0.45)

    def pick(field):
        s, li = F.coalesce(F.col(f"season.{field}"), F.lit(0.0)), F.col(f"life.{field}")
        return (F.when(~has_life & ~has_season, 0.0).when(~has_life, s)
                .when(~has_season | (sm < 10), li).otherwise(s * w + li * (1 - w)))
    source = (F.when(~has_life & ~has_season, "none").when(~has_life, "season")
              .when(~has_season | (sm < 10), "lifetime").otherwise("blended"))
    matches = (F.when(~has_life & ~has_season, 0.0).when(~has_life, sm)
               .when(~has_season | (sm < 10), lm).otherwise(sm))
    return ls.select("account_id", pick("kd").alias("kd"), pick("win_rate").alias("win_rate"),
                     pick("kills_per_match").alias("kills_per_match"),
                     matches.cast("long").alias("matches"), source.alias("stats_source"),
                     F.col("life.matches").cast("long").alias("lifetime_matches"),
                     sm.cast("long").alias("season_matches"))


def _rank_summary(history: DataFrame) -> DataFrame:
    """Latest battle-royale track and best rank value per account."""
    br = history.where(F.col("category") == "br")
    return br.groupBy("account_id").agg(
        F.max_by(F.struct("rank_value", "global_ranking", "current_rank"), "seq").alias("_last"),
        F.max(F.greatest("highest_rank_value", "rank_value")).alias("_best")).select(
        "account_id", F.greatest(F.col("_last.rank_value"), F.col("_best")).alias("rank_bonus"),
        F.col("_last.global_ranking").alias("global_ranking"),
        F.col("_last.current_rank").alias("current_rank"))


def player_tier(snapshots: DataFrame, placements: DataFrame) -> DataFrame:
    """Tier S to E (value 5 to 0) per account; the first rule that holds wins.

    Tournament history decides first (score, best placement, top counts or
    a top-1,000 unreal ladder position), then the ladder, then blended
    public stats combined with the best rank.
    """
    return tier_from(blend_stats(snapshots), ranked_history(snapshots),
                     TR.tournament_profile(TR.upsert_placements(placements)))


def tier_from(blended: DataFrame, history: DataFrame, profile: DataFrame) -> DataFrame:
    """The tier rules over already computed blended stats, ranked history and profile."""
    ranks = _rank_summary(history)
    accounts = (blended.select("account_id").unionByName(ranks.select("account_id"))
                .unionByName(profile.select("account_id")).distinct())
    t = (accounts.join(blended, "account_id", "left").join(ranks, "account_id", "left")
         .join(profile, "account_id", "left"))
    kd, wr = F.coalesce("kd", F.lit(0.0)), F.coalesce("win_rate", F.lit(0.0))
    kpm = F.coalesce("kills_per_match", F.lit(0.0))
    rb = F.coalesce("rank_bonus", F.lit(0))
    gr = F.when(F.col("global_ranking") > 0, F.col("global_ranking"))
    best = F.col("best_placement")
    score = F.coalesce("profile_score", F.lit(0.0))

    def top(n):
        return F.coalesce(F.col(f"top_{n}"), F.lit(0))
    rules = [
        ((score >= 88) | (best <= 10) | (top(25) >= 2) | (top(100) >= 5) | ((rb >= 8) & (gr <= 1000)),
         5, "tournament_elite"),
        ((score >= 66) | (best <= 100) | (top(500) >= 4) | (gr <= 5000), 4, "tournament_or_ladder"),
        ((rb >= 8) & (gr <= 10000), 4, "unreal_ladder"),
        ((kd >= 8) & (wr >= 30), 5, "stats_elite"),
        ((kd >= 4) & (wr >= 15), 4, "stats_competitive"),
        (((kd >= 2) & (wr >= 7)) | ((score >= 36) & (top(1000) >= 2)) | ((rb >= 6) & (kpm >= 2)),
         3, "advanced"),
        ((kd >= 1) & (wr >= 2.5), 2, "stats_intermediate"),
        (kd >= 0.5, 1, "stats_casual"),
    ]
    value = F.lit(0)
    reason = F.lit("stats_beginner")
    for cond, v, why in reversed(rules):
        hit = F.coalesce(cond, F.lit(False))
        value = F.when(hit, F.lit(v)).otherwise(value)
        reason = F.when(hit, F.lit(why)).otherwise(reason)
    tiers = F.array(*[F.lit(x) for x in ["E", "D", "C", "B", "A", "S"]])
    levels = F.array(*[F.lit(x) for x in ["Principiante", "Casual", "Intermedio", "Avanzado",
                                          "Competitivo", "Elite / Pro"]])
    return t.select(
        "account_id", F.try_element_at(tiers, value + 1).alias("tier"), value.cast("int").alias("tier_value"),
        F.try_element_at(levels, value + 1).alias("level"), reason.alias("reason"),
        kd.alias("kd"), wr.alias("win_rate"), kpm.alias("kills_per_match"),
        F.coalesce("stats_source", F.lit("none")).alias("stats_source"),
        rb.cast("int").alias("rank_bonus"), F.col("global_ranking"),
        F.coalesce("events", F.lit(0)).cast("long").alias("tournament_events"),
        best.alias("best_placement"), score.alias("profile_score"))


# ---------------------------------------------------------------------------
# Long report


def _long(df: DataFrame, section: str, period: Column, metrics: list[str],
          text: Column | None = None) -> DataFrame:
    """Unpivot ``metrics`` of ``df`` into (account, section, metric, period, value, text)."""
    items = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                      for m in metrics])
    t = text if text is not None else F.lit(None).cast("string")
    return df.select("account_id", F.lit(section).alias("section"), period.cast("string").alias("period"),
                     t.alias("text"), F.inline(items)).select(
        "account_id", "section", "metric", "period", "value", "text")


def player_report(snapshots: DataFrame, placements: DataFrame, api_calls: DataFrame) -> DataFrame:
    """One long table per account: everything the player analysis shows.

    Sections: ``mode`` (kd, win rate and matches per mode and time frame),
    ``rank_br`` and ``rank_reload`` (per season track), ``snapshot`` (all
    kd and win-rate points with deltas), ``season``
    (per past season with deltas; the first copy of a (metric, season) wins),
    ``tier``, ``tournament`` (profile), ``placement`` (all
    windows played), ``forecast`` (season, snapshot and rank forecasts)
    and ``trend`` (the snapshot trend as text).
    """
    parts = []
    modes = mode_stats(api_calls)
    parts.append(_long(modes.withColumn("metric_mode", F.col("mode")), "mode",
                       F.concat_ws(":", "timeframe", "mode"), ["kd", "win_rate", "matches", "kills"],
                       F.col("provider")))
    # Ranked history and the tournament profile feed several sections and the tier.
    hist = materialize(ranked_history(snapshots))
    current = TR.upsert_placements(placements)
    profile = materialize(TR.tournament_profile(current))
    for cat in ("br", "reload"):
        parts.append(_long(hist.where(F.col("category") == cat), f"rank_{cat}", F.col("season_label"),
                           ["rank_value", "rank_score", "highest_rank_score", "global_ranking"],
                           F.col("current_rank")))
    snaps = PL.snapshot_deltas(snapshots)
    parts.append(_long(snaps, "snapshot", F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"),
                       ["kd", "win_rate", "kd_delta", "win_rate_delta"]))
    seasons = PL.season_deltas(snapshots).withColumn(
        "period", F.coalesce("season_name", F.col("season_index").cast("string")))
    first_copy = latest_per_key(seasons, ["account_id", "period"], ["season_index"], earliest=True)
    parts.append(_long(first_copy, "season", F.col("period"),
                       ["kd", "win_rate", "matches", "kd_delta", "win_rate_delta"]))
    tier = tier_from(blend_stats(snapshots), hist, profile)
    parts.append(_long(tier, "tier", F.lit(None), ["tier_value", "kd", "win_rate", "kills_per_match"],
                       F.concat_ws(":", "tier", "reason")))
    parts.append(_long(profile, "tournament", F.lit(None),
                       ["events", "best_placement", "avg_placement", "top_10", "top_25", "top_100",
                        "top_500", "top_1000", "avg_points", "profile_score"]))
    parts.append(_long(current, "placement", F.col("event_window_id"),
                       ["placement", "points", "eliminations"], F.col("event_id")))
    sf = PL.season_forecast(snapshots)
    parts.append(_long(sf.withColumnRenamed("predicted_kd", "next_kd")
                       .withColumnRenamed("predicted_win_rate", "next_win_rate"),
                       "forecast", F.lit("next_season"), ["next_kd", "next_win_rate"]))
    snap_fc = PL.snapshot_forecast(snapshots)
    parts.append(_long(snap_fc, "forecast", F.lit("next_snapshot"), ["next_kd", "next_win_rate"]))
    rf = rank_forecast(hist)
    parts.append(_long(rf, "forecast", F.lit("next_rank"), ["predicted_score"],
                       F.concat_ws(":", "predicted_rank", "confidence")))
    parts.append(_long(snap_fc, "trend", F.lit("snapshots"), ["points"], F.col("trend")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
