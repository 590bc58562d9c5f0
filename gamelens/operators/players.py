"""Player progress: snapshots from stat calls, the player dimension, season
series and forecasts, snapshot series, rank scores and tiers.

Season series come from one snapshot's ``pastSeasons`` array, so their
per-season arithmetic (deltas against the previous season) is done with
array functions on that row: no window or shuffle is needed.  Per-account
aggregates are grouped aggregates, which Spark pre-aggregates per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from gamelens.functions import jsonx as J
from gamelens.operators.common import latest_per_key
from gamelens.operators.sequence import with_previous

STATS_ACTIONS = ["stats", "tracker-stats"]
RANK_ACTIONS = ["ranked-current"]
SNAPSHOT_ACTIONS = (STATS_ACTIONS + RANK_ACTIONS
                    + [a + "-cached" for a in STATS_ACTIONS + RANK_ACTIONS])

# Rank names (English and Spanish, accents removed), their tier 1-8 and base score.
RANK_TIERS = [
    (("bronze", "bronce"), 1, 1.0),
    (("silver", "plata"), 2, 4.0),
    (("gold", "oro"), 3, 7.0),
    (("platinum", "platino"), 4, 10.0),
    (("diamond", "diamante"), 5, 13.0),
    (("elite",), 6, 16.0),
    (("champion", "campeon"), 7, 17.0),
    (("unreal", "irreal"), 8, 18.0),
]
_ACCENTED = "áéíóúàèìòùäëïöüâêîôûñ"
_PLAIN = "aeiouaeiouaeiouaeioun"
UNDER_THREE_SEASONS = "Nivel Inicial (Pocos datos)"
SEASON_LABELS = ["Casual", "Intermedio", "Competitivo"]


def parsed_stats(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn("_s", J.parse_object(F.col("stats")))


def current_rank(captures: DataFrame) -> DataFrame:
    """Each account's rank from its latest capture, with a display label.

    Of the modes with a division, combined battle royale comes first, then
    single battle royale, combined and single zero build, then any other.
    """
    order = ("ranked-br-combined", "ranked-br", "ranked-zb-combined", "ranked-zb")
    latest = captures.groupBy("account_id").agg(
        F.max_by(F.struct("modes", "captured_at"), F.struct("captured_at", "capture_id")).alias("c"))
    place = F.transform("c.modes", lambda m, i: F.struct(
        F.when(F.coalesce(F.trim(m["current_division"]), F.lit("")) == "", len(order) + 1)
        .otherwise(F.coalesce(*[F.when(m["ranking_type"] == t, k) for k, t in enumerate(order)], F.lit(len(order))))
        .alias("k"), i.alias("i")))
    best = latest.select("account_id", "c.captured_at", F.array_min(place).alias("b"), "c.modes").withColumn(
        "m", F.try_element_at("modes", (F.col("b.i") + 1)))
    division, progress = F.col("m.current_division"), F.col("m.promotion_progress")
    label = (F.when(F.coalesce(F.trim(division), F.lit("")) == "", "sin rank")
             .when((F.lower(F.trim(division)) == "unreal") & F.col("m.current_player_ranking").isNotNull(),
                   F.concat(F.lit("unreal #"), F.col("m.current_player_ranking")))
             .when(progress == F.floor(progress), F.concat(division, F.lit(" ("), F.floor(progress), F.lit("%)")))
             .otherwise(division))
    return best.select("account_id", "m.ranking_type", "m.ranking_track_id", "m.current_division", "m.highest_division",
                       "m.promotion_progress", "m.current_player_ranking", label.alias("label"), "captured_at")


def extract_player_snapshots(api_calls: DataFrame) -> DataFrame:
    """Player snapshot rows from successful stats and rank calls."""
    calls = api_calls.where(F.col("action").isin(SNAPSHOT_ACTIONS) & (F.col("response_status") == 200))
    body = J.parse_object(F.col("response_body"), unwrap_string=False)
    params = F.try_parse_json("parameters")
    c = J.evaluate_once(calls, ["id", "action", "created_at"], _b=body, _p=params).where(
        F.col("_b").isNotNull())
    account = F.coalesce(J.vstr("_p", "$.accountId"), J.vstr("_b", "$.accountId"),
                         J.vstr("_b", "$.account_id"))
    name = F.coalesce(J.vstr("_p", "$.displayName"), J.vstr("_b", "$.displayName"),
                      J.vstr("_b", "$.display_name"))
    is_rank = F.regexp_replace("action", "-cached$", "") == "ranked-current"
    return c.select(
        "id", account.alias("account_id"), name.alias("display_name"),
        F.coalesce(J.vstr("_p", "$.platform"), F.lit("epic")).alias("platform"),
        F.when(~is_rank, F.to_json("_b")).alias("stats"),
        F.when(is_rank, F.to_json("_b")).alias("ranked_data"),
        F.col("created_at").alias("captured_at"),
    ).where(F.col("account_id").isNotNull() | F.col("display_name").isNotNull())


def _player_agg(snapshots: DataFrame) -> DataFrame:
    return snapshots.groupBy("account_id").agg(
        F.max("display_name").alias("display_name"), F.max("platform").alias("platform"),
        F.min("captured_at").alias("first_seen"), F.max("captured_at").alias("last_seen"),
        F.count(F.lit(1)).alias("snapshot_count"))


def dim_player(snapshots: DataFrame) -> DataFrame:
    """One row per tracked account: lexical-maximum name and platform, sightings."""
    return _player_agg(snapshots.where(F.col("account_id").isNotNull()))


def most_tracked_players(snapshots: DataFrame, n: int = 20) -> DataFrame:
    return (_player_agg(snapshots)
            .orderBy(F.desc("snapshot_count"), F.asc_nulls_last("account_id")).limit(n))


def _n0(v, path: str) -> Column:
    return F.coalesce(J.vnum(v, path), F.lit(0.0))


def season_series(snapshots: DataFrame) -> DataFrame:
    """Season rows of each account's newest snapshot that lists past seasons."""
    seasons = J.varray(J.parse_object(F.col("stats")), "$.pastSeasons")
    s = J.evaluate_once(snapshots.where(F.col("account_id").isNotNull()),
                        ["account_id", "captured_at", "stats"], _seasons=seasons).where(
        F.size("_seasons") > 0)
    latest = latest_per_key(s, ["account_id"], ["captured_at", "stats"])
    per = F.transform("_seasons", lambda e, i: F.struct(
        i.alias("season_index"),
        J.vstr(e, "$.seasonName").alias("season_name"),
        _n0(e, "$.stats.kd").alias("kd"),
        _n0(e, "$.stats.winRate").alias("win_rate"),
        _n0(e, "$.stats.matches").try_cast("long").alias("matches")))
    with_prev = F.transform(per, lambda e, i: F.struct(
        e.alias("cur"), F.when(i > 0, per[i - 1]).alias("prev"),
        (F.size(per) - 1 == i).alias("is_last")))
    return latest.select("account_id", F.explode(with_prev).alias("r")).select(
        "account_id", F.col("r.cur.season_index").cast("int").alias("season_index"),
        F.col("r.cur.season_name").alias("season_name"), F.col("r.cur.kd").alias("kd"),
        F.col("r.cur.win_rate").alias("win_rate"), F.col("r.cur.matches").alias("matches"),
        F.col("r.prev.kd").alias("_prev_kd"), F.col("r.prev.win_rate").alias("_prev_wr"),
        F.col("r.is_last").alias("_is_last"))


def season_deltas(snapshots: DataFrame) -> DataFrame:
    s = season_series(snapshots)
    return s.select(
        "account_id", "season_index", "season_name", "kd", "win_rate", "matches",
        F.coalesce(F.round(F.col("kd") - F.col("_prev_kd"), 4), F.lit(0.0)).alias("kd_delta"),
        F.coalesce(F.round(F.col("win_rate") - F.col("_prev_wr"), 4), F.lit(0.0)).alias("win_rate_delta"),
        F.lit(0).cast("long").alias("matches_delta"))


def _trend_code(kd_slope: Column, wr_slope: Column, up: tuple, slight: tuple) -> Column:
    return (F.when((kd_slope > up[0]) & (wr_slope > up[1]), 2)
            .when((kd_slope < -up[0]) & (wr_slope < -up[1]), -2)
            .when((kd_slope > slight[0]) | (wr_slope > slight[1]), 1)
            .when((kd_slope < -slight[0]) | (wr_slope < -slight[1]), -1)
            .otherwise(0))


def season_forecast(snapshots: DataFrame) -> DataFrame:
    """Linear trend over past seasons, evaluated one season ahead."""
    s = season_series(snapshots)
    x = F.col("season_index").cast("double")
    agg = s.groupBy("account_id").agg(
        F.count(F.lit(1)).cast("int").alias("seasons"),
        F.regr_slope("kd", x).alias("kd_slope"), F.regr_intercept("kd", x).alias("_kd_b"),
        F.regr_slope("win_rate", x).alias("wr_slope"), F.regr_intercept("win_rate", x).alias("_wr_b"),
        F.max_by("kd", "season_index").alias("_last_kd"),
        F.max_by("win_rate", "season_index").alias("_last_wr"))
    agg = agg.where(F.col("seasons") >= 2)
    kd = F.greatest(F.lit(0.0), F.col("_kd_b") + F.col("kd_slope") * F.col("seasons"))
    wr = F.greatest(F.lit(0.0), F.least(F.lit(100.0), F.col("_wr_b") + F.col("wr_slope") * F.col("seasons")))
    return agg.select(
        "account_id", "seasons", "kd_slope", "wr_slope",
        F.round(kd, 4).alias("predicted_kd"), F.round(wr, 4).alias("predicted_win_rate"),
        _trend_code(F.col("kd_slope"), F.col("wr_slope"), (0.01, 0.01), (0.01, 0.01))
         .cast("int").alias("trend"),
        F.round(kd - F.col("_last_kd"), 4).alias("kd_change"),
        F.round(wr - F.col("_last_wr"), 4).alias("wr_change"))


def season_skill_clusters(snapshots: DataFrame, n_starts: int = 10, seed: int = 42) -> DataFrame:
    """Per-account k-means of seasons, read off the latest season's cluster.

    Season series are bounded by one snapshot's array, so an account's model
    is fitted inside one task.  The series and the fitted assignments are
    read by several branches, so each is materialised once.
    """
    from gamelens.operators import clustering as C
    from gamelens.session import materialize

    s = materialize(season_series(snapshots))
    counts = s.groupBy("account_id").agg(F.count(F.lit(1)).cast("int").alias("seasons"))
    big = s.join(counts.where(F.col("seasons") >= 3), "account_id")
    z = C.standardize(big, ["account_id"], ["kd", "win_rate", "matches"], eps=1e-6,
                      zero_scale_to_one=False)
    assign = materialize(C.kmeans(z.withColumn("_pid", F.col("season_index")), ["account_id"], "_pid",
                                  ["z_kd", "z_win_rate", "z_matches"], k=3, n_starts=n_starts,
                                  seed=seed))
    labelled = big.join(assign.withColumnRenamed("_pid", "season_index"),
                        ["account_id", "season_index"])
    means = labelled.groupBy("account_id", "cluster").agg(F.avg("kd").alias("_kd"))
    # At most three clusters per account reach this window.
    ranked = means.withColumn("skill_level", (F.row_number().over(
        Window.partitionBy("account_id").orderBy("_kd", "cluster")) - 1).cast("int"))
    last = labelled.where("_is_last").select("account_id", "cluster")
    names = F.array(*[F.lit(x) for x in SEASON_LABELS])
    clustered = last.join(ranked, ["account_id", "cluster"]).join(counts, "account_id").select(
        "account_id", "seasons", "skill_level", F.get(names, F.col("skill_level")).alias("skill_label"))
    few = counts.where(F.col("seasons") < 3).select(
        "account_id", "seasons", F.lit(0).alias("skill_level"),
        F.lit(UNDER_THREE_SEASONS).alias("skill_label"))
    return clustered.unionByName(few)


def _lifetime_kd_wr(v) -> tuple[Column, Column]:
    kd = F.coalesce(J.vnum(v, "$.stats.kd"), J.vnum(v, "$.kd"))
    wr = F.coalesce(J.vnum(v, "$.stats.winRate"), J.vnum(v, "$.winRate"))
    return kd, wr


def snapshot_series(snapshots: DataFrame) -> DataFrame:
    """kd and win-rate points per account, exact repeats once, numbered by time."""
    s = J.evaluate_once(snapshots.where(F.col("account_id").isNotNull()),
                        ["account_id", "captured_at", "stats"],
                        _s=J.parse_object(F.col("stats"))).where(F.col("_s").isNotNull())
    kd, wr = _lifetime_kd_wr(F.col("_s"))
    pts = (s.select("account_id", "captured_at", "stats", kd.alias("kd"), wr.alias("win_rate"))
           .where(F.col("kd").isNotNull() | F.col("win_rate").isNotNull())
           .dropDuplicates(["account_id", "captured_at", "stats"]))
    return with_previous(pts, ["account_id"], ["captured_at", "stats"], ["kd", "win_rate"])


def snapshot_deltas(snapshots: DataFrame) -> DataFrame:
    s = snapshot_series(snapshots)
    def delta(c):
        return F.when(F.col("seq") == 1, F.coalesce(F.col(c), F.lit(0.0))).otherwise(
            F.coalesce(F.col(c), F.lit(0.0)) - F.coalesce(F.col(f"prev_{c}"), F.lit(0.0)))
    return s.select("account_id", "seq", "captured_at", "kd", "win_rate",
                    delta("kd").alias("kd_delta"), delta("win_rate").alias("win_rate_delta"))


def snapshot_forecast(snapshots: DataFrame, max_points: int = 200) -> DataFrame:
    """Last value plus slope over each account's oldest ``max_points`` snapshots."""
    s = snapshot_series(snapshots).where(F.col("seq") <= max_points)
    x = (F.col("seq") - 1).cast("double")
    kd, wr = F.coalesce("kd", F.lit(0.0)), F.coalesce("win_rate", F.lit(0.0))
    agg = s.groupBy("account_id").agg(
        F.count(F.lit(1)).cast("int").alias("points"),
        F.regr_slope(kd, x).alias("kd_slope"), F.regr_slope(wr, x).alias("wr_slope"),
        F.max_by(kd, "seq").alias("_kd"), F.max_by(wr, "seq").alias("_wr"))
    enough = F.col("points") >= 2
    trend = (F.when(~enough, "neutral")
             .when((F.col("kd_slope") > 0.02) & (F.col("wr_slope") > 0.05), "up")
             .when((F.col("kd_slope") < -0.02) & (F.col("wr_slope") < -0.05), "down")
             .when((F.col("kd_slope") > 0.01) | (F.col("wr_slope") > 0.02), "slightly_up")
             .when((F.col("kd_slope") < -0.01) | (F.col("wr_slope") < -0.02), "slightly_down")
             .otherwise("stable"))
    return agg.select(
        "account_id", "points",
        F.when(enough, F.col("kd_slope")).alias("kd_slope"),
        F.when(enough, F.col("wr_slope")).alias("wr_slope"),
        F.when(enough, F.greatest(F.lit(0.0), F.col("_kd") + F.col("kd_slope"))).alias("next_kd"),
        F.when(enough, F.greatest(F.lit(0.0), F.least(F.lit(100.0), F.col("_wr") + F.col("wr_slope"))))
         .alias("next_win_rate"),
        trend.alias("trend"))


def changed_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshots whose lifetime match count moved since the last kept one.

    The last kept snapshot always carries the previous snapshot's count
    (an unkept row equals it), so comparing with the previous row is exact.
    """
    s = parsed_stats(snapshots.where(F.col("account_id").isNotNull()))
    pts = s.select(
        "account_id", "captured_at", F.coalesce("stats", F.lit("")).alias("_order"),
        _n0("_s", "$.stats.totalMatches").try_cast("long").alias("matches"),
        _n0("_s", "$.stats.kd").alias("kd"), _n0("_s", "$.stats.winRate").alias("win_rate"))
    seq = with_previous(pts, ["account_id"], ["captured_at", "_order"], ["matches"])
    return (seq.where((F.col("seq") == 1) | (F.col("matches") != F.col("prev_matches")))
            .select("account_id", "captured_at", "matches", "kd", "win_rate"))


def _first_mode(v) -> Column:
    return F.get(J.varray(v, "$.modes"), 0)


def division_text(mode: Column) -> Column:
    return F.coalesce(J.vstr(mode, "$.currentDivision"), J.vstr(mode, "$.currentDivision.divisionName"))


def export_player_snapshots(snapshots: DataFrame, n: int = 100) -> DataFrame:
    top = snapshots.orderBy(F.desc("captured_at"), F.asc_nulls_last("account_id"),
                            F.asc_nulls_last("stats")).limit(n)
    s = J.parse_object(F.col("stats"))
    r = J.parse_object(F.col("ranked_data"))
    def pick(path):
        return F.coalesce(J.vnum(s, f"$.{path}"), J.vnum(s, f"$.stats.{path}"))
    mode = _first_mode(r)
    return top.select(
        "account_id", "display_name", "platform", pick("kd").alias("kd"),
        pick("winRate").alias("win_rate"), pick("totalMatches").try_cast("long").alias("matches"),
        pick("kills").try_cast("long").alias("kills"), division_text(mode).alias("rank"),
        J.vnum(mode, "$.promotionProgress").alias("progress"), "captured_at")


def rank_tier_score(division: Column, progress: Column) -> tuple[Column, Column]:
    """Tier 1-8 and score 1-18 of a rank name (English or Spanish)."""
    norm = F.translate(F.lower(F.trim(division)), _ACCENTED, _PLAIN)
    tier = None
    base = None
    for names, t, b in RANK_TIERS:
        cond = norm.rlike(r"\b(" + "|".join(names) + r")\b")
        tier = F.when(cond, F.lit(t)) if tier is None else tier.when(cond, F.lit(t))
        base = F.when(cond, F.lit(b)) if base is None else base.when(cond, F.lit(b))
    step = (F.when(norm.rlike(r"\b(iii|3)\b"), 2.0).when(norm.rlike(r"\b(ii|2)\b"), 1.0)
            .otherwise(0.0))
    bounded = F.greatest(F.lit(0.0), F.least(F.coalesce(progress, F.lit(0.0)), F.lit(100.0))) / 100.0
    score = F.when(base >= 16, base).otherwise(base + step + bounded)
    return tier, score


def score_fortnite_ranks(snapshots: DataFrame) -> DataFrame:
    r = J.parse_object(F.col("ranked_data"))
    rows = snapshots.where(F.col("account_id").isNotNull()).select(
        "account_id", "captured_at", F.explode(J.varray(r, "$.modes")).alias("m"))
    div = division_text(F.col("m"))
    tier, score = rank_tier_score(div, J.vnum("m", "$.promotionProgress"))
    return rows.select("account_id", "captured_at", J.vstr("m", "$.rankingType").alias("ranking_type"),
                       div.alias("division"), tier.cast("int").alias("tier"), score.alias("score"))


def progress_rows(snapshots: DataFrame) -> DataFrame:
    """Long progress rows per snapshot: lifetime kd and win rate with the change
    against the account's previous snapshot (0 the first time), and one row per
    past season with its change against the season before."""
    s = snapshot_series(snapshots)
    def item(name, col):
        return F.struct(F.lit(name).alias("metric_name"), F.col(col).alias("metric_value"),
                        F.when(F.col("seq") == 1, F.lit(0.0))
                        .otherwise(F.coalesce(F.col(col), F.lit(0.0)) - F.coalesce(F.col(f"prev_{col}"), F.lit(0.0)))
                        .alias("delta"))
    life = s.select("account_id", "captured_at", F.lit("lifetime").alias("period"),
                    F.inline(F.array(item("kd", "kd"), item("win_rate", "win_rate"))))
    seasons = season_deltas(snapshots).select(
        "account_id", F.lit(None).cast("timestamp").alias("captured_at"),
        F.coalesce("season_name", F.col("season_index").cast("string")).alias("period"),
        F.inline(F.array(
            F.struct(F.lit("season_kd").alias("metric_name"), F.col("kd").alias("metric_value"),
                     F.col("kd_delta").alias("delta")),
            F.struct(F.lit("season_win_rate").alias("metric_name"), F.col("win_rate").alias("metric_value"),
                     F.col("win_rate_delta").alias("delta")))))
    return life.unionByName(seasons)


def fact_player_progress(progress: DataFrame) -> DataFrame:
    """Progress fact: renamed keys and a date key."""
    return progress.select(
        F.col("account_id").alias("player_key"), F.to_date("captured_at").alias("date_key"),
        F.col("metric_name").alias("metric"), "period", F.col("metric_value").alias("value"),
        "delta", "captured_at")
