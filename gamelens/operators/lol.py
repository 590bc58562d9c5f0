"""League-style match analytics: per-match features, per-player aggregates,
rank scores, rule-based skill, style, projections and recommendations.

Everything is computed for all players at once.  Per-player aggregates are
grouped aggregates (partial + final), so a player with a large share of the
matches is pre-aggregated in every map task.  The champion catalog is a fixed
list of about 160 champions; it is the only side ever broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from gamelens.functions import jsonx as J
from gamelens.functions.numeric import ratio_round, ratio_round_int
from gamelens.operators.common import latest_per_key, top_n_per_key

# Tier base values of the ranked ladder, lowest first.
TIER_BASE = {"IRON": 1, "BRONZE": 2, "SILVER": 3, "GOLD": 4, "PLATINUM": 5, "EMERALD": 6,
             "DIAMOND": 7, "MASTER": 8, "GRANDMASTER": 9, "CHALLENGER": 10}
# Division values added to the tier base.
DIVISION_VALUE = {"IV": 0.15, "III": 0.35, "II": 0.65, "I": 0.9}
# Score thresholds mapping a rank score back to a rank name, highest first;
# anything positive below the last one is IRON, and 0 is unranked.
SCORE_TIERS = [
    (10.0, "CHALLENGER"), (9.0, "GRANDMASTER"), (8.0, "MASTER"),
    (7.9, "DIAMOND I"), (7.65, "DIAMOND II"), (7.35, "DIAMOND III"), (7.15, "DIAMOND IV"),
    (6.9, "EMERALD I"), (6.65, "EMERALD II"), (6.35, "EMERALD III"), (6.15, "EMERALD IV"),
    (5.9, "PLATINUM I"), (5.65, "PLATINUM II"), (5.35, "PLATINUM III"), (5.15, "PLATINUM IV"),
    (4.9, "GOLD I"), (4.65, "GOLD II"), (4.35, "GOLD III"), (4.15, "GOLD IV"),
    (3.9, "SILVER I"), (3.65, "SILVER II"), (3.35, "SILVER III"), (3.15, "SILVER IV"),
    (2.9, "BRONZE I"), (2.65, "BRONZE II"), (2.35, "BRONZE III"), (2.15, "BRONZE IV"),
]
UNRANKED = "Sin ranked"
# Beginner-friendly champions per role; an unknown role uses BOTTOM.
EASY_CHAMPIONS_BY_ROLE = {
    "TOP": ["Garen", "Malphite", "Mordekaiser", "Dr. Mundo", "Sett"],
    "JUNGLE": ["Warwick", "Amumu", "Nunu & Willump", "Vi", "Rammus"],
    "MIDDLE": ["Annie", "Malzahar", "Lux", "Veigar", "Ahri"],
    "BOTTOM": ["Ashe", "Miss Fortune", "Sivir", "Caitlyn", "Jinx"],
    "UTILITY": ["Leona", "Nautilus", "Soraka", "Sona", "Lulu"],
    "SUPPORT": ["Leona", "Nautilus", "Soraka", "Sona", "Lulu"],
}
SKILL_LABELS = ["Casual", "Intermedio", "Competitivo"]
HEURISTIC_MODEL = "lol_skill_heuristic"
CLUSTER_MODEL = "lol_player_kmeans_skill"


# Participant fields read from match JSON.  Numbers are read as text and
# converted afterwards, so numeric strings count and other values are null.
PARTICIPANT_FIELDS = ["puuid", "championName", "championId", "teamPosition",
                      "individualPosition", "win", "kills", "deaths", "assists", "goldEarned",
                      "totalMinionsKilled", "neutralMinionsKilled"]
MATCH_SCHEMA = ("struct<info:struct<gameDuration:string, queueId:string, participants:array<struct<"
                + ", ".join(f"{f}:string" for f in PARTICIPANT_FIELDS) + ">>>>")


def _num(text: Column) -> Column:
    v = F.trim(text).try_cast("double")
    return F.when(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)


def _num0(p: Column, field: str) -> Column:
    return F.coalesce(_num(p[field]), F.lit(0.0))


def _participant_fields(p: Column) -> list[Column]:
    return [
        _num(p["championId"]).try_cast("long").alias("champion_id"),
        p["championName"].alias("champion_name"),
        F.coalesce(J.first_nonblank(p["teamPosition"], p["individualPosition"]),
                   F.lit("UNKNOWN")).alias("role"),
        F.coalesce(F.lower(p["win"]) == "true", F.lit(False)).alias("win"),
        _num0(p, "kills").try_cast("int").alias("kills"),
        _num0(p, "deaths").try_cast("int").alias("deaths"),
        _num0(p, "assists").try_cast("int").alias("assists"),
        _num0(p, "goldEarned").try_cast("int").alias("gold"),
        (_num0(p, "totalMinionsKilled") + _num0(p, "neutralMinionsKilled")).try_cast("int").alias("cs"),
    ]


def _parsed_matches(matches: DataFrame, match_puuid) -> DataFrame:
    """Each match row with the participant entry picked by ``match_puuid``."""
    m = F.from_json("raw_json", MATCH_SCHEMA)
    base = matches.select("match_id", "puuid", "game_duration", "queue_id", "game_creation",
                          m["info"].alias("_info"))
    mine = F.filter(F.col("_info.participants"), lambda p: match_puuid(p["puuid"], F.col("puuid")))
    # A generator (not a filter on the parsed value) keeps the JSON parse to
    # one evaluation per row: a filter would be pushed below the projection
    # and parse the document a second time.
    return base.select("*", F.explode(F.slice(mine, 1, 1)).alias("_p"))


def lol_match_features(matches: DataFrame) -> DataFrame:
    """One row per stored match and tracked player from its own participant entry."""
    with_p = _parsed_matches(matches, lambda a, b: a == b)
    return with_p.select(
        "match_id", "puuid", *_participant_fields(F.col("_p")),
        F.coalesce(_num(F.col("_info.gameDuration")).try_cast("int"), F.col("game_duration"))
         .alias("duration_s"),
        F.coalesce(_num(F.col("_info.queueId")).try_cast("int"), F.col("queue_id")).alias("queue_id"),
        "game_creation")


def _minutes() -> Column:
    return F.greatest(F.col("duration_s") / 60.0, F.lit(1.0))


def _kda_row() -> Column:
    return (F.col("kills") + F.col("assists")) / F.greatest(F.col("deaths"), F.lit(1)).cast("double")


def latest_profiles(snapshots: DataFrame) -> DataFrame:
    """Newest profile snapshot per puuid (ties broken by the row's content)."""
    return latest_per_key(snapshots, ["puuid"],
                          ["captured_at", "game_name", "tag_line", "platform", "ranked_data",
                           "mastery_data"])


def lol_player_features(match_features: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per-player form over all timed matches, with the newest profile attached."""
    m = match_features.where(F.col("duration_s") > 0)
    agg = m.groupBy("puuid").agg(
        F.countDistinct("match_id").alias("matches"),
        F.sum(F.col("win").cast("int")).alias("_wins"),
        F.count(F.lit(1)).alias("_rows"),
        F.avg("kills").alias("avg_kills"),
        F.avg("deaths").alias("avg_deaths"),
        F.avg("assists").alias("avg_assists"),
        F.avg(_kda_row()).alias("avg_kda"),
        F.avg(F.col("cs") / _minutes()).alias("cs_per_min"),
        F.avg(F.col("gold") / _minutes()).alias("gold_per_min"),
        F.mode("role", deterministic=True).alias("main_role"),
        F.mode("champion_name", deterministic=True).alias("main_champion"),
    )
    feats = agg.select(
        "puuid", "matches", (F.col("_wins") * 100.0 / F.col("matches")).alias("win_rate"),
        "avg_kills", "avg_deaths", "avg_assists", "avg_kda", "cs_per_min", "gold_per_min",
        "main_role", "main_champion")
    prof = latest_profiles(snapshots).select("puuid", "game_name", "tag_line", "platform")
    return feats.join(prof, "puuid", "left")


def lol_champion_stats(match_features: DataFrame) -> DataFrame:
    m = match_features.where(F.col("duration_s") > 0)
    champ = F.coalesce(J.nonblank(F.col("champion_name")), F.lit("UNKNOWN"))
    agg = m.groupBy("puuid", champ.alias("champion"), "role").agg(
        F.countDistinct("match_id").alias("games"),
        F.sum(F.col("win").cast("int")).alias("_wins"),
        F.avg(_kda_row()).alias("avg_kda"),
        F.avg(F.col("cs") / _minutes()).alias("cs_per_min"))
    return agg.select("puuid", "champion", "role", "games",
                      (F.col("_wins") / F.col("games")).alias("win_fraction"),
                      "avg_kda", "cs_per_min")


def _queue(arr: Column, queue_type: str) -> Column:
    return F.get(F.filter(arr, lambda e: J.vstr(e, "$.queueType") == queue_type), 0)


def lol_ranked_queues(snapshots: DataFrame) -> DataFrame:
    arr = J.varray(F.try_parse_json("ranked_data"), "$")
    s = snapshots.select("puuid", "captured_at", _queue(arr, "RANKED_SOLO_5x5").alias("_s"),
                         _queue(arr, "RANKED_FLEX_SR").alias("_f"))
    out = ["puuid", "captured_at"]
    for q, pre in (("_s", "solo"), ("_f", "flex")):
        out += [J.vstr(q, "$.tier").alias(f"{pre}_tier"),
                J.vstr(q, "$.rank").alias(f"{pre}_division"),
                J.vnum(q, "$.leaguePoints").try_cast("int").alias(f"{pre}_points"),
                J.vnum(q, "$.wins").try_cast("int").alias(f"{pre}_wins"),
                J.vnum(q, "$.losses").try_cast("int").alias(f"{pre}_losses")]
    return s.select(*out)


def _lookup(mapping: dict, key: Column) -> Column:
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(float(v)))])
    return F.coalesce(F.element_at(m, key), F.lit(0.0))


def score_lol_ranks(snapshots: DataFrame) -> DataFrame:
    """Best ranked queue of each player's newest profile as a numeric score.

    score = tier base + division value + min(points, 100) / 1000; the first
    entry wins a tie and a player without a scoring entry gets 0.
    """
    prof = latest_profiles(snapshots)
    arr = J.varray(F.try_parse_json("ranked_data"), "$")
    scored = F.transform(arr, lambda e: F.struct(
        (_lookup(TIER_BASE, F.upper(J.vstr(e, "$.tier")))
         + _lookup(DIVISION_VALUE, F.upper(J.vstr(e, "$.rank")))
         + F.least(F.coalesce(J.vnum(e, "$.leaguePoints"), F.lit(0.0)), F.lit(100.0)) / 1000.0
         ).alias("score"),
        F.upper(J.vstr(e, "$.tier")).alias("tier"),
        F.upper(J.vstr(e, "$.rank")).alias("division")))
    init = F.struct(F.lit(0.0).alias("score"), F.lit(None).cast("string").alias("tier"),
                    F.lit(None).cast("string").alias("division"))
    entries = F.coalesce(scored, F.array().cast(
        "array<struct<score:double,tier:string,division:string>>"))
    best = F.aggregate(entries, init,
                       lambda acc, e: F.when(e["score"] > acc["score"], e).otherwise(acc))
    return prof.select("puuid", best.alias("_b")).select(
        "puuid", F.col("_b.score").alias("ranked_score"), F.col("_b.tier").alias("ranked_tier"),
        F.col("_b.division").alias("ranked_division"))


def score_to_rank(score: Column) -> Column:
    """Map a rank score back to a rank name ('Sin ranked' at 0, IRON at the bottom)."""
    expr = F.when(score <= 0, F.lit(UNRANKED))
    for threshold, name in SCORE_TIERS:
        expr = expr.when(score >= F.lit(threshold), F.lit(name))
    return expr.otherwise(F.lit("IRON"))


def player_table(features: DataFrame, ranks: DataFrame) -> DataFrame:
    """Features with the rank score attached (missing rank = 0)."""
    return features.join(ranks, "puuid", "left").withColumn(
        "ranked_score", F.coalesce("ranked_score", F.lit(0.0)))


def _round4(name: str) -> Column:
    return F.round(F.col(name), 4)


def _z(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0.0))


def skill_value(t: DataFrame) -> Column:
    z = _z
    return (F.lit(2.2) * z("win_rate") / 100.0
            + F.least(z("avg_kda") / 5.0, F.lit(1.5))
            + F.least(z("cs_per_min") / 8.0, F.lit(1.2))
            + F.least(z("gold_per_min") / 450.0, F.lit(1.1))
            + F.least(z("ranked_score") / 10.0, F.lit(1.0)))


def skill_label(value: Column) -> Column:
    return (F.when(value >= 5.2, "Competitivo").when(value >= 3.5, "Intermedio")
            .otherwise("Casual"))


def lol_skill_heuristic(table: DataFrame) -> DataFrame:
    v = F.round(skill_value(table), 4)
    return table.select("puuid", v.alias("skill_value"), skill_label(v).alias("skill_label"))


def lol_playstyle(features: DataFrame) -> DataFrame:
    label = (F.when((F.col("avg_kills") >= 10) & (F.col("avg_kda") >= 3), "Carry agresivo")
             .when(F.col("cs_per_min") >= 7, "Farmeo / macro")
             .when(F.col("avg_assists") >= 12, "Utilidad de equipo")
             .when(F.col("avg_deaths") >= 8, "Riesgo alto")
             .otherwise("Balanceado"))
    return features.select("puuid", label.alias("playstyle_label"))


def rank_delta() -> Column:
    """Form adjustment of the rank score, summed in a fixed order."""
    d = F.lit(0.0)
    d = d + F.when(F.col("win_rate") >= 55, 0.18).when(F.col("win_rate") < 48, -0.12).otherwise(0.0)
    d = d + F.when(F.col("avg_kda") >= 3.5, 0.12).when(F.col("avg_kda") < 2.0, -0.10).otherwise(0.0)
    d = d + F.when(F.col("cs_per_min") >= 6.5, 0.10).when(F.col("cs_per_min") < 4.5, -0.08).otherwise(0.0)
    d = d + F.when(F.col("avg_deaths") >= 7, -0.12).otherwise(0.0)
    return d


def lol_rank_projection(table: DataFrame) -> DataFrame:
    base = F.col("ranked_score")
    delta = rank_delta()
    projected = F.greatest(F.lit(0.0), F.least(F.lit(10.0), base + delta))
    score = F.when(base <= 0, F.lit(0.0)).otherwise(F.round(projected, 4))
    rank = F.when(base <= 0, F.lit(UNRANKED)).otherwise(score_to_rank(projected))
    conf = (F.when(base <= 0, "baja").when(F.col("matches") >= 20, "alta")
            .when(F.col("matches") >= 10, "media").otherwise("baja"))
    reason = (F.when(base <= 0, "no_ranked_base").when(delta > 0.12, "form_above_rank")
              .when(delta < -0.10, "form_below_rank").otherwise("form_matches_rank"))
    return table.select("puuid", score.alias("predicted_rank_score"), rank.alias("predicted_rank"),
                        conf.alias("confidence"), reason.alias("reasoning"))


def focus_area_array(t: DataFrame) -> Column:
    """Up to three (area, priority) structs; one 'consistency' item when none applies."""
    def item(cond, area, priority):
        return F.when(cond, F.struct(F.lit(area).alias("area"), priority.alias("priority")))
    areas = F.array_compact(F.array(
        item(F.col("avg_deaths") >= 6.5, "deaths", F.lit("high")),
        item(F.col("cs_per_min") < 6, "cs",
             F.when(F.col("cs_per_min") < 5, "high").otherwise("medium")),
        item(F.col("win_rate") < 52, "win_rate", F.lit("medium")),
        item(F.col("gold_per_min") < 430, "gold", F.lit("medium")),
    ))
    fallback = F.array(F.struct(F.lit("consistency").alias("area"), F.lit("low").alias("priority")))
    return F.when(F.size(areas) > 0, F.slice(areas, 1, 3)).otherwise(fallback)


def lol_focus_areas(features: DataFrame) -> DataFrame:
    return (features.select("puuid", F.posexplode(focus_area_array(features)).alias("p", "a"))
            .select("puuid", (F.col("p") + 1).cast("int").alias("position"),
                    F.col("a.area").alias("area"), F.col("a.priority").alias("priority")))


def recommendation_score() -> Column:
    return (F.col("win_fraction") * 2.0 + F.least(F.col("avg_kda") / 5.0, F.lit(1.2))
            + F.least(F.col("cs_per_min") / 8.0, F.lit(1.0))
            + F.least(F.col("games") / 5.0, F.lit(1.0)))


def lol_recommendations(champion_stats: DataFrame) -> DataFrame:
    """Best four champions per player; the first is the next pick."""
    scored = champion_stats.withColumn("score", recommendation_score())
    top = top_n_per_key(scored, ["puuid"],
                        [F.desc("score"), F.asc("champion"), F.asc("role")], 4)
    return top.select("puuid", "position", "champion", "role", "score",
                      (F.col("position") == 1).alias("is_next_pick"))


def lol_leaderboard(table: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` (at most 50) strongest players by skill value, then win rate and KDA.

    The skill value is a column of the player table, so the table is read
    once and reduced by a per-partition top-k before anything is shuffled.
    """
    n = min(int(n), 50)
    j = table.select("puuid", "game_name", F.round(skill_value(table), 4).alias("skill_value"),
                     "win_rate", "avg_kda")
    order = [F.desc("skill_value"), F.desc_nulls_last("win_rate"), F.desc_nulls_last("avg_kda"),
             F.asc("puuid")]
    top = j.orderBy(*order).limit(n)
    # At most 50 rows reach this numbering window.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "puuid", "game_name", "skill_value", "win_rate", "avg_kda")


def lol_match_summary(match_features: DataFrame) -> DataFrame:
    """Record, rounded means and KDA as a ratio of sums per player."""
    agg = match_features.groupBy("puuid").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(F.col("win").cast("long")).alias("wins"),
        F.sum("kills").alias("_k"), F.sum("deaths").alias("_d"), F.sum("assists").alias("_a"),
        F.sum("gold").alias("_g"), F.sum("cs").alias("_cs"))
    champ = F.coalesce(F.col("champion_name"), F.col("champion_id").cast("string"))
    pool = (match_features.groupBy("puuid", champ.alias("c")).agg(F.count(F.lit(1)).alias("n"))
            .groupBy("puuid")
            .agg(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("neg"), "c"))).alias("_p"))
            .select("puuid", F.transform("_p", lambda x: x["c"]).alias("champion_pool")))
    ka = F.col("_k") + F.col("_a")
    kda = F.when(F.col("_d") == 0, ka.cast("double")).otherwise(ratio_round(ka, "_d", 2))
    return agg.join(pool, "puuid", "left").select(
        "puuid", "games", "wins", (F.col("games") - F.col("wins")).alias("losses"),
        ratio_round(F.col("wins") * 100, "games", 1).alias("win_rate"),
        ratio_round("_k", "games", 1).alias("avg_kills"),
        ratio_round("_d", "games", 1).alias("avg_deaths"),
        ratio_round("_a", "games", 1).alias("avg_assists"),
        ratio_round_int("_g", "games").alias("avg_gold"),
        ratio_round_int("_cs", "games").alias("avg_cs"),
        kda.alias("kda"), "champion_pool")


def lol_mastery(snapshots: DataFrame, champions: DataFrame, n: int = 8) -> DataFrame:
    prof = latest_profiles(snapshots)
    arr = J.varray(F.try_parse_json("mastery_data"), "$")
    rows = prof.select("puuid", F.posexplode(F.slice(arr, 1, n)).alias("p", "m")).select(
        "puuid", (F.col("p") + 1).cast("int").alias("position"),
        J.vnum("m", "$.championId").try_cast("long").alias("champion_key"),
        J.vnum("m", "$.championLevel").try_cast("int").alias("champion_level"),
        J.vnum("m", "$.championPoints").try_cast("long").alias("champion_points"))
    cat = F.broadcast(champions.select("champion_key", "champion_id", "name"))
    return rows.join(cat, "champion_key", "left").select(
        "puuid", "position", "champion_key", "champion_id", "name", "champion_level",
        "champion_points")


def dim_champion(champions: DataFrame) -> DataFrame:
    return champions.select("champion_key", "champion_id", "name", "title", "image_url")


def most_tracked_lol_players(snapshots: DataFrame, n: int = 20) -> DataFrame:
    agg = snapshots.groupBy("puuid").agg(
        F.max("game_name").alias("game_name"), F.max("tag_line").alias("tag_line"),
        F.max("platform").alias("platform"), F.count(F.lit(1)).alias("snapshots"),
        F.min("captured_at").alias("first_seen"), F.max("captured_at").alias("last_seen"))
    return agg.orderBy(F.desc("snapshots"), F.asc("puuid")).limit(n)


def lol_recent_matches(matches: DataFrame, champions: DataFrame) -> DataFrame:
    """One display line per tracked player and match (puuid matched ignoring case)."""
    with_p = _parsed_matches(matches, lambda a, b: F.lower(a) == F.lower(b))
    rows = with_p.select(
        "match_id", "puuid", "game_creation",
        _num(F.col("_p.championId")).try_cast("long").alias("champion_key"),
        F.col("_p.championName").alias("_pname"),
        F.coalesce(F.lower(F.col("_p.win")) == "true", F.lit(False)).alias("win"),
        _num0(F.col("_p"), "kills").try_cast("int").alias("kills"),
        _num0(F.col("_p"), "deaths").try_cast("int").alias("deaths"),
        _num0(F.col("_p"), "assists").try_cast("int").alias("assists"))
    # The champion catalog is a fixed list of about 160 rows.
    cat = F.broadcast(champions.select("champion_key", F.col("name").alias("_cname")))
    j = rows.join(cat, "champion_key", "left")
    ka = F.col("kills") + F.col("assists")
    kda = F.when(F.col("deaths") == 0, ka.cast("double")).otherwise(ratio_round(ka, "deaths", 2))
    return j.select(
        "match_id", "puuid",
        F.coalesce("_cname", "_pname", F.col("champion_key").cast("string")).alias("champion"),
        "win", "kills", "deaths", "assists", kda.alias("kda"), "game_creation")


def beginner_pick(recs: DataFrame, table: DataFrame) -> DataFrame:
    """First recommended champion in the role's easy pool, else the pool's head."""
    pools = F.create_map(*[x for role, names in EASY_CHAMPIONS_BY_ROLE.items()
                           for x in (F.lit(role), F.array(*[F.lit(n) for n in names]))])
    roles = table.select("puuid", F.coalesce(J.nonblank(F.col("main_role")), F.lit("BOTTOM"))
                         .alias("_role"))
    pool = F.coalesce(F.element_at(pools, F.col("_role")), F.element_at(pools, F.lit("BOTTOM")))
    per = recs.groupBy("puuid").agg(
        F.sort_array(F.collect_list(F.struct("position", "champion"))).alias("_recs"))
    j = roles.join(per, "puuid", "left").withColumn("_pool", pool)
    hit = F.get(F.filter(F.coalesce("_recs", F.array().cast(
        "array<struct<position:int,champion:string>>")),
        lambda r: F.array_contains(F.col("_pool"), r["champion"])), 0)["champion"]
    return j.select("puuid", F.coalesce(hit, F.get("_pool", 0)).alias("beginner_pick"),
                    F.col("_role").alias("beginner_role"))


def lol_classifications(match_features: DataFrame, snapshots: DataFrame, skill: DataFrame | None,
                        existing: DataFrame | None = None) -> DataFrame:
    """The full classification run: one 30-column row per player.

    ``skill`` carries (puuid, cluster, skill_label) from the clustering; when
    it is None, or for the incremental form (``existing`` given: only players
    not classified yet that have a profile), the rule-based skill is used.
    Numbers are rounded to 4 decimals; nested results are JSON text.
    """
    feats = lol_player_features(match_features, snapshots)
    ranks = score_lol_ranks(snapshots)
    table = player_table(feats, ranks.select("puuid", "ranked_score"))
    if existing is not None:
        table = (table.join(existing.select("puuid").distinct(), "puuid", "left_anti")
                 .join(latest_profiles(snapshots).select("puuid"), "puuid", "left_semi"))
        skill = None
    heur = lol_skill_heuristic(table)
    if skill is None:
        sk = heur.select("puuid", F.lit(None).cast("int").alias("cluster_id"), "skill_label",
                         "skill_value", F.lit(HEURISTIC_MODEL).alias("model_name"))
    else:
        names = F.array(*[F.lit(x) for x in SKILL_LABELS])
        sk = skill.select("puuid", F.col("cluster").alias("cluster_id"), "skill_label",
                          F.array_position(names, F.col("skill_label")).cast("double").alias("_pos"),
                          F.lit(CLUSTER_MODEL).alias("model_name"))
        sk = sk.select("puuid", "cluster_id", "skill_label", (F.col("_pos") - 1).alias("skill_value"),
                       "model_name")
    stats = lol_champion_stats(match_features)
    recs = lol_recommendations(stats).join(stats, ["puuid", "champion", "role"])
    rec_json = recs.groupBy("puuid").agg(F.sort_array(F.collect_list(F.struct(
        "position", "champion", "role", "games",
        F.round(F.col("win_fraction") * 100, 1).alias("winRate"),
        F.round("avg_kda", 2).alias("avgKda")))).alias("_recs"))
    proj = lol_rank_projection(table)
    begin = beginner_pick(lol_recommendations(stats), feats)
    r4 = _round4
    j = (table.join(ranks.select("puuid", "ranked_tier", "ranked_division"), "puuid", "left")
         .join(sk, "puuid").join(proj, "puuid", "left").join(rec_json, "puuid", "left")
         .join(begin, "puuid", "left").join(lol_playstyle(feats), "puuid", "left"))
    first = F.get(F.coalesce("_recs", F.array().cast(rec_json.schema["_recs"].dataType)), 0)
    next_pick = F.when(first.isNotNull(), F.to_json(F.struct(first["champion"].alias("champion"),
                                                             first["role"].alias("role"))))
    next_pick = F.coalesce(next_pick, F.to_json(F.struct(
        F.coalesce("main_champion", F.col("beginner_pick")).alias("champion"),
        F.col("beginner_role").alias("role"))))
    return j.select(
        "puuid", "game_name", "tag_line", "platform",
        F.col("matches").cast("int").alias("matches_analyzed"),
        "skill_label", r4("skill_value").alias("skill_value"), "playstyle_label",
        "main_role", "main_champion", r4("win_rate").alias("win_rate"),
        r4("avg_kda").alias("avg_kda"), r4("avg_kills").alias("avg_kills"),
        r4("avg_deaths").alias("avg_deaths"), r4("avg_assists").alias("avg_assists"),
        r4("cs_per_min").alias("avg_cs_per_min"), r4("gold_per_min").alias("avg_gold_per_min"),
        r4("ranked_score").alias("ranked_score"),
        F.concat_ws(" ", "ranked_tier", "ranked_division").alias("ranked_tier"),
        "predicted_rank", "predicted_rank_score",
        F.col("confidence").alias("rank_prediction_confidence"),
        F.col("reasoning").alias("rank_prediction_reasoning"),
        F.to_json(focus_area_array(table)).alias("focus_areas"),
        F.to_json(F.coalesce("_recs", F.array())).alias("champion_recommendations"),
        next_pick.alias("next_pick"),
        F.to_json(F.struct(F.col("beginner_pick").alias("champion"),
                           F.col("beginner_role").alias("role"))).alias("beginner_pick"),
        "cluster_id", "model_name",
        F.to_json(F.struct(*[r4(c).alias(c) for c in
                             ["win_rate", "avg_kda", "avg_kills", "avg_deaths", "avg_assists",
                              "cs_per_min", "gold_per_min", "ranked_score"]])).alias("features"),
    )
