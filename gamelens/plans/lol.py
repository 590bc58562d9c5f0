"""Queries over League-style match and profile snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from gamelens.operators import clustering as C
from gamelens.operators import lol as L
from gamelens.plans.sqljson import jarray, jbool, jint, jnum, jstr, nonblank
from gamelens.session import materialize
from gamelens.sources.tables import read_table


def _matches(spark, base):
    return read_table(spark, base, "lol_match_snapshots")


def _profiles(spark, base):
    return read_table(spark, base, "lol_player_snapshots")


def _champions(spark, base):
    return read_table(spark, base, "champion_catalog")


def _features(spark, base) -> DataFrame:
    return L.lol_player_features(L.lol_match_features(_matches(spark, base)), _profiles(spark, base))


def _table(spark, base) -> DataFrame:
    return L.player_table(_features(spark, base), L.score_lol_ranks(_profiles(spark, base)))


def lol_match_features(spark: SparkSession, base: str) -> DataFrame:
    """One feature row per stored match and tracked player."""
    return L.lol_match_features(_matches(spark, base))


_MF = f"""
mp AS (
  SELECT match_id, puuid, game_duration, queue_id, game_creation, raw_json,
         list_filter({jarray('raw_json', '$.info.participants')},
                     lambda p: {jstr('p', '$.puuid')} = puuid)[1] AS p
  FROM lol_match_snapshots),
mf AS (
  SELECT match_id, puuid, {jint('p', '$.championId', 'BIGINT')} AS champion_id,
         {jstr('p', '$.championName')} AS champion_name,
         coalesce({nonblank(jstr('p', '$.teamPosition'))}, {nonblank(jstr('p', '$.individualPosition'))},
                  'UNKNOWN') AS role,
         coalesce({jbool('p', '$.win')}, false) AS win,
         CAST(trunc(coalesce({jnum('p', '$.kills')}, 0)) AS INTEGER) AS kills,
         CAST(trunc(coalesce({jnum('p', '$.deaths')}, 0)) AS INTEGER) AS deaths,
         CAST(trunc(coalesce({jnum('p', '$.assists')}, 0)) AS INTEGER) AS assists,
         CAST(trunc(coalesce({jnum('p', '$.goldEarned')}, 0)) AS INTEGER) AS gold,
         CAST(trunc(coalesce({jnum('p', '$.totalMinionsKilled')}, 0)
                    + coalesce({jnum('p', '$.neutralMinionsKilled')}, 0)) AS INTEGER) AS cs,
         coalesce({jint('raw_json', '$.info.gameDuration')}, game_duration) AS duration_s,
         coalesce({jint('raw_json', '$.info.queueId')}, queue_id) AS queue_id,
         game_creation
  FROM mp WHERE p IS NOT NULL)
"""

LOL_MATCH_FEATURES_SQL = "WITH " + _MF + "SELECT * FROM mf"

_PF = _MF + """,
latest AS (
  SELECT puuid, arg_max(struct_pack(game_name := game_name, tag_line := tag_line, platform := platform,
                                    ranked_data := ranked_data, mastery_data := mastery_data),
                        struct_pack(c := captured_at, g := game_name, t := tag_line, p := platform,
                                    r := ranked_data, m := mastery_data)) AS v
  FROM lol_player_snapshots GROUP BY puuid),
pf0 AS (
  SELECT puuid, count(DISTINCT match_id) AS matches, sum(CAST(win AS INTEGER)) AS wins,
         avg(kills) AS avg_kills, avg(deaths) AS avg_deaths, avg(assists) AS avg_assists,
         avg((kills + assists) / CAST(greatest(deaths, 1) AS DOUBLE)) AS avg_kda,
         avg(cs / greatest(duration_s / 60.0, 1.0)) AS cs_per_min,
         avg(gold / greatest(duration_s / 60.0, 1.0)) AS gold_per_min,
         mode(role ORDER BY role) AS main_role,
         mode(champion_name ORDER BY champion_name) AS main_champion
  FROM mf WHERE duration_s > 0 GROUP BY puuid),
pf AS (
  SELECT pf0.puuid, matches, wins * 100.0 / matches AS win_rate, avg_kills, avg_deaths,
         avg_assists, avg_kda, cs_per_min, gold_per_min, main_role, main_champion,
         latest.v.game_name AS game_name, latest.v.tag_line AS tag_line,
         latest.v.platform AS platform
  FROM pf0 LEFT JOIN latest ON pf0.puuid = latest.puuid)
"""


def lol_player_features(spark: SparkSession, base: str) -> DataFrame:
    """Per-player form over all timed matches with the newest profile."""
    return _features(spark, base)


LOL_PLAYER_FEATURES_SQL = "WITH " + _PF + "SELECT * FROM pf"


def lol_champion_stats(spark: SparkSession, base: str) -> DataFrame:
    return L.lol_champion_stats(L.lol_match_features(_matches(spark, base)))


_CS = _MF + """,
cs AS (
  SELECT puuid, coalesce(CASE WHEN trim(champion_name) <> '' THEN champion_name END, 'UNKNOWN')
           AS champion, role,
         count(DISTINCT match_id) AS games, sum(CAST(win AS INTEGER)) AS w,
         avg((kills + assists) / CAST(greatest(deaths, 1) AS DOUBLE)) AS avg_kda,
         avg(cs / greatest(duration_s / 60.0, 1.0)) AS cs_per_min
  FROM mf WHERE duration_s > 0 GROUP BY ALL)
"""

LOL_CHAMPION_STATS_SQL = ("WITH " + _CS + "SELECT puuid, champion, role, games, "
                          "w / games AS win_fraction, avg_kda, cs_per_min FROM cs")


def lol_ranked_queues(spark: SparkSession, base: str) -> DataFrame:
    return L.lol_ranked_queues(_profiles(spark, base))


def _queue_cols(q: str, pre: str) -> str:
    return (f"{jstr(q, '$.tier')} AS {pre}_tier, {jstr(q, '$.rank')} AS {pre}_division, "
            f"{jint(q, '$.leaguePoints')} AS {pre}_points, {jint(q, '$.wins')} AS {pre}_wins, "
            f"{jint(q, '$.losses')} AS {pre}_losses")


LOL_RANKED_QUEUES_SQL = f"""
WITH q AS (
  SELECT puuid, captured_at,
         list_filter({jarray('ranked_data', '$')},
                     lambda e: {jstr('e', '$.queueType')} = 'RANKED_SOLO_5x5')[1] AS s,
         list_filter({jarray('ranked_data', '$')},
                     lambda e: {jstr('e', '$.queueType')} = 'RANKED_FLEX_SR')[1] AS f
  FROM lol_player_snapshots)
SELECT puuid, captured_at, {_queue_cols('s', 'solo')}, {_queue_cols('f', 'flex')} FROM q
"""


def score_lol_ranks(spark: SparkSession, base: str) -> DataFrame:
    return L.score_lol_ranks(_profiles(spark, base))


_TIER_CASE = ("CASE upper(tier) " + " ".join(f"WHEN '{k}' THEN {float(v)}" for k, v in L.TIER_BASE.items())
              + " ELSE 0.0 END")
_DIV_CASE = ("CASE upper(div) " + " ".join(f"WHEN '{k}' THEN {v}" for k, v in L.DIVISION_VALUE.items())
             + " ELSE 0.0 END")

_SR = _PF + f""",
entries AS (
  SELECT l.puuid, u.e, u.pos
  FROM latest l, unnest({jarray('l.v.ranked_data', '$')}) WITH ORDINALITY AS u(e, pos)),
scored AS (
  SELECT puuid, pos, upper(tier) AS tier, upper(div) AS division,
         {_TIER_CASE} + {_DIV_CASE} + least(coalesce(lp, 0.0), 100.0) / 1000 AS score
  FROM (SELECT puuid, pos, {jstr('e', '$.tier')} AS tier, {jstr('e', '$.rank')} AS div,
               {jnum('e', '$.leaguePoints')} AS lp FROM entries)),
best AS (
  SELECT puuid, arg_max(struct_pack(score := score, tier := tier, division := division),
                        struct_pack(s := score, p := -pos)) AS b
  FROM scored WHERE score > 0 GROUP BY puuid),
sr AS (
  SELECT l.puuid, coalesce(b.b.score, 0.0) AS ranked_score, b.b.tier AS ranked_tier,
         b.b.division AS ranked_division
  FROM latest l LEFT JOIN best b ON l.puuid = b.puuid),
t AS (
  SELECT pf.*, coalesce(sr.ranked_score, 0.0) AS ranked_score
  FROM pf LEFT JOIN sr ON pf.puuid = sr.puuid)
"""

SCORE_LOL_RANKS_SQL = "WITH " + _SR + "SELECT * FROM sr"


def lol_skill_heuristic(spark: SparkSession, base: str) -> DataFrame:
    return L.lol_skill_heuristic(_table(spark, base))


_HEUR = _SR + """,
h AS (
  SELECT puuid, round(2.2 * coalesce(win_rate, 0) / 100 + least(coalesce(avg_kda, 0) / 5, 1.5)
                      + least(coalesce(cs_per_min, 0) / 8, 1.2)
                      + least(coalesce(gold_per_min, 0) / 450, 1.1)
                      + least(coalesce(ranked_score, 0) / 10, 1.0), 4) AS skill_value
  FROM t)
"""

LOL_SKILL_HEURISTIC_SQL = "WITH " + _HEUR + """
SELECT puuid, skill_value,
       CASE WHEN skill_value >= 5.2 THEN 'Competitivo' WHEN skill_value >= 3.5 THEN 'Intermedio'
            ELSE 'Casual' END AS skill_label
FROM h
"""


def lol_playstyle(spark: SparkSession, base: str) -> DataFrame:
    return L.lol_playstyle(_features(spark, base))


LOL_PLAYSTYLE_SQL = "WITH " + _PF + """
SELECT puuid, CASE WHEN avg_kills >= 10 AND avg_kda >= 3 THEN 'Carry agresivo'
                   WHEN cs_per_min >= 7 THEN 'Farmeo / macro'
                   WHEN avg_assists >= 12 THEN 'Utilidad de equipo'
                   WHEN avg_deaths >= 8 THEN 'Riesgo alto' ELSE 'Balanceado' END AS playstyle_label
FROM pf
"""


def lol_rank_projection(spark: SparkSession, base: str) -> DataFrame:
    return L.lol_rank_projection(_table(spark, base)).drop("reasoning")


_RANK_NAME = ("CASE " + " ".join(f"WHEN ps >= {th} THEN '{name}'" for th, name in L.SCORE_TIERS)
              + " ELSE 'IRON' END")

LOL_RANK_PROJECTION_SQL = "WITH " + _SR + f""",
d AS (
  SELECT puuid, matches, ranked_score,
         greatest(0.0, least(10.0, ranked_score + ((((0.0
           + CASE WHEN win_rate >= 55 THEN 0.18 WHEN win_rate < 48 THEN -0.12 ELSE 0.0 END)
           + CASE WHEN avg_kda >= 3.5 THEN 0.12 WHEN avg_kda < 2.0 THEN -0.10 ELSE 0.0 END)
           + CASE WHEN cs_per_min >= 6.5 THEN 0.10 WHEN cs_per_min < 4.5 THEN -0.08 ELSE 0.0 END)
           + CASE WHEN avg_deaths >= 7 THEN -0.12 ELSE 0.0 END))) AS ps
  FROM t)
SELECT puuid,
       CASE WHEN ranked_score <= 0 THEN 0.0 ELSE round(ps, 4) END AS predicted_rank_score,
       CASE WHEN ranked_score <= 0 THEN 'Sin ranked' WHEN ps <= 0 THEN 'Sin ranked'
            ELSE {_RANK_NAME} END AS predicted_rank,
       CASE WHEN ranked_score <= 0 THEN 'baja' WHEN matches >= 20 THEN 'alta'
            WHEN matches >= 10 THEN 'media' ELSE 'baja' END AS confidence
FROM d
"""


def lol_focus_areas(spark: SparkSession, base: str) -> DataFrame:
    return L.lol_focus_areas(_features(spark, base))


LOL_FOCUS_AREAS_SQL = "WITH " + _PF + """,
a AS (
  SELECT puuid, 1 AS o, 'deaths' AS area, 'high' AS priority FROM pf WHERE avg_deaths >= 6.5
  UNION ALL SELECT puuid, 2, 'cs', CASE WHEN cs_per_min < 5 THEN 'high' ELSE 'medium' END
            FROM pf WHERE cs_per_min < 6
  UNION ALL SELECT puuid, 3, 'win_rate', 'medium' FROM pf WHERE win_rate < 52
  UNION ALL SELECT puuid, 4, 'gold', 'medium' FROM pf WHERE gold_per_min < 430),
r AS (SELECT puuid, CAST(row_number() OVER (PARTITION BY puuid ORDER BY o) AS INTEGER) AS position,
             area, priority FROM a)
SELECT * FROM r WHERE position <= 3
UNION ALL
SELECT puuid, 1, 'consistency', 'low' FROM pf WHERE puuid NOT IN (SELECT puuid FROM a)
"""


def lol_match_summary(spark: SparkSession, base: str) -> DataFrame:
    return L.lol_match_summary(L.lol_match_features(_matches(spark, base)))


def _r(num: str, den: str, d: int) -> str:
    s = 10 ** d
    return f"(sign({num}) * ((2 * {s} * abs({num}) + {den}) // (2 * {den})) / {float(s)})"


LOL_MATCH_SUMMARY_SQL = "WITH " + _MF + f""",
g AS (
  SELECT puuid, count(*) AS games, sum(CAST(win AS BIGINT)) AS wins, sum(kills) AS k,
         sum(deaths) AS d, sum(assists) AS a, sum(gold) AS gsum, sum(cs) AS cssum
  FROM mf GROUP BY puuid),
pool AS (
  SELECT puuid, list(c ORDER BY n DESC, c) AS champion_pool
  FROM (SELECT puuid, coalesce(champion_name, CAST(champion_id AS VARCHAR)) AS c, count(*) AS n
        FROM mf GROUP BY ALL) GROUP BY puuid)
SELECT g.puuid, games, wins, games - wins AS losses, {_r('100 * wins', 'games', 1)} AS win_rate,
       {_r('k', 'games', 1)} AS avg_kills, {_r('d', 'games', 1)} AS avg_deaths,
       {_r('a', 'games', 1)} AS avg_assists,
       CAST(sign(gsum) * ((2 * abs(gsum) + games) // (2 * games)) AS BIGINT) AS avg_gold,
       CAST(sign(cssum) * ((2 * abs(cssum) + games) // (2 * games)) AS BIGINT) AS avg_cs,
       CASE WHEN d = 0 THEN CAST(k + a AS DOUBLE) ELSE {_r('(k + a)', 'd', 2)} END AS kda,
       champion_pool
FROM g LEFT JOIN pool ON g.puuid = pool.puuid
"""


def lol_mastery(spark: SparkSession, base: str) -> DataFrame:
    return L.lol_mastery(_profiles(spark, base), _champions(spark, base))


LOL_MASTERY_SQL = "WITH " + _PF + f""",
m AS (
  SELECT l.puuid, CAST(u.pos AS INTEGER) AS position, u.e
  FROM latest l, unnest({jarray('l.v.mastery_data', '$')}) WITH ORDINALITY AS u(e, pos))
SELECT m.puuid, m.position, {jint('m.e', '$.championId', 'BIGINT')} AS champion_key,
       c.champion_id, c.name, {jint('m.e', '$.championLevel')} AS champion_level,
       {jint('m.e', '$.championPoints', 'BIGINT')} AS champion_points
FROM m LEFT JOIN champion_catalog c ON c.champion_key = {jint('m.e', '$.championId', 'BIGINT')}
WHERE m.position <= 8
"""


def dim_champion(spark: SparkSession, base: str) -> DataFrame:
    return L.dim_champion(_champions(spark, base))


DIM_CHAMPION_SQL = "SELECT champion_key, champion_id, name, title, image_url FROM champion_catalog"


def most_tracked_lol_players(spark: SparkSession, base: str) -> DataFrame:
    return L.most_tracked_lol_players(_profiles(spark, base), 20)


MOST_TRACKED_LOL_PLAYERS_SQL = """
SELECT puuid, max(game_name) AS game_name, max(tag_line) AS tag_line, max(platform) AS platform,
       count(*) AS snapshots, min(captured_at) AS first_seen, max(captured_at) AS last_seen
FROM lol_player_snapshots GROUP BY puuid ORDER BY snapshots DESC, puuid LIMIT 20
"""


def lol_recent_matches(spark: SparkSession, base: str) -> DataFrame:
    return L.lol_recent_matches(_matches(spark, base), _champions(spark, base))


LOL_RECENT_MATCHES_SQL = f"""
WITH mp AS (
  SELECT match_id, puuid, game_creation,
         list_filter({jarray('raw_json', '$.info.participants')},
                     lambda p: lower({jstr('p', '$.puuid')}) = lower(puuid))[1] AS p
  FROM lol_match_snapshots),
r AS (
  SELECT match_id, puuid, game_creation, {jint('p', '$.championId', 'BIGINT')} AS ck,
         {jstr('p', '$.championName')} AS pname, coalesce({jbool('p', '$.win')}, false) AS win,
         CAST(trunc(coalesce({jnum('p', '$.kills')}, 0)) AS INTEGER) AS kills,
         CAST(trunc(coalesce({jnum('p', '$.deaths')}, 0)) AS INTEGER) AS deaths,
         CAST(trunc(coalesce({jnum('p', '$.assists')}, 0)) AS INTEGER) AS assists
  FROM mp WHERE p IS NOT NULL)
SELECT match_id, puuid, coalesce(c.name, pname, CAST(ck AS VARCHAR)) AS champion, win, kills,
       deaths, assists,
       CASE WHEN deaths = 0 THEN CAST(kills + assists AS DOUBLE)
            ELSE {_r('(kills + assists)', 'deaths', 2)} END AS kda,
       game_creation
FROM r LEFT JOIN champion_catalog c ON c.champion_key = r.ck
"""


def lol_recommendations(spark: SparkSession, base: str) -> DataFrame:
    return L.lol_recommendations(L.lol_champion_stats(L.lol_match_features(_matches(spark, base))))


LOL_RECOMMENDATIONS_SQL = "WITH " + _CS + """,
s AS (
  SELECT puuid, champion, role,
         (w / games) * 2.0 + least(avg_kda / 5, 1.2) + least(cs_per_min / 8, 1.0)
           + least(games / 5, 1.0) AS score
  FROM cs),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY puuid ORDER BY score DESC, champion, role)
                 AS INTEGER) AS position
  FROM s)
SELECT puuid, position, champion, role, score, position = 1 AS is_next_pick FROM r WHERE position <= 4
"""


def lol_leaderboard(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    table = _table(spark, base)
    return L.lol_leaderboard(table, n)


LOL_LEADERBOARD_SQL = "WITH " + _HEUR + """
SELECT CAST(row_number() OVER (ORDER BY h.skill_value DESC, t.win_rate DESC NULLS LAST,
                                      t.avg_kda DESC NULLS LAST, t.puuid) AS INTEGER) AS position,
       t.puuid, t.game_name, h.skill_value, t.win_rate, t.avg_kda
FROM h JOIN t ON h.puuid = t.puuid
ORDER BY position LIMIT 10
"""


def lol_skill_clusters(spark: SparkSession, base: str, starts: int = 20, seed: int = 42) -> DataFrame:
    """One k-means (k = 3) over all players, clusters named by strength."""
    return skill_clusters(_table(spark, base), starts, seed)


MODEL_COLUMNS = ["win_rate", "avg_kda", "avg_kills", "avg_deaths", "avg_assists", "cs_per_min",
                 "gold_per_min", "ranked_score"]


def skill_clusters(table: DataFrame, starts: int = 20, seed: int = 42) -> DataFrame:
    # One row per player, read by the fit, the labelling and the cluster strengths.
    filled = materialize(table.select("puuid", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                                 for c in MODEL_COLUMNS]))
    if filled.limit(3).count() < 3:
        h = L.lol_skill_heuristic(table)
        return h.select("puuid", F.lit(None).cast("int").alias("cluster"), "skill_label")
    z = C.standardize(filled, [], MODEL_COLUMNS)
    assign = C.kmeans(z, [], "puuid", [f"z_{c}" for c in MODEL_COLUMNS], k=3,
                      n_starts=starts, seed=seed)
    labelled = filled.join(assign, "puuid")
    strength = labelled.groupBy("cluster").agg(
        (F.avg("win_rate") * 0.03 + F.avg("avg_kda") * 0.9 + F.avg("cs_per_min") * 0.35
         + F.avg("ranked_score") * 0.45).alias("_strength"))
    # At most three clusters: the ranking window sees three rows.
    ranked = strength.select("cluster", (F.row_number().over(
        Window.orderBy("_strength", "cluster")) - 1).alias("_rank"))
    names = F.array(*[F.lit(x) for x in L.SKILL_LABELS])
    return labelled.join(F.broadcast(ranked), "cluster").select(
        "puuid", F.col("cluster").cast("int").alias("cluster"),
        F.get(names, F.col("_rank").cast("int")).alias("skill_label"))


def lol_classifications(spark: SparkSession, base: str, starts: int = 20, seed: int = 42) -> DataFrame:
    """The full classification run over all players with matches."""
    matches, profiles = _matches(spark, base), _profiles(spark, base)
    # The parsed match rows feed features, champion stats, picks and the model:
    # written once so the match documents are parsed once.
    mf = materialize(L.lol_match_features(matches))
    table = L.player_table(L.lol_player_features(mf, profiles), L.score_lol_ranks(profiles))
    skill = skill_clusters(table, starts, seed)
    if skill.schema["cluster"].nullable and table.limit(3).count() < 3:
        skill = None
    return L.lol_classifications(mf, profiles, skill)
