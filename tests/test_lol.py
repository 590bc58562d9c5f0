"""League queries against their SQL statements and a hand-built player."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from gamelens.operators import lol as L
from gamelens.plans import lol as P
from tests.conftest import assert_same_rows, spark_pdf

CASES = [
    ("lol_match_features", P.lol_match_features, P.LOL_MATCH_FEATURES_SQL),
    ("lol_player_features", P.lol_player_features, P.LOL_PLAYER_FEATURES_SQL),
    ("lol_champion_stats", P.lol_champion_stats, P.LOL_CHAMPION_STATS_SQL),
    ("lol_ranked_queues", P.lol_ranked_queues, P.LOL_RANKED_QUEUES_SQL),
    ("score_lol_ranks", P.score_lol_ranks, P.SCORE_LOL_RANKS_SQL),
    ("lol_skill_heuristic", P.lol_skill_heuristic, P.LOL_SKILL_HEURISTIC_SQL),
    ("lol_playstyle", P.lol_playstyle, P.LOL_PLAYSTYLE_SQL),
    ("lol_rank_projection", P.lol_rank_projection, P.LOL_RANK_PROJECTION_SQL),
    ("lol_focus_areas", P.lol_focus_areas, P.LOL_FOCUS_AREAS_SQL),
    ("lol_match_summary", P.lol_match_summary, P.LOL_MATCH_SUMMARY_SQL),
    ("lol_mastery", P.lol_mastery, P.LOL_MASTERY_SQL),
    ("dim_champion", P.dim_champion, P.DIM_CHAMPION_SQL),
    ("most_tracked_lol_players", P.most_tracked_lol_players, P.MOST_TRACKED_LOL_PLAYERS_SQL),
    ("lol_recent_matches", P.lol_recent_matches, P.LOL_RECENT_MATCHES_SQL),
    ("lol_recommendations", P.lol_recommendations, P.LOL_RECOMMENDATIONS_SQL),
    ("lol_leaderboard", P.lol_leaderboard, P.LOL_LEADERBOARD_SQL),
]


@pytest.mark.parametrize("name,plan,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, duck, name, plan, sql):
    assert_same_rows(spark_pdf(plan(spark, sf_dir)), duck.sql(sql).df())


def _seed(spark):
    """Six bottom-lane matches of one made-up player, GOLD II with 44 points."""
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(6):
        me = {"puuid": "P1", "championName": "Ashe" if i % 2 == 0 else "Jinx", "championId": 22,
              "teamPosition": "BOTTOM", "individualPosition": "BOTTOM", "win": i % 2 == 0,
              "kills": 8 + i, "deaths": 3 + i % 3, "assists": 7 + i, "goldEarned": 12400 + 500 * i,
              "totalMinionsKilled": 194 + 8 * i, "neutralMinionsKilled": 0}
        other = dict(me, puuid="P2")
        raw = {"metadata": {"matchId": f"M{i}"},
               "info": {"gameDuration": 1800 + 40 * i, "queueId": 420, "participants": [other, me]}}
        rows.append((f"M{i}", "P1", t0, 1800 + 40 * i, 420, json.dumps(raw), t0))
    matches = spark.createDataFrame(rows, "match_id string, puuid string, game_creation timestamp, "
                                    "game_duration int, queue_id int, raw_json string, captured_at timestamp")
    ranked = json.dumps([{"queueType": "RANKED_SOLO_5x5", "tier": "GOLD", "rank": "II", "leaguePoints": 44}])
    profiles = spark.createDataFrame(
        [("P1", "Seed", "LA1", "la1", ranked, "[]", t0)],
        "puuid string, game_name string, tag_line string, platform string, ranked_data string, "
        "mastery_data string, captured_at timestamp")
    return matches, profiles


def test_seed_player(spark):
    matches, profiles = _seed(spark)
    mf = L.lol_match_features(matches)
    feats = L.lol_player_features(mf, profiles)
    f = feats.collect()[0]
    assert f.win_rate == 50 and round(f.avg_kda, 4) == 5.1333
    assert round(f.cs_per_min, 4) == 6.7511 and round(f.gold_per_min, 4) == 430.6394
    ranks = L.score_lol_ranks(profiles).collect()[0]
    assert round(ranks.ranked_score, 3) == 4.694 and ranks.ranked_tier == "GOLD"
    table = L.player_table(feats, L.score_lol_ranks(profiles))
    h = L.lol_skill_heuristic(table).collect()[0]
    assert h.skill_value == 4.3969 and h.skill_label == "Intermedio"
    assert L.lol_playstyle(feats).collect()[0].playstyle_label == "Carry agresivo"
    proj = L.lol_rank_projection(table).collect()[0]
    assert (proj.predicted_rank_score, proj.predicted_rank, proj.confidence) == (4.914, "GOLD I", "baja")
    focus = L.lol_focus_areas(feats).collect()
    assert [(r.area, r.priority) for r in focus] == [("win_rate", "medium")]
    recs = L.lol_recommendations(L.lol_champion_stats(mf)).collect()
    first = [r for r in recs if r.position == 1][0]
    assert first.champion == "Ashe" and first.is_next_pick
    pick = L.beginner_pick(L.lol_recommendations(L.lol_champion_stats(mf)), feats).collect()[0]
    assert pick.beginner_pick == "Ashe"


def test_missing_participant_and_unranked(spark):
    matches, profiles = _seed(spark)
    alien = matches.withColumn("puuid", F.lit("NOPE"))
    assert L.lol_match_features(alien).count() == 0
    no_rank = profiles.withColumn("ranked_data", F.lit("[]"))
    r = L.score_lol_ranks(no_rank).collect()[0]
    assert r.ranked_score == 0.0 and r.ranked_tier is None


def test_skill_clusters_recover_planted_groups(spark):
    """Three well separated made-up groups of players get three labels in strength order."""
    rows = []
    for g, (wr, kda, cs) in enumerate([(40.0, 1.0, 4.0), (55.0, 3.0, 6.0), (70.0, 6.0, 9.0)]):
        for j in range(6):
            rows.append((f"p{g}{j}", wr + j * 0.1, kda + j * 0.01, 5.0, 5.0, 5.0, cs, 400.0, float(g)))
    table = spark.createDataFrame(rows, "puuid string, win_rate double, avg_kda double, avg_kills double, "
                                  "avg_deaths double, avg_assists double, cs_per_min double, "
                                  "gold_per_min double, ranked_score double")
    got = {r.puuid: r.skill_label for r in P.skill_clusters(table, starts=4).collect()}
    assert {got[f"p0{j}"] for j in range(6)} == {"Casual"}
    assert {got[f"p1{j}"] for j in range(6)} == {"Intermedio"}
    assert {got[f"p2{j}"] for j in range(6)} == {"Competitivo"}
