"""Player analysis: per-mode stats, ranked history, tiers, rank forecast and report.

Inputs are small hand-built rows; every payload, account and name below is
made up for the test.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from gamelens.operators import analysis as A
from gamelens.plans import analysis as P
from gamelens.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 2, 1, 12, 0, tzinfo=dt.timezone.utc)


def _call(i, action, params, body, minutes=0, status=200):
    return (f"c{i}", action, json.dumps(params), None, None, status, None, 10, None, None,
            None if body is None else json.dumps(body), T0 + dt.timedelta(minutes=minutes))


def _calls(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["api_calls"])


def _snap(account, minutes, stats=None, ranked=None):
    return (account, "name", "epic", None if stats is None else json.dumps(stats),
            None if ranked is None else json.dumps(ranked), T0 + dt.timedelta(minutes=minutes))


def test_mode_stats_prefers_primary_and_derives_ratios(spark):
    per_mode = {"stats": {"solo": {"matchesPlayed": 10, "wins": 2, "kills": 16},
                          "duo": {"matches": 0, "kills": 5},
                          "squad": {"matches": "4", "wins": 0, "kills": 2, "kd": 0.7}}}
    grouped = {"data": {"stats": {"all": {
        "solo": {"matches": 20, "wins": 5, "kills": 30, "kd": 2.0, "winRate": 25.0},
        "ltm": {"matches": 3, "wins": 1, "kills": 1},
        "overall": {"matches": 23, "wins": 6, "kills": 31, "kd": 1.82}}}}}
    rows = [
        _call(1, "stats", {"accountId": "a1"}, per_mode, 5),
        _call(2, "fortnite-api-stats", {"accountId": "a1"}, grouped, 6),
        _call(3, "fortnite-api-stats", {"accountId": "a2", "timeWindow": "season"}, grouped, 1),
        _call(4, "fortnite-api-stats", {"accountId": "a2", "timeWindow": "season"},
              {"error": "x", "message": "y"}, 9),
        _call(5, "stats", {"accountId": "a3"}, {"accountId": "a3", "stats": {
            "kd": 1.5, "winRate": 10.0, "totalMatches": 200, "kills": 300}}, 1),
        _call(6, "stats", {"accountId": "a3"}, {"stats": {"kd": 9, "totalMatches": 1}}, 2, status=500),
    ]
    got = {(r.account_id, r.timeframe, r.mode): r
           for r in A.mode_stats(_calls(spark, rows)).collect()}
    assert {k for k in got if k[0] == "a1"} == {("a1", "lifetime", m) for m in ("solo", "squad", "overall")}
    solo = got[("a1", "lifetime", "solo")]
    assert solo.provider == "osirion" and solo.deaths == 8 and solo.kd == pytest.approx(2.0)
    assert solo.win_rate == pytest.approx(20.0) and solo.kills_per_match == pytest.approx(1.6)
    assert got[("a1", "lifetime", "squad")].kd == pytest.approx(0.7)
    summed = got[("a1", "lifetime", "overall")]
    assert (summed.matches, summed.wins, summed.kills, summed.deaths) == (14, 2, 18, 12)
    assert summed.kd == pytest.approx(1.5)
    # the secondary provider's grouped shape, with its own overall block
    a2 = {k[2]: r for k, r in got.items() if k[0] == "a2"}
    assert set(a2) == {"solo", "ltm", "overall"} and a2["overall"].kd == pytest.approx(1.82)
    assert a2["ltm"].deaths == 2 and all(r.timeframe == "season" for r in a2.values())
    # a flat lifetime block is read as the overall mode; wins follow the win rate
    flat = got[("a3", "lifetime", "overall")]
    assert (flat.matches, flat.wins, flat.deaths) == (200, 20, 180) and flat.kd == pytest.approx(1.5)


def test_ranked_history_tracks_priority_and_order(spark):
    ranked = {"data": {"ranks": [
        {"rankingType": "ranked-zb", "rankingTrackId": "s9", "currentDivision": "Gold I"},
        {"rankingType": "ranked-br", "rankingTrackId": "s9", "currentDivision": {"divisionName": "Gold III"},
         "highestDivision": "Platinum I", "promotionProgress": 40},
        {"rankingType": "ranked-br", "rankingTrackId": "l3ague", "currentDivision": "Unreal",
         "currentPlayerRanking": 812},
        {"rankingType": "ranked-br", "rankingTrackId": "s31", "currentDivision": "Diamante II"},
        {"rankingType": "ranked-figment-br", "rankingTrackId": "f1", "currentDivision": "Gold I"},
        {"rankingType": "ranked-reload-combined", "rankingTrackId": "r2", "currentDivision": "Oro II"},
        {"rankingType": "ranked-br", "rankingTrackId": "s1", "currentDivision": ""},
    ]}}
    snaps = spark.createDataFrame([_snap("p1", 5, ranked=ranked), _snap("p1", 1, ranked={"modes": []})],
                                  SCHEMAS["player_snapshots"])
    rows = A.ranked_history(snaps).orderBy("category", "seq").collect()
    br = [r for r in rows if r.category == "br"]
    assert [r.track_id for r in br] == ["s9", "s31", "l3ague"]
    assert [r.season_label for r in br] == ["Temp. 10", "Temp. 31", "Actual"]
    s9 = br[0]
    assert s9.ranking_type == "ranked-br" and s9.current_rank == "Gold III"
    assert s9.highest_rank == "Platinum I" and s9.rank_value == 3 and s9.highest_rank_value == 4
    assert s9.rank_score == pytest.approx(7 + 2 + 0.4) and s9.highest_rank_score == pytest.approx(11.0)
    assert br[2].global_ranking == 812 and br[2].rank_score == 18.0
    reload = [r for r in rows if r.category == "reload"]
    assert [(r.track_id, r.rank_value) for r in reload] == [("r2", 3)]


@pytest.mark.parametrize("values, score, confidence, direction", [
    ([4.0, 7.0], 10.0, "baja", "rising"),           # slope 3, last change 3
    ([10.0, 12.0, 14.0, 16.0], 18.0, "alta", "rising"),  # on a line
    ([18.0, 9.0, 12.0], 9.0, "baja", "falling"),    # slope -3, mean change -3, mean distance 2.67
    ([5.0, 5.0, 6.0], 6.5, "media", "rising"),      # slope 0.5, mean change 0.5, mean distance 0.22
    ([7.0], 7.0, "baja", "hold"),
])
def test_rank_forecast(spark, values, score, confidence, direction):
    rows = [("p", "br", f"t{i}", i + 1, v, v, 0, 0) for i, v in enumerate(values)]
    hist = spark.createDataFrame(rows, "account_id string, category string, track_id string, seq int, "
                                       "rank_score double, highest_rank_score double, rank_value int, "
                                       "highest_rank_value int")
    got = A.rank_forecast(hist).collect()[0]
    assert got.predicted_score == pytest.approx(score)
    assert (got.confidence, got.direction) == (confidence, direction)


def test_score_to_rank_name(spark):
    df = spark.createDataFrame([(1.0,), (5.5,), (15.9,), (16.2,), (17.0,), (25.0,)], "s double")
    names = [r[0] for r in df.select(A.score_to_rank_name(F.col("s"))).collect()]
    assert names == ["Bronce I", "Plata II", "Diamante III", "Elite", "Campeon", "Unreal"]


def test_player_tier_rules(spark):
    life = {"stats": {"kd": 9.0, "winRate": 31.0, "totalMatches": 500, "kills": 2000}}
    weak = {"stats": {"kd": 0.4, "winRate": 1.0, "totalMatches": 50, "kills": 20},
            "pastSeasons": [{"seasonName": "S1", "stats": {"kd": 1.4, "winRate": 5.0, "matches": 100,
                                                           "kills": 90}}]}
    snaps = spark.createDataFrame([
        _snap("strong", 1, stats=life), _snap("weak", 1, stats=weak),
        _snap("ladder", 1, ranked={"modes": [{"rankingType": "ranked-br", "currentDivision": "Unreal",
                                              "currentPlayerRanking": 4000}]}),
    ], SCHEMAS["player_snapshots"])
    placements = spark.createDataFrame([
        ("pro", None, "e1", "w1", 7, 50.0, 3.0, None, None, 5, None, T0),
        ("pro", None, "e1", "w1", 900, 1.0, 0.0, None, None, 5, None, T0 - dt.timedelta(days=1)),
    ], SCHEMAS["player_tournament_placements"])
    got = {r.account_id: r for r in A.player_tier(snaps, placements).collect()}
    assert got["pro"].tier == "S" and got["pro"].reason == "tournament_elite"
    assert got["strong"].tier == "S" and got["strong"].reason == "stats_elite"
    assert got["ladder"].tier == "A" and got["ladder"].reason == "tournament_or_ladder"
    # blended: season weight 0.7 at 100 matches
    w = got["weak"]
    assert w.kd == pytest.approx(1.4 * 0.7 + 0.4 * 0.3) and w.stats_source == "blended"
    assert w.win_rate == pytest.approx(5.0 * 0.7 + 1.0 * 0.3) and w.tier == "C"


def test_analysis_queries_run_on_odd_rows(spark, odd_dir):
    for plan in (P.mode_stats, P.ranked_history, P.player_tier, P.player_report):
        df = plan(spark, odd_dir)
        assert df.count() >= 0
    report = P.player_report(spark, odd_dir)
    sections = {r.section for r in report.select("section").distinct().collect()}
    assert {"mode", "tier", "tournament", "placement", "forecast", "snapshot"} <= sections
    keys = report.groupBy("account_id", "section", "metric", "period").count()
    assert keys.where("count > 1").count() == 0
