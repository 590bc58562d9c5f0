"""Tournament queries against SQL and hand-built feeds and placements."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from gamelens.operators import tournaments as T


PL = ("account_id string, epic_username string, event_id string, event_window_id string, "
      "placement int, points double, eliminations double, assists double, avg_placement double, "
      "total_matches int, tournament_data string, captured_at timestamp")


def _one(spark, placement):
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([("A", None, "E", "W", placement, 10.0, 2.0, None, None, None, None, t0)], PL)


@pytest.mark.parametrize("rank,score,level", [(90, 61.2207, 3), (1000, 33.8833, 3), (5000, 27.5846, 2)])
def test_profile_score_known_answers(spark, rank, score, level):
    prof = T.tournament_profile(T.upsert_placements(_one(spark, rank)))
    got = T.competitive_level(prof).collect()[0]
    assert abs(got.profile_score - score) < 0.006 and got.level == level


def test_unranked_rows_give_no_profile(spark):
    assert T.tournament_profile(_one(spark, 0)).count() == 0
    assert T.tournament_profile(_one(spark, None)).count() == 0
    s = T.tournament_summary(_one(spark, 0)).collect()[0]
    assert s.events == 1 and s.best_placement is None


def _feeds(spark):
    win = lambda wid, b, e, main: {"eventWindowId": wid, "beginTime": b, "endTime": e, "round": 0,
                                   "scoreLocations": [
                                       {"isMain": False, "leaderboardEventId": "other"},
                                       {"isMain": main, "leaderboardEventId": "LB",
                                        "payoutTables": [{"ranks": [
                                            {"threshold": 1, "payouts": [{"quantity": 100, "rewardType": "ecomm", "value": "USD"}]},
                                            {"threshold": 10, "payouts": [{"quantity": 5, "rewardType": "ecomm", "value": "USD"}]}]}]}]}
    p1 = {"eventId": "E1", "regions": ["EU"], "displayData": {"titleLine1": " ", "longFormatTitle": ""},
          "eventWindows": [win("W1", "2026-01-01T10:00:00Z", "2026-01-01T12:00:00Z", True),
                           win("W2", "2026-01-02T10:00:00Z", "2026-01-02T12:00:00Z", True)]}
    p2 = {"eventId": "E2", "regions": ["NAE"], "displayData": {"longFormatTitle": "Cup"}, "eventWindows": []}
    t0 = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)
    rows = [("EU", "E1", json.dumps(p1), t0), ("NAE", "E1", json.dumps(p1), t0),
            ("NAE", "E2", json.dumps(p2), t0)]
    return spark.createDataFrame(rows, "feed_region string, event_id string, payload string, fetched_at timestamp")


def test_windows_status_and_prizes(spark):
    merged = T.merge_tournament_feeds(_feeds(spark))
    m = {r.event_id: r for r in merged.collect()}
    assert m["E1"].feed_region == "NAE" and m["E1"].window_count == 2 and m["E2"].window_count == 0
    windows = T.flatten_tournament_windows(merged)
    w = {(r.event_id, r.event_window_id): r for r in windows.collect()}
    assert w[("E1", "W1")].name == "E1" and w[("E1", "W1")].leaderboard_event_id == "LB"
    assert w[("E2", None)].name == "Cup"
    at = F.lit(dt.datetime(2026, 1, 1, 12, 0, tzinfo=dt.timezone.utc)).cast("timestamp")
    st = {r.event_id: r for r in T.tournament_status(windows, at).collect()}
    assert st["E1"].status == "live" and st["E1"].current_window == "W1"
    assert st["E1"].next_window == "W2" and st["E1"].soon is True and st["E2"].status == "past"
    prizes = sorted(T.tournament_prizes(merged).collect(), key=lambda r: (r.event_window_id, r.position))
    assert [(r.position, r.threshold, r.quantity, r.is_top) for r in prizes if r.event_window_id == "W1"] == \
        [(1, 1.0, 100.0, True), (2, 10.0, 5.0, False)]


def test_extract_placements_latest_call_wins(spark):
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    b1 = {"accountId": "A", "placements": [{"eventId": "E", "eventWindowId": "W", "placement": 5, "points": -1},
                                            {"eventId": "E", "eventWindowId": " ", "placement": 1}]}
    b2 = {"placements": [{"eventId": "E", "eventWindowId": "W", "placement": "7"}]}
    schema = ("id string, action string, parameters string, source_ip string, user_agent string, "
              "response_status int, response_size int, duration_ms int, api_source string, "
              "endpoint_url string, response_body string, created_at timestamp")
    calls = spark.createDataFrame([
        ("c1", "player-tournament-placements", '{"accountId":"A"}', None, None, 200, None, 1, None, None,
         json.dumps(b1), t0),
        ("c2", "player-tournament-placements-cached", '{"accountId":"A"}', None, None, 200, None, 1, None,
         None, json.dumps(b2), t0 + dt.timedelta(hours=1)),
    ], schema)
    rows = T.extract_placements(calls).collect()
    assert len(rows) == 1 and rows[0].placement == 7 and rows[0].account_id == "A"
    only_first = T.extract_placements(calls.where("id = 'c1'")).collect()
    assert only_first[0].placement == 5 and only_first[0].points is None
