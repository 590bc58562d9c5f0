"""Player-progress queries against SQL and hand-built snapshots."""

import datetime as dt
import json

import pytest

from gamelens.operators import players as PL


SNAP = "account_id string, display_name string, platform string, stats string, ranked_data string, captured_at timestamp"


def _seed_seasons(spark, seasons):
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    past = [{"seasonName": f"S{i}", "stats": {"kd": kd, "winRate": wr, "matches": m}}
            for i, (kd, wr, m) in enumerate(seasons)]
    stats = json.dumps({"stats": {"kd": 2.0}, "pastSeasons": past})
    return spark.createDataFrame([("A", "a", None, stats, None, t0)], SNAP)


def test_seed_seasons(spark):
    snaps = _seed_seasons(spark, [(1.52, 8.1, 80), (1.83, 10.5, 102), ("2.18", 12.4, 184)])
    d = sorted(PL.season_deltas(snaps).collect(), key=lambda r: r.season_index)
    assert [r.kd_delta for r in d] == [0.0, 0.31, 0.35]
    f = PL.season_forecast(snaps).collect()[0]
    assert round(f.kd_slope, 2) == 0.33 and round(f.wr_slope, 2) == 2.15
    assert (f.predicted_kd, f.predicted_win_rate, f.trend) == (2.5033, 14.6333, 2)
    c = PL.season_skill_clusters(snaps).collect()[0]
    assert (c.seasons, c.skill_level, c.skill_label) == (3, 2, "Competitivo")


def test_short_season_series(spark):
    snaps = _seed_seasons(spark, [(1.0, 5.0, 10), (2.0, 6.0, 20)])
    c = PL.season_skill_clusters(snaps).collect()[0]
    assert (c.seasons, c.skill_level) == (2, 0)
    assert PL.season_forecast(_seed_seasons(spark, [(1.0, 5.0, 10)])).count() == 0


def test_rank_scores_accents_and_tokens(spark):
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    modes = {"modes": [
        {"rankingType": "ranked-br", "currentDivision": "Platino III", "promotionProgress": 50},
        {"rankingType": "ranked-zb", "currentDivision": {"divisionName": "Campeón"}},
        {"rankingType": "x", "currentDivision": "Élite", "promotionProgress": 90},
        {"rankingType": "y", "currentDivision": "Bass"},
    ]}
    snaps = spark.createDataFrame([("A", "a", None, None, json.dumps(modes), t0)], SNAP)
    got = {r.ranking_type: (r.tier, r.score) for r in PL.score_fortnite_ranks(snaps).collect()}
    assert got == {"ranked-br": (4, 12.5), "ranked-zb": (7, 17.0), "x": (6, 16.0), "y": (None, None)}


def test_changed_snapshots_keeps_moves_only(spark):
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("A", "a", None, json.dumps({"stats": {"totalMatches": m}}), None, t0 + dt.timedelta(hours=i))
            for i, m in enumerate([10, 10, 12, 12, 10])]
    rows.append(rows[1])  # an exact repeat
    got = [r.matches for r in sorted(PL.changed_snapshots(spark.createDataFrame(rows, SNAP)).collect(),
                                     key=lambda r: r.captured_at)]
    assert got == [10, 12, 10]
