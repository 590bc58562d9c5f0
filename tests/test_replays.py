"""Replay queries against SQL and hand-built replay rows."""

import datetime as dt
import random

import pytest

from gamelens.operators import clustering as C
from gamelens.operators import replays as R
from gamelens.plans import replays as P
from tests.conftest import assert_same_rows, duck_for, spark_pdf

CASES = [
    ("replay_features", P.replay_features, P.REPLAY_FEATURES_SQL),
    ("replay_stats_daily", P.replay_stats_daily, P.REPLAY_STATS_DAILY_SQL),
    ("replay_batch_summary", P.replay_batch_summary, P.REPLAY_BATCH_SUMMARY_SQL),
    ("replay_player_metrics", P.replay_player_metrics, P.REPLAY_PLAYER_METRICS_SQL),
    ("replay_trends", P.replay_trends, P.REPLAY_TRENDS_SQL),
    ("normalize_replays", P.normalize_replays, P.NORMALIZE_REPLAYS_SQL),
    ("replays_for_players", P.replays_for_players, P.REPLAYS_FOR_PLAYERS_SQL),
]


@pytest.mark.parametrize("name,plan,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, duck, name, plan, sql):
    assert_same_rows(spark_pdf(plan(spark, sf_dir)), duck.sql(sql).df(), rel=1e-6)


@pytest.mark.parametrize("name,plan,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, plan, sql):
    assert_same_rows(spark_pdf(plan(spark, odd_dir)), duck_for(odd_dir).sql(sql).df(), rel=1e-6)


def _planted(spark, n_per=6):
    """Made-up replay features in three well separated groups for one player."""
    rows = []
    centers = [(0.1, 100, 1, 0.1, 50, 40, 1000.0), (5.0, 3000, 8, 0.9, 60, 50, 1100.0),
               (0.5, 300, 1, 0.2, 4000, 3500, 1200.0)]
    for g, c in enumerate(centers):
        for j in range(n_per):
            rows.append(("P", f"r{g}{j}", *[float(v) for v in (c[0] + j * 0.01, c[1] + j, c[2], c[3], c[4] + j, c[5] + j, c[6] + j)]))
    return spark.createDataFrame(rows, "player_id string, replay_id string, kd double, damage_to_players double, "
                                 "damage_ratio double, inverse_placement double, materials_gathered double, "
                                 "materials_used double, total_traveled double")


def test_grouped_kmeans_finds_planted_clusters(spark):
    pts = C.standardize(_planted(spark), ["player_id"], R.STYLE_FEATURES)
    cols = [f"z_{c}" for c in R.STYLE_FEATURES]
    got = {r.replay_id: r.cluster for r in C.kmeans(pts, ["player_id"], "replay_id", cols, n_starts=10).collect()}
    groups = [{got[f"r{g}{j}"] for j in range(6)} for g in range(3)]
    assert all(len(s) == 1 for s in groups) and len(set.union(*groups)) == 3


def test_small_groups_are_clustered_without_a_pass_per_iteration(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(g, f"{g}{i}", rng.random(), rng.random() if i else None) for g, n in (("a", 40), ("b", 7), ("c", 2)) for i in range(n)]
    points = spark.createDataFrame(rows, "g string, id string, x double, y double")
    args = (["g"], "id", ["x", "y"])
    found = {}
    for size in (100, 10):
        monkeypatch.setattr(C, "TASK_POINTS", size)
        spark.sparkContext.setJobGroup(f"groups of {size}", "")
        found[size] = {r.id: r.cluster for r in C.kmeans(points, *args).collect()}
    spark.sparkContext.setJobGroup("", "")
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("groups of 100")) < 8
    assert found[100] == found[10] == {r.id: r.cluster for r in C.kmeans_grouped(points, *args)[0].collect()}
    assert len(found[100]) == len(rows)


def test_playstyle_needs_three_replays(spark):
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    schema = ("replay_id string, player_id string, display_name string, placement int, created_at timestamp, "
              "eliminations int, deaths int, damage_to_players int, damage_from_players int, "
              "accuracy_percent double, assists int, revives int, materials_gathered int, materials_used int, "
              "total_traveled double, team_eliminations int")
    rows = [(f"x{i}", "A", "a", 1, t0, 1, 1, 10, 0, None, 0, 0, 5, 5, 1.0, 0) for i in range(2)]
    assert R.replay_playstyle(R.replay_features(spark.createDataFrame(rows, schema))).count() == 0
    rows3 = rows + [("x9", "A", "a", None, t0, 9, 0, 900, 0, None, 0, 0, 500, 5, 1.0, 0)]
    out = R.replay_playstyle(R.replay_features(spark.createDataFrame(rows3, schema))).collect()
    assert len(out) == 1 and out[0].replays == 3


def test_analysis_of_players_sends_no_join_side_through_the_driver(spark, sf_dir):
    from gamelens.sources.tables import read_table
    from gamelens.streaming.replay_analysis import analyse_players

    history = read_table(spark, sf_dir, "replay_matches")
    players = history.where("player_id is not null").select("player_id").distinct()
    out = analyse_players(history, players)
    assert len(out.collect()) == players.count()
    assert "Broadcast" not in out._jdf.queryExecution().executedPlan().toString()
