"""Stored predictions, shop offers and ranks against SQL or rows worked out by hand."""

import datetime as dt

import pytest

from gamelens.operators import players, shop, telemetry
from gamelens.plans import predictions as P
from tests.conftest import assert_same_rows, spark_pdf


@pytest.mark.parametrize("query, sql", [
    (P.top_predictions, P.TOP_PREDICTIONS_SQL), (P.prediction_backtest, P.PREDICTION_BACKTEST_SQL),
    (P.shop_sections, P.SHOP_SECTIONS_SQL)])
def test_matches_sql(spark, duck, sf_dir, query, sql):
    assert_same_rows(spark_pdf(query(spark, sf_dir)), duck.execute(sql).df())


def test_every_offer_stays_and_exports_keep_known_items(spark, sf_dir, odd_dir):
    for base in (sf_dir, odd_dir):
        offers = P.offers_with_predictions(spark, base)
        assert offers.count() == offers.select("shop_id", "position").distinct().count()
        assert P.upcoming_returns(spark, base).count() <= 10
        assert P.export_predictions(spark, base).where("created_at is null").count() == 0


def test_blocks_with_one_start_are_ordered_by_their_end(spark):
    day = dt.date(2026, 1, 1)
    rows = [("x", day + dt.timedelta(d), s) for d, s in ((0, "a"), (0, "b"), (1, "b"), (5, "a"))]
    blocks = shop.appearance_blocks(spark.createDataFrame(rows, "cosmetic_id string, shop_date date, source string"))
    got = [(r.block_index, r.block_start.day, r.block_end.day, r.gap_days) for r in blocks.orderBy("block_index").collect()]
    assert got == [(1, 1, 1, None), (2, 1, 2, 0), (3, 6, 6, 4)]


def test_current_rank_prefers_combined_battle_royale(spark):
    modes = [("ranked-zb", "t", "Gold I", "Gold I", 50.0, None), ("ranked-br-combined", "t", "Unreal", "Unreal", 1.0, 7)]
    blank = [("ranked-br", "t", " ", None, None, None)]
    t = dt.datetime(2026, 1, 1)
    rows = [("1", "a", modes, t), ("2", "b", modes[:1], t), ("3", "c", blank, t), ("4", "d", [], t)]
    captures = spark.createDataFrame(rows, (
        "capture_id string, account_id string, modes array<struct<ranking_type string, ranking_track_id string, "
        "current_division string, highest_division string, promotion_progress double, current_player_ranking int>>, "
        "captured_at timestamp"))
    labels = {r.account_id: r.label for r in players.current_rank(captures).collect()}
    assert labels == {"a": "unreal #7", "b": "Gold I (50%)", "c": "sin rank", "d": "sin rank"}


def test_call_log_derives_its_source(spark):
    rows = [("1", "lol-match", "https://osirion", "unknown", None, "ä"), ("2", "stats", "https://tracker-gg/x", "1.1.1.1", "u", None),
            ("3", "stats", None, None, "u", "")]
    calls = spark.createDataFrame(rows, "id string, action string, endpoint_url string, source_ip string, user_agent string, "
                                        "response_body string").selectExpr("*", "200 response_status", "1 duration_ms",
                                                                           "current_timestamp() created_at")
    got = [(r.api_source, r.source_ip, r.user_agent, r.response_size)
           for r in telemetry.build_call_log(calls).orderBy("id").collect()]
    assert got == [("riot", None, "unknown", 2), ("tracker-gg", "1.1.1.1", "u", 0), ("unknown", None, "u", 0)]
