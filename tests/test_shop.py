"""Shop queries against their SQL statements and hand-built payloads."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from gamelens.operators import shop as S, shop_model as M
from gamelens.plans import shop as P
from tests.conftest import assert_same_rows, spark_pdf

CASES = [
    ("fact_shop_appearances", P.fact_shop_appearances, P.FACT_SHOP_APPEARANCES_SQL),
    ("validate_appearances", P.validate_appearances, P.VALIDATE_APPEARANCES_SQL),
    ("appearance_blocks", P.appearance_blocks, P.APPEARANCE_BLOCKS_SQL),
    ("cosmetic_features", P.cosmetic_features, P.COSMETIC_FEATURES_SQL),
    ("quick_shop_prediction", P.quick_shop_prediction, P.QUICK_SHOP_PREDICTION_SQL),
    ("cosmetic_appearance_ranking", P.cosmetic_appearance_ranking, P.COSMETIC_APPEARANCE_RANKING_SQL),
    ("top_cosmetic_features", P.top_cosmetic_features, P.TOP_COSMETIC_FEATURES_SQL),
    ("search_cosmetics", P.search_cosmetics, P.SEARCH_COSMETICS_SQL),
    ("shop_gap_training_rows", P.shop_gap_training_rows, P.SHOP_GAP_TRAINING_ROWS_SQL),
]


@pytest.mark.parametrize("name,plan,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, duck, name, plan, sql):
    assert_same_rows(spark_pdf(plan(spark, sf_dir)), duck.sql(sql).df())


def _seed_appearances(spark, second_source_last_day=False):
    """Item i appears d days before the as-of day when (d + i) % (i + 2) == 0."""
    as_of = dt.date(2026, 5, 25)
    rows = []
    for i in range(3):
        for d in range(36):
            if (d + i) % (i + 2) == 0:
                rows.append((f"a{i}-{d}", f"item{i}", as_of - dt.timedelta(days=d), "fortnite-api"))
    if second_source_last_day:
        rows.append(("a0-dup", "item0", as_of, "osirion"))
    apps = spark.createDataFrame(rows, "id string, cosmetic_id string, shop_date date, source string")
    cat = spark.createDataFrame([(f"item{i}",) for i in range(3)] + [("never",)], "cosmetic_id string")
    return apps, cat, as_of


def test_seed_blocks_and_confidence(spark):
    apps, cat, as_of = _seed_appearances(spark)
    got = {r.cosmetic_id: r for r in S.cosmetic_features(cat, apps, as_of).collect()}
    assert (got["item0"].appearances_count, got["item1"].appearances_count,
            got["item2"].appearances_count) == (18, 12, 9)
    assert got["item0"].avg_gap_days == 2 and got["item1"].avg_gap_days == 3
    assert got["item2"].avg_gap_days == 4 and got["item1"].days_since_last_seen == 2
    assert got["never"].appearances_count == 0 and got["never"].first_seen is None
    q = {r.cosmetic_id: r for r in S.quick_shop_prediction(
        S.cosmetic_features(cat, apps, as_of), F_lit_date(as_of)).collect()}
    assert [q[f"item{i}"].confidence_score for i in range(3)] == [0.7163, 0.6239, 0.5601]


def F_lit_date(d):
    from pyspark.sql import functions as F
    return F.lit(d).cast("date")


def test_second_source_same_day_opens_block(spark):
    apps, cat, as_of = _seed_appearances(spark, second_source_last_day=True)
    got = {r.cosmetic_id: r for r in S.cosmetic_features(cat, apps, as_of).collect()}
    r = got["item0"]
    assert r.appearances_count == 18 and r.max_block_length == 2
    assert abs(r.avg_gap_days - 1.8824) < 1e-4 and abs(r.gap_stddev - 0.4851) < 1e-4


def _calls(spark, rows):
    schema = ("id string, action string, parameters string, source_ip string, user_agent string, "
              "response_status int, response_size int, duration_ms int, api_source string, "
              "endpoint_url string, response_body string, created_at timestamp")
    full = [(r[0], r[1], "{}", None, None, r[2], None, 10, r[3], None, r[4], r[5]) for r in rows]
    return spark.createDataFrame(full, schema)


def test_shop_payload_extractors(spark):
    t0 = dt.datetime(2026, 1, 2, 10, 0, tzinfo=dt.timezone.utc)
    body1 = {"data": {"date": "2026-01-02T00:00:00Z", "hash": "h1", "entries": [
        {"offerId": "o1", "regularPrice": 1500, "finalPrice": "1200", "giftable": True,
         "brItems": [{"id": "X"}, {"id": " "}], "tracks": [{"id": "T"}]},
        {"offerId": "o2", "regularPrice": 800, "finalPrice": 800, "cars": [{"id": "X"}]}]}}
    body2 = {"date": "2026-01-02", "hash": "h2", "entries": [
        {"offerId": "o3", "brItems": [{"id": "X"}]}]}
    history = {"featured": [{"price": 100}, {"price": "50"}], "daily": [{"price": "x"}]}
    calls = _calls(spark, [
        ("c1", "shop", 200, "fortnite-api", json.dumps(body1), t0),
        # double-encoded body, later call for the same day and source
        ("c2", "shop-cached", 200, "fortnite-api", json.dumps(json.dumps(body2)),
         t0 + dt.timedelta(hours=1)),
        ("c3", "shop", 500, "fortnite-api", json.dumps(body1), t0),
        ("c4", "shop", 200, None, json.dumps(history), t0),
        ("c5", "shop", 200, "osirion", "not json", t0),
    ])
    daily = {(r.shop_date.isoformat(), r.source): r for r in S.extract_daily_shop(calls).collect()}
    assert set(daily) == {("2026-01-02", "fortnite-api"), ("2026-01-02", "unknown")}
    assert daily[("2026-01-02", "fortnite-api")].hash == "h2"
    assert daily[("2026-01-02", "fortnite-api")].entries_count == 1
    totals = {r.id: r for r in S.shop_totals(calls).collect()}
    assert set(totals) == {"c1", "c2", "c4"}
    assert totals["c4"].items_count == 3 and totals["c4"].items_vbucks_total == 150
    assert totals["c1"].items_count == 2 and totals["c1"].final_price_total == 2000
    apps = {(r.cosmetic_id, r.source): r for r in S.explode_shop_appearances(calls).collect()}
    assert set(apps) == {("X", "fortnite-api"), ("T", "fortnite-api")}
    assert apps[("X", "fortnite-api")].offer_id == "o3"
    assert apps[("T", "fortnite-api")].final_price == 1200
    assert apps[("T", "fortnite-api")].giftable is True
    only_first = S.explode_shop_appearances(calls.where("id = 'c1'")).collect()
    assert {r.cosmetic_id: r.offer_id for r in only_first} == {"X": "o2", "T": "o1"}


def test_forest_counts_repeated_rows_and_splits_every_index(spark):
    # Made-up gaps: 60 indexes, each with its own gap, in 50 equal rows; emotes return a hundred days later.
    training = (spark.range(60 * 50 * 2).select(
        (F.col("id") % 60).alias("appearance_index"), F.when(F.col("id") < 3000, "outfit").otherwise("emote").alias("type"),
        F.lit("rare").alias("rarity"), F.lit("unknown").alias("series"))
        .withColumn("days_since_previous", F.col("appearance_index") * 3 % 59 + F.when(F.col("type") == "emote", 100).otherwise(0)))
    model = M.train_shop_gap_model(training, num_trees=5)
    items = [(str(i), i, 0, 1.0) for i in range(3, 60)]
    features = spark.createDataFrame(items, "cosmetic_id string, appearances_count long, days_since_last_seen int, avg_gap_days double")
    catalog = features.select("cosmetic_id", F.when(F.col("appearances_count") % 2 == 0, "outfit").otherwise("emote").alias("type"),
                              F.lit("rare").alias("rarity"), F.lit(None).cast("string").alias("series"))
    got = M.predict_shop_returns(features, catalog, model, F.lit("2025-01-01").cast("date")).collect()
    assert {r.cosmetic_id: r.predicted_days_until_next for r in got} == {
        str(i): i * 3 % 59 + 100.0 * (i % 2) for i in range(3, 60)}
    assert M.train_shop_gap_model(training.limit(19)) is None
