"""What jobs leave in stored tables besides their result, and outcomes worked out by hand."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from gamelens.operators import telemetry as T
from gamelens.operators.warehouse import export_shop_appearances
from gamelens.plans import predictions, replays, shop, warehouse
from gamelens.sources.tables import SCHEMAS, read_table


def test_rejected_and_unknown_items_are_kept_apart(spark, sf_dir, tmp_path):
    checked = shop.validate_appearances(spark, sf_dir, store=str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/rejected-appearances/v=1").count() == checked.where("not valid").count()
    rows = shop.explode_shop_appearances(spark, sf_dir, store=str(tmp_path))
    known, unknown = (spark.read.parquet(f"{tmp_path}/{name}/v=1") for name in ("appearances", "unknown-items"))
    assert known.count() + unknown.count() == rows.count()
    assert unknown.join(read_table(spark, sf_dir, "cosmetics"), "cosmetic_id").isEmpty()


def test_outbox_message_and_size_guard(spark):
    created = dt.datetime(2026, 1, 2, 3, 4, 5, 678901)
    rows = [(i, "stats", json.dumps({"a": 1}), None, agent, 200, size, 7, "osirion", None, json.dumps({"b": body}), created)
            for i, agent, size, body in (("1", None, 10, "x"), ("2", None, 901, "x"), ("3", None, 10, "y" * 900), ("4", "u" * 900, 10, "x"))]
    outbox = T.build_outbox(spark.createDataFrame(rows, SCHEMAS["api_calls"]), max_bytes=900)
    sent = {r.id: json.loads(r.payload) for r in outbox.collect()}
    assert sent["1"] == {
        "id": "1", "action": "stats", "parameters": {"a": 1}, "sourceIp": None, "userAgent": None, "responseStatus": 200, "responseSize": 10,
        "durationMs": 7, "apiSource": "osirion", "endpointUrl": None, "responseBody": {"b": "x"}, "responseBodyTruncated": False,
        "timestamp": "2026-01-02T03:04:05.678901Z"}
    assert sent["2"]["responseBody"] is None and sent["2"]["responseBodyTruncated"]
    got = {r.id: (r.outcome, r.bytes is None, r.published) for r in T.guard_message_size(outbox, max_bytes=900).collect()}
    assert got == {"1": ("sent", False, True), "2": ("sent", False, True), "3": ("truncated", False, True), "4": ("dead", True, True)}


def test_export_is_full_although_some_items_are_unknown(spark):
    day = dt.date(2026, 1, 1)
    shown = [(str(i), "gone" if i < 5 else "item", day + dt.timedelta(10 - i), "s", None, None, None) for i in range(10)]
    appearances = spark.createDataFrame(shown, "id string, cosmetic_id string, shop_date date, source string, regular_price int, "
                                               "final_price int, ingested_at timestamp")
    cosmetics = spark.createDataFrame([("item", "n", "t", "r")], "cosmetic_id string, name string, type string, rarity string")
    assert {r.id for r in export_shop_appearances(appearances, cosmetics, 4).collect()} == {"5", "6", "7", "8"}


def test_offer_takes_the_prediction_of_its_first_predicted_item(spark, sf_dir):
    offers = predictions.offers_with_predictions(spark, sf_dir)
    current = predictions.P.current_predictions(read_table(spark, sf_dir, "cosmetic_predictions"))
    wrong = offers.join(current.select(F.col("cosmetic_id").alias("predicted_item_id"), F.col("confidence_score").alias("c")),
                        "predicted_item_id").where("not (c <=> confidence_score)")
    assert offers.where("predicted_item_id is not null").count() > 0 and wrong.isEmpty()


def test_agenda_lists_each_section_in_order(spark, sf_dir):
    rows = warehouse.tournament_agenda(spark, sf_dir).collect()
    past = [r.position for r in rows if r.section == "past"]
    assert sorted(past) == list(range(1, len(past) + 1)) and 0 < len(past) <= 12
