"""Jobs over raw provider payloads, leaderboards, replays and the relay: SQL, hand-worked rows and restarts."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from gamelens.operators import  predictions
from gamelens.operators import replay_feeds
from gamelens.plans import  delivery
from gamelens.sources.stored import StoredTable
from gamelens.sources.tables import SCHEMAS, read_table
from gamelens.streaming import relay


def _time(*args):
    return dt.datetime(*args)


# --- stored tables

def test_upsert_changes_nothing_when_repeated_and_survives_a_failed_run(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "t"), "k string, a int, b int, at int", ["k"])
    rows = spark.createDataFrame([("x", 1, 1, 5), (None, 2, 2, 5)], table.schema)
    assert table.read().count() == 0
    first = sorted(table.upsert(rows).collect(), key=str)
    assert sorted(table.upsert(rows).collect(), key=str) == first
    later = spark.createDataFrame([("x", 8, 8, 4), (None, 9, 9, 6), ("new", 7, 7, 1)], table.schema)
    got = {tuple(r) for r in table.upsert(later, newest="at", keep=["b"]).collect()}
    assert got == {("x", 1, 1, 5), (None, 9, 2, 6), ("new", 7, 7, 1)}
    failing = rows.withColumn("a", F.expr("cast(raise_error('made to fail') as int)"))
    with pytest.raises(Exception, match="made to fail"):
        table.upsert(failing)
    assert {tuple(r) for r in table.read().collect()} == got
    assert {tuple(r) for r in table.upsert(later, newest="at", keep=["b"]).collect()} == got


def test_insert_returns_only_new_rows(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "t"), "k string, a int", ["k"])
    assert table.insert(spark.createDataFrame([("x", 1), (None, 2)], table.schema)).count() == 2
    added = table.insert(spark.createDataFrame([("x", 5), (None, 5), ("y", 5)], table.schema)).collect()
    assert [tuple(r) for r in added] == [("y", 5)]
    assert {tuple(r) for r in table.read().collect()} == {("x", 1), (None, 2), ("y", 5)}


# --- relay

def _calls(spark, ids, size=10):
    rows = [(i, "" if i == "a0" else "stats", json.dumps({"n": i}), None, None, 200, size, 5, None, None,
             json.dumps({"body": "x" * size}), _time(2026, 1, 1, 0, 0, n)) for n, i in enumerate(ids)]
    return spark.createDataFrame(rows, SCHEMAS["api_calls"])


def test_relay_loses_nothing_when_it_fails_and_restarts(spark, tmp_path):
    source, root, sent = str(tmp_path / "calls"), str(tmp_path / "relay"), []
    for name in "abc":
        _calls(spark, [f"{name}{i}" for i in range(4)]).coalesce(1).write.mode("append").parquet(source)

    def send(messages, batch_id):
        sent.extend(r.id for r in messages.collect())
        if batch_id == 1 and sent.count(sent[-1]) == 1:
            raise RuntimeError("the broker went away")

    def run():
        stream = spark.readStream.schema(SCHEMAS["api_calls"]).option("maxFilesPerTrigger", 1).parquet(source)
        relay.start_relay(stream, root, send=send).awaitTermination()

    with pytest.raises(Exception, match="the broker went away"):
        run()
    assert relay.read_relayed(spark, root).count() == 4
    run()
    run()
    messages = relay.read_relayed(spark, root).collect()
    assert sorted(r.id for r in messages) == sorted(f"{n}{i}" for n in "abc" for i in range(4))
    assert len(sent) == 16 and relay.read_relayed(spark, root, "published", relay.PUBLISHED_SCHEMA).count() == 12
    assert {r.message_key for r in messages if r.id == "a0"} == {None}


def test_relay_strips_large_bodies_and_stores_dead_letters(spark, tmp_path):
    calls = _calls(spark, ["small"]).union(_calls(spark, ["large"], 2000)).union(
        _calls(spark, ["huge"]).withColumn("user_agent", F.repeat(F.lit("u"), F.lit(3000))))
    calls.write.parquet(str(tmp_path / "calls"))
    root = str(tmp_path / "relay")
    stream = spark.readStream.schema(SCHEMAS["api_calls"]).parquet(str(tmp_path / "calls"))
    relay.start_relay(stream, root, max_bytes=1000).awaitTermination()
    got = {r.id: (r.truncated, json.loads(r.value)["responseBody"]) for r in relay.read_relayed(spark, root).collect()}
    assert got == {"small": (False, {"body": "x" * 10}), "large": (True, None)}
    [dead] = relay.read_relayed(spark, root, "dead_letters", relay.DEAD_LETTER_SCHEMA).collect()
    assert (dead.offset_value, dead.message_key) == ("huge", "stats") and "uuu" in dead.raw_value


def test_relay_sends_every_call_of_the_log(spark, sf_dir):
    ids = delivery.relay_outbox(spark, sf_dir).select("id")
    calls = read_table(spark, sf_dir, "api_calls").select("id")
    assert ids.exceptAll(calls).isEmpty() and calls.exceptAll(ids).isEmpty()


# --- provider times


# --- comparison

def _capture(capture, account, groups, rival=None, day=1):
    fields = ["kills", "matches", "wins", "deaths", "score", "minutes_played", "top3", "top5", "top10"]
    groups = [(device, mode, *[figures.get(f) for f in fields]) for device, mode, figures in groups]
    return capture, account, "osirion", "season", groups, None, rival, _time(2026, 1, day)


# --- catalog, overviews, offers and replays

def _payloads(spark, rows):
    base = dict.fromkeys(["payload_id", "item", "fetched_at", "platform_route", "regional_route", "overview", "offers"])
    return spark.createDataFrame([tuple({**base, **r}.values()) for r in rows], SCHEMAS["provider_payloads"])


def test_offer_search(spark, sf_dir):
    payloads = read_table(spark, sf_dir, "provider_payloads")
    every = predictions.search_offers(payloads)
    row = every.where("length(title) > 4").first()
    found = predictions.search_offers(payloads, row.section, f"  {row.title.upper()} ")
    assert 0 < found.count() < every.count() and {r.section for r in found.collect()} == {row.section}
    assert predictions.search_offers(payloads, text=" ").count() == every.count()


def test_owner_has_most_votes_then_most_eliminations_then_the_least_id(spark):
    def player(name, kills, bot=False):
        return "s" + name, name, name, bot, kills, None, None

    def replay(name, upload, official, *players):
        return name, upload, "f", None, _time(2026, 1, 1), 1.0, official, None, list(players), [], None, None

    rows = [
        replay("1", "votes", 3, player("a", 3), player("B", 3)), replay("2", "votes", 9, player("a", 1), player("b", 9)),
        replay("3", "votes", None, player("a", 50)),
        replay("4", "kills", 2, player("x", 2)), replay("5", "kills", 7, player("y", 7), player("bot", 7, True)),
        replay("6", "ids", 1, player("n", 1), player("M", 1), player(" ", 1)), replay("7", "none", 5, player("n", 1))]
    got = {r.upload_id: r.owner_id for r in replay_feeds.infer_owners(spark.createDataFrame(rows, SCHEMAS["decoded_replays"])).collect()}
    assert got == {"votes": "b", "kills": "y", "ids": "m"}
