"""Warehouse reports against SQL, plus invariants for the model-backed and
file-writing jobs.  Rows built here are made up for the test."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gamelens.operators import warehouse as W
from gamelens.plans import warehouse as P
from tests.conftest import assert_same_rows, duck_for, spark_pdf

CASES = [
    ("latest_reliability", P.latest_reliability, P.LATEST_RELIABILITY_SQL),
    ("latest_stream_metrics", P.latest_stream_metrics, P.LATEST_STREAM_METRICS_SQL),
    ("action_catalog", P.action_catalog, P.ACTION_CATALOG_SQL),
    ("outbox_backlog", P.outbox_backlog, P.OUTBOX_BACKLOG_SQL),
    ("warehouse_row_counts", P.warehouse_row_counts, P.WAREHOUSE_ROW_COUNTS_SQL),
    ("recent_calls", P.recent_calls, P.RECENT_CALLS_SQL),
    ("dim_cosmetic", P.dim_cosmetic, P.DIM_COSMETIC_SQL),
    ("export_shop_appearances", P.export_shop_appearances, P.EXPORT_SHOP_APPEARANCES_SQL),
    ("export_lol_snapshots", P.export_lol_snapshots, P.EXPORT_LOL_SNAPSHOTS_SQL),
    ("cache_lookups", P.cache_lookups, P.CACHE_LOOKUPS_SQL),
    ("validate_api_calls", P.validate_api_calls, P.VALIDATE_API_CALLS_SQL),
]


@pytest.mark.parametrize("name,plan,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, duck, name, plan, sql):
    assert_same_rows(spark_pdf(plan(spark, sf_dir)), duck.sql(sql).df())


@pytest.mark.parametrize("name,plan,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, plan, sql):
    assert_same_rows(spark_pdf(plan(spark, odd_dir)), duck_for(odd_dir).sql(sql).df())


def test_summaries_are_one_row_and_consistent(spark, sf_dir):
    counts = {r.vista: r.filas for r in P.warehouse_row_counts(spark, sf_dir).collect()}
    summary = P.warehouse_summary(spark, sf_dir).collect()
    assert len(summary) == 1
    row = summary[0].asDict()
    assert {k[:-5]: v for k, v in row.items() if k.endswith("_rows")} == counts
    lake = P.lake_summary(spark, sf_dir).collect()
    assert len(lake) == 1 and lake[0].calls >= lake[0].calls_today > 0
    assert lake[0].cache_entries >= lake[0].historical_cache_entries >= 0


def test_shop_mart_keeps_every_item(spark, sf_dir):
    from gamelens.sources.tables import read_table
    mart = P.mart_shop_predictions(spark, sf_dir)
    items = read_table(spark, sf_dir, "cosmetics").count()
    assert mart.count() == items == mart.select("cosmetic_id").distinct().count()


def test_responses_as_of_labels(spark):
    t = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    m = dt.timedelta(minutes=1)
    req = spark.createDataFrame([("q1", "k", t), ("q2", "k", t + 2 * m), ("q3", "k", t + 20 * m),
                                 ("q4", "other", t + 2 * m)],
                                "request_id string, request_key string, requested_at timestamp")
    resp = spark.createDataFrame([("r1", "k", t, t + 10 * m), ("r0", "k", t - 5 * m, t - 1 * m)],
                                 "response_id string, request_key string, responded_at timestamp, "
                                 "expires_at timestamp")
    got = {r.request_id: (r.response_id, r.cache_status)
           for r in W.responses_as_of(req, resp, allow_stale=True).collect()}
    assert got == {"q1": ("r0", "stale"), "q2": ("r1", "fresh"), "q3": ("r1", "stale"),
                   "q4": (None, "miss")}
    strict = {r.request_id: r.response_id for r in W.responses_as_of(req, resp).collect()}
    assert strict == {"q1": None, "q2": "r1", "q3": None, "q4": None}


def test_slim_events_drop_bodies(spark, sf_dir):
    rows = P.slim_events(spark, sf_dir).select("payload").limit(200).collect()
    assert rows and all('"responseBody"' not in r.payload for r in rows)


def test_export_csv_round_trip(spark):
    # made-up rows: an inner quote, an empty string and a null
    df = spark.createDataFrame([("a", 'say "hi"', 1), ("b", "", None), ("c", None, 3)],
                               "k string, text string, n int")
    out = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "out")
    W.export_csv(df, out)
    lines = []
    for name in sorted(os.listdir(out)):
        if name.endswith(".csv"):
            lines += open(os.path.join(out, name)).read().splitlines()
    assert lines[0] == "k,text,n"
    assert set(lines[1:]) - {"k,text,n"} == {'"a","say ""hi""","1"', '"b","",', '"c",,"3"'}
    back = spark.read.option("header", "true").option("escape", '"').csv(out)
    got = {r.k: r.text for r in back.collect()}
    assert got["a"] == 'say "hi"' and got["c"] is None


def test_read_event_log_decodes_envelopes(spark):
    # made-up envelopes in both key styles, plus one broken line
    path = os.path.join(tempfile.mkdtemp(prefix="log-test-"), "events.ndjson")
    with open(path, "w") as f:
        f.write('{"id":"e1","action":"stats","apiSource":"osirion","timestamp":"2026-01-01T00:00:00Z"}\n')
        f.write('{"event_id":"e2","action":" ","source":"riot","created_at":"2026-01-02T00:00:00Z"}\n')
        f.write('{"id":"e3",\n')
    rows = {r.id: r for r in W.read_event_log(spark, path).where("is_event").collect()}
    assert set(rows) == {"e1", "e2"} and rows["e2"].action == "unknown"
    assert rows["e2"].api_source == "riot" and rows["e1"].created_at.year == 2026
