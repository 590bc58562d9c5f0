"""Progress fact, tournament filter and profile merge, shop backfill.
Hand-built rows below are made up for the test."""

import re

import pytest
from pyspark.sql import functions as F

from gamelens.operators import tournaments as TR
from gamelens.plans import shop as PS
from gamelens.sources.tables import read_table


def _norm(region):
    r = re.sub("[^A-Z]", "", region.upper())
    return {"NAEAST": "NAE", "NAWEST": "NAW", "NACENTRAL": "NAC"}.get(r, r)


def test_merge_tournament_profiles_rules(spark):
    cols = "account_id string, events long, best_placement int, avg_placement double, top_10 long, profile_score double"
    live = spark.createDataFrame([("a", 2, 50, 80.0, 0, 40.0), ("b", 0, None, None, 0, 0.0),
                                  ("c", 3, 5, 20.0, 1, 70.0)], cols)
    stored = spark.createDataFrame([("a", 4, 70, 60.0, 1, 55.0), ("b", 1, 900, 900.0, 0, 10.0),
                                    ("d", 1, 10, 10.0, 1, 30.0)], cols)
    got = {r.account_id: r for r in TR.merge_tournament_profiles(live, stored).collect()}
    assert (got["a"].events, got["a"].best_placement, got["a"].avg_placement, got["a"].top_10,
            got["a"].profile_score) == (4, 50, 60.0, 1, 55.0)
    assert got["b"].events == 1 and got["b"].best_placement == 900
    assert got["c"].events == 3 and got["d"].best_placement == 10


def test_backfill_shop_covers_every_day(spark, sf_dir):
    rows = PS.backfill_shop(spark, sf_dir).orderBy("shop_date").collect()
    days = [r.shop_date for r in rows]
    assert all((b - a).days == 1 for a, b in zip(days, days[1:]))
    from gamelens.operators import shop as S
    stored = S.extract_daily_shop(read_table(spark, sf_dir, "api_calls"))
    assert sum(r.snapshots for r in rows) == stored.count()
    assert all(r.missing == (r.snapshots == 0) for r in rows)
    lo = days[0]
    short = PS.backfill_shop(spark, sf_dir, lo, lo).collect()
    assert len(short) == 1 and short[0].shop_date == lo
