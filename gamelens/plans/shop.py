"""Queries over the item catalog, shop appearances and shop payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gamelens.operators import shop as S
from gamelens.operators import shop_model as M
from gamelens.session import materialize
from gamelens.sources.stored import stored_for
from gamelens.sources.tables import read_table


def _apps(spark, base):
    return read_table(spark, base, "cosmetic_shop_appearances")


def _cat(spark, base):
    return read_table(spark, base, "cosmetics")


def fact_shop_appearances(spark: SparkSession, base: str) -> DataFrame:
    return S.fact_shop_appearances(_apps(spark, base))


FACT_SHOP_APPEARANCES_SQL = """
SELECT id, cosmetic_id, shop_date AS date_key, source, regular_price, final_price,
       regular_price - final_price AS discount_amount, 1 AS appearance_count
FROM cosmetic_shop_appearances
"""


def validate_appearances(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Whether each appearance is valid; rejected rows go whole into a quarantine table with their reason."""
    checked = materialize(S.validate_appearances(_apps(spark, base), _cat(spark, base)))
    rejected = _apps(spark, base).join(checked.where("not valid").select("id", "reason"), "id")
    stored_for(rejected, ["id"], store, "rejected-appearances").upsert(rejected)
    return checked


VALIDATE_APPEARANCES_SQL = """
SELECT a.id,
       CASE WHEN coalesce(trim(a.cosmetic_id), '') = '' OR a.shop_date IS NULL
                 OR coalesce(trim(a.source), '') = '' THEN false
            WHEN c.cosmetic_id IS NULL THEN false ELSE true END AS valid,
       CASE WHEN coalesce(trim(a.cosmetic_id), '') = '' OR a.shop_date IS NULL
                 OR coalesce(trim(a.source), '') = '' THEN 'missing_required'
            WHEN c.cosmetic_id IS NULL THEN 'unknown_cosmetic' END AS reason
FROM cosmetic_shop_appearances a
LEFT JOIN (SELECT DISTINCT cosmetic_id FROM cosmetics) c ON a.cosmetic_id = c.cosmetic_id
"""


def appearance_blocks(spark: SparkSession, base: str) -> DataFrame:
    return S.appearance_blocks(_apps(spark, base))


_BLOCKS_CTE = """
n AS (
  SELECT cosmetic_id, shop_date,
         shop_date - CAST(row_number() OVER (PARTITION BY cosmetic_id ORDER BY shop_date, source)
                          AS INTEGER) AS grp
  FROM cosmetic_shop_appearances),
b AS (
  SELECT cosmetic_id, grp, min(shop_date) AS block_start, max(shop_date) AS block_end,
         CAST(count(*) AS INTEGER) AS block_length
  FROM n GROUP BY cosmetic_id, grp),
blocks AS (
  SELECT cosmetic_id,
         CAST(row_number() OVER (PARTITION BY cosmetic_id ORDER BY block_start, block_end, grp) AS INTEGER)
           AS block_index,
         block_start, block_end, block_length,
         CAST(block_start - lag(block_end) OVER (PARTITION BY cosmetic_id ORDER BY block_start, block_end, grp)
              AS INTEGER) AS gap_days
  FROM b)
"""

APPEARANCE_BLOCKS_SQL = "WITH " + _BLOCKS_CTE + "SELECT * FROM blocks"


def cosmetic_features(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Recurrence features per catalog item as of the newest shop day."""
    return S.cosmetic_features(_cat(spark, base), _apps(spark, base), as_of)


_FEATURES_CTE = _BLOCKS_CTE + """,
asof_day AS (SELECT max(shop_date) AS as_of FROM cosmetic_shop_appearances),
per AS (
  SELECT cosmetic_id, CAST(count(*) AS INTEGER) AS cnt, min(block_start) AS first_seen,
         max(block_end) AS last_seen, avg(gap_days) AS avg_gap_days,
         stddev_samp(gap_days) AS gap_stddev, avg(block_length) AS avg_block_length,
         max(block_length) AS max_block_length
  FROM blocks GROUP BY cosmetic_id),
features AS (
  SELECT c.cosmetic_id, coalesce(p.cnt, 0) AS appearances_count, p.first_seen, p.last_seen,
         CAST(asof_day.as_of - p.last_seen AS INTEGER) AS days_since_last_seen,
         p.avg_gap_days, p.gap_stddev, p.avg_block_length, p.max_block_length,
         CASE WHEN p.avg_gap_days IS NOT NULL
              THEN greatest(0.0, p.avg_gap_days - (asof_day.as_of - p.last_seen)) END
           AS estimated_days_until_return
  FROM cosmetics c CROSS JOIN asof_day LEFT JOIN per p ON c.cosmetic_id = p.cosmetic_id)
"""

COSMETIC_FEATURES_SQL = "WITH " + _FEATURES_CTE + "SELECT * FROM features"


def quick_shop_prediction(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Rule-based return date for items with three or more rotation blocks."""
    apps = _apps(spark, base)
    as_of_col = S.default_as_of(apps) if as_of is None else F.lit(as_of).cast("date")
    feats = S.cosmetic_features(_cat(spark, base), apps, as_of)
    return S.quick_shop_prediction(feats, as_of_col)


QUICK_SHOP_PREDICTION_SQL = "WITH " + _FEATURES_CTE + """,
q AS (SELECT cosmetic_id, appearances_count,
             greatest(0, CAST(floor(avg_gap_days - days_since_last_seen + 0.5) AS INTEGER)) AS d
      FROM features WHERE appearances_count >= 3 AND avg_gap_days IS NOT NULL)
SELECT cosmetic_id, d AS predicted_days, CAST(asof_day.as_of + d AS DATE) AS predicted_date,
       round(least(1.0, ln(1 + appearances_count) / ln(61)), 4) AS confidence_score
FROM q CROSS JOIN asof_day
"""


def cosmetic_appearance_ranking(spark: SparkSession, base: str) -> DataFrame:
    return S.cosmetic_appearance_ranking(_cat(spark, base), _apps(spark, base), 20)


COSMETIC_APPEARANCE_RANKING_SQL = """
SELECT c.cosmetic_id, c.name, c.rarity, count(*) AS appearances,
       min(a.shop_date) AS first_date, max(a.shop_date) AS last_date
FROM cosmetics c JOIN cosmetic_shop_appearances a ON a.cosmetic_id = c.cosmetic_id
GROUP BY c.cosmetic_id, c.name, c.rarity
ORDER BY appearances DESC, c.cosmetic_id LIMIT 20
"""


def top_cosmetic_features(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    return S.top_cosmetic_features(S.cosmetic_features(_cat(spark, base), _apps(spark, base)), n)


TOP_COSMETIC_FEATURES_SQL = "WITH " + _FEATURES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY appearances_count DESC, days_since_last_seen ASC NULLS LAST,
                                        cosmetic_id) AS INTEGER) AS position,
       cosmetic_id, appearances_count, days_since_last_seen
FROM features
ORDER BY appearances_count DESC, days_since_last_seen ASC NULLS LAST, cosmetic_id LIMIT 100
"""

DEFAULT_SEARCH_TEXT = "legend"


def search_cosmetics(spark: SparkSession, base: str, text: str = DEFAULT_SEARCH_TEXT) -> DataFrame:
    """Catalog items whose name, type or rarity contains ``text`` (any case)."""
    return S.search_cosmetics(_cat(spark, base), text)


SEARCH_COSMETICS_SQL = f"""
SELECT cosmetic_id, name, type, rarity FROM cosmetics
WHERE contains(lower(name), lower('{DEFAULT_SEARCH_TEXT}'))
   OR contains(lower(type), lower('{DEFAULT_SEARCH_TEXT}'))
   OR contains(lower(rarity), lower('{DEFAULT_SEARCH_TEXT}'))
"""


def shop_gap_training_rows(spark: SparkSession, base: str) -> DataFrame:
    return S.shop_gap_training_rows(_apps(spark, base), _cat(spark, base))


SHOP_GAP_TRAINING_ROWS_SQL = """
WITH j AS (
  SELECT a.cosmetic_id, a.shop_date, a.source, c.type, c.rarity, c.series,
         CAST(row_number() OVER (PARTITION BY a.cosmetic_id ORDER BY a.shop_date, a.source) - 1
              AS INTEGER) AS appearance_index,
         CAST(a.shop_date - lag(a.shop_date) OVER (PARTITION BY a.cosmetic_id
                                                   ORDER BY a.shop_date, a.source) AS INTEGER)
           AS days_since_previous
  FROM cosmetic_shop_appearances a JOIN cosmetics c ON a.cosmetic_id = c.cosmetic_id)
SELECT cosmetic_id, shop_date, source, appearance_index, days_since_previous,
       coalesce(type, 'unknown') AS type, coalesce(rarity, 'unknown') AS rarity,
       coalesce(series, 'unknown') AS series
FROM j WHERE appearance_index > 0
"""


def shop_return_model(spark: SparkSession, base: str, as_of=None, store: str | None = None) -> DataFrame:
    """Train the gap forest on all training rows, forecast recurring items and store the forecasts."""
    apps, cat = _apps(spark, base), _cat(spark, base)
    model = M.train_shop_gap_model(S.shop_gap_training_rows(apps, cat))
    as_of_col = S.default_as_of(apps) if as_of is None else F.lit(as_of).cast("date")
    feats = S.cosmetic_features(cat, apps, as_of)
    if model is None:
        return spark.createDataFrame(
            [], "cosmetic_id string, predicted_days_until_next double, "
                "predicted_next_shop_date date, confidence_score double, model_name string")
    # Each item is predicted once a run; the features stay with the prediction that they gave.
    rows = materialize(M.predict_shop_returns(feats, cat, model, as_of_col).withColumn("run_date", as_of_col))
    stored_for(rows, ["cosmetic_id", "run_date", "model_name"], store, "predictions").insert(rows)
    return rows.drop("features", "run_date")


def extract_daily_shop(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Daily shop snapshots from successful shop calls, taken into the stored ones; the latest call wins."""
    rows = S.extract_daily_shop(read_table(spark, base, "api_calls"))
    return stored_for(rows, ["shop_date", "source"], store, "daily-shop").upsert(rows, newest="captured_at")


def shop_totals(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Item count and price totals per shop call; calls that the shop history lacks are added to it."""
    rows = S.shop_totals(read_table(spark, base, "api_calls"))
    table = stored_for(rows, ["id"], store, "shop-history")
    table.insert(rows)
    return table.read()


def explode_shop_appearances(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Appearance rows (item, shop day, source) unpacked from shop payloads.

    Items of the catalog are taken into the stored appearances, others into a table of rejects.
    """
    rows, keys = materialize(S.explode_shop_appearances(read_table(spark, base, "api_calls"))), ["cosmetic_id", "shop_date", "source"]
    known = _cat(spark, base).select("cosmetic_id")
    for name, how in (("appearances", "left_semi"), ("unknown-items", "left_anti")):
        stored_for(rows, keys, store, name).upsert(rows.join(known, "cosmetic_id", how))
    return rows


def backfill_shop(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    """Every day of a date range with the stored daily shop snapshots of that day."""
    return S.backfill_shop(S.extract_daily_shop(read_table(spark, base, "api_calls")), start, end)
