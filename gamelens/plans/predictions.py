"""Queries over stored shop-return predictions and raw shop offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamelens.operators import predictions as P
from gamelens.operators import shop as S
from gamelens.operators.warehouse import export_csv
from gamelens.session import new_run_dir
from gamelens.sources.tables import read_table


def _stored(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base, "cosmetic_predictions"), read_table(spark, base, "cosmetics")


def top_predictions(spark: SparkSession, base: str) -> DataFrame:
    return P.top_predictions(*_stored(spark, base))


TOP_PREDICTIONS_SQL = """
SELECT CAST(row_number() OVER o AS INTEGER) AS position, prediction_id, cosmetic_id, c.name, c.rarity,
       predicted_days_until_next, predicted_next_shop_date, confidence_score, model_name, created_at
FROM cosmetic_predictions JOIN cosmetics c USING (cosmetic_id)
WINDOW o AS (ORDER BY confidence_score DESC NULLS LAST, created_at DESC, prediction_id)
ORDER BY position LIMIT 20
"""


def upcoming_returns(spark: SparkSession, base: str) -> DataFrame:
    stored, cosmetics = _stored(spark, base)
    return P.upcoming_returns(stored, cosmetics,
                              S.cosmetic_features(cosmetics, read_table(spark, base, "cosmetic_shop_appearances")))


def export_predictions(spark: SparkSession, base: str) -> DataFrame:
    """The exported rows; the CSV file lies in a new folder under the shared folder."""
    rows = P.export_predictions(*_stored(spark, base))
    export_csv(rows, new_run_dir(spark, "export-predictions"))
    return rows


def prediction_backtest(spark: SparkSession, base: str) -> DataFrame:
    return P.prediction_backtest(_stored(spark, base)[0], read_table(spark, base, "cosmetic_shop_appearances"))


PREDICTION_BACKTEST_SQL = """
WITH runs AS (
  SELECT *, CAST(created_at AS DATE) AS run_date FROM cosmetic_predictions
  QUALIFY row_number() OVER (PARTITION BY model_name, run_date, cosmetic_id
                             ORDER BY created_at DESC, prediction_id DESC) = 1),
scored AS (
  SELECT model_name, run_date, predicted_next_shop_date AS day,
         (SELECT min(shop_date) FROM cosmetic_shop_appearances a
          WHERE a.cosmetic_id = runs.cosmetic_id AND a.shop_date > run_date) AS actual
  FROM runs)
SELECT model_name, run_date, count(*) AS predictions, count(actual) AS returned, count(day - actual) AS scored,
       avg(day - actual) AS mean_error_days, avg(abs(day - actual)) AS mean_abs_error_days
FROM scored GROUP BY model_name, run_date
"""


def offers_with_predictions(spark: SparkSession, base: str) -> DataFrame:
    return P.offers_with_predictions(read_table(spark, base, "provider_payloads"), *_stored(spark, base))


def shop_sections(spark: SparkSession, base: str) -> DataFrame:
    return P.shop_sections(read_table(spark, base, "provider_payloads"))


SHOP_SECTIONS_SQL = """
WITH o AS (SELECT payload_id AS shop_id, unnest(offers) AS o, generate_subscripts(offers, 1) AS place
           FROM provider_payloads),
s AS (SELECT shop_id, coalesce(nullif(o.layout_name, ''), nullif(o.layout_id, ''), 'Sin seccion') AS section,
             count(*) AS offers, min(place) AS first FROM o GROUP BY ALL)
SELECT shop_id, section, offers,
       CAST(row_number() OVER (PARTITION BY shop_id ORDER BY offers DESC, first) AS INTEGER) AS rank_order FROM s
"""
