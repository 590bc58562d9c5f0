"""Reports over the stored predictions of when items return to the shop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from gamelens.operators.common import latest_per_key

_FIGURES = ["predicted_days_until_next", "predicted_next_shop_date", "confidence_score"]


def current_predictions(predictions: DataFrame) -> DataFrame:
    """Each item's latest prediction of any run."""
    return latest_per_key(predictions, ["cosmetic_id"], ["created_at", "prediction_id"])


def _first(df: DataFrame, n: int, *order: Column) -> DataFrame:
    """The first ``n`` rows in the given order, with their position."""
    return df.orderBy(*order).limit(n).withColumn("position", F.row_number().over(Window.orderBy(*order)))


def top_predictions(predictions: DataFrame, cosmetics: DataFrame, n: int = 20) -> DataFrame:
    """The most confident predictions for items of the catalog."""
    known = predictions.join(cosmetics.select("cosmetic_id", "name", "rarity"), "cosmetic_id")
    return _first(known, n, F.desc_nulls_last("confidence_score"), F.desc("created_at"), F.asc("prediction_id")).select(
        "position", "prediction_id", "cosmetic_id", "name", "rarity", *_FIGURES, "model_name", "created_at")


def upcoming_returns(predictions: DataFrame, cosmetics: DataFrame, features: DataFrame, n: int = 10) -> DataFrame:
    """Catalog items whose current prediction is most confident; of equals, the sooner return first.

    An item whose current prediction names no day is left out.
    """
    rows = (current_predictions(predictions).where("predicted_next_shop_date is not null")
            .join(cosmetics.select("cosmetic_id", "name", "type", "rarity"), "cosmetic_id")
            .join(features.select("cosmetic_id", "appearances_count", "days_since_last_seen"), "cosmetic_id"))
    return _first(rows, n, F.desc_nulls_last("confidence_score"), F.asc("predicted_next_shop_date"),
                  F.asc("cosmetic_id")).select("position", "cosmetic_id", "name", "type", "rarity", "appearances_count",
                                               "days_since_last_seen", *_FIGURES, "model_name")


def export_predictions(predictions: DataFrame, cosmetics: DataFrame) -> DataFrame:
    """All predictions with their item's catalog attributes, newest first."""
    return (predictions.join(cosmetics.select("cosmetic_id", "name", "type", "rarity"), "cosmetic_id")
            .select("prediction_id", "cosmetic_id", "name", "type", "rarity", *_FIGURES, "model_name", "created_at")
            .orderBy(F.desc("created_at"), "prediction_id"))


def prediction_backtest(predictions: DataFrame, appearances: DataFrame) -> DataFrame:
    """Per model run: how far its predicted days lie from the items' next real shop day."""
    runs = latest_per_key(predictions.withColumn("run_date", F.to_date("created_at")),
                          ["model_name", "run_date", "cosmetic_id"], ["created_at", "prediction_id"])
    dates = runs.select("cosmetic_id", "run_date").distinct()
    actual = (dates.join(appearances.select("cosmetic_id", "shop_date").distinct(), "cosmetic_id")
              .where("shop_date > run_date").groupBy("cosmetic_id", "run_date").agg(F.min("shop_date").alias("actual")))
    error = F.datediff("predicted_next_shop_date", "actual")
    return runs.join(actual, ["cosmetic_id", "run_date"], "left").groupBy("model_name", "run_date").agg(
        F.count("*").alias("predictions"), F.count("actual").alias("returned"), F.count(error).alias("scored"),
        F.avg(error).alias("mean_error_days"), F.avg(F.abs(error)).alias("mean_abs_error_days"))


def _text(column: Column | str) -> Column:
    column = F.col(column) if isinstance(column, str) else column
    return F.when(column != "", column)


def shop_offers(payloads: DataFrame) -> DataFrame:
    """Every offer of every stored shop with its section, title and subtitle."""
    offers = payloads.select(F.col("payload_id").alias("shop_id"), F.posexplode("offers").alias("at", "o"))
    bundle = _text("o.bundle_id").isNotNull() | F.coalesce(F.col("o.offer_type") == "Bundle", F.lit(False))
    name = F.when(bundle, F.coalesce(_text("o.offer_name"), _text("o.dev_name")))
    item = F.try_element_at(F.col("o.items"), F.lit(1))
    return offers.select(
        "shop_id", (F.col("at") + 1).alias("position"), "o.offer_id",
        F.coalesce(_text("o.layout_name"), _text("o.layout_id"), F.lit("Sin seccion")).alias("section"),
        F.coalesce(name, _text(item["name"]), F.lit("Oferta sin nombre")).alias("title"),
        F.coalesce(_text(item["type"]), _text(item["rarity"]), F.lit("Articulo de tienda")).alias("subtitle"),
        "o.regular_price", "o.final_price",
        F.coalesce(F.col("o.regular_price") > F.col("o.final_price"), F.lit(False)).alias("discounted"),
        F.col("o.items.id").alias("items"))


def search_offers(payloads: DataFrame, section: str | None = None, text: str | None = None) -> DataFrame:
    """Offers of one section (default: all) that show ``text`` in their title, subtitle or section, in any case."""
    offers = shop_offers(payloads)
    if section is not None:
        offers = offers.where(F.col("section") == section)
    if text and text.strip():
        shown = F.concat_ws(" ", "title", "subtitle", "section")
        offers = offers.where(F.contains(F.lower(shown), F.lower(F.lit(text.strip()))))
    ids = F.filter(F.coalesce("items", F.array().cast("array<string>")), lambda x: x != "")
    return offers.select("shop_id", "position", "offer_id", "section", "title", "subtitle", ids.alias("item_ids"))


def offers_with_predictions(payloads: DataFrame, predictions: DataFrame, cosmetics: DataFrame) -> DataFrame:
    """Every shop offer with the return prediction of its first item that has one."""
    offers = shop_offers(payloads)
    usable = (current_predictions(predictions).where("predicted_next_shop_date is not null")
              .join(cosmetics.select("cosmetic_id"), "cosmetic_id", "left_semi")
              .select("cosmetic_id", F.struct(F.col("cosmetic_id").alias("predicted_item_id"), *_FIGURES).alias("p")))
    first = (offers.select("shop_id", "position", F.posexplode("items").alias("at", "cosmetic_id"))
             .join(usable, "cosmetic_id").groupBy("shop_id", "position").agg(F.min_by("p", "at").alias("p")))
    return offers.drop("items", "subtitle").join(first, ["shop_id", "position"], "left").select("*", "p.*").drop("p")


def shop_sections(payloads: DataFrame) -> DataFrame:
    """Offers per section of each shop, the largest section first."""
    counts = shop_offers(payloads).groupBy("shop_id", "section").agg(F.count("*").alias("offers"),
                                                                     F.min("position").alias("first"))
    rank = F.row_number().over(Window.partitionBy("shop_id").orderBy(F.desc("offers"), "first"))
    return counts.select("shop_id", "section", "offers", rank.alias("rank_order"))
