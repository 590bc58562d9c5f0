"""Item shop: appearance facts, rotation blocks, recurrence features,
return forecasts and the shop payload extractors.

Rotation work is keyed by ``cosmetic_id``.  One item can appear at most once
per shop day and source, so the rows of one key are bounded by the number of
shop days times the sources (a few hundred a year), whatever the table size:
windows per item stay small even for the most rotated item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from gamelens.functions import jsonx as J

SHOP_ACTIONS = ["shop", "shop-cached"]
ITEM_ARRAYS = ["brItems", "instruments", "cars", "tracks", "legoKits"]


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def fact_shop_appearances(appearances: DataFrame) -> DataFrame:
    discount = F.when(F.col("regular_price").isNotNull() & F.col("final_price").isNotNull(),
                      F.col("regular_price") - F.col("final_price"))
    return appearances.select(
        "id", "cosmetic_id", F.col("shop_date").alias("date_key"), "source",
        "regular_price", "final_price", discount.alias("discount_amount"),
        F.lit(1).alias("appearance_count"))


def validate_appearances(appearances: DataFrame, cosmetics: DataFrame) -> DataFrame:
    """Each appearance with ``valid`` and a reject ``reason`` (null when valid)."""
    known = cosmetics.select(F.col("cosmetic_id").alias("_known")).distinct()
    j = appearances.select("id", "cosmetic_id", "shop_date", "source").join(
        known, F.col("cosmetic_id") == F.col("_known"), "left")
    reason = (F.when(_blank(F.col("cosmetic_id")) | F.col("shop_date").isNull()
                     | _blank(F.col("source")), "missing_required")
              .when(F.col("_known").isNull(), "unknown_cosmetic"))
    return j.select("id", reason.isNull().alias("valid"), reason.alias("reason"))


def appearance_blocks(appearances: DataFrame) -> DataFrame:
    """Runs of consecutive shop days per item and the gap before each run.

    Rows are numbered per item by (shop_date, source); rows sharing
    ``shop_date - n`` form one block, so a day repeated by a second source
    opens a new block.  Blocks are ordered by their start, then by their end.
    """
    w = Window.partitionBy("cosmetic_id").orderBy("shop_date", "source")
    numbered = appearances.select(
        "cosmetic_id", "shop_date",
        F.date_sub("shop_date", F.row_number().over(w)).alias("_grp"))
    blocks = numbered.groupBy("cosmetic_id", "_grp").agg(
        F.min("shop_date").alias("block_start"),
        F.max("shop_date").alias("block_end"),
        F.count(F.lit(1)).cast("int").alias("block_length"))
    wb = Window.partitionBy("cosmetic_id").orderBy("block_start", "block_end", "_grp")
    return blocks.select(
        "cosmetic_id",
        F.row_number().over(wb).cast("int").alias("block_index"),
        "block_start", "block_end", "block_length",
        F.datediff("block_start", F.lag("block_end").over(wb)).cast("int").alias("gap_days"))


def default_as_of(appearances: DataFrame) -> Column:
    """The newest shop day, as a lazy scalar subquery."""
    return appearances.agg(F.max("shop_date")).scalar()


def cosmetic_features(cosmetics: DataFrame, appearances: DataFrame, as_of=None) -> DataFrame:
    """Recurrence features of every catalog item (items never seen get zeros/nulls)."""
    as_of_col = default_as_of(appearances) if as_of is None else F.lit(as_of).cast("date")
    per_item = appearance_blocks(appearances).groupBy("cosmetic_id").agg(
        F.count(F.lit(1)).cast("int").alias("appearances_count"),
        F.min("block_start").alias("first_seen"),
        F.max("block_end").alias("last_seen"),
        F.avg("gap_days").alias("avg_gap_days"),
        F.stddev_samp("gap_days").alias("gap_stddev"),
        F.avg("block_length").alias("avg_block_length"),
        F.max("block_length").alias("max_block_length"))
    j = cosmetics.select("cosmetic_id").join(per_item, "cosmetic_id", "left")
    days_since = F.datediff(as_of_col, F.col("last_seen")).cast("int")
    return j.select(
        "cosmetic_id",
        F.coalesce("appearances_count", F.lit(0)).alias("appearances_count"),
        "first_seen", "last_seen",
        days_since.alias("days_since_last_seen"),
        "avg_gap_days", "gap_stddev", "avg_block_length", "max_block_length",
        F.when(F.col("avg_gap_days").isNotNull(),
               F.greatest(F.lit(0.0), F.col("avg_gap_days") - days_since))
         .alias("estimated_days_until_return"))


def confidence_score(blocks: Column) -> Column:
    """min(1, ln(1 + blocks) / ln 61), 4 decimals."""
    return F.round(F.least(F.lit(1.0), F.log1p(blocks.cast("double")) / F.log(F.lit(61.0))), 4)


def quick_shop_prediction(features: DataFrame, as_of_col: Column) -> DataFrame:
    """Rule-based return estimate for items with at least three blocks."""
    raw = F.col("avg_gap_days") - F.col("days_since_last_seen")
    days = F.greatest(F.lit(0), F.floor(raw + 0.5).cast("int"))
    return (features.where((F.col("appearances_count") >= 3) & F.col("avg_gap_days").isNotNull())
            .select("cosmetic_id", days.alias("predicted_days"), as_of_col.alias("_as_of"),
                    "appearances_count")
            .select("cosmetic_id", "predicted_days",
                    F.date_add("_as_of", F.col("predicted_days")).alias("predicted_date"),
                    confidence_score(F.col("appearances_count")).alias("confidence_score")))


def cosmetic_appearance_ranking(cosmetics: DataFrame, appearances: DataFrame, n: int = 20) -> DataFrame:
    """Most often shown catalog items: aggregate first, then join and top-k."""
    per_item = appearances.groupBy("cosmetic_id").agg(
        F.count(F.lit(1)).alias("appearances"),
        F.min("shop_date").alias("first_date"), F.max("shop_date").alias("last_date"))
    j = cosmetics.select("cosmetic_id", "name", "rarity").join(per_item, "cosmetic_id")
    return (j.orderBy(F.desc("appearances"), F.asc("cosmetic_id")).limit(n)
            .select("cosmetic_id", "name", "rarity", "appearances", "first_date", "last_date"))


def top_cosmetic_features(features: DataFrame, n: int = 100) -> DataFrame:
    n = min(int(n), 1000)
    top = features.orderBy(F.desc("appearances_count"), F.asc_nulls_last("days_since_last_seen"),
                           F.asc("cosmetic_id")).limit(n)
    w = Window.orderBy(F.desc("appearances_count"), F.asc_nulls_last("days_since_last_seen"),
                       F.asc("cosmetic_id"))
    # The ranking window sees at most n (<= 1,000) rows left by the top-k.
    return top.select(F.row_number().over(w).cast("int").alias("position"), "cosmetic_id",
                      "appearances_count", "days_since_last_seen")


def search_cosmetics(cosmetics: DataFrame, text: str) -> DataFrame:
    needle = F.lower(F.lit(text))
    hit = (F.coalesce(F.lower("name").contains(needle), F.lit(False))
           | F.coalesce(F.lower("type").contains(needle), F.lit(False))
           | F.coalesce(F.lower("rarity").contains(needle), F.lit(False)))
    return cosmetics.where(hit).select("cosmetic_id", "name", "type", "rarity")


def shop_gap_training_rows(appearances: DataFrame, cosmetics: DataFrame) -> DataFrame:
    """Each appearance after an item's first, with days since the previous one."""
    cat = cosmetics.select("cosmetic_id", "type", "rarity", "series")
    j = appearances.select("cosmetic_id", "shop_date", "source").join(cat, "cosmetic_id")
    w = Window.partitionBy("cosmetic_id").orderBy("shop_date", "source")
    rows = j.select(
        "cosmetic_id", "shop_date", "source",
        (F.row_number().over(w) - 1).cast("int").alias("appearance_index"),
        F.datediff("shop_date", F.lag("shop_date").over(w)).cast("int").alias("days_since_previous"),
        F.coalesce("type", F.lit("unknown")).alias("type"),
        F.coalesce("rarity", F.lit("unknown")).alias("rarity"),
        F.coalesce("series", F.lit("unknown")).alias("series"))
    return rows.where(F.col("appearance_index") > 0)


# ---------------------------------------------------------------------------
# Shop payloads from the call log


def shop_calls(api_calls: DataFrame) -> DataFrame:
    """Successful shop calls with their shop object as a VARIANT.

    The shop object is ``body.data`` when that is a non-empty object, else the
    body; a body that is a JSON string is decoded once more.
    """
    calls = api_calls.where(F.col("action").isin(SHOP_ACTIONS) & (F.col("response_status") == 200))
    body = J.parse_object(F.col("response_body"))
    with_body = J.evaluate_once(calls, ["id", "api_source", "created_at"], _body=body).where(
        F.col("_body").isNotNull())
    data_t = J.vtype("_body", "$.data")
    shop = F.when(data_t.startswith("OBJECT<") & (data_t != "OBJECT<>"),
                  F.try_variant_get("_body", "$.data", "variant")).otherwise(F.col("_body"))
    date_text = F.substring(J.vstr("_shop", "$.date"), 1, 10)
    shop_date = F.coalesce(F.try_to_timestamp(date_text, F.lit("yyyy-MM-dd")).cast("date"),
                           F.to_date("created_at"))
    return (with_body.select("id", "api_source", "created_at", shop.alias("_shop"))
            .withColumn("shop_date", shop_date)
            .withColumn("source", F.coalesce("api_source", F.lit("unknown"))))


def extract_daily_shop(api_calls: DataFrame) -> DataFrame:
    """One daily shop snapshot per (shop_date, source); the latest call wins."""
    s = shop_calls(api_calls).select(
        "shop_date", "source",
        J.vstr("_shop", "$.hash").alias("hash"),
        F.coalesce(F.size(J.varray("_shop", "$.entries")), F.lit(0)).cast("int").alias("entries_count"),
        F.to_json("_shop").alias("raw_json"),
        F.col("created_at").alias("captured_at"),
        "id")
    latest = s.groupBy("shop_date", "source").agg(
        F.max_by(F.struct("hash", "entries_count", "raw_json", "captured_at"),
                 F.struct("captured_at", "id")).alias("w"))
    return latest.select("shop_date", "source", "w.hash", "w.entries_count", "w.raw_json",
                         "w.captured_at")


def _sum_field(arr: Column, field: str) -> Column:
    return F.aggregate(arr, F.lit(0.0),
                       lambda acc, e: acc + F.coalesce(J.vnum(e, f"$.{field}"), F.lit(0.0)))


def shop_totals(api_calls: DataFrame) -> DataFrame:
    """Item count and price sums of every shop call (shop history rows)."""
    s = shop_calls(api_calls)
    empty = F.array().cast("array<variant>")
    featured = F.coalesce(J.varray("_shop", "$.featured"), empty)
    daily = F.coalesce(J.varray("_shop", "$.daily"), empty)
    entries = F.coalesce(J.varray("_shop", "$.entries"), empty)
    both = F.concat(featured, daily)
    elems = F.when(F.size(both) > 0, both).otherwise(entries)
    return s.select(
        "id", F.to_date("created_at").alias("shop_date"), elems.alias("_e"), "created_at"
    ).select(
        "id", "shop_date", F.size("_e").cast("int").alias("items_count"),
        _sum_field(F.col("_e"), "price").try_cast("long").alias("items_vbucks_total"),
        _sum_field(F.col("_e"), "finalPrice").try_cast("long").alias("final_price_total"),
        F.col("created_at").alias("captured_at"))


def explode_shop_appearances(api_calls: DataFrame) -> DataFrame:
    """One appearance per (item, shop day, source) from shop payloads.

    Inside a call the last offer carrying an item wins; across calls the
    latest call (created_at, id) wins.  Resolved by one ``max_by`` aggregate
    keyed by the appearance key, which Spark pre-aggregates per partition.
    """
    s = shop_calls(api_calls)
    entries = s.select("id", "created_at", "shop_date", "source",
                       F.posexplode(J.varray("_shop", "$.entries")).alias("epos", "e"))
    empty = F.array().cast("array<variant>")
    items = F.concat(*[F.coalesce(J.varray("e", f"$.{a}"), empty) for a in ITEM_ARRAYS])
    rows = entries.select(
        "id", "created_at", "shop_date", "source", "epos", "e",
        F.explode(items).alias("item"))
    rows = rows.select(
        J.vstr("item", "$.id").alias("cosmetic_id"), "shop_date", "source",
        F.struct(
            J.vstr("e", "$.offerId").alias("offer_id"),
            J.vnum("e", "$.regularPrice").try_cast("int").alias("regular_price"),
            J.vnum("e", "$.finalPrice").try_cast("int").alias("final_price"),
            F.try_to_timestamp(J.vstr("e", "$.inDate")).alias("in_date"),
            F.try_to_timestamp(J.vstr("e", "$.outDate")).alias("out_date"),
            J.vbool("e", "$.giftable").alias("giftable"),
            J.vbool("e", "$.refundable").alias("refundable"),
            J.vstr("e", "$.layoutId").alias("layout_id"),
            J.vstr("e", "$.tileSize").alias("tile_size"),
        ).alias("v"),
        F.struct("created_at", "id", "epos").alias("o"),
    ).where(~_blank(F.col("cosmetic_id")))
    best = rows.groupBy("cosmetic_id", "shop_date", "source").agg(F.max_by("v", "o").alias("v"))
    return best.select("cosmetic_id", "shop_date", "source", "v.*")


def backfill_shop(daily_shops: DataFrame, start=None, end=None) -> DataFrame:
    """One row per day of an inclusive date range with the stored daily shop
    snapshots of that day (0 when the day is missing and would be fetched).

    Without bounds the range runs from the first to the last stored day.
    """
    bounds = daily_shops.agg(F.min("shop_date").alias("_lo"), F.max("shop_date").alias("_hi"))
    lo = F.col("_lo") if start is None else F.lit(start).cast("date")
    hi = F.col("_hi") if end is None else F.lit(end).cast("date")
    days = bounds.select(F.explode(F.sequence(lo, hi)).alias("shop_date"))
    per_day = daily_shops.groupBy("shop_date").agg(
        F.count(F.lit(1)).alias("snapshots"), F.sum("entries_count").alias("entries"),
        F.sort_array(F.collect_set("source")).alias("sources"))
    return days.join(per_day, "shop_date", "left").select(
        "shop_date", F.coalesce("snapshots", F.lit(0)).alias("snapshots"),
        F.coalesce("entries", F.lit(0)).alias("entries"),
        F.coalesce("sources", F.array().cast("array<string>")).alias("sources"),
        F.col("snapshots").isNull().alias("missing"))
