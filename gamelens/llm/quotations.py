"""Rebuild conversations from messages that quote each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from gamelens.session import materialize


def _level(line: Column) -> Column:
    """The nesting of a quoted line: the number of ``>`` marks before its text."""
    return F.length(F.regexp_replace(F.regexp_extract(line, r"^((?:\s?>)*)", 1), r"\s", ""))


def _passage_key(text: Column) -> Column:
    """Hash of a passage without regard to case, spacing and line breaks."""
    return F.xxhash64(F.trim(F.regexp_replace(F.lower(text), r"\s+", " ")))


def _parse(messages: DataFrame) -> DataFrame:
    """Split each text into its own words and its quoted passages by level."""
    lines = F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: F.struct(
        _level(x).alias("level"), F.regexp_replace(x, r"^(?:\s?>)+ ?", "").alias("line")))
    parsed = messages.select("id", "place", F.explode(F.array(F.struct(lines.alias("lines")))).alias("x")).select(
        "id", "place", F.col("x.lines").alias("lines"))

    def at(level: Column | int) -> Column:
        chosen = F.filter("lines", lambda x: x["level"] == level)
        return F.trim(F.array_join(F.transform(chosen, lambda x: x["line"]), "\n"))

    deepest = F.array_max(F.transform("lines", lambda x: x["level"]))
    levels = F.when(deepest > 0, F.sequence(F.lit(1), deepest)).otherwise(F.expr("cast(array() as array<int>)"))
    return parsed.select("id", "place", at(0).alias("text"), F.transform(levels, lambda k: _passage_key(at(k))).alias("quoted"))


def link_quotations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text",
                    order_col: str = "message_id") -> DataFrame:
    """Link every message to the one it quotes and group them into conversations.

    Quoted lines begin with one ``>`` per level.  The passage at each level is
    hashed without regard to spacing and case and looked up among the
    messages' own words.  The nearest level that is found names the parent; a
    parent always comes earlier by ``order_col``.  Of equal originals the
    earliest counts, so the lookup never multiplies rows.

    Returns one row per message: ``id_col``, ``conversation_id`` (its first
    message), ``reply_to`` (null for a first message), ``depth`` and ``text``
    without quotes.  Rows lie in reply order: by conversation, depth and
    ``order_col``.  Messages without quotes, or with quotes of unknown text,
    start conversations.  Null texts count as empty and are never quoted; of
    rows that repeat an id the first by text counts, and rows without id are
    left out.
    """
    rows = (messages.where(F.col(id_col).isNotNull())
            .groupBy(F.col(id_col).alias("id")).agg(F.min(F.struct(F.col(order_col), F.col(text_col))).alias("m"))
            .select("id", F.col(f"m.{order_col}").alias("place"), F.col(f"m.{text_col}").alias("text")))
    parsed = materialize(_parse(rows))
    originals = (parsed.where("text <> ''").groupBy(_passage_key(F.col("text")).alias("passage"))
                 .agg(F.min(F.struct("place", "id")).alias("original")))
    found = (parsed.select("id", "place", F.posexplode("quoted").alias("level", "passage")).join(originals, "passage")
             .where("original.place < place")
             .groupBy("id").agg(F.min(F.struct("level", "original.id")).alias("nearest"))
             .select("id", F.col("nearest.id").alias("reply_to")))
    # Each round doubles the distance that a message looks back along its replies.
    paths = materialize(parsed.select("id").join(found, "id", "left").select(
        "id", F.coalesce("reply_to", "id").alias("top"), F.col("reply_to").isNotNull().cast("int").alias("depth"),
        "reply_to"))
    while True:
        further = paths.where("depth > 0").select(F.col("id").alias("top"), F.col("top").alias("next"),
                                                  F.col("depth").alias("more"))
        if paths.where("depth > 0").join(further, "top", "left_semi").isEmpty():
            break
        paths = materialize(paths.join(further, "top", "left").select(
            "id", F.coalesce("next", "top").alias("top"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            "reply_to"))
    return (parsed.select("id", "place", "text").join(paths, "id").orderBy("top", "depth", "place", "id")
            .select(F.col("id").alias(id_col), F.col("top").alias("conversation_id"), "reply_to", "depth", "text"))
