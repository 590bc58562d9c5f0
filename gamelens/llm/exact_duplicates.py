"""Exact duplicates by naming fixed-size blocks, then pairs of names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, Window

from gamelens.session import materialize

#: Characters of a block.
BLOCK_CHARS = 16_384


def normalized(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _named(rows: DataFrame, values: DataFrame, value: list[str]) -> DataFrame:
    """Give ``rows`` the integer name ``(h, r)`` of their value.

    ``h`` is a hash of the value, which ``rows`` carry already.  The distinct
    values behind each hash are told apart by comparing them in full: if there
    are several, ``r`` is the value's place in their sorted order.  Copies
    collapse before the shuffle, so a value that is everywhere costs one row
    per task.
    """
    distinct = values.select("h", *value).distinct()
    shared = materialize(distinct.groupBy("h").agg(F.count("*").alias("n")).where("n > 1").select("h"))
    if shared.isEmpty():
        return rows.withColumn("r", F.lit(1))
    ranks = (distinct.join(shared, "h").withColumn("r", F.dense_rank().over(Window.partitionBy("h").orderBy(*value)))
             .select("h", *value, "r"))
    places = values.join(ranks, ["h", *value]).select("key", "at", "r")
    return rows.join(places, ["key", "at"], "left").withColumn("r", F.coalesce("r", F.lit(1)))


def exact_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Group documents whose texts are equal up to runs of white space.

    Texts are cut into blocks of ``block_chars``.  Each distinct block gets an
    integer name, then each distinct pair of adjacent names, and so on until
    every document has one name; equal names mean equal texts.  Names depend
    on the values alone, so a repeated run gives the same groups.

    Returns one row per input row: ``id_col``, ``keep_id`` (the smallest id of
    the group), ``group_size``, ``kept`` and ``text_sha256`` of the normalised
    text.  Null texts count as empty.  Repeated rows count in the group's size
    and share the decision; a null id is kept only in a group without others.
    """
    key = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")), F.col(id_col))
    base = docs.select(F.col(id_col).alias("id"), key.alias("key"), normalized(F.col(text_col)).alias("text"))
    count = F.greatest(F.lit(1), F.ceil(F.length("text") / block_chars)).cast("int")
    cut = F.transform(F.sequence(F.lit(0), count - 1),
                      lambda i: F.substring("text", i * block_chars + 1, F.lit(block_chars)))
    blocks = base.select("key", F.posexplode(cut).alias("at", "block")).withColumn("h", F.xxhash64("block"))
    rows = materialize(base.select(
        "id", "key", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"),
        F.transform(cut, lambda b: F.xxhash64(b)).alias("hashes")))
    names = _named(rows.dropDuplicates(["key"]).select("key", F.posexplode("hashes").alias("at", "h")), blocks, ["block"])
    done, level = None, 0
    names = names.withColumn("n", F.lit(0)).join(rows.dropDuplicates(["key"]).select("key", F.size("hashes").alias("blocks")),
                                                 "key")
    while True:
        names = materialize(names)
        whole = names.where("blocks = 1").select("key", "h", "r", F.lit(level).alias("level"))
        done = whole if done is None else done.union(whole)
        pairs = (names.where("blocks > 1").groupBy("key", "blocks", F.floor(F.col("at") / 2).cast("int").alias("at"))
                 .agg(F.min(F.struct("at", "h", "r")).alias("a"), F.max(F.struct("at", "h", "r")).alias("b")))
        if names.where("blocks > 1").isEmpty():
            break
        level += 1
        pairs = materialize(pairs.select(
            "key", "at", F.ceil(F.col("blocks") / 2).cast("int").alias("blocks"),
            F.struct("a.h", "a.r", F.when(F.col("a.at") < F.col("b.at"), F.struct("b.h", "b.r")).alias("next"))
            .alias("pair")).withColumn("h", F.xxhash64("pair")))
        names = _named(pairs.select("key", "at", "blocks", "h"), pairs, ["pair"])
    identity = ["level", "h", "r"]
    named = rows.select("id", "key", "text_sha256").join(done, "key")
    groups = named.groupBy(identity).agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    return named.join(groups, identity).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")
