"""Player progress as a stateful stream over the message topic.

Every new stats event (first delivery of its event id, as in the call
ingest) becomes progress rows for its account:

* ``kd`` and ``win_rate``: the lifetime values with the change against the
  account's previous event.  The previous value of the first event of a
  batch comes from the stored last-value table; later events in the batch
  use the event before them.  The first event ever has change 0.
* ``season_kd``, ``season_win_rate``, ``season_matches``: one row per past
  season listed by the event, with the change against the season before it.
* ``tournament_*``: the tournament profile of each account touched by a
  placement event, over every placement landed so far (latest capture per
  window wins).

State is kept in tables, not in the stream: each batch writes its rows and
its accounts' last values under ``batch_id=<n>`` and reads only earlier
batches, so a re-run batch replaces its own output and a restart changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from gamelens.functions import jsonx as J
from gamelens.operators import players as PL
from gamelens.operators import tournaments as TR
from gamelens.operators.common import latest_per_key
from gamelens.streaming import ingest as I
from gamelens.streaming import messages as M

PROGRESS_SCHEMA = ("account_id string, metric string, period string, value double, delta double, "
                   "event_time timestamp, event_id string")
LAST_SCHEMA = "account_id string, kd double, win_rate double, event_time timestamp, event_id string"
PLACEMENT_SCHEMA = ("account_id string, event_window_id string, event_id string, epic_username string, "
                    "placement int, points double, eliminations double, avg_placement double, "
                    "total_matches int, captured_at timestamp")
PLACEMENT_COLUMNS = [c.split()[0] for c in PLACEMENT_SCHEMA.split(", ")]


def _prior(spark: SparkSession, layout: I.IngestLayout, name: str, schema: str, batch_id: int,
           touched: DataFrame) -> DataFrame | None:
    path = layout.path(name)
    if batch_id == 0 or not I._fs_children(spark, path):
        return None
    rows = (spark.read.schema(schema + ", batch_id int").parquet(path)
            .where(F.col("batch_id") < batch_id).drop("batch_id"))
    return rows.join(touched, "account_id", "left_semi")


def kd_points(snapshots: DataFrame) -> DataFrame:
    """Lifetime kd and win rate of each stats event (missing values read as 0)."""
    s = PL.parsed_stats(snapshots.where(F.col("account_id").isNotNull()))
    kd, wr = PL._lifetime_kd_wr(F.col("_s"))
    return s.select("account_id", F.col("captured_at").alias("event_time"), F.col("id").alias("event_id"),
                    F.coalesce(kd, F.lit(0.0)).alias("kd"), F.coalesce(wr, F.lit(0.0)).alias("win_rate"))


def kd_progress(snapshots: DataFrame, last: DataFrame | None) -> DataFrame:
    """kd and win-rate rows with the change against each account's previous event."""
    pts = kd_points(snapshots)
    if last is not None:
        prior = latest_per_key(last, ["account_id"], ["event_time", "event_id"]).withColumn("_old", F.lit(True))
        pts = pts.withColumn("_old", F.lit(False)).unionByName(prior)
    else:
        pts = pts.withColumn("_old", F.lit(False))
    # One stored row per account plus the batch's own events reach this window.
    w = Window.partitionBy("account_id").orderBy("event_time", "event_id")
    seq = pts.select("*", F.lag("kd").over(w).alias("_pkd"), F.lag("win_rate").over(w).alias("_pwr"))
    seq = seq.where(~F.col("_old"))
    metrics = F.array(
        F.struct(F.lit("kd").alias("metric"), F.col("kd").alias("value"),
                 F.coalesce(F.col("kd") - F.col("_pkd"), F.lit(0.0)).alias("delta")),
        F.struct(F.lit("win_rate").alias("metric"), F.col("win_rate").alias("value"),
                 F.coalesce(F.col("win_rate") - F.col("_pwr"), F.lit(0.0)).alias("delta")))
    return seq.select("account_id", "event_time", "event_id", F.inline(metrics)).select(
        "account_id", "metric", F.lit("lifetime").alias("period"), "value", "delta", "event_time",
        "event_id")


def season_progress(snapshots: DataFrame) -> DataFrame:
    """One row per past season of each event, with the change against the season before."""
    s = PL.parsed_stats(snapshots.where(F.col("account_id").isNotNull()))
    seasons = J.varray("_s", "$.pastSeasons")
    per = F.transform(seasons, lambda e, i: F.struct(
        F.coalesce(J.vstr(e, "$.seasonName"), i.cast("string")).alias("period"),
        F.coalesce(J.vnum(e, "$.stats.kd"), F.lit(0.0)).alias("kd"),
        F.coalesce(J.vnum(e, "$.stats.winRate"), F.lit(0.0)).alias("wr"),
        F.coalesce(J.vnum(e, "$.stats.matches"), F.lit(0.0)).alias("m")))
    rows = s.select("account_id", F.col("captured_at").alias("event_time"), F.col("id").alias("event_id"),
                    per.alias("_p")).where(F.size("_p") > 0)
    pairs = rows.select("account_id", "event_time", "event_id", "_p",
                        F.posexplode("_p").alias("i", "cur"))
    pairs = pairs.withColumn("prev", F.when(F.col("i") > 0, F.try_element_at(F.col("_p"), F.col("i"))))
    items = F.array(
        F.struct(F.lit("season_kd").alias("metric"), F.col("cur.kd").alias("value"),
                 F.coalesce(F.round(F.col("cur.kd") - F.col("prev.kd"), 4), F.lit(0.0)).alias("delta")),
        F.struct(F.lit("season_win_rate").alias("metric"), F.col("cur.wr").alias("value"),
                 F.coalesce(F.round(F.col("cur.wr") - F.col("prev.wr"), 4), F.lit(0.0)).alias("delta")),
        F.struct(F.lit("season_matches").alias("metric"), F.col("cur.m").alias("value"),
                 F.lit(0.0).alias("delta")))
    return pairs.select("account_id", F.col("cur.period").alias("period"), "event_time", "event_id",
                        F.inline(items)).select(
        "account_id", "metric", "period", "value", "delta", "event_time", "event_id")


def tournament_progress(placements: DataFrame, at: DataFrame) -> DataFrame:
    """Tournament profile rows of the accounts in ``at`` (with their event time)."""
    prof = TR.tournament_profile(TR.upsert_placements(placements))
    names = ["events", "best_placement", "avg_placement", "top_10", "top_100", "profile_score"]
    items = F.array(*[F.struct(F.lit(f"tournament_{n}").alias("metric"),
                               F.col(n).cast("double").alias("value")) for n in names])
    return prof.join(at, "account_id").select(
        "account_id", "event_time", "event_id", F.inline(items)).select(
        "account_id", "metric", F.lit("all").alias("period"), "value", F.lit(0.0).alias("delta"),
        "event_time", "event_id")


def _process(layout: I.IngestLayout, batch: DataFrame, batch_id: int) -> None:
    spark = batch.sparkSession
    batch = batch.persist()
    events = I.new_events(spark, layout, batch, batch_id)
    calls = M.accepted_calls(events).select(*M.CALL_COLUMNS).persist()
    snaps = PL.extract_player_snapshots(calls).where(F.col("stats").isNotNull()).persist()
    touched = snaps.select("account_id").where(F.col("account_id").isNotNull()).distinct()
    last = _prior(spark, layout, "last", LAST_SCHEMA, batch_id, touched)
    parts = [kd_progress(snaps, last), season_progress(snaps)]
    extracted = TR.extract_placements(calls)
    types = dict(c.split() for c in PLACEMENT_SCHEMA.split(", "))
    placements = extracted.select(*[F.col(c) if c in extracted.columns else F.lit(None).cast(types[c]).alias(c)
                                    for c in PLACEMENT_COLUMNS]).persist()
    I._write_batch(placements, layout.path("placements"), batch_id)
    placed = latest_per_key(placements.select("account_id", F.col("captured_at").alias("event_time"),
                                              F.lit(None).cast("string").alias("event_id")),
                            ["account_id"], ["event_time"])
    stored = _prior(spark, layout, "placements", PLACEMENT_SCHEMA, batch_id, placed.select("account_id"))
    history = placements if stored is None else placements.unionByName(stored)
    parts.append(tournament_progress(history, placed))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    I._write_batch(rows, layout.path("progress"), batch_id)
    new_last = latest_per_key(kd_points(snaps), ["account_id"], ["event_time", "event_id"])
    I._write_batch(new_last.select("account_id", "kd", "win_rate", "event_time", "event_id"),
                   layout.path("last"), batch_id)
    I._write_batch(events.select("dedupe_key"), layout.path("keys"), batch_id)
    for df in (placements, snaps, calls, batch):
        df.unpersist()


def run_progress(raw_stream: DataFrame, layout: I.IngestLayout, checkpoint: str) -> None:
    """Process every available topic message, then stop."""
    q = (M.decode_messages(raw_stream).writeStream
         .foreachBatch(lambda df, bid: _process(layout, df, bid))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def read_progress(spark: SparkSession, layout: I.IngestLayout) -> DataFrame:
    cols = [c.split()[0] for c in PROGRESS_SCHEMA.split(", ")]
    return I._read_batches(spark, layout.path("progress"), PROGRESS_SCHEMA).select(*cols)
