"""Replay analysis as a stream: each batch of decoded replays re-analyses
the players it touches from their whole replay history.

The stream lands every batch's replay rows under ``history/batch_id=<n>``;
the players of the batch are then semi-joined against the history of all
batches up to n, and their metrics, trends and play style are recomputed
from that full history and written under ``analysis/batch_id=<n>``.  The
current analysis of a player is the one of the newest batch that touched
it.  Only touched players are recomputed, and a re-run batch overwrites
its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gamelens.operators import replays as R
from gamelens.operators.common import latest_per_key
from gamelens.sources.tables import SCHEMAS
from gamelens.streaming import ingest as I

ANALYSIS_SCHEMA = (
    "player_id string, matches bigint, wins bigint, avg_kd double, avg_placement double, "
    "avg_damage double, avg_accuracy double, score_per_match double, kd_slope double, "
    "placement_slope double, damage_slope double, accuracy_slope double, kd_trend string, "
    "placement_trend string, damage_trend string, accuracy_trend string, next_kd double, "
    "playstyle string, analysed_through timestamp, batch_id int")


def analyse_players(history: DataFrame, players: DataFrame) -> DataFrame:
    """Metrics, trends and play style of ``players`` over their whole ``history``.

    All joins meet by player on the executors, so nothing that grows with the
    players is sent through the driver.
    """
    mine = history.join(players.hint("merge"), "player_id", "left_semi")
    features = R.replay_features(mine)
    metrics = R.replay_player_metrics(features)
    trends = R.replay_trends(features)
    style = R.replay_playstyle(features).select("player_id", "playstyle")
    through = mine.groupBy("player_id").agg(F.max("created_at").alias("analysed_through"))
    for part in (trends, style, through):
        metrics = metrics.join(part.hint("merge"), "player_id", "left")
    return metrics


def _process(layout: I.IngestLayout, batch: DataFrame, batch_id: int) -> None:
    spark = batch.sparkSession
    I._write_batch(batch, layout.path("history"), batch_id)
    touched = batch.where(F.col("player_id").isNotNull()).select("player_id").distinct()
    history = (spark.read.schema(SCHEMAS["replay_matches"] + ", batch_id int")
               .parquet(layout.path("history")).where(F.col("batch_id") <= batch_id).drop("batch_id"))
    history = history.dropDuplicates(["replay_id"])
    out = analyse_players(history, touched).withColumn("batch_id", F.lit(batch_id))
    cols = [c.split()[0] for c in ANALYSIS_SCHEMA.split(", ") if not c.startswith("batch_id")]
    out.select(*cols).write.mode("overwrite").parquet(layout.path(f"analysis/batch_id={batch_id}"))


def run_replay_analysis(replay_stream: DataFrame, layout: I.IngestLayout, checkpoint: str) -> None:
    """Process every available replay file, then stop."""
    q = (replay_stream.writeStream.foreachBatch(lambda df, bid: _process(layout, df, bid))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def read_current_analysis(spark: SparkSession, layout: I.IngestLayout) -> DataFrame:
    """The newest analysis of every analysed player."""
    rows = I._read_batches(spark, layout.path("analysis"), ANALYSIS_SCHEMA)
    cols = [c.split()[0] for c in ANALYSIS_SCHEMA.split(", ")]
    return latest_per_key(rows.select(*cols), ["player_id"], ["batch_id"])
