"""Player analysis queries: per-mode stats, ranked history, tiers and the
long per-account report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamelens.operators import analysis as A
from gamelens.sources.tables import read_table


def mode_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per account, time frame and mode: stats of the preferred provider."""
    return A.mode_stats(read_table(spark, base, "api_calls"))


def ranked_history(spark: SparkSession, base: str) -> DataFrame:
    """Season tracks of each account's newest rank payload, battle royale and reload."""
    return A.ranked_history(read_table(spark, base, "player_snapshots"))


def player_tier(spark: SparkSession, base: str) -> DataFrame:
    """Tier S to E per account from blended stats, ranks and tournament history."""
    return A.player_tier(read_table(spark, base, "player_snapshots"),
                         read_table(spark, base, "player_tournament_placements"))


def player_report(spark: SparkSession, base: str) -> DataFrame:
    """The long per-account analysis report."""
    return A.player_report(read_table(spark, base, "player_snapshots"),
                           read_table(spark, base, "player_tournament_placements"),
                           read_table(spark, base, "api_calls"))
