"""Declared schemas of the raw tables and a reader that never infers.

Every table is read with an explicit schema so that a missing or retyped
column fails loudly at the scan instead of deep inside a job, and so that
Parquet column pruning and filter pushdown always apply.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "api_calls": (
        "id string, action string, parameters string, source_ip string, user_agent string, "
        "response_status int, response_size int, duration_ms int, api_source string, "
        "endpoint_url string, response_body string, created_at timestamp"
    ),
    "api_messages": (
        "topic string, partition_id int, offset_value bigint, message_key string, "
        "raw_value string, received_at timestamp"
    ),
    "cosmetics": (
        "cosmetic_id string, name string, description string, type string, rarity string, "
        "series string, set_name string, introduced_chapter int, introduced_season int, "
        "added_at timestamp, image_icon string, gameplay_tags string, variants string"
    ),
    "cosmetic_shop_appearances": (
        "id string, cosmetic_id string, shop_date date, source string, offer_id string, "
        "regular_price int, final_price int, in_date timestamp, out_date timestamp, "
        "giftable boolean, refundable boolean, layout_id string, tile_size string, "
        "raw_entry string, ingested_at timestamp"
    ),
    "player_snapshots": (
        "account_id string, display_name string, platform string, stats string, "
        "ranked_data string, captured_at timestamp"
    ),
    "tournament_feeds": "feed_region string, event_id string, payload string, fetched_at timestamp",
    "player_tournament_placements": (
        "account_id string, epic_username string, event_id string, event_window_id string, "
        "placement int, points double, eliminations double, assists double, "
        "avg_placement double, total_matches int, tournament_data string, captured_at timestamp"
    ),
    "champion_catalog": (
        "champion_key bigint, champion_id string, name string, title string, image_url string"
    ),
    "lol_match_snapshots": (
        "match_id string, puuid string, game_creation timestamp, game_duration int, "
        "queue_id int, raw_json string, captured_at timestamp"
    ),
    "lol_player_snapshots": (
        "puuid string, game_name string, tag_line string, platform string, "
        "regional_route string, summoner_level int, profile_icon_id int, ranked_data string, "
        "mastery_data string, captured_at timestamp"
    ),
    "replay_matches": (
        "replay_id string, file_name string, display_name string, player_id string, "
        "stats_source string, playlist string, started_at timestamp, duration_seconds double, "
        "total_players int, placement int, eliminations int, team_eliminations int, "
        "deaths int, damage_to_players int, damage_from_players int, accuracy_percent double, "
        "assists int, revives int, materials_gathered int, materials_used int, "
        "total_traveled double, kill_feed_events int, created_at timestamp"
    ),
    "cosmetic_predictions": (
        "prediction_id string, cosmetic_id string, predicted_days_until_next double, "
        "predicted_next_shop_date date, confidence_score double, model_name string, created_at timestamp"
    ),
    "provider_payloads": (
        "payload_id string, item string, fetched_at timestamp, platform_route string, regional_route string, "
        "overview string, offers array<struct<offer_id string, regular_price int, "
        "final_price int, layout_id string, layout_name string, bundle_id string, offer_type string, "
        "offer_name string, dev_name string, items array<struct<id string, name string, type string, rarity string>>>>"
    ),
    "player_captures": (
        "capture_id string, account_id string, provider string, timeframe string, "
        "groups array<struct<input_method string, mode string, kills bigint, matches bigint, wins bigint, "
        "deaths bigint, score bigint, minutes_played bigint, top3 bigint, top5 bigint, top10 bigint>>, "
        "modes array<struct<ranking_type string, ranking_track_id string, "
        "current_division string, highest_division string, promotion_progress double, "
        "current_player_ranking int, last_updated_at string>>, rival_id string, captured_at timestamp"
    ),
    "leaderboard_pages": (
        "page_id string, event_id string, event_window_id string, page int, total_pages int, "
        "entries array<struct<rank int, points_earned double, "
        "players array<struct<account_id string, username string, flag_token string>>, "
        "sessions array<struct<team_elims int, elims int, player_elims int, placement int, matches_played int, "
        "victories int>>>>, fetched_at timestamp"
    ),
    "decoded_replays": (
        "replay_id string, upload_id string, file_name string, playlist string, started_at timestamp, "
        "duration_seconds double, official_eliminations int, official_placement int, "
        "players array<struct<slot string, player_id string, player_name string, is_bot boolean, kills int, "
        "team_kills int, placement int>>, teams array<struct<slots array<string>, team_kills int, placement int>>, "
        "kill_feed array<struct<victim string, finisher string, revived boolean>>, "
        "eliminations array<struct<at_seconds double, eliminator string, eliminated string, weapon string, "
        "knocked boolean, distance double>>"
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table of ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, base).api_calls`` reads one table."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)

    def register_views(self) -> None:
        """Expose every raw table to ``spark.sql`` under its own name."""
        for name in SCHEMAS:
            read_table(self.spark, self.base_dir, name).createOrReplaceTempView(name)


def read_table_stream(spark: SparkSession, base_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one raw table as a file stream (new files are new micro-batches).

    A table stored as a single file is watched through a one-file glob, since
    a file stream needs a folder or a pattern.
    """
    path = table_path(base_dir, name)
    if os.path.isfile(path):
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
