"""Whose replays an upload holds, and that player's result in each of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from gamelens.functions import jsonx as J


def infer_owners(replays: DataFrame) -> DataFrame:
    """The owner of each upload: ``(upload_id, owner_id)``.

    Every player who is no bot and has exactly the eliminations that the replay
    credits to its owner is a vote.  Most votes win, then most eliminations in
    these replays, then the smallest id.  Ids ignore case; an upload without
    votes has no row.
    """
    players = replays.select("upload_id", "official_eliminations", F.explode("players").alias("p"))
    votes = players.where("p.is_bot is not true and p.kills = official_eliminations").where(
        J.nonblank("p.player_id").isNotNull())
    counts = votes.groupBy("upload_id", F.lower("p.player_id").alias("owner_id")).agg(
        F.count("*").alias("votes"), F.sum("p.kills").alias("kills"))
    best = F.min(F.struct(-F.col("votes"), -F.col("kills"), "owner_id")).alias("best")
    return counts.groupBy("upload_id").agg(best).select("upload_id", "best.owner_id")


def _count(items: Column, condition) -> Column:
    """How many items meet the condition; null for a missing list."""
    return F.when(items.isNotNull(), F.size(F.filter(items, lambda x: F.coalesce(condition(x), F.lit(False)))))


def reconcile_replay_stats(replays: DataFrame) -> DataFrame:
    """The owner's eliminations, deaths and placement in each replay.

    Up to four sources disagree.  In order of trust they are: the replay's own
    totals, the owner's player row, the kill feed and the list of eliminations.
    ``stats_source`` names the one that gave the eliminations.  A missing list
    says nothing, an empty one counts as 0; without an owner only the replay's
    own totals remain.
    """
    owner = F.col("owner_id")
    rows = replays.join(infer_owners(replays), "upload_id", "left")
    rows = rows.withColumn("me", F.try_element_at(F.filter("players", lambda p: F.lower(p["player_id"]) == owner), F.lit(1)))
    slot, found = F.col("me.slot"), F.col("me").isNotNull()
    team = F.try_element_at(F.filter("teams", lambda t: F.array_contains(t["slots"], slot)), F.lit(1))
    feed, events = F.when(found, F.col("kill_feed")), F.when(owner.isNotNull(), F.col("eliminations"))
    rows = rows.withColumns({
        "team": team,
        "feed_kills": _count(feed, lambda x: (x["finisher"] == slot) & ~x["victim"].eqNullSafe(slot) & ~F.coalesce(x["revived"], F.lit(False))),
        "feed_deaths": _count(feed, lambda x: (x["victim"] == slot) & ~F.coalesce(x["revived"], F.lit(False))),
        "event_kills": _count(events, lambda x: (F.lower(x["eliminator"]) == owner) & ~F.coalesce(x["knocked"], F.lit(False))),
        "event_deaths": _count(events, lambda x: (F.lower(x["eliminated"]) == owner) & ~F.coalesce(x["knocked"], F.lit(False))),
    })
    sources = {"official": F.col("official_eliminations"), "player": F.col("me.kills"), "kill_feed": F.col("feed_kills"),
               "events": F.col("event_kills")}
    return rows.select(
        "replay_id", "upload_id", "owner_id", F.col("me.player_name").alias("player_name"),
        F.coalesce(*sources.values()).alias("eliminations"),
        F.coalesce("me.team_kills", "team.team_kills").alias("team_eliminations"),
        F.coalesce("feed_deaths", "event_deaths").alias("deaths"),
        F.coalesce("official_placement", "me.placement", "team.placement").alias("placement"),
        F.coalesce(*[F.when(c.isNotNull(), F.lit(name)) for name, c in sources.items()]).alias("stats_source"))


def elimination_feed(replays: DataFrame) -> DataFrame:
    """Every elimination of every replay, with the players' names where the replay knows them."""
    rows = replays.select("replay_id", "players", F.posexplode("eliminations").alias("position", "e"))

    def name(player_id: Column) -> Column:
        known = F.filter("players", lambda p: (F.lower(p["player_id"]) == F.lower(player_id)) & J.nonblank(p["player_name"]).isNotNull())
        return F.coalesce(F.try_element_at(known, F.lit(1))["player_name"], player_id)

    return rows.select("replay_id", "position", "e.at_seconds", name(F.col("e.eliminator")).alias("eliminator"),
                       name(F.col("e.eliminated")).alias("eliminated"), "e.weapon", "e.knocked", "e.distance")
