"""Relay of the call log to the message topic, as one Structured Streaming query.

Each micro-batch turns new calls into outbox messages, sends those within the
broker's size limit and stores the rest as dead letters.  The ids of both are
then flagged as published.  Sending comes first, so a batch that fails is sent
again, never lost.  Its files are replaced, so each message counts once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from gamelens.operators.telemetry import MAX_MESSAGE_BYTES, build_outbox, guard_message_size

MESSAGE_SCHEMA = "id string, topic string, message_key string, value string, truncated boolean"
DEAD_LETTER_SCHEMA = ("topic string, partition_id int, offset_value string, message_key string, raw_value string, "
                      "error_message string")
PUBLISHED_SCHEMA = "id string, outcome string"


def relay_messages(api_calls: DataFrame, max_bytes: int = MAX_MESSAGE_BYTES) -> DataFrame:
    """The outbox message of each call with its ``outcome``: sent, truncated or dead."""
    outbox = build_outbox(api_calls, max_bytes)
    guarded = guard_message_size(outbox, max_bytes).select("id", "outcome", F.col("message").alias("value"))
    keys = api_calls.select("id", F.nullif("action", F.lit("")).alias("message_key"), "response_size")
    dropped = (F.col("outcome") == "truncated") | F.coalesce(F.col("response_size") > max_bytes, F.lit(False))
    return guarded.join(keys, "id").select("id", F.lit("api-calls").alias("topic"), "message_key", "value",
                                           dropped.alias("truncated"), "outcome")


def start_relay(calls: DataFrame, root: str, max_bytes: int = MAX_MESSAGE_BYTES,
                send: Callable[[DataFrame, int], None] | None = None):
    """Relay all calls that the stream holds now; returns the ``StreamingQuery``.

    Messages, dead letters, flags and the checkpoint lie under ``root``.
    Started again with the same folder, the relay goes on where it stopped.
    ``send(messages, batch_id)`` may also pass each batch on to a broker; it
    sees a batch again if the job fails before the batch is complete.
    """
    def relay(batch: DataFrame, batch_id: int) -> None:
        def write(rows: DataFrame, name: str) -> None:
            rows.write.mode("overwrite").parquet(f"{root}/{name}/batch_id={batch_id}")

        messages = relay_messages(batch, max_bytes).persist()
        sent = messages.where("outcome <> 'dead'").select("id", "topic", "message_key", "value", "truncated")
        if send:
            send(sent, batch_id)
        write(sent, "messages")
        write(messages.where("outcome = 'dead'").select(
            "topic", F.lit(None).cast("int").alias("partition_id"), F.col("id").alias("offset_value"), "message_key",
            F.col("value").alias("raw_value"), F.lit("message exceeds the broker's size limit").alias("error_message")), "dead_letters")
        write(messages.select("id", "outcome"), "published")
        messages.unpersist()

    return (calls.writeStream.foreachBatch(relay).option("checkpointLocation", f"{root}/checkpoint")
            .trigger(availableNow=True).start())


def read_relayed(spark: SparkSession, root: str, name: str = "messages", schema: str = MESSAGE_SCHEMA) -> DataFrame:
    """What the relay has written: its messages, ``dead_letters`` or ``published`` flags."""
    return spark.read.schema(schema).option("basePath", f"{root}/{name}").parquet(f"{root}/{name}").drop("batch_id")


def reconcile_delivery(api_calls: DataFrame, messages: DataFrame) -> DataFrame:
    """Calls without a message, messages without a call, and calls with several messages.

    A redelivered message has a new offset; rows that share partition and offset
    are one message.  Messages without a readable event id are ignored.
    """
    # One parse per message: a filter on the id would repeat it.
    value = F.try_parse_json("raw_value")
    ids = [F.try_variant_get("v", f"$.{name}", "variant") for name in ("id", "event_id")]
    text = [F.when(F.schema_of_variant(x) == "STRING", F.try_variant_get(x, "$", "string")) for x in ids]
    event = F.coalesce(*[F.when(F.trim(x) != "", x) for x in text])
    seen = (messages.select("partition_id", "offset_value", "received_at", F.explode(F.array(value)).alias("v"))
            .select("partition_id", "offset_value", "received_at", event.alias("event_id")).where("event_id is not null")
            .groupBy("event_id", "partition_id", "offset_value").agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
            .groupBy("event_id").agg(F.count("*").alias("messages"), F.min("first").alias("first_received_at"),
                                     F.max("last").alias("last_received_at")))
    calls = api_calls.select(F.col("id").alias("event_id")).distinct().withColumn("logged", F.lit(True))
    problem = (F.when(F.col("messages").isNull(), "missing").when(F.col("logged").isNull(), "unknown")
               .when(F.col("messages") > 1, "repeated"))
    return (calls.join(seen, "event_id", "full").withColumn("problem", problem).where("problem is not null")
            .select("event_id", "problem", F.coalesce("messages", F.lit(0)).alias("messages"), "first_received_at", "last_received_at"))
