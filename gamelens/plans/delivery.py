"""Relay of the call log to the message topic, and an audit of what arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamelens.session import new_run_dir
from gamelens.sources.tables import read_table, read_table_stream
from gamelens.streaming import relay as R


def relay_outbox(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """All messages relayed so far.  With the same ``store``, a later run only relays new calls."""
    root = store or new_run_dir(spark, "relay")
    R.start_relay(read_table_stream(spark, base, "api_calls"), root).awaitTermination()
    return R.read_relayed(spark, root)


def reconcile_delivery(spark: SparkSession, base: str) -> DataFrame:
    """Calls that never reached the topic, unknown messages, and calls delivered more than once."""
    return R.reconcile_delivery(read_table(spark, base, "api_calls"), read_table(spark, base, "api_messages"))


RECONCILE_DELIVERY_SQL = """
WITH m AS (
  SELECT DISTINCT partition_id, offset_value, received_at, coalesce(
    CASE WHEN json_type(raw_value, '$.id') = 'VARCHAR' THEN nullif(trim(raw_value ->> '$.id'), '') END,
    CASE WHEN json_type(raw_value, '$.event_id') = 'VARCHAR' THEN nullif(trim(raw_value ->> '$.event_id'), '') END) AS event_id
  FROM (SELECT * FROM api_messages WHERE json_valid(raw_value)) WHERE json_type(raw_value) = 'OBJECT'),
g AS (SELECT event_id, count(DISTINCT (partition_id, offset_value)) AS messages, min(received_at) AS first_received_at,
             max(received_at) AS last_received_at FROM m WHERE event_id IS NOT NULL GROUP BY 1),
j AS (SELECT coalesce(g.event_id, c.id) AS event_id,
             CASE WHEN g.event_id IS NULL THEN 'missing' WHEN c.id IS NULL THEN 'unknown' WHEN messages > 1 THEN 'repeated' END AS problem,
             coalesce(messages, 0) AS messages, first_received_at, last_received_at
      FROM g FULL JOIN api_calls c ON g.event_id = c.id)
SELECT * FROM j WHERE problem IS NOT NULL
"""
