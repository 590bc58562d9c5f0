"""gamelens: game-telemetry analytics on Spark.

The package turns logged API calls, message-topic deliveries, item-shop
payloads, player stat snapshots, tournament feeds, League-style matches and
decoded replays into clean history tables, a star schema, per-minute
reliability metrics, forecasts and player classifications.  Every job is a
``DataFrame -> DataFrame`` function, so the same code serves batch runs,
streaming micro-batches and ad-hoc SQL.

Layout:

* ``sources``   -- table schemas, readers and writers (Parquet, CSV, files)
* ``functions`` -- column helpers: exact rounding, loose-JSON coercion, ranks
* ``operators`` -- domain jobs (telemetry, shop, players, tournaments, lol, replays)
* ``plans``     -- runnable queries ``(spark, tables_dir) -> DataFrame``
* ``streaming`` -- Structured Streaming jobs over the message topic
"""

__version__ = "0.1.0"
