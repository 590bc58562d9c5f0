"""Stored tables that jobs add to, replace rows in, or insert new rows into.

A table is a folder of numbered versions.  A write puts the whole next version
into a new folder; readers take the newest version whose files are complete.
So a failed or repeated run never damages what was there before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gamelens.operators.common import insert_if_absent, upsert
from gamelens.session import materialize, new_run_dir


class StoredTable:
    """One stored table under ``path``, which must be shared storage on a cluster.

    ``schema`` is a DDL string or a struct type.  Rows with equal ``keys`` are one row; null keys
    equal each other.  One job may write at a time.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType, keys: Sequence[str]):
        self.spark, self.path, self.schema, self.keys = spark, path.rstrip("/"), schema, list(keys)

    def versions(self) -> list[int]:
        """Numbers of the complete versions, oldest first."""
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(folder):
            return []
        return sorted(int(s.getPath().getName()[2:]) for s in fs.listStatus(folder)
                      if s.getPath().getName().startswith("v=")
                      and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS")))

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of the newest (or a given) version; none before the first write."""
        versions = self.versions()
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/v={version or versions[-1]}")

    def _write(self, rows: DataFrame) -> DataFrame:
        version = max(self.versions(), default=0) + 1
        # An unfinished folder of this number is what a failed run left behind.
        rows.select(*self.read().columns).write.mode("overwrite").parquet(f"{self.path}/v={version}")
        return self.read(version)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Put ``rows`` in the place of all stored ones."""
        return self._write(rows)

    def upsert(self, incoming: DataFrame, newest: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
        """Replace the rows with incoming keys and add the others; see :func:`gamelens.operators.common.upsert`."""
        return self._write(upsert(self.read(), incoming, self.keys, newest, keep))

    def insert(self, incoming: DataFrame) -> DataFrame:
        """Add the rows whose key is not stored yet, and return only these."""
        added = materialize(insert_if_absent(self.read(), incoming, self.keys))
        self._write(self.read().unionByName(added.select(*self.read().columns)))
        return added


def stored_for(rows: DataFrame, keys: Sequence[str], store: str | None, name: str) -> StoredTable:
    """The table ``name`` in the folder ``store`` with the columns of ``rows``; without a folder, in a new one."""
    spark = rows.sparkSession
    return StoredTable(spark, f"{store.rstrip('/')}/{name}" if store else new_run_dir(spark, name), rows.schema, keys)
