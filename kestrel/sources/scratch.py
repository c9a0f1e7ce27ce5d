"""Intermediate tables of one job run, written under the shared checkpoint folder.

Writing an intermediate result cuts its lineage: an executor lost later costs a
reread, not a recomputation.  A table read back from files also carries no
partitioning, so a join on a skewed key gets a shuffle on both sides, which
adaptive execution can split.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from kestrel.session import scratch_path


class Scratch:
    """Parquet tables in a fresh folder that belongs to this run alone."""

    def __init__(self, spark: SparkSession, kind: str):
        self.spark = spark
        self.path = scratch_path(spark, kind)
        self._tables: dict[str, str] = {}

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and read it back.  Each name is written once."""
        path = self._place(name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def save_bucketed(self, df: DataFrame, name: str, key: str, buckets: int) -> DataFrame:
        """Like ``save``, but joins on ``key`` between such tables need no exchange.

        ``df`` should be hash-partitioned on ``key`` already, or every task writes
        to every bucket.  The catalog, which alone can describe buckets, holds the
        table only until the result is bound to its files.
        """
        path, table = self._place(name), f"scratch_{uuid.uuid4().hex}"
        df.write.bucketBy(buckets, key).sortBy(key).format("parquet").option("path", path).saveAsTable(table)
        bound = self.spark.table(table)
        self.spark.sql(f"DROP TABLE {table}")
        return bound

    def _place(self, name: str) -> str:
        if name in self._tables:
            raise ValueError(f"table {name!r} exists")
        self._tables[name] = f"{self.path}/{name}"
        return self._tables[name]

    def drop(self, *names: str) -> None:
        """Delete tables that nothing reads any more (all of them by default)."""
        for name in names or list(self._tables):
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self._tables.pop(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
