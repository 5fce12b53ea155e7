"""Parquet directories bucketed by a join key to avoid shuffles.

Spark keeps bucketing metadata only in its catalog, so a directory is temporarily registered as an
external table while it is written or its scan is planned.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pointsmith.operators.joins import partition_by_key


class BucketSpec(NamedTuple):
    """A bucketing layout with ``number`` buckets, clustered and sorted by ``key``."""

    key: str
    number: int

    def write(self, df: DataFrame, path: str) -> None:
        """Write one file per bucket, or several for a bucket that contains a skewed key.

        The first column of ``df`` must distinguish rows that share a key.
        """
        partitioned_df = partition_by_key(
            df, self.number, self.key, spread_by=df.columns[0]
        )
        writer = partitioned_df.write.bucketBy(self.number, self.key).sortBy(self.key)
        with _temporary_table(df.sparkSession) as table_name:
            writer.saveAsTable(table_name, format="parquet", path=path)

    def read(self, spark: SparkSession, schema: StructType, path: str) -> DataFrame:
        """Read a directory created by :meth:`write`, exposing its bucketing to the planner."""
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet "
                f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.number} BUCKETS "
                f"LOCATION '{escaped_path}'"
            )
            return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"pointsmith_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
