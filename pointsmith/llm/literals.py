"""Small tables embedded in the query plan as literals."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, explode, from_json, lit

MAX_CONSTANT_ROWS = 1 << 20


def broadcast_integers(
    spark: SparkSession, rows: Sequence[Sequence[int]], *columns: str
) -> DataFrame:
    """Build a size-checked broadcast table of integers that can be read without a Python worker."""
    if len(rows) > MAX_CONSTANT_ROWS:
        raise ValueError(f"{len(rows)} rows are too many to broadcast.")
    parsed = from_json(
        lit(json.dumps(rows, separators=(",", ":"))), "array<array<long>>"
    )
    df = spark.range(1, numPartitions=1).select(explode(parsed).alias("row"))
    fields = (col("row")[i].alias(name) for i, name in enumerate(columns))
    return broadcast(df.select(*fields))
