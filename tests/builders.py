"""Helpers for writing small source tables from test rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from pointsmith.sources import schemas
from pointsmith.sources.folder import Folder

TABLES = {
    "transactions": schemas.TRANSACTIONS,
    "lines": schemas.LINES,
    "customers": schemas.CUSTOMERS,
    "products": schemas.PRODUCTS,
    "changes": schemas.TRANSACTION_CHANGES,
    "deliveries": schemas.CUSTOMER_DELIVERIES,
    "file_lines": schemas.TRANSACTION_FILES,
    "draws": schemas.TRIAL_DRAWS,
    "trial_transactions": schemas.TRIAL_TRANSACTIONS,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_CHANGED_LINES_TYPE = pa.list_(
    pa.struct(
        {"idproduto": pa.string(), "qtdeproduto": pa.int64(), "vlproduto": pa.float64()}
    )
)


def make_transaction(
    number, customer=1, points=1, created="2025-06-30 10:00:00", system="twitch"
):
    return (number, customer, points, created, system)


def make_line(number, transaction_id, product_id, quantity=1, value=1.0):
    return (number, transaction_id, product_id, quantity, value)


def make_customer(
    number, created="2025-01-01", updated="2025-01-01", flags=(1, 0, 0, 0, 0), points=0
):
    return (number, points, created, updated, *flags)


def make_product(number, name, category):
    return (number, name, None, category)


def make_change(
    number, operation, row, product_ids=(), logged_at=datetime(2025, 7, 1, 12)
):
    return (
        number,
        operation,
        logged_at,
        *row,
        [(product_id, 1, 1.0) for product_id in product_ids],
    )


def write_tables(data_dir: Path, **table_rows: Iterable[tuple]) -> str:
    """Write every source table to ``data_dir``; omitted tables are written empty."""
    return add_rows(
        data_dir, **{name: table_rows.pop(name, ()) for name in TABLES}, **table_rows
    )


def add_rows(data_dir: Path | str, **table_rows: Iterable[tuple]) -> str:
    """Append one Parquet file to each given table in ``data_dir``."""
    for name, rows in table_rows.items():
        table = TABLES[name]
        types = {
            field.name: _ARROW_TYPES.get(field.type, _CHANGED_LINES_TYPE)
            for field in table.fields
        }
        records = [dict(zip(table.columns, row, strict=True)) for row in rows]
        table_dir = Path(data_dir) / f"{table.name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        pq.write_table(pa.Table.from_pylist(records, pa.schema(types)), part_path)
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as sorted tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


@contextmanager
def stopped_at_commit(number: int) -> Iterator[None]:
    """Make the block's nth commit fail after its files are written, and expect that failure."""
    original_create = Folder.create
    allowed_calls = iter(range(1, number))

    def create_or_fail(folder: Folder, name: str, content: bytes) -> None:
        if next(allowed_calls, None) is None:
            raise OSError("simulated stop")
        original_create(folder, name, content)

    with patch.object(Folder, "create", create_or_fail):
        with pytest.raises(Exception, match="simulated stop"):
            yield


def track_input_rows(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Yield a list that is filled on exit with the input row count of each stage in the block."""
    return _track_stage_metric(spark, lambda status_store, stage: stage.inputRecords())


def track_max_shuffle_rows(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Like :func:`track_input_rows`, but track each stage's maximum shuffle rows read per task."""

    def get_max_shuffle_rows(status_store, stage) -> int:
        tasks = status_store.taskList(
            stage.stageId(), stage.attemptId(), stage.numTasks()
        )
        metrics = (tasks.apply(i).taskMetrics() for i in range(tasks.size()))
        reads = (
            option.get().shuffleReadMetrics()
            for option in metrics
            if option.isDefined()
        )
        return max((read.recordsRead() for read in reads), default=0)

    return _track_stage_metric(spark, get_max_shuffle_rows)


@contextmanager
def _track_stage_metric(
    spark: SparkSession, measure: Callable[..., int]
) -> Iterator[list[int]]:
    sc, counts = spark.sparkContext._jsc.sc(), []
    first_stage_id = sc.dagScheduler().nextStageId()
    yield counts
    sc.listenerBus().waitUntilEmpty()
    status_store = sc.statusStore()
    stage_ids = range(first_stage_id, sc.dagScheduler().nextStageId())
    for stage_id in stage_ids:
        try:
            counts.append(
                measure(status_store, status_store.lastStageAttempt(stage_id))
            )
        except Py4JJavaError as error:
            # Spark retains about 900 stages. It evicts skipped ones first, and those read no rows.
            if "No stage with id" not in str(error) or len(stage_ids) > 500:
                raise
