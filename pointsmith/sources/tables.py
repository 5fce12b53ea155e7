"""Read the programme's tables from any supported source, with the column names that jobs use."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache, cached_property, partial
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from pointsmith.functions.timestamps import parse_date
from pointsmith.sources import schemas
from pointsmith.sources.delimited import read_delimited
from pointsmith.sources.schemas import Table
from pointsmith.sources.sqlite import read_sqlite
from pointsmith.sources.store import Store
from pointsmith.sources.transactions import with_parsed_times

Location = str | PathLike | Mapping[str, DataFrame]

_READERS_BY_PREFIX = {"csv:": read_delimited, "sqlite:": read_sqlite}


@dataclass(frozen=True)
class Source:
    """The source tables at one location. ``raw`` reads a table with its original column names.

    Each table's file listing is cached, so all steps of a job see the same rows.
    """

    spark: SparkSession
    raw: Callable[[Table], DataFrame]
    store: Store | None = None

    def read(self, table: Table) -> DataFrame:
        return table.to_job_names(self.raw(table))

    @cached_property
    def transactions(self) -> DataFrame:
        """Transactions, with ``created_day`` and ``created_at`` parsed from ``created_text``."""
        return with_parsed_times(self.read(schemas.TRANSACTIONS))

    @cached_property
    def lines(self) -> DataFrame:
        return self.read(schemas.LINES)

    @cached_property
    def customers(self) -> DataFrame:
        """Registered customers, with ``registered_day`` parsed from ``created_text``."""
        return self.read(schemas.CUSTOMERS).withColumn(
            "registered_day", parse_date("created_text")
        )

    @cached_property
    def products(self) -> DataFrame:
        """The product catalogue, without the long ``description`` column."""
        return self.read(schemas.PRODUCTS).drop("description")

    @cached_property
    def changes(self) -> DataFrame:
        return self.read(schemas.TRANSACTION_CHANGES)

    def landing_folder(self, table: Table) -> str | None:
        """The table's path if it is a plain folder of Parquet files, which a stream can follow."""
        name = f"{table.name}.parquet"
        if (
            self.store
            and not self.store.has(table.name)
            and self.store.folder.is_folder(name)
        ):
            return self.store.folder.child(name)
        return None


def open_source(spark: SparkSession, location: Location) -> Source:
    """Open the tables at ``location``, which is one of:

    * a folder with ``<table>.parquet`` files or folders, or a store written by the ingestion jobs;
    * ``csv:<folder>``, a delimited export;
    * ``sqlite:<file>``, a database file;
    * a mapping from table name to DataFrame, for catalog tables, JDBC and any other source.
    """
    if isinstance(location, Mapping):
        return Source(spark, lambda table: location[table.name].select(*table.columns))
    path = str(location)
    for prefix, reader in _READERS_BY_PREFIX.items():
        if path.startswith(prefix):
            return Source(
                spark, cache(partial(reader, spark, path.removeprefix(prefix)))
            )
    store = Store(spark, path)
    return Source(spark, cache(partial(_read_from_folder, store)), store)


def _read_from_folder(store: Store, table: Table) -> DataFrame:
    if store.has(table.name):
        return store.read(table.name).select(*table.columns)
    path = store.folder.child(f"{table.name}.parquet")
    return (
        store.spark.read.schema(table.schema).parquet(path).selectExpr(*table.columns)
    )
