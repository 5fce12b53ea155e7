"""The selections of the points log that jobs start from. They work on streams as well."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode

from pointsmith.functions.timestamps import parse_date, epoch_seconds, parse_timestamp


def with_parsed_times(transactions: DataFrame) -> DataFrame:
    """Add ``created_day`` and ``created_at``, each null where the text does not give it."""
    return transactions.withColumns(
        {
            "created_day": parse_date("created_text"),
            "created_at": parse_timestamp("created_text"),
        }
    )


def filter_identified(transactions: DataFrame) -> DataFrame:
    """The transactions that name a customer."""
    return transactions.filter(col("customer_id").isNotNull())


def filter_by_date(
    transactions: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """The transactions that have a day, from ``first`` to ``last`` where those are given.

    Valid days sort like their text, so the range is tested on the raw column. That filter reaches
    the Parquet scan and skips whole row groups.
    """
    if first is not None:
        transactions = transactions.filter(col("created_text") >= first.isoformat())
    if last is not None:
        following = last + timedelta(days=1)
        transactions = transactions.filter(col("created_text") < following.isoformat())
    return _parse_and_drop_nulls(
        transactions, "created_day", parse_date("created_text")
    )


def filter_timestamped(transactions: DataFrame) -> DataFrame:
    """The transactions that have a time, with that time also as ``second`` since 1970."""
    readable = _parse_and_drop_nulls(
        transactions, "created_at", parse_timestamp("created_text")
    )
    return readable.withColumn("second", epoch_seconds(col("created_at")))


def _parse_and_drop_nulls(rows: DataFrame, name: str, parsed: Column) -> DataFrame:
    # A filter on a plain projection is pushed below it and parses every text a second time.
    # Passing the value through a one-element generator keeps it to one parse.
    return rows.withColumn(name, explode(array(parsed))).filter(col(name).isNotNull())
