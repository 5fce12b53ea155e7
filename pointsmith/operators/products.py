"""Join transactions to their line items and to the product catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from pointsmith.operators.joins import join_details, join_lookup
from pointsmith.operators.sizing import estimate_size_bytes
from pointsmith.sources.scratch import materialize

# The catalogue does not grow with transaction volume, so it is broadcast, up to this size limit.
MAX_BROADCAST_CATALOGUE_BYTES = 16 * 1024 * 1024


def join_catalogue(
    df: DataFrame, products: DataFrame, how: str, *, spread_by: str
) -> DataFrame:
    """Join ``df`` to ``products`` on an exact ``product_id`` match.

    One product accounts for most lines, so a catalogue too large to broadcast uses a salted join.
    """
    if estimate_size_bytes(products) > MAX_BROADCAST_CATALOGUE_BYTES:
        # A source without statistics, such as JDBC, is estimated as huge until it is materialized.
        products = materialize(products, "catalogue")
    if estimate_size_bytes(products) <= MAX_BROADCAST_CATALOGUE_BYTES:
        return df.join(broadcast(products), "product_id", how)
    return join_lookup(df, products, "product_id", how, spread_by=spread_by)


def with_lines(
    transactions: DataFrame, lines: DataFrame, how: str = "left"
) -> DataFrame:
    """Join transactions to their line items. By default, a transaction without any keeps one row."""
    return join_details(transactions, lines, "transaction_id", how, spread_by="line_id")


def with_products(
    transactions: DataFrame, lines: DataFrame, products: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each transaction to its line items and their products.

    By default, missing lines or products yield nulls; with ``how`` 'inner', those rows are dropped.
    Product names are looked up after the transaction join, so they are never shuffled.
    """
    return join_catalogue(
        with_lines(transactions, lines, how), products, how, spread_by="line_id"
    )


def filter_lines_by_products(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the line items for ``products``, which should be a small fraction of all lines.

    The result is materialized so that its actual size determines whether transactions are shuffled.
    """
    matched_df = join_catalogue(lines, products, "left_semi", spread_by="line_id")
    return materialize(
        matched_df.select("line_id", "transaction_id", "product_id"), "lines"
    )


def get_product_transactions(
    products: DataFrame, transactions: DataFrame, lines: DataFrame
) -> DataFrame:
    """Join the lines from :func:`filter_lines_by_products` to their transactions and products."""
    return with_products(
        transactions, filter_lines_by_products(products, lines), products, "inner"
    )
