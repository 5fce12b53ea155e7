"""Lossless reading and writing of tables as delimited text files with a header.

An empty field is null and a quoted empty field is an empty string. Quotes inside a field are
escaped by doubling, and whitespace, backslashes and line breaks are preserved.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from pointsmith.sources.schemas import Table

_CSV_OPTIONS = {
    "header": True,
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_delimited(df: DataFrame, folder: str, table: Table) -> None:
    """Write ``df`` to a new ``<folder>/<table>.csv`` directory, with one file per task."""
    df.write.options(**_CSV_OPTIONS).csv(f"{folder}/{table.name}.csv")


def read_delimited(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read the ``<folder>/<table>.csv`` file or directory using the table's schema.

    Columns are matched by name, regardless of case and order, and extra columns are ignored. A
    missing column, mismatched header or malformed record raises an error. Fields may contain line
    breaks, so files are not splittable: supply large tables as multiple files.
    """
    path = f"{folder}/{table.name}.csv"
    # Spark also reads a quoted empty field as null unless nullValue is a non-empty sentinel.
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "nullValue": uuid4().hex,
        "mode": "FAILFAST",
    }

    def read_header() -> list[str]:
        return [
            name.lower() for name in spark.read.options(**options).csv(path).columns
        ]

    # Set lineSep explicitly: with auto-detection, the parser rewrites line breaks inside fields.
    header = read_header()
    if header and header[-1].endswith("\r"):
        options["lineSep"] = "\r\n"
        header = read_header()
    if missing := [name for name in table.columns if name not in header]:
        raise ValueError(f"{path} lacks the columns {missing}")
    column_types = {field.name: field.type for field in table.fields}
    schema = ", ".join(
        f"`{name}` {column_types.get(name, 'string')}" for name in header
    )
    reader = spark.read.options(**options, enforceSchema=False).schema(schema)
    return reader.csv(path).select(*table.columns)
