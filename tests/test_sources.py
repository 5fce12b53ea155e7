from __future__ import annotations

import sqlite3
from contextlib import closing
from pathlib import Path
from unittest.mock import Mock

import pytest

from pointsmith.operators.sizing import estimate_size_bytes
from pointsmith.plans.profile.snapshots import customer_profile
from pointsmith.sources import store as store_module
from pointsmith.sources.delimited import read_delimited, write_delimited
from pointsmith.sources.schemas import LINES, PRODUCTS, SNAPSHOT_TABLES, TRANSACTIONS
from pointsmith.sources.scratch import materialize, scratch_path
from pointsmith.sources.store import Store
from pointsmith.sources.tables import open_source
from tests.builders import collect_sorted_rows, stopped_at_commit


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(rows, "key int, value string").coalesce(
        1
    )


def test_multi_table_commit_is_atomic(spark, tmp_path, pairs):
    def write(value):
        with Store(spark, tmp_path).commit(progress=value) as commit:
            commit.replace("a", pairs((1, value)))
            commit.append("b", pairs((1, value)))

    write("first")
    with stopped_at_commit(1):
        write("lost")
    store = Store(spark, tmp_path)
    assert (collect_sorted_rows(store.read("a")), store.notes) == (
        [(1, "first")],
        {"progress": "first"},
    )

    previous_df = store.read("a")
    write("second")
    store = Store(spark, tmp_path)
    assert collect_sorted_rows(previous_df) == [(1, "first")]
    assert collect_sorted_rows(store.read("a")) == [(1, "second")]
    assert collect_sorted_rows(store.read("b")) == [(1, "first"), (1, "second")]
    assert len(store.superseded_folders()) == 3


def test_second_concurrent_writer_fails_to_commit(spark, tmp_path, pairs):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    with first_writer.commit() as commit:
        commit.replace("a", pairs((1, "won")))
    with pytest.raises(FileExistsError), second_writer.commit() as commit:
        commit.replace("a", pairs((1, "lost")))
    assert collect_sorted_rows(Store(spark, tmp_path).read("a")) == [(1, "won")]


@pytest.mark.parametrize("max_folders", [2, 32], ids=["compacted", "layered"])
def test_upsert_replaces_or_deletes_all_rows_for_a_key(
    spark, tmp_path, pairs, monkeypatch, max_folders
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", max_folders)
    store = Store(spark, tmp_path)

    def upsert(*rows):
        updates_df = pairs(*rows).selectExpr("*", "value = 'remove' AS gone")
        with store.commit() as commit:
            commit.upsert("t", updates_df, ["key"], remove="gone")

    with store.commit() as commit:
        commit.upsert(
            "t", pairs((1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")), ["key"]
        )
    upsert((1, "f"), (2, "remove"), (None, "g"), (9, "remove"))
    upsert((2, "h"), (2, "i"), (3, "remove"))
    upsert((1, "remove"), (4, None))
    with store.commit() as commit:
        commit.append("t", pairs((1, "j")))
    assert collect_sorted_rows(store.read("t")) == [
        (None, "g"),
        (1, "j"),
        (2, "h"),
        (2, "i"),
        (4, None),
    ]


@pytest.mark.parametrize("upserting", [False, True], ids=["appends", "upserts"])
def test_small_writes_are_compacted_without_rewriting_base_files(
    spark, tmp_path, upserting
):
    store = Store(spark, tmp_path)
    with store.commit() as commit:
        commit.replace(
            "t", spark.range(50_000).selectExpr("id", "xxhash64(id) AS value")
        )
    base_files = set(store.read("t").inputFiles())
    for i in range(40):
        row = spark.sql(f"SELECT {i % 20}L AS id, {i}L AS value")
        with store.commit() as commit:
            if upserting:
                commit.upsert(
                    "t",
                    row.selectExpr("*", "value = 25 AS gone"),
                    ["id"],
                    remove="gone",
                )
            else:
                commit.append("t", row)
    current_files = set(store.read("t").inputFiles())
    assert base_files < current_files and len(current_files - base_files) < 10
    written_values = sorted(
        row.value for row in store.read("t").filter("value BETWEEN 0 AND 99").collect()
    )
    assert written_values == (
        [n for n in range(20, 40) if n != 25] if upserting else list(range(40))
    )
    assert store.read("t").count() == (49_999 if upserting else 50_040)


def test_replaces_only_specified_partitions(spark, tmp_path, pairs):
    store = Store(spark, tmp_path)
    with store.commit() as commit:
        commit.replace_partitions(
            "t", pairs((1, "a"), (2, "b"), (3, "c")), "key", [1, 2, 3]
        )
    with store.commit() as commit:
        commit.replace_partitions("t", pairs((2, "d")), "key", [2, 3])
    assert collect_sorted_rows(store.read("t")) == [(1, "a"), (2, "d")]
    assert store.partitions("t") == ["1", "2", "3"]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file,) = materialize(spark.range(3, numPartitions=1), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(session, "anything")


def test_delimited_round_trip_preserves_special_characters_and_nulls(spark, tmp_path):
    tokens = (
        "",
        " ",
        '"',
        ";",
        "\\",
        "\n",
        "\r",
        "\t",
        "\x00",
        "#",
        "é",
        "\ufeff",
        "\\N",
        "null",
    )
    texts = [None, *(a + b + c for a in tokens for b in tokens for c in tokens)]
    df = spark.createDataFrame(
        [(text, text, None, text) for text in texts], PRODUCTS.schema
    )
    write_delimited(df, str(tmp_path), PRODUCTS)
    assert collect_sorted_rows(
        read_delimited(spark, str(tmp_path), PRODUCTS)
    ) == collect_sorted_rows(df)


def test_read_delimited_ignores_column_case_and_order(spark, tmp_path):
    header = "vlProduto;Extra;IdProduto;IDTRANSACAO;idTransacaoProduto;QtdeProduto"
    (tmp_path / f"{LINES.name}.csv").write_bytes(
        f'{header}\r\n1.5;x;"";7;1;\r\n'.encode()
    )
    assert collect_sorted_rows(read_delimited(spark, str(tmp_path), LINES)) == [
        (1, 7, "", None, 1.5)
    ]


def test_read_delimited_raises_on_missing_column(spark, tmp_path):
    (tmp_path / f"{PRODUCTS.name}.csv").write_text("idproduto;descnomeproduto\n1;a\n")
    with pytest.raises(ValueError, match="desccategoriaproduto"):
        read_delimited(spark, str(tmp_path), PRODUCTS)


def write_database(path: Path, tables, id_type: str) -> str:
    with closing(sqlite3.connect(path)) as connection, connection:
        for table in SNAPSHOT_TABLES:
            columns = ", ".join(
                (
                    f"{field.name.title()} {id_type if field.alias.endswith('_id') else ''}"
                    if field.type != "string"
                    else f"{field.name.title()} TEXT"
                )
                for field in table.fields
            )
            connection.execute(f"CREATE TABLE {table.name} ({columns})")
            placeholders = ", ".join("?" for _ in table.fields)
            rows = tables.raw(table).collect()
            connection.executemany(
                f"INSERT INTO {table.name} VALUES ({placeholders})", rows
            )
    return f"sqlite:{path}"


def test_all_source_types_return_same_rows(spark, awkward, tmp_path):
    tables = open_source(spark, awkward)
    dataframes = {table.name: tables.raw(table) for table in SNAPSHOT_TABLES}
    for location in (
        dataframes,
        write_database(tmp_path / "points.db", tables, "INTEGER"),
    ):
        for table in (TRANSACTIONS, PRODUCTS):
            assert collect_sorted_rows(
                open_source(spark, location).raw(table)
            ) == collect_sorted_rows(tables.raw(table))


def test_sqlite_table_has_size_estimate(spark, small, tmp_path):
    location = write_database(
        tmp_path / "points.db", open_source(spark, small), "INTEGER"
    )
    lines_df = open_source(spark, location).lines
    assert estimate_size_bytes(lines_df) > lines_df.count()


def test_profile_supports_sqlite_source_with_string_ids(spark, awkward, tmp_path):
    location = write_database(
        tmp_path / "points.db", open_source(spark, awkward), "VARCHAR(36)"
    )
    expected_df = customer_profile(spark, awkward)
    expected_df = expected_df.withColumn(
        "customer_id", expected_df.customer_id.cast("string")
    )
    assert collect_sorted_rows(
        customer_profile(spark, location)
    ) == collect_sorted_rows(expected_df)
