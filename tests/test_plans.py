"""Tests for physical plan properties that affect performance on a large cluster."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from datetime import date
from functools import partial
from io import StringIO

import pytest
from pyspark.sql.functions import lit

from pointsmith.clock import FEED_CUTOFF, PERIOD_END
from pointsmith.operators.calendars import build_date_spine
from pointsmith.operators.products import with_lines
from pointsmith.operators.ranges import (
    build_date_range_predicate,
    build_key_range_predicate,
    read_matching_rows,
)
from pointsmith.operators.sizing import estimate_size_bytes
from pointsmith.plans.ledger.statements import running_balance_statement
from pointsmith.plans.loading.published import clean_transactions
from pointsmith.plans.loading.snapshot import load_snapshot
from pointsmith.plans.loading.transactions import (
    ingest_transaction_files,
    merge_transaction_changes,
)
from pointsmith.plans.profile.details import customer_summary, weekday_activity_ranks
from pointsmith.plans.profile.metrics import build_profile
from pointsmith.plans.quality.integrity import redeem_rule_violations
from pointsmith.sources import store
from pointsmith.sources.scratch import materialize
from pointsmith.sources.tables import open_source
from pointsmith.streaming.accounts import stream_balances_from_changes
from tests.builders import (
    add_rows,
    make_change,
    collect_sorted_rows,
    track_input_rows,
    make_transaction,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


def get_query_plan(df) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return re.sub(r"#\d+L?", "", output.getvalue())


def get_shuffle_keys(df) -> list[str]:
    """Return the hash partitioning keys of the shuffles inserted by the planner."""
    return re.findall(
        r"hashpartitioning\((.*), \d+\), ENSURE_REQUIREMENTS", get_query_plan(df)
    )


def test_profile_avoids_expensive_operators_and_prunes_unused_columns(spark, small):
    plan = get_query_plan(build_profile(open_source(spark, small), PERIOD_END))
    for operator in ("Window", "Python", "NestedLoop", "Cartesian"):
        assert operator not in plan
    for unused_column in (
        "descsistemaorigem",
        "descdescricaoproduto",
        "vlproduto",
        "dtatualizacao",
    ):
        assert unused_column not in plan
    assert len(re.findall(r"\d\) BroadcastExchange", plan)) == 1


def test_summary_uses_one_scan_and_one_shuffle(spark, small):
    summary_df = customer_summary(spark, small)
    assert get_query_plan(summary_df).count("ReadSchema") == 1
    assert get_shuffle_keys(summary_df) == ["customer_id"]


def test_date_range_filter_is_pushed_down(spark, small):
    plan = get_query_plan(weekday_activity_ranks(spark, small))
    assert "GreaterThanOrEqual(dtcriacao,2025-06-03)" in plan


def test_transactions_are_not_shuffled_when_lines_fit_broadcast_threshold(
    spark, medium
):
    threshold_bytes = estimate_size_bytes(open_source(spark, medium).lines) // 8
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold_bytes)
    assert get_shuffle_keys(redeem_rule_violations(spark, medium)) == []


def test_date_range_predicate_reads_only_dates_within_batch_margin(spark):
    stored_df = materialize(
        build_date_spine(spark, date(1970, 1, 1), date(2025, 12, 31), "day"), "days"
    )
    batch_dates = [date(1970, 1, 1), *(date(2025, 6, day) for day in range(2, 30, 3))]
    batch_df = spark.createDataFrame([(day,) for day in batch_dates], "day date")
    filtered_df = stored_df.filter(
        build_date_range_predicate(batch_df, batch_df.day, "day", "day", margin=1)
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(day", get_query_plan(filtered_df)
    )
    june_dates = [date(2025, 6, day) for day in range(1, 31)]
    assert [day for (day,) in collect_sorted_rows(filtered_df)] == [
        date(1970, 1, 1),
        date(1970, 1, 2),
        *june_dates,
    ]


def test_key_range_filter_is_pushed_down_to_base_and_delta_layers(spark, tmp_path):
    table_store = store.Store(spark, tmp_path)
    for step in (1, 2, 3):
        with table_store.commit() as commit:
            updates_df = spark.range(0, 90_000, step, 1).withColumn("step", lit(step))
            commit.upsert("t", updates_df, ["id"])
    result_df = read_matching_rows(
        table_store, "t", spark.range(50_001, 50_004), ["id"]
    )
    scans = re.findall(r"PushedFilters: (.*)", get_query_plan(result_df))
    assert len(scans) == 3 and all(
        "GreaterThanOrEqual(id,50001)" in scan for scan in scans
    )
    assert collect_sorted_rows(result_df) == [(50_001, 3), (50_002, 2), (50_003, 1)]


def test_key_ranges_cover_sparse_extreme_and_null_keys(spark):
    keys = [None, -(2**63), 2**63 - 1, *(n**3 for n in range(-40, 40))]
    batch_df = spark.createDataFrame([(key,) for key in keys], "id long")
    assert batch_df.filter(build_key_range_predicate(batch_df, "id")).count() == len(
        keys
    )
    assert build_key_range_predicate(batch_df.limit(0), "id") == "false"


def test_cdc_batch_reads_stay_bounded_when_snapshot_grows_tenfold(spark, tmp_path):
    def count_batch_input_rows(snapshot_size):
        snapshot = [
            make_transaction(txn_id, txn_id // 10) for txn_id in range(snapshot_size)
        ]
        source = write_tables(
            tmp_path / f"source-{snapshot_size}", transactions=snapshot
        )
        run_job = partial(
            stream_balances_from_changes, spark, source, output_dir=f"{source}/out"
        )
        run_job()
        add_rows(
            source,
            changes=[make_change(n, "D", make_transaction(n)) for n in (5, 6, 29_000)],
        )
        with track_input_rows(spark) as input_row_counts:
            run_job()
        return sum(input_row_counts)

    assert (
        0
        < count_batch_input_rows(300_000)
        < 1.2 * count_batch_input_rows(30_000)
        < 20_000
    )


def test_join_skew_detection_adds_one_scan(spark, small):
    tables = open_source(spark, small)
    with track_input_rows(spark) as input_row_counts:
        with_lines(tables.transactions, tables.lines)
    assert sum(input_row_counts) == tables.lines.count()


def test_unsorted_transactions_are_written_as_one_file_per_month(spark, tmp_path):
    for batch_id in range(4):
        transactions = [
            make_transaction(10 * batch_id + month, created=f"2025-0{month}-01")
            for month in (1, 2, 3)
        ]
        add_rows(tmp_path, transactions=transactions)
    assert len(clean_transactions(spark, tmp_path).inputFiles()) == 3


def test_statement_shuffles_rows_once_and_rescans_only_skewed_customers(spark, small):
    plan = get_query_plan(running_balance_statement(spark, small))
    row_shuffle_pattern = (
        r"Exchange\nInput .*transaction_id.*\nArguments: hashpartitioning\((.*), \d+\)"
    )
    assert re.findall(row_shuffle_pattern, plan) == ["customer_id, _slice"]
    (skewed_key_filter,) = re.findall(r"Condition : .*xxhash64\(idcliente.*", plan)
    assert "dtcriacao" not in skewed_key_filter


def test_bucketed_tables_join_without_shuffle_before_and_after_merge(
    spark, small, tmp_path
):
    def count_transaction_id_shuffles():
        profile_df = build_profile(open_source(spark, tmp_path / "tables"), PERIOD_END)
        return get_shuffle_keys(profile_df).count("transaction_id")

    load_snapshot(spark, small, output_dir=str(tmp_path))
    assert count_transaction_id_shuffles() == 2
    load_snapshot(spark, small, output_dir=str(tmp_path), buckets=4)
    assert count_transaction_id_shuffles() == 0
    merge_transaction_changes(spark, small, output_dir=str(tmp_path))
    assert count_transaction_id_shuffles() == 0


def test_bucketing_and_compaction_preserve_results(
    spark, awkward, tmp_path, monkeypatch
):
    def run_profile_pipeline(name, buckets):
        output_dir = str(tmp_path / name)
        load_snapshot(spark, awkward, output_dir=output_dir, buckets=buckets)
        ingest_transaction_files(spark, awkward, output_dir=output_dir)
        merge_transaction_changes(spark, awkward, output_dir=output_dir)
        return collect_sorted_rows(
            build_profile(open_source(spark, f"{output_dir}/tables"), FEED_CUTOFF)
        )

    expected = run_profile_pipeline("plain", buckets=0)
    assert run_profile_pipeline("bucketed", buckets=3) == expected
    monkeypatch.setattr(store, "MAX_FOLDERS", 1)
    assert run_profile_pipeline("compacted", buckets=3) == expected
