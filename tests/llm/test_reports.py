"""Test every corpus report on tables with nulls, with and without shuffle output loss."""

from __future__ import annotations

import pytest

from pointsmith.llm import queries
from pointsmith.llm.__main__ import main
from tests.comparison import assert_same_rows
from tests.test_recovery import losing_shuffle_output

EXPECTED_SCHEMAS = {
    queries.secret_spans: (
        "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, "
        "spans string"
    ),
    queries.bpe_round_trip: (
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    ),
    queries.language_model_scores: (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double"
    ),
    queries.language_predictions: (
        "doc_id bigint, held_out boolean, lang_pred string, score double, bits_per_byte double"
    ),
    queries.nearest_embeddings: "query_id bigint, rank int, vec_id bigint, score double",
    queries.token_counts: "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    queries.embedding_duplicates: (
        "vec_id bigint, n_links bigint, component_id bigint, kept boolean"
    ),
    queries.shard_layout: (
        "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, "
        "grown_shard int"
    ),
    queries.jaccard_components: "doc_id bigint, n_shingles bigint, component_id bigint",
    queries.packed_pieces: (
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
        "sequence_id bigint, offset bigint"
    ),
}


@pytest.mark.parametrize("report", EXPECTED_SCHEMAS, ids=lambda report: report.__name__)
def test_report_matches_schema_and_recovers_from_shuffle_output_loss(
    spark, odd, report
):
    baseline_df = report(spark, odd)
    assert ", ".join(map(" ".join, baseline_df.dtypes)) == EXPECTED_SCHEMAS[report]
    expected = baseline_df.collect()
    assert expected
    with losing_shuffle_output(spark, times=3, pause=0.4):
        assert_same_rows(report(spark, odd).collect(), expected)


def test_cli_lists_and_writes_reports(spark, tiny, tmp_path, monkeypatch, capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(report.__name__ in help_text for report in EXPECTED_SCHEMAS)
    monkeypatch.setattr("pointsmith.llm.__main__.build_session", lambda name: spark)
    main(["shard_layout", tiny, str(tmp_path / "layout")])
    assert spark.read.parquet(str(tmp_path / "layout")).count() == 200
