"""End-to-end tests of the corpus pipeline on documents with injected data quality issues."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from pointsmith.llm.corpus import read_documents, get_tokenizer_path
from pointsmith.sources.scratch import materialize
from tests.llm.samples import with_conflicting_columns


def test_each_stage_processes_previous_stage_output(spark, tiny, tmp_path):
    table = pq.read_table(f"{tiny}/documents.parquet")
    longest_text = max(table["text"].to_pylist(), key=len)
    reversed_text = " ".join(reversed(longest_text.split()))
    injected_texts = {
        1000: None,
        1001: "",
        1002: "1234 5678 ###",
        1003: "Совершенно другой язык, которого никто не учил. " * 5,
        1004: longest_text,
        1005: longest_text + " one more",
        # Fake credential, used only for this test.
        1006: reversed_text + " password = q8Zr2LmX0aVt7KpW4nYc",
    }
    extra_rows = [
        {"doc_id": doc_id, "text": text} for doc_id, text in injected_texts.items()
    ]
    extended = pa.concat_tables(
        [table, table[:1], pa.Table.from_pylist(extra_rows, table.schema)]
    )
    pq.write_table(extended, tmp_path / "documents.parquet")

    docs = with_conflicting_columns(
        read_documents(spark, str(tmp_path)), "score", "row", "secrets", "length"
    )
    input_dtypes, results = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        results.append(docs.collect())
    language_filtered, deduplicated, redacted, packed = results

    assert {row.doc_id for row in language_filtered} == {
        *range(len(table)),
        1004,
        1005,
        1006,
    }
    assert {row.doc_id for row in deduplicated if row.doc_id >= 1000} == {1006}
    assert (
        len({row.text for row in deduplicated}) == len(deduplicated) > 0.8 * len(table)
    )
    texts = {row.doc_id: row.text for row in redacted}
    assert texts.keys() == {row.doc_id for row in deduplicated}
    assert texts[1006].endswith("password = [REDACTED]")
    assert all(row.n_chars == len(row.text) for row in redacted)

    reconstructed_ids = {doc_id: [] for doc_id in texts}
    for row in sorted(packed, key=lambda row: row.piece):
        reconstructed_ids[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    assert reconstructed_ids == {
        doc_id: [*tokenizer.encode(text).ids, 0] for doc_id, text in texts.items()
    }


def test_empty_corpus_produces_no_sequences(spark, tiny, tmp_path):
    pq.write_table(
        pq.read_table(f"{tiny}/documents.parquet")[:0], tmp_path / "documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
