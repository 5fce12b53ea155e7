"""Compare token counts with those from the tokenizers library."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from pointsmith.llm import queries
from pointsmith.llm.corpus import read_documents, get_tokenizer_path
from pointsmith.llm.token_counts import count_tokens
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns

TOKENIZER = "byte_bpe_50k.json"


def reference_token_counts(texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.mark.parametrize("table_size", [0, 20, 1 << 16])
def test_edge_case_counts_match_reference_for_any_lookup_table_size(spark, table_size):
    docs = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_TEXTS, [None] * len(EDGE_CASE_TEXTS)),
        "n_tokens",
        "count",
    )
    rows = count_tokens(
        docs, get_tokenizer_path(TOKENIZER), table_size=table_size
    ).collect()
    assert [row.n_tokens for row in rows] == reference_token_counts(EDGE_CASE_TEXTS)
    assert {row["count"] for row in rows} == {"theirs"}


def test_empty_table(spark):
    assert (
        count_tokens(make_documents(spark, []), get_tokenizer_path(TOKENIZER)).collect()
        == []
    )


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="plain byte-level"):
        count_tokens(
            make_documents(spark, ["a"]), get_tokenizer_path("word_bpe_49k.json")
        )


def test_query_plan_has_no_shuffle(spark, tiny, capsys):
    count_tokens(read_documents(spark, tiny), get_tokenizer_path(TOKENIZER)).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_report_matches_reference_tokenizer(spark, tiny, prose):
    expected = [
        (doc_id, len(text.encode()), count, count > 1024)
        for doc_id, (text, count) in enumerate(
            zip(prose, reference_token_counts(prose))
        )
    ]
    assert sorted(map(tuple, queries.token_counts(spark, tiny).collect())) == expected
