"""Test cross-parsing against a brute-force parser and for accuracy on held-out documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from pointsmith.llm import queries
from pointsmith.llm.corpus import read_documents
from pointsmith.llm.language_id import (
    CrossParser,
    identify_languages,
    filter_known_languages,
    fit_language_identifier,
)
from pointsmith.llm.suffix_automaton import PhraseParser
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns


def brute_force_phrase_starts(source: bytes, text: bytes) -> list[int]:
    starts, start = [], 0
    while start < len(text):
        starts.append(start)
        end = start + 1
        while end < len(text) and text[start : end + 1] in source:
            end += 1
        start = end
    return starts


@settings(deadline=None, max_examples=60)
@given(st.text("abé", max_size=60), st.text("abéc", max_size=40), st.integers(1, 80))
@example("a" * 7, "a" * 40, 80)
def test_vectorized_parse_matches_sequential_greedy_parse(source, phrase, repeats):
    source = source.encode()
    text = phrase.encode() * repeats
    starts = PhraseParser(source).phrase_starts(np.frombuffer(text, np.uint8))
    assert np.flatnonzero(starts).tolist() == brute_force_phrase_starts(source, text)


def test_held_out_accuracy(spark, small):
    predictions = queries.language_predictions(spark, small).filter("held_out")
    rows = predictions.join(read_documents(spark, small), "doc_id").collect()
    assert len(rows) > 200
    assert np.mean([row.lang_pred == row.lang for row in rows]) >= 0.98
    assert all(0 <= row.score <= 1 for row in rows)


def test_reference_texts_are_bounded_and_ignore_ids_duplicates_and_order(spark, tiny):
    docs = read_documents(spark, tiny)
    model = fit_language_identifier(docs, sample_rows=10, specimen_bytes=1_000)
    assert {len(reference_text) for reference_text in model.specimens.values()} == {
        1_000
    }
    duplicated_df = docs.union(docs).withColumn("doc_id", lit(0)).repartition(5)
    assert (
        fit_language_identifier(
            duplicated_df, sample_rows=10, specimen_bytes=1_000
        ).specimens
        == model.specimens
    )


def test_handles_edge_case_texts(spark):
    labelled_df = make_documents(
        spark,
        ["one word and two words", "日本語のテキストです", None, "123", "no label"],
        lang=["en", "ja", "xx", "yy", None],
    )
    model = fit_language_identifier(
        with_conflicting_columns(labelled_df, "label", "draw")
    )
    assert list(model.specimens) == ["en", "ja"]
    docs = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_TEXTS), "score", "lang"
    )
    rows = identify_languages(docs, model).collect()
    assert [row.text for row in rows] == EDGE_CASE_TEXTS
    for row in rows:
        has_letter = any(character.isalpha() for character in row.text or "")
        assert (row.lang_pred != "und") == (row.score > 0) == has_letter
    assert (rows[5].lang_pred, rows[11].lang_pred, rows[15].lang_pred) == (
        "en",
        "ja",
        "en",
    )
    assert identify_languages(docs.limit(0), model).collect() == []


def test_predicts_undetermined_without_training_labels(spark):
    docs = make_documents(spark, ["some text"], lang=pa.array([None], pa.string()))
    row = identify_languages(docs, fit_language_identifier(docs)).first()
    assert (row.lang_pred, row.score, row.bits_per_byte) == ("und", 0, None)


def test_breaks_ties_by_label_sort_order():
    (result,) = (
        CrossParser({"b": b"same", "a": b"same"})
        .identify(pa.array(["same"]))
        .to_pylist()
    )
    assert (result["lang_pred"], result["score"]) == ("a", 0.5)


def test_filter_keeps_only_confident_known_language_matches(spark, capsys):
    model = CrossParser({"a": b"the cat sat o", "b": b"el gato o", "c": b"le chat o"})
    docs = make_documents(spark, ["The cat.", "El gato", "o", "zqxj " * 20, "42", None])
    filtered_df = filter_known_languages(
        with_conflicting_columns(docs, "score", "row", "body"), model
    )
    assert [(row.doc_id, row.score) for row in filtered_df.collect()] == [
        (0, "theirs"),
        (1, "theirs"),
    ]
    filtered_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
