"""Compare corpus-wide n-gram counts with a local reference, for single- and multi-stage shuffles."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from pointsmith.llm import arrays, ngram_counts
from pointsmith.llm.word_blocks import CorpusSplit, store_word_blocks
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, split_words


@pytest.mark.parametrize(
    "fan_out", [8192, 6, 4], ids=["direct", "one relay", "two relays"]
)
def test_per_word_counts_match_reference(spark, prose, monkeypatch, fan_out):
    monkeypatch.setattr(ngram_counts, "_FAN_OUT", fan_out)
    texts = [*prose * 3, *EDGE_CASE_TEXTS * 4]
    docs = make_documents(spark, texts).repartition(7)
    blocks = store_word_blocks(docs, "doc_id", "text", col("doc_id") % len(CorpusSplit))
    corpus = ngram_counts.count_ngrams(blocks, lambda block: [block.words], [6])

    def get_word_counts(block, counts):
        (words,) = counts
        reported_counts = (
            words.retained if block.part == CorpusSplit.DELETED else words.counted
        )
        columns = words.counted[words.occurrences], reported_counts[words.occurrences]
        lists = (arrays.to_list_array(column, block.offsets) for column in columns)
        return pa.table([block.keys, *lists], ["doc_id", "counted", "told"])

    rows = corpus.map(
        get_word_counts, "doc_id long, counted array<long>, told array<long>"
    ).collect()
    retained_counts, deleted_counts = (
        Counter(
            word
            for text in texts[split :: len(CorpusSplit)]
            for word in split_words(text)
        )
        for split in (CorpusSplit.RETAINED, CorpusSplit.DELETED)
    )
    total_counts = retained_counts + deleted_counts
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    for row in rows:
        expected = (
            retained_counts
            if row.doc_id % len(CorpusSplit) == CorpusSplit.DELETED
            else total_counts
        )
        assert row.counted == [
            total_counts[word] for word in split_words(texts[row.doc_id])
        ]
        assert row.told == [expected[word] for word in split_words(texts[row.doc_id])]
    assert corpus.distinct_ngrams(0) == len(total_counts)


@pytest.mark.parametrize(
    ("shards", "hops"), [(1, 1), (8192, 1), (8193, 2), (20_000_000, 2)]
)
def test_shuffle_stages_respect_fan_out_limit(shards, hops):
    shard_counts = [
        1,
        *(stage.shards for stage in ngram_counts._plan_shuffle_stages(shards, 6)),
    ]
    assert len(shard_counts) == hops + 1 and shard_counts[-1] >= shards
    assert all(
        current <= 8192 * previous for previous, current in pairwise(shard_counts)
    )
