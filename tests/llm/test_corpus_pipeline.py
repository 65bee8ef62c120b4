"""Tests for the corpus pipeline, in which each stage processes the output of the previous stage."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from reelyard.llm.datasets import load
from reelyard.session import materialize
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_lower, documents, split_words

SCHEMA = "doc_id bigint, text string, source string"


def collect_stage_results(spark, docs_df, data_dir):
    stage_dfs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs[1:]]


def test_stages_filter_deduplicate_mix_and_tokenize_corpus(spark, data_dir):
    filtered, exact_deduped, near_deduped, mixed, tokenized = collect_stage_results(
        spark, load(spark, data_dir, "documents"), data_dir
    )
    retained_ids = {row.doc_id for row in filtered}
    label_matches = [
        (row.doc_id in retained_ids) == row.quality
        for row in load(spark, data_dir, "labels").collect()
    ]
    assert sum(label_matches) >= 0.98 * len(label_matches)
    assert set(exact_deduped) == set(
        {ascii_lower(row.text): row for row in sorted(filtered)}.values()
    )
    assert set(mixed) < set(near_deduped) < set(exact_deduped)
    assert set(Counter(mixed).values()) <= {1, 2, 3} and len(set(mixed)) < len(mixed)
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (near_deduped, mixed)
    )
    assert words_after == pytest.approx(words_before, rel=0.03)
    assert Counter(row.doc_id for row in tokenized if row.round_trip) == Counter(
        row.doc_id for row in mixed
    )
    assert_same_rows(corpus_pipeline.run(spark, data_dir), tokenized)


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES, ids=lambda stage: stage[0])
def test_each_stage_handles_edge_cases_and_duplicate_rows(spark, data_dir, stage):
    rows = [(doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)] * 2 + [
        (None, None, None),
        (None, "a", "b"),
    ]
    docs_df = documents(spark, rows, SCHEMA)
    result = stage[1](spark, docs_df, data_dir).collect()
    if stage == corpus_pipeline.STAGES[-1]:
        assert len(result) == len(rows)
    else:
        assert result and set(result) <= set(docs_df.collect())


def test_empty_input_returns_no_rows_at_every_stage(spark, data_dir):
    assert collect_stage_results(spark, documents(spark, [], SCHEMA), data_dir) == [
        []
    ] * len(corpus_pipeline.STAGES)
