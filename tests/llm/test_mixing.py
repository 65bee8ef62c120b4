"""Test source mixing against hand-computed targets and a sort-based reference for the sampling thresholds."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from reelyard.llm import queries
from reelyard.llm.datasets import load
from reelyard.llm.mixing import SourceMixture, cyclic_weights
from reelyard.session import create_small_df
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, get_executed_plan, split_words

SCHEMA = "doc_id bigint, text string, source string"


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["", "Z", "a", "src10", "src2", "\uffff", "\U00010000", None]
    docs = documents(spark, [(1, "", source) for source in sources * 2], SCHEMA)
    assert_same_rows(cyclic_weights(docs, (5, 2, 1)), zip(sources, [5.0, 2.0, 1.0] * 3))


def test_redistributes_budget_until_no_source_exceeds_its_cap(spark):
    # Source a's share of 1,000 words is 5/13, capped at 30. Source b's is then 2/8 of 970, later 2/3, capped at 600.
    sizes = {"a": 10, "b": 200, "c": 790, "d": 0}
    docs = documents(
        spark,
        [(ord(source), "w " * size, source) for source, size in sizes.items()],
        SCHEMA,
    )
    result_df = (
        SourceMixture(docs, cyclic_weights(docs, (5, 2, 1)))
        .allocation()
        .select("source_size", "target", "taken")
    )
    assert_same_rows(
        result_df, [(10, 30.0, 30), (200, 600.0, 600), (790, 370.0, 0), (0, 0.0, 0)]
    )


def test_thresholds_match_sorting_by_hash_and_samples_are_nested(
    spark, large_scale_plans
):
    rng = random.Random(0)
    sources = ["hot", "hot", "hot", "", None, "unwanted"]
    rows = [(n, "w " * rng.randint(0, 30), rng.choice(sources)) for n in range(6000)]
    docs = documents(spark, rows, SCHEMA)
    budgets = [0.1, 0.35, 1.0]
    weights_df = create_small_df(
        spark,
        [("hot", 1), ("", 2), (None, 1), ("absent", 9)],
        "source string, weight int",
    )
    actual = {
        (row.budget, row.doc_id): row
        for row in SourceMixture(docs, weights_df, budgets).allocation().collect()
    }
    assert len(actual) == len(rows) * len(budgets)
    ids_by_source = defaultdict(list)
    for row in docs.orderBy(
        shiftrightunsigned(xxhash64(lit(0), "doc_id"), 4)
    ).collect():
        ids_by_source[row.source].append(row.doc_id)

    for budget in budgets:
        for source, ids in ids_by_source.items():
            source_rows = [actual[budget, doc_id] for doc_id in ids]
            epochs, remainder = divmod(
                int(source_rows[0].target + 0.5), source_rows[0].source_size
            )
            cumulative_sizes = accumulate(row.size for row in source_rows)
            expected = [
                (epochs + (2 * end - row.size < 2 * remainder)) * row.size
                for row, end in zip(source_rows, cumulative_sizes)
            ]
            assert [row.taken for row in source_rows] == expected
            assert (source_rows[0].target == 0) == (source == "unwanted")
    assert all(
        actual[0.1, n].copies <= actual[0.35, n].copies <= actual[1.0, n].copies
        for n in range(len(rows))
    )


def test_mixture_matches_allocation_with_edge_cases_and_duplicate_rows(spark):
    rows = [
        (n, text, ["a", None][n % 2])
        for n, text in enumerate([*EDGE_CASE_TEXTS, "long " * 100_000])
    ]
    docs = documents(spark, [*rows, rows[4], (None, "without an id", "a")], SCHEMA)
    mixture = SourceMixture(docs, cyclic_weights(docs, (5, 2, 1)), budgets=[2.5])
    allocation = mixture.allocation().collect()
    mixed_df = mixture.documents(2.5)
    assert_same_rows(
        [row[:2] for row in allocation],
        [(row.doc_id, len(split_words(row.text))) for row in docs.collect()],
    )
    assert mixed_df.dtypes == docs.dtypes
    expected = Counter(row.doc_id for row in allocation for _ in range(row.copies))
    assert (
        Counter(row.doc_id for row in mixed_df.collect()) == expected
        and expected[4] >= 4
    )


def test_empty_input_returns_empty_mixture(spark):
    docs = documents(spark, [], SCHEMA)
    mixture = SourceMixture(docs, cyclic_weights(docs, (5, 2, 1)))
    assert mixture.allocation().count() == mixture.documents().count() == 0


def test_query_allocation_is_within_half_a_document_of_each_target(spark, data_dir):
    allocation_df = queries.source_mix(spark, data_dir)
    assert not re.search("Python|Pandas|Arrow|Sort", get_executed_plan(allocation_df))
    by_source = allocation_df.join(
        load(spark, data_dir, "documents"), "doc_id"
    ).groupBy("source", "source_size", "target")
    source_stats = by_source.agg(
        F.sum("taken"), F.sum("size"), F.max("size"), F.max("copies")
    ).collect()
    assert sum(row.target for row in source_stats) == pytest.approx(
        sum(row.source_size for row in source_stats)
    )
    for (
        _,
        source_size,
        target,
        sampled_size,
        total_size,
        max_size,
        max_copies,
    ) in source_stats:
        assert (
            total_size == source_size
            and abs(sampled_size - target) <= max_size / 2 + 1
            and max_copies <= 3
        )
