"""Tests for exact deduplication against a simple group-by reference implementation."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

from reelyard.llm import queries, queries_sql
from reelyard.llm.exact_dedup import (
    drop_exact_duplicates,
    find_heavy_hitters,
    mark_exact_duplicates,
)
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_lower, documents, get_executed_plan

ROWS = [
    *enumerate(EDGE_CASE_TEXTS * 2),
    *((100 + i, "Hot COPY" if i % 2 else "hot copy") for i in range(40)),
    *[
        (200, "É"),
        (201, "é"),
        (202, "a b"),
        (203, "a  b"),
        (-(2**63), "long " * 200_000),
        (2**63 - 1, "x"),
    ],
    *[
        (300, "repeated row"),
        (300, "repeated row"),
        (None, "x"),
        (None, "only without an id"),
    ],
]


def expected_duplicate_groups(rows):
    ids_by_digest = defaultdict(list)
    for doc_id, text in rows:
        ids_by_digest[hashlib.sha256(ascii_lower(text).encode()).hexdigest()].append(
            doc_id
        )
    return [
        (digest, ids, max((i for i in ids if i is not None), default=None))
        for digest, ids in ids_by_digest.items()
    ]


@pytest.mark.parametrize("heavy_share", [0.0005, 0.3, 1.0])
def test_marks_duplicates_regardless_of_heavy_hitter_threshold(spark, heavy_share):
    expected = [
        (i, keep_id, len(ids), i == keep_id, digest)
        for digest, ids, keep_id in expected_duplicate_groups(ROWS)
        for i in ids
    ]
    assert_same_rows(
        mark_exact_duplicates(documents(spark, ROWS), heavy_share), expected
    )


@pytest.mark.parametrize("heavy_share", [0.0005, 1.0])
def test_keeps_one_complete_row_per_duplicate_group(spark, heavy_share):
    docs_df = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df, heavy_share)
    rows = deduped_df.collect()
    assert deduped_df.dtypes == docs_df.dtypes and set(rows) <= set(docs_df.collect())
    assert_same_rows(
        [row[:1] for row in rows],
        [(keep_id,) for _, _, keep_id in expected_duplicate_groups(ROWS)],
    )


def test_finds_heavy_hitters_when_digests_far_outnumber_counters(
    spark, large_scale_plans
):
    digest_expr = "string(CASE WHEN id % 3 = 0 THEN -1 WHEN id < 3000 THEN -2 WHEN id < 5900 THEN -3 ELSE id END)"
    digests_df = spark.range(0, 100_000, numPartitions=5).selectExpr(
        "id AS doc_id", f"{digest_expr} AS text_sha256"
    )
    assert_same_rows(
        find_heavy_hitters(digests_df, 0.02),
        [("-1", 99_999, 33_334), ("-2", 2_999, 2_000)],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        mark_exact_duplicates(documents(spark, [])).count()
        == drop_exact_duplicates(documents(spark, [])).count()
        == 0
    )


def test_query_matches_reference_sql_and_has_no_python_udfs(spark, data_dir):
    marked_df = queries.exact_copies(spark, data_dir)
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(marked_df))
    assert_matches_sql(marked_df, queries_sql.EXACT_COPIES, data_dir)
