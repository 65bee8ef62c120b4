"""Test the Jaccard join and its T-occurrence algorithms against brute-force implementations."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelyard.llm import jaccard_join, queries, queries_sql, t_occurrence
from reelyard.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from reelyard.llm.t_occurrence import InvertedIndex, merge_skip
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    split_words,
)


def brute_force_jaccard_clusters(
    texts: dict[int, str | None], width: int, similarity: float
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(ascii_lower(text))
        shingles[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    component, link_counts = {doc_id: doc_id for doc_id in texts}, Counter()
    for a, b in combinations(texts, 2):
        if shingles[a] and len(shingles[a] & shingles[b]) >= Fraction(
            str(similarity)
        ) * len(shingles[a] | shingles[b]):
            link_counts.update([a, b])
            low, high = sorted([component[a], component[b]])
            component = {
                doc_id: low if label == high else label
                for doc_id, label in component.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), component[doc_id], link_counts[doc_id])
        for doc_id in texts
    ]


def make_near_duplicates() -> dict[int, str | None]:
    """Generate many edited copies, overlapping windows, texts sharing a passage, exact duplicates and edge cases."""
    rng = random.Random(3)
    base = generate_text(rng, 90).split()
    chain_words = generate_text(rng, 200).split()
    passage = generate_text(rng, 60)

    def make_edited_copy() -> str:
        return " ".join(
            generate_text(rng, rng.randint(0, 2)) if rng.random() < 0.025 else word
            for word in base
        )

    edited = [make_edited_copy()[: rng.choice([420, 1_000])] for _ in range(200)]
    chain = [" ".join(chain_words[start : start + 80]) for start in range(0, 100, 5)]
    with_passage = [f"{passage}\n{generate_text(rng, size)}" for size in range(1, 30)]
    texts = [
        *edited,
        *chain,
        *with_passage,
        *[chain[3].upper()] * 30,
        *EDGE_CASE_TEXTS * 2,
        "a b",
        "a\tB",
        "a b c",
        "É",
        "é",
    ]
    return dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


@pytest.mark.parametrize(("width", "similarity"), [(4, 0.85), (1, 0.5), (5, 1.0)])
def test_clusters_and_link_counts_match_brute_force(
    spark, monkeypatch, width, similarity
):
    monkeypatch.setattr(jaccard_join, "_MAX_BLOCK_NODES", 16)
    texts = make_near_duplicates()
    docs = documents(spark, texts.items())
    expected = brute_force_jaccard_clusters(texts, width, similarity)
    assert_same_rows(
        cluster_near_duplicates(docs, width, similarity, count_links=True), expected
    )
    assert_same_rows(
        cluster_near_duplicates(docs, width, similarity), [row[:3] for row in expected]
    )


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    probe_counts = []
    original_search = jaccard_join._search

    def search_spy(assigned, **kwargs):
        probe_counts.append(assigned.selectExpr("explode(meets)").count())
        return original_search(assigned, **kwargs)

    monkeypatch.setattr(jaccard_join, "_search", search_spy)
    monkeypatch.setattr(jaccard_join, "_MAX_BLOCK_NODES", 50)
    base = generate_text(random.Random(0), 200).split()
    near_duplicates = [
        (n, " ".join([*base[: n % 200], f"edit{n}", *base[n % 200 + 1 :]]))
        for n in range(5_000)
    ]
    outliers = [(n, " ".join([*base[:165], "edited", str(n)])) for n in (-2, -1)]
    clusters_df = cluster_near_duplicates(
        documents(spark, near_duplicates + outliers), 5, 0.85
    )
    assert_same_rows(clusters_df.select("component_id").distinct(), [(-2,), (0,)])
    assert sum(probe_counts) < 5 * len(near_duplicates)


def test_keeps_one_document_per_cluster(spark, large_scale_plans, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_MAX_BLOCK_NODES", 16)
    texts = make_near_duplicates()
    min_id = min(texts)
    docs = documents(
        spark, [*texts.items(), (min_id, texts[min_id]), (None, texts[min_id])]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [
        (doc_id, texts[doc_id])
        for doc_id, _, component_id, _ in brute_force_jaccard_clusters(texts, 5, 0.8)
        if doc_id == component_id
    ]
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [*expected, (None, texts[min_id])]
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    rng = random.Random(1)
    at_threshold = generate_text(rng, 103).split()
    below_threshold = generate_text(rng, 103).split()
    long_text = generate_text(rng, 60_000)
    texts = [
        at_threshold,
        at_threshold[:88],
        below_threshold,
        below_threshold[:87],
        [long_text],
        [long_text, "end"],
        [long_text, generate_text(rng, 20_000)],
    ]
    rows = [
        *enumerate(map(" ".join, texts)),
        (0, "A text that sorts first"),
        (None, long_text),
    ]
    result_df = cluster_near_duplicates(documents(spark, rows), 4, 0.85).select(
        "doc_id", "component_id"
    )
    assert_same_rows(result_df, enumerate([0, 0, 2, 3, 4, 4, 6]))


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no words"]
)
def test_handles_input_without_shingles(spark, rows):
    assert_same_rows(
        cluster_near_duplicates(documents(spark, rows)),
        [(doc_id, 0, doc_id) for doc_id, _ in rows],
    )


def test_query_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.near_copy_classes(spark, data_dir),
        queries_sql.NEAR_COPY_CLASSES,
        data_dir,
    )


@settings(deadline=None)
@given(st.lists(st.sets(st.integers(0, 15)), max_size=8), st.integers(1, 6))
def test_merge_skip_matches_brute_force_counts(sets, threshold):
    counts = Counter(value for values in sets for value in values)
    expected = sorted(
        (value, count) for value, count in counts.items() if count >= threshold
    )
    assert merge_skip([sorted(values) for values in sets], threshold) == expected


@pytest.mark.parametrize("probe_cost", [0.001, 0.3, 100])
def test_divide_skip_matches_set_intersection_for_any_probe_cost(
    monkeypatch, probe_cost
):
    monkeypatch.setattr(t_occurrence, "_PROBE_COST", probe_cost)
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.zipf(1.3, 40)).astype(np.uint64) for _ in range(60)]
    index = InvertedIndex(sets[10:])
    eligible = rng.random(50) < 0.8
    for query, threshold in zip(sets, [1, 4, 7, 9, 12] * 4):
        overlaps = [len(np.intersect1d(query, members)) for members in sets[10:]]
        expected = [
            (set_id, n)
            for set_id, n in enumerate(overlaps)
            if n >= threshold and eligible[set_id]
        ]
        assert list(zip(*index.divide_skip(query, threshold, eligible))) == expected
