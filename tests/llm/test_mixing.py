"""Tests for source mixing: target sizes, quota allocation and document sampling."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    data_dir,
    make_documents_df,
    table,
    with_conflicting_columns,
)
from tests.support import collect_multiset
from wiretally.llm import mixing, queries
from wiretally.llm.quotas import COST_STEPS, capped_targets, solve_min_cost_flow

SCHEMA = "doc_id long, source string, text string"


def test_redistributes_excess_from_capped_sources():
    sizes = {"a": 10, "b": 100, "c": 50, None: 0, "e": 9}
    weights = {"a": 3, "b": 1, "c": 2, None: 1}
    targets = capped_targets(sizes, weights, 240, max_repeats=2)
    assert targets == {"a": 20, "b": 120, "c": 100, None: 0, "e": 0}


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_max_flow_matches_brute_force(seed):
    rng = random.Random(seed)
    sizes = {
        pattern: rng.randrange(4)
        for pattern in [("a", "b"), ("b", "c"), ("a",), ("c",)]
    }
    quotas = {source: rng.randrange(6) for source in "abc"}

    def score_flows(flows):
        allocated = sum(map(Counter, flows.values()), Counter())
        if any(n_words > 2 * sizes[pattern] for pattern, n_words in allocated.items()):
            return -1, 0
        flow_units = (
            (pattern, unit)
            for pattern in allocated
            for unit in range(1, allocated[pattern] + 1)
        )
        return allocated.total(), sum(
            -unit * COST_STEPS // sizes[pattern] for pattern, unit in flow_units
        )

    def enumerate_allocations(source):
        patterns = [pattern for pattern in sizes if source in pattern]
        allocations = product(range(quotas[source] + 1), repeat=len(patterns))
        return [
            dict(zip(patterns, amounts))
            for amounts in allocations
            if sum(amounts) <= quotas[source]
        ]

    flows = solve_min_cost_flow(sizes, quotas, max_repeats=2)
    assert all(sum(flows[source].values()) <= quotas[source] for source in quotas)
    candidates = (
        dict(zip(quotas, allocations))
        for allocations in product(*map(enumerate_allocations, quotas))
    )
    assert score_flows(flows) == max(map(score_flows, candidates))


def test_assigns_multi_source_documents_to_avoid_oversampling(spark):
    sources = [["web"]] * 300 + [["web", "law", "web"]] * 100 + [["law"]] * 100
    df = table(spark, enumerate(sources), "doc_id long, source array<string>")
    plan = mixing.plan_mix(df, {"web": 1, "law": 1}, scale=0.8, size=lit(10))
    assert collect_multiset(plan.sources) == {
        ("web", 4000, 2000.0, 2000): 1,
        ("law", 2000, 2000.0, 2000): 1,
    }
    copies = collect_by_id(plan.with_copies(df), "copies")
    assert Counter(copies[i] for i in range(300)) == {1: 200, 0: 100}
    assert {copies[i] for i in range(300, 500)} == {1}


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    df = table(spark, [(i, "a", "x " * (i % 9)) for i in range(999)], SCHEMA)

    def sample_ids(df, seed):
        return collect_multiset(
            mixing.plan_mix(df, {"a": 1}, 0.5, seed=seed).apply(df), "doc_id"
        )

    assert sample_ids(df, 2) != sample_ids(df, 1) == sample_ids(df.repartition(5), 1)


def test_word_count_splits_on_ascii_whitespace_only(spark):
    counts = collect_by_id(
        make_documents_df(spark, [*EDGE_CASE_TEXTS, "a\vb\fc"]), mixing.word_count()
    )
    assert list(counts.values()) == [
        *(len((t or "").encode().split()) for t in EDGE_CASE_TEXTS),
        3,
    ]


def test_handles_nulls_duplicates_and_empty_input(spark):
    data = [
        (1, None, "a b"),
        (1, None, "a b"),
        (None, "x", "c"),
        (2, "empty", None),
        (3, "y", "d"),
    ]
    data = with_conflicting_columns(table(spark, data, SCHEMA))
    plan = mixing.plan_mix(data, {None: 1, "x": 1, "empty": 1}, scale=9)
    assert collect_multiset(plan.apply(data), "doc_id", "copies") == {
        (1, "mine"): 4,
        (None, "mine"): 2,
    }
    assert mixing.plan_mix(data.limit(0), {}).apply(data.limit(0)).collect() == []


def test_query_samples_each_source_within_half_a_document_of_target(spark):
    mix_pdf = queries.source_mix(spark, data_dir("sf0.01")).toPandas()
    assert mix_pdf.doc_id.is_unique and len(mix_pdf) == 1000
    assert set(mix_pdf.copies) == {0, 1, 2}
    source_stats = mix_pdf.groupby("source").agg(
        words=("size", "sum"),
        most=("size", "max"),
        target=("target", "max"),
        taken=("taken", "sum"),
    )
    assert source_stats.target.sum() == pytest.approx(1.5 * source_stats.words.sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats.most / 2 + 1
    ).all()
    weights = ([3, 1, 2] * len(source_stats))[: len(source_stats)]
    words_per_weight = (source_stats.target / weights).max()
    expected = [
        min(words_per_weight * weight, 2 * n_words)
        for weight, n_words in zip(weights, source_stats.words)
    ]
    assert source_stats.target.tolist() == pytest.approx(expected)
