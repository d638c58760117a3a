"""Test embedding near-duplicate detection against a brute-force pairwise comparison."""

import math

import numpy as np

from tests.llm.support import (
    collect_by_id,
    reference_degrees_and_components,
    table,
    with_conflicting_columns,
)
from wiretally.llm import links
from wiretally.llm.embeddings import link_embeddings, required_passes

SCHEMA = "vec_id long, embedding array<double>"


def collect_similarity_links(spark, rows, **options):
    result_df = link_embeddings(
        with_conflicting_columns(table(spark, rows, SCHEMA)), **options
    )
    links_by_id = collect_by_id(
        result_df, "n_links", "component_id", "kept", key="vec_id"
    )
    assert all(
        is_kept == (vec_id == component_id)
        for vec_id, (_, component_id, is_kept) in links_by_id.items()
    )
    return {vec_id: values[:2] for vec_id, values in links_by_id.items()}


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_links_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(6)
    base = l2_normalize(rng.normal(size=(2000, 64)))
    above = make_vectors_at_cosine(base[:1000], 0.950001, rng)
    below = make_vectors_at_cosine(base[1000:], 0.949999, rng)
    actual = collect_similarity_links(
        spark, enumerate(np.vstack([base, above, below]).tolist()), window=16
    )
    assert sum(actual[2000 + i] == (1, i) for i in range(1000)) >= 990
    assert all(actual[i] == (0, i) for i in [*range(1000, 2000), *range(3000, 4000)])


def test_finds_all_links_in_cluster_larger_than_window_and_block(spark, monkeypatch):
    monkeypatch.setattr(links, "BLOCK_ROWS", 32)
    rng = np.random.default_rng(7)
    background = l2_normalize(rng.normal(size=(600, 32)))
    cluster = make_vectors_at_cosine(background[[0] * 300], 0.976, rng)
    chain = [background[1:2]]
    for _ in range(30):
        chain.append(make_vectors_at_cosine(chain[-1], 0.96, rng))
    vectors = rng.permutation(np.vstack([background, cluster, cluster[:20], *chain]))
    pairs = np.argwhere(np.triu(vectors @ vectors.T >= 0.95, 1)).tolist()
    actual = collect_similarity_links(
        spark, enumerate(vectors.tolist()), window=8, recall=0.999999
    )
    assert actual == reference_degrees_and_components(range(len(vectors)), pairs)


def test_handles_edge_case_vectors_and_ids(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [1.0, math.inf]]
    parallel = [[1.0, 2.0], [1.0, 2.0], [1e300, 2e300], [1e-300, 2e-300]]
    rows = [*enumerate(invalid * 2), *enumerate(parallel, 20), (30, [1.0, 2.0, 0.0])]
    rows += [(None, [1.0, 2.0]), (31, [-1.0, -2.0]), (31, [-1.0, -2.0]), (31, None)]
    singletons = {vec_id: (0, vec_id) for vec_id in [*range(12), 30, 31]}
    assert collect_similarity_links(spark, rows) == singletons | dict.fromkeys(
        range(20, 24), (3, 20)
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_similarity_links(spark, []) == {}


def test_required_passes_increase_with_table_size():
    assert 1 == required_passes(0.95, 0.999, 0) < required_passes(0.95, 0.999, 10)
    assert required_passes(0.95, 0.999, 10) < required_passes(0.95, 0.999, 20) < 100
