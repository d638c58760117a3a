"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pyarrow as pa

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    data_dir,
    make_documents_df,
    load_sample_texts,
    reference_degrees_and_components,
    random_words,
)
from tests.support import collect_multiset, settings
from wiretally.llm import jaccard, links, queries, shingles, tables


def reference_shingles(text, width):
    words = re.findall(rb"\S+", (text or "").encode().lower())
    starts = range(max(len(words) - width, 0) + 1)
    return {tuple(words[start : start + width]) for start in starts if words}


def brute_force_components(texts, width, threshold):
    shingle_sets = [reference_shingles(text, width) for text in texts]
    min_similarity = Fraction(str(threshold))
    pairs = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        and overlap >= min_similarity * (len(left) + len(right) - overlap)
    ]
    links_by_id = reference_degrees_and_components(range(len(texts)), pairs)
    return {i: (len(shingle_sets[i]), *links_by_id[i]) for i in links_by_id}


def collect_link_summary(df):
    return collect_by_id(df, "n_shingles", "n_links", "component_id")


def make_overlapping_texts():
    rng = random.Random(4)
    passage = random_words(60, 0)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "Two Words", "É", "é"]
    # Cover lengths on both sides of each threshold, a transitive chain, and a shared passage.
    texts += [" ".join(random_words(count, 1)) for count in range(1, 45)]
    texts += [
        " ".join(random_words(200, 2)[start : start + 80]) for start in range(0, 120, 4)
    ]
    texts += [
        " ".join(passage + random_words(count, 100 + count)) for count in range(30)
    ]
    for cluster in range(3):
        for _ in range(50):
            words = random_words(120, 10 + cluster, vocabulary=40)
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = rng.choice("xyz")
            texts.append(" ".join(words))
    rng.shuffle(texts)
    return texts


def test_links_and_components_match_brute_force(spark):
    texts = make_overlapping_texts()
    assert collect_link_summary(
        jaccard.jaccard_join(make_documents_df(spark, texts))
    ) == brute_force_components(texts, 5, 0.8)


def test_matches_brute_force_with_small_blocks_and_broadcast_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr(links, "BLOCK_ROWS", 8)
    monkeypatch.setattr(jaccard, "_BLOCKS_PER_LIST", 4)
    monkeypatch.setattr(tables, "BROADCAST_VALUES", -1)
    texts = make_overlapping_texts()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = collect_link_summary(
            jaccard.jaccard_join(make_documents_df(spark, texts), 3, 0.9)
        )
    assert actual == brute_force_components(texts, 3, 0.9)


def test_query_matches_brute_force_on_sample_documents(spark):
    actual = collect_link_summary(
        queries.shingle_near_duplicates(spark, data_dir("sf0.001"))
    )
    assert actual == brute_force_components(load_sample_texts(), 3, 0.9)


def test_count_overlaps_sums_sparse_and_dense_products(monkeypatch):
    monkeypatch.setattr(shingles, "_DENSE_COLUMNS", 7)
    monkeypatch.setattr(shingles, "_SPARSE_ENTRIES", 50)
    rng = random.Random(5)
    shingle_sets = [
        {int(rng.paretovariate(0.4)) % 10**6 for _ in range(n % 70)} for n in range(150)
    ]
    left, right = shingle_sets[:60], shingle_sets[60:]
    overlaps = shingles.count_overlaps(
        *(pa.array(map(list, side)) for side in (left, right))
    )
    assert overlaps.tolist() == [[len(a & b) for b in right] for a in left]


def test_keeps_one_document_per_cluster(spark):
    rows = [
        (5, "a b"),
        (-3, "A  b"),
        (7, "c"),
        (7, "d"),
        (7, "d"),
        (None, "a b"),
        (8, ""),
        (9, ""),
    ]
    ids, texts = zip(*rows)
    deduped_df = jaccard.drop_near_duplicates(make_documents_df(spark, texts, ids))
    expected = [(-3, "A  b"), (7, "d"), (None, "a b"), (8, ""), (9, "")]
    assert collect_multiset(deduped_df, "doc_id", "text", "key") == {
        (*row, "mine"): 1 for row in expected
    }


def test_empty_input_returns_no_rows(spark):
    assert jaccard.jaccard_join(make_documents_df(spark, [])).collect() == []
