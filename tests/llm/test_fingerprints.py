"""Test Merkle fingerprints against a pure-Python reference implementation."""

import hashlib
from itertools import product, zip_longest

import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    uses_python_udf,
    table,
)
from tests.support import collect_multiset
from wiretally.llm import fingerprints

PARAGRAPHS = [f"Paragraph {i} é😀" for i in range(60)]


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_merkle_root(text):
    sections = [""]
    for paragraph in (text or "").split("\n"):
        leaf = sha256_hex(f"paragraph:{paragraph}")
        sections[-1] += leaf
        if not paragraph or leaf[0] in "01":
            sections.append("")
    return sha256_hex(
        "root:"
        + "".join(sha256_hex(f"section:{leaves}") for leaves in sections if leaves)
    )


def reference_comparison(left_text, right_text):
    if left_text == right_text:
        return 1.0, None
    left = left_text.split("\n")
    right = right_text.split("\n")
    overlap, *sizes = (
        sum(len(p) + 1 for p in s) for s in ({*left} & {*right}, {*left}, {*right})
    )
    first_diff = next(i for i, (a, b) in enumerate(zip_longest(left, right)) if a != b)
    offset = min(sum(len(p) + 1 for p in left[:first_diff]), len(left_text))
    return pytest.approx(2 * overlap / (sum(sizes) + 2)), offset


def test_merkle_roots_and_leaf_offsets_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "\n".join(map(str, range(30_000))),
        "a\nb",
        "a\nb\n",
        "b\na",
    ]
    df = fingerprints.fingerprint_documents(make_documents_df(spark, texts))
    assert not uses_python_udf(df)
    for i, (root, tree) in collect_by_id(df, "fingerprint", "tree").items():
        text = texts[i] or ""
        leaves = [leaf for section in tree.sections for leaf in section.paragraphs]
        assert root == reference_merkle_root(text)
        assert [text[leaf.start : leaf.end] for leaf in leaves] == text.split("\n")


def test_similarity_and_first_difference_match_reference(spark):
    versions = [PARAGRAPHS[:count] for count in range(0, 20)]
    versions += [
        PARAGRAPHS,
        PARAGRAPHS[::-1],
        [*PARAGRAPHS[:30], "new", "", *PARAGRAPHS[31:]],
    ]
    pairs = list(product(map("\n".join, versions), repeat=2))
    rows = [(i, *pair) for i, pair in enumerate(pairs)]
    df = table(spark, rows, "doc_id long, a string, b string")
    trees_df = df.withColumns(
        {side: fingerprints.merkle_tree(col(side)) for side in "ab"}
    )
    tree_cols = col("a"), col("b")
    actual = collect_by_id(
        trees_df,
        fingerprints.tree_similarity(*tree_cols),
        fingerprints.first_difference_offset(*tree_cols),
    )
    assert actual == {i: reference_comparison(*pair) for i, pair in enumerate(pairs)}


def test_diff_reports_added_and_removed_paragraphs(spark):
    text = "\n".join(PARAGRAPHS)
    edited = "first\n" + text.replace(PARAGRAPHS[40], "changed")
    old_df = fingerprints.fingerprint_documents(
        make_documents_df(spark, [text, text, "gone"])
    )
    new_df = fingerprints.fingerprint_documents(
        make_documents_df(spark, [text, edited])
    )
    offset = text.index(PARAGRAPHS[40])
    assert sorted(
        collect_multiset(fingerprints.diff_paragraphs(old_df, new_df)).elements()
    ) == [
        (1, "added", 0, 5),
        (1, "added", offset + 6, offset + 13),
        (1, "removed", offset, offset + len(PARAGRAPHS[40])),
        (2, "removed", 0, 4),
    ]


def test_preserves_row_count(spark):
    df = fingerprints.fingerprint_documents(
        make_documents_df(spark, ["a", "a", "a"], [1, 1, None])
    )
    assert collect_multiset(df, "fingerprint") == {(reference_merkle_root("a"),): 3}
    assert (
        fingerprints.fingerprint_documents(make_documents_df(spark, [])).collect() == []
    )
