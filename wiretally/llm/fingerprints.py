"""Merkle tree fingerprints: equal roots mean equal texts, and differing subtrees locate the edits.

The leaves are newline-delimited paragraphs, grouped into sections by content-defined chunking. A
section ends after a blank paragraph or after one paragraph in eight, selected by its hash, so
inserting a paragraph affects only its own section. This module uses only built-in expressions.
"""

from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    flatten,
    get,
    inline,
    length,
    lit,
    sha2,
    size,
    split,
    substring_index,
    transform,
    when,
    zip_with,
)

from wiretally.functions.columns import named_struct
from wiretally.llm.arrays import index_range, let, prefix_scan, total
from wiretally.operators.frames import union_all
from wiretally.storage.scratch import materialize

# A paragraph ends its section if the first hex digit of its hash is below this value.
_SECTION_BOUNDARY_THRESHOLD = "2"


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Add the Merkle `tree` of each `text` and its root as `fingerprint`, without a shuffle.

    A null text is treated as empty and has one empty paragraph. Duplicate rows are preserved.
    """
    with_tree_df = documents.withColumn("tree", merkle_tree(col("text")))
    return with_tree_df.withColumn("fingerprint", col("tree.root"))


def merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of `text` as a struct of `root` and `sections`.

    Each section has a `hash` and `paragraphs`; each paragraph has a `hash`, `start` and `end`.
    Hashes are hex-encoded SHA-256. Offsets are in code points and exclude the newline.
    """
    paragraphs = let(split(coalesce(text, lit("")), "\n"), _build_leaves)
    return let(
        let(paragraphs, _build_sections),
        lambda sections: named_struct(
            root=_parent_hash("root", sections), sections=sections
        ),
    )


def tree_similarity(left: Column, right: Column) -> Column:
    """Return the weighted Dice similarity of two trees' paragraphs, from 0 to 1.

    Each distinct paragraph is weighted by its length including the newline. Each root has weight
    one, so only identical texts score 1, not texts with the same paragraphs in a different order.
    """

    def dice_coefficient(leaf_sets: Column) -> Column:
        shared_weight = _total_weight(array_intersect(leaf_sets[0], leaf_sets[1]))
        return (
            2
            * shared_weight
            / (_total_weight(leaf_sets[0]) + _total_weight(leaf_sets[1]) + 2)
        )

    leaf_sets = array(_weighted_leaves(left), _weighted_leaves(right))
    return when(left["root"] == right["root"], 1.0).otherwise(
        let(leaf_sets, dice_coefficient)
    )


def first_difference_offset(left: Column, right: Column) -> Column:
    """Return the offset of the first paragraph that differs, or null if the texts are equal.

    If `right` only appends paragraphs to `left`, the result is the end offset of the left text.
    """

    def find_first_mismatch(left_nodes: Column, right_nodes: Column) -> Column:
        is_equal = zip_with(
            left_nodes["hash"], right_nodes["hash"], lambda x, y: x.eqNullSafe(y)
        )
        return (array_position(is_equal, False) - 1).cast("int")

    def find_offset_in_section(section_index: Column) -> Column:
        left_leaves, right_leaves = (
            get(tree["sections"], section_index)["paragraphs"] for tree in (left, right)
        )
        return get(
            left_leaves,
            coalesce(find_first_mismatch(left_leaves, right_leaves), lit(0)),
        )["start"]

    text_end = element_at(element_at(left["sections"], -1)["paragraphs"], -1)["end"]
    start = let(
        find_first_mismatch(left["sections"], right["sections"]), find_offset_in_section
    )
    return when(left["root"] != right["root"], coalesce(start, text_end))


def diff_paragraphs(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the paragraphs that differ between two fingerprinted versions of a corpus.

    Returns `doc_id`, `change` and the paragraph's `start` and `end`, which refer to the old text
    for "removed" and the new text for "added". Only documents with different roots are exploded,
    and within them only sections missing from the other version. Moved paragraphs are not reported.
    A document that exists in only one version, or has a null id, is removed or added in full.
    """

    def anti_join_both_ways(
        left_df: DataFrame, right_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        join_keys = ["doc_id", "hash"]
        return left_df.join(right_df, join_keys, "left_anti"), right_df.join(
            left_df, join_keys, "left_anti"
        )

    root = col("tree.root").alias("hash")
    unmatched_dfs = anti_join_both_ways(
        *(df.select("doc_id", root, "tree.sections") for df in (old_df, new_df))
    )
    for children_col in ("sections", "paragraphs"):
        exploded_dfs = (
            materialize(df.select("doc_id", inline(children_col)))
            for df in unmatched_dfs
        )
        unmatched_dfs = anti_join_both_ways(*exploded_dfs)
    return union_all(
        df.select("doc_id", lit(change).alias("change"), "start", "end")
        for df, change in zip(unmatched_dfs, ("removed", "added"))
    )


def _hash(level: str, content: Column) -> Column:
    """Hash `content` prefixed with `level`, so a paragraph can't collide with a section or root."""
    return sha2(concat(lit(f"{level}:"), content), 256)


def _parent_hash(level: str, children: Column) -> Column:
    return _hash(level, array_join(children["hash"], ""))


def _build_leaves(paragraphs: Column) -> Column:
    def build_leaf(text: Column, next_start: Column) -> Column:
        end = next_start - 1
        return named_struct(
            hash=_hash("paragraph", text), start=end - length(text), end=end
        )

    lengths_with_newline = transform(paragraphs, lambda text: length(text) + 1)
    return zip_with(paragraphs, prefix_scan(lengths_with_newline, add), build_leaf)


def _build_sections(leaves: Column) -> Column:
    def is_section_end(i: Column) -> Column:
        leaf_hash = leaves[i]["hash"]
        is_blank = leaf_hash == _hash("paragraph", lit(""))
        return (
            (leaf_hash < _SECTION_BOUNDARY_THRESHOLD)
            | is_blank
            | (i == size(leaves) - 1)
        )

    def build_section(previous_end: Column, end: Column) -> Column:
        return let(
            F.slice(leaves, previous_end + 2, end - previous_end),
            lambda children: named_struct(
                hash=_parent_hash("section", children), paragraphs=children
            ),
        )

    def split_into_sections(end_indices: Column) -> Column:
        return transform(
            end_indices,
            lambda end, i: build_section(
                coalesce(get(end_indices, i - 1), lit(-1)), end
            ),
        )

    return let(F.filter(index_range(size(leaves)), is_section_end), split_into_sections)


def _weighted_leaves(tree: Column) -> Column:
    """Return distinct leaves as `hash:weight` strings; Spark intersects structs in quadratic time."""
    leaves = flatten(tree["sections"]["paragraphs"])
    return array_distinct(
        transform(
            leaves,
            lambda leaf: concat_ws(":", leaf["hash"], leaf["end"] - leaf["start"] + 1),
        )
    )


def _total_weight(leaves: Column) -> Column:
    return total(
        transform(leaves, lambda leaf: substring_index(leaf, ":", -1).cast("long"))
    )
