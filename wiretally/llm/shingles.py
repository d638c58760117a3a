"""Word shingles as rows of a sparse incidence matrix, and the product of two such matrix blocks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from wiretally.llm.batches import to_list_array, list_parent_indices

# Dense matrix multiplication is roughly this many times cheaper per element than sparse.
_DENSE_SPEEDUP = 256
_DENSE_COLUMNS = 2048
_SPARSE_ENTRIES = 1_000_000


def shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return the sorted 64-bit hashes of each text's distinct shingles of `width` words.

    Texts are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer
    than `width` words yields a single shingle of all its words; a text with no words yields none.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(word_lists.flatten()).to_numpy() > 0
    words = (
        word_lists.flatten().filter(is_word).cast(pa.large_binary()).dictionary_encode()
    )
    hashes = np.fromiter(
        map(xxh3_64_intdigest, words.dictionary.to_pylist()), np.uint64
    )
    hashes = hashes[words.indices.to_numpy()]
    rows = list_parent_indices(word_lists)[is_word]

    word_counts = np.bincount(rows, minlength=len(texts))
    remaining_words = np.cumsum(word_counts)[rows] - np.arange(len(rows))
    shingles = np.zeros_like(hashes)
    for offset in range(width):
        extended = _splitmix64(shingles + np.roll(hashes, -offset))
        shingles = np.where(remaining_words > offset, extended, shingles)
    is_complete = remaining_words >= np.minimum(word_counts, width)[rows]
    return _distinct_per_row(
        shingles[is_complete].view(np.int64), rows[is_complete], len(texts)
    )


def count_overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the matrix of intersection sizes between the `left` and `right` sets.

    Columns that occur in many rows use dense matrix multiplication, and the rest are accumulated
    entry by entry. Both paths run in batches of bounded size.
    """
    (left_rows, left_values), (right_rows, right_values) = _sort_by_column(
        left
    ), _sort_by_column(right)
    columns, left_counts = np.unique(left_values, return_counts=True)
    right_starts = np.searchsorted(right_values, columns)
    right_counts = np.searchsorted(right_values, columns, "right") - right_starts
    operands = (
        (left_rows, np.cumsum(left_counts) - left_counts, left_counts, len(left)),
        (right_rows, right_starts, right_counts, len(right)),
    )
    overlaps = np.zeros((len(left), len(right)), np.int64)
    is_dense = left_counts * right_counts * _DENSE_SPEEDUP > overlaps.size
    for batch in _batch_by_cost(is_dense, _DENSE_COLUMNS):
        lhs, rhs = (
            _to_dense_matrix(rows, starts[batch], n[batch], size)
            for rows, starts, n, size in operands
        )
        overlaps += (lhs @ rhs.T).astype(np.int64)

    match_counts = np.repeat(np.where(is_dense, 0, right_counts), left_counts)
    match_starts = np.repeat(right_starts, left_counts)
    for batch in _batch_by_cost(match_counts, _SPARSE_ENTRIES):
        matched_rows = right_rows[
            _concat_ranges(match_starts[batch], match_counts[batch])
        ]
        flat_indices = (
            np.repeat(left_rows[batch], match_counts[batch]) * len(right) + matched_rows
        )
        np.add.at(overlaps.ravel(), flat_indices, 1)
    return overlaps


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def _distinct_per_row(values: np.ndarray, rows: np.ndarray, count: int) -> pa.ListArray:
    for row_values in np.split(values, np.flatnonzero(np.diff(rows)) + 1):
        row_values.sort()
    is_first = np.ones(len(values), bool)
    is_first[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    return to_list_array(values[is_first], np.bincount(rows[is_first], minlength=count))


def _sort_by_column(sets: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    values = sets.flatten().to_numpy()
    order = np.argsort(values)
    return list_parent_indices(sets)[order], values[order]


def _batch_by_cost(costs: np.ndarray, limit: int) -> Iterator[np.ndarray]:
    """Split the indices of non-zero `costs` into batches with a total cost of about `limit` each."""
    indices = np.flatnonzero(costs)
    split_points = np.flatnonzero(np.diff(np.cumsum(costs[indices]) // limit)) + 1
    return filter(len, np.split(indices, split_points))


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def _to_dense_matrix(
    rows: np.ndarray, first: np.ndarray, counts: np.ndarray, num_rows: int
) -> np.ndarray:
    matrix = np.zeros((num_rows, len(counts)), np.float32)
    matrix[
        rows[_concat_ranges(first, counts)], np.repeat(np.arange(len(counts)), counts)
    ] = 1
    return matrix
