"""Near-duplicate vector detection using sorted random-projection LSH (Charikar, 2002).

A vector's *sketch* has one bit for each of 256 random hyperplanes, recording which side it is on.
Each pass concatenates a random sample of those bits into a key and sorts all vectors by it, which
places vectors at a small angle close together. The sorted order is split into windows. A vector is
compared with its own window, the previous one and any earlier window that shares its key prefix, so
the window size never truncates a dense cluster. Candidates with a small Hamming distance between
sketches are unioned across passes and verified by exact cosine similarity.

The passes shuffle only sketches, regardless of the dimension. The number of passes is derived from
the number of vectors, so recall for a pair at the threshold is the same at any dataset size.
"""

import math
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    floor,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    shiftright,
    transform,
)
from xxhash import xxh3_128_digest

from wiretally.functions.columns import named_struct
from wiretally.llm import links
from wiretally.llm.batches import to_list_array, apply_batch_udf
from wiretally.llm.tables import deduplicate_by_id, side_table, with_position
from wiretally.operators.frames import union_all
from wiretally.storage.scratch import materialize, scratch_scope

_SKETCH_BITS = 256
_KEY_BITS = 62
_WINDOWS_PER_BATCH = 8
# Maximum number of passes sorted together, which bounds their peak storage use.
_MAX_CONCURRENT_PASSES = 20
# Probability that the Hamming distance filter drops a pair at the threshold before verification.
_SKETCH_FALSE_NEGATIVE_RATE = 1e-6


def link_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    window: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Link rows of `vec_id` and `embedding` whose cosine similarity is at least `threshold`.

    Returns `vec_id`, `n_links` (the number of other vectors linked directly), `component_id` (the
    smallest id in the connected component) and `kept` (whether that is the vector's own id).
    Similarity is computed in double precision, and pairs below the threshold are never linked. A
    pair at the threshold is found with probability `recall`, and closer pairs more reliably.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked, nor
    are vectors of different dimensions. Rows are deduplicated by id, keeping the greatest vector,
    and rows with a null id are dropped. Other columns are ignored.
    """
    if not 0 < threshold < 1 or not 0 < recall < 1:
        raise ValueError("threshold and recall must lie between 0 and 1")
    spark = embeddings.sparkSession
    vectors_df = embeddings.select(col("vec_id").cast("long").alias("id"), "embedding")
    signature = apply_batch_udf(
        spark,
        col("embedding"),
        "struct<digest: binary, sketch: binary>",
        lambda: partial(_compute_signatures, seed),
    )
    with scratch_scope(spark) as caller_scope:
        vectors_df = deduplicate_by_id(
            vectors_df.dropna(subset="id"), "id", "embedding"
        )
        members_df = links.with_representatives(
            vectors_df.withColumn("own", signature).select("id", "own.*")
        )
        representatives_df = links.filter_representatives(members_df)
        # Key prefix length shared by about half a window of uniformly distributed vectors.
        prefix_bits = (2 * representatives_df.count() // window).bit_length()
        num_passes = required_passes(threshold, recall, prefix_bits)
        first_prefix = shiftright(col("keys")[0], _KEY_BITS - prefix_bits)
        blocked_df = links.with_blocks(
            _with_sort_keys(representatives_df, num_passes, seed), first_prefix, lit(1)
        )
        candidate_dfs = []
        for first_pass in range(1, num_passes + 1, _MAX_CONCURRENT_PASSES):
            batch_df = blocked_df.withColumn(
                "keys", F.slice("keys", first_pass, _MAX_CONCURRENT_PASSES)
            )
            with scratch_scope(spark) as enclosing_scope:
                candidates_df = _candidate_blocks(
                    _assign_windows(batch_df, prefix_bits, window),
                    _max_hamming_distance(threshold),
                )
                candidate_dfs.append(enclosing_scope.run(materialize, candidates_df))
        candidates_df = union_all(candidate_dfs).distinct()
        blocked_vectors_df = blocked_df.select("id", "block", "copies").join(
            vectors_df, "id"
        )
        compared_df = links.compare_tiles(
            blocked_vectors_df,
            candidates_df,
            partial(_meets_cosine_threshold, threshold),
        )
        result_df = links.with_components(members_df, compared_df).select(
            col("id").alias("vec_id"),
            "n_links",
            "component_id",
            (col("id") == col("component_id")).alias("kept"),
        )
        return caller_scope.run(materialize, result_df)


def required_passes(threshold: float, recall: float, prefix_bits: int) -> int:
    """Return the minimum number of passes needed to reach `recall` for a pair at `threshold`.

    A pair counts as found if its keys share the first `prefix_bits` bits in at least one pass.
    """
    distance_pmf = _hamming_distance_pmf(threshold)
    miss_prob = 1 - (1 - np.arange(_SKETCH_BITS + 1) / _SKETCH_BITS) ** prefix_bits
    return next(
        num_passes
        for num_passes in count(1)
        if distance_pmf @ miss_prob**num_passes <= 1 - recall
    )


def _hamming_distance_pmf(threshold: float) -> np.ndarray:
    """Return the binomial PMF of the sketch Hamming distance for a pair at `threshold`."""
    flip_prob = math.acos(threshold) / math.pi
    n = _SKETCH_BITS
    return np.array(
        [
            math.comb(n, k) * flip_prob**k * (1 - flip_prob) ** (n - k)
            for k in range(n + 1)
        ]
    )


def _max_hamming_distance(threshold: float) -> int:
    return int(
        np.searchsorted(
            np.cumsum(_hamming_distance_pmf(threshold)), 1 - _SKETCH_FALSE_NEGATIVE_RATE
        )
    )


def _with_sort_keys(
    representatives_df: DataFrame, num_passes: int, seed: int
) -> DataFrame:
    sampled_bits = np.random.default_rng(seed).integers(
        _SKETCH_BITS, size=(_KEY_BITS, num_passes)
    )

    def compute_keys(sketches: pa.Array) -> pa.Array:
        bits = np.unpackbits(_sketches_to_uint64(sketches).view(np.uint8), axis=1)
        keys = np.zeros((len(bits), num_passes), np.int64)
        for bit_indices in sampled_bits:
            keys = keys << 1 | bits[:, bit_indices]
        return to_list_array(keys.ravel(), [num_passes] * len(keys))

    keys = apply_batch_udf(
        representatives_df.sparkSession,
        col("sketch"),
        "array<long>",
        lambda: compute_keys,
    )
    return materialize(
        representatives_df.select("id", "copies", "sketch", keys.alias("keys"))
    )


def _assign_windows(blocked_df: DataFrame, prefix_bits: int, window: int) -> DataFrame:
    """Assign each vector, per pass, to its own `window` (`is_host`) and to earlier ones as a probe.

    Windows in a long run of equal key prefixes receive many probes, so these are split into batches
    (the `sitting` column), with the window's own rows replicated to every batch.
    """
    entries_df = blocked_df.select(
        "id", "block", "sketch", posexplode("keys").alias("pass", "key")
    )
    ranked_df = (
        with_position(entries_df, ["pass", "key", "id"])
        .withColumn("own", expr(f"position div {window:d}"))
        .withColumn("run", shiftright("key", _KEY_BITS - prefix_bits))
    )
    run_bounds = F.min("own").alias("first"), F.max("own").alias("last")
    long_runs_df = side_table(
        ranked_df.groupBy("pass", "run").agg(*run_bounds).filter("last > first + 1"), 5
    )
    own_window = col("own")

    def get_batch_index(probe_window: Column, target_window: Column) -> Column:
        return floor((probe_window - target_window) / _WINDOWS_PER_BATCH)

    own_assignments = transform(
        sequence(lit(0), get_batch_index(coalesce("last", own_window), own_window)),
        lambda batch_index: named_struct(
            window=own_window, sitting=batch_index, is_host=lit(True)
        ),
    )
    probe_assignments = transform(
        sequence(least("first", own_window - 1), own_window - 1),
        lambda target: named_struct(
            window=target,
            sitting=get_batch_index(own_window, target),
            is_host=lit(False),
        ),
    )
    assignments = inline(concat(own_assignments, probe_assignments))
    return ranked_df.join(long_runs_df, ["pass", "run"], "left").select(
        "id", "block", "sketch", assignments
    )


def _candidate_blocks(windows_df: DataFrame, max_distance: int) -> DataFrame:
    """Return, for each vector, the other blocks with a neighbor within Hamming `max_distance`."""

    def find_candidates(rows: pa.Table) -> pa.Table:
        ids = rows["id"].to_numpy()
        blocks = rows["block"].to_numpy()
        own_rows = np.flatnonzero(rows["is_host"].to_numpy())
        distances = np.zeros((len(own_rows), len(rows)), np.uint16)
        for word in _sketches_to_uint64(rows["sketch"]).T:
            distances += np.bitwise_count(word[own_rows, None] ^ word)
        left_idx, right_idx = np.nonzero(
            (distances <= max_distance) & (blocks[own_rows, None] != blocks)
        )
        unique_blocks, block_idx = np.unique_inverse(blocks)
        is_candidate = np.zeros((len(rows), len(unique_blocks)), bool)
        is_candidate[own_rows[left_idx], block_idx[right_idx]] = is_candidate[
            right_idx, block_idx[own_rows[left_idx]]
        ] = True
        matched_rows, matched_blocks = np.nonzero(is_candidate)
        return pa.table(
            {"id": ids[matched_rows], "visited": unique_blocks[matched_blocks]}
        )

    candidates_df = windows_df.groupBy("window", "sitting").applyInArrow(
        find_candidates, "id long, visited long"
    )
    return candidates_df.distinct()


def _sketches_to_uint64(sketches: pa.Array) -> np.ndarray:
    packed = np.frombuffer(b"".join(sketches.to_pylist()), np.uint64)
    return packed.reshape(-1, _SKETCH_BITS // 64)


def _matrices_by_dimension(
    vectors: pa.ListArray,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Group valid vectors by dimension, returning their row indices and a float64 matrix.

    Each vector is scaled by a power of two, which preserves cosine similarity and prevents
    overflow or underflow in its squared norm.
    """
    dimensions = vectors.value_lengths().fill_null(0).to_numpy()
    matrices = {}
    for dimension in np.unique(dimensions[dimensions > 0]).tolist():
        rows = np.flatnonzero(dimensions == dimension)
        values = vectors.take(rows).flatten().cast(pa.float64()).fill_null(math.nan)
        matrix = values.to_numpy().reshape(-1, dimension)
        max_abs = np.abs(matrix).max(axis=1)
        is_valid = np.isfinite(max_abs) & (max_abs > 0)
        _, exponents = np.frexp(max_abs[is_valid])
        matrices[dimension] = rows[is_valid], np.ldexp(
            matrix[is_valid], -exponents[:, None]
        )
    return matrices


def _compute_signatures(seed: int, vectors: pa.ListArray) -> pa.Array:
    signatures = [(None, None)] * len(vectors)
    for dimension, (rows, matrix) in _matrices_by_dimension(vectors).items():
        hyperplanes = np.random.default_rng([seed, dimension]).normal(
            size=(dimension, _SKETCH_BITS)
        )
        for row, vector, sketch in zip(
            rows, matrix, np.packbits(matrix @ hyperplanes > 0, axis=1)
        ):
            signatures[row] = xxh3_128_digest(vector), sketch.tobytes()
    return pa.array(
        signatures, pa.struct({"digest": pa.binary(), "sketch": pa.binary()})
    )


def _meets_cosine_threshold(
    threshold: float, left: pa.Table, right: pa.Table
) -> np.ndarray:
    left_by_dim, right_by_dim = (
        _matrices_by_dimension(side["embedding"].combine_chunks())
        for side in (left, right)
    )
    is_linked = np.zeros((len(left), len(right)), bool)
    for dimension in left_by_dim.keys() & right_by_dim.keys():
        (left_rows, left_matrix), (right_rows, right_matrix) = (
            left_by_dim[dimension],
            right_by_dim[dimension],
        )
        norms = np.outer(
            np.linalg.norm(left_matrix, axis=1), np.linalg.norm(right_matrix, axis=1)
        )
        is_linked[np.ix_(left_rows, right_rows)] = (
            left_matrix @ right_matrix.T / norms >= threshold
        )
    return is_linked
