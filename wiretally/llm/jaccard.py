"""Exact Jaccard self-join on word shingles, computed as a blocked sparse matrix product.

Given an incidence matrix A with documents as rows and shingles as columns, the pairwise overlaps
are A @ A.T. Two documents reach similarity t if their overlap is at least t/(1+t) of their summed
sizes. Each must then share at least t of its shingles with the other, which prunes most pairs:

1. Unique-shingle filter: a row cannot match if more than 1-t of its shingles are unique to it.
   Checking one hash band is enough to prune most rows; the rest remain candidates.
2. Prefix filter: with shingles ordered by ascending frequency, matching rows share a shingle within
   the first 1-t of both rows. A row is compared only with blocks that share a prefix shingle with
   it, so common phrases and boilerplate do not generate candidates.
3. Verification: the remaining tiles are multiplied in full, and each pair is checked against the
   threshold.

Shingles are compared by 64-bit hashes.
"""

import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    lit,
    log,
    pmod,
    size,
    sort_array,
    struct,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from wiretally.llm import links
from wiretally.llm.batches import (
    BatchFunction,
    to_list_array,
    apply_batch_udf,
    list_parent_indices,
    text_or_empty,
)
from wiretally.llm.shingles import count_overlaps, shingle_sets
from wiretally.llm.tables import deduplicate_by_id, side_table
from wiretally.storage.scratch import materialize, scratch_scope

# Width of the step 1 hash band, as a multiple of the allowed fraction of unique shingles (1-t).
_BAND_MARGIN = 2.5
# When sizing blocks, a large row counts as one row per this many shingles.
_SHINGLES_PER_ROW = 1024
_BLOCKS_PER_LIST = 4096


def jaccard_join(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Link documents whose `width`-word shingle sets have a Jaccard index of at least `threshold`.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the connected component) and
    `n_links` (the number of directly linked documents). See `shingle_sets` for how sets are built.
    Texts that are null or have no words are never linked. The result has one row per id: duplicate
    ids keep the greatest text, and rows with a null id are dropped. Other columns are ignored.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    texts = documents.select(col("doc_id").cast("long").alias("id"), "text").dropna(
        subset="id"
    )
    with scratch_scope(documents.sparkSession) as outer_scope:
        texts = deduplicate_by_id(texts, "id", "text")
        signatures = _map_shingle_sets(
            texts, width, "struct<size: long, digest: binary>", _compute_signatures
        )
        members = links.with_representatives(signatures.select("id", "shingles.*"))
        candidates = _keep_shared_shingles(
            _candidate_rows(texts, members, width, exact_threshold), exact_threshold
        )
        weight = greatest(size("shingles") / _SHINGLES_PER_ROW, lit(1))
        # Block on the minimum shingle hash, which similar rows usually share.
        blocked = links.with_blocks(candidates, array_min("shingles"), weight)
        tile_results = links.compare_tiles(
            blocked.drop("rarest"),
            _candidate_blocks(blocked, exact_threshold),
            partial(_meets_jaccard_threshold, exact_threshold),
        )
        result = links.with_components(members, tile_results).select(
            "id", "size", "component_id", "n_links"
        )
        renamed = result.withColumnsRenamed({"id": "doc_id", "size": "n_shingles"})
        return outer_scope.run(materialize, renamed)


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each component, plus all rows with a null id."""
    documents = deduplicate_by_id(documents, "doc_id", "text")
    duplicates = jaccard_join(documents, width, threshold).filter(
        "doc_id != component_id"
    )
    duplicate_ids = side_table(duplicates.select(col("doc_id").alias("key")), 2)
    return documents.join(
        duplicate_ids, col("doc_id") == duplicate_ids["key"], "left_anti"
    )


def _map_shingle_sets(
    texts: DataFrame, width: int, kind: str, transform: BatchFunction
) -> DataFrame:
    """Replace `text` with `shingles`, the result of `transform` on its shingle set, of type `kind`."""

    def process_batch(batch: pa.Array) -> pa.Array:
        return transform(shingle_sets(batch, width))

    column = apply_batch_udf(
        texts.sparkSession, text_or_empty(), kind, lambda: process_batch
    )
    return texts.withColumn("shingles", column).drop("text")


def _compute_signatures(sets: pa.ListArray) -> pa.Array:
    digests = [
        xxh3_128_digest(shingles.values.to_numpy()) if len(shingles) else None
        for shingles in sets
    ]
    columns = [sets.value_lengths().cast(pa.int64()), pa.array(digests, pa.binary())]
    return pa.StructArray.from_arrays(columns, ["size", "digest"])


def _filter_to_hash_band(share: float, sets: pa.ListArray) -> pa.Array:
    hashes = sets.flatten().to_numpy()
    in_band = (hashes & 0xFF) < share * 0x100
    return to_list_array(
        hashes[in_band],
        np.bincount(list_parent_indices(sets)[in_band], minlength=len(sets)),
    )


def _min_overlap(threshold: Fraction) -> Column:
    """Return the minimum number of shingles a row must share with a match, given its `size`."""
    numerator, denominator = threshold.as_integer_ratio()
    return expr(f"(size * {numerator} + {denominator - 1}) div {denominator}")


def _candidate_rows(
    texts: DataFrame, members: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Step 1: return `id`, `size`, `copies` and all `shingles` of representatives that may match."""
    duplicate_ids = side_table(members.filter("id != original").select("id"), 2)
    band_filter = partial(_filter_to_hash_band, _BAND_MARGIN * float(1 - threshold))
    unique_counts = (
        _map_shingle_sets(
            texts.join(duplicate_ids, "id", "left_anti"),
            width,
            "array<long>",
            band_filter,
        )
        .select("id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("id").alias("id"), count("*").alias("rows"))
        .filter("rows = 1")
        .groupBy("id")
        .agg(count("*").alias("private"))
    )
    candidates = (
        links.filter_representatives(members)
        .join(unique_counts, "id", "left")
        .filter(col("size") - zeroifnull("private") >= _min_overlap(threshold))
    )
    candidate_texts = texts.join(
        side_table(candidates.select("id", "size", "copies"), 4), "id"
    )
    return materialize(
        _map_shingle_sets(candidate_texts, width, "array<long>", lambda sets: sets)
    )


def _keep_shared_shingles(rows: DataFrame, threshold: Fraction) -> DataFrame:
    """Step 2: keep the `shingles` that occur in multiple rows, and add each row's prefix as `rarest`."""
    postings = rows.select("id", explode("shingles").alias("shingle"))
    shared_shingles = materialize(
        postings.groupBy("shingle").count().filter("count > 1")
    )
    sorted_by_frequency = sort_array(collect_list(struct("count", "shingle"))).alias(
        "ordered"
    )
    slack = (size("ordered") - _min_overlap(threshold)).cast("int")
    return materialize(
        postings.join(shared_shingles, "shingle")
        .groupBy("id")
        .agg(sorted_by_frequency)
        .join(rows.drop("shingles"), "id")
        .filter(slack >= 0)
        .withColumn("shingles", col("ordered.shingle"))
        .withColumn("rarest", F.slice("ordered", 1, slack + 1))
        .drop("ordered")
    )


def _candidate_blocks(blocked: DataFrame, threshold: Fraction) -> DataFrame:
    """For each row, find the blocks containing a similarly sized row with a common prefix shingle."""
    # Matching rows differ in size by at most a factor of 1/t, and so by at most one size class.
    size_class = floor(log("size") / math.log(1.001 / threshold)).alias("size_class")
    postings = blocked.select("id", "block", size_class, inline("rarest"))
    salt = pmod("block", ceil(col("count") / _BLOCKS_PER_LIST))
    inverted_index = postings.groupBy("shingle", salt).agg(
        sort_array(collect_set(struct("block", "size_class"))).alias("holders")
    )
    size_compatible = F.filter(
        "holders", lambda entry: F.abs(entry["size_class"] - col("size_class")) <= 1
    )
    return (
        postings.join(
            materialize(inverted_index.select("shingle", "holders")), "shingle"
        )
        .groupBy("id")
        .agg(
            array_distinct(flatten(collect_set(size_compatible["block"]))).alias(
                "blocks"
            )
        )
        .select("id", explode("blocks").alias("visited"))
    )


def _meets_jaccard_threshold(
    threshold: Fraction, left: pa.Table, right: pa.Table
) -> np.ndarray:
    """Step 3: check overlap >= t * (sum of sizes - overlap) for each pair, in integer arithmetic."""
    numerator, denominator = threshold.as_integer_ratio()
    overlaps = count_overlaps(
        left["shingles"].combine_chunks(), right["shingles"].combine_chunks()
    )
    size_sums = np.add.outer(left["size"].to_numpy(), right["size"].to_numpy())
    return overlaps * (numerator + denominator) >= size_sums * numerator
