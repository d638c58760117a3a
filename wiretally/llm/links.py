"""Link counts and connected components of similar items, without materializing a row per pair.

Exact duplicates are collapsed to one *representative*. Representatives are partitioned into
*blocks* of bounded size, and each is replicated to the candidate blocks that may contain a match.
A *tile* holds the rows that two blocks replicate to each other, or one block paired with itself, so
each pair belongs to at most one tile. A task compares a tile as a matrix and returns a link count
and one spanning forest edge per row. This splits a very large cluster into many regular-sized tiles.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from wiretally.llm.tables import side_table
from wiretally.operators.graph import connected_components
from wiretally.storage.scratch import materialize

BLOCK_ROWS = 1024

# Returns a boolean matrix of which rows in the first table match which rows in the second.
Comparison = Callable[[pa.Table, pa.Table], np.ndarray]


def with_representatives(items: DataFrame) -> DataFrame:
    """Add `original`, the smallest `id` with the same `digest`, and `copies`, the size of that group.

    Items with a null digest are treated as unique.
    """
    items = materialize(items)
    by_digest = items.dropna(subset="digest").groupBy("digest")
    groups = by_digest.agg(F.min("id").alias("original"), F.count("*").alias("copies"))
    joined = items.join(side_table(groups.filter("copies > 1"), 6), "digest", "left")
    defaults = {
        "original": coalesce("original", "id"),
        "copies": coalesce("copies", lit(1)),
    }
    return materialize(joined.withColumns(defaults))


def filter_representatives(items: DataFrame) -> DataFrame:
    """Filter the output of `with_representatives` to representatives with a non-null digest."""
    return items.filter("id = original and digest is not null")


def with_blocks(items: DataFrame, key: Column, weight: Column) -> DataFrame:
    """Assign a `block` by `key`, salting skewed keys to limit a block's weight to about `BLOCK_ROWS`."""
    keyed = items.withColumn("block", key)
    salt_counts = keyed.groupBy("block").agg(
        ceil(F.sum(weight) / BLOCK_ROWS).alias("parts")
    )
    salt = pmod(xxhash64("id"), coalesce("parts", lit(1)))
    joined = keyed.join(side_table(salt_counts.filter("parts > 1"), 3), "block", "left")
    return joined.withColumn("block", xxhash64("block", salt)).drop("parts")


def compare_tiles(
    blocked: DataFrame, candidate_blocks: DataFrame, compare: Comparison
) -> DataFrame:
    """Compare rows (`id`, `block`, `copies`, payload) with their `candidate_blocks` (`id`, `visited`).

    Both items of a pair must list the other's block. Returns rows of `id`, `links` and `leader`.
    """
    same_block = blocked.withColumn("visited", col("block"))
    cross_block = blocked.join(candidate_blocks, "id").filter("visited != block")
    tile_key = {"low": least("block", "visited"), "high": greatest("block", "visited")}
    rows = same_block.unionByName(cross_block).withColumns(tile_key).drop("visited")

    def process_tile(rows: pa.Table) -> pa.Table:
        return _compare_tile(rows, compare)

    return rows.groupBy("low", "high").applyInArrow(
        process_tile, "id long, links long, leader long"
    )


def with_components(items: DataFrame, tile_results: DataFrame) -> DataFrame:
    """Add `n_links` and `component_id` (smallest reachable id) to `with_representatives` output."""
    tile_results = materialize(tile_results)
    edges = (
        tile_results.filter("id != leader")
        .select("id", "leader")
        .toDF("src", "dst")
        .distinct()
    )
    nodes = materialize(connected_components(edges))
    component_ids = nodes.groupBy("component").agg(F.min("node").alias("component_id"))
    link_counts = tile_results.groupBy(col("id").alias("node")).agg(
        F.sum("links").alias("n_links")
    )
    linked = (
        nodes.join(side_table(component_ids, 3), "component")
        .join(link_counts, "node")
        .select(col("node").alias("original"), "n_links", "component_id")
    )
    return items.join(side_table(linked, 4), "original", "left").withColumns(
        {
            "n_links": zeroifnull("n_links") + col("copies") - 1,
            "component_id": coalesce("component_id", "original"),
        }
    )


def _compare_tile(rows: pa.Table, compare: Comparison) -> pa.Table:
    left, right = (
        rows.filter(pc.equal(rows["block"], rows[side])) for side in ("low", "high")
    )
    if len(left) + len(right) > len(rows):
        src, dst = np.nonzero(np.triu(compare(left, right), 1))
    else:
        src, dst = np.nonzero(compare(left, right))
        rows, dst = pa.concat_tables([left, right]), dst + len(left)
    ids = rows["id"].to_numpy()
    copies = rows["copies"].to_numpy()
    link_counts = np.zeros(len(rows), np.int64)
    np.add.at(link_counts, src, copies[dst])
    np.add.at(link_counts, dst, copies[src])
    root_ids = ids[_component_roots(len(rows), src, dst)]
    return pa.table({"id": ids, "links": link_counts, "leader": root_ids}).filter(
        link_counts > 0
    )


def _component_roots(count: int, nodes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's component, using union-find with path compression."""
    roots = np.arange(count)
    while (unmerged := roots[nodes] != roots[others]).any():
        nodes = roots[nodes[unmerged]]
        others = roots[others[unmerged]]
        np.minimum.at(roots, np.maximum(nodes, others), np.minimum(nodes, others))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
