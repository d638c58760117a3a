"""Community detection on a weighted graph, using a parallel Louvain method (Blondel et al., 2008).

Nodes move to the neighbouring community with the highest modularity gain. Each community is then
contracted to one node, and the process repeats on the coarsened graph. A final refinement pass lets
the original nodes move again. Modularity discounts the edges expected from a node's degree alone,
so a hub such as a shared DNS resolver doesn't merge all its clients into one community.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, max_by, when, xxhash64

from wiretally.functions.columns import named_struct, explode_structs, sum_columns
from wiretally.operators.frames import union_all
from wiretally.storage.scratch import ScratchTable, materialize, scratch_scope


def louvain(edges: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Assign each `node` an arbitrary `community` id, given undirected `src`, `dst`, `weight` edges.

    Weights must be positive integers. The search stops when the modularity gain is below
    `tolerance`.
    """
    both_directions = explode_structs(
        named_struct(src="src", dst="dst"), named_struct(src="dst", dst="src")
    )
    with scratch_scope(edges.sparkSession) as parent_scope:
        adjacency = ScratchTable(
            edges.select(both_directions, "weight"), weight=F.sum("weight")
        )
        search = _LocalSearch(adjacency.metrics["weight"] or 1, tolerance)
        graph = adjacency.rows
        level_state, gain = search.improve(graph, _singleton_communities(graph))
        nodes = level_state
        while gain >= tolerance:
            graph = materialize(_merge_communities(graph, level_state))
            level_state, gain = search.improve(graph, _singleton_communities(graph))
            lookup = _community_lookup(level_state, "via", "community")
            nodes = (
                nodes.withColumnRenamed("community", "via")
                .join(lookup, "via")
                .drop("via")
            )
        refined, _ = search.improve(adjacency.rows, nodes)
        return parent_scope.run(materialize, refined.select("node", "community"))


@dataclass(frozen=True)
class _LocalSearch:
    """Louvain's local moving phase. A state DataFrame has `node`, `degree` and `community`."""

    all_weight: int
    tolerance: float

    def improve(self, graph: DataFrame, state: DataFrame) -> tuple[DataFrame, float]:
        """Iterate from `state` and return the best state found, with its modularity gain.

        The search tracks the total edge weight from each node to each `target` community. A row
        with a null node holds the community's size (its total degree). These weights are computed
        once from all edges, then updated incrementally for the nodes that moved. Only the scratch
        tables of the latest and the best iteration are retained.
        """
        edges = graph.filter(col("src") != col("dst"))
        state = materialize(state)
        weights = ScratchTable(
            _update_community_weights(edges, state.withColumn("sign", lit(1)))
        )
        scores, best, retained_tables = [], None, []
        while True:
            moves = self._best_moves(
                weights.rows, state, to_larger=len(scores) % 2 == 0
            )
            scores.append(round((moves.metrics["fit"] or 0) / self.all_weight, 9))
            best = moves if scores[-1] == max(scores) else best
            for table in set(retained_tables) - {best}:
                table.drop()
            if len(scores) >= 3 and max(scores) - max(scores[:-2]) < self.tolerance:
                for table in {weights, moves} - {best}:
                    table.drop()
                return (
                    best.rows.select("node", "degree", "community"),
                    max(scores) - scores[0],
                )
            state = moves.rows.select(
                "node", "degree", col("target").alias("community")
            )
            retained_tables = [best, moves]
            if moves.metrics["moved"]:
                removal = named_struct(community="community", sign=lit(-1))
                addition = named_struct(community="target", sign=lit(1))
                moved_nodes = moves.rows.filter("community != target")
                retained_tables.append(weights)
                changes = moved_nodes.select(
                    "node", "degree", explode_structs(removal, addition)
                )
                weights = ScratchTable(
                    _update_community_weights(edges, changes, weights.rows)
                )

    def _best_moves(
        self, weights: DataFrame, state: DataFrame, to_larger: bool
    ) -> ScratchTable:
        """Compute each node's score in its current community (`fit`) and its best `target`.

        Nodes move simultaneously and would often just swap communities. To prevent oscillation,
        each iteration allows moves either only to larger communities or only to smaller ones.
        """
        sizes = _with_shuffle_hint(
            weights.filter(isnull("node")).select("target", "weight")
        )
        is_current = col("target") == col("community")
        size_without_node = col("size") - when(is_current, col("degree")).otherwise(0)
        score = col("weight") - col("degree") * (size_without_node / self.all_weight)
        current_rank = named_struct(size="own_size", order=xxhash64("community"))
        target_rank = named_struct(size="size", order=xxhash64("target"))
        # Adding the tie-breaker to the score keeps this a hash aggregation and avoids a sort.
        tie_break = 1e-6 * when(is_current, 1).otherwise(F.hash("target") / 2**32)
        state_with_size = state.join(sizes.toDF("community", "own_size"), "community")
        no_move = {
            "target": col("community"),
            "size": col("own_size"),
            "weight": lit(0),
        }
        moves = (
            weights.join(sizes.toDF("target", "size"), "target")
            # Join on node last, so its rows are co-located and reduce to one before the next shuffle.
            .join(_with_shuffle_hint(state_with_size), "node")
            .unionByName(state_with_size.withColumns(no_move))
            .filter(
                target_rank >= current_rank
                if to_larger
                else target_rank <= current_rank
            )
            .groupBy("node", "degree", "community")
            .agg(
                F.max(when(is_current, score)).alias("fit"),
                max_by("target", score + tie_break).alias("target"),
            )
        )
        return ScratchTable(moves, fit=F.sum("fit"), moved=count_if(~is_current))


def _update_community_weights(
    edges: DataFrame, changes: DataFrame, *previous: DataFrame
) -> DataFrame:
    """Update the weights for each `node` that joined (`sign` 1) or left (-1) a `community`."""
    neighbours = edges.join(
        _with_shuffle_hint(changes.withColumnRenamed("node", "dst")), "dst"
    )
    deltas = (
        neighbours.select("src", "community", col("weight") * col("sign"))
        .union(changes.select(lit(None), "community", col("degree") * col("sign")))
        .toDF("node", "target", "weight")
    )
    totals = (
        union_all([deltas, *previous])
        .groupBy("node", "target")
        .agg(*sum_columns("weight"))
    )
    return totals.filter("weight > 0")


def _singleton_communities(graph: DataFrame) -> DataFrame:
    nodes = graph.groupBy(col("src").alias("node")).agg(F.sum("weight").alias("degree"))
    return nodes.withColumn("community", col("node"))


def _merge_communities(graph: DataFrame, state: DataFrame) -> DataFrame:
    return (
        graph.join(_community_lookup(state, "src", "from"), "src")
        .join(_community_lookup(state, "dst", "to"), "dst")
        .groupBy(col("from").alias("src"), col("to").alias("dst"))
        .agg(*sum_columns("weight"))
    )


def _community_lookup(state: DataFrame, node_col: str, community_col: str) -> DataFrame:
    return _with_shuffle_hint(
        state.select("node", "community").toDF(node_col, community_col)
    )


def _with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Force a sort-merge join, as broadcasting `df` would collect all nodes on every iteration."""
    return df.hint("merge")
