"""Graph algorithms over a DataFrame of distinct `src`, `dst` edges between 64-bit node ids.

They iterate until convergence, with no limit on path length. Every iteration is checkpointed to
shared scratch space, so query plans stay small and a lost executor costs at most that iteration.
Messages are combined before the shuffle, so a hub receives one per task rather than one per edge.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from wiretally.functions.columns import named_struct, explode_structs, sum_columns
from wiretally.operators.frames import union_all
from wiretally.storage.scratch import ScratchTable, materialize

# Takes all labels and those that just changed, and returns the candidate labels to send to nodes.
_MessageFunction = Callable[[DataFrame, DataFrame], list[DataFrame]]

# Broadcast up to this many changed labels (a few numbers each) to avoid shuffling the edges.
_BROADCAST_LABELS = 200_000


def best_paths(seeds: DataFrame, edges: DataFrame, next_label: Column) -> DataFrame:
    """Return the minimum `label` with which each `node` is reachable from the labelled `seeds`.

    `next_label` computes the label that an edge propagates from the edge's columns and its source's
    `label`, or null if the edge can't be traversed. It must be non-decreasing in `label`.
    """

    def send_messages(_: DataFrame, changed: DataFrame) -> list[DataFrame]:
        out_edges = edges.join(changed.withColumnRenamed("node", "src"), "src")
        return [
            out_edges.select(
                col("dst").alias("node"), next_label.alias("label")
            ).dropna()
        ]

    return _propagate_min_labels(seeds, send_messages)


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each `node` an arbitrary `component` id, treating edges as undirected."""
    edges = materialize(edges)
    src = _permute_node_id("src")
    dst = _permute_node_id("dst")
    symmetric_edges = edges.select(
        explode_structs(named_struct(src=src, dst=dst), named_struct(src=dst, dst=src))
    )
    return _restore_node_ids(
        edges, _min_ancestor_labels(symmetric_edges, symmetric=True)
    )


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Assign each `node` an arbitrary `component` id. Nodes on no cycle are omitted or singletons.

    A node whose minimum ancestor is also its minimum descendant lies on a cycle with that node.
    Nodes that differ in either label are in different components, so the edges between them are
    removed. This splits the rest into subgraphs that the next pass processes in parallel.
    """
    all_edges = materialize(edges)
    remaining = all_edges.select(
        _permute_node_id("src").alias("src"), _permute_node_id("dst").alias("dst")
    )
    components = [remaining.toDF("node", "label").limit(0)]
    while (trimmed := _trim_dead_ends(remaining)).metrics["edges"]:
        forward = named_struct(forward=lit(True), src="src", dst="dst")
        backward = named_struct(forward=lit(False), src="dst", dst="src")
        labels = _min_ancestor_labels(
            trimmed.rows.select(explode_structs(forward, backward)), per=["forward"]
        )
        label_pairs = (
            labels.filter("forward")
            .select("node", "label")
            .join(
                labels.filter("not forward").select("node", col("label").alias("back")),
                "node",
            )
        )
        components.append(label_pairs.filter("label = back").drop("back"))
        unassigned = label_pairs.filter("label != back")
        remaining = (
            trimmed.rows.join(unassigned.withColumnRenamed("node", "src"), "src")
            .join(unassigned.withColumnRenamed("node", "dst"), ["dst", "label", "back"])
            .select("src", "dst")
        )
    return _restore_node_ids(all_edges, union_all(components))


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each `node` with its `in_degree`, `out_degree` and PageRank `score`.

    Dangling nodes distribute their score evenly over all nodes. A score is a shared `base` plus the
    damped inflow. Nodes without incoming edges, which in a network include nearly all clients,
    always have the base score. Their edges are therefore aggregated once, and the iterations
    process only the edges between servers.
    """
    edges = materialize(edges)
    nodes = ScratchTable(_degrees(edges), count=count("*"))
    node_count = nodes.metrics["count"]
    if not node_count or not iterations:
        return nodes.rows.withColumn("score", lit(1 / max(node_count, 1)))

    transitions = materialize(
        edges.join(nodes.rows.withColumnRenamed("node", "src"), "src")
        .groupBy(when(col("in_degree") > 0, col("src")).alias("node"), "dst")
        .agg(F.sum(1 / col("out_degree")).alias("share"))
    )
    base, inflows = 1 / node_count, None
    for _ in range(iterations):
        from_clients = _with_score(transitions.filter(isnull("node")), base, None)
        from_servers = _with_score(transitions.filter(isnotnull("node")), base, inflows)
        by_dst = from_clients.unionByName(from_servers).groupBy(
            col("dst").alias("node")
        )
        new_inflows = by_dst.agg(
            (damping * F.sum(col("score") * col("share"))).alias("inflow")
        )
        previous = inflows
        inflows = ScratchTable(new_inflows, total=F.sum("inflow"))
        base = (1 - inflows.metrics["total"]) / node_count
        if previous:
            previous.drop()
    return _with_score(nodes.rows, base, inflows)


def _with_score(
    rows: DataFrame, base: float, inflows: ScratchTable | None
) -> DataFrame:
    if inflows is None:
        return rows.withColumn("score", lit(base))
    joined = rows.join(inflows.rows, "node", "left")
    return joined.withColumn("score", base + zeroifnull("inflow")).drop("inflow")


def _propagate_min_labels(
    labels: DataFrame, send_messages: _MessageFunction, per: Sequence[str] = ()
) -> DataFrame:
    """Update each node to the minimum of its own and its received labels, until convergence."""
    has_changed = ~col("label").eqNullSafe(col("previous"))
    null_label = lit(None).cast(labels.schema["label"].dataType)
    candidates = labels.withColumn("previous", null_label)
    state = None
    while True:
        min_labels = candidates.groupBy(*per, "node").agg(
            F.min("label").alias("label"), F.min("previous").alias("previous")
        )
        previous_state = state
        state = ScratchTable(min_labels, changed=count_if(has_changed))
        if previous_state:
            previous_state.drop()
        if not state.metrics["changed"]:
            return state.rows.drop("previous")
        changed = state.rows.filter(has_changed)
        if state.metrics["changed"] <= _BROADCAST_LABELS:
            changed = broadcast(changed)
        messages = union_all(send_messages(state.rows, changed)).withColumn(
            "previous", null_label
        )
        candidates = state.rows.withColumn("previous", col("label")).unionByName(
            messages
        )


def _min_ancestor_labels(
    edges: DataFrame, per: Sequence[str] = (), symmetric: bool = False
) -> DataFrame:
    """Label each node with the minimum node id that can reach it.

    Besides its neighbours' labels, a node receives the label of its parent, the node that its label
    refers to (pointer jumping), so a long chain needs only logarithmically many iterations. If the
    edges are symmetric, a node also sends an improved label to its previous parent, and through it
    to that parent's remaining children.
    """

    def send_messages(labels: DataFrame, changed: DataFrame) -> list[DataFrame]:
        to_neighbours = edges.join(
            changed.withColumnRenamed("node", "src"), [*per, "src"]
        )
        parents = labels.select(
            *per, col("node").alias("label"), col("label").alias("next")
        )
        from_parents = labels.join(parents.filter("next < label"), [*per, "label"])
        messages = [
            to_neighbours.select(*per, "dst", "label"),
            from_parents.select(*per, "node", "next"),
        ]
        if symmetric:
            messages.append(
                labels.filter("label < previous").select(*per, "previous", "label")
            )
        return [df.toDF(*per, "node", "label") for df in messages]

    min_endpoint = least("src", "dst")
    initial_labels = explode_structs(
        named_struct(node="src", label="src"),
        named_struct(node="dst", label=min_endpoint),
    )
    return _propagate_min_labels(edges.select(*per, initial_labels), send_messages, per)


def _trim_dead_ends(edges: DataFrame) -> ScratchTable:
    """Prune nodes with zero in- or out-degree, repeating while a pass at least halves the edges."""
    table = ScratchTable(edges, edges=count("*"))
    while previous_count := table.metrics["edges"]:
        transit_nodes = materialize(
            _degrees(table.rows).filter("in_degree > 0 and out_degree > 0")
        )
        remaining = table.rows
        for endpoint in ("src", "dst"):
            remaining = remaining.join(
                transit_nodes, col(endpoint) == col("node"), "left_semi"
            )
        previous_table = table
        table = ScratchTable(remaining, edges=count("*"))
        previous_table.drop()
        if 2 * table.metrics["edges"] > previous_count:
            break
    return table


def _degrees(edges: DataFrame) -> DataFrame:
    one, zero = lit(1), lit(0)
    endpoints = explode_structs(
        named_struct(node="src", in_degree=zero, out_degree=one),
        named_struct(node="dst", in_degree=one, out_degree=zero),
    )
    return (
        edges.select(endpoints)
        .groupBy("node")
        .agg(*sum_columns("in_degree", "out_degree"))
    )


def _permute_node_id(node: str) -> Column:
    """Hash node ids one-to-one, so that their order along a path can't slow down convergence."""
    return xxhash64(col(node).cast("bigint"))


def _restore_node_ids(edges: DataFrame, labels: DataFrame) -> DataFrame:
    nodes = edges.select(explode(array("src", "dst")).alias("node")).distinct()
    labels = labels.select(
        col("node").alias("scrambled"), col("label").alias("component")
    )
    return nodes.join(labels, _permute_node_id("node") == col("scrambled")).drop(
        "scrambled"
    )
