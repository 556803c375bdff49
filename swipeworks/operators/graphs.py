"""Connected components and PageRank implemented as iterative joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit

from swipeworks.operators.skew import Lookup
from swipeworks.sources.scratch import MaterializedFrame

_ITERATIONS_PER_CHECK = 12
_MAX_CONVERGENCE_CHECKS = 250


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component, component_size)` for the undirected edges `(a, b)`.

    Each component is identified by its minimum node.
    """
    labels = label_components(edges)
    sizes = labels.groupBy("component").agg(count("*").alias("component_size"))
    joined = Lookup(sizes, ["component"]).join(labels, "inner", row_id="node")
    return joined.select("node", "component", "component_size")


def label_components(edges: DataFrame) -> DataFrame:
    """Label each node of the edges `(a, b)` with its minimum reachable node: `(node, component)`.

    Each iteration connects every node's larger neighbours (large-star) and then its smaller ones
    (small-star) to the neighbourhood minimum, until only stars remain. Dense clusters take two or
    three iterations and long chains a logarithmic number (Kiveris et al., "Connected components in
    MapReduce and beyond", 2014).
    """
    current_edges = MaterializedFrame(
        edges.selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    self_loops = MaterializedFrame(
        current_edges.rows.filter("high = low").selectExpr(
            "high AS node", "low AS lowest"
        )
    )
    while True:
        neighbourhoods = Lookup(_summarize_neighbourhoods(current_edges.rows), ["node"])
        if neighbourhoods.rows.filter("NOT in_star").isEmpty():
            current_edges.free()
            labels = neighbourhoods.rows.select("node", "lowest").unionByName(
                self_loops.rows
            )
            return labels.groupBy("node").agg(F.min("lowest").alias("component"))
        large_star = MaterializedFrame(_large_star(current_edges.rows, neighbourhoods))
        min_neighbours = Lookup(
            large_star.rows.groupBy("high").agg(F.min("low").alias("lowest")), ["high"]
        )
        intermediates = [current_edges, neighbourhoods, large_star, min_neighbours]
        current_edges = MaterializedFrame(_small_star(large_star.rows, min_neighbours))
        for table in intermediates:
            table.free()


def _summarize_neighbourhoods(edges: DataFrame) -> DataFrame:
    adjacency = edges.filter("high <> low").selectExpr(
        "stack(2, high, low, low, high) AS (node, other)"
    )
    return adjacency.groupBy("node").agg(
        expr("least(node, min(other)) AS lowest"),
        expr("node < min(other) OR min(other) = max(other) AS in_star"),
    )


def _large_star(edges: DataFrame, neighbourhoods: Lookup) -> DataFrame:
    larger_neighbours = edges.filter("high <> low").withColumnRenamed("low", "node")
    return neighbourhoods.join(larger_neighbours, "inner", row_id="high").selectExpr(
        "high", "lowest AS low"
    )


def _small_star(edges: DataFrame, min_neighbours: Lookup) -> DataFrame:
    joined = min_neighbours.join(edges, "inner", row_id="low")
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute PageRank from edges `(source, target, weight)` and return `(node, score)`.

    Each `node` must be distinct and non-null. Scores sum to 1 and are within about `tolerance` of
    the fixed point in L1 distance. A dangling node distributes its score evenly across all nodes.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    node_count = nodes.count()
    if not node_count:
        return nodes.withColumn("score", lit(0.0))

    transitions = Lookup(
        _build_transition_matrix(nodes, edges, node_count, damping), ["source"]
    )
    checkpoint = MaterializedFrame(
        nodes.selectExpr("struct(node) AS source", f"1D / {node_count} AS score")
    )
    for _ in range(_MAX_CONVERGENCE_CHECKS):
        previous_checkpoint = checkpoint
        scores = checkpoint.rows
        for _ in range(_ITERATIONS_PER_CHECK):
            scores = _propagate_scores(scores, transitions)
        checkpoint = MaterializedFrame(scores)
        previous_checkpoint.free()
        residual, total_score = _measure_convergence(checkpoint.rows, transitions)
        if residual <= tolerance * (1 - damping):
            transitions.free()
            normalized = (col("score") / total_score).alias("score")
            return checkpoint.rows.filter("source.node IS NOT NULL").select(
                "source.node", normalized
            )
    raise ArithmeticError(f"the scores did not settle to within {tolerance}")


def _build_transition_matrix(
    nodes: DataFrame, edges: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Return transition probabilities (`chance`), routing all teleports through a virtual hub.

    The hub reduces all-to-all teleportation to two edges per node and preserves the other nodes'
    relative scores. Its self-loop of probability 0.25 stops the random walk from oscillating.
    Its id is null, so ids are wrapped in structs to make the joins null-safe.
    """
    hub = (
        f"struct(CAST(NULL AS {nodes.schema['node'].dataType.simpleString()}) AS node)"
    )
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    edge_transitions = edges.join(out_weights, "source").selectExpr(
        "struct(source AS node) AS source",
        "struct(target AS node) AS target",
        f"{damping}D * weight / total AS chance",
    )
    teleports = nodes.join(
        out_weights.withColumnRenamed("source", "node"), "node", "left"
    ).selectExpr(
        f"""stack(3, struct(node), {hub}, IF(total IS NULL, 1D, 1D - {damping}D),
                     {hub}, struct(node), 0.75D / {node_count},
                     {hub}, {hub}, 0.25D / {node_count}) AS (source, target, chance)"""
    )
    return edge_transitions.unionByName(teleports)


def _propagate_scores(scores: DataFrame, transitions: Lookup) -> DataFrame:
    edges = broadcast(transitions.rows) if transitions.is_small else transitions.rows
    contributions = scores.join(edges, "source").groupBy("target")
    return contributions.agg(expr("sum(score * chance)")).toDF("source", "score")


def _measure_convergence(scores: DataFrame, transitions: Lookup) -> tuple[float, float]:
    """Return the L1 change from one more iteration, and the total score excluding the hub."""
    next_scores = _propagate_scores(scores, transitions).withColumnRenamed(
        "score", "next_score"
    )
    metrics = [
        "sum(abs(next_score - score))",
        "sum(score) FILTER (WHERE source.node IS NOT NULL)",
    ]
    return tuple(scores.join(next_scores, "source").selectExpr(*metrics).first())
