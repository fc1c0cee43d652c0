"""Graph traversal to arbitrary depth, with support for cycles.

Each iteration doubles the path length and is checkpointed, so the number of iterations is logarithmic
in the depth and losing an executor costs at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.operators.skew import skew_aware_join
from cohortwatch.sources.workspace import checkpoint_compacted


def follow_chains(edges: DataFrame) -> DataFrame:
    """Resolve each chain in ``edges(node, target)`` to its terminal node. Nodes have at most one outgoing edge.

    Returns ``(node, end, steps)`` for each node with an outgoing edge. ``end`` is the first node reached
    that has none. If the chain enters a cycle, ``end`` is the smallest node in the cycle and ``steps``
    is null. Two nodes are therefore connected if and only if they share an end, or one is the other's end.
    """
    # ``between`` is the smallest node on the path from ``node`` to ``end``, excluding both endpoints.
    initial_exprs = [
        "node",
        "target AS end",
        "1L AS steps",
        "IF(false, node, NULL) AS between",
        "false AS arrived",
    ]
    active_paths = checkpoint_compacted(edges.selectExpr(*initial_exprs))
    resolved_paths = active_paths.limit(0)
    n_active = None
    while True:
        paths = checkpoint_compacted(
            _extend_paths(active_paths, active_paths.union(resolved_paths))
        )
        unresolved_paths = paths.where("NOT arrived")
        active_paths = unresolved_paths.select(*resolved_paths.columns)
        resolved_paths = resolved_paths.union(
            paths.where("arrived").select(*resolved_paths.columns)
        )
        prev_n_active = n_active
        n_active, n_unconverged = unresolved_paths.selectExpr(
            "count(*)", "count_if(NOT settled)"
        ).first()
        # While any acyclic chain is still active, each iteration resolves at least one node.
        if n_active == 0 or (n_active == prev_n_active and n_unconverged == 0):
            return resolved_paths.select("node", "end", "steps").union(
                unresolved_paths.selectExpr("node", "loop", "NULL")
            )


def _extend_paths(active_paths: DataFrame, all_paths: DataFrame) -> DataFrame:
    """Extend each active path with the path that starts at its end (pointer jumping).

    ``loop`` is the smallest node in the appended segment. ``settled`` is true if shifting the segment by
    one edge leaves that minimum unchanged. Once all paths are settled, every node has the same ``loop`` as its target.
    """
    next_paths = all_paths.toDF(
        "end", "next_end", "next_steps", "next_between", "next_arrived"
    )
    return skew_aware_join(active_paths, next_paths, "end", "left").selectExpr(
        "node",
        "coalesce(next_end, end) AS end",
        "steps + coalesce(next_steps, 0) AS steps",
        "least(between, end, next_between) AS between",
        "coalesce(next_arrived, true) AS arrived",
        "least(end, next_between) AS loop",
        "least(end, next_between) = least(next_between, next_end) AS settled",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected graph ``edges(a, b)`` with the smallest node in its component.

    Returns ``(node, component)``. Each iteration points every node at its smallest neighbour, if that is
    smaller than the node itself, and contracts the resulting trees to their roots, until no edges remain.
    """
    edges = checkpoint_compacted(
        edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    )
    nodes = edges.selectExpr("explode(array(a, b)) AS node").distinct()
    edges = edges.where("a < b")
    merges = edges.selectExpr("b AS node", "a AS end").limit(0)
    n_iterations = 0
    while not edges.isEmpty():
        roots = follow_chains(
            edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("target"))
        ).drop("steps")
        merges = merges.unionByName(roots)
        n_iterations = n_iterations + 1
        for endpoint in ("a", "b"):
            edges = _relabel(edges, endpoint, roots)
        edges = checkpoint_compacted(
            edges.where("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
    # A root can only be merged again in a later iteration, so a single iteration leaves no chains to resolve.
    roots = follow_chains(merges.toDF("node", "target")) if n_iterations > 1 else merges
    return _relabel(
        nodes.withColumn("component", F.col("node")), "component", roots
    ).select("node", "component")


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined_df = skew_aware_join(
        df, roots.selectExpr(f"node AS {column}", "end"), column, "left"
    )
    return joined_df.withColumn(column, F.coalesce("end", column)).drop("end")


def find_ancestors(edges: DataFrame) -> DataFrame:
    """Return the transitive closure of the hierarchy ``edges(node, parent)`` as ``(node, ancestor)`` pairs.

    Each node is its own ancestor, and null parents are ignored. Nodes in a cycle are all ancestors of each other.
    """
    pairs = edges.selectExpr(
        "node", "explode(array_distinct(array(node, parent))) AS ancestor"
    )
    pairs = checkpoint_compacted(pairs.where("ancestor IS NOT NULL"))
    n_pairs, prev_n_pairs = pairs.count(), None
    while n_pairs != prev_n_pairs:
        extended_pairs = skew_aware_join(
            pairs.toDF("node", "via"), pairs.toDF("via", "ancestor"), "via"
        ).drop("via")
        pairs = checkpoint_compacted(extended_pairs.distinct())
        n_pairs, prev_n_pairs = pairs.count(), n_pairs
    return pairs
