"""PageRank on a partner graph, with a guaranteed error bound.

Isolated nodes distribute their score uniformly, which only rescales the solution of

    weight = 1 + damping * sum over partners of (their weight / their number of partners).

Isolated nodes have weight 1 and the others average 1 / (1 - damping), so the normalization constant
is known in advance. Equivalent nodes have equal weights, so there is one unknown per class.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.operators.joins import lookup_join
from hitparade.operators.partners import PartnerGraph
from hitparade.sources.scratch import materialize

_ITERATIONS_PER_CHECK = 6

# Far more than any graph needs: at the default damping, each iteration nearly halves the error.
_MAX_ITERATIONS = 400


def pagerank(
    graph: PartnerGraph, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return each ``node`` and its ``score``, within a relative ``tolerance``. Scores sum to 1."""
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie between 0 and 1, not at {damping}")
    is_linked = F.col("n_partners") > 0
    node_metrics = is_linked.cast("int"), (~is_linked).cast("int"), F.col("n_partners")
    totals = (F.zeroifnull(F.sum(metric * F.col("n_twins"))) for metric in node_metrics)
    n_linked, n_isolated, total_degree = graph.classes.agg(*totals).first()
    linked_weight = n_linked / (1 - damping)
    linked = graph.classes.where(is_linked)

    # Contributions are aggregated by an intermediate key, ``pool``. Each group has a pool with a
    # negative ID, read by the classes that have it as their home group. Each class also has a pool,
    # read by itself and by the classes that have it as an external partner.
    self_edges = linked.select("id", F.col("id").alias("pool"))
    send_edges = self_edges.union(graph.members.select("id", -1 - F.col("group")))
    receive_edges = self_edges.union(linked.select("id", -1 - F.col("home"))).union(
        graph.outside
    )

    # The initial weights have the correct total and assume an equal contribution along every edge.
    initial_weight = 1 + F.col("n_partners") * (
        damping * linked_weight / (total_degree or 1)
    )
    initial_state = linked.withColumns(
        {"weight": initial_weight, "previous": F.lit(0.0)}
    )
    weights = _solve(
        initial_state,
        materialize(send_edges, "gives"),
        materialize(receive_edges, "takes"),
        damping,
        tolerance,
    )
    score = F.coalesce("weight", F.lit(1.0)) / (n_isolated + linked_weight)
    return graph.per_node(weights).select("node", score.alias("score"))


def _solve(
    state: DataFrame,
    send_edges: DataFrame,
    receive_edges: DataFrame,
    damping: float,
    tolerance: float,
) -> DataFrame:
    """Iterate until the weights converge.

    The graph is undirected, so the system's eigenvalues are real, and Chebyshev acceleration cuts
    the number of iterations to about a quarter.
    """
    relaxation = 1.0
    for iteration in range(1, _MAX_ITERATIONS + 1):
        state = _run_iteration(state, send_edges, receive_edges, damping, relaxation)
        relaxation = 1 / (1 - damping**2 * relaxation / (2 if iteration == 1 else 4))
        if iteration % _ITERATIONS_PER_CHECK == 0:
            state = materialize(state, "pagerank")
            if _has_converged(state, damping, tolerance):
                return state.select("id", F.col("previous").alias("weight"))
    raise ArithmeticError(
        f"PageRank did not get within {tolerance} in {_MAX_ITERATIONS} steps"
    )


def _has_converged(state: DataFrame, damping: float, tolerance: float) -> bool:
    """Return whether every ``previous`` weight is provably within a relative ``tolerance``.

    The system's inverse is non-negative, so if every absolute residual is at most
    a + b * n_partners, every error is at most a * weight + b * n_partners / (1 - damping).
    Each term is allotted just under half of the tolerance.
    """
    error_budget = tolerance / (2 + tolerance)
    n_partners = F.col("n_partners")
    residual_per_partner = F.max((F.abs("previous_miss") - error_budget) / n_partners)
    partners_per_weight = F.max(n_partners / F.greatest("previous", F.lit(1.0)))
    error_bound = F.zeroifnull(
        residual_per_partner * partners_per_weight / (1 - damping)
    )
    return state.agg(error_bound).first()[0] <= error_budget


def _run_iteration(
    state: DataFrame,
    send_edges: DataFrame,
    receive_edges: DataFrame,
    damping: float,
    relaxation: float,
) -> DataFrame:
    """Run one iteration, passing each class's state through its own pool to read ``state`` once."""
    state_aggs = [
        F.expr(f"max({name}) FILTER (WHERE id = pool) AS {name}")
        for name in ("n_twins", "n_partners", "weight", "previous")
    ]
    contribution = F.col("weight") / F.col("n_partners")
    pool_aggs = [F.sum(contribution * F.col("n_twins")).alias("sum"), *state_aggs]
    class_aggs = [F.sum("sum").alias("sum"), *state_aggs]
    pool_totals = (
        lookup_join(send_edges, state, "id", "inner").groupBy("pool").agg(*pool_aggs)
    )
    class_totals = (
        lookup_join(receive_edges, pool_totals, "pool", "inner")
        .groupBy("id")
        .agg(*class_aggs)
    )

    # Subtract the overcount: the whole class via its own pool, and the node via its home group.
    target = 1 + damping * (F.col("sum") - (F.col("n_twins") + 1) * contribution)
    return class_totals.select(
        "id",
        "n_twins",
        "n_partners",
        (F.col("previous") + relaxation * (target - F.col("previous"))).alias("weight"),
        F.col("weight").alias("previous"),
        (target - F.col("weight")).alias("previous_miss"),
    )
