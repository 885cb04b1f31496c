"""PageRank and personalized PageRank on the trip graph, weighted by trip count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lit, when, zeroifnull

from kerbside.functions.literals import typed_literal
from kerbside.graph.adjacency import iterate, open_adjacency
from kerbside.graph.paths import VertexId, choose_source
from kerbside.graph.property_graph import PropertyGraph
from kerbside.operators.joins import lookup
from kerbside.operators.ranking import descending_order, top_k
from kerbside.operators.sizes import fits_strict_broadcast
from kerbside.sources.scratch import materialize

# The random walk's restart probability, and the rank delta at or below which a vertex is inactive.
RESET_PROBABILITY = 0.17
CONVERGENCE_THRESHOLD = 0.01


def pagerank(
    graph: PropertyGraph,
    reset: float = RESET_PROBABILITY,
    threshold: float = CONVERGENCE_THRESHOLD,
) -> DataFrame:
    """Return each vertex's ``id`` and ``pagerank``, normalised to sum to the vertex count.

    Ranks are initialised to ``reset``. In each step, a vertex whose last rank delta exceeds
    ``threshold`` distributes ``1 - reset`` of it across its outgoing edges. Dangling vertices
    propagate nothing. The threshold is part of the definition: lowering it changes the ranks.
    """
    gains = _compute_rank_gains(graph.links(), [], reset, threshold)
    (total_gain,) = gains.agg(F.sum("gain")).first()
    scale = _normalisation_factor(graph.vertex_ids().count(), total_gain or 0.0, reset)
    return graph.per_vertex(gains).select("id", _pagerank_expr(reset, lit(scale)))


def pagerank_by_period(
    graph: PropertyGraph,
    period_col: str,
    reset: float = RESET_PROBABILITY,
    threshold: float = CONVERGENCE_THRESHOLD,
) -> DataFrame:
    """Compute every vertex's ``pagerank`` for each value of the string edge column ``period_col``.

    All periods are computed in a single loop. Edges with a null period are excluded. One total per
    period is collected to the driver, so the column must have low cardinality, e.g. calendar months.
    """
    vertex_ids = graph.vertex_ids()
    links = graph.links(by=[period_col]).filter(isnotnull(period_col))
    gains = _compute_rank_gains(links, [period_col], reset, threshold)
    vertex_count = vertex_ids.count()
    period_totals = gains.groupBy(period_col).agg(F.sum("gain")).collect()
    scale_by_period = {
        period: _normalisation_factor(vertex_count, total_gain, reset)
        for period, total_gain in period_totals
    }
    exploded_scales = explode(typed_literal(scale_by_period, "map<string, double>"))
    return (
        vertex_ids.select("id", exploded_scales.alias(period_col, "scale"))
        .join(gains, [period_col, "id"], "left")
        .select(period_col, "id", _pagerank_expr(reset, col("scale")))
    )


def top_ranked(ranks: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` vertices by rank rounded to six decimals, breaking ties by smallest id."""
    return top_k(ranks, descending_order(F.round("pagerank", 6), "id"), k)


def personalized_pagerank(
    graph: PropertyGraph,
    source: VertexId = None,
    reset: float = RESET_PROBABILITY,
    steps: int = 20,
) -> DataFrame:
    """Return each vertex's ``score`` for a random walk that restarts at ``source``.

    The source defaults to the busiest origin. In each step, a vertex returns ``reset`` of its score
    to the source and distributes the rest across its edges. Dangling vertices return all of it.
    """
    _validate_reset_probability(reset)
    vertex_ids = graph.vertex_ids()
    links = materialize(graph.links())
    source_id = lit(choose_source(graph, links, source)).cast(
        links.schema["dst"].dataType
    )
    non_dangling_vertices = links.select("src").distinct()
    dangling_vertices = vertex_ids.toDF("src").join(
        non_dangling_vertices.hint("merge"), "src", "left_anti"
    )
    restart_edges = dangling_vertices.withColumns(
        {"dst": source_id, "share": lit(1 - reset)}
    )
    # Scores sum to 1, so the total restart mass is always exactly `reset`.
    restart_mass = when(col("id") == source_id, reset).otherwise(0.0)
    score = (zeroifnull("received") + restart_mass).alias("score")

    with open_adjacency(
        _compute_transition_weights(links, [], reset).unionByName(restart_edges)
    ) as adjacency:

        def update_scores(state: DataFrame) -> DataFrame:
            contributions = adjacency.gather(
                adjacency.spread(state), "sum(score * share) AS received"
            )
            return contributions.select("id", score)

        initial_state = (
            adjacency.vertices()
            .filter(col("id") == source_id)
            .withColumn("score", lit(1.0))
        )
        scores = iterate(initial_state, update_scores, steps=steps).read(
            vertex_ids.sparkSession
        )
    return graph.per_vertex(scores).fillna({"score": 0.0})


def _compute_rank_gains(
    links: DataFrame, scope: Sequence[str], reset: float, threshold: float
) -> DataFrame:
    """Compute the rank that each non-isolated vertex accumulates on top of its initial rank."""
    _validate_reset_probability(reset)
    if not threshold > 0:
        raise ValueError("threshold must be positive, or the ranks never settle")
    is_active = f"delta > double({threshold!r})"

    with open_adjacency(
        _compute_transition_weights(materialize(links), scope, reset), scope
    ) as adjacency:

        def propagate_deltas(state: DataFrame) -> DataFrame:
            return adjacency.gather(
                adjacency.spread(state).filter(f"own OR {is_active}"),
                "sum(if(own, gain, delta * share)) AS gain",
                "sum(delta * share) AS delta",
            )

        initial_state = adjacency.vertices().withColumns(
            {"gain": lit(0.0), "delta": lit(reset)}
        )
        converged_state = iterate(initial_state, propagate_deltas, while_any=is_active)
    return converged_state.read(links.sparkSession).drop("delta")


def _compute_transition_weights(
    links: DataFrame, scope: Sequence[str], reset: float
) -> DataFrame:
    """Return each link with its damped transition probability as ``share``."""
    src_keys = [*scope, "src"]
    out_degrees = links.groupBy(*src_keys).agg(F.sum("trip_count").alias("leaving"))
    weight = (1 - reset) * col("trip_count") / col("leaving")
    links_with_degree = lookup(
        links, out_degrees, src_keys, broadcast=fits_strict_broadcast(out_degrees)
    )
    return links_with_degree.select(*src_keys, "dst", weight.alias("share"))


def _normalisation_factor(vertex_count: int, total_gain: float, reset: float) -> float:
    return 1 / (reset + total_gain / max(vertex_count, 1))


def _pagerank_expr(reset: float, scale: Column) -> Column:
    return ((reset + zeroifnull("gain")) * scale).alias("pagerank")


def _validate_reset_probability(reset: float) -> None:
    if not 0 < reset < 1:
        raise ValueError("reset must lie strictly between 0 and 1")
