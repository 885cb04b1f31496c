"""Link prediction: the new destinations each location is most likely to send trips to.

Locations lie in overlapping neighborhoods, so a new destination is usually a two-hop neighbor. A
candidate's score is the probability that a short random walk over the undirected graph of past
trips ends there, plus a small teleport term for the destination's overall popularity.

Every edge contributes, but enumerating all walks through a hub is quadratic in its degree. The most
probable walks are therefore expanded first, giving a lower bound on each source's top-k scores. The
rest are deferred, and expanded only to destinations whose upper bound reaches that threshold.

Walks far outnumber edges. They are shuffled once, by source, as integer arrays, and the task that
aggregates them emits only the routes that can still rank in the top k.
"""

import math
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    log2,
    nth_value,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from kerbside.functions.calendar import to_epoch_seconds, to_utc_date
from kerbside.graph.property_graph import (
    ENDPOINT_COLUMNS,
    PropertyGraph,
    add_reverse_edges,
)
from kerbside.operators.joins import lookup
from kerbside.operators.ranking import (
    descending_order,
    add_global_row_number,
    top_n_per_group,
)
from kerbside.session import derive_session, min_task_rows
from kerbside.sources.scratch import ScratchTable, materialize

# Weights of a one-step walk and a teleport to a popular location, relative to a two-step walk.
_ONE_STEP_WEIGHT = 0.1
_TELEPORT_WEIGHT = 0.3
_DESTINATIONS_PER_ROW = 1000
# Keeps an upper bound valid regardless of floating-point summation order.
_BOUND_MARGIN = 1 + 1e-13
# Sums that differ by more than this cannot round to the same score.
_ROUNDING_TOLERANCE = 2e-12
_NEIGHBORS_PER_SHARD = 5000
_STEPS_PER_TASK = 100_000
# Joining a step to its onward arrays greatly increases its size, so input partitions must be small.
_WALK_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}
# A batch of walks holds these arrays. Each walk's probability is ``chance * trips / total``.
_STEP_ARRAY_COLUMNS = ("dst", "trips", "origins")
_WALK_COLUMNS = ("src", "parts", "driven", "chance", "total", *_STEP_ARRAY_COLUMNS)


def predict_new_routes(
    history: DataFrame, location_ids: DataFrame, k: int = 10, num_neighbors: int = 16
) -> DataFrame:
    """Return the ``k`` most likely new destinations for each ``src`` in ``history``.

    ``history`` has one row per directed pair, with its ``trip_count``. The result has ``src``,
    ``prediction_rank``, ``dst`` and ``score``. Walks to each location's top ``num_neighbors``
    neighbors are expanded first; this setting affects how the work is split, never the result.
    """
    spark = history.sparkSession
    teleport_score = _TELEPORT_WEIGHT * (col("origins") / max(history.count(), 1))
    popularity = _rank_by_popularity(history, location_ids)
    sources, steps = _build_walk_steps(history, popularity)
    first_steps = steps.filter("is_source").withColumn(
        "chance", col("trips") / col("total")
    )
    first_steps = first_steps.drop("trips", "total", "origins")
    top_steps, tail_steps = _split_onward_steps(steps, teleport_score, num_neighbors)

    # Defer a walk only at a location of higher degree than its source, so no source defers many.
    tail_size = col("via_partners") - num_neighbors
    deferred = materialize(
        first_steps.filter(tail_size > col("partners")).select("src", "via", "chance")
    )
    walks = [
        _two_step_walks(first_steps, top_steps),
        _two_step_walks(
            first_steps.filter(tail_size.between(1, col("partners"))),
            _chunk_steps(tail_steps),
        ),
        _one_step_walks(first_steps),
        _teleport_candidates(sources, popularity, k),
    ]
    sources = _add_deferred_walk_bounds(sources, deferred, tail_steps)
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(steps.count() / _STEPS_PER_TASK),
    )
    reached = _aggregate_reached_routes(walks, sources, num_partitions).withColumn(
        "jump", teleport_score
    )
    initial_candidates = ScratchTable(_select_top_k_candidates(reached, k)).read(spark)
    deferred_candidates = materialize(
        _exclude_existing_routes(
            _find_deferred_candidates(
                initial_candidates, sources, deferred, tail_steps, k
            ),
            history,
        )
    )

    candidates = initial_candidates.select(*ENDPOINT_COLUMNS, "jump", "chance").union(
        deferred_candidates.select(*ENDPOINT_COLUMNS, "jump", lit(0.0))
    )
    scored = _score_routes(_add_deferred_walks(candidates, deferred, tail_steps))
    rank = row_number().over(
        Window.partitionBy("src").orderBy(*descending_order("score", "dst"))
    )
    ranked = scored.select("src", rank.alias("prediction_rank"), "dst", "score")
    return ranked.filter(col("prediction_rank") <= k)


def backtest_route_predictions(graph: PropertyGraph, cutoff: date) -> DataFrame:
    """Predict from the trips before ``cutoff`` and flag whether each route was ``driven_later``."""
    is_holdout = to_utc_date(to_epoch_seconds(graph.edges, "pickup_at")) >= cutoff
    labeled_edges = graph.edges.filter(
        "src != dst AND pickup_at IS NOT NULL"
    ).withColumn("later", is_holdout)
    links = materialize(
        PropertyGraph(graph.vertices, labeled_edges).links(by=["later"])
    )
    predictions = predict_new_routes(
        links.filter("NOT later").drop("later"), graph.vertex_ids()
    )
    outcomes = predictions.join(links.filter("later"), list(ENDPOINT_COLUMNS), "left")
    return outcomes.select(
        *predictions.columns, isnotnull("later").alias("driven_later")
    )


def _build_walk_steps(
    history: DataFrame, popularity: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the sources and every step from ``src`` to ``via``, with counts for both endpoints.

    The destinations of a high-degree source are split into ``parts`` shards.
    """
    spark = history.sparkSession
    edges = add_reverse_edges(history).groupBy("src", col("dst").alias("via"))
    edges = edges.agg(
        F.sum("trip_count").alias("trips"), F.max("forward").alias("driven")
    )
    edges = materialize(edges)
    vertex_stats = edges.groupBy("src").agg(
        F.sum("trips").alias("total"),
        count("*").alias("partners"),
        count_if("driven").alias("routes"),
    )
    vertex_stats = materialize(
        vertex_stats.join(popularity.selectExpr("dst AS src", "origins"), "src", "left")
    )
    count_columns = ("total", "partners", "origins")
    steps = lookup(
        edges,
        vertex_stats.selectExpr("src", *count_columns, "routes > 0 AS is_source"),
        "src",
    )
    via_stats = vertex_stats.selectExpr(
        "src AS via", *(f"{name} AS via_{name}" for name in count_columns)
    )
    steps = ScratchTable(lookup(steps, via_stats, "via", profile=edges))
    steps = steps.read(derive_session(spark, _WALK_SETTINGS))
    num_shards = ceil(col("partners") / min(_NEIGHBORS_PER_SHARD, min_task_rows(spark)))
    return vertex_stats.filter("routes > 0").withColumn(
        "parts", num_shards
    ), steps.withColumn("parts", num_shards)


def _split_onward_steps(
    steps: DataFrame, teleport_score: Column, num_neighbors: int
) -> tuple[DataFrame, DataFrame]:
    """Return each location's top steps as arrays, and the rest bucketed by score into ``band``."""
    via_columns = ("via", "via_total", "via_partners")
    transition_prob = col("trips") / col("via_total")
    onward_steps = steps.filter("origins IS NOT NULL").selectExpr(
        *via_columns, "src AS dst", *_STEP_ARRAY_COLUMNS[1:]
    )
    sort_key = struct(
        (-(transition_prob + teleport_score)).alias("unlikeliness"), "dst"
    )
    top_steps = top_n_per_group(
        onward_steps,
        ["via"],
        descending_order(transition_prob + teleport_score, "dst"),
        num_neighbors,
    )
    top_steps = _group_steps_into_arrays(
        top_steps, via_columns, F.max(sort_key).alias("last")
    )

    has_tail = col("via_partners") > num_neighbors
    cutoffs = top_steps.filter(has_tail).select("via", "last")
    tail_steps = lookup(onward_steps.filter(has_tail), cutoffs, "via", "left")
    tail_steps = tail_steps.filter(isnull("last") | (sort_key > col("last"))).drop(
        "last"
    )
    tail_steps = tail_steps.withColumns(
        {"next_chance": transition_prob, "jump": teleport_score}
    )
    band = xxhash64(*(floor(2 * log2(name)) for name in ("next_chance", "jump")))
    return top_steps, materialize(tail_steps.withColumn("band", band))


def _group_steps_into_arrays(
    steps: DataFrame, keys: tuple[str, ...], *aggregations: Column
) -> DataFrame:
    """Materialize one row per key, with its steps as arrays, most popular destination first."""
    step = struct("origins", bitwise_not("dst"), "dst", "trips")
    sorted_steps = sort_array(collect_list(step), asc=False)
    grouped = steps.groupBy(*keys).agg(sorted_steps.alias("steps"), *aggregations)
    arrays = {name: col("steps")[name] for name in _STEP_ARRAY_COLUMNS}
    return materialize(grouped.withColumns(arrays).drop("steps"))


def _chunk_steps(tail_steps: DataFrame) -> DataFrame:
    chunk_id = pmod(xxhash64("dst"), ceil(col("via_partners") / _DESTINATIONS_PER_ROW))
    return _group_steps_into_arrays(
        tail_steps.withColumn("page", chunk_id), ("via", "via_total", "page")
    )


def _two_step_walks(first_steps: DataFrame, adjacency_lists: DataFrame) -> DataFrame:
    """Return the two-step walks, batched into one row per first step and adjacency list."""
    adjacency_lists = adjacency_lists.selectExpr(
        "via", "via_total AS total", *_STEP_ARRAY_COLUMNS
    )
    return lookup(first_steps, adjacency_lists, "via").withColumn("driven", lit(False))


def _one_step_walks(first_steps: DataFrame) -> DataFrame:
    """Return the one-step walks, whose ``driven`` flag also identifies existing routes."""
    return first_steps.withColumns(
        {
            "chance": _ONE_STEP_WEIGHT * col("chance"),
            "total": lit(1),
            "dst": array("via"),
            "trips": array(lit(1)),
            "origins": array("via_origins"),
        }
    )


def _teleport_candidates(
    sources: DataFrame, popularity: DataFrame, k: int
) -> DataFrame:
    """Return enough popular locations per source to cover the top ``k`` that no walk reaches."""
    sources = sources.select("src", "parts", (col("routes") + k + 1).alias("places"))
    (max_rank,) = sources.agg(F.max("places")).first()
    chunks = popularity.filter(col("place") <= (max_rank or 0)).selectExpr(
        "*", "0L AS trips", f"place - (place - 1) % {_DESTINATIONS_PER_ROW} AS first"
    )
    required_chunks = sources.selectExpr(
        "*", f"explode(sequence(1L, places, {_DESTINATIONS_PER_ROW})) AS first"
    )
    length = expr(f"int(least(places - first + 1, {_DESTINATIONS_PER_ROW}))")
    return (
        lookup(required_chunks, _group_steps_into_arrays(chunks, ("first",)), "first")
        .withColumns({name: F.slice(name, 1, length) for name in _STEP_ARRAY_COLUMNS})
        .selectExpr("*", "false AS driven", "0D AS chance", "1L AS total")
    )


def _add_deferred_walk_bounds(
    sources: DataFrame, deferred: DataFrame, tail_steps: DataFrame
) -> DataFrame:
    """Add the deferred walks' total ``weight`` and an upper bound on any destination's ``gain``."""
    max_probs = materialize(
        tail_steps.groupBy("via").agg(F.max("next_chance").alias("top"))
    )
    aggregations = map(expr, ("sum(chance) AS weight", "sum(chance * top) AS gain"))
    bounds = lookup(deferred, max_probs, "via").groupBy("src").agg(*aggregations)
    return materialize(sources.select("src", "parts").join(bounds, "src", "left"))


def _aggregate_reached_routes(
    walks: list[DataFrame], sources: DataFrame, num_partitions: int
) -> DataFrame:
    """Sum walk probabilities for each new route, partitioned by ``src`` and ``part``."""
    batches = (
        reduce(DataFrame.union, (df.select(*_WALK_COLUMNS) for df in walks))
        .selectExpr("*", "if(parts = 1, size(dst), 1) AS length")
        .selectExpr("*", "explode(sequence(1, size(dst), length)) AS start")
        .withColumns(
            {
                name: F.slice(name, col("start"), col("length"))
                for name in _STEP_ARRAY_COLUMNS
            }
        )
        .withColumn("part", expr("pmod(xxhash64(dst[0]), parts)"))
        .repartition(num_partitions, "src", "part")
    )
    exploded = batches.select("*", posexplode("dst").alias("index", "end"))
    routes = exploded.groupBy("src", "part", col("end").alias("dst")).agg(
        expr("sum(chance * (trips[index] / total)) AS chance"),
        expr("max(origins[index]) AS origins"),
        F.max("driven").alias("driven"),
    )
    gains = sources.selectExpr(
        "src", "parts", "gain", "explode(sequence(0L, parts - 1)) AS part"
    )
    gains = gains.repartition(num_partitions, "src", "part").hint("shuffle_hash")
    new_routes = routes.filter("NOT driven AND src != dst AND origins IS NOT NULL")
    return new_routes.join(gains, ["src", "part"])


def _select_top_k_candidates(reached: DataFrame, k: int) -> DataFrame:
    """Keep each shard's current top ``k`` routes, plus any that ``gain`` could move among them."""
    shard_window = Window.partitionBy("src", "part")
    running_window = shard_window.orderBy(*descending_order("unrounded", "dst"))
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    max_prob = col("chance") + zeroifnull("gain")
    threshold = F.min(when(col("leads"), _ranking_key(_score(col("chance")))))
    return (
        reached.withColumn("unrounded", col("chance") + col("jump"))
        .withColumns(
            {
                "leads": row_number().over(running_window) <= k,
                "least": nth_value("unrounded", max(k, 1)).over(running_window),
            }
        )
        .filter(col("leads") | _can_reach_score(max_prob, col("least")))
        .withColumn("bar", threshold.over(shard_window))
        .filter(_can_rank_in_top_k(max_prob))
        .select(*ENDPOINT_COLUMNS, "jump", "chance", "leads", "parts")
    )


def _find_deferred_candidates(
    initial_candidates: DataFrame,
    sources: DataFrame,
    deferred: DataFrame,
    tail_steps: DataFrame,
    k: int,
) -> DataFrame:
    """Return routes that could reach the top ``k`` on deferred walks alone, with their ``jump``.

    Such a route's probability is at most the ``weight`` of those walks times the probability of its
    likeliest last step. This bound prunes most of a hub's bands without expanding them.
    """
    shard_top_k = initial_candidates.filter("leads")
    sharded_scores = _score_routes(shard_top_k.filter("parts > 1"))
    top_routes = top_n_per_group(
        sharded_scores, ["src"], descending_order("score", "dst"), k
    )
    top_routes = top_routes.union(_score_routes(shard_top_k.filter("parts = 1")))
    thresholds = top_routes.groupBy("src").agg(
        F.min(_ranking_key(col("score"))).alias("bar")
    )
    thresholds = materialize(
        thresholds.join(sources.select("src", "weight").dropna(), "src")
    )

    max_exprs = (F.max(name).alias(name) for name in ("next_chance", "jump"))
    band_bounds = materialize(
        tail_steps.groupBy("via", "band").agg(*max_exprs, F.min("dst").alias("dst"))
    )
    can_qualify = _can_rank_in_top_k(col("weight") * col("next_chance"))
    deferred_thresholds = lookup(deferred.select("src", "via"), thresholds, "src")
    candidate_bands = lookup(
        deferred_thresholds, band_bounds, "via", profile=deferred
    ).filter(can_qualify)
    candidate_bands = materialize(
        candidate_bands.select("src", "via", "band", "weight", "bar")
    )
    band_steps = tail_steps.select("via", "band", "dst", "next_chance", "jump")
    candidates = lookup(candidate_bands, band_steps, ["via", "band"]).filter(
        can_qualify
    )
    return candidates.groupBy(*ENDPOINT_COLUMNS).agg(F.max("jump").alias("jump"))


def _add_deferred_walks(
    candidates: DataFrame, deferred: DataFrame, tail_steps: DataFrame
) -> DataFrame:
    """Add deferred walks to ``chance``, returning one row per route, partitioned by ``src``."""
    routes = lookup(candidates.select(*ENDPOINT_COLUMNS), deferred, "src")
    last_steps = tail_steps.select("via", "dst", "next_chance")
    walks = lookup(routes, last_steps, ["via", "dst"], profile=tail_steps)
    walks = walks.selectExpr(*ENDPOINT_COLUMNS, "via", "chance * next_chance AS chance")
    contributions = candidates.unionByName(walks, allowMissingColumns=True).repartition(
        "src"
    )
    teleport_score = F.max("jump").alias("jump")
    # Deduplicate, since a route can be both an initial and a deferred candidate.
    deduplicated = contributions.groupBy(*ENDPOINT_COLUMNS, "via").agg(
        F.max("chance").alias("chance"), teleport_score
    )
    return deduplicated.groupBy(*ENDPOINT_COLUMNS).agg(
        F.sum("chance").alias("chance"), teleport_score
    )


def _can_rank_in_top_k(max_prob: Column) -> Column:
    """Check whether ``dst``, given ``max_prob``, meets its source's top-k threshold ``bar``."""
    score = _score(max_prob * _BOUND_MARGIN)
    threshold = col("bar")
    meets_threshold = (score > threshold["score"]) | (
        (score == threshold["score"]) & (col("dst") <= threshold["dst"])
    )
    return _can_reach_score(max_prob, threshold["score"]) & meets_threshold


def _can_reach_score(prob: Column, score: Column) -> Column:
    """Return false only if ``prob`` cannot reach ``score``. Avoids rounding for most routes."""
    return prob + col("jump") + _ROUNDING_TOLERANCE >= score


def _ranking_key(score: Column) -> Column:
    """Build a sort key that is greater for higher-ranked routes."""
    return struct(score.alias("score"), bitwise_not("dst").alias("precedence"), "dst")


def _score(prob: Column) -> Column:
    # Round so that floating-point summation order does not break ties.
    return F.round(prob + col("jump"), 12)


def _score_routes(routes: DataFrame) -> DataFrame:
    return routes.select(*ENDPOINT_COLUMNS, _score(col("chance")).alias("score"))


def _exclude_existing_routes(routes: DataFrame, history: DataFrame) -> DataFrame:
    return routes.filter("src != dst").join(
        history, list(ENDPOINT_COLUMNS), "left_anti"
    )


def _rank_by_popularity(history: DataFrame, location_ids: DataFrame) -> DataFrame:
    """Return every location as ``dst``, with its in-degree (``origins``) and rank (``place``)."""
    route_counts = location_ids.toDF("dst").join(
        history.groupBy("dst").count(), "dst", "left"
    )
    in_degrees = route_counts.select("dst", zeroifnull("count").alias("origins"))
    return add_global_row_number(
        in_degrees, descending_order("origins", "dst"), "place"
    )
