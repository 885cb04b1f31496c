"""Cached, pre-partitioned edges for iterative algorithms that join them to vertex state."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from kerbside.operators.skew import HotKeys
from kerbside.session import (
    SHUFFLE_PARTITIONS,
    derive_session,
    min_task_rows,
    shuffle_partitions,
)
from kerbside.sources.scratch import ScratchTable

# Number of steps chained into one job before the lineage is truncated.
STEPS_PER_JOB = 7
_TARGET_EDGES_PER_TASK = 1_000_000
_MAX_EDGES_PER_TASK = 4_000_000
# A cluster that is still starting its executors under-reports the cores that will be available.
_MIN_CORES = 8
_ITERATION_SPARK_CONF = {
    # AQE would coalesce partitions and break co-partitioning with the edges.
    "spark.sql.adaptive.enabled": "false",
    # Lets identical steps in a job reuse one generated class.
    "spark.sql.codegen.useIdInClassName": "false",
}


class Adjacency:
    """Edges cached and partitioned by ``src``. Create instances with ``open_adjacency``.

    Each step joins the vertex state to the edges with ``spread`` and aggregates the result with
    ``gather``. The aggregated rows are co-partitioned with the edges, so a step costs one shuffle
    of pre-aggregated messages and the edges are never reshuffled.

    Every vertex has a self-loop, flagged ``own``, that carries its state forward. Each step thus
    references the previous state only once, and the query plan grows linearly with the steps.

    To mitigate skew, the outgoing edges of hot keys are salted across several tasks. Replicating
    their state to each shard costs a second shuffle, of the vertices only.
    """

    def __init__(
        self, edges: DataFrame, scope: Sequence[str], hot_keys: HotKeys | None
    ):
        self.spark = edges.sparkSession
        self._scope = list(scope)
        self._sender = [*scope, "src"]
        self._hubs = hot_keys
        self._keys = [*self._sender, "shard"] if hot_keys else self._sender
        if hot_keys:
            edges = edges.withColumn(
                "shard", hot_keys.one_shard(self._sender, F.hash("dst"))
            )
        self._edges = (
            edges.repartition(*self._keys).sortWithinPartitions("src").persist()
        )

    def close(self) -> None:
        """Unpersist the cached edges."""
        self._edges.unpersist()

    def vertices(self) -> DataFrame:
        """Return the scope columns and ``id`` of every vertex that has an edge."""
        return self._edges.filter("own").selectExpr(*self._scope, "src AS id")

    def spread(self, state: DataFrame) -> DataFrame:
        """Inner-join each edge to the ``state`` of its source vertex."""
        src_state = state.withColumnRenamed("id", "src")
        if self._hubs:
            src_state = src_state.withColumn(
                "shard", self._hubs.every_shard(self._sender)
            )
        return self._edges.join(src_state.hint("shuffle_hash"), self._keys)

    def gather(self, messages: DataFrame, *agg_exprs: str) -> DataFrame:
        """Aggregate ``messages`` by destination vertex with SQL expressions to get the next state."""
        grouped = messages.withColumnRenamed("dst", "id").groupBy(*self._scope, "id")
        return grouped.agg(*map(expr, agg_exprs))


@contextmanager
def open_adjacency(edges: DataFrame, scope: Sequence[str] = ()) -> Iterator[Adjacency]:
    """Partition and cache ``edges`` for iteration. ``scope`` columns identify independent graphs.

    Iteration runs in a separate session, with shuffle partitions sized to the graph.
    """
    spark = edges.sparkSession
    edge_table = ScratchTable(_add_self_loops(edges, scope))
    with edge_table:
        edge_count = edge_table.rows.count()
        num_partitions = _choose_num_partitions(spark, edge_count)
        stored_edges = edge_table.read(
            derive_session(
                spark,
                {SHUFFLE_PARTITIONS: str(num_partitions), **_ITERATION_SPARK_CONF},
            )
        )
        hot_keys = (
            HotKeys.find(stored_edges, [*scope, "src"], num_partitions)
            if edge_count > min_task_rows(spark)
            else None
        )
        with closing(Adjacency(stored_edges, scope, hot_keys)) as adjacency:
            yield adjacency


def iterate(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    *,
    steps: float = math.inf,
    while_any: str | None = None,
    shortcut: Callable[[ScratchTable], ScratchTable] | None = None,
) -> ScratchTable:
    """Apply ``step`` up to ``steps`` times, or until no row matches the SQL predicate ``while_any``.

    The predicate is only checked between jobs, so ``step`` must leave a converged state unchanged.
    From the second job on, ``shortcut`` may speed up convergence between jobs. Each job's result is
    checkpointed to shared storage, so losing an executor costs at most one job's work.
    """
    state_table = None
    for job_number in count(1):
        steps_in_job = min(steps, STEPS_PER_JOB)
        for _ in range(steps_in_job):
            state = step(state)
        steps -= steps_in_job
        state_table = (
            state_table.replace_with(state) if state_table else ScratchTable(state)
        )
        if steps == 0 or (while_any and state_table.rows.filter(while_any).isEmpty()):
            return state_table
        if shortcut and job_number > 1:
            state_table = shortcut(state_table)
        state = state_table.rows


def _choose_num_partitions(spark: SparkSession, edge_count: int) -> int:
    """Choose the partition count: one per core, adding waves only once tasks reach the target size.

    Every task in every step reports to the driver and can pre-aggregate only its own messages, so
    many small tasks increase both driver overhead and shuffle volume.
    """
    num_cores = max(spark.sparkContext.defaultParallelism, _MIN_CORES)
    num_waves = math.ceil(edge_count / (num_cores * _TARGET_EDGES_PER_TASK))
    partitions_at_min_size = math.ceil(edge_count / min_task_rows(spark))
    preferred_partitions = min(
        shuffle_partitions(spark), partitions_at_min_size + 1, num_cores * num_waves
    )
    return max(preferred_partitions, math.ceil(edge_count / _MAX_EDGES_PER_TASK), 1)


def _add_self_loops(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    endpoints = edges.selectExpr(*scope, "explode(array(src, dst)) AS src").distinct()
    self_loops = endpoints.selectExpr("*", "src AS dst", "true AS own")
    return edges.selectExpr("*", "false AS own").unionByName(
        self_loops, allowMissingColumns=True
    )
