"""Backlog processing in separately committed runs, so that a failure loses at most one run."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import percentile_approx, zeroifnull

from kerbside.functions.calendar import to_epoch_seconds
from kerbside.sources.store import TableStore


def process_backlog(
    store: TableStore,
    backlog: DataFrame,
    arrival_col: str,
    process_batch: Callable[[TableStore, DataFrame], object],
    runs: int = 2,
) -> TableStore:
    """Process ``backlog`` in roughly equal runs, oldest ``arrival_col`` first, committing each."""
    if runs < 1:
        raise ValueError("runs must be at least 1")
    arrival_seconds = zeroifnull(to_epoch_seconds(backlog, arrival_col))
    boundaries = []
    if runs > 1:
        percentiles = [run / runs for run in range(1, runs)]
        boundaries = (
            backlog.agg(percentile_approx(arrival_seconds, percentiles)).first()[0]
            or []
        )
    for start, end in pairwise([float("-inf"), *boundaries, float("inf")]):
        process_batch(
            store, backlog.filter((arrival_seconds >= start) & (arrival_seconds < end))
        )
        store.commit()
    return store
