"""A merge-on-read table of trip messages, where upsert cost scales with the batch size.

New rows are appended. Superseded rows are not rewritten; they are recorded in a tombstone table
and filtered out on read. A bucket is compacted only once its tombstone ratio exceeds a threshold.

Ranges of consecutive trip ids share a bucket, and files are sorted by id. When ids are assigned
sequentially, looking up the existing rows for a batch of recent trips scans very little data.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, pmod, shiftright

from kerbside.operators.joins import lookup
from kerbside.sources.store import TableStore, collect_partition_values

# A message can be rewritten in a later revision, so rows need a composite key.
_KEY_COLUMNS = ("message_id", "revision")
_MAX_SUPERSEDED_FRACTION = 0.1


def choose_layout(store: TableStore, run_bits: int = 20, buckets: int = 1024) -> Column:
    """Initialize a new store's bucket layout and return the bucket expression for ``trip_id``.

    Ranges of ``2 ** run_bits`` ids are bucketed round-robin. An existing store keeps its layout.
    """
    run_bits, buckets = store.notes.setdefault("trip_buckets", [run_bits, buckets])
    return pmod(shiftright("trip_id", run_bits), lit(buckets)).cast("int")


class MessageTable:
    """A merge-on-read table in a store. Each row has a ``trip_id`` and a unique ``message_id``."""

    def __init__(self, store: TableStore, name: str):
        self._store = store
        self._rows = name
        self._hidden = f"{name}_replaced"
        self._bucket = choose_layout(store)

    def read(
        self, buckets: Collection[int] | None = None, predicate: str = "true"
    ) -> DataFrame:
        """Return the active rows, each with the ``revision`` that wrote it."""
        rows, tombstones = (
            self._store.read(table, buckets).filter(predicate)
            for table in (self._rows, self._hidden)
        )
        return lookup(rows, tombstones.select(*_KEY_COLUMNS), _KEY_COLUMNS, "left_anti")

    def with_stored_rows(self, batch: DataFrame) -> DataFrame:
        """Union the batch, marked by a null ``revision``, with the active rows for its trips."""
        incoming = batch.withColumn("revision", lit(None).cast("int"))
        if not self._store.has(self._rows):
            return incoming
        pruning_aggs = (collect_set(self._bucket), F.min("trip_id"), F.max("trip_id"))
        buckets, min_trip_id, max_trip_id = batch.agg(*pruning_aggs).first()
        if not buckets:
            return incoming
        candidates = self.read(
            buckets, f"trip_id BETWEEN {min_trip_id} AND {max_trip_id}"
        )
        existing = lookup(
            candidates, batch.select("trip_id").distinct(), "trip_id", "left_semi"
        )
        return incoming.unionByName(existing, allowMissingColumns=True)

    def revise(
        self, new_rows: DataFrame, superseded: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Append new rows and tombstone superseded ones. Return both as written."""
        store = self._store
        store.notes["revision"] = revision = store.notes.get("revision", 0) + 1
        new_rows = new_rows.withColumn("revision", lit(revision))
        new_rows = store.append(self._rows, new_rows, self._bucket, order=["trip_id"])
        superseded = store.append(
            self._hidden, superseded, self._bucket, order=["trip_id"]
        )
        if to_compact := list(
            filter(self._is_worn, collect_partition_values(superseded, self._bucket))
        ):
            store.replace(
                self._rows,
                self.read(to_compact),
                self._bucket,
                to_compact,
                order=["trip_id"],
            )
            store.replace(self._hidden, superseded.limit(0), self._bucket, to_compact)
        return new_rows, superseded

    def _is_worn(self, bucket: int) -> bool:
        data_size, tombstone_size = (
            self._store.size(table, [bucket]) for table in (self._rows, self._hidden)
        )
        return tombstone_size > _MAX_SUPERSEDED_FRACTION * data_size
