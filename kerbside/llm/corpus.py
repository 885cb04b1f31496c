"""Document DataFrame transformations shared by several operators."""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)

from kerbside.graph.components import label_components
from kerbside.operators.joins import lookup
from kerbside.operators.ranking import add_group_row_number
from kerbside.operators.sizes import input_bytes
from kerbside.operators.skew import repartition_small_input
from kerbside.session import min_task_rows, shuffle_partitions
from kerbside.sources.scratch import materialize

WHITESPACE = " \t\n\x0b\x0c\r"
_RANDOM_BITS = 53


def sanitise_text(column: str) -> Column:
    """Make text safe to decode: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def deterministic_rand(seed: int, *keys: Column | str) -> Column:
    """Return a pseudorandom value in [0, 1) that depends only on the seed and the keys."""
    return (
        shiftrightunsigned(xxhash64(lit(seed), *keys), 64 - _RANDOM_BITS)
        / 2**_RANDOM_BITS
    )


def spread(docs: DataFrame, id_column: str) -> DataFrame:
    """Repartition an input smaller than one file split to parallelise expensive per-text work."""
    max_partition_bytes = (
        docs.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return (
        repartition_small_input(docs, id_column)
        if input_bytes(docs) < max_partition_bytes
        else docs
    )


def group_by_balanced_ranges(
    df: DataFrame, group_column: str, num_groups: int
) -> GroupedData:
    """Group by an integer column in [0, ``num_groups``), giving each partition an equal key range."""
    num_partitions = min(num_groups, shuffle_partitions(df.sparkSession))
    with_partition_id = df.withColumn(
        "task", expr(f"int(`{group_column}` * {num_partitions}L DIV {num_groups})")
    )
    return with_partition_id.repartitionById(num_partitions, "task").groupBy(
        "task", group_column
    )


def sample_ids(candidates: DataFrame, limit: int, seed: int) -> DataFrame:
    """Materialize a deterministic sample of up to ``limit`` rows of a narrow table with an ``id``.

    Prefilters to about ``2 * limit`` rows to bound the data sent to a single task.
    """
    random_key = deterministic_rand(seed, "id")
    prefiltered = candidates.filter(
        random_key * candidates.count() < 2 * limit
    ).distinct()
    return materialize(
        prefiltered.orderBy(random_key, *candidates.columns).limit(limit)
    )


def join_sample_texts(sample: DataFrame, texts: DataFrame) -> DataFrame:
    """Join ``text`` to the sampled ids, keeping the maximum text if an ``id`` has several."""
    return (
        lookup(texts, sample, "id")
        .groupBy(*sample.columns)
        .agg(F.max("text").alias("text"))
    )


def with_duplicate_index(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add ``copy``, a zero-based row number per ``id`` (including null), sorted by ``order_by``.

    Only rows with duplicate ids are shuffled, and detecting them scans only the ``id`` column.
    """
    duplicate_counts = materialize(df.groupBy("id").count().filter("count > 1"))
    max_count = duplicate_counts.agg(F.max("count")).first()[0]
    with_default_index = df.withColumn("copy", lit(0).cast("bigint"))
    if max_count is None:
        return with_default_index
    duplicate_rows = lookup(
        df, duplicate_counts.select("id"), "id", "left_semi", match_nulls=True
    )
    if max_count <= min_task_rows(df.sparkSession):
        row_number = F.row_number().over(Window.partitionBy("id").orderBy(*order_by))
        numbered = duplicate_rows.withColumn("copy", row_number)
    else:
        numbered = add_group_row_number(duplicate_rows, ["id"], order_by, "copy")
    unique_rows = lookup(
        with_default_index,
        duplicate_counts.select("id"),
        "id",
        "left_anti",
        match_nulls=True,
    )
    return unique_rows.unionByName(numbered.withColumn("copy", col("copy") - 1))


def with_component_ids(classes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_member`` in each connected component.

    ``classes`` has one row per set of identical items, with its own ``id`` and the smallest item
    id as ``first_member``. ``edges`` connects the class ids through ``src`` and ``dst``.
    """
    labelled = label_components(classes, edges)
    component_ids = (
        labelled.groupBy("label")
        .agg(F.min("first_member").alias("component_id"), count("*").alias("classes"))
        .filter("classes > 1")
        .drop("classes")
    )
    return (
        lookup(labelled, materialize(component_ids), "label", "left")
        .withColumn("component_id", coalesce("component_id", "first_member"))
        .drop("label")
    )
