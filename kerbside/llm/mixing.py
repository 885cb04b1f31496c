"""Mix sources to target weights by systematic sampling (Madow, 1949).

A source's documents are assigned consecutive intervals, each as long as its expected number of
copies. The intervals are shifted by one random offset, and a document is sampled once for every
integer in its interval. Its copy count is therefore its source's sampling rate, rounded up or down.

One copy more or less of a book can outweigh all the other documents of a source. Long documents
are therefore sampled first, and the rate for short ones compensates for the resulting error. Both
strata are sorted by size, so a source misses its target by less than one short document, unless
there are too few to compensate. Even then, the error is smaller than its largest document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from kerbside.llm.corpus import WHITESPACE, deterministic_rand, with_duplicate_index
from kerbside.operators.joins import lookup
from kerbside.operators.ranking import add_exclusive_prefix_sum
from kerbside.sources.scratch import ScratchTable, materialize

# Decimal sums are exact, so the sampling intervals stay contiguous regardless of partitioning.
_DECIMAL_TYPE = "decimal(18, 12)"
_DECIMAL_SUM_TYPE = "decimal(30, 12)"
# A document is long if its size exceeds this multiple of the mean size in its source.
_LONG_DOC_THRESHOLD = 2


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return each input row's id, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.

    Sizes are word counts of the full texts. ``share`` times the corpus size is allocated in
    proportion to the ``weight`` of each ``source`` in ``weights``. Each target is capped at
    ``max_copies`` times its source's size; the excess is redistributed to the others by weight.

    Null is treated as a regular source. A source with no positive weight or no words has a target
    of zero. A null or empty text has size zero and is sampled like other short texts. Rows with
    a duplicate or null id are separate documents, and ties in size are broken by a seeded hash.
    Empty input returns an empty result.
    """
    rows = _compute_doc_sizes(docs, id_column, text_column, source_column)
    plan = _build_plan(rows, weights, share, max_copies, seed)
    output_columns = ("source", "size", "source_size", "target", "copies")
    return plan.select(col("id").alias(id_column), *output_columns)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated ``copies`` times as set by ``plan_mix``."""
    rows = _compute_doc_sizes(docs, id_column, text_column, source_column)
    plan = _build_plan(rows, weights, share, max_copies, seed)
    sampled = materialize(plan.filter("copies > 0").select("id", "copy", "copies"))
    return (
        lookup(rows, sampled, ["id", "copy"], match_nulls=True)
        .select("row", explode(sequence(lit(1), "copies")))
        .select("row.*")
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Return each ``source`` with its ``source_size`` and ``target``.

    Targets are allocated by weighted water-filling. Each iteration caps the sources that have
    reached their limit and redistributes the remainder, until no more sources are capped.
    """
    valid_weights = weights.filter((col("weight") > 0) & (col("weight") < float("inf")))
    source_weights = valid_weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.join(
        source_weights.toDF("named", "weight"), expr("source <=> named"), "left"
    )
    sources = materialize(sources.drop("named").fillna({"weight": 0.0}))
    limit = col("source_size") * max_copies
    scale, prev_capped_count = 0.0, -1
    while True:
        is_capped = col("weight") * scale >= limit
        total_size, capped_count, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, limit).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            target = least(col("weight") * scale, limit).alias("target")
            return sources.select("source", "source_size", target)
        scale = (share * total_size - capped_size) / uncapped_weight
        prev_capped_count = capped_count


def _compute_doc_sizes(
    docs: DataFrame, id_column: str, text_column: str, source_column: str
) -> DataFrame:
    rows = docs.select(id_column, source_column, _word_count(text_column), struct("*"))
    return with_duplicate_index(
        rows.toDF("id", "source", "size", "row"), xxhash64(to_json("row"))
    )


def _build_plan(
    rows: DataFrame, weights: DataFrame, share: float, max_copies: int, seed: int
) -> DataFrame:
    if share < 0 or max_copies < 1:
        raise ValueError(
            "share must not be negative, and max_copies must be at least 1"
        )
    with ScratchTable(rows.drop("row")) as sizes:
        mean_sizes = sizes.groupBy(col("source").alias("named")).agg(
            avg("size").alias("mean")
        )
        sources = materialize(
            compute_source_targets(sizes, weights, share, max_copies)
            .join(mean_sizes, expr("source <=> named"))
            .withColumn("rate", zeroifnull(try_divide("target", "source_size")))
            .withColumn(
                "origin", deterministic_rand(seed, "source").cast(_DECIMAL_TYPE)
            )
            .drop("named")
        )
        docs = lookup(sizes, sources, "source", match_nulls=True)
        is_long = col("size") > _LONG_DOC_THRESHOLD * col("mean")
        long_plan = materialize(
            _systematic_sample(_with_expected_copies_long(docs.filter(is_long)), seed)
        )
        short_plan = _systematic_sample(
            _with_expected_copies_short(docs.filter(~is_long), long_plan, sizes), seed
        )
    return long_plan.unionByName(short_plan)


def _with_expected_copies_long(long_docs: DataFrame) -> DataFrame:
    """Add ``expected``: the source rate, rounded if other rows cannot offset the sampling error."""
    rate = col("rate")
    rounded_rate = F.round("rate")
    should_round = col("size") > F.abs(rate - rounded_rate) * col("source_size")
    return long_docs.withColumn(
        "expected", when(should_round, rounded_rate).otherwise(rate).cast(_DECIMAL_TYPE)
    )


def _with_expected_copies_short(
    short_docs: DataFrame, long_plan: DataFrame, profile: DataFrame
) -> DataFrame:
    """Add ``expected`` copies to meet the target, and shift ``origin`` past the long documents."""
    long_totals = long_plan.groupBy("source").agg(
        expr("sum(size) AS long_size"),
        expr("sum(size * copies) AS long_taken"),
        expr("sum(expected) AS long_stretch"),
    )
    required_rate = expr("try_divide(target - long_taken, source_size - long_size)")
    expected = least(
        greatest(coalesce(required_rate, "rate"), floor("rate")), ceil("rate")
    )
    return (
        lookup(
            short_docs,
            materialize(long_totals),
            "source",
            "left",
            match_nulls=True,
            profile=profile,
        )
        .withColumn("origin", col("origin") + zeroifnull("long_stretch"))
        .select(*short_docs.columns, expected.cast(_DECIMAL_TYPE).alias("expected"))
    )


def _systematic_sample(docs: DataFrame, seed: int) -> DataFrame:
    """Add ``copies``: the number of integers in each document's interval, offset by ``origin``."""
    sort_keys = ["size", deterministic_rand(seed, "id", "copy"), "id", "copy"]
    intervals = add_exclusive_prefix_sum(
        docs, ["source"], sort_keys, "expected", "before"
    )
    start = col("before").cast(_DECIMAL_SUM_TYPE) + col("origin")
    copies = floor(start + col("expected")) - floor(start)
    return intervals.withColumn("copies", copies.cast("int"))


def _word_count(text_column: str) -> Column:
    word_count = regexp_count(col(text_column), lit(f"[^{WHITESPACE}]+"))
    return coalesce(word_count, lit(0)).cast("bigint")
