import math
import re
from collections import Counter
from itertools import product

import pytest

from kerbside.llm import queries
from kerbside.llm.mixing import mix_sources, plan_mix, compute_source_targets
from kerbside.sources.tables import read_table
from tests.llm.corpora import EDGE_CASE_DOCS, documents
from tests.support import assert_rows_equal, collect_rows, table


def weights(spark, **source_weights):
    return table(spark, source_weights.items(), "source string, weight double")


def test_redistributes_excess_until_all_targets_are_within_cap(spark):
    sizes = [
        ("a", 10),
        ("b", 100),
        ("c", 390),
        ("d", 500),
        ("empty", 0),
        ("unnamed", 0),
    ]
    sizes = table(spark, sizes, "source string, size bigint")
    weights_df = weights(spark, a=3, b=2, c=1, d=1, empty=5)
    targets = dict(
        collect_rows(
            compute_source_targets(sizes, weights_df, 1.0, 3).drop("source_size")
        )
    )
    assert targets == pytest.approx(dict(a=30, b=300, c=335, d=335, empty=0, unnamed=0))
    capped_df = compute_source_targets(sizes, weights_df, 10.0, 3)
    assert capped_df.where("target != 3 * source_size").isEmpty()


def test_source_mix_is_within_one_document_of_each_target(spark, data_dir):
    mix_pdf = queries.source_mix(spark, data_dir).toPandas()
    docs = collect_rows(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    sizes = {
        doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", text)) for doc_id, text in docs
    }
    assert dict(zip(mix_pdf.doc_id, mix_pdf["size"])) == sizes
    targets = mix_pdf.groupby("source").target.first()
    assert targets.sum() == pytest.approx(sum(sizes.values()))
    base_target = targets.iloc[0]
    for index, (_, group) in enumerate(mix_pdf.groupby("source")):
        target = group.target.iloc[0]
        size = group["size"].sum()
        assert target == pytest.approx(min(base_target * (index % 3 + 1), 3 * size))
        assert set(group.source_size) == {size}
        assert abs(group.taken.sum() - target) < group["size"].max()
        assert set(group.copies) <= {
            math.floor(target / size),
            math.ceil(target / size),
        }


def test_plan_for_skewed_sources_is_independent_of_partitioning(spark, spark_at_scale):
    rows = [(n, "two words", "en", "small" if n < 100 else "hot") for n in range(1000)]

    def collect_plan(session, num_partitions, seed):
        docs_df = documents(session, rows).repartition(num_partitions)
        return sorted(
            collect_rows(plan_mix(docs_df, weights(session, small=1, hot=3), seed=seed))
        )

    baseline = collect_plan(spark_at_scale, 7, seed=1)
    copies = [row[-1] for row in baseline]
    assert (sum(copies[:100]), sum(copies[100:])) == (250, 750)
    assert collect_plan(spark, 1, seed=1) == baseline != collect_plan(spark, 1, seed=2)


def make_weighted_sources(spark, sizes, num_sources):
    """Return documents and equal weights for `num_sources` sources with the given document sizes."""
    specs = enumerate(product(range(num_sources), sizes))
    docs_df = documents(
        spark, [(n, "a " * size, "en", str(source)) for n, (source, size) in specs]
    )
    return docs_df, weights(spark, **{str(source): 1 for source in range(num_sources)})


@pytest.mark.parametrize("share", [0.2, 1.5, 2.9])
def test_sample_stays_close_to_target_with_skewed_document_sizes(spark_at_scale, share):
    sizes = [1500, 400, 400, 0, *range(5, 15), *[10] * 300]
    plan = plan_mix(
        *make_weighted_sources(spark_at_scale, sizes, 12), share=share
    ).toPandas()
    sampled_sizes = (plan["size"] * plan.copies).groupby(plan.source).sum()
    assert (sampled_sizes - share * sum(sizes)).abs().max() < 15
    assert set(plan.copies) == {math.floor(share), math.ceil(share)}


def test_sampling_probability_is_independent_of_document_size(spark):
    plan = plan_mix(
        *make_weighted_sources(spark, [20, *[2] * 40], 400), share=0.3
    ).toPandas()
    assert plan.groupby("size").copies.mean().tolist() == pytest.approx(
        [0.3, 0.3], abs=0.06
    )


def test_replicates_edge_case_rows_according_to_plan(any_spark):
    docs_df = documents(any_spark, EDGE_CASE_DOCS)
    weights_df = queries.rotating_weights(docs_df)
    sorted_sources = ["Web", "blank", "books", "web", "é", None]
    assert_rows_equal(weights_df, zip(sorted_sources, [1, 2, 3, 1, 2, 3]))
    plan = plan_mix(docs_df, weights_df).collect()
    assert Counter(row.doc_id for row in plan) == Counter(
        row[0] for row in EDGE_CASE_DOCS
    )
    copies = {row.doc_id: row.copies for row in plan}
    assert (copies[5], copies[3], copies[1], copies[None]) == (0, 3, 3, 3)
    expected = [row for row in EDGE_CASE_DOCS for _ in range(copies[row[0]])]
    assert_rows_equal(mix_sources(docs_df, weights_df), documents(any_spark, expected))


def test_empty_table(spark):
    assert mix_sources(documents(spark, []), weights(spark, web=1)).count() == 0
