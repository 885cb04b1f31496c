import zlib

import numpy as np
import pytest

from kerbside.llm import quality, queries
from kerbside.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    make_docs_df,
    with_conflicting_columns,
)
from tests.support import collect_rows, table

NUM_STATISTICS = len(quality.STATISTICS)


def make_labels_df(spark, rows):
    return with_conflicting_columns(table(spark, rows, "doc_id bigint, quality int"))


def test_statistics_match_hand_computed_values(spark):
    actual = dict(
        collect_rows(
            quality.document_statistics(
                make_docs_df(spark, ["Go on.\nGo on.\n#1", None])
            )
        )
    )
    assert np.expm1(actual[0][:3]) == pytest.approx([5, 12 / 5, 5 / 3])
    expected_ratios = [
        2 / 16,
        1 / 16,
        4 / 16,
        2 / 16,
        1 / 16,
        2 / 5,
        1 / 4,
        1 / 3,
        1 / 3,
    ]
    assert np.sin(actual[0][3:]) ** 2 == pytest.approx(expected_ratios)
    assert actual[1] == [0] * NUM_STATISTICS


@pytest.mark.parametrize("line_words", [10, 150_000])
def test_counts_repetitions_more_than_one_megabyte_apart(spark, line_words):
    # Synthetic document: 1.3 MB of distinct words, repeated three times.
    num_words = 150_000
    words = [f"w{index:06}." for index in range(num_words)]
    lines = [
        " ".join(words[start : start + line_words])
        for start in range(0, num_words, line_words)
    ]
    ((_, actual),) = collect_rows(
        quality.document_statistics(make_docs_df(spark, ["\n".join(lines * 3)]))
    )
    assert np.expm1(actual[:3]) == pytest.approx(
        [3 * num_words, 8, line_words], rel=1e-9
    )
    expected_ratios = [2 / 3, 1 - num_words / (3 * num_words - 1), 2 / 3, 0]
    assert np.sin(actual[-4:]) ** 2 == pytest.approx(expected_ratios, rel=1e-9)


def test_scores_match_gaussian_posterior_when_classes_differ_only_in_variance(spark):
    rng = np.random.default_rng(0)
    poor = rng.normal(0, 2, (300, NUM_STATISTICS))
    good = rng.normal(0, 1, (500, NUM_STATISTICS))
    features = np.vstack([poor, good])
    stats_df = table(
        spark, enumerate(features.tolist()), "doc_id bigint, statistics array<double>"
    )
    labels_df = make_labels_df(spark, [(n, int(n >= 300)) for n in range(800)])
    repartitioned_df = stats_df.repartition(4)
    model = quality.fit_quality_model(
        repartitioned_df, labels_df, pooling=0, shrinkage=1e-9
    )

    def density(samples):
        covariance = np.cov(samples.T, bias=True)
        centred = features - samples.mean(axis=0)
        mahalanobis = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        return (
            (len(samples) + 1)
            * np.exp(-mahalanobis / 2)
            / np.linalg.det(covariance) ** 0.5
        )

    scores = model.score(features)
    assert scores == pytest.approx(
        density(good) / (density(good) + density(poor)), abs=1e-4
    )
    assert ((scores >= 0.5) == (np.arange(800) >= 300)).mean() > 0.93


def test_handles_edge_case_rows_and_single_example_classes(any_spark):
    stats_df = quality.document_statistics(documents(any_spark, EDGE_CASE_DOCS))
    labels_df = make_labels_df(
        any_spark, [(2, 1), (3, 1), (3, 0), (5, None), (None, 1), (6, 7), (99, 0)]
    )
    model = quality.fit_quality_model(stats_df, labels_df)
    scores = collect_rows(quality.score_quality(stats_df, model))
    assert len(scores) == len(EDGE_CASE_DOCS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [dict(scores)[doc_id] for doc_id in (1, 2, 3, 4)] == [1, 1, 0, 0]


@pytest.mark.parametrize(
    ("given", "score"), [([], 1 / 2), ([(0, 1)], 2 / 3), ([(0, 0)], 1 / 3)]
)
def test_scores_are_constant_when_a_class_is_missing(spark, given, score):
    stats_df = quality.document_statistics(make_docs_df(spark, ["Some words.", "$$$"]))
    model = quality.fit_quality_model(stats_df, make_labels_df(spark, given))
    scores = dict(collect_rows(quality.score_quality(stats_df, model)))
    assert scores == pytest.approx({0: score, 1: score})


def test_empty_table(spark):
    stats_df = quality.document_statistics(documents(spark, []))
    model = quality.fit_quality_model(stats_df, make_labels_df(spark, []))
    assert collect_rows(quality.score_quality(stats_df, model)) == []


def test_quality_scores_are_accurate_on_held_out_documents(spark, data_dir):
    scores = queries.quality_scores(spark, data_dir).toPandas()
    assert all(
        scores.held_out == [zlib.crc32(b"%d" % n) % 3 == 1 for n in scores.doc_id]
    )
    held_out = scores[scores.held_out].merge(
        read_table(spark, data_dir, "labels").toPandas()
    )
    positive_rate_by_label = held_out.groupby("quality").predicted.mean()
    assert positive_rate_by_label[0] < 0.1 and positive_rate_by_label[1] > 0.97
