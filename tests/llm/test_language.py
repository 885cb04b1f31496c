import zlib

import numpy as np
import pyarrow as pa
import pytest

from kerbside.llm import queries
from kerbside.llm.arrays import get_bytes_and_offsets
from kerbside.llm.byte_gru import PADDING, ByteGru
from kerbside.llm.language import fit_language_model, identify_languages
from kerbside.sources.tables import read_table
from tests.llm.corpora import EDGE_CASE_DOCS, documents, generate_text, make_docs_df
from tests.support import assert_rows_equal, collect_rows


@pytest.fixture(scope="module")
def model(spark):
    languages = ["en", "en", "en", "de", "ru"] * 40
    rows = [
        (100 + n, generate_text(50, n, lang), lang, "web")
        for n, lang in enumerate(languages)
    ]
    return fit_language_model(
        documents(spark, rows + EDGE_CASE_DOCS), max_documents=90, steps=40
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(classes=3, hidden=4, random=rng)
    vars(network).update(
        {name: array.astype(float) for name, array in vars(network).items()}
    )
    symbols = rng.integers(5, size=(7, 3))
    labels = np.array([0, 2, 1])
    symbols[4:, 1] = PADDING

    def compute_loss():
        probabilities = network.label_positions(symbols)[:, labels, np.arange(3)]
        return -np.log(probabilities[symbols != PADDING]).mean()

    for weights, gradient in zip(
        network.parameters(), network.gradients(symbols, labels)
    ):
        step = rng.normal(0, 1e-6, weights.shape)
        weights += step
        loss_plus = compute_loss()
        weights -= 2 * step
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )
        weights += step


def test_batched_scores_match_individual_scores(model):
    batch = pa.array(["a", "", generate_text(9000, 1), generate_text(3, 2, "ru")])
    individual_scores = [
        model.network.label_texts(*get_bytes_and_offsets(batch[n : n + 1]))[0]
        for n in range(4)
    ]
    assert model.network.label_texts(*get_bytes_and_offsets(batch)) == pytest.approx(
        np.array(individual_scores), abs=1e-5
    )


def test_mixed_language_score_matches_byte_fraction(spark, model):
    english = generate_text(3000, 1)
    russian = generate_text(5000, 2, "ru")
    russian_fraction = len(russian.encode()) / len((english + russian).encode())
    predictions = collect_rows(
        identify_languages(make_docs_df(spark, [english + russian]), model)
    )
    assert predictions == [(0, "ru", pytest.approx(russian_fraction, abs=0.03))]


def test_edge_case_rows(spark, model):
    predictions = identify_languages(documents(spark, EDGE_CASE_DOCS), model)
    assert predictions.where("score BETWEEN 0 AND 1").count() == len(EDGE_CASE_DOCS)
    assert_rows_equal(
        predictions.where("language = 'und'"), [(n, "und", 0.0) for n in (3, 4, 5, 8)]
    )
    unambiguous = predictions.where("doc_id IN (1, 6) OR doc_id IS NULL").drop("score")
    assert_rows_equal(
        unambiguous, [(1, "en"), (1, "en"), (6, "en"), (None, "de"), (None, "ru")]
    )


def test_empty_or_single_language_training_set(spark):
    empty_df = documents(spark, [])
    docs = make_docs_df(spark, ["some words"])
    empty_model = fit_language_model(empty_df)
    assert collect_rows(identify_languages(empty_df, empty_model)) == []
    assert collect_rows(identify_languages(docs, empty_model)) == [(0, "und", 0.0)]
    assert collect_rows(identify_languages(docs, fit_language_model(docs))) == [
        (0, "en", 1.0)
    ]


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    predictions = queries.document_languages(spark, data_dir).toPandas()
    assert all(
        predictions.held_out
        == [zlib.crc32(b"%d" % n) % 4 == 2 for n in predictions.doc_id]
    )
    held_out = predictions[predictions.held_out].merge(
        read_table(spark, data_dir, "documents").toPandas()
    )
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98
