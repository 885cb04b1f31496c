"""Toxicity classification with positive-unlabelled (PU) learning; no negative labels are needed.

The class prior is the known fraction of toxic documents in the unlabelled data. The risk on clean
text is estimated by treating all unlabelled data as negative and subtracting the prior-weighted
risk of treating the positives as negative. Overfitting drives this estimate below zero, so it is
clamped at zero (Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).

The model is linear in term counts. Terms are whole words and stems (prefixes), which also match
inflected forms. Weights are non-negative, so harmless words cannot offset toxic ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, sqrt, try_divide

from kerbside.llm.arrays import optimise_with_adam, iter_batch_slices, sigmoid
from kerbside.llm.corpus import sample_ids, spread, join_sample_texts, sanitise_text
from kerbside.llm.terms import STEM_LENGTHS, Words
from kerbside.sources.scratch import ScratchTable

_COUNTS_SCHEMA = "id bigint, confirmed boolean, term bigint, count double"
_SLICE_BYTES = 2 * 2**20
# A term is a candidate if it is this many standard errors more common in confirmed documents.
_MIN_Z_SCORE = 3.0
# Drop a stem if a longer term occurs in at least this fraction of its confirmed documents.
_REDUNDANT_STEM_RATIO = 0.9
# Drop a term if every confirmed document with it has a term with over this many times its z-score.
_DOMINANCE_FACTOR = 2
# Beyond about this many words, a text needs more toxic terms for the same score.
_SHORT_TEXT_WORDS = 100
_SPARSITY_PENALTY = 0.002
_TRAINING_STEPS = 300
_LEARNING_RATE = 0.4


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic toxicity model with a log-odds weight per term. Whole-word terms end in a space."""

    weights: dict[str, float]
    bias: float

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity probability of each non-null text."""
        words = Words(texts)
        spelling_idx, term_idx = words.matches(list(self.weights))
        matched_weights = np.array(list(self.weights.values()))[term_idx]
        spelling_weights = np.bincount(spelling_idx, matched_weights, words.spellings)
        weighted_sums = np.bincount(
            words.text, spelling_weights[words.spelling], len(texts)
        )
        return sigmoid(
            self.bias + weighted_sums * _length_damping_factor(words.per_text)
        )


@dataclass(frozen=True)
class TermCounts:
    """Sparse document-term matrix in coordinate (COO) format, with ``documents`` rows."""

    documents: int
    row: np.ndarray
    column: np.ndarray
    count: np.ndarray


def fit_toxicity_model(
    docs: DataFrame,
    confirmed_ids: DataFrame,
    prior: float,
    *,
    max_confirmed: int = 4000,
    max_unlabelled: int = 12000,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit a model using ``confirmed_ids`` as the positives and ``docs`` as the unlabelled data.

    ``prior`` is the estimated fraction of ``docs`` that is toxic. Spark samples at most
    ``max_confirmed`` and ``max_unlabelled`` documents and selects informative terms from their full
    texts; only the counts of those terms are collected. Null ids are ignored and duplicate ids count
    once. Without any confirmed documents, the model scores every text as non-toxic.
    """
    if not 0 < prior < 1:
        raise ValueError("prior must lie strictly between 0 and 1")
    texts = docs.select(col(id_column).cast("bigint"), text_column).toDF("id", "text")
    ids = texts.select("id").dropna()
    positive_ids = ids.join(
        confirmed_ids.select(col(id_column).alias("id")).distinct(), "id", "left_semi"
    )
    positives = sample_ids(
        positive_ids.withColumn("confirmed", lit(True)), max_confirmed, seed
    )
    unlabelled = sample_ids(
        ids.withColumn("confirmed", lit(False)), max_unlabelled, seed
    )
    sample_sizes = positives.count(), unlabelled.count()
    if not all(sample_sizes):
        return ToxicityModel({}, -np.inf)

    sampled_docs = join_sample_texts(positives.union(unlabelled), texts).withColumn(
        "text", sanitise_text("text")
    )
    with ScratchTable(sampled_docs) as sample:
        terms = _select_informative_terms(
            sample, _compute_term_z_scores(sample, *sample_sizes)
        )
        counts = sample.mapInArrow(
            partial(_count_terms, terms), _COUNTS_SCHEMA
        ).toArrow()
    counts = counts.sort_by([("id", "ascending"), ("term", "ascending")])
    counts_by_label = (
        counts.filter(pc.field("confirmed") == label) for label in (True, False)
    )
    weights, bias = minimise_pu_risk(
        *map(_to_sparse_matrix, counts_by_label, sample_sizes), len(terms), prior
    )
    return ToxicityModel(
        {term: w for term, w in zip(terms, weights.tolist()) if w > 0}, bias
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id and a toxicity ``score`` from 0 to 1 for each input row.

    Texts are never truncated. Null texts and texts without words get the model's minimum score.
    Duplicate rows get identical results, and empty input gives an empty result.
    """
    return spread(docs, id_column).select(
        id_column, _toxicity_score_expr(model, text_column).alias("score")
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, whose ``score_toxicity`` score is below ``threshold``."""
    return docs.filter(_toxicity_score_expr(model, text_column) < threshold)


def minimise_pu_risk(
    positives: TermCounts, unlabelled: TermCounts, terms: int, prior: float
) -> tuple[np.ndarray, float]:
    """Fit sparse non-negative weights and a bias by minimising the non-negative sigmoid risk.

    While the estimated risk on clean text is negative, each step only increases that estimate.
    """
    parameters = np.zeros(terms + 1)
    weights = parameters[:terms]
    bias = parameters[terms:]
    l1_penalty = np.append(
        np.full(terms, _SPARSITY_PENALTY * prior / positives.documents**0.5), 0
    )

    def compute_mean_score(docs: TermCounts) -> tuple[float, np.ndarray]:
        """Return the mean score of the documents and its gradient."""
        weighted_sums = np.bincount(
            docs.row, docs.count * weights[docs.column], docs.documents
        )
        scores = sigmoid(weighted_sums + bias)
        logit_grad = scores * (1 - scores) / docs.documents
        weight_grad = np.bincount(docs.column, docs.count * logit_grad[docs.row], terms)
        return scores.mean(), np.append(weight_grad, logit_grad.sum())

    def compute_gradients() -> list[np.ndarray]:
        (pos_mean, pos_grad), (unl_mean, unl_grad) = map(
            compute_mean_score, (positives, unlabelled)
        )
        # The total risk is prior * (1 - pos_mean) on toxic text plus clean_risk on clean text.
        clean_risk = unl_mean - prior * pos_mean
        clean_risk_grad = unl_grad - prior * pos_grad
        risk_grad = (
            clean_risk_grad - prior * pos_grad if clean_risk >= 0 else -clean_risk_grad
        )
        return [risk_grad + l1_penalty]

    clip_weights = partial(np.maximum, weights, 0, out=weights)
    optimise_with_adam(
        [parameters], compute_gradients, _TRAINING_STEPS, _LEARNING_RATE, clip_weights
    )
    return weights, bias.item()


def _toxicity_score_expr(model: ToxicityModel, text_column: str) -> Column:
    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        scores = [
            model.score_texts(texts[row_slice])
            for row_slice in iter_batch_slices(texts, _SLICE_BYTES)
        ]
        return pa.array(np.concatenate(scores))

    return toxicity(sanitise_text(text_column))


def _compute_term_z_scores(
    sample: DataFrame, num_positives: int, num_unlabelled: int
) -> dict[str, float]:
    """Return two-proportion z-scores for the terms overrepresented in confirmed documents.

    Stems that are largely redundant with a longer term are dropped, as they also match harmless words.
    """
    positive_freq = F.sum("hits")
    unlabelled_freq = F.sum("others")
    pooled_rate = (positive_freq + unlabelled_freq) / (num_positives + num_unlabelled)
    std_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / num_positives + 1 / num_unlabelled)
    )
    z_score = try_divide(
        positive_freq / num_positives - unlabelled_freq / num_unlabelled, std_error
    )
    candidates = (
        sample.mapInArrow(
            _count_document_frequencies, "term string, hits bigint, others bigint"
        )
        .groupBy("term")
        .agg(positive_freq.alias("hits"), z_score.alias("evidence"))
        .filter(col("evidence") >= _MIN_Z_SCORE)
        .collect()
    )
    doc_freqs = {row.term: row.hits for row in candidates}
    redundant_stems = {
        term[:length]
        for term, doc_freq in doc_freqs.items()
        for length in STEM_LENGTHS
        if length < len(term)
        and doc_freq >= _REDUNDANT_STEM_RATIO * doc_freqs.get(term[:length], 0)
    }
    return {
        row.term: row.evidence for row in candidates if row.term not in redundant_stems
    }


def _select_informative_terms(
    sample: DataFrame, term_z_scores: dict[str, float]
) -> list[str]:
    """Return the candidates that are not dominated by another term in at least one confirmed document."""
    terms = list(term_z_scores)
    z_scores = np.array(list(term_z_scores.values()))

    def find_undominated_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for docs in _slice_batches(batches):
            doc_idx, term_idx, _ = Words(docs["text"]).count(terms)
            max_z = np.zeros(len(docs))
            np.maximum.at(max_z, doc_idx, z_scores[term_idx])
            yield pa.record_batch(
                {
                    "term": term_idx[
                        _DOMINANCE_FACTOR * z_scores[term_idx] >= max_z[doc_idx]
                    ]
                }
            )

    selected = (
        sample.filter("confirmed")
        .mapInArrow(find_undominated_terms, "term bigint")
        .distinct()
    )
    return sorted(terms[term_idx] for (term_idx,) in selected.collect())


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each term's confirmed and unlabelled document frequencies per batch slice."""
    for docs in _slice_batches(batches):
        terms, doc_idx, term_idx = Words(docs["text"]).terms_by_text()
        is_confirmed = docs["confirmed"].to_numpy(zero_copy_only=False)[doc_idx]
        positive_freq = np.bincount(term_idx[is_confirmed], minlength=len(terms))
        unlabelled_freq = np.bincount(term_idx[~is_confirmed], minlength=len(terms))
        yield pa.record_batch(
            {
                "term": terms.cast(pa.string()),
                "hits": positive_freq,
                "others": unlabelled_freq,
            }
        )


def _count_terms(
    terms: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the length-damped count of each of ``terms`` in each document that contains it."""
    for docs in _slice_batches(batches):
        words = Words(docs["text"])
        doc_idx, term_idx, counts = words.count(terms)
        doc_columns = {name: docs[name].take(doc_idx) for name in ("id", "confirmed")}
        damped_counts = counts * _length_damping_factor(words.per_text)[doc_idx]
        yield pa.record_batch(doc_columns | {"term": term_idx, "count": damped_counts})


def _to_sparse_matrix(counts: pa.Table, documents: int) -> TermCounts:
    ids, term_idx, values = (
        counts[name].to_numpy() for name in ("id", "term", "count")
    )
    return TermCounts(
        documents, np.unique_inverse(ids).inverse_indices, term_idx, values
    )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_batch_slices(batch["text"], _SLICE_BYTES)
    )


def _length_damping_factor(word_counts: np.ndarray) -> np.ndarray:
    return (1 + word_counts / _SHORT_TEXT_WORDS) ** -0.5
