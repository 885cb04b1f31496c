"""Language identification with a byte-level recurrent network trained on the corpus's own labels.

Texts are split into consecutive windows, so that the network can process thousands in one batch
and a long text needs no more memory than a short one. The network predicts language probabilities
for every byte, and these are averaged over the document.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    arrow_udf,
    coalesce,
    col,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    struct,
    substring,
    transform,
    when,
)

from kerbside.llm.arrays import get_bytes_and_offsets
from kerbside.llm.byte_gru import WINDOW_BYTES, ByteGru, extract_windows
from kerbside.llm.corpus import (
    deterministic_rand,
    sample_ids,
    spread,
    join_sample_texts,
)
from kerbside.operators.joins import lookup
from kerbside.sources.scratch import materialize

UNDETERMINED = "und"
_WINDOWS_PER_DOCUMENT = 8


@dataclass(frozen=True)
class LanguageModel:
    """A network and the language label for each of its output classes."""

    languages: list[str]
    network: ByteGru


def fit_language_model(
    docs: DataFrame,
    *,
    max_documents: int = 8000,
    hidden: int = 16,
    steps: int = 200,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Train on a sample of at most ``max_documents``, balanced across languages where possible.

    Each document contributes up to eight randomly chosen windows. Rows missing an id, language or
    text are ignored, and duplicate rows count once. With no training data, the model predicts
    only ``und``. Many or closely related languages need more ``hidden`` units and ``steps``.
    """
    rows = docs.select(id_column, col(language_column).cast("string"), text_column)
    rows = rows.toDF("id", "language", "text")
    sample = _sample_balanced(
        rows.select("id", "language").dropna(), max_documents, seed
    )
    windows = _sample_windows(
        join_sample_texts(sample, rows.select("id", "text")), seed
    ).toArrow()
    windows = windows.sort_by([(name, "ascending") for name in windows.column_names])

    rng = np.random.default_rng(seed)
    languages, labels = np.unique_inverse(windows["language"].to_numpy())
    network = ByteGru(max(len(languages), 1), hidden, rng)
    if len(languages) > 1:
        content, offsets = get_bytes_and_offsets(windows["bytes"].combine_chunks())
        network.fit(
            extract_windows(content, offsets[:-1], offsets[1:]), labels, steps, rng
        )
    return LanguageModel(languages.tolist() or [UNDETERMINED], network)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each input row's id, most likely ``language`` and its probability as ``score``.

    Texts are never truncated. A text that is null or has no letters is labelled ``und`` with score
    zero. Ties go to the first language in code point order. Duplicate rows get identical results,
    and empty input returns an empty result.
    """

    @arrow_udf("language string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        probs = model.network.label_texts(*get_bytes_and_offsets(texts))
        fields = [
            pa.array(model.languages).take(probs.argmax(axis=1)),
            probs.max(axis=1),
        ]
        return pa.StructArray.from_arrays(fields, ["language", "score"])

    text = coalesce(text_column, lit(""))
    predictions = spread(docs, id_column).select(
        id_column, text.rlike(r"\p{L}"), predict_language(text)
    )
    is_identified = col("has_letter") & (col("guess.language") != UNDETERMINED)
    return predictions.toDF("id", "has_letter", "guess").select(
        col("id").alias(id_column),
        when(is_identified, col("guess.language"))
        .otherwise(UNDETERMINED)
        .alias("language"),
        when(is_identified, least("guess.score", lit(1.0)))
        .otherwise(0.0)
        .alias("score"),
    )


def _sample_balanced(labelled: DataFrame, limit: int, seed: int) -> DataFrame:
    counts = materialize(labelled.groupBy("language").count())
    quota = limit / max(counts.count(), 1)
    is_sampled = deterministic_rand(seed, "language", "id") * col("count") < quota
    downsampled = lookup(labelled, counts, "language").filter(is_sampled).drop("count")
    return sample_ids(downsampled, limit, seed)


def _sample_windows(sample: DataFrame, seed: int) -> DataFrame:
    """Sample windows from each text, returning ``language`` and ``bytes`` for each window."""
    starts = sequence(lit(1), octet_length("text"), lit(WINDOW_BYTES))
    keyed_starts = transform(
        starts,
        lambda pos: struct(deterministic_rand(seed, "id", pos), pos.alias("start")),
    )
    sampled_starts = F.slice(array_sort(keyed_starts), 1, _WINDOWS_PER_DOCUMENT)[
        "start"
    ]
    window = substring(col("text").cast("binary"), col("start"), WINDOW_BYTES)
    return (
        sample.filter("text != ''")
        .withColumn("start", explode(sampled_starts))
        .select("language", window.alias("bytes"))
    )
