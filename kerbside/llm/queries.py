"""Queries that run each operator with its production settings on the tables in ``data_dir``.

Where a query is expressible in SQL, a ``<NAME>_SQL`` constant holds the DuckDB equivalent.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
)

from kerbside.llm.embedding_dedup import similar_vector_groups
from kerbside.llm.exact_dedup import exact_duplicate_groups
from kerbside.llm.language import fit_language_model, identify_languages
from kerbside.llm.mixing import plan_mix
from kerbside.llm.packing import pack_sequences, explode_pieces
from kerbside.llm.quality import document_statistics, fit_quality_model, score_quality
from kerbside.llm.sharding import write_shards
from kerbside.llm.simhash import near_duplicate_groups
from kerbside.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from kerbside.llm.url_filter import (
    ALLOW,
    BLOCK,
    apply_rules,
    fit_url_model,
    classify_urls,
)
from kerbside.operators.ranking import add_global_row_number
from kerbside.sources.filesystem import join_path
from kerbside.sources.scratch import new_folder
from kerbside.sources.tables import read_table

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}
# Size of the id that a shard stores alongside each document's text.
_RECORD_OVERHEAD_BYTES = 8


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and its group, linking at Hamming distance 3 or less."""
    docs = read_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(docs, shingle_words=3, max_distance=3)
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its exact duplicates, ignoring whitespace."""
    groups = exact_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS characters,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY characters DESC, doc_id)
           AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id IS NOT DISTINCT FROM keep_id AS kept,
       text_sha256
FROM digests
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with one of five folds ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    return _select_predictions(
        score_toxicity(docs, toxicity_model(spark, data_dir)), _is_in_fold(0, of=5)
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents as 24 shuffled shards and return each document's position and CRC-32."""
    docs = read_table(spark, data_dir, "documents")
    text = coalesce("text", lit("")).cast("binary")
    return write_shards(docs, output or new_folder(spark, "shards"), shards=24).select(
        "doc_id",
        (length(text).cast("bigint") + _RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and group, at cosine similarity >= 0.93 within its label."""
    return similar_vector_groups(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


SIMILAR_EMBEDDINGS_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector)
               THEN list_cosine_similarity(a.vector, b.vector) END >= 0.93
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id,
       min(other) = vec_id AS kept
FROM reached
GROUP BY vec_id
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with one of four folds ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(2, of=4)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    predicted = col("language").alias("lang_pred")
    return predictions.select("doc_id", held_out.alias("held_out"), predicted, "score")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page. A tree model trained on rule-matched URLs classifies the rest."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(pages, URL_RULES, fit_url_model(apply_rules(pages, URL_RULES)))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2,048-token sequences and return the position of each piece."""
    docs = read_table(spark, data_dir, "documents")
    return explode_pieces(
        pack_sequences(docs, tokenizer_file(), capacity=2048, end_id=1)
    ).drop("ids")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, rotating_weights(docs), share=1.0, max_copies=3)
    sampled_words = expr("size * copies AS taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, with one of three folds ``held_out`` from training."""
    statistics = document_statistics(read_table(spark, data_dir, "documents"))
    held_out = _is_in_fold(1, of=3)
    model = fit_quality_model(
        statistics, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(score_quality(statistics, model), held_out)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on four of five folds.

    Documents labelled toxic are the known positives. Other labels only help estimate the prior.
    """
    is_training = ~_is_in_fold(0, of=5)
    docs = read_table(spark, data_dir, "documents").filter(is_training)
    labels = read_table(spark, data_dir, "labels").filter(is_training)
    num_toxic, num_labels = labels.agg(
        expr("count_if(toxic = 1)"), count("toxic")
    ).first()
    return fit_toxicity_model(
        docs, labels.filter("toxic = 1"), prior=(num_toxic + 1) / (num_labels + 2)
    )


def rotating_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3 round-robin to the sources in code point order, nulls last."""
    sources = docs.select("source").distinct()
    numbered = add_global_row_number(sources, [asc_nulls_last("source")], "place")
    return numbered.selectExpr("source", "(place - 1) % 3 + 1 AS weight")


def tokenizer_file() -> str:
    """Return the path of the 50,000-token byte-level BPE tokenizer in ``TOKENIZER_DIR``."""
    return join_path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _is_in_fold(fold: int, of: int) -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % of == fold, lit(False))


def _select_predictions(scores: DataFrame, held_out: Column) -> DataFrame:
    predicted = expr("int(score >= 0.5) AS predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)
