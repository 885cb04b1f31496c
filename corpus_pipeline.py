"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the input table directory. All stages but the last return rows of ``docs`` unmodified,
including any extra columns, and all return an empty result for empty input. See the operator
docstrings for how nulls, ties and duplicate rows are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from kerbside.llm.exact_dedup import drop_exact_duplicates
from kerbside.llm.mixing import mix_sources
from kerbside.llm.packing import pack_sequences, explode_pieces
from kerbside.llm.queries import rotating_weights, tokenizer_file, toxicity_model
from kerbside.llm.simhash import drop_near_duplicates
from kerbside.llm.toxicity import drop_toxic
from kerbside.session import build_session
from kerbside.sources.scratch import ScratchTable
from kerbside.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic texts using a model trained on the stored labels. Keep null and empty texts."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts differing only in whitespace, keeping the longest. Null counts as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts linked by a SimHash Hamming distance <= 3 and keep each cluster's lowest id."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its weight. Upsampled copies keep the original id."""
    return mix_sources(docs, rotating_weights(docs), share=1.0, max_copies=3)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences: one row per piece, with its position and ids."""
    return explode_pieces(
        pack_sequences(docs, tokenizer_file(), capacity=2048, end_id=1)
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_table = None
    for _, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        scratch_table = (
            scratch_table.replace_with(result)
            if scratch_table
            else ScratchTable(result)
        )
        docs = scratch_table.rows
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the new Parquet folder for the packed pieces")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data_dir).write.parquet(
        options.output
    )
