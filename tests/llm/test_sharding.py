import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from kerbside.llm import queries
from kerbside.llm.sharding import fisher_yates, write_shards
from kerbside.sources.tables import read_table
from tests.llm.corpora import EDGE_CASE_DOCS, documents, make_docs_df
from tests.support import assert_rows_equal, collect_rows


def assert_balanced_and_contiguous(sharded_df, num_shards):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_rows(sharded_df.select("shard", "slot")):
        slots_by_shard[shard].append(slot)
    assert slots_by_shard.keys() <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert np.ptp([len(slots_by_shard[shard]) for shard in range(num_shards)]) <= 1


def test_fisher_yates_permutations_are_uniformly_distributed():
    rng = np.random.default_rng(0)
    counts = Counter(tuple(fisher_yates(3, rng)) for _ in range(6000))
    assert len(counts) == 6 and all(900 < count < 1100 for count in counts.values())


def test_shuffled_shards_lists_all_written_documents(spark, data_dir, tmp_path):
    sharded_df = queries.shuffled_shards(spark, data_dir, str(tmp_path / "shards"))
    docs = collect_rows(
        read_table(spark, data_dir, "documents").selectExpr("doc_id", "binary(text)")
    )
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows", None) for doc_id, text in docs
    ]
    assert_rows_equal(sharded_df.drop("shard", "slot"), expected)
    assert_balanced_and_contiguous(sharded_df, 24)
    assert len(list(tmp_path.glob("shards/shard=*"))) == 24


def test_order_is_random_and_depends_on_seed_not_partitioning(spark, tmp_path):
    docs_df = make_docs_df(spark, ["the same text"] * 1000)

    def shuffle_ids(df, dir_name, seed):
        sharded_df = write_shards(
            df, str(tmp_path / dir_name), 3, seed=seed, bucket_bytes=20_000
        )
        return [
            doc_id
            for (doc_id,) in collect_rows(
                sharded_df.orderBy("shard", "slot").select("doc_id")
            )
        ]

    baseline = shuffle_ids(docs_df, "first", 1)
    files = sorted(tmp_path.glob("first/shard=*/*.parquet"))
    assert [
        n for file in files for n in pq.ParquetFile(file).read()["doc_id"].to_pylist()
    ] == baseline
    assert shuffle_ids(docs_df.repartition(7), "again", 1) == baseline
    correlations = np.corrcoef(
        [range(1000), baseline, shuffle_ids(docs_df, "other", 2), np.roll(baseline, 1)]
    )
    assert np.abs(correlations - np.eye(4)).max() < 0.12


def test_edge_case_and_heavily_duplicated_rows_round_trip(any_spark, tmp_path):
    docs_df = documents(any_spark, EDGE_CASE_DOCS + EDGE_CASE_DOCS[:1] * 40)
    sharded_df = write_shards(
        docs_df.selectExpr("*", "'old' AS Shard"), str(tmp_path / "shards"), 5
    )
    assert sharded_df.columns == [*docs_df.columns, "slot", "shard"]
    assert_rows_equal(sharded_df.drop("slot", "shard"), docs_df)
    assert_balanced_and_contiguous(sharded_df, 5)


def test_writes_empty_table_and_refuses_to_overwrite(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path / "shards"), 4).count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(make_docs_df(spark, ["new"]), str(tmp_path / "shards"), 4)
