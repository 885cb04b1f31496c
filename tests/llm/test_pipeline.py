import os
import subprocess
import sys
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, concat, lit

import corpus_pipeline
from kerbside.llm.exact_dedup import exact_duplicate_groups
from kerbside.llm.simhash import near_duplicate_groups
from kerbside.sources.scratch import materialize
from kerbside.sources.tables import read_table
from tests.llm.corpora import EDGE_CASE_DOCS, documents
from tests.support import assert_rows_equal, collect_rows

SUBPROCESS_SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from kerbside.llm.simhash import fingerprint
from kerbside.session import build_session
spark = build_session("elsewhere", {"spark.master": "local[1]"})
assert spark.sql("SELECT 'three short words' AS text").select(fingerprint("text")).first()[0]
"""


def ids(df) -> Counter:
    return Counter(doc_id for (doc_id,) in collect_rows(df.select("doc_id")))


def outputs(spark, docs_df, data_dir):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs_df, data_dir))
        )
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    return results


@pytest.fixture
def corpus_dir(spark, data_dir, tmp_path):
    """Copy the stored documents and labels, adding a synthetic near-duplicate per long document."""
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    edits = {"doc_id": col("doc_id") + 10**9, "text": concat("text", lit(" again"))}
    near_duplicates_df = docs_df.filter("length(text) > 8000").withColumns(edits)
    docs_df.union(near_duplicates_df).write.parquet(str(tmp_path / "documents.parquet"))
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_each_stage_processes_full_output_of_previous_stage(spark, corpus_dir):
    docs_df, labels_df = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    clean_df, exact_dedup_df, near_dedup_df, mixed_df, pieces_df = outputs(
        spark, docs_df, corpus_dir
    )
    toxic_ids = ids(labels_df.filter("toxic = 1"))
    non_toxic_ids = ids(labels_df.filter("toxic = 0"))
    assert len(ids(clean_df) & toxic_ids) < 0.2 * len(toxic_ids)
    assert len(ids(clean_df) & non_toxic_ids) > 0.97 * len(non_toxic_ids)
    assert (
        ids(clean_df)
        > ids(exact_dedup_df)
        == ids(exact_duplicate_groups(clean_df).filter("kept"))
    )
    representatives_df = near_duplicate_groups(exact_dedup_df).filter(
        "doc_id = component_id"
    )
    assert ids(exact_dedup_df) > ids(near_dedup_df) == ids(representatives_df)
    assert ids(mixed_df).keys() < ids(near_dedup_df).keys() and max(
        ids(mixed_df).values()
    ) in (2, 3)
    assert mixed_df.subtract(docs_df).isEmpty()
    assert ids(pieces_df.filter("start = 0")) == ids(mixed_df)
    assert_rows_equal(corpus_pipeline.run(spark, corpus_dir), pieces_df)


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, []], ids=["odd", "empty"])
def test_handles_edge_case_and_empty_tables(spark, data_dir, rows):
    clean_df, _, near_dedup_df, mixed_df, pieces_df = outputs(
        spark, documents(spark, rows), data_dir
    )
    assert clean_df.count() == len(rows)
    assert ids(near_dedup_df) == Counter(
        [1, 5, 6, 7, 8, None, None, -(2**63)] if rows else []
    )
    assert ids(pieces_df.filter("start = 0")) == ids(mixed_df)


def test_runs_without_package_installed_on_executors(tmp_path):
    repo_root = Path(corpus_pipeline.__file__).parent
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [sys.executable, "-c", SUBPROCESS_SCRIPT, str(repo_root)]
    subprocess.run(command, cwd=tmp_path, env=env, check=True, timeout=300)
