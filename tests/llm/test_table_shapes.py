"""Tests common to all operators: empty tables, column name conflicts, sampling and shared folder cleanup."""

import pytest
from pyspark.sql import functions as F

from slopeworks.llm import frames, jobs
from slopeworks.llm.__main__ import main
from slopeworks.llm.decontamination import contamination
from slopeworks.llm.licenses import with_licenses
from slopeworks.llm.main_text import with_main_text
from slopeworks.llm.near_duplicates import near_duplicate_groups
from slopeworks.llm.personal_data import fit_detector, with_personal_data
from slopeworks.llm.personal_examples import generate_synthetic_examples
from slopeworks.llm.repeats import remove_repeats
from slopeworks.llm.toxicity import fit_toxicity, with_toxicity
from tests.llm.support import CONFLICTING_COLUMNS, make_documents, random_text
from tests.support import get_query_plan, collect_sorted_rows, write_rows

OPERATORS = {
    "contamination": lambda df: contamination(
        df, df.withColumnRenamed("doc_id", "item_id")
    ),
    "licenses": with_licenses,
    "main text": lambda df: with_main_text(df.withColumn("html", F.col("text"))),
    "near duplicates": near_duplicate_groups,
    "packing": jobs.training_pieces,
    "personal data": lambda df: with_personal_data(
        df, fit_detector(generate_synthetic_examples(df, 9))
    ),
    "repeats": remove_repeats,
    "toxicity": lambda df: with_toxicity(
        df, fit_toxicity(df.withColumn("toxic", F.lit(0)))
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_conflicting_columns_do_not_affect_results(spark, name):
    docs_df = make_documents(
        spark, [f"{random_text(40, 0)} a@b.c All rights reserved"] * 2
    )
    baseline_df = OPERATORS[name](docs_df)
    result_df = OPERATORS[name](
        docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("other")))
    )
    assert collect_sorted_rows(
        result_df.select(baseline_df.columns)
    ) == collect_sorted_rows(baseline_df)


@pytest.mark.parametrize("job", jobs.JOBS, ids=lambda job: job.__name__)
def test_empty_tables_produce_no_rows(spark, tmp_path, job):
    for name, schema in jobs.SCHEMAS.items():
        write_rows(tmp_path / f"{name}.parquet", [], schema)
    assert job(spark, str(tmp_path)).collect() == []


def test_anti_join_skips_broadcast_above_row_threshold(spark, monkeypatch, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs_df = make_documents(spark, "abcd")
    excluded_ids_df = spark.range(3).toDF("doc_id")
    assert "BroadcastHashJoin" in get_query_plan(
        frames.anti_join_docs(docs_df, excluded_ids_df)
    )
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 2)
    assert "Broadcast" not in get_query_plan(
        frames.anti_join_docs(docs_df, excluded_ids_df)
    )
    assert collect_sorted_rows(frames.anti_join_docs(docs_df, excluded_ids_df)) == [
        (3, "d")
    ]


def test_cli_writes_job_output(spark, data_root, folder):
    main(["page_texts", str(data_root / "sf0.001"), folder.path])
    expected_df = jobs.page_texts(spark, str(data_root / "sf0.001"))
    assert collect_sorted_rows(spark.read.parquet(folder.path)) == collect_sorted_rows(
        expected_df
    )


def test_hash_sample_is_bounded_distinct_and_independent_of_partitioning(spark):
    def sample(num_partitions, size):
        df = spark.range(0, 9000, 1, num_partitions).selectExpr(
            "if(id % 3 = 0, 0, id) AS id"
        )
        return frames.hash_sample(df, F.xxhash64("id"), size).collect()

    assert sample(1, 20) == sample(7, 20) and len(set(sample(7, 20))) == 20
    assert len(sample(3, 10_000)) == 6001


def test_cleans_up_intermediate_files_and_cached_rdds(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(
        "slopeworks.sources.folders.shared_root", lambda session: str(tmp_path)
    )
    num_cached_before = spark.sparkContext._jsc.getPersistentRDDs().size()
    groups_df = near_duplicate_groups(make_documents(spark, ["a b", "A b"]))
    (result_dir,) = tmp_path.iterdir()
    assert (
        all(str(result_dir) in path for path in groups_df.inputFiles())
        and groups_df.count() == 2
    )
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == num_cached_before
