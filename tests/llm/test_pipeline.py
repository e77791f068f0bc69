"""Tests for each corpus pipeline stage, using documents with injected data quality issues."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from slopeworks.llm import jobs
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    replace_random_words,
    random_toxic_text,
    random_text,
    read_table_rows,
)
from tests.support import collect_sorted_rows, write_rows


def write_tables(data_dir, **tables):
    for name, schema in jobs.SCHEMAS.items():
        write_rows(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, folder, tmp_path):
    benchmark_text = random_text(30, 5000, 500)
    texts = {n: random_text(60 + n, n, 500) for n in range(200)}
    toxic_texts = {n: random_toxic_text(n - 150, n) for n in range(200, 260)}
    labels = [(n, 1, int(n in toxic_texts)) for n in range(250)]
    texts |= toxic_texts | {
        300: texts[7],
        301: replace_random_words(texts[150], 2, 0),
        302: f"{random_text(99, 302, 500)} {benchmark_text}",
        303: f"{random_text(100_000, 303, 500)} {benchmark_text}",
        # This email address is synthetic test data.
        304: "Write to jo@example.org today",
        305: None,
        306: "",
        None: random_text(50, 307, 500),
    }
    rows = [(n, text, None, "s", text and len(text) or 0) for n, text in texts.items()]
    data_dir = write_tables(
        tmp_path,
        documents=rows + rows[:2],
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )
    docs_df = jobs.read_corpus_table(spark, data_dir, "documents")
    docs_df = docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("other")))

    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    expected_ids = set(texts)
    for (name, stage), removed_ids in zip(
        filter_stages, [set(toxic_texts), {300, 301, None}, {302}, set()]
    ):
        filtered_df = (folder / name).publish(stage(spark, docs_df, data_dir))
        expected_ids -= removed_ids
        assert filtered_df.dtypes == docs_df.dtypes
        assert {
            row.doc_id for row in filtered_df.select("doc_id").collect()
        } == expected_ids
        docs_df = filtered_df

    texts[304] = "Write to <EMAIL> today"
    assert collect_sorted_rows(docs_df) == [
        (
            n,
            texts[n],
            None,
            "s",
            len(texts[n] or ""),
            *["other"] * len(CONFLICTING_COLUMNS),
        )
        for n in sorted(expected_ids)
    ]
    first_pieces_df = packing_stage(spark, docs_df, data_dir).where("start = 0")
    assert collect_sorted_rows(first_pieces_df.select("doc_id")) == [
        (n,) for n in sorted(expected_ids)
    ]


def test_empty_tables_produce_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).collect() == []


def test_pipeline_end_to_end_on_corpus(spark, data_root):
    texts = dict(read_table_rows(data_root / "sf0.01", "documents", "doc_id", "text"))
    pieces = corpus_pipeline.run(spark, str(data_root / "sf0.01")).toPandas()
    retained_ids = set(pieces.doc_id)
    assert (
        len({texts[n] for n in retained_ids})
        == len(retained_ids)
        == pytest.approx(0.8 * len(texts), rel=0.1)
    )
    assert (pieces.groupby("doc_id").length.transform("sum") == pieces.doc_tokens).all()
    assert pieces.groupby("sequence_id").length.sum().max() == 4096
