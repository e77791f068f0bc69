"""Tests for sharding against a recursive bucket-splitting reference, and for file round trips."""

from pathlib import Path

import pytest

from slopeworks.llm import jobs, sharding
from slopeworks.llm.sharding import Sharding
from tests.llm.support import make_documents
from tests.support import get_query_plan, collect_sorted_rows


def reference_shards(rows, max_bytes, prefix=""):
    """Return each shard's prefix, row count and byte size, given (hash bits, size) pairs."""
    total_bytes = sum(size for _, size in rows)
    if total_bytes <= max_bytes:
        return [(prefix, len(rows), total_bytes)]
    children = {
        prefix + bit: [row for row in rows if row[0][len(prefix)] == bit]
        for bit in "01"
    }
    return [
        shard
        for child_prefix, child_rows in children.items()
        for shard in reference_shards(child_rows, max_bytes, child_prefix)
    ]


@pytest.mark.parametrize("bits_per_pass", [4, 12])
def test_only_oversized_buckets_split(spark, monkeypatch, bits_per_pass):
    monkeypatch.setattr(sharding, "BITS_PER_PASS", bits_per_pass)
    docs_df = make_documents(
        spark, ["é" * (n % 7 if n % 20 else 90) for n in range(600)]
    )
    hashed_df = docs_df.selectExpr(
        "lpad(bin(xxhash64(doc_id)), 64, '0') AS bits", "octet_length(text)"
    )
    directory_df = Sharding(200).directory(docs_df)
    actual = collect_sorted_rows(
        directory_df.select("prefix", "shard_rows", "shard_bytes")
    )
    assert actual == reference_shards(hashed_df.collect(), 200)

    assigned_df = Sharding(200).assign(docs_df, directory_df)
    assert "Python" not in get_query_plan(
        assigned_df
    ) and "Arrow" not in get_query_plan(assigned_df)
    assert collect_sorted_rows(
        assigned_df.groupBy("shard_id").count()
    ) == collect_sorted_rows(
        directory_df.where("shard_rows > 0").select("shard_id", "shard_rows")
    )


def test_data_growth_moves_rows_only_to_child_shards(spark):
    docs_df = make_documents(spark, ["x" * 10] * 500)
    sharder = Sharding(200)
    before, after = (
        dict(
            sharder.assign(df, sharder.directory(df))
            .select("doc_id", "shard_id")
            .collect()
        )
        for df in (docs_df.where("doc_id < 470"), docs_df)
    )
    assert all(
        bin(after[doc_id]).startswith(bin(shard_id))
        for doc_id, shard_id in before.items()
    )
    assert (
        300
        < sum(after[doc_id] == shard_id for doc_id, shard_id in before.items())
        < 470
    )


def test_edge_case_rows_and_hot_key_round_trip_through_parquet(spark, folder):
    rows = [(1, None), (2, ""), (3, "x" * 2_000_000), *[(4, "y" * 60)] * 2]
    rows += [(None, f"{n:030d}") for n in range(20)]
    docs_df = make_documents(spark, rows).selectExpr(
        "*", "'a' AS shard_id", "1 AS path", "2 AS `row.x`"
    )
    stored_df, directory_df = Sharding(100).write(docs_df, folder)
    assert collect_sorted_rows(stored_df.drop("shard_id")) == collect_sorted_rows(
        docs_df.drop("shard_id")
    )
    assert collect_sorted_rows(
        directory_df.where("oversized").select("shard_bytes")
    ) == [(120,), (2_000_000,)]
    files = list(Path(folder.path, "shards").glob("*/*.parquet"))
    assert len(files) == directory_df.where("shard_rows > 0").count()
    with pytest.raises(FileExistsError):
        Sharding(100).write(docs_df, folder)


def test_job_builds_valid_manifest_on_corpus(spark, data_root):
    manifest = jobs.shard_manifest(spark, str(data_root / "sf0.1")).toPandas()
    assert (
        sorted(manifest.doc_id) == list(range(len(manifest)))
        and manifest.shard_id.nunique() > 1
    )
    assert (
        manifest.groupby("shard_id").n_bytes.transform("sum") == manifest.shard_bytes
    ).all()
    assert manifest.shard_bytes.max() <= Sharding().max_bytes
