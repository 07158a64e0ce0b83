"""Tests for extendible-hash sharding against a recursive reference implementation."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_records, rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from voltsift.llm.jobs import shard_documents
from voltsift.llm.sharding import assign_shards, row_shard_key, text_bytes, write_shards


def split(entries, max_bytes, prefix=""):
    """Recursively shard (address bits, size) entries and return (address bits, shard prefix, shard bytes) for each."""
    total_bytes = sum(size for _, size in entries)
    if total_bytes <= max_bytes or len({bits for bits, _ in entries}) == 1:
        return [(bits, prefix, total_bytes) for bits, _ in entries]
    buckets = {
        prefix + bit: [row for row in entries if row[0].startswith(prefix + bit)]
        for bit in "01"
    }
    return [
        row
        for child_prefix, bucket in buckets.items()
        for row in split(bucket, max_bytes, child_prefix)
    ]


def assign_and_validate_shards(df, max_bytes, address):
    extra_columns = {"bits": F.lpad(F.bin(address), 62, "0"), "own_bytes": text_bytes()}
    actual = collect_records(
        assign_shards(df, max_bytes, address=address).withColumns(extra_columns)
    )
    expected = split(rows(df.select(*extra_columns.values())), max_bytes)
    assert sorted(
        (row["bits"], row["shard_prefix"], row["shard_bytes"]) for row in actual
    ) == sorted(expected)
    assert all(row["shard_id"] == int(f"1{row['shard_prefix']}", 2) for row in actual)
    assert all(row["shard_depth"] == len(row["shard_prefix"]) for row in actual)
    return actual


def test_splits_only_oversized_buckets_and_isolates_oversized_row(spark):
    records = assign_and_validate_shards(
        documents(spark, make_edge_case_rows(), clashing=True), 6000, row_shard_key()
    )
    assert [row["doc_id"] for row in records if row["shard_bytes"] > 6000] == [50]
    assert (
        {row["entry"] for row in records}
        == {row["address"] for row in records}
        == {"kept"}
    )


def test_splits_hot_key_and_keeps_other_keys_colocated(spark, either_join):
    corpus = [
        (
            doc_id,
            generate_text(doc_id, 10),
            None if doc_id % 3 == 0 else f"site{doc_id % 40}",
        )
        for doc_id in range(600)
    ]
    records = assign_and_validate_shards(
        documents(spark, corpus), 2500, row_shard_key(key=["source"])
    )
    assert max(row["shard_bytes"] for row in records) <= 2500
    assignments = {(row["source"], row["shard_id"]) for row in records}
    assert (
        sum(source is not None for source, _ in assignments)
        == 40
        < len(assignments) - 3
    )


def test_writes_one_file_per_shard(spark, tmp_path):
    sharded_df = assign_shards(
        documents(
            spark, [(doc_id, generate_text(doc_id, 10)) for doc_id in range(100)]
        ),
        2000,
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards")).select(*sharded_df.columns)
    assert sorted(rows(stored_df)) == sorted(rows(sharded_df))
    assert (
        len(list(tmp_path.glob("shards/*/*.parquet")))
        == len(list(tmp_path.glob("shards/shard_id=*")))
        > 2
    )


def test_job_preserves_all_documents_without_python_udfs_or_hash_shuffle(
    spark, tiny_data, capsys
):
    sharded_df = shard_documents(spark, tiny_data)
    sharded_df.explain()
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan
        for keyword in ("Python", "Arrow", "Pandas", "Exchange hashpartitioning")
    )
    assert sorted(row[0] for row in rows(sharded_df)) == list(range(200))


def test_handles_empty_input_and_rejects_non_positive_max_bytes(spark):
    assert rows(assign_shards(documents(spark, []))) == []
    with pytest.raises(ValueError, match="max_bytes"):
        assign_shards(documents(spark, []), 0)
