from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count_distinct, floor, repeat, when

from quayload.llm import queries
from quayload.llm.sharding import (
    SlotMap,
    assign_shards,
    plan_shards,
    shard_documents,
    write_shards,
)
from tests.llm.samples import make_documents, with_extra_columns
from tests.support import (
    get_data_dir,
    list_data_files,
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_duckdb_sql,
)


@pytest.fixture
def corpus(spark):
    """Build a skewed corpus: a third of the rows share one text and most other texts occur twice."""
    pair_id = floor(col("id") / 3)
    text = repeat(pair_id.cast("string"), (pair_id % 40).cast("int"))
    skewed_text = when(col("id") % 3 == 0, "hot " * 20).otherwise(text)
    return spark.range(9000).select(
        col("id").alias("doc_id"), skewed_text.alias("text")
    )


def get_shard_sizes(assignments) -> list[int]:
    """Return each shard's size in bytes, asserting that its positions are contiguous."""
    shard_sizes = Counter()
    positions_by_shard = defaultdict(list)
    for shard, position, size in assignments:
        shard_sizes[shard] += size
        positions_by_shard[shard].append(position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    return [shard_sizes[shard] for shard in range(len(shard_sizes))]


def test_shards_are_balanced_and_only_hot_key_spans_shards(corpus):
    slot_map = plan_shards(corpus, 8)
    sharded_df = assign_shards(corpus, slot_map)
    shard_sizes = get_shard_sizes(
        collect_sorted_rows(sharded_df.select("shard", "position", "size"))
    )
    assert len(shard_sizes) == 8 and max(shard_sizes) < 1.001 * min(shard_sizes)
    shard_counts_df = sharded_df.groupBy("text").agg(
        count_distinct("shard").alias("shards")
    )
    assert collect_sorted_rows(shard_counts_df.filter("shards > 1")) == [
        ("hot " * 20, 8)
    ]
    assert collect_sorted_rows(
        assign_shards(corpus.repartition(5), slot_map)
    ) == collect_sorted_rows(sharded_df)
    assert "Python" not in get_physical_plan(
        sharded_df
    ) and "RDD" not in get_physical_plan(sharded_df)


@pytest.mark.parametrize("hot_id", [7, None])
def test_rows_with_duplicate_id_and_text_are_balanced_across_shards(corpus, hot_id):
    skewed_id = when(col("text").startswith("hot"), hot_id).otherwise(col("doc_id"))
    docs = with_extra_columns(
        corpus.withColumn("doc_id", skewed_id), "_copy", "_row", "_serial", "a.b"
    )
    slot_map = plan_shards(docs, 8)
    sharded_df = assign_shards(docs, slot_map)
    shard_sizes = get_shard_sizes(
        collect_sorted_rows(sharded_df.select("shard", "position", "size"))
    )
    assert len(shard_sizes) == 8 and max(shard_sizes) < 1.001 * min(shard_sizes)
    assert collect_sorted_rows(
        sharded_df.drop("size", "virtual_slot", "shard", "position")
    ) == collect_sorted_rows(docs)
    assert collect_sorted_rows(
        assign_shards(docs.repartition(5), slot_map)
    ) == collect_sorted_rows(sharded_df)
    assert "Python" not in get_physical_plan(
        sharded_df
    ) and "RDD" not in get_physical_plan(sharded_df)


def test_rebalancing_updates_slot_map_and_preserves_previous_versions(
    spark, corpus, tmp_path
):
    map_dir = str(tmp_path / "maps")
    for n_shards in (8, 8, 9, 8):
        sharded_df = shard_documents(corpus, n_shards, map_dir).select(
            "shard", "position", "size"
        )
        shard_sizes = get_shard_sizes(collect_sorted_rows(sharded_df))
        assert len(shard_sizes) == n_shards and max(shard_sizes) < 1.011 * min(
            shard_sizes
        )
    initial, unchanged, scaled_out, scaled_in = (
        SlotMap.load(spark, map_dir, version) for version in (1, 2, 3, 4)
    )
    assert scaled_in == SlotMap.load(spark, map_dir) and not unchanged.moved_slots(
        initial
    )
    assert {scaled_out.owners[slot] for slot in scaled_out.moved_slots(unchanged)} == {
        8
    }
    assert {scaled_out.owners[slot] for slot in scaled_in.moved_slots(scaled_out)} == {
        8
    }
    with pytest.raises(FileExistsError):
        initial.save(spark, map_dir)


def test_assigns_a_shard_to_every_edge_case_row(spark, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (None, "é"),
        (3, "twice"),
        (3, "twice"),
        (4, "x" * 2_000_000),
    ]
    docs = make_documents(
        spark, rows, "shard", "size", "position", "_text_hash", "_stripe"
    )
    sharded_df = shard_documents(docs, 2, str(tmp_path))
    actual = collect_sorted_rows(sharded_df.select("doc_id", "size", "_text_hash"))
    assert actual == sort_rows(
        (doc_id, len((text or "").encode()) + 16, "_text_hash") for doc_id, text in rows
    )
    assert get_shard_sizes(
        collect_sorted_rows(sharded_df.select("shard", "position", "size"))
    ) == [2_000_016, 92]


def test_empty_input_distributes_slots_evenly(spark, tmp_path):
    assert shard_documents(make_documents(spark, []), 4, str(tmp_path)).isEmpty()
    assert Counter(SlotMap.load(spark, str(tmp_path)).owners) == dict.fromkeys(
        range(4), 2048
    )


def test_writes_shard_rows_in_position_order(corpus, tmp_path):
    write_shards(assign_shards(corpus, plan_shards(corpus, 3)), str(tmp_path / "out"))
    files_by_shard = [
        list_data_files(tmp_path / "out" / f"shard={shard}") for shard in range(3)
    ]
    positions_by_shard = [
        pq.read_table(files)["position"].to_pylist() for files in files_by_shard
    ]
    assert all(
        positions == list(range(len(positions))) for positions in positions_by_shard
    )
    assert sum(map(len, positions_by_shard)) == 9000


def test_document_shards_query_produces_forty_balanced_shards(spark):
    data_dir = get_data_dir("sf0.01")
    rows = collect_sorted_rows(
        run_duckdb_sql("SELECT doc_id, encode(text) FROM documents", data_dir)
    )
    report_rows = collect_sorted_rows(queries.document_shards(spark, data_dir))
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes") for doc_id, text in rows
    ]
    assert [row[:4] for row in report_rows] == expected
    shard_sizes = get_shard_sizes((row[4], row[5], row[1]) for row in report_rows)
    assert len(shard_sizes) == 40 and max(shard_sizes) < 1.02 * min(shard_sizes)
