from __future__ import annotations

import random
from pathlib import Path

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor

from quayload.llm.components import find_component_roots
from quayload.llm.hashing import HashTable, sizes_to_offsets, span_hashes, window_hashes
from quayload.llm.rows import with_row_number
from quayload.llm.scratch import Scratch, stored
from quayload.llm.words import split_words
from tests.support import collect_sorted_rows, collect_sorted_values


@given(st.lists(st.text("ab\0", max_size=20)))
@settings(deadline=None)
def test_span_hashes_match_iff_spans_are_equal(texts):
    offsets = sizes_to_offsets([len(text) for text in texts])
    hashes = span_hashes("".join(texts).encode(), offsets[:-1], offsets[1:]).tolist()
    assert len(set(zip(texts, hashes))) == len(set(texts)) == len(set(hashes))


@given(st.lists(st.integers(1, 3), max_size=40), st.integers(1, 13))
@settings(deadline=None)
def test_window_hashes_match_iff_windows_are_equal(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    hashes = window_hashes(np.array(values, np.uint64), width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


@given(st.lists(st.text("aé \t\n\v\f\r\xa0\x1c", max_size=12)))
@settings(deadline=None)
def test_splits_words_on_ascii_whitespace_and_text_boundaries(texts):
    encoded = [text.encode() for text in texts]
    word_spans = split_words(encoded)
    indices_by_text = word_spans.by_text(np.arange(len(word_spans.starts)))
    assert [word_spans.pieces(indices) for indices in indices_by_text] == [
        text.split() for text in encoded
    ]


def test_hash_table_resolves_collisions_in_last_slot():
    keys = np.uint64(2**64 - 1) - np.arange(20, dtype=np.uint64)
    table = HashTable.of(keys[:16], np.arange(16))
    assert table.get(keys).tolist() == [*range(16), -1, -1, -1, -1]
    assert table.get(np.zeros(1, np.uint64)).tolist() == [-1]


def test_finds_connected_components_in_long_chains_and_large_stars(spark):
    chain_nodes = random.Random(1).sample(range(60), 60)
    star_edges = [(999, leaf) for leaf in range(100, 400)]
    edges_df = spark.createDataFrame(
        [*zip(chain_nodes, chain_nodes[1:]), *star_edges, *star_edges, (7000, 7000)]
    )
    with Scratch() as scratch:
        roots = dict(collect_sorted_rows(find_component_roots(edges_df, scratch)))
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 400), 999], 100
    )


def test_row_numbers_per_group_are_consecutive_across_buckets(spark):
    df = spark.range(100).withColumn("odd", col("id") % 2)
    numbered_df = with_row_number(df, "rank", "odd", floor(col("id") / 7), ["id"])
    assert dict(collect_sorted_rows(numbered_df.select("id", "rank"))) == {
        n: n // 2 for n in range(100)
    }


def test_scratch_deletes_intermediate_files_and_keeps_result(spark):
    with Scratch() as scratch:
        intermediate_df = scratch.store(spark.range(3))
        files = [
            Path(path.removeprefix("file://")) for path in intermediate_df.inputFiles()
        ]
        assert all(
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for file in files
        )
        result_df = stored(intermediate_df)
    assert collect_sorted_values(result_df) == [0, 1, 2] and not any(
        file.exists() for file in files
    )
