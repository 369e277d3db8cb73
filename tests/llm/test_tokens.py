from __future__ import annotations

from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayload.llm import queries
from quayload.llm.token_counts import count_tokens, build_token_count_lookup
from quayload.llm.tokenizer import ByteLevelTokenizer
from tests.llm.samples import (
    make_documents,
    reference_token_ids,
    make_prose,
    tokenizer_path,
)
from tests.support import (
    get_data_dir,
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_duckdb_sql,
)

FRAGMENTS = [
    *"astdmlSé中1²٣!'’_\0\u0301😀",
    *"  \n\t\r\x1c\x85\xa0\u180e\u2003\u3000",
    *["re", "ve", "ll", "'s", "'ll", "<|endoftext|>", "<|endof", "text|>"],
]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)


@cache
def small_cached_tokenizer() -> ByteLevelTokenizer:
    return ByteLevelTokenizer(Path(tokenizer_path()).read_text(), cache_size=16)


@given(st.lists(EDGE_CASE_TEXTS | st.text(max_size=12), min_size=1, max_size=8))
@settings(deadline=None, max_examples=400)
def test_token_ids_match_reference_when_cache_overflows(texts):
    actual = small_cached_tokenizer().encode([text.encode() for text in texts])
    assert [token_ids.tolist() for token_ids in actual] == [
        reference_token_ids(text) for text in texts
    ]


def test_counts_tokens_in_edge_case_rows_without_shuffle(spark):
    rows = [(1, None), (2, ""), (3, "a <|endoftext|> b"), (3, "a <|endoftext|> b")]
    rows += [(None, "no id"), (4, make_prose("long", 90_000)), (5, "x" * 50_000)]
    docs = make_documents(spark, rows, "n_tokens", "summary")
    counts_df = count_tokens(docs, ByteLevelTokenizer.load(spark))
    expected = [
        (doc_id, len((text or "").encode()), len(reference_token_ids(text)))
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(counts_df) == sort_rows(
        expected
    ) and "Exchange" not in get_physical_plan(counts_df)


def test_invalid_utf8_counts_as_replacement_character(spark):
    # Synthetic input with a deliberately invalid UTF-8 byte.
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    counts_df = count_tokens(docs, ByteLevelTokenizer.load(spark))
    assert collect_sorted_rows(counts_df) == [
        (1, 5, len(reference_token_ids("a\ufffdb")))
    ]


def test_broadcast_lookup_contains_only_most_frequent_pre_tokens(spark):
    tokenizer = ByteLevelTokenizer.load(spark)
    docs = make_documents(
        spark, [(n, f" zqxj zqxj the the {make_prose(n, 3)}") for n in range(40)]
    )
    lookup = build_token_count_lookup(docs, tokenizer, size=2)
    actual = lookup.get(tokenizer.split([b" zqxj the."]).hashes())
    assert actual.tolist() == [len(reference_token_ids(" zqxj")), 1, -1]


def test_empty_input_returns_no_counts(spark):
    assert count_tokens(
        make_documents(spark, []), ByteLevelTokenizer.load(spark)
    ).isEmpty()


def test_rejects_tokenizer_that_modifies_text(spark):
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelTokenizer.load(spark, tokenizer_path("word_bpe_49k.json"))


def test_token_counts_query_matches_reference_tokenizer(spark):
    data_dir = get_data_dir("sf0.001")
    rows = collect_sorted_rows(
        run_duckdb_sql("SELECT doc_id, strlen(text), text FROM documents", data_dir)
    )
    expected = [
        (doc_id, size, len(reference_token_ids(text))) for doc_id, size, text in rows
    ]
    assert collect_sorted_rows(queries.token_counts(spark, data_dir)) == [
        (*row, row[2] > 1024) for row in expected
    ]
