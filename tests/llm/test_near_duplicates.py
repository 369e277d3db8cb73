from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from quayload.llm import near_duplicates, queries, queries_sql
from quayload.llm.minhash import SIGNATURE_TYPE, MinHash
from quayload.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.samples import make_documents, replace_words, make_prose, words
from tests.support import (
    assert_matches_sql,
    get_data_dir,
    sort_rows,
    collect_sorted_rows,
)

BASE_TEXT = make_prose("base", 120)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "Two  words"),
    (5, "two\nWORDS"),
    (6, "two words more"),
    (7, BASE_TEXT),
    (7, BASE_TEXT),
    (8, replace_words(BASE_TEXT, 8, 1)),
    (8, "under the same id"),
    (None, BASE_TEXT),
    (None, "no id at all"),
    (9, "École"),
    (10, "école"),
]


def brute_force_duplicate_groups(rows):
    def get_shingles(text):
        tokens = text.encode().lower().split()
        return {
            tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
        }

    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if 100 * len(shingles[left] & shingles[right]) >= 75 * len(
            shingles[left] | shingles[right]
        ):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return sort_rows(
        (n, len(shingles[n]), min(groups[n]), n == min(groups[n])) for n in shingles
    )


def test_duplicate_groups_match_brute_force(spark):
    chain_words = words("chain", 400)
    template = make_prose("template", 80)
    texts = [replace_words(BASE_TEXT, seed, seed % 6) for seed in range(90)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [f"{template} {make_prose(seed, 8 + seed % 14)}" for seed in range(60)]
    # One pair exactly at the 0.75 Jaccard threshold and one just below it.
    texts += [" ".join(words("edge", 104)[:size]) for size in (104, 79)]
    texts += [" ".join(words("below", 104)[:size]) for size in (104, 78)]
    texts += [
        make_prose("long", 30_000),
        replace_words(make_prose("long", 30_000), "end", 200),
    ]
    rows = list(zip(random.Random(0).sample(range(-50, 500), len(texts)), texts))
    groups_df = find_near_duplicate_groups(make_documents(spark, rows), block_size=5)
    assert collect_sorted_rows(groups_df) == brute_force_duplicate_groups(rows)


def test_skips_pairwise_comparison_of_texts_sharing_only_a_template(spark, monkeypatch):
    original_remaining_tiles = near_duplicates._remaining_tiles
    tile_row_counts = []

    def spy_remaining_tiles(*dfs):
        tile_row_counts.append(original_remaining_tiles(*dfs).count())
        return original_remaining_tiles(*dfs)

    monkeypatch.setattr(near_duplicates, "_remaining_tiles", spy_remaining_tiles)
    rows = [(n, f"{BASE_TEXT} {make_prose(n, 22)}") for n in range(2000)]
    rows += [(-1, replace_words(rows[7][1], "copy", 1))]
    groups_df = find_near_duplicate_groups(make_documents(spark, rows), block_size=4)
    assert collect_sorted_rows(groups_df.filter("NOT kept")) == [
        (7, 138, -1, False)
    ] and tile_row_counts[0] < len(rows)


def test_assigns_a_group_to_every_edge_case_row(spark):
    docs = make_documents(spark, EDGE_CASE_ROWS, "key", "node", "kept", "signature")
    assert collect_sorted_rows(find_near_duplicate_groups(docs)) == sort_rows(
        [
            *[(doc_id, 0, doc_id, True) for doc_id in (1, 2, 3)],
            *[(doc_id, 1, doc_id, True) for doc_id in (4, 6, 8, 9, 10, None)],
            *[(7, 116, 7, True)] * 2,
            (5, 1, 4, False),
            (8, 116, 7, False),
            (None, 116, 7, False),
        ]
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = make_documents(spark, EDGE_CASE_ROWS, "_key", "key")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = {EDGE_CASE_ROWS[index] for index in (0, 1, 2, 3, 5, 6, 9, 11, 12, 13)}
    assert collect_sorted_rows(deduplicated_df) == sort_rows(
        (*row, "_key", "key") for row in expected
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).isEmpty()


def test_near_duplicates_query_matches_sql(spark):
    data_dir = get_data_dir("sf0.01")
    assert_matches_sql(
        queries.near_duplicates(spark, data_dir), queries_sql.NEAR_DUPLICATES, data_dir
    )


def test_prunes_pairs_when_posterior_is_below_miss_probability():
    similarity = np.linspace(0, 1, 200_001)

    def compute_posterior(n_matches, n_compared):
        density = similarity**n_matches * (1 - similarity) ** (n_compared - n_matches)
        return density[similarity >= 0.75].sum() / density.sum()

    thresholds = MinHash(miss_probability=1e-3).needed_matches
    assert list(thresholds) == [32, 64, 96, 128]
    for n_compared, min_matches in thresholds.items():
        assert (
            compute_posterior(min_matches - 1, n_compared)
            < 1e-3
            <= compute_posterior(min_matches, n_compared)
        )


@pytest.mark.parametrize("shared, survivors", [(75, 500), (30, 0)])
def test_minhash_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs(
    shared, survivors
):
    minhash = MinHash()
    n_exclusive = (100 - shared) // 2
    unions = np.random.default_rng(0).integers(0, 2**64, (500, 100), np.uint64)
    hash_sets = [
        hashes
        for union in unions
        for hashes in (union[: n_exclusive + shared], union[n_exclusive:])
    ]
    signatures = np.stack(
        [
            np.frombuffer(minhash.signature(hashes), SIGNATURE_TYPE)
            for hashes in hash_sets
        ]
    )
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(
        shared / 100, abs=0.01
    )
    assert (
        len(minhash.survivors(signatures, np.arange(1000).reshape(-1, 2))) == survivors
    )
