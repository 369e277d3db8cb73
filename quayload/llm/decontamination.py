"""Detect benchmark contamination, including edited or reordered items, with greedy string tiling.

The benchmark's seeds (token n-grams) are broadcast and joined to each document's seeds map-side,
so a seed that is common in the corpus does not become a hot key. Seed matches give an upper bound
on an item's tile coverage, and only pairs that could reach the threshold are tiled.

Text is case-folded and tokenized on whitespace and ASCII punctuation.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
)

from quayload.llm.hashing import (
    HashTable,
    sizes_to_offsets,
    concat_ranges,
    window_hashes,
)
from quayload.llm.rows import (
    select_keyed_texts,
    unique_column_name,
    text_bytes,
    join_result_column,
)
from quayload.llm.scratch import Scratch, stored
from quayload.llm.tasks import Rows, chunk_rows, map_rows
from quayload.llm.tiling import greedy_string_tiling
from quayload.llm.words import WHITE_SPACE, Spans, split_words

_SEPARATORS = WHITE_SPACE + string.punctuation.encode()
_BYTES_PER_ITEM = 64
_MATCHES_SCHEMA = (
    "key binary, item_id long, coverage double, "
    "tiles array<struct<item_start: int, text_start: int, length: int>>"
)


@dataclass(frozen=True)
class TilingConfig:
    """A document matches an item if tiles cover at least ``min_coverage`` of the item's tokens.

    A tile has at least ``min_match`` tokens. The benchmark is broadcast in blocks of about
    ``block_bytes`` of text, with one corpus scan per block. Block size does not affect results.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    block_bytes: int = 16 << 20

    def __post_init__(self):
        if min(self.min_match, self.block_bytes) < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "sizes must be positive, and min_coverage above 0 and at most 1"
            )


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``matches`` array of item id, ``coverage`` and ``tiles``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Tiles use zero-based token offsets.

    Null or empty texts on either side never match, nor do items shorter than ``min_match`` tokens.
    Long texts are not truncated. Rows are matched by text regardless of id, and duplicate items are
    listed once. Other columns are preserved unless they share a name with a new column. Empty input
    returns an empty result, and an empty benchmark flags no rows.
    """
    joined = join_result_column(
        docs, _find_matches_by_key(docs, benchmark, config), "matches"
    )
    columns = {
        "contaminated": isnotnull("matches"),
        "matches": coalesce("matches", array()),
    }
    return joined.withColumns(columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Drop the rows that `mark_contamination` would flag, preserving the input columns."""
    flag_col = unique_column_name(docs, "found")
    keys = _find_matches_by_key(docs, benchmark, config).select(
        "key", lit(True).alias(flag_col)
    )
    return (
        join_result_column(docs, keys, flag_col).filter(isnull(flag_col)).drop(flag_col)
    )


def _find_matches_by_key(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig
) -> DataFrame:
    texts = select_keyed_texts(docs).drop("doc_id")
    match_dfs = []
    with Scratch() as scratch:
        for items in _iter_benchmark_blocks(benchmark, config.block_bytes, scratch):
            index = docs.sparkSession.sparkContext.broadcast(_SeedIndex(items, config))
            match_dfs.append(
                scratch.store(map_rows(texts, _match_items, _MATCHES_SCHEMA, index))
            )
            index.destroy()
        matches = array_sort(collect_set(struct("item_id", "coverage", "tiles")))
        return stored(
            reduce(DataFrame.union, match_dfs)
            .groupBy("key")
            .agg(matches.alias("matches"))
        )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int, scratch: Scratch
) -> Iterator[list]:
    """Yield the distinct benchmark items in blocks of about ``block_bytes``."""
    items = benchmark.select(col("item_id").cast("long"), text_bytes().alias("text"))
    items = scratch.store(items.distinct())
    total_bytes = items.agg(F.sum(length("text") + _BYTES_PER_ITEM)).first()[0] or 0
    n_blocks = total_bytes // block_bytes + 1
    for block in range(n_blocks):
        yield items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
        ).collect()


def _tokens(texts: Sequence[bytes]) -> Spans:
    casefolded = [text.decode(errors="replace").casefold().encode() for text in texts]
    return split_words(casefolded, _SEPARATORS)


class _SeedIndex:
    """Inverted index from each seed to its start positions in the items' concatenated tokens."""

    def __init__(self, items: Sequence, config: TilingConfig):
        words = _tokens([item.text for item in items])
        self.tiling = config
        self._ids = [item.item_id for item in items]
        self._tokens = words.hashes()
        self._bounds = words.bounds

        seeds_per_item = np.maximum(np.diff(words.bounds) - config.min_match + 1, 0)
        positions = concat_ranges(words.bounds[:-1], seeds_per_item)
        seeds = window_hashes(self._tokens, config.min_match)[positions]
        unique_seeds, counts = np.unique(seeds, return_counts=True)
        self.seeds = HashTable.of(unique_seeds, np.arange(len(unique_seeds)))
        self._places = positions[np.argsort(seeds)]
        self._first_place = sizes_to_offsets(counts)

    def candidates(
        self, seed_ids: np.ndarray
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        """Yield the id and tokens of each item that could reach ``min_coverage`` on these seeds."""
        offsets = self._first_place[seed_ids]
        positions = np.sort(
            self._places[
                concat_ranges(offsets, self._first_place[seed_ids + 1] - offsets)
            ]
        )
        newly_covered = np.minimum(
            np.diff(positions, append=len(self._tokens)), self.tiling.min_match
        )
        item_indices = np.searchsorted(self._bounds, positions, "right") - 1
        items, group_starts = np.unique(item_indices, return_index=True)
        starts = self._bounds[items]
        ends = self._bounds[items + 1]
        max_coverage = np.add.reduceat(newly_covered, group_starts) / (ends - starts)
        for i in np.flatnonzero(max_coverage >= self.tiling.min_coverage):
            yield self._ids[items[i]], self._tokens[starts[i] : ends[i]]


def _match_items(rows: Rows, shared: Broadcast) -> Rows:
    index, config = shared.value, shared.value.tiling
    for chunk in chunk_rows(rows):
        words = _tokens([row.text for row in chunk])
        tokens = words.hashes()
        # A seed that spans two documents can only add a false positive, which tiling rejects.
        seed_ids = index.seeds.get(window_hashes(tokens, config.min_match))
        for row, doc_tokens, doc_seed_ids in zip(
            chunk, words.by_text(tokens), words.by_text(seed_ids)
        ):
            matched_seed_ids = doc_seed_ids[doc_seed_ids >= 0]
            if not len(matched_seed_ids):
                continue
            for item_id, item_tokens in index.candidates(np.unique(matched_seed_ids)):
                tiles = greedy_string_tiling(item_tokens, doc_tokens, config.min_match)
                coverage = sum(tile.length for tile in tiles) / len(item_tokens)
                if coverage >= config.min_coverage:
                    yield row.key, item_id, coverage, tiles
