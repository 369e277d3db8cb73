"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from quayload.llm.hashing import window_hashes

# Marked tokens are overwritten with these sentinels, which match nothing in the other sequence.
_MARKED_IN_ITEM, _MARKED_IN_TEXT = 0, 1


class Tile(NamedTuple):
    """A match of ``length`` consecutive tokens between an item and a text."""

    item_start: int
    text_start: int
    length: int


def greedy_string_tiling(
    item: np.ndarray, text: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest match of unmarked token hashes, down to length ``min_match``.

    Tiles never overlap and may appear in any order in either sequence. Ties are broken by the
    earliest position in the item, then in the text. The search length is halved after each scan.
    """
    item, text, tiles = item.copy(), text.copy(), []
    search_length = max(min(len(item), len(text)), min_match)
    while True:
        heap = [
            _match_priority(match)
            for match in _find_maximal_matches(item, text, search_length)
        ]
        heapq.heapify(heap)
        while heap:
            _, match = heapq.heappop(heap)
            item_slice = item[match.item_start :][: match.length]
            text_slice = text[match.text_start :][: match.length]
            is_unmarked = item_slice == text_slice
            if is_unmarked.all():
                item_slice[:], text_slice[:] = _MARKED_IN_ITEM, _MARKED_IN_TEXT
                tiles.append(match)
            else:
                for submatch in _find_unmarked_submatches(
                    match, is_unmarked, search_length
                ):
                    heapq.heappush(heap, _match_priority(submatch))
        if search_length == min_match:
            return sorted(tiles)
        search_length = max(search_length // 2, min_match)


def _match_priority(match: Tile) -> tuple[int, Tile]:
    return -match.length, match


def _find_maximal_matches(
    item: np.ndarray, text: np.ndarray, search_length: int
) -> Iterator[Tile]:
    """Yield matches of at least ``search_length`` tokens that cannot be extended on either side."""
    item_hashes = window_hashes(item, search_length)
    text_hashes = window_hashes(text, search_length)
    starts_by_hash = defaultdict(lambda: defaultdict(list))
    for item_start, window_hash in enumerate(item_hashes.tolist()):
        starts_by_hash[window_hash][
            item[item_start - 1] if item_start else _MARKED_IN_ITEM
        ].append(item_start)

    for text_start in np.flatnonzero(np.isin(text_hashes, item_hashes)).tolist():
        prev_text_token = text[text_start - 1] if text_start else _MARKED_IN_TEXT
        for prev_item_token, candidates in starts_by_hash[
            int(text_hashes[text_start])
        ].items():
            for item_start in candidates if prev_item_token != prev_text_token else ():
                max_length = min(len(item) - item_start, len(text) - text_start)
                is_equal = (
                    item[item_start : item_start + max_length]
                    == text[text_start : text_start + max_length]
                )
                length = max_length if is_equal.all() else int(is_equal.argmin())
                if length >= search_length:
                    yield Tile(item_start, text_start, length)


def _find_unmarked_submatches(
    match: Tile, is_unmarked: np.ndarray, min_length: int
) -> Iterator[Tile]:
    run_bounds = np.flatnonzero(np.diff(is_unmarked, prepend=False, append=False))
    for start, end in run_bounds.reshape(-1, 2).tolist():
        if end - start >= min_length:
            yield Tile(match.item_start + start, match.text_start + start, end - start)
