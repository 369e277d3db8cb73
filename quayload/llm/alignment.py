"""Longest common subsequence (LCS) of two lists of lines, in linear memory (Hirschberg, 1975)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np


def find_lcs_indices(lines: Sequence[str], other_lines: Sequence[str]) -> list[int]:
    """Return the ascending indices in ``lines`` of an LCS with ``other_lines``."""
    codes = {
        line: code for code, line in enumerate(set(lines).intersection(other_lines))
    }
    positions = [position for position, line in enumerate(lines) if line in codes]
    left = [codes[lines[position]] for position in positions]
    right = [codes[line] for line in other_lines if line in codes]
    if left == right:
        return positions
    return [positions[index] for index in _align(np.array(left), np.array(right), 0)]


def _align(left: np.ndarray, right: np.ndarray, offset: int) -> Iterator[int]:
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    left = left[prefix_len : len(left) - suffix_len]
    right = right[prefix_len : len(right) - suffix_len]
    yield from range(offset, offset + prefix_len)
    offset += prefix_len
    if len(left) == 1 and left[0] in right:
        yield offset
    elif len(left) > 1 and len(right):
        mid = len(left) // 2
        lengths = (
            _lcs_lengths(left[:mid], right)
            + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
        )
        split = int(lengths.argmax())
        yield from _align(left[:mid], right[:split], offset)
        yield from _align(left[mid:], right[split:], offset + mid)
    yield from range(offset + len(left), offset + len(left) + suffix_len)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    size = min(len(left), len(right))
    return int(np.append(left[:size] != right[:size], True).argmax())


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``left`` with each prefix of ``right``."""
    row = np.zeros(len(right) + 1, np.int32)
    for code in left:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (right == code)))
    return row
