"""Find maximal repeats using the longest common prefix (LCP) intervals of an enhanced suffix array.

LCP intervals follow Abouelhoda, Kurtz and Ohlebusch ("Replacing suffix trees with enhanced suffix
arrays", 2004). To partition the array, every window of the minimum repeat length is assigned an
anchor (minimizer): its substring with the smallest hash. Identical windows have the same anchor at
the same offset, so the suffixes around each anchor can be sorted and scanned independently of the
rest of the corpus. Word-based windows use the same candidate substrings, so most of them reuse an
existing anchor.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from quayload.llm.hashing import (
    sizes_to_offsets,
    mix64,
    concat_ranges,
    span_hashes,
    window_hashes,
)
from quayload.llm.words import split_words

# Candidate anchors have a 32-bit rank: the high half of the hash, then the offset within the chunk.
_SLAB_BYTES = 1 << 16
_OFFSET_MASK = np.uint32(_SLAB_BYTES - 1)
_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
MAX_WINDOW_BYTES = _SLAB_BYTES // 2


class RepeatThreshold(NamedTuple):
    """Minimum repeat size: ``length`` bytes or, if set, ``words`` words. Either is sufficient."""

    length: int
    words: int | None = None

    @property
    def fewest_bytes(self) -> int:
        return min(self.length, 2 * self.words - 1) if self.words else self.length


class SegmentBounds(NamedTuple):
    """Segment bounds for one text. Each segment spans a run of windows with one anchor offset."""

    anchors: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Segment(NamedTuple):
    """A byte string whose anchor starts at offset ``lead``."""

    key: bytes
    text: bytes
    lead: int


class Suffix(NamedTuple):
    """A segment's suffix at offset ``start``. ``before`` holds the preceding byte, if any."""

    text: bytes
    key: bytes
    start: int
    before: bytes


class Interval(NamedTuple):
    """The range ``[first, end)`` of a sorted list, with an LCP of exactly ``length`` bytes."""

    length: int
    first: int
    end: int


class _RankedChunk(NamedTuple):
    """A chunk of the concatenated texts at offset ``base``, with each candidate anchor's rank."""

    base: int
    text: bytes
    ranked: np.ndarray


def split_at_anchors(
    texts: Sequence[bytes], threshold: RepeatThreshold, anchor_length: int
) -> list[SegmentBounds]:
    """Split texts into segments so that each window is contained in its anchor's segment.

    A word window shorter than ``anchor_length`` is its own anchor and segment.
    """
    text_offsets = sizes_to_offsets([len(text) for text in texts])
    chunks = list(_iter_ranked_chunks(texts, threshold.length, anchor_length))
    segments = _split_byte_windows(
        chunks, text_offsets, threshold.length, anchor_length
    )
    if threshold.words:
        segments = np.hstack(
            [
                segments,
                *_split_word_windows(
                    chunks, _find_short_word_windows(texts, threshold), anchor_length
                ),
            ]
        )
        segments = _merge_runs(*segments[:, np.lexsort(segments[:2])])
    bounds = np.searchsorted(segments[1], text_offsets)
    segments[1:] -= np.repeat(text_offsets[:-1], np.diff(bounds))
    return [
        SegmentBounds(*segments[:, start:end])
        for start, end in pairwise(bounds.tolist())
    ]


def iter_suffix_blocks(segments: Sequence[Segment]) -> Iterator[list[Suffix]]:
    """Yield the suffix array of segments with a common anchor, in blocks that share no repeats.

    A maximal repeat can only start where the segments diverge when read backwards from the anchor.
    Each divergence point produces one block, and all other suffixes are skipped.
    """
    reversed_prefixes = sorted(
        (segment.text[: segment.lead][::-1], segment) for segment in segments
    )
    for distance, first, end in iter_lcp_intervals(
        [prefix for prefix, _ in reversed_prefixes]
    ):
        block = []
        for _, (key, text, anchor_offset) in reversed_prefixes[first:end]:
            start = anchor_offset - distance
            block.append(
                Suffix(text[start:], key, start, text[max(start - 1, 0) : start])
            )
        yield sorted(block)


def find_maximal_repeats(
    suffixes: Sequence[Suffix], min_length: int
) -> Iterator[Interval]:
    """Yield the left-maximal LCP intervals of at least ``min_length`` bytes, innermost first.

    A repeat is left-maximal if its occurrences have different preceding bytes, or one has none.
    """
    left_differs = (
        not one.before or one.before != other.before
        for one, other in pairwise(suffixes)
    )
    change_counts = list(accumulate(left_differs, initial=0))
    for interval in iter_lcp_intervals([suffix.text for suffix in suffixes]):
        if (
            interval.length >= min_length
            and change_counts[interval.end - 1] > change_counts[interval.first]
        ):
            yield interval


def iter_lcp_intervals(strings: Sequence[bytes]) -> Iterator[Interval]:
    """Traverse the LCP interval tree of sorted strings bottom-up, in one pass using a stack."""
    stack = [(-1, 0)]
    for end, lcp in enumerate(
        [*map(_common_prefix_length, strings, strings[1:]), -1], 1
    ):
        first = end - 1
        while lcp < stack[-1][0]:
            length, first = stack.pop()
            yield Interval(length, first, end)
        if lcp > stack[-1][0]:
            stack.append((lcp, first))


def _common_prefix_length(one: bytes, other: bytes) -> int:
    if other.startswith(one):
        return len(one)
    size = min(len(one), len(other))
    diff_bits = int.from_bytes(one[:size], "big") ^ int.from_bytes(other[:size], "big")
    return size - (diff_bits.bit_length() + 7) // 8


def _iter_ranked_chunks(
    texts: Sequence[bytes], window_length: int, anchor_length: int
) -> Iterator[_RankedChunk]:
    """Yield overlapping chunks, padded so that a full window starts at every text offset."""
    joined = b"".join([*texts, bytes(window_length)])
    for base in range(
        0, len(joined) - window_length + 1, _SLAB_BYTES - window_length + 1
    ):
        text = joined[base : base + _SLAB_BYTES]
        hashes = window_hashes(
            _BYTE_HASHES.take(np.frombuffer(text, np.uint8)), anchor_length
        )
        yield _RankedChunk(
            base, text, hashes & ~_OFFSET_MASK | np.arange(len(hashes), dtype=np.uint32)
        )


def _split_byte_windows(
    chunks: Sequence[_RankedChunk],
    text_offsets: np.ndarray,
    window_length: int,
    anchor_length: int,
) -> np.ndarray:
    """Return stacked `SegmentBounds` for all byte windows that do not cross a text boundary."""
    parts, prev_anchor_offset = [], -1
    for base, text, ranks in chunks:
        minimizer_offsets = (
            _sliding_minimum(ranks, window_length - anchor_length + 1) & _OFFSET_MASK
        )
        is_run_start = np.append(
            base + int(minimizer_offsets[0]) != prev_anchor_offset,
            minimizer_offsets[1:] != minimizer_offsets[:-1],
        )
        starts = np.flatnonzero(is_run_start)
        anchor_offsets = minimizer_offsets[is_run_start].astype(np.int64)
        anchor_hashes = span_hashes(
            text, anchor_offsets, anchor_offsets + anchor_length
        ).view(np.int64)
        parts.append(np.stack([anchor_hashes, base + anchor_offsets, base + starts]))
        prev_anchor_offset = base + int(minimizer_offsets[-1])
    runs = np.hstack(parts)
    runs = np.vstack(
        [runs, np.append(runs[2, 1:] + window_length - 1, text_offsets[-1])]
    )
    first_runs = np.searchsorted(runs[2], text_offsets[:-1], "right") - 1
    run_counts = (
        np.searchsorted(runs[2], text_offsets[1:] - window_length, "right") - first_runs
    )
    run_counts[np.diff(text_offsets) < window_length] = 0
    segments = runs[:, concat_ranges(first_runs, run_counts)]
    segments[2:] = segments[2:].clip(
        np.repeat(text_offsets[:-1], run_counts),
        np.repeat(text_offsets[1:], run_counts),
    )
    return segments


def _find_short_word_windows(
    texts: Sequence[bytes], threshold: RepeatThreshold
) -> np.ndarray:
    """Return the start and end offsets of word windows shorter than the byte threshold.

    Offsets refer to the concatenated texts. Each window is minimal: it includes only one byte of
    its first word and one byte of its last.
    """
    words = split_words(texts)
    window_counts = np.maximum(np.diff(words.bounds) - threshold.words + 1, 0)
    first_words = concat_ranges(words.bounds[:-1], window_counts)
    spans = np.stack(
        [
            words.ends[first_words] - 1,
            words.starts[first_words + threshold.words - 1] + 1,
        ]
    )
    # Offsets from `split_words` include a space before each text.
    spans -= np.repeat(np.arange(1, len(texts) + 1), window_counts)
    return spans.compress(spans[1] - spans[0] < threshold.length, axis=1)


def _split_word_windows(
    chunks: Sequence[_RankedChunk], windows: np.ndarray, anchor_length: int
) -> Iterator[np.ndarray]:
    """Yield stacked `SegmentBounds` for the word windows that start in each chunk.

    ``windows`` is the output of `_find_short_word_windows`.
    """
    bounds = np.searchsorted(windows[0], [chunk.base for chunk in chunks[1:]])
    for (base, text, ranks), chunk_windows in zip(
        chunks, np.split(windows, bounds, axis=1)
    ):
        starts, ends = chunk_windows - base
        sizes = np.minimum(ends - starts, anchor_length)
        minimizer_offsets = (
            _range_minimum(ranks, starts, ends - sizes + 1) & _OFFSET_MASK
        )
        sizes, anchor_offsets, starts, ends = _merge_runs(
            sizes, minimizer_offsets.astype(np.int64), starts, ends
        )
        anchor_hashes = span_hashes(text, anchor_offsets, anchor_offsets + sizes).view(
            np.int64
        )
        yield np.stack(
            [anchor_hashes, base + anchor_offsets, base + starts, base + ends]
        )


def _merge_runs(
    labels: np.ndarray, anchor_offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Merge consecutive ranges with the same label and anchor offset, and stack the results."""
    run_starts = np.flatnonzero(
        np.diff(labels, prepend=0) | np.diff(anchor_offsets, prepend=-1)
    )
    starts = np.minimum.reduceat(starts, run_starts)
    ends = np.maximum.reduceat(ends, run_starts)
    return np.stack([labels[run_starts], anchor_offsets[run_starts], starts, ends])


def _range_minimum(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    widths, minima = ends - starts, values[starts]
    for level in range(1, int(widths.max(initial=0)).bit_length()):
        half_width = 1 << level - 1
        query_indices = np.flatnonzero(widths >> level == 1)
        values = np.minimum(values[:-half_width], values[half_width:])
        minima[query_indices] = np.minimum(
            values[starts[query_indices]], values[ends[query_indices] - 2 * half_width]
        )
    return minima


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
