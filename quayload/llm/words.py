"""Tokenize a batch of texts into arrays of word offsets."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from quayload.llm.hashing import sizes_to_offsets, span_hashes

WHITE_SPACE = b" \t\n\v\f\r"


class Spans(NamedTuple):
    """Byte spans ``data[start:end]``. Text ``i`` has the spans ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    def pieces(self, selection: np.ndarray) -> list[bytes]:
        offsets = zip(self.starts[selection].tolist(), self.ends[selection].tolist())
        return [self.data[start:end] for start, end in offsets]

    def by_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Split an array of per-span values into one array per text."""
        return [values[start:end] for start, end in pairwise(self.bounds.tolist())]


def split_words(texts: Sequence[bytes], separators: bytes = WHITE_SPACE) -> Spans:
    """Split texts into word spans. ``separators`` must include the space character."""
    data = b" ".join([b"", *texts, b""])
    in_word = np.frombuffer(data.translate(_word_byte_mask(separators)), bool)
    word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = word_boundaries[::2].copy()
    ends = word_boundaries[1::2].copy()
    bounds = np.searchsorted(
        starts, sizes_to_offsets([len(text) + 1 for text in texts])
    )
    return Spans(data, starts, ends, bounds)


@cache
def _word_byte_mask(separators: bytes) -> bytes:
    return bytes(byte not in separators for byte in range(256))
