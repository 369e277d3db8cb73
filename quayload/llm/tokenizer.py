"""A byte-level BPE tokenizer that encodes each distinct pre-token once per worker.

BPE merges never cross pre-token boundaries, so a text's token ids are the concatenated ids of its
pre-tokens. Pre-tokenization is vectorized, and encoding is delegated to the ``tokenizers`` library.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from collections.abc import Sequence
from functools import cache, cached_property
from itertools import chain, count, pairwise

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from quayload.llm.hashing import HashTable, sizes_to_offsets, concat_ranges
from quayload.llm.words import Spans
from quayload.storage import Storage, join_path

ID_TYPE = np.dtype("<u4")
DEFAULT_FILE = "byte_bpe_50k.json"

# Contraction suffixes that the byte-level pre-tokenizer keeps attached to the apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# One sample per character class: letter, number and symbol. A character that does not form a
# single pre-token with any of them is whitespace.
_KIND_SAMPLES = "a1!"
_SPACE, _UNKNOWN = 3, 4
_IDS_PER_ENTRY = 8


class ByteLevelTokenizer:
    """Wrapper for a ``tokenizers`` definition. When broadcast, each worker builds its own cache."""

    def __init__(self, definition: str, cache_size: int = 1 << 20):
        _require_byte_level(json.loads(definition))
        self._definition = definition
        self._cache_size = cache_size

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> ByteLevelTokenizer:
        """Load from any storage backend. Defaults to `DEFAULT_FILE` in ``$TOKENIZER_DIR``."""
        if path is None:
            path = join_path(
                f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}", DEFAULT_FILE
            )
        return cls(Storage(spark).read_text(path))

    def __getstate__(self) -> dict:
        return {"_definition": self._definition, "_cache_size": self._cache_size}

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token ids of each text, without adding special tokens."""
        spans = self.split(texts)
        starts, lengths = self.look_up(spans, spans.hashes())
        ids = self._cache.ids[concat_ranges(starts, lengths)]
        return np.split(ids, sizes_to_offsets(lengths)[spans.bounds[1:-1]])

    def look_up(
        self, spans: Spans, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pre-token's cache offset and token count, encoding any cache misses."""
        cache = self._cache
        entries = cache.table.get(hashes)
        miss_indices = np.flatnonzero(entries < 0)
        new_hashes, first_indices, inverse = np.unique(
            hashes[miss_indices], return_index=True, return_inverse=True
        )
        num_bytes = int((spans.ends - spans.starts)[miss_indices[first_indices]].sum())
        if not cache.has_room(len(new_hashes), num_bytes):
            capacity = max(
                self._cache_size, len(hashes), len(spans.data) // _IDS_PER_ENTRY + 1
            )
            self._cache = _PretokenCache(capacity)
            return self.look_up(spans, hashes)
        entries[miss_indices] = cache.add(
            new_hashes, *self.encode_pieces(spans.pieces(miss_indices[first_indices]))
        )[inverse]
        starts = cache.bounds[entries]
        return starts, cache.bounds[entries + 1] - starts

    def encode_pieces(
        self, pretokens: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode with ``tokenizers`` and return the flattened ids and the count per pre-token."""
        tokenize = self._library.model.tokenize
        special_ids = self._special_ids
        ids = [
            special_ids.get(pretoken)
            or [token.id for token in tokenize(_to_byte_level_string(pretoken))]
            for pretoken in pretokens
        ]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), np.fromiter(
            map(len, ids), np.int64
        )

    def split(self, texts: Sequence[bytes]) -> Spans:
        """Split valid UTF-8 texts into pre-tokens. Each special token is a single pre-token."""
        joined = b"".join(texts)
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        special_spans = self._special_spans(joined, text_offsets)
        data = np.frombuffer(joined + bytes(2), np.uint8)
        char_classes = self._kinds(joined)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[special_spans.ravel()] = True
        split_mask = is_boundary.copy()
        split_mask[1 : len(char_classes)] |= char_classes[1:] != char_classes[:-1]

        # Split off the last character of a whitespace run that precedes other text. A space joins
        # the next pre-token; any other whitespace character becomes its own pre-token.
        whitespace_ends = (
            np.flatnonzero((char_classes[:-1] == _SPACE) & (char_classes[1:] != _SPACE))
            + 1
        )
        whitespace_ends = whitespace_ends[~is_boundary[whitespace_ends]]
        last_char_starts = whitespace_ends - 1
        for _ in range(2):
            last_char_starts -= (data[last_char_starts] & 0xC0) == 0x80
        split_mask[last_char_starts], split_mask[whitespace_ends] = True, data[
            last_char_starts
        ] != ord(" ")

        apostrophes = np.flatnonzero((data == ord("'")) & split_mask[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[
                    (data[matches + offset] == letter) & ~is_boundary[matches + offset]
                ]
            split_mask[matches + 1], split_mask[matches + 1 + len(suffix)] = False, True

        for start, end in special_spans:
            split_mask[start + 1 : end] = False
        split_offsets = np.flatnonzero(split_mask)
        return Spans(
            joined,
            split_offsets[:-1],
            split_offsets[1:],
            np.searchsorted(split_offsets, text_offsets),
        )

    def _special_spans(self, joined: bytes, text_offsets: np.ndarray) -> np.ndarray:
        pattern = self._special_pattern
        text_bounds = pairwise(text_offsets.tolist()) if pattern else []
        spans = [
            match.span()
            for bounds in text_bounds
            for match in pattern.finditer(joined, *bounds)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _kinds(self, joined: bytes) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        data = np.frombuffer(joined, np.uint8)
        class_by_byte = self._kinds_of(np.arange(256)).tobytes()
        char_classes = np.frombuffer(joined.translate(class_by_byte), np.uint8).copy()
        non_ascii_offsets = np.flatnonzero(data >= 0x80)
        non_ascii_bytes = data[non_ascii_offsets]
        code_points = np.frombuffer(
            non_ascii_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_classes[non_ascii_offsets] = self._kinds_of(code_points)[
            np.cumsum(non_ascii_bytes >= 0xC0) - 1
        ]
        return char_classes

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points, probing ``tokenizers`` for new ones to match its Unicode version."""
        class_cache = self._known_kinds
        pre_tokenize = self._library.pre_tokenizer.pre_tokenize_str
        for code_point in np.unique(
            code_points[class_cache[code_points] == _UNKNOWN]
        ).tolist():
            class_matches = [
                len(pre_tokenize(sample + chr(code_point))) == 1
                for sample in _KIND_SAMPLES
            ]
            class_cache[code_point] = (
                class_matches.index(True) if any(class_matches) else _SPACE
            )
        return class_cache[code_points]

    @cached_property
    def _known_kinds(self) -> np.ndarray:
        return np.full(0x110000, _UNKNOWN, np.uint8)

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _special_ids(self) -> dict[bytes, list[int]]:
        added_tokens = self._library.get_added_tokens_decoder()
        return {
            token.content.encode(): [token_id]
            for token_id, token in added_tokens.items()
        }

    @cached_property
    def _special_pattern(self) -> re.Pattern | None:
        special_tokens = sorted(self._special_ids, key=len, reverse=True)
        return (
            re.compile(b"|".join(map(re.escape, special_tokens)))
            if special_tokens
            else None
        )

    @cached_property
    def _cache(self) -> _PretokenCache:
        return _PretokenCache(self._cache_size)


class _PretokenCache:
    """Token id cache for up to ``capacity`` pre-tokens. Replaced with an empty cache when full."""

    def __init__(self, capacity: int):
        self.table = HashTable(capacity)
        self.bounds = np.zeros(capacity + 1, np.int64)
        self.ids = np.zeros(capacity * _IDS_PER_ENTRY, ID_TYPE)
        self._entries = 0

    def has_room(self, num_entries: int, num_ids: int) -> bool:
        id_offset = self.bounds[self._entries]
        return self._entries + num_entries < len(
            self.bounds
        ) and id_offset + num_ids <= len(self.ids)

    def add(
        self, hashes: np.ndarray, ids: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Insert new pre-tokens and return their entry indices."""
        entries = self._entries + np.arange(len(hashes))
        id_offset = self.bounds[self._entries]
        self.table.add(hashes, entries)
        self.bounds[entries + 1] = id_offset + np.cumsum(lengths)
        self.ids[id_offset : id_offset + len(ids)] = ids
        self._entries += len(hashes)
        return entries


def _to_byte_level_string(pretoken: bytes) -> str:
    return codecs.charmap_decode(pretoken, "strict", _byte_alphabet())[0]


@cache
def _byte_alphabet() -> str:
    """Return the vocabulary's byte-to-Unicode mapping.

    Visible Latin-1 characters map to themselves; other bytes map to code points from U+0100 up.
    """
    substitutes = map(chr, count(0x100))
    latin1_chars = map(chr, range(256))
    return "".join(
        char if char.isprintable() and char != " " else next(substitutes)
        for char in latin1_chars
    )


def _require_byte_level(definition: dict) -> None:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = ("lstrip", "rstrip", "single_word")
    if (
        definition["normalizer"]
        or definition["model"].get("dropout")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[option]
            for token in definition["added_tokens"]
            for option in unsupported_options
        )
    ):
        raise ValueError(
            "the tokenizer must be a plain byte-level BPE that leaves texts unchanged"
        )
