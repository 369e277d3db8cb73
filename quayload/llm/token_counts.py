"""Count tokens using a two-tier map-side lookup.

The first tier is a broadcast table of token counts for the corpus's most frequent pre-tokens. The
second is a per-worker cache that encodes the remaining pre-tokens on demand. Pre-tokens are never
shuffled as rows: the frequent ones are found by tree-aggregating one fixed-size frequency table
per task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from quayload.llm.hashing import HashTable, sizes_to_offsets, span_hashes
from quayload.llm.rows import doc_id, text_or_empty
from quayload.llm.tasks import Rows, chunk_rows, map_rows, tree_aggregate
from quayload.llm.tokenizer import ByteLevelTokenizer

_CHUNKS_PER_MERGE = 16


def count_tokens(
    docs: DataFrame, tokenizer: ByteLevelTokenizer, lookup: HashTable | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each input row.

    Counts match the tokenizer's output for the full text with no special tokens added; a special
    token in the text counts as one. ``lookup`` only affects performance. Pass the result of
    `build_token_count_lookup` for a previous corpus to avoid a scan.

    Null texts are treated as empty, and invalid UTF-8 is replaced with U+FFFD. Rows are counted
    independently, regardless of id. Other columns are ignored. Empty input produces empty output.
    """
    lookup = lookup or build_token_count_lookup(docs, tokenizer)
    tiers = docs.sparkSession.sparkContext.broadcast((lookup, tokenizer))
    return map_rows(
        select_valid_texts(docs),
        _count,
        "doc_id long, n_bytes long, n_tokens long",
        tiers,
    )


def build_token_count_lookup(
    docs: DataFrame,
    tokenizer: ByteLevelTokenizer,
    size: int = 1 << 16,
    longest: int = 64,
) -> HashTable:
    """Build a lookup table of token counts for the ``size`` most frequent pre-tokens.

    Only pre-tokens of at most ``longest`` bytes are considered. The table uses 24 bytes per entry,
    regardless of corpus size.
    """

    def merge(*partial_counts: pa.Table) -> pa.Table:
        return _merge_top_counts(list(partial_counts), size)

    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    top_counts = tree_aggregate(
        select_valid_texts(docs).select("text"),
        _tally,
        merge,
        broadcast_tokenizer,
        size,
        longest,
    )
    pretokens = top_counts["piece"].to_pylist()
    offsets = sizes_to_offsets([len(pretoken) for pretoken in pretokens])
    hashes = span_hashes(b"".join(pretokens), offsets[:-1], offsets[1:])
    return HashTable.of(hashes, tokenizer.encode_pieces(pretokens)[1])


def select_valid_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, converting the text to valid UTF-8 bytes for tokenization."""
    return docs.select(
        doc_id(), make_valid_utf8(text_or_empty()).cast("binary").alias("text")
    )


def _count(rows: Rows, tiers: Broadcast) -> Rows:
    lookup, tokenizer = tiers.value
    for chunk in chunk_rows(rows):
        spans = tokenizer.split([row.text for row in chunk])
        hashes = spans.hashes()
        token_counts = lookup.get(hashes)
        miss_indices = np.flatnonzero(token_counts < 0)
        miss_spans = spans._replace(
            starts=spans.starts[miss_indices], ends=spans.ends[miss_indices]
        )
        _, token_counts[miss_indices] = tokenizer.look_up(
            miss_spans, hashes[miss_indices]
        )
        for row, count in zip(
            chunk, np.diff(sizes_to_offsets(token_counts)[spans.bounds]).tolist()
        ):
            yield row.doc_id, len(row.text), count


def _tally(rows: Rows, tokenizer: Broadcast, size: int, longest: int) -> pa.Table:
    partial_counts = [
        pa.schema({"piece": pa.large_binary(), "count": pa.int64()}).empty_table()
    ]
    for chunk in chunk_rows(rows):
        spans = tokenizer.value.split([row.text for row in chunk])
        byte_lengths = spans.ends - spans.starts
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(byte_lengths)),
            pa.py_buffer(spans.data),
        ]
        pretokens = pa.Array.from_buffers(pa.large_binary(), len(byte_lengths), buffers)
        counts = pretokens.filter(byte_lengths <= longest).value_counts()
        partial_counts.append(pa.table(counts.flatten(), ["piece", "count"]))
        if len(partial_counts) > _CHUNKS_PER_MERGE:
            partial_counts = [_merge_top_counts(partial_counts, size)]
    return _merge_top_counts(partial_counts, size)


def _merge_top_counts(partial_counts: list[pa.Table], size: int) -> pa.Table:
    groups = (
        pa.concat_tables(partial_counts)
        .combine_chunks()
        .group_by("piece", use_threads=False)
    )
    totals = groups.aggregate([("count", "sum")]).rename_columns(["piece", "count"])
    return totals.take(np.argsort(-totals["count"].to_numpy())[:size])
