"""Best-fit packing of documents into training sequences, planned on a histogram of lengths.

Best-fit decreasing treats pieces of equal length as interchangeable, so it only needs their counts.
The plan is a list of slot runs whose size depends only on the sequence length. Each piece is then
assigned to a slot by its rank among the pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    floor,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

from quayload.llm.rows import create_literal_df, with_row_number, unique_column_name
from quayload.llm.scratch import stored
from quayload.llm.tasks import Rows, chunk_rows, map_rows
from quayload.llm.token_counts import select_valid_texts
from quayload.llm.tokenizer import ID_TYPE, ByteLevelTokenizer

# Pieces are ranked in stripes of at most 2 ** 20 consecutive rows from one partition.
_STRIPE_BITS = 20


class SlotRun(NamedTuple):
    """Slots for the pieces of one length with ranks in ``[first_rank, end_rank)``.

    Each sequence from ``first_sequence`` on holds ``per_sequence`` pieces, starting at ``offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    offset: int


def split_into_pieces(
    docs: DataFrame, tokenizer: ByteLevelTokenizer, end_id: int, capacity: int
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each document is tokenized and terminated with ``end_id``. It is split only if it exceeds
    ``capacity``, in which case every piece after the first is full. ``ids`` holds the token ids as
    little-endian unsigned 32-bit integers.

    A null or empty text produces one piece containing only ``end_id``. Rows are split independently
    regardless of ``doc_id``. Other columns are ignored, and empty input returns an empty result.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_rows(
        select_valid_texts(docs), _cut, schema, broadcast_tokenizer, end_id, capacity
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence based on its ``length``.

    Sequences are numbered from 0 and filled without gaps. Pieces of equal length, including
    duplicates, are assigned slots in read order. A null or out-of-range length raises `ValueError`.
    Other columns are preserved unless they share a name with a new column.
    """
    row_id_col, rank_col, run_col = (
        unique_column_name(pieces, name) for name in ("serial", "rank", "run")
    )
    materialized = stored(pieces.withColumn(row_id_col, monotonically_increasing_id()))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    plan = create_literal_df(
        pieces.sparkSession, plan_slots(histogram, capacity), SlotRun._fields
    )
    runs = broadcast(plan.select(struct("*").alias(run_col)))
    ranked = with_row_number(
        materialized,
        rank_col,
        "length",
        shiftright(row_id_col, _STRIPE_BITS),
        [row_id_col],
    )
    run, length = col(run_col), col("length")
    slot_index = col(rank_col) - run["first_rank"]
    join_condition = (
        (length == run["length"])
        & (slot_index >= 0)
        & (col(rank_col) < run["end_rank"])
    )
    placement = {
        "sequence_id": run["first_sequence"] + floor(slot_index / run["per_sequence"]),
        "offset": run["offset"] + slot_index % run["per_sequence"] * length,
    }
    return (
        ranked.join(runs, join_condition)
        .withColumns(placement)
        .drop(row_id_col, rank_col, run_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRun]:
    """Run best-fit decreasing bin packing on a histogram of piece lengths.

    Open sequences are tracked as id ranges with equal free space. Each length adds at most two
    ranges, and filling a range at least halves its free space, so there are
    O(capacity * log capacity) runs.
    """
    runs, n_sequences = [], 0
    open_ranges: list[tuple[int, int, int]] = []
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            best_fit = bisect_left(open_ranges, (length,))
            if best_fit < len(open_ranges):
                free_space, first_id, size = open_ranges.pop(best_fit)
            else:
                free_space = capacity
                first_id = n_sequences
                size = -((rank - count) // (capacity // length))
                n_sequences += size
            per_sequence = free_space // length
            n_assigned = min(count - rank, size * per_sequence)
            runs.append(
                SlotRun(
                    length,
                    rank,
                    rank + n_assigned,
                    first_id,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += n_assigned

            n_full, remainder = divmod(n_assigned, per_sequence)
            n_partial = int(remainder > 0)
            for n_added, subrange_size in (
                (per_sequence, n_full),
                (remainder, n_partial),
                (0, size - n_full - n_partial),
            ):
                if subrange_size:
                    insort(
                        open_ranges,
                        (free_space - n_added * length, first_id, subrange_size),
                    )
                first_id += subrange_size
    return runs


def _cut(rows: Rows, tokenizer: Broadcast, end_id: int, capacity: int) -> Rows:
    end_bytes = np.array([end_id], ID_TYPE).tobytes()
    id_size = ID_TYPE.itemsize
    for chunk in chunk_rows(rows):
        for row, ids in zip(chunk, tokenizer.value.encode([row.text for row in chunk])):
            encoded = ids.tobytes() + end_bytes
            boundaries = [0, *range(len(ids) % capacity + 1, len(ids) + 2, capacity)]
            for piece, (start, end) in enumerate(pairwise(boundaries)):
                yield row.doc_id, piece, start, end - start, encoded[
                    start * id_size : end * id_size
                ]
