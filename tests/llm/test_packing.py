from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayload.llm import queries
from quayload.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    plan_slots,
)
from quayload.llm.tokenizer import ByteLevelTokenizer
from tests.llm.samples import (
    make_documents,
    reference_token_ids,
    make_prose,
    with_extra_columns,
)
from tests.support import get_data_dir, sort_rows, collect_sorted_rows, run_duckdb_sql


def naive_best_fit(lengths, capacity) -> list[int]:
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        best_fit = max(
            (used for used in sequence_lengths if used + length <= capacity), default=0
        )
        if best_fit:
            sequence_lengths.remove(best_fit)
        sequence_lengths.append(best_fit + length)
    return sorted(sequence_lengths)


def get_sequence_lengths(slots) -> list[int]:
    """Return sorted sequence lengths, asserting that sequence IDs and slots are contiguous."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(slots):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        token_ids = [*reference_token_ids(text), 2]
        for piece_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


@given(st.dictionaries(st.integers(1, 24), st.integers(1, 12)))
@settings(deadline=None)
def test_histogram_plan_matches_naive_best_fit(histogram):
    slots, ranks = [], defaultdict(list)
    for run in plan_slots(histogram, 24):
        ranks[run.length] += range(run.first_rank, run.end_rank)
        for index in range(run.end_rank - run.first_rank):
            sequence_index, slot_index = divmod(index, run.per_sequence)
            slots.append(
                (
                    run.first_sequence + sequence_index,
                    run.offset + slot_index * run.length,
                    run.length,
                )
            )
    assert ranks == {length: list(range(count)) for length, count in histogram.items()}
    assert get_sequence_lengths(slots) == naive_best_fit(
        Counter(histogram).elements(), 24
    )


def test_plan_size_is_bounded_for_large_corpus():
    histogram = {length: 10**12 // length for length in range(1, 1025)}
    assert len(plan_slots(histogram, 1024)) < 4 * 1024


def test_packing_round_trips_edge_case_rows(spark):
    rows = [(n, make_prose(n, n % 9)) for n in range(60)]
    rows += [
        (70, None),
        (71, ""),
        (None, "no id"),
        (5, make_prose(5, 5)),
        (72, make_prose("long", 3000)),
    ]
    rows += [(73, " the" * 15), (74, " the" * 16), (75, " the" * 31)]
    docs = make_documents(spark, rows, "piece", "length", "ids")
    pieces_df = split_into_pieces(docs, ByteLevelTokenizer.load(spark), 2, 16)
    packed_df = pack_pieces(
        with_extra_columns(pieces_df, "offset", "_rank", "_stripe"), 16
    )
    expected = sort_rows(expected_pieces(rows, 16))
    assert collect_sorted_rows(packed_df.select(*pieces_df.columns, "_rank")) == [
        (*row, "_rank") for row in expected
    ]
    sequence_lengths = get_sequence_lengths(
        collect_sorted_rows(packed_df.select("sequence_id", "offset", "length"))
    )
    assert sequence_lengths == naive_best_fit([row[3] for row in expected], 16)

    unpacked = [
        (doc_id, token_bytes[4 * start : 4 * end])
        for _, token_bytes, doc_ids, offsets in collect_sorted_rows(
            assemble_sequences(packed_df)
        )
        for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], 16])
    ]
    assert Counter(unpacked) == Counter((row[0], row[4]) for row in expected)


@pytest.mark.parametrize("length", [None, 17])
def test_rejects_null_or_oversized_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(spark.createDataFrame([(3,), (length,)], "length int"), 16)


def test_empty_input_returns_no_pieces(spark):
    pieces_df = split_into_pieces(
        make_documents(spark, []), ByteLevelTokenizer.load(spark), 2, 16
    )
    assert pack_pieces(pieces_df, 16).isEmpty()


def test_packed_pieces_query_matches_reference_token_ids_with_high_utilization(spark):
    data_dir = get_data_dir("sf0.001")
    pieces = expected_pieces(
        collect_sorted_rows(
            run_duckdb_sql("SELECT doc_id, text FROM documents", data_dir)
        ),
        1024,
    )
    report_rows = collect_sorted_rows(queries.packed_pieces(spark, data_dir))
    assert [row[:5] for row in report_rows] == sort_rows(
        (*row[:4], zlib.crc32(row[4])) for row in pieces
    )
    sequence_lengths = get_sequence_lengths(
        (row[5], row[6], row[3]) for row in report_rows
    )
    assert max(sequence_lengths) == 1024 and sum(sequence_lengths) > 0.95 * 1024 * len(
        sequence_lengths
    )
