"""Compare block-based audits with brute-force results, using small blocks to test boundaries."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest

from quayload.operators.calls import build_retry_report
from quayload.operators.profile import profile_columns, compute_split_bounds
from quayload.operators.topic_audits import audit_offsets, lateness_by_key
from tests.support import (
    sort_rows,
    get_physical_plan,
    make_kafka_record,
    collect_sorted_rows,
    create_kafka_df,
    parse_utc,
)


@pytest.mark.parametrize("block_bits", [0, 2, 16])
def test_offset_gaps(spark, block_bits):
    rng = random.Random(4)
    partitions = [
        sorted(rng.sample(range(2000), 1500)),
        sorted(rng.sample(range(2**45), 50)),
        list(range(60, 200)),
        [0, 63, 64, 127, 2**62],
        [7],
    ]
    records, expected = [], []
    for partition, offsets in enumerate(partitions):
        records += [
            make_kafka_record(None, offset, partition=partition) for offset in offsets
        ]
        gaps = [high - low - 1 for low, high in pairwise(offsets) if high - low > 1]
        stats = (
            len(offsets),
            offsets[0],
            offsets[-1],
            len(gaps),
            max(gaps, default=0),
            sum(gaps),
        )
        expected.append(("t", partition, *stats))
    rng.shuffle(records)
    assert (
        collect_sorted_rows(audit_offsets(create_kafka_df(spark, records), block_bits))
        == expected
    )


@pytest.mark.parametrize("block_bits", [0, 4, 16])
def test_lateness(spark, block_bits):
    rng = random.Random(5)
    records = []
    max_micros = {}
    delays = defaultdict(list)
    for offset in range(600):
        key, partition = rng.choice([None, b"", b"\xff", b"\xff", b"a"]), rng.randrange(
            2
        )
        micros = offset + rng.randrange(20)
        timestamp = f"2025-03-01 00:00:00.{micros:06}"
        records.append(
            make_kafka_record(
                None, offset, key=key, partition=partition, time=timestamp
            )
        )
        max_micros[key, partition] = max(max_micros.get((key, partition), 0), micros)
        delays[None if key is None else key.hex().upper()].append(
            max_micros[key, partition] - micros
        )
    rng.shuffle(records)
    assert collect_sorted_rows(
        lateness_by_key(create_kafka_df(spark, records), block_bits)
    ) == sort_rows(
        ("t", key, len(key_delays), sum(map(bool, key_delays)), max(key_delays))
        for key, key_delays in delays.items()
    )


@pytest.mark.parametrize("block_seconds", [1, 60])
def test_retry_report(spark, block_seconds):
    rng = random.Random(6)
    failure_reasons = {
        (200, "[]"): None,
        (200, "3"): "bad_body",
        (500, "{}"): "http_status",
        (None, None): "no_answer",
    }
    calls = sorted(
        (
            parse_utc("2025-03-01") + timedelta(seconds=rng.randrange(200)),
            call_id,
            rng.choice(["u", "v"]),
            rng.choice([None, "", "{}"]),
            *rng.choice(list(failure_reasons)),
        )
        for call_id in range(300)
    )
    expected = []
    for index, (_, call_id, url, params, status, body) in enumerate(calls):
        if reason := failure_reasons[status, body]:
            successful_ids = [
                call[1]
                for call in calls[index:]
                if call[2:] == (url, params, 200, "[]")
            ]
            expected.append(
                (
                    call_id,
                    url,
                    status,
                    reason,
                    successful_ids[0] if successful_ids else None,
                )
            )
    ddl = "called_at timestamp, call_id bigint, url string, params string, status int, body string"
    report_df = build_retry_report(spark.createDataFrame(calls, ddl), block_seconds)
    assert collect_sorted_rows(report_df) == sort_rows(expected)
    assert "NestedLoop" not in get_physical_plan(
        report_df
    ) and "Cartesian" not in get_physical_plan(report_df)


def test_profile_counts_empty_strings_as_non_null_and_skips_nested_columns(spark):
    df = spark.range(50_000).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN '' WHEN 1 THEN ' ' END AS text",
        "array(id) AS nested",
    )
    id_profile, text_profile = collect_sorted_rows(profile_columns(df))
    assert id_profile == ("id", 50_000, 0, pytest.approx(50_000, rel=0.05))
    assert text_profile == ("text", 50_000, 16_666, 2)


def test_split_bounds_preserve_ids_beyond_double_precision(spark):
    first_id = 2**62 + 1
    df = spark.range(first_id, first_id + 100)
    assert collect_sorted_rows(compute_split_bounds(df, "id", 4)) == [
        (n, first_id + 25 * n - 1, 100) for n in (1, 2, 3)
    ]
    assert compute_split_bounds(df.filter("id < 0"), "id", 4).isEmpty()
