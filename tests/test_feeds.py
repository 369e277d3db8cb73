"""Compare each feed query with its reference SQL."""

from __future__ import annotations

import json
from collections import defaultdict
from contextlib import suppress
from itertools import product

import pytest

from quayload.feeds import (
    scans,
    scans_sql,
    weather,
)
from tests.awkward_inputs import write_edge_case_inputs, write_late_inputs
from tests.support import (
    assert_matches_sql,
    get_data_dir,
    collect_sorted_rows,
    run_duckdb_sql,
)


def parametrize_queries(cases):
    return pytest.mark.parametrize(
        "query, sql", cases, ids=[query.__name__ for query, _ in cases]
    )


@pytest.fixture(scope="module")
def awkward_inputs(tmp_path_factory) -> str:
    return write_edge_case_inputs(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module")
def late_inputs(tmp_path_factory) -> str:
    return write_late_inputs(tmp_path_factory.mktemp("late"))


def test_scan_profile_has_exact_counts_and_approximate_cardinality(spark):
    data_dir = get_data_dir("sf0.01")
    reference_table = run_duckdb_sql(scans_sql.PARCEL_SCANS, data_dir)
    profile = collect_sorted_rows(scans.profile_landed_topic(spark, data_dir))
    assert len(profile) == 8
    for name, row_count, null_count, approx_distinct in profile:
        exact_distinct = len(reference_table[name].drop_null().unique())
        assert (row_count, null_count) == (
            reference_table.num_rows,
            reference_table[name].null_count,
        )
        assert approx_distinct == pytest.approx(exact_distinct, rel=0.05, abs=2)


def test_compaction_preserves_records_and_writes_one_file_per_day(spark):
    data_dir = get_data_dir("sf0.001")
    daily_stats_df = scans.compact_landed_table(spark, data_dir)
    assert_matches_sql(
        daily_stats_df.drop("files_before", "files_after"),
        scans_sql.RECORDS_BY_DAY,
        data_dir,
    )
    assert collect_sorted_rows(
        daily_stats_df.selectExpr("max(files_before)", "max(files_after)")
    ) == [(8, 1)]


def flatten_to_rows(value, path=()) -> list[dict]:
    if isinstance(value, list):
        return [row for element in value for row in flatten_to_rows(element, path)] or [
            {}
        ]
    if isinstance(value, dict):
        field_rows = [
            flatten_to_rows(field_value, (*path, name))
            for name, field_value in value.items()
        ]
        return [
            dict(pair for row in rows for pair in row.items())
            for rows in product(*field_rows)
        ]
    return [{} if value is None else {"_".join(path): value}]


def test_ingestion_with_inferred_schemas_matches_manually_flattened_responses(spark):
    data_dir = get_data_dir("sf0.01")
    rows_by_endpoint = defaultdict(list)
    responses_sql = (
        "SELECT parse_filename(url, true), body FROM api_calls WHERE status = 200"
    )
    for endpoint, body in collect_sorted_rows(run_duckdb_sql(responses_sql, data_dir)):
        with suppress(TypeError, ValueError):
            payload = json.loads(body)
            if payload != [] and isinstance(payload, (dict, list)):
                rows_by_endpoint[endpoint] += flatten_to_rows(payload)
    type_rules = [({int}, "bigint"), ({int, float}, "double"), ({bool}, "boolean")]
    expected = set()
    for endpoint, rows in rows_by_endpoint.items():
        for name in set().union(*rows):
            value_types = [type(row[name]) for row in rows if name in row]
            data_type = next(
                (
                    sql_type
                    for py_types, sql_type in type_rules
                    if py_types >= set(value_types)
                ),
                "string",
            )
            expected.add((endpoint, name, data_type, len(rows), len(value_types)))
    assert (
        set(collect_sorted_rows(weather.ingest_api_without_schema(spark, data_dir)))
        == expected
    )
