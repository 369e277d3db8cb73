"""Test JSON and delimited text parsing against Python's parsers. Malformed inputs are synthetic."""

from __future__ import annotations

import csv
import io
import json
import random

from pyspark.sql.functions import array, col, inline, transform
from pyspark.sql.types import DataType

from quayload import FileSource
from quayload.functions.delimited import field_text, parse_line, split_raw_fields
from quayload.functions.json_text import is_json_document, parse_object, parse_records
from quayload.operators.documents import audit_documents, parse_documents
from quayload.operators.lines import check_lines
from quayload.operators.messages import validate_messages, dead_letters, decode_messages
from tests.support import (
    sort_rows,
    get_physical_plan,
    make_kafka_record,
    collect_sorted_rows,
    create_kafka_df,
    parse_utc,
    write_files,
)

DOCUMENT = '{"a":"x y","s":{"b":2,"t":{"u":"v"}},"p":[{"q":1},{"q":"two"}],"m":{"x":"y"},"z":3}'
DOCUMENT_DDL = (
    "a string, s struct<b int, t struct<u string>>, p array<struct<q int>>, "
    "m map<string,string>, z int"
)


def create_text_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "id int, text string")


def generate_malformed_json(text: str) -> list[str]:
    """Return truncations and single-character deletions or insertions with no valid JSON prefix."""
    positions = range(1, len(text))
    variants = [text[:pos] for pos in positions] + [
        text[:pos] + text[pos + 1 :] for pos in positions
    ]
    variants += [text[:pos] + char + text[pos:] for pos in positions for char in ",x\t"]

    def is_malformed(variant: str) -> bool:
        try:
            json.JSONDecoder().raw_decode(variant)
        except ValueError:
            return True
        return False

    return list(filter(is_malformed, variants))


def test_rejects_json_with_syntax_errors(spark):
    schema = DataType.fromDDL(DOCUMENT_DDL)
    text_col = col("text")
    variants = generate_malformed_json(DOCUMENT) + generate_malformed_json(
        f"[{DOCUMENT},{{}}]"
    )
    result_df = create_text_df(spark, variants).select(
        is_json_document(text_col),
        parse_records(text_col, schema).isNull(),
        parse_object(text_col, schema)["payload"].isNull(),
        parse_object(text_col, schema)["fault"],
    )
    assert set(collect_sorted_rows(result_df)) == {(False, True, True, "not_an_object")}


def test_malformed_json_line_yields_null_row_without_affecting_other_lines(
    spark, tmp_path
):
    variants = generate_malformed_json(DOCUMENT)
    input_dir = write_files(tmp_path, {"a.jsonl": "\n".join([*variants, DOCUMENT])})
    source = FileSource(
        input_dir, "json", DataType.fromDDL(DOCUMENT_DDL), {"multiLine": False}
    )
    rows = collect_sorted_rows(source.read(spark))
    assert rows[0][0] == "x y" and rows[1:] == [(None,) * 5] * len(variants)


def test_parse_documents_yields_row_per_record_and_null_row_if_malformed(spark):
    bodies = ['{"n":1,"b":true}', '[{"n":"2","b":false},{"n":3,"b":null}]', "[]"]
    df = create_text_df(spark, [*bodies, "{oops", "7", " ", None])
    schema = DataType.fromDDL("n int, b boolean")
    valid_rows = [(0, 1, True), (1, 3, None), (1, None, False)]

    def make_null_rows(*ids):
        return [(row_id, None, None) for row_id in ids]

    assert (
        collect_sorted_rows(parse_documents(df, "text", schema, keep_broken=False))
        == valid_rows
    )
    assert collect_sorted_rows(
        parse_documents(df, "text", schema)
    ) == valid_rows + make_null_rows(3, 4)
    with_blank_df = parse_documents(df, "text", schema, keep_blank=True)
    assert collect_sorted_rows(with_blank_df) == valid_rows + make_null_rows(3, 4, 5, 6)


def test_audit_flags_arrays_with_non_object_elements(spark):
    df = create_text_df(spark, ["[{}]", "[1]", "[{},null]", "[[{}]]", '"text"'])
    audit_df = audit_documents(df, "text", DataType.fromDDL("n int"))
    assert [
        state for _, state in collect_sorted_rows(audit_df.select("id", "state"))
    ] == ["ok"] + ["broken"] * 4


def test_decode_messages_yields_row_per_record_with_kafka_timestamp(spark):
    messages = [
        {"A b": 1, "c": "y"},
        {"A b": "z", "c": "y"},
        "{oops",
        None,
        b'{"c":"\xff"}',
    ]
    kafka_df = create_kafka_df(
        spark,
        [make_kafka_record(message, time="2020-01-02 03:04") for message in messages],
    )
    decoded_df = decode_messages(kafka_df, DataType.fromDDL("`A b` int, c string"))
    payloads = [(1, "y"), (None, "y"), (None, None), (None, None), (None, None)]
    assert decoded_df.columns == ["a_b", "c", "kafka_topic", "row_insert_ts"]
    assert collect_sorted_rows(decoded_df) == [
        (*payload, "t", parse_utc("2020-01-02 03:04")) for payload in payloads
    ]


def test_filters_on_parsed_columns_do_not_reparse(spark):
    schema = DataType.fromDDL("a int, b date")
    validated_df = validate_messages(
        create_kafka_df(spark, [make_kafka_record({})]), schema
    )
    parse_count = get_physical_plan(validated_df).count("from_json")
    assert (
        get_physical_plan(dead_letters(validated_df)).count("from_json") == parse_count
    )
    files_df = spark.createDataFrame([("1,x",)], "file_content string")
    assert (
        get_physical_plan(check_lines(files_df, schema).filter("reason IS NULL")).count(
            "from_csv"
        )
        == 1
    )


def test_number_with_unit_suffix_parses_as_null(spark, tmp_path):
    expected = {
        "3d": None,
        "5f": None,
        "0x1p3": None,
        "-.5": -0.5,
        "1e3": 1e3,
        "Inf": float("inf"),
    }
    lines = [f"{field},{field}" for field in expected]
    schema = DataType.fromDDL("text string, `Max. kg` double")
    parsed_df = create_text_df(spark, lines).select(
        inline(array(parse_line(col("text"), schema, ",")))
    )
    csv_df = FileSource(
        write_files(tmp_path, {"a.csv": "\n".join(lines)}), "csv", schema
    ).read(spark)
    assert (
        dict(collect_sorted_rows(parsed_df))
        == dict(collect_sorted_rows(csv_df))
        == expected
    )


def test_quoted_fields_round_trip_in_lines_and_files(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        ["".join(rng.choices('a|"\\ #é,\t', k=rng.randint(0, 4))) for _ in range(3)]
        for _ in range(3000)
    ]
    rows.append(['"|' * 50_000, "", "x"])
    buffer = io.StringIO()
    csv.writer(buffer, delimiter="|", lineterminator="\n").writerows(rows)
    expected = sort_rows(tuple(field or None for field in row) for row in rows)

    schema = DataType.fromDDL("a string, b string, c string")
    line_col = col("text")
    lines_df = create_text_df(spark, buffer.getvalue().splitlines())
    split_df = lines_df.select(transform(split_raw_fields(line_col, "|"), field_text))
    assert (
        sort_rows(tuple(fields) for (fields,) in collect_sorted_rows(split_df))
        == expected
    )
    assert (
        collect_sorted_rows(
            lines_df.select(inline(array(parse_line(line_col, schema, "|"))))
        )
        == expected
    )
    input_dir = write_files(tmp_path, {"a.psv": buffer.getvalue()})
    assert (
        collect_sorted_rows(
            FileSource(input_dir, "csv", schema, {"sep": "|"}).read(spark)
        )
        == expected
    )
