from __future__ import annotations

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from quayload import (
    BadColumnNames,
    InvalidJob,
    ReusedName,
    SchemaMismatch,
    plan_job,
    run_job,
)
from tests.support import (
    SPARK_EXCEPTIONS,
    list_data_files,
    collect_sorted_rows,
    collect_sorted_values,
    wait_until,
    write_files,
    write_json,
    write_schema,
)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "in box").mkdir()
    return tmp_path / "in box"


@pytest.fixture
def archive(tmp_path):
    return tmp_path / "archive"


@pytest.fixture
def job(inbox, archive, table):
    def build_job_json(**overrides) -> str:
        defaults = {
            "source_system": "file",
            "src_sys_format": "text",
            "file_path": str(inbox),
            "archive_processed_files": "true",
            "archive_dir": str(archive),
            "table_location": table.location,
        }
        return json.dumps({**defaults, **overrides})

    return build_job_json


def read_file_contents(directory) -> list[str]:
    return sorted(path.read_text() for path in list_data_files(directory))


def test_json_is_flattened_then_mapped_then_cleaned(spark, job, inbox, tmp_path):
    write_files(
        inbox,
        {"a.json": '{"Id": 1, "from": {"Post Code": "007", "x": [1, 2]}, "m": {}}'},
    )
    ddl = (
        "Id int, `from` struct<`Post Code` string, x array<int>>, m map<string,string>"
    )
    job_json = job(
        src_sys_format="json",
        table_schema=write_schema(tmp_path, ddl),
        column_mapping_path=write_json(
            tmp_path / "mapping.json", {"Zip (US)": "from.Post Code"}
        ),
    )
    loaded_df = run_job(spark, job_json).read(spark)
    assert loaded_df.columns == ["id", "m", "zip_us", "from_x"]
    assert collect_sorted_rows(loaded_df) == [(1, [], "007", 1), (1, [], "007", 2)]


@pytest.mark.parametrize("rule, expected", [(None, [[1, 2]]), ("always", [1, 2])])
def test_primitive_arrays_are_flattened_only_when_configured(
    spark, job, inbox, tmp_path, rule, expected
):
    write_files(inbox, {"a.json": '{"a": [1, 2]}'})
    schema_path = write_schema(tmp_path, "a array<int>")
    job_json = job(
        source_system="json",
        src_sys_format=None,
        table_schema=schema_path,
        flatten=rule,
    )
    assert collect_sorted_values(run_job(spark, job_json).read(spark)) == expected


def test_per_load_archiving_preserves_files_with_reused_names(
    spark, job, inbox, archive
):
    for files in ({"a.log": "one", "empty %20+[1].log": ""}, {"a.log": "two"}, {}):
        write_files(inbox, files)
        table = run_job(spark, job())
    assert collect_sorted_values(table.read(spark)) == ["one", "two"]
    assert (read_file_contents(inbox), read_file_contents(archive)) == (
        [],
        ["", "one", "two"],
    )


def test_overwrite_with_empty_inbox_does_not_truncate_table(spark, job, inbox):
    job_json = job(src_sys_format="parquet", outputmode="overwrite")
    assert not run_job(spark, job_json).exists(spark)
    spark.range(2).write.parquet(str(inbox), mode="append")
    run_job(spark, job_json)
    assert collect_sorted_values(run_job(spark, job_json).read(spark)) == [0, 1]


def test_missing_source_file_fails_unless_already_archived(spark, job, inbox):
    job_json = job(file_path=str(inbox / "daily.log"))
    with pytest.raises(SPARK_EXCEPTIONS, match="PATH_NOT_FOUND"):
        run_job(spark, job_json)
    write_files(inbox, {"daily.log": "one", "other.log": "not ours"})
    run_job(spark, job_json)
    assert collect_sorted_values(run_job(spark, job_json).read(spark)) == ["one"]
    assert read_file_contents(inbox) == ["not ours"]


def test_files_are_not_archived_when_write_fails_or_is_skipped(
    spark, job, inbox, table, tmp_path
):
    write_files(inbox, {"a.log": "one"})
    table.write(spark.range(1))
    with pytest.raises(SchemaMismatch):
        run_job(spark, job())
    with pytest.raises(BadColumnNames):
        run_job(
            spark,
            job(src_sys_format="csv", table_schema=write_schema(tmp_path, "`#` int")),
        )
    run_job(spark, job(outputmode="ignore"))
    assert read_file_contents(inbox) == ["one"] and collect_sorted_values(
        table.read(spark)
    ) == [0]


@pytest.mark.parametrize("is_stream", [False, True])
def test_loads_files_recursively_with_partition_columns(spark, job, inbox, is_stream):
    files = {
        "depot=1/zip=007/a.log": "one",
        "x y+z/depot=2/a.log": "two",
        "stray.log": "three",
    }
    write_files(inbox, files)
    loaded_df = run_job(
        spark, job(stream_api=is_stream, file_path_column="origin")
    ).read(spark)
    assert loaded_df.columns == [
        "value",
        "depot",
        "zip",
        "origin",
    ] and not read_file_contents(inbox)
    assert collect_sorted_rows(loaded_df) == [
        ("one", 1, "007", "depot=1/zip=007/a.log"),
        ("three", None, None, "stray.log"),
        ("two", 2, None, "x y+z/depot=2/a.log"),
    ]


def test_partition_directory_populates_declared_column_and_is_archived(
    spark, job, inbox, archive
):
    write_files(inbox, {"depot=7/late/a.csv": "1,x"})
    schema_path = write_schema(inbox.parent, "n int, depot string, note string")
    loaded_df = run_job(
        spark, job(src_sys_format="csv", table_schema=schema_path)
    ).read(spark)
    assert collect_sorted_rows(loaded_df) == [(1, "x", "7")]
    assert list_data_files(archive)[0].parts[-3:] == ("depot=7", "late", "a.csv")


def test_run_interrupted_before_archiving_does_not_cause_duplicates(
    spark, job, inbox, archive
):
    write_files(inbox, {"a.log": "one", "b.log": "two"})
    plan_job(spark, job()).land(spark)
    write_files(inbox, {"b.log": "new under an old name", "c.log": "three"})
    table = run_job(spark, job())
    assert collect_sorted_values(table.read(spark)) == [
        "new under an old name",
        "one",
        "three",
        "two",
    ]
    assert (read_file_contents(inbox), read_file_contents(archive)) == (
        [],
        ["new under an old name", "one", "three"],
    )


def test_resumes_interrupted_archiving(spark, job, inbox, archive, table):
    write_files(inbox, {"a.log": "one", "b.log": "two"})
    job_json = job(outputmode="overwrite")
    plan_job(spark, job_json).land(spark)
    (load_id,) = table.recover(spark).values()
    (archive / load_id).mkdir(parents=True)
    (inbox / "a.log").rename(archive / load_id / "a.log")
    assert collect_sorted_values(run_job(spark, job_json).read(spark)) == ["one", "two"]
    assert (read_file_contents(inbox), read_file_contents(archive / load_id)) == (
        [],
        ["one", "two"],
    )


def test_incremental_file_load_applies_watermark_and_filter(
    spark, job, inbox, tmp_path
):
    job_json = job(
        src_sys_format="csv",
        header="True",
        delimiter=";",
        table_schema=write_schema(tmp_path, "`Seq No` int, kind string"),
        filter="kind <> 'test'",
        outputmode="incremental",
        incremental_column="Seq No",
    )
    for csv_text in ("h\n1;a\n2;a\n9;test", "h\n2;again\n3;a"):
        write_files(inbox, {"a.csv": csv_text})
        table = run_job(spark, job_json)
    assert collect_sorted_rows(table.read(spark)) == [
        (1, "a"),
        (2, "a"),
        (3, "a"),
    ] and not read_file_contents(inbox)


def test_stream_resumes_and_archives_earlier_batches(spark, job, inbox, archive):
    job_json = job(stream_api="true", reader_options={"maxFilesPerTrigger": 1})
    for files in ({"a.log": "one", "b.log": "two"}, {"c.log": "three"}, {}):
        write_files(inbox, files)
        table = run_job(spark, job_json)
    assert collect_sorted_values(table.read(spark)) == ["one", "three", "two"]
    wait_until(lambda: {"one", "two"} <= set(read_file_contents(archive / "landed")))


def test_stream_loads_files_with_reused_name_exactly_once(spark, job, inbox):
    job_json = job(stream_api=True, file_path=str(inbox / "daily.csv"))
    for files in ({"daily.csv": "monday"}, {"daily.csv": "tuesday"}, {}):
        write_files(inbox, files)
        table = run_job(spark, job_json)
    assert collect_sorted_values(table.read(spark)) == [
        "monday",
        "tuesday",
    ] and not read_file_contents(inbox)


@pytest.mark.parametrize("archives", [True, False])
def test_stream_loads_month_old_file_exactly_once(spark, job, inbox, archives):
    job_json = job(stream_api=True, archive_processed_files=archives)
    write_files(inbox, {"new.log": "new"})
    run_job(spark, job_json)
    write_files(inbox, {"old.log": "old"})
    os.utime(inbox / "old.log", (0, time.time() - 30 * 86400))
    for _ in range(2):
        assert collect_sorted_values(run_job(spark, job_json).read(spark)) == [
            "new",
            "old",
        ]


def test_stream_without_archiving_fails_and_reports_overwritten_file(spark, job, inbox):
    job_json = job(stream_api=True, archive_processed_files=False)
    write_files(inbox, {"daily.csv": "monday"})
    run_job(spark, job_json)
    write_files(inbox, {"daily.csv": "tuesday"})
    with pytest.raises(ReusedName, match="daily.csv"):
        run_job(spark, job_json)
    (inbox / "daily.csv").rename(inbox / "daily-2.csv")
    assert collect_sorted_values(run_job(spark, job_json).read(spark)) == [
        "monday",
        "tuesday",
    ]


def test_processing_time_stream_keeps_loading_new_files(spark, job, inbox, table):
    job_json = job(
        stream_api=True, trigger_type="processingTime", trigger_interval="1 second"
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(run_job, spark, job_json)
        try:
            for expected_count, day in enumerate(["monday", "tuesday"], 1):
                write_files(inbox, {".upload": day})
                (inbox / ".upload").rename(inbox / "daily.csv")
                wait_until(
                    lambda: table.exists(spark)
                    and table.read(spark).count() == expected_count
                )
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_values(future.result().read(spark)) == ["monday", "tuesday"]


def test_parquet_stream_with_schema_can_start_on_empty_inbox(
    spark, job, inbox, tmp_path
):
    schema_path = write_schema(tmp_path, "id bigint")
    job_json = job(src_sys_format="parquet", stream_api=True, table_schema=schema_path)
    assert run_job(spark, job_json).read(spark).isEmpty()
    spark.range(2).write.parquet(str(inbox), mode="append")
    assert collect_sorted_values(run_job(spark, job_json).read(spark)) == [0, 1]


def test_load_leaves_session_config_unchanged(spark, job, inbox):
    write_files(inbox, {"a.log": "one"})
    original_conf = spark.conf.getAll
    run_job(spark, job())
    assert spark.conf.getAll == original_conf


def test_rejects_output_directories_inside_inbox(spark, job, inbox):
    for key in ("archive_dir", "table_location"):
        with pytest.raises(InvalidJob, match="outside the inbox"):
            plan_job(spark, job(**{key: str(inbox / "inner")}))
