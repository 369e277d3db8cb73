from __future__ import annotations

import json
import os
import subprocess
import sys
from pathlib import Path

import pytest

import quayload
from quayload import InvalidJob, TableName, plan_job, run_jobs
from quayload.plans.runner import build_job_report
from tests.support import (
    list_data_files,
    collect_sorted_rows,
    collect_sorted_values,
    write_files,
    write_json,
    write_schema,
)

NO_FILE_SOURCE_ARGS = {"src_sys_format": None, "file_path": None}
INCREMENTAL_ARGS = {"incremental_column": "value", "key_columns": "value"}
KAFKA_SOURCE_ARGS = {
    **NO_FILE_SOURCE_ARGS,
    "source_system": "kafka",
    "subscribe_topic": "t",
}


@pytest.fixture
def text_job(table, tmp_path) -> dict:
    return {
        "source_system": "file",
        "src_sys_format": "text",
        "file_path": write_files(tmp_path / "inbox", {"a.log": "one\n\nthree\n"}),
        "table_location": table.location,
    }


@pytest.mark.parametrize(
    "changes, complaint",
    [
        ({"source_system": "ftp"}, "ftp"),
        ({"source_system": None}, "source_system is required"),
        ({"runtime": "mainframe"}, "mainframe"),
        ({"src_sys_format": "xlsx"}, "xlsx"),
        ({"src_sys_format": "csv"}, "schema file"),
        ({"src_sys_format": "csv", "table_schema": "/no/such/file"}, "does not exist"),
        ({"table_location": ""}, "table_location is required"),
        ({"table_format": "punchcards"}, "punchcards"),
        ({"outputmode": "upsert"}, "upsert"),
        ({"outputmode": "incremental"}, "incremental_column is required"),
        ({"outputmode": "overwrite", "stream_api": True}, "overwrite"),
        ({"archive_processed_files": "yes"}, "true or false"),
        ({"archive_processed_files": True}, "archive_dir is required"),
        ({"file_path": 3}, "must be text"),
        ({"partition_by": [1]}, "list of names"),
        ({"reader_options": "[]"}, "JSON object"),
        ({"archiv_dir": "/typo"}, "archiv_dir"),
        ({"backup_table_location": "/backup"}, "one prefix"),
        ({"table": "logs", "source_table": "raw"}, "one prefix"),
        ({**INCREMENTAL_ARGS, "inc_col_type": "nonsense"}, "nonsense"),
        (
            {**INCREMENTAL_ARGS, "inc_col_type": "INT", "lookback_hours": 1},
            "date or time",
        ),
        ({**KAFKA_SOURCE_ARGS, "src_sys_format": "avro"}, "avro"),
        ({**KAFKA_SOURCE_ARGS, "trigger_type": "hourly"}, "hourly"),
        (
            {
                **KAFKA_SOURCE_ARGS,
                "trigger_type": "processingTime",
                "trigger_interval": "often",
            },
            "often",
        ),
        ({**KAFKA_SOURCE_ARGS, "filter": "n > 1"}, "filter"),
        ({**NO_FILE_SOURCE_ARGS, "source_system": "api"}, "api_url"),
    ],
)
def test_rejects_invalid_arguments_before_writing(
    spark, table, text_job, changes, complaint
):
    with pytest.raises(InvalidJob, match=complaint):
        plan_job(spark, json.dumps({**text_job, **changes}))
    assert not Path(table.location).exists()


def test_rejects_duplicate_config_key(spark, text_job):
    with pytest.raises(InvalidJob, match="'table_location' more than once"):
        plan_job(
            spark, json.dumps(text_job).replace("{", '{"table_location": "/other", ')
        )


def test_lookback_incompatible_with_untyped_cursor_fails_first_run(
    spark, table, text_job
):
    job_config = {
        **text_job,
        **INCREMENTAL_ARGS,
        "outputmode": "incremental",
        "lookback_hours": 1,
    }
    with pytest.raises(InvalidJob, match="does not fit value:string"):
        plan_job(spark, json.dumps(job_config)).run(spark)
    assert not table.exists(spark)


def test_target_keys_accept_platform_prefix(spark, text_job):
    target_config = {
        "catalog": "default",
        "db": "default",
        "table": "logs",
        "table_format": "ORC",
    }
    target_config["table_location"] = text_job.pop("table_location")
    job_config = {
        **text_job,
        **{f"lake_{key}": value for key, value in target_config.items()},
    }
    table = plan_job(spark, json.dumps(job_config)).table
    assert (table.name, table.format) == (TableName("logs", "default"), "orc")


def test_job_failure_does_not_stop_other_jobs(spark, text_job, tmp_path):
    missing_input_job = {**text_job, "file_path": str(tmp_path / "absent")}
    jobs = {
        "a": "{not json",
        "b": json.dumps(missing_input_job),
        "c": json.dumps(text_job),
    }
    report_df = build_job_report(spark, run_jobs(spark, jobs, at_once=2))
    expected = [("a", "refused", None), ("b", "failed", None), ("c", "loaded", 3)]
    assert collect_sorted_rows(report_df.drop("message")) == expected


def test_cli_reports_each_job_and_does_not_require_package_on_workers(
    spark, table, text_job, tmp_path
):
    archiving_job = {
        **text_job,
        "archive_processed_files": True,
        "archive_dir": "archive",
    }
    failing_api_job = {
        "api_url": "gopher://never.sent",
        "retries": 0,
        "table_location": "answers",
        "table_schema": write_schema(tmp_path, "n int"),
    }
    jobs = [
        f"@{write_json(tmp_path / 'job.json', archiving_job)}",
        "{}",
        json.dumps(failing_api_job),
    ]
    # Workers inherit the environment but not sys.path, so only the driver can import the package.
    launcher_script = (
        f"import runpy, sys; sys.path.insert(0, {str(Path(quayload.__file__).parents[1])!r}); "
        "runpy.run_module('quayload', run_name='__main__')"
    )
    conf_files = {
        "spark-defaults.conf": "spark.master local[2]\nspark.ui.enabled false\n"
    }
    environment = {
        **os.environ,
        "SPARK_CONF_DIR": write_files(tmp_path / "settings", conf_files),
    }
    command = [sys.executable, "-c", launcher_script, *jobs]
    result = subprocess.run(
        command, cwd=tmp_path, env=environment, capture_output=True, timeout=300
    )

    assert result.returncode == 1
    assert [
        list(json.loads(line).values())[1:] for line in result.stdout.splitlines()
    ] == [
        ["loaded", None],
        ["refused", "source_system is required"],
        ["failed", "GET gopher://never.sent gave no answer"],
    ]
    assert collect_sorted_values(table.read(spark)) == ["", "one", "three"]
    assert len(list_data_files(tmp_path / "archive")) == 1
