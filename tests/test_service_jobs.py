"""Test API loads without network access. All keys and tokens are fake."""

from __future__ import annotations

import io
import json
import urllib.error
import urllib.request
import urllib.response
import uuid
from dataclasses import replace
from email.message import Message

import pytest

from quayload import RequestFailed, SchemaMismatch, TableExists, plan_job, run_job
from quayload.sinks.csv_export import read_csv_export, write_csv
from quayload.sources.rest import Response, Fetcher, HttpClient, Request
from tests.support import (
    list_data_files,
    collect_sorted_rows,
    collect_sorted_values,
    write_json,
    write_schema,
)

SECRET = "made-up-key"
URL = "https://service.example/v1/places.json"


@pytest.fixture
def sent(tmp_path):
    """Create the directory where the stub service writes one file per request."""
    (tmp_path / "sent").mkdir()
    return tmp_path / "sent"


@pytest.fixture
def service(sent) -> Fetcher:
    def handle_request(request: Request) -> Response:
        (sent / uuid.uuid4().hex).write_text(
            json.dumps([request.params, request.headers])
        )
        place = request.params.get("q")
        if place is None:
            return Response(404, f"no place for the key {SECRET}")
        return Response(
            200, json.dumps({"place": {"name": place, "ok": True}, "hours": [1, 2]})
        )

    return Fetcher(handle_request)


@pytest.fixture
def job(spark, table, tmp_path):
    def build_config(**settings) -> str:
        ddl = "place struct<name string, ok boolean>, hours array<int>"
        defaults = {
            "table_location": table.location,
            "table_schema": write_schema(tmp_path, ddl),
            "column_mapping_path": write_json(
                tmp_path / "map.json", {"Town (EN)": "place.name"}
            ),
        }
        return json.dumps({**defaults, **settings})

    return build_config


def test_single_request_writes_table_and_csv_export(
    spark, job, service, sent, tmp_path
):
    params = json.dumps({"key": SECRET, "q": "Oslo", "days": 1})
    export_dir = tmp_path / "csv"
    config = job(api_url=URL, params=params, headers="", export_path=str(export_dir))
    result_df = run_job(spark, config, service).read(spark)
    assert result_df.columns == ["hours", "town_en", "place_ok"]
    assert collect_sorted_rows(result_df) == [(1, "Oslo", True), (2, "Oslo", True)]
    (request_file,) = list_data_files(sent)
    assert json.loads(request_file.read_text()) == [
        {"key": SECRET, "q": "Oslo", "days": "1"},
        {},
    ]
    lines = {
        line
        for file in list_data_files(export_dir)
        for line in file.read_text().splitlines()
    }
    assert lines == {"hours,Town (EN),place_ok", "1,Oslo,true", "2,Oslo,true"}


def test_single_failed_request_fails_job_without_leaking_api_key(
    spark, job, service, table
):
    config = job(api_url=f"{URL}?key={SECRET}", params={"token": SECRET})
    with pytest.raises(RequestFailed, match="status 404") as exc_info:
        run_job(spark, config, service)
    assert SECRET not in str(exc_info.value) + repr(plan_job(spark, config))
    assert not table.exists(spark)
    for file in list_data_files(table.location):
        if file.suffix == ".parquet":
            assert SECRET not in str(collect_sorted_rows(spark.read.parquet(str(file))))


def test_request_table_job_loads_responses_and_records_failures(
    spark, job, service, tmp_path
):
    requests = [(1, URL, {"q": "Oslo"}), (2, URL, None), (3, URL, {"q": "Bonn"})]
    path = str(tmp_path / "requests")
    ddl = "id int, url string, params map<string,string>"
    spark.createDataFrame(requests, ddl).write.parquet(path)
    config = job(
        source_system="api", requests_path=path, keep_columns="id", filter="id < 3"
    )
    plan = plan_job(spark, config, service)
    plan.run(spark)
    assert collect_sorted_values(plan.table.read(spark)) == [1, 1]
    assert collect_sorted_rows(plan.failures.read(spark).drop("load_id")) == [
        (2, URL, 404)
    ]


def test_default_params_are_sent_without_persisting_secrets(
    spark, service, sent, tmp_path
):
    fetcher = replace(
        service, params={"key": SECRET, "q": "Rome", "v": "2"}, headers={"a": SECRET}
    )
    requests_df = spark.createDataFrame(
        [(URL, '{"q":"Oslo"}')], "url string, params string"
    )
    responses_df = fetcher.fetch(requests_df, str(tmp_path / "answers"))
    (request_file,) = list_data_files(sent)
    params, headers = json.loads(request_file.read_text())
    assert (params, headers) == ({"key": SECRET, "q": "Oslo", "v": "2"}, {"a": SECRET})
    assert collect_sorted_rows(responses_df.select("query_text", "header_count")) == [
        ("q=Oslo&v=2", 1)
    ]


def test_duplicate_requests_are_each_sent_and_not_resent_on_read(
    spark, service, sent, tmp_path
):
    requests_df = spark.createDataFrame(
        [(URL, '{"q":"Oslo"}')] * 1100, "url string, params string"
    )
    responses_df = service.fetch(requests_df, str(tmp_path / "answers"))
    assert responses_df.count() == responses_df.filter("outcome = 'ok'").count() == 1100
    assert len(list_data_files(sent)) == 1100


def test_retries_only_transient_errors_and_limits_requests_per_task(spark, tmp_path):
    def handle_request(request: Request) -> Response:
        return Response(request.context["statuses"][request.attempt - 1], "{}")

    status_sequences = [[429, None, 200], [403, 200], [503, 599, 500, 200], [200]] * 20
    requests_df = spark.createDataFrame(
        enumerate(status_sequences), "url string, statuses array<int>"
    )
    options = {"tasks": 2, "requests_per_task": 10, "pause_seconds": 0.001}
    responses_df = Fetcher(handle_request, context=("statuses",), **options).fetch(
        requests_df, str(tmp_path / "a")
    )
    outcomes = collect_sorted_rows(responses_df.groupBy("attempts", "status").count())
    assert outcomes == [(1, 200, 20), (1, 403, 20), (3, 200, 20), (3, 500, 20)]
    assert len(list_data_files(tmp_path / "a")) == 8


@pytest.fixture
def recorded(spark, job, tmp_path):
    """Return a factory for job configs that read recorded (url, status, body) responses."""

    def build_config(*responses, **settings) -> str:
        path = str(tmp_path / uuid.uuid4().hex)
        spark.createDataFrame(
            responses, "url string, status int, body string"
        ).write.parquet(path)
        return job(source_system="api", answers_path=path, **settings)

    return build_config


def test_secret_params_are_masked_case_insensitively_in_recorded_responses(
    spark, recorded
):
    url, masked_url = (
        f"{URL}?AppId={key}&q=1&API_KEY={key}" for key in (SECRET, "***")
    )
    responses = [(url, 500, None), (url, 200, "{}")]
    settings = {"secret_params": "appid"}
    plan = plan_job(spark, recorded(*responses, **settings, keep_columns="url"))
    plan.run(spark)
    assert (
        collect_sorted_values(plan.failures.read(spark))
        == collect_sorted_values(plan.table.read(spark))
        == [masked_url]
    )
    with pytest.raises(RequestFailed) as exc_info:
        run_job(spark, recorded(*responses, **settings, strict=True))
    assert masked_url in str(exc_info.value)


@pytest.mark.parametrize(
    "status, settings, error",
    [
        (200, {"outputmode": "error"}, TableExists),
        (200, {"keep_columns": "status"}, SchemaMismatch),
        (503, {"outputmode": "overwrite"}, RequestFailed),
    ],
)
def test_rejected_write_or_outage_leaves_outputs_unchanged(
    spark, recorded, tmp_path, status, settings, error
):
    export_dir = str(tmp_path / "csv")
    table = run_job(
        spark, recorded((URL, 200, '{"hours": [1]}'), export_path=export_dir)
    )
    exported_files = list_data_files(export_dir)
    with pytest.raises(error):
        run_job(
            spark,
            recorded(
                (URL, status, '{"hours": [2]}'), export_path=export_dir, **settings
            ),
        )
    assert (
        collect_sorted_values(table.read(spark)) == [1]
        and list_data_files(export_dir) == exported_files
    )


def test_retry_resends_only_failed_requests_and_new_run_sends_all(
    spark, job, service, sent, tmp_path
):
    path = str(tmp_path / "requests")
    ddl = "url string, params string"
    spark.createDataFrame([(URL, '{"q": "Oslo"}'), (URL, None)], ddl).write.parquet(
        path
    )
    settings = {"source_system": "api", "requests_path": path, "strict": True}
    with pytest.raises(RequestFailed):
        run_job(spark, job(**settings), service)
    for run_count, request_count in ((1, 3), (2, 5)):
        result_df = run_job(spark, job(**settings, params={"q": "Bonn"}), service).read(
            spark
        )
        town_counts_df = result_df.groupBy("town_en").count()
        assert collect_sorted_rows(town_counts_df) == [
            ("Bonn", 2 * run_count),
            ("Oslo", 2 * run_count),
        ]
        assert len(list_data_files(sent)) == request_count


def test_response_from_failed_run_is_not_reused_for_different_params(
    spark, job, service
):
    with pytest.raises(SchemaMismatch):
        run_job(
            spark,
            job(api_url=URL, params={"q": "Oslo"}, partition_by="absent"),
            service,
        )
    result_df = run_job(spark, job(api_url=URL, params={"q": "Bonn"}), service).read(
        spark
    )
    assert collect_sorted_values(result_df.select("town_en")) == ["Bonn", "Bonn"]


def test_job_exports_csv_without_table_or_schema(spark, job, service, table, tmp_path):
    export_dir = tmp_path / "csv"
    settings = {
        "table_location": None,
        "table_schema": "",
        "export_path": str(export_dir),
    }
    for town in ("Oslo", "Bonn"):
        assert (
            run_job(spark, job(api_url=URL, params={"q": town}, **settings), service)
            is None
        )
    lines = {
        line
        for file in list_data_files(export_dir)
        for line in file.read_text().splitlines()
    }
    assert lines == {"hours,Town (EN),place_ok", "1,Bonn,true", "2,Bonn,true"}
    assert not table.exists(spark)


def test_single_column_export_preserves_null_row(spark, tmp_path):
    df = spark.createDataFrame([("a",), (None,)], "only string")
    write_csv(df, str(tmp_path / "csv"))
    assert collect_sorted_values(
        read_csv_export(spark, str(tmp_path / "csv"), df.schema)
    ) == ["a", None]


@pytest.fixture
def network(monkeypatch):
    """Patch urlopen to record requests and return or raise the queued outcomes in order."""
    outcomes, requests = [], []

    def fake_urlopen(request, timeout):
        requests.append(request)
        outcome = outcomes.pop(0)
        if isinstance(outcome, Exception):
            raise outcome
        return urllib.response.addinfourl(
            io.BytesIO(outcome), Message(), request.full_url, 200
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    return outcomes, requests


def make_http_error(status: int) -> Exception:
    return urllib.error.HTTPError(
        URL, status, SECRET, Message(), io.BytesIO(SECRET.encode())
    )


def test_http_client_encodes_params_and_omits_headers_on_redirect(network):
    outcomes, requests = network
    outcomes += ["é".encode()]
    request = Request(f"{URL}?v=1", {"q": "a&b c"}, {"Authorization": SECRET})
    assert HttpClient()(request) == Response(200, "é")
    assert [sent_request.full_url for sent_request in requests] == [
        f"{URL}?v=1&q=a%26b+c"
    ]
    assert requests[0].unredirected_hdrs == {"Authorization": SECRET}


def test_http_client_reports_errors_without_response_body(network):
    outcomes, requests = network
    outcomes += [make_http_error(403), TimeoutError()]
    assert HttpClient()(Request(URL, {}, {})) == Response(403)
    assert HttpClient()(Request(URL, {}, {})) == Response(None)
    assert HttpClient()(Request("file:///places.json", {}, {})) == Response(None)
    assert len(requests) == 2
