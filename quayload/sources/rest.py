"""Send a DataFrame of GET requests from the executors and store the responses as rows."""

from __future__ import annotations

import math
import re
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from http.client import HTTPException
from typing import NamedTuple
from urllib.parse import urlencode, urlsplit

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    concat_ws,
    create_map,
    lit,
    map_entries,
    map_filter,
    map_from_arrays,
    map_zip_with,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from quayload.functions.json_text import parse_string_map
from quayload.functions.names import column
from quayload.operators.calls import SECRET_PARAMS, redact_url, is_successful
from quayload.session import get_parallelism, empty_dataframe
from quayload.storage import Storage

REQUESTS_PER_BATCH = 256

_REQUEST_COLUMNS = ("url", "params", "headers")
_RETRYABLE_STATUSES = {None, 429, *range(500, 600)}

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Request:
    """A GET request. ``context`` holds extra columns of its row; ``attempt`` counts across runs."""

    url: str = field(repr=False)
    params: Mapping[str, str] = field(repr=False)
    headers: Mapping[str, str] = field(repr=False)
    context: Mapping[str, object] = field(default_factory=dict, repr=False)
    attempt: int = 1


class Response(NamedTuple):
    """An HTTP response. ``status`` is None if no response was received."""

    status: int | None
    body: str | None = None


Client = Callable[[Request], Response]


@dataclass(frozen=True)
class HttpClient:
    """Sends requests over HTTP or HTTPS."""

    timeout_seconds: float = 30.0

    def __call__(self, request: Request) -> Response:
        """Send a request, returning errors as responses.

        Exception messages can include the URL, which could leak credentials.
        """
        try:
            with urllib.request.urlopen(
                _outgoing(request), timeout=self.timeout_seconds
            ) as resp:
                charset = resp.headers.get_content_charset("utf-8")
                return Response(
                    resp.status, resp.read().decode(charset, errors="replace")
                )
        except urllib.error.HTTPError as error:
            error.close()
            return Response(error.code)
        except (OSError, HTTPException, LookupError, ValueError):
            return Response(None)


def replay_client(request: Request) -> Response:
    """Return the ``status`` and ``body`` from the request context without a network call."""
    return Response(request.context["status"], request.context["body"])


@dataclass(frozen=True)
class Fetcher:
    """Sends requests through a client.

    Attributes:
        params, headers: Added to every request, so API keys can stay out of the request table.
        context: Columns of the request table to pass to the client.
        secret_params: Case-insensitive names of parameters that must never be stored.
        exact_case: Match ``secret_params`` case-sensitively in ``query_text``, for services with
            case-sensitive parameter names.
        tasks: Number of concurrent tasks. Defaults to one per core.
        threads: Concurrent requests per task. Total concurrency is at most ``tasks * threads``.
        requests_per_task: Approximate number of requests per task, all resent if the task is lost.
        retries: Maximum number of retries after no response, status 429 or a server error.
        pause_seconds: Initial backoff delay, doubled for each subsequent retry.
    """

    client: Client = HttpClient()
    params: Mapping[str, str] = field(default_factory=dict, repr=False)
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    context: tuple[str, ...] = ()
    secret_params: tuple[str, ...] = SECRET_PARAMS
    exact_case: bool = False
    tasks: int | None = None
    threads: int = 4
    requests_per_task: int = 2000
    retries: int = 2
    pause_seconds: float = 1.0

    def fetch(
        self,
        requests_df: DataFrame,
        path: str,
        keep: Sequence[str] = (),
        earlier: str | None = None,
    ) -> DataFrame:
        """Send each request, write the responses to a new directory and return the stored rows.

        Requests have a ``url``, plus ``params`` and ``headers`` as maps or JSON objects of strings.
        Responses have the ``keep`` columns, followed by the redacted ``url`` and ``query_text``,
        ``header_count``, a ``request_key`` hash, ``attempts``, ``status``, ``outcome`` and
        ``body``. Error bodies are dropped because services can echo the API key in them.

        Requests with a status 200 response stored under ``earlier`` are skipped. The rest are sent
        in batches, each written before the next starts. Reading the result sends no requests. A
        lost task does resend its requests, which is why only GET is supported.
        """
        spark = requests_df.sparkSession
        pending_df = _filter_pending_requests(
            self._outgoing(requests_df, keep), earlier
        )
        num_tasks = self.tasks or get_parallelism(spark)
        num_batches = (
            math.ceil(pending_df.count() / (num_tasks * self.requests_per_task)) or 1
        )
        for batch_id in range(num_batches):
            batch_df = pending_df.filter(
                pmod(xxhash64("request_key"), lit(num_batches)) == batch_id
            )
            responses_df = self._answers(batch_df.repartition(num_tasks))
            responses_df.write.parquet(path, "append" if batch_id else "error")
        return read_stored_responses(spark, path, responses_df.schema)

    def request_keys(
        self, requests_df: DataFrame, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return the ``request_key`` under which `fetch` stores each request's response."""
        return self._outgoing(requests_df, keep).select("request_key")

    def _outgoing(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        params = _as_map(df, "params")
        headers = _as_map(df, "headers")
        request = struct(
            "url",
            params.alias("params"),
            headers.alias("headers"),
            *map(column, self.context),
        )
        query_text = self._query_text(params).alias("query_text")
        key_cols = [
            column(name) for name in df.columns if name in (*keep, *_REQUEST_COLUMNS)
        ]
        return df.select(
            *[column(name) for name in keep if name != "url"],
            redact_url(col("url"), self.secret_params).alias("url"),
            query_text,
            size(_with_defaults(headers, dict.fromkeys(self.headers, ""))).alias(
                "header_count"
            ),
            unhex(sha2(to_json(struct(*key_cols, query_text)), 256)).alias(
                "request_key"
            ),
            request.alias("_request"),
        )

    def _answers(self, requests_df: DataFrame) -> DataFrame:
        schema = (
            requests_df.drop("_request")
            .schema.add("status", "integer")
            .add("body", "string")
        )
        retry_delays = [self.pause_seconds * 2**retry for retry in range(self.retries)]
        sender = _Sender(
            self.client, self.params, self.headers, self.threads, retry_delays
        )
        return requests_df.mapInArrow(sender, schema).select(
            *[column(name) for name in schema.names[:-1]],
            when(is_successful(), "ok").otherwise("failed").alias("outcome"),
            when(is_successful(), col("body")).alias("body"),
        )

    def _query_text(self, params: Column) -> Column:
        """Build a sorted query string without secret parameters.

        Secrets are removed before creating literals, which would be visible in query plans.
        """
        names = "|".join(map(re.escape, self.secret_params))
        secret_re = f"^(?:{names})$" if self.exact_case else f"(?iu)^(?:{names})$"
        defaults = {
            name: self.params[name]
            for name in self.params
            if not re.match(secret_re, name)
        }
        row_params = map_filter(params, lambda name, _: ~name.rlike(secret_re))
        pairs = sort_array(map_entries(_with_defaults(row_params, defaults)))
        return array_join(
            transform(pairs, lambda p: concat_ws("=", p.key, p.value)), "&"
        )


def read_stored_responses(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Recursively read the responses stored under a directory, using the given schema."""
    if not Storage(spark).exists(path):
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


@dataclass(frozen=True, repr=False)
class _Sender:
    """Sends requests on the executors. Must not depend on other modules in this package."""

    client: Client
    params: Mapping[str, str]
    headers: Mapping[str, str]
    threads: int
    pauses: Sequence[float]

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield responses in small batches to limit the number of bodies held in memory."""
        with ThreadPoolExecutor(self.threads) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, REQUESTS_PER_BATCH):
                    chunk = batch.slice(start, REQUESTS_PER_BATCH)
                    requests = (
                        chunk["_request"].to_pylist(),
                        chunk["attempts"].to_pylist(),
                    )
                    attempts, statuses, bodies = zip(
                        *pool.map(self._send, *requests), strict=True
                    )
                    yield (
                        chunk.drop_columns(["_request", "attempts"])
                        .append_column("attempts", pa.array(attempts, pa.int32()))
                        .append_column("status", pa.array(statuses, pa.int32()))
                        .append_column("body", pa.array(bodies, pa.string()))
                    )

    def _send(
        self, row: dict, previous_attempts: int
    ) -> tuple[int, int | None, str | None]:
        url = row.pop("url")
        params = {**self.params, **dict(row.pop("params"))}
        headers = {**self.headers, **dict(row.pop("headers"))}
        for attempt, delay in enumerate([0, *self.pauses], previous_attempts + 1):
            if delay:
                time.sleep(delay)
            response = self.client(Request(url, params, headers, row, attempt))
            if response.status not in _RETRYABLE_STATUSES:
                break
        return attempt, *response


def _filter_pending_requests(requests_df: DataFrame, earlier: str | None) -> DataFrame:
    """Return requests with no stored status 200 response, along with their ``attempts`` so far."""
    if earlier is None:
        return requests_df.withColumn("attempts", lit(0))
    schema = StructType.fromDDL("request_key binary, attempts int, status int")
    grouped = read_stored_responses(requests_df.sparkSession, earlier, schema).groupBy(
        "request_key"
    )
    history_df = grouped.agg(
        F.max("attempts").alias("attempts"), bool_or(is_successful()).alias("_ok")
    )
    pending_df = requests_df.join(history_df, "request_key", "left").filter(
        "_ok IS NOT TRUE"
    )
    attempts = coalesce("attempts", lit(0)).alias("attempts")
    return pending_df.select(*map(column, requests_df.columns), attempts)


def _with_defaults(map_col: Column, defaults: Mapping[str, str]) -> Column:
    if not defaults:
        return map_col
    fallback = map_from_arrays(lit(list(defaults)), lit(list(defaults.values())))
    return map_zip_with(
        map_col, fallback, lambda _, value, default: coalesce(value, default)
    )


def _as_map(df: DataFrame, col_name: str) -> Column:
    if dict(df.dtypes).get(col_name) == "string":
        return parse_string_map(col(col_name))
    map_col = col(col_name) if col_name in df.columns else lit(None)
    return coalesce(map_col, create_map()).cast("map<string,string>")


def _outgoing(request: Request) -> urllib.request.Request:
    url_parts = urlsplit(request.url)
    if url_parts.scheme not in ("http", "https"):
        raise ValueError("only http and https are supported")
    query = "&".join(filter(None, [url_parts.query, urlencode(request.params)]))
    http_request = urllib.request.Request(
        url_parts._replace(query=query).geturl(), method="GET"
    )
    for name, value in request.headers.items():
        # Don't forward headers on redirects, which could leak credentials to another host.
        http_request.add_unredirected_header(name, value)
    return http_request
