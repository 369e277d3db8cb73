"""Reports on recorded API calls. Parameters and error bodies hold credentials and are omitted."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    regexp_replace,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from quayload.errors import RequestFailed
from quayload.functions.json_text import is_json_document
from quayload.functions.names import column
from quayload.functions.times import time_bucket_index
from quayload.operators.running import with_following_min
from quayload.session import checkpoint_dataframe

STATUS_OK = 200
SECRET_PARAMS = ("key", "api_key", "apikey", "token", "access_token", "password")


def redact_url(url: Column, secret_params: Sequence[str] = SECRET_PARAMS) -> Column:
    """Mask a URL's userinfo and secret parameter values, matching names case-insensitively."""
    names = "|".join(map(re.escape, secret_params))
    return regexp_replace(
        url, rf"(?iu)(?<=://)[^/?]*(?=@)|(?<=[?&](?:{names})=)[^&]*", "***"
    )


def is_successful() -> Column:
    return col("status").eqNullSafe(STATUS_OK)


def build_call_report(
    calls_df: DataFrame,
    keep: Sequence[str] = (),
    secret_params: Sequence[str] = SECRET_PARAMS,
) -> DataFrame:
    """Select the ``keep`` columns, the redacted ``url`` and ``status`` for reporting."""
    extra_cols = [column(name) for name in keep if name not in ("url", "status")]
    return calls_df.select(
        *extra_cols, redact_url(col("url"), secret_params).alias("url"), "status"
    )


def require_success(
    calls_df: DataFrame, secret_params: Sequence[str] = SECRET_PARAMS
) -> None:
    """Raise `RequestFailed`, reporting the status, if any call did not return HTTP 200."""
    failure = build_call_report(
        calls_df.filter(~is_successful()), secret_params=secret_params
    ).first()
    if failure is not None:
        outcome = "no answer" if failure.status is None else f"status {failure.status}"
        raise RequestFailed(f"GET {failure.url} gave {outcome}")


def build_retry_report(
    calls_df: DataFrame,
    block_seconds: int = 60,
    secret_params: Sequence[str] = SECRET_PARAMS,
) -> DataFrame:
    """Return one row per failed call, with the ID of its successful retry, if any.

    Expects ``call_id``, ``called_at``, ``url``, ``params``, ``status`` and ``body`` columns.
    ``recovered_by`` is the next successful call with the same URL and parameters; if it is null,
    the request still needs a retry. The search is bucketed by time, which avoids a self-join and
    keeps a frequently repeated request from being concentrated in a single task.

    Bodies are read only once: the outcomes are checkpointed, with a hash replacing the parameters.
    """
    reason = (
        when(col("status").isNull(), "no_answer")
        .when(col("status") != STATUS_OK, "http_status")
        .when(~is_json_document(col("body")), "bad_body")
    )
    sort_key = struct("called_at", "call_id")
    outcomes_df = calls_df.select(
        "call_id",
        "called_at",
        redact_url(col("url"), secret_params).alias("url"),
        unhex(sha2(to_json(array("url", "params")), 256)).alias("request"),
        "status",
        reason.alias("reason"),
    )
    next_success_df = with_following_min(
        checkpoint_dataframe(outcomes_df),
        "next_good",
        when(col("reason").isNull(), sort_key),
        keys=["request"],
        order=sort_key,
        block=time_bucket_index(col("called_at"), block_seconds),
    )
    return next_success_df.filter(col("reason").isNotNull()).select(
        "call_id",
        "url",
        "status",
        "reason",
        col("next_good.call_id").alias("recovered_by"),
    )
