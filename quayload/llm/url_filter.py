"""Allow or block URLs by rule, falling back to logistic regression on character n-grams.

Host and path n-grams are hashed into a fixed number of features, so the model size is independent
of the training data. Classification takes a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from quayload.llm.hashing import sizes_to_offsets, mix64, concat_ranges, window_hashes
from quayload.llm.rows import literal
from quayload.llm.tasks import chunk_rows, prepare_workers
from quayload.llm.urls import url_host, url_path

ALLOW, BLOCK = "allow", "block"
GRAM_SIZES = (3, 4, 5)
WEIGHTS_PER_PART = 1 << 17


class Rule(NamedTuple):
    """An allow or block rule for paths starting with ``path`` on ``host`` and its subdomains."""

    verdict: str
    host: str
    path: str


class Features(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, with one row per URL."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, urls: Sequence[tuple[str, str]]) -> Features:
        """Hash host and path n-grams into separate feature ranges, each normalized for length."""
        entries = []
        for part in range(2):
            padded = [f"\x02{url[part]}\x03" for url in urls]
            codepoints = np.frombuffer(
                "".join(padded).encode("utf-32-le"), "<u4"
            ).astype(np.uint64)
            sizes = np.array([len(text) for text in padded], np.int64)
            for n in GRAM_SIZES:
                counts = np.maximum(sizes - n + 1, 0)
                hashes = mix64(
                    window_hashes(codepoints, n)[
                        concat_ranges(sizes_to_offsets(sizes)[:-1], counts)
                    ]
                )
                columns = (hashes % WEIGHTS_PER_PART).astype(
                    np.int64
                ) + part * WEIGHTS_PER_PART
                rows = np.repeat(np.arange(len(urls)), counts)
                entries.append(
                    (rows, columns, 1 / np.sqrt(len(GRAM_SIZES) * counts[rows]))
                )
        return cls(*map(np.concatenate, zip(*entries)))

    def times(self, weights: np.ndarray, num_urls: int) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], num_urls)


@dataclass(frozen=True)
class UrlModel:
    """A trained logistic regression model with 2 MB of weights."""

    weights: np.ndarray
    bias: float

    def block_probabilities(self, urls: Sequence[tuple[str, str]]) -> np.ndarray:
        """Return the block probability for each (host, path) pair."""
        return _sigmoid(Features.of(urls).times(self.weights, len(urls)) + self.bias)


def train_url_model(
    labelled_df: DataFrame,
    max_per_label: int = 2000,
    penalty: float = 1e-4,
    steps: int = 200,
) -> UrlModel:
    """Train the model on a DataFrame with ``url`` and boolean ``blocked`` columns.

    Samples up to ``max_per_label`` distinct URLs per label, taking those with the smallest hashes,
    and weights both classes equally. ``penalty`` is the L2 regularization strength. Rows with a
    null URL or label are dropped; if none remain, every URL scores 0.5.
    """
    columns = (
        url_host().alias("host"),
        url_path().alias("path"),
        col("blocked").cast("boolean"),
    )
    distinct_df = labelled_df.filter(isnotnull("url")).select(*columns).distinct()
    url_hash = xxhash64("host", "path")
    allowed, blocked = (
        distinct_df.filter(col("blocked") == label)
        .orderBy(url_hash)
        .limit(max_per_label)
        .collect()
        for label in (False, True)
    )
    class_sizes = [len(allowed), len(blocked)]
    labels = np.repeat([0, 1], class_sizes)
    sample_weights = 0.5 / np.repeat(class_sizes, class_sizes)
    return _fit(Features.of(allowed + blocked), labels, sample_weights, penalty, steps)


def classify_urls(
    pages_df: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``block_probability``, ``rule`` and ``verdict`` for each ``url``.

    The longest matching rule sets the verdict, with ties going to the first. If no rule matches,
    ``rule`` is null and the URL is blocked when its probability exceeds ``threshold``.

    A null or malformed URL has an empty host and path and falls back to the model. Long URLs are
    not truncated. Rows are classified independently. Existing columns are preserved unless they
    share a name with one of the five new ones. Empty input produces empty output.
    """
    prepare_workers(pages_df.sparkSession)
    broadcast_model = pages_df.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def block_probability(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        chunks = chunk_rows(zip(hosts.to_pylist(), paths.to_pylist()))
        return pa.array(
            np.concatenate(
                [[], *map(broadcast_model.value.block_probabilities, chunks)]
            )
        )

    parsed_df = pages_df.withColumns({"host": url_host(), "path": url_path()})
    scored_df = parsed_df.withColumns(
        {
            "block_probability": block_probability("host", "path"),
            "rule": _longest_matching_rule(rules),
        }
    )
    rule = col("rule")
    predicted = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    verdict = coalesce(rule["verdict"], predicted)
    return scored_df.withColumns(
        {"rule": concat(rule["host"], rule["path"]), "verdict": verdict}
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    if unknown := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {min(unknown)!r}")
    host = concat(lit("."), "host")
    path = col("path")

    def matches(rule: Column) -> Column:
        return host.endswith(concat(lit("."), rule["host"])) & path.startswith(
            rule["path"]
        )

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    schema = "array<struct<verdict: string, host: string, path: string>>"
    return get(
        F.filter(literal([rule._asdict() for rule in sorted_rules], schema), matches), 0
    )


def _fit(
    features: Features,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
    steps: int,
) -> UrlModel:
    """Run gradient descent with momentum on the active features. The last weight is the bias."""
    active, columns = np.unique(features.columns, return_inverse=True)
    features = features._replace(columns=columns)
    weights, velocity = np.zeros((2, len(active) + 1))
    for _ in range(steps):
        errors = sample_weights * (
            _sigmoid(features.times(weights, len(labels)) + weights[-1]) - labels
        )
        gradient = np.bincount(
            columns, features.values * errors[features.rows], len(active)
        )
        velocity = 0.95 * velocity - 2 * np.append(
            gradient + penalty * weights[:-1], errors.sum()
        )
        weights = weights + velocity
    full_weights = np.zeros(2 * WEIGHTS_PER_PART)
    full_weights[active] = weights[:-1]
    return UrlModel(full_weights, float(weights[-1]))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
