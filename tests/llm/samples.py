"""Synthetic text and DataFrames for the training-data tests."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from quayload.llm.tokenizer import DEFAULT_FILE


def words(seed: object, count: int) -> list[str]:
    """Generate random words that are unlikely to repeat within or across seeds."""
    rng = random.Random(str(seed))
    letters = "abcdefghiklmnoprstuvé"
    return ["".join(rng.choices(letters, k=rng.randint(4, 9))) for _ in range(count)]


def make_prose(seed: object, word_count: int) -> str:
    return " ".join(words(seed, word_count)) + "."


def replace_words(text: str, seed: object, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    tokens = text.split(" ")
    indices = random.Random(str(seed)).sample(range(len(tokens)), num_edits)
    for index, word in zip(indices, words(seed, num_edits)):
        tokens[index] = word
    return " ".join(tokens)


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, filling each extra column with its own name."""
    return with_extra_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string"), *extra_columns
    )


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.select("*", *[lit(name).alias(name) for name in names])


def tokenizer_path(name: str = DEFAULT_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path())


def reference_token_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids
