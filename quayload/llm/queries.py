"""Reports that each run one operator, with production settings, on a table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    coalesce,
    col,
    crc32,
    get,
    length,
    lit,
    sha2,
    size,
)

from quayload.feeds.inputs import read_input
from quayload.llm.decontamination import mark_contamination
from quayload.llm.main_text import extract_main_text
from quayload.llm.near_duplicates import find_near_duplicate_groups
from quayload.llm.packing import split_into_pieces, pack_pieces
from quayload.llm.pseudo_likelihood import score_documents, train_masked_model
from quayload.llm.quality import assess_quality
from quayload.llm.repeats import mark_repeats
from quayload.llm.rows import text_bytes
from quayload.llm.scratch import new_folder
from quayload.llm.sharding import shard_documents
from quayload.llm.token_counts import count_tokens
from quayload.llm.tokenizer import ByteLevelTokenizer

SEQUENCE_LENGTH = 1024
EOD_TOKEN_ID = 2
NUM_SHARDS = 40
MIN_PASSAGE_WORDS = 51
PLACEMENT_COLUMNS = (
    "doc_id",
    "piece",
    "start",
    "length",
    "ids_crc32",
    "sequence_id",
    "offset",
)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return find_near_duplicate_groups(_read_documents(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum."""
    docs = _read_documents(spark, data_dir)
    tokenizer = ByteLevelTokenizer.load(spark)
    pieces = split_into_pieces(docs, tokenizer, EOD_TOKEN_ID, SEQUENCE_LENGTH)
    checksummed = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_pieces(checksummed, SEQUENCE_LENGTH).select(*PLACEMENT_COLUMNS)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the sequence length."""
    counts = count_tokens(
        _read_documents(spark, data_dir), ByteLevelTokenizer.load(spark)
    )
    return counts.withColumn("over_limit", col("n_tokens") > SEQUENCE_LENGTH)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is in repeats of 400 bytes or more, and a hash of the rest.

    The last two columns also count the repeats of over 50 words that are too short to be removed.
    """
    n_bytes = length(text_bytes()).cast("long")
    passage_bytes = aggregate(
        "passage_spans",
        lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return mark_repeats(
        _read_documents(spark, data_dir), min_words=MIN_PASSAGE_WORDS
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("repeated_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        passage_bytes.alias("n_repeated_bytes"),
        (size("passage_spans") > 0).alias("has_repeated_passage"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudo-likelihood under a model trained on all documents."""
    docs = _read_documents(spark, data_dir)
    return score_documents(docs, train_masked_model(docs))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, match count and highest-coverage benchmark item."""
    benchmark = read_input(spark, data_dir, "benchmark")
    coverages = col("matches.coverage")
    best_match = get(
        "matches", array_position(coverages, array_max(coverages)).cast("int") - 1
    )
    return mark_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "contaminated",
        size("matches").cast("long").alias("n_items"),
        best_match["item_id"].alias("item_id"),
        coalesce(best_match["coverage"], lit(0.0)).alias("coverage"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, balanced by bytes, and its position within it as ``slot``."""
    docs = _read_documents(spark, data_dir).withColumn(
        "text_crc32", crc32(text_bytes())
    )
    return shard_documents(docs, NUM_SHARDS, new_folder(spark).path).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_input(spark, data_dir, "pages")).select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_shared_lines",
        "n_marked_lines",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, line removal counts, and whether it is kept."""
    return assess_quality(_read_documents(spark, data_dir)).drop("text", "clean_text")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "documents").select("doc_id", "text")
