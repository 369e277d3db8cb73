"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the input table directory. Its
result is materialized as Parquet and read back, so no stage is recomputed.

Stages preserve their input columns, regardless of name, and keep ``n_chars`` in sync with the text.
The first stage filters out null or empty text; later stages treat null text as empty. Null ids and
long texts get no special treatment. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from quayload.feeds.inputs import read_input
from quayload.llm.decontamination import drop_contaminated
from quayload.llm.near_duplicates import drop_near_duplicates
from quayload.llm.packing import split_into_pieces, pack_pieces
from quayload.llm.quality import filter_by_quality
from quayload.llm.queries import EOD_TOKEN_ID, PLACEMENT_COLUMNS, SEQUENCE_LENGTH
from quayload.llm.repeats import remove_repeats
from quayload.llm.scratch import Scratch, stored
from quayload.llm.tokenizer import ByteLevelTokenizer

# Low enough to catch any duplicate passage over 50 words, assuming 5+ bytes per word and space.
MIN_REPEAT_BYTES = 250


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and low-quality documents. Duplicate rows are treated identically."""
    return _recompute_n_chars(filter_by_quality(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, from each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long repeated passages and documents left with no words, e.g. long duplicate rows."""
    return _recompute_n_chars(remove_repeats(docs, MIN_REPEAT_BYTES))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a ``benchmark`` item. Duplicate rows are treated identically."""
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each input row, with its sequence position and token ``ids``."""
    pieces = split_into_pieces(
        docs, ByteLevelTokenizer.load(spark), EOD_TOKEN_ID, SEQUENCE_LENGTH
    )
    packed = pack_pieces(pieces, SEQUENCE_LENGTH).withColumn("ids_crc32", crc32("ids"))
    return packed.select(*PLACEMENT_COLUMNS, "ids")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all `STAGES` on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_input(spark, sf_dir, "documents")
    with Scratch() as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
