"""Extract the main text of web pages by diffing each page against its nearest neighbours by URL.

Pages on the same host that are close in path order tend to share a template. Each page's lines are
aligned with those of its nearest neighbours, and the lines common to all of them are removed.

Diffing misses boilerplate that varies between pages, such as adverts and comments, and would treat
a paragraph that neighbours happen to quote as template text. Markup therefore takes precedence
when it clearly identifies a line as boilerplate or article content.

Pages are parsed once and range-partitioned by URL in a single shuffle. A large host spans many
partitions. Pages near a boundary are replicated across it, so boundaries do not affect results.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import deque
from dataclasses import dataclass
from itertools import chain, islice
from os.path import commonprefix
from typing import Any, NamedTuple

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, make_valid_utf8, xxhash64

from quayload.llm.alignment import find_lcs_indices
from quayload.llm.html_lines import LineRole, extract_page_lines
from quayload.llm.rows import text_or_empty
from quayload.llm.tasks import Rows, map_rows
from quayload.llm.urls import url_host, url_path

# Number of page URLs sampled per range partition to determine the partition boundaries.
_SPLIT_POINTS_PER_RANGE = 128
_PARSED_SCHEMA = (
    "part int, is_lent boolean, place binary, host string, "
    "page_id long, url string, text string, roles binary"
)
_EXTRACTED_SCHEMA = (
    "page_id long, url string, text string, n_shared_lines long, n_marked_lines long"
)


@dataclass(frozen=True)
class PageDiffConfig:
    """A page is compared with its nearest ``partners`` among the ``reach`` pages on either side.

    Neighbours are ranked by longest common path prefix. A neighbour whose diff would leave less
    than ``min_own_share`` of the page's text is treated as a duplicate and skipped.
    """

    partners: int = 2
    reach: int = 3
    min_own_share: float = 0.05


class _Page(NamedTuple):
    row: Any
    lines: list[str]


def extract_main_text(
    pages: DataFrame,
    settings: PageDiffConfig = PageDiffConfig(),
    ranges: int | None = None,
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and counts of removed lines for each input row.

    ``text`` has one line per block. ``n_shared_lines`` counts lines removed by diffing, and
    ``n_marked_lines`` counts additional lines removed based on markup. ``ranges`` is the number of
    range partitions and defaults to ``spark.sql.shuffle.partitions``.

    Null or empty HTML produces empty text. Long or malformed pages are parsed without truncation.
    A page with no host or no non-duplicate neighbour is filtered by markup alone, so duplicate rows
    do not remove each other's text. Pages with the same path are ordered by a hash of id and URL.
    Other columns are ignored, and empty input returns an empty result.
    """
    spark = pages.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tiebreaker = xxhash64("page_id", "url")
    keyed_pages = pages.select(
        concat_ws("\x00", url_host(), url_path(), F.hex(tiebreaker))
        .cast("binary")
        .alias("place"),
        url_host().alias("host"),
        col("page_id").cast("long").alias("page_id"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        make_valid_utf8(text_or_empty("html")).alias("html"),
    )
    split_points = spark.sparkContext.broadcast(
        _sample_split_points(keyed_pages.select("place"), ranges)
    )
    parsed = map_rows(
        keyed_pages, _parse, _PARSED_SCHEMA, split_points, ranges, settings.reach
    )
    sorted_pages = parsed.repartitionById(ranges, "part").sortWithinPartitions(
        "place", "text", "roles"
    )
    return map_rows(sorted_pages, _difference, _EXTRACTED_SCHEMA, settings)


def _sample_split_points(sort_keys: DataFrame, ranges: int) -> list[bytes]:
    fraction = min(1.0, ranges * _SPLIT_POINTS_PER_RANGE / max(sort_keys.count(), 1))
    return sorted(
        {bytes(row.place) for row in sort_keys.sample(fraction, seed=0).collect()}
    )


def _parse(rows: Rows, shared_marks: Broadcast, ranges: int, reach: int) -> Rows:
    """Parse and partition pages, replicating each to the partitions within ``reach`` split points.

    Each split point is a page's sort key, so ``reach`` split points span at least that many pages.
    """
    split_points = shared_marks.value

    def get_partition_id(index: int) -> int:
        return min(max(index, 0), len(split_points)) * ranges // (len(split_points) + 1)

    for row in rows:
        lines, roles = extract_page_lines(row.html)
        page = row.place, row.host, row.page_id, row.url, "\n".join(lines), roles
        index = bisect_right(split_points, row.place)
        for partition_id in {
            get_partition_id(i) for i in range(index - reach, index + reach + 1)
        }:
            yield partition_id, partition_id != get_partition_id(index), *page


def _difference(rows: Rows, settings: PageDiffConfig) -> Rows:
    radius = settings.reach
    padding = [None] * settings.reach
    offsets = [
        offset for distance in range(1, radius + 1) for offset in (-distance, distance)
    ]
    window = deque(padding * 2, maxlen=2 * radius + 1)
    for next_page in chain(
        (_Page(row, row.text.splitlines()) for row in rows), padding
    ):
        window.append(next_page)
        page = window[radius]
        if page and not page.row.is_lent:
            nearby_pages = filter(None, (window[radius + offset] for offset in offsets))
            neighbours = [
                other for other in nearby_pages if "" != other.row.host == page.row.host
            ]
            yield _build_extracted_row(
                page, _find_template_lines(page, neighbours, settings)
            )


def _find_template_lines(
    page: _Page, neighbours: list[_Page], settings: PageDiffConfig
) -> set[int]:
    """Return the indices of the lines that a page shares with all of its selected neighbours."""
    roles = page.row.roles
    sizes = [
        len(line) * (role != LineRole.FURNITURE)
        for line, role in zip(page.lines, roles)
    ]
    max_overlap = (1 - settings.min_own_share) * sum(sizes)

    def common_prefix_length(other: _Page) -> int:
        return len(commonprefix([page.row.place, other.row.place]))

    nearest = sorted(neighbours, key=common_prefix_length, reverse=True)
    alignments = (find_lcs_indices(page.lines, other.lines) for other in nearest)
    eligible = (
        set(indices)
        for indices in alignments
        if sum(sizes[i] for i in indices) <= max_overlap
    )
    selected = list(islice(eligible, settings.partners))
    return set.intersection(*selected) if selected else set()


def _build_extracted_row(page: _Page, template_indices: set[int]) -> tuple:
    roles = page.row.roles
    shared = {i for i in template_indices if roles[i] != LineRole.ARTICLE}
    marked = {i for i, role in enumerate(roles) if role == LineRole.FURNITURE} - shared
    removed = shared | marked
    text = "\n".join(line for i, line in enumerate(page.lines) if i not in removed)
    return page.row.page_id, page.row.url, text, len(shared), len(marked)
