"""Find and remove long passages that occur more than once, with a distributed suffix array.

Texts are split into overlapping segments around anchors (see `suffix_array`). A first pass shuffles
only the anchor hashes and prunes text whose anchor is unique. Segments are then deduplicated, and
one task sorts each anchor's segments and scans them for maximal repeats. If an anchor is skewed and
has too many segments for that, they are split again around longer anchors; an anchor as long as the
window has just one distinct segment.
"""

from __future__ import annotations

import struct
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    isnull,
    lit,
    make_valid_utf8,
    size,
    transform,
    when,
    zip_with,
)

from quayload.functions.evaluation import pushdown_barrier, bind_once
from quayload.llm.rows import (
    select_keyed_texts,
    unique_column_name,
    text_bytes,
    join_result_column,
)
from quayload.llm.scratch import Scratch, stored
from quayload.llm.suffix_array import (
    MAX_WINDOW_BYTES,
    Segment,
    RepeatThreshold,
    split_at_anchors,
    find_maximal_repeats,
    iter_suffix_blocks,
)
from quayload.llm.tasks import Rows, chunk_rows, map_groups, map_rows

# Each finer split reduces the candidate anchor positions in a window by this factor.
_REFINEMENT_FACTOR = 8
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_SEGMENTS_SCHEMA = "owner binary, starts array<int>, anchor long, lead int, key binary, text binary, copies long"


def find_repeat_groups(
    docs: DataFrame, min_length: int = 400, max_segments: int = 1024
) -> DataFrame:
    """Return all occurrences of maximal repeats: ``repeat_id``, ``length``, ``doc_id``, ``start``.

    Lengths and offsets are in UTF-8 bytes, and ``repeat_id`` is a hash of the repeated string. A
    repeat is maximal within its segments, which are shorter than twice ``min_length``, so a longer
    passage is reported as a chain of overlapping groups. A group lists every occurrence of its
    string. Edge cases are handled as in `mark_repeats`.
    """
    texts = select_keyed_texts(docs)
    with Scratch() as scratch:
        matches = _RepeatSearch(
            _find_occurrences, RepeatThreshold(min_length), max_segments, scratch
        ).in_corpus(texts)
        occurrences = matches.distinct().join(texts.drop("text"), "key")
        return stored(occurrences.select("repeat_id", "length", "doc_id", "start"))


def mark_repeats(
    docs: DataFrame,
    min_length: int = 400,
    max_segments: int = 1024,
    min_words: int | None = None,
) -> DataFrame:
    """Add ``repeated_spans``, sorted maximal byte ranges, and the ``kept_bytes`` outside them.

    A byte is in a span if it is part of a substring of ``min_length`` bytes that also occurs
    elsewhere, in the same text or another. The first occurrence is marked too. A task holds up to
    ``max_segments`` segments at a time; this setting does not affect the result.

    With ``min_words``, the same search also adds ``passage_spans``. They cover the repeated spans,
    and every repeated substring of that many words, regardless of its byte length. Words are
    delimited by ASCII whitespace, and such a substring runs from the last byte of its first word to
    the first byte of its last. The other two columns do not depend on ``min_words``.

    Null, empty and short texts have no spans, and long ones are not truncated. Ids are ignored: a
    duplicate row counts as repeated text. Other columns are preserved unless a new column has the
    same name. Empty input produces empty output.
    """
    marked = _with_spans(
        docs, "repeated_spans", RepeatThreshold(min_length, min_words), max_segments
    )
    remaining_text = array_join(_text_between_spans(col("repeated_spans")), "")
    return marked.withColumn("kept_bytes", remaining_text.cast("binary"))


def remove_repeats(
    docs: DataFrame, min_length: int = 400, max_segments: int = 1024
) -> DataFrame:
    """Remove the spans found by `mark_repeats` from ``text``, preserving the other columns.

    A character split by a span boundary is removed entirely, and a row left without any words is
    dropped. Rows without a span are unchanged.
    """

    def trim_partial_chars(part: Column) -> Column:
        return btrim(make_valid_utf8(part), lit("\N{REPLACEMENT CHARACTER}"))

    spans_col = unique_column_name(docs, "spans")
    remainder_col = unique_column_name(docs, "rest")
    parts = transform(_text_between_spans(col(spans_col)), trim_partial_chars)
    remainder = pushdown_barrier(when(size(spans_col) > 0, array_join(parts, "")))
    marked = _with_spans(
        docs, spans_col, RepeatThreshold(min_length), max_segments
    ).withColumn(remainder_col, remainder)
    filtered = marked.filter(isnull(remainder_col) | col(remainder_col).rlike(r"\S"))
    return filtered.withColumn("text", coalesce(remainder_col, "text")).drop(
        spans_col, remainder_col
    )


def _with_spans(
    docs: DataFrame, output_col: str, window: RepeatThreshold, max_segments: int
) -> DataFrame:
    with Scratch() as scratch:
        matches = _RepeatSearch(
            _compute_coverage, window, max_segments, scratch
        ).in_corpus(select_keyed_texts(docs))
        schema = f"key binary, {output_col} struct<spans: {_SPANS_TYPE}, passages: {_SPANS_TYPE}>"
        ranges = matches.groupBy("key", "start").agg(F.max("length").alias("length"))
        spans = stored(
            map_groups(ranges, ["key", "start"], _merge_spans, schema, window)
        )
    columns = {output_col: coalesce(col(output_col)["spans"], array())}
    if window.words:
        columns["passage_spans"] = coalesce(col(output_col)["passages"], array())
    return join_result_column(docs, spans, output_col).withColumns(columns)


@dataclass(frozen=True)
class _RepeatSearch:
    """A search that returns ``key``, ``start``, ``length`` and ``repeat_id`` per ``report`` match."""

    report: Callable[[Rows, RepeatThreshold], Rows]
    window: RepeatThreshold
    max_segments: int
    scratch: Scratch

    def __post_init__(self):
        if not 1 <= self.window.length <= MAX_WINDOW_BYTES:
            raise ValueError(f"min_length must be from 1 to {MAX_WINDOW_BYTES}")
        if self.window.words is not None and self.window.words < 3:
            raise ValueError("min_words must be at least 3")

    def in_corpus(self, texts: DataFrame) -> DataFrame:
        texts = texts.filter(F.length("text") >= self.window.fewest_bytes).select(
            "key", "text"
        )
        anchor_length = max(self.window.length // 4, 1)
        candidates = texts.join(self._repeated_anchors(texts, anchor_length), "key")
        return self._in_texts(candidates.withColumn("copies", lit(1)), anchor_length)

    def _repeated_anchors(self, texts: DataFrame, anchor_length: int) -> DataFrame:
        """Collect each text's non-unique anchors as ``wanted``, omitting texts that have none."""
        store = self.scratch.store
        schema = "key binary, anchors array<long>"
        anchor_lists = store(
            map_rows(texts, _list_anchors, schema, self.window, anchor_length)
        )
        anchor_counts = (
            anchor_lists.select(explode("anchors").alias("anchor"))
            .groupBy("anchor")
            .count()
        )
        repeated = store(anchor_counts.filter("count > 1").select("anchor"))
        text_anchors = anchor_lists.select(
            "key", explode(array_distinct("anchors")).alias("anchor")
        )
        by_text = text_anchors.join(repeated, "anchor").groupBy("key")
        return store(by_text.agg(collect_set("anchor").alias("wanted")))

    def _in_texts(self, texts: DataFrame, anchor_length: int) -> DataFrame:
        """Search the segments around each text's ``wanted`` anchors, or all anchors if it is null."""
        segments = self.scratch.store(
            map_rows(texts, _cut, _SEGMENTS_SCHEMA, self.window, anchor_length)
        )
        matches = self._in_segments(segments, anchor_length)
        occurrences = segments.select("key", "owner", "starts").join(matches, "key")
        return occurrences.select("*", explode("starts").alias("base")).select(
            col("owner").alias("key"),
            (col("base") + col("start")).alias("start"),
            "length",
            "repeat_id",
        )

    def _in_segments(self, segments: DataFrame, anchor_length: int) -> DataFrame:
        """Scan each anchor's segments or, for skewed anchors, search them recursively as texts."""
        segment_counts = segments.groupBy("anchor").agg(
            count_distinct("key").alias("variety")
        )
        skewed_anchors = self.scratch.store(
            segment_counts.filter(col("variety") > self.max_segments)
        )
        if anchor_length == self.window.length or skewed_anchors.isEmpty():
            return self._scan(segments)
        # Splitting multiplies these rows, so Spark must not coalesce the partitions by input size.
        n_partitions = int(
            segments.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        skewed_segments = _deduplicate_segments(
            segments.join(skewed_anchors, "anchor", "left_semi")
        ).repartition(n_partitions, "key")
        skewed_segments = skewed_segments.withColumn(
            "wanted", lit(None).cast("array<long>")
        )
        next_anchor_length = (
            self.window.length
            - (self.window.length - anchor_length) // _REFINEMENT_FACTOR
        )
        unskewed_matches = self._scan(
            segments.join(skewed_anchors, "anchor", "left_anti")
        )
        return unskewed_matches.unionByName(
            self._in_texts(skewed_segments, next_anchor_length)
        )

    def _scan(self, segments: DataFrame) -> DataFrame:
        schema = "key binary, start int, length int, repeat_id string"
        return map_groups(
            _deduplicate_segments(segments),
            ["anchor"],
            self.report,
            schema,
            self.window,
        )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    return segments.groupBy("anchor", "lead", "key", "text").agg(
        F.sum("copies").alias("copies")
    )


def _text_between_spans(spans: Column) -> Column:
    """Return the bytes between spans, as strings that may begin or end mid-character."""

    def extract_parts(content: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], F.length(content))
        return zip_with(
            starts, ends, lambda start, end: content.substr(start + 1, end - start)
        )

    return bind_once(text_bytes(), extract_parts).cast("array<string>")


def _digest(content: bytes) -> bytes:
    return blake2b(content, digest_size=16).digest()


def _with_segment_bounds(
    rows: Rows, window: RepeatThreshold, anchor_length: int
) -> Rows:
    for chunk in chunk_rows(rows):
        yield from zip(
            chunk, split_at_anchors([row.text for row in chunk], window, anchor_length)
        )


def _list_anchors(rows: Rows, window: RepeatThreshold, anchor_length: int) -> Rows:
    return (
        (row.key, bounds.anchors)
        for row, bounds in _with_segment_bounds(rows, window, anchor_length)
    )


def _cut(rows: Rows, window: RepeatThreshold, anchor_length: int) -> Rows:
    for row, bounds in _with_segment_bounds(rows, window, anchor_length):
        target_anchors = set(row.wanted or ())
        starts_by_segment = defaultdict(list)
        for anchor, anchor_pos, start, end in zip(
            *(values.tolist() for values in bounds)
        ):
            # Windows that exclude the parent segment's anchor are searched under their own anchor.
            if row.wanted is None and start <= row.lead < end:
                anchor = _nested_anchor(row.anchor, anchor_pos - row.lead, anchor)
            elif anchor not in target_anchors:
                continue
            starts_by_segment[anchor, anchor_pos - start, row.text[start:end]].append(
                start
            )
        for (anchor, anchor_offset, text), starts in starts_by_segment.items():
            key = _digest(struct.pack("<2q", anchor, anchor_offset) + text)
            yield row.key, starts, anchor, anchor_offset, key, text, row.copies * len(
                starts
            )


def _nested_anchor(outer: int, offset: int, inner: int) -> int:
    """Hash a nested anchor so that a position shared by overlapping segments cannot match itself."""
    return struct.unpack_from("<q", _digest(struct.pack("<3q", outer, offset, inner)))[
        0
    ]


def _rows_to_segments(rows: Rows) -> list[Segment]:
    """Convert rows to segments, emitting two entries for any segment that occurs more than once."""
    return [
        Segment(row.key, row.text, row.lead)
        for row in rows
        for _ in range(min(row.copies, 2))
    ]


def _find_occurrences(rows: Rows, window: RepeatThreshold) -> Rows:
    for suffixes in iter_suffix_blocks(_rows_to_segments(rows)):
        for length, first, end in find_maximal_repeats(suffixes, window.length):
            repeat_id = _digest(suffixes[first].text[:length]).hex()
            for key, start in {
                (suffix.key, suffix.start) for suffix in suffixes[first:end]
            }:
                yield key, start, length, repeat_id


def _compute_coverage(rows: Rows, window: RepeatThreshold) -> Rows:
    """Merge each segment's `_find_occurrences` matches into one range, as all cover its anchor.

    Repeats that meet only the word threshold are not merged here, so their length identifies them.
    """
    covered: dict[bytes, tuple[int, int]] = {}
    ranges_by_key: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
    for suffixes in iter_suffix_blocks(_rows_to_segments(rows)):
        max_lengths = [0] * len(suffixes)
        for length, first, end in reversed(
            list(find_maximal_repeats(suffixes, window.fewest_bytes))
        ):
            max_lengths[first:end] = [length] * (end - first)
        for (text, key, start, _), length in zip(suffixes, max_lengths):
            if length >= window.length:
                low, high = covered.get(key, (start, start))
                covered[key] = min(low, start), max(high, start + length)
            elif length and len(words := text[:length].split()) >= window.words:
                low = text.index(words[0]) + len(words[0]) - 1
                ranges_by_key[key].append(
                    (start + low, start + text.rindex(words[-1], 0, length) + 1)
                )
    for key, span in covered.items():
        ranges_by_key[key].append(span)
    return [
        (key, low, high - low, None)
        for key in ranges_by_key
        for low, high in _drop_nested_ranges(ranges_by_key[key])
    ]


def _drop_nested_ranges(ranges: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    max_end = 0
    for start, end in sorted(ranges, key=lambda span: (span[0], -span[1])):
        if end > max_end:
            max_end = end
            yield start, end


def _merge_spans(rows: Rows, window: RepeatThreshold) -> Rows:
    spans: list[tuple[int, int]] = []
    passages: list[tuple[int, int]] = []
    for row in rows:
        if row.length >= window.length:
            _add_span(spans, row.start, row.start + row.length)
        if window.words:
            _add_span(passages, row.start, row.start + row.length)
    yield row.key, (spans, passages)


def _add_span(spans: list[tuple[int, int]], start: int, end: int) -> None:
    if spans and start <= spans[-1][1]:
        start, prev_end = spans.pop()
        end = max(end, prev_end)
    spans.append((start, end))
