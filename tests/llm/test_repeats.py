from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayload.llm import queries
from quayload.llm.repeats import mark_repeats, remove_repeats, find_repeat_groups
from quayload.llm.suffix_array import Suffix, find_maximal_repeats
from tests.llm.samples import make_documents, replace_words, make_prose
from tests.support import get_data_dir, sort_rows, collect_sorted_rows, run_duckdb_sql

PASSAGE = make_prose("passage", 12)


def brute_force_remove_repeats(rows, min_length):
    """Yield the document ID, removed spans and remaining bytes for each row."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[n : n + min_length]
        for text in texts
        for n in range(len(text) - min_length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if window_counts[text[start : start + min_length]] > 1:
                removal_mask[start : start + min_length] = b"x" * min_length
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", removal_mask)
        ]
        yield doc_id, spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def brute_force_repeated_spans(rows, min_length, min_words):
    """Yield each row's spans covered by repeats of ``min_length`` bytes or ``min_words`` words."""

    def get_word_windows(text):
        words = list(re.finditer(rb"\S+", text))
        pairs = zip(words, words[min_words - 1 :])
        return [(first.end() - 1, last.start() + 1) for first, last in pairs]

    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start:end] for text in texts for start, end in get_word_windows(text)
    )
    for text, (_, spans, _) in zip(texts, brute_force_remove_repeats(rows, min_length)):
        repeated = [
            (start, end)
            for start, end in get_word_windows(text)
            if window_counts[text[start:end]] > 1
        ]
        coverage_mask = bytearray(len(text))
        for start, end in [*repeated, *(span.values() for span in spans)]:
            coverage_mask[start:end] = b"x" * (end - start)
        yield [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", coverage_mask)
        ]


def find_occurrences(substring: bytes, text: bytes) -> list[int]:
    return [start for start in range(len(text)) if text.startswith(substring, start)]


@given(st.text("abc", max_size=24).map(str.encode))
@settings(deadline=None)
def test_finds_all_occurrences_of_every_maximal_repeat(text):
    suffixes = sorted(Suffix(text[n:], b"", n, text[:n][-1:]) for n in range(len(text)))
    actual = {
        suffixes[first].text[:length]: sorted(
            suffix.start for suffix in suffixes[first:end]
        )
        for length, first, end in find_maximal_repeats(suffixes, 2)
    }
    expected = {}
    for substring in {
        text[start:end] for end in range(len(text) + 1) for start in range(end - 1)
    }:
        offsets = find_occurrences(substring, text)
        preceding_bytes = {text[:offset][-1:] for offset in offsets}
        following_bytes = {text[offset + len(substring) :][:1] for offset in offsets}
        if len(preceding_bytes) > 1 and len(following_bytes) > 1:
            expected[substring] = offsets
    assert actual == expected


def test_repeated_spans_match_brute_force_with_skewed_anchors(spark):
    rng = random.Random(0)
    base_text = make_prose("base", 40)
    texts = [
        f"{make_prose(n, n % 7)} {PASSAGE} {make_prose(-n, n % 5)}"
        for n in range(1, 40)
    ]
    texts += [replace_words(base_text, seed, 2) for seed in range(30)]
    texts += [
        "".join(rng.choices("ab", [12, 1], k=rng.randint(30, 200))) for _ in range(30)
    ]
    texts += ["z" * 41, "y" * 40, "ab " * 300, None, "", "short", "short"]
    texts += [make_prose("long", 20_000) + make_prose("long", 9000)[-60:] + PASSAGE]
    # Split a repeat across two documents: matches must not cross document boundaries.
    texts += [
        make_prose("split", 8),
        make_prose("split", 8)[:25],
        make_prose("split", 8)[25:],
    ]
    rows = [
        *enumerate(texts),
        (None, base_text),
        (0, make_prose("twice", 9)),
        (0, make_prose("twice", 9)),
    ]
    docs = make_documents(
        spark, rows, "key", "_key", "start", "repeated_spans", "kept_bytes"
    )
    marked_df = mark_repeats(docs, min_length=40, max_segments=3)
    actual = collect_sorted_rows(
        marked_df.select("doc_id", "repeated_spans", "kept_bytes", "_key")
    )
    assert actual == sort_rows(
        (*row, "_key") for row in brute_force_remove_repeats(rows, 40)
    )


@pytest.mark.parametrize("max_segments", [3, 1024])
def test_passage_spans_match_brute_force(spark, max_segments):
    rng = random.Random(0)
    base_text = make_prose("base", 40)
    texts = [
        f"{make_prose(n, n % 3)} a b\tc  d e {make_prose(-n, n % 5)}"
        for n in range(1, 30)
    ]
    texts += [replace_words(base_text, seed, 6) for seed in range(20)]
    texts += [
        "".join(rng.choices("ab \n", [9, 2, 3, 1], k=n)) for n in range(5, 200, 3)
    ]
    texts += [
        "v w x y z",
        "v w x y z",
        "f g h i",
        "f g h i",
        "z" * 41,
        " " * 50,
        None,
        "",
    ]
    long_doc = make_prose("long", 20_000).split()
    texts += [
        " ".join(long_doc),
        " | ".join(" ".join(long_doc[n : n + 5]) for n in range(0, 20_000, 7)),
    ]
    # Split a repeat across two documents: matches must not cross document boundaries.
    texts += ["k l m n o p", "k l m ", "n o p"]
    rows = list(enumerate(texts))
    docs = make_documents(spark, rows, "passage_spans")
    marked_df = mark_repeats(
        docs, min_length=40, max_segments=max_segments, min_words=5
    )
    actual = collect_sorted_rows(
        marked_df.select("doc_id", "repeated_spans", "kept_bytes", "passage_spans")
    )
    expected = zip(
        brute_force_remove_repeats(rows, 40), brute_force_repeated_spans(rows, 40, 5)
    )
    assert actual == sort_rows((*row, passages) for row, passages in expected)


def test_repeat_groups_list_all_occurrences_and_cover_all_repeats(spark):
    rows = [
        (n, f"{make_prose(n, 3)} {PASSAGE[n:]} {PASSAGE[: 9 * n]}") for n in range(12)
    ]
    texts = {doc_id: text.encode() for doc_id, text in rows}
    groups = defaultdict(list)
    covered_offsets = defaultdict(set)
    for repeat_id, length, doc_id, start in collect_sorted_rows(
        find_repeat_groups(make_documents(spark, rows), 40, 6)
    ):
        groups[repeat_id, texts[doc_id][start : start + length]].append((doc_id, start))
        covered_offsets[doc_id].update(range(start, start + length))

    assert len(groups) == len({repeat_id for repeat_id, _ in groups})
    for (_, substring), occurrences in groups.items():
        assert sorted(occurrences) == [
            (n, start) for n in texts for start in find_occurrences(substring, texts[n])
        ]
    for doc_id, spans, _ in brute_force_remove_repeats(rows, 40):
        assert covered_offsets[doc_id] == {
            offset for span in spans for offset in range(*span.values())
        }


def test_remove_repeats_keeps_utf8_valid_and_drops_fully_repeated_rows(spark):
    rows = [
        (1, f"one {PASSAGE}é!"),
        (2, f"two:{PASSAGE}è?"),
        (3, PASSAGE),
        (4, None),
        (5, ""),
    ]
    docs = make_documents(spark, [*rows, (6, "\ufffd clean")], "_spans", "_rest")
    cleaned_df = remove_repeats(docs, min_length=40)
    assert cleaned_df.columns == docs.columns
    expected = [(1, "one !"), (2, "two:?"), (4, None), (5, ""), (6, "\ufffd clean")]
    assert collect_sorted_rows(cleaned_df.select("doc_id", "text")) == expected


def test_empty_input_returns_no_spans(spark):
    assert mark_repeats(make_documents(spark, [])).isEmpty()


def test_repeated_passages_query_matches_brute_force(spark):
    data_dir = get_data_dir("sf0.001")
    rows = collect_sorted_rows(
        run_duckdb_sql("SELECT doc_id, text FROM documents", data_dir)
    )
    expected = []
    reference_results = zip(
        rows,
        brute_force_remove_repeats(rows, 400),
        brute_force_repeated_spans(rows, 400, 51),
    )
    for (_, text), (doc_id, spans, kept_bytes), passages in reference_results:
        size = len(text.encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        passage_metrics = sum(span["end"] - span["start"] for span in passages), bool(
            passages
        )
        expected.append(
            (doc_id, size, size - len(kept_bytes), len(spans), digest, *passage_metrics)
        )
    assert collect_sorted_rows(queries.repeated_passages(spark, data_dir)) == expected


def test_query_flags_repeats_over_fifty_words_below_removal_threshold(spark, tmp_path):
    at_limit, over_limit = (
        " ".join(map(str, numbers)) for numbers in (range(100, 150), range(200, 251))
    )
    texts = [
        f"one {over_limit} two",
        f"three\n{over_limit}",
        f"one {at_limit} two",
        f"four {at_limit} six",
        None,
    ]
    make_documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report_df = queries.repeated_passages(spark, str(tmp_path))
    actual = collect_sorted_rows(
        report_df.select("doc_id", "n_removed", "has_repeated_passage")
    )
    assert actual == [
        (0, 0, True),
        (1, 0, True),
        (2, 0, False),
        (3, 0, False),
        (4, 0, False),
    ]
