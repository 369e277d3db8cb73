"""Tests for main text extraction from web pages. All sites and malformed markup are synthetic."""

from __future__ import annotations

import html
import random
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayload.llm import queries
from quayload.llm.alignment import find_lcs_indices
from quayload.llm.html_lines import LineRole, extract_page_lines
from quayload.llm.main_text import extract_main_text
from tests.llm.samples import make_prose, with_extra_columns
from tests.support import get_data_dir, sort_rows, collect_sorted_rows, run_duckdb_sql

LINES = st.lists(st.sampled_from("abcde"), max_size=14)
MARKUP = "<p> </p> <li> <div </div> <![ <!-- <a> <script> <nav> &#x110000; & x > ]]> </".split()


def create_pages_df(spark, rows):
    return spark.createDataFrame(list(rows), "page_id long, url string, html string")


def wrap_in_divs(*lines: str) -> str:
    return "".join(f"<div>{line}</div>" for line in lines)


@given(LINES, LINES)
@settings(deadline=None)
def test_alignment_finds_longest_common_subsequence(lines, other_lines):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(lines) or j == len(other_lines):
            return 0
        diagonal = lcs_length(i + 1, j + 1) + (lines[i] == other_lines[j])
        return max(diagonal, lcs_length(i + 1, j), lcs_length(i, j + 1))

    indices = find_lcs_indices(lines, other_lines)
    remaining = iter(other_lines)
    assert indices == sorted(set(indices)) and len(indices) == lcs_length(0, 0)
    assert all(lines[index] in remaining for index in indices)


@pytest.mark.parametrize(
    "markup, expected",
    [
        ("<p>a &amp;\n <b>b</b>c&#233; &lt;i&gt;<br>d<p>e", ["a & bcé <i>", "d", "e"]),
        ("<title>t</title><script>'</p>'</script><style>p{}</style><!-- c -->a", ["a"]),
        ("<nav>n</nav><form>f</form><aside>s</aside>a<p hidden>h</p><footer>f", ["a"]),
        ("<p class='ad'>ad<p>a<ul><li id='share-bar'>s<li>b</ul>", ["a", "b"]),
        (
            "<div class='has-sidebar'>a<div class='user-comments'><p>c</p></div></div>",
            ["a"],
        ),
        (
            "<div><a>Home</a> | <a>News</a></div><p><a>a</a></p><div>see <a>b</a>",
            ["a", "see b"],
        ),
        (
            "<header>h</header>x<article><header><h1>t</h1></header><p>body</article>",
            ["t", "body"],
        ),
        (
            f"<article>teaser</article><p>{'long ' * 20}",
            ["teaser", ("long " * 20).strip()],
        ),
        ("<div>" * 5000 + "deep" + "</span>" * 5000, ["deep"]),
        ("<p>cut off" + "<a href=" * 5000, ["cut off"]),
        ("<p>1 < 2<div>***</div><!-- <p>open", ["1 < 2", "***"]),
    ],
    ids=range(11),
)
def test_extracts_lines_and_marks_boilerplate(markup, expected):
    lines, roles = extract_page_lines(markup)
    assert [
        line for line, role in zip(lines, roles) if role != LineRole.FURNITURE
    ] == expected


@given(st.lists(st.sampled_from(MARKUP)).map("".join))
@settings(deadline=None)
def test_tolerates_malformed_markup(markup):
    lines, roles = extract_page_lines(markup)
    assert len(lines) == len(roles) and all(
        line == line.strip() != "" for line in lines
    )


def test_page_diffing_alone_removes_section_templates(spark):
    rows, expected = [], []
    for page_id in range(60):
        host = f"site{page_id % 2}.example"
        section = ["blog", "news", "shop"][page_id % 3]
        content_lines = [make_prose(page_id, 12), make_prose(-page_id - 1, 20)]
        body = wrap_in_divs(
            host,
            f"All {section}",
            content_lines[0],
            "Tell a friend",
            content_lines[1],
            "End",
        )
        rows.append((page_id, f"https://{host}/{section}/{page_id}", body))
        expected.append((page_id, "\n".join(content_lines), 4, 0))
    extracted_df = extract_main_text(create_pages_df(spark, rows), ranges=7)
    assert collect_sorted_rows(extracted_df.drop("url")) == sort_rows(expected)


def test_range_partition_boundaries_do_not_affect_results(spark):
    rng = random.Random(0)
    rows = [
        (
            page_id,
            f"http://hot.example/{rng.randrange(900)}",
            wrap_in_divs(*rng.choices("abc", k=4), page_id),
        )
        for page_id in range(1500)
    ]
    single_range_rows, multi_range_rows = (
        collect_sorted_rows(extract_main_text(create_pages_df(spark, rows), ranges=n))
        for n in (1, 5)
    )
    assert (
        single_range_rows == multi_range_rows
        and len({row[3] for row in single_range_rows}) > 3
    )


def test_preserves_text_for_duplicates_quotes_and_edge_case_rows(spark):
    article_text = make_prose(1, 30)
    long_page_lines = [make_prose(n, 3) for n in range(20_000)]
    cases = [
        (1, "http://a.example/x", wrap_in_divs("Menu", article_text), article_text),
        (1, "http://a.example/x", wrap_in_divs("Menu", article_text), article_text),
        (
            None,
            "http://A.example/y",
            wrap_in_divs("Menu", *long_page_lines),
            "\n".join(long_page_lines),
        ),
        (
            2,
            "http://b.example/1",
            "<article><p>Quote<p>One<div>Print</div>",
            "Quote\nOne",
        ),
        (
            3,
            "http://b.example/2",
            "<article><p>Quote<p>Two<div>Print</div>",
            "Quote\nTwo",
        ),
        (4, "http://alone.example/", wrap_in_divs("Menu", "Text"), "Menu\nText"),
        (5, None, wrap_in_divs("Menu", "One"), "Menu\nOne"),
        (6, None, wrap_in_divs("Menu", "Two"), "Menu\nTwo"),
        (7, "http://c.example/", None, ""),
        (8, "http://c.example/", "", ""),
    ]
    pages_df = with_extra_columns(
        create_pages_df(spark, [case[:3] for case in cases]), "text", "host", "part"
    )
    extracted_df = extract_main_text(pages_df).select("page_id", "url", "text")
    assert collect_sorted_rows(extracted_df) == sort_rows(
        (page_id, url, text) for page_id, url, _, text in cases
    )


def test_empty_input_returns_empty_result(spark):
    assert extract_main_text(create_pages_df(spark, [])).isEmpty()


def test_report_text_matches_article_blocks(spark):
    data_dir, expected = get_data_dir("sf0.01"), []
    for page_id, url, markup in collect_sorted_rows(
        run_duckdb_sql("SELECT * FROM pages", data_dir)
    ):
        blocks = re.split("<[^>]*>", re.search("(?s)<article>.*</article>", markup)[0])
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert [
        row[:4] for row in collect_sorted_rows(queries.page_texts(spark, data_dir))
    ] == expected
