import re
from collections import Counter, defaultdict
from html import unescape
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import split, struct

from leafledger import session
from leafledger.llm import html_extraction
from leafledger.llm.html_blocks import parse_blocks
from leafledger.llm.html_extraction import extract_main_text, extract_host
from leafledger.llm.html_selection import REPEATED, UNIQUE, select_main_blocks
from leafledger.llm.suffix_array import (
    build_lcp_array,
    find_maximal_repeats,
    build_suffix_array,
)
from leafledger.operators import joins
from tests.llm.corpus import pages, random_text, with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows

TOKENS = st.lists(st.integers(0, 2), max_size=25)
HTML_FRAGMENTS = (
    '< > </ <! <![ <? <!-- --> & &# ; " = x <p> </p> <li> <b> </b> <script> <article>'
)


@settings(deadline=None, database=None)
@given(TOKENS, st.integers(1, 30))
def test_suffix_and_lcp_arrays_match_brute_force(tokens, depth):
    suffix_array = build_suffix_array(np.array(tokens, int), depth)
    assert suffix_array.tolist() == sorted(
        range(len(tokens)), key=lambda i: tokens[i : i + depth]
    )
    prefixes = ["".join(map(str, tokens[i : i + depth])) for i in suffix_array]
    expected_lcp = [len(commonprefix(pair)) for pair in zip(["", *prefixes], prefixes)]
    assert (
        build_lcp_array(np.array(tokens, int), suffix_array, depth).tolist()
        == expected_lcp
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(TOKENS, max_size=4), st.integers(1, 6), st.integers(1, 3))
def test_repeats_are_maximal_and_cover_each_shared_ngram_once(
    streams, ngram_size, min_docs
):
    texts = ["".join(map(str, stream)) for stream in streams]
    joined = "".join(texts)
    bounds = np.cumsum([0, *map(len, texts)])

    def get_ngrams(text):
        return [text[i : i + ngram_size] for i in range(len(text) - ngram_size + 1)]

    def count_occurrences(passage):
        return sum(len(re.findall(f"(?={passage})", text)) for text in texts)

    doc_freqs = Counter(ngram for text in texts for ngram in set(get_ngrams(text)))
    actual = []
    for start, end, count in zip(
        *find_maximal_repeats(np.array([*joined], int), bounds, ngram_size, min_docs)
    ):
        passage = joined[start:end]
        actual += [(ngram, count) for ngram in get_ngrams(passage)]
        assert sum(passage in text for text in texts) == count
        for extended in (
            candidate
            for token in "012"
            for candidate in (token + passage, passage + token)
        ):
            assert (
                len(set(map(count_occurrences, [extended, *get_ngrams(extended)]))) > 1
            )
    assert sorted(actual) == sorted(
        pair for pair in doc_freqs.items() if pair[1] >= min_docs
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a&amp;b &#233;\n\t<b>c</b>d<br>e</p><p> f&lt;p&gt;", "a&b é cd e f<p>"),
        (
            "<title>t</title><style>p{}</style><script>x='</p>'</script><!-- c -->text",
            "text",
        ),
        (
            "<header>h</header><nav>n</nav><p>text</p><form>f</form><footer>f</footer>",
            "text",
        ),
        (
            "<div>outside</div><article><header><h1>Title</h1></header>text</article>",
            "Title text",
        ),
        (
            "<article>a<div class='inlineAd'>x</div><p hidden>y<p>b<aside>z</aside></article>",
            "a b",
        ),
        (
            "<article>text<article>reply</article></article><div id=comments><article>c",
            "text",
        ),
        (
            "<article><h1>Title</h1>text</article><article><h2>Teaser</h2></article>",
            "Title text",
        ),
        ("<main><h1>Title</h1><article>the text</article></main>", "Title the text"),
        ("<form><article><h1>Title</h1>text</article></form>", "Title text"),
        (
            "<div class=has-sidebar><ul><li class=ad>x<li>text</ul><p><a>Home</a>",
            "text",
        ),
        ("<nav>only a menu</nav>", ""),
        (
            "<p title='a>b'>1 < 2 <svg/>and<SCRIPT>x</script > more<!-- open",
            "1 < 2 and more",
        ),
        (
            "<p>story</p><div class='comment-list'><h2>Comments</h2>a far longer comment",
            "story",
        ),
        (
            "<div class='content sidebar-right'><p>story<div class=sidebar>other text",
            "story",
        ),
        ("<nav>n</nav><div class=sidebar-right><p>the story</div>", "the story"),
        (
            "<div class=sidebar-right><h1>Title</h1><p>the story</div><p>end",
            "Title the story end",
        ),
        ("<form><nav>n</nav><p>the story</p><footer>f</footer></form>", "the story"),
        ("<div class=sidebar><main>text</main><p>a far longer side</div>", "text"),
        (
            "<article>a<section id=related-work>b</section><h2 id=binary-search>c",
            "a b c",
        ),
        ("<article>a<h2 id=search>b</h2><section id=comments>c", "a b"),
        (
            "<article>a <span class=hljs-comment>b</span><pre><span class=comment>c",
            "a b c",
        ),
        (
            "<h1>Site</h1><article class='post comments-open'><h2>Title</h2>text",
            "Title text",
        ),
        (
            "<article>text<ul class=more-related><li><a>One</a><li><a>Other</a></ul>",
            "text",
        ),
    ],
)
def test_removes_boilerplate_identified_by_markup(html, text):
    blocks = parse_blocks(html)
    assert " ".join(blocks[i].text for i in select_main_blocks(blocks)) == text


@pytest.mark.parametrize(("sharing", "kept"), [(UNIQUE, [0, 1, 2]), (REPEATED, [0, 2])])
def test_class_name_hint_removes_block_only_when_repeated(sharing, kept):
    blocks = parse_blocks(
        "<article><p>own<div class=weekly-promo>offer</div><p>quotation"
    )
    assert select_main_blocks(blocks, [UNIQUE, sharing, sharing]) == kept


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([" ", *HTML_FRAGMENTS.split()]), max_size=25).map("".join)
)
def test_malformed_html_yields_nonempty_normalized_blocks(html):
    assert all(
        block.text == " ".join(block.text.split()) != "" for block in parse_blocks(html)
    )


def make_site_without_semantic_markup(host, page_ids, layout):
    """Return pages without semantic markup and their expected articles, some sharing a passage."""
    rows, articles = [], []
    for page_id in page_ids:
        blocks = [
            random_text(4, page_id),
            random_text(60, page_id + 1000),
            random_text(30, page_id + 2000 if page_id % 5 else 7),
        ]
        body = "".join(f"<p>{block}</p>" for block in blocks)
        html = (
            f"<div><div>Welcome</div><div>{random_text(12, layout)}</div></div><section>{body}</section>"
            f"<div>{random_text(25, layout + page_id % 2 + 1)} {page_id}</div>"
        )
        rows.append((page_id, f"https://{host}/{page_id}", html))
        articles.append((page_id, " ".join(blocks)))
    return rows, articles


@pytest.mark.parametrize("slice_pages", [512, 30])
def test_detects_unmarked_boilerplate_from_repeats(spark, monkeypatch, slice_pages):
    monkeypatch.setattr(html_extraction, "_SLICE_PAGES", slice_pages)
    large_rows, large_articles = make_site_without_semantic_markup(
        "a.example.org", range(100, 220), layout=9000
    )
    small_rows, small_articles = make_site_without_semantic_markup(
        "b.example.org", range(301, 305), layout=9100
    )
    result_df = extract_main_text(pages(spark, large_rows + small_rows))
    assert collect_sorted_rows(result_df, "page_id", "text", "repeated_blocks") == [
        (*article, 3) for article in large_articles + small_articles
    ]


def test_removes_site_wide_notice_but_keeps_republished_text(spark):
    notice = random_text(12, 1)
    story = random_text(80, 2)
    rows = [
        (i, "//a.example.org", f"<article><p>{random_text(50, i)}<p>{notice}")
        for i in range(10, 16)
    ]
    rows += [
        (i, "//b.example.org", f"<article><p>{story}<p>{i}") for i in range(20, 26)
    ]
    rows += [(i, "//c.example.org", f"<nav>{i}</nav><p>{story}") for i in range(30, 36)]
    assert collect_sorted_rows(
        extract_main_text(pages(spark, rows)), "page_id", "text"
    ) == [
        *[(page_id, random_text(50, page_id)) for page_id in range(10, 16)],
        *[(page_id, f"{story} {page_id}") for page_id in range(20, 26)],
        *[(page_id, story) for page_id in range(30, 36)],
    ]


def test_removes_same_blocks_from_duplicates_regardless_of_leading_markup(spark):
    notice = random_text(12, 1)
    rows = [
        (
            page_id,
            "//a.example.org",
            f"{prefix}<article><p>{random_text(50, page_id)}<p>{notice}",
        )
        for page_id in range(10, 16)
        for prefix in (
            "",
            "<div>Updated today</div>",
            f"<div>Updated</div><div>{page_id}</div>",
        )
    ]
    result_df = extract_main_text(pages(spark, rows))
    assert collect_sorted_rows(result_df, "page_id", "text", "repeated_blocks") == [
        (page_id, random_text(50, page_id), 1) for page_id, _, _ in rows
    ]


@pytest.mark.parametrize("slice_pages", [1000, 150, 3])
def test_counts_repeats_per_host_regardless_of_slice_size(
    spark, monkeypatch, slice_pages
):
    monkeypatch.setattr(html_extraction, "_SLICE_PAGES", slice_pages)
    rows, expected = [], []
    # Each teaser appears on only two pages.
    for page_id in range(60):
        article = random_text(40, page_id)
        teaser = random_text(20, 5000 + page_id // 2)
        rows.append(
            (
                page_id,
                "//a.example.org",
                f"<section>{article}</section><div>{teaser}</div>",
            )
        )
        expected.append((page_id, article))
    # The notice appears on exactly 60% of the distinct pages, the quotation on one page fewer.
    notice = random_text(12, 6000)
    quotation = random_text(12, 6001)
    for page_id in range(100, 400):
        blocks = [quotation] * (page_id < 279) + [random_text(50, page_id)]
        html = "<p>".join(["<article>", *blocks, *[notice] * (page_id >= 220)])
        num_copies = 3 if page_id == 100 else 1
        rows += [
            (page_id, "//b.example.org", f"<nav>{i}</nav>{html}")
            for i in range(num_copies)
        ]
        expected += [(page_id, " ".join(blocks))] * num_copies
    assert (
        collect_sorted_rows(extract_main_text(pages(spark, rows)), "page_id", "text")
        == expected
    )


def test_removes_section_notice_only_when_site_key_includes_section(spark):
    notices = {
        page_id: [random_text(12, 7001)] * (page_id < 6) for page_id in range(20)
    }
    rows = [
        (
            page_id,
            f"//a.example.org/{len(page_notices)}/{page_id}",
            "<p>".join(["<article>", random_text(60, page_id), *page_notices]),
        )
        for page_id, page_notices in notices.items()
    ]
    section_key = struct(extract_host(), split("url", "/")[3])
    for site, expected in ((None, notices), (section_key, {})):
        assert collect_sorted_rows(
            extract_main_text(pages(spark, rows), site=site), "page_id", "text"
        ) == [
            (page_id, " ".join([random_text(60, page_id), *expected.get(page_id, [])]))
            for page_id in notices
        ]


def test_keeps_near_duplicate_text_and_removes_notice_at_any_article_length(spark):
    rows, expected = [], []
    for host, page_ids in (("a", range(2)), ("b", range(10, 30))):
        for page_id in page_ids:
            blocks = [
                *(random_text(60, page_id // 2 * 10 + n + 1000) for n in range(3)),
                random_text(10, page_id),
            ]
            body = "".join(f"<div>{block}</div>" for block in blocks)
            rows.append((page_id, f"//{host}.example.org", f"<main>{body}</main>"))
            expected.append((page_id, " ".join(blocks)))
    for page_id, length in enumerate([80] * 6 + [25, 8, 2000], 100):
        blocks = [random_text(9, 7000), random_text(length, page_id)]
        html = f"<article><h1>{blocks[0]}</h1><p>{blocks[1]}<p>{random_text(30, 7001)}"
        rows.append((page_id, "//c.example.org", html))
        expected.append((page_id, " ".join(blocks)))
    assert (
        collect_sorted_rows(extract_main_text(pages(spark, rows)), "page_id", "text")
        == expected
    )


def reference_extraction(rows):
    """Yield each page's main text using per-host 8-gram counts, without grouping near-duplicates."""
    parsed_pages = []
    ngram_counts = defaultdict(Counter)
    page_counts = Counter()
    for page_id, url, html in rows:
        blocks, host = parse_blocks(html), url.split("/")[2]
        tokens = [
            (token, block_idx if part is block.text else None)
            for block_idx, block in enumerate(blocks)
            for part in (block.tags, block.text)
            for token in part.split()
        ]
        ngrams = [
            tuple(token for token, _ in tokens[i : i + 8])
            for i in range(len(tokens) - 7)
        ]
        parsed_pages.append(
            (page_id, host, blocks, [block_idx for _, block_idx in tokens], ngrams)
        )
        ngram_counts[host].update(set(ngrams))
        page_counts[host] += 1
    for page_id, host, blocks, block_indices, ngrams in parsed_pages:
        repeat_levels = [UNIQUE] * len(blocks)
        for min_pages in (
            max(2, 0.02 * page_counts[host]),
            max(5, 0.6 * page_counts[host]),
        ):
            starts = [
                i
                for i, ngram in enumerate(ngrams)
                if ngram_counts[host][ngram] >= min_pages
            ]
            covered = Counter(
                block_indices[i] for i in {i + n for i in starts for n in range(8)}
            )
            for block_idx in range(len(blocks)):
                repeat_levels[block_idx] += covered[
                    block_idx
                ] >= 0.7 * block_indices.count(block_idx)
        yield page_id, " ".join(
            blocks[block_idx].text
            for block_idx in select_main_blocks(blocks, repeat_levels)
        )


def test_large_div_only_host_matches_reference_and_reuses_shuffle(spark):
    rows, articles = [], []
    for page_id in range(4100):
        story = [
            random_text(45, page_id + 10_000),
            random_text(15, page_id % 30),
            random_text(30, page_id + 5000),
        ]
        boilerplate = [
            f"{random_text(9, 50_000)} {page_id}",
            random_text(14, 50_001 + page_id % 11),
            random_text(20, 60_000),
        ]
        divs = [
            "".join(f"<div>{text}</div>" for text in part)
            for part in (boilerplate[:2], story)
        ]
        html = f"<div>{divs[0]}</div><div>{divs[1]}</div><div>{boilerplate[2]}</div>"
        rows.append((page_id, f"https://a.example.org/{page_id}", html))
        articles.append((page_id, " ".join(story)))
    result_df = extract_main_text(pages(spark, rows)).select("page_id", "text")
    assert (
        collect_sorted_rows(result_df) == list(reference_extraction(rows)) == articles
    )
    assert "ReusedExchange" in get_physical_plan(result_df)


def test_extracts_sample_articles_mostly_by_repeat_detection(spark, large_folder):
    pages_df = spark.read.parquet(f"{large_folder}/pages.parquet")
    expected = []
    for page_id, page in collect_sorted_rows(pages_df, "page_id", "html"):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        expected.append(
            (page_id, " ".join(unescape(re.sub("<[^>]*>", " ", article)).split()))
        )
    result_pdf = extract_main_text(pages_df).toPandas().sort_values("page_id")
    assert list(zip(result_pdf.page_id, result_pdf.text)) == expected
    assert result_pdf.repeated_blocks.sum() > result_pdf.marked_blocks.sum()


def test_extracts_many_duplicates_with_broadcast_joins_disabled(spark, monkeypatch):
    monkeypatch.setattr(joins, "_MOST_BYTES_TO_BROADCAST", -1)
    monkeypatch.setattr(html_extraction, "_SLICE_BYTES", 2000)
    rows, articles = make_site_without_semantic_markup(
        "a.example.org", range(100, 140), layout=9000
    )
    with session.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = extract_main_text(pages(spark, rows[:1] * 500 + rows))
        assert (
            collect_sorted_rows(result_df, "page_id", "text")
            == articles[:1] * 500 + articles
        )


def test_handles_edge_case_rows(spark):
    long_text = random_text(200_000, 1)
    rows = [
        (None, None, "😀 text"),
        (1, "http://a.example.org", None),
        (2, "not a url", ""),
        *[(3, "http://b.example.org", "<p>twice</p>")] * 2,
        (4, "http://c.example.org", "<div>" * 20_000 + long_text),
    ]
    result_df = extract_main_text(
        with_conflicting_columns(pages(spark, rows), "host", "text", "slice")
    )
    texts = ["😀 text", "", "", "twice", "twice", long_text]
    assert collect_sorted_rows(result_df) == [
        (*row[:2], text, len(text), 0, 0) for row, text in zip(rows, texts)
    ]
    assert extract_main_text(pages(spark, [])).collect() == []
