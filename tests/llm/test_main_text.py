"""Tests for suffix arrays, HTML parsing and main-text extraction, using synthetic pages."""

import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lotline.llm.batches import hash_space_delimited
from lotline.llm.html_blocks import parse_blocks
from lotline.llm.main_text import ExtractionSettings, extract_main_text
from lotline.llm.queries import page_texts
from lotline.llm.suffix_array import count_pages_sharing_ngram, build_suffix_array
from tests.llm.texts import prose, read_parquet_rows, with_conflicting_columns
from tests.support import to_multiset, table

PAGES_SCHEMA = "page_id long, url string, html string"

LAYOUTS = {
    "bare": "<div>{notice}</div><h1>{title}</h1>{paragraphs}<p>{imprint}",
    "nested": (
        "<div class=a><a href=/>Home</a> | <a href=/b>{extra}</a></div><div class=b>"
        "<h1>{title}</h1><div class=c>{paragraphs}<p>{notice}</p></div></div>"
        "<div class=d><div><b>Reader</b><p>{extra}</p></div></div><div>{imprint}</div>"
    ),
    "sections": (
        "<div class=has-sidebar><div class=post-header><h1>{title}</h1></div><p>{0}</p>"
        "<div class=part1><p>{1}<p>{2}</div><div class=part2><p>{3}<p>{imprint}</div></div>"
        "<div><div>{extra}</div><div>{extra} too</div><div>{extra} again</div></div>"
    ),
    "table": (
        "<table><tr><td><a href=/>Home</a><br>{notice}<td><h1>{title}</h1>{paragraphs}"
        "<tr><td>{imprint}</table>"
    ),
    "semantic": (
        "<header><h1>Site</h1></header><form><div class='sidebar-left'><main><article><header>"
        "<h1>{title}</h1></header>{paragraphs}<div class=adSlot>{extra}</div><p>{notice}</p>"
        "<article><p>{extra}</article></article></main><aside><article>{extra}</article></aside>"
        "<div id=comments><p>{extra} {extra}</div></div></form><footer>{imprint}</footer>"
    ),
}


def story(seed):
    """Return a title and paragraphs, one shared by all articles but too short to be boilerplate."""
    first, *rest = (prose(f"{seed}.{i}", 30) for i in range(3))
    return [prose(f"title {seed}", 6), first, "Yes.", *rest]


def page(layout, seed):
    title, *paragraphs = story(seed)
    return LAYOUTS[layout].format(
        *paragraphs,
        title=title,
        paragraphs="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        extra=prose(f"extra {seed}", 25),
        notice=prose("notice", 150),
        imprint=prose("imprint", 8),
    )


@given(
    st.lists(st.tuples(st.integers(-1, 1), st.integers(0, 3)), max_size=60),
    st.integers(1, 4),
)
def test_suffix_array_and_ngram_page_counts_match_brute_force(
    token_page_pairs, ngram_size
):
    tokens = [token for token, _ in token_page_pairs]
    page_ids = [page_id for _, page_id in token_page_pairs]
    positions = range(len(tokens))
    assert build_suffix_array(np.int64(tokens)).tolist() == sorted(
        positions, key=lambda i: tokens[i:]
    )
    ngrams = [tokens[i : i + ngram_size] for i in positions]
    expected = [
        len({page_ids[i] for i in positions if ngrams[i] == ngram}) for ngram in ngrams
    ]
    assert (
        count_pages_sharing_ngram(
            np.int64(tokens), np.int64(page_ids), ngram_size
        ).tolist()
        == expected
    )


@given(st.lists(st.text("ab\x00é", max_size=20)))
def test_hashes_are_equal_iff_words_are_equal(words):
    words = [*words, *reversed(words)]
    hashes = hash_space_delimited(
        "".join(f"{word} " for word in words).encode()
    ).tolist()
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


@pytest.mark.parametrize(
    "markup, texts",
    [
        (
            "<title>t</title><script>a='</p>'</script><style>p{}</style><!-- c -->x",
            ["x"],
        ),
        ("<p> a&amp;b\n&#233;&nbsp;<b>c</b>d &am<p>e<br>f", ["a&b é cd &am", "e", "f"]),
        (
            "<b><p>one</b> block</p><ul><li>a<li>b</ul>1 < 2",
            ["one block", "a", "b", "1 < 2"],
        ),
        (
            "<p>a<span hidden>x</span><button><div>x</div></button> b<![if x]></p></div>",
            ["a b"],
        ),
        (
            "<p hidden>x<p>a <span class=ad>x</span><code><i class=comment>b</i></code>",
            ["a b"],
        ),
    ],
)
def test_parse_blocks_returns_visible_text(markup, texts):
    assert [block.text for block in parse_blocks(markup)] == texts


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <td> </b> <b> <nav> <![ <!-- &# x < <svg>".split()
        )
    )
)
def test_parse_blocks_handles_malformed_html(fragments):
    assert all(block.text for block in parse_blocks("".join(fragments)))


def test_extracts_articles_from_corpus_pages(spark, corpus):
    def extract_article_text(markup):
        parts = re.split(
            r"<[^>]*>", re.search(r"(?s)<article>(.*)</article>", markup)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    source_rows = read_parquet_rows(corpus, "pages")
    expected = [
        (row["page_id"], row["url"], extract_article_text(row["html"]))
        for row in source_rows
    ]
    actual = page_texts(spark, corpus).collect()
    assert to_multiset(row[:4] for row in actual) == to_multiset(
        (*row, len(row[2])) for row in expected
    )


@pytest.mark.parametrize("shard_pages", [256, 20])
def test_removes_host_boilerplate_with_or_without_semantic_markup(spark, shard_pages):
    cases = [(layout, seed) for layout in LAYOUTS for seed in [*range(40), *[0] * 20]]
    rows = [
        (i, f"https://{case[0]}.example/{i}", page(*case))
        for i, case in enumerate(cases)
    ]
    settings = ExtractionSettings(shard_pages=shard_pages)
    result_df = extract_main_text(table(spark, PAGES_SCHEMA, rows), settings)
    expected = [(i, "\n".join(story(seed))) for i, (_, seed) in enumerate(cases)]
    assert to_multiset(result_df.select("page_id", "text")) == to_multiset(expected)


@pytest.mark.parametrize("shard_pages", [10_000, 256, 50])
def test_detects_boilerplate_despite_many_duplicate_pages(spark, shard_pages):
    seeds = [*range(20), *[0] * 5000]
    html_pages = [page("bare", seed) for seed in range(20)]
    rows = [
        (i, f"https://a.example/{i}", html_pages[seed]) for i, seed in enumerate(seeds)
    ]
    settings = ExtractionSettings(shard_pages=shard_pages)
    actual = extract_main_text(table(spark, PAGES_SCHEMA, rows), settings).collect()
    expected_texts = ["\n".join(story(seed)) for seed in range(20)]
    assert sorted(row.page_id for row in actual) == list(range(len(seeds)))
    assert sum(row.text != expected_texts[seeds[row.page_id]] for row in actual) == 0


@pytest.mark.parametrize(
    "sizes", [{"shard_pages": 1}, {"shard_pages": 16}, {"shard_bytes": 4000}]
)
def test_sharded_extraction_matches_unsharded(spark, sizes):
    paired_pages = [
        f"<p>{prose(i, 20)}<p>{prose(f'pair {i // 2}', 20)}" for i in range(20)
    ]
    duplicates = [
        f"<nav>{prose(f'menu {i % 7}', 9)}</nav>{page('bare', 0)}" for i in range(40)
    ]
    html_pages = [
        *paired_pages,
        *duplicates,
        *(page("bare", seed) for seed in range(40)),
        None,
        "",
        "<p>Hi",
    ]
    rows = [
        (i, f"https://a.example/{i}", markup) for i, markup in enumerate(html_pages)
    ]
    rows += [(-1, "https://empty.example/", None)] * 20
    pages_df = table(spark, PAGES_SCHEMA, rows)
    actual = extract_main_text(pages_df, ExtractionSettings(**sizes)).collect()
    assert [row.n_repeated_blocks for row in actual if 0 <= row.page_id < 20] == [
        1
    ] * 20
    assert to_multiset(actual) == to_multiset(extract_main_text(pages_df).collect())


@pytest.mark.parametrize("shard_pages", [256, 8])
def test_removes_per_layout_boilerplate_and_keeps_reprinted_content(spark, shard_pages):
    site_layouts = [
        "<div class={name}><div>{notice}</div>{story}</div>",
        "<div class={name}>{notice}</div>{story}",
        "{story}<p class={name}>{notice}",
        "<article class={name}>{story}<p>{notice}</article>",
    ]
    cases = []
    for site_id, layout in enumerate(site_layouts):
        for seed, section in enumerate(["news", "sport"] * 15):
            title, *lines = story(seed)
            quotes = [prose("quote", 30)] * (seed < 12)
            elements = [f"<h1>{title}</h1>", *(f"<p>{line}</p>" for line in lines)]
            elements += [f"<blockquote>{quote}</blockquote>" for quote in quotes]
            markup = layout.format(
                name=section, notice=prose(section, 40), story="".join(elements)
            )
            cases.append((site_id, markup, [title, *lines, *quotes]))
        for seed in range(5):
            title, *lines = [*story("reprint"), prose(f"update {seed}", 30)]
            markup = f"<div class=print><h1>{title}</h1><p>{'<p>'.join(lines)}</div>"
            cases.append((site_id, markup, [title, *lines]))
    rows = [
        (i, f"https://site{case[0]}.example/{i}", case[1])
        for i, case in enumerate(cases)
    ]
    settings = ExtractionSettings(shard_pages=shard_pages)
    actual = extract_main_text(table(spark, PAGES_SCHEMA, rows), settings).collect()
    assert {row.page_id: row.text.split("\n") for row in actual} == {
        i: case[2] for i, case in enumerate(cases)
    }


def test_keeps_text_repeated_only_across_hosts(spark):
    rows = [(i, f"http://host{i}.example.org/", page("bare", i)) for i in range(8)]
    actual = extract_main_text(table(spark, PAGES_SCHEMA, rows)).collect()
    assert all(row.text.startswith(prose("notice", 150)) for row in actual)


def test_extracts_text_for_edge_case_long_and_duplicate_rows(spark):
    long_text = prose(1, 350_000)
    cases = [
        (1, None, None, ""),
        (2, "no host", "", ""),
        (3, None, "<nav>only a menu</nav>", ""),
        (None, "", "plain text", "plain text"),
        (4, "http://a.example.org", f"<p>{long_text}", long_text),
        *[(5, "http://b.example.org", prose(2, 20), prose(2, 20))] * 600,
    ]
    pages_df = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, (case[:3] for case in cases))
    )
    result_df = extract_main_text(pages_df).select("page_id", "url", "text")
    assert to_multiset(result_df) == to_multiset(
        (page_id, url, text) for page_id, url, _, text in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(table(spark, PAGES_SCHEMA, [])).collect() == []
