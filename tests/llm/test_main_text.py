"""Test main-text extraction on synthetic sites and the sample pages."""

import html
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    pages,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tillstar.llm import queries
from tillstar.llm.arrays import splitmix64_mix, lengths_to_offsets
from tillstar.llm.html_blocks import parse_html_blocks
from tillstar.llm.main_text import extract_main_text
from tillstar.llm.suffix_array import find_repeated_substrings, build_suffix_array
from tillstar.llm.unique_runs import Coverage, main_blocks
from tillstar.llm.words import HashedWords

STANDALONE_PAGES = {
    "<title>no</title><P>a &amp;\n b<BR>c&nbsp;d<p>e<b>f</b> &lt;g&gt; 1 < 2": [
        "a & b c d",
        "ef <g> 1 < 2",
    ],
    "<script>'</p>no'</script><style>no</style><!-- <p>no --><p title='a>b'>yes<script>cut short": [
        "yes"
    ],
    "<header><h1>no</h1></header><nav>no</nav><p>yes</p><aside>no</aside><form>no</form><footer>no": [
        "yes"
    ],
    "<p>no<article><header><h1>title</h1><p>no</p></header><p>yes</p><div class=ad-slot>no</div>": [
        "title",
        "yes",
    ],
    "<article><h1>title</h1><p>yes<article>no</article></article><article><p>a teaser</article>": [
        "title",
        "yes",
    ],
    "<div class=x><h1>a</h1><p>short story</div><div class=y><p>a rather long comment</div>": [
        "a",
        "short story",
    ],
    "<div><h1>a</h1></div><section><p>first part</section><section><p>end</section><p>no": [
        "a",
        "first part",
        "end",
    ],
    "<div><h1>a</h1>loose<br>text</div><div><p>a comment</div>": ["a", "loose text"],
    "<div><h1>a</h1><p>the story</div><article><h2>no</h2><p>a teaser</article>": [
        "a",
        "the story",
    ],
    "<a name=top><section id=related-work><pre>x <i class=comment># y</i></pre></section>": [
        "x # y"
    ],
    "<div class=sidebar-layout><p>no<article>yes</article></div>": ["yes"],
    "<main><p>yes</p><section id='comments'><article><p>no</p></article></section></main>": [
        "yes"
    ],
    "<form><div class='has-sidebar'><article>yes<form><h2>no</h2></form></article></div></form>": [
        "yes"
    ],
    "<ul><li><a href=x>no</a><li><a href=y>no</a></ul><p>see <a href=z>it</a> here<p hidden>no": [
        "see it here"
    ],
    "<div class='cookie-notice'>no</div><h1>title</h1><div class='entry-content'>yes</div>no": [
        "title",
        "yes",
    ],
    "</div></b><table><tr><td>one<td>two<tr><td><b>three</table>four": [
        "one",
        "two",
        "three",
        "four",
    ],
    "<div>" * 20_000 + generate_text(0, 50_000): [generate_text(0, 50_000)],
    f"<p>&#{'1' * 5000}; &#{'0' * 5000}65;": ["\N{REPLACEMENT CHARACTER} A"],
    "<script>'</scripts>no'</script ><p>yes<script>" + "</script " * 200_000: ["yes"],
    "": [],
    None: [],
}


def make_site_with_unmarked_boilerplate(host, num_pages):
    """Yield (URL, HTML, main paragraphs) for pages whose boilerplate is not marked by any tag or class."""
    for i in range(num_pages):
        paragraphs = [generate_text(f"{host} {i} {part}", 25) for part in range(3)]
        if i % 4 == 0:
            paragraphs.insert(
                1, generate_text("a passage that many articles quote", 60)
            )
        banner = generate_text(f"{host} banner", 9)
        advert = generate_text(f"advert {i % 3}", 8)
        body = "".join(
            f"<p>{paragraph}</p>"
            for paragraph in [*paragraphs, generate_text(f"{host} appeal", 12)]
        )
        legal_notice = f"{generate_text(f'{host} legal', 200)} {i}"
        page = f"<div>Home</div><div>{banner}</div><div>{body}</div><center>{advert}</center><div>{legal_notice}</div>"
        yield f"https://{host}/{i}", page, paragraphs


@pytest.mark.parametrize("depth", [1, 3, 6, 1000])
def test_suffixes_are_sorted_and_grouped_by_prefix(depth):
    tokens = np.random.default_rng(depth).integers(0, 3, 400).astype(np.uint64)
    suffix_starts, intervals = build_suffix_array(tokens, depth)
    prefixes = [tuple(tokens[start : start + depth]) for start in suffix_starts]
    assert sorted(suffix_starts) == list(range(400)) and prefixes == sorted(prefixes)
    assert np.diff(intervals).tolist() == [
        previous != current for previous, current in zip(prefixes, prefixes[1:])
    ]


def test_repeated_substrings_use_document_frequency():
    rng = np.random.default_rng(0)
    sequences = [
        splitmix64_mix(rng.integers(1, 4, length).astype(np.uint64))
        for length in rng.integers(0, 60, 30)
    ]
    words = HashedWords(
        np.concatenate(sequences), lengths_to_offsets(list(map(len, sequences)))
    )
    page_counts = Counter(
        ngram
        for page in np.split(words.ngrams(5), words.offsets[1:-1])
        for ngram in set(page) - {0}
    )
    assert sorted(find_repeated_substrings(words, 5, 4)) == sorted(
        ngram for ngram, count in page_counts.items() if count >= 4
    )


@pytest.mark.parametrize("shard_pages", [256, 4])
def test_removes_unmarked_boilerplate_regardless_of_shard_size(
    spark, as_if_large, shard_pages
):
    site = list(
        enumerate(
            [
                *make_site_with_unmarked_boilerplate("big.example", 90),
                *make_site_with_unmarked_boilerplate("small.example", 12),
            ]
        )
    )
    actual_df = extract_main_text(
        pages(spark, [(page_id, *page[:2]) for page_id, page in site]),
        shard_pages=shard_pages,
    )
    assert_same_rows(
        actual_df,
        [(page_id, url, paragraphs) for page_id, (url, _, paragraphs) in site],
    )


@pytest.mark.parametrize("shard_pages", [256, 16])
def test_removes_multiple_templates_on_same_host(spark, as_if_large, shard_pages):
    site = list(
        enumerate(
            page
            for section in range(12)
            for page in make_site_with_unmarked_boilerplate(f"section {section}", 20)
        )
    )
    rows = [
        (page_id, f"https://hot.example/{page_id}", page)
        for page_id, (_, page, _) in site
    ]
    actual_df = extract_main_text(pages(spark, rows), shard_pages=shard_pages)
    assert_same_rows(
        actual_df.drop("url"),
        [(page_id, paragraphs) for page_id, (_, _, paragraphs) in site],
    )


def test_removes_notice_on_three_pages_of_large_host_but_keeps_duplicate_article(spark):
    notice = f"<center>{generate_text('notice', 20)}</center>"
    duplicate_blocks = [
        generate_text("start", 40),
        generate_text("sub", 8),
        generate_text("end", 40),
    ]
    site = [
        (
            f"<p>{generate_text(page_id, 60)}</p>{notice * (page_id < 3)}",
            [generate_text(page_id, 60)],
        )
        for page_id in range(100)
    ]
    site += [
        ("<p>{}</p><h2>{}</h2><p>{}</p>".format(*duplicate_blocks), duplicate_blocks)
    ] * 3
    rows = [
        (page_id, f"//a.example/{page_id}", page)
        for page_id, (page, _) in enumerate(site)
    ]
    actual_df = extract_main_text(pages(spark, rows), shard_pages=8)
    assert_same_rows(
        actual_df.drop("url"),
        [(page_id, blocks) for page_id, (_, blocks) in enumerate(site)],
    )


def test_keeps_article_line_quoted_in_advert(spark):
    advert_lines = [generate_text(f"advert {i}", 12) for i in range(2)]
    articles = [[generate_text(i, 60), *advert_lines[: i == 0]] for i in range(40)]
    site = (
        f"<div>{advert_lines[i % 2]}</div><article><p>{'<p>'.join(paragraphs)}</article>"
        for i, paragraphs in enumerate(articles)
    )
    actual_df = extract_main_text(
        pages(spark, [(i, f"//a.example/{i}", page) for i, page in enumerate(site)])
    )
    assert_same_rows(actual_df.drop("url"), list(enumerate(articles)))


def test_article_at_multiple_urls_is_not_boilerplate(spark):
    rows, expected = [], []
    for page_id in range(10):
        title = generate_text(f"title {min(page_id, 6)}", 7)
        body = generate_text(f"story {min(page_id, 6)}", 80)
        header = f"<div><h1>{generate_text('site', 6)}</h1></div>"
        footer = f"<div>{generate_text('legal', 200)}</div><i>seen {page_id}</i>"
        rows.append(
            (
                page_id,
                f"//a.example/{page_id}",
                f"{header}<div><h1>{title}</h1><p>{body}</p></div>{footer}",
            )
        )
        expected.append((page_id, [title, body]))
    assert_same_rows(extract_main_text(pages(spark, rows)).drop("url"), expected)


def test_pages_are_parsed_and_shuffled_once(spark):
    actual_df = extract_main_text(
        pages(
            spark,
            [
                (0, *page[:2])
                for page in make_site_with_unmarked_boilerplate("a.example", 9)
            ],
        )
    )
    actual_df.collect()
    plan = (
        actual_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("MapInArrow") == 1


def test_handles_markup_variants_edge_cases_and_empty_input(spark):
    rows = [
        (page_id, f"http://host{page_id}.example/", page)
        for page_id, page in enumerate(STANDALONE_PAGES)
    ]
    duplicate_rows = [(None, None, f"<p>{generate_text(1)}</p>")] * 8
    expected = [(*row[:2], STANDALONE_PAGES[row[2]]) for row in rows] + [
        (None, None, [generate_text(1)])
    ] * 8
    assert_same_rows(
        extract_main_text(
            with_conflicting_columns(pages(spark, rows + duplicate_rows))
        ),
        expected,
    )
    assert extract_main_text(pages(spark, [])).isEmpty()


TAGS = [
    "p",
    "div",
    "div class=x",
    "article",
    "main",
    "section",
    "h1",
    "a",
    "nav",
    "form",
    "li",
    "td",
    "span hidden",
]
HTML_FRAGMENTS = [
    *(f"<{tag}>" for tag in TAGS),
    *(f"</{tag.split()[0]}>" for tag in TAGS),
    *["word "] * 12,
    "<",
    "<br>",
    "='",
]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(HTML_FRAGMENTS), min_size=10, max_size=60).map("".join),
    st.randoms(use_true_random=False),
)
def test_main_blocks_are_subsequence_of_parsed_blocks_for_malformed_html(page, rng):
    blocks = parse_html_blocks(page)
    coverage_options = [
        Coverage(False, False, 1),
        Coverage(True, False, 0.1),
        Coverage(True, True, 0.001),
    ]
    remaining = (block.text for block in blocks)
    assert all(
        text in remaining
        for text in main_blocks(blocks, rng.choices(coverage_options, k=len(blocks)))
    )


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in read_sample_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_main_texts(spark, sample_dir), expected)
