"""Tests for HTML block segmentation and main text extraction on unseen pages."""

import re
from collections import Counter
from html import unescape
from random import Random
from time import perf_counter

import pytest
from pyspark.sql.functions import lit

from rooftree.llm.block_features import extract_block_features
from rooftree.llm.dom import parse_page
from rooftree.llm.main_text import extract_main_text, fit_extractor, label_by_markup
from rooftree.sources.reports import create_report_df
from rooftree.sources.tables import read_table
from tests.helpers import collect_multiset
from tests.llm.samples import prose

LABELLED_SCHEMA = "html string, text string"


def make_page_without_semantic_markup(rng, n_words):
    """Return the HTML and expected main text of a synthetic page whose markup does not identify the article."""
    title = prose(rng, 5)
    paragraphs = prose(rng, n_words).split("\n")
    links = "".join(f"<li><a href=/{word}>{word}</a>" for word in prose(rng, 6).split())
    comments = "".join(
        f"<div class=r><b>{prose(rng, 1)}</b><p>{prose(rng, 20)}</div>"
        for _ in range(2)
    )
    article = f"<div><h1>{title}</h1><p>{'<p>'.join(paragraphs)}</div>"
    html = f"<title>{title}</title><ul>{links}</ul>{article}<div>{comments}</div><div>&copy; {prose(rng, 7)}</div>"
    return html, "\n\n".join([title, *paragraphs])


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(11)
    pages = [
        make_page_without_semantic_markup(rng, rng.randint(60, 300)) for _ in range(40)
    ]
    return fit_extractor(
        create_report_df(
            spark, [*pages, pages[0], (None, None), ("<p>x", None)], LABELLED_SCHEMA
        )
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a <b>b</b>c\n\t d<p>e<br>f</p>g", ["a bc d", "e f", "g"]),
        ("<DIV>a<div>b</div>c</DIV>", ["a", "b", "c"]),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#x1F642;&nbsp;&eacute 1 < 2</p>",
            ["<p> &amp; é🙂 é 1 < 2"],
        ),
        (
            '<title>t</title><script>"</p><p>"</script><style>p{}</style><!-- <p>c --><p>a',
            ["a"],
        ),
        ('<p title=\'a > b\' x="\'">a<img alt="<p>">b</p>', ["ab"]),
        (
            "<p>a<svg><title>t</title><path d='1'/><text>x</text></svg><button>ok</button>b</span></div>c",
            ["abc"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f</table>",
            list("abcdef"),
        ),
        ("<p>a<script>never closed <p>b", ["a"]),
        ("<p>a<!-- never closed <p>b", ["a"]),
        ("\ufeff<!doctype html><p> &nbsp; </p>plain", ["plain"]),
        ("", []),
    ],
)
def test_parses_leaf_blocks(html, blocks):
    assert [block.text for block in parse_page(html).blocks] == blocks


@pytest.mark.parametrize(
    "piece", ["<div>a", "<b>", "</x>", "<", "<a b='", "<!--", "<h1>a", "<p><i>a", "&"]
)
def test_processes_pathological_html_in_linear_time(piece):
    start = perf_counter()
    extract_block_features([parse_page(piece * 50_000)])
    assert perf_counter() - start < 10


def test_extracts_text_from_unseen_long_empty_and_duplicate_pages(
    frame, model, at_either_granularity
):
    rng = Random(12)
    pages = [
        make_page_without_semantic_markup(rng, n_words)
        for n_words in (70, 120, 250, 30_000)
    ]
    pages += [pages[0], (None, ""), ("", ""), ("<br>", "")]
    input_df = frame(LABELLED_SCHEMA, pages).withColumns(
        {"text": lit(0), "fields": lit(1)}
    )
    assert collect_multiset(
        extract_main_text(input_df, model).select("html", "text", "fields")
    ) == Counter((*p, 1) for p in pages)


def test_markup_labels_exclude_boilerplate(frame):
    semantic_html = (
        "<body class=has-sidebar><form><header><h1>Site</h1></header><div class='with-sidebar'><article>"
        "<header><h1>Title</h1>By someone</header><p>The one long paragraph of this story, told at some length.</p>"
        "<div class=adBox>Buy</div><p hidden>No</p><section id=comments><article>Nice</article></section>"
        "</article><aside>More</aside></div></form>"
    )
    labelled_df = label_by_markup(
        frame("html string", [(semantic_html,), ("<p>unmarked</p>",), (None,)])
    )
    assert collect_multiset(labelled_df) == {
        (
            semantic_html,
            "Title\n\nThe one long paragraph of this story, told at some length.",
        ): 1
    }


def test_empty_training_set_classifies_all_blocks_as_content(frame):
    untrained_model = fit_extractor(frame(LABELLED_SCHEMA, []))
    assert (
        extract_main_text(frame("html string", [("<nav>a</nav>b",)]), untrained_model)
        .first()
        .text
        == "a\n\nb"
    )
    assert extract_main_text(frame("html string", []), untrained_model).collect() == []


def test_extracts_articles_from_held_out_sample_pages(spark, sample_dir):
    pages_df = read_table(spark, sample_dir, "pages")
    trained_model = fit_extractor(label_by_markup(pages_df.where("page_id % 2 = 0")))
    for page in extract_main_text(
        pages_df.where("page_id % 2 = 1"), trained_model
    ).collect():
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        assert page.text == "\n\n".join(
            " ".join(unescape(fragment).split())
            for fragment in fragments
            if fragment.strip()
        )
