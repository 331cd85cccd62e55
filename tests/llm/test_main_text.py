"""Tests for main-text extraction: HTML parsing, CRF vs. brute force, and held-out pages.

All inline pages are synthetic.
"""

import re
from html import unescape
from itertools import pairwise, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows
from tests.llm.corpora import get_physical_plan, random_text, with_conflicting_columns
from wakeledger.llm.crf import SequenceBatch, Crf
from wakeledger.llm.main_text import extract_main_text, label_by_markup, train_extractor
from wakeledger.llm.page_blocks import leaf_blocks
from wakeledger.llm.queries import page_texts

FIRST = f"{random_text(1, 60)}."
SECOND = f"{random_text(2, 35)}."
OTHER = f"{random_text(3, 18)}."
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/about>About us</a></ul>"
ARTICLE_HTML = f"<h1>A day at sea</h1><p>{FIRST}</p><h2>Evening</h2><p>{SECOND}</p>"
ARTICLE_TEXT = f"A day at sea\n\n{FIRST}\n\nEvening\n\n{SECOND}"


@pytest.fixture(scope="module")
def model(spark, tiny_tables) -> Crf:
    return train_extractor(
        label_by_markup(spark.read.parquet(f"{tiny_tables}/pages.parquet"))
    )


def extract_texts(spark, model, htmls):
    pages = spark.createDataFrame(list(enumerate(htmls)), "page_id bigint, html string")
    return [
        row.text for row in extract_main_text(pages, model).orderBy("page_id").collect()
    ]


def article_of(html):
    """Return the expected main text of a sample page. Each has exactly one plain <article>."""
    inner_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
    blocks = (
        " ".join(unescape(text).split()) for text in re.split("<[^>]*>", inner_html)
    )
    return "\n\n".join(filter(None, blocks))


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("a<p>b <i>c</i>d<br>e<P>f</p>g", ["a", "b cd e", "f", "g"]),
        ("<p> a\n\t&nbsp;b &amp;lt; &#x41;&copy &am </p>", ["a b &lt; A© &am"]),
        (
            '<title>t</title><script>x="</p>"</SCRIPT ><style>p{}</style>a<!-- <p>b -->c',
            ["ac"],
        ),
        ('<p title="a > b">1 < 2 <3</p>', ["1 < 2 <3"]),
        ("<svg/>a<svg><text>b</text></svg><![odd[ ]]><?x?>", ["a"]),
        ("a<script>never closed<p>b", ["a"]),
        ("a<p class='cut", ["a"]),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=range(8),
)
def test_leaf_blocks_contain_visible_text(html, texts):
    assert [block.text for block in leaf_blocks(html)] == texts


def test_parser_handles_missing_and_unmatched_end_tags():
    html = "<nav><ul><li>a<li><div>b</nav></div><article><p>c<p>d<aside><article>e</aside>f"
    assert [
        (block.place.parent_tag, block.place.zone) for block in leaf_blocks(html)
    ] == [
        ("ul", "furniture"),
        ("li", "furniture"),
        ("article", "article"),
        ("article", "article"),
        ("aside", "furniture"),
        ("body", "article"),
    ]


@given(
    st.lists(
        st.sampled_from("< > </ <p> </p> <li> <td> </div> <!-- &# ' = a \n".split(" "))
    )
)
def test_malformed_html_yields_trimmed_non_empty_blocks(fragments):
    assert all(
        block.text == block.text.strip() != ""
        for block in leaf_blocks("".join(fragments))
    )


def test_crf_decoding_and_gradient_match_brute_force():
    rng = np.random.default_rng(0)
    batch = SequenceBatch(
        np.array([4, 0, 1, 3]), np.arange(0, 17, 2), rng.integers(0, 5, 16)
    )
    labels = rng.integers(0, 3, 8)
    spans = [range(0, 4), range(4, 5), range(5, 8)]
    crf = Crf(rng.normal(size=(5, 3)), 2 * rng.normal(size=(3, 3)))

    def score_paths(span):
        emissions = crf.weights[batch.features.reshape(8, 2)].sum(axis=1)
        return {
            path: emissions[span, path].sum()
            + sum(crf.transitions[pair] for pair in pairwise(path))
            for path in product(range(3), repeat=len(span))
        }

    def log_likelihood():
        scored = ((score_paths(span), tuple(labels[span])) for span in spans)
        return sum(
            scores[gold] - np.logaddexp.reduce([*scores.values()])
            for scores, gold in scored
        )

    best_labels = [
        label
        for scores in map(score_paths, spans)
        for label in max(scores, key=scores.get)
    ]
    assert crf.decode(batch).tolist() == best_labels
    for parameters, gradient in zip(crf, crf.gradient(batch, labels)):
        for index in np.ndindex(parameters.shape):
            baseline = log_likelihood()
            parameters[index] += 1e-6
            assert (log_likelihood() - baseline) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            parameters[index] -= 1e-6


def test_page_texts_query_extracts_every_article_without_shuffle(spark, sample_tables):
    pages = pq.read_table(f"{sample_tables}/pages.parquet").to_pylist()
    texts = [article_of(page["html"]) for page in pages]
    result_df = page_texts(spark, sample_tables)
    expected = [
        (page["page_id"], page["url"], text, len(text))
        for page, text in zip(pages, texts)
    ]
    assert_same_rows(result_df, expected)
    assert "Exchange" not in get_physical_plan(result_df)


def test_extracts_held_out_pages_with_and_without_semantic_markup(spark, sample_tables):
    pages = spark.read.parquet(f"{sample_tables}/pages.parquet")
    model = train_extractor(label_by_markup(pages.filter("page_id % 2 = 0")))
    htmls = [page.html for page in pages.filter("page_id % 2 = 1").collect()]
    expected = list(map(article_of, htmls))
    assert extract_texts(spark, model, htmls) == expected
    stripped = [
        re.sub("<(/?)(article|nav|footer|div)[^>]*>", r"<\1div>", html)
        for html in htmls
    ]
    assert (
        np.mean(
            [a == b for a, b in zip(extract_texts(spark, model, stripped), expected)]
        )
        >= 0.95
    )


def test_drops_boilerplate_not_seen_in_training(spark, model):
    comments = f"<h3>Comments</h3><div><a href=/u>ann</a><p>{OTHER}</p></div>"
    htmls = [
        f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}<aside><p>{OTHER}"
        f"</aside></article><section id=comments>{comments}</section></main><footer>{OTHER}",
        f"<div class=cookieBar><p>{OTHER}</div><div id=menu>{MENU_HTML}</div><div class=post-body>"
        f"{ARTICLE_HTML}<div class='ad wide'>{OTHER}</div></div><form><p>{OTHER}<button>Send</form>",
        f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{comments}</div><div>&copy; 2024 The site</div>",
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td><a href=/>Imprint</a></table>",
        f"<div class=has-sidebar><article>{ARTICLE_HTML}</article><aside>{MENU_HTML}</aside></div>",
        f"<form id=page><nav>{MENU_HTML}</nav><div id=content>{ARTICLE_HTML}</div></form>",
    ]
    assert extract_texts(spark, model, htmls) == [ARTICLE_TEXT] * len(htmls)


def test_keeps_articles_with_boilerplate_keywords_in_class_names(spark, model):
    classes = (
        "post category-social-media tag-search",
        "entry has-comments",
        "story-with-ads no_share",
    )
    advert = f"<div class='ad no-print'>{OTHER}</div>"
    comment = f"<div class=comment>{OTHER}</div>"
    htmls = [
        f"<article class='{css_class}'>{ARTICLE_HTML}{advert}</article>{comment}"
        for css_class in classes
    ]
    htmls.append(
        f"<div class=sidebar-layout><article>{ARTICLE_HTML}</article><aside>{MENU_HTML}</aside></div>"
    )
    assert extract_texts(spark, model, htmls) == [ARTICLE_TEXT] * len(htmls)


def test_anchor_without_href_does_not_mark_following_text_as_link(spark, model):
    html = f"<div>{MENU_HTML}</div><div><a name='top'/>{ARTICLE_HTML}</div>"
    assert [block.link_share for block in leaf_blocks(html)] == [1] * 3 + [0] * 4
    assert extract_texts(spark, model, [html]) == [ARTICLE_TEXT]


def test_drops_widgets_between_article_paragraphs(spark, model):
    widgets = [
        f"<span class=ad><span>Sale</span> {OTHER}</span>",
        f"<a class=sponsored href=/buy>{OTHER}</a>",
        f"<cookie-banner><p>{OTHER}</cookie-banner>",
        f"<app-comments><div><p>{OTHER}</p></div></app-comments>",
        f"<figure><video><source src=a.mp4>{OTHER}</video></figure>",
    ]
    htmls = [
        f"<article>{ARTICLE_HTML.replace('<h2>', f' {widget}<h2>')}</article>"
        for widget in widgets
    ]
    assert extract_texts(spark, model, htmls) == [ARTICLE_TEXT] * len(htmls)


@pytest.mark.parametrize(
    "html",
    [
        "<article><pre><span class=comment>a</span> b</pre>",
        "<article><div>a <span class=search>b</span></div>",
        "<article><img class=banner><ad-slot/><a id=comments>a b",
        "<html class=modal-open><body class=sidebar-left><article>a <my-term>b</my-term>",
    ],
    ids=range(4),
)
def test_inline_text_and_empty_elements_are_not_treated_as_widgets(html):
    assert [(block.text, block.place.zone) for block in leaf_blocks(html)] == [
        ("a b", "article")
    ]


def test_explicit_labels_override_markup_heuristics(spark):
    def make_page(seed):
        main_text = f"{random_text(seed, 30)}."
        boilerplate = f"{random_text(-seed - 1000, 30)}."
        return (
            f"<article><p>{main_text}<p class=legal>{boilerplate}</article>",
            main_text,
        )

    rows = [*map(make_page, range(60)), (None, "a"), ("<p>a", None)]
    labelled_df = spark.createDataFrame(rows, "html string, main_text string")
    model = train_extractor(labelled_df)
    assert extract_texts(spark, model, [make_page(99)[0]]) == [make_page(99)[1]]
    retrained = train_extractor(
        with_conflicting_columns(labelled_df.union(labelled_df)).repartition(5)
    )
    assert np.array_equal(retrained.weights, model.weights)


def test_handles_edge_case_pages(spark, model):
    paragraphs = [f"{random_text(seed, 12)}." for seed in range(20_000)]
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU_HTML}</nav>", ""),
        (f"<article>{ARTICLE_HTML}", ARTICLE_TEXT),
        (f"<article>{ARTICLE_HTML}", ARTICLE_TEXT),
        ("<article><p>" + "<p>".join(paragraphs), "\n\n".join(paragraphs)),
        ("<div>" * 50_000 + f"<article>{ARTICLE_HTML}", ARTICLE_TEXT),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(cases, "html string, expected string")
    )
    result_df = extract_main_text(pages.withColumn("text", lit(1)), model)
    assert_same_rows(
        result_df.selectExpr("text = expected", "`a.b`"), [(True, "extra")] * len(cases)
    )
    assert extract_main_text(pages.limit(0), model).isEmpty()


def test_drops_block_when_scores_tie(spark, model):
    zero_model = Crf(*(np.zeros_like(parameters) for parameters in model))
    assert extract_texts(spark, zero_model, [ARTICLE_HTML]) == [""]
