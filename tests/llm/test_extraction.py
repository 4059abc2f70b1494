"""Tests for main text extraction on synthetic pages, and for minimum cut against brute force."""

import html
import random
import re
from itertools import product

import pytest
from pyspark.sql.functions import lit

from playmart.llm.extraction import (
    PRIOR_WEIGHTS,
    extract_text,
    fit_block_classifier,
    extract_main_text,
    page_texts,
)
from playmart.llm.min_cut import compute_min_cut
from playmart.llm.tables import read_pages
from tests.comparing import assert_rows, get_physical_plan, collect_rows
from tests.llm.corpora import read_table_rows, generate_text, with_conflicting_columns

ONE = generate_text(1, 60)
TWO = generate_text(2, 45)
OTHER = generate_text(3, 50)
ARTICLE_HTML = f"<h1>A title</h1><p>{ONE}</p><p>Yes.</p><p>{TWO}</p>"
ARTICLE_TEXT = f"A title\n{ONE}\nYes.\n{TWO}"
LINKS = (
    "<ul><li><a href=/>Home<li><a href=/n>News</a><li><a href='/a>b'>About us</a></ul>"
)
LAYOUTS = {
    "semantic": f"""<header><h1>The site</h1>{LINKS}</header><main><article>{ARTICLE_HTML}
        <aside>{OTHER}</aside><footer>Filed today</footer></article>
        <section id=comments><article><p>{OTHER}</p></article></section></main><footer>{OTHER}""",
    "classes": f"""<body class="has-sidebar"><div class="cookie-banner"><p>{OTHER}</p></div>
        <div id=topNav>{LINKS}</div><div class="post tag-cookies">{ARTICLE_HTML}<div class=share>Pass it on
        </div></div><div class="sidebar"><div class="widget-content"><p>{OTHER}</p></div></div>""",
    "unnamed": f"""<div>{LINKS}</div><div><div>{ARTICLE_HTML}</div><div><div>More</div>{LINKS}</div></div>
        <div>&copy; 2020 The site. All rights reserved.</div>""",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<tr><td><a href=/t>Terms</a> | <a href=/p>Help</a>",
    "form around all": f"<form><nav>{LINKS}</nav><div>{ARTICLE_HTML}</div><button>Send</button></form>",
    "headline apart": f"""<div class=site-header>The site</div><main><header><h1>A title</h1>
        </header><div class=text><p>{ONE}</p><p>Yes.</p><p>{TWO}</p></div></main>
        <div class=reader-comments><p>{OTHER}</p></div>""",
    "interrupted": f"""<article><header><h1>A title</h1></header><p>{ONE}<div class=ad>{OTHER}</div>
        <p>Yes.<form><label>Your name</label><input></form><p hidden>{OTHER}</p>
        <p>{TWO}<span style="display: none">unseen</span></article><p>A stray line.</p>""",
    "states": f"""<div class=cookies_accepted><div class="menu menu-open">{OTHER}</div>
        <article class="post comments-open">{ARTICLE_HTML}</article><div class=comments>{OTHER}</div>""",
    "misleading wrapper": f"""<div class=sticky-footer>{LINKS}<main>{ARTICLE_HTML}</main><p>{OTHER}</p>
        <div style="DISPLAY:NONE"><main>{OTHER}</main></div><template><main>{OTHER}</main>""",
}


@pytest.fixture(scope="module")
def fitted(spark, data_dir):
    return fit_block_classifier(read_pages(spark, data_dir))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout, fitted):
    assert (
        extract_main_text(LAYOUTS[layout])
        == extract_main_text(LAYOUTS[layout], fitted)
        == ARTICLE_TEXT
    )


def test_fitted_weights_generalize_to_pages_without_semantic_markup(fitted, large_dir):
    pages = [row["html"] for row in read_table_rows(large_dir, "pages")]
    plain_pages = [
        re.sub(r"<(/?)(?:article|nav|footer|div)[^>]*", r"<\1div", page)
        for page in pages
    ]

    def compute_accuracy(weights) -> float:
        correct = (
            extract_main_text(plain, weights) == extract_main_text(page)
            for page, plain in zip(pages, plain_pages)
        )
        return sum(correct) / len(pages)

    assert compute_accuracy(fitted) >= max(compute_accuracy(PRIOR_WEIGHTS), 0.95)


def test_page_texts_extracts_articles_without_shuffle(spark, data_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        lines = (html.unescape(re.sub("<.*?>", "", block)).split() for block in blocks)
        return "\n".join(" ".join(words) for words in lines if words)

    result_df = page_texts(spark, data_dir)
    expected = [
        (row["page_id"], row["url"], extract_article(row["html"]))
        for row in read_table_rows(data_dir, "pages")
    ]
    assert_rows(result_df, [(*row, len(row[2])) for row in expected])
    assert "Exchange" not in get_physical_plan(result_df)


def test_handles_entities_whitespace_scripts_and_malformed_html():
    page = """<title>No</title><SCRIPT>x = "</p><p>no"</script ><article><P>a &lt;b&gt; &amp;amp;
        &#x1F600;&nbsp;caf&eacute; un<b>bro</i>ken<br>1 < 2<!-- <p>no --><style>p{}</style>
        <p>see <a href="x">this</a> for all of it</div><p>cut off<a href="nowhere"""
    assert (
        extract_main_text(page)
        == "a <b> &amp; 😀 café unbroken 1 < 2\nsee this for all of it\ncut off"
    )


def test_smoothing_labels_ambiguous_block_from_adjacent_blocks():
    page = f"<div><p>{ONE}</p><p>No.</p><p>{TWO}</p></div>"
    assert extract_main_text(page) == f"{ONE}\nNo.\n{TWO}"
    assert extract_main_text(page, smoothness=0) == f"{ONE}\n{TWO}"


def test_parses_long_and_deeply_nested_pages_without_truncation():
    lines = [f"line number {n}" for n in range(30_000)]
    assert extract_main_text("<article><p>" + "<p>".join(lines)) == "\n".join(lines)
    assert extract_main_text(
        "<article><div>" + "<div></span>".join(lines)
    ) == "\n".join(lines)
    assert extract_main_text("<a =" * 100_000) == ""


def test_handles_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (3, LINKS), (None, ARTICLE_HTML), (5, ONE), (5, ONE)]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string")
    )
    extracted_df = extract_text(pages_df.withColumn("text", lit(0)))
    expected = [(1, ""), (2, ""), (3, ""), (None, ARTICLE_TEXT), (5, ONE), (5, ONE)]
    assert_rows(extracted_df.select("page_id", "text"), expected)
    assert collect_rows(extract_text(pages_df.limit(0))) == []
    assert (
        fit_block_classifier(pages_df)
        == fit_block_classifier(pages_df.limit(0))
        == PRIOR_WEIGHTS
    )


def test_min_cut_minimizes_cost_and_breaks_ties_by_fewest_content_blocks():
    rng = random.Random(0)
    for _ in range(300):
        scores = [rng.randint(-5, 5) for _ in range(7)]
        edges = [(*rng.sample(range(7), 2), rng.randint(0, 4)) for _ in range(9)]
        costs = {
            labels: sum(
                abs(score)
                for score, label in zip(scores, labels)
                if (score > 0) != label
            )
            + sum(capacity for a, b, capacity in edges if labels[a] != labels[b])
            for labels in product([False, True], repeat=7)
        }
        optimal_labels = min(costs, key=lambda labels: (costs[labels], sum(labels)))
        assert tuple(compute_min_cut(scores, edges)) == optimal_labels
