"""Tests for HTML segmentation, the BiLSTM labeller and extraction. Pages built here are synthetic."""

import html
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import queries
from orderlens.llm.extraction import (
    extract_main_text,
    fit_block_labeller,
    infer_weak_labels,
)
from orderlens.llm.lstm import BiLstm, pad_sequences
from orderlens.llm.markup import extract_leaf_blocks
from tests.llm.corpora import generate_text
from tests.support import get_physical_plan, get_sample_store_path


def extract_article_text(page: str) -> str:
    article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())


def generate_page_with_boilerplate(
    rng: random.Random, semantic: bool = True
) -> tuple[str, str]:
    """Return a page with boilerplate and its article text. Non-semantic pages use plain divs."""

    def wrap_in_tag(tag: str, content: str, probability: float = 1.0) -> str:
        tag = tag if semantic else "div"
        return (
            f"<{tag}>{content}</{tag.split()[0]}>" if rng.random() < probability else ""
        )

    def generate_links() -> str:
        items = (
            f'<li><a href="/">{generate_text(rng, 2)}</a>'
            for _ in range(rng.randint(2, 7))
        )
        return f"<ul>{''.join(items)}</ul>"

    title = generate_text(rng, 5)
    body = [generate_text(rng, rng.randint(1, 60)) for _ in range(rng.randint(1, 9))]
    advert = wrap_in_tag('div class="ad-slot"', generate_text(rng, 9))
    article = "".join(f"<p>{text}</p>" + advert * (rng.random() < 0.2) for text in body)
    comments = "".join(
        wrap_in_tag("article", f"<p>{generate_text(rng, 30)}</p>")
        for _ in range(rng.randint(1, 4))
    )
    parts = [
        wrap_in_tag(
            "header", generate_text(rng, 3) + wrap_in_tag("nav", generate_links())
        ),
        wrap_in_tag('div id="cookieNotice"', generate_text(rng, 20), 0.5),
        wrap_in_tag(
            "article",
            f"<h1>{title}</h1>{article}"
            + wrap_in_tag("form", generate_text(rng, 6), 0.3),
        ),
        wrap_in_tag('section id="comments"', comments, 0.6),
        wrap_in_tag("aside", generate_links(), 0.6),
        wrap_in_tag("footer", generate_text(rng, 12)),
    ]
    return f"<html><body>{''.join(parts)}</body></html>", " ".join([title, *body])


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (None, []),
        ("plain  1 < 2 &amp;&nbsp;3 &#x1F600;", ["plain 1 < 2 & 3 😀"]),
        ("<p>un<b>bro</b>ken<br>line<P>next</div></i>", ["unbroken line", "next"]),
        (
            '<title>a</title><script>x="</p><p>b"</script><!-- <p>c --><style>d</STYLE >e',
            ["e"],
        ),
        ('<div title="a > b" x=it\'s>&lt;p&gt;<div>in</div>out', ["<p>", "in", "out"]),
        ("a<script>never closed<p>b", ["a"]),
        ("a<a href='never closed", ["a"]),
        pytest.param(
            "<div>" * 50_000 + "deep" + "</span>" * 50_000, ["deep"], id="deep"
        ),
    ],
)
def test_extracts_blocks_from_malformed_html(page, texts):
    assert [block.text for block in extract_leaf_blocks(page)] == texts


def test_weak_labels_identify_article_and_headline_from_semantic_markup():
    page = """<body class="sidebar"><div class="has-sidebar">a<article><header><h1>b</h1>c</header>
        <p>d<span class="share">e</span><p hidden>f<p>g</article><aside><article>h"""
    blocks = extract_leaf_blocks(page)
    labels, _ = infer_weak_labels(blocks)
    assert [block.text for block, is_content in zip(blocks, labels) if is_content] == [
        *"bdg"
    ]


def test_weak_labels_fall_back_to_container_with_most_content():
    page = """<div><a href="/">a very long link indeed</a></div><td><h1>b</h1><p>ccccccccc</p>
        <div>d</div><ul><li>e<li>f</ul></td><div><p>ggggg</div>"""
    labels, is_confident = infer_weak_labels(extract_leaf_blocks(page))
    assert is_confident and labels == [False, True, True, False, True, True, False]


def test_gradients_agree_with_finite_differences():
    rng = np.random.default_rng(1)
    network = BiLstm(3, 2, rng)
    inputs, mask = pad_sequences([rng.normal(size=(steps, 3)) for steps in (5, 2)])
    labels = rng.integers(2, size=mask.shape)

    def compute_loss() -> float:
        logits = network.logits(inputs, mask)
        return (np.logaddexp(0, logits) - labels * logits)[mask].mean()

    for name, gradient in network.gradients(inputs, mask, labels).items():
        for index in np.ndindex(gradient.shape):
            base_loss = compute_loss()
            network.weights[name][index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-6
            )
            network.weights[name][index] -= 1e-6


def test_bilstm_learns_bidirectional_dependencies():
    rng = np.random.default_rng(2)

    def sample_batch():
        sequences = [np.zeros((rng.integers(2, 15), 1)) for _ in range(32)]
        for sequence in sequences:
            sequence[[0, -1], 0] = rng.random(2) < 0.7
        return sequences, [
            np.full(len(sequence), sequence.sum() == 2) for sequence in sequences
        ]

    network = BiLstm(1, 8, rng)
    network.fit(sample_batch, 300)
    sequences, labels = sample_batch()
    assert all(map(np.array_equal, network.label(sequences), labels))


def test_query_returns_each_sample_article_exactly(spark):
    store = get_sample_store_path("sf0.1")
    pages = dict(
        spark.read.parquet(f"{store}/pages.parquet").select("page_id", "html").collect()
    )
    result = queries.page_texts(spark, store)
    assert "Exchange" not in get_physical_plan(result)
    rows = result.collect()
    assert len(rows) == len(pages)
    for page_id, _, text, n_chars in rows:
        assert (text, n_chars) == (extract_article_text(pages[page_id]), len(text))


def test_extracts_held_out_pages_with_and_without_semantic_markup(spark):
    rng = random.Random(3)
    schema = "html string, article string, marked boolean"
    train_df = spark.createDataFrame(
        [(*generate_page_with_boilerplate(rng), True) for _ in range(200)], schema
    )
    pages = [
        (*generate_page_with_boilerplate(rng, semantic), semantic)
        for semantic in (True, False) * 100
    ]
    long_body = [generate_text(rng, 8) for _ in range(5000)]
    pages += [
        ("<article><p>" + "<p>".join(long_body), " ".join(long_body), True),
        (None, "", True),
    ]
    result = extract_main_text(
        spark.createDataFrame(pages, schema), fit_block_labeller(train_df)
    )
    accuracy = dict(
        result.groupBy("marked").agg(F.expr("avg(int(text = article))")).collect()
    )
    assert accuracy[True] == 1 and accuracy[False] >= 0.9


def test_learns_to_extract_articles_between_long_menus_and_comment_sections(spark):
    rng = random.Random(4)
    schema = "html string, article string"

    def generate_page() -> tuple[str, str]:
        body = [
            generate_text(rng, rng.randint(10, 60)) for _ in range(rng.randint(2, 9))
        ]
        menu = "".join(
            f'<li><a href="/">{generate_text(rng, 2)}</a>' for _ in range(40)
        )
        article = "".join(f"<p>{text}</p>" for text in body)
        comments = "".join(f"<p>{generate_text(rng, 20)}</p>" for _ in range(40))
        nav_and_article = f"<nav><ul>{menu}</ul></nav><article>{article}</article>"
        return (
            f'{nav_and_article}<section id="comments">{comments}</section>',
            " ".join(body),
        )

    train_df, test_df = (
        spark.createDataFrame([generate_page() for _ in range(n)], schema)
        for n in (60, 30)
    )
    result = extract_main_text(test_df, fit_block_labeller(train_df))
    assert result.filter("text = article").count() == 30
