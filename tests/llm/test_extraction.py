import re
from html import unescape
from itertools import product

import numpy as np
import pytest

from rungwise.llm import queries
from rungwise.llm.extraction.boosting import fit_boosted_trees
from rungwise.llm.extraction.dom import Forest
from rungwise.llm.extraction.extractor import (
    select_content_nodes,
    extract_main_text,
    train_extractor,
)
from rungwise.llm.extraction.features import Tree
from rungwise.llm.extraction.layouts import generate_pages
from tests.llm.building import collect_by_id, random_text, read_column

TITLE, *PARAGRAPHS = [
    random_text(seed, n_words) for seed, n_words in enumerate([6, 60, 2, 45, 80])
]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
LINKS = "<ul>" + '<li><a href="/x">Elsewhere</a>' * 5 + "</ul>"

# Synthetic sites, handwritten so that they are independent of the training page generator.
SITES = {
    "landmarks": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article><header><h1>{TITLE}</h1></header>
        {BODY}<aside><p>{random_text(10, 50)}</aside><section class=comments><article><p>{random_text(11, 90)}</article></section>
        </article><form><label>Your address</label><input></form></main><footer><p>{random_text(12, 40)}</footer>""",
    "names": f"""<div class="page has-sidebar"><div id="topMenu">{LINKS}</div><div class="cookie-bar">{random_text(13, 30)}
        </div><div class="post"><h1>{TITLE}</h1><div class="ad-slot">{random_text(14, 12)}</div>{BODY}</div>
        <div id="comments"><div><b>Reader</b><p>{random_text(15, 70)}</div></div></div><div class="foot">Since 1999</div>""",
    "no hints": f"""<div class=a1>{LINKS}</div><div class=q><div class=z9><h1>{TITLE}</h1>{BODY}</div>
        <div class=k2>{LINKS}<p>{random_text(16, 25)}</div></div><div class=y>{random_text(17, 12)}</div>""",
    "more comments than article": f"""<div id=topnav>{LINKS}</div><div id=content><div><h1>{TITLE}</h1>{BODY}</div>
        <ol class=commentlist>{f"<li><p>{random_text(18, 150)}" * 40}</ol></div><div>&copy; 1999</div>""",
    "stock phrases": f"""<div><p>We use cookies. {random_text(19, 15)}</div><div>{LINKS}</div>
        <div><h1>{TITLE}</h1><div>Advertisement</div>{BODY}</div><div><p>All rights reserved.</div>""",
    "article alone": f"<H1>{TITLE}</H1>{BODY}",
}


def parse_pages(*pages):
    forest = Forest()
    for html in pages:
        forest.add_page(html)
    return forest


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(generate_pages(spark))


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p> a\n <b>b</b>c&nbsp;&amp;lt; &#x41;<p>d<br>e", ["a bc &lt; A", "d", "e"]),
        (
            '<title>t</title><script>"</p><p>x"</script><STYLE>p{}</style><!-- <p>x -->a',
            ["a"],
        ),
        ('<a title="1 > 0" href=x>a</a> < b <3', ["a < b <3"]),
        (
            '<div hidden><p>x</div><p style="display: none">x</p>a<svg><text>x</text></svg><svg/>b',
            ["ab"],
        ),
        ("<p>a<button>never closed</p>b", ["a", "b"]),
        ("</div></p><ul><li>a<li>b</ul></span>c<p class='cut", ["a", "b", "c"]),
        pytest.param("&#" + "9" * 5000 + ";", ["\ufffd"], id="absurd reference"),
        pytest.param(
            "<div><i>" * 30_000 + "</b>" * 30_000 + "deep", ["deep"], id="deep"
        ),
    ],
)
def test_parses_html_into_text_blocks(html, blocks):
    assert list(filter(None, parse_pages(html).texts)) == blocks


def test_selects_highest_scoring_ancestor_closed_node_set():
    tree = Tree(parse_pages("<div><p>a<p>b</div><div>c<br>d</div>", "e"))
    masks = np.array(list(product([False, True], repeat=len(tree.parents))))
    valid_masks = masks[(masks <= masks[:, tree.parents]).all(axis=1)]
    for log_odds in np.random.default_rng(0).normal(size=(200, len(tree.parents))):
        assert (
            select_content_nodes(tree, log_odds).tolist()
            == valid_masks[(valid_masks @ log_odds).argmax()].tolist()
        )


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).random((6, 8000), np.float32)
    targets = (features[0] > 0.3) ^ (features[1] > 0.6)
    trees = fit_boosted_trees(features[:, :6000].copy(), targets[:6000])
    assert ((trees.log_odds(features[:, 6000:]) > 0) == targets[6000:]).mean() > 0.96


def test_extracts_article_across_site_layouts(spark, model):
    no_content_pages = [
        None,
        "",
        f"<nav>{LINKS}</nav><div class=ad>{random_text(20, 12)}</div><footer>Since 1999</footer>",
    ]
    long_page = f"<nav>{LINKS}</nav><article>{BODY * 2000}</article>"
    pages = spark.createDataFrame(
        list(enumerate([*SITES.values(), *no_content_pages, long_page])),
        "id INT, html STRING",
    )
    expected = (
        ["\n".join([TITLE, *PARAGRAPHS])] * len(SITES)
        + [""] * len(no_content_pages)
        + ["\n".join(PARAGRAPHS * 2000)]
    )
    assert collect_by_id(extract_main_text(pages, model), "text") == expected


def test_preserves_text_of_minimal_pages(spark, model):
    pages = spark.createDataFrame(
        list(enumerate(["Hello", "<p>Hello", "<div>Hello</div>"])),
        "id INT, html STRING",
    )
    assert collect_by_id(extract_main_text(pages, model), "text") == ["Hello"] * 3


def test_extracts_most_held_out_generated_pages_exactly(spark, model):
    extracted = extract_main_text(generate_pages(spark, 500, first_seed=10**6), model)
    assert extracted.filter("text = main_text").count() > 425


def test_main_texts_query_returns_each_stored_article(spark, data_root):
    def extract_article(html):
        blocks = re.split(
            "</?p>|<br>|</h1>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    data_dir = data_root / "sf0.1"
    expected = [
        (text, len(text))
        for text in map(extract_article, read_column(data_dir, "pages", "html"))
    ]
    assert (
        collect_by_id(queries.main_texts(spark, str(data_dir)), "text", "n_chars")
        == expected
    )
