"""Main text of web pages: exact marginals, invented pages, and pages whose markup names the article."""

import html
import itertools
import math
import os
import random
import re

import numpy as np
import pytest

from pomill.llm.jobs import page_texts
from pomill.llm.main_text import PRIOR, extract_main_text, main_text, marginals, train

WEIGHTS = np.array(list(PRIOR.values()))
LONG = "This is a sentence of the article that goes on for a while, as they do, and then comes to its end."


@pytest.mark.parametrize("seed", range(5))
def test_marginals_are_exact(seed):
    rng = random.Random(seed)
    parents = [-1] + [rng.randrange(k) for k in range(1, 8)]
    unary, coupling = ([rng.uniform(low, 3) for _ in parents] for low in (-3, 0.1))
    total, ones, alike = 0.0, [0.0] * 8, [0.0] * 8
    for x in itertools.product((0, 1), repeat=8):
        weight = math.exp(sum(u * v for u, v in zip(unary, x)) + sum(coupling[k] * (x[k] == x[parents[k]]) for k in range(1, 8)))
        total += weight
        for k in range(8):
            ones[k] += weight * x[k]
            alike[k] += weight * (k == 0 or x[k] == x[parents[k]])
    logits, same = marginals(parents, unary, coupling)
    assert np.allclose([1 / (1 + math.exp(-v)) for v in logits], np.array(ones) / total)
    assert np.allclose(same, np.array(alike) / total)


def page(article, wrapper="article"):
    """A made-up page with everything around and inside the article that is not part of it."""
    return (
        "<html><head><title>Title</title><style>p{}</style><script>var a = '<p>no</p>';</script></head><body><header class=site-header><p>Site name</p></header>"
        f"<nav><ul><li><a href=/>Home</a><li><a href=/b>Other</a></ul></nav><div class='cookie-notice'><p>{LONG}</p></div>"
        f"<{wrapper}>{article}<form><p>Your mail<input></form><div id=comments><p>{LONG} says a reader</p></div></{wrapper.split()[0]}>"
        f"<aside class=sidebar><p>{LONG}</p></aside><div class=ad>Buy &amp; save</div><footer>&copy; someone</footer></body></html>"
    )


@pytest.mark.parametrize("wrapper", ["article", "main", "div class=post-content"])
def test_only_the_article_is_read(wrapper):
    article = f"<h1>A &lt;heading&gt;</h1><p>One  <b>bold</b>\n word<br>more &eacute;&#33; {LONG}<p>{LONG}<ul><li>{LONG}</ul>"
    assert main_text(page(article, wrapper), WEIGHTS) == f"A <heading>\nOne bold word more é! {LONG}\n{LONG}\n{LONG}"


@pytest.mark.parametrize("wrapper", ["div", "div class=page", "div class='main-content has-sidebar'", "article class='post comments-open'"])
@pytest.mark.parametrize("paragraphs", [[" ".join([LONG] * 3)], [LONG] * 2, [LONG, "Short.", LONG, LONG]])
def test_articles_without_a_telling_name(wrapper, paragraphs):
    article = "<h1>A heading</h1>" + "".join(f"<p>{p}</p>" for p in paragraphs)
    for weights in (WEIGHTS, train([page(article)] * 4)):
        assert main_text(page(article, wrapper), weights) == "\n".join(["A heading", *paragraphs])


def test_very_many_open_elements():
    assert main_text("<article>" + "<div>" * 50_000 + "</div>" * 50_000 + f"<p>{LONG}", WEIGHTS) == LONG


def test_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "<"), (4, "<article><p>Cut off &am"), (5, "</p></div>"), (6, f"<article>{'<div>' * 3000}<p>{LONG}"), (6, "<nav>menu</nav>")]
    got = extract_main_text(spark.createDataFrame([(k, "u", h, "clash") for k, h in rows], "page_id bigint, url string, html string, text string"))
    assert sorted((r["page_id"], r["text"]) for r in got.collect()) == [(1, ""), (2, ""), (3, ""), (4, "Cut off &am"), (5, ""), (6, ""), (6, LONG)]
    assert extract_main_text(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0


def test_sample_pages(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    pages = {r["page_id"]: r["html"] or "" for r in spark.read.parquet(f"{base}/pages.parquet").collect()}
    got = page_texts(spark, base).collect()
    assert len(got) == len(pages)
    for r in got:
        inside = re.search("(?s)<article>(.*?)(</article>|$)", pages[r["page_id"]])
        blocks = re.split("</?(?:h1|p)>", re.sub("</?b>", "", inside[1].replace("<br>", " "))) if inside else []
        assert r["text"] == "\n".join(t for b in blocks if (t := " ".join(html.unescape(b).split())))
        assert r["n_chars"] == len(r["text"])


def test_training_lowers_what_is_never_in_an_article():
    pages = [f"<div><article><p>{LONG}</p></article><ul><li>{LONG}</li><li>{LONG}</li></ul></div>" for _ in range(6)]
    assert train(pages)[list(PRIOR).index("list item")] < PRIOR["list item"]
