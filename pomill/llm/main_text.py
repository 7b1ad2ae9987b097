"""The main text of web pages by a graphical model over their element tree.

Every block element is either part of the article or not. Evidence is its tag,
telling words in its class, id and role, the length of its text and the share
of it that is links; a coupling makes children tend to be what their parent
is. Sum-product messages, passed up the tree and down again, give each
element's exact marginal. The weights start from what the tags and words mean
and are trained on pages whose markup names the article, with that name hidden
in half of them, so that other pages are read as well.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomill.llm.batches import text_slices

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never read as prose.
UNREAD = frozenset("head title style script noscript template form button select option textarea iframe object svg canvas".split())
ARTICLE = frozenset(("article", "main"))
ASIDE = frozenset(("nav", "aside", "footer", "form", "dialog"))
#: An element that opens closes an open element of these tags.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
#: Words in class, id or role that tell what an element is.
ARTICLE_WORDS = frozenset("article articlebody body content entry main post story text".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disclaimer footer header login masthead menu modal nav navbar "
    "navigation newsletter notice popup promo promoted related replies reply respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: A name with one of these says what state a page is in, as in ``has-sidebar`` or ``comments-open``, not what the element is.
STATE_WORDS = frozenset("closed disabled enabled has hide is no open show with without".split())

#: Evidence and the weight it starts from.
PRIOR = {
    "bias": -0.5, "article tag": 5.0, "aside tag": -8.0, "header tag": -3.0, "article word": 2.0, "aside word": -8.0, "heading": 0.5, "paragraph": 1.0, "list item": -0.5,
    "no text": 0.0, "short text": -0.3, "long text": 1.0, "very long text": 1.0, "mostly links": -2.0, "page": -4.0, "top level": 0.0,
    # How strongly an element follows its parent: one that tells what it is or lies beside all others on the page, and any other.
    "own coupling": 0.3, "coupling": 3.0,
}
NAMES = {name: k for k, name in enumerate(PRIOR)}
TELLING = frozenset(NAMES[n] for n in ("article tag", "aside tag", "header tag", "article word", "aside word", "top level"))


@dataclass
class Element:
    tag: str
    parent: int
    words: frozenset[str]
    characters: int = 0
    linked: int = 0


@dataclass
class Page(HTMLParser):
    """Block elements in page order, and runs of text with the element they lie in."""

    elements: list[Element] = field(default_factory=lambda: [Element("html", -1, frozenset())])
    runs: list[tuple[int, list[str]]] = field(default_factory=list)

    def __post_init__(self):
        super().__init__(convert_charrefs=True)
        self.open, self.link, self.broken = [0], False, True
        self.open_tags = Counter()

    @classmethod
    def of(cls, html: str | None) -> Page:
        page = cls()
        page.feed(html or "")
        page.close()
        return page

    def _close(self, tags: tuple[str, ...], within: tuple[str, ...] = ()) -> None:
        """Close the innermost open element of these tags, unless one of ``within`` lies between."""
        if not any(self.open_tags[tag] for tag in tags):
            return
        for k in range(len(self.open) - 1, 0, -1):
            tag = self.elements[self.open[k]].tag
            if tag in tags:
                self.open_tags.subtract(self.elements[i].tag for i in self.open[k:])
                del self.open[k:]
                return
            if tag in within:
                return

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.handle_data("\n")
        elif tag in INLINE:
            self.link = self.link or tag == "a"
        else:
            self.broken, self.link = True, False
            self._close(("p",), ("table", "button"))
            if tag in CLOSES:
                self._close(CLOSES[tag], ("ul", "ol", "dl", "table"))
            if tag not in VOID and tag not in ("html", "body"):
                names = " ".join(v for k, v in attrs if k in ("class", "id", "role", "itemprop") and v).split()
                words = [re.findall("[a-z]+", re.sub("(?<=[a-z])(?=[A-Z])", " ", name).lower()) for name in names]
                self.elements.append(Element(tag, self.open[-1], frozenset(w for name in words if STATE_WORDS.isdisjoint(name) for w in name)))
                self.open.append(len(self.elements) - 1)
                self.open_tags[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # a slash does not close an element in HTML

    def handle_endtag(self, tag):
        if tag in INLINE:
            self.link = self.link and tag != "a"
        else:
            self.broken, self.link = True, False
            self._close((tag,))

    def handle_data(self, data):
        at = self.open[-1]
        if self.broken or self.runs[-1][0] != at:
            self.runs.append((at, []))
            self.broken = False
        self.runs[-1][1].append(data)
        self.elements[at].characters += len(data)
        self.elements[at].linked += len(data) * self.link

    def evidence(self, hide_article: bool = False) -> list[list[int]]:
        """Numbers of the evidence found for each element."""
        out = []
        for e in self.elements:
            names = ["bias"] + ["page"] * (e.parent < 0) + ["top level"] * (e.parent == 0)
            names += ["article tag"] * (e.tag in ARTICLE and not hide_article) + ["aside tag"] * (e.tag in ASIDE) + ["header tag"] * (e.tag == "header")
            names += ["aside word"] if e.words & ASIDE_WORDS else ["article word"] if e.words & ARTICLE_WORDS else []
            names += ["heading"] * (e.tag in ("h1", "h2", "h3", "h4", "h5", "h6")) + ["paragraph"] * (e.tag in ("p", "pre", "blockquote")) + ["list item"] * (e.tag == "li")
            names.append("no text" if not e.characters else "long text" if e.characters > 80 else "short text")
            names += ["very long text"] * (e.characters > 250)
            names += ["mostly links"] * (2 * e.linked > e.characters)
            out.append([NAMES[n] for n in names])
        return out


def _passed(logit: float, coupling: float) -> float:
    """What a neighbour's logit says about an element it is coupled with."""
    return 2 * math.atanh(max(-1 + 1e-12, min(1 - 1e-12, math.tanh(coupling / 2) * math.tanh(logit / 2))))


def _coupling(evidence: list[int]) -> int:
    return NAMES["coupling" if TELLING.isdisjoint(evidence) else "own coupling"]


def marginals(parents: list[int], unary: list[float], couplings: list[float]) -> tuple[list[float], list[float]]:
    """Logit of each element being part of the article, and its chance of being what its parent is.

    Parents come before their children; the first element has none.
    """
    up = list(unary)
    sent = [0.0] * len(unary)
    for k in range(len(unary) - 1, 0, -1):
        sent[k] = _passed(up[k], couplings[k])
        up[parents[k]] += sent[k]
    logits, same = list(up), [1.0] * len(unary)
    for k in range(1, len(unary)):
        rest = logits[parents[k]] - sent[k]
        logits[k] = up[k] + _passed(rest, couplings[k])
        agree = math.tanh(up[k] / 2) * math.tanh(rest / 2)
        alike, unlike = math.exp(couplings[k]) * (1 + agree), 1 - agree
        same[k] = alike / (alike + unlike)
    return logits, same


def article_labels(page: Page) -> list[bool] | None:
    """Which elements lie in the element that the markup names the article; None if there is none."""
    labels = []
    for e in page.elements:
        inside = e.parent >= 0 and labels[e.parent]
        labels.append((inside or e.tag in ARTICLE) and e.tag not in ASIDE and not e.words & ASIDE_WORDS)
    return labels if any(labels) else None


def train(pages: list[str], rounds: int = 40, rate: float = 0.5, hold: float = 0.1) -> np.ndarray:
    """Weights by gradient ascent on the likelihood of the labelled pages, held near where they start."""
    prior = np.array(list(PRIOR.values()))
    weights = prior.copy()
    examples = []
    for k, html in enumerate(pages):
        page = Page.of(html)
        labels = article_labels(page)
        if labels:
            examples.append(([e.parent for e in page.elements], page.evidence(hide_article=k % 2 == 0), labels))
    for _ in range(rounds if examples else 0):
        gradient = hold * (prior - weights)
        for parents, evidence, labels in examples:
            logits, same = marginals(parents, [sum(weights[i] for i in e) for e in evidence], [weights[_coupling(e)] for e in evidence])
            share = 1 / (len(examples) * len(labels))
            for k, (found, label) in enumerate(zip(evidence, labels)):
                gradient[found] += share * (label - (1 + math.tanh(logits[k] / 2)) / 2)
                if k:
                    gradient[_coupling(found)] += share * ((label == labels[parents[k]]) - same[k])
        weights += rate * gradient
    return weights


def main_text(html: str | None, weights: np.ndarray) -> str:
    """The page's article: white space within a block is one space, blocks are joined by line feeds."""
    page = Page.of(html)
    known = weights.tolist()
    parents = [e.parent for e in page.elements]
    evidence = page.evidence()
    logits, _ = marginals(parents, [sum(known[i] for i in e) for e in evidence], [known[_coupling(e)] for e in evidence])
    unread = []
    for e in page.elements:
        unread.append(e.tag in UNREAD or e.parent >= 0 and unread[e.parent])
    blocks = (" ".join("".join(parts).split()) for at, parts in page.runs if logits[at] > 0 and not unread[at])
    return "\n".join(b for b in blocks if b)


def extract_main_text(pages: DataFrame, training_pages: int = 200) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page.

    ``training_pages`` bounds the pages with a named article that the weights
    are trained on; without any, the starting weights are used. Null and empty
    pages, and pages without an article, have empty text. Repeated rows are
    read once each and an empty table gives no rows.
    """
    # Pages are chosen by their hashes alone, and only then read.
    named = pages.where(F.col("html").rlike("(?i)<(article|main)[ >]")).select(F.xxhash64("page_id", "html").alias("hash"), "html")
    chosen = [r["hash"] for r in named.select("hash").distinct().orderBy("hash").limit(training_pages).collect()]
    examples = named.where(F.col("hash") <= max(chosen)).dropDuplicates(["hash"]).orderBy("hash").collect() if chosen else []
    weights = train([r["html"] for r in examples])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            texts = [main_text(h, weights) for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(extract, "page_id bigint, url string, text string, n_chars bigint")
