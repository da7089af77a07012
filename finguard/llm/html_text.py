"""Main text of web pages with a tree-structured graphical model over the page's elements.

Every block element is a binary variable: does its own text belong to the article? Its name,
classes, length and links speak for or against it, and a potential ties it to its parent.
Messages passed from the leaves to the root and back (sum-product) give each element's exact
marginal. The weights maximise the likelihood of labelled pages.
"""

from __future__ import annotations

import math
import re
from bisect import bisect
from functools import lru_cache
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finguard.llm.labelled_pages import labelled_pages

BLOCKS = frozenset(
    "address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html label legend li main menu nav ol optgroup option p pre search section select summary "
    "table tbody td textarea tfoot th thead tr ul caption ins".split()
)
#: Elements whose text is never shown as text.
SILENT = frozenset("script style template noscript noframes head title svg annotation annotation-xml iframe object canvas audio video datalist".split())
#: What can stand in a head, whose end tag may be left out: anything else ends it.
_IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
_EMPTY = frozenset("hr".split())
#: An opening element also closes these, if they are open and nothing of the second list is between.
_LIST = ("ul", "ol", "menu", "dl", "table", "select")
_CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
           "option": ("option",), "tbody": ("tr", "td", "th", "thead", "tbody"), "tfoot": ("tr", "td", "th", "tbody")}
_INSIDE_P = frozenset("button label ins select option textarea".split())
_NAMES = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")


class Page(HTMLParser):
    """Block elements (parents first) and the text blocks with the element each belongs to."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.openings, self.words, self.linked = [-1], ["body"], [0], [0]
        self.blocks: list[tuple[int, str]] = []
        self._open, self._names, self._text = [0], ["body"], []
        self._depths: dict[str, list[int]] = {}  # where in _names each name stands, rising
        self._silent: list[str] = []
        self._links = 0
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        if self._text:
            text = _SPACE.sub(" ", "".join(self._text)).strip()
            self._text.clear()
            if text:
                self.blocks.append((self._open[-1], text))

    def _pop_to(self, depth: int) -> None:
        self._end_block()
        for name in self._names[depth:]:
            self._depths[name].pop()
        del self._open[depth:], self._names[depth:]

    def _last(self, name: str) -> int:
        """The depth of the innermost open element of that name, 0 without one."""
        return (self._depths.get(name) or (0,))[-1]

    # What is still open at the end of the page is dropped with all that follows it, and any
    # section that isn't HTML is a comment: as in browsers, and in time linear in the page.
    def parse_starttag(self, i: int) -> int:
        end = super().parse_starttag(i)
        return end if end >= 0 else self._behind(i)

    def parse_endtag(self, i: int) -> int:
        end = super().parse_endtag(i)
        return end if end >= 0 else self._behind(i)

    def parse_comment(self, i: int, report: int = 1) -> int:
        end = super().parse_comment(i, report)
        return end if end >= 0 else len(self.rawdata)

    def parse_html_declaration(self, i: int) -> int:
        return self.parse_comment(i) if self.rawdata.startswith("<!--", i) else self._behind(i)

    def parse_pi(self, i: int) -> int:
        return self._behind(i)

    def _behind(self, i: int) -> int:
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._silent == ["head"]:
            if tag not in _IN_HEAD:
                self._silent.clear()
            elif tag not in SILENT or tag == "head":
                return
        elif self._silent and tag != "body":
            return
        if tag == "body":
            self._silent.clear()
        if tag in SILENT:
            self._silent.append(tag)
        elif tag == "a":
            self._links += 1
        elif tag == "br":
            self._text.append(" ")
        elif tag in BLOCKS and tag not in ("html", "body"):
            names = self._names
            if tag not in _INSIDE_P and "p" in names[-3:]:
                self._pop_to(self._last("p"))
            if tag in _CLOSES:
                inside_list = max(map(self._last, _LIST))
                closed = [d[bisect(d, inside_list)] for d in map(self._depths.get, _CLOSES[tag]) if d and d[-1] > inside_list]
                if closed:
                    self._pop_to(min(closed))
            self._end_block()
            told = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
            inside = " in article" if tag == "header" and (self._last("article") or self._last("main")) else ""
            self.parents.append(self._open[-1])
            self.openings.append(f"{tag}{inside} {told}")
            self.words.append(0)
            self.linked.append(0)
            if tag not in _EMPTY:
                self._open.append(len(self.parents) - 1)
                self._depths.setdefault(tag, []).append(len(names))
                names.append(tag)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in SILENT:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self._silent:
            if tag in self._silent:
                del self._silent[self._silent.index(tag):]
        elif tag == "a":
            self._links = max(0, self._links - 1)
        elif tag in BLOCKS and self._last(tag):
            self._pop_to(self._last(tag))

    def handle_data(self, data: str) -> None:
        if self._silent == ["head"] and not data.isspace():
            self._silent.clear()
        if not self._silent:
            self._text.append(data)
            n = 0 if data.isspace() else data.count(" ") + 1
            self.words[self._open[-1]] += n
            if self._links:
                self.linked[self._open[-1]] += n


@lru_cache(maxsize=4096)
def features(opening: str, words: int, links: int) -> tuple[str, ...]:
    """What speaks for an element: its name, class, id and role words, text length and links.

    ``words`` is the length on a logarithmic scale, ``links`` the tenths of linked text.
    """
    tag, _, rest = opening.strip().partition(" ")
    parts = dict.fromkeys(_NAMES.findall(rest.lower().replace("class=", " ").replace("id=", " ").replace("role=", " ")))
    known = tuple(f".{p[:-1] if p.endswith('s') and len(p) > 3 else p}" for p in parts)
    return ("always", tag, f"words{min(words, 6)}", *(("links",) if links >= 5 else ()), *known)


def _scale(words: int) -> int:
    return words.bit_length()


class Model:
    """Weights of features for "main text", and of each (parent, child) pair of answers."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = {}
        self.ties = [[0.0, 0.0], [0.0, 0.0]]

    def marginals(self, parents: list[int], given: list[tuple[str, ...]]) -> tuple[list[float], list[list[float]]]:
        """P(main text) of each element, and the summed probabilities of (parent, child) answers."""
        n, w = len(parents), self.weights
        tie = [[math.exp(x) for x in row] for row in self.ties]
        own = [math.exp(max(-30.0, min(30.0, sum([w.get(f, 0.0) for f in fs])))) for fs in given]
        no, yes = [1.0] * n, own
        no[0] = 0.0  # the body holds all there is, whatever surrounds the article
        up_no, up_yes = [1.0] * n, [1.0] * n
        for i in range(n - 1, 0, -1):  # leaves to root
            a, b = no[i], yes[i]
            m0, m1 = tie[0][0] * a + tie[0][1] * b, tie[1][0] * a + tie[1][1] * b
            total = m0 + m1
            up_no[i], up_yes[i] = m0 / total, m1 / total
            p = parents[i]
            x, y = no[p] * up_no[i], yes[p] * up_yes[i]
            no[p], yes[p] = x / (x + y), y / (x + y)
        out = [0.0] * n
        out[0] = yes[0] / (no[0] + yes[0])
        pairs = [[0.0, 0.0], [0.0, 0.0]]
        for i in range(1, n):  # root to leaves
            p = parents[i]
            # What the parent believes without this element's own message.
            rest0 = (1 - out[p]) / max(up_no[i], 1e-300)
            rest1 = out[p] / max(up_yes[i], 1e-300)
            joint = [[rest0 * tie[0][0] * no[i], rest0 * tie[0][1] * yes[i]], [rest1 * tie[1][0] * no[i], rest1 * tie[1][1] * yes[i]]]
            total = sum(joint[0]) + sum(joint[1])
            out[i] = (joint[0][1] + joint[1][1]) / total
            for a in (0, 1):
                for b in (0, 1):
                    pairs[a][b] += joint[a][b] / total
        return out, pairs

    def fit(self, pages: list, rounds: int = 60, rate: float = 0.15, decay: float = 1e-3) -> Model:
        """Gradient ascent on the likelihood of labelled pages."""
        read = [([p for p, *_ in page], [features(o, _scale(w), int(l * 10)) for _, o, w, l, _ in page], [int(y) for *_, y in page]) for page in pages]
        for _ in range(rounds):
            for parents, given, truth in read:
                p, pairs = self.marginals(parents, given)
                for fs, y, q in zip(given, truth, p, strict=True):
                    for f in fs:
                        old = self.weights.get(f, 0.0)
                        self.weights[f] = old + rate * (y - q) - rate * decay * old
                for i in range(1, len(parents)):
                    pairs[truth[parents[i]]][truth[i]] -= 1
                for a in (0, 1):
                    for b in (0, 1):
                        self.ties[a][b] -= rate * 0.1 * pairs[a][b]
        return self


def train() -> Model:
    return Model().fit(labelled_pages())


def main_text(html: str | None, model: Model) -> str:
    """The article's blocks in page order, one a line; empty if there is none."""
    if not html:
        return ""
    page = Page(html)
    given = [features(o, _scale(w), 10 * l // w if w else 0) for o, w, l in zip(page.openings, page.words, page.linked, strict=True)]
    # A plain container says nothing about itself and must not be judged by what surrounds
    # the article in it, so its children are tied to the element above.
    parents = list(page.parents)
    for i in range(1, len(parents)):
        above = parents[i]
        if above and given[above][1] in ("div", "section") and "words0" in given[above] and not any(
                f in model.weights for f in given[above] if f[0] == "."):
            parents[i] = parents[above]
    p, _ = model.marginals(parents, given)
    return "\n".join(text for element, text in page.blocks if p[element] >= 0.5)


def text_of(model: Model, html: str | Column) -> Column:
    """A column of the pages' main texts."""

    @F.pandas_udf("string")
    def extract_text(html: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, model) for h in html], dtype=object)

    return extract_text(html)


def extract(pages: DataFrame, model: Model | None = None) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page; repeated rows are each read.

    A null or empty page, or one without an article, has an empty text.
    """
    return pages.select("page_id", "url", text_of(model or train(), "html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
