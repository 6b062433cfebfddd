"""Main text of web pages by tag-path ratios.

A page is read into blocks: stretches of text that no block-level tag interrupts. Blocks whose
elements have the same tags and classes from the root down share a tag path. For each path,
text length and punctuation per block are put in relation to the page's best path and fused
into one ratio. The ratios are smoothed along the page, and the paths above the ratios'
standard deviation hold the content. The article is the smallest element around them.

Elements that say what they are (navigation, footers, forms, adverts, notices, reader comments
and the like, by tag, role, class or id) never take part.

Edge cases: a NULL or empty page, or one without an article, gives ''. Markup that is never
closed ends with its parent; an unclosed script or comment hides the rest of the page.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from cadastra.session import limit_batches

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|</?[a-zA-Z!?][^>]*(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PUNCTUATION = re.compile(r"[.,;:!?…،。、，！？]")

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements whose content is no markup. None of them holds text of an article.
RAW = {"script", "style", "title", "textarea", "iframe", "noembed", "noframes", "noscript", "xmp"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl",
          "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr",
          "html", "legend", "li", "main", "menu", "nav", "ol", "optgroup", "option", "p", "pre", "search", "section",
          "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
PROSE = {"h1", "h2", "h3", "h4", "h5", "h6", "p", "li", "blockquote", "pre", "dt", "dd", "td", "th", "caption", "figcaption"}
# An element that opens ends the named ones that are open, up to the element that may hold both.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "option": ({"option"}, {"select"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"})}

BOILERPLATE_TAGS = {"nav", "footer", "aside", "form", "button", "select", "dialog", "template", "search", "menu", "svg",
                    "canvas", "audio", "video", "object", "head"}
BOILERPLATE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alertdialog", "alert", "menu",
                     "menubar", "toolbar"}
# Words of a class or id that mark what surrounds an article.
BOILERPLATE_WORDS = re.compile(
    r"ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner|nav|navbar|navigation|menu|breadcrumbs?|pagination|pager|toolbar|"
    r"sidebar|footer|masthead|topbar|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|newsletter|subscribe|signup|"
    r"login|search|social|share|sharing|related|recommended|recommendations|widgets?|comments?|commentlist|disqus|respond|"
    r"repl(?:y|ies)|discussion")
_LAYOUT_WORDS = {"has", "with", "no", "without", "is"}
_OWN_WORDS = {"article", "post", "entry", "story", "content"}


def _is_boilerplate(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    if tag in BOILERPLATE_TAGS or attributes.get("role", "").lower() in BOILERPLATE_ROLES or "hidden" in attributes:
        return True
    if attributes.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", attributes.get("style", "")):
        return True
    if tag in ("html", "body", "main"):
        return False
    words = {w.lower() for w in _WORD.findall(f"{attributes.get('class', '')} {attributes.get('id', '')}")}
    if (tag == "header" or "header" in words) and not in_article and not words & _OWN_WORDS:
        return True
    return not words & _LAYOUT_WORDS and any(BOILERPLATE_WORDS.fullmatch(w) for w in words)


class Page:
    """The blocks of a page: ``texts``, the element of each, and the elements' parents, tags and paths."""

    def __init__(self, source: str):
        self.tags, self.parents, self.paths = ["#root"], [0], [0]
        self.texts: list[str] = []
        self.elements: list[int] = []
        self._path_ids: dict[tuple, int] = {}
        self._parts: list[str] = []
        # open elements: tag, number of the nearest block element, whether text in it counts, whether in an article
        self._open = [("#root", 0, True, False)]
        self._open_tags: Counter = Counter()
        self._read(source)

    def _read(self, source: str) -> None:
        at = 0
        while at < len(source):
            found = _MARKUP.search(source, at)
            end = found.start() if found else len(source)
            if end > at and self._open[-1][2]:
                self._parts.append(html.unescape(source[at:end]))
            if not found:
                break
            at, tag = found.end(), (found[2] or "").lower()
            if tag in BLOCKS:
                self._end_block()
            if not tag:
                continue
            if found[1]:
                self._close(tag)
            elif tag in RAW:
                close = re.compile(rf"</{tag}[\s/>]", re.I).search(source, at)
                at = close.start() if close else len(source)
            elif tag == "br":
                self._parts.append(" ")
            elif tag not in VOID:
                self._start(tag, found[3])
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self._parts).split())
        self._parts.clear()
        if text:
            self.texts.append(text)
            self.elements.append(self._open[-1][1])

    def _pop(self, size: int) -> None:
        for tag, *_ in self._open[size:]:
            self._open_tags[tag] -= 1
        del self._open[size:]

    def _end_implied(self, ended: set[str], scope: set[str]) -> None:
        if any(self._open_tags[tag] for tag in ended):
            for i in range(len(self._open) - 1, 0, -1):
                if self._open[i][0] in ended:
                    return self._pop(i)
                if self._open[i][0] in scope:
                    return None

    def _start(self, tag: str, source: str) -> None:
        if tag in BLOCKS:
            self._end_implied({"p"}, BLOCKS)
        if tag in ENDS:
            self._end_implied(*ENDS[tag])
        _, element, counts, in_article = self._open[-1]
        attributes = {name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(source)} if source else {}
        counts = counts and not _is_boilerplate(tag, attributes, in_article)
        if tag in BLOCKS:
            step = (self.paths[element], tag, attributes.get("class", ""))
            self.paths.append(self._path_ids.setdefault(step, len(self._path_ids) + 1))
            self.parents.append(element)
            self.tags.append(tag)
            element = len(self.tags) - 1
        self._open.append((tag, element, counts, in_article or tag in ("article", "main")))
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        i = next(i for i in range(len(self._open) - 1, 0, -1) if self._open[i][0] == tag)
        if tag in BLOCKS:
            self._pop(i)
        else:  # inline elements may end in another order than they began
            del self._open[i]
            self._open_tags[tag] -= 1


def path_ratios(paths: list[int], texts: list[str]) -> dict[int, float]:
    """Smoothed ratio of each tag path, from the blocks of a page in order."""
    blocks = Counter(paths)
    length, punctuation = defaultdict(float), defaultdict(float)
    for path, text in zip(paths, texts):
        length[path] += len(text) / blocks[path]
        punctuation[path] += len(_PUNCTUATION.findall(text)) / blocks[path]
    longest, densest = max(length.values()), max(punctuation.values()) or 1
    fused = np.array([length[path] / longest + punctuation[path] / densest for path in paths]) / 2
    weights = np.array([1, 2, 4, 2, 1])
    near = np.convolve(fused, weights)[2:-2] / np.convolve(np.ones(len(fused)), weights)[2:-2]
    smooth = defaultdict(float)
    for path, ratio in zip(paths, near.tolist()):
        smooth[path] += ratio / blocks[path]
    return smooth


def extract(source: str | None) -> str:
    """The article of one page, a line per block."""
    page = Page(source or "")
    if not page.texts:
        return ""
    paths = [page.paths[e] for e in page.elements]
    ratios = path_ratios(paths, page.texts)
    floor = np.std([ratios[path] for path in paths])
    content = [ratios[path] >= floor for path in paths]

    def line(element: int) -> list[int]:
        above = [element]
        while element:
            element = page.parents[element]
            above.append(element)
        return above[::-1]

    shared = None
    for element in {e for e, chosen in zip(page.elements, content) if chosen}:
        own = line(element)
        if shared is None:
            shared = own
        else:
            same = next((i for i, (a, b) in enumerate(zip(shared, own)) if a != b), min(len(shared), len(own)))
            shared = shared[:same]
    articles = [e for e in shared if page.tags[e] in ("article", "main")]
    if articles:
        inside = {articles[0]}
        for element in range(articles[0] + 1, len(page.tags)):  # parents come before their children
            if page.parents[element] in inside:
                inside.add(element)
        keep = [e in inside for e in page.elements]
    else:
        # without an element that names the article: its paths, and headings, lists and the like beside them
        beside = {page.parents[e] for e, chosen in zip(page.elements, content) if chosen}
        keep = [chosen or (page.tags[e] in PROSE and page.parents[e] in beside) or page.tags[e] == "h1"
                for e, chosen in zip(page.elements, content)]
    return "\n".join(text for text, kept in zip(page.texts, keep) if kept)


@pandas_udf(StringType())
def main_text(pages: pd.Series) -> pd.Series:
    """Column function: the main text of each page."""
    return pages.map(extract)


def extract_main_text(pages: DataFrame, html_col: str | Column = "html") -> DataFrame:
    """``pages`` with the main text of ``html_col`` as ``text`` and its length as ``n_chars``."""
    limit_batches(pages.sparkSession)
    return pages.withColumn("text", main_text(html_col)).withColumn("n_chars", F.char_length("text").cast("long"))
