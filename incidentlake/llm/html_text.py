"""Main text of web pages, from flat text blocks and a decision tree.

A page is cut into blocks at block-level tags. Each block is described by its number
of words and its link density, those of its neighbours, and where it stands: inside an
article, inside a frame element such as ``nav`` or ``footer``, or inside an element whose
class or id names a frame, such as an advert or comments. Blocks of one section are judged
together, by the share of the page's text that they hold, so short lines stay with
the paragraphs around them. A frame's name may also belong to
a mere wrapper of the main text ("content-sidebar-wrap"); where the page's long unlinked
blocks stand tells the two apart. A small decision tree, trained on the labelled blocks of
``html_blocks.csv``, picks the blocks of the main text.
"""

from __future__ import annotations

import csv
import html
import re
from collections import Counter, defaultdict
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Comments, declarations and tags; quoted attribute values may hold ">".
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|</?[a-zA-Z][^>]*+>""", re.DOTALL
)
_HINT = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)
# Words in class names, ids and roles of elements that frame a page's main text.
_FRAME_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "disqus", "disclaimer", "footer", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
    "notices", "pagination", "popup", "promo", "promoted", "recommended", "related", "replies", "responses", "search", "share", "sharing", "sidebar",
    "social", "sponsor", "sponsored", "subscribe", "subscription", "toolbar", "widget", "alert", "contentinfo", "complementary",
}
# Names that mean reader comments as a class; as an id they are as often the anchor of a chapter.
_TALK_CLASSES = {"discussion", "discussions", "thread", "threads"}
_TALK_IDS = {"comment", "comments", "disqus", "replies", "responses"}
# Words that may stand beside a frame's name inside an article. With any other word, as in "related-work", the name tells the topic.
_PLAIN_NAMES = {
    "area", "article", "articles", "bar", "block", "bottom", "box", "button", "buttons", "container", "content", "entry", "form", "group", "inner",
    "inline", "item", "items", "left", "link", "links", "list", "main", "outer", "page", "panel", "post", "posts", "right", "section", "signup", "site",
    "slot", "stories", "story", "text", "top", "unit", "wrap", "wrapper",
}
_FRAMES = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "fieldset"}
_ARTICLES = {"article", "main"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements whose content is not page text.
_SILENT = {"script", "style", "noscript", "template", "textarea", "title", "svg", "math", "iframe", "object", "canvas", "audio", "video", "option", "head"}
_RAW = {"script", "style", "textarea", "title", "iframe"}
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "ruby", "rt", "rp", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that may stand in a page's head; any other start tag, and text, ends the head.
_HEAD_PARTS = {"base", "link", "meta", "title", "noscript", "style", "script", "template"}
_CELLS = ("table", "td", "th", "caption")
_LISTS = ("ul", "ol", "menu", "dir", *_CELLS)
_TERMS = ("dl", *_CELLS)
_ROW_GROUPS = (("tbody", "thead", "tfoot", "tr", "caption"), ("table",))
# End tags that HTML lets authors leave out: the open elements that a start tag ends, and those whose outside it does not reach.
_ENDED_BY = {
    "li": (("li",), _LISTS), "dt": (("dt", "dd"), _TERMS), "dd": (("dt", "dd"), _TERMS),
    "td": (("td", "th", "caption"), ("table", "tr")), "th": (("td", "th", "caption"), ("table", "tr")),
    "tr": (("tr", "caption"), ("table",)), "tbody": _ROW_GROUPS, "thead": _ROW_GROUPS, "tfoot": _ROW_GROUPS, "body": (("head",), ()),
}
_ENDS_PARAGRAPH = {
    "address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt", "fieldset", "figcaption", "figure",
    "footer", "form", "header", "hgroup", "hr", "li", "main", "menu", "nav", "ol", "p", "pre", "search", "section", "summary", "table", "ul", *_HEADINGS,
}
# Elements whose outside an end tag does not reach. Other end tags end whatever is open inside their element.
_END_WITHIN = {
    "p": (*_CELLS, "button"), "div": _CELLS, "li": _LISTS, "dt": _TERMS, "dd": _TERMS,
    "td": ("table",), "th": ("table",), "tr": ("table",), "tbody": ("table",), "thead": ("table",), "tfoot": ("table",),
}
# Elements that hold a section of the page; blocks directly inside one, or in its paragraphs, lists and tables, belong together.
_SECTIONS = {"article", "aside", "body", "div", "footer", "form", "header", "main", "nav", "section"}
# The line that states a page's copyright.
_RIGHTS = re.compile(r"(?:copyright\s*)?(?:©|\(c\)\s*\d{4})|copyright\s+\d{4}|.*\ball rights reserved\b", re.IGNORECASE)
_RIGHTS_WORDS = 30
_SPACE = re.compile(r"\s+")
# Blocks of running text: at least so many words, at most so many percent of them in links.
_RUNNING_WORDS = 20
_RUNNING_LINKS = 33
# Running text of a notice, which may stand before the main text.
_NOTICE_WORDS = 40
# Running text from which an element without main, article or h1 can be the page's main part.
_MAIN_WORDS = 150


def _names_frame(tag: str, attributes: str, in_article: int) -> bool:
    """Whether an element's class, id or role names a frame of the page."""
    for kind, *values in _HINT.findall(attributes):
        is_id = kind.lower() == "id"
        if is_id and (tag == "p" or tag in _HEADINGS):
            continue
        known = _FRAME_NAMES if is_id or tag == "section" else _FRAME_NAMES | _TALK_CLASSES
        if is_id and in_article and tag == "section":
            known = _TALK_IDS
        for name in "".join(values).split():
            words = set(re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", name).lower()))
            if not words.isdisjoint(known) and (not in_article or words <= known | _PLAIN_NAMES):
                return True
    return False


class _Blocks:
    """Blocks of one page in order: text, words, words in links, and where each stands."""

    def __init__(self):
        self.rows: list[tuple] = []
        self.open: list[tuple[str, int, int, int, int, int]] = []  # tag, article, frame, naming element, silent, heading
        # Elements named like a frame, from 1 on: the one around it, blocks before it, and whether a main, or an article or h1, stands in it.
        self.naming: list[list] = [[0, 0, False, False]]
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # where in ``open`` each tag stands
        self.parts: list[tuple[str, bool]] = []
        self.links = 0
        self.sections = [0]  # numbers of the open sections
        self.n_sections = 0

    def state(self) -> tuple[int, int, int, int, int]:
        return self.open[-1][1:] if self.open else (0, 0, 0, 0, 0)

    def last(self, tags: tuple[str, ...]) -> int:
        """Place of the innermost open element of these tags, or -1."""
        return max((self.places[tag][-1] for tag in tags if self.places.get(tag)), default=-1)

    def close(self, place: int) -> None:
        """Ends the element at a place and all inside it."""
        while len(self.open) > place:
            tag = self.open.pop()[0]
            self.places[tag].pop()
            if tag in _SECTIONS:
                self.sections.pop()

    def close_implied(self, tag: str) -> None:
        """Ends the open elements whose end tags may be missing before this start tag."""
        if tag not in _HEAD_PARTS and self.open and self.open[-1][0] == "head":
            self.close(len(self.open) - 1)
        if tag in _ENDS_PARAGRAPH and self.places.get("p") and (place := self.last(("p",))) > self.last(_END_WITHIN["p"]):
            self.close(place)
        if tag in _ENDED_BY:
            ended, within = _ENDED_BY[tag]
            outer = self.last(within)
            inside = [self.places[t][-1] for t in ended if self.places.get(t) and self.places[t][-1] > outer]
            if inside:
                self.close(min(inside))

    def text(self, text: str) -> None:
        if self.open and self.open[-1][0] == "head" and text.strip():
            self.close(len(self.open) - 1)
        if text and not self.state()[3]:
            self.parts.append((text, self.links > 0))

    def flush(self) -> None:
        if self.parts:
            whole = _SPACE.sub(" ", html.unescape("".join(t for t, _ in self.parts))).strip()
            if whole:
                linked = sum(len(t.split()) for t, in_link in self.parts if in_link)
                article, frame, named, _, heading = self.state()
                n = len(whole.split())
                frame |= int(not article and n <= _RIGHTS_WORDS and bool(_RIGHTS.match(whole)))
                self.rows.append((whole, n, min(100.0, 100 * linked / n), article, frame, named, heading, self.sections[-1]))
            self.parts = []

    def start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self.links += 1
        if tag not in _INLINE:
            self.flush()
            self.links = 0 if tag != "a" else self.links
        self.close_implied(tag)
        if tag in _VOID or attributes.endswith("/") and tag in ("path", "use"):
            if tag == "br":
                self.text(" ")
            return
        article, frame, named, silent, heading = self.state()
        # The header of an article holds its title; any other header frames the page.
        frame |= tag in _FRAMES or tag == "header" and not article
        framing = bool(attributes) and _names_frame(tag, attributes, article)
        if tag == "main" or tag == "h1" or tag == "article" and not framing:
            around = named
            while around:
                self.naming[around][2 if tag == "main" else 3] = True
                around = self.naming[around][0]
        elif framing and tag not in ("html", "body", "article"):
            self.naming.append([named, len(self.rows), False, False])
            named = len(self.naming) - 1
        silent |= tag in _SILENT or bool(attributes and _HIDDEN.search(attributes))
        if tag not in _INLINE or silent != self.state()[3] or named != self.state()[2]:
            self.places[tag].append(len(self.open))
            if tag in _SECTIONS:
                self.n_sections += 1
                self.sections.append(self.n_sections)
            self.open.append((tag, int(article or tag in _ARTICLES), int(frame), int(named), int(silent), int(heading or tag in _HEADINGS)))

    def end(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag not in _INLINE:
            self.flush()
        place = self.last((tag,))
        if place > self.last(_END_WITHIN.get(tag, ())) and (tag not in _INLINE or place == len(self.open) - 1):
            self.close(place)

    def named_frames(self) -> list[bool]:
        """For each element named like a frame, whether it is one, not a wrapper of the main text."""
        running = [r[1] if r[1] >= _RUNNING_WORDS and r[2] <= _RUNNING_LINKS and not r[4] else 0 for r in self.rows]
        own = [0] * len(self.naming)
        for row, n in zip(self.rows, running, strict=True):
            own[row[5]] += n
        inside = own.copy()
        for i in range(len(own) - 1, 0, -1):
            inside[self.naming[i][0]] += inside[i]
        frames, outside, before, at = [False], own[0], 0, 0
        for i, (around, start, has_main, has_article) in enumerate(self.naming[1:], 1):
            for row, n in zip(self.rows[at:start], running[at:start], strict=True):
                before += 0 if frames[row[5]] else n
            at = start
            most = inside[i] >= outside and (before <= _NOTICE_WORDS if has_article else before == 0 and inside[i] >= _MAIN_WORDS)
            frames.append(frames[around] or not (has_main or most and inside[i] > 0))
            outside += 0 if frames[i] else own[i]
        return frames

    def finished(self) -> list[tuple]:
        """The blocks, each with 1 if a named frame holds it, and with its section's percent of the page's unlinked words.

        The percent is 0 for blocks in frames and for those that stand alone in their section.
        """
        frames = self.named_frames()
        words, blocks = Counter(), Counter()
        for _, n, links, _, frame, named, _, section in self.rows:
            if not (frame or frames[named]):
                words[section] += n * (100 - links) / 100
                blocks[section] += 1
        total = max(words.total(), 1)
        return [
            (*row[:5], int(frames[row[5]]), row[6], 0 if row[4] or frames[row[5]] or blocks[row[7]] == 1 else 100 * words[row[7]] / total)
            for row in self.rows
        ]


def page_blocks(page: str | None) -> list[tuple]:
    """Blocks (text, words, link percent, in article, in frame, in named frame, heading, section percent) of a page."""
    page = page or ""
    blocks, at = _Blocks(), 0
    while mark := _MARKUP.search(page, at):
        blocks.text(page[at : mark.start()])
        at = mark.end()
        if not mark[2]:
            continue
        tag = mark[2].lower()
        if mark[1]:
            blocks.end(tag)
            continue
        blocks.start(tag, mark[3])
        if tag in _RAW:
            close = re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = close.end() if close else len(page)
            blocks.end(tag)
    blocks.text(page[at:])
    blocks.flush()
    return blocks.finished()


def _features(rows: list[tuple]) -> np.ndarray:
    table = np.array([r[1:] for r in rows], float).reshape(-1, 7)
    around = np.zeros((len(rows) + 2, 2))
    around[1:-1] = table[:, :2]
    return np.column_stack([table[:, :2], around[:-2], around[2:], table[:, 2:]])


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int = 12):
    """Decision tree by Gini impurity: a bool, or (feature, limit, tree up to the limit, tree above it)."""
    if depth == 0 or y.all() or not y.any():
        return bool(y.mean() >= 0.5)
    best = (len(y) * y.mean() * (1 - y.mean()) - 1e-9, None)
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for limit in (values[:-1] + values[1:]) / 2:
            low = x[:, feature] <= limit
            impurity = sum(part.sum() * (1 - part.mean()) for part in (y[low], y[~low]))
            if impurity < best[0]:
                best = (impurity, (feature, limit, low))
    if best[1] is None:
        return bool(y.mean() >= 0.5)
    feature, limit, low = best[1]
    return feature, float(limit), grow_tree(x[low], y[low], depth - 1), grow_tree(x[~low], y[~low], depth - 1)


def decide(tree, row: np.ndarray) -> bool:
    while not isinstance(tree, bool):
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree


def trained_tree():
    """The tree for the library's own labelled blocks."""
    with files(__package__).joinpath("html_blocks.csv").open() as table:
        rows = np.array([[float(v) for v in row] for row in list(csv.reader(table))[1:]])
    return grow_tree(rows[:, :-1], rows[:, -1] > 0)


def main_text(page: str | None, tree) -> str:
    """The page's main-text blocks, joined by blank lines."""
    rows = page_blocks(page)
    return "\n\n".join(row[0] for row, x in zip(rows, _features(rows), strict=True) if decide(tree, x))


def extract_pages(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Adds ``text``, the main text, and ``n_chars``, its length; both replace columns of these names.

    NULL and empty pages, and pages without main text, give an empty text.
    """
    tree = trained_tree()

    @F.arrow_udf("string")
    def extracted(found: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py(), tree) for page in found], pa.string())

    return pages.withColumn("text", extracted(html_col)).withColumn("n_chars", F.length("text").cast("bigint"))
