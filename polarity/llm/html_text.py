"""Main text of web pages by scoring the element tree.

Each paragraph passes points for its length and commas to its parent and half
of them to its grandparent, less the share of its text that lies in links. The
element with the most points, or the article element around it, holds the
article. Its siblings are kept too, unless they are short and point to other
stories. Elements named like
page furniture are left out unless the page's text itself lies in them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.llm.words import blocks
from polarity.session import table_path

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>|<[!?/A-Za-z][^>]*(?:>|\Z)""", re.DOTALL)
_NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", re.IGNORECASE)
_ASIDE_WORDS = (
    "ads?|adverts?|advertisements?|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|menu|modal|nav|navbar|navigation"
    "|newsletter|notices?|popup|promo|related|replies|respond|share|sharing|sidebar|social|sponsor(?:ed)?|subscribe|toolbar|widget"
)
_ASIDE_NAME = re.compile(rf"(?:^|[^a-z])(?:{_ASIDE_WORDS})(?:$|[^a-z])")
_WHOLE_ASIDE_NAME = re.compile(rf"""(?:^|[\s"'])(?:{_ASIDE_WORDS})(?:$|[\s"'])""")
_HEADER_NAME = re.compile(r"(?:^|[^a-z])(?:header|masthead)(?:$|[^a-z])")
_STORY_HEADER_NAME = re.compile(r"(?:^|[^a-z])(?:article|entry|post|story)[^a-z]*header(?:$|[^a-z])")
_REPLIES_NAME = re.compile(r"(?:^|[^a-z])(?:comments?|disqus|related|replies|respond)(?:$|[^a-z])")
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "select", "object"}
ASIDE = {"nav", "footer", "aside", "form", "button", "menu", "dialog", "head"}
BLOCK = {
    *ASIDE, "html", "body", "article", "main", "section", "div", "header", "p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "table", "thead", "tbody", "tfoot", "tr", "td", "th",
    "caption", "blockquote", "pre", "figure", "figcaption", "address", "fieldset", "details", "summary", "center", "hr",
}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_TEXT_TAGS = {"p", "pre", "blockquote", "li", "td", "th", *_HEADINGS}
_OTHER_STORIES = re.compile(r"(?:more|related|latest|popular|trending|recommended|also|see also|read (?:more|next|also)|you (?:may|might)(?: also)? like)\b", re.IGNORECASE)
_SIBLING_SHARE = 0.2
_MAX_LINKED = 0.5


class Tree:
    """Block elements of a page and the paragraphs of text directly inside them."""

    def __init__(self, html: str):
        self.parent, self.tag, self.aside, self.replies = [0], ["html"], [False], [False]
        self.blocks: list[tuple[int, str, float]] = []  # element, text, share of it in links
        self._read(html)
        self._leave_out()

    def _read(self, html: str) -> None:
        node, linked, done, parts, link_chars = 0, False, 0, [], 0

        def close() -> None:
            nonlocal parts, link_chars
            text = " ".join("".join(parts).split())
            if text:
                self.blocks.append((node, text, min(1.0, link_chars / len(text))))
            parts, link_chars = [], 0

        while done < len(html):
            found = _TAG.search(html, done)
            text = unescape(html[done : found.start() if found else len(html)])
            parts.append(text)
            link_chars += linked * len(text.strip())
            if not found:
                break
            done = found.end()
            name = (found[2] or "").lower()
            if name in RAW and not found[1]:
                end = re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.IGNORECASE).search(html, done)
                done = end.end() if end else len(html)
            elif name == "a":
                linked = not found[1]
            elif name == "br":
                parts.append(" ")
            elif name in BLOCK:
                close()
                linked = False
                node = self._leave(node, name) if found[1] else self._enter(node, name, found[3])
        close()

    def _leave(self, node: int, name: str) -> int:
        at = node
        while at and self.tag[at] != name:
            at = self.parent[at]
        return self.parent[at] if at else node

    def _enter(self, node: int, name: str, attributes: str) -> int:
        if name == "hr":
            return node
        if self.tag[node] == "p" or name == "li" == self.tag[node]:  # these end where the next block begins
            node = self.parent[node]
        names = " ".join(_NAMED.findall(attributes)).lower() if attributes else ""
        aside = name in ASIDE or name not in ("html", "body", "article", "main") and self._named_aside(node, name, names)
        self.parent.append(node)
        self.tag.append(name)
        self.aside.append(aside)
        self.replies.append(self.replies[node] or aside and bool(_REPLIES_NAME.search(names)))
        return len(self.tag) - 1

    def _named_aside(self, around: int, name: str, names: str) -> bool:
        """Whether a new element is page furniture by its names; the header of an article is not.

        An element of text must be named so by a whole class, others by a part of it.
        """
        if names and (_WHOLE_ASIDE_NAME if name in _TEXT_TAGS else _ASIDE_NAME).search(names):
            return True
        if name != "header" and (name in _TEXT_TAGS or not _HEADER_NAME.search(names)) or _STORY_HEADER_NAME.search(names):
            return False
        return not any(self.tag[a] in ("article", "main") for a in self.above(around))

    def _leave_out(self) -> None:
        """Drop the text in elements named as asides, but for those around the page's article or most of its paragraphs."""
        if not any(self.aside):
            return
        sizes = [0.0] * len(self.tag)  # paragraph text in each element
        for replies in (False, True):  # readers' comments count only if there is nothing else
            for node, text, linked in self.blocks:
                if self.tag[node] in ("p", "pre", "blockquote") and self.replies[node] == replies:
                    sizes[node] += len(text) * (1 - linked)
            if any(sizes):
                break
        for node in range(len(sizes) - 1, 0, -1):
            sizes[self.parent[node]] += sizes[node]
        hidden = self._hidden()
        shown = sum(len(text) * (1 - linked) for node, text, linked in self.blocks if not hidden[node])
        article = max((n for n, tag in enumerate(self.tag) if tag in ("article", "main")), key=sizes.__getitem__, default=0)
        around = set(self.above(article)) if sizes[article] > shown else set()
        most = max(sizes[0] / 2, shown)
        for node, tag in enumerate(self.tag):
            if node in around or sizes[node] > most and (tag == "form" or tag not in ASIDE):
                self.aside[node] = False
        hidden = self._hidden()
        self.blocks = [block for block in self.blocks if not hidden[block[0]]]

    def _hidden(self) -> list[bool]:
        """Whether each element is an aside or lies in one."""
        hidden = list(self.aside)
        for node in range(1, len(hidden)):
            hidden[node] = hidden[node] or hidden[self.parent[node]]
        return hidden

    def above(self, node: int) -> Iterator[int]:
        """The element and its ancestors, but for the root."""
        while node:
            yield node
            node = self.parent[node]


def container_of(tree: Tree, node: int) -> int:
    """What a paragraph's points go to: the element around it."""
    return tree.parent[node] if tree.tag[node] in ("p", "pre", "blockquote", "li", *_HEADINGS) else node


def _teasers(tree: Tree) -> set[int]:
    """Elements that point to other stories: one of their paragraphs or headings is a link, or a heading says so."""
    found: set[int] = set()
    for node, text, linked in tree.blocks:
        if linked > 0.9 or tree.tag[node] in _HEADINGS and _OTHER_STORIES.match(text):
            found.update(tree.above(node))
    return found


def main_text(html: str) -> str:
    """The article's blocks, joined by line breaks; empty if there are none."""
    tree, points = Tree(html), {}
    for node, text, linked in tree.blocks:
        worth = (1 - linked) * ((len(text) >= 25) + text.count(",") + min(len(text) / 100, 3))
        parent = container_of(tree, node)
        points[parent] = points.get(parent, 0) + worth
        if parent:
            points[tree.parent[parent]] = points.get(tree.parent[parent], 0) + worth / 2
    if not points:
        return ""
    best = max(points, key=lambda node: (points[node], -node))
    whole = next((node for node in tree.above(best) if tree.tag[node] in ("article", "main")), 0)
    kept = {whole or best}
    if best:
        beside, teasers = tree.parent[whole or best], _teasers(tree)
        kept |= {
            k for k in range(1, len(tree.tag))
            if tree.parent[k] == beside and (points.get(k, 0) > points[best] * _SIBLING_SHARE or tree.tag[k] in ("p", *_HEADINGS) or points.get(k, 0) > 0 and k not in teasers)
        }
    lists: dict[int, list[float]] = {}
    for node, text, linked in tree.blocks:
        if tree.tag[node] == "li":
            total = lists.setdefault(tree.parent[node], [0.0, 0.0])
            total[0] += len(text)
            total[1] += len(text) * linked
    menus = {node for node, (size, links) in lists.items() if links > _MAX_LINKED * size and not (whole and whole in tree.above(node))}
    return "\n".join(text for node, text, _ in tree.blocks if (0 in kept or kept.intersection(tree.above(node))) and not menus.intersection(tree.above(node)))


def extract(pages: DataFrame) -> DataFrame:
    """Main text of every page (page_id, url, html): page_id, url, text, n_chars.

    Returns one row per row. A null or empty page, or one without an article,
    gives an empty text. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "html"):
                texts = [main_text(html or "") for html in block.column("html").to_pylist()]
                columns = [block.column("page_id"), block.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract(spark.read.parquet(table_path(data_dir, "pages")))
