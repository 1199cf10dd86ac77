"""The main text of web pages, without the templates of their sites.

Every element, in the article or outside, is hashed with all that is in it. Spark
counts on how many different pages of a host each such subtree stands, and those
found on a large share of them are the site's template and are cut out. Elements
that name themselves as navigation, adverts, comments or the like go too, unless
they hold the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmatch.session import stage
from civicmatch.sources.tables import read_table

_START = re.compile("<(?=[a-zA-Z/!?])")
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>|<[!?/][^>]*+>""", re.S)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_SIDE = re.compile(r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|sidebar|"
                   r"comments?|respond|share|social|related|newsletter|subscribe|menu|nav\w*|breadcrumbs?|footer|popup|modal)(?![a-z])", re.I)
_RAW = frozenset(("script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "select"))
_BOXES = frozenset(("article", "main", "nav", "header", "footer", "aside", "form", "div", "section", "ul", "ol", "dl", "table", "figure", "dialog", "button", "menu"))
_INLINE = frozenset(("a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "s", "samp",
                     "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img"))
_EMPTY = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr", "html", "body"))
_NEXT = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th", "tr"), "th": ("td", "th", "tr"), "tr": ("tr",)}  # what ends them
_APART = frozenset(("nav", "footer", "aside", "form", "dialog", "button", "menu"))
_LINKS = frozenset(("nav", "footer", "button", "menu"))  # never the main text, unless an article is in them
_ARTICLE = ("article", "main")


class Page:
    """The text of a page by the boxes it stands in. Box 0 is the page, and a box comes before those inside it.

    Boxes are the elements that lay out a page, and any element that names itself
    as side matter. Each has a tag (`tags`), a side name or none (`named`), the
    number of the box round it (`outer`), and its texts and inner boxes in order
    (`parts`). Reading takes time in line with the length of the page.
    """

    def __init__(self, html: str):
        self.tags, self.named, self.outer, self.parts, self.headed = ["page"], [False], [0], [[]], []
        self.texts: list[tuple[int, str]] = []
        at, inside, opened = 0, [0], Counter()
        while True:
            start = _START.search(html, at)
            tag = _TAG.match(html, start.start()) if start else None
            self._add(inside[-1], html[at:tag.start() if tag else len(html)])
            if not tag:  # a tag that never ends is text
                break
            at, name, closing = tag.end(), (tag[2] or "").lower(), tag[1]
            if not name:
                continue
            if name not in _INLINE:
                self._add(inside[-1], " ")
            if name in _RAW and not closing:
                end = re.compile(f"</{re.escape(name)}(?![a-z])", re.I).search(html, at)
                at = html.find(">", end.end()) + 1 if end else 0
                at = at or len(html)
            elif closing:
                while opened[name]:
                    last = self.tags[inside.pop()]
                    opened[last] -= 1
                    if last == name:
                        break
            else:
                while self.tags[inside[-1]] == "p" and name not in _INLINE or name in _NEXT.get(self.tags[inside[-1]], ()):
                    opened[self.tags[inside.pop()]] -= 1
                if name == "h1":
                    self.headed.append(inside[-1])
                side = bool(tag[3]) and name not in _EMPTY and any(map(_SIDE.search, _NAMES.findall(tag[3])))
                if name in _BOXES or side or opened[name]:
                    self.parts[inside[-1]].append(len(self.tags))
                    self.outer.append(inside[-1])
                    self.tags.append(name)
                    self.named.append(side)
                    self.parts.append([f"<{name} {tag[3]}>"])
                    inside.append(len(self.tags) - 1)
                    opened[name] += 1
        self.whole = [b for b, name in enumerate(self.tags) if name == "main" or name == "article" and not self.named[b]]

    def _add(self, box: int, text: str) -> None:
        self.texts.append((box, text))
        self.parts[box].append(text)

    def subtrees(self) -> dict[int, int]:
        """Hashes of all boxes but the page, its longest article and what holds that, by the number of the box.

        A box is hashed over its tag, its texts and the hashes of the boxes inside.
        """
        sizes = self._sizes([False] * len(self.tags))
        outer = {self.outer[b] for b in self._around(self.whole)}
        held = self._around([max((b for b in self.whole if b not in outer), key=sizes.__getitem__)]) if self.whole else {0}
        hashes = [0] * len(self.tags)
        for b in range(len(hashes) - 1, 0, -1):
            inner = "".join(p if isinstance(p, str) else f"<{hashes[p]}>" for p in self.parts[b])
            hashes[b] = xxhash.xxh64_intdigest(" ".join(inner.split()).encode("utf-8", "replace")) - (1 << 63)
        return {b: h for b, h in enumerate(hashes) if b not in held}

    def text(self, template: set[int]) -> str:
        """Text of the article, or of the page where no article is marked, without template and side matter.

        Side matter inside an article goes, however long it is. What stands round
        the article is no side matter, whatever its tag or name.
        """
        hashes = self.subtrees() if template else {}
        around = self._around(self.whole)
        gone, aside = [False], [False]
        for b, name in enumerate(self.tags[1:], 1):
            gone.append(gone[self.outer[b]] or hashes.get(b) in template or name in _LINKS and b not in around)
            aside.append(aside[self.outer[b]] or name not in _ARTICLE and (name in _APART or self.named[b]))
        sizes = self._sizes(gone)
        article = max(self.whole, key=sizes.__getitem__, default=0)
        if aside[article] and sizes[article] <= self._sizes([g or a for g, a in zip(gone, aside)])[0]:
            article = 0  # a teaser beside a longer text
        keep = self._in_article(article, gone) if article else self._in_page(gone)
        return " ".join(unescape("".join(t for b, t in self.texts if keep[b])).split())

    def _in_article(self, article: int, gone: list[bool]) -> list[bool]:
        """Marks the boxes of an article; one inside another `article` element may be a reader's comment."""
        keep, nested = [False], [False]
        for b, name in enumerate(self.tags[1:], 1):
            outer = self.outer[b]
            nested.append(nested[outer] or keep[outer] and self.tags[outer] == "article")
            side = name in _APART or self.named[b] if name not in _ARTICLE else self.named[b] and nested[b]
            keep.append(b == article or keep[outer] and not gone[b] and not side)
        return keep

    def _in_page(self, gone: list[bool]) -> list[bool]:
        """Marks the boxes that hold the main text of a page without an article.

        Boxes with side matter cut the page into regions. The text is that of the
        page itself or of a region with a main heading, whichever is longest. If
        these are empty, side matter is all round the text, and the way leads into
        the longest region until one has text of its own.
        """
        region = [0]
        for b, name in enumerate(self.tags[1:], 1):
            region.append(b if name in _APART or name == "header" or self.named[b] else region[self.outer[b]])
        own, total = [0] * len(region), self._sizes(gone)
        for b, text in self.texts:
            if not gone[b]:
                own[region[b]] += len(text.strip())
        headed = {0}
        for b in self.headed:
            b = region[b]
            while self.tags[b] == "header":
                b = region[self.outer[b]]
            headed.add(b)
        inner: dict[int, list[int]] = {}
        for b in range(1, len(region)):
            if region[b] == b and total[b]:
                inner.setdefault(region[self.outer[b]], []).append(b)
        best = max(sorted(headed), key=own.__getitem__)
        while not own[best] and best in inner:
            best = max(inner[best], key=total.__getitem__)
        return [r == best and not g for r, g in zip(region, gone)]

    def _around(self, boxes: list[int]) -> set[int]:
        """The given boxes and all that hold one of them."""
        found = {0}
        for b in boxes:
            while b not in found:
                found.add(b)
                b = self.outer[b]
        return found

    def _sizes(self, without: list[bool]) -> list[int]:
        """Length of the text in each box, leaving out the text that stands directly in the marked ones."""
        sizes = [0] * len(self.tags)
        for b, text in self.texts:
            if not without[b]:
                sizes[b] += len(text.strip())
        for b in range(len(sizes) - 1, 0, -1):
            sizes[self.outer[b]] += sizes[b]
        return sizes


def main_texts(pages: DataFrame, share: float = 0.3, min_pages: int = 3) -> DataFrame:
    """page_id, url, text and n_chars of every page; a subtree on a `share` of the pages of a host is template.

    Pages of a host with the same text count once, so that a page is not taken
    for template because it was copied. On fewer than `min_pages` pages, template
    can't be told from a passage that a page shares with an overview of the site.
    Without an URL, pages count as one host. NULL counts as an empty page, and
    repeated rows stay.
    """

    def subtrees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for i, host, html in zip(batch.page_id, batch.host, batch.html):
                page = Page(html or "")
                same = xxhash.xxh64_intdigest(page.text(set()).encode()) - (1 << 63)
                found += [(i, host, same, s) for s in {0, *page.subtrees().values()}]  # 0 stands for the page
            yield pd.DataFrame(found, columns=["page_id", "host", "same", "subtree"])

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [Page(html or "").text(set() if cut is None else set(cut)) for html, cut in zip(batch.html, batch.cut)]
            yield pd.DataFrame({"page_id": batch.page_id, "url": batch.url, "text": found, "n_chars": [len(t) for t in found]})

    host = F.coalesce(F.lower(F.regexp_extract("url", "^[a-zA-Z]+://(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit("")).alias("host")
    known = stage(pages.where("page_id IS NOT NULL").select("page_id", host, "html").mapInPandas(
        subtrees, "page_id long, host string, same long, subtree long"), "page_texts", "subtrees")
    counts = known.groupBy("host", "subtree").agg(F.count_distinct("same").alias("pages")).where(F.col("pages") >= min_pages)
    hosts = counts.where("subtree = 0").select("host", F.col("pages").alias("all_pages"))
    often = counts.where("subtree <> 0").join(hosts, "host").where(F.col("pages") >= share * F.col("all_pages"))
    cut = known.join(often, ["host", "subtree"]).groupBy("page_id").agg(F.collect_set("subtree").alias("cut"))
    return pages.select("page_id", "url", "html").join(cut, "page_id", "left").mapInPandas(
        texts, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_texts(read_table(spark, data_dir, "pages"))
