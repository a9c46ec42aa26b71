"""The main text of web pages, found by scoring the tree of their elements.

Every paragraph earns points for its length and its commas. They go to the element
around it, half of them to the next one out and less to those beyond, and count for
less where much of an element's text is links. The element with the most points
holds the article. Its siblings come along if they score well too, since an
article can be cut in pieces.

Elements that are something else by name never take part: menus, page headers, footers,
sidebars, notices, adverts, forms, scripts, styles and reader comments.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br img".split())
PARAGRAPH = set("p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote figcaption caption summary address".split())
#: What a new element ends if it is still open, and where the search for it stops.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "a": {"a"}, "option": {"option"}}
DEEPEST = 512  # text nested deeper counts for the last element above, as in browsers
FENCES = set("html body div section article main aside nav header footer table ul ol dl td th form blockquote".split())

NOT_TEXT = set("script style template noscript iframe object svg canvas head title select textarea button datalist dialog".split())
NOT_ARTICLE = NOT_TEXT | set("nav aside footer form menu".split())
ROLES = set("navigation banner complementary contentinfo search dialog alert alertdialog form menu menubar toolbar".split())
#: Words that name such parts when a class or id begins or ends with one.
NAMES = set("""ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar aside nav navbar navigation menu
    breadcrumb breadcrumbs footer comment comments disqus respond cookie cookies consent gdpr notice alert newsletter subscribe signup login popup modal
    overlay share sharing social related recommended pagination pager toolbar widget""".split())
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def names_other_part(names: str, headers_too: bool) -> bool:
    """Whether one of the classes or ids says that an element isn't part of the article."""
    for name in names.split():
        words = [w.lower() for w in WORDS.findall(name)]
        if words and words[0] not in ("has", "with", "no") and any(w in NAMES or headers_too and w in ("header", "masthead") for w in (words[0], words[-1])):
            return True
    return False


class PageTree(HTMLParser):
    """The elements of a page, each after its parent, and its blocks of text in order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.left_out, self.in_article = [-1], ["#page"], [""], [False]
        self.open = [0]
        self.blocks: list[tuple[int, str, int]] = []  # element, text, length of its links
        self.words: list[str] = []
        self.link_length = 0
        self.links = [0]  # how many begin in each element
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        if self.words:
            text = " ".join("".join(self.words).split())
            if text:
                at = self.open[-1]
                while self.tags[at] in INLINE:
                    at = self.parents[at]
                self.blocks.append((at, text, min(self.link_length, len(text))))
            self.words, self.link_length = [], 0

    def _close_open(self, tags: set[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in tags:
                del self.open[depth:]
                return
            if tag in FENCES:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._end_block()
            self._close_open({"p"})
        if tag in CLOSES:
            self._close_open(CLOSES[tag])
        if tag == "br":
            self.words.append(" ")
        if tag in EMPTY or len(self.open) > DEEPEST and tag not in NOT_ARTICLE:
            return
        parent = self.open[-1]
        inside = self.in_article[parent]
        given = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "hidden", "aria-hidden", "style")}
        why = self.left_out[parent]
        if tag in ("article", "main") and why == "form":  # some pages are one large form
            why = ""
        if not why and tag not in ("html", "body"):
            if tag in NOT_ARTICLE or tag == "header" and not inside:
                why = tag
            elif given and ("hidden" in given or given.get("aria-hidden") == "true" or given.get("role", "").lower() in ROLES
                            or re.search(r"display\s*:\s*none", given.get("style", ""))
                            or tag != "main" and names_other_part(f"{given.get('class', '')} {given.get('id', '')}", not inside)):
                why = "name"
        self.open.append(len(self.tags))
        self.parents.append(parent)
        self.tags.append(tag)
        self.left_out.append(why)
        self.in_article.append(inside or tag in ("article", "main"))
        self.links.append(int(tag == "a"))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash at the end means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        for depth in range(len(self.open) - 1, 0, -1):
            here = self.tags[self.open[depth]]
            if here == tag:
                del self.open[depth:]
                return
            if here in FENCES and tag not in FENCES:
                return

    def handle_data(self, data: str) -> None:
        at = self.open[-1]
        if not self.left_out[at]:
            self.words.append(data)
            while self.tags[at] in INLINE:
                if self.tags[at] == "a":
                    self.link_length += len(data)
                    break
                at = self.parents[at]

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)  # HTML has no such sections: browsers skip up to the next ">"


def _kept_elements(tree: PageTree) -> set[int]:
    """The best container and those of its siblings that belong to it."""
    n = len(tree.tags)
    points, length, linked, links = [0.0] * n, [0] * n, [0] * n, tree.links[:]
    for element, text, link_length in tree.blocks:
        length[element] += len(text)
        linked[element] += link_length
        earned = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - link_length / len(text))
        at = tree.parents[element] if tree.tags[element] in PARAGRAPH else element
        for level in range(6):
            if at < 0:
                break
            points[at] += earned / (1, 2, 6, 9, 12, 15)[level]
            at = tree.parents[at]
    for at in range(n - 1, 0, -1):  # children come after their parents
        length[tree.parents[at]] += length[at]
        linked[tree.parents[at]] += linked[at]
        links[tree.parents[at]] += links[at]
    density = [a / b if b else 0.0 for a, b in zip(linked, length)]
    score = [p * (1 - d) for p, d in zip(points, density)]
    best = max(range(n), key=score.__getitem__)
    at = best
    while at > 0 and tree.tags[at] not in ("article", "main"):
        at = tree.parents[at]
    best = at if at > 0 else best
    kept = {best}
    if best > 0:
        for at in range(1, n):
            if tree.parents[at] != tree.parents[best] or at == best or not length[at]:
                continue
            if tree.tags[best] in ("article", "main"):
                belongs = tree.tags[at] == tree.tags[best] and score[at] >= score[best] / 5
            else:
                belongs = score[at] >= score[best] / 5 or tree.tags[at] == "h1" or tree.tags[at] in PARAGRAPH and density[at] < 0.25
            if belongs:
                kept.add(at)
    # Lists of links are menus, whatever they are called.
    menus = {at for at in range(1, n) if tree.tags[at] in ("ul", "ol", "div", "table", "section") and links[at] > 2 and density[at] > 0.7}
    inside = [False] * n
    for at in range(n):
        inside[at] = at not in menus and (at in kept or at > 0 and inside[tree.parents[at]])
    return {at for at in range(n) if inside[at]}


def main_text(html: str | None) -> str:
    """The article of a page, one block to a line; empty if there is none."""
    if not html:
        return ""
    tree = PageTree(html)
    if not tree.blocks:
        return ""
    kept = _kept_elements(tree)
    return "\n".join(text for element, text, _ in tree.blocks if element in kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the main text of ``html`` in the column ``text``, which replaces one of that name.

    White space within a block is one space. A null or empty page, and one without an
    article, has an empty text. Every row is taken by itself, repeated ones too.
    """
    @F.pandas_udf("string")
    def extracted(html: pd.Series) -> pd.Series:
        return html.map(main_text, na_action=None)

    return pages.withColumn("text", extracted(F.col("html")))
