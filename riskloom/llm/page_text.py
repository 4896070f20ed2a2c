"""Main text of web pages, found by agreement among the pages of a host.

Every page scores its containers by the text they hold outside links and climbs
from the best one to the article around it. Pages of one host vote on the
generalised path (tags and classes, digits removed) of that container, and all
its pages are then read along the winning path.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import map_texts, saved, text_bytes

MARKUP = re.compile(r"<!--|<([/!?]?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>|<[a-zA-Z/!?][^>]*(?:>|$)")
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var"}
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}
DROPPED = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "svg", "template", "object", "canvas", "head", "menu"}
DROPPED_NAMES = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "disqus", "footer", "gdpr", "header", "masthead", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "notices", "pagination", "popup", "promo", "promotion", "related", "replies", "respond", "share",
    "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
PLACES = {
    "area", "bar", "block", "bottom", "box", "button", "buttons", "container", "global", "inner", "left", "link", "links", "list", "main",
    "outer", "page", "post", "primary", "right", "secondary", "section", "site", "slot", "top", "wrap", "wrapper"}
WHOLE = {"html", "body", "main", "article"}
WITHOUT_TEXT = {"button", "select", "svg", "template", "object", "canvas", "head"}
ROOT = "body"  # path of everything outside a container
CLOSED_BY_BLOCK = {"p"}
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
            "option": {"option"}}


@lru_cache(maxsize=4096)
def _label(tag: str, names: str) -> str:
    """Tag and classes without digits, so that numbered articles share a path."""
    return ".".join([tag, *sorted(re.sub(r"\d+", "#", names.lower()).split())])


@lru_cache(maxsize=4096)
def _is_dropped(tag: str, names: str, inside_article: bool) -> bool:
    if tag in WHOLE:
        return False
    if tag == "header" and inside_article:
        return False
    if tag in DROPPED:
        return True
    listed = DROPPED_NAMES - {"header"} if inside_article else DROPPED_NAMES
    parts = (set(re.findall(r"[a-z]+", name)) for name in names.lower().split())
    return any(words & listed and words <= listed | PLACES for words in parts)


class _Element:
    """An open or closed container of a page; ``text`` is what it holds outside links."""

    __slots__ = ("tag", "path", "above", "dropped", "text", "has_main")

    def __init__(self, tag: str, path: str, above: _Element | None, dropped: bool):
        self.tag, self.path, self.above, self.dropped = tag, path, above, dropped
        self.text, self.has_main = 0, False

    def around(self) -> Iterator[_Element]:
        """The element and all that hold it, from the inside out."""
        at = self
        while at:
            yield at
            at = at.above


def _spare_main_text(elements: list[_Element], total: int) -> None:
    """Keep what holds a main element; where nothing else has text outside links, keep what holds the text.

    An article inside a dropped container saves it only if the page has no
    article or main element elsewhere, so comments, notices and forms stay out
    however long they are. A menu or footer is kept for an article or main
    element only.
    """
    hidden = {id(e) for e in elements if any(outer.dropped for outer in e.around())}
    saving = [e for e in elements if e.tag == "main"]
    outermost = [e for e in elements if e.dropped and not (e.above and id(e.above) in hidden)]
    alone = sum(e.text for e in outermost) >= total
    if not saving and alone and all(id(e) in hidden for e in elements if e.tag == "article"):
        saving = [max(articles, key=lambda e: e.text)] if (articles := [e for e in elements if e.tag == "article"]) else []
    for element in saving:
        for outer in element.around():
            outer.has_main = True
    for element in elements:
        if element.dropped and element.tag not in WITHOUT_TEXT:
            only = alone and 2 * element.text > total and element.tag not in ("nav", "menu", "footer")
            element.dropped = not (element.has_main or only)


def text_blocks(html: str) -> Iterator[tuple[str, str, int]]:
    """Blocks of text outside menus, notices and the like: (container path, text, characters in links).

    White space inside a block is one space. Unclosed tags end with their
    parent; an unfinished tag at the end of the page is left out.
    """
    elements: list[_Element] = []
    blocks = list(_all_blocks(html, elements))
    total = 0
    for element, text, linked in blocks:
        size = max(0, len(text) - linked)
        total += size
        for outer in element.around() if element else ():
            outer.text += size
    if any(e.dropped for e in elements):
        _spare_main_text(elements, total)
    for element, text, linked in blocks:
        around = list(element.around()) if element else []
        if not any(e.dropped for e in around):
            yield next((e.path for e in around if e.tag not in CLOSED_BY_BLOCK), ROOT), text, linked


def _all_blocks(html: str, elements: list[_Element]) -> Iterator[tuple[_Element | None, str, int]]:
    """Every block with its innermost element; ``elements`` gets all elements in page order."""
    stack: list[_Element] = []
    parts: list[str] = []
    linked = in_link = article = at = 0

    def block() -> Iterator[tuple[_Element | None, str, int]]:
        nonlocal linked
        if parts and (text := " ".join(unescape("".join(parts)).split())):
            yield stack[-1] if stack else None, text, linked
        parts.clear()
        linked = 0

    def close(depth: int) -> None:
        nonlocal article
        article -= sum(e.tag in ("article", "main") for e in stack[depth:])
        del stack[depth:]

    while at < len(html):
        start = html.find("<", at)
        text = html[at:start] if start >= 0 else html[at:]
        if text:
            parts.append(text)
            linked += len(text) * in_link
        if start < 0:
            break
        if not (found := MARKUP.match(html, start)):  # a bare "<" is text
            at = start + 1
            parts.append("<")
            continue
        at = found.end()
        if found.group() == "<!--":
            end = html.find("-->", at)
            at = len(html) if end < 0 else end + 3
            continue
        mark, name, rest = found.groups()
        if name is None or mark in ("!", "?"):
            continue
        tag = name.lower()
        if tag in INLINE:
            if tag == "a":
                in_link = 0 if mark else 1
            continue
        if tag in RAW and not mark:
            end = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in VOID or tag in ("td", "th"):
            parts.append(" ")
            continue
        yield from block()
        in_link = 0
        if mark:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].tag == tag), None)
            if depth is not None:
                close(depth)
            continue
        while stack and (stack[-1].tag in CLOSED_BY_BLOCK or stack[-1].tag in SIBLINGS.get(tag, ())):
            close(len(stack) - 1)
        names = " ".join("".join(x[1:]) for x in NAMES.findall(rest)) if rest else ""
        above = stack[-1] if stack else None
        path = ROOT if tag in ("html", ROOT) else f"{above.path if above else ROOT}>{_label(tag, names)}"
        stack.append(_Element(tag, path, above, _is_dropped(tag, names, article > 0)))
        elements.append(stack[-1])
        article += tag in ("article", "main")
    yield from block()


def best_container(blocks: list[tuple[str, str, int]]) -> tuple[str, float]:
    """Path of the container with most text outside links; parents get half the score, and so on up."""
    scores: dict[str, float] = defaultdict(float)
    for path, text, linked in blocks:
        score = max(0, len(text) - 2 * linked)
        while path and score:
            scores[path] += score
            path, score = path.rpartition(">")[0], score / 2
    return max(((p, s) for p, s in scores.items()), key=lambda x: (x[1], x[0]), default=("", 0.0))


def main_container(blocks: list[tuple[str, str, int]]) -> str:
    """Path of the article or main element around the best container, else of its highest parent that adds mostly text outside links.

    A title or lead beside the longest part of a text belongs to it.
    """
    best, score = best_container(blocks)
    if not score:
        return ""
    steps = best.split(">")
    parents = [">".join(steps[:n]) for n in range(len(steps), 0, -1)]
    for wanted in ("article", "main"):
        for path in parents:
            if path.rpartition(">")[2].partition(".")[0] == wanted:
                return path
    chosen = best
    for path in parents[1:]:
        added = [(len(text), linked) for at, text, linked in blocks if _inside(at, path) and not _inside(at, chosen)]
        if sum(size - 2 * linked for size, linked in added) > 0:
            chosen = path
    return chosen


def _inside(at: str, path: str) -> bool:
    return at == path or at.startswith(f"{path}>")


def text_along(blocks: list[tuple[str, str, int]], path: str | None) -> str:
    """Blocks inside the container ``path``, or inside the page's own best one if it has no such container."""
    inside = lambda p: [text for at, text, _ in blocks if _inside(at, p)]
    return "\n\n".join((path and inside(path)) or inside(main_container(blocks)))


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages``: ``page_id``, ``url``, ``text``, ``n_chars``.

    Paths win by the number of pages that vote for them, then by name. Null
    html counts as empty and gives an empty text; pages without a host agree
    among themselves. Other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1)), F.lit(""))
    known = pages.select("page_id", "url", host.alias("host"), text_bytes("html"))

    def vote(row: dict) -> Iterator[tuple]:
        if path := main_container(list(text_blocks(row["html"].decode()))):
            yield row["host"], path

    votes = map_texts(known.select("host", "html"), vote, "host string, path string").groupBy("host", "path").count()
    winners = saved(votes.groupBy("host").agg(F.max(F.struct("count", "path")).alias("_best")).select("host", "_best.path"))

    def read(row: dict) -> Iterator[tuple]:
        text = text_along(list(text_blocks(row["html"].decode())), row["path"])
        yield row["page_id"], row["url"], text, len(text)

    return map_texts(known.join(winners, "host", "left"), read, "page_id long, url string, text string, n_chars long")
