"""The main text of a web page, found by scoring its element tree.

Every paragraph gives points for its length and commas to the elements around it, fewer
the further out they are. An element's points are discounted by the share of its text
that is links. The best element is the article's container; what reads like text beside it, or beside the elements around it, is
kept with it. A name that only hints at page furniture lowers an element's
points, and its text is left out unless elements with that name hold most of the article.
Where such a name also has a word of its own, as in ``related-work``, only short texts and
links are left out.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that never hold article text.
_DROPPED = frozenset("script style noscript template head nav footer aside form button select option textarea iframe object svg canvas audio video dialog menu".split())
#: Classes, ids and roles of page furniture and reader comments; as a part of a longer name they are a hint.
_FURNITURE = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer disqus footer gdpr masthead menu modal nav navbar navigation "
    "logo newsletter notice notification pagination pager popup promo promotion related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar complementary contentinfo".split()
)
#: Words in names that tell where something is or how it is laid out, not what it is about.
_LAYOUT = frozenset(
    "area article articles bar block body bottom box button buttons center column container content form group header inner item items left link links list outer page panel post posts "
    "right row section slot text thread title top unit widget wrap wrapper zone".split()
)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Starts of names that tell what is beside an element or missing, not what it is.
_ABOUT_OTHERS = ("has-", "no-", "with-", "without-")
#: What is left of an element's points where its name is a hint.
_HINTED = 0.25
#: An open element that the next one of these ends.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
_SCOPES = frozenset("table ul ol dl article section div body html blockquote main".split())


class Element:
    """An element with its parts (texts and elements) in page order."""

    __slots__ = ("tag", "parent", "parts", "dropped", "points", "prose", "n_text", "n_link", "n_heading", "hint", "doubtful")

    def __init__(self, tag: str, parent: Element | None, dropped: bool = False, hint: str = "", doubtful: bool = False):
        self.tag, self.parent, self.dropped, self.hint, self.doubtful = tag, parent, dropped, hint, doubtful
        self.parts: list[Element | str] = []
        self.points, self.prose, self.n_text, self.n_link, self.n_heading = 0.0, 0.0, 0, 0, 0

    def unlinked(self) -> float:
        """The share of the text that isn't links."""
        return 1 - self.n_link / max(self.n_text, 1)

    def score(self) -> float:
        return self.points * self.unlinked()

    def reads(self) -> bool:
        """Long enough for a sentence or two, and mostly not links."""
        return self.n_text >= 80 and self.unlinked() > 0.75


class _Tree(HTMLParser):
    """Builds the tree, closing what a page leaves open; drops furniture on the way."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None)

    def handle_starttag(self, tag, attrs):
        if tag not in _INLINE:
            above = self.at
            while above.parent and above.tag not in _SCOPES:
                if above.tag == "p" or above.tag in _HEADINGS and tag in _HEADINGS or tag in _ENDED_BY.get(above.tag, ()):
                    self.at = above.parent
                    break
                above = above.parent
        if tag in ("html", "body") and not self.at.parent:
            return
        names = [n for k, v in attrs if v and k in ("class", "id", "role") and tag not in ("article", "main") for n in v.split()]
        furniture = tag in _DROPPED or any(n.lower() in _FURNITURE for n in names)
        parts = {n: {p.lower() for p in _NAME_PARTS.findall(n) if len(p) > 2 or p.lower() == "ad"} for n in names if not n.lower().startswith(_ABOUT_OTHERS)}
        telling = [n for n, p in parts.items() if p & _FURNITURE]
        hints = [n for n in telling if parts[n] <= _FURNITURE | _LAYOUT]
        hidden = any(k == "hidden" or k == "aria-hidden" and v == "true" or k == "style" and v and "display:none" in v.replace(" ", "").lower() for k, v in attrs)
        new = Element(tag, self.at, self.at.dropped or furniture or hidden or tag == "header" and not self._within("article", "main"), " ".join(hints), len(telling) > len(hints) and tag not in _HEADINGS)
        self.at.parts.append(new)
        if tag not in _VOID:
            self.at = new

    def _within(self, *tags: str) -> bool:
        at = self.at
        while at and at.tag not in tags:
            at = at.parent
        return at is not None

    def handle_endtag(self, tag):
        at = self.at
        while at.parent and at.tag != tag:
            if tag in _INLINE and at.tag not in _INLINE:
                return  # a stray end tag doesn't close the blocks around it
            at = at.parent
        if at.parent:
            self.at = at.parent

    def handle_data(self, data):
        if not self.at.dropped:
            self.at.parts.append(data)


def _blocks(element: Element) -> list[tuple[Element, str, int]]:
    """The element's text blocks in page order: the element around each, its text, its link characters."""
    found: list[tuple[Element, str, int]] = []
    open_: list[str] = []
    links = 0

    def close(owner: Element) -> None:
        nonlocal links
        if text := " ".join("".join(open_).split()):
            found.append((owner, text, min(links, len(text))))
        open_.clear()
        links = 0

    stack: list[tuple[Element, int, Element, bool]] = [(element, 0, element, False)]
    while stack:  # not recursive: pages may nest thousands deep
        at, i, owner, link = stack.pop()
        if i == len(at.parts):
            if at.tag not in _INLINE:
                close(at)
            continue
        stack.append((at, i + 1, owner, link))
        part = at.parts[i]
        if isinstance(part, str):
            open_.append(part)
            links += len(part) if link else 0
        elif part.tag == "br":
            open_.append(" ")
        elif not part.dropped:
            if part.tag not in _INLINE:
                close(owner)
                stack.append((part, 0, part, link))
            else:
                stack.append((part, 0, owner, link or part.tag == "a"))
    close(element)
    return found


def main_text(html: str | None) -> str:
    """The article's blocks, one to a line; empty where the page has no text.

    References are decoded and white space inside a block becomes one blank.
    """
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    blocks = _blocks(tree.root)
    scored = set()
    for owner, text, links in blocks:
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (len(text) >= 25)
        at = owner
        while at:
            at.n_text += len(text)
            at.n_link += links
            at.n_heading += len(text) * (owner.tag in _HEADINGS)
            at.prose += points * (owner.tag not in _HEADINGS)
            at = at.parent
        share, at = 1.0, owner if owner.tag in ("div", "section", "article", "main", "html", "body", "td") else owner.parent or owner
        while at:
            share *= _HINTED if at.hint else 1
            if owner.tag not in _HEADINGS:
                at.points += points * share
            scored.add(at)
            share, at = share / 2, at.parent
    if not scored:
        return ""
    best = max(scored, key=lambda e: (e.score(), -e.n_text))
    at = best
    while at:  # the page may name the container itself
        if at.tag in ("article", "main") and at.score() > 0:
            best = at
            if at.tag == "article":
                break
        at = at.parent
    if best.score() <= 0:
        best = next((e for e in scored if e.tag == "article"), tree.root)
    kept, path = {id(best)}, best
    while path.parent and path.tag not in ("article", "main"):
        followed = False  # by something that is kept
        for near in reversed(path.parent.parts):
            if isinstance(near, Element) and not near.dropped and near.n_text:
                prose = near.prose * near.unlinked() >= max(2, best.prose / 5)
                heading = near.n_heading == near.n_text and near.unlinked() > 0.75 and followed
                beside = path is best and near.tag == "p" and near.unlinked() > 0.75
                followed = near is path or prose or heading or beside
                if followed and near is not path:
                    kept.add(id(near))
        path = path.parent

    def within(owner: Element | None) -> bool:
        while owner and id(owner) not in kept:
            owner = owner.parent
        return owner is not None

    def hints(owner: Element | None) -> set[str]:
        found = set()
        while owner:
            found.add(owner.hint if not owner.doubtful or owner.reads() else "short")
            owner = owner.parent
        return found - {""}

    article = [(text, hints(owner)) for owner, text, _ in blocks if within(owner)]
    held = Counter()
    for text, named in article:
        held.update(dict.fromkeys(named, len(text)))
    most = sum(len(text) for text, _ in article) / 2
    return "\n".join(text for text, named in article if all(held[n] >= most for n in named))


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``row`` (all columns of the page) and ``text``, its main text, for every page.

    Null and empty pages, and pages without text, give an empty text.
    """
    def texts(batches):
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array([main_text(h.as_py()) for h in batch.column(1)], pa.string())], ["row", "text"])

    given = pages.select(F.struct(*(c for c in pages.columns if c != html_col)).alias("row"), F.col(html_col).alias("text"))
    return given.mapInArrow(texts, given.schema)
