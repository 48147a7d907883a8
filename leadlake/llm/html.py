"""Extract the main text of web pages with boosted trees over the elements of a page.

Each block element gets features of its own, its subtree, its siblings and its parent. The trees
say how likely it belongs to the article. An element is either dropped with all that it
holds, or kept and its children decided one by one; of all such choices the most likely is taken.
"""

from __future__ import annotations

import html as references
import random
import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.llm.batches import map_texts
from leadlake.llm.boosting import BoostedTrees

#: Pages that the trees learn from, besides made-up ones, and how many of those.
PAGES, MADE_UP = 400, 300

#: A comment, a declaration, a tag with its attributes, text, or a lone <. In a tag, a quote opens a value only right after =.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)"""
                    r"""((?:[\s/]*=)?+(?:[^>=]++|=\s*(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*)|=)*+)>|[^<]+|<""", re.S)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_PARTS = re.compile(r"[a-z]+")
#: The end of the attributes of a tag that closes itself; a slash in a value without quotes doesn't.
_CLOSED = re.compile(r"""(?<![^\s"'])/\Z""")

#: Elements whose content is never text of the page and has no elements: all up to their end tag, or to the end of the page.
RAW = {"script", "style", "noscript", "textarea", "title", "iframe"}
#: Elements that begin a visible block again if a hidden element has no end tag.
BLOCKS = {"p", "div", "ul", "ol", "dl", "table", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "article", "main", "section", "nav",
          "header", "footer", "aside", "form"}
#: Other elements whose content is never text of the page, and the start tags that end them. A template without an end tag has all the rest.
HIDDEN = {"template": set(), "button": {"button"}, "select": {"select", "input", "textarea"}, "option": {"option", "optgroup"}, "svg": BLOCKS}
#: Elements that have no content.
VOID = {"br", "hr", "img", "input", "meta", "link", "area", "base", "col", "embed", "source", "track", "wbr"}
#: Elements inside a line of text; all others begin a new block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
#: Elements that the next one of the same group ends.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

#: Element names and words in class, id and role that speak for or against main text.
FOR = {"article", "main", "content", "post", "entry", "story", "body", "text"}
AGAINST = {"nav", "menu", "navigation", "header", "banner", "footer", "aside", "sidebar", "side", "notice", "cookie", "consent", "alert",
           "ad", "ads", "advert", "advertisement", "promo", "sponsor", "form", "search", "login", "subscribe", "newsletter", "comment",
           "comments", "respond", "discussion", "share", "social", "related", "breadcrumb", "breadcrumbs", "pagination", "widget", "popup"}


class Element:
    """A block element and what it holds."""

    __slots__ = ("tag", "parent", "names", "depth", "children", "chars", "linked", "marks", "tags", "own")

    def __init__(self, tag: str, parent: Element | None, attributes: str = ""):
        self.tag, self.parent, self.children = tag, parent, []
        found = _NAMES.findall(attributes) if attributes else ()
        self.names = {tag, *(w for f in found for w in _PARTS.findall(f.lower()))}
        self.depth = parent.depth + 1 if parent else 0
        self.chars = self.linked = self.marks = self.tags = self.own = 0
        if parent:
            parent.children.append(self)


def _after_raw(page: str, at: int, tag: str) -> int:
    """Where the raw text that begins at ``at`` ends."""
    close = re.compile(f"</{tag}[^>]*>", re.I).search(page, at)
    return close.end() if close else len(page)


def _after_hidden(page: str, start: re.Match, outside: Element) -> int:
    """Where a hidden element ends: after its end tag; without one, before the first visible block or what else ends it."""
    hidden, at = start[2].lower(), start.end()
    if hidden == "svg" and _CLOSED.search(start[3]):
        return at
    inside, above, block = [], None, None
    while at < len(page):
        m = _TOKEN.match(page, at)
        tag = (m[2] or "").lower()
        if m[1]:
            if tag in inside:
                while inside.pop() != tag:
                    pass
            elif tag == hidden:
                return m.end()
            elif hidden != "template":
                if above is None:
                    above, up = set(), outside
                    while up:
                        above.add(up.tag)
                        up = up.parent
                if tag in above:
                    break
        elif tag:
            if tag in HIDDEN[hidden] and not {"foreignobject", "template"} & set(inside):
                break
            if tag in BLOCKS and block is None and hidden != "template":
                block = at
            if not ((tag == "svg" or "svg" in (hidden, *inside)) and _CLOSED.search(m[3])):
                if tag in RAW:
                    at = _after_raw(page, m.end(), tag)
                    continue
                if tag not in VOID:
                    inside.append(tag)
        at = m.end()
    return at if block is None else block


def parse(page: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """The block elements of a page, parents first, and its blocks of text with their element."""
    root = here = Element("html", None)
    elements, number, blocks, text, link, at = [root], {id(root): 0}, [], [], 0, 0

    def end_block():
        joined = " ".join("".join(text).split())
        if joined:
            blocks.append((number[id(here)], joined))
            here.own += len(joined)
        text.clear()

    while at < len(page):
        m = _TOKEN.match(page, at)
        at, tag = m.end(), m[2]
        if tag is None:
            if m[0][:2] not in ("<!", "<?"):
                part = references.unescape(m[0])
                text.append(part)
                here.linked += len(part.strip()) if link else 0
                here.marks += sum(map(part.count, ".,;:!?"))
            continue
        tag = tag.lower()
        here.tags += 1
        if m[1]:
            if tag == "a":
                link = 0
            elif tag not in INLINE:
                up = here
                while up.parent and up.tag != tag:
                    up = up.parent
                if up.tag == tag and up.parent:
                    end_block()
                    here, link = up.parent, 0
        elif tag in RAW:
            at = _after_raw(page, at, tag)
        elif tag in HIDDEN:
            at = _after_hidden(page, m, here)
        elif tag in VOID:
            text.append(" ")
            if tag == "hr":
                end_block()
        elif tag == "a":
            link = 1
        elif tag not in INLINE:
            end_block()
            link = 0
            ends, up = CLOSES.get(tag, ()), here
            while up.parent and up.tag not in ("ul", "ol", "dl", "table") and up.tag not in ends and ends:
                up = up.parent
            if up.tag in ends:
                here = up.parent
            elif here.tag == "p":
                here = here.parent
            if tag != "html":
                here = Element(tag, here, m[3])
                number[id(here)] = len(elements)
                elements.append(here)
    end_block()
    for e in elements:
        e.chars += e.own
    for e in reversed(elements[1:]):
        for field in ("chars", "linked", "marks", "tags"):
            setattr(e.parent, field, getattr(e.parent, field) + getattr(e, field))
    return elements, blocks


def features(elements: list[Element]) -> np.ndarray:
    """A row of numbers for each element."""
    rows, whole, before = [], elements[0].chars + 1, 0
    inside: dict[int, tuple[int, int]] = {}
    for e in elements:
        parent = e.parent or e
        good, bad = len(e.names & FOR), len(e.names & AGAINST)
        above_good, above_bad = inside.get(id(parent), (0, 0))
        inside[id(e)] = (above_good + (good > 0), above_bad + (bad > 0))
        siblings = parent.children or [e]
        size = e.chars + 1
        rows.append((
            e.depth, good, bad, above_good, above_bad, e.tag in ("article", "main"), e.tag in ("p", "h1", "h2", "h3", "blockquote", "pre"),
            e.tag in ("ul", "ol", "li"), size, size / whole, size / (parent.chars + 1), e.linked / size, e.marks / size, e.tags / size,
            len(e.children), len(siblings), size * len(siblings) / (parent.chars + len(siblings)), before / whole, parent.linked / (parent.chars + 1)))
        before += e.own
    return np.array(rows, float)


def choose(elements: list[Element], odds: np.ndarray) -> np.ndarray:
    """Which elements to keep: the likeliest choice in which nothing is kept inside a dropped element."""
    number = {id(e): i for i, e in enumerate(elements)}
    keep, drop = -np.logaddexp(0, -odds), -np.logaddexp(0, odds)
    for i in range(len(elements) - 1, 0, -1):
        up = number[id(elements[i].parent)]
        keep[up] += max(keep[i], drop[i])
        drop[up] += drop[i]
    chosen = keep > drop
    chosen[0] = True
    for i, e in enumerate(elements[1:], 1):
        chosen[i] &= chosen[number[id(e.parent)]]
    return chosen


def main_text(page: str, trees: BoostedTrees) -> str:
    """The blocks of the article in page order, with an empty line between them."""
    elements, blocks = parse(page)
    chosen = choose(elements, trees.odds(features(elements)))
    return "\n\n".join(text for owner, text in blocks if chosen[owner])


def _labels(elements: list[Element]) -> list[int] | None:
    """What the markup itself says: 1 for the marked article and what holds it, 0 for the rest."""
    marked = [e for e in elements if e.names & {"article", "main"}]
    if not marked:
        return None
    holds, verdict = set(), {}
    for e in marked:
        while e:
            holds.add(id(e))
            e = e.parent
    for e in elements:
        within = e.parent is not None and verdict[id(e.parent)] == 2
        bad = bool(e.names & AGAINST)
        verdict[id(e)] = 2 if (within or e.names & {"article", "main"}) and not bad else 1 if id(e) in holds and not bad else 0
    return [int(verdict[id(e)] > 0) for e in elements]


def _made_up(pick: random.Random) -> tuple[str, list[tuple[str, bool]]]:
    """An invented page in a common layout, and its blocks with whether they are main text."""
    blocks: list[tuple[str, bool]] = []

    def words(n: int, good: bool) -> str:
        text = " ".join("".join(pick.choice("aeioulmnrst") for _ in range(pick.randrange(2, 9))) for _ in range(n)) + pick.choice(["", ".", "."])
        blocks.append((text, good))
        return text

    def extra(name: str) -> str:
        tag = name if name in ("nav", "header", "footer", "aside", "form") and pick.random() < 0.6 else "div"
        mark = f' {pick.choice(["class", "id"])}="{pick.choice(["", "site-", "main-"])}{name}"' if tag == "div" or pick.random() < 0.5 else ""
        if name in ("nav", "menu", "footer", "related", "breadcrumb"):
            inner = "<ul>" + "".join(f'<li><a href="/">{words(pick.randrange(1, 4), False)}</a></li>' for _ in range(pick.randrange(2, 8))) + "</ul>"
        else:
            inner = "".join(f"<p>{words(pick.randrange(2, 40), False)}</p>" for _ in range(pick.randrange(1, 5)))
        return f"<{tag}{mark}>{inner}</{tag}>"

    names = sorted(AGAINST - {"header", "banner"})
    top = "".join(extra(n) for n in ["header", *pick.sample(names, pick.randrange(4))])
    tag, mark = pick.choice([("article", ""), ("main", ""), ("div", ' class="post-content"'), ("div", ' id="content"'), ("div", ""), ("section", "")])
    article = f"<h1>{words(pick.randrange(2, 12), True)}</h1>"
    for _ in range(pick.randrange(1, 14)):
        article += f"<p>{words(pick.choice([1, 3, 12, 40, 90]), True)}</p>"
        if pick.random() < 0.08:
            article += extra(pick.choice(["ad", "share", "promo", "newsletter"]))
        if pick.random() < 0.08:
            article += "<ul>" + "".join(f"<li>{words(pick.randrange(2, 12), True)}</li>" for _ in range(3)) + "</ul>"
    end = "".join(extra(n) for n in [*pick.sample(names, pick.randrange(4)), "comments", "footer"])
    return f"<html><body>{top}<{tag}{mark}>{article}</{tag}>{end}</body></html>", blocks


def train(pages: DataFrame) -> BoostedTrees:
    """Learn from a bounded sample of pages that mark their article, and from made-up pages."""
    share = PAGES / max(1, pages.count())
    sample = pages.where(F.length("html") < 200_000).where(F.pmod(F.xxhash64("page_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows, labels = [], []
    for page in sorted(r.html for r in sample.select("html").collect()):
        elements, _ = parse(page)
        if found := _labels(elements):
            rows.append(features(elements))
            labels += found
    pick = random.Random(3)
    for _ in range(MADE_UP):
        page, truth = _made_up(pick)
        elements, blocks = parse(page)
        number = {id(e): i for i, e in enumerate(elements)}
        good = [0] * len(elements)
        for (owner, _), (_, main) in zip(blocks, truth):
            e = elements[owner]
            while main and e:
                good[number[id(e)]] = 1
                e = e.parent
        rows.append(features(elements))
        labels += good
    return BoostedTrees(np.concatenate(rows), np.array(labels))


def extract(pages: DataFrame, trees: BoostedTrees) -> DataFrame:
    """The main text of every page from its whole html, as page_id, url and ``text``.

    The text is empty for a page that is NULL or empty or has no article. Repeated rows give
    repeated results.
    """
    shared = pages.sparkSession.sparkContext.broadcast(trees)
    named = pages.select("page_id", "url", "html")
    return map_texts(named, "text string", lambda: lambda texts: [[main_text(t, shared.value) for t in texts]],
                     keep=("page_id", "url"), text="html")
