"""The main text of web pages, by their differences from neighbouring pages.

Pages of a host are put in order of their URL path and each is compared with the one before it.
Lines that both have in the same order (their longest common subsequence) come from the site and
are deleted. Two kinds of pages need more than that: a menu or advert that changes from page to page
is no shared line, and a reposted article is. So what a page itself declares decides first: elements
that can't hold the article are dropped, and where a page marks its article, exactly that is kept.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.compression import compress, decompress
from candela.llm.ordering import with_previous

# Elements whose contents are no text of the page.
_HIDDEN = {"script", "style", "template", "noscript", "svg", "iframe", "head", "title", "textarea", "select", "object", "canvas"}
# Elements that hold menus, headers, forms and side matter.
_SIDE = {"nav", "footer", "aside", "form", "button", "dialog"}
# Words in a class, id or role that mark the same by name.
_SIDE_WORDS = (
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|sidebar|side-?bar|menu|nav\w*|breadcrumbs?|footer|cookies?|consent|notice|newsletter|"
    r"subscribe|social|share|sharing|related|comments?|replies|disqus|popup|modal|complementary|contentinfo|search)")
_SIDE_NAMES = re.compile(rf"(?:^|[\s_-]){_SIDE_WORDS}(?:$|[\s_-])", re.I)
_SIDE_ID = re.compile(_SIDE_WORDS, re.I)
# Side matter whose articles are never the page's own: teasers and comments are often marked as articles.
_OTHERS = {"nav", "footer", "aside", "button", "dialog"}
_OTHERS_NAMES = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|related|comments?|replies|disqus|popup|modal)(?:$|[\s_-])", re.I)
_MAIN = {"article", "main"}
# Elements inside a line of text; all others begin a new one.
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q",
           "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements whose end tag may be left out, and the elements that then end them by beginning.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr", "tbody", "tfoot"},
             "th": {"td", "th", "tr", "tbody", "tfoot"}, "option": {"option", "optgroup"}}
# Inside these, the elements above are items of their own.
_LISTS = {"ul", "ol", "menu", "dl", "table", "select"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

_MARKUP = re.compile(r"""<!--.*?(?:-->|$)|<(script|style|textarea|title)\b(?:"[^"]*"|'[^']*'|[^'">])*>.*?(?:</\1\s*>|$)|"""
                     r"""<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|<[!?][^>]*>""", re.S | re.I)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


class _Dropped:
    """A dropped element around the current place; ``own`` tells whether an article in it can be the page's."""

    def __init__(self, name: str, own: bool):
        self.name, self.own, self.open = name, own, Counter()

    def ends_at(self, name: str, closing: bool) -> bool:
        """Whether a tag of another element ends this one because its own end tag was left out."""
        if name in _INLINE or name in _HIDDEN or self.name not in _ENDED_BY and self.name != "p":
            return False
        if closing:
            return name != self.name and not self.open[name]
        return self.name == "p" or name in _ENDED_BY[self.name] and not any(self.open[x] for x in _LISTS)


def _side_by_name(name: str, attributes: str, main: bool) -> bool:
    """Whether class, id or role say that an element is side matter.

    Inside a marked article a heading is text whatever its name, and an id must be such a word as a whole:
    ids there name sections to link to.
    """
    if name == "body" or main and name in _HEADINGS:
        return False
    return any((_SIDE_ID.fullmatch if main and kind.lower() == "id" else _SIDE_NAMES.search)(value.strip("\"'")) for kind, value in _NAMES.findall(attributes))


def page_lines(page: str) -> list[tuple[str, str]]:
    """The text lines of a page outside its side matter, each with a mark.

    The mark is ``+`` in the marked article, ``?`` in an article inside an element that looks like side
    matter but may hold the whole page, such as a form, and ``-`` elsewhere. Text of an element that is
    never closed ends where HTML ends it, or with the page. White space within a line is one space.
    """
    lines, words, main, at = [], [], 0, 0
    side, around = [], []

    def finish() -> None:
        text = " ".join(html.unescape("".join(words)).split())
        if text:
            lines.append((text, "?" if around else "+" if main else "-"))
        words.clear()

    for m in _MARKUP.finditer(page):
        if not side:
            words.append(page[at:m.start()])
        at = m.end()
        closing, name, attributes = m[2], (m[3] or "").lower(), m[4] or ""
        if not name:
            continue
        while side and side[-1].ends_at(name, bool(closing)):
            side.pop()
        if side and name in _MAIN and not closing and not main and all(x.own for x in side):
            side, around = [], side
        if not side:
            if name not in _INLINE:
                finish()
            if name in _MAIN:
                main = max(0, main + (-1 if closing else 1))
                if not main and around:
                    side, around = around, []
                continue
        if name in _VOID or attributes.endswith("/"):
            continue
        if not closing and name not in _MAIN and (name in _HIDDEN or name in _SIDE or name == "header" and not main or _side_by_name(name, attributes, bool(main))):
            if not side:
                finish()
            others = any(_OTHERS_NAMES.search(value.strip("\"'")) for _, value in _NAMES.findall(attributes))
            side.append(_Dropped(name, name not in _HIDDEN and name not in _OTHERS and not others))
        elif side and not closing:
            side[-1].open[name] += 1
        elif side:
            # The end tag belongs to the nearest element of its name; what is still open inside ends with it.
            i = next((i for i in reversed(range(len(side))) if side[i].open[name] or side[i].name == name), None)
            if i is not None and side[i].open[name]:
                side[i].open[name] -= 1
                del side[i + 1:]
            elif i is not None:
                del side[i:]
    if not side:
        words.append(page[at:])
    finish()
    return lines


def shared_lines(lines: list[str], others: list[str]) -> set[int]:
    """The lines (by index) of a longest common subsequence with ``others``."""
    places: dict[str, list[int]] = {}
    for j, line in enumerate(others):
        places.setdefault(line, []).append(j)
    ends, tails, back = [], [], {}
    for i, line in enumerate(lines):
        for j in reversed(places.get(line, ())):
            k = bisect_left(ends, j)
            back[i, j] = tails[k - 1] if k else None
            ends[k:k + 1], tails[k:k + 1] = [j], [(i, j)]
    found, step = set(), tails[-1] if tails else None
    while step:
        found.add(step[0])
        step = back[step]
    return found


def main_text(lines: list[tuple[str, str]], others: list[tuple[str, str]]) -> str:
    """What remains of a page's lines: its marked article, else what its neighbour doesn't share.

    An article inside seeming side matter counts if no other is marked and it is longer than the text outside.
    """
    marked, inside, rest = ([text for text, mark in lines if mark == m] for m in "+?-")
    if marked or sum(map(len, inside)) > sum(map(len, rest)):
        return " ".join(marked or inside)
    shared = shared_lines(rest, [text for text, mark in others if mark != "?"])
    return " ".join(text for i, text in enumerate(rest) if i not in shared)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    ``text`` is empty where nothing remains, also for null html. The first page of a host, and a page
    without a URL, is compared with none. Pages of equal path are ordered by ``page_id``.
    """
    # One line of text each, after a mark for the article: compressed, they make the shuffle smaller than the pages.
    @F.arrow_udf("string")
    def lines(pages_: pa.Array) -> pa.Array:
        return pa.array(["\n".join(mark + text for text, mark in page_lines(p or "")) for p in pages_.to_pylist()], pa.string())

    def split(joined: str | None) -> list[tuple[str, str]]:
        return [(line[1:], line[0]) for line in joined.split("\n")] if joined else []

    @F.arrow_udf("string")
    def remaining(own: pa.Array, others: pa.Array) -> pa.Array:
        return pa.array([main_text(split(a), split(b)) for a, b in zip(own.to_pylist(), others.to_pylist())], pa.string())

    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1))
    path = F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://[^/?#]*([^?#]*)", 1)
    placed = pages.select("page_id", "url", F.coalesce(host, F.lit("")).alias("host"), compress(lines("html")).alias("lines"),
                          F.concat_ws("\t", host, path, F.lpad(F.col("page_id").cast("string"), 20, "0")).alias("place"))
    pairs = with_previous(placed, "place", ["host", "lines"])
    near = F.when((F.col("host") == F.col("previous.host")) & (F.col("host") != ""), F.col("previous.lines"))
    return (pairs.select("page_id", "url", remaining(decompress(F.col("lines")), decompress(near)).alias("text"))
            .withColumn("n_chars", F.length("text").cast("bigint")))
