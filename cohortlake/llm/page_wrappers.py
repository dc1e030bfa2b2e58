"""Main text of web pages by wrappers inferred per host.

Pages of one host come from few templates. A wrapper is a union-free regular
expression over the elements of a page: each element holds a sequence of
child elements that occur once, optionally or repeatedly, and text that is
fixed or a slot. It starts as the first page's own elements. Each further page
is aligned with it; a mismatch is resolved by making elements optional, folding
neighbours of one kind into a repeated group, or turning fixed text into a
slot. Wrappers of parts of a host's pages are aligned with each other in the
same way, so all pages count and no task needs them all.

The wrapper shows where a host keeps its article: where most text is, of which
text that is alike on several pages counts little. If no element marks the
article, what stands before and after it with the same text on all pages is
left out. All else in the article stays, whether other pages have it or not.
Pages may be nested to any depth.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from html import unescape
from itertools import pairwise

import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.sources.store import materialize

#: Elements that mark up a part of a block and don't end it.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data dfn del em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base col embed hr input link meta param source track".split())
#: Elements whose content is never part of an article.
ASIDE = frozenset(
    "head nav footer aside form menu dialog button select noscript template iframe object svg canvas audio video".split()
)
#: Words in a class, id or role that mark menus, notices, adverts, comments and the like.
ASIDE_NAMES = frozenset(
    "ad ads adv advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer login masthead menu modal nav navbar navigation newsletter notice notices pagination popup "
    "promo promoted promotion related share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Elements that are never an aside, whatever their class says.
_NEVER_ASIDE = frozenset(("html", "body", "main", "article"))
#: Asides that can turn out to hold the article, as they sometimes wrap a whole page.
_MAY_HOLD_ARTICLE = frozenset(
    "aside form dialog ad ads adv advert banner modal newsletter notice notices popup promo promoted promotion share "
    "sharing sidebar social sponsor sponsored subscribe widget".split()
)
#: Classes, ids and roles of the element with the article.
_MAIN_NAMES = frozenset(("main", "main-content"))
_ARTICLE = re.compile(r"(?:article|main)(?:\.|$)|[^.]+\.main$")
#: An opening tag in the list closes an open element of the same entry.
_CLOSES = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?>[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/a-z][^>]*(?:>|\Z)",
    re.S | re.I,
)
_NAMED = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements that are a part of an article, never the whole of it.
TEXT_BLOCKS = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split())
#: Those that belong to an article beside them even if all pages have them.
_ARTICLE_BLOCKS = TEXT_BLOCKS - {"dl", "li", "ol", "ul"}
#: How much less a text counts in the search for the article if it is alike on several pages.
FIXED_TEXT_SHARE = 0.1
#: Wrappers of one host that one task aligns in each round but the last.
ROUND = 32


def parse(html: str) -> list:
    """A page as nested elements ``[name, aside, children]``; a child is an element or the text of one block.

    A name is the tag with its first class that has no digits, so that pages of
    one template have the same names. ``aside`` is 0 for what can be part of an
    article, 1 for an aside that might yet hold the article, and 2 for any other.
    """
    root: list = ["", False, []]
    stack, text = [root], []
    opened: Counter[str] = Counter()

    def end_block() -> None:
        if text:
            if words := " ".join(unescape("".join(text)).split()):
                stack[-1][2].append(words)
            text.clear()

    def close(names: str, within: frozenset[str] = frozenset()) -> None:
        if not any(opened[name] for name in names.split()):
            return
        for at in range(len(stack) - 1, 0, -1):
            name = stack[at][0].partition(".")[0]
            if name in names.split():
                end_block()
                opened.subtract(e[0].partition(".")[0] for e in stack[at:])
                del stack[at:]
                return
            if name in within:
                return

    at = 0
    for token in _TOKEN.finditer(html):
        if token.start() > at:
            text.append(html[at : token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "br":
                text.append(" ")
            continue
        end_block()
        if token[2]:
            close(name)
            continue
        if stack[-1][0].partition(".")[0] == "p":
            close("p")
        if name in _CLOSES:
            close(_CLOSES[name], frozenset(("ul", "ol", "dl", "table", "select")))
        if name in VOID:
            continue
        element = [*_named(name, token[4]), []]
        stack[-1][2].append(element)
        stack.append(element)
        opened[name] += 1
    text.append(html[at:])
    end_block()
    _open_article(root)
    return root


def _named(tag: str, attributes: str) -> tuple[str, int]:
    """An element's name, and whether it is an aside."""
    found = [(k.lower(), (a or b or c).lower().split()) for k, a, b, c in _NAMED.findall(attributes)] if attributes else []
    words = {word for _, values in found for word in values}
    why = set() if tag in _NEVER_ASIDE else words & ASIDE_NAMES | {tag} & ASIDE
    aside = (1 if why <= _MAY_HOLD_ARTICLE else 2) if why else 0
    if tag in ("html", "body", "main", "p"):
        return tag, aside
    classes = (word for kind, values in found if kind == "class" for word in values if not re.search(r"\d", word))
    label = "main" if words & _MAIN_NAMES else next(classes, "")
    return f"{tag}.{label}" if label else tag, aside


def _survey(element: list, opened: int = 0) -> tuple[int, bool, list]:
    """The text length of an element without its asides, whether an article is in it, and the asides."""
    size, marked, asides = 0, False, []
    waiting = [(element, bool(_ARTICLE.match(element[0])))]
    while waiting:
        outer, within = waiting.pop()
        for child in outer[2]:
            if isinstance(child, str):
                size += len(child)
                marked |= within
            elif child[1] > opened:
                asides.append(child)
            else:
                waiting.append((child, within or bool(_ARTICLE.match(child[0]))))
    return size, marked, asides


def _open_article(page: list) -> None:
    """An aside that holds the page's article is none: one with all text, or with the only article and most text."""
    while True:
        size, marked, asides = _survey(page)
        held = [(*_survey(a, 1)[:2], a) for a in asides if a[1] == 1] if not marked else []
        held = [h for h in held if h[0] > size and (h[1] or not size)]
        if not held:
            return
        max(held, key=lambda h: (h[1], h[0]))[2][1] = 0


class Part:
    """An element of a wrapper, as ``n`` pages have it.

    ``same`` is a hash of all text in it if that is alike wherever it stands,
    ``own`` the length of the text right in it, and ``repeated`` says that a
    page can have several in a row. In a page's own wrapper, ``element`` is
    the page's element.
    """

    __slots__ = ("element", "kind", "n", "own", "parts", "repeated", "same")

    def __init__(self, kind: str, n: int = 1, own: int = 0, same: str = "", repeated: bool = False, element: list | None = None):
        self.kind, self.n, self.own, self.same, self.repeated, self.element = kind, n, own, same, repeated, element
        self.parts: list[Part] = []

    def in_order(self) -> list[tuple[int, Part]]:
        """This part and all within it, each with the place in the list of the one around it."""
        found, waiting = [], [(-1, self)]
        while waiting:
            around, part = waiting.pop()
            waiting += [(len(found), inner) for inner in reversed(part.parts)]
            found.append((around, part))
        return found

    def to_json(self) -> str:
        return json.dumps([[around, p.kind, p.n, p.own, p.same, p.repeated] for around, p in self.in_order()])

    @staticmethod
    def from_json(text: str) -> Part:
        parts: list[Part] = []
        for around, *values in json.loads(text):
            parts.append(Part(*values))
            if around >= 0:
                parts[around].parts.append(parts[-1])
        return parts[0]


#: What stands at one place of several wrappers: which of them has it, and the part.
Column = list[tuple[int, Part]]


def wrapper_of(page: list) -> Part:
    """The wrapper that fits one page: its elements without the asides."""
    whole = Part(page[0], element=page)
    waiting = [whole]
    while waiting:
        part = waiting.pop()
        part.parts = [Part(c[0], element=c) for c in part.element[2] if not isinstance(c, str) and not c[1]]
        waiting += part.parts
    for _, part in reversed(whole.in_order()):
        texts = [c for c in part.element[2] if isinstance(c, str)]
        part.own = sum(map(len, texts))
        if held := [*texts, *(p.same for p in part.parts if p.same)]:
            part.same = xxhash.xxh3_64_hexdigest("\n".join(held).encode("utf-8", "replace"))
    return whole


def aligned(one: Part, other: Part) -> Part:
    """The wrapper that fits all pages that either of two wrappers fits."""
    top: list[Part] = []
    waiting: list[tuple[Column, list[Part]]] = [([(0, one), (1, other)], top)]
    while waiting:
        column, place = waiting.pop()
        if len(column) == 1:
            place.append(column[0][1])
            continue
        pages: dict[int, int] = {}
        for side, part in column:
            pages[side] = max(part.n, pages.get(side, 0))
        same = {part.same for _, part in column}
        several = len(pages) < len(column) or any(part.repeated for _, part in column)
        own = sum(part.own for _, part in column)
        both = Part(column[0][1].kind, sum(pages.values()), own, same.pop() if len(same) == 1 else "", several)
        place.append(both)
        columns = reduce(_side_by_side, ([[(side, inner)] for inner in part.parts] for side, part in column))
        waiting += [(inner, both.parts) for inner in reversed(columns)]
    return top[0]


def _side_by_side(left: list[Column], right: list[Column]) -> list[Column]:
    """Join two sequences. Elements with the same text belong together; mismatches are resolved between them."""
    where = {(c[0][1].kind, c[0][1].same): at for at, c in enumerate(right) if c[0][1].same}
    joined: list[Column] = []
    i = j = 0
    for at, column in enumerate(left):
        other = where.get((column[0][1].kind, column[0][1].same), -1)
        if other >= j:
            joined += [*_resolved(left[i:at], right[j:other]), column + right[other]]
            i, j = at + 1, other + 1
    return joined + _resolved(left[i:], right[j:])


def _resolved(left: list[Column], right: list[Column]) -> list[Column]:
    """Pair elements of one kind from both ends. Between them, each kind becomes one optional or repeated element.

    Neighbours of a kind that is in the mismatch are folded into it.
    """
    one, other = ([column[0][1].kind for column in side] for side in (left, right))
    shorter, start, end = min(len(one), len(other)), 0, 0
    while start < shorter and one[start] == other[start]:
        start += 1
    while end < shorter - start and one[-1 - end] == other[-1 - end]:
        end += 1
    odd = {*one[start : len(one) - end], *other[start : len(other) - end]}
    while start and one[start - 1] in odd:
        start -= 1
    while end and one[-end] in odd:
        end -= 1
    folded: dict[str, Column] = {}
    for column in left[start : len(one) - end] + right[start : len(other) - end]:
        folded.setdefault(column[0][1].kind, []).extend(column)
    first = [a + b for a, b in zip(left[:start], right[:start], strict=True)]
    last = [a + b for a, b in zip(left[len(one) - end :], right[len(other) - end :], strict=True)]
    return [*first, *folded.values(), *last]


def _is_fixed(part: Part) -> bool:
    return part.n > 1 and part.same != ""


def article_path(wrapper: Part) -> tuple[list[Part], bool]:
    """The parts from a page's root to its article, and whether an ``article`` or ``main`` element marks it.

    Without such an element, the way follows the part with most text as long
    as that has most of the text. Fixed text counts little.
    """
    parts = wrapper.in_order()
    mass, depth = [0.0] * len(parts), [0] * len(parts)
    for at in range(len(parts) - 1, -1, -1):
        around, part = parts[at]
        mass[at] += part.own * (FIXED_TEXT_SHARE if _is_fixed(part) else 1)
        if around >= 0:
            mass[around] += mass[at]
    for at, (around, _) in enumerate(parts[1:], 1):
        depth[at] = depth[around] + 1
    marked = [at for at, (around, part) in enumerate(parts) if around >= 0 and _ARTICLE.match(part.kind)]
    if marked:
        most = max(mass[at] for at in marked)
        at = max((at for at in marked if 2 * mass[at] >= most), key=lambda at: ("article" in parts[at][1].kind, depth[at]))
        path = []
        while at >= 0:
            path.append(parts[at][1])
            at = parts[at][0]
        return path[::-1], True
    of_part = {id(part): mass[at] for at, (_, part) in enumerate(parts)}
    path = [wrapper]
    while path[-1].parts:
        best = max(path[-1].parts, key=lambda part: of_part[id(part)])
        # One page alone doesn't tell neighbours of one kind apart.
        alike = best.repeated or best.n == 1 and sum(part.kind == best.kind for part in path[-1].parts) > 1
        if alike or best.kind.partition(".")[0] in TEXT_BLOCKS or 2 * of_part[id(best)] <= of_part[id(path[-1])]:
            break
        path.append(best)
    return path, False


def _matches(around: Part, page: Part) -> list[tuple[list[Part], list[Part]]]:
    """Which parts of a wrapper's element the parts of a page's element are, in page order."""
    columns = _side_by_side([[(0, part)] for part in around.parts], [[(1, part)] for part in page.parts])
    return [([p for side, p in c if not side], [p for side, p in c if side]) for c in columns]


def main_text(html: str | None, wrapper: Part | None) -> str:
    """All blocks of a page's article, in page order, with an empty line between them.

    A page that has no text where its host's others have their article is
    searched by itself; if that finds none either, all its text counts.
    """
    if not html:
        return ""
    page = wrapper_of(parse(html))
    for known in (wrapper, page):
        if known and (blocks := _article_blocks(page, known)):
            return "\n\n".join(blocks)
    return "\n\n".join(_blocks([page.element], set()))


def _article_blocks(page: Part, wrapper: Part) -> list[str]:
    path, marked = article_path(wrapper)
    found = [page]
    for around, step in pairwise(path):
        if marked:
            found = [part for outer in found for part in outer.parts if part.kind == step.kind]
        else:
            found = [part for outer in found for known, own in _matches(around, outer) if step in known for part in own]
    around_it = set() if marked else {id(part.element) for outer in found for part in _surroundings(path[-1], outer)}
    return _blocks([part.element for part in found], around_it)


def _surroundings(around: Part, page: Part) -> list[Part]:
    """What stands before and after an unmarked article in the same element.

    These are parts with the same text on all pages, and what only some pages have outside them.
    """
    known = {id(own): parts for parts, owns in _matches(around, page) for own in owns}

    def edge(parts: list[Part]) -> list[Part]:
        end = 0
        for at, part in enumerate(parts, 1):
            usual = [p for p in known[id(part)] if p.n == around.n]
            if usual and all(map(_is_fixed, usual)) and part.kind.partition(".")[0] not in _ARTICLE_BLOCKS:
                end = at
            elif usual:
                break
        return parts[:end]

    before = edge(page.parts)
    return before + edge(page.parts[::-1]) if len(before) < len(page.parts) else []


def _blocks(elements: list[list], without: set[int]) -> list[str]:
    """The texts in ``elements`` in page order, but for asides and the elements whose ids are in ``without``."""
    blocks, waiting = [], elements[::-1]
    while waiting:
        item = waiting.pop()
        if isinstance(item, str):
            blocks.append(item)
        else:
            waiting += [c for c in reversed(item[2]) if isinstance(c, str) or not c[1] and id(c) not in without]
    return blocks


def _together(wrappers: list[str]) -> str:
    return reduce(aligned, map(Part.from_json, sorted(wrappers))).to_json()


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper for each host of ``pages`` (host, html), as JSON: (host, wrapper). Null pages are left out.

    The wrappers of a host's parts are aligned in rounds, so that no task gets those of all parts.
    """

    def of_part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, Part] = {}
        for batch in batches:
            for host, html in zip(batch["host"], batch["html"], strict=True):
                own = wrapper_of(parse(html))
                found[host] = aligned(found[host], own) if host in found else own
        if found:
            part = TaskContext.get().partitionId()
            yield pd.DataFrame({"host": [*found], "part": part, "wrapper": [w.to_json() for w in found.values()]})

    @F.pandas_udf("string")
    def together(wrappers: pd.Series) -> pd.Series:
        return wrappers.map(_together)

    usable = pages.select("host", "html").where("host IS NOT NULL AND html IS NOT NULL")
    parts = usable.mapInPandas(of_part, "host string, part long, wrapper string")
    for _ in range(2):
        grouped = parts.groupBy("host", F.floor(F.col("part") / ROUND).alias("part")).agg(F.collect_list("wrapper").alias("all"))
        parts = grouped.select("host", "part", together("all").alias("wrapper"))
    return parts.groupBy("host").agg(F.collect_list("wrapper").alias("all")).select("host", together("all").alias("wrapper"))


def main_texts(pages: DataFrame, broadcast_bytes: int = 16_000_000) -> DataFrame:
    """The main text of each of ``pages`` (page_id, url, html): (page_id, url, text).

    The text is empty for a null or empty page. Pages without a host in their
    url share one wrapper. Wrappers go to all executors if they take up to
    ``broadcast_bytes`` together, else pages are joined with them by host.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^/?#]*://([^/?#]*)", 1))
    located = pages.select("page_id", "url", "html", host.alias("host"))
    wrappers = materialize(infer_wrappers(located))
    size = wrappers.agg(F.sum(F.length("wrapper"))).first()[0] or 0

    @F.pandas_udf("string")
    def extract(html: pd.Series, wrapper: pd.Series) -> pd.Series:
        known = {w: Part.from_json(w) for w in wrapper.dropna().unique()}
        return pd.Series([main_text(h, known.get(w)) for h, w in zip(html, wrapper, strict=True)], dtype=object)

    joined = located.join(F.broadcast(wrappers) if size <= broadcast_bytes else wrappers, "host", "left")
    return joined.select("page_id", "url", extract("html", "wrapper").alias("text"))
