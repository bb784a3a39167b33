"""Main text of web pages, by paths that the pages of a host agree on.

A page's text blocks are scored by the container that holds them.  From the best
one, a page climbs to the element that holds the whole article and votes for its
generalised path (tags and classes, figures removed).  Spark counts the votes per host, and every page is read again with its
host's winning path.  A page with an odd layout follows its siblings.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelens.session import run_dir

_RAW = "script|style|noscript|template|textarea|title|iframe|svg|select|object"
_TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<({_RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>", re.I | re.S)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements that hold text blocks or other elements; each starts a new block.
_CONTAINERS = frozenset("html body main article section div header footer nav aside form table tbody thead tfoot tr td th ul ol dl figure details fieldset center".split())
_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre address figcaption caption summary hr".split())
#: Elements and names of what surrounds an article.
_OUTSIDE = frozenset("head nav footer aside form button menu dialog".split())
#: What holds text of its own, often more than the article has.
_OTHERS = r"comments?|respond|disqus|replies|cookies?|consent|gdpr|related|recommended"
_LISTED = (
    rf"(?:{_OTHERS}|ads?|adverts?|advertisements?|adbox|banner|sponsor(?:ed)?|promo(?:tion)?|nav(?:bar|igation)?|menu|breadcrumbs?|sidebar|side|footer|masthead|site-header|page-header|topbar|"
    r"notice|alert|popup|modal|overlay|newsletter|subscribe|signup|login|share|sharing|social|widget|toolbar|pagination|pager|search|complementary|contentinfo)"
)
_OUTSIDE_NAMES = re.compile(rf"(?:^|[_-]){_LISTED}(?:$|[_-]|\d)", re.I)
_WHOLE_NAME = re.compile(rf"{_LISTED}\d*", re.I)
_OTHERS_NAMES = re.compile(rf"(?:^|[_-])(?:{_OTHERS})(?:$|[_-]|\d)", re.I)
#: Names that tell what an element contains or how it is shown, not what it is.
_STATE = re.compile(r"(?:has|have|with|without|no|is)[_-].*|.*[_-](?:open|closed|enabled|disabled|on|off)", re.I)
#: How surely an element is outside the article: part of a name says so, a whole name, the name of others' text, its tag.
_PART, _WHOLE, _OTHER, _TAG = 1, 2, 3, 4
#: An element so marked is not outside if it holds more than this share of the page's text.
_SHARES = {_PART: 0.5, _WHOLE: 0.9}
#: Characters from which an unlinked block counts as prose.
PROSE = 80
_FIGURES = re.compile(r"\d+")


def _mark(tag: str, names: dict[str, str], in_article: bool) -> int:
    """How surely an element is outside the article, 0 if nothing says so.

    Headings and the sections of an article often have their title as id, such
    as "related-work"; of those ids only a whole name of others' text counts.
    """
    if tag in _OUTSIDE and tag != "form" or tag == "header" and not in_article:
        return _TAG
    mark = _PART if tag == "form" else 0
    if tag in ("html", "body"):
        return mark
    titled = re.fullmatch(r"h[1-6]", tag) or in_article and (tag == "section" or "section" in names.get("class", "").lower().split())
    for kind, value in names.items():
        for name in value.split():
            if not _OUTSIDE_NAMES.search(name) or _STATE.fullmatch(name):
                continue
            if kind == "id" and titled:
                mark = max(mark, _OTHER if tag[0] != "h" and re.fullmatch(_OTHERS, name, re.I) else 0)
            else:
                mark = max(mark, _OTHER if _OTHERS_NAMES.search(name) else _WHOLE if _WHOLE_NAME.fullmatch(name) else _PART)
    return mark


def _outside(nodes: list[tuple[int, str, int, int]], free: list[int]) -> list[bool]:
    """Which elements (parent, path, mark, greatest mark around it that it overrides) are outside the article.

    ``free`` has the characters of each element's own text that aren't linked.
    A name is overruled if most of the page's text is in the element.
    """

    def spread(marks: list[int]) -> list[int]:
        """The greatest mark in force at each element."""
        found: list[int] = []
        for (parent, _, _, clears), mark in zip(nodes, marks):
            above = found[parent] if found else 0
            found.append(max(mark, above if above > clears else 0))
        return found

    marks = [mark for _, _, mark, _ in nodes]
    held = [n if sure < _OTHER else 0 for n, sure in zip(free, spread(marks))]
    for i in range(len(nodes) - 1, 0, -1):
        held[nodes[i][0]] += held[i]
    marks = [0 if mark in _SHARES and held[i] > _SHARES[mark] * held[0] else mark for i, mark in enumerate(marks)]
    out = spread(marks)
    if not any(n for n, sure in zip(free, out) if not sure):
        out = spread([mark if mark == _TAG else 0 for mark in marks])
    return [sure > 0 for sure in out]


def blocks(html: str | None) -> list[tuple[str, str, int, bool]]:
    """The text blocks outside menus, adverts and the like: container path, text, characters in links, whether it is a main heading.

    Character references are decoded, white space becomes single spaces, and
    elements may be left open, as in most pages.
    """
    found: list[tuple[int, str, int, bool]] = []
    nodes = [(0, "", 0, 0)]
    open_: list[tuple[str, int]] = []  # tag, place in nodes
    text: list[str] = []
    linked = in_link = 0
    heading = False

    def end_block() -> None:
        nonlocal linked
        whole = " ".join(unescape("".join(text)).split())
        if whole:
            found.append((open_[-1][1] if open_ else 0, whole, linked, heading))
        text.clear()
        linked = 0

    page, at = html or "", 0
    for m in _TOKEN.finditer(page):
        if m.start() > at:
            text.append(page[at : m.start()])
            linked += in_link * (m.start() - at)
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "a":
            in_link = int(not m[2])
        elif tag == "br":
            text.append(" ")
        elif tag in _BLOCKS or tag in _OUTSIDE or tag in _CONTAINERS:
            end_block()
            heading = tag == "h1" and not m[2]
            if tag in _BLOCKS and (not m[4] or not _NAMES.search(m[4])) and not any(x[0] == tag for x in open_[-1:]):
                continue
            if m[2]:
                for i in range(len(open_) - 1, -1, -1):
                    if open_[i][0] == tag:
                        del open_[i:]
                        break
                continue
            if tag in _BLOCKS and open_ and open_[-1][0] in _BLOCKS:
                open_.pop()
                if not _NAMES.search(m[4]):
                    continue
            names = {k.lower(): a or b or c for k, a, b, c in _NAMES.findall(m[4])}
            parent = open_[-1][1] if open_ else 0
            above = nodes[parent][1]
            mark = _mark(tag, names, bool(re.search(r"\b(?:article|main)\b", above)))
            kind = "main" if names.get("role", "").lower() == "main" else tag
            clears = 0
            if kind == "main":
                mark, clears = 0, _TAG
            elif tag == "article":
                # Comments and teasers can be articles too.
                mark = mark if mark == _OTHER else 0
                clears = 0 if mark or re.search(r"/article\b", above) else _WHOLE
            step = above if tag in _BLOCKS else f"{above}/{kind}" + "".join(f".{c}" for c in sorted(_FIGURES.sub("#", names.get("class", "")).replace("/", "|").split()))
            open_.append((tag, len(nodes)))
            nodes.append((parent, step, mark, clears))
    text.append(page[at:])
    end_block()
    free = [0] * len(nodes)
    for node, whole, n, _ in found:
        free[node] += max(0, len(whole) - n)
    out = _outside(nodes, free)
    return [(nodes[node][1], *block) for node, *block in found if not out[node]]


def _under(at: str, path: str) -> bool:
    return at == path or at.startswith(path + "/")


def whole_article(found: list[tuple[str, str, int, bool]], path: str) -> str:
    """The path of the element around ``path`` that holds the whole article.

    That is the outermost article element, or else the main element.  Without
    either, it is the last parent whose other blocks belong to the text: most of
    it isn't linked, and there is prose or the main heading.  A main heading
    beside an article element belongs to it, too.
    """
    steps = path.split("/")
    tags = [step.partition(".")[0] for step in steps]
    for tag in ("article", "main"):
        if tag in tags:
            path = "/".join(steps[: tags.index(tag) + 1])
            break
    else:
        tag = ""
    best = path
    while path and tag != "main":
        path = path.rpartition("/")[0]
        others = [(len(text), linked, heading) for at, text, linked, heading in found if _under(at, path) and not _under(at, best)]
        mostly_free = sum(n for n, _, _ in others) > 2 * sum(linked for _, linked, _ in others)
        if mostly_free and any(not linked and (heading or n >= PROSE and not tag) for n, linked, heading in others):
            best = path
        if path.rpartition("/")[2].partition(".")[0] == "main":
            break
    return best


def best_path(found: list[tuple[str, str, int, bool]]) -> tuple[str, float]:
    """The path of the article around the container with the most text, and that one's score.

    A block counts for its container and half for the one around it, less what
    is linked; an article or main element counts a half more.
    """
    scores: dict[str, float] = defaultdict(float)
    for path, text, linked, _ in found:
        own = max(0, len(text) - 2 * linked)
        scores[path] += own
        scores[path.rpartition("/")[0]] += own / 2
    weigh = lambda path: scores[path] * (1.5 if re.match(r"(?:article|main)\b", path.rpartition("/")[2]) else 1)
    best = max(scores, key=lambda path: (weigh(path), path), default="")
    return whole_article(found, best), weigh(best) if scores else 0.0


def main_text(html: str | None, path: str | None) -> str:
    """The article at ``path``, or at the page's own best path if it has none there; an empty line between blocks."""
    found = blocks(html)
    if path and any(_under(at, path) for at, *_ in found):
        path = whole_article(found, path)
    else:
        path = best_path(found)[0]
    return "\n\n".join(text for at, text, *_ in found if _under(at, path))


def extract(pages: DataFrame) -> DataFrame:
    """Add ``text``, each page's main text, to ``pages``, which has ``url`` and ``html``.

    A null or empty page gives an empty text.  Pages without a host in their url
    vote together.  Votes are counted before they are shuffled, so a host with
    most of the pages is no burden; a column named ``text`` is replaced.
    """
    pages = pages.drop("text").withColumn("_host", F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit("")))

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            best = [best_path(blocks(html)) for html in batch["html"]]
            yield pd.DataFrame({"_host": batch["_host"], "path": [p for p, _ in best], "score": [s for _, s in best]})

    winners = (
        pages.select("_host", "html")
        .mapInPandas(vote, "_host string, path string, score double")
        .where("score > 0")
        .groupBy("_host", "path")
        .agg(F.count("*").alias("votes"))
        .groupBy("_host")
        .agg(F.max(F.struct("votes", "path"))["path"].alias("_path"))
    )

    # Written first, so that a host with very many pages can be split when they are joined.
    path = run_dir(pages.sparkSession, "host-paths")
    winners.write.parquet(path)
    winners = pages.sparkSession.read.parquet(path)

    @F.pandas_udf("string")
    def read(html: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, p) for h, p in zip(html, path)])

    return pages.join(winners, "_host", "left").withColumn("text", read("html", "_path")).drop("_host", "_path")


def page_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract(pages.select("page_id", "url", "html")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
