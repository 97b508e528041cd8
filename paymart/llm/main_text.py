"""Main text of web pages, found by a vote of each host's pages.

Pages of one host share a layout. Every page votes for the innermost container that still holds
all of its plain text, named by its generalised path of tags and classes. The path
with the most votes on a host is then used for all of its pages, or the nearest container around
it where a page has more text than that path holds.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.operators.joins import join_spread
from paymart.sources.tables import table_path

# Elements whose content is not text of the page.
_RAW = "script|style|noscript|template|textarea|iframe|object|svg|math|select|button"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<title(?=[\s/>]).*?(?:</title\s*>|(?=</head|<body)|\Z)|<({_RAW})(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
CONTAINERS = frozenset("html body div section article main nav header footer aside form ul ol dl table td figure dialog".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
BESIDE = frozenset("nav footer aside dialog menu".split())
NEVER_HIDDEN = frozenset("html body main article".split())
# Class names, ids and roles of page parts that are not the article. They count as whole names, so
# that the "has-sidebar" of a wrapper is none of them.
_PART = (
    r"(?:ads?|adverts?|advertisement|advertising|banner|breadcrumbs?|consent|cookies?|footer|"
    r"masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|share|sharing|sidebar|social|"
    r"sponsor(?:ed)?|subscribe|toolbar|widget|complementary|contentinfo|search)"
)
_REPLIES = r"(?:comments?|replies|disqus)"
_MORE = rf"(?:[-_]+(?:{_PART}|{_REPLIES}|area|bar|block|box|buttons?|links?|list|section|thread|\d+))*(?!\S)"
NOT_ARTICLE = re.compile(rf"(?<!\S){_PART}{_MORE}")
REPLIES = re.compile(rf"(?<!\S){_REPLIES}{_MORE}")
DIGITS = re.compile(r"\d+")
_LETTER = re.compile(r"\w")

# A container's path, a text in it, whether that is link text, and whether it is a main heading.
Part = tuple[str, str, bool, bool]


def _label(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """A container's tag with its first class, numbers left out; whether it looks like a part of
    the page other than the article; whether it is one that may well be longer than the article."""
    found = {name.lower(): a or b or c for name, a, b, c in _NAMES.findall(attributes)}
    named = " ".join(found.values()).lower()
    first = DIGITS.sub("", (found.get("class") or "").lower()).split()
    beside = tag in BESIDE or bool(named and REPLIES.search(named))
    other = tag not in NEVER_HIDDEN and (beside or tag == "form" or bool(named and NOT_ARTICLE.search(named)))
    return ".".join([tag, *first[:1]]), other, other and beside


class _Container:
    """A container of one page, with the length of the text in it outside links."""

    def __init__(self, path: str, above: _Container | None, other: bool = False, beside: bool = False) -> None:
        self.path, self.above, self.other = path, above, other
        self.own_beside = beside
        self.beside = beside or bool(above and above.beside)
        self.in_other = other or bool(above and above.in_other)
        self.length = 0
        self.hidden = False


def parts(html: str) -> list[Part]:
    """Pieces of text in page order, with their container's path.

    White space stands for the borders of blocks. Parts of the page that are not the article are
    left out. One that holds most of the page's text is taken for a wrapper and stays. Parts that
    can outgrow an article, such as comments, stay only if the page has no other text."""
    page = _Container("", None)
    containers = [page]
    stack = [("", page)]
    found: list[tuple[_Container, str, bool, bool]] = []
    link = title = article = False
    at = 0
    for token in _TOKEN.finditer(html):
        inner = stack[-1][1]
        if token.start() > at:
            found.append((inner, html[at : token.start()], link, title))
        at = token.end()
        closing, tag = token[2], (token[3] or "").lower()
        if not tag:
            continue
        if tag == "a":
            link = not closing
        if tag not in INLINE:
            found.append((inner, " ", link, False))
        if tag == "h1":
            title = not closing
            article |= not inner.beside
        if tag in CONTAINERS or tag == "menu":
            if not closing:
                label, other, beside = _label(tag, token[4])
                # A header above the article is the page's; one inside it belongs to the text.
                if tag == "header" and not any(name in ("article", "main") for name, _ in stack):
                    other = beside = True
                containers.append(_Container(f"{inner.path}/{label}", inner, other, beside))
                stack.append((tag, containers[-1]))
                article |= tag in ("article", "main") and not inner.beside
            elif any(name == tag for name, _ in stack):
                while stack.pop()[0] != tag:
                    pass
    if at < len(html):
        found.append((stack[-1][1], html[at:], link, title))
    for inner, text, linked, _ in found:
        inner.length += 0 if linked else len(text.strip())
    for inner in reversed(containers[1:]):
        inner.above.length += inner.length
    article |= any(not linked and not inner.in_other and _LETTER.search(text) for inner, text, linked, _ in found)
    for inner in containers[1:]:
        wrapper = 2 * inner.length > page.length and not (inner.own_beside and article)
        inner.hidden = inner.above.hidden or (inner.other and not wrapper)
    return [(inner.path, unescape(text), linked, heading) for inner, text, linked, heading in found if not inner.hidden]


def best_container(found: list[Part], within: str | None = None) -> str:
    """The deepest container that holds all of the page's text outside links.

    No step down leaves out a main heading or any other text than links. ``within`` allows only
    steps towards that container."""
    own: dict[str, int] = defaultdict(int)
    titles: dict[str, int] = defaultdict(int)
    for path, text, link, title in found:
        if (title or not link) and _LETTER.search(text):
            own[path] += len(text.strip())
            titles[path] += title
    whole: dict[str, int] = defaultdict(int)
    headings: dict[str, int] = defaultdict(int)
    inner: dict[str, set[str]] = defaultdict(set)
    for path, length in own.items():
        steps = path.split("/")
        above = None
        for depth in range(1, len(steps) + 1):
            step = "/".join(steps[:depth])
            whole[step] += length
            headings[step] += titles[path]
            if above is not None:
                inner[above].add(step)
            above = step
    at = ""
    while at != within and not own.get(at) and inner[at]:
        below = max(inner[at], key=lambda p: (whole[p], p))
        if within is not None and not f"{within}/".startswith(f"{below}/"):
            break
        if headings[below] < headings[at] or whole[below] < whole[at]:
            break
        at = below
    return at


def text_below(found: list[Part], container: str) -> str:
    """Text of a container with single spaces."""
    inside = container + "/"
    return " ".join("".join(text for path, text, *_ in found if path == container or path.startswith(inside)).split())


def host_of(url: Column) -> Column:
    """The host in an address; null where there is none."""
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", host)


def _vote_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        best = [best_container(parts(html.as_py() or "")) for html in batch["html"]]
        yield pa.RecordBatch.from_arrays([batch["host"], pa.array(best, pa.string())], ["host", "path"])


def _text_batches(extra: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, path in zip(batch["html"], batch["path"].to_pylist(), strict=True):
                found = parts(html.as_py() or "")
                known = path if path and text_below(found, path) else None
                texts.append(text_below(found, best_container(found, known)))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in extra), pa.array(texts, pa.string())], [*extra, "text"])

    return extract


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and ``n_chars`` for every row of ``pages``.

    Character references are decoded, white space is turned into single spaces, and nothing
    else is dropped or cut. A null or empty html gives an empty text. Pages without a host, and
    pages that lack their host's container, are read from their own best container; a page with
    text around its host's container is read from the one that holds both. Repeated
    rows are kept, and other columns are ignored."""
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", host_of(F.col("url")).alias("host"))
    votes = rows.where("host is not null").select("host", "html").mapInArrow(_vote_batches, "host string, path string")
    winners = (
        votes.where("path != ''")
        .groupBy("host", "path")
        .agg(F.count("*").alias("votes"))
        .groupBy("host")
        .agg(F.max(F.struct("votes", "path")).alias("best"))
        .select("host", "best.path")
    )
    # A host can hold most of the pages, which are then read by many tasks.
    read = join_spread(rows, winners, ["host"], ["page_id"]).select("page_id", "url", "html", "path")
    texts = read.mapInArrow(_text_batches(["page_id", "url"]), "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.length("text"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every stored page."""
    return extract(spark.read.parquet(table_path(base_dir, "pages")))
