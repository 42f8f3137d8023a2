"""Main text of web pages by consensus over each host's pages.

Pages of one host share a template.  Every page scores its own containers by
the text they hold and climbs from the best to the one that holds the whole
article.  That is its vote on the container's path, written as tags and classes
without numbers.  The path with most votes in a host is then read from all of
its pages, so a page with little text follows the others.  A page without that
path, or whose own article reaches beyond it, keeps its own container.
"""

from __future__ import annotations

import html
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadlake.session import staged

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/])[^>]*/>"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|title)(?=[\s/>])[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>"
    r"|<[!?][^>]*>",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
CONTAINERS = {"html", "body", "main", "article", "section", "div", "td", "aside", "nav", "header", "footer", "form", "ul", "ol", "dl", "table", "blockquote", "figure", "dialog", "menu"}
BLOCKS = CONTAINERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "pre", "tr", "th", "caption", "figcaption", "hr", "address", "head"}
PROSE = (BLOCKS - CONTAINERS - {"hr", "head"}) | {"td", "blockquote"}
LONG_TEXT = 80  # characters from which text in any other container counts as prose
CLUTTER_TAGS = {"nav", "aside", "footer", "button", "select", "dialog", "menu", "head"}
# What these tags open ends, even without an end tag, the head or a button that was left open.
NEVER_IN_BUTTONS = {"main", "article", "section", "p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "table", "blockquote"}
CLUTTER_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer masthead menu modal nav "
    "navbar navigation newsletter notice notices popup promo promoted related reply replies share sharing sidebar social sponsor sponsored subscribe "
    "toolbar widget".split()
)
# Words that say nothing of what a container is for: "comment-list" is clutter as much as "comment".
NEUTRAL_NAMES = set("area articles block body bottom box container inner items left list outer posts right section top wrap wrapper".split())


@dataclass(eq=False)
class Container:
    """An open container, and what tells whether its clutter name is right.

    ``clutter`` holds for clutter tags and all inside them.  ``named`` is 0 for
    no clutter word in the names, 1 for one among others and 2 for nothing else.
    """

    tag: str
    name: str
    clutter: bool
    named: int
    held: int = 0
    holds_article: bool = False


@dataclass
class Block:
    """A run of text between block tags: the open containers around it, its text, and whether that is prose, not links or labels."""

    path: tuple[str, ...]
    text: str
    prose: bool


def _names(attributes: str) -> set[str]:
    return {n for _, a, b, c in ATTRIBUTE.findall(attributes) for n in re.split(r"[^a-z]+", (a or b or c).lower()) if n}


def _named(tag: str, names: set[str]) -> int:
    if tag == "form":
        return 1  # it may be wrapped around the whole page
    if tag in ("html", "body") or not names & CLUTTER_NAMES:
        return 0
    return 1 if tag == "main" or names - CLUTTER_NAMES - NEUTRAL_NAMES else 2


def _without_named_clutter(found: list[tuple[list[Container], Block]], free_article: bool) -> list[Block]:
    """Blocks outside of containers with clutter names, unless such a container holds the article itself.

    ``free_article`` tells that an article stands outside of them all.
    """
    kept = [(above, block) for above, block in found if all(c.named < 2 for c in above)] or found
    total = sum(len(block.text) for _, block in kept)
    for above, block in kept:
        for container in above:
            container.held += len(block.text)

    def is_clutter(c: Container) -> bool:
        return c.named > 0 and not (c.tag in ("article", "main") or (c.holds_article and not free_article) or 2 * c.held > total)

    return [block for above, block in kept if not any(map(is_clutter, above))]


def blocks(page: str) -> list[Block]:
    """Text blocks of a page in order, without clutter; tolerates tags left open."""
    found: list[tuple[list[Container], Block]] = []
    stack: list[Container] = []
    parts: list[str] = []
    linked, in_link, inner = 0, False, ""  # characters in links, and the block tag opened last
    free_article = False

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text and not (stack and stack[-1].clutter):
            prose = 2 * linked < len(text) and (inner in PROSE or len(text) >= LONG_TEXT)
            found.append((stack.copy(), Block(tuple(c.name for c in stack), text, prose)))

    at = 0
    for token in TOKEN.finditer(page):
        parts.append(page[at : token.start()])
        linked += in_link * (token.start() - at)
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "a":
            in_link = not token["end"]
        if tag == "br":
            parts.append(" ")
        if tag not in BLOCKS and tag not in CLUTTER_TAGS:
            continue
        close()
        if not token["end"]:
            ended = {"head", "button", "select"} if tag in NEVER_IN_BUTTONS else {"head"} if tag in BLOCKS else set()
            still_open = next((depth for depth, c in enumerate(stack) if c.tag in ended), len(stack))
            del stack[still_open:]
        linked, inner = 0, "" if token["end"] else tag
        if token["end"]:
            if any(c.tag == tag for c in stack):
                while stack.pop().tag != tag:
                    pass
        elif tag in CONTAINERS or tag in CLUTTER_TAGS:
            names = _names(token["attributes"] or "")
            inside = bool(stack) and stack[-1].clutter
            in_article = any(c.tag in ("article", "main") for c in stack)
            clutter = inside or tag in CLUTTER_TAGS or (tag == "header" and not in_article)
            named = _named(tag, names)
            if tag in ("article", "main") and not clutter and named < 2 and all(c.named < 2 for c in stack):
                free_article |= not any(c.named for c in stack)
                for c in stack:
                    c.holds_article = True
            stack.append(Container(tag, ".".join([tag, *sorted(names)]), clutter, named))
    parts.append(page[at:])
    close()
    return _without_named_clutter(found, free_article)


def container_scores(found: list[Block]) -> dict[str, float]:
    """Characters held by each container; what lies deeper counts half per level."""
    scores: dict[str, float] = defaultdict(float)
    for block in found:
        for up in range(min(len(block.path), 4)):
            scores[">".join(block.path[: len(block.path) - up])] += len(block.text) / 2**up
    return scores


def article_path(found: list[Block]) -> tuple[str, ...]:
    """The smallest container that holds the whole article around the page's best container.

    That is its ``main`` element, or its ``article`` if ``main`` holds others
    too.  Without either it is where all prose of the page meets.
    """
    scores = container_scores(found)
    best = tuple(max(sorted(scores), key=scores.__getitem__).split(">")) if scores else ()
    tags = [name.partition(".")[0] for name in best]
    main, article = (best[: tags.index(tag) + 1] if tag in tags else () for tag in ("main", "article"))
    if main and article:
        others = (b for b in found if b.path[: len(main)] == main and b.path[: len(article)] != article)
        return article if any(name.partition(".")[0] == "article" for b in others for name in b.path) else main
    return main or article or tuple(os.path.commonprefix([best, *(b.path for b in found if b.prose)]))


def text_in(found: list[Block], path: str | None) -> str:
    """Blocks within the container ``path``, or within the page's own if it has no such or a wider one."""
    own = article_path(found)
    names = tuple(path.split(">")) if path else own
    if names[: len(own)] == own or not any(b.path[: len(names)] == names for b in found):
        names = own
    return "\n".join(b.text for b in found if b.path[: len(names)] == names)


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes: dict[tuple[str, str], float] = defaultdict(float)
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html")):
            if path := article_path(blocks(page.as_py())):
                votes[host, ">".join(path)] += 1
        hosts, paths = zip(*votes) if votes else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(paths, pa.string()), pa.array(votes.values(), pa.float64())], names=["host", "path", "votes"])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text_in(blocks(page.as_py()), path) for page, path in zip(batch.column("html"), batch.column("path").to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every row of ``pages`` (which has ``html`` besides).

    Blocks stand on lines of their own.  A null or empty page has an empty text;
    pages without a host (null or odd urls) vote together.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col("url").cast("string"), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"), host.alias("host"))
    votes = rows.select("host", "html").mapInArrow(_votes, "host string, path string, votes double")
    sums = votes.groupBy("host", "path").agg(F.round(F.sum("votes"), 6).alias("votes"))
    # Written, so that Spark knows its size and can split a host with very many pages in the join.
    winners = staged(sums.groupBy("host").agg(F.max_by("path", F.struct("votes", "path")).alias("path")), "host-paths")
    types = dict(pages.dtypes)
    return rows.join(winners, "host", "left").select("page_id", "url", "html", "path").mapInArrow(_read, f"page_id {types['page_id']}, url string, text string")
