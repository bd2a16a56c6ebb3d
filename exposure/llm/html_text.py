"""Main text of web pages, by what the pages of a host agree on.

The pages of a host share a template, so their article sits at the same path of tags
and classes.  Every page scores its containers, the scores are summed by host and
path, and each page is read again at the path that its host voted for.  A page
without that path uses its own best container.

A class or id such as "sidebar" may name a small part beside the article or describe
what is around it ("has-sidebar").  The host's pages vote on this too: parts that
hold most of the prose stay.  Reader comments never do, however long they are.
"""

from __future__ import annotations

import html
import re
from collections.abc import Collection, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposure.llm.storage import stored

# A quote opens a value only right after the equals sign; elsewhere it is a character like others, and the tag ends at the next ">".
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[(.*?)(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)"
    r"((?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z)|[^\s>]*+))?+)*+)(?:>|\Z)",
    re.S,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role|itemprop|hidden|aria-hidden|style)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup.
RAW = frozenset("script style title textarea noscript iframe noembed noframes xmp template".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
# Elements that never belong to the article, and words in a class or id that say the same of parts with little of the page's prose.
UNWANTED = frozenset("nav footer aside form button select menu dialog svg canvas object audio video map head".split())
UNWANTED_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar".split())
UNWANTED_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising adsense sponsor sponsored sponsors promo promos promotion banner "
    "nav navbar navigation menu menus breadcrumb breadcrumbs sidebar sidebars aside widget widgets footer masthead topbar toolbar "
    "comment comments commentlist respond replies disqus cookie cookies consent gdpr notice notices alert popup modal overlay newsletter "
    "subscribe subscription signup login share sharing social related recommended pagination pager tags skip search".split()
)
# A class or id made up of these words alone, one of the first kind at least, names reader comments and not what is around them.
COMMENTS = frozenset("comment comments commentlist reply replies respond disqus".split())
BESIDE_COMMENTS = frozenset("area article block body box container entry fb list page post reader readers section the thread user users wrap wrapper".split())
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# A start tag of the first kind ends an open element of the second.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
PARAGRAPH_ENDS = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre "
    "section table ul".split()
)
SPACE = re.compile(r"\s+")


def _hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "").replace(" ", "").lower()
    return "hidden" in attributes or attributes.get("aria-hidden") == "true" or "display:none" in style


def _unwanted(tag: str, attributes: dict[str, str], depth_in_article: int) -> bool:
    if tag in UNWANTED or (tag == "header" and not depth_in_article):
        return True
    return _hidden(attributes) or attributes.get("role", "").lower() in UNWANTED_ROLES


def _reader_comments(tag: str, attributes: dict[str, str]) -> bool:
    if tag in ("body", "html", "main"):
        return False
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        words = {w.lower() for w in WORD.findall(name)}
        if words & COMMENTS and words <= COMMENTS | BESIDE_COMMENTS:
            return True
    return False


def _doubtful(tag: str, attributes: dict[str, str]) -> bool:
    if tag in ("body", "html", "main", "article"):
        return False
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}"
    return any(w.lower() in UNWANTED_WORDS for w in WORD.findall(names))


class Block(NamedTuple):
    """A text with the path of containers around it, its characters in links, and the doubtful parts that it is in."""

    path: tuple[str, ...]
    text: str
    linked: int
    doubtful: tuple[str, ...]


def blocks(page: str) -> Iterator[Block]:
    """The text blocks outside unwanted parts.

    A path names each container by its tag and classes, digits left out, so that the
    pages of a template agree; a doubtful part is named by its path and id.  Broken markup is read as browsers do in simple cases:
    what is left open ends with its parent.
    """
    stack: list[tuple[str, str, bool, str]] = []
    text: list[str] = []
    at, linked, links, dropped, articles = 0, 0, 0, 0, 0

    def flush() -> Iterator[Block]:
        nonlocal linked
        whole = SPACE.sub(" ", html.unescape("".join(text))).strip()
        text.clear()
        if whole:
            yield Block(tuple(x[1] for x in stack), whole, min(linked, len(whole)), tuple(x[3] for x in stack if x[3]))
        linked = 0

    def pop() -> None:
        nonlocal dropped, articles
        tag, _, bad, _ = stack.pop()
        dropped -= bad
        articles -= tag in ("article", "main")

    while True:
        found = TAG.search(page, at)
        piece = page[at : found.start() if found else len(page)]
        if piece and not dropped:
            text.append(piece)
            linked += len(piece) if links else 0
        if not found:
            break
        at = found.end()
        if found[1] and not dropped:
            text.append(html.escape(found[1]))
        if not found[3]:
            continue
        tag = found[3].lower()
        if found[2]:
            if tag == "a":
                links = 0
            if tag in INLINE:
                continue
            yield from flush()
            if any(x[0] == tag for x in stack):
                while stack[-1][0] != tag:
                    pop()
                pop()
            continue
        if tag in RAW and not found[4].endswith("/"):
            end = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in INLINE:
            links = 1 if tag == "a" else links
            if tag == "br":
                text.append(" ")
            if "hidden" in found[4] or "display" in found[4]:
                shown = {k.lower(): a or b or c or "" for k, a, b, c in ATTRIBUTE.findall(found[4])}
                if _hidden(shown) and (end := re.compile(rf"</{tag}\s*>", re.I).search(page, at)):
                    at, links = end.end(), 0
            continue
        if tag in VOID:
            yield from flush() if tag == "hr" else ()
            continue
        yield from flush()
        links = 0
        if tag in PARAGRAPH_ENDS and stack and stack[-1][0] == "p":
            pop()
        while stack and stack[-1][0] in CLOSES.get(tag, ()):
            pop()
        attributes = {k.lower(): a or b or c or "" for k, a, b, c in ATTRIBUTE.findall(found[4])} if found[4] else {}
        bad = _unwanted(tag, attributes, articles) or _reader_comments(tag, attributes)
        classes = ".".join(sorted(re.sub(r"\d+", "", attributes.get("class", "")).split()))
        name, part = f"{tag}.{classes}" if classes else tag, ""
        if not bad and _doubtful(tag, attributes):
            part = ">".join([*(x[1] for x in stack), name]) + "#" + re.sub(r"\d+", "", attributes.get("id", ""))
        stack.append((tag, name, bad, part))
        dropped += bad
        articles += tag in ("article", "main")
    yield from flush()


CONTAINERS = frozenset("body div section article main center td".split())
HEADINGS = frozenset(f"h{n}" for n in range(1, 7))


def prose(block: Block) -> int:
    """The characters of a text block if it is prose; less than 0 for link lists."""
    path, text, linked, _ = block
    if linked > len(text) / 2:
        return -len(text)
    return len(text) * (not path or len(text) >= 25 or text[-1] in ".!?:" or path[-1].split(".")[0] in HEADINGS)


def container_scores(found: list[Block]) -> dict[tuple[str, ...], int]:
    """The score of each container path: characters of prose below it, less those of link lists."""
    scores: dict[tuple[str, ...], int] = {}
    for block in found:
        path, value = block.path, prose(block)
        for depth in range(len(path) + 1):
            if not depth or path[depth - 1].split(".")[0] in CONTAINERS:
                scores[path[:depth]] = scores.get(path[:depth], 0) + value
    return scores


def doubtful_shares(found: list[Block]) -> dict[str, float]:
    """The share of the page's prose that each doubtful part holds, less its link lists."""
    held: dict[str, int] = {}
    for block in found:
        for part in block.doubtful:
            held[part] = held.get(part, 0) + prose(block)
    total = sum(max(prose(block), 0) for block in found) if held else 0
    return {part: max(n, 0) / max(total, 1) for part, n in held.items()}


def without_small_parts(found: list[Block], kept: Collection[str] | None) -> list[Block]:
    """The blocks outside doubtful parts, except those ``kept``; None keeps the parts that hold most of this page's prose."""
    if kept is None:
        kept = {part for part, share in doubtful_shares(found).items() if share > 0.5}
    return [block for block in found if all(part in kept for part in block.doubtful)]


def best_container(scores: dict[tuple[str, ...], int]) -> tuple[str, ...]:
    """The path with the highest score; of equals the innermost, which leaves the least around the article."""
    return max(scores, key=lambda path: (scores[path], len(path), path))


def main_text(page: str | None, voted: str | None, kept: Collection[str] | None = None) -> str:
    """The text at the path that the host voted for, one line a block; ``kept`` are the doubtful parts that the host keeps.

    A page that has less than a third of its best container's prose there uses that container.
    """
    found = without_small_parts(list(blocks(page or "")), kept)
    if not found:
        return ""
    scores = container_scores(found)
    chosen, own = tuple((voted or "").split(">")), best_container(scores)
    if scores.get(chosen, 0) * 3 < max(scores[own], 1):
        chosen = own
    return "\n".join(block.text for block in found if block.path[: len(chosen)] == chosen)


def host_of(url: Column) -> Column:
    """The host of an address in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def vote(pages: DataFrame, url_col: str, html_col: str) -> DataFrame:
    """``host``, the container ``path`` that its pages agree on, and the doubtful parts ``kept``.

    Each page gives every container its share of the page's best score, so long
    pages have no more say than short ones.  A doubtful part is kept if it holds more
    than half of the prose, on average over the pages that have it.  Votes are summed
    within each batch first.
    """

    def votes(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            counted: dict[tuple[str, bool, str], float] = {}
            for host, page in zip(part["host"], part["html"]):
                found = list(blocks(page or ""))
                scores = container_scores(without_small_parts(found, None))
                best = max(scores.values(), default=0)
                own = [((host, False, ">".join(path)), score / best) for path, score in scores.items() if path and score > 0]
                own += [((host, True, name), share - 0.5) for name, share in doubtful_shares(found).items()]
                for key, n in own:
                    counted[key] = counted.get(key, 0.0) + n
            yield pd.DataFrame([(*key, n) for key, n in counted.items()], columns=["host", "doubtful", "path", "votes"])

    read = pages.select(host_of(F.col(url_col)).alias("host"), F.col(html_col).alias("html"))
    counted = read.mapInPandas(votes, "host string, doubtful boolean, path string, votes double")
    summed = counted.groupBy("host", "doubtful", "path").agg(F.round(F.sum("votes"), 6).alias("votes"))
    container = F.struct("votes", F.size(F.split("path", ">")).alias("depth"), "path")
    return summed.groupBy("host").agg(
        F.max(F.when(~F.col("doubtful"), container))["path"].alias("path"),
        F.collect_list(F.when(F.col("doubtful") & (F.col("votes") > 0), F.col("path"))).alias("kept"),
    )


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Every row of ``pages`` with its ``main_text``; empty for null, empty and text-free pages.

    Pages without a host in their address vote together as one host.  An old ``main_text``
    is replaced; all other columns stay.
    """

    @F.pandas_udf("string")
    def read(parts: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for columns in parts:
            yield pd.Series([main_text(*row) for row in zip(*columns)], dtype=object)

    # Written first, so that its size is known: a small table is broadcast, and the pages of a large host stay where they are.
    paths = stored(vote(pages, url_col, html_col))
    placed = pages.select(F.struct("*").alias("row"), host_of(F.col(url_col)).alias("host")).join(paths, "host", "left")
    own = [F.col("row")[c].alias(c) for c in pages.columns if c != "main_text"]
    return placed.select(*own, read(F.col("row")[html_col], F.col("path"), F.col("kept")).alias("main_text"))
