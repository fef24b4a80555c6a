"""Main text of web pages, found where the pages of a host agree that it lies.

Every page scores its containers (body, article, div and so on) by how much of
the page's readable text they hold. Each container votes for its path of tags and
classes, with numbers left out, and Spark adds the votes of each host. The path that
wins is then where the text of all pages of the host is taken from. A page without
such a path uses its own best container.
"""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = frozenset("html body main article section div td center blockquote".split())
BLOCKS = CONTAINERS | frozenset(
    "address aside dd details dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li nav ol "
    "p pre summary table tbody tfoot th thead tr ul".split())
HIDDEN = frozenset(
    "audio button canvas datalist dialog embed head iframe input label map noscript object option select svg template "
    "textarea title video".split())

#: Elements, and words in a class, id or role, that mark what surrounds an article.
AROUND_TAGS = frozenset("aside footer form menu nav".split())
AROUND = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus footer gdpr login masthead menu "
    "modal nav navbar navigation newsletter notice notices notification overlay pager pagination popup promo promotion "
    "recommended related replies reply respond search share sharing sidebar signup skip social sponsor sponsored "
    "subscribe toolbar widget widgets".split())
#: Those that can hold more text than a short article beside them.
LONG = frozenset(
    "comment comments consent contentinfo cookie cookies copyright disclaimer discussion disqus footer gdpr replies reply "
    "respond".split())
#: Words in a class or id that mark the article itself.
INSIDE = frozenset("article body content entry main post story text".split())

#: Opening one of these ends an open one of the same group.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>",
    re.S | re.I)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_INVISIBLE = re.compile(r"(?:^|\s)hidden(?:[\s=]|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    """A paragraph, heading or other run of text: its container's path, text, and characters in links."""

    path: str
    text: str
    linked: int


class Around(NamedTuple):
    """An element that looks like a menu, advert or the like: the one around it, and whether it may be long."""

    parent: int
    long: bool


def _open(tag: str, attributes: str, inside_article: bool) -> tuple[str, bool, frozenset | None]:
    """The generalised name of an element, whether it is invisible, and the words that put it around an article."""
    names = {k.lower(): a or b or c for k, a, b, c in _NAMES.findall(attributes)} if attributes else {}
    classes = " ".join(names.get("class", "").split())
    name = tag + "".join("." + c for c in re.sub(r"\d+", "", classes).split()[:3])
    if tag in ("html", "body", "main", "article"):
        return name, False, None
    if tag in HIDDEN or attributes and _INVISIBLE.search(attributes):
        return name, True, None
    for value in (*classes.split(), names.get("id", ""), names.get("role", "")):
        words = [w.lower() for w in _PARTS.findall(value)]
        found = AROUND.intersection(words)
        if found and words[0] not in ("has", "with", "no"):
            return name, False, found
        if "header" in words and not inside_article:
            return name, False, frozenset()
    if tag in AROUND_TAGS or tag == "header" and not inside_article:
        return name, False, frozenset((tag,))
    return name, False, None


def _shown(around: list[Around], articles: list[int], sizes: list[int]) -> list[bool]:
    """Which elements belong to the page although they look like something around an article.

    They hold its only articles or most of its text. `articles` and `sizes` count what stands in each
    element but in no inner one; the first element is the page.
    """
    all_articles, all_sizes = articles[:], sizes[:]
    inner: list[list[int]] = [[] for _ in around]
    for k in range(len(around) - 1, 0, -1):
        parent = around[k].parent
        all_articles[parent] += all_articles[k]
        all_sizes[parent] += all_sizes[k]
        inner[parent].append(k)
    shown: list[bool] = []
    for long_too in (False, True):
        shown = [True] + [False] * (len(around) - 1)
        level, seen, text = [0], articles[0], sizes[0]
        while level:
            level = [
                k for outer in level for k in inner[outer]
                if all_articles[k] and not seen or 2 * all_sizes[k] > all_sizes[0] and (long_too or not around[k].long)]
            for k in level:
                shown[k] = True
                seen += articles[k]
                text += sizes[k]
        if text:
            break
    return shown


def read_blocks(html: str) -> list[Block]:
    """The visible blocks of a page in order, without menus, adverts and the like."""
    around, articles, sizes = [Around(0, False)], [0], [0]
    found: list[tuple[str, list[tuple[int, str, bool]]]] = []
    stack: list[tuple[str, str, int]] = []  # tag, path of its container, element of `around` that it is in (-1: invisible)
    pieces: list[tuple[int, str, bool]] = []  # element of `around`, text, whether it is a link
    position = 0

    def end_block() -> None:
        if pieces:
            found.append((stack[-1][1] if stack else "", pieces[:]))
            pieces.clear()

    def add(text: str) -> None:
        k = stack[-1][2] if stack else 0
        if k >= 0:
            link = any(tag == "a" for tag, _, _ in reversed(stack[-4:]))
            pieces.append((k, text, link))
            sizes[k] += 0 if link else len(text.strip())

    def close(down_to: int) -> None:
        if any(tag in BLOCKS for tag, _, _ in stack[down_to:]):
            end_block()
        del stack[down_to:]

    for match in _TAG.finditer(html):
        if match.start() > position and not (stack and stack[-1][2] < 0):
            add(unescape(html[position : match.start()]))
        position = match.end()
        if not match[3]:
            continue
        tag = match[3].lower()
        if match[2]:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == tag:
                    close(k)
                    break
                if stack[k][0] in BLOCKS and tag not in BLOCKS:
                    break
            continue
        if tag in BLOCKS:
            ends = ENDS.get(tag, ())
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == "p" or stack[k][0] in ends:
                    close(k)
                    if not ends:
                        break
                elif stack[k][0] in BLOCKS:
                    break
            if not (stack and stack[-1][2] < 0):
                end_block()
        if tag in VOID:
            if tag == "br":
                add(" ")
            continue
        path, inside = stack[-1][1:] if stack else ("", 0)
        if inside >= 0:
            name, invisible, words = _open(tag, match[4], "article" in path or "main" in path)
            if tag in CONTAINERS:
                path = f"{path}>{name}" if path else name
            if invisible:
                inside = -1
            elif words is not None:
                around.append(Around(inside, around[inside].long or bool(LONG & words)))
                articles.append(0)
                sizes.append(0)
                inside = len(around) - 1
            elif tag == "main" or tag == ("h1" if around[inside].long else "article"):  # comments can be articles too
                articles[inside] += 1
        if not match[4].endswith("/") or tag in BLOCKS:
            stack.append((tag, path, inside))
    if position < len(html):
        add(unescape(html[position:]))
    end_block()
    shown = _shown(around, articles, sizes)
    blocks = []
    for path, parts in found:
        parts = [(text, link) for k, text, link in parts if k >= 0 and shown[k]]
        text = " ".join("".join(text for text, _ in parts).split())
        if text:
            blocks.append(Block(path, text, sum(len(text) for text, link in parts if link)))
    return blocks


def container_scores(blocks: list[Block]) -> dict[str, float]:
    """For each container's path the share of the page's text it holds, plus a little for
    being deep and more for being named like an article. Text in links does not count."""
    total = sum(max(len(b.text) - b.linked, 0) for b in blocks)
    scores: dict[str, float] = {}
    for block in blocks if total else ():
        path = block.path
        while path:
            scores[path] = scores.get(path, 0.0) + max(len(block.text) - block.linked, 0) / total
            path = path.rpartition(">")[0]
    for path in scores:
        name = path.rpartition(">")[2]
        tag, *classes = name.split(".")
        named = tag in ("article", "main") or INSIDE.intersection(w.lower() for c in classes for w in _PARTS.findall(c))
        scores[path] += 0.01 * path.count(">") + (0.25 if named and scores[path] > 0.3 else 0.0)
    return scores


def extract(html: str | None, path: str | None) -> str:
    """The blocks of a page below `path`, one to a line; of its best container if the page lacks it."""
    blocks = read_blocks(html or "")
    chosen = [b for b in blocks if path and (b.path == path or b.path.startswith(path + ">"))]
    if not chosen and blocks:
        scores = container_scores(blocks)
        best = max(scores, key=lambda p: (scores[p], p), default="")
        chosen = [b for b in blocks if not best or b.path == best or b.path.startswith(best + ">")]
    return "\n".join(b.text for b in chosen)


def _votes(batches):
    for batch in batches:
        hosts, paths, scores = [], [], []
        for host, html in zip(batch.column(0).to_pylist(), batch.column(1)):
            for path, score in container_scores(read_blocks(html.as_py())).items():
                hosts.append(host)
                paths.append(path)
                scores.append(score)
        yield pa.RecordBatch.from_arrays(
            [pa.array(hosts, pa.string()), pa.array(paths, pa.string()), pa.array(scores, pa.float64())],
            ["host", "path", "score"])


def _extract(html: pa.Array, path: pa.Array) -> pa.Array:
    return pa.array([extract(h.as_py(), p.as_py()) for h, p in zip(html, path)], pa.string())


#: Winning paths are sent to every task while they take no more than this; beyond it they are joined.
SENT_BYTES = 16_000_000


def extract_pages(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url and text, the main text with one block to a line.

    Character references are decoded and white space inside a block becomes one space. A
    NULL or empty page has an empty text. Pages with a NULL url or no host in it
    use their own best container. Repeated rows stay; other columns are ignored.
    """
    host = F.nullif(F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://([^/?#]+)", 1), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    votes = pages.where("host is not null and html is not null").select("host", "html").mapInArrow(
        _votes, "host string, path string, score double")
    winners = stored(
        votes.groupBy("host", "path").agg(F.round(F.sum("score"), 6).alias("score"))
        .groupBy("host").agg(F.max_by("path", F.struct("score", "path")).alias("path")), "paths")
    size = winners.agg(F.sum(F.octet_length("host") + F.octet_length("path") + 32)).first()[0] or 0
    if size <= SENT_BYTES:
        winners = F.broadcast(winners)
    return pages.join(winners, "host", "left").select("page_id", "url", F.arrow_udf(_extract, "string")("html", "path").alias("text"))
