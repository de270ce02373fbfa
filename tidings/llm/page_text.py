"""Main text of web pages, found by the consensus of each host's pages.

Pages of one host mostly come from a few templates, so the element that holds the
article has the same place on many of them.  Every page scores its containers
by the text that stands in them outside links, and votes for the path of the best one:
the tags and classes from the root down, with numbers generalised.  Spark counts the votes for
each host.  Every page is then read again and gives the text of its container on the winning
path, so a page whose own best container is a long list or a quote still yields its
article.  A page without a container on that path, or without a host, gives its own best one.

Menus, site headers, footers, sidebars, notices, adverts, forms, scripts, styles and
reader comments are left out, known by their elements, roles, and words in classes and ids.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import md5
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.text import url_host
from tidings.llm.texts import each
from tidings.session import saved
from tidings.tables import read_table

#: Hosts whose winning paths are broadcast (some 100 bytes each); more are joined by a shuffle.
BROADCAST_HOSTS = 100_000

#: Characters of a path beyond which its upper part is shortened.
LONGEST_PATH = 400

#: Elements that can hold an article; their tags and classes make up a path.
CONTAINERS = frozenset("html body main article section div td center".split())

#: Elements that end one block of text and begin another.
BLOCKS = CONTAINERS | frozenset(
    "address aside blockquote caption dd details dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
)

#: Elements that never belong to an article.
LEFT_OUT = frozenset(
    "head title script style noscript template iframe object svg canvas nav aside footer form button select option"
    " textarea input dialog menu".split()
)

#: Elements whose content is not markup.
RAW = frozenset("script style textarea title iframe noscript".split())

#: Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Words that begin or end the class or id of what stands around an article.
AROUND = frozenset(
    "ad ads advert adverts advertisement adsense banner breadcrumb breadcrumbs comment comments consent cookie"
    " cookies disqus footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related"
    " respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)

#: Roles of elements that stand around an article.
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form menu".split())

#: First or last words of classes that only tell what a page has, such as ``with-sidebar`` or ``comments-open``.
STATES = frozenset("has with without no show hide open closed enabled disabled".split())

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""")
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")
_RAW_END = {tag: re.compile(f"</{tag}", re.IGNORECASE) for tag in RAW}


@dataclass
class Container:
    """One element that can hold an article, and the range of blocks inside it."""

    parent: int
    tag: str
    path: str
    first: int
    end: int = 0
    score: float = 0.0
    headed: bool = False


@dataclass
class Page:
    """A page's containers in page order and its kept blocks of text."""

    containers: list[Container] = field(default_factory=list)
    blocks: list[str] = field(default_factory=list)

    def text_of(self, at: int) -> str:
        return "\n".join(self.blocks[self.containers[at].first : self.containers[at].end])

    def best(self) -> int:
        """The container with the highest score (the outer one of equals), widened to its article or to take in its headline."""
        at = max(range(len(self.containers)), key=lambda i: self.containers[i].score)
        up = at
        while up >= 0:
            if self.containers[up].tag == "article":
                return up
            up = self.containers[up].parent
        above = self.containers[at].parent
        if above >= 0 and not self.containers[at].headed and self.containers[above].headed and self.containers[above].tag not in ("html", "body"):
            return above
        return at

    def on_path(self, path: str | None) -> int:
        """The container on the given path that scores highest with what it holds; the page's own best if none has text."""
        found = [i for i, c in enumerate(self.containers) if c.path == path and c.end > c.first]
        return max(found, key=lambda i: sum(map(len, self.blocks[self.containers[i].first : self.containers[i].end]))) if found else self.best()


def _pieces(html: str) -> Iterator[tuple[str, str, str]]:
    """(kind, name, content) of every text, start tag and end tag; comments, declarations and raw content are skipped."""
    at, size = 0, len(html)
    while at < size:
        opened = html.find("<", at)
        if opened < 0:
            opened = size
        if opened > at:
            yield "text", "", html[at:opened]
        if opened == size:
            return
        tag = _TAG.match(html, opened)
        if tag:
            at, name = tag.end(), tag[2].lower()
            yield ("end" if tag[1] else "start"), name, tag[3]
            if name in RAW and not tag[1]:
                closed = _RAW_END[name].search(html, at)
                at = closed.start() if closed else size
        elif html.startswith("<!--", opened):
            closed = html.find("-->", opened + 4)
            at = closed + 3 if closed >= 0 else size
        elif html[opened + 1 : opened + 2] in ("!", "?", "/") or html[opened + 1 : opened + 2].isalpha():
            closed = html.find(">", opened)
            at = closed + 1 if closed >= 0 else size
        else:  # a bare "<" is text
            yield "text", "", "<"
            at = opened + 1


def _stands_around(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    """Whether an element holds something other than the article."""
    if tag in LEFT_OUT or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    if attributes.get("role", "").lower() in ROLES or "hidden" in attributes:
        return True
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        words = [w.lower() for w in _WORD.findall(name)]
        if words and not STATES & {words[0], words[-1]}:
            if AROUND & {words[0], words[-1]} or words[-1] == "header" and not in_article:
                return True
    return False


def _path_below(path: str, step: str) -> str:
    """The path one step further down; what stands above a deeply nested element is shortened to a digest."""
    return f"{path if len(path) < LONGEST_PATH else md5(path.encode(), usedforsecurity=False).hexdigest()}>{step}"


def read_page(html: str) -> Page:
    """Reads a page in one pass; end tags that open nothing are ignored and unclosed elements end with their parent."""
    page = Page([Container(-1, "html", "", 0)])
    stack: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]  # tag, container, left out, within a link
    is_open: Counter[str] = Counter()
    text: list[str] = []
    linked = 0

    def end_block() -> None:
        nonlocal linked
        if text:
            block = " ".join(unescape("".join(text)).split())
            text.clear()
            if block:
                page.blocks.append(block)
                weight, at = float(max(len(block) - linked, 0)), stack[-1][1]
                while at >= 0 and weight >= 1:  # those around it get half as much, and half of that
                    page.containers[at].score += weight
                    weight, at = weight / 2, page.containers[at].parent
        linked = 0

    def close() -> None:
        tag, at, left_out, _ = stack[-1]
        if tag in BLOCKS or left_out:
            end_block()
        stack.pop()
        is_open[tag] -= 1
        if at != stack[-1][1]:
            page.containers[at].end = len(page.blocks)

    for kind, tag, content in _pieces(html):
        _, at, left_out, in_link = stack[-1]
        if kind == "text":
            if not left_out:
                text.append(content)
                linked += len(content) if in_link else 0
        elif kind == "end":
            if is_open[tag]:
                while stack[-1][0] != tag:
                    close()
                close()
            elif tag in BLOCKS:
                end_block()
        elif tag in VOID:
            if tag == "hr":
                end_block()
            elif tag == "br":
                text.append(" ")
        else:
            if tag in BLOCKS:
                while is_open["p"]:  # a paragraph holds no other block
                    close()
                end_block()
                _, at, left_out, in_link = stack[-1]
            attributes = {}
            if not left_out:
                if content and not content.isspace():
                    attributes = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(content)}
                    if re.search(r"(?:^|\s)hidden(?:\s|$)", re.sub(r"\"[^\"]*\"|'[^']*'", "", content)):
                        attributes["hidden"] = ""
                left_out = _stands_around(tag, attributes, is_open["article"] > 0)
                if left_out:
                    end_block()
            if not left_out and tag not in BLOCKS and tag != "a":
                continue  # fonts and spans change nothing
            if tag in CONTAINERS and not left_out:
                classes = sorted(set(re.sub(r"\d+", "#", attributes.get("class", "")).split()))
                page.containers.append(Container(at, tag, _path_below(page.containers[at].path, ".".join([tag, *classes])), len(page.blocks)))
                at = len(page.containers) - 1
            elif tag == "h1" and not left_out:
                up = at
                while up >= 0 and not page.containers[up].headed:
                    page.containers[up].headed = True
                    up = page.containers[up].parent
            stack.append((tag, at, left_out, in_link or tag == "a"))
            is_open[tag] += 1
    while len(stack) > 1:
        close()
    end_block()
    page.containers[0].end = len(page.blocks)
    return page


def best_path(html: Column | str) -> Column:
    """The generalised path of a page's best container; null for a null page or one without text."""

    @F.arrow_udf("string")
    def find(pages: pa.Array) -> pa.Array:
        read = (read_page(html or "") for html in each(pages))
        return pa.array([page.containers[page.best()].path if page.blocks else None for page in read], pa.string())

    return find(html)


def main_text(html: Column | str, path: Column | str) -> Column:
    """The text of the container on ``path``, or of the page's own best one: blocks joined by newlines, empty if there is none."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array, paths: pa.Array) -> pa.Array:
        def texts() -> Iterator[str]:
            for html, path in zip(each(pages), each(paths), strict=True):
                page = read_page(html or "")
                yield page.text_of(page.on_path(path))

        return pa.array(texts(), pa.string())

    return extract.asNondeterministic()(html, path)  # or else Spark may extract again for each use of the column


def host_paths(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(host, path): the path with most votes among each host's pages; of equal ones the first by name."""
    votes = pages.select(url_host(F.col(url)).alias("host"), best_path(html).alias("path")).where("host <> '' and path is not null")
    counted = votes.groupBy("host", "path").agg(F.count(F.lit(1)).alias("votes"))
    return counted.groupBy("host").agg(F.min(F.struct((-F.col("votes")).alias("order"), "path"))["path"].alias("path"))


def extract_pages(pages: DataFrame, url: str = "url", html: str = "html", text: str = "text") -> DataFrame:
    """Adds the main text of every page as column ``text``, in place of one of that name; all rows and other columns stay.

    A null or empty page has an empty text.  Repeated rows vote and are extracted each
    for itself.  Pages whose url is null or has no host neither vote nor follow votes.
    """
    winners = saved(host_paths(pages, url, html).select(F.struct("host", "path").alias("_winner")), "host-paths")
    if winners.limit(BROADCAST_HOSTS + 1).count() <= BROADCAST_HOSTS:
        winners = F.broadcast(winners)
    joined = pages.join(winners, url_host(pages[url]) == F.col("_winner.host"), "left")
    return joined.withColumn(text, main_text(html, "_winner.path")).drop("_winner")


def run_extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length."""
    found = extract_pages(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
