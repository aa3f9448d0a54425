"""Main text of web pages by wrapper induction.

Pages of one host are filled into the same template.  For each host the DOM
trees of a few pages with different articles are aligned by simple tree matching:
the largest set of node pairs that keeps parents and the order of children.  Text
that is the same in all aligned pages belongs to the template; what varies is a
slot for content.  Every page of the host is then read with that wrapper: its
template texts are left out, but for those that stand amid the varying parts of an
element, such as headings that every article has.  Of the rest the article is
taken, without the elements that mark navigation, notices, adverts, forms or
comments.  Pages of hosts with too few different articles are read without a wrapper.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.rows import text_slices
from pitwall.plans.warehouse import materialize

#: Pages of a host with different articles that are aligned, and how many are needed for a wrapper.
ALIGNED, LEAST_ALIGNED = 5, 3

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q ruby s samp small span strike strong sub sup time tt u var wbr".split())
_HIDDEN = set("head title script style noscript template iframe object svg canvas audio video math".split())
_FRAME = set("nav footer aside form button select textarea input label dialog menu".split())
_ROLES = set("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar form".split())
#: Words in class and id attributes that mark what isn't content.
_MARKS = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert|adverts|advertisement|adsense|banner|sponsored|promo|sidebar|side-bar|widget|menu|navbar|nav|navigation|breadcrumbs?"
    r"|header|masthead|footer|comments?|disqus|respond|replies|cookies?|consent|gdpr|notice|popup|modal|overlay|newsletter|subscribe|subscription"
    r"|signup|login|share|sharing|social|related|recommended|pagination|pager|toolbar|skip-link)(?:$|[\s_-]|\d)",
    re.IGNORECASE,
).search
#: Class and id words that only tell of a layout, or that name the heading of an article.
_HARMLESS = re.compile(r"(?<!\S)(?:(?:no|not|has|have|with|without|hide|is)[_-]\S+|(?:entry|post|article|story|content|page)[_-]header)(?!\S)", re.IGNORECASE).sub
#: Elements that a start tag closes when they are still open.
_CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
_CLOSE_P = set("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
_SCOPES = set("article main section div ul ol table td th blockquote body html aside nav header footer form dl".split())
_SPACE = re.compile(r"\s+")


@dataclass(slots=True)
class Node:
    """An element: what it holds is texts and other nodes in page order."""

    tag: str
    kind: str = ""
    skipped: bool = False
    #: Skipped for its class or id alone.
    marked: bool = False
    parts: list = field(default_factory=list)
    #: A hash of the tags and kinds of the node and all below it, and their number; see :func:`measure`.
    shape: int = 0
    size: int = 0

    def children(self) -> list[Node]:
        return [p for p in self.parts if isinstance(p, Node)]

    def block_children(self) -> list[Node]:
        return [c for c in self.children() if c.tag not in _INLINE]


class TreeBuilder(HTMLParser):
    """Reads HTML as it comes, closing what authors leave open."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("#page")
        self.open = [self.root]

    def _close(self, tags: set[str], scopes: set[str]) -> None:
        """Close the nearest open element of ``tags`` unless one of ``scopes`` is nearer."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                del self.open[i:]
                return
            if self.open[i].tag in scopes:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("article", "main"):
            self._close(_FRAME | {"header"}, {"article", "main"})
        if tag == "body":
            self._close({"head"}, set())
        if tag in _CLOSE_P:
            self._close({"p"}, _SCOPES)
        elif tag in _CLOSES:
            self._close(_CLOSES[tag], {"ul", "ol", "dl", "table", "select"})
        named = dict(attrs)
        kind = " ".join(filter(None, (named.get("class"), named.get("id"))))
        role = (named.get("role") or "").lower()
        hidden = tag in _HIDDEN or "hidden" in named or (named.get("aria-hidden") or "").lower() == "true" or "display:none" in (named.get("style") or "").replace(" ", "").lower()
        marked = tag not in ("html", "body", "article", "main") and bool(_MARKS(_HARMLESS("", kind)))
        if tag == "main":
            # What holds the main part of a page isn't a menu or advert, whatever its class says.
            for outer in self.open:
                outer.skipped = outer.skipped and not outer.marked
        node = Node(tag, kind, hidden or tag in _FRAME or role in _ROLES or marked, marked and not (hidden or tag in _FRAME or role in _ROLES))
        self.open[-1].parts.append(node)
        if tag not in _VOID:
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.handle_starttag("br", [])
        self._close({tag}, {"td", "th"} if tag not in _SCOPES else set())

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(data)


def parse(html: str) -> Node:
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def blocks(node: Node, path: str = "") -> Iterator[tuple[str, str]]:
    """(path, text) of each run of text between block elements, in page order, without the skipped elements."""
    run: list[str] = []
    stack = [(node, iter(node.parts), path)]
    while stack:
        at, parts, here = stack[-1]
        for part in parts:
            if isinstance(part, str):
                run.append(part)
                continue
            if part.tag not in _INLINE and run:
                if text := _SPACE.sub(" ", "".join(run)).strip():
                    yield here, text
                run = []
            if not part.skipped:
                stack.append((part, iter(part.parts), here if part.tag in _INLINE else f"{here}/{part.tag}.{part.kind}"))
                break
        else:
            stack.pop()
            if at.tag not in _INLINE and run:
                if text := _SPACE.sub(" ", "".join(run)).strip():
                    yield here, text
                run = []
    if text := _SPACE.sub(" ", "".join(run)).strip():
        yield path, text


def own_text(node: Node) -> str:
    """The text of a node and its inline elements."""
    texts, todo = [], [*reversed(node.parts)]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            texts.append(part)
        elif part.tag in _INLINE:
            todo += reversed(part.parts)
        else:
            texts.append(" ")
    return _SPACE.sub(" ", "".join(texts)).strip()


def measure(root: Node) -> None:
    """Set shape and size of a node and all below it."""
    order = [root]
    for node in order:
        order += node.block_children()
    for node in reversed(order):
        inner = node.block_children()
        node.shape = hash((node.tag, node.kind, *[c.shape for c in inner]))
        node.size = 1 + sum(c.size for c in inner)


def align(a: Node, b: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Simple tree matching: the size of the largest matching of two trees, and its node pairs.

    Trees of one shape match as a whole, so long tables of like rows take time in
    proportion to their length.
    """
    for node in (a, b):
        if not node.size:
            measure(node)
    if (a.tag, a.kind) != (b.tag, b.kind):
        return 0, []
    if a.shape == b.shape:
        matched = [(a, b)]
        for x, y in matched:
            matched += zip(x.block_children(), y.block_children())
        return a.size, matched
    left, right = a.block_children(), b.block_children()
    size, matched = 1, [(a, b)]
    # Children of one shape at the start and at the end always belong to a largest matching.
    start = 0
    while start < min(len(left), len(right)) and left[start].shape == right[start].shape:
        start += 1
    end = 0
    while end < min(len(left), len(right)) - start and left[-1 - end].shape == right[-1 - end].shape:
        end += 1
    for x, y in [*zip(left[:start], right[:start]), *zip(left[len(left) - end :], right[len(right) - end :])]:
        size += x.size
        matched += align(x, y)[1]
    left, right = left[start : len(left) - end], right[start : len(right) - end]
    pairs = {(i, j): align(x, y) for i, x in enumerate(left) for j, y in enumerate(right) if (x.tag, x.kind) == (y.tag, y.kind)}
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i in range(1, len(left) + 1):
        for j in range(1, len(right) + 1):
            best[i][j] = max(best[i - 1][j], best[i][j - 1], best[i - 1][j - 1] + pairs.get((i - 1, j - 1), (0, []))[0])
    i, j = len(left), len(right)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            matched += pairs[i, j][1]
    return size + best[-1][-1], matched


def _mark(path: str, text: str) -> int:
    return xxhash.xxh3_64_intdigest(f"{path}\n{text}") - (1 << 63)


def wrapper(pages: list[str]) -> list[int]:
    """Marks of the template's blocks: those at nodes whose text is the same in all aligned pages."""
    trees = [parse(p) for p in pages]
    if len(trees) < LEAST_ALIGNED:
        return []
    # Aligning goes as deep as the pages do; Python keeps its own frames on the heap.
    sys.setrecursionlimit(max(sys.getrecursionlimit(), 1000 + max(p.count("<") for p in pages)))
    constant: set[int] | None = None
    for other in trees[1:]:
        same = {id(x) for x, y in align(trees[0], other)[1] if (text := own_text(x)) and text == own_text(y)}
        constant = same if constant is None else constant & same
    texts = set()
    todo = [trees[0]]
    while todo:
        node = todo.pop()
        todo += node.children()
        if id(node) in (constant or ()):
            texts.add(own_text(node))
    return sorted({_mark(path, text) for path, text in blocks(trees[0]) if text in texts})


def _article(root: Node) -> list[Node]:
    """The outermost article elements, or else main, or else the whole page."""
    for tag in ("article", "main"):
        found, todo = [], [root]
        while todo:
            node = todo.pop()
            if node.tag == tag:
                found.append(node)
            elif not node.skipped:
                todo += reversed(node.children())
        if found:
            return found
    return [root]


def _content(found: list[tuple[str, str]], template: set[int] | frozenset[int]) -> list[str]:
    """The texts of blocks that aren't in ``template`` or stand between two such blocks of the same element."""
    outer = [path.rpartition("/")[0] for path, _ in found]
    varying = [_mark(path, text) not in template for path, text in found]
    first: dict[str, int] = {}
    last: dict[str, int] = {}
    for i, (element, varies) in enumerate(zip(outer, varying)):
        if varies:
            first.setdefault(element, i)
            last[element] = i
    return [text for i, (_, text) in enumerate(found) if varying[i] or first.get(outer[i], i) < i < last.get(outer[i], i)]


def extract(html: str, template: set[int] | frozenset[int] = frozenset()) -> str:
    """The main text of a page, its blocks joined by a space, without the template's; see :func:`_content`."""
    if not html:
        return ""
    root = parse(html)
    chosen = {id(n) for n in _article(root)}
    out = []
    # Paths start at the page, so that they are the wrapper's.
    stack = [(root, "")]
    while stack:
        node, path = stack.pop()
        if id(node) in chosen:
            out += _content([*blocks(node, path)], template)
        else:
            stack += [(c, path if c.tag in _INLINE else f"{path}/{c.tag}.{c.kind}") for c in reversed(node.children()) if not c.skipped]
    return " ".join(out)


def article_key(html: Column) -> Column:
    """A hash of a page's title, main headings and longest run of text: versions of one article have the same."""
    # Each piece is a tag, without its opening bracket, and the text up to the next one.
    pieces = F.split(html, "<")
    headings = F.filter(pieces, lambda p: F.lower(F.substring(p, 1, 5)).rlike("^(title|h1[^a-z0-9])"))
    texts = F.transform(F.filter(pieces, lambda p: ~F.lower(F.substring(p, 1, 6)).rlike("^(script|style)")), lambda p: F.trim(F.substring_index(p, ">", -1)))
    longest = F.array_max(F.transform(texts, lambda t: F.struct(F.length(t), t)))
    return F.xxhash64(F.transform(headings, lambda p: F.substring_index(p, ">", -1)), longest)


def wrappers(pages: DataFrame) -> DataFrame:
    """(host, template) for each host with enough different articles; ``pages`` has host, key (a hash of the html) and html."""
    different = pages.where("host is not null and html <> ''").groupBy("host", article_key(F.col("html")).alias("article")).agg(F.min("key").alias("key"))
    few = different.withColumn("n", F.row_number().over(Window.partitionBy("host").orderBy("key"))).where(F.col("n") <= ALIGNED)
    few = materialize(few.select("host", "key"))
    some = pages.join(few, ["host", "key"]).groupBy("host", "key").agg(F.min("html").alias("html"))

    def induce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(batch.num_rows):
                part = batch.slice(start, 1)
                found = wrapper(part.column("htmls")[0].as_py())
                yield pa.record_batch([part.column("host"), pa.array([found], pa.list_(pa.int64()))], ["host", "template"])

    by_host = some.groupBy("host").agg(F.sort_array(F.collect_list("html")).alias("htmls"))  # at most ALIGNED pages each
    return materialize(by_host.mapInArrow(induce, "host string, template array<long>").where(F.size("template") > 0))


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id_col, url_col, text, n_chars) for every row of ``pages``.

    Null and empty pages give an empty text.  A page whose address is null or has
    no host is read without a wrapper.  Repeated rows and rows without an id are
    read like any other; other columns are ignored; an empty table gives an empty
    result.
    """
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(url_col).alias("url"),
        F.lower(F.try_parse_url(F.col(url_col), F.lit("HOST"))).alias("host"),
        F.xxhash64(html_col).alias("key"),
        F.col(html_col).alias("html"),
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, htmls in text_slices(batches, 100):
            texts = [extract(h, set(t or ())) for h, t in zip(htmls, part.column("template").to_pylist())]
            yield pa.record_batch([*part.columns[:2], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["id", "url", "text", "n_chars"])

    wrapped = rows.join(wrappers(rows), "host", "left").select("id", "url", "template", "html")
    found = wrapped.mapInArrow(read, "id long, url string, text string, n_chars long")
    return found.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", "n_chars")
