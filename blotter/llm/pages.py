"""Main text of web pages, without the parts that a site repeats around it.

Every element's subtree is hashed, and Spark counts on how many pages of a host
each hash occurs. Subtrees that recur on many of them are the site's template and
are deleted whatever their tag, besides elements whose tag, role or class says that
they aren't content. Passages that only a few pages quote stay. Subtrees go with
whole lines only, so a common name or link inside a sentence stays too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.sizes import join_checked
from blotter.session import table_path

# A subtree belongs to the template when more than this share of a host's pages hold it ...
MAX_SHARE = 0.5
# ... and at least so many.
MIN_PAGES = 5

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold the main text.
FURNITURE = frozenset(
    "head script style template noscript iframe object svg canvas nav header footer aside form button select textarea dialog menu".split()
)
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar form".split())
# Words in a class or id that mark menus, notices, adverts and the like.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer"
    " header menu modal nav navbar navigation newsletter notice notices popup promo related share sharing sidebar social sponsor sponsored"
    " subscribe widget".split()
)
# First words of an article's class or id that make it a comment, a teaser or an advert. Topics are named there too, so other marks don't count.
ARTICLE_MARKS = frozenset("ad advert advertisement comment promo related sponsored teaser".split())
# Elements that end the line before and after them.
BLOCKS = frozenset(
    "address article blockquote body dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html li main ol p pre section summary"
    " table tbody tfoot thead tr ul caption".split()
)
# An open element of the second kind ends when one of the first kind starts.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_WORD = re.compile(r"[^\W_]")
_SCOPES = frozenset("ul ol dl table article section main body td th div blockquote".split())


class Element:
    """An element with its parts in order: texts and elements."""

    __slots__ = ("tag", "attrs", "parts")

    def __init__(self, tag: str, attrs: dict[str, str | None]):
        self.tag, self.attrs, self.parts = tag, attrs, []

    def elements(self) -> Iterator[Element]:
        """All elements below, in page order, without recursion."""
        waiting = [x for x in reversed(self.parts) if isinstance(x, Element)]
        while waiting:
            yield (element := waiting.pop())
            waiting += [x for x in reversed(element.parts) if isinstance(x, Element)]

    def is_furniture(self) -> bool:
        """Whether tag, role, class or id says that this isn't main text."""
        if self.tag in FURNITURE or "hidden" in self.attrs or (self.attrs.get("role") or "").lower() in ROLES:
            return True
        named = f"{self.attrs.get('class') or ''} {self.attrs.get('id') or ''}"
        if self.tag == "article":
            return any(re.split("[_-]", x)[0] in ARTICLE_MARKS for x in named.lower().split())
        return self.tag not in ("html", "body", "main") and not MARKS.isdisjoint(re.split(r"[\s_-]+", named.lower()))


class _Tree(HTMLParser):
    """Builds the element tree; unclosed and stray tags are put right as browsers do for these cases."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html", {})
        self.open = [self.root]
        # Open elements by tag, so that a stray end tag is told without a search.
        self.counts = Counter()

    def _end(self, tags: set[str], scopes: frozenset[str] = frozenset()) -> None:
        if not any(self.counts[x] for x in tags):
            return
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag in tags:
                self.counts.subtract(x.tag for x in self.open[k:])
                del self.open[k:]
                return
            if self.open[k].tag in scopes:
                return

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self._end({"p"}, _SCOPES)
        if tag in _ENDS:
            self._end(_ENDS[tag], _SCOPES - {"td", "th"} if tag in ("td", "th", "tr") else _SCOPES)
        element = Element(tag, dict(attrs))
        self.open[-1].parts.append(element)
        if tag not in VOID:
            self.open.append(element)
            self.counts[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self._end({tag})

    def parse_marked_section(self, i, report=1):
        # Browsers take a section such as <![if ...]> for a comment, whatever it says.
        return self.parse_bogus_comment(i, report)

    def handle_data(self, data):
        self.open[-1].parts.append(data)


def parse(html: str) -> Element:
    """Root of the element tree of a page."""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    return tree.root


def subtree_hashes(root: Element) -> dict[int, int]:
    """Hash of tag, class and content of every element below ``root``, by ``id`` of the element."""
    hashes: dict[int, int] = {}
    for element in reversed([root, *root.elements()]):
        digest = xxhash.xxh64(f"{element.tag} {element.attrs.get('class') or ''}".encode("utf-8", "surrogatepass"))
        for part in element.parts:
            digest.update(hashes[id(part)].to_bytes(8, "little") if isinstance(part, Element) else " ".join(part.split()).encode("utf-8", "surrogatepass"))
        hashes[id(element)] = digest.intdigest()
    return hashes


def main_elements(root: Element) -> list[Element]:
    """The outermost main and article elements in page order, else the whole page."""
    found: list[Element] = []
    waiting = [root]
    while waiting:
        element = waiting.pop()
        if element is not root and element.is_furniture():
            continue
        if element.tag in ("article", "main") or (element.attrs.get("role") or "").lower() == "main":
            found.append(element)
        else:
            waiting += [x for x in reversed(element.parts) if isinstance(x, Element)]
    return found or [root]


def whole_lines(root: Element) -> list[Element]:
    """Elements with words that share no line with words outside them."""
    lines: list[int] = []
    spans: list[tuple[Element, int, int]] = []
    line, waiting = 0, [root]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            if _WORD.search(part):
                lines.append(line)
        elif isinstance(part, tuple):
            element, start = part
            line += element.tag in BLOCKS
            if start < len(lines):
                spans.append((element, start, len(lines)))
        else:
            line += part.tag in BLOCKS
            waiting += [(part, len(lines)), *reversed(part.parts)]
    edges = [True, *(a != b for a, b in zip(lines, lines[1:])), True]
    return [element for element, start, end in spans if edges[start] and edges[end]]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _text(root: Element, dropped: set[int]) -> str:
    """Text blocks of the main elements, one to a line, without furniture and elements whose ``id`` is in ``dropped``."""
    pieces: list[str] = []
    waiting: list[Element | str] = [x for main in reversed(main_elements(root)) for x in (main, "\0")]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            pieces.append(part)
        elif not (id(part) in dropped or part.is_furniture()):
            edge = "\0" if part.tag in BLOCKS else " " if part.tag in ("br", "td", "th") else ""
            waiting += [edge, *reversed([x.replace("\0", " ") if isinstance(x, str) else x for x in part.parts]), edge]
    blocks = (" ".join(x.split()) for x in "".join(pieces).split("\0"))
    return "\n".join(x for x in blocks if x)


def template_candidates(html: str) -> tuple[int, set[int]]:
    """Hash of a page's text, and those of the subtrees that its site's template may consist of, as signed longs."""
    root = parse(html)
    hashes = subtree_hashes(root)
    text = xxhash.xxh64_intdigest(_text(root, set()).encode("utf-8", "surrogatepass"))
    return _signed(text), {_signed(hashes[id(x)]) for x in whole_lines(root)}


def extract(html: str, template: set[int]) -> str:
    """Text blocks of the main elements in page order, one to a line, without furniture and ``template`` subtrees."""
    root = parse(html)
    hashes = subtree_hashes(root) if template else {}
    return _text(root, {id(x) for x in whole_lines(root) if _signed(hashes[id(x)]) in template} if template else set())


def site_templates(pages: DataFrame, html: str, host: Column, max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """``(host, template)``: hashes of the subtrees that recur on many pages of each host.

    Pages with the same text count once, so a page that its host holds many times isn't
    taken for template. A host has at most (elements per page) / ``max_share`` of them,
    however many pages it has.
    """

    @F.pandas_udf("text long, hashes array<long>")
    def candidates(values: pd.Series) -> pd.DataFrame:
        found = [template_candidates(x or "") for x in values]
        # The null hash counts the host's pages in the same pass.
        return pd.DataFrame({"text": [x for x, _ in found], "hashes": [[None, *sorted(x)] for _, x in found]})

    counts = pages.select(host.alias("host"), F.col(html).alias("html")).filter(F.col("host").isNotNull())
    counts = counts.select("host", candidates("html").alias("page")).select("host", "page.text", F.explode("page.hashes").alias("hash"))
    counts = counts.groupBy("host", "hash").agg(F.count_distinct("text").alias("count"))
    # Used twice below; written down, the pages are parsed once.
    counts = counts.filter(F.col("hash").isNull() | (F.col("count") >= min_pages)).checkpoint()
    totals = counts.filter(F.col("hash").isNull()).select("host", F.col("count").alias("pages"))
    frequent = counts.filter(F.col("hash").isNotNull()).join(totals, "host")
    return frequent.filter(F.col("count") > max_share * F.col("pages")).groupBy("host").agg(F.collect_set("hash").alias("template"))


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html", max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """``pages`` with the column ``main_text``; it is empty if there is none or ``html`` is null.

    A page without a readable host has no site and loses only marked elements.
    A host in another case is the same host.
    """
    host = F.lower(F.try_parse_url(F.col(url), F.lit("HOST")))

    @F.pandas_udf("string")
    def extracted(values: pd.Series, templates: pd.Series) -> pd.Series:
        return pd.Series([extract(x, set() if t is None else set(t)) if x else "" for x, t in zip(values, templates)], dtype=object)

    found = site_templates(pages, html, host, max_share, min_pages).select(F.col("host").alias("__host"), F.col("template").alias("__template"))
    joined = join_checked(pages, found, F.lower(F.try_parse_url(pages[url], F.lit("HOST"))) == F.col("__host"), "left")
    return joined.select(*[pages[c] for c in pages.columns], extracted(pages[html], F.col("__template")).alias("main_text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = extract_main_text(spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
