"""Main text of web pages, after removal of what a site repeats on its pages.

Every element that can hold others gets a hash of its subtree: tag, text and children. Spark counts on
how many different pages of a host each subtree occurs, or, within an article, in how many different
articles. What recurs is the site's template and is deleted. Paragraphs, headings and list items stay
even if they recur, since authors repeat sentences such as licence lines. From what is left, elements that
are marked as something other than the article go, and the text of the remaining blocks is returned in
page order.

Neither rule removes an element that holds the article, or most of the text there is.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import settled, whole_text

#: A subtree is template from this many different pages or articles of the host.
MIN_PAGES = 5

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set("""address article aside blockquote body caption center dd details dialog dir div dl
dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav
ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Elements that may be template. The others hold text of their own.
CONTAINERS = set("""aside center details dialog dir div dl fieldset figure footer form header hgroup menu
nav ol section table ul""".split())
#: Elements without article text, wherever they are.
NEVER = set("""aside button datalist dialog footer head iframe input menu nav noscript object script
select style svg template textarea title""".split())
#: Words in a class, id or role that mark something other than the article.
MARK_WORDS = (r"ads?|advert\w*|banner|breadcrumbs?|consent|cookies?|footer|masthead|menu|modal|nav\w*|"
              r"newsletter|notice|pagination|popup|promo\w*|share|sharing|sidebar|social|sponsor\w*|"
              r"subscribe|toolbar|widget")
#: Words that mark what readers wrote, or other articles. It may be longer than the article.
OTHER_WORDS = r"comments?|disqus|related|replies"
MARKS = re.compile(rf"(?:^|[\s_-])(?:{MARK_WORDS}|{OTHER_WORDS})(?:$|[\s_-])", re.I)
OTHERS = re.compile(rf"(?:^|[\s_-])(?:{OTHER_WORDS})(?:$|[\s_-])", re.I)
WHOLE_MARKS = re.compile(rf"(?:^|\s)(?:{MARK_WORDS}|{OTHER_WORDS})(?:$|\s)", re.I)
#: Names that say how an element looks or what stands beside it, as in ``has-sidebar`` or ``nav-open``.
STATES = re.compile(r"(?<!\S)(?:(?:has|have|with|without|no|not|is|js|show|hide)[_-]\S*|"
                    r"\S*[_-](?:open|opened|closed|collapsed|expanded|enabled|disabled|active|visible|hidden))"
                    r"(?!\S)", re.I)
#: A start tag of the key ends an open element of the values that has no end tag.
ENDS = {**dict.fromkeys(BLOCKS - {"li", "dd", "dt", "td", "th", "tr"}, {"p"}),
        "li": {"li", "p"}, "dd": {"dd", "dt", "p"}, "dt": {"dd", "dt", "p"}, "option": {"option"},
        "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "tr": {"tr", "td", "th", "p"}}
#: An open element of these keeps what is outside it from being ended.
WALLS = {"table", "ul", "ol", "dl", "select", "article", "section", "div", "main", "body"}


class Element:
    """``size`` is the length of the text in it, without that of readers' comments and other articles.
    ``holds`` says whether it has the article."""

    __slots__ = ("tag", "marks", "children", "size", "holds")

    def __init__(self, tag: str, marks: str = ""):
        self.tag, self.marks = tag, STATES.sub("", marks)
        self.children: list[Element | str] = []
        self.size, self.holds = 0, False

    @property
    def is_main(self) -> bool:
        return self.tag in ("article", "main") and not MARKS.search(self.marks)

    def is_unwanted(self, inside: bool, whole: int) -> bool:
        """Whether it is something other than the article. ``inside`` one, ``whole`` is the length of the
        article's text, else that of the page's."""
        if self.tag in NEVER:
            return True
        if self.holds or self.tag in ("html", "body"):
            return False
        if self.tag == "header" and not inside or OTHERS.search(self.marks):
            return True
        marks = MARKS if self.tag in CONTAINERS else WHOLE_MARKS
        return (self.tag == "form" or bool(marks.search(self.marks))) and 2 * self.size <= whole


class PageTree(HTMLParser):
    """The elements of a page; end tags that are missing or misplaced are made up for."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Element("")
        self.open = [self.root]
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.feed(html)
        self.close()
        measure(self.root)

    def _end(self, at: int) -> None:
        for element in self.open[at:]:
            self.places[element.tag].pop()
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        ended = [self.places[other] for other in ENDS.get(tag, ()) if self.places[other]]
        if ended:
            wall = max((self.places[other][-1] for other in WALLS if self.places[other]), default=0)
            at = min((places[bisect(places, wall)] for places in ended if places[-1] > wall), default=0)
            if at:
                self._end(at)
        marks = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        element = Element(tag, marks)
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.places[tag].append(len(self.open))
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.places[tag]:
            self._end(self.places[tag][-1])

    def handle_data(self, data: str) -> None:
        self.open[-1].children.append(data)


def walk(root: Element) -> Iterator[tuple[Element, bool]]:
    """Elements in page order with False, and each again with True after its children."""
    stack = [(root, False)]
    while stack:
        element, done = stack.pop()
        yield element, done
        if not done:
            stack.append((element, True))
            stack.extend((x, False) for x in reversed(element.children) if isinstance(x, Element))


def measure(root: Element) -> None:
    """Set ``size`` and ``holds`` of all elements."""
    for element, done in walk(root):
        if done and element.tag not in NEVER:
            inner = [x for x in element.children if isinstance(x, Element)]
            element.size = sum(len(x.strip()) for x in element.children if isinstance(x, str)) + sum(
                x.size for x in inner)
            element.holds = element.is_main or any(x.holds for x in inner)
            if not element.holds and OTHERS.search(element.marks):
                element.size = 0


def subtree_hashes(root: Element) -> dict[Element, tuple[int, int]]:
    """For each subtree that may be template a signed 64-bit hash, and that of the article or page which
    it stands in."""
    prints: dict[Element, int] = {}
    homes: list[Element] = [root]
    found: list[tuple[Element, Element]] = []
    for element, done in walk(root):
        if not done:
            if element.is_main:
                homes.append(element)
            continue
        parts = [str(prints[x]) if isinstance(x, Element) else " ".join(x.split())
                 for x in element.children]
        prints[element] = xxhash.xxh64_intdigest("\0".join([element.tag, *parts])) - (1 << 63)
        if element.is_main:
            homes.pop()
        elif element.tag in CONTAINERS and not element.holds and any(parts) and (
                2 * element.size <= homes[-1].size):
            found.append((element, homes[-1]))
    return {element: (prints[element], prints[home]) for element, home in found}


def main_text(html: str, template: set[int]) -> str:
    """The article's blocks, one per line, without subtrees whose hash is in ``template``."""
    root = PageTree(html).root
    prints = subtree_hashes(root) if template else {}
    gone = {element for element, (own, _) in prints.items() if own in template}
    blocks: list[str] = []
    mains: list[str] = []
    line: list[str] = []
    inside = 0
    sizes = [root.size]

    def end_block() -> None:
        text = " ".join("".join(line).split())
        line.clear()
        if text:
            (mains if inside else blocks).append(text)

    stack: list[tuple[Element | str, bool]] = [(root, False)]
    while stack:
        node, done = stack.pop()
        if isinstance(node, str):
            line.append(node)
            continue
        unwanted = not done and (node in gone or node.is_unwanted(bool(inside), sizes[-1]))
        if node.tag in BLOCKS:
            end_block()
        elif node.tag == "br":
            line.append(" ")
        if done:
            if node.is_main:
                inside -= 1
                sizes.pop()
        elif not unwanted:
            if node.is_main:
                inside += 1
                sizes.append(node.size)
            stack.append((node, True))
            stack.extend((child, False) for child in reversed(node.children))
    end_block()
    return "\n".join(mains or blocks)


def _host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^/]*//([^/?#]*)", 1))


def _subtrees(pages: pa.Array) -> pa.Array:
    found = [sorted(set(subtree_hashes(PageTree(page.as_py()).root).values())) for page in pages]
    return pa.array([[{"subtree": own, "home": home} for own, home in page] for page in found],
                    pa.list_(pa.struct([("subtree", pa.int64()), ("home", pa.int64())])))


def _texts(pages: pa.Array, templates: pa.Array) -> pa.Array:
    return pa.array([main_text(page.as_py(), set(template.as_py() or ()))
                     for page, template in zip(pages, templates)], pa.string())


def page_subtrees(pages: DataFrame) -> DataFrame:
    """``host``, ``page``, ``subtree`` and ``home``, the article or page that the subtree stands in."""
    subtrees = F.arrow_udf(_subtrees, "array<struct<subtree long, home long>>")
    return pages.select("host", "page", F.inline(subtrees("html"))).distinct()


def page_templates(subtrees: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """``page`` and ``template``, the hashes of its subtrees that recur in different articles or on
    different pages of the host. The list isn't longer than the page."""
    recurring = (subtrees.select("host", "subtree", "home").distinct().groupBy("host", "subtree").count()
                 .filter(F.col("count") >= min_pages).select("host", "subtree"))
    return (subtrees.join(recurring, ["host", "subtree"]).groupBy("page")
            .agg(F.collect_set("subtree").alias("template")))


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                 html_column: str = "html") -> DataFrame:
    """One row per page: ``page_id``, ``url`` and ``text``, the blocks of its article.

    White space within a block becomes one space; blocks are joined by line breaks. NULL and
    empty pages, and pages without article text, give an empty text. Pages without a URL count
    as one host. Repeated rows give repeated results, and copies of a page count once. Columns other than
    the three aren't read.
    """
    host = _host(F.col(url_column))
    html = whole_text(html_column)
    chosen = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"),
                          host.alias("host"), html.alias("html"),
                          F.unhex(F.md5(F.concat_ws("\n", host, html).cast("binary"))).alias("page"))
    templates = page_templates(settled(page_subtrees(chosen)))
    text = F.arrow_udf(_texts, "string")
    return chosen.join(templates, "page", "left").select(
        "page_id", "url", text("html", "template").alias("text"))


def page_texts(pages: DataFrame) -> DataFrame:
    """The article text of all pages with its length in code points."""
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
