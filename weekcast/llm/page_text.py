"""Main text of web pages: parser events, text per tag of each line, smoothing and thresholds.

The standard library's parser reads a page as a stream of events.  Each block
element gives a line with its text and the number of tags around it.  The ratio of
characters to tags is high in prose and low in menus and link lists; from a full
paragraph on it counts as equally high, so that one very long line does not set the
measure for a page.  A Gaussian filter evens it out over neighbouring lines, and lines
at or above one standard deviation of the smoothed ratios are clustered as content.
The innermost container that holds all these lines is the article: its other lines,
such as headings and short paragraphs, belong to it, too.  Lists that hold nothing but
links and stay below the same measure are menus wherever they stand.

Elements that are no article by their meaning never give lines: scripts, styles,
navigation, page headers and footers, asides, forms, and containers whose class,
id or role names an advert, a sidebar, a notice, comments and the like.  Headings and
paragraphs may have any name.  In articles and sections, where ids are often made from
headings, only whole class names and usual compounds such as "related-posts" count.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

SMOOTHING = 1.0
FULL_PARAGRAPH = 100

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
NO_ARTICLE = set("script style noscript template head title nav menu header footer aside form fieldset button select textarea "
                 "dialog iframe object svg canvas audio video".split())
BLOCKS = set("address article blockquote body caption center dd details dir div dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr "
             "html legend li main ol p pre search section summary table tbody tfoot thead tr ul".split()) | NO_ARTICLE
CONTAINERS = set("article main section div body td blockquote".split())
LISTS = {"ul", "ol"}
CLOSES_PARAGRAPH = BLOCKS - {"body", "html", "caption", "tbody", "tfoot", "thead", "tr"}
NO_ARTICLE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banners?|sidebars?|side|widgets?|comments?|commentlist|disqus|replies|respond|"
    r"cookies?|consent|gdpr|notices?|alerts?|popups?|modals?|overlays?|newsletter|subscri\w*|sign-?up|login|search|social|shar(?:e|ing)|"
    r"related|recommend\w*|breadcrumbs?|nav|navbar|navigation|menus?|toolbar|paginat\w*|pager|footer|header|masthead|complementary|contentinfo)"
    r"(?:$|[\s_-])", re.I)
ANY_NAME = set("h1 h2 h3 h4 h5 h6 hgroup p".split())
# a whole class name or role inside an article
WHOLE_NAMES = re.compile(NO_ARTICLE_NAMES.pattern.replace(r"[\s_-]", r"\s"), re.I)
# a whole class name or id inside an article
COMPOUND_NAMES = re.compile(
    r"(?:^|\s)(?:(?:related|recommended|popular|latest|more)[_-](?:posts?|articles?|stories|links?|content|reading|news)|"
    r"(?:social|share|sharing)[_-](?:links?|buttons?|icons?|bar|media|share|tools)|comments?[_-](?:list|section|form|area|thread|wrapper)|"
    r"(?:cookies?|consent|gdpr)[_-](?:banner|notice|bar|consent|popup)|(?:ads?|advert|advertisement|sponsored|promo|banner)[_-](?:\d+|ad|box|banner|container|slot|unit|wrapper|content|block)|"
    r"(?:newsletter|login|search|subscribe|sign-?up)[_-](?:form|box|bar|widget|modal|popup|sign-?up|subscribe)|"
    r"(?:site|page|post|entry|article)[_-](?:nav|navigation|footer|sidebar|comments|ads?)|(?:nav|navigation|menu)[_-](?:menu|links?|bar|list)|"
    r"sidebar[_-](?:left|right|widget|content)|disqus[_-]thread|comments|respond|sidebar|breadcrumbs?)(?:$|\s)", re.I)


# readers' comments are often marked up as articles of their own
COMMENT_NAMES = re.compile(r"(?:^|\s)(?:(?:user-?)?comments?|reply|replies|comment[_-](?:\d+|body|item|content|text))(?:$|\s)", re.I)
WORD = re.compile(r"\w")
NOT_SHOWN = re.compile(r"(?:^|[;\s])(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.I)


def names_no_article(tag: str, attrs: list, in_article: bool) -> bool:
    """Whether an element's class, id, role or style says that it is no part of an article."""
    if any(k == "hidden" or k == "style" and v and NOT_SHOWN.search(v) for k, v in attrs):
        return True
    if tag == "article":
        return any(v and k in ("class", "id", "itemprop") and COMMENT_NAMES.search(v) for k, v in attrs)
    if tag in ANY_NAME or tag in ("html", "body", "main"):
        return False
    for key, value in attrs:
        if value and key in ("class", "id", "role"):
            if not (in_article or tag == "section"):
                if NO_ARTICLE_NAMES.search(value):
                    return True
            elif COMPOUND_NAMES.search(value) or key != "id" and WHOLE_NAMES.search(value):
                return True
    return False


class Element(NamedTuple):
    """An open element with what its text inherits."""
    tag: str
    outside: bool  # inside something that is no article
    container: int
    outer_list: int  # the outermost list around it, 0 for none
    linked: bool


class Line(NamedTuple):
    text: str
    tags: int
    container: int
    outer_list: int
    plain: bool  # whether there are words outside links


class Lines(HTMLParser):
    """The lines of a page: text, tags and the container that each lies in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("", False, 0, 0, False)]
        self.times: Counter[str] = Counter()  # how many of each tag are open
        self.lines: list[Line] = []
        self.in_article: list[bool] = [False]  # by container: whether it is or lies in an article or main element
        self.parents = [0]  # by container: the one around it; the page itself is 0
        self.lists = 0
        self.text: list[str] = []
        self.tags, self.plain = 0, False

    def flush(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                self.lines.append(Line(text, self.tags, self.open[-1].container, self.open[-1].outer_list, self.plain))
            self.text = []
        self.tags, self.plain = 0, False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS:
            if tag in CLOSES_PARAGRAPH:
                self.leave("p", within=CONTAINERS)
            if tag == "li":
                self.leave("li", within=LISTS)
            self.flush()
        elif tag in ("br", "td", "th"):
            self.text.append(" ")
        self.tags += 1
        if tag in VOID:
            return
        _, outside, container, outer_list, linked = self.open[-1]
        outside = outside or tag in NO_ARTICLE or names_no_article(tag, attrs, self.in_article[container])
        if tag in CONTAINERS:
            self.in_article.append(self.in_article[container] or tag in ("article", "main"))
            self.parents.append(container)
            container = len(self.in_article) - 1
        if tag in LISTS and not outer_list:
            self.lists += 1
            outer_list = self.lists
        self.times[tag] += 1
        self.open.append(Element(tag, outside, container, outer_list, linked or tag == "a"))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        self.tags += 1
        self.leave(tag, within=CONTAINERS if tag not in BLOCKS else ())

    def finish(self) -> None:
        """Takes what is left after the last event."""
        super().close()
        self.flush()

    def leave(self, tag: str, within: set | tuple) -> None:
        """Closes the innermost such element, unless one of ``within`` lies between."""
        if not self.times[tag]:
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                if tag in BLOCKS:
                    self.flush()
                self.times.subtract(e.tag for e in self.open[i:])
                del self.open[i:]
                return
            if self.open[i].tag in within:
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1].outside:
            self.text.append(data)
            if not self.open[-1].linked:
                self.plain = self.plain or WORD.search(data) is not None

    def around(self, container: int) -> list[int]:
        """The containers from the page down to this one."""
        path = [container]
        while path[-1]:
            path.append(self.parents[path[-1]])
        return path[::-1]


def smoothed(ratio: np.ndarray, sigma: float) -> np.ndarray:
    """Gaussian filter over neighbouring lines, normalised at the ends."""
    reach = int(np.ceil(3 * sigma))
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    total = np.convolve(ratio, weights)[reach:reach + len(ratio)]
    return total / np.convolve(np.ones(len(ratio)), weights)[reach:reach + len(ratio)]


def without_menus(lines: list[Line], ratio: np.ndarray, least: float) -> list[Line]:
    """The lines outside lists of two or more links without other text and with little text per tag."""
    members: dict[int, list[int]] = {}
    for i, line in enumerate(lines):
        if line.outer_list:
            members.setdefault(line.outer_list, []).append(i)
    menus = {k for k, own in members.items() if len(own) > 1 and not any(lines[i].plain for i in own) and ratio[own].mean() < least}
    return [line for line in lines if line.outer_list not in menus]


def main_text(html: str | None, sigma: float = SMOOTHING) -> str:
    """The article of a page, one line per block; empty if the page has none."""
    if not html:
        return ""
    page = Lines()
    page.feed(html)
    page.finish()
    if not page.lines:
        return ""
    own = np.array([min(len(line.text) / max(line.tags, 1), FULL_PARAGRAPH) for line in page.lines])
    ratio = smoothed(own, sigma)
    lines = without_menus(page.lines, own, ratio.std())
    chosen = {page.lines[i].container for i in np.flatnonzero(ratio >= ratio.std())}
    if any(page.in_article[c] for c in chosen):
        return "\n".join(line.text for line in lines if page.in_article[line.container])
    common = page.around(chosen.pop())
    for c in chosen:
        common = [a for a, b in zip(common, page.around(c)) if a == b]
    # containers are numbered in page order, so those inside one follow it
    inside = [False] * len(page.parents)
    for c, parent in enumerate(page.parents):
        inside[c] = c == common[-1] or c > 0 and inside[parent]
    return "\n".join(line.text for line in lines if inside[line.container])


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page, from its whole html.

    ``text`` is the article with one line per block, in page order, and
    ``n_chars`` its number of code points.  Null or empty html and pages without
    an article give an empty text.  Broken markup is read as far as it goes.  Repeated
    rows are extracted one by one, an empty table gives an empty result, and other
    columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                texts = [main_text(h.as_py()) for h in part.column("html")]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                                                  pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        run, "page_id long, url string, text string, n_chars long")
