"""Main text of web pages, from parser events and text-to-tag ratios.

The standard library's parser streams its events; text gathers in blocks, and each
block knows how many tags it took. The ratio of text to tags is high in running
text and low in menus. Smoothed over neighbouring blocks with a Gaussian, it passes
a threshold in clusters. These clusters choose the region of the page that holds
the article. It widens to the article element around it or, without one, to regions
that add only article text. Every block of it is kept, so a short paragraph isn't lost
among long ones, and so are headings and paragraphs beside it. Elements that never hold
article text, such as menus, forms and reader comments, are left out everywhere.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from html.parser import HTMLParser
from statistics import pstdev

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from policylens.config import ship_package
from policylens.llm.storage import table

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav "
    "ol p pre section summary table tbody tfoot thead tr ul".split()
)
REGIONS = frozenset("html body main article section div table td".split())
PROSE = frozenset("h1 h2 h3 h4 h5 h6 p blockquote pre".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
LEFT_OUT = frozenset(
    "head title script style noscript template nav aside footer form button select textarea iframe "
    "object svg canvas audio video dialog menu".split()
)
# Names in class, id or role that mark notices, adverts, reader comments and the page's frame.
LEFT_OUT_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "contentinfo cookie cookies disqus footer masthead menu nav navbar navigation newsletter notice "
    "pagination popup promo promoted replies respond sidebar sponsor sponsored subscribe toolbar".split()
)
# Names that mark such parts too, but may also name a part of an article that is about them.
DOUBTFUL_NAMES = frozenset("related search share sharing social widget".split())
# What compound names add without a meaning of their own, as in left-sidebar or comments-section.
PLAIN_NAMES = frozenset(
    "area article articles block bottom box buttons container content entry global inner left list main "
    "page post posts reader right section site top user wrap wrapper".split()
)
# Never left out for their names.
ALWAYS_KEPT = frozenset("html body main article h1 h2 h3 h4 h5 h6".split())
# Elements that a page may leave open before its article starts, even where end tags are in place elsewhere.
OFTEN_OPEN = frozenset("nav head header menu".split())
LEAST_SENTENCE_WORDS = 6
SMOOTHING_RADIUS = 2
REGION_SHARE = 0.8
SCHEMA = "page_id long, url string, text string, n_chars long"


class _Blocks(HTMLParser):
    """Blocks as (text, tags, regions that hold the block, whether it is a heading or paragraph)."""

    def __init__(self, kept: frozenset[int] = frozenset(), unclosed: frozenset[str] = OFTEN_OPEN) -> None:
        """``kept`` has the numbers of elements that aren't left out for their names."""
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, tuple[int, ...], bool]] = []
        self.region_tags: dict[int, str] = {}
        self._open: list[tuple[str, bool]] = []  # tag, whether it is left out
        self._regions: list[tuple[int, int]] = []  # depth, number
        self._numbered = 0
        self._left_out = 0
        self._kept = kept
        self._unclosed = unclosed
        # Text of elements with doubtful names; those with links or controls aren't listed.
        self.doubtful: dict[int, list[str]] = {}
        self._started = 0
        self._named: list[tuple[int, int]] = []  # depth, number of elements left out for their names
        # Such elements around the least enclosed article and top heading.
        self.around: dict[str, frozenset[int]] = {}
        self._data: list[str] = []
        self._tags = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self._data).split())
        if text:
            inside = next((tag for tag, _ in reversed(self._open) if tag in BLOCKS), "")
            self.blocks.append((text, self._tags, tuple(number for _, number in self._regions), inside in PROSE))
        self._data.clear()
        self._tags = 0

    def _close(self, depth: int) -> None:
        while len(self._open) > depth:
            self._left_out -= self._open.pop()[1]
        while self._regions and self._regions[-1][0] >= depth:
            self._regions.pop()
        while self._named and self._named[-1][0] >= depth:
            self._named.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_block()
            if self._open and self._open[-1][0] == "p":
                self._close(len(self._open) - 1)
        elif tag in ("br", "td", "th"):
            self._data.append(" ")
        self._tags += 1
        self._started += 1
        if tag in VOID:
            return
        if tag in ("article", "main", "body") and self._left_out:
            # A menu or sidebar that was never closed ends where the article begins.
            first = next(depth for depth, (_, out) in enumerate(self._open) if out)
            if self._open[first][0] in self._unclosed:
                self._close(first)
        out = tag in LEFT_OUT or self._hidden(tag, attrs)
        if tag in ("a", "button", "form"):
            for _, number in self._named:
                self.doubtful.pop(number, None)
        names = set() if out or self._started in self._kept else _left_out_names(tag, attrs)
        if names:
            out = True
            self._named.append((len(self._open), self._started))
            if names <= DOUBTFUL_NAMES:
                self.doubtful[self._started] = []
        if tag in ("article", "h1") and self._left_out == len(self._named):
            named = frozenset(number for _, number in self._named)
            self.around[tag] = min(self.around.get(tag, named), named, key=len)
        self._open.append((tag, out))
        self._left_out += out
        if tag in REGIONS:
            self._numbered += 1
            self._regions.append((len(self._open) - 1, self._numbered))
            self.region_tags[self._numbered] = tag

    def _hidden(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag == "header":
            return not any(name in ("article", "main") for name, _ in self._open)
        if tag in ("html", "body", "main"):
            return False
        return any(name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
        self._tags += 1
        for depth in range(len(self._open) - 1, -1, -1):
            if self._open[depth][0] == tag:
                self._close(depth)
                return
            if self._open[depth][0] in ("article", "main", "body") and tag not in REGIONS:
                return  # a stray end tag closes nothing outside its region

    def handle_data(self, data: str) -> None:
        if not self._left_out:
            self._data.append(data)
        for _, number in self._named:
            if number in self.doubtful:
                self.doubtful[number].append(data)

    def close(self) -> None:
        super().close()
        self._end_block()


def _left_out_names(tag: str, attrs: list[tuple[str, str | None]]) -> set[str]:
    """The words for which a block is left out. Text inside a line never is."""
    found: set[str] = set()
    if tag in ALWAYS_KEPT or tag == "header" or tag not in BLOCKS:
        return found
    for name, value in attrs:
        if name in ("class", "id", "role") and value:
            for own in value.lower().split():
                words = {word for word in own.replace("_", "-").split("-") if word} - PLAIN_NAMES
                if words <= LEFT_OUT_NAMES | DOUBTFUL_NAMES:
                    found |= words
    return found


def _parsed(html: str, kept: frozenset[int] = frozenset()) -> _Blocks:
    lower = html.lower()
    unclosed = {tag for tag in LEFT_OUT & BLOCKS if lower.count(f"<{tag}") > lower.count(f"</{tag}")}
    parser = _Blocks(kept, OFTEN_OPEN | unclosed)
    parser.feed(html)
    parser.close()
    return parser


def _is_sentence(text: str) -> bool:
    return len(text.split()) >= LEAST_SENTENCE_WORDS and text.rstrip()[-1] in ".!?…。"


def _page(html: str) -> _Blocks:
    """The parsed page.

    An element with a doubtful name is kept if it reads like prose. One that holds the
    article, and with it most text, isn't left out for its name.
    """
    page = _parsed(html)
    prose = frozenset(number for number, parts in page.doubtful.items() if _is_sentence("".join(parts)))
    if prose:
        page = _parsed(html, prose)
    around = page.around.get("article", page.around.get("h1"))
    if around:
        whole = _parsed(html, prose | around)
        if sum(len(text) for text, *_ in whole.blocks) > 2 * sum(len(text) for text, *_ in page.blocks):
            return whole
    return page


def smooth(values: list[float], radius: int = SMOOTHING_RADIUS) -> list[float]:
    """Gaussian smoothing; at the ends, the weights inside the list count."""
    weights = [math.exp(-(d * d) / (2 * (radius / 2) ** 2)) for d in range(-radius, radius + 1)]
    out = []
    for i in range(len(values)):
        inside = [(w, values[i + d]) for d, w in zip(range(-radius, radius + 1), weights) if 0 <= i + d < len(values)]
        out.append(sum(w * v for w, v in inside) / sum(w for w, _ in inside))
    return out


def main_text(html: str) -> str:
    """The article's blocks, one a line; empty if the page has no text."""
    parser = _page(html)
    blocks = parser.blocks
    if not blocks:
        return ""
    ratios = smooth([len(text) / max(1, tags) for text, tags, *_ in blocks])
    threshold = min(pstdev(ratios), max(ratios))
    weight: dict[int, int] = {}
    total = 0
    for (text, _, regions, _), ratio in zip(blocks, ratios):
        if ratio >= threshold:
            total += len(text)
            for region in regions:
                weight[region] = weight.get(region, 0) + len(text)
    # Inner regions have higher numbers: the innermost that holds most of the text.
    region = max((r for r, held in weight.items() if held >= REGION_SHARE * total), default=None)
    if region is None:
        return "\n".join(text for text, *_ in blocks)
    around = next(regions[: regions.index(region) + 1] for _, _, regions, _ in blocks if region in regions)
    whole = [r for tag in ("article", "main") for r in around if parser.region_tags[r] == tag]
    if whole:
        region, around = whole[0], ()
    article_text = [prose or ratio >= threshold for (*_, prose), ratio in zip(blocks, ratios)]
    for wider in reversed(around):
        if all(fits for (_, _, regions, _), fits in zip(blocks, article_text) if wider in regions and region not in regions):
            region = wider
    return "\n".join(
        text
        for (text, _, regions, _), fits in zip(blocks, article_text)
        if region in regions or fits and regions and regions[-1] in around
    )


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its ``n_chars``; null html has an empty text."""
    ship_package(pages.sparkSession)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(html or "") for html in batch["html"]]
            yield pd.DataFrame(
                {"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [*map(len, texts)]}
            )

    return pages.select("page_id", "url", "html").mapInPandas(extract, SCHEMA)


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_texts(table(spark, folder, "pages"))
