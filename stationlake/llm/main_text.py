"""The main text of web pages, found by text-to-tag ratio.

Parser events are read as a stream and cut into blocks of text.  The ratio
of text to tags of each block, smoothed over its neighbours, separates dense
from sparse blocks.  The part of the page that holds all dense blocks is the
content region, and all its text is kept apart from boilerplate elements and
menus.  The ratio also tells a part of an article from a box with the same id.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that never hold article text.
BOILERPLATE_TAGS = frozenset("nav header footer aside form script style noscript template iframe object "
                             "button select textarea svg canvas audio video dialog menu title".split())
# Names of a class, id or role that mark notices, adverts, side matter and reader comments.
BOILERPLATE_NAMES = frozenset("ad ads advert adverts advertisement sponsored sponsor promo promotion banner cookie cookies "
                              "consent gdpr notice notification popup modal newsletter subscribe signup paywall nav navbar "
                              "navigation menu breadcrumb breadcrumbs sidebar aside header masthead footer comment comments "
                              "disqus replies respond share sharing social related recommended pagination pager search "
                              "login toolbar widget complementary contentinfo alert skip hidden".split())
# Those of them that mark adverts and reader comments, however much text they hold.
FOREIGN_NAMES = frozenset("ad ads advert adverts advertisement sponsored sponsor promo promotion comment comments disqus "
                          "replies respond".split())
# Words that join the above in longer names, as in site-header; "with-sidebar" says something else.
PLAIN_NAMES = frozenset("site page main global top bottom inner outer list area section block box bar container wrapper wrap "
                        "links buttons posts articles items form text primary secondary thread unit slot".split())
LISTS = frozenset("ul ol table".split())
CONTAINERS = frozenset("html body main article section div center".split()) | LISTS
BLOCKS = CONTAINERS | frozenset("td blockquote p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr th caption pre hr "
                                "figure figcaption address fieldset details summary header footer nav aside form".split())
INLINE_VOID = frozenset("area base br col embed img input link meta param source track wbr hr".split())
LANDMARKS = frozenset(("article", "main"))
NEVER_HIDDEN = LANDMARKS | frozenset("html body h1 h2 h3 h4 h5 h6".split())
# Start tags that end an open element of the same kind when its end tag is missing.
SELF_CLOSING = {"p": BLOCKS - {"p"} | {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
                "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
SMOOTHING = 1.5
# Text outside articles is side matter if they hold this share of the dense text.
ARTICLE_SHARE = 0.8


class Blocks(HTMLParser):
    """Collects text blocks with their number of tags and the containers around them.

    ``around`` gets the numbers of boilerplate elements that have an article
    inside.  Elements whose numbers are in ``spared`` are read as content.
    ``doubtful`` has, for each block, the number of the element around it
    whose id may mark boilerplate or just a place in the article, or 0.
    """

    def __init__(self, spared: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.spared = spared
        self.around: set[int] = set()
        self.texts: list[str] = []
        self.tags: list[int] = []
        self.paths: list[tuple[int, ...]] = []
        self.linked: list[int] = []
        self.doubtful: list[int] = []
        self.landmarks: set[int] = set()
        self.lists: set[int] = set()
        self._open: list[tuple[str, int]] = []
        self._elements = 0
        self._path: tuple[int, ...] = (0,)
        self._count = 0
        self._hidden = 0
        self._words: list[str] = []
        self._tags = 0
        self._links = 0
        self._linked = 0
        self._doubt = 0
        self._doubt_depth = 0

    def end_block(self) -> None:
        text = " ".join("".join(self._words).split())
        if text:
            self.texts.append(text)
            self.tags.append(self._tags)
            self.paths.append(self._path)
            self.linked.append(self._linked)
            self.doubtful.append(self._doubt)
            self._tags = 0
        self._words = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        while self._open and tag in SELF_CLOSING.get(self._open[-1][0], ()):
            self._close()
        self._tags += not self._hidden
        self._elements += 1
        if tag in BLOCKS:
            self.end_block()
        elif tag == "br":
            self._words.append(" ")
        if tag in INLINE_VOID:
            return
        if tag in LANDMARKS and self._hidden:
            self.around.update(number for _, number in self._open if number)
        hidden = tag in BOILERPLATE_TAGS or (tag not in NEVER_HIDDEN and bool(attrs) and marks_boilerplate(attrs))
        if hidden and self._elements not in self.spared and any(name == "article" for name, _ in self._open):
            # An article has its headline in a header of its own, and ids that links lead to.
            if tag == "header":
                hidden = False
            elif tag not in BOILERPLATE_TAGS and is_anchor(attrs):
                hidden = False
                self._doubt = self._doubt or self._elements
        hidden = hidden and self._elements not in self.spared
        self._links += tag == "a"
        self._hidden += hidden
        self._open.append((tag, self._elements if hidden else 0))
        if self._doubt == self._elements:
            self._doubt_depth = len(self._open)
        if tag in CONTAINERS:
            self._count += 1
            self._path = (*self._path, self._count)
            if tag in LANDMARKS:
                self.landmarks.add(self._count)
            elif tag in LISTS:
                self.lists.add(self._count)

    def handle_endtag(self, tag: str) -> None:
        self._tags += not self._hidden
        if any(tag == name for name, _ in self._open):
            while self._close() != tag:
                pass

    def _close(self) -> str:
        tag, number = self._open[-1]
        if tag in BLOCKS:
            self.end_block()
        if self._doubt and len(self._open) == self._doubt_depth:
            self.end_block()
            self._doubt = 0
        self._open.pop()
        self._links -= tag == "a"
        self._hidden -= number > 0
        if tag in CONTAINERS:
            self._path = self._path[:-1]
        return tag

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._words.append(data)
            self._linked += len(data) if self._links else 0


def marks_boilerplate(attrs: list[tuple[str, str | None]]) -> bool:
    """Whether a class, id or role names boilerplate, or the element is hidden."""
    return any(name == "hidden" or (name in ("class", "id", "role") and value and any(map(names_boilerplate, value.lower().split())))
               for name, value in attrs)


def is_anchor(attrs: list[tuple[str, str | None]]) -> bool:
    """Whether only an id names boilerplate, and neither adverts nor reader comments."""
    named = " ".join(value or "" for name, value in attrs if name == "id").lower()
    return (not marks_boilerplate([(name, value) for name, value in attrs if name != "id"])
            and FOREIGN_NAMES.isdisjoint(re.split(r"[^a-z]+", named)))


def names_boilerplate(name: str) -> bool:
    """Whether a whole name stands for boilerplate: ``sidebar`` and ``site-header`` do, ``with-sidebar`` doesn't."""
    words = {word for word in re.split(r"[^a-z]+", name) if len(word) > 1}
    return not BOILERPLATE_NAMES.isdisjoint(words) and words <= BOILERPLATE_NAMES | PLAIN_NAMES


def dense_blocks(lengths: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Which blocks are content: a threshold splits the smoothed text-to-tag ratios in two clusters, and half of it is enough.

    So the shorter paragraphs of a page without menus are content too.
    """
    reach = np.arange(-4, 5)
    kernel = np.exp(-(reach / SMOOTHING) ** 2 / 2)
    ratios = lengths / np.maximum(tags, 1)
    smooth = np.convolve(ratios, kernel / kernel.sum())[4:-4]
    threshold = smooth.mean()
    for _ in range(20):
        above = smooth >= threshold
        moved = (smooth[above].mean() + smooth[~above].mean()) / 2 if not above.all() else threshold
        if moved == threshold:
            break
        threshold = moved
    return ratios >= threshold / 2


def read_blocks(html: str, spared: frozenset[int] = frozenset()) -> Blocks:
    """The text blocks of a page."""
    page = Blocks(spared)
    page.feed(html)
    page.close()
    page.end_block()
    return page


def main_text(html: str) -> str:
    """The text blocks of the content region of a page, one per line; empty if there are none."""
    page = read_blocks(html)
    if page.around:
        # Boilerplate around an article is a frame of the page if most of the text is inside, as with one form around all.
        whole = read_blocks(html, frozenset(page.around))
        if 2 * sum(map(len, page.texts)) < sum(map(len, whole.texts)):
            page = whole
    if not page.texts:
        return ""
    lengths = np.array([len(text) for text in page.texts])
    dense = np.flatnonzero(dense_blocks(lengths, np.array(page.tags)))
    # A part of an article whose id may mean a box is one if it has no dense text.
    boxes = set(page.doubtful) - {page.doubtful[place] for place in dense} - {0}
    articles = [next((container for container in path if container in page.landmarks), None) for path in page.paths]
    inside = [place for place in dense if articles[place] is not None]
    if inside and lengths[inside].sum() >= ARTICLE_SHARE * lengths[dense].sum():
        chosen = {articles[place] for place in inside}
        kept = [article in chosen for article in articles]
    else:
        kept = in_region(page, dense)
    return "\n".join(text for text, keep, box in zip(page.texts, kept, page.doubtful) if keep and box not in boxes)


def in_region(page: Blocks, dense: np.ndarray) -> list[bool]:
    """Which blocks lie in the smallest container of all dense blocks, apart from the menus above and below those."""
    region = os.path.commonprefix([page.paths[place] for place in dense])
    while region[-1] in page.lists:
        region = region[:-1]
    depth = len(region)
    parts = [path[:depth + 1] if path[:depth] == region else None for path in page.paths]
    sizes: Counter[tuple[int, ...]] = Counter()
    for place, part in enumerate(parts):
        if part and len(part) > depth:
            sizes[part] += 2 * page.linked[place] - len(page.texts[place])
    filled = {parts[place] for place in dense}
    return [part is not None and (part in filled or dense[0] < place < dense[-1] or sizes[part] <= 0)
            for place, part in enumerate(parts)]


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``main_text`` to the pages: the text of the article, one line per block.

    Menus, headers, footers, side matter, notices, adverts, forms, scripts,
    styles and reader comments are left out.  A list or container that is
    mostly links counts as a menu if it stands before or after all dense text
    of a page without ``article`` and ``main``.  Headings stay, whatever their
    id or class.  Character references are
    decoded and white space inside a block is one space.  Null and empty
    pages, and pages without text, give an empty string.  All input columns
    come along; a column that is already called ``main_text`` is replaced.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch[html_col]]
            columns = {name: batch[name] for name in kept}
            yield pa.RecordBatch.from_pydict(columns | {"main_text": pa.array(texts, pa.string())})

    kept = [name for name in pages.columns if name != "main_text"]
    schema = pages.select(*[F.col(f"`{name}`") for name in kept], F.lit("").alias("main_text")).schema
    return pages.mapInArrow(run, schema)
