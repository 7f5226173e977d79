"""Main text of web pages by tag-path ratios.

A page is read into text blocks, each with the path of block-level tags above
it.  Menus, headers, footers, sidebars, notices, adverts, forms, comments and
scripts are passed over by their tags, roles and class names, unless such a
part turns out to wrap the article or most of the page's text.  For each of the
other paths, text length and punctuation are summed up and divided by its
number of blocks.  These ratios are smoothed over neighbouring blocks and
fused with those of paths that share a parent and with the running text of the
article around them, so that headings, short paragraphs, lists and tables stand
or fall with it.  Paths above a threshold are the content.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

# Tags that never hold the article's own text.
SKIPPED_TAGS = frozenset(
    "nav footer aside form button select option datalist textarea input label fieldset dialog menu iframe object embed "
    "video audio canvas svg map template head".split())
# Elements whose content is not markup.
RAW_TAGS = frozenset("script style noscript title textarea xmp noembed noframes".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q ruby rb rp rt s samp small span "
    "strike strong sub sup time tt u var br wbr img math semantics mrow mi mn mo ms mtext mspace msup msub msubsup mfrac "
    "msqrt mroot mstyle munder mover munderover".split())
# Among inline elements only these hold something else than words of the sentence around them.
SKIPPED_INLINE = frozenset("ad ads advert adverts advertisement sponsor sponsored promo promotion".split())
# Names of an article's own head, if they stand inside it.
HEADS = frozenset("header banner masthead".split())
# An opening tag on the left ends an open element on the right.
ENDS_OPEN = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}}
LISTS = frozenset("ul ol dl table thead tbody tfoot tr".split())
# Names in class, id or role that mark a part as something else than the article.
SKIPPED_NAMES = frozenset(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs header masthead banner topbar footer contentinfo "
    "sidebar aside complementary ad ads advert adverts advertisement sponsor sponsored promo promotion cookie cookies "
    "consent notice notices alert gdpr popup modal overlay subscribe subscription newsletter signup login search "
    "share sharing social related recommended recommendations comment comments commentlist disqus respond replies "
    "pagination pager toolbar widget widgets copyright skip".split())
# Compound names that do so too.  Others, such as has-sidebar or article-header, say nothing about the part's own text.
SKIPPED_PAIRS = frozenset(
    "site-header site-footer site-navigation site-nav site-menu global-header global-footer global-nav page-footer "
    "main-nav main-navigation main-menu top-nav top-menu top-bar nav-bar nav-menu nav-links primary-nav primary-menu "
    "primary-navigation secondary-nav secondary-menu mobile-nav mobile-menu menu-container footer-nav footer-menu "
    "footer-links footer-widgets footer-bottom post-navigation posts-navigation skip-link skip-links "
    "left-sidebar right-sidebar sidebar-left sidebar-right sidebar-primary primary-sidebar main-sidebar widget-area "
    "ad-banner ad-container ad-slot ad-unit ad-wrapper ad-box banner-ad google-ad text-ad sponsored-content "
    "sponsored-links promo-box cookie-notice cookie-banner cookie-bar cookie-consent cookie-popup cookie-law "
    "cookie-message consent-banner gdpr-banner gdpr-notice privacy-notice newsletter-signup newsletter-form "
    "email-signup signup-form login-form search-form search-box search-bar subscribe-form subscribe-box "
    "share-buttons share-links share-bar social-share social-links social-media social-icons social-buttons "
    "sharing-buttons related-posts related-articles related-links related-stories related-content "
    "recommended-posts recommended-articles comments-area comments-section comments-list comment-list comment-form "
    "comment-section comment-respond disqus-thread copyright-notice modal-dialog popup-overlay".split())
# Comments can be longer than the article they follow.
COMMENT_NAMES = frozenset("comment comments commentlist disqus respond replies".split())

THRESHOLD = 0.2
# A tag ends at the first > outside quotes, or with the page.  Nothing in it can be matched in two ways, so the time
# grows with its length.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(>|\Z)"
                    r"|[^<]+|<", re.S)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?…、。]")
_ARTICLE = re.compile(r"<(?:article|main|p)\b", re.I)


def _names(attributes: str) -> set[str]:
    """The names in class, id and role, in lower case with hyphens between their words."""
    names = " ".join("".join(found) for found in _NAMES.findall(attributes))
    return {"-".join(re.findall("[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1-\2", name).lower())) for name in names.split()}


def _skipped(tag: str, attributes: str, inside_article: bool) -> bool:
    """Whether an element looks like something else than the article."""
    if tag in SKIPPED_TAGS or tag == "header" and not inside_article:
        return True
    if not attributes:
        return False
    if _HIDDEN.search(attributes):
        return True
    if tag in ("body", "html", "article", "main"):
        return False
    names = _names(attributes) - (HEADS if inside_article else frozenset())
    return not (SKIPPED_NAMES.isdisjoint(names) and SKIPPED_PAIRS.isdisjoint(names))


class Tree:
    """Nodes with their parents, which always have smaller numbers; node 0 is the root."""

    def __init__(self) -> None:
        self.parent = [0]

    def add(self, parent: int) -> int:
        self.parent.append(parent)
        return len(self.parent) - 1

    def sums(self, own: list[float]) -> list[float]:
        """For each node, its own value and those of all nodes below it."""
        total = list(own)
        for node in range(len(total) - 1, 0, -1):
            total[self.parent[node]] += total[node]
        return total


class Block(NamedTuple):
    """A text with its path of block-level tags and the innermost doubtful part around it."""

    path: int
    text: str
    part: int


class Page:
    """A page's text blocks, the paths of tags above them, and the parts that look like something else."""

    def __init__(self, source: str) -> None:
        self.paths, self.parts = Tree(), Tree()
        self.tag = [""]
        self.article = [0]  # by path: how deep its innermost article or main is, 0 for none
        self.below: dict[tuple[int, str], int] = {}
        self.part_depth, self.part_comments = [0], [False]
        self.blocks = list(self._read(source))

    def _path(self, above: int, depth: int, tag: str) -> int:
        node = self.below.get((above, tag))
        if node is None:
            node = self.below[above, tag] = self.paths.add(above)
            self.tag.append(tag)
            self.article.append(depth if tag in ("article", "main") else self.article[above])
        return node

    def _read(self, source: str) -> Iterator[Block]:
        path, open_tags = [0], Counter()
        texts: list[str] = []
        parts = [0]
        ends, article = {}, Ahead(_ARTICLE, source)
        at = 0

        def flush() -> Iterator[Block]:
            text = " ".join(html.unescape("".join(texts)).split())
            texts.clear()
            if text:
                yield Block(path[-1], text, parts[-1])

        def pop() -> str:
            tag = self.tag[path.pop()]
            open_tags[tag] -= 1
            return tag

        def end_of(tag: str) -> re.Match | None:
            if tag not in ends:
                ends[tag] = Ahead(re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I), source)
            return ends[tag].find(at)

        while found := _TOKEN.match(source, at):
            at = found.end()
            closing, tag, attributes, _ = found.groups()
            if tag is None:
                if found[0][0] != "<" or len(found[0]) == 1:
                    texts.append(found[0])
                continue
            tag = tag.lower()
            if not closing and tag in RAW_TAGS:
                end = end_of(tag)
                at = end.end() if end else len(source)
                continue
            if tag in INLINE_TAGS:
                if tag == "br":
                    texts.append(" ")
                if not closing and attributes and tag not in VOID_TAGS and (
                        _HIDDEN.search(attributes) or not SKIPPED_INLINE.isdisjoint(_names(attributes))):
                    end, inside = end_of(tag), article.find(at)
                    at = end.end() if end and not (inside and inside.start() < end.start()) else at
                continue
            yield from flush()
            if closing:
                if open_tags[tag] > 0:
                    while pop() != tag:
                        pass
            else:
                if self.tag[path[-1]] == "p":
                    pop()
                while self.tag[path[-1]] in ENDS_OPEN.get(tag, ()):
                    pop()
            while len(path) - 1 <= self.part_depth[parts[-1]] and len(parts) > 1:
                parts.pop()
            if not closing and tag not in VOID_TAGS:
                if _skipped(tag, attributes, self.article[path[-1]] > 0):
                    parts.append(self.parts.add(parts[-1]))
                    self.part_depth.append(len(path) - 1)
                    self.part_comments.append(not COMMENT_NAMES.isdisjoint(n.split("-")[0] for n in _names(attributes)))
                path.append(self._path(path[-1], len(path), tag))
                open_tags[tag] += 1
        yield from flush()


class Ahead:
    """The next match of a pattern from rising positions; no stretch of the text is searched twice."""

    def __init__(self, pattern: re.Pattern, text: str) -> None:
        self.pattern, self.text = pattern, text
        self.next = pattern.search(text)

    def find(self, at: int) -> re.Match | None:
        if self.next and self.next.start() < at:
            self.next = self.pattern.search(self.text, at)
        return self.next


def _running(text: str) -> bool:
    """Whether a text reads like sentences rather than a label."""
    return len(text) >= 60 or _PUNCTUATION.search(text) is not None


def own_blocks(page: Page) -> list[Block]:
    """The text blocks outside menus, notices and the like.

    A doubtful part is kept if it holds most of the running text, or if it wraps
    an article and no running text of the page stands outside such parts.
    """
    parts, count = page.parts, len(page.parts.parent)
    comments = [False] * count
    for part in range(1, count):
        comments[part] = page.part_comments[part] or comments[parts.parent[part]]
    running = [b for b in page.blocks if _running(b.text)]
    running = [b for b in running if page.article[b.path] and not comments[b.part]] or running
    held, deepest = [0.0] * count, [0] * count
    for block in running:
        held[block.part] += len(block.text)
    held = parts.sums(held)
    for block in page.blocks:
        deepest[block.part] = max(deepest[block.part], page.article[block.path])
    for part in range(count - 1, 0, -1):
        deepest[parts.parent[part]] = max(deepest[parts.parent[part]], deepest[part])
    # How many levels of parts that wrap an article have to be kept, from the outermost on, to reach what a part holds.
    level, needed = [0] * count, [0.0] * count
    for part in range(1, count):
        above = parts.parent[part]
        level[part] = level[above] + 1
        if 2 * held[part] > held[0] and not page.part_comments[part]:
            needed[part] = needed[above]
        else:
            wraps = deepest[part] > page.part_depth[part]
            needed[part] = max(needed[above], level[part]) if wraps else math.inf
    levels = min((needed[b.part] for b in running), default=math.inf)
    return [b for b in page.blocks if needed[b.part] <= levels and needed[b.part] < math.inf]


def content_blocks(page: Page) -> list[str]:
    """The texts of the blocks whose paths pass the threshold."""
    blocks, parent, tag = own_blocks(page), page.paths.parent, page.tag
    if any(page.article[b.path] for b in blocks):
        blocks = [b for b in blocks if page.article[b.path]]
    weight = [len(b.text) + 10 * len(_PUNCTUATION.findall(b.text)) for b in blocks]
    own, times = [0.0] * len(parent), [0.0] * len(parent)
    for k, block in enumerate(blocks):
        near = weight[max(k - 1, 0):k + 2]
        own[block.path] += sum(near) / len(near)
        times[block.path] += 1
    # Means over a path's own blocks, and over all blocks below it.
    below = [(total - mine) / max(n - t, 1) for total, mine, n, t in
             zip(page.paths.sums(own), own, page.paths.sums(times), times)]
    used = {b.path for b in blocks}
    fused = {path: max(own[path] / times[path], below[parent[path]] if path else 0) for path in used}
    around: dict[int, float] = defaultdict(float)  # holder of running text: its strongest path
    article = [0] * len(parent)  # by path: the path of its innermost article
    in_list = [False] * len(parent)
    for path in range(1, len(parent)):
        article[path] = path if tag[path] in ("article", "main") else article[parent[path]]
        in_list[path] = tag[path] in LISTS or in_list[parent[path]]
    for path in {b.path for b in blocks if _running(b.text)}:
        holder = article[path] or parent[path]
        if holder and tag[holder] not in LISTS:
            around[holder] = max(fused[path], around[holder])
    support = [0.0] * len(parent)  # what a path gains from the running text around it
    for path in range(1, len(parent)):
        support[path] = support[parent[path]]
        if path in around:  # an item's text belongs to what is around the list, too
            support[path] = max(around[path], support[path]) if in_list[path] else around[path]
    least = THRESHOLD * max((below[parent[path]] for path in used if path), default=0)
    return [b.text for b in blocks if max(fused[b.path], support[b.path]) >= least]


def main_text(page: str | None) -> str:
    """A page's article: its content blocks, joined by an empty line."""
    return "\n\n".join(content_blocks(Page(page or "")))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(0, len(batch), 256):
            part = batch.slice(row, 256)
            texts = [main_text(page.as_py()) for page in part.column(2)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
                      ) -> DataFrame:
    """The main text of every page.

    Returns one row per input row: ``page_id``, ``url``, ``text`` and
    ``n_chars``.  White space inside a block is one space and blocks are joined
    by an empty line.  A null, empty or text-free page has an empty text.  Null
    or repeated ids and urls are copied.  An empty table gives an empty result.
    """
    rows = pages.select(pages[id_col].alias("page_id"), pages[url_col].alias("url"), pages[html_col].alias("html"))
    kind = rows.schema["page_id"].dataType.simpleString()
    return rows.mapInArrow(_extract, f"page_id {kind}, url string, text string, n_chars long")
