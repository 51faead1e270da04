"""The main text of web pages.

A page becomes a flat list of text blocks.  A small decision tree tells from each block's words
and link density, those of its neighbours, and the kind of element around it whether it belongs
to the article.  The tree is fitted to the labelled blocks in :data:`EXAMPLES`.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from surveytab.llm.trees import Trees, fit_trees

_SKIPPED = "script|style|title|textarea|iframe|noembed|noframes|xmp"
_MARKUP = re.compile(
    rf"<!--.*?(?:--!?>|\Z)|<({_SKIPPED})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-z][^\s/>]*)([^>]*)>|<[!?/][^>]*>""",
    re.I | re.S,
)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr input".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_SECTIONS = frozenset("address article aside blockquote body dd details div dl dt fieldset figure footer form header li main nav ol p pre section table td th tr ul".split()) | _HEADINGS
_ASIDE = frozenset("aside button canvas dialog footer form head header iframe menu nav noscript object optgroup option select svg template".split())
_ASIDE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|advertising|adsbygoogle|banners?|breadcrumbs?|comments?|commentlist|consent|cookie\w*|copyright|"
    r"discussion|disqus|footers?|gdpr|login|masthead|menus?|modal|nav|navbar|navigation|newsletter|notices?|pagination|pager|"
    r"popup|promos?|recommended|related|replies|respond|share|sharing|sidebars?|signup|social|sponsored|sponsor|subscribe|tags|"
    r"toolbar|trending|widgets?)(?=$|[\s_\d-])|(?:^|\s)(?:header|site-header|page-header|hidden)(?=$|\s)",
    re.I,
)
#: The names that leave no doubt inside an article too.  Others stand there for parts of it as often
#: ("overflow-hidden", "share-price", "banner-quote"), so the words of the block decide.
_SURE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|advertising|adsbygoogle|comments?|commentlist|consent|cookie\w*|disqus|gdpr|"
    r"newsletter|popup|recommended|related|replies|respond|sidebars?|signup|sponsored|subscribe)(?=$|[\s_\d-])|"
    r"(?:^|\s)(?:banners?|breadcrumbs?|copyright|footers?|hidden|login|masthead|menus?|modal|nav|navbar|navigation|notices?|pagination|"
    r"pager|promos?|share|sharing|social|sponsor|tags|toolbar|trending|widgets?)(?=$|\s)",
    re.I,
)
#: Class names that tell how a page is laid out or filed, not what an element is.
_LAYOUT_NAME = re.compile(
    r"(?:^|(?<=\s))(?:(?:\S*-)?(?:has|with|without)-\S+|(?:\S*-)?no-sidebar|(?:tag|category)-\S+|\S+-(?:open|closed))(?=$|\s)", re.I
)
_COMMENT_NAME = re.compile(r"(?:^|\s)(?:comment|reply|user-comment|comment-body)(?=$|\s)", re.I)
_MAIN_MARK = re.compile(r"""\brole\s*=\s*["']?main\b|\bitemprop\s*=\s*["']?articleBody\b""", re.I)
#: Elements that show that a form around them holds the whole page.
_PAGE_PARTS = frozenset("article h1 main nav".split())
#: Elements that show that something around them, named like a sidebar or a widget, may hold the article.
_ARTICLE_PARTS = frozenset("article h1 main".split())
_ASIDE_ROLE = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
_NAMES = re.compile(r"""\b(class|id|role|style)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=$|[\s=/])|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)


@dataclass
class Block:
    """Text between two block-level tags."""

    text: str
    words: int
    linked: float  #: share of the words inside links
    place: int  #: 1 inside an article, 2 if named there like an aside, -1 inside something that surrounds one, else 0
    heading: bool


@dataclass
class Wrapper:
    """An element that only its class or id marks as something around an article."""

    outer: int  #: place of the next one around it, or -1
    words: int = 0
    main: bool = False  #: holds a <main>
    part: bool = False  #: holds an <article>, <h1> or <main>


def _is_aside(tag: str, attributes: str, in_article: bool, by_name: bool = True) -> bool:
    """Whether an element surrounds an article; without ``by_name``, its class and id do not count."""
    if tag in _ASIDE and not (tag == "header" and in_article):
        return True
    if not attributes or tag in ("body", "html", "main"):
        return False
    for name, value in _NAMES.findall(attributes):
        value = value.strip("\"'")
        if name.lower() == "role" and value.lower() in _ASIDE_ROLE:
            return True
        if by_name and name.lower() in ("class", "id"):
            if (_COMMENT_NAME if tag == "article" else _SURE_NAME if in_article else _ASIDE_NAME).search(_plain_names(value)):
                return True
    return tag != "article" and bool(_HIDDEN.search(attributes))


def _plain_names(value: str) -> str:
    """Names of a class or id, words parted by hyphens, without those that tell about the layout."""
    return _LAYOUT_NAME.sub("", re.sub(r"([a-z])([A-Z])", r"\1-\2", value))


def _is_doubtful(attributes: str) -> bool:
    """Whether a part of an article has a name that elsewhere means an aside."""
    names = (value.strip("\"'") for name, value in _NAMES.findall(attributes) if name.lower() in ("class", "id"))
    return any(_ASIDE_NAME.search(_plain_names(value)) for value in names)


def text_blocks(page: str) -> list[Block]:
    """The non-empty text blocks of a page in order, with white space and references resolved.

    An element named like a sidebar or a widget counts as an ordinary one if it holds the page's
    <main>, or, on a page without an article elsewhere, an <article> or <h1> and most of the words.
    """
    blocks, wrappers, words = _read_blocks(page, frozenset())
    elsewhere = any(b.place > 0 for b in blocks)
    opened = frozenset(at for at, w in wrappers.items() if w.main or (w.part and not elsewhere and 2 * w.words > words))
    return _read_blocks(page, opened)[0] if opened else blocks


def _read_blocks(page: str, opened: frozenset[int]) -> tuple[list[Block], dict[int, Wrapper], int]:
    """Text blocks, the wrappers by their place in the page, and the words that are in no other kind of aside.

    Wrappers in ``opened`` count as ordinary elements.
    """
    blocks: list[Block] = []
    wrappers: dict[int, Wrapper] = {}
    total = 0
    open_tags: list[tuple[str, int]] = []  # tag, place inside it; -2 in a form that may hold the whole page
    around: list[int | None] = []  # for each open tag the innermost wrapper around its text or -1; None in other asides
    pieces: list[str] = []
    linked, in_link, place, at = 0, False, 0, 0

    def close_block() -> None:
        nonlocal linked, total
        words = "".join(pieces).split()
        if words:
            inside = around[-1] if around else -1
            total += len(words) if inside is not None else 0
            if inside in wrappers:
                wrappers[inside].words += len(words)
            heading = any(tag in _HEADINGS for tag, _ in open_tags[-2:])
            blocks.append(Block(" ".join(words), len(words), min(1.0, linked / len(words)), max(place, -1), heading))
        pieces.clear()
        linked = 0

    def add_text(text: str) -> None:
        nonlocal linked
        if text:
            text = html.unescape(text) if "&" in text else text
            pieces.append(text)
            linked += len(text.split()) if in_link else 0

    for found in _MARKUP.finditer(page):
        add_text(page[at : found.start()])
        at = found.end()
        tag = (found[3] or found[6] or "").lower()
        if not tag:  # a comment, a declaration, or an element without visible text
            continue
        ends, attributes = (found[2] or found[5]) == "/", found[4] or found[7] or ""
        if tag == "a":
            in_link = not ends
        if tag == "br":
            pieces.append(" ")
        aside = not ends and tag not in _VOID and _is_aside(tag, attributes, place > 0, found.start() not in opened)
        if tag in _INLINE and not aside and not (ends and any(t == tag for t, _ in open_tags[-3:])):
            continue
        close_block()
        if tag in _VOID:
            continue
        if ends:
            depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
            if depth is not None:
                del open_tags[depth:], around[depth:]
        else:
            in_link = in_link and tag not in _SECTIONS
            if open_tags and open_tags[-1][0] in ("p", *_HEADINGS) and tag in _SECTIONS:
                open_tags.pop()  # a new block ends an open paragraph
                around.pop()
            if tag in ("li", "dt", "dd", "tr", "td", "th", "option") and open_tags and open_tags[-1][0] == tag:
                open_tags.pop()
                around.pop()
            outer = open_tags[-1][1] if open_tags else 0
            if outer == -2 and tag in _PAGE_PARTS:
                open_tags = [(t, 0 if p == -2 else p) for t, p in open_tags]
                outer = 0
            inside = around[-1] if around else -1
            page_form = tag == "form" and not _is_aside("div", attributes, False)
            if inside is not None and aside and not page_form:
                by_name = tag != "article" and not _is_aside(tag, attributes, place > 0, by_name=False)
                if by_name:
                    wrappers[found.start()] = Wrapper(inside)
                inside = found.start() if by_name else None
            elif tag in _ARTICLE_PARTS and inside in wrappers:
                wrappers[inside].part = True
                wrappers[inside].main |= tag == "main"
            around.append(inside)
            if page_form and outer == 0:
                inner = -2
            elif aside or outer == -1:
                inner = -1
            elif tag in ("article", "main") or _MAIN_MARK.search(attributes):
                inner = 1
            else:
                inner = 2 if outer == 1 and attributes and _is_doubtful(attributes) else outer
            open_tags.append((tag, inner))
            in_link = in_link or tag == "a"
        place = open_tags[-1][1] if open_tags else 0
    add_text(page[at:])
    close_block()
    for wrapper in reversed(wrappers.values()):
        if outer := wrappers.get(wrapper.outer):
            outer.words += wrapper.words
            outer.main |= wrapper.main
            outer.part |= wrapper.part
    return blocks, wrappers, total


def block_features(blocks: list[Block]) -> np.ndarray:
    """Words and link density of each block, the one before and the one after; place and heading."""
    own = np.array([(b.words, b.linked) for b in blocks], dtype=np.float64).reshape(-1, 2)
    edge = np.zeros((1, 2))
    marks = np.array([(b.place, b.heading) for b in blocks], dtype=np.float64).reshape(-1, 2)
    return np.hstack([own, np.vstack([edge, own])[:-1], np.vstack([own, edge])[1:], marks])


#: Labelled blocks, made up after common page layouts: words, link density, the same of the block
#: before and after, place (1 article, 2 doubtful part of one, -1 around it, 0 unknown), heading; then 1 for main text.
EXAMPLES = [
    # inside an article: everything is text, short or long
    (60, 0.0, 9, 0.0, 45, 0.0, 1, 0, 1), (1, 0.0, 60, 0.0, 80, 0.0, 1, 0, 1), (3, 0.0, 2, 0.0, 4, 0.0, 1, 0, 1),
    (9, 0.0, 6, 1.0, 50, 0.0, 1, 1, 1), (5, 0.0, 0, 0.0, 0, 0.0, 1, 0, 1), (12, 1.0, 40, 0.0, 30, 0.0, 1, 0, 1),
    (2, 1.0, 5, 0.0, 7, 1.0, 1, 0, 1), (150, 0.1, 12, 0.0, 8, 1.0, 1, 0, 1), (1, 0.0, 0, 0.0, 0, 0.0, 1, 1, 1),
    (20, 0.4, 3, 1.0, 2, 1.0, 1, 0, 1), (7, 0.0, 300, 0.0, 6, 0.2, 1, 0, 1), (35, 0.0, 35, 0.0, 35, 0.0, 1, 0, 1),
    (2, 0.0, 40, 0.0, 60, 0.0, 1, 0, 1), (2, 0.0, 7, 1.0, 3, 0.0, 1, 1, 1), (4, 0.0, 4, 0.0, 1, 0.0, 1, 0, 1),
    (1, 1.0, 1, 1.0, 1, 1.0, 1, 0, 1), (3, 0.9, 2, 1.0, 60, 0.0, 1, 0, 1), (6, 0.2, 2, 1.0, 0, 0.0, 1, 0, 1),
    (4, 1.0, 70, 0.0, 65, 0.0, 1, 0, 1), (60, 0.8, 60, 0.0, 55, 0.0, 1, 0, 1), (2, 0.0, 3, 0.0, 3, 0.0, 1, 0, 1),
    (15, 0.6, 40, 0.0, 50, 0.0, 1, 0, 1), (5, 0.0, 2, 1.0, 4, 0.5, 1, 1, 1), (3, 1.0, 9, 1.0, 2, 0.0, 1, 0, 1),
    # in an article, but named like an aside: text unless it is links or a few words beside links
    (40, 0.0, 60, 0.0, 45, 0.0, 2, 0, 1), (9, 0.0, 50, 0.0, 60, 0.0, 2, 0, 1), (3, 0.0, 40, 0.0, 35, 0.0, 2, 0, 1), (2, 0.0, 3, 0.0, 3, 0.0, 2, 0, 1),
    (5, 0.0, 70, 0.0, 20, 0.0, 2, 1, 1), (30, 0.1, 9, 0.0, 6, 1.0, 2, 0, 1), (60, 0.0, 2, 1.0, 3, 1.0, 2, 0, 1), (12, 0.0, 0, 0.0, 0, 0.0, 2, 0, 1),
    (1, 1.0, 60, 0.0, 1, 1.0, 2, 0, 0), (4, 1.0, 1, 1.0, 40, 0.0, 2, 0, 0), (9, 0.9, 30, 0.0, 8, 1.0, 2, 0, 0), (40, 0.8, 50, 0.0, 45, 0.0, 2, 0, 0),
    (3, 0.0, 50, 0.0, 1, 1.0, 2, 0, 0), (2, 0.0, 5, 1.0, 2, 1.0, 2, 0, 0), (3, 0.0, 40, 0.0, 1, 1.0, 2, 1, 0), (2, 1.0, 2, 1.0, 0, 0.0, 2, 0, 0),
    # menus, notices, adverts, comments, footers: nothing is text, short or long
    (1, 1.0, 1, 1.0, 1, 1.0, -1, 0, 0), (12, 0.0, 1, 1.0, 9, 0.0, -1, 0, 0), (80, 0.0, 40, 0.0, 60, 0.0, -1, 0, 0),
    (8, 0.1, 90, 0.0, 0, 0.0, -1, 0, 0), (4, 0.0, 0, 0.0, 70, 0.0, -1, 1, 0), (150, 0.0, 0, 0.0, 0, 0.0, -1, 0, 0),
    (25, 0.0, 5, 0.0, 30, 0.0, -1, 0, 0), (3, 0.5, 20, 0.0, 3, 1.0, -1, 0, 0), (45, 0.3, 10, 0.0, 120, 0.0, -1, 0, 0),
    (2, 0.0, 2, 0.0, 2, 0.0, -1, 0, 0), (35, 0.0, 35, 0.0, 35, 0.0, -1, 0, 0), (9, 0.0, 6, 1.0, 50, 0.0, -1, 1, 0),
    # no element tells: long blocks with few links are text, and so are short ones next to them
    (60, 0.0, 9, 0.0, 45, 0.0, 0, 0, 1), (120, 0.1, 2, 1.0, 3, 1.0, 0, 0, 1), (40, 0.05, 0, 0.0, 0, 0.0, 0, 0, 1),
    (25, 0.0, 50, 0.0, 2, 1.0, 0, 0, 1), (8, 0.0, 50, 0.0, 60, 0.0, 0, 0, 1), (5, 0.0, 80, 0.0, 45, 0.0, 0, 0, 1),
    (7, 0.0, 1, 1.0, 70, 0.0, 0, 1, 1), (3, 0.0, 60, 0.0, 55, 0.0, 0, 1, 1), (30, 0.2, 30, 0.0, 5, 1.0, 0, 0, 1),
    (22, 0.0, 6, 0.0, 35, 0.0, 0, 0, 1), (9, 0.0, 0, 0.0, 40, 0.0, 0, 1, 1), (18, 0.0, 25, 0.0, 22, 0.0, 0, 0, 1),
    (3, 0.0, 2, 1.0, 17, 0.0, 0, 1, 1), (5, 0.0, 1, 1.0, 30, 0.0, 0, 1, 1), (2, 0.0, 3, 1.0, 22, 0.0, 0, 1, 1), (8, 0.0, 4, 1.0, 18, 0.0, 0, 1, 1),
    # and so is a page's only block
    (1, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1), (4, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1), (14, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1), (2, 0.0, 0, 0.0, 0, 0.0, 0, 1, 1),
    # menus and other short or linked blocks are not
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 0, 0), (3, 1.0, 2, 1.0, 60, 0.0, 0, 0, 0), (12, 0.9, 50, 0.0, 14, 0.9, 0, 0, 0),
    (4, 0.0, 3, 1.0, 2, 1.0, 0, 0, 0), (6, 0.2, 2, 1.0, 0, 0.0, 0, 0, 0), (40, 0.95, 3, 1.0, 30, 0.9, 0, 0, 0),
    (5, 0.0, 2, 1.0, 4, 0.5, 0, 1, 0), (2, 0.0, 3, 0.0, 3, 0.0, 0, 0, 0), (15, 0.6, 40, 0.0, 50, 0.0, 0, 0, 0),
    (4, 1.0, 70, 0.0, 65, 0.0, 0, 0, 0), (7, 0.0, 4, 1.0, 5, 1.0, 0, 0, 0), (60, 0.8, 60, 0.0, 55, 0.0, 0, 0, 0),
]


def fit_block_tree() -> Trees:
    """One decision tree of six levels over :data:`EXAMPLES`."""
    table = np.array(EXAMPLES, dtype=np.float64)
    return fit_trees(table[:, :-1], table[:, -1], trees=1, depth=6, rate=1.0, least=0.5)


def extract_text(page: str | None, tree: Trees) -> str:
    """Main text of one page, its blocks joined by empty lines; empty if there is none."""
    blocks = text_blocks(page or "")
    if not blocks:
        return ""
    return "\n\n".join(b.text for b, margin in zip(blocks, tree.margin(block_features(blocks))) if margin > 0)


def main_text(page: Column) -> Column:
    """Main text of HTML pages, whole and never null; a null page counts as an empty one."""
    tree = fit_block_tree()
    return F.pandas_udf(lambda pages: pd.Series([extract_text(p, tree) for p in pages], dtype=object), "string")(page)
