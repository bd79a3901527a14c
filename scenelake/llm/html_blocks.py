"""Parse an HTML page into a flat list of text blocks."""

import re
from collections import Counter
from collections.abc import Container
from html.parser import HTMLParser
from typing import NamedTuple

# Elements that do not interrupt a block of text.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby "
    "s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements that have no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as page text.
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tags and class, id or role keywords that identify boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs byline comment comments complementary "
    "consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)
# Elements that may wrap a whole page despite a boilerplate-like name such as "layout-sidebar".
WRAPPER_TAGS = frozenset("article div form section table td".split())
# Maps each start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}

_HIDDEN, _LINK, _HEADING, _ARTICLE, _FURNITURE, _FORM = (1 << bit for bit in range(6))
_LONG_NUMERIC_CHARREF = re.compile("&#([0-9]{9,})")
_TAG_START = re.compile("<[a-zA-Z/!?]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Class names such as "has-sidebar" or "tag-social" are descriptive and do not indicate boilerplate.
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:has|no|with|tag|category)[-_]\S*")


class Block(NamedTuple):
    """Text between two block-level tags. ``zone`` is ``article``, ``furniture`` (boilerplate) or ``unmarked``."""

    text: str
    words: int
    link_density: float
    heading: bool
    zone: str


def extract_text_blocks(html: str | None) -> list[Block]:
    """Return non-empty text blocks in page order, with character references decoded and whitespace collapsed.

    Unclosed and unmatched tags are tolerated, and truncated pages keep their available text. If no article
    or headline is found outside boilerplate, elements containing a headline and most of the page's words
    are treated as layout wrappers rather than boilerplate.
    """
    html = _preprocess_html(html or "")
    parser = _BlockParser(html)
    return (
        _BlockParser(html, wrappers) if (wrappers := parser.wrappers()) else parser
    ).blocks


class _Element(NamedTuple):
    """An open element, with counts of the elements, words and boilerplate headlines that precede it."""

    tag: str
    context: int
    number: int
    n_words: int
    n_buried: int


class _BlockParser(HTMLParser):
    def __init__(self, html: str, wrappers: Container[int] = ()):
        super().__init__()
        self.blocks, self._wrappers = [], wrappers
        self._open = [_Element("", 0, 0, 0, 0)]
        self._n_open = Counter([""])
        self._parts = []
        self._linked = []
        self._context = None
        self._n_elements = self._n_words = self._n_headlines = self._n_buried = 0
        self._words_around_headline = {}
        self.feed(html)
        self.close()
        self.end_block()
        self._close("")

    def wrappers(self) -> set[int]:
        """Return the indices of elements that would cause all main content to be classified as boilerplate."""
        if self._n_headlines > self._n_buried or any(
            block.zone == "article" for block in self.blocks
        ):
            return set()
        return {
            index
            for index, n_words in self._words_around_headline.items()
            if 2 * n_words > self._n_words
        }

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag == "a":
            self._close("a")
        elif tag not in INLINE_TAGS and tag not in NON_TEXT_TAGS:
            self._close("p")
            if self._open[-1].tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._open[-1].tag)
            self._break_text()
        if tag not in VOID_TAGS:
            self._begin(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_TAGS and tag not in NON_TEXT_TAGS:
            self._break_text()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        context = self._open[-1].context
        if context & _HIDDEN:
            return
        self._parts.append(data)
        if context & _LINK:
            self._linked.append(data)
        if self._context is None and not data.isspace():
            self._context = context

    def end_block(self) -> None:
        if words := "".join(self._parts).split():
            link_density = min(1.0, len(" ".join(self._linked).split()) / len(words))
            is_heading = bool(self._context & _HEADING)
            zone = _classify_zone(self._context)
            self.blocks.append(
                Block(" ".join(words), len(words), link_density, is_heading, zone)
            )
            self._n_words += len(words)
        self._parts, self._linked, self._context = [], [], None

    def _break_text(self) -> None:
        if self._parts and not self._open[-1].context & _HIDDEN:
            self.end_block()

    def _begin(self, tag: str, attributes: dict) -> None:
        context = self._open[-1].context
        if self._n_elements not in self._wrappers:
            context = _get_child_context(tag, attributes, context)
        elif tag == "article":
            context |= _ARTICLE
        self._open.append(
            _Element(tag, context, self._n_elements, self._n_words, self._n_buried)
        )
        self._n_open[tag] += 1
        self._n_elements += 1
        if tag == "h1":
            self._n_headlines += 1
            self._n_buried += _classify_zone(context) == "furniture"

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag``, if any, along with its open descendants."""
        closed_tag = None
        while self._n_open[tag] and closed_tag != tag:
            element = self._open.pop()
            closed_tag = element.tag
            self._n_open[closed_tag] -= 1
            if self._n_buried > element.n_buried and closed_tag in WRAPPER_TAGS:
                self._words_around_headline[element.number] = (
                    self._n_words - element.n_words
                )


def _preprocess_html(html: str) -> str:
    """Rewrite markup that browsers accept but the parser rejects or treats as text.

    Handles marked sections, overlong numeric character references, and a truncated final tag or comment.
    """
    html = _LONG_NUMERIC_CHARREF.sub(
        lambda match: f"&#{match[1].lstrip('0')[:8] or 0}", html.replace("<![", "<!-[")
    )
    truncated_tag = _TAG_START.search(html, html.rfind(">") + 1)
    return (html[: truncated_tag.start()] if truncated_tag else html) + "<!---->"


def _get_child_context(tag: str, attributes: dict, context: int) -> int:
    if (
        tag in NON_TEXT_TAGS
        or "hidden" in attributes
        or _HIDDEN_STYLE.search(attributes.get("style") or "")
    ):
        return context | _HIDDEN
    if tag == "main" or attributes.get("role") == "main":
        return context & ~(_FURNITURE | _FORM) | _ARTICLE
    if tag not in ("html", "body") and attributes and _has_boilerplate_name(attributes):
        return context | (_HIDDEN if tag in INLINE_TAGS else _FURNITURE)
    if tag in BOILERPLATE_TAGS or tag == "header" and not context & _ARTICLE:
        return context | _FURNITURE
    if tag == "article" or attributes.get("itemprop") == "articleBody":
        return context & ~_FORM | _ARTICLE
    if tag == "a" and "href" in attributes:
        return context | _LINK
    return context | (
        _FORM if tag == "form" else _HEADING if tag in HEADING_TAGS else 0
    )


def _has_boilerplate_name(attributes: dict) -> bool:
    names = (
        " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
        .strip()
        .lower()
    )
    return bool(names) and not BOILERPLATE_KEYWORDS.isdisjoint(
        re.findall("[a-z]+", _DESCRIPTIVE_CLASS.sub("", names))
    )


def _classify_zone(context: int) -> str:
    return (
        "furniture"
        if context & (_FURNITURE | _FORM)
        else "article" if context & _ARTICLE else "unmarked"
    )
