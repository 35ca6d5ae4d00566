"""Parse an HTML page into a flat list of visible text blocks."""

import re
from collections import Counter
from collections.abc import Collection, Iterator
from html.parser import HTMLParser
from itertools import accumulate, count
from typing import NamedTuple

# Standard HTML elements, grouped by how they affect text extraction.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea "
    "title video".split()
)
# These are implicitly closed by another start tag with the same name.
IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option p td th tr".split())
# On these tags, class and id describe the whole page or a topic rather than a layout region.
NAME_EXEMPT_TAGS = frozenset("body h1 h2 h3 h4 h5 h6 html".split())

# Tags, ARIA roles and class name keywords that identify main content and boilerplate.
MAIN_CONTENT_NAMES = frozenset("article content entry main post story".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs "
    "comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog "
    "disclaimer discussion disqus foot footer form gdpr header login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply "
    "respond search share sharing side sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar widget".split()
)

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_MODIFIER_CLASS = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S+")
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{1000,}")
_MARKUP_START = re.compile(r"<[A-Za-z/!?]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Block(NamedTuple):
    """A run of text between block boundaries.

    ``region`` is ``main`` (main content), ``furniture`` (boilerplate), ``inset`` (boilerplate inside
    the main content, such as its header or share buttons) or ``plain`` (unclassified).
    """

    text: str
    tag: str
    region: str
    words: int
    linked_words: int


class _Element(NamedTuple):
    tag: str
    block_tag: str = "body"
    in_main: bool = False
    furniture: str | None = None
    unseen: bool = False
    linked: bool = False
    number: int = 0
    first_block: int = 0


def extract_text_blocks(html: str) -> list[Block]:
    """Return text blocks in document order, with character references decoded and whitespace collapsed.

    Markup hints can be misleading or missing, so the page's last ``h1`` takes precedence. A
    boilerplate element containing it and most of the non-link text is treated as a layout wrapper.
    If nothing is marked as main content, the fallback is the smallest element that starts with
    that heading and contains at least a quarter of the non-link text.
    """
    parser = _BlockParser(html)
    if wrapper_ids := {
        element.number
        for element, _, share in parser.around_title()
        if element.furniture and share > 0.5
    }:
        parser = _BlockParser(html, wrapper_ids)
    blocks = parser.blocks
    if all(block.region != "main" for block in blocks):
        main_range = next(
            (
                block_range
                for _, block_range, share in parser.around_title()
                if share >= 0.25
            ),
            range(0),
        )
        if len(main_range) < len(blocks) and any(
            blocks[i].tag == "h1" for i in main_range[:2]
        ):
            for i in main_range:
                blocks[i] = blocks[i]._replace(
                    region="main" if blocks[i].region == "plain" else "inset"
                )
    return blocks


class _BlockParser(HTMLParser):
    def __init__(self, html: str, wrapper_ids: Collection[int] = ()):
        super().__init__()
        self.blocks: list[Block] = []
        self._wrappers = wrapper_ids
        self._numbers = count(1)
        self._open = [_Element("")]
        self._n_open = Counter([""])
        self._closed: list[tuple[_Element, range]] = []
        self._texts: list[str] = []
        self._linked_words, self._first = 0, None
        # Browsers accept unknown marked sections and oversized character references; HTMLParser does not.
        self.feed(_OVERSIZED_CHAR_REF.sub("&#0", html.replace("<![", "<! [")))
        # Drop an unterminated tag or comment, as browsers do. Calling close() on it takes quadratic time.
        if not _MARKUP_START.match(self.rawdata):
            self.close()
        self._end_block()
        self._close("")

    def around_title(self) -> Iterator[tuple[_Element, range, float]]:
        """Yield the last ``h1``'s ancestors, innermost first, with their block range and share of non-link words."""
        title_index = max(
            (i for i, block in enumerate(self.blocks) if block.tag == "h1"), default=-1
        )
        word_offsets = [
            0,
            *accumulate(block.words - block.linked_words for block in self.blocks),
        ]
        for element, span in self._closed:
            if title_index in span and len(span) > 1:
                yield element, span, (
                    word_offsets[span.stop] - word_offsets[span.start]
                ) / max(word_offsets[-1], 1)

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.handle_data(" ")
        self._boundary(tag)
        if tag in IMPLICITLY_CLOSED_TAGS and tag in (
            self._open[-1].tag,
            self._open[-1].block_tag,
        ):
            self._close(tag)
        if tag not in VOID_TAGS:
            parent = self._open[-1]
            element_id = next(self._numbers)
            element = _child(
                parent, tag, dict(attrs), is_wrapper=element_id in self._wrappers
            )
            self._open.append(
                element._replace(number=element_id, first_block=len(self.blocks))
            )
            self._n_open[tag] += 1

    def handle_endtag(self, tag):
        self._boundary(tag)
        self._close(tag)

    def handle_data(self, data):
        element = self._open[-1]
        if not element.unseen:
            self._texts.append(data)
            if element.linked:
                self._linked_words += len(data.split())
            if data.strip() and (self._first is None or self._first.furniture):
                self._first = element

    def _boundary(self, tag: str):
        if not (tag in INLINE_TAGS or tag in NON_CONTENT_TAGS or self._open[-1].unseen):
            self._end_block()

    def _close(self, tag: str):
        while self._n_open[tag]:
            element = self._open.pop()
            self._n_open[element.tag] -= 1
            self._closed.append((element, range(element.first_block, len(self.blocks))))
            if element.tag == tag:
                break

    def _end_block(self):
        words = "".join(self._texts).split()
        element = self._first
        if words:
            regions = ("inset", "main") if element.in_main else ("furniture", "plain")
            region = regions[element.furniture is None]
            linked_words = min(self._linked_words, len(words))
            self.blocks.append(
                Block(
                    " ".join(words), element.block_tag, region, len(words), linked_words
                )
            )
        self._texts, self._linked_words, self._first = [], 0, None


def _child(
    parent: _Element, tag: str, attrs: dict[str, str | None], is_wrapper: bool
) -> _Element:
    names = {tag}
    if attrs and tag not in NAME_EXEMPT_TAGS:
        attr_text = " ".join(attrs.get(name) or "" for name in ("class", "id", "role"))
        names.update(
            word.lower()
            for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", attr_text))
        )
    is_hidden = (
        tag in NON_CONTENT_TAGS
        or "hidden" in attrs
        or bool(_HIDDEN_STYLE.search(attrs.get("style") or ""))
    )
    is_main = not names.isdisjoint(MAIN_CONTENT_NAMES)
    boilerplate_tag = parent.furniture
    if is_wrapper or "main" in (tag, attrs.get("role")):
        boilerplate_tag = None
    elif not names.isdisjoint(BOILERPLATE_NAMES):
        boilerplate_tag = tag if boilerplate_tag in (None, "form") else boilerplate_tag
        is_main = False
    elif is_main and boilerplate_tag == "form":
        # Some sites wrap the whole page in a form.
        boilerplate_tag = None
    return _Element(
        tag,
        parent.block_tag if tag in INLINE_TAGS else tag,
        parent.in_main or (is_main and boilerplate_tag is None),
        boilerplate_tag,
        parent.unseen or (is_hidden and tag not in ("html", "body")),
        parent.linked or (tag == "a" and "href" in attrs),
    )
