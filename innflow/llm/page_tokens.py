"""Tokenize web pages for template inference.

Each block element yields a start and an end token, and each text block yields a text token. A
token's key hashes its full DOM path, so the same tag or text under another path is a distinct token.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple, Self

from xxhash import xxh3_64_intdigest

# HTML tags grouped by their role in the page layout.
CONTAINER_TAGS = frozenset(
    "main article section div form center table tbody tr td".split()
)
_BOILERPLATE_TAGS = frozenset("nav aside header footer form menu dialog".split())
_PARAGRAPH_TAGS = frozenset("p h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = CONTAINER_TAGS.union(
    _BOILERPLATE_TAGS,
    _PARAGRAPH_TAGS,
    "ul ol li dl dt dd thead tfoot th caption blockquote pre figure figcaption".split(),
    "address details summary fieldset legend hgroup".split(),
)
_RAW_TEXT_TAGS = "script style title textarea noscript iframe noembed noframes".split()
_SKIPPED_TAGS = frozenset(
    "template svg select button object canvas video audio".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Maps a start tag to the open elements it implicitly closes, for elements with optional end tags.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"tr", "td", "th"}}
_IMPLIED_END_TAGS |= dict.fromkeys(("dt", "dd"), {"dt", "dd"}) | dict.fromkeys(
    ("td", "th"), {"td", "th"}
)

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset("""
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar masthead
    header footer contentinfo sidebar aside complementary widget related recommended share sharing
    social notice cookie cookies consent gdpr banner popup modal dialog alert newsletter subscribe
    signup login search ad ads advert adverts advertisement adsbygoogle sponsor sponsored promo
    comment comments reply replies respond discussion
    """.split())
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())

_MARKUP_RE = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# The two lowest bits of a key encode the token kind. An element's end key is its start key plus 1.
START, END, TEXT = range(3)
ROOT_KEY = 0


def token_kind(key: int) -> int:
    return key & 3


def _key(parent_key: int, name: str, kind: int) -> int:
    return xxh3_64_intdigest(name, parent_key) >> 3 << 2 | kind


@dataclass(slots=True, eq=False)
class Element:
    """A DOM element with subtree counts of non-link characters, headlines and main-content markers."""

    key: int
    tag: str
    parent: Self | None = None
    is_furniture: bool = False
    is_unread: bool = False
    prose: int = 0
    headlines: int = 0
    mains: int = 0


class TextBlock(NamedTuple):
    key: int
    position: int
    element: Element
    text: str
    prose: int


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[str, frozenset[str], bool]:
    """Return an element's label, its boilerplate markers, and whether it is hidden."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_RE.findall(attributes)
    }
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role")).split()
    # Skip modifier classes such as "has-sidebar" or "category-social", which don't identify the element.
    identifiers = [
        name for name in names if not re.match("(has|with|no|category|tag)[-_]", name)
    ]
    words = {
        word.lower()
        for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", " ".join(identifiers))
    }
    boilerplate_markers = words & _BOILERPLATE_KEYWORDS | {tag} & _BOILERPLATE_TAGS
    if words & _ARTICLE_KEYWORDS or tag in _PARAGRAPH_TAGS:
        boilerplate_markers -= {"header"}
    is_hidden = "hidden" in attrs or bool(
        _HIDDEN_STYLE_RE.search(attrs.get("style", ""))
    )
    return (
        f"{tag}.{re.sub(r'[0-9]+', '', ''.join(names[:1]))}",
        frozenset(boilerplate_markers),
        is_hidden,
    )


@dataclass
class ParsedPage:
    """A page's ``tokens`` in document order, plus its non-boilerplate elements and text blocks."""

    tokens: list[int] = field(default_factory=lambda: [ROOT_KEY])
    elements: list[Element] = field(default_factory=lambda: [Element(ROOT_KEY, "")])
    blocks: list[TextBlock] = field(default_factory=list)


class _PageParser:
    """Lenient HTML parser that infers missing end tags and ignores unmatched ones."""

    def __init__(self) -> None:
        self.page = ParsedPage()
        self._open = self.page.elements[:]
        self._open_tags: Counter[str] = Counter()
        self._siblings: Counter[tuple[int, str]] = Counter()
        self._text: list[str] = []
        self._link_chars, self._in_link = 0, False

    def text(self, raw: str) -> None:
        if not self._open[-1].is_unread:
            # Character references with 8 or more digits are invalid and can overflow the parser.
            text = (
                html.unescape(re.sub(r"&#0*+\d{8,}+", "&#0", raw))
                if "&" in raw
                else raw
            )
            self._text.append(text)
            self._link_chars += len(text) * self._in_link

    def start(self, tag: str, attributes: str) -> None:
        self._in_link |= tag == "a" and "href" in attributes.lower()
        if tag in ("br", "hr"):
            self._end_block()
        is_block = tag in _BLOCK_TAGS
        may_be_hidden = (
            tag in _SKIPPED_TAGS or "hidden" in attributes or "none" in attributes
        )
        if not is_block and (
            not may_be_hidden or tag in _VOID_TAGS or attributes.endswith("/")
        ):
            return
        label, boilerplate_markers, is_hidden = _classify_element(tag, attributes)
        if is_block:
            self._end_block()
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
        elif tag in ("html", "body") or not (is_hidden or tag in _SKIPPED_TAGS):
            return
        parent = self._open[-1]
        if tag in CONTAINER_TAGS:
            self._siblings[parent.key, label] += 1
            label += str(self._siblings[parent.key, label])
        if self._open_tags["article"] or self._open_tags["main"]:
            boilerplate_markers -= {"header"}
        skip_text = parent.is_unread or is_hidden or not is_block
        element = Element(
            _key(parent.key, label, START),
            tag,
            parent,
            bool(boilerplate_markers),
            skip_text,
        )
        element.headlines, element.mains = tag == "h1", tag == "main"
        self._open.append(element)
        self._open_tags[tag] += 1
        self.page.elements.append(element)
        self.page.tokens.append(element.key)

    def end(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if tag in _BLOCK_TAGS:
            self._end_block()
        if self._open_tags[tag]:
            while self._close().tag != tag:
                pass

    def finish(self) -> ParsedPage:
        """Close all open elements and drop boilerplate unless it wraps the page's main content."""
        self._end_block()
        while self._open:
            self._close()
        page, root = self.page, self.page.elements[0]
        for element in page.elements[1:]:
            wraps_content = element.mains or (
                element.headlines and 2 * element.prose > root.prose
            )
            element.is_furniture = element.parent.is_furniture or (
                element.is_furniture and not wraps_content
            )
        page.elements = [
            element for element in page.elements if not element.is_furniture
        ]
        page.blocks = [block for block in page.blocks if not block.element.is_furniture]
        return page

    def _close(self) -> Element:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        self.page.tokens.append(element.key + END)
        element.mains += element.tag == "article" and element.headlines
        if parent := element.parent:
            parent.prose += element.prose
            parent.headlines += element.headlines
            parent.mains += element.mains
        return element

    def _end_block(self) -> None:
        element = self._open[-1]
        if not self._text or element.is_unread:
            return
        if text := " ".join("".join(self._text).split()):
            key = _key(element.key, text, TEXT)
            non_link_chars = max(len(text) - self._link_chars, 0)
            self.page.blocks.append(
                TextBlock(key, len(self.page.tokens), element, text, non_link_chars)
            )
            self.page.tokens.append(key)
            element.prose += non_link_chars
            self._in_link = False
        self._text, self._link_chars = [], 0


def parse_page(markup: str) -> ParsedPage:
    parser, position = _PageParser(), 0
    while match := _MARKUP_RE.search(markup, position):
        if match.start() > position:
            parser.text(markup[position : match.start()])
        position = match.end()
        closing_slash, tag, attributes = match.groups("")
        tag = tag.lower()
        if closing_slash:
            parser.end(tag)
        elif tag in _RAW_TEXT_END_PATTERNS:
            position = _RAW_TEXT_END_PATTERNS[tag].search(markup, position).end()
        elif tag:
            parser.start(tag, attributes)
    parser.text(markup[position:])
    return parser.finish()
