"""Linear-time parsing of HTML pages into flat text blocks, tolerant of malformed markup."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum

import numpy as np

from lodgebook.llm.arrays import is_new, owners


class PageZone(IntEnum):
    """The page region of a block, inferred from the markup. `FURNITURE` denotes boilerplate."""

    FURNITURE = 0
    UNMARKED = 1
    MAIN = 2
    ARTICLE = 3


# HTML elements grouped by parsing behaviour.
_RAW_TEXT = "script|style|title|textarea|noscript|iframe|noembed|noframes"
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE = _HEADINGS | frozenset("blockquote dd dl dt li ol p pre ul".split())
_BLOCKS = _PROSE | frozenset(
    "address article aside body caption center details dialog div fieldset figcaption figure footer form header "
    "hgroup hr html legend main menu nav section summary table tbody td tfoot th thead tr".split()
)
_IMPLICIT_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLICIT_END_TAGS["tr"] = ("td", "th", "tr")

# Tags, and keywords in `class`, `id` and `role` attributes, that identify page zones.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot "
    "footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply respond responses search share sharing side sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
_WRAPPERS = frozenset("article div form main section".split())
_HEADER_WORDS = frozenset(("head", "header"))
_ARTICLE_WORDS = frozenset("article articlebody entry post story".split())
_MAIN_WORDS = frozenset(("content", "main"))

_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <(?P<raw>{_RAW_TEXT})(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
    | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
    | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Class names such as "has-sidebar" or "tag-social" describe the page or its topic, not the element.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<![\w-])(?:category|has|no|tag|with|without)[-_][\w-]*"
)
_CLASS_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class _Element:
    """An HTML element. `mark` comes from its own markup; `zone` also depends on ancestors and is set after parsing."""

    name: str
    parent: "_Element | None"
    mark: PageZone = PageZone.UNMARKED
    is_unseen: bool = False
    in_article: bool = False
    has_headline: bool = False
    words: int = 0
    zone: PageZone = PageZone.UNMARKED


@dataclass(slots=True)
class Block:
    """Text between block-level tags. Blocks with the same `container` are paragraphs of one element."""

    text: str
    words: int
    link_density: float
    element: _Element
    container: _Element


class _BlockParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self.elements = [_Element("", None)]
        self._stack, self._block_level, self._containers = (
            self.elements[:],
            self.elements[:],
            self.elements[:],
        )
        self._open = Counter()
        self._pieces = []
        self._linked_chars = 0
        self._in_link = False

    def text(self, raw: str) -> None:
        if raw and not self._stack[-1].is_unseen:
            self._pieces.append(_decode_entities(raw))
            if self._in_link:
                self._linked_chars += sum(map(len, self._pieces[-1].split()))

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCKS:
            self._end_block()
            while self._block_level[-1].name in ("p", *_IMPLICIT_END_TAGS.get(tag, ())):
                self._pop()
        elif tag == "br":
            self.text(" ")
        if (
            tag in _VOID
            or tag in ("html", "head", "body")
            or (tag in _HIDDEN_TAGS and attributes.endswith("/"))
        ):
            return
        element = _new_element(tag, attributes, self._stack[-1])
        self.elements.append(element)
        self._stack.append(element)
        self._open[tag] += 1
        self._in_link |= tag == "a"
        if tag in _BLOCKS:
            self._block_level.append(element)
            if tag not in _PROSE:
                self._containers.append(element)

    def end(self, tag: str) -> None:
        if tag in _BLOCKS:
            self._end_block()
        # An inline end tag does not close elements outside its enclosing block.
        remaining = self._open[tag] - 1
        while self._open[tag] > remaining >= 0 and (
            tag in _BLOCKS or self._is_inline_or_unseen()
        ):
            self._pop()
        self._in_link &= tag != "a"

    def finish(self) -> None:
        self._end_block()
        while len(self._stack) > 1:
            self._pop()

    def _is_inline_or_unseen(self) -> bool:
        return self._stack[-1] is not self._block_level[-1] or self._stack[-1].is_unseen

    def _pop(self) -> None:
        element = self._stack.pop()
        self._open[element.name] -= 1
        self._in_link &= element.name != "a"
        for stack in (self._block_level, self._containers):
            if stack[-1] is element:
                stack.pop()
        element.parent.words += element.words
        element.parent.has_headline |= element.has_headline

    def _end_block(self) -> None:
        if words := "".join(self._pieces).split():
            text = " ".join(words)
            element = self._block_level[-1]
            link_density = self._linked_chars / (len(text) - len(words) + 1)
            self.blocks.append(
                Block(text, len(words), link_density, element, self._containers[-1])
            )
            element.words += len(words)
        self._pieces, self._linked_chars = [], 0


def _decode_entities(raw: str) -> str:
    try:
        return html.unescape(raw)
    except ValueError:
        # References with thousands of digits exceed Python's int conversion limit and are not valid code points.
        return html.unescape(re.sub(r"&#[0-9]{100,};?", "�", raw))


def _new_element(tag: str, attributes: str, parent: _Element) -> _Element:
    attrs = (
        {key.lower(): value for key, value in _ATTRIBUTE.findall(attributes)}
        if attributes
        else {}
    )
    is_hidden = (
        tag in _HIDDEN_TAGS
        or "hidden" in attrs
        or bool(_INVISIBLE_STYLE.search(attrs.get("style", "")))
    )
    own_zone = (
        _infer_element_zone(tag, attrs, parent) if tag in _BLOCKS else PageZone.UNMARKED
    )
    in_article = parent.in_article or own_zone >= PageZone.MAIN
    return _Element(
        tag,
        parent,
        own_zone,
        parent.is_unseen or is_hidden,
        in_article,
        has_headline=tag in ("h1", "main"),
    )


def _infer_element_zone(
    tag: str, attributes: dict[str, str], parent: _Element
) -> PageZone:
    # Ignore heading ids, which are generated from the heading text.
    keys = ("class",) if tag in _HEADINGS else ("class", "id", "role", "itemprop")
    attr_text = (
        _DESCRIPTIVE_CLASS.sub("", " ".join(attributes.get(key, "") for key in keys))
        if attributes
        else ""
    )
    words = {tag, *map(str.lower, _CLASS_WORD.findall(attr_text))}
    if tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS:
        return PageZone.FURNITURE
    if words & _ARTICLE_WORDS and tag not in _PROSE:
        return PageZone.ARTICLE
    if words & _HEADER_WORDS:
        return PageZone.UNMARKED if parent.in_article else PageZone.FURNITURE
    return (
        PageZone.MAIN
        if words & _MAIN_WORDS and tag not in _PROSE
        else PageZone.UNMARKED
    )


def extract_text_blocks(page: str) -> list[Block]:
    """Return a page's visible text blocks in document order, with entities decoded and whitespace collapsed."""
    parser, position = _BlockParser(), 0
    for markup in _MARKUP.finditer(page):
        parser.text(page[position : markup.start()])
        position = markup.end()
        if markup["closing"]:
            parser.end(markup["name"].lower())
        elif markup["name"]:
            parser.start(markup["name"].lower(), markup["attributes"])
    parser.text(page[position:])
    parser.finish()

    root, *elements = parser.elements
    for element in elements:
        # A container with the headline and nearly all the text is a page wrapper, not boilerplate, whatever its class.
        wraps_page = (
            element.name in _WRAPPERS
            and element.has_headline
            and element.words > 0.8 * root.words
        )
        if element.parent.zone == PageZone.FURNITURE or (
            element.mark == PageZone.FURNITURE and not wraps_page
        ):
            element.zone = PageZone.FURNITURE
        else:
            element.zone = max(element.parent.zone, element.mark)
    return parser.blocks


def extract_block_features(pages: list[list[Block]]) -> dict[str, np.ndarray]:
    """Compute per-block feature arrays, concatenated across pages.

    Features are the block's zone, the word count and link density of it and of the previous and next blocks, the link
    density of its contiguous siblings, and the fraction of the page's non-boilerplate words in its run. A run is a
    sequence of consecutive blocks that ends at boilerplate, a block that is mostly links, or a change of container.
    Missing neighbours at page boundaries default to a word count of 0 and a link density of 1.
    """
    page_ids = owners(np.array([len(blocks) for blocks in pages], np.int64))
    blocks = [block for blocks in pages for block in blocks]
    words = np.array([block.words for block in blocks], float)
    link_density = np.array([block.link_density for block in blocks], float)
    zones = np.array(
        [zone for blocks in pages for zone in _assign_zones(blocks)], float
    )
    features = {"zone": zones, "words": words, "link_density": link_density}

    is_page_start = is_new(page_ids)
    for name, fill_value in (("words", 0), ("link_density", 1)):
        features[f"previous_{name}"] = np.where(
            is_page_start, fill_value, np.roll(features[name], 1)
        )
        features[f"next_{name}"] = np.where(
            np.roll(is_page_start, -1), fill_value, np.roll(features[name], -1)
        )

    sibling_groups = (
        np.cumsum(is_new(np.array([id(block.container) for block in blocks]))) - 1
    )
    group_link_density = np.bincount(
        sibling_groups, words * link_density
    ) / np.bincount(sibling_groups, words)
    features["sibling_link_density"] = group_link_density[sibling_groups]

    is_text = (link_density <= 0.5) & (zones != PageZone.FURNITURE)
    run_ids = (
        np.cumsum(
            is_new(np.array([id(_find_shared_container(block)) for block in blocks]))
            | is_new(is_text)
        )
        - 1
    )
    page_words = np.bincount(page_ids, words * (zones != PageZone.FURNITURE)).clip(1)
    features["run_words"] = (
        np.bincount(run_ids, words * is_text)[run_ids] / page_words[page_ids]
    )
    return features


def _find_shared_container(block: Block) -> _Element:
    """Return the nearest ancestor container that also contains text outside this block."""
    container = block.container
    while container.parent and container.words == block.words:
        container = container.parent
    return container


def _assign_zones(blocks: list[Block]) -> list[PageZone]:
    """Return each block's zone. If the page marks its main content, everything else but the headline is boilerplate."""
    non_link_words, h1_zones = Counter(), set()
    for block in blocks:
        if block.element.name == "h1":
            h1_zones.add(block.element.zone)
        elif block.element.zone != PageZone.FURNITURE:
            non_link_words[block.element.zone] += block.words * (1 - block.link_density)
    # A zone with little text and no headline contains teasers rather than main content.
    candidates = (
        zone
        for zone, words in non_link_words.items()
        if zone in h1_zones or words > non_link_words.total() / 4
    )
    content_zone = max(candidates, default=PageZone.UNMARKED)
    elements = (block.element for block in blocks)
    return [
        (
            elem.zone
            if elem.zone >= content_zone or elem.name == "h1"
            else PageZone.FURNITURE
        )
        for elem in elements
    ]
