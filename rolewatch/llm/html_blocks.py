"""Parse HTML into a flat list of text blocks with shallow features, without building a DOM tree."""

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by their function in a page.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())

# Tags and ARIA roles that by definition are not main content.
BOILERPLATE_ROLES = frozenset(
    "alert aside banner complementary contentinfo dialog footer form header menu nav navigation search".split()
)

# Class and id tokens commonly used for ads, other boilerplate and main content.
ADVERT_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts sponsor sponsored".split()
)
BOILERPLATE_NAMES = BOILERPLATE_ROLES.union(
    ADVERT_NAMES,
    "breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus foot gdpr login masthead modal "
    "navbar newsletter notice pager pagination popup promo recommended related replies reply share sharing side "
    "sidebar signup social subscribe tags toolbar topbar widget".split(),
)
MAIN_CONTENT_NAMES = frozenset(
    "article articlebody content entry main post story".split()
)


class Region(IntEnum):
    """The page region a block belongs to, according to the markup."""

    FURNITURE = 0
    UNMARKED = 1
    NAMED_MAIN = 2
    MAIN = 3


class BoilerplateHint(IntEnum):
    """How closely an enclosing class or id matches boilerplate names: ``comments`` fully, ``comments-open`` partly."""

    NONE = 0
    PARTLY = 1
    WHOLLY = 2


class Block(NamedTuple):
    """A run of text between two block-level tags. Features derived from the markup can be unreliable.

    ``region_share`` is the fraction of the page's candidate main text that is in the block's ``region``.
    ``main_words`` is the number of words that the page marks as main content.
    """

    text: str
    words: int
    link_density: float
    is_prose: bool
    region: int
    hint: int
    region_share: float = 0.0
    main_words: float = 0.0


class _Element(NamedTuple):
    tag: str
    region: Region
    hint: BoilerplateHint = BoilerplateHint.NONE
    # Stays true inside a <form>, because some sites wrap the whole page in one.
    may_hold_main: bool = True


def _class_and_id_tokens(tag: str, attributes: dict[str, str | None]) -> list[set[str]]:
    """Return a token set for each class, itemprop and id. Ids of prose tags are skipped, as they repeat the text."""
    if not attributes or tag in ("html", "body"):
        return []
    attribute_keys = ("class", "itemprop", *([] if tag in PROSE_TAGS else ["id"]))
    names = " ".join(attributes.get(key) or "" for key in attribute_keys).split()
    return list(
        filter(
            None,
            (
                {token.lower() for token in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}
                for name in names
            ),
        )
    )


def _create_element(
    parent: _Element, tag: str, attributes: dict[str, str | None]
) -> _Element:
    """Create an element, deriving region and hint from its markup and parent. Articles do not inherit partial hints."""
    token_sets = _class_and_id_tokens(tag, attributes)
    roles = {tag, attributes.get("role")}
    hints = (
        (
            BoilerplateHint.WHOLLY
            if tokens <= BOILERPLATE_NAMES
            else BoilerplateHint.PARTLY
        )
        for tokens in token_sets
        if tokens & BOILERPLATE_NAMES
    )
    own_hint = max(hints, default=BoilerplateHint.NONE)
    element = parent._replace(tag=tag, hint=max(parent.hint, own_hint))
    is_article_header = tag == "header" and parent.region > Region.UNMARKED
    if "main" in roles:
        return _Element(tag, Region.MAIN)
    if roles & BOILERPLATE_ROLES and not is_article_header:
        return element._replace(
            region=Region.FURNITURE,
            may_hold_main=parent.may_hold_main and tag == "form",
        )
    is_named_main = (
        any(tokens & MAIN_CONTENT_NAMES for tokens in token_sets) and not own_hint
    )
    if (
        parent.may_hold_main
        and element.hint < BoilerplateHint.WHOLLY
        and (tag == "article" or is_named_main)
    ):
        return _Element(
            tag,
            max(parent.region, Region.MAIN if tag == "article" else Region.NAMED_MAIN),
        )
    return element


def _is_hidden(tag: str, attributes: dict[str, str | None]) -> bool:
    """Return whether to skip the element's text. This includes inline ads, which cannot form a separate block."""
    if (
        tag in HIDDEN_TAGS
        or "hidden" in attributes
        or re.search(r"display:\s*none", attributes.get("style") or "")
    ):
        return True
    return tag in INLINE_TAGS and any(
        tokens <= ADVERT_NAMES for tokens in _class_and_id_tokens(tag, attributes)
    )


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element("", Region.UNMARKED)]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._linked_chars, self._in_link = 0, False
        self._unseen_from: int | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        is_hidden = _is_hidden(tag, attributes)
        if tag in VOID_TAGS:
            if tag == "hr":
                self.end_block()
            self.handle_data(" " * (tag == "br"))
        elif tag in INLINE_TAGS and not is_hidden and self._unseen_from is None:
            self._in_link = "href" in attributes if tag == "a" else self._in_link
        else:
            if not is_hidden and self._unseen_from is None:
                self.end_block()
                if self._open[-1].tag == "p" or (
                    self._open[-1].tag == tag and tag in IMPLICITLY_CLOSED_TAGS
                ):
                    self.handle_endtag(self._open[-1].tag)
            elif self._unseen_from is None:
                self._unseen_from = len(self._open)
            self._open.append(_create_element(self._open[-1], tag, attributes))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        """Close ``tag`` and any unclosed elements inside it. Unmatched end tags are ignored."""
        self._in_link &= tag != "a"
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            if self._unseen_from is None:
                self.end_block()
                self._in_link &= tag in PROSE_TAGS
            self._open_tags[self._open.pop().tag] -= 1
            if self._unseen_from == len(self._open):
                self._unseen_from = None

    def handle_data(self, data: str) -> None:
        if self._unseen_from is None:
            self._parts.append(data)
            self._linked_chars += len("".join(data.split())) if self._in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do. The base class would raise on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Flush the last block, discarding any truncated tag or comment at the end of the page."""
        if not re.match("<[a-zA-Z/!?]", self.rawdata):
            super().close()
        self.end_block()

    def end_block(self) -> None:
        """Flush the buffered text as a block if it contains at least one word."""
        if words := "".join(self._parts).split():
            text, element = " ".join(words), self._open[-1]
            link_density = self._linked_chars / (len(text) - len(words) + 1)
            # Also estimate from length, or languages written without spaces would have one word per paragraph.
            n_words = max(len(words), len(text) // 12)
            markup_features = (
                element.tag in PROSE_TAGS,
                int(element.region),
                int(element.hint),
            )
            self.blocks.append(Block(text, n_words, link_density, *markup_features))
        self._parts, self._linked_chars = [], 0


def with_page_stats(blocks: list[Block]) -> list[Block]:
    """Return the blocks with page-level statistics added. Link text and explicit boilerplate are not counted."""
    region_words = Counter()
    for block in blocks:
        if block.region != Region.FURNITURE and block.hint != BoilerplateHint.WHOLLY:
            region_words[block.region] += block.words * (1 - block.link_density)
    total_words = region_words.total() or 1
    main_words = region_words[Region.MAIN] or region_words[Region.NAMED_MAIN]
    return [
        block._replace(
            region_share=region_words[block.region] / total_words, main_words=main_words
        )
        for block in blocks
    ]


def text_blocks(html: str) -> list[Block]:
    """Return the visible blocks in page order, with HTML entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    parser.close()
    return with_page_stats(parser.blocks)
