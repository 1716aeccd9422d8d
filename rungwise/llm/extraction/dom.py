"""Parse HTML pages into trees with block elements as internal nodes and the text runs between them as leaves."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Block-level tags, grouped by node kind.
KINDS = {
    "text": "",
    "page": "",
    "division": "div section center details dialog fieldset hgroup address",
    "landmark": "article main nav menu header footer aside form",
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 summary",
    "quotation": "blockquote pre figure figcaption caption",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table tr",
    "cell": "td th",
}

# Page regions, mapped to the tag names and attribute keywords that suggest them.
HINTS = {
    "content": "article main content post entry story body text prose",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager toolbar skip toc",
    "header": "header masthead topbar logo branding",
    "footer": "footer foot colophon contentinfo copyright legal",
    "sidebar": "aside sidebar side rail widget complementary",
    "advert": "ad ads adv advert adverts advertisement adsbygoogle sponsor sponsored promo banner",
    "notice": "notice cookie cookies consent gdpr alert modal popup overlay dialog disclaimer paywall",
    "comment": "comment comments reply replies discussion disqus responses feedback",
    "related": "related recommended popular trending teaser more share sharing social tags",
    "byline": "byline meta author date dateline",
    "form": "form search newsletter subscribe signup login",
}

# Hint keywords that also match as substrings, as in "commentlist".
_COMPOUND_HINT_PATTERN = re.compile(
    "advert|article|banner|comment|content|cookie|footer|header|menu|nav|related|sidebar"
)

# Phrases that mark a short text as site boilerplate rather than article content.
_BOILERPLATE_PATTERN = re.compile(
    r"©|all rights reserved|cookies|privacy policy|newsletter|^(advertisement|sponsored|related|share|reply)\b"
    r"|\bcomments$|\b(wrote|says):"
)
_MAX_BOILERPLATE_LENGTH = 250

_KIND_BY_TAG = {
    tag: index for index, tags in enumerate(KINDS.values()) for tag in tags.split()
}
_HINT_BIT_BY_WORD = {
    word: 1 << index
    for index, words in enumerate(HINTS.values())
    for word in words.split()
}
TEXT, PAGE = 0, 1

# Two extra flag bits above the hint bits.
_LINK, _HIDDEN = 1 << len(HINTS), 2 << len(HINTS)

# Limit how far an end tag searches the stack of open inline elements, so unmatched end tags stay cheap.
_MAX_INLINE_DEPTH = 32

# Document-level and void elements.
_IGNORED_TAGS = frozenset(
    "html head body area base col embed img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)

# Open blocks that each start tag implicitly closes. Any other block start tag closes only an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

_MARKUP = re.compile(
    r"""<(?: (script|style|title|textarea)(?=[\s>]) .*? (?:</\1\s*>|\Z)
           | (/?) ([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) (?:>|\Z)
           | !-- .*? (?:-->|\Z)
           | [!?/] [^>]*+ (?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_SELF_CLOSING = re.compile(r"""(?<![^"'\s])/\Z""")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


def _get_element_flags(tag: str, attributes: str) -> int:
    """Return a bitmask of the element's hints and its link and hidden flags."""
    flags = _HINT_BIT_BY_WORD.get(tag, 0) | (_HIDDEN if tag in _NON_TEXT_TAGS else 0)
    for name, value in _ATTRIBUTE.findall(attributes) if attributes else ():
        name = name.lower()
        if name in ("class", "id", "role", "itemprop", "aria-label"):
            for word in _NAME_PART.findall(value) + _COMPOUND_HINT_PATTERN.findall(
                value
            ):
                flags |= _HINT_BIT_BY_WORD.get(word.lower(), 0)
        elif name == "href":
            flags |= _LINK
        elif name == "hidden" or name == "style" and _INVISIBLE_STYLE.search(value):
            flags |= _HIDDEN
    return flags


@dataclass
class Forest:
    """The nodes of multiple pages in document order. The subtree of node ``i`` is ``nodes[i:ends[i]]``."""

    nodes: list[tuple[int, int, int, int, int, bool]] = field(default_factory=list)
    """Parent index, kind, hint bits, text length, link text length and boilerplate flag. A page is its own parent."""
    ends: list[int] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)

    def add_node(
        self, parent: int, kind: int, flags: int, text: str = "", link_chars: int = 0
    ) -> int:
        is_boilerplate = 0 < len(text) <= _MAX_BOILERPLATE_LENGTH and bool(
            _BOILERPLATE_PATTERN.search(text.lower())
        )
        self.nodes.append(
            (
                parent,
                kind,
                flags & _LINK - 1,
                len(text),
                min(link_chars, len(text)),
                is_boilerplate,
            )
        )
        self.texts.append(text)
        self.ends.append(len(self.nodes))
        return len(self.nodes) - 1

    def add_page(self, html: str) -> None:
        """Parse any string as HTML and add it as a page. Tolerates missing or unmatched end tags and deep nesting."""
        parser = _PageParser(self)
        parts = iter([*_MARKUP.split(html), None, None, None, None])
        for text, _skipped_tag, is_end_tag, tag, attributes in zip(
            parts, parts, parts, parts, parts
        ):
            if text:
                parser.text(text)
            if tag and is_end_tag:
                parser.end_tag(tag.lower())
            elif tag:
                parser.start_tag(tag.lower(), attributes)
        parser.finish()


@dataclass(slots=True)
class _OpenBlock:
    tag: str
    node: int
    inlines: list[tuple[str, int]]
    """Stack of the block itself and its open inline elements, each with the flags that its text inherits."""


class _PageParser:
    """Builds the nodes of one page from a stream of tags and text."""

    def __init__(self, forest: Forest):
        self._forest = forest
        self._blocks = [
            _OpenBlock("", forest.add_node(len(forest.nodes), PAGE, 0), [("", 0)])
        ]
        self._open_tags: Counter[str] = Counter()
        self._run: list[tuple[str, int]] = []

    @property
    def _marks(self) -> int:
        return self._blocks[-1].inlines[-1][1]

    def text(self, text: str) -> None:
        if not (flags := self._marks) & _HIDDEN:
            self._run.append(
                (
                    (
                        unescape(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", text))
                        if "&" in text
                        else text
                    ),
                    flags,
                )
            )

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in _KIND_BY_TAG:
            self._end_run()
            while self._blocks[-1].tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._close_block()
            flags = self._marks | _get_element_flags(tag, attributes)
            node = self._forest.add_node(
                self._blocks[-1].node, _KIND_BY_TAG[tag], flags
            )
            self._blocks.append(
                _OpenBlock(tag, node, [("", flags & (_LINK | _HIDDEN))])
            )
            self._open_tags[tag] += 1
        elif tag in ("br", "hr"):
            if not self._marks & _HIDDEN:
                self._end_run()
        elif tag not in _IGNORED_TAGS and not _SELF_CLOSING.search(attributes):
            self._blocks[-1].inlines.append(
                (tag, self._marks | _get_element_flags(tag, attributes))
            )

    def end_tag(self, tag: str) -> None:
        if tag in _KIND_BY_TAG:
            self._end_run()
            while self._open_tags[tag] and self._close_block() != tag:
                pass
        else:
            inlines = self._blocks[-1].inlines
            for offset in range(1, min(len(inlines), _MAX_INLINE_DEPTH)):
                if inlines[-offset][0] == tag:
                    del inlines[-offset:]
                    break

    def finish(self) -> None:
        self._end_run()
        while self._blocks:
            self._close_block()

    def _close_block(self) -> str:
        block = self._blocks.pop()
        self._forest.ends[block.node] = len(self._forest.nodes)
        self._open_tags[block.tag] -= 1
        return block.tag

    def _end_run(self) -> None:
        """Flush the buffered text to a leaf node, keeping only the inline hints that apply to all of it."""
        if self._run and (
            text := " ".join("".join([fragment for fragment, _ in self._run]).split())
        ):
            common_flags, link_chars = -1, 0
            for fragment, flags in self._run:
                if not fragment.isspace():
                    common_flags &= flags
                    link_chars += len(fragment) if flags & _LINK else 0
            self._forest.add_node(
                self._blocks[-1].node, TEXT, common_flags, text, link_chars
            )
        self._run.clear()
