"""Parse possibly malformed HTML into text blocks linked to their enclosing elements."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML elements that begin a new block of text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot"
    " th thead tr ul".split()
)
# HTML elements whose content is not rendered as page text.
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# HTML elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(eq=False, repr=False)
class Element:
    """A block element. ``labels`` holds its classes, id and role. ``blocks`` and ``has_title`` include descendants."""

    tag: str
    parent: "Element | None" = None
    classes: str = ""
    labels: str = ""
    blocks: int = 0
    has_title: bool = False


@dataclass
class Block:
    element: Element
    text: str
    link_share: float


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return the block elements (body first, parents before children) and the text blocks in document order."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html))
    parser.close()
    parser.end_block()
    for element in reversed(parser.elements[1:]):
        element.has_title |= element.tag == "h1"
        element.parent.has_title |= element.has_title
        element.parent.blocks += element.blocks
    return parser.elements, parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        HTMLParser.__init__(self)
        self.elements, self.blocks = [Element("body")], []
        self._current = self.elements[0]
        self._open = Counter()
        self._texts = []
        self._link_length = 0
        self._in_link = False
        self._after_break = False
        self._unseen_tag = ""
        self._open_unseen = Counter()

    def handle_starttag(self, tag, attrs):
        if self._unseen_tag:
            self._open_unseen[tag] += 1
            return
        attr_map = {name: value or "" for name, value in attrs}
        is_hidden = "hidden" in attr_map or _HIDDEN_STYLE_PATTERN.search(
            attr_map.get("style", "")
        )
        if tag in _BLOCK_TAGS:
            self.end_block()
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLICITLY_CLOSED_BY.get(tag, HEADING_TAGS)
            ):
                self._leave()
            labels = [
                attr_map.get("class", ""),
                attr_map.get("id", ""),
                attr_map.get("role", ""),
                "hidden" if is_hidden else "",
            ]
            self._current = Element(
                tag, self._current, attr_map.get("class", ""), " ".join(labels)
            )
            self._open[tag] += 1
            self.elements.append(self._current)
        elif tag == "hr" or tag == "br" and self._after_break:
            self.end_block()
        elif tag == "br":
            self._texts.append(" ")
            self._after_break = True
        elif (
            tag in _HIDDEN_TAGS
            or is_hidden
            and tag not in _VOID_TAGS
            and tag not in ("html", "body")
        ):
            self._unseen_tag, self._open_unseen = tag, Counter([tag])
        elif tag == "a":
            self._in_link = "href" in attr_map

    def handle_endtag(self, tag):
        if self._unseen_tag and self._open_unseen[tag]:
            self._open_unseen[tag] -= 1
            if not self._open_unseen[self._unseen_tag]:
                self._unseen_tag = ""
        elif tag == "a":
            self._in_link = False
        elif self._open[tag]:
            self.end_block()
            self._in_link, self._unseen_tag = False, ""
            while self._leave() != tag:
                pass

    def handle_data(self, data):
        if not self._unseen_tag:
            self._texts.append(data)
            self._link_length += len(data.strip()) if self._in_link else 0
            self._after_break &= data.isspace()

    def parse_marked_section(self, start, report=True):
        # Browsers treat ``<![...>`` as a comment, whereas the standard library parser may raise an error.
        return self.parse_bogus_comment(start)

    def end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            self.blocks.append(
                Block(self._current, text, min(self._link_length / len(text), 1.0))
            )
            self._current.blocks += 1
        self._texts, self._link_length, self._after_break = [], 0, False

    def _leave(self) -> str:
        tag, self._current = self._current.tag, self._current.parent
        self._open[tag] -= 1
        return tag
