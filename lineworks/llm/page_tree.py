"""Parse an HTML page into a tree of block elements and the paragraphs they contain."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser


def _tag_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags, grouped by how they affect text extraction.
HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
_BLOCK_TAGS = HEADING_TAGS | _tag_set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul"
)
_VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_NON_TEXT_TAGS = _tag_set(
    "audio button canvas datalist iframe noframes noscript object script select style svg template textarea title video"
)
# Maps a start tag to the open elements it implicitly closes, scoped to the nearest enclosing list or table.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr"},
}
_LIST_AND_TABLE_TAGS = _tag_set("dl menu ol table ul")

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Split words at punctuation, capitals and trailing digits. Letters between digits are skipped as auto-generated names.
_LABEL_WORD = re.compile(
    r"(?:(?<![A-Za-z\d])[a-z]|[A-Z])(?:[a-z]+|[A-Z]*)(?![a-z]|\d+[a-z])"
)


@dataclass(eq=False, slots=True)
class Element:
    tag: str
    parent: "Element | None"
    # Lowercased words from the class, id, role and itemprop attributes.
    labels: frozenset[str] = frozenset()
    hidden: bool = False
    classes: str = ""
    # Visible block-level children.
    children: list["Element"] = field(default_factory=list)
    # The closest list item, cell or row (self or ancestor) within the nearest enclosing list or table.
    item: "Element | None" = None


@dataclass(slots=True)
class Paragraph:
    element: Element
    text: str
    link_chars: int


def parse_page(
    html: str, unwanted_labels: frozenset[str]
) -> tuple[list[Element], list[Paragraph]]:
    """Return the block elements (parents first) and the visible paragraphs, both in document order.

    Inline elements matching any of `unwanted_labels` are treated as hidden. Unclosed and unmatched tags are tolerated.
    """
    builder = _TreeBuilder(unwanted_labels)
    # HTMLParser rejects unknown marked sections, which browsers treat as comments.
    builder.feed(html.replace("<![", "<!-["))
    builder.close()
    builder.end_paragraph()
    return builder.elements, builder.paragraphs


class _TreeBuilder(HTMLParser):
    def __init__(self, unwanted_labels: frozenset[str]):
        super().__init__(convert_charrefs=True)
        self.unwanted_labels = unwanted_labels
        self.current = Element("body", None)
        self.elements = [self.current]
        self.paragraphs = []
        self.open_tags = Counter()
        self.pieces = []
        self.link_chars = 0
        self.link_holder = None

    def handle_starttag(self, tag, attrs):
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr") and not self.current.hidden:
                self.end_paragraph()
            return
        attributes = dict(attrs)
        labels = frozenset()
        hidden = tag in _NON_TEXT_TAGS
        if attributes:
            label_text = " ".join(
                attributes.get(name) or ""
                for name in ("class", "id", "role", "itemprop")
            )
            labels = frozenset(map(str.lower, _LABEL_WORD.findall(label_text)))
            hidden |= "hidden" in attributes or attributes.get("aria-hidden") == "true"
            hidden |= bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
        if tag in _BLOCK_TAGS:
            self._start_block(tag, labels, hidden)
            self.current.classes = attributes.get("class") or ""
        elif hidden or self.current.hidden or labels & self.unwanted_labels:
            self._open(tag, labels, True)
        elif tag == "a" and "href" in attributes:
            self.link_holder = self.current

    def handle_endtag(self, tag):
        if self.open_tags[tag]:
            while self._close().tag != tag:
                pass
        elif tag == "a":
            self.link_holder = None
        elif tag in _BLOCK_TAGS or tag == "br":
            self.handle_data(" ")

    def handle_data(self, data):
        if not self.current.hidden:
            self.pieces.append(data)
            self.link_chars += len(data.strip()) if self.link_holder else 0

    def end_paragraph(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            element = self.current
            while element.hidden:
                element = element.parent
            self.paragraphs.append(
                Paragraph(element, text, min(self.link_chars, len(text)))
            )
        self.pieces, self.link_chars = [], 0

    def _start_block(self, tag: str, labels: frozenset[str], hidden: bool) -> None:
        if self.open_tags["p"] and not any(
            self.open_tags[name] for name in _NON_TEXT_TAGS
        ):
            self.handle_endtag("p")
        if tag == "tr":
            self._end_item(_IMPLIED_END_TAGS["td"])
        self._end_item(_IMPLIED_END_TAGS.get(tag, ()))
        self.end_paragraph()
        self._open(tag, labels, hidden)
        if not self.current.hidden:
            self.current.parent.children.append(self.current)
            self.elements.append(self.current)

    def _end_item(self, tags) -> None:
        if self.current.item and self.current.item.tag in tags:
            self.handle_endtag(self.current.item.tag)

    def _open(self, tag: str, labels: frozenset[str], hidden: bool) -> None:
        element = Element(tag, self.current, labels, hidden or self.current.hidden)
        element.item = (
            element
            if tag in _IMPLIED_END_TAGS
            else None if tag in _LIST_AND_TABLE_TAGS else self.current.item
        )
        self.current = element
        self.open_tags[tag] += 1

    def _close(self) -> Element:
        element = self.current
        if element.tag in _BLOCK_TAGS:
            self.end_paragraph()
        if element is self.link_holder:
            self.link_holder = None
        self.current = element.parent
        self.open_tags[element.tag] -= 1
        return element
