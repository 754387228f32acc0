"""Parse an HTML page into a tree of its visible content.

Optional end tags and missing table rows and cells are inferred. Content hidden by markup or an
inline style is dropped; style sheets and scripts are not evaluated. The parser accepts any input
without raising and runs in linear time.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard and its default style sheet.
HEADINGS = _tag_set("h1 h2 h3 h4 h5 h6")
LISTS = _tag_set("dir menu ol ul")
CELLS = _tag_set("td th")
ROW_GROUPS = _tag_set("thead tbody tfoot")
PREFORMATTED = _tag_set("listing pre textarea xmp")
PARAGRAPHS = (
    HEADINGS | LISTS | PREFORMATTED | _tag_set("blockquote dl figure hr p table")
)
BLOCKS = PARAGRAPHS | _tag_set(
    "address article aside caption center dd details dialog div dt fieldset figcaption footer "
    "form header hgroup legend li main nav option search section summary"
)
_VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_HIDDEN_TAGS = _tag_set(
    "audio canvas datalist iframe noembed noframes noscript rp script style svg template "
    "title video"
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in _tag_set(
        "iframe noembed noframes noscript script style textarea title xmp"
    )
}
_TABLE_PARTS = CELLS | ROW_GROUPS | _tag_set("caption tr")
_TABLE_STRUCTURE_TAGS = ROW_GROUPS | _tag_set("table tr")
_TABLE_SCOPE = _tag_set("table template")
_SCOPE = CELLS | _TABLE_SCOPE | _tag_set("caption object")

# Maps a start tag to (tags it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": (_tag_set("li"), _SCOPE | LISTS),
    "option": (_tag_set("option"), _SCOPE),
    "tr": (CELLS | _tag_set("caption tr"), _TABLE_SCOPE),
    **dict.fromkeys(_tag_set("dd dt"), (_tag_set("dd dt"), _SCOPE | _tag_set("dl"))),
    **dict.fromkeys(_tag_set("rp rt"), (_tag_set("rp rt"), _SCOPE | _tag_set("ruby"))),
    **dict.fromkeys(CELLS, (CELLS | _tag_set("caption"), _TABLE_SCOPE)),
    **dict.fromkeys(ROW_GROUPS | _tag_set("caption"), (_TABLE_PARTS, _TABLE_SCOPE)),
    **dict.fromkeys(HEADINGS, (HEADINGS, _SCOPE)),
}

_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
         |(?P<slash>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
          (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
         |[!?/][^>]*+>?)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([a-z-]+)"
)

# As in browsers, elements nested deeper than this are flattened into their parent.
_MAX_DEPTH = 128


@dataclass(slots=True)
class Element:
    """A tree node whose children are elements or text strings."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)
    is_block: bool = False
    is_displayed: bool = True
    is_visible: bool = True
    keeps_spaces: bool = False


def parse_page(html: str) -> tuple[str | None, Element]:
    """Return the page title (None if missing) and the root element of the visible content."""
    builder, position = _TreeBuilder(), 0
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    while markup := _MARKUP.search(html, position):
        builder.text(unescape(html[position : markup.start()]))
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if markup["slash"]:
            builder.end(tag)
        elif tag:
            builder.start(tag, markup["attributes"])
            if markup["attributes"].endswith("/") and builder.is_open("svg", "math"):
                builder.end(tag)
            elif tag in _RAW_TEXT_ENDS:
                start = position
                position = _RAW_TEXT_ENDS[tag].search(html, position).start()
                raw_text = html[start:position]
                builder.text(
                    unescape(raw_text) if tag in ("title", "textarea") else raw_text
                )
    builder.text(unescape(html[position:]))
    return builder.title, builder.root


class _TreeBuilder:
    def __init__(self) -> None:
        self.title: str | None = None
        self.root = Element("body")
        self._stack = [self.root]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def is_open(self, *tags: str) -> bool:
        return self._innermost(tags) > 0

    def text(self, text: str) -> None:
        parent = self._stack[-1]
        if parent.tag == "title" and self.title is None and not self.is_open("svg"):
            self.title = " ".join(text.split())
        if text and parent.is_displayed and parent.is_visible:
            parent.children.append(text)

    def start(self, tag: str, raw_attributes: str = "") -> None:
        # A <head> can only contain void and hidden elements, so these tags need no node.
        if tag in ("html", "head", "body", "colgroup"):
            return
        if tag in _TABLE_PARTS and not self.is_open(*_TABLE_SCOPE):
            self.start("table")
        if tag in BLOCKS and tag not in ("option", "textarea"):
            self._close(["p"], _SCOPE)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in _TABLE_PARTS:
            self._pop_to(self._innermost(_TABLE_STRUCTURE_TAGS | _TABLE_SCOPE) + 1)
            if tag in CELLS and self._stack[-1].tag != "tr":
                self.start("tr")
        self._open(self._element(tag, raw_attributes))

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start("br")
        elif tag == "template":
            self._close([tag], ())
        elif tag == "table" or tag in _TABLE_PARTS:
            self._close([tag], _TABLE_SCOPE)
        elif tag in BLOCKS or tag in _HIDDEN_TAGS:
            scope = _SCOPE | LISTS if tag == "li" else _SCOPE
            self._close(HEADINGS if tag in HEADINGS else [tag], scope)
        elif self._stack[-1].tag == tag and len(self._stack) > 1:
            self._pop_to(len(self._stack) - 1)
        else:
            # An inline element's end tag does not close a block opened inside it.
            self._close([tag], _SCOPE | BLOCKS)

    def _element(self, tag: str, raw_attributes: str) -> Element:
        matches = reversed(_ATTRIBUTE.findall(raw_attributes))
        attributes = {name.lower(): "".join(value) for name, *value in matches}
        style = dict(_DECLARATION.findall(attributes.get("style", "").lower()))
        parent = self._stack[-1]
        display = style.get("display")
        is_hidden = "hidden" in attributes or (
            tag == "dialog" and "open" not in attributes
        )
        is_display_none = (
            tag in _HIDDEN_TAGS or display == "none" or (is_hidden and not display)
        )
        element = Element(tag, attributes)
        element.is_displayed = parent.is_displayed and not is_display_none
        element.is_block = (
            not display.startswith("inline") if display else tag in BLOCKS
        )
        element.is_visible = {"visible": True, "hidden": False, "collapse": False}.get(
            style.get("visibility"), parent.is_visible
        )
        if "white-space" in style:
            element.keeps_spaces = style["white-space"] in (
                "pre",
                "pre-wrap",
                "break-spaces",
            )
        else:
            element.keeps_spaces = parent.keeps_spaces or tag in PREFORMATTED
        return element

    def _open(self, element: Element) -> None:
        siblings = self._stack[-1].children
        if len(self._stack) > _MAX_DEPTH and element.tag not in _VOID_TAGS:
            element.children = siblings
            self._mark_flattened(element)
        elif element.is_displayed:
            siblings.append(element)
        if element.tag not in _VOID_TAGS:
            self._depths[element.tag].append(len(self._stack))
            self._stack.append(element)

    def _close(self, tags: Iterable[str], scope: Iterable[str]) -> None:
        """Close each tag's innermost element, unless a ``scope`` element is open inside it."""
        depths = [self._depths[tag][-1] for tag in tags if self._depths[tag]]
        if depths:
            scope_depth = self._innermost(scope)
            self._pop_to(
                min((d for d in depths if d >= scope_depth), default=len(self._stack))
            )

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _pop_to(self, depth: int) -> None:
        while len(self._stack) > depth:
            element = self._stack.pop()
            self._depths[element.tag].pop()
            if len(self._stack) > _MAX_DEPTH:
                self._mark_flattened(element)

    @staticmethod
    def _mark_flattened(element: Element) -> None:
        if element.is_displayed and (element.is_block or element.tag in CELLS):
            element.children.append(Element("div", is_block=True))
