"""A lenient HTML tree builder that keeps only visible content.

Implements the parts of the HTML standard that affect text placement: raw-text elements, void
elements, implied end tags and implied table rows. Stylesheets are not evaluated; visibility is
determined by an element's tag name, ``hidden`` attribute and inline style.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape

_MARKUP_PATTERN = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|(?P<slash>/?)(?P<tag>[a-zA-Z][^\s/>]*+)"
    r"""(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_STYLE_PATTERN = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*:\s*([a-z-]+)"
)
_NUMERIC_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# Element categories, as defined by the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset(["td", "th"])
ROW_GROUP_TAGS = frozenset(["thead", "tbody", "tfoot"])
BLOCK_TAGS = frozenset(
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr li listing main nav p pre section summary table
    xmp""".split()
).union(HEADING_TAGS, LIST_TAGS)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist defs desc iframe noembed noframes noscript rp script style template "
    "title video".split()
)
_PREFORMATTED_TAGS = frozenset("listing pre textarea xmp".split())
_SCOPE_TAGS = ("button", "caption", "object", "table", "td", "template", "th")
_TABLE_SCOPE_TAGS = ("table", "template")
_TABLE_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "table", "tr"}
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "a": (["a"], _SCOPE_TAGS),
    "li": (["li"], (*LIST_TAGS, *_SCOPE_TAGS)),
    "option": (["option"], ["select"]),
    "optgroup": (["option", "optgroup"], ["select"]),
    "tr": (["caption", *CELL_TAGS, "tr"], _TABLE_SCOPE_TAGS),
    **dict.fromkeys(["dd", "dt"], (["dd", "dt"], ("dl", *_SCOPE_TAGS))),
    **dict.fromkeys(["rp", "rt"], (["rp", "rt"], ["ruby"])),
    **dict.fromkeys(CELL_TAGS, (["caption", *CELL_TAGS], _TABLE_SCOPE_TAGS)),
    **dict.fromkeys(
        ROW_GROUP_TAGS, (["caption", "tr", *ROW_GROUP_TAGS], _TABLE_SCOPE_TAGS)
    ),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, _SCOPE_TAGS)),
}
# As in browsers, more deeply nested content is flattened to this depth in document order.
_MAX_DEPTH = 100


@dataclass(slots=True)
class Element:
    """An HTML element with its visible child elements and text nodes."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)
    display: str | None = None
    visible: bool = True
    preformatted: bool = False


class Page:
    """A parsed page with its ``body``, ``title`` and declared ``language``. Accepts any string."""

    def __init__(self, html: str):
        self.body = Element("body")
        self.title: str | None = None
        self.language: str | None = None
        self._open = [self.body]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._read(
            html.lstrip("\N{BYTE ORDER MARK}").replace("\r\n", "\n").replace("\0", "")
        )

    def _read(self, html: str) -> None:
        position = 0
        while match := _MARKUP_PATTERN.search(html, position):
            self._text(_decode_char_refs(html[position : match.start()]))
            position = match.end()
            tag = (match["tag"] or "").lower()
            if match["slash"]:
                self._end(tag)
            elif tag:
                self._start(tag, _parse_attributes(match["attributes"]))
                if match["attributes"].endswith("/") and self._innermost(
                    ["svg", "math"]
                ):
                    self._end(tag)
                elif tag in _RAW_TEXT_TAGS:
                    position = self._raw_text(tag, html, position)
        self._text(_decode_char_refs(html[position:]))

    def _raw_text(self, tag: str, html: str, start: int) -> int:
        end_tag_match = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(html, start)
        end = end_tag_match.start() if end_tag_match else len(html)
        if tag == "title" and self.title is None:
            self.title = " ".join(_decode_char_refs(html[start:end]).split())
        self._text(
            _decode_char_refs(html[start:end]) if tag == "textarea" else html[start:end]
        )
        return end

    def _text(self, text: str) -> None:
        if text and self._open[-1].visible and self._open[-1].display != "none":
            self._attach(text)

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in ("html", "head", "body"):
            self.language = (
                self.language or attributes.get("lang") or attributes.get("xml:lang")
            )
            return
        if (
            tag == "meta"
            and attributes.get("http-equiv", "").lower() == "content-language"
        ):
            self.language = self.language or attributes.get("content")
        if tag in BLOCK_TAGS:
            self._close(["p"], _SCOPE_TAGS)
        tags_to_close, scopes = _IMPLIED_END_TAGS.get(tag, ((), ()))
        for tag_to_close in tags_to_close:
            self._close([tag_to_close], scopes)
        if tag in CELL_TAGS and self._innermost(["table"]) > self._innermost(["tr"]):
            self._start("tr", {})

        element = _create_styled_element(tag, attributes, self._open[-1])
        if element.display != "none":
            self._attach(element)
        if tag not in _VOID_TAGS and tag != "colgroup":
            self._depths[tag].append(len(self._open))
            self._open.append(element)

    def _end(self, tag: str) -> None:
        scopes = _TABLE_SCOPE_TAGS if tag in _TABLE_TAGS else _SCOPE_TAGS
        if tag == "li":
            scopes = (*LIST_TAGS, *scopes)
        closed = self._close(HEADING_TAGS if tag in HEADING_TAGS else [tag], scopes)
        if not closed and tag in ("br", "p"):
            self._start(tag, {})
            self._close([tag], scopes)

    def _close(self, tags: Iterable[str], scopes: Iterable[str]) -> bool:
        """Close the innermost open element in ``tags``, unless a scope element is open inside it."""
        depth = self._innermost(tags)
        if not depth or (
            depth < len(self._open) - 1 and depth < self._innermost(scopes)
        ):
            return False
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()
        return True

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            [depths[-1] for tag in tags if (depths := self._depths[tag])], default=0
        )

    def _attach(self, node: Element | str) -> None:
        self._open[min(len(self._open) - 1, _MAX_DEPTH)].children.append(node)


def _create_styled_element(
    tag: str, attributes: dict[str, str], parent: Element
) -> Element:
    """Create an element, resolving its style from its own markup and its parent."""
    style = (
        dict(_STYLE_PATTERN.findall(attributes["style"].lower()))
        if "style" in attributes
        else {}
    )
    is_hidden = (
        parent.display == "none"
        or tag in _HIDDEN_TAGS
        or "hidden" in attributes
        or (tag == "dialog" and "open" not in attributes)
    )
    element = Element(
        tag, attributes, [], "none" if is_hidden else style.get("display")
    )
    visibility_flags = {"visible": True, "hidden": False, "collapse": False}
    element.visible = visibility_flags.get(style.get("visibility"), parent.visible)
    element.preformatted = parent.preformatted or tag in _PREFORMATTED_TAGS
    if "white-space" in style:
        element.preformatted = style["white-space"].startswith("pre")
    return element


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse attributes into a dict keyed by lowercase name, keeping the first of any duplicates."""
    matches = reversed(_ATTRIBUTE_PATTERN.findall(source)) if source else ()
    return {
        name.lower(): double_quoted or single_quoted or unquoted
        for name, double_quoted, single_quoted, unquoted in matches
    }


def _decode_char_refs(text: str) -> str:
    """Decode character references.

    Overlong decimal references are truncated so that Python can parse them, but stay out of range.
    """
    return unescape(
        _NUMERIC_CHAR_REF_PATTERN.sub(r"&#\1", text) if "&#" in text else text
    )
