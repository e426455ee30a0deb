"""Parse an HTML page into a tree of the content a browser would display.

Like a browser, the parser accepts any input. It infers omitted optional tags, ignores unmatched
end tags, and runs in time linear in the page size regardless of nesting depth.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape

# Deeper elements are flattened into their ancestor, but still hide text and break lines.
MAX_DEPTH = 120


def _tags(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories, based on the parsing and rendering sections of the HTML standard.
HEADING_TAGS = _tags("h1 h2 h3 h4 h5 h6")
LIST_TAGS = _tags("ul ol menu dir")
CELL_TAGS = _tags("td th")
ROW_GROUP_TAGS = _tags("thead tbody tfoot")
PREFORMATTED_TAGS = _tags("pre listing xmp textarea")
PARAGRAPH_TAGS = (
    HEADING_TAGS | LIST_TAGS | _tags("p pre listing xmp blockquote table dl figure hr")
)
BLOCK_TAGS = (PARAGRAPH_TAGS | CELL_TAGS | ROW_GROUP_TAGS) | _tags(
    "address article aside caption center dd details dialog div dt fieldset figcaption footer form "
    "header hgroup legend li main nav search section summary tr"
)
_VOID_TAGS = _tags(
    "area base br col embed frame hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _tags(
    "iframe noembed noframes noscript script style textarea title xmp"
)
_HIDDEN_TAGS = _tags("audio canvas datalist defs desc metadata rp template video") | (
    _RAW_TEXT_TAGS - PREFORMATTED_TAGS
)
_IMPLIED_TAGS = _tags("html head body colgroup")
_FOREIGN_TAGS = _tags("svg math")
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | _tags("tr caption")

# Scope boundaries: the search for an element to close stops at these tags.
_TABLE_SCOPE = _tags("table template")
_SCOPE = _TABLE_SCOPE | CELL_TAGS | _tags("caption object")

# Maps a start tag to the open elements it implicitly closes and the scope boundaries that apply.
_AUTO_CLOSE_RULES = {
    "a": (_tags("a"), _SCOPE),
    "li": (_tags("li"), _SCOPE | LIST_TAGS),
    **dict.fromkeys(("dt", "dd"), (_tags("dt dd"), _SCOPE | {"dl"})),
    **dict.fromkeys(("rt", "rp"), (_tags("rt rp"), _tags("ruby"))),
    **dict.fromkeys(("option", "optgroup"), (_tags("option"), _tags("select"))),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, _SCOPE)),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption"}, _TABLE_SCOPE)),
    "tr": (_tags("tr caption"), _TABLE_SCOPE),
    **dict.fromkeys(ROW_GROUP_TAGS, (ROW_GROUP_TAGS | {"caption"}, _TABLE_SCOPE)),
}

# Every alternative also matches at end of input, so unterminated markup is never rescanned.
_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL | re.ASCII,
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_CSS_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|white-space)\s*:\s*([a-z-]+)"
)
_CSS_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_LONG_NUMERIC_CHARREF = re.compile(r"&#(\d{9,})")


@dataclass(slots=True)
class Element:
    """An HTML element with its visible text and child elements."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)
    is_block: bool = False
    keeps_spaces: bool = False
    is_displayed: bool = True
    is_visible: bool = True
    is_ended: bool = False


class Page:
    """A parsed HTML page with its ``title`` and the ``body`` that a browser would display."""

    def __init__(self, html: str) -> None:
        self.title: str | None = None
        self.body = Element("body", is_block=True)
        self._stack = [self.body]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._block_depths = [0]
        self._styles: dict[str, dict[str, str]] = defaultdict(dict)
        self._read(html.removeprefix("\ufeff").replace("\0", "").replace("\r\n", "\n"))

    def _read(self, html: str) -> None:
        position = 0
        while match := _MARKUP.search(html, position):
            if match.start() > position:
                self._add_text(_decode_charrefs(html[position : match.start()]))
            position = match.end()
            closing_slash, name, attribute_text = match.groups("")
            tag = name.lower()
            if not tag or tag in _IMPLIED_TAGS:
                continue
            if closing_slash:
                self._end(tag)
                continue
            self._start(tag, attribute_text)
            if tag in _RAW_TEXT_TAGS and self._stack[-1].tag == tag:
                end = _RAW_TEXT_END[tag].search(html, position).start()
                self._add_raw_text(tag, html[position:end])
                position = end
        self._add_text(_decode_charrefs(html[position:]))

    def _add_text(self, text: str) -> None:
        parent = self._stack[-1]
        if text and parent.is_displayed:
            # Invisible text still occupies space, so it separates the surrounding words.
            parent.children.append(text if parent.is_visible else " ")

    def _add_raw_text(self, tag: str, text: str) -> None:
        if tag == "style":
            if self._stack[-1].attributes.get("media", "all") in ("all", "screen", ""):
                self._add_styles(text)
        elif (
            tag == "title" and self.title is None and not self._innermost(_FOREIGN_TAGS)
        ):
            self.title = " ".join(_decode_charrefs(text).split())
        else:
            self._add_text(text if tag == "xmp" else _decode_charrefs(text))

    def _add_styles(self, stylesheet: str) -> None:
        """Record a stylesheet's top-level rules, skipping those nested in blocks like ``@media``."""
        depth, selectors = 0, ""
        parts = re.split("([{}])", _CSS_COMMENT.sub("", stylesheet))
        for text, brace in zip(parts[::2], parts[1::2]):
            if brace == "{":
                depth, selectors = depth + 1, "" if depth else text.rpartition(";")[2]
                continue
            if declarations := _CSS_DECLARATION.findall(text.lower()):
                for selector in filter(None, selectors.split(",")):
                    self._styles[selector.strip()].update(declarations)
            depth, selectors = max(depth - 1, 0), ""

    def _start(self, tag: str, attribute_text: str = "") -> None:
        if tag in BLOCK_TAGS and self._depths["p"]:
            self._close(("p",), _SCOPE | {"button"})
        if tag in _AUTO_CLOSE_RULES:
            self._close(*_AUTO_CLOSE_RULES[tag])
        if tag in _TABLE_PART_TAGS and (table_depth := self._innermost(("table",))):
            if tag in CELL_TAGS and self._innermost(("tr",)) < table_depth:
                self._start("tr")
            elif tag == "tr" and self._innermost(ROW_GROUP_TAGS) < table_depth:
                self._start("tbody")

        parent = self._stack[-1]
        element = self._styled(tag, attribute_text, parent)
        if len(self._stack) > MAX_DEPTH:
            element.children = parent.children
            if element.is_displayed and (element.is_block or tag == "br"):
                parent.children.append(Element("div", is_block=True))
        elif element.is_displayed:
            parent.children.append(element)

        is_self_closing = attribute_text.endswith("/") and (
            tag in _FOREIGN_TAGS or self._innermost(_FOREIGN_TAGS)
        )
        if tag not in _VOID_TAGS and not is_self_closing:
            self._depths[tag].append(len(self._stack))
            if tag in BLOCK_TAGS:
                self._block_depths.append(len(self._stack))
            self._stack.append(element)

    def _styled(self, tag: str, attribute_text: str, parent: Element) -> Element:
        attribute_matches = (
            reversed(_ATTRIBUTE.findall(attribute_text)) if attribute_text else ()
        )
        attributes = {
            name.lower(): "".join(values) for name, *values in attribute_matches
        }
        style: dict[str, str] = {}
        if "hidden" in attributes or (tag == "dialog" and "open" not in attributes):
            style["display"] = "none"
        if self._styles:
            class_selectors = [
                f".{name}" for name in attributes.get("class", "").split()
            ]
            for selector in ("", *class_selectors, f"#{attributes.get('id', '')}"):
                style.update(self._styles.get(selector, ()))
                style.update(self._styles.get(tag + selector, ()))
        if "style" in attributes:
            style.update(_CSS_DECLARATION.findall(attributes["style"].lower()))

        element = Element(
            tag,
            attributes,
            is_block=tag in BLOCK_TAGS or tag in ("option", "textarea"),
            keeps_spaces=parent.keeps_spaces or tag in PREFORMATTED_TAGS,
            is_displayed=parent.is_displayed and tag not in _HIDDEN_TAGS,
            is_visible=parent.is_visible,
        )
        if "display" in style:
            element.is_displayed &= style["display"] != "none"
            element.is_block = style["display"] not in (
                "inline",
                "inline-block",
                "contents",
            )
        if style.get("visibility") in ("visible", "hidden", "collapse"):
            element.is_visible = style["visibility"] == "visible"
        if "white-space" in style:
            element.keeps_spaces = style["white-space"].startswith(("pre", "break"))
        return element

    def _end(self, tag: str) -> None:
        if self._stack[-1].tag == tag:
            self._pop_to(len(self._stack) - 1)
        elif tag in _TABLE_SCOPE:
            self._close((tag,), ())
        elif tag in _TABLE_PART_TAGS:
            self._close((tag,), _TABLE_SCOPE)
        elif tag == "br" or (tag == "p" and not self._depths["p"]):
            self._start(tag)
            self._close((tag,), ())
        else:
            self._close(
                HEADING_TAGS if tag in HEADING_TAGS else (tag,),
                _AUTO_CLOSE_RULES.get(tag, ((), _SCOPE))[1],
            )

    def _close(self, tags: Iterable[str], scope: Iterable[str]) -> None:
        """Close the innermost open element in ``tags``, unless a ``scope`` tag is open inside it."""
        depth = self._innermost(tags)
        if not depth or depth < self._innermost(scope):
            return
        element = self._stack[depth]
        if (
            element.tag in BLOCK_TAGS
            or element.tag in _HIDDEN_TAGS
            or depth > self._block_depths[-1]
        ):
            self._pop_to(depth)
        else:
            # Closing an inline element does not close the blocks that were opened inside it.
            element.is_ended = True

    def _pop_to(self, depth: int) -> None:
        while len(self._stack) > depth or self._stack[-1].is_ended:
            element = self._stack.pop()
            self._depths[element.tag].pop()
            if element.tag in BLOCK_TAGS:
                self._block_depths.pop()
            if (
                len(self._stack) > MAX_DEPTH
                and element.is_block
                and element.is_displayed
            ):
                element.children.append(Element("div", is_block=True))

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if there is none."""
        return max(
            (depths[-1] for tag in tags if (depths := self._depths.get(tag))), default=0
        )


def _decode_charrefs(text: str) -> str:
    """Decode character references, truncating overlong numbers, which are out of range anyway."""
    if "&" not in text:
        return text
    return unescape(
        _LONG_NUMERIC_CHARREF.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )
