"""Parse an HTML page into leaf blocks: its visible text blocks, each with its position in the block element tree."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Inline elements, void elements, and elements whose content is never rendered as text.
INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = set("audio canvas datalist object select svg template video".split())
# Custom elements such as <user-name> or <o:p> are treated as inline inside these tags and as blocks elsewhere.
PROSE_TAGS = set("h1 h2 h3 h4 h5 h6 p".split())

# Maps a start tag to the open elements it implicitly closes. Any block element also closes an open paragraph.
IMPLICITLY_CLOSED_TAGS = {
    "body": ("head",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
           | (/?) ([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) (?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAME_ATTRIBUTE = re.compile(
    r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
# Modifier classes such as "has-sidebar" describe what an element contains, not the element itself.
_MODIFIER = re.compile(r"\b(?:has|no|with)[-_][\w-]+")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_ATTRIBUTE = re.compile(
    r"""^(?:[^"']|"[^"]*+"|'[^']*+')*?\shidden\b(?!-)|display\s*:\s*none""",
    re.IGNORECASE,
)
_LONG_CHAR_REFERENCE = re.compile("&#([0-9]{9,})")


class Element:
    """An HTML element. ``names`` holds the dot-prefixed words of its class, id, role, itemprop and custom tag."""

    __slots__ = ("tag", "names", "parent", "depth", "hidden")

    def __init__(self, tag: str, attributes: str, parent: "Element | None"):
        self.tag = tag
        self.parent = parent
        self.names = ()
        self.depth = parent.depth + 1 if parent else 0
        self.hidden = tag in NON_TEXT_TAGS or (parent is not None and parent.hidden)
        custom_tags = [tag] if _is_custom_tag(tag) else []
        if custom_tags or (attributes and tag not in ("html", "body")):
            words = _NAME_WORD.findall(
                _MODIFIER.sub(
                    "", " ".join(custom_tags + _NAME_ATTRIBUTE.findall(attributes))
                )
            )
            self.names = tuple(f".{word.lower()}" for word in words)
            self.hidden = self.hidden or _is_hidden(attributes)


class Block(NamedTuple):
    """A visible text block. ``shared_depth`` is the depth of its lowest common ancestor with the previous block."""

    text: str
    element: Element
    link_chars: int
    shared_depth: int


def leaf_blocks(html: str) -> list[Block]:
    """Return the text blocks in document order, with character references decoded and whitespace collapsed.

    Malformed markup is handled much as in browsers: unmatched end tags are ignored, and unclosed elements end
    with their parent or the page. A single ``<br>`` becomes a space, and two in a row end a block.
    """
    blocks, text_buffer, open_tags = [], [], Counter()
    current = Element("", "", None)
    link_chars = shared_depth = 0
    in_link = after_break = False

    def flush_block() -> None:
        nonlocal link_chars, shared_depth
        if text := " ".join("".join(text_buffer).split()):
            blocks.append(
                Block(text, current, min(link_chars, len(text)), shared_depth)
            )
            shared_depth = current.depth
        text_buffer.clear()
        link_chars = 0

    def close_element() -> str:
        nonlocal current, shared_depth
        tag, current = current.tag, current.parent
        open_tags[tag] -= 1
        shared_depth = min(shared_depth, current.depth)
        return tag

    parts = iter([None, None, None, None, *_MARKUP.split(html.removeprefix("\ufeff"))])
    for _, closing, tag, attributes, text in zip(*[parts] * 5):
        tag = tag.lower() if tag else ""
        is_inline = tag in INLINE_TAGS or (
            _is_custom_tag(tag) and current.tag in PROSE_TAGS and not open_tags[tag]
        )
        if tag == "a":
            in_link = not closing and "href" in attributes.lower()
        if tag == "br":
            flush_block() if after_break else text_buffer.append(" ")
            after_break = True
        elif tag and (
            not is_inline or open_tags[tag] or (attributes and _is_hidden(attributes))
        ):
            continues_block = is_inline or tag in NON_TEXT_TAGS
            if text_buffer and not continues_block and not current.hidden:
                flush_block()
            if closing:
                in_link = in_link and tag not in ("li", "nav", "p", "td")
                while open_tags[tag] and close_element() != tag:
                    pass
            elif (
                tag not in VOID_TAGS
                and not attributes.endswith(('"/', " /"))
                and attributes != "/"
            ):
                while (
                    current.tag == "p" and not continues_block
                ) or current.tag in IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                    close_element()
                current = Element(tag, attributes, current)
                open_tags[tag] += 1
        if text and not current.hidden:
            text_buffer.append(_unescape_html(text) if "&" in text else text)
            link_chars += len(text) if in_link else 0
            after_break = after_break and text.isspace()
    flush_block()
    return blocks


def _is_custom_tag(tag: str) -> bool:
    return "-" in tag or ":" in tag


def _unescape_html(text: str) -> str:
    """Decode character references, truncating overlong numeric ones first.

    Python refuses to parse integers with thousands of digits, and eight digits already exceed the Unicode range.
    """
    return unescape(
        _LONG_CHAR_REFERENCE.sub(lambda match: "&#0" + match[1].lstrip("0")[:8], text)
    )


def _is_hidden(attributes: str) -> bool:
    return (
        "hidden" in attributes or "none" in attributes
    ) and _HIDDEN_ATTRIBUTE.search(attributes) is not None
