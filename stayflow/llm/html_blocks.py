"""Text blocks of an HTML page with their place in its element tree."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

#: A quote opens a value only right after "=", so that a stray one doesn't hide the text behind it.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>|<[/!?a-zA-Z][^>]*(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WHITE_SPACE = re.compile(r"\s+")
#: Elements whose content isn't text of the page.
HIDDEN = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "select"}
_HIDDEN_END = {name: re.compile(rf"</{name}[\s/>]", re.I) for name in HIDDEN}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "input", "ins", "kbd", "label",
          "link", "mark", "meta", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
EMPTY = {"area", "base", "col", "embed", "hr", "param", "source", "track"}
#: Elements that end where the next one of their kind begins.
_SIBLINGS = {"p", "li", "dt", "dd", "tr", "td", "th", "option", "h1", "h2", "h3", "h4", "h5", "h6"}


class Block(NamedTuple):
    """``path`` lists the elements around the text, each with the words of its class, id and role."""

    path: tuple[str, ...]
    text: str
    linked: int  # characters inside links


def text_blocks(page: str) -> list[Block]:
    """The texts between block-level tags, in page order, with references decoded and white space made single."""
    blocks: list[Block] = []
    path: list[str] = []
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def close() -> None:
        nonlocal linked
        text = _WHITE_SPACE.sub(" ", unescape("".join(parts))).strip()
        if text:
            blocks.append(Block(tuple(path), text, linked))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        linked += len(text) if in_link else 0

    while found := _MARKUP.search(page, at):
        add(page[at:found.start()])
        at = found.end()
        end, name, attributes = found.groups()
        if not name:
            continue
        name = name.lower()
        if name in HIDDEN:
            if not end and (stop := _HIDDEN_END[name].search(page, at)):
                at = stop.start()
            elif not end and name in ("script", "style"):
                at = len(page)
        elif name in INLINE:
            in_link = name == "a" and not end or in_link and name != "a"
            if name == "br":
                parts.append(" ")
        else:
            close()
            names = [x.split(" ", 1)[0] for x in path]
            if name in EMPTY:
                continue
            if end:
                if name in names:
                    del path[len(names) - 1 - names[::-1].index(name):]
                continue
            if name in _SIBLINGS and path and names[-1] == name or name != "p" and path and names[-1] == "p":
                path.pop()
            words = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)) if "=" in attributes else ""
            path.append(f"{name} {words.lower()}".strip())
    add(page[at:])
    close()
    return blocks
