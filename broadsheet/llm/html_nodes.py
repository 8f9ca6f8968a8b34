"""Parse HTML into block elements and text blocks, each with a token hashed from its DOM path and any text."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

from xxhash import xxh3_64_intdigest

MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | [!?][^>]*+(?:>|\Z)
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

# Tag categories: text structure, layout containers, and boilerplate.
TEXT_BLOCKS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre summary ul".split()
)
CONTAINERS = frozenset(
    "article body center details div html main section table tbody td tfoot th thead tr".split()
)
BOILERPLATE_BLOCKS = frozenset(
    "aside dialog fieldset footer form header menu nav".split()
)
BOILERPLATE_INLINE = frozenset(
    "audio button canvas label object select svg template video".split()
)
BLOCKS = TEXT_BLOCKS | CONTAINERS | BOILERPLATE_BLOCKS
# Maps a start tag to the open elements it implicitly closes, in addition to `p`.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}

# Keywords in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_WORDS = frozenset("""
    ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe toolbar widget
    """.split())
# Classes such as "has-sidebar" or "tag-social" describe the page, not the element.
MODIFIER_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True, eq=False)
class Node:
    """An HTML element, or a text block if `name` is empty.

    Attributes:
        token: Hash of the path from the root, plus the text for text blocks. The same tag or text
            under a different path gets a different token.
        is_marked: Whether the element's own tag or attributes mark it as boilerplate.
        chars: Number of text characters in the subtree, of which `link_chars` are inside links.
    """

    token: int
    parent: "Node | None"
    name: str = ""
    text: str = ""
    is_marked: bool = False
    chars: int = 0
    link_chars: int = 0


def parse_page(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, starting with the root. Tolerates any malformed markup."""
    builder = _PageBuilder()
    parts = MARKUP.split(html)
    builder.add_text(parts[0])
    for closing_slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing_slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    builder.end_block()
    for node in reversed(builder.nodes[1:]):
        node.parent.chars += node.chars
        node.parent.link_chars += node.link_chars
    return builder.nodes


def occurrence_token(element: Node, occurrence: int) -> int:
    """Return a token that identifies the given occurrence of the element's token on the page."""
    return _hash_path_token(f"<{occurrence}", element)


class _PageBuilder:
    def __init__(self):
        self.current = Node(0, None, "html")
        self.nodes, self.open = [self.current], Counter()
        self.pieces = []
        self.link_chars = 0
        self.in_link = False
        self.skipping = None

    def add_text(self, text: str) -> None:
        if not self.skipping:
            self.pieces.append(unescape(text))
            if self.in_link:
                self.link_chars += len(text)

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self.end_block()
            while (
                self.current.name == "p"
                or self.current.name in IMPLICITLY_CLOSED_BY.get(tag, ())
            ):
                self._leave()
            role, is_marked = (
                _parse_role(attributes)
                if attributes and tag not in ("html", "body")
                else ("", False)
            )
            token = _hash_path_token(f"<{tag} {role}", self.current)
            self.current = Node(
                token,
                self.current,
                tag,
                is_marked=is_marked or tag in BOILERPLATE_BLOCKS,
            )
            self.nodes.append(self.current)
            self.open[tag] += 1
        elif tag == "a":
            self.in_link = "href" in attributes.lower()
        elif tag in ("br", "hr"):
            self.end_block()
        elif tag in BOILERPLATE_INLINE and not attributes.endswith("/"):
            self.skipping = self.skipping or (tag, self.current)

    def end(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        elif self.open.get(tag):
            self.end_block()
            while self._leave().name != tag:
                pass
        elif self.skipping and self.skipping[0] == tag:
            self.skipping = None

    def end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                token = _hash_path_token(text, self.current)
                link_chars = min(self.link_chars, len(text))
                self.nodes.append(
                    Node(
                        token,
                        self.current,
                        text=text,
                        chars=len(text),
                        link_chars=link_chars,
                    )
                )
            self.pieces, self.link_chars = [], 0

    def _leave(self) -> Node:
        """Close and return the current element, also closing any link or skipped element left open inside it."""
        closed, self.current, self.in_link = self.current, self.current.parent, False
        self.open[closed.name] -= 1
        if self.skipping and self.skipping[1] is closed:
            self.skipping = None
        return closed


def _hash_path_token(segment: str, parent: Node) -> int:
    return xxh3_64_intdigest(segment.encode(), parent.token) >> 1


def _parse_role(attributes: str) -> tuple[str, bool]:
    """Return an element's first class or id without digits, and whether it is hidden or has a boilerplate keyword."""
    values = {
        name.lower(): "".join(value) for name, *value in ATTRIBUTE.findall(attributes)
    }
    names = MODIFIER_CLASS.sub(
        "", " ".join(values.get(name, "") for name in ("class", "id", "role"))
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    is_boilerplate = not BOILERPLATE_WORDS.isdisjoint(
        map(str.lower, NAME_PART.findall(names))
    )
    return (
        "-".join(NAME_PART.findall("".join(names.split()[:1]))),
        is_hidden or is_boilerplate,
    )
