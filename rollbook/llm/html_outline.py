"""Parse HTML into text runs and the element subtrees that contain them, tolerating malformed markup like a browser."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

from xxhash import xxh3_64_hexdigest

# Elements that delimit a block of text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea "
    "title video".split()
)

# Maps a start tag to the elements it implicitly closes when one of them is the innermost open block.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related share sidebar "
    "social sponsor sponsored subscribe".split()
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Modifier classes, such as "has-sidebar" or "tag-social", which do not indicate the element's own role.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")

# Declarations and numeric character references that browsers tolerate but Python's parser fails on.
_MARKED_SECTION = re.compile(r"<!\[")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Subtree:
    """An element spanning the text runs from ``first`` to ``stop`` (exclusive). ``digest`` hashes its tags and text.

    ``role`` is "article", "main", "furniture" (boilerplate), "hidden" or None. ``in_article`` is also true for the
    article itself. ``n_prose_chars`` counts the characters in the element's own text and paragraphs, excluding links.
    """

    tag: str
    role: str | None
    in_article: bool
    first: int
    parent: "Subtree | None" = field(default=None, repr=False)
    stop: int = 0
    digest: int = 0
    n_chars: int = 0
    n_link_chars: int = 0
    n_prose_chars: int = 0
    holds_content: bool = False
    parts: list[str] = field(default_factory=list)

    @property
    def is_listed(self) -> bool:
        return self.tag in _BLOCK_TAGS or self.role is not None


def outline(html: str | None) -> tuple[list[str], list[Subtree]]:
    """Return a page's text runs (with spaces at block boundaries) and its non-empty blocks and elements with a role.

    If the page declares no article, the outermost element with the most prose is marked ``in_article``.
    """
    parser = _OutlineParser()
    parser.feed(
        _OVERLONG_REFERENCE.sub(
            "\N{REPLACEMENT CHARACTER}", _MARKED_SECTION.sub("<! [", html or "")
        )
    )
    parser.close()
    subtrees = parser.subtrees
    if subtrees and not any(subtree.in_article for subtree in subtrees):
        article = max(reversed(subtrees), key=lambda subtree: subtree.n_prose_chars)
        for subtree in subtrees:
            subtree.in_article = (
                article.first <= subtree.first and subtree.stop <= article.stop
            )
    return parser.runs, subtrees


class _OutlineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.runs: list[str] = []
        self.subtrees: list[Subtree] = []
        self._open = [Subtree("", None, False, 0)]
        self._open_blocks = [""]
        self._open_tags: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            while self._open_blocks[-1] == "p" or self._open_blocks[
                -1
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(self._open_blocks[-1])
        if tag in _BLOCK_TAGS or tag == "br":
            self.runs.append(" ")
        if tag in _VOID_TAGS:
            return
        parent = self._open[-1]
        role = (
            "hidden" if parent.role == "hidden" else _classify_element(tag, dict(attrs))
        )
        self._open.append(
            Subtree(
                tag,
                role,
                parent.in_article or role == "article",
                len(self.runs),
                parent,
            )
        )
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS or tag in _NON_TEXT_TAGS:
            self._open_blocks.append(tag)

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass
        elif tag in ("p", "br"):
            self.runs.append(" ")

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.role != "hidden":
            self.runs.append(data)
            if text := data.strip():
                element.parts.append(text)
                element.n_chars += len(text)
                element.n_prose_chars += len(text)

    def close(self) -> None:
        super().close()
        while len(self._open) > 1:
            self._close_innermost()

    def _close_innermost(self) -> str:
        element = self._open.pop()
        tag, parent = element.tag, self._open[-1]
        self._open_tags[tag] -= 1
        element.stop = len(self.runs)
        if tag in _BLOCK_TAGS or tag in _NON_TEXT_TAGS:
            self._open_blocks.pop()
        if tag in _BLOCK_TAGS:
            self.runs.append(" ")
        if element.n_chars:
            digest = xxh3_64_hexdigest(
                "\0".join([tag, *element.parts]).encode(errors="replace")
            )
            parent.parts.append(digest)
            parent.n_chars += element.n_chars
            parent.n_link_chars += (
                element.n_chars if tag == "a" else element.n_link_chars
            )
            parent.holds_content |= (
                element.holds_content or tag == "h1" or element.role == "main"
            )
            if tag == "p" or (tag != "a" and not element.is_listed):
                parent.n_prose_chars += element.n_prose_chars
            if element.is_listed:
                element.digest = int(digest, 16)
                self.subtrees.append(element)
        return tag


def _classify_element(tag: str, attributes: dict[str, str | None]) -> str | None:
    if tag in _NON_TEXT_TAGS:
        return "hidden"
    if tag in _BOILERPLATE_TAGS:
        return "furniture"
    if attributes and tag not in ("html", "body", "main"):
        if "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style") or ""
        ):
            return "hidden"
        names = _MODIFIER_CLASS.sub(
            "", f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
        )
        words = map(str.lower, _NAME_WORD.findall(names))
        if attributes.get(
            "role"
        ) in _BOILERPLATE_ROLES or not _BOILERPLATE_WORDS.isdisjoint(words):
            return "furniture"
        if attributes.get("role") in ("article", "main"):
            return attributes["role"]
    return tag if tag in ("article", "main") else None
