"""Tokenize HTML, including malformed markup, into a balanced stream of block elements and text.

Scripts, styles and comments are skipped, and inline markup is merged into the surrounding text, so
pages that share a template produce streams that differ only where their content does.
"""

import html
import re
from collections import Counter
from typing import NamedTuple

# Element roles inferred from markup: article body, main container, boilerplate, likely boilerplate.
ARTICLE = "article"
MAIN = "main"
FURNITURE = "furniture"
SUSPECT = "suspect"

# HTML tags by category.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LAYOUT_TAGS = frozenset(
    "article aside center div footer form header main nav section".split()
)
TABLE_TAGS = frozenset("table tbody td tfoot th thead tr".split())
LIST_TAGS = frozenset("dl menu ol ul".split())
_OTHER_BLOCK_TAGS = """address blockquote caption dd details dialog dt fieldset figcaption figure hgroup
    li p pre summary"""
_BLOCK_TAGS = (
    HEADING_TAGS
    | LAYOUT_TAGS
    | TABLE_TAGS
    | LIST_TAGS
    | frozenset(_OTHER_BLOCK_TAGS.split())
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_IGNORED_TAGS = _VOID_TAGS | {"html", "head", "body"}
_RAW_TEXT_TAGS = "iframe|noembed|noframes|noscript|script|style|textarea|title"

# Tags, ARIA roles, and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = (
    """aside audio button canvas dialog footer header menu nav object select svg
    template video""".split()
)
_BOILERPLATE_ROLES = (
    """alert alertdialog banner complementary contentinfo dialog form menu menubar
    navigation search""".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent
    cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe
    widget""".split()
)
# Classes like "has-comments" or "tag-social" describe an element's contents or topic, not its role.
_DESCRIPTIVE_NAME = re.compile(
    r"(?<!\S)(?:category|has|no|tag|topic|with|without)[-_]\S*", re.I
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_ARTICLE_NAME = re.compile(
    r"\b(?:article|entry|post|story)[-_]?(?:body|content|text)\b", re.I
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
    **dict.fromkeys(("dd", "dt"), ("dd", "dt")),
    **dict.fromkeys(("td", "th"), ("td", "th")),
    **dict.fromkeys(("tbody", "tfoot"), TABLE_TAGS - {"table"}),
    "tr": ("td", "th", "tr"),
    "li": ("li",),
}

# Unterminated markup matches to the end of the page, so no input is scanned twice.
_IN_TAG = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
        | ({_RAW_TEXT_TAGS})(?=[\s/>]) .*? (?:</\1(?=[\s/>])[^>]*+>?|\Z)
        | (/?)([a-z][^\s/>]*+)({_IN_TAG})>?
        | [!?/][^>]*+>?
    )""",
    re.I | re.S | re.X | re.A,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?+""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_LONG_CHAR_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")

# Elements nested deeper than this still split and hide text, but emit no start or end tokens.
_MAX_DEPTH = 40


class StartTag(NamedTuple):
    """The start of a block element. Its ``name`` is its first class, or its id, without digits."""

    tag: str
    name: str = ""
    role: str = ""


class TextBlock(NamedTuple):
    """The text between two block boundaries. ``linked`` counts the characters inside links."""

    text: str
    linked: int


# Token that closes the innermost open element.
END = None
Token = StartTag | TextBlock | None


def tokenize(page: str) -> list[Token]:
    """Tokenize a page, closing every element and omitting those that contain no text."""
    stream, position = _TokenStream(), 0
    for match in _MARKUP.finditer(page):
        if match.start() > position:
            stream.text(page[position : match.start()])
        position = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if not tag or (tag := tag.lower()) in _IGNORED_TAGS:
            continue
        if tag in ("br", "hr"):
            stream.end_block()
        elif closing_slash:
            stream.end(tag)
        else:
            stream.start(tag, attributes)
    stream.text(page[position:])
    stream.end_down_to(0)
    return stream.tokens


class _TokenStream:
    """Tokenizer state: emitted tokens, the open element stack, and any open link or hidden span."""

    def __init__(self) -> None:
        self.tokens: list[Token] = []
        self._open: list[str] = []
        self._open_counts: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked, self._link_depth = 0, None
        self._hidden_by = ""
        self._hidden_count = 0
        self._hidden_depth = 0

    def text(self, raw: str) -> None:
        if not self._hidden_count:
            text = (
                html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            self._pieces.append(text)
            if self._link_depth is not None:
                self._linked += len(" ".join(text.split()))

    def start(self, tag: str, attributes: str) -> None:
        start_tag = _parse_start_tag(tag, attributes)
        if tag in _BLOCK_TAGS:
            depth = len(self._open)
            while depth and self._open[depth - 1] in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                depth -= 1
            self.end_down_to(depth)
            self._open.append(tag)
            self._open_counts[tag] += 1
            if depth < _MAX_DEPTH:
                return self.tokens.append(start_tag)
        elif attributes.endswith("/") and tag != "a":
            return None
        elif tag == "a" and "href" in attributes.lower():
            self._link_depth = len(self._open)

        if self._hidden_count:
            self._hidden_count += tag == self._hidden_by
        # Inside <pre>, a class such as "comment" is syntax highlighting, not boilerplate.
        elif start_tag.role == FURNITURE or (
            start_tag.role == SUSPECT and not self._open_counts["pre"]
        ):
            self._hidden_by, self._hidden_count, self._hidden_depth = (
                tag,
                1,
                len(self._open),
            )

    def end(self, tag: str) -> None:
        if self._hidden_count:
            self._hidden_count -= tag == self._hidden_by
        if tag == "a":
            self._link_depth = None
        elif self._open_counts[tag]:
            depth = len(self._open) - 1
            while self._open[depth] != tag:
                depth -= 1
            self.end_down_to(depth)
        elif tag in _BLOCK_TAGS:
            self.end_block()

    def end_down_to(self, depth: int) -> None:
        self.end_block()
        while len(self._open) > depth:
            self._open_counts[self._open.pop()] -= 1
            if len(self._open) < _MAX_DEPTH:
                if isinstance(self.tokens[-1], StartTag):
                    self.tokens.pop()
                else:
                    self.tokens.append(END)
        if depth < self._hidden_depth:
            self._hidden_count = 0
        if depth < (self._link_depth or 0):
            self._link_depth = None

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.tokens.append(TextBlock(text, self._linked))
            self._pieces, self._linked = [], 0


def _parse_start_tag(tag: str, attributes: str) -> StartTag:
    attr_values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    # Heading ids are generated from the heading text, so they do not indicate the element's role.
    class_and_id = f"{attr_values.get('class', '')} {'' if tag in HEADING_TAGS else attr_values.get('id', '')}"
    class_and_id = _DESCRIPTIVE_NAME.sub("", class_and_id)
    name = "-".join(_NAME_WORD.findall("".join(class_and_id.split()[:1]))).lower()
    aria_role = attr_values.get("role", "").lower()
    is_hidden = "hidden" in attr_values or _HIDDEN_STYLE.search(
        attr_values.get("style", "")
    )
    if tag in _BOILERPLATE_TAGS or aria_role in _BOILERPLATE_ROLES or is_hidden:
        return StartTag(tag, name, FURNITURE)
    if MAIN in (tag, aria_role):
        return StartTag(tag, name, MAIN)
    words = map(str.lower, _NAME_WORD.findall(class_and_id))
    if tag == "form" or (
        tag not in ("th", "tr") and not _BOILERPLATE_WORDS.isdisjoint(words)
    ):
        return StartTag(tag, name, SUSPECT)
    if ARTICLE in (tag, aria_role) or _ARTICLE_NAME.search(
        f"{class_and_id} {attr_values.get('itemprop', '')}"
    ):
        return StartTag(tag, name, ARTICLE)
    return StartTag(tag, name)
