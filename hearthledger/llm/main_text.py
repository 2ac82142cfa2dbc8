"""Select a page's article blocks after matching it against its host's wrapper.

The wrapper separates content from template: prose that fills variable slots is content, while
constant text and links are template. The article is the region that holds the most content across
all of the host's pages, so a page with a short article and a long ad is still extracted correctly.
"""

from collections.abc import Iterator
from math import isclose
from typing import NamedTuple

from hearthledger.llm.html_tokens import (
    ARTICLE,
    FURNITURE,
    HEADING_TAGS,
    LAYOUT_TAGS,
    LIST_TAGS,
    MAIN,
    SUSPECT,
    TABLE_TAGS,
    StartTag,
)
from hearthledger.llm.wrappers import TEXT, Term, flatten_groups

# Text counts as template when it is identical on the current page and three wrapper pages.
_MIN_CONSTANT_COUNT = 4
_LINK_DENSITY_THRESHOLD = 0.7
# Minimum content share for a container to be the article, with and without a declared role.
_DECLARED_SHARE, _UNDECLARED_SHARE = 0.2, 0.55
_MAX_BYLINE_LENGTH = 40


class _Part(NamedTuple):
    """A tree node for a term on the page, with the host's average ``content`` and block length."""

    symbol: StartTag
    parts: list["_Part"]
    content: float
    repeated: bool
    blocks: tuple[int, ...]
    block_chars: float

    @property
    def is_box(self) -> bool:
        return self.symbol.tag in LAYOUT_TAGS or self.symbol.tag in TABLE_TAGS

    @property
    def has_headline(self) -> bool:
        return any(node.symbol.tag == "h1" and node.content for node in self.walk())

    def walk(self) -> Iterator["_Part"]:
        yield self
        for child in self.parts:
            yield from child.walk()

    def keeping(self, children: list["_Part"]) -> "_Part":
        return self._replace(
            parts=children, content=sum(child.content for child in children)
        )


def find_main_blocks(wrapper: Term) -> list[int]:
    """Return the article's block indices, given a wrapper generalised with the page's outline."""
    page = _build_page_tree(wrapper)
    page = _remove_boilerplate(page, page.content, False)
    without_comments = _remove_comment_threads(page)
    headline_content = sum(
        node.content for node in without_comments.walk() if node.symbol.tag == "h1"
    )
    # If the page has no other body text, treat the apparent comments as the article.
    has_only_comments = isclose(without_comments.content, headline_content)
    return sorted(
        _iter_content_blocks(
            _find_article(page if has_only_comments else without_comments), False
        )
    )


def _build_page_tree(term: Term) -> _Part:
    is_constant = term.constant is not None and term.pages >= _MIN_CONSTANT_COUNT
    is_template = is_constant or term.linked > _LINK_DENSITY_THRESHOLD * term.chars
    own_content = 0 if is_template else term.chars / term.pages
    children = [
        child
        for child in map(_build_page_tree, flatten_groups(term.body))
        if child.parts or child.blocks
    ]
    content = own_content + sum(child.content for child in children)
    block_chars = term.chars / max(term.texts, 1)
    return _Part(
        term.symbol, children, content, term.repeated, term.blocks, block_chars
    )


def _remove_boilerplate(node: _Part, page_content: float, in_article: bool) -> _Part:
    """Drop boilerplate nodes, keeping article headings and containers that wrap the article."""
    in_article |= node.symbol.role == ARTICLE
    retained = []
    for child in node.parts:
        tag, name, role = child.symbol
        if (
            role in (FURNITURE, SUSPECT)
            and in_article
            and "header" in (tag, *name.split("-"))
        ):
            retained += [
                descendant
                for descendant in child.walk()
                if descendant.symbol.tag in HEADING_TAGS
            ]
        elif role != FURNITURE and (
            role != SUSPECT or _is_article_container(child, page_content)
        ):
            retained.append(_remove_boilerplate(child, page_content, in_article))
    return node.keeping(retained) if node.parts else node


def _is_article_container(node: _Part, page_content: float) -> bool:
    """Check whether a form, or a container with a class like "has-sidebar", wraps the article."""
    contains_main = any(descendant.symbol.role == MAIN for descendant in node.walk())
    return contains_main or (node.has_headline and node.content > page_content / 2)


def _find_article(root: _Part) -> _Part:
    for role in ARTICLE, MAIN:
        role_nodes = list(_find_outermost(root, role))
        min_content = _DECLARED_SHARE * root.content
        if candidates := [
            node
            for node in role_nodes
            if node.has_headline or node.content >= min_content
        ]:
            best = max(candidates, key=lambda node: (node.has_headline, node.content))
            if role == MAIN:
                return _with_headline(root, _find_densest_region(best))
            fragments = map(_remove_nested_articles, _pieces(best, role_nodes))
            return _with_headline(root, root.keeping(list(fragments)))
    return _with_headline(root, _find_densest_region(root))


def _pieces(best: _Part, containers: list[_Part]) -> list[_Part]:
    """Return ``best`` and same-class containers with paragraphs, since ads may split an article.

    An ``article`` element is treated as self-contained.
    """

    def is_fragment(node: _Part) -> bool:
        return node.symbol == best.symbol and any(
            child.symbol.tag == "p" for child in node.parts
        )

    if not best.symbol.name or best.symbol.tag == ARTICLE or not is_fragment(best):
        return [best]
    return list(filter(is_fragment, containers))


def _remove_nested_articles(article: _Part) -> _Part:
    """Drop nested ``article`` elements as comments if the outer one has its own paragraphs."""

    def prune(node: _Part) -> _Part:
        children = [prune(child) for child in node.parts if child.symbol.tag != ARTICLE]
        return node.keeping(children) if node.parts else node

    if article.symbol.tag != ARTICLE:
        return article
    pruned = prune(article)
    has_own_text = any(
        node.symbol.tag == "p" and node.content for node in pruned.walk()
    )
    return (
        pruned
        if has_own_text and pruned.has_headline == article.has_headline
        else article
    )


def _find_outermost(node: _Part, role: str) -> Iterator[_Part]:
    for child in node.parts:
        yield from (
            [child] if child.symbol.role == role else _find_outermost(child, role)
        )


def _find_densest_region(node: _Part) -> _Part:
    """Descend into the container with the most content until prose appears outside containers."""
    containers = [child for child in node.parts if child.is_box]
    prose_nodes = [child for child in node.parts if child.content and not child.is_box]
    if not containers or any(child.symbol.tag != "h1" for child in prose_nodes):
        return node
    candidates = [
        child for child in containers if child.content >= _DECLARED_SHARE * node.content
    ] or containers
    best = max(candidates, key=lambda child: (child.has_headline, child.content))
    is_dominant = best.has_headline or best.content >= _UNDECLARED_SHARE * node.content
    is_repeated_section = (
        best.symbol.tag == "section"
        and sum(child.symbol == best.symbol for child in containers) > 1
    )
    if not is_dominant or is_repeated_section:
        return node
    # If the container has the headline, a same-class sibling is another column, not a continuation.
    fragments = [best] if best.has_headline else _pieces(best, containers)
    return node.keeping(fragments) if len(fragments) > 1 else _find_densest_region(best)


def _remove_comment_threads(node: _Part) -> _Part:
    """Drop comment threads outside declared articles, along with their container and heading."""
    if node.symbol.role == ARTICLE or not node.parts:
        return node
    pruned = node.keeping(
        [
            _remove_comment_threads(child)
            for child in node.parts
            if not _is_comment_thread(child)
        ]
    )
    is_thread_container = (
        len(pruned.parts) < len(node.parts) and pruned.content <= _MAX_BYLINE_LENGTH
    )
    return (
        node.keeping([]) if is_thread_container and not pruned.has_headline else pruned
    )


def _is_comment_thread(node: _Part) -> bool:
    """Check whether a node is a repeated record that starts with a byline, as comments do."""
    if (
        not node.repeated
        or node.symbol.tag not in (*LAYOUT_TAGS, "li")
        or len(node.parts) < 2
    ):
        return False
    first_child = node.parts[0]
    is_non_heading_element = (
        first_child.symbol != TEXT and first_child.symbol.tag not in HEADING_TAGS
    )
    is_short = all(
        descendant.block_chars <= _MAX_BYLINE_LENGTH
        for descendant in first_child.walk()
    )
    return (
        is_non_heading_element and is_short and first_child.content < node.content / 3
    )


def _with_headline(root: _Part, region: _Part) -> _Part:
    """Prepend the page's headline if it is outside the article body."""
    headlines = (
        node for node in root.walk() if node.symbol.tag == "h1" and node.content
    )
    if region.has_headline or not (headline := next(headlines, None)):
        return region
    return region.keeping([headline, *region.parts])


def _iter_content_blocks(node: _Part, in_article: bool) -> Iterator[int]:
    """Yield non-template blocks. In a declared article, only separate containers can be skipped."""
    in_article |= node.symbol.role == ARTICLE
    yield from node.blocks
    for child in node.parts:
        tag, name, role = child.symbol
        is_separate_container = tag in LAYOUT_TAGS or (name and tag not in HEADING_TAGS)
        may_be_template = is_separate_container or (
            not in_article and tag in (*LIST_TAGS, "p", "table", TEXT.tag)
        )
        if child.content or role == ARTICLE or not may_be_template:
            yield from _iter_content_blocks(child, in_article or tag not in LAYOUT_TAGS)
