"""Wrapper induction: infer a union-free regular expression that matches all pages of a host.

Based on Crescenzi et al., "RoadRunner: Towards Automatic Data Extraction from Large Web Sites"
(2001). Each page yields an initial wrapper, and two wrappers are generalised by aligning them. On a
text mismatch, a constant becomes a slot. On a tag mismatch, the unmatched elements become a repeated
group if they match the adjacent symbol sequence, and an optional group otherwise.

Token streams are balanced, so groups never cross element boundaries, and alignment proceeds element
by element without backtracking. Merging two wrappers yields another wrapper, so a host's pages can
be split across tasks.
"""

import json
import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from hearthledger.llm.html_tokens import END, LAYOUT_TAGS, TABLE_TAGS, StartTag, Token

# Non-element term types: a text node, an ordered group, and unordered mixed content.
TEXT, GROUP, MEDLEY = StartTag("#text"), "#group", StartTag("#medley")
_PAGE = StartTag("#page")

_MAX_GROUP_LENGTH = 3
# Limits on sequence length and on optional occurrences of one non-layout symbol. A sequence that
# exceeds either is treated as free text, not a template, and becomes mixed content: (a? b? c?)+.
_LONGEST_SEQUENCE, _MOST_PLACES = 24, 3
_MAX_TERMS = 1000


class Term(NamedTuple):
    """A node of a wrapper tree, with match statistics accumulated over ``pages`` pages.

    For a text node, ``constant`` is the checksum of its content, or None once it becomes a slot.
    ``blocks`` holds the indices of the blocks it matches on the current page and is never persisted.
    """

    symbol: StartTag
    body: tuple["Term", ...] = ()
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    texts: int = 0
    chars: int = 0
    linked: int = 0
    constant: int | None = None
    blocks: tuple[int, ...] = ()

    def __str__(self) -> str:
        tag, name, _ = self.symbol
        if self.symbol == TEXT:
            pattern = "#slot" if self.constant is None else "#constant"
        else:
            label = "" if tag.startswith("#") else f"{tag}.{name}".rstrip(".")
            pattern = f"{label}({' '.join(map(str, self.body))})"
        return pattern + ["", "?", "+", "*"][self.optional + 2 * self.repeated]

    def walk(self) -> Iterator["Term"]:
        """Yield this term and its descendants in pre-order."""
        yield self
        for child in self.body:
            yield from child.walk()


def infer_page_wrapper(tokens: Iterable[Token]) -> Term:
    """Infer a wrapper from the tokens of a single page."""
    open_elements: list[tuple[StartTag, list[Term]]] = [(_PAGE, [])]
    block_idx = 0
    for token in tokens:
        if token is END:
            symbol, body = open_elements.pop()
            open_elements[-1][1].append(Term(symbol, _collapse_repeats(body)))
        elif isinstance(token, StartTag):
            open_elements.append((token, []))
        else:
            stats = {"texts": 1, "chars": len(token.text), "linked": token.linked}
            checksum = zlib.crc32(token.text.encode(errors="replace"))
            open_elements[-1][1].append(
                Term(TEXT, constant=checksum, blocks=(block_idx,), **stats)
            )
            block_idx += 1
    return Term(_PAGE, _collapse_repeats(open_elements[0][1]))


def generalise(left: Term, right: Term) -> Term:
    """Merge two wrappers into one that matches every page matched by either."""
    return _merge_terms([left, right], on_one_page=False)


def prune_wrapper(wrapper: Term) -> Term:
    """Drop the rarest terms of an oversized wrapper. Merging with a page restores those it uses."""
    page_counts = sorted((term.pages for term in wrapper.walk()), reverse=True)

    def prune(term: Term) -> Term:
        frequent_children = (
            child for child in term.body if child.pages > page_counts[_MAX_TERMS]
        )
        return term._replace(body=tuple(map(prune, frequent_children)))

    return prune(wrapper) if len(page_counts) > _MAX_TERMS else wrapper


def to_json(wrapper: Term, with_blocks: bool = False) -> str:
    """Serialize a wrapper as nested JSON arrays."""

    def encode_term(term: Term) -> tuple:
        return (
            term.symbol,
            list(map(encode_term, term.body)),
            *term[2 : None if with_blocks else -1],
        )

    return json.dumps(encode_term(wrapper), separators=(",", ":"))


def from_json(text: str) -> Term:
    """Deserialize a wrapper produced by ``to_json``."""

    def decode_term(fields: list) -> Term:
        symbol, body, *attributes = fields
        blocks = tuple(attributes.pop()) if len(fields) == len(Term._fields) else ()
        return Term(
            StartTag(*symbol), tuple(map(decode_term, body)), *attributes, blocks
        )

    return decode_term(json.loads(text))


def _merge_terms(terms: Sequence[Term], on_one_page: bool) -> Term:
    """Merge terms that share a symbol: either repeats on the same pages or matches across pages."""
    if len(terms) == 1:
        return terms[0]
    _, bodies, optional, repeated, pages, texts, chars, linked, constants, blocks = zip(
        *terms
    )
    if on_one_page and None not in constants:
        constant = zlib.crc32(repr(constants).encode())
    else:
        constant = constants[0] if len(set(constants)) == 1 else None
    return Term(
        terms[0].symbol,
        _merge_bodies(bodies, on_one_page),
        any(optional),
        any(repeated),
        max(pages) if on_one_page else sum(pages),
        sum(texts),
        sum(chars),
        sum(linked),
        constant,
        tuple(block_idx for term_blocks in blocks for block_idx in term_blocks),
    )


def _merge_bodies(
    bodies: Sequence[Sequence[Term]], on_one_page: bool
) -> tuple[Term, ...]:
    """Merge bodies with equal symbol sequences term by term, then align only the distinct ones."""
    by_symbols: dict[tuple, list[Sequence[Term]]] = {}
    for body in bodies:
        by_symbols.setdefault(_symbol_sequence(body), []).append(body)
    merged = (
        tuple(_merge_terms(t, on_one_page) for t in zip(*group))
        for group in by_symbols.values()
    )
    return reduce(lambda left, right: _resolve(left, right, on_one_page), merged)


def _resolve(
    left: Sequence[Term], right: Sequence[Term], on_one_page: bool
) -> tuple[Term, ...]:
    """Align and merge two sequences. Unmatched terms become optional or collapse into a repeat."""
    if MEDLEY in _symbol_sequence([*left, *right]):
        return _make_mixed_content(
            [*_make_mixed_content(left, True), *_make_mixed_content(right, True)],
            on_one_page,
        )
    left, right = _regroup(left, right), _regroup(right, left)
    return _collapse_repeats(
        [
            (
                _merge_terms(pair, on_one_page)
                if len(pair) == 2
                else pair[0]._replace(optional=True)
            )
            for pair in _align(left, right)
        ]
    )


def _align(left: Sequence[Term], right: Sequence[Term]) -> Iterator[tuple[Term, ...]]:
    """Yield matched pairs and unmatched single terms in order, maximizing total similarity."""
    scores = [[0.0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i in reversed(range(len(left))):
        for j in reversed(range(len(right))):
            match_score = scores[i + 1][j + 1] + _similarity(left[i], right[j])
            scores[i][j] = max(match_score, scores[i + 1][j], scores[i][j + 1])
    i = j = 0
    while i < len(left) and j < len(right):
        similarity = _similarity(left[i], right[j])
        if similarity and scores[i][j] == scores[i + 1][j + 1] + similarity:
            yield left[i], right[j]
            i, j = i + 1, j + 1
        elif scores[i][j] == scores[i + 1][j]:
            yield (left[i],)
            i += 1
        else:
            yield (right[j],)
            j += 1
    yield from zip([*left[i:], *right[j:]])


def _similarity(left: Term, right: Term) -> float:
    """Return 0 if symbols differ, else 1 + the Jaccard similarity of child symbols and constants."""
    if left.symbol != right.symbol:
        return 0
    left_features, right_features = (
        {
            feature
            for child in term.body
            for feature in (child.symbol, (child.symbol, child.constant))
        }
        for term in (left, right)
    )
    return 1 + len(left_features & right_features) / max(
        len(left_features | right_features), 1
    )


def _collapse_repeats(terms: Sequence[Term]) -> tuple[Term, ...]:
    """Collapse consecutive repeats of a term or short sequence into a repeated term or group."""
    if len(terms) < 2:
        return tuple(terms)
    for period in (*range(1, min(_MAX_GROUP_LENGTH, len(terms) // 2) + 1), 1):
        collapsed, start = [], 0
        while start < len(terms):
            end = start + period
            while _is_repeat(terms[end - period : end], terms[end : end + period]):
                end += period
            if end == start + period:
                collapsed.append(terms[start])
                start += 1
            else:
                collapsed.append(_make_repeated_term(terms[start:end], period))
                start = end
        terms = _regroup(collapsed, collapsed)
    return _make_mixed_content(terms, True) if _is_free_prose(terms) else tuple(terms)


def _is_free_prose(terms: Sequence[Term]) -> bool:
    optionals = _symbol_sequence(
        flatten_groups(term for term in terms if term.optional)
    )
    return len(terms) > _LONGEST_SEQUENCE or any(
        optionals.count(symbol) > _MOST_PLACES
        for symbol in optionals
        if symbol.tag not in LAYOUT_TAGS
    )


def _is_repeat(first: Sequence[Term], second: Sequence[Term]) -> bool:
    """Return whether ``second`` is a repeat of ``first``.

    Adjacent unnamed layout or table elements are usually different sections of a page. They count
    as repeats only if they have the same structure and a mismatch has shown that their count varies.
    """
    return (
        len(first) == len(second) > 0
        and _symbol_sequence(first) == _symbol_sequence(second)
        and all(
            (left.optional or right.optional)
            and _structure_signature(left) == _structure_signature(right)
            for left, right in zip(first, second)
            if not left.symbol.name
            and (left.symbol.tag in LAYOUT_TAGS or left.symbol.tag in TABLE_TAGS)
        )
    )


def _make_repeated_term(repeats: Sequence[Term], period: int) -> Term:
    optional = all(term.optional for term in repeats)
    merged = tuple(
        _merge_terms(repeats[start::period], True) for start in range(period)
    )
    repeat_unit = merged[0] if period == 1 else _make_group(merged)
    return repeat_unit._replace(optional=optional, repeated=True)


def _regroup(terms: Sequence[Term], reference: Sequence[Term]) -> list[Term]:
    """Group each run of terms whose symbol sequence matches a group in ``reference``."""
    terms = list(terms)
    for symbols in dict.fromkeys(
        _symbol_sequence(t.body) for t in reference if t.symbol.tag == GROUP
    ):
        grouped, start = [], 0
        while start < len(terms):
            run = terms[start : start + len(symbols)]
            matches = _symbol_sequence(run) == symbols
            grouped.append(_make_group(run) if matches else terms[start])
            start += len(run) if matches else 1
        terms = grouped
    return terms


def _make_group(terms: Sequence[Term]) -> Term:
    name = format(zlib.crc32(json.dumps(_symbol_sequence(terms)).encode()), "x")
    optional = all(term.optional for term in terms)
    pages = max(term.pages for term in terms)
    return Term(StartTag(GROUP, name), tuple(terms), optional, pages=pages)


def _make_mixed_content(terms: Iterable[Term], on_one_page: bool) -> tuple[Term]:
    by_symbol: dict[StartTag, list[Term]] = {}
    for term in flatten_groups(terms):
        by_symbol.setdefault(term.symbol, []).append(term)
    children = [
        _merge_terms(group, on_one_page)._replace(optional=True)
        for group in by_symbol.values()
    ]
    pages = max((child.pages for child in children), default=0)
    return (Term(MEDLEY, tuple(children), repeated=True, pages=pages),)


def flatten_groups(terms: Iterable[Term]) -> Iterator[Term]:
    """Yield the terms, recursively replacing each group with its elements and text nodes."""
    for term in terms:
        if term.symbol.tag in (GROUP, MEDLEY.tag):
            yield from flatten_groups(term.body)
        else:
            yield term


def _symbol_sequence(terms: Iterable[Term]) -> tuple[StartTag, ...]:
    return tuple([term.symbol for term in terms])


def _structure_signature(term: Term) -> tuple:
    return term.symbol, frozenset(map(_structure_signature, flatten_groups(term.body)))
