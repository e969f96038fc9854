"""Derive the trigrams that a text must contain to match a regular expression.

The analysis follows Cox, "Regular expression matching with a trigram index" (2012). It allows
false positives but never false negatives: unsupported syntax adds no constraints.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as kinds
from re import _parser as parser

_MAX_EXPANSIONS = 16
_REPEAT_OPS = (kinds.MAX_REPEAT, kinds.MIN_REPEAT, kinds.POSSESSIVE_REPEAT)
_ZERO_WIDTH_OPS = (kinds.AT, kinds.ASSERT, kinds.ASSERT_NOT)
# Syntax that Python accepts but interprets differently from Java: nested and intersected character
# classes, \v, numeric escapes, and the comments and Unicode case flags.
_INCOMPATIBLE_SYNTAX = re.compile(r"\[(?:\\.|[^]\\])*(?:\[|&&)|\\[v0-9]|\(\?[a-z]*[ux]")


@dataclass(frozen=True)
class AllOf:
    """Logical AND of subqueries."""

    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    """Logical OR of subqueries."""

    parts: frozenset["Query"]


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a query over lowercased trigrams that every text matching the Java regex satisfies.

    Returns ``MATCH_ALL`` if the pattern has no required trigrams.
    """
    if _INCOMPATIBLE_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _sequence_query(parser.parse(pattern))
    except re.error:
        return MATCH_ALL


def trigrams_of(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_of, query.parts))
    )


def _sequence_query(sequence: Iterable[tuple]) -> Query:
    """Build a query, concatenating adjacent items with few expansions so trigrams can span them."""
    conditions, literals = [], {""}
    for item in sequence:
        expansions = _expand_item(item)
        if expansions and len(literals) * len(expansions) <= _MAX_EXPANSIONS:
            literals = {prefix + suffix for prefix in literals for suffix in expansions}
        else:
            conditions += [_literals_query(literals), _item_query(item)]
            literals = expansions or {""}
    return _all_of([*conditions, _literals_query(literals)])


def _item_query(item: tuple) -> Query:
    op, args = item
    if op is kinds.BRANCH:
        return _any_of(map(_sequence_query, args[1]))
    if op is kinds.SUBPATTERN or (op in _REPEAT_OPS and args[0] > 0):
        return _sequence_query(args[-1])
    return MATCH_ALL


def _expand_item(item: tuple) -> set[str] | None:
    """Return the lowercased strings an item matches, or None unless they are a small ASCII set."""
    op, args = item
    if op in _ZERO_WIDTH_OPS:
        return {""}
    if op is kinds.LITERAL:
        return {chr(args).lower()} if chr(args).isascii() else None
    if op is kinds.RANGE:
        first, last = args
        return _expand_alternatives(
            _expand_item((kinds.LITERAL, code)) for code in range(first, last + 1)
        )
    if op is kinds.IN:
        return _expand_alternatives(map(_expand_item, args))
    if op is kinds.BRANCH:
        return _expand_alternatives(map(_expand_sequence, args[1]))
    if op is kinds.SUBPATTERN:
        return _expand_sequence(args[-1])
    if op in _REPEAT_OPS and args[1] <= _MAX_EXPANSIONS:
        min_count, max_count, subpattern = args
        return _expand_alternatives(
            _expand_sequence(list(subpattern) * n)
            for n in range(min_count, max_count + 1)
        )
    return None


def _expand_alternatives(alternatives: Iterable[set[str] | None]) -> set[str] | None:
    expansions: set[str] = set()
    for alternative in alternatives:
        if alternative is None or len(expansions | alternative) > _MAX_EXPANSIONS:
            return None
        expansions |= alternative
    return expansions


def _expand_sequence(sequence: Iterable[tuple]) -> set[str] | None:
    literals = {""}
    for expansions in map(_expand_item, sequence):
        if expansions is None or len(literals) * len(expansions) > _MAX_EXPANSIONS:
            return None
        literals = {prefix + suffix for prefix in literals for suffix in expansions}
    return literals


def _literals_query(literals: set[str]) -> Query:
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in literals
    )


def _all_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(queries) - {MATCH_ALL}
    return next(iter(parts)) if len(parts) == 1 else AllOf(parts)


def _any_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(queries)
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else AnyOf(parts)
