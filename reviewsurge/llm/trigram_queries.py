"""Derive the trigrams a text must contain to match a regular expression (based on Cox, 2012).

The analysis is conservative: unsupported constructs add no constraints. Trigrams are lowercase
ASCII, so one index supports both case-sensitive and case-insensitive patterns.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser

MAX_EXACT_STRINGS = 16

# Rules run in Java, which parses nested or intersected character classes and \v unlike Python.
_JAVA_ONLY = re.compile(r"\[\^?\]?(?:\\.|[^\]\\])*(?:\[|&&)|\\v")


@dataclass(frozen=True)
class AllOf:
    """Logical AND of query terms; always true when empty."""

    terms: tuple[Query, ...] = ()


@dataclass(frozen=True)
class AnyOf:
    """Logical OR of query terms."""

    terms: tuple[Query, ...]


Query = str | AllOf | AnyOf
ALWAYS = AllOf()

# Analysis result for a subpattern: the set of all strings it can match, or a query they satisfy.
_MatchInfo = set[str] | Query


def required_trigrams(pattern: str) -> Query:
    """Return a query that every matching text satisfies, or ``ALWAYS`` if no trigram is required."""
    if _JAVA_ONLY.search(pattern) or re.search(r"\(\?[a-z-]*[ux]", pattern):
        return ALWAYS
    try:
        return _as_query(_analyze_sequence(_parser.parse(pattern)))
    except re.error:
        return ALWAYS


def trigrams_in(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.terms))
    )


def _all_of(terms: Iterable[Query]) -> Query:
    unique_terms = tuple(dict.fromkeys(term for term in terms if term != ALWAYS))
    return unique_terms[0] if len(unique_terms) == 1 else AllOf(unique_terms)


def _any_of(terms: Iterable[Query]) -> Query:
    unique_terms = tuple(dict.fromkeys(terms))
    if ALWAYS in unique_terms:
        return ALWAYS
    return unique_terms[0] if len(unique_terms) == 1 else AnyOf(unique_terms)


def _as_query(known: _MatchInfo) -> Query:
    if not isinstance(known, set):
        return known
    return _any_of(
        _all_of(string[start : start + 3] for start in range(len(string) - 2))
        for string in sorted(known)
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    required, exact_strings = [], {""}
    for operator, argument in nodes:
        match_info = _analyze_node(operator.name, argument)
        if not isinstance(match_info, set):
            required, exact_strings = [*required, exact_strings, match_info], {""}
        elif len(exact_strings) * len(match_info) > MAX_EXACT_STRINGS:
            required, exact_strings = [*required, exact_strings], match_info
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in match_info
            }
    return (
        _all_of(map(_as_query, [*required, exact_strings]))
        if required
        else exact_strings
    )


def _analyze_node(operator: str, argument) -> _MatchInfo:
    match operator:
        case "LITERAL":
            return _analyze_char_range(argument, argument)
        case "RANGE":
            return _analyze_char_range(*argument)
        case "IN":
            return _analyze_alternation(
                [_analyze_node(member.name, value) for member, value in argument]
            )
        case "BRANCH":
            return _analyze_alternation(list(map(_analyze_sequence, argument[1])))
        case "SUBPATTERN":
            return _analyze_sequence(argument[-1])
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return {""}
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            min_repeats, max_repeats, body = argument
            if (min_repeats, max_repeats) == (0, 1):
                return _analyze_alternation([{""}, _analyze_sequence(body)])
            match_info = _analyze_sequence(list(body) * min(min_repeats, 3))
            return (
                match_info if min_repeats == max_repeats <= 3 else _as_query(match_info)
            )
    return ALWAYS


def _analyze_char_range(first: int, last: int) -> _MatchInfo:
    if last > 0x7F or last - first >= MAX_EXACT_STRINGS:
        return ALWAYS
    return {chr(code_point).lower() for code_point in range(first, last + 1)}


def _analyze_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(branch, set) for branch in branches):
        exact_strings = set().union(*branches)
        if len(exact_strings) <= MAX_EXACT_STRINGS:
            return exact_strings
    return _any_of(map(_as_query, branches))
